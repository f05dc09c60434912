"""Load delivered text lines into typed tables, with a quarantine of bad lines.

A load writes two datasets under its output folder, each published whole
(see :mod:`reelstats.sources.sinks`): ``<kind>`` with the typed good rows
and ``<kind>_quarantine`` with the bad lines and their reasons. In strict
mode the job counts bad lines first and fails without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources import raw_lines as RL
from reelstats.sources.sinks import publish_parquet


class BadLinesError(ValueError):
    """Raised in strict mode when some delivered lines do not parse."""


def load_lines(
    raw: DataFrame, kind: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Parse one kind of file ('ratings', 'movies', 'users', 'occupations').

    Returns the typed good rows; with ``out_dir`` they and the quarantine are
    also written, and the returned frame reads the written rows back.
    """
    parsed = RL.PARSERS[kind](raw)
    if strict:
        bad = parsed.where(F.col("status") == "bad").limit(1).count()
        if bad:
            raise BadLinesError(f"{kind}: delivered lines that do not parse; nothing written")
    good = RL.good_rows(parsed, kind)
    if out_dir is None:
        return good
    spark = raw.sparkSession
    typed_path = publish_parquet(good, f"{out_dir.rstrip('/')}/{kind}")
    publish_parquet(RL.quarantine_rows(parsed), f"{out_dir.rstrip('/')}/{kind}_quarantine")
    return spark.read.parquet(typed_path)


def rating_line_quarantine(raw: DataFrame) -> DataFrame:
    """Rating-file lines that do not parse, as stored, with the reason."""
    return RL.quarantine_rows(RL.parse_rating_lines(raw))


_RATING_LINES_CTE = r"""WITH l AS (
    SELECT file, line_no, line, regexp_replace(line, '\r$', '') AS t FROM raw_lines
    WHERE regexp_extract(file, '[^/]*$') LIKE 'ratings%'),
p AS (
    SELECT *, string_split(t, ',') AS f FROM l WHERE trim(t, ' ') <> ''),
v AS (
    SELECT *, len(f) = 4 AS four,
        CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
        CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS movie_id,
        CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(TRY_CAST(trim(f[3], ' ') AS DOUBLE))
             THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS rating,
        CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END AS ts
    FROM p)
"""

LOAD_RATING_LINES_SQL = _RATING_LINES_CTE + """
SELECT file, line_no, user_id, movie_id, rating, ts FROM v
WHERE four AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND ts IS NOT NULL
"""

RATING_LINE_QUARANTINE_SQL = _RATING_LINES_CTE + """
SELECT file, line_no, line,
       CASE WHEN NOT four THEN 'field_count' ELSE 'bad_number' END AS reason
FROM v
WHERE NOT four OR user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL
"""

LOAD_USER_LINES_SQL = r"""
WITH l AS (
    SELECT file, line_no, regexp_replace(line, '\r$', '') AS t FROM raw_lines
    WHERE regexp_extract(file, '[^/]*$') = 'users.txt'),
p AS (SELECT *, string_split(t, ',') AS f FROM l WHERE t <> ''),
v AS (
    SELECT file, line_no, len(f) = 5 AS five,
        CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+')
             THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
        f[2] AS gender,
        trim(f[3], ' ') AS a, trim(f[4], ' ') AS o, f[5] AS zip_code
    FROM p),
w AS (
    SELECT *,
        CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS INTEGER) END AS age,
        CASE WHEN regexp_full_match(o, '[+-]?[0-9]+') THEN TRY_CAST(o AS INTEGER) END AS occupation_id
    FROM v)
SELECT file, line_no, user_id, gender, age, occupation_id, zip_code FROM w
WHERE five AND user_id IS NOT NULL AND (a = '' OR age IS NOT NULL)
  AND (o = '' OR occupation_id IS NOT NULL)
"""
