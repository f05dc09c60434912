"""Parse delivered text lines (``raw_lines``) into typed rows, with a quarantine.

Each delivered file arrives as rows ``(file, line_no, line)``. Every line is
classified as ``good``, ``bad`` (with a reason) or ``blank`` with built-in
string and regex functions, so parsing runs in whole-stage code generation
on the executors; no line is ever sent to Python.

Rules shared by all files: one trailing carriage return is removed; numbers
may carry spaces around them; integers are base-10 with an optional sign
and must fit their type. Ratings and users are split on every comma; movie
and occupation lines may double-quote a field (``"Tide, The (1990)"``), with
``""`` standing for a quote inside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Reasons a line is quarantined.
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"
BAD_QUOTE = "bad_quote"

_INT = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Each field with the comma before it, the line given a comma in front. A field
# that starts with a quote runs to its closing quote ("" inside is a quote); any
# other runs to the next comma. Possessive, so a field of any length needs no stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*+|)'


def file_name(path: str | Column = "file") -> Column:
    """The part of a path after the last '/'."""
    return F.substring_index(F.col(path) if isinstance(path, str) else path, "/", -1)


def folder_name(path: str | Column = "file") -> Column:
    """The part of a path before the last '/' ('' when there is none)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"\A(.*)/[^/]*\z", 1)


def strip_cr(line: str | Column = "line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, r"\r\z", "")


def _is_int(c: Column) -> Column:
    return F.coalesce(c.rlike(_INT), F.lit(False))


def _to_long(c: Column) -> Column:
    return F.when(_is_int(c), c.try_cast("bigint"))


def _to_int(c: Column) -> Column:
    return F.when(_is_int(c), c.try_cast("int"))


def _to_double(c: Column) -> Column:
    v = F.when(F.coalesce(c.rlike(_DECIMAL), F.lit(False)), c.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def _raw_fields(text: Column) -> Column:
    """Fields as written; they join up to the text again only if every quote is closed."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))


def _unquoted(fields: Column) -> Column:
    return F.transform(
        fields,
        lambda x: F.when(
            x.startswith('"'), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
        ).otherwise(x),
    )


def _classify(lines: DataFrame, blank: Column, checks: list[tuple[Column, str]]) -> DataFrame:
    """Add ``status`` and ``reason``: the first failing check names the reason."""
    reason = None
    for failed, why in checks:
        reason = F.when(failed, F.lit(why)) if reason is None else reason.when(failed, F.lit(why))
    status = F.when(blank, "blank").when(reason.isNotNull(), "bad").otherwise("good")
    return lines.withColumn("status", status).withColumn("reason", F.when(~blank, reason))


def _prepared(raw: DataFrame, name_test: Column) -> DataFrame:
    return raw.where(name_test).select("file", "line_no", "line", strip_cr("line").alias("_text"))


def parse_rating_lines(raw: DataFrame) -> DataFrame:
    """Classify lines of files named ``ratings*``: ``user_id,movie_id,rating,ts``.

    Lines empty or made of spaces are blank. Columns: file, line_no, line,
    status, reason, user_id, movie_id, rating, ts.
    """
    lines = _prepared(raw, file_name("file").startswith("ratings"))
    parts = F.split("_text", ",", -1)
    lines = lines.withColumn("_p", parts).select(
        "*",
        _to_long(F.trim(F.get("_p", 0))).alias("user_id"),
        _to_long(F.trim(F.get("_p", 1))).alias("movie_id"),
        _to_double(F.trim(F.get("_p", 2))).alias("rating"),
        _to_long(F.trim(F.get("_p", 3))).alias("ts"),
    )
    blank = F.trim("_text") == ""
    bad_number = (
        F.col("user_id").isNull()
        | F.col("movie_id").isNull()
        | F.col("rating").isNull()
        | F.col("ts").isNull()
    )
    out = _classify(lines, blank, [(F.size("_p") != 4, FIELD_COUNT), (bad_number, BAD_NUMBER)])
    return out.select(
        "file", "line_no", "line", "status", "reason", "user_id", "movie_id", "rating", "ts"
    )


def parse_movie_lines(raw: DataFrame) -> DataFrame:
    """Classify lines of ``movies.txt``: ``movie_id,title,genres``, quoted fields allowed.

    Columns: file, line_no, line, status, reason, movie_id, title, genres.
    """
    lines = _prepared(raw, file_name("file") == "movies.txt")
    lines = lines.withColumn("_raw", _raw_fields(F.col("_text")))
    well_quoted = F.array_join("_raw", ",") == F.col("_text")
    lines = lines.withColumn("_p", F.when(well_quoted, _unquoted(F.col("_raw")))).select(
        "*",
        _to_long(F.trim(F.get("_p", 0))).alias("movie_id"),
        F.get("_p", 1).alias("title"),
        F.get("_p", 2).alias("genres"),
    )
    blank = F.col("_text") == ""
    out = _classify(
        lines,
        blank,
        [
            (~well_quoted, BAD_QUOTE),
            (F.size("_p") != 3, FIELD_COUNT),
            (F.col("movie_id").isNull(), BAD_NUMBER),
        ],
    )
    return out.select("file", "line_no", "line", "status", "reason", "movie_id", "title", "genres")


def parse_user_lines(raw: DataFrame) -> DataFrame:
    """Classify lines of ``users.txt``: ``user_id,gender,age,occupation_id,zip_code``.

    Age and occupation id may be empty (NULL); gender and zip code are kept
    exactly as written. Columns: file, line_no, line, status, reason,
    user_id, gender, age, occupation_id, zip_code.
    """
    lines = _prepared(raw, file_name("file") == "users.txt")
    lines = lines.withColumn("_p", F.split("_text", ",", -1))
    age_raw = F.trim(F.get("_p", 2))
    occ_raw = F.trim(F.get("_p", 3))
    lines = lines.select(
        "*",
        _to_long(F.trim(F.get("_p", 0))).alias("user_id"),
        F.get("_p", 1).alias("gender"),
        _to_int(age_raw).alias("age"),
        _to_int(occ_raw).alias("occupation_id"),
        F.get("_p", 4).alias("zip_code"),
        ((age_raw != "") & _to_int(age_raw).isNull()).alias("_bad_age"),
        ((occ_raw != "") & _to_int(occ_raw).isNull()).alias("_bad_occ"),
    )
    blank = F.col("_text") == ""
    bad_number = F.col("user_id").isNull() | F.col("_bad_age") | F.col("_bad_occ")
    out = _classify(lines, blank, [(F.size("_p") != 5, FIELD_COUNT), (bad_number, BAD_NUMBER)])
    return out.select(
        "file",
        "line_no",
        "line",
        "status",
        "reason",
        "user_id",
        "gender",
        "age",
        "occupation_id",
        "zip_code",
    )


def parse_occupation_lines(raw: DataFrame) -> DataFrame:
    """Classify lines of ``occupation.txt``: ``occupation_id,occupation``, quoted fields allowed.

    Columns: file, line_no, line, status, reason, occupation_id, occupation.
    """
    lines = _prepared(raw, file_name("file") == "occupation.txt")
    lines = lines.withColumn("_raw", _raw_fields(F.col("_text")))
    well_quoted = F.array_join("_raw", ",") == F.col("_text")
    lines = lines.withColumn("_p", F.when(well_quoted, _unquoted(F.col("_raw")))).select(
        "*",
        _to_int(F.trim(F.get("_p", 0))).alias("occupation_id"),
        F.get("_p", 1).alias("occupation"),
    )
    blank = F.col("_text") == ""
    out = _classify(
        lines,
        blank,
        [
            (~well_quoted, BAD_QUOTE),
            (F.size("_p") != 2, FIELD_COUNT),
            (F.col("occupation_id").isNull(), BAD_NUMBER),
        ],
    )
    return out.select(
        "file", "line_no", "line", "status", "reason", "occupation_id", "occupation"
    )


PARSERS = {
    "ratings": parse_rating_lines,
    "movies": parse_movie_lines,
    "users": parse_user_lines,
    "occupations": parse_occupation_lines,
}

TYPED_COLUMNS = {
    "ratings": ["user_id", "movie_id", "rating", "ts"],
    "movies": ["movie_id", "title", "genres"],
    "users": ["user_id", "gender", "age", "occupation_id", "zip_code"],
    "occupations": ["occupation_id", "occupation"],
}


def good_rows(parsed: DataFrame, kind: str) -> DataFrame:
    """Typed rows of the good lines, with their file and line_no."""
    return parsed.where(F.col("status") == "good").select(
        "file", "line_no", *TYPED_COLUMNS[kind]
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Bad lines exactly as stored, with the reason."""
    return parsed.where(F.col("status") == "bad").select("file", "line_no", "line", "reason")
