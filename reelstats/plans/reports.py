"""The six rating reports: body lines, and whole-or-nothing text output.

Each report is a header line followed by one ``Label: value, ...`` line per
result row (the movie report has a second section after a blank line).
Means print with two decimals, rounding the exact double half to even. Body
lines carry their 1-based position; positions are assigned with a
distributed global numbering, and the text is written range-partitioned in
that order, so no step gathers a report into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions import (
    AGE_LABELS,
    AGE_PREFIXES,
    UNKNOWN,
    age_group,
    format_cell,
    format_mean,
    gender_segment,
    render_line,
    utc_year,
)
from reelstats.operators.aggregates import (
    counted,
    filter_min_count,
    merge_totals,
    pivot_fixed_segments,
    rating_totals,
    spread,
)
from reelstats.operators.dimensions import latest_occupations, latest_users, movie_genres
from reelstats.operators.ordering import first_or_notice, global_rank
from reelstats.plans import rating_stats as R
from reelstats.session import materialize
from reelstats.sources.sinks import (
    inputs_digest,
    mark_version,
    publish_text,
    version_made_from,
)

REPORTS = ["movie", "genre", "gender", "age_group", "occupation", "yearly"]

# Default header lines of the reports and the notice printed when no movie
# reaches the minimum number of ratings.
HEADERS = {
    "movie": "--- MOVIES: MEAN RATING AND NUMBER OF RATINGS ---",
    "best": "--- BEST MOVIE (AT LEAST {min_count} RATINGS) ---",
    "genre": "--- GENRES: MEAN RATING AND NUMBER OF RATINGS ---",
    "gender": "--- MOVIES BY RATER GENDER: MEAN(COUNT) ---",
    "age_group": "--- MOVIES BY RATER AGE GROUP: MEAN(COUNT) ---",
    "occupation": "--- OCCUPATIONS: MEAN RATING AND NUMBER OF RATINGS ---",
    "yearly": "--- YEARS: MEAN RATING AND NUMBER OF RATINGS ---",
}
NO_BEST_MOVIE = "No movie has enough ratings."


def _numbered(df: DataFrame, order: list, line) -> DataFrame:
    ranked = global_rank(df.select(*[c for c in df.columns], line.alias("line")), order)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "line")


#: What the raters of a report are grouped by; the other reports need no user attribute.
_SEGMENTS = {
    "gender": (["F", "M"], ["f", "m"], ["F", "M"]),
    "age_group": (AGE_LABELS, AGE_PREFIXES, AGE_LABELS),
}


def rating_cells(ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """Totals by movie, UTC year and the rater's gender, age group and occupation.

    One pass over the ratings gives all that any report needs. There are at most as many cells as
    combinations of these few values, however many ratings there are.
    """
    raters = (
        latest_users(users, ["gender", "age", "occupation_id"])
        .join(latest_occupations(occupations), on="occupation_id", how="left")
        .select("user_id", gender_segment("gender").alias("gender"), age_group("age").alias("age_group"), "occupation")
    )
    rows = counted(ratings).select("user_id", "movie_id", "rating", utc_year("ts").alias("year"))
    tagged = rows.join(raters, on="user_id", how="left").withColumn("occupation", F.coalesce("occupation", F.lit(UNKNOWN)))
    cell = ["movie_id", "year", "gender", "age_group", "occupation"]
    return rating_totals(spread(tagged, *cell, like=ratings), cell)


def report_totals(report: str, ratings: DataFrame, users: DataFrame, occupations: DataFrame) -> DataFrame:
    """The totals that one report is made from, read from the columns it needs alone."""
    if report in _SEGMENTS:
        segments = R.user_gender_segments(users) if report == "gender" else R.user_age_segments(users)
        rows = counted(ratings).select("user_id", "movie_id", F.col("rating").alias("rating_sum"), F.lit(1).alias("rating_count"))
        return rows.join(segments.withColumnRenamed("segment", report), on="user_id", how="left")
    if report == "occupation":
        return R.occupation_totals(ratings, users, occupations)
    if report == "yearly":
        return rating_totals(counted(ratings).select(utc_year("ts").alias("year"), "rating"), ["year"])
    return R.movie_totals(ratings)


def movie_report_lines(
    totals: DataFrame, movies: DataFrame, min_count: int = 5, notice: str = NO_BEST_MOVIE
) -> DataFrame:
    """(section, rank, line): 'movies' per catalogue row of a rated movie, then 'best'."""
    stats = R.with_mean(merge_totals(totals, ["movie_id"]))
    rows = movies.select("movie_id", "title", "line_no").join(stats, on="movie_id")
    mean = [("Avg", format_mean("avg_rating")), ("Count", F.col("rating_count"))]
    listing = _numbered(
        rows,
        [F.asc("movie_id"), F.asc("line_no")],
        render_line([("MovieID", F.col("movie_id")), ("Title", F.col("title")), *mean]),
    ).select(F.lit("movies").alias("section"), "rank", "line")
    top = (
        filter_min_count(rows, min_count)
        .orderBy(F.desc("avg_rating"), F.asc("movie_id"), F.desc("line_no"))
        .limit(1)
        .select(render_line([("Title", F.col("title")), *mean]).alias("line"))
    )
    # A global aggregate always yields one row: the winner, or the notice.
    best = first_or_notice(top, notice).select(
        F.lit("best").alias("section"), F.lit(1).alias("rank"), "line"
    )
    return listing.unionByName(best)


def ranked_report_lines(totals: DataFrame, key: str, label: str, by_mean: bool = True) -> DataFrame:
    """(rank, line) per value of `key`: the best mean first, or in the key's own order."""
    stats = R.with_mean(merge_totals(totals, [key]))
    order = [F.desc("avg_rating"), F.asc(key)] if by_mean else [F.asc(key)]
    pairs = [(label, F.col(key)), ("Avg", format_mean("avg_rating")), ("Count", F.col("rating_count"))]
    return _numbered(stats, order, render_line(pairs))


def segment_report_lines(report: str, totals: DataFrame, movies: DataFrame) -> DataFrame:
    """(rank, line) per catalogue row of a rated movie, with a cell for each segment of its raters."""
    values, prefixes, labels = _SEGMENTS[report]
    cells = pivot_fixed_segments(totals, ["movie_id"], report, values, prefixes, raw=False)
    pairs = [("MovieID", F.col("movie_id")), ("Title", F.col("title"))]
    pairs += [(a, format_cell(f"{b}_avg", f"{b}_count")) for a, b in zip(labels, prefixes, strict=True)]
    rows = movies.select("movie_id", "title", "line_no").join(cells, on="movie_id")
    return _numbered(rows, [F.asc("movie_id"), F.asc("line_no")], render_line(pairs))


def report_lines(
    report: str, totals: DataFrame, movies: DataFrame, min_count: int = 5, notice: str = NO_BEST_MOVIE
) -> DataFrame:
    """(section, rank, line) of one report; single-section reports use section 'body'.

    `totals` are those of `report_totals` or the cells of `rating_cells`.
    """
    if report == "movie":
        return movie_report_lines(totals, movies, min_count, notice)
    if report == "genre":
        per_movie = merge_totals(totals, ["movie_id"])
        body = ranked_report_lines(per_movie.join(movie_genres(movies), on="movie_id"), "genre", "Genre")
    elif report in _SEGMENTS:
        body = segment_report_lines(report, totals, movies)
    elif report == "occupation":
        body = ranked_report_lines(totals, "occupation", "Occupation")
    elif report == "yearly":
        body = ranked_report_lines(totals.where("year is not null"), "year", "Year", by_mean=False)
    else:
        raise ValueError(f"unknown report {report!r}")
    return body.select(F.lit("body").alias("section"), "rank", "line")


def report_body(
    report: str,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    min_count: int = 5,
    notice: str = NO_BEST_MOVIE,
) -> DataFrame:
    """(section, rank, line) of one report."""
    return report_lines(report, report_totals(report, ratings, users, occupations), movies, min_count, notice)


def _text_lines(
    spark: SparkSession, report: str, body: DataFrame, min_count: int, headers: dict[str, str] | None
) -> DataFrame:
    """All lines of the report file with ordering keys (_part, _rank)."""
    headers = HEADERS | (headers or {})

    def single(text: str, part: int) -> DataFrame:
        return spark.range(1).select(
            F.lit(part).alias("_part"), F.lit(0).alias("_rank"), F.lit(text).alias("line")
        )

    if report == "movie":
        listing = body.where(F.col("section") == "movies").select(
            F.lit(1).alias("_part"), F.col("rank").alias("_rank"), "line"
        )
        best = body.where(F.col("section") == "best").select(
            F.lit(4).alias("_part"), F.col("rank").alias("_rank"), "line"
        )
        parts = [
            single(headers["movie"], 0),
            listing,
            single("", 2),
            single(headers["best"].format(min_count=min_count), 3),
            best,
        ]
    else:
        parts = [
            single(headers[report], 0),
            body.select(F.lit(1).alias("_part"), F.col("rank").alias("_rank"), "line"),
        ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(
    body: DataFrame, report: str, dest: str, min_count: int = 5, headers: dict[str, str] | None = None
) -> str:
    """Publish the report text as a new complete version under ``dest``; returns its path.

    ``headers`` replaces header lines of ``HEADERS`` by report name.
    """
    lines = _text_lines(body.sparkSession, report, body, min_count, headers)
    return publish_text(lines, dest, order_cols=["_part", "_rank"])


def report_job(
    report: str,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    dest: str,
    min_count: int = 5,
    notice: str = NO_BEST_MOVIE,
) -> DataFrame:
    """Compute one report, write it under ``dest``, and return its body lines.

    The body is computed once and kept in the shared checkpoint folder, so
    the text written and the lines returned are the same rows.
    """
    body = materialize(
        report_body(report, ratings, movies, users, occupations, min_count, notice), f"{report}-report-body"
    )
    write_report(body, report, dest, min_count)
    return body


def all_reports_job(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    out_dir: str,
    min_count: int = 5,
    notice: str = NO_BEST_MOVIE,
    headers: dict[str, str] | None = None,
) -> DataFrame:
    """Write the six reports into ``out_dir/<report>``, each replacing an earlier one.

    The ratings are read once, into totals that all six are made from. Every
    report is marked with a digest of those totals, the catalogue and the
    parameters. A report whose newest version has the same digest is complete
    and is kept, so a rerun after a stop writes only the missing ones, and a
    run over changed tables or parameters writes all. Returns one row per
    report with its number of body lines; a line break in a title adds none.
    """
    bodies = write_all_reports(ratings, movies, users, occupations, out_dir, min_count, notice, headers)
    counts = [(report, body.count()) for report, body in bodies.items()]
    return ratings.sparkSession.createDataFrame(counts, "report string, body_lines bigint")


def write_all_reports(
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    out_dir: str,
    min_count: int = 5,
    notice: str = NO_BEST_MOVIE,
    headers: dict[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write the six reports as `all_reports_job` does; the body (section, rank, line) of each by name."""
    spark = ratings.sparkSession
    cells = materialize(rating_cells(ratings, users, occupations), "rating-cells")
    inputs = inputs_digest([cells, movies], min_count, notice, *(HEADERS | (headers or {})).items())
    bodies = {}
    for report in REPORTS:
        dest = f"{out_dir.rstrip('/')}/{report}"
        bodies[report] = report_lines(report, cells, movies, min_count, notice)
        if version_made_from(spark, dest, inputs) is None:
            mark_version(spark, write_report(bodies[report], report, dest, min_count, headers), inputs)
    return bodies


def named_bodies(bodies: dict[str, DataFrame]) -> DataFrame:
    """(report, section, rank, line) of all given reports."""
    named = [body.select(F.lit(report).alias("report"), "section", "rank", "line") for report, body in bodies.items()]
    return reduce(DataFrame.unionByName, named)


# Plain SQL of the report bodies (DuckDB's printf rounds like the reports).
_MEAN = "printf('%.2f', {x})"

MOVIE_REPORT_JOB_SQL = f"""
WITH s AS (SELECT movie_id, avg(rating) AS a, count(*) AS n
           FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
r AS (SELECT m.movie_id, m.title, m.line_no, s.a, s.n FROM movies m JOIN s USING (movie_id)),
best AS (SELECT * FROM r WHERE n >= 5 ORDER BY a DESC, movie_id, line_no DESC LIMIT 1)
SELECT 'movies' AS section,
       CAST(row_number() OVER (ORDER BY movie_id, line_no) AS INTEGER) AS rank,
       'MovieID: ' || movie_id || ', Title: ' || coalesce(title, '') || ', Avg: '
           || {_MEAN.format(x='a')} || ', Count: ' || n AS line
FROM r
UNION ALL
SELECT 'best', 1, coalesce((SELECT 'Title: ' || coalesce(title, '') || ', Avg: '
           || {_MEAN.format(x='a')} || ', Count: ' || n FROM best), '{NO_BEST_MOVIE}')
"""

GENRE_REPORT_JOB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, genre) AS INTEGER) AS rank,
       'Genre: ' || genre || ', Avg: ' || {_MEAN.format(x='avg_rating')}
           || ', Count: ' || rating_count AS line
FROM ({R.GENRE_RATING_STATS_SQL})
"""

OCCUPATION_REPORT_JOB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, occupation) AS INTEGER) AS rank,
       'Occupation: ' || occupation || ', Avg: ' || {_MEAN.format(x='avg_rating')}
           || ', Count: ' || rating_count AS line
FROM ({R.OCCUPATION_RATING_STATS_SQL})
"""

YEARLY_REPORT_JOB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS rank,
       'Year: ' || year || ', Avg: ' || {_MEAN.format(x='avg_rating')}
           || ', Count: ' || rating_count AS line
FROM ({R.YEARLY_RATING_STATS_SQL})
"""


def _cell_sql(prefix: str) -> str:
    return (
        f"CASE WHEN {prefix}_count > 0 THEN {_MEAN.format(x=prefix + '_avg')} "
        f"|| '(' || {prefix}_count || ')' ELSE 'N/A' END"
    )


GENDER_REPORT_JOB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY movie_id, line_no) AS INTEGER) AS rank,
       'MovieID: ' || movie_id || ', Title: ' || coalesce(title, '')
           || ', F: ' || {_cell_sql('f')} || ', M: ' || {_cell_sql('m')} AS line
FROM ({R.MOVIE_RATING_BY_GENDER_SQL.replace("SELECT m.movie_id, m.title,", "SELECT m.movie_id, m.title, m.line_no,")})
"""

AGE_GROUP_REPORT_JOB_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY movie_id, line_no) AS INTEGER) AS rank,
       'MovieID: ' || movie_id || ', Title: ' || coalesce(title, '')
       {''.join(f" || ', {label}: ' || {_cell_sql(prefix)}" for label, prefix in zip(AGE_LABELS, AGE_PREFIXES))} AS line
FROM ({R.MOVIE_RATING_BY_AGE_GROUP_SQL.replace("SELECT m.movie_id, m.title,", "SELECT m.movie_id, m.title, m.line_no,")})
"""
