"""Mean rating and rating count per movie, genre, rater segment and year.

These are the six core analyses and the best-movie pick. Each is a lazy plan:

* ratings are filtered to counted rows (non-NULL score) in the scan;
* totals are aggregated at the finest grain the answer needs *before* any
  join, so hot movies and heavy raters collapse in the map-side partial
  aggregate and joins see one row per group, not per rating;
* dimensions are made unique (last line wins) and joined by key; Spark
  broadcasts them when small and sort-merge joins them otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import (
    AGE_LABELS,
    AGE_PREFIXES,
    SHOWN_GENDERS,
    UNKNOWN,
    age_group,
    gender_segment,
    utc_year,
)
from reelstats.operators.aggregates import (
    counted,
    filter_min_count,
    merge_totals,
    pivot_fixed_segments,
    rating_totals,
    with_mean,
)
from reelstats.operators.dimensions import (
    latest_users,
    lookup_with_default,
    movie_genres,
    user_occupation,
)
from reelstats.operators.ordering import sort_by_key, sort_by_mean_desc
from reelstats.plans.common_sql import (
    LATEST_MOVIES_CTE,
    LATEST_OCCUPATIONS_CTE,
    LATEST_USERS_CTE,
    MOVIE_GENRES_CTE,
    USER_OCCUPATION_CTE,
    AGE_GROUP_SQL,
    UTC_YEAR_SQL,
    with_ctes,
)

# ---------------------------------------------------------------- per movie


def movie_totals(ratings: DataFrame) -> DataFrame:
    """(movie_id, rating_sum, rating_count) over counted ratings."""
    return rating_totals(counted(ratings).select("movie_id", "rating"), ["movie_id"])


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean and count for every rated, catalogued movie, one row per catalogue line.

    A movie listed twice in the catalogue gives two rows with the same figures.
    """
    stats = with_mean(movie_totals(ratings))
    return movies.select("movie_id", "title").join(stats, on="movie_id", how="inner").select(
        "movie_id", "title", "avg_rating", "rating_count"
    )


MOVIE_RATING_STATS_SQL = """
SELECT m.movie_id, m.title, s.avg_rating, s.rating_count
FROM movies m JOIN (
    SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s USING (movie_id)
"""


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_count: int = 5) -> DataFrame:
    """The catalogue row with the best unrounded mean among counts >= ``min_count``.

    Ties go to the lower movie_id, then to the later catalogue line. Zero rows
    when nothing qualifies. Planned as a bounded top-1 per task, no global sort.
    """
    stats = filter_min_count(with_mean(movie_totals(ratings)), min_count)
    rows = movies.select("movie_id", "title", "line_no").join(stats, on="movie_id")
    return (
        rows.orderBy(F.desc("avg_rating"), F.asc("movie_id"), F.desc("line_no"))
        .limit(1)
        .select("movie_id", "title", "avg_rating", "rating_count")
    )


TOP_RATED_MOVIE_SQL = """
SELECT m.movie_id, m.title, s.avg_rating, s.rating_count
FROM movies m JOIN (
    SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count
    FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s USING (movie_id)
WHERE s.rating_count >= 5
ORDER BY s.avg_rating DESC, m.movie_id ASC, m.line_no DESC
LIMIT 1
"""

# ---------------------------------------------------------------- per genre


def genre_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(genre, rating_sum, rating_count): each rating once per genre element of its movie.

    Totals per movie are joined to the exploded current genre lists, so the
    fan-out multiplies movies, not ratings.
    """
    per_movie = movie_totals(ratings)
    fan_out = per_movie.join(movie_genres(movies).select("movie_id", "genre"), on="movie_id")
    return merge_totals(fan_out, ["genre"])


def genre_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean (over ratings, not movie means) and count per genre, best first."""
    stats = with_mean(genre_totals(ratings, movies)).select("genre", "avg_rating", "rating_count")
    return sort_by_mean_desc(stats, "genre")


GENRE_RATING_STATS_SQL = with_ctes(LATEST_MOVIES_CTE, MOVIE_GENRES_CTE) + """
SELECT g.genre, avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r JOIN movie_genres g USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY g.genre
ORDER BY avg_rating DESC, genre
"""

# ---------------------------------------------------------------- cross-tabs


def user_gender_segments(users: DataFrame) -> DataFrame:
    """(user_id, segment): 'F' / 'M' for the current line's exact gender, else NULL."""
    return latest_users(users, ["gender"]).select("user_id", gender_segment("gender").alias("segment"))


def user_age_segments(users: DataFrame) -> DataFrame:
    """(user_id, segment): the current line's age group, NULL for NULL age.

    Binning happens on the dimension, once per user, before the join.
    """
    return latest_users(users, ["age"]).select("user_id", age_group("age").alias("segment"))


def segment_crosstab(
    ratings: DataFrame,
    movies: DataFrame,
    segments: DataFrame,
    values: list[str],
    prefixes: list[str],
) -> DataFrame:
    tagged = (
        counted(ratings)
        .select("user_id", "movie_id", "rating")
        .join(segments, on="user_id", how="left")
    )
    cells = pivot_fixed_segments(tagged, ["movie_id"], "segment", values, prefixes, raw=True)
    return movies.join(cells, on="movie_id", how="inner")


def movie_rating_by_gender(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue row of a rated movie: mean and count by female and by male raters."""
    out = segment_crosstab(
        ratings, movies.select("movie_id", "title"), user_gender_segments(users), SHOWN_GENDERS, ["f", "m"]
    )
    return out.select("movie_id", "title", "f_avg", "f_count", "m_avg", "m_count")


MOVIE_RATING_BY_GENDER_SQL = with_ctes(LATEST_USERS_CTE) + """,
tagged AS (
    SELECT r.movie_id, r.rating,
           CASE WHEN u.gender IN ('F', 'M') THEN u.gender END AS seg
    FROM ratings r LEFT JOIN latest_users u USING (user_id)
    WHERE r.rating IS NOT NULL),
cells AS (
    SELECT movie_id,
        avg(rating) FILTER (WHERE seg = 'F') AS f_avg,
        count(rating) FILTER (WHERE seg = 'F') AS f_count,
        avg(rating) FILTER (WHERE seg = 'M') AS m_avg,
        count(rating) FILTER (WHERE seg = 'M') AS m_count
    FROM tagged GROUP BY movie_id)
SELECT m.movie_id, m.title, c.f_avg, c.f_count, c.m_avg, c.m_count
FROM movies m JOIN cells c USING (movie_id)
"""


def movie_rating_by_age_group(
    ratings: DataFrame, users: DataFrame, movies: DataFrame
) -> DataFrame:
    """Per catalogue row of a rated movie: mean and count in each of six age groups."""
    out = segment_crosstab(
        ratings, movies.select("movie_id", "title"), user_age_segments(users), AGE_LABELS, AGE_PREFIXES
    )
    cols = ["movie_id", "title"]
    for p in AGE_PREFIXES:
        cols += [f"{p}_avg", f"{p}_count"]
    return out.select(*cols)


def _age_cells_sql() -> str:
    parts = []
    for label, prefix in zip(AGE_LABELS, AGE_PREFIXES):
        parts.append(f"avg(rating) FILTER (WHERE seg = '{label}') AS {prefix}_avg")
        parts.append(f"count(rating) FILTER (WHERE seg = '{label}') AS {prefix}_count")
    return ",\n        ".join(parts)


MOVIE_RATING_BY_AGE_GROUP_SQL = (
    with_ctes(LATEST_USERS_CTE)
    + f""",
tagged AS (
    SELECT r.movie_id, r.rating, {AGE_GROUP_SQL} AS seg
    FROM ratings r LEFT JOIN latest_users u USING (user_id)
    WHERE r.rating IS NOT NULL),
cells AS (
    SELECT movie_id,
        {_age_cells_sql()}
    FROM tagged GROUP BY movie_id)
SELECT m.movie_id, m.title, c.* EXCLUDE (movie_id)
FROM movies m JOIN cells c USING (movie_id)
"""
)

# ---------------------------------------------------------------- per occupation


def occupation_totals(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Totals per occupation name, plus optional rating-side key columns.

    Ratings are first reduced to one row per user (and key), then resolved
    rating -> user -> occupation; unknown users and NULL or unlisted
    occupation ids fall under 'Unknown'.
    """
    keys = list(keys or [])
    per_user = rating_totals(counted(ratings), ["user_id", *keys])
    occ = user_occupation(users, occupations)
    resolved = lookup_with_default(per_user, occ, "user_id", ["occupation"], UNKNOWN)
    return merge_totals(resolved, ["occupation", *keys])


def occupation_rating_stats(
    ratings: DataFrame, users: DataFrame, occupations: DataFrame
) -> DataFrame:
    """Mean and count per occupation name of the rater, best first."""
    stats = with_mean(occupation_totals(ratings, users, occupations))
    return sort_by_mean_desc(stats.select("occupation", "avg_rating", "rating_count"), "occupation")


OCCUPATION_RATING_STATS_SQL = with_ctes(
    LATEST_USERS_CTE, LATEST_OCCUPATIONS_CTE, USER_OCCUPATION_CTE
) + """
SELECT coalesce(uo.occupation, 'Unknown') AS occupation,
       avg(r.rating) AS avg_rating, count(*) AS rating_count
FROM ratings r LEFT JOIN user_occupation uo USING (user_id)
WHERE r.rating IS NOT NULL
GROUP BY 1
ORDER BY avg_rating DESC, occupation
"""

# ---------------------------------------------------------------- per year


def yearly_totals(ratings: DataFrame) -> DataFrame:
    """(year, avg_rating, rating_count) per UTC year of counted, timed ratings; unordered."""
    rows = counted(ratings).where(F.col("ts").isNotNull())
    out = with_mean(rating_totals(rows.select(utc_year("ts").alias("year"), "rating"), ["year"]))
    return out.select("year", "avg_rating", "rating_count")


def yearly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Mean and count per UTC calendar year of the rating time, oldest first."""
    return sort_by_key(yearly_totals(ratings), "year")


YEARLY_RATING_STATS_SQL = f"""
SELECT {UTC_YEAR_SQL} AS year, avg(rating) AS avg_rating, count(*) AS rating_count
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
