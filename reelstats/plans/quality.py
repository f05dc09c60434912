"""Data-quality views of the rating table: repeats, re-ratings, current ratings, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.aggregates import counted, spread

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "shard", "loaded_at"]

# The valid scores: half steps from 0.5 to 5.0.
VALID_SCORES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]

# Checks of rating_validation, in report order.
RATING_CHECKS = ["null_rating", "off_scale", "null_ts", "unknown_user", "unknown_movie", "repeat_row"]


def repeated_rating_rows(ratings: DataFrame) -> DataFrame:
    """Row values that occur more than once (NULL equals NULL), with their number of copies."""
    return (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


REPEATED_RATING_ROWS_SQL = """
SELECT user_id, movie_id, rating, ts, shard, loaded_at, count(*) AS copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""


def _timed(ratings: DataFrame) -> DataFrame:
    return counted(ratings).where(F.col("ts").isNotNull())


def _per_time(ratings: DataFrame) -> DataFrame:
    """One row per (user, movie, ts) with the greatest score given at that time."""
    return _timed(ratings).groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated at two or more distinct times, first and latest score."""
    per_pair = _per_time(ratings).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("times"),
        F.min_by(F.struct("ts", "rating"), "ts").alias("_first"),
        F.max_by(F.struct("ts", "rating"), "ts").alias("_last"),
    )
    return per_pair.where(F.col("times") >= 2).select(
        "user_id",
        "movie_id",
        "times",
        F.col("_first.ts").alias("first_ts"),
        F.col("_first.rating").alias("first_rating"),
        F.col("_last.ts").alias("last_ts"),
        F.col("_last.rating").alias("last_rating"),
    )


RERATED_PAIRS_SQL = """
WITH t AS (SELECT user_id, movie_id, ts, max(rating) AS rating FROM ratings
           WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT user_id, movie_id, count(*) AS times,
       min(ts) AS first_ts, arg_min(rating, ts) AS first_rating,
       max(ts) AS last_ts, arg_max(rating, ts) AS last_rating
FROM t GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def latest_rating_per_user_movie(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): latest time, greatest score at that time."""
    # Plain columns in each aggregate keep both hash-based; one exchange serves the two.
    per_time = (
        spread(_timed(ratings), "user_id", "movie_id", like=ratings)
        .groupBy("user_id", "movie_id", "ts").agg(F.max("rating").alias("rating"))
    )
    return per_time.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "ts").alias("rating"), F.max("ts").alias("ts")
    )


LATEST_RATING_PER_USER_MOVIE_SQL = """
SELECT user_id, movie_id, max({'ts': ts, 'rating': rating}).rating AS rating, max(ts) AS ts
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, movie_id
"""


def current_movie_stats(ratings: DataFrame) -> DataFrame:
    """Per movie over each user's current rating: mean and number of users."""
    current = latest_rating_per_user_movie(ratings)
    return current.groupBy("movie_id").agg(
        F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count")
    )


CURRENT_MOVIE_STATS_SQL = """
WITH l AS (SELECT user_id, movie_id, max({'ts': ts, 'rating': rating}).rating AS rating
           FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, movie_id)
SELECT movie_id, avg(rating) AS avg_rating, count(*) AS rating_count FROM l GROUP BY movie_id
"""


def rating_checks(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``failed_checks``: the names of the checks it fails, in order.

    Copies of a row value are numbered within the value; all but the first
    fail 'repeat_row'. Key membership is an outer join against the distinct
    dimension ids, flagged rather than filtered, so no row is lost.
    """
    user_ids = users.select("user_id").distinct().withColumn("_user_listed", F.lit(True))
    movie_ids = movies.select("movie_id").distinct().withColumn("_movie_listed", F.lit(True))
    copy_no = F.row_number().over(
        Window.partitionBy(*[F.col(c) for c in RATING_COLUMNS]).orderBy(F.lit(1))
    )
    rows = (
        ratings.join(user_ids, on="user_id", how="left")
        .join(movie_ids, on="movie_id", how="left")
        .withColumn("_copy", copy_no)
    )
    rating = F.col("rating")
    off_scale = rating.isNotNull() & ~rating.isin(*VALID_SCORES)
    failed = F.filter(
        F.array(
            F.when(rating.isNull(), F.lit("null_rating")),
            F.when(off_scale, F.lit("off_scale")),
            F.when(F.col("ts").isNull(), F.lit("null_ts")),
            F.when(F.col("_user_listed").isNull(), F.lit("unknown_user")),
            F.when(F.col("_movie_listed").isNull(), F.lit("unknown_movie")),
            F.when(F.col("_copy") > 1, F.lit("repeat_row")),
        ),
        lambda x: x.isNotNull(),
    )
    return rows.select(*RATING_COLUMNS, failed.alias("failed_checks"))


def check_counts(checked: DataFrame) -> DataFrame:
    """Exactly one row per check with its number of failing rows (0 when none fail)."""
    counts = checked.select(
        *[
            F.count(F.when(F.array_contains("failed_checks", name), 1)).alias(name)
            for name in RATING_CHECKS
        ]
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name in RATING_CHECKS)
    return counts.selectExpr(
        f"stack({len(RATING_CHECKS)}, {stacked}) AS (check_name, failing_rows)"
    )


def rating_validation(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Six check counts over all ratings rows (without writing the quarantine)."""
    return check_counts(rating_checks(ratings, users, movies))


RATING_VALIDATION_SQL = """
WITH t AS (
    SELECT r.*,
        row_number() OVER (PARTITION BY user_id, movie_id, rating, ts, shard, loaded_at) AS copy_no
    FROM ratings r)
SELECT * FROM (
    SELECT 'null_rating' AS check_name, count(*) FILTER (WHERE rating IS NULL) AS failing_rows FROM t
    UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL
        AND rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM t
    UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM t
    UNION ALL SELECT 'unknown_user', count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM users)) FROM t
    UNION ALL SELECT 'unknown_movie', count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) FROM t
    UNION ALL SELECT 'repeat_row', count(*) FILTER (WHERE copy_no > 1) FROM t)
"""
