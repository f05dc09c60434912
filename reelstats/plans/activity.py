"""Activity over time and per entity: months, years, cohorts, sessions, shards.

All calendar parts are UTC and independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions import utc_date, utc_month, utc_month_start, utc_year
from reelstats.operators.aggregates import counted, rating_totals, spread, with_mean
from reelstats.plans.common_sql import UTC_MONTH_SQL, UTC_YEAR_SQL
from reelstats.sources.sinks import inputs_digest, resumable


def _rated_with_time(ratings: DataFrame) -> DataFrame:
    return counted(ratings).where(F.col("ts").isNotNull())


def monthly_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per UTC (year, month): count, mean, distinct raters and distinct movies."""
    rows = _rated_with_time(ratings).select(
        utc_year("ts").alias("year"), utc_month("ts").alias("month"), "user_id", "movie_id", "rating"
    )
    return rows.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("user_id").alias("distinct_users"),
        F.countDistinct("movie_id").alias("distinct_movies"),
    )


MONTHLY_RATING_STATS_SQL = f"""
SELECT {UTC_YEAR_SQL} AS year, {UTC_MONTH_SQL} AS month, count(*) AS rating_count,
       avg(rating) AS avg_rating, count(DISTINCT user_id) AS distinct_users,
       count(DISTINCT movie_id) AS distinct_movies
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def movie_yearly_stats(ratings: DataFrame) -> DataFrame:
    """Per (movie, UTC year): mean and count, any movie."""
    rows = _rated_with_time(ratings).select("movie_id", utc_year("ts").alias("year"), "rating")
    return with_mean(rating_totals(rows, ["movie_id", "year"])).select(
        "movie_id", "year", "avg_rating", "rating_count"
    )


MOVIE_YEARLY_STATS_SQL = f"""
SELECT movie_id, {UTC_YEAR_SQL} AS year, avg(rating) AS avg_rating, count(*) AS rating_count
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
"""


def movie_monthly_running_totals(ratings: DataFrame) -> DataFrame:
    """Per (movie, UTC month): the month's count and mean, and running count and mean to date.

    Totals are reduced to one row per movie and month before the running
    window, so a window partition holds one row per month of a movie.
    """
    rows = _rated_with_time(ratings).select(
        "movie_id", utc_month_start("ts").alias("month_start"), "rating"
    )
    monthly = rating_totals(rows, ["movie_id", "month_start"])
    to_date = Window.partitionBy("movie_id").orderBy("month_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_sum = F.sum("rating_sum").over(to_date)
    run_n = F.sum("rating_count").over(to_date)
    return monthly.select(
        "movie_id",
        "month_start",
        F.col("rating_count").alias("month_count"),
        (F.col("rating_sum") / F.col("rating_count")).alias("month_avg"),
        run_n.cast("bigint").alias("total_count"),
        (run_sum / run_n).alias("total_avg"),
    )


MOVIE_MONTHLY_RUNNING_TOTALS_SQL = """
WITH m AS (
    SELECT movie_id, CAST(date_trunc('month', epoch_ms(ts * 1000)) AS DATE) AS month_start,
           sum(rating) AS s, count(*) AS n
    FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT movie_id, month_start, n AS month_count, s / n AS month_avg,
       CAST(sum(n) OVER w AS BIGINT) AS total_count, sum(s) OVER w / sum(n) OVER w AS total_avg
FROM m WINDOW w AS (PARTITION BY movie_id ORDER BY month_start
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def user_cohort_activity(ratings: DataFrame) -> DataFrame:
    """Raters by UTC year of first rating, counted in each year they rated."""
    active = (
        _rated_with_time(ratings)
        .select("user_id", utc_year("ts").alias("active_year"))
        .distinct()
    )
    first = Window.partitionBy("user_id")
    with_cohort = active.withColumn("cohort_year", F.min("active_year").over(first))
    return with_cohort.groupBy("cohort_year", "active_year").agg(
        F.count(F.lit(1)).alias("active_users")
    )


USER_COHORT_ACTIVITY_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {UTC_YEAR_SQL} AS active_year
           FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT user_id, min(active_year) AS cohort_year FROM a GROUP BY user_id)
SELECT c.cohort_year, a.active_year, count(*) AS active_users
FROM a JOIN c USING (user_id) GROUP BY ALL
"""


def user_rating_stats(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Per rater: count, mean, distinct movies, first and last time, and whether listed."""
    per_user = counted(ratings).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("movie_id").alias("distinct_movies"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    listed = users.select("user_id").distinct().withColumn("_listed", F.lit(True))
    return per_user.join(listed, on="user_id", how="left").select(
        "user_id",
        "rating_count",
        "avg_rating",
        "distinct_movies",
        "first_ts",
        "last_ts",
        F.coalesce("_listed", F.lit(False)).alias("listed"),
    )


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating,
       count(DISTINCT movie_id) AS distinct_movies, min(ts) AS first_ts, max(ts) AS last_ts,
       user_id IN (SELECT user_id FROM users) AS listed
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Per (movie, score value): number of counted ratings carrying it."""
    return counted(ratings).groupBy("movie_id", "rating").agg(
        F.count(F.lit(1)).alias("rating_count")
    )


RATING_VALUE_HISTOGRAM_SQL = """
SELECT movie_id, rating, count(*) AS rating_count
FROM ratings WHERE rating IS NOT NULL GROUP BY ALL
"""


def distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie: counted ratings, exact distinct raters and the repeats between them."""
    per_movie = counted(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.countDistinct("user_id").alias("distinct_raters"),
    )
    return per_movie.withColumn(
        "repeat_ratings", F.col("rating_count") - F.col("distinct_raters")
    )


DISTINCT_RATERS_PER_MOVIE_SQL = """
SELECT movie_id, count(*) AS rating_count, count(DISTINCT user_id) AS distinct_raters,
       count(*) - count(DISTINCT user_id) AS repeat_ratings
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def shard_audit(ratings: DataFrame) -> DataFrame:
    """Per delivered shard: rows, NULLs, late rows and the time range.

    A shard covers the UTC month before the month of its ``loaded_at``; a row
    is late when its time lies before that month.
    """
    loaded_secs = F.unix_seconds(F.col("loaded_at"))
    covered_start = F.add_months(F.trunc(utc_date(loaded_secs), "month"), -1)
    covered_start_secs = F.unix_date(covered_start).cast("bigint") * 86400
    rows = ratings.select(
        "shard",
        "loaded_at",
        "rating",
        "ts",
        (F.col("ts").isNotNull() & (F.col("ts") < covered_start_secs)).alias("_late"),
    )
    return rows.groupBy("shard").agg(
        F.max("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("rating").isNull(), 1)).alias("null_ratings"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(F.col("_late"), 1)).alias("late_rows"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


SHARD_AUDIT_SQL = """
SELECT shard, max(loaded_at) AS loaded_at, count(*) AS rows,
       count(*) FILTER (WHERE rating IS NULL) AS null_ratings,
       count(*) FILTER (WHERE ts IS NULL) AS null_ts,
       count(*) FILTER (WHERE ts IS NOT NULL AND ts < epoch(
           date_trunc('month', timezone('UTC', loaded_at)) - INTERVAL 1 MONTH)) AS late_rows,
       min(ts) AS min_ts, max(ts) AS max_ts
FROM ratings GROUP BY shard
"""


def user_rating_sessions(
    ratings: DataFrame, gap: int = 1800, bucket_seconds: int = 86400, work_dir: str | None = None
) -> DataFrame:
    """Sessions per user: runs of ratings with no gap longer than ``gap`` seconds.

    A heavy rater's history is not sorted in one task. Rows are split into
    (user, day) buckets, and runs are found within each bucket. Most runs end
    more than ``gap`` away from the next bucket and are sessions as they are.
    Only the others, at most two in a bucket, are compared with their
    neighbours; they keep their movies until it is known what they belong to.

    With ``work_dir`` the marked runs and the sessions are kept there. A run
    that stopped goes on from what is complete, if ratings and gap are still
    the same.
    """
    inputs = inputs_digest([ratings], "runs", gap, bucket_seconds) if work_dir else ""
    rows = _rated_with_time(ratings).select(
        "user_id",
        "movie_id",
        "ts",
        F.floor(F.col("ts") / bucket_seconds).alias("_bucket"),
    )
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("ts")
    whole_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev_ts = F.lag("ts").over(in_bucket)
    runs = (
        spread(rows, "user_id", "_bucket", like=ratings)
        .withColumn("_first", F.when(prev_ts.isNull() | (F.col("ts") - prev_ts > gap), F.col("ts")))
        .withColumn("_last_run", F.max("_first").over(whole_bucket))
        .withColumn("_last", F.max("ts").over(whole_bucket))
        .withColumn("_start", F.max("_first").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    opens = F.col("_bucket") * bucket_seconds
    may_go_on = (F.col("_start") - gap < opens) | (
        (F.col("_start") == F.col("_last_run")) & (F.col("_last") + gap >= opens + bucket_seconds)
    )
    # One row for each run, or for each movie of a run that may go on in another bucket.
    marked = (
        runs.withColumn("_open", may_go_on)
        .groupBy("user_id", "_bucket", "_start", "_open", F.when(F.col("_open"), F.col("movie_id")).alias("_movie"))
        .agg(
            F.max("ts").alias("session_end"),
            F.count(F.lit(1)).alias("ratings"),
            F.countDistinct("movie_id").alias("distinct_movies"),
        )
    )
    if work_dir:
        marked = resumable(marked, f"{work_dir}/marked", inputs)
    whole = marked.where(~F.col("_open")).select(
        "user_id", F.col("_start").alias("session_start"), "session_end", "ratings", "distinct_movies"
    )
    parts = marked.where("_open")
    by_start = Window.partitionBy("user_id").orderBy("_start")
    prev_end = F.lag("_end").over(by_start)
    starts = (
        parts.groupBy("user_id", "_start").agg(F.max("session_end").alias("_end"))
        .withColumn("_first", F.when(prev_end.isNull() | (F.col("_start") - prev_end > gap), F.col("_start")))
        .withColumn("session_start", F.max("_first").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        .select("user_id", "_start", "session_start")
    )
    joined = parts.join(starts, on=["user_id", "_start"]).groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        F.sum("ratings").alias("ratings"),
        F.countDistinct("_movie").alias("distinct_movies"),
    )
    sessions = whole.unionByName(joined)
    return resumable(sessions, f"{work_dir}/sessions", inputs) if work_dir else sessions


USER_RATING_SESSIONS_SQL = """
WITH r AS (SELECT user_id, movie_id, ts FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT DISTINCT user_id, ts FROM r),
s AS (SELECT user_id, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > 1800
                  THEN 1 ELSE 0 END AS is_start FROM d),
n AS (SELECT user_id, ts, sum(is_start) OVER (PARTITION BY user_id ORDER BY ts
                                              ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT r.user_id, min(r.ts) AS session_start, max(r.ts) AS session_end,
       count(*) AS ratings, count(DISTINCT r.movie_id) AS distinct_movies
FROM r JOIN n USING (user_id, ts) GROUP BY r.user_id, n.sid
"""


def movie_rating_spread(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogued movie: count, mean, population standard deviation, lowest and highest score.

    Separates polarising movies (wide spread) from consensus ones. Moments
    are aggregated per movie before the join with the current catalogue.
    """
    from reelstats.operators.dimensions import latest_by_key

    per_movie = counted(ratings).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.stddev_pop("rating").alias("rating_stddev"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )
    current = latest_by_key(movies, "movie_id", columns=["title"])
    return per_movie.join(current, on="movie_id").select(
        "movie_id", "title", "rating_count", "avg_rating", "rating_stddev", "min_rating", "max_rating"
    )


MOVIE_RATING_SPREAD_SQL = """
WITH m AS (SELECT movie_id, title FROM (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) AS rn FROM movies)
    WHERE rn = 1)
SELECT r.movie_id, m.title, count(*) AS rating_count, avg(r.rating) AS avg_rating,
       stddev_pop(r.rating) AS rating_stddev, min(r.rating) AS min_rating, max(r.rating) AS max_rating
FROM ratings r JOIN m USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY r.movie_id, m.title
"""


def user_rating_drift(ratings: DataFrame) -> DataFrame:
    """Per rater: mean rating in their first and in their latest UTC year with ratings, and the change.

    Finds raters who grow harsher or kinder. Ratings are reduced to one row
    per (user, year) before the per-user pick, so a heavy rater costs one row
    per active year.
    """
    per_year = rating_totals(
        _rated_with_time(ratings).select("user_id", utc_year("ts").alias("year"), "rating"),
        ["user_id", "year"],
    ).withColumn("avg", F.col("rating_sum") / F.col("rating_count"))
    picked = per_year.groupBy("user_id").agg(
        F.min_by(F.struct("year", "avg"), "year").alias("_first"),
        F.max_by(F.struct("year", "avg"), "year").alias("_last"),
    )
    return picked.select(
        "user_id",
        F.col("_first.year").alias("first_year"),
        F.col("_first.avg").alias("first_year_avg"),
        F.col("_last.year").alias("last_year"),
        F.col("_last.avg").alias("last_year_avg"),
        (F.col("_last.avg") - F.col("_first.avg")).alias("drift"),
    )


USER_RATING_DRIFT_SQL = f"""
WITH y AS (SELECT user_id, {UTC_YEAR_SQL} AS year, avg(rating) AS a
           FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT user_id, min(year) AS first_year, arg_min(a, year) AS first_year_avg,
       max(year) AS last_year, arg_max(a, year) AS last_year_avg,
       arg_max(a, year) - arg_min(a, year) AS drift
FROM y GROUP BY user_id
"""
