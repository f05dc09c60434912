"""Structured Streaming jobs over the rating stream.

The caller supplies the stream, typically::

    spark.readStream.schema(RATINGS_SCHEMA).option("maxFilesPerTrigger", n).parquet(landing)

where each delivered shard lands as files in arrival (``loaded_at``) order.
Every job keeps its progress and operator state in a checkpoint folder
(which must be on storage all executors share), so a restarted query
resumes where it stopped.

Sinks:

* keyed aggregates are upserted into a versioned Parquet table by
  ``foreachBatch``. Each micro-batch writes version ``<batch id>`` from the
  previous version plus the batch's updated keys; a replayed batch finds its
  version already committed and skips, so every batch applies exactly once;
* window totals are kept the same way, and each window is emitted once, when
  arrivals pass its deadline;
* the de-duplicated ratings only grow: each micro-batch appends a version with
  the row values that no earlier version has. What was written is the durable
  record of the rows seen, so no task holds them in memory;
* enriched ratings append to a Parquet file sink, which is exactly-once with
  its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelstats.functions import utc_year
from reelstats.operators.dimensions import latest_movies, movie_genres
from reelstats.plans.dimensions import enrich_ratings, rater_profiles
from reelstats.sources.sinks import list_children, path_exists

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "shard", "loaded_at"]
_VERSION = "v="


# ---------------------------------------------------------------- stream plans


def movie_stats_stream(stream: DataFrame) -> DataFrame:
    """Running count and mean per movie over counted ratings."""
    return (
        stream.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
    )


def yearly_stats_stream(stream: DataFrame) -> DataFrame:
    """Running count and mean per UTC year of ts over counted, timed ratings."""
    return (
        stream.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())
        .groupBy(utc_year("ts").alias("year"))
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
    )


def genre_stats_stream(stream: DataFrame, movies: DataFrame) -> DataFrame:
    """Running count and mean per genre; each rating once per genre element (static catalogue)."""
    genres = movie_genres(movies).select("movie_id", "genre")
    return (
        stream.where(F.col("rating").isNotNull())
        .select("movie_id", "rating")
        .join(genres, on="movie_id")
        .groupBy("genre")
        .agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count"))
    )


def enriched_stream(
    stream: DataFrame, users: DataFrame, occupations: DataFrame, movies: DataFrame
) -> DataFrame:
    """Stream-static enrichment with the current dimensions (same rules as the batch job)."""
    return enrich_ratings(
        stream.select("user_id", "movie_id", "rating", "ts"),
        rater_profiles(users, occupations),
        latest_movies(movies),
    )


DAY = 86400


def _timed(stream: DataFrame) -> DataFrame:
    return stream.where(F.col("rating").isNotNull() & F.col("ts").isNotNull())


def daily_window_totals(rows: DataFrame, before: int = 0, lateness_days: int = 35) -> DataFrame:
    """Per UTC day of ts: on-time count and rating sum, late rows, and the window's deadline.

    A row is on time when it arrives before its window's end + lateness; rows
    that arrive out of order are taken to arrive at ``before``, the latest
    arrival of earlier batches.
    """
    start = F.floor(F.col("ts") / DAY) * DAY
    arrived = F.greatest(F.unix_seconds("loaded_at"), F.lit(before))
    rows = _timed(rows).select(start.alias("window_start_s"), "rating", arrived.alias("_arrived"))
    rows = rows.withColumn("deadline", F.col("window_start_s") + (1 + lateness_days) * DAY)
    on_time = F.col("_arrived") < F.col("deadline")
    return rows.groupBy("window_start_s", "deadline").agg(
        F.count(F.when(on_time, 1)).alias("rating_count"),
        F.coalesce(F.sum(F.when(on_time, F.col("rating"))), F.lit(0.0)).alias("rating_sum"),
        F.count(F.when(~on_time, 1)).alias("late_rows"),
    )


def daily_windows_result(emitted: DataFrame) -> DataFrame:
    """One row per day from the emitted totals: the window's own, and late rows that followed it."""
    count = F.sum("rating_count")
    return emitted.groupBy("window_start_s").agg(
        count.cast("bigint").alias("rating_count"),
        F.when(count > 0, F.sum("rating_sum") / count).alias("avg_rating"),
        F.sum("late_rows").cast("bigint").alias("late_rows"),
    ).select(
        F.timestamp_seconds("window_start_s").alias("window_start"),
        F.timestamp_seconds(F.col("window_start_s") + DAY).alias("window_end"),
        "rating_count",
        "avg_rating",
        "late_rows",
    )


def weekly_movie_totals(
    rows: DataFrame, before: int = 0, lateness_days: int = 35, window_days: int = 7
) -> DataFrame:
    """Per (7-day window sliding by a day, movie): rows counted within the lateness, in parts to add up.

    Each rating belongs to the ``window_days`` windows starting on the UTC
    midnights of its day and the days before. Ratings are counted per movie,
    day and arrival first, and only those counts are copied to the windows. They
    are left apart, as :func:`window_batches` adds them to earlier ones anyway.
    """
    arrived = F.greatest(F.unix_seconds("loaded_at"), F.lit(before))
    day = (F.floor(F.col("ts") / DAY) * DAY).alias("_day")
    counts = _timed(rows).groupBy("movie_id", day, arrived.alias("_arrived")).count()
    first = F.col("_day") - (window_days - 1) * DAY
    return (
        counts.withColumn("window_start_s", F.explode(F.sequence(first, F.col("_day"), F.lit(DAY))))
        .withColumn("deadline", F.col("window_start_s") + (window_days + lateness_days) * DAY)
        .where("_arrived < deadline")
        .select("window_start_s", "deadline", "movie_id", F.col("count").alias("rating_count"))
    )


def top_of_closed(k: int = 10):
    """Keep the ``k`` most rated movies of windows that close, and all of those still open."""
    order = Window.partitionBy("window_start_s").orderBy(F.desc("rating_count"), F.asc("movie_id"))

    def keep(totals: DataFrame) -> DataFrame:
        ranked = totals.withColumn("rank", F.row_number().over(order))
        return ranked.where(f"not closed or rank <= {k}")

    return keep


def weekly_trending_result(emitted: DataFrame) -> DataFrame:
    """(window_start, rank, movie_id, rating_count) of the emitted windows."""
    return emitted.select(
        F.timestamp_seconds("window_start_s").alias("window_start"),
        "rank",
        "movie_id",
        F.col("rating_count").cast("bigint").alias("rating_count"),
    )


# ---------------------------------------------------------------- sinks


def _batch_of(version: str) -> int:
    return int(version[len(_VERSION):].split(".", 1)[0])


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed versions ``v=<batch id>.<attempt>`` of an upserted table, in batch order."""
    names = [n for n in list_children(spark, table_dir) if n.startswith(_VERSION)]
    done = [n for n in names if path_exists(spark, f"{table_dir}/{n}/_SUCCESS")]
    return sorted(done, key=_batch_of)


def read_upserted(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The current state of a table maintained by :func:`upsert_batches`."""
    versions = committed_versions(spark, table_dir.rstrip("/"))
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{versions[-1]}") if versions else None


def upsert_batches(table_dir: str, keys: list[str]):
    """A ``foreachBatch`` function merging each micro-batch's rows into the table by key."""
    base = table_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_versions(spark, base)
        if any(_batch_of(v) == batch_id for v in versions):
            return  # this batch was applied before a restart
        previous = [v for v in versions if _batch_of(v) < batch_id]
        merged = batch
        if previous:
            old = spark.read.parquet(f"{base}/{previous[-1]}")
            merged = old.join(batch.select(*keys), on=keys, how="left_anti").unionByName(batch)
        # A fresh folder per attempt: an interrupted attempt is never reused.
        target = f"{base}/{_VERSION}{batch_id}.{uuid.uuid4().hex[:8]}"
        merged.write.mode("errorifexists").parquet(target)

    return apply


def run_upsert(
    agg: DataFrame,
    keys: list[str],
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a streaming aggregate in update mode, upserting into ``table_dir``."""
    writer = (
        agg.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert_batches(table_dir, keys))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_append(
    rows: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start an append-only Parquet sink for a row stream."""
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- distinct rows


def distinct_batches(table_dir: str):
    """A ``foreachBatch`` function appending each row value once (NULL equals NULL).

    A value can only have been seen with the same ``loaded_at``. So of the
    rows written before, only those that arrived in the time span of the batch
    are compared; when shards come in order, Parquet skips nearly all others.
    """
    base = table_dir.rstrip("/")

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_versions(spark, base)
        if any(_batch_of(v) == batch_id for v in versions):
            return  # this batch was applied before a restart
        rows = batch.select(*RATING_COLUMNS).distinct()
        if versions:
            micros = F.unix_micros("loaded_at")
            first, last = (F.timestamp_micros(F.lit(t).cast("long")) for t in batch.agg(F.min(micros), F.max(micros)).first())
            span = F.col("loaded_at").isNull() | F.col("loaded_at").between(first, last)
            seen = spark.read.parquet(*[f"{base}/{v}" for v in versions]).where(span).alias("seen")
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in RATING_COLUMNS]
            rows = rows.alias("new").join(seen, on=same, how="left_anti")
        rows.write.mode("errorifexists").parquet(f"{base}/{_VERSION}{batch_id}.{uuid.uuid4().hex[:8]}")

    return apply


def run_distinct(
    stream: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start a query that passes the ratings on without exact repeats (see :func:`distinct_batches`)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(distinct_batches(table_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_distinct(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows passed on so far."""
    base = table_dir.rstrip("/")
    return spark.read.parquet(*[f"{base}/{v}" for v in committed_versions(spark, base)])


# ---------------------------------------------------------------- windows emitted once


def window_batches(work_dir: str, totals, keep=None):
    """A ``foreachBatch`` function that keeps window totals and emits each window once.

    ``totals(rows, before)`` sums a batch per window, if need be in parts; its
    result has window_start_s, deadline, perhaps movie_id, and sums. A version holds the
    sums of the windows still open and those that close with its batch, when
    an arrival reaches their deadline. Its name ends in the latest arrival so
    far. One write commits all of it, and only sums are carried over.
    """
    base = work_dir.rstrip("/")
    keys = {"window_start_s", "deadline", "movie_id"}

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions = committed_versions(spark, base)
        if any(_batch_of(v) == batch_id for v in versions):
            return  # this batch was applied before a restart
        earlier = [v for v in versions if _batch_of(v) < batch_id]
        before = int(earlier[-1].rsplit(".", 1)[1]) if earlier else 0
        arrived = max(before, batch.agg(F.max(F.unix_seconds("loaded_at"))).first()[0] or 0)
        rows = totals(batch, before)
        if earlier:
            still_open = spark.read.parquet(f"{base}/{earlier[-1]}").where("not closed")
            rows = rows.unionByName(still_open.select(rows.columns))
        own_keys = [c for c in rows.columns if c in keys]
        sums = [F.sum(c).alias(c) for c in rows.columns if c not in keys]
        rows = rows.groupBy(*own_keys).agg(*sums).withColumn("closed", F.col("deadline") <= arrived)
        target = f"{base}/{_VERSION}{batch_id}.{uuid.uuid4().hex[:8]}.{arrived}"
        (keep(rows) if keep else rows).write.mode("errorifexists").parquet(target)

    return apply


def run_windows(
    stream: DataFrame, work_dir: str, checkpoint: str, totals, keep=None, available_now: bool = True
) -> StreamingQuery:
    """Start a query that emits each window of the stream once (see :func:`window_batches`)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        window_batches(work_dir, totals, keep)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_windows(spark: SparkSession, work_dir: str) -> DataFrame:
    """All rows emitted so far."""
    base = work_dir.rstrip("/")
    versions = [f"{base}/{v}" for v in committed_versions(spark, base)]
    return spark.read.parquet(*versions).where("closed")
