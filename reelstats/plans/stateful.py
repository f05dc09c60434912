"""Restartable, idempotent table maintenance: shard store, per-movie totals, user upserts.

All three keep their state as files under a folder they are given and never
delete anything: every write goes to a new folder, and a small ledger entry
written *after* the data commits it. Readers only see committed data, so a
run stopped at any point leaves the previous state intact, and the next run
redoes exactly the uncommitted work.

Batch ids are ``b<epoch millis>-<random>``: they sort in commit order.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.dimensions import latest_by_key
from reelstats.plans.quality import check_counts, rating_checks
from reelstats.sources import raw_lines as RL
from reelstats.sources.sinks import (
    list_children,
    path_exists,
    publish_parquet,
    read_current_parquet,
)

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "shard", "loaded_at"]


def _batch_id() -> str:
    return f"b{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def _committed(spark: SparkSession, ledger_dir: str) -> list[str]:
    """Ledger entry folders that carry Spark's success marker, oldest first."""
    names = [n for n in list_children(spark, ledger_dir) if n.startswith("batch=")]
    return [
        f"{ledger_dir}/{n}" for n in names if path_exists(spark, f"{ledger_dir}/{n}/_SUCCESS")
    ]


def _pending_shards(ratings: DataFrame, done: DataFrame | None) -> list[tuple[str, object]]:
    """(shard, loaded_at) not yet processed, in loaded_at order.

    Where `done` says when its shards were loaded, one loaded again later is due again. The list has
    one entry per delivered shard file (metadata, not rows).
    """
    shards = ratings.groupBy("shard").agg(F.max("loaded_at").alias("loaded_at"))
    if done is not None:
        known = done.withColumnRenamed("shard", "known")
        stored = F.col("shard") == F.col("known")
        if "loaded_at" in done.columns:
            known = known.withColumnRenamed("loaded_at", "known_at")
            stored &= F.col("loaded_at").isNull() | (F.col("loaded_at") <= F.col("known_at"))
        shards = shards.join(known, on=stored, how="left_anti")
    return [(r.shard, r.loaded_at) for r in shards.orderBy("loaded_at", "shard").collect()]


def _chunks(items: list, size: int | None) -> list[list]:
    if not items:
        return []
    size = size or len(items)
    return [items[i : i + size] for i in range(0, len(items), size)]


# ---------------------------------------------------------------- shard store


def read_store_ledger(spark: SparkSession, store_dir: str) -> DataFrame | None:
    entries = _committed(spark, f"{store_dir.rstrip('/')}/ledger")
    return spark.read.parquet(*entries) if entries else None


def current_store(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The stored ratings: for each shard, its copy from the latest committed batch."""
    ledger = read_store_ledger(spark, store_dir)
    if ledger is None:
        return None
    # One row per shard: the metadata of the store, not its data.
    latest = latest_by_key(ledger, "shard", order_col="batch", columns=["batch"]).collect()
    return _read_shards(spark, store_dir, latest)


def _read_shards(spark: SparkSession, store_dir: str, latest) -> DataFrame:
    base = store_dir.rstrip("/")
    paths = [f"{base}/batches/{r.batch}/shard={r.shard}" for r in latest]
    frames = None
    for batch in sorted({r.batch for r in latest}):
        mine = [p for p, r in zip(paths, latest) if r.batch == batch]
        df = spark.read.option("basePath", f"{base}/batches/{batch}").parquet(*mine)
        frames = df if frames is None else frames.unionByName(df)
    return frames.select(*RATING_COLUMNS)


def ingest_rating_shards(
    ratings: DataFrame,
    store_dir: str,
    shards_per_batch: int | None = None,
    reload: list[str] | None = None,
) -> DataFrame:
    """Load shards not yet in the store, or loaded again since (plus ``reload``), oldest first.

    All go in one pass over the ratings, or ``shards_per_batch`` at a time.

    Each batch writes its shards partitioned by shard into a new folder, then
    commits a ledger entry with each shard's row counts. A reloaded shard's
    newer copy replaces the older one in :func:`current_store`. Returns one
    row per stored shard: shard, loaded_at, rows, rated_rows.
    """
    spark = ratings.sparkSession
    base = store_dir.rstrip("/")
    done = read_store_ledger(spark, base)
    if done is not None and reload:
        done = done.where(~F.col("shard").isin(*reload))
    for chunk in _chunks(_pending_shards(ratings, done), shards_per_batch):
        names = [s for s, _ in chunk]
        batch = _batch_id()
        part = ratings.where(F.col("shard").isin(*names)).select(*RATING_COLUMNS)
        part.write.mode("errorifexists").partitionBy("shard").parquet(f"{base}/batches/{batch}")
        written = spark.read.parquet(f"{base}/batches/{batch}")
        counts = written.groupBy("shard").agg(
            F.max("loaded_at").alias("loaded_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count("rating").alias("rated_rows"),
        )
        counts.withColumn("batch", F.lit(batch)).write.mode("errorifexists").parquet(
            f"{base}/ledger/batch={batch}"
        )
    ledger = read_store_ledger(spark, base)
    if ledger is None:
        return spark.createDataFrame([], "shard string, loaded_at timestamp, rows bigint, rated_rows bigint")
    return latest_by_key(ledger, "shard", order_col="batch", columns=["loaded_at", "rows", "rated_rows"])


# ---------------------------------------------------------------- per-movie totals


def _state_versions(spark: SparkSession, table_dir: str) -> list[str]:
    return _committed(spark, f"{table_dir.rstrip('/')}/applied")


def movie_stats_merge(
    ratings: DataFrame, table_dir: str, shards_per_batch: int | None = None
) -> DataFrame:
    """Keep per-movie rating_sum, rating_count and last_loaded_at, upserted shard batch by batch.

    A batch's counted ratings are totalled per movie in one pass and merged
    into the previous state with a full outer join; the new state is written
    as a new version, then the batch's shard names are committed. Shards
    already committed are skipped, so a rerun or restart adds each shard
    exactly once, and the result equals totals over all shards.
    """
    spark = ratings.sparkSession
    base = table_dir.rstrip("/")
    applied = _state_versions(spark, base)
    done = spark.read.parquet(*applied) if applied else None
    state_path = None
    if applied:
        state_path = f"{base}/state/{applied[-1].rsplit('batch=', 1)[1]}"
    for chunk in _chunks(_pending_shards(ratings, done), shards_per_batch):
        names = [s for s, _ in chunk]
        batch = _batch_id()
        delta = (
            ratings.where(F.col("shard").isin(*names) & F.col("rating").isNotNull())
            .groupBy("movie_id")
            .agg(
                F.sum("rating").alias("d_sum"),
                F.count(F.lit(1)).alias("d_count"),
                F.max("loaded_at").alias("d_loaded"),
            )
        )
        if state_path is None:
            merged = delta.select(
                "movie_id",
                F.col("d_sum").alias("rating_sum"),
                F.col("d_count").alias("rating_count"),
                F.col("d_loaded").alias("last_loaded_at"),
            )
        else:
            old = spark.read.parquet(state_path)
            merged = old.join(delta, on="movie_id", how="full").select(
                "movie_id",
                (F.coalesce("rating_sum", F.lit(0.0)) + F.coalesce("d_sum", F.lit(0.0))).alias(
                    "rating_sum"
                ),
                (F.coalesce("rating_count", F.lit(0)) + F.coalesce("d_count", F.lit(0))).alias(
                    "rating_count"
                ),
                F.greatest("last_loaded_at", "d_loaded").alias("last_loaded_at"),
            )
        state_path = f"{base}/state/{batch}"
        merged.write.mode("errorifexists").parquet(state_path)
        spark.createDataFrame([(s,) for s in names], "shard string").write.mode(
            "errorifexists"
        ).parquet(f"{base}/applied/batch={batch}")
    if state_path is None:
        return spark.createDataFrame(
            [], "movie_id bigint, rating_sum double, rating_count bigint, avg_rating double, last_loaded_at timestamp"
        )
    state = spark.read.parquet(state_path)
    return state.select(
        "movie_id",
        "rating_sum",
        F.col("rating_count").cast("bigint").alias("rating_count"),
        (F.col("rating_sum") / F.col("rating_count")).alias("avg_rating"),
        "last_loaded_at",
    )


# ---------------------------------------------------------------- user upsert


_USER_COLUMNS = ["user_id", "gender", "age", "occupation_id", "zip_code"]


def merge_user_lines(
    users: DataFrame, new_lines: DataFrame, stored: DataFrame | None = None
) -> DataFrame:
    """Newest line per user_id across old rows, newly delivered good lines and a stored table.

    Old rows order by line_no; every delivered line is newer than every old
    one, and delivered lines order by (file, line_no), whichever run merged
    them. That place is kept with each row, so the result can be merged again.
    """

    def placed(rows: DataFrame, tier: int, file, source: str) -> DataFrame:
        place = F.struct(F.lit(tier).alias("tier"), file.alias("file"), F.col("line_no"))
        return rows.select(*_USER_COLUMNS, place.alias("place"), F.lit(source).alias("source"))

    lines = placed(users, 0, F.lit(""), "old").unionByName(
        placed(new_lines, 1, F.col("file"), "new")
    )
    if stored is not None:
        lines = lines.unionByName(stored.where("source = 'new'"))
    columns = [*_USER_COLUMNS[1:], "source", "place"]
    return latest_by_key(
        lines.withColumn("_order", F.col("place")), "user_id", order_col="_order", columns=columns
    )


def user_dimension_upsert(users: DataFrame, raw: DataFrame, table_dir: str) -> DataFrame:
    """Merge good lines of delivered ``users.txt`` files into the user dimension.

    The table under ``table_dir`` holds what earlier deliveries brought; the
    new lines are merged into it and the result is published as its new
    version. Merging the same delivery again changes nothing.
    """
    spark = users.sparkSession
    new_lines = RL.good_rows(RL.parse_user_lines(raw), "users")
    dest = f"{table_dir.rstrip('/')}/users"
    merged = merge_user_lines(users, new_lines, read_current_parquet(spark, dest))
    return spark.read.parquet(publish_parquet(merged, dest)).select(*_USER_COLUMNS, "source")


# ---------------------------------------------------------------- validation


def rating_validation_job(
    ratings: DataFrame, users: DataFrame, movies: DataFrame, out_dir: str
) -> DataFrame:
    """Write failing rows (with their failed checks) and passing rows; return check counts.

    The checks run once: the flagged rows are written, and both outputs and
    the counts are read from what was written.
    """
    spark = ratings.sparkSession
    base = out_dir.rstrip("/")
    flagged_path = publish_parquet(rating_checks(ratings, users, movies), f"{base}/flagged")
    flagged = spark.read.parquet(flagged_path)
    publish_parquet(flagged.where(F.size("failed_checks") > 0), f"{base}/quarantine")
    publish_parquet(
        flagged.where(F.size("failed_checks") == 0).drop("failed_checks"), f"{base}/clean"
    )
    return check_counts(flagged)


# Plain SQL: the shard store's counts, the merged totals and the merged users
# equal these results over the whole tables.
INGEST_RATING_SHARDS_SQL = """
SELECT shard, max(loaded_at) AS loaded_at, count(*) AS rows, count(rating) AS rated_rows
FROM ratings GROUP BY shard
"""

MOVIE_STATS_MERGE_SQL = """
SELECT movie_id, sum(rating) AS rating_sum, count(*) AS rating_count,
       sum(rating) / count(*) AS avg_rating, max(loaded_at) AS last_loaded_at
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""

USER_DIMENSION_UPSERT_SQL = r"""
WITH old AS (SELECT user_id, gender, age, occupation_id, zip_code, 0 AS k, '' AS f, line_no, 'old' AS source FROM users),
l AS (SELECT file, line_no, regexp_replace(line, '\r$', '') AS t FROM raw_lines
      WHERE regexp_extract(file, '[^/]*$') = 'users.txt'),
p AS (SELECT file, line_no, string_split(t, ',') AS x FROM l WHERE t <> ''),
new AS (SELECT TRY_CAST(trim(x[1], ' ') AS BIGINT) AS user_id, x[2] AS gender,
               TRY_CAST(nullif(trim(x[3], ' '), '') AS INTEGER) AS age,
               TRY_CAST(nullif(trim(x[4], ' '), '') AS INTEGER) AS occupation_id, x[5] AS zip_code,
               1 AS k, file AS f, line_no, 'new' AS source
        FROM p WHERE len(x) = 5 AND regexp_full_match(trim(x[1], ' '), '[+-]?[0-9]+')
          AND (trim(x[3], ' ') = '' OR regexp_full_match(trim(x[3], ' '), '[+-]?[0-9]+'))
          AND (trim(x[4], ' ') = '' OR regexp_full_match(trim(x[4], ' '), '[+-]?[0-9]+'))),
a AS (SELECT * FROM old UNION ALL SELECT * FROM new)
SELECT user_id, gender, age, occupation_id, zip_code, source FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY k DESC, f DESC, line_no DESC) AS rn FROM a)
WHERE rn = 1
"""
