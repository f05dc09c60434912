"""Restartable table maintenance: shard store, per-movie merge, user upsert, validation."""

import datetime
import os

from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.plans import quality, stateful
from reelstats.sources.sinks import read_current_parquet
from reelstats.sources.tables import SCHEMAS


def test_store_loads_each_shard_once_and_resumes(spark, scratch_dir):
    root = data_dir("odd")
    ratings = spark.read.parquet(root + "/ratings.parquet")
    shards = [r.shard for r in ratings.select("shard").distinct().orderBy("shard").collect()]
    first = ratings.where(F.col("shard").isin(*shards[:100]))
    stateful.ingest_rating_shards(first, scratch_dir, shards_per_batch=40)
    # A batch written but never committed, as after a stop mid-write: ignored.
    ratings.where(F.col("shard") == shards[150]).write.parquet(f"{scratch_dir}/batches/b0000000000000-stopped")
    out = stateful.ingest_rating_shards(ratings, scratch_dir, shards_per_batch=100)
    assert_same_rows(out.select("shard", "loaded_at", "rows", "rated_rows"), duck(root), stateful.INGEST_RATING_SHARDS_SQL)
    again = stateful.ingest_rating_shards(ratings, scratch_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    stored = stateful.current_store(spark, scratch_dir)
    assert stored.count() == ratings.count()
    assert stored.exceptAll(ratings).count() == 0 and ratings.exceptAll(stored).count() == 0


def test_reloading_a_shard_replaces_it(spark, scratch_dir):
    root = data_dir("sf0.001")
    ratings = spark.read.parquet(root + "/ratings.parquet")
    stateful.ingest_rating_shards(ratings, scratch_dir)
    shard = ratings.select(F.min("shard")).first()[0]
    stateful.ingest_rating_shards(ratings, scratch_dir, reload=[shard])
    stored = stateful.current_store(spark, scratch_dir)
    assert stored.where(F.col("shard") == shard).count() == ratings.where(F.col("shard") == shard).count()
    assert stored.count() == ratings.count()


def test_a_shard_delivered_again_replaces_the_old_one(spark, scratch_dir):
    """Made-up deliveries: the second one corrects the first shard a day later."""
    day = lambda n: datetime.datetime(2024, 1, n)
    make = lambda rows: spark.createDataFrame(rows, SCHEMAS["ratings"])
    first = [(1, 1, 3.0, 0, "a", day(1)), (2, 1, 3.0, 0, "a", day(1)), (1, 2, 4.0, 0, "b", day(1))]
    again = [(k, 1, None if k == 3 else 5.0, 0, "a", day(2)) for k in (1, 2, 3)]
    stateful.ingest_rating_shards(make(first), scratch_dir)
    out = stateful.ingest_rating_shards(make(again), scratch_dir)
    assert {(r.shard, r.rows, r.rated_rows) for r in out.collect()} == {("a", 3, 2), ("b", 1, 1)}
    stateful.ingest_rating_shards(make(first), scratch_dir)  # an old copy changes nothing
    stored = stateful.current_store(spark, scratch_dir)
    assert {(r.shard, r.user_id, r.rating) for r in stored.collect()} == {("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, None), ("b", 1, 4.0)}


def test_merge_equals_recompute_and_applies_each_shard_once(spark, scratch_dir):
    root = data_dir("odd")
    ratings = spark.read.parquet(root + "/ratings.parquet")
    shards = [r.shard for r in ratings.select("shard").distinct().orderBy("shard").collect()]
    stateful.movie_stats_merge(ratings.where(F.col("shard").isin(*shards[:50])), scratch_dir, 7)
    stateful.movie_stats_merge(ratings.where(F.col("shard").isin(*shards[:120])), scratch_dir, 30)
    out = stateful.movie_stats_merge(ratings, scratch_dir, 100)
    assert_same_rows(out, duck(root), stateful.MOVIE_STATS_MERGE_SQL)
    rerun = stateful.movie_stats_merge(ratings, scratch_dir, 100)
    assert_same_rows(rerun, duck(root), stateful.MOVIE_STATS_MERGE_SQL)


def test_user_upsert_prefers_new_lines(spark, scratch_dir):
    root = data_dir("odd")
    out = E.user_dimension_upsert(spark, root, scratch_dir)
    assert_same_rows(out.select("user_id", "gender", "age", "occupation_id", "zip_code", "source"), duck(root), stateful.USER_DIMENSION_UPSERT_SQL)
    again = E.user_dimension_upsert(spark, root, scratch_dir)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_user_upsert_keeps_earlier_deliveries(spark, scratch_dir):
    """Invented lines: three deliveries, the last one an old one that comes again."""
    users = spark.createDataFrame(
        [(k, "F", 30, 1, "01234", k) for k in (1, 2, 3)],
        "user_id long, gender string, age int, occupation_id int, zip_code string, line_no long",
    )
    line = lambda drop, text: [(f"drop_{drop}/users.txt", 1, text)]
    for delivery in (line(1, "2,M,41,2,1"), line(2, "3,M,42,2,1"), line(3, "2,M,43,2,1"), line(1, "2,M,41,2,1")):
        raw = spark.createDataFrame(delivery, "file string, line_no long, line string")
        out = stateful.user_dimension_upsert(users, raw, scratch_dir)
    assert {r.user_id: (r.age, r.source) for r in out.collect()} == {1: (30, "old"), 2: (43, "new"), 3: (42, "new")}


def test_validation_writes_quarantine_and_clean(spark, scratch_dir):
    root = data_dir("odd")
    counts = E.rating_validation(spark, root, scratch_dir)
    assert_same_rows(counts, duck(root), quality.RATING_VALIDATION_SQL)
    quarantine = read_current_parquet(spark, scratch_dir + "/quarantine")
    clean = read_current_parquet(spark, scratch_dir + "/clean")
    total = spark.read.parquet(root + "/ratings.parquet").count()
    assert quarantine.count() + clean.count() == total
    assert quarantine.where(F.size("failed_checks") == 0).count() == 0
    assert os.path.isdir(scratch_dir + "/quarantine")
