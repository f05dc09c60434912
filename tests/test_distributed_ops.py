"""Distributed building blocks against single-machine answers on invented rows."""

import glob
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from reelstats.operators import aggregates
from reelstats.operators.ordering import global_rank, top_k_per_group
from reelstats.plans.activity import user_rating_sessions
from reelstats.plans.quality import latest_rating_per_user_movie
from reelstats.plans.reports import rating_cells
from reelstats.sources.tables import OCCUPATIONS_SCHEMA, USERS_SCHEMA

SMALL_PARTITIONS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
}


def test_global_rank_equals_row_number_over_many_partitions(spark):
    rnd = random.Random(5)
    rows = [(i, rnd.choice([1.0, 2.5, 3.0, 4.5, None]), rnd.randint(0, 50)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score double, grp int").repartition(13)
    order = [F.desc_nulls_last("score"), F.asc("grp"), F.asc("id")]
    got = {r.id: r.rank for r in global_rank(df, order).collect()}
    want = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


@pytest.mark.parametrize("settings", [{}, SMALL_PARTITIONS], ids=["default", "small"])
def test_global_rank_numbers_a_million_wide_rows(spark, settings):
    """Every rank from 1 to the number of rows, once, however Spark sizes the partitions."""
    n, before = 1_000_000, {k: spark.conf.get(k, None) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        wide = spark.range(n).select("id", F.xxhash64("id").alias("draw"), F.sha2(F.col("id").cast("string"), 256).alias("pad"))
        ranked = global_rank(wide, [F.asc("draw"), F.asc("id")])
        got = ranked.agg(F.count("pad"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
        assert tuple(got) == (n, n, 1, n)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_top_k_per_group_keeps_ties_in_key_order(spark):
    rows = [(g, i, (i * 7) % 5) for g in range(4) for i in range(30)]
    df = spark.createDataFrame(rows, "g int, id int, v int").repartition(5)
    out = top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3).collect()
    for g in range(4):
        mine = sorted([r for r in out if r.g == g], key=lambda r: r["rank"])
        expect = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[2], r[1]))[:3]
        assert [(r.id, r["rank"]) for r in mine] == [(e[1], k + 1) for k, e in enumerate(expect)]


def plain_sessions(events, gap):
    out = []
    by_user = {}
    for u, m, ts in events:
        by_user.setdefault(u, []).append((ts, m))
    for u, items in by_user.items():
        items.sort()
        start, end, movies, n = None, None, set(), 0
        for ts, m in items:
            if start is not None and ts - end > gap:
                out.append((u, start, end, n, len(movies)))
                start, movies, n = None, set(), 0
            if start is None:
                start = ts
            end, n = ts, n + 1
            movies.add(m)
        out.append((u, start, end, n, len(movies)))
    return sorted(out)


def test_sessions_chain_across_day_buckets(spark):
    day = 86400
    events = []
    # Made-up activity: one user rating every 20 minutes for three days (one session
    # crossing two midnights), a pause of exactly the gap, gaps just over it,
    # repeats at one instant, and times before 1970.
    events += [(1, i % 7, 10 * day + i * 1200) for i in range(3 * 72)]
    events += [(2, 1, 5 * day - 900), (2, 2, 5 * day + 900), (2, 3, 5 * day + 2700), (2, 4, 5 * day + 4501)]
    events += [(3, 1, 100), (3, 1, 100), (3, 2, 100)]
    events += [(4, 1, -3 * day), (4, 2, -3 * day + 1800), (4, 3, -2 * day - 60)]
    df = spark.createDataFrame(
        [(u, m, 4.0, ts) for u, m, ts in events], "user_id long, movie_id long, rating double, ts long"
    )
    got = sorted(tuple(r) for r in user_rating_sessions(df, 1800).collect())
    assert got == plain_sessions(events, 1800)


def test_sessions_resume_from_what_is_complete(spark, scratch_dir):
    """Made-up ratings: the second run finds only the marked rows, the third has one rating more."""
    rows = [(u, m, 4.0, 1000 * m) for u in range(3) for m in range(6)]
    table = lambda rows: spark.createDataFrame(rows, "user_id long, movie_id long, rating double, ts long")
    run = lambda rows: sorted(map(tuple, user_rating_sessions(table(rows), 1800, work_dir=scratch_dir).collect()))
    first = run(rows)
    written = {name: os.listdir(f"{scratch_dir}/{name}") for name in ("marked", "sessions")}
    (version,) = written["sessions"]
    os.remove(f"{scratch_dir}/sessions/{version}/_SUCCESS")  # as if stopped before the last step ended
    assert run(rows) == first == plain_sessions([(u, m, ts) for u, m, _, ts in rows], 1800)
    assert os.listdir(f"{scratch_dir}/marked") == written["marked"]
    assert len(run([*rows, (9, 1, 4.0, 5)])) == len(first) + 1


def test_spread_gives_more_tasks_to_more_rows(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100)
    for n, tasks in ((5_000, 50), (20_000, 200)):
        ratings = spark.range(n).selectExpr("id user_id", "id % 7 movie_id", "4D rating", "id ts")
        latest = latest_rating_per_user_movie(ratings)
        assert latest.rdd.getNumPartitions() == tasks
        assert latest.count() == n


def test_sessions_keep_one_row_for_a_run_within_a_day(spark, scratch_dir):
    ratings = spark.range(100).selectExpr("id % 2 user_id", "id % 7 movie_id", "4D rating", "40000 + id * 60 ts")
    sessions = user_rating_sessions(ratings, 1800, work_dir=scratch_dir)
    assert sorted(map(tuple, sessions.collect())) == [(0, 40000, 45880, 50, 7), (1, 40060, 45940, 50, 7)]
    assert spark.read.parquet(*glob.glob(f"{scratch_dir}/marked/*")).count() == 2


def test_report_cells_get_more_tasks_for_more_ratings(spark, monkeypatch):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100)
    users = spark.createDataFrame([(1, "F", 30, 7, "", 1)], USERS_SCHEMA)
    jobs = spark.createDataFrame([(7, "artist", 1)], OCCUPATIONS_SCHEMA)
    for n, tasks in ((5_000, 50), (20_000, 200)):
        ratings = spark.range(n).selectExpr("id % 9 user_id", "id % 7 movie_id", "4D rating", "id ts")
        cells = rating_cells(ratings, users, jobs)
        assert cells.rdd.getNumPartitions() == tasks
        assert cells.groupBy().sum("rating_count").first()[0] == n
