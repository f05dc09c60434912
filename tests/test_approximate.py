"""Approximate statistics checked against exact answers computed in DuckDB."""

import math

import pytest

from support import data_dir, duck
from reelstats import entrypoints as E
from reelstats.plans.common_sql import LATEST_MOVIES_CTE, MOVIE_GENRES_CTE, with_ctes

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
def test_distinct_raters_within_five_percent(spark, dataset):
    root = data_dir(dataset)
    exact = dict(duck(root).execute(
        "SELECT movie_id, count(DISTINCT user_id) FROM ratings WHERE rating IS NOT NULL GROUP BY 1"
    ).fetchall())
    got = {r.movie_id: r.approx_raters for r in E.approx_distinct_raters_per_movie(spark, root).collect()}
    assert set(got) == set(exact)
    for m, n in exact.items():
        assert abs(got[m] - n) <= 0.05 * n, (m, got[m], n)


@pytest.mark.parametrize("dataset", DATASETS)
def test_median_rank_error_within_one_percent(spark, dataset):
    root = data_dir(dataset)
    values = {}
    for m, r in duck(root).execute("SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL").fetchall():
        values.setdefault(m, []).append(r)
    out = E.approx_median_rating_per_movie(spark, root).collect()
    assert {r.movie_id for r in out} == set(values)
    for r in out:
        vals = values[r.movie_id]
        n = len(vals)
        assert r.rating_count == n
        assert r.approx_median in vals
        need = math.floor(0.49 * n)
        assert sum(v <= r.approx_median for v in vals) >= need
        assert sum(v >= r.approx_median for v in vals) >= need


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_hitters_bounds(spark, dataset, share):
    root = data_dir(dataset)
    con = duck(root)
    n_total = con.execute("SELECT count(*) FROM ratings WHERE rating IS NOT NULL").fetchall()[0][0]
    exact = dict(con.execute("SELECT movie_id, count(*) FROM ratings WHERE rating IS NOT NULL GROUP BY 1").fetchall())
    got = {r.movie_id: r.approx_count for r in E.approx_heavy_hitter_movies(spark, root, share).collect()}
    must = {m for m, c in exact.items() if c >= share * n_total}
    assert must <= set(got)
    assert all(exact[m] >= 0.9 * share * n_total for m in got)
    assert all(abs(got[m] - exact[m]) <= 0.001 * n_total for m in got)


@pytest.mark.parametrize("dataset", DATASETS)
def test_genre_quartiles_are_exact_ranks(spark, dataset):
    root = data_dir(dataset)
    sql = with_ctes(LATEST_MOVIES_CTE, MOVIE_GENRES_CTE) + """
        SELECT g.genre, r.rating FROM ratings r JOIN movie_genres g USING (movie_id)
        WHERE r.rating IS NOT NULL"""
    values = {}
    for g, v in duck(root).execute(sql).fetchall():
        values.setdefault(g, []).append(v)
    out = E.approx_rating_quantiles_by_genre(spark, root).collect()
    assert {r.genre for r in out} == set(values)
    for r in out:
        vals = sorted(values[r.genre])
        n = len(vals)
        assert r.rating_count == n
        for q, got in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_sampled_yearly_within_bounds_and_repeatable(spark):
    root = data_dir("sf0.1")
    con = duck(root)
    exact = {y: (n, m, s) for y, n, m, s in con.execute(
        "SELECT CAST(year(epoch_ms(ts * 1000)) AS INTEGER), count(*), avg(rating), stddev_pop(rating) "
        "FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1").fetchall()}
    p = 0.01
    out = E.sampled_yearly_stats(spark, root, p, 7).collect()
    assert out
    for r in out:
        n, m, s = exact[r.year]
        assert abs(r.est_count - n) <= 5 * math.sqrt(n * (1 - p) / p)
        assert abs(r.est_avg - m) <= 5 * s / math.sqrt(n * p) + 0.01
    again = sorted(tuple(r) for r in E.sampled_yearly_stats(spark, root, p, 7).collect())
    assert again == sorted(tuple(r) for r in out)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        split = sorted(tuple(r) for r in E.sampled_yearly_stats(spark, root, p, 7).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert split == again
