"""Rating models: exact minimiser, held-out accuracy, recommendation and cluster laws."""

import pytest
import numpy as np
from pyspark.sql import functions as F

from support import data_dir, duck, rows_of_spark, rows_of_sql
from reelstats.plans import models
from reelstats import entrypoints as E
from reelstats.plans import recommend
from reelstats.plans.quality import latest_rating_per_user_movie


def exact_biases(pdf, lam):
    users = np.unique(pdf.user_id)
    movies = np.unique(pdf.movie_id)
    ui = np.searchsorted(users, pdf.user_id)
    mi = np.searchsorted(movies, pdf.movie_id)
    size = 1 + len(users) + len(movies)
    a = np.zeros((size, size))
    b = np.zeros(size)
    idx = np.stack([np.zeros(len(pdf), int), 1 + ui, 1 + len(users) + mi], 1)
    for i in range(3):
        for j in range(3):
            np.add.at(a, (idx[:, i], idx[:, j]), 1.0)
        np.add.at(b, idx[:, i], pdf.rating.to_numpy())
    a[np.arange(1, size), np.arange(1, size)] += lam
    x = np.linalg.solve(a, b)
    out = {("global", 0): x[0]}
    out.update({("user", u): x[1 + k] for k, u in enumerate(users)})
    out.update({("movie", m): x[1 + len(users) + k] for k, m in enumerate(movies)})
    return out


def test_bias_model_is_the_exact_minimiser(spark):
    root = data_dir("sf0.001")
    ratings = spark.read.parquet(root + "/ratings.parquet")
    pdf = ratings.where("rating IS NOT NULL").select("user_id", "movie_id", "rating").toPandas()
    want = exact_biases(pdf, 10.0)
    got = {(r.kind, r.id): r.value for r in E.rating_bias_model(spark, root).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[k] - want[k]) for k in want) < 1e-3


def test_prediction_beats_movie_mean_on_later_ratings(spark):
    root = data_dir("sf0.01")
    out = E.rating_prediction_model(spark, root).toPandas()
    assert len(out) > 0 and np.isfinite(out.predicted).all()
    ratings = spark.read.parquet(root + "/ratings.parquet").where("rating IS NOT NULL AND ts IS NOT NULL")
    train = latest_rating_per_user_movie(ratings.where(F.col("ts") < 1704067200))
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m")).toPandas()
    joined = out.merge(means, on="movie_id")
    rmse = np.sqrt(((out.actual - out.predicted) ** 2).mean())
    baseline = np.sqrt(((joined.actual - joined.m) ** 2).mean())
    assert rmse < baseline


def test_recommendations_are_unrated_catalogued_and_best_scored(spark):
    root = data_dir("sf0.001")
    rec = E.user_top_n_recommendations(spark, root, n=5).toPandas()
    ratings = spark.read.parquet(root + "/ratings.parquet").where("rating IS NOT NULL").toPandas()
    movies = set(spark.read.parquet(root + "/movies.parquet").toPandas().movie_id)
    rated = set(zip(ratings.user_id, ratings.movie_id))
    assert not any((u, m) in rated for u, m in zip(rec.user_id, rec.movie_id))
    assert set(rec.movie_id) <= movies
    for user, group in rec.groupby("user_id"):
        assert list(group.sort_values("rank")["rank"]) == list(range(1, len(group) + 1))
        unrated = len(movies - {m for u, m in rated if u == user})
        assert len(group) == min(5, unrated)
        scores = group.sort_values("rank").score.to_numpy()
        assert (np.diff(scores) <= 1e-12).all()
    assert set(rec.user_id) == set(ratings.user_id)


def test_backtest_lists_and_hits(spark):
    root = data_dir("sf0.01")
    out = E.recommendation_backtest_job(spark, root)
    most_rated = rows_of_spark(out.where("method = 'most_rated'"))
    assert most_rated == rows_of_sql(duck(root), recommend.MOST_RATED_BACKTEST_SQL)
    rec = out.toPandas()
    hits = rec.groupby("method").hit.sum()
    assert hits["learned"] >= hits["most_rated"] / 2 > 0
    assert not rec.duplicated(["method", "user_id", "movie_id"]).any()
    learned = rec[rec.method == "learned"]
    assert set(learned.user_id) == {r[1] for r in most_rated} and (learned.groupby("user_id").size() == 10).all()
    ratings = spark.read.parquet(root + "/ratings.parquet").where("rating IS NOT NULL AND ts < 1704067200").toPandas()
    assert not set(zip(ratings.user_id, ratings.movie_id)) & set(zip(learned.user_id, learned.movie_id))


def test_users_of_different_taste_get_different_movies(spark):
    """Made-up raters: the first half rates movies 0 to 29, the rest movies 30 to 59."""
    rows = [(u, m + 30 * (u >= 40), 4.0) for u in range(80) for m in range(30) if (u * 7 + m * 3) % 10 < 7]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m, f"t{m}", "", m) for m in range(61)], "movie_id long, title string, genres string, line_no long")
    out = recommend.user_top_n_recommendations(ratings, movies, 5).collect()
    assert len(out) == 400 and all((r.movie_id >= 30) == (r.user_id >= 40) for r in out)


def test_taste_clusters_cover_every_rater_once(spark):
    root = data_dir("sf0.001")
    out = E.user_taste_clusters(spark, root, k=4).toPandas()
    ratings = spark.read.parquet(root + "/ratings.parquet").where("rating IS NOT NULL")
    movies = spark.read.parquet(root + "/movies.parquet")
    raters = {r.user_id for r in ratings.join(movies.select("movie_id").distinct(), "movie_id").select("user_id").distinct().collect()}
    assert out.user_id.is_unique
    assert set(out.user_id) == raters
    assert set(out.cluster) <= set(range(4))


def with_rows_read(spark, rows, schema):
    """The rows as a table, and how many of them its readers have taken so far."""
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return spark.createDataFrame(rows, schema).mapInArrow(count, schema), read


def test_prediction_finds_the_training_pairs_once(spark):
    """Two passes count the ratings, one finds the earlier ones, one the later ones."""
    rows = [(u, m, float((u * 7 + m * 3) % 10) / 2, (u + m) % 4) for u in range(40) for m in range(12)]
    ratings, read = with_rows_read(spark, rows, "user_id long, movie_id long, rating double, ts long")
    assert models.rating_prediction_model(ratings, cutoff_ts=3).count() == 120
    assert 0 < read.value <= 4 * len(rows)


def test_taste_clusters_read_the_ratings_twice_at_most(spark):
    rows = [(u, m, float((u * 7 + m * 3) % 10) / 2) for u in range(40) for m in range(12)]
    ratings, read = with_rows_read(spark, rows, "user_id long, movie_id long, rating double")
    movies = spark.createDataFrame([(m, f"t{m}", f"g{m % 3}", m) for m in range(12)], "movie_id long, title string, genres string, line_no long")
    assert models.user_taste_clusters(ratings, movies, k=3).count() == 40
    assert 0 < read.value <= 2 * len(rows)


def test_biases_do_not_depend_on_the_level_of_the_scores(spark):
    rows = [(u, m, float((u * 7 + m * 3) % 10)) for u in range(40) for m in range(30) if (u * m + u) % 3]
    biases = []
    for level in (0.0, 10_000_000.0):
        ratings = spark.createDataFrame([(u, m, r + level) for u, m, r in rows], "user_id long, movie_id long, rating double")
        found = {(r.kind, r.id): r.value for r in models.rating_bias_model(ratings).collect()}
        biases.append([v for (kind, _), v in sorted(found.items()) if kind != "global"])
    assert biases[1] == pytest.approx(biases[0], abs=1e-4)


def test_equal_scores_go_by_movie_id_in_a_large_catalogue(spark):
    score = {m: float(m * 7 % 3) for m in range(1, 1001)}
    movies = spark.createDataFrame([(m, [x]) for m, x in score.items()], "movie_id long, factors array<double>")
    users = spark.createDataFrame([(1, [1.0]), (2, [-1.0])], "user_id long, factors array<double>")
    seen = spark.createDataFrame([(1, 2), (1, 5), (2, 3)], "user_id long, movie_id long")
    found = {(r.user_id, r.rank): r.movie_id for r in recommend.best_unseen(users, movies, seen, 4).collect()}
    for user, sign, gone in ((1, 1, {2, 5}), (2, -1, {3})):
        best = sorted(score.keys() - gone, key=lambda m: (-sign * score[m], m))[:4]
        assert [found[user, k] for k in range(1, 5)] == best


def test_first_unseen_places(spark):
    movies = spark.createDataFrame([(10 * p, p) for p in range(1, 7)], "movie_id long, place long")
    users = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    # Movie 99 has no place.
    seen = spark.createDataFrame([(1, 10), (1, 30), (1, 99)] + [(3, 10 * p) for p in range(1, 6)], "user_id long, movie_id long")
    found = sorted(map(tuple, recommend.first_unseen(users, movies, seen, 3).collect()))
    assert found == [(1, 1, 20), (1, 2, 40), (1, 3, 50), (2, 1, 10), (2, 2, 20), (2, 3, 30), (3, 1, 60)]
