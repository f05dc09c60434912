"""Yearly recaps against plain SQL and by hand; balanced means by hand and by their rules."""

import numpy as np
import pytest

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.operators import aggregates
from reelstats.plans import raters

RATINGS = "user_id long, movie_id long, rating double, ts long"
USERS = "user_id long, gender string, age int, occupation_id long, zip_code string, line_no long"
JOBS = "occupation_id long, occupation string, line_no long"
DAY = 86400


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_recap_matches_plain_sql(spark, dataset):
    root = data_dir(dataset)
    assert_same_rows(E.yearly_recap_job(spark, root), duck(root), raters.YEARLY_RECAP_SQL)


def test_recap_by_hand(spark):
    new_year = 365 * DAY  # 1971-01-01 in UTC
    rows = [(1, 10, 4.0, new_year - 1), (1, 10, 4.0, new_year), (1, 11, 2.0, new_year + DAY), (1, 11, None, new_year + 2 * DAY)]
    rows += [(2, 99, 3.0, new_year + 5), (2, 99, 3.0, None), (3, 11, 1.0, new_year + 5)]
    movies = [(10, "A", "Drama|Action", 1), (11, "B", "War", 2)]
    recap = raters.yearly_recap(
        spark.createDataFrame(rows, RATINGS), spark.createDataFrame(movies, "movie_id long, title string, genres string, line_no long")
    )
    assert sorted(map(tuple, recap.collect())) == [
        (1, 1970, 1, 0.0, "Action", 1), (1, 1971, 2, 2 / 3, "Action", 2), (2, 1971, 1, 0.0, None, 1), (3, 1971, 1, 0.0, "War", 1),
    ]


def test_balanced_means_by_hand(spark):
    """One woman gives three ratings and one man gives one, so a rating of his weighs three times as much."""
    rows = [(1, 10, 5.0, None), (1, 10, 5.0, None), (1, 11, 4.0, 0), (2, 10, 1.0, 0), (3, 10, 1.0, 0), (2, 12, None, 0)]
    users = [(1, "F", 30, 7, "", 1), (2, "M", 30, 7, "", 2)]
    jobs = spark.createDataFrame([(7, "artist", 1)], JOBS)
    means = raters.balanced_means(spark.createDataFrame(rows, RATINGS), spark.createDataFrame(users, USERS), jobs)
    found = {r.movie_id: tuple(r)[1:] for r in means.collect()}
    assert found == {10: (3, pytest.approx(11 / 3), pytest.approx(13 / 5)), 11: (1, 4.0, pytest.approx(4.0))}
    none = raters.balanced_means(spark.createDataFrame([], RATINGS), spark.createDataFrame(users, USERS), jobs)
    assert none.collect() == []


def test_weights_give_each_group_its_share():
    draw = np.random.default_rng(5)
    groups = [np.repeat(np.arange(3), 20), np.tile(np.repeat(np.arange(4), 5), 3), np.tile(np.arange(5), 12)]
    people = draw.integers(1, 50, 60)
    ratings = people * draw.integers(1, 90, 60)
    weights = raters.balancing_weights(groups, people, ratings)
    for group in groups:
        shares = np.bincount(group, weights * ratings) / (weights * ratings).sum()
        assert np.allclose(shares, np.bincount(group, people) / people.sum(), rtol=1e-9)
    assert np.ptp(raters.balancing_weights(groups, people, people * 7)) < 1e-12


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
def test_balanced_means_of_stored_tables(spark, dataset):
    """Counts and plain means equal SQL; a balanced mean lies between the movie's lowest and highest score."""
    root = data_dir(dataset)
    plain = duck(root).execute(
        "SELECT movie_id, count(*), avg(rating), min(rating), max(rating) FROM ratings"
        " WHERE rating IS NOT NULL AND user_id IN (SELECT user_id FROM users) GROUP BY movie_id"
    )
    wanted = {row[0]: row[1:] for row in plain.fetchall()}
    found = {r.movie_id: r for r in E.balanced_means_job(spark, root).collect()}
    assert found.keys() == wanted.keys()
    for movie, (count, mean, low, high) in wanted.items():
        row = found[movie]
        assert (row.rating_count, row.avg_rating) == (count, pytest.approx(mean))
        assert low - 1e-9 <= row.balanced_avg <= high + 1e-9


def test_recap_gets_more_tasks_for_more_ratings(spark, monkeypatch, capsys):
    monkeypatch.setattr(aggregates, "ROWS_PER_TASK", 100)
    movies = spark.createDataFrame([(1, "A", "Drama", 1)], "movie_id long, title string, genres string, line_no long")
    for n, tasks in ((5_000, 50), (20_000, 200)):
        raters.yearly_recap(spark.range(n).selectExpr("id user_id", "id % 7 movie_id", "4D rating", "id ts"), movies).explain()
        assert f", {tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
