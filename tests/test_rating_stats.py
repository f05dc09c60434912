"""Core analyses against their plain SQL, on clean and on odd data."""

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.plans import rating_stats as R

CASES = [
    (E.movie_rating_stats, R.MOVIE_RATING_STATS_SQL),
    (E.top_rated_movie, R.TOP_RATED_MOVIE_SQL),
    (E.genre_rating_stats, R.GENRE_RATING_STATS_SQL),
    (E.movie_rating_by_gender, R.MOVIE_RATING_BY_GENDER_SQL),
    (E.movie_rating_by_age_group, R.MOVIE_RATING_BY_AGE_GROUP_SQL),
    (E.occupation_rating_stats, R.OCCUPATION_RATING_STATS_SQL),
    (E.yearly_rating_stats, R.YEARLY_RATING_STATS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, dataset, job, sql):
    root = data_dir(dataset)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_sorted_outputs_are_in_intended_order(spark):
    root = data_dir("sf0.01")
    genres = E.genre_rating_stats(spark, root).collect()
    keys = [(-r.avg_rating, r.genre) for r in genres]
    assert keys == sorted(keys)
    years = [r.year for r in E.yearly_rating_stats(spark, root).collect()]
    assert years == sorted(years)


def test_occupation_counts_add_up_to_counted_ratings(spark):
    root = data_dir("odd")
    total = E.occupation_rating_stats(spark, root).agg(F.sum("rating_count")).first()[0]
    counted = spark.read.parquet(f"{root}/ratings.parquet").where("rating IS NOT NULL").count()
    assert total == counted


def test_top_rated_movie_respects_threshold(spark):
    root = data_dir("sf0.01")
    assert E.top_rated_movie(spark, root, min_count=10**9).count() == 0
