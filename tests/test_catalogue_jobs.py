"""Cube, films, genre pairs, rules, lags and shocks against plain SQL; releases and changed reports by their rules."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck
from reelstats import entrypoints as E
from reelstats.plans import catalogue, cube, liked_rules, monitoring, release
from reelstats.sources.sinks import read_current_parquet

CASES = [
    (E.rating_cube, cube.RATING_CUBE_SQL),
    (E.catalogue_merge_job, catalogue.CATALOGUE_MERGE_SQL),
    (E.genre_co_occurrence, catalogue.GENRE_CO_OCCURRENCE_SQL),
    (E.liked_movie_rules, liked_rules.LIKED_MOVIE_RULES_SQL),
    (E.shard_delivery_lag, monitoring.SHARD_DELIVERY_LAG_SQL),
    (E.rating_shock_months, monitoring.RATING_SHOCK_MONTHS_SQL),
]


@pytest.mark.parametrize("dataset", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_plain_sql(spark, dataset, job, sql):
    root = data_dir(dataset)
    assert_same_rows(job(spark, root), duck(root), sql)


def test_film_names(spark):
    titles = [
        "Silent Tide, The (1990)", "the  silent TIDE (1990)  ", " Silent Tide (1990)", "Silent Tide (1991)", "Mist", None,
        "Mist", "A\nB (2000)", "a\nb (2000)", "(2000)", "Tide, The(1990)",
    ]
    rows = spark.createDataFrame([(k, t, "", k) for k, t in enumerate(titles)], "movie_id long, title string, genres string, line_no long")
    films = {r.movie_id: r.film_id for r in catalogue.film_ids(rows).collect()}
    assert films == {0: 0, 1: 0, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}


def test_every_released_combination_fits_k_raters(spark, scratch_dir):
    root, k = data_dir("odd"), 5
    out = E.demographics_release_job(spark, root, k, scratch_dir).collect()
    listed = spark.read.parquet(f"{root}/users.parquet").select("user_id").distinct().count()
    assert 0 <= listed - len(out) < k and len({r.user_id for r in out}) == len(out)
    combinations = Counter(r[1:] for r in out)
    assert min(combinations.values()) >= k
    users = read_current_parquet(spark, f"{scratch_dir}/users").collect()
    assert Counter(r[1:] for r in users) == combinations
    ratings = read_current_parquet(spark, f"{scratch_dir}/ratings")
    real = spark.read.parquet(f"{root}/ratings.parquet").join(spark.createDataFrame([(r.user_id,) for r in out], "user_id long"), "user_id")
    assert ratings.count() == real.count()
    sizes = lambda rows: Counter(r["count"] for r in rows.groupBy("user_id").count().collect())
    assert sizes(ratings) == sizes(real)


def test_attributes_are_given_up_one_by_one(spark):
    rows = [("F", "18-24", "nurse", "1", 3), ("F", "18-24", "nurse", "2", 1), ("F", "18-24", "nurse", "3", 1), ("F", "18-24", "poet", "1", 1),
            ("F", "55+", "poet", "1", 1), ("M", "55+", "poet", "1", 1), ("Unknown", "55+", "poet", "9", 2)]
    table = spark.createDataFrame(rows, "gender string, age_group string, occupation string, zip_area string, n long")
    out = {tuple(r[:4]): tuple(r.shown) for r in release.released_combinations(table, 2).collect()}
    assert out == {
        rows[0][:4]: rows[0][:4], rows[6][:4]: rows[6][:4],
        rows[1][:4]: ("F", "18-24", "nurse", "*"), rows[2][:4]: ("F", "18-24", "nurse", "*"),
        rows[3][:4]: ("F", "*", "*", "*"), rows[4][:4]: ("F", "*", "*", "*"),
    }


def test_changed_report_lines(spark):
    make = lambda rows: spark.createDataFrame([(*r, k) for k, r in enumerate(rows)], "report string, section string, line string, rank int")
    saved = make([("movie", "movies", "a\nb"), ("movie", "movies", "x"), ("movie", "movies", "x"), ("movie", "best", "none"), ("genre", "body", "x")])
    new = make([("genre", "body", "x"), ("movie", "movies", "x"), ("movie", "movies", "a\nc"), ("movie", "best", "x")])
    assert {tuple(r) for r in monitoring.report_changes(saved, new, "none").collect()} == {
        ("movie", "movies", "a\nb", 1, 0), ("movie", "movies", "a\nc", 0, 1), ("movie", "movies", "x", 2, 1), ("movie", "best", "x", 0, 1),
    }
    assert monitoring.report_changes(saved, saved.orderBy(F.desc("rank")), "none").isEmpty()
