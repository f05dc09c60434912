"""Deliveries applied to stored tables. All lines are made up for these tests."""

import pytest

from support import data_dir, duck, rows_of_spark, rows_of_sql
from reelstats import entrypoints as E
from reelstats.plans import delivery_store as D
from reelstats.plans import reports as REP
from reelstats.sources.sinks import read_current_text
from reelstats.sources.tables import SCHEMAS, TableSet


def lines(spark, *files):
    rows = [(name, k + 1, line) for name, text in files for k, line in enumerate(text)]
    return spark.createDataFrame(rows, SCHEMAS["raw_lines"])


@pytest.fixture
def tables(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    return [
        make("ratings", [(1, 10, 4.0, 0, "old", None), (2, 10, 2.0, 0, "old", None), (2, 11, None, 0, "old", None)]),
        make("movies", [(10, "Old Title (1999)", "Drama", 1), (10, "Tide (1999)", "Drama|War", 2), (11, "Mist (2001)", "War", 3)]),
        make("users", [(1, "F", 30, 1, "1", 1), (2, "M", 60, 1, "2", 2)]),
        make("occupations", [(1, "nurse", 1)]),
    ]


FIRST = [
    ("d1/ratings_1.txt", ["3,11,5,31536000", "3,11,5,31536000", "3,11,x,1", ""]),
    ("d1/users.txt", ["3,F,17,2,00001", "1,F,20,2,1", "1,F,70,2,1"]),
    ("d1/occupation.txt", ["2,poet"]),
]
SECOND = [
    ("d2/users.txt", ["3,M,17,1,00001"]),
    ("d2/movies.txt", ['11,"Mist, The (2001)",War', "12,Unrated (2002),War"]),
    ("d2/ratings_2.txt", ["9,10,3,0"]),
]
WANT = {
    ("movie", "movies", 1, "MovieID: 10, Title: Tide (1999), Avg: 3.00, Count: 3"),
    ("movie", "movies", 2, "MovieID: 11, Title: Mist, The (2001), Avg: 5.00, Count: 2"),
    ("movie", "best", 1, REP.NO_BEST_MOVIE),
    ("genre", "body", 1, "Genre: War, Avg: 3.80, Count: 5"),
    ("genre", "body", 2, "Genre: Drama, Avg: 3.00, Count: 3"),
    ("gender", "body", 1, "MovieID: 10, Title: Tide (1999), F: 4.00(1), M: 2.00(1)"),
    ("gender", "body", 2, "MovieID: 11, Title: Mist, The (2001), F: N/A, M: 5.00(2)"),
    ("occupation", "body", 1, "Occupation: nurse, Avg: 4.00, Count: 3"),
    ("occupation", "body", 2, "Occupation: poet, Avg: 4.00, Count: 1"),
    ("occupation", "body", 3, "Occupation: Unknown, Avg: 3.00, Count: 1"),
    ("yearly", "body", 1, "Year: 1970, Avg: 3.00, Count: 3"),
    ("yearly", "body", 2, "Year: 1971, Avg: 5.00, Count: 2"),
}


@pytest.mark.parametrize("runs", [[FIRST + SECOND], [FIRST, FIRST + SECOND], [SECOND, FIRST], [FIRST + SECOND] * 2])
def test_any_split_into_runs_gives_the_same_reports(spark, scratch_dir, tables, runs):
    for files in runs:
        out = D.delivery_update_job(lines(spark, *files), *tables, scratch_dir)
    rows = {tuple(r) for r in out.collect()}
    assert {r for r in rows if r[0] != "age_group"} == WANT
    ages = [r[3] for r in rows if r[0] == "age_group"]
    assert len(ages) == 2 and any("Under 18: 5.00(2)" in x for x in ages) and any("55+: 3.00(2)" in x for x in ages)
    text = [r.value for r in read_current_text(spark, f"{scratch_dir}/reports/yearly").collect()]
    assert text[1:] == ["Year: 1970, Avg: 3.00, Count: 3", "Year: 1971, Avg: 5.00, Count: 2"]


def test_a_stopped_run_leaves_the_state_before_it(spark, scratch_dir, tables, monkeypatch):
    D.delivery_update_job(lines(spark, *FIRST), *tables, scratch_dir)
    store, before = f"{scratch_dir}/store", None
    before = {k: rows_of_spark(t) for k, t in D.read_store(spark, store).items()}
    commit = D._commit

    def stopped(store, tables, folders, number):
        commit(store, tables, folders.where("1 / 0 > 1"), number)  # fails when the ledger entry is written

    monkeypatch.setattr(D, "_commit", stopped)
    with pytest.raises(Exception):
        D.apply_deliveries(lines(spark, *FIRST, *SECOND), store)
    assert {k: rows_of_spark(t) for k, t in D.read_store(spark, store).items()} == before
    monkeypatch.undo()
    D.apply_deliveries(lines(spark, *FIRST, *SECOND), store)
    assert D.read_store(spark, store)["ratings"].count() == 6
    batch = D.committed_batches(spark, store)[1]
    assert [r.reason for r in spark.read.parquet(f"{store}/batches/{batch}/quarantine").collect()] == ["bad_number"]


@pytest.mark.parametrize("dataset", ["odd", "sf0.001"])
def test_reports_equal_sql_over_the_updated_tables(spark, scratch_dir, dataset):
    root = data_dir(dataset)
    out = E.delivery_update_job(spark, root, scratch_dir)
    con = duck(root)
    for name, table in D.read_store(spark, f"{scratch_dir}/store").items():
        frame = table.drop("place").toPandas()
        con.register(f"new_{name}", frame)
        con.execute(f"DROP VIEW {name}; CREATE TABLE {name} AS SELECT * FROM new_{name}")
    t = TableSet(spark, root)
    assert con.execute("SELECT count(*) FROM ratings").fetchall()[0][0] > t.ratings.count()
    for report, sql in [("genre", REP.GENRE_REPORT_JOB_SQL), ("gender", REP.GENDER_REPORT_JOB_SQL), ("occupation", REP.OCCUPATION_REPORT_JOB_SQL)]:
        assert rows_of_spark(out.where(f"report = '{report}'").select("rank", "line")) == rows_of_sql(con, sql)
