"""Helpers shared by the tests: data folders, DuckDB views, row comparison."""

import datetime
import math
import os

import duckdb

TABLES = ["ratings", "movies", "users", "occupations", "raw_lines"]


def data_dir(name: str) -> str:
    """Folder of one data set (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in tuple(r)) for r in df.collect()), key=_key)


def rows_of_sql(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df, con, sql, columns=None):
    """The DataFrame and the SQL give the same multiset of rows (floats to 1e-9)."""
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    if columns is not None:
        assert df.columns == columns
    assert df.columns == sql_cols, (df.columns, sql_cols)
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
