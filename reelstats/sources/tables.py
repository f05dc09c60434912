"""Typed access to the stored tables.

Each table is one Parquet dataset ``<root>/<name>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan of whatever a
query actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("shard", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
OCCUPATIONS_SCHEMA = T.StructType(
    [
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("line_no", T.LongType()),
    ]
)
RAW_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
    "occupations": OCCUPATIONS_SCHEMA,
    "raw_lines": RAW_LINES_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(root, f"{name}.parquet"))


class TableSet:
    """The five project tables under one folder, each scanned lazily on access."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def ratings(self) -> DataFrame:
        return read_table(self.spark, self.root, "ratings")

    @property
    def movies(self) -> DataFrame:
        return read_table(self.spark, self.root, "movies")

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.root, "users")

    @property
    def occupations(self) -> DataFrame:
        return read_table(self.spark, self.root, "occupations")

    @property
    def raw_lines(self) -> DataFrame:
        return read_table(self.spark, self.root, "raw_lines")
