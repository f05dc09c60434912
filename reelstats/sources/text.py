"""Scans of headerless comma-separated text files, and union of rating shards.

These read the plain delivery format (``ratings_*.txt``, ``movies.txt``,
``users.txt``, ``occupation.txt``) straight into typed DataFrames with Spark's
CSV reader: splittable, distributed, and pruned to the columns a query uses.
Quoted fields follow the usual rules (``"A, The"``; ``""`` inside quotes is a
quote). ``FAILFAST`` makes a line with the wrong field count or a bad number
fail the job; blank lines are skipped. For per-line quarantine instead of
failure, parse ``raw_lines`` with :mod:`reelstats.sources.raw_lines`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelstats.session import materialize

RATING_FILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]
)
MOVIE_FILE_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
    ]
)
USER_FILE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("zip_code", T.StringType()),
    ]
)
OCCUPATION_FILE_SCHEMA = T.StructType(
    [
        T.StructField("occupation_id", T.IntegerType()),
        T.StructField("occupation", T.StringType()),
    ]
)


def _reader(spark: SparkSession, schema: T.StructType, trim_numbers: bool):
    reader = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "FAILFAST")
        .option("quote", '"')
        .option("escape", '"')
        .option("encoding", "UTF-8")
        # Keep every field in the parse so a wrong field count is detected
        # even when a query reads only some columns.
        .option("columnPruning", "false")
        .option("enforceSchema", "true")
    )
    if trim_numbers:
        reader = reader.option("ignoreLeadingWhiteSpace", "true").option(
            "ignoreTrailingWhiteSpace", "true"
        )
    else:
        reader = reader.option("ignoreLeadingWhiteSpace", "false").option(
            "ignoreTrailingWhiteSpace", "false"
        )
    return reader


def _position():
    """Order key of a line within the files read: (file, split start, record id).

    The record id grows within a split and a split never spans files, so
    comparing the triple orders lines by their position in their file. It
    orders lines; it is not a dense line number.
    """
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("record"),
    )


def scan_ratings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Rating lines ``user_id,movie_id,rating,ts``; several shard files are one table."""
    df = _reader(spark, RATING_FILE_SCHEMA, trim_numbers=True).csv(
        [paths] if isinstance(paths, str) else list(paths)
    )
    return df.select(
        F.coalesce("user_id", F.raise_error(F.lit("rating line without user_id"))).alias(
            "user_id"
        ),
        F.coalesce("movie_id", F.raise_error(F.lit("rating line without movie_id"))).alias(
            "movie_id"
        ),
        F.coalesce("rating", F.raise_error(F.lit("rating line without a score"))).alias("rating"),
        F.coalesce("ts", F.raise_error(F.lit("rating line without a time"))).alias("ts"),
    )


def scan_movies(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Catalogue lines ``movie_id,title,genres``, titles optionally double-quoted."""
    df = _reader(spark, MOVIE_FILE_SCHEMA, trim_numbers=False).csv(path)
    return df.select(
        "movie_id",
        F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("genres", F.lit("")).alias("genres"),
        _position().alias("line_no"),
    )


def scan_users(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """User lines ``user_id,gender,age,occupation_id,zip_code``; zip codes stay text."""
    df = _reader(spark, USER_FILE_SCHEMA, trim_numbers=False).csv(path)
    return df.select(
        "user_id",
        F.coalesce("gender", F.lit("")).alias("gender"),
        "age",
        "occupation_id",
        F.coalesce("zip_code", F.lit("")).alias("zip_code"),
        _position().alias("line_no"),
    )


def scan_occupations(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Occupation lines ``occupation_id,occupation``."""
    df = _reader(spark, OCCUPATION_FILE_SCHEMA, trim_numbers=False).csv(path)
    return df.select(
        "occupation_id",
        F.coalesce("occupation", F.lit("")).alias("occupation"),
        _position().alias("line_no"),
    )


def union_shards(*shards: DataFrame) -> DataFrame:
    """UNION ALL of rating shards by column name; repeated rows stay."""
    out = shards[0]
    for other in shards[1:]:
        out = out.unionByName(other)
    return out


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(file, line_no, line) of all text files under a folder and its subfolders.

    Files are split and read in parallel. A line's number is its place in its part of the file plus the
    number of lines in the parts before.
    """
    read = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    placed = materialize(
        read.select(
            F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("record"), F.col("value").alias("line"),
        ),
        "text-lines",
    )
    parts = placed.groupBy("file", "block").agg(F.min("record").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    numbered = placed.join(parts, ["file", "block"])
    return numbered.select("file", (F.col("before") + F.col("record") - F.col("first") + 1).alias("line_no"), "line")
