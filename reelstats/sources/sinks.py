"""Sinks: text reports and tables published whole or not at all.

A published dataset is a folder of versions::

    <dest>/v-<epoch millis>-<random>/part-*      (one complete write each)

Spark writes each version with its usual commit protocol and drops a
``_SUCCESS`` marker only after every task has committed. Readers take the
newest version that has the marker, so a write interrupted half-way is never
visible, and a finished one replaces the previous version in one step.
Nothing is deleted: older versions stay for the operator's retention policy.
All file operations go through Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SUCCESS = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is absent)."""
    fs, hpath, _ = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(hpath))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` (used to record a finished step)."""
    fs, hpath, _ = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def new_version_path(dest: str) -> str:
    return f"{dest.rstrip('/')}/v-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, dest: str) -> str | None:
    """Path of the newest complete version under ``dest``, or None."""
    for name in reversed(list_children(spark, dest)):
        if name.startswith("v-") and path_exists(spark, f"{dest.rstrip('/')}/{name}/{SUCCESS}"):
            return f"{dest.rstrip('/')}/{name}"
    return None


def inputs_digest(tables: list[DataFrame], *parameters: object) -> str:
    """Hex digest of parameters and of all rows of the tables, in whatever order they come."""
    parts = [repr(parameters)]
    for table in tables:
        row = F.xxhash64(*table.columns)
        sums = F.sum(F.shiftright(row, 20)), F.sum(row.bitwiseAND(F.lit(0xFFFFF)))
        parts.append(repr(tuple(table.agg(F.count(F.lit(1)), *sums).first())))
    return hashlib.sha256("|".join(parts).encode()).hexdigest()[:32]


def mark_version(spark: SparkSession, path: str, inputs: str) -> None:
    """Record in a complete version what it was made from; readers skip such files."""
    write_marker(spark, f"{path}/_inputs_{inputs}")


def version_made_from(spark: SparkSession, dest: str, inputs: str) -> str | None:
    """Path of the newest complete version under ``dest`` if it was made from ``inputs``."""
    path = current_version(spark, dest)
    return path if path and path_exists(spark, f"{path}/_inputs_{inputs}") else None


def publish_text(lines: DataFrame, dest: str, order_cols: list[str] | None = None) -> str:
    """Write a one-column string DataFrame as a new version of a UTF-8 text report.

    With ``order_cols`` the lines are range-partitioned and sorted by them, so
    part files read in name order give the lines in order.
    """
    out = lines
    if order_cols:
        out = out.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    path = new_version_path(dest)
    out.select("line").write.mode("errorifexists").option("encoding", "UTF-8").text(path)
    return path


def publish_parquet(df: DataFrame, dest: str, partition_by: list[str] | None = None) -> str:
    """Write a DataFrame as a new complete version of a Parquet table."""
    path = new_version_path(dest)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def resumable(df: DataFrame, dest: str, inputs: str) -> DataFrame:
    """``df`` as a table under ``dest``, taken from there if it was made from the same inputs."""
    spark = df.sparkSession
    path = version_made_from(spark, dest, inputs)
    if path is None:
        path = publish_parquet(df, dest)
        mark_version(spark, path, inputs)
    return spark.read.parquet(path)


def read_current_text(spark: SparkSession, dest: str) -> DataFrame | None:
    path = current_version(spark, dest)
    return None if path is None else spark.read.text(path)


def read_current_parquet(spark: SparkSession, dest: str) -> DataFrame | None:
    path = current_version(spark, dest)
    return None if path is None else spark.read.parquet(path)
