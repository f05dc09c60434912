"""A store of ratings, users, occupations and catalogue that deliveries of text files keep up to date.

The store is a folder of batches. A batch holds new ratings, the three other tables as they are after
it, and the quarantine. It counts once its entry in the ledger is written, last of all, so one commit
covers all four tables: readers see a delivery whole or not at all, and a stopped run leaves the state
before it. Ratings are only ever added, so an update's cost follows the delivery, not the store.

Every stored user, occupation and movie remembers the delivery and line it came from. A delivery that
arrives late therefore never undoes what a later folder brought, and it doesn't matter how many runs
the folders are spread over.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.dimensions import latest_by_key
from reelstats.plans import reports
from reelstats.plans.deliveries import KINDS, parse_folders
from reelstats.session import materialize
from reelstats.sources import raw_lines as RL
from reelstats.sources.sinks import list_children, path_exists

#: The tables with one entry per id, and that id.
ENTRIES = {"movies": "movie_id", "users": "user_id", "occupations": "occupation_id"}
_RATINGS = ["user_id", "movie_id", "rating", "ts", "shard", "loaded_at"]


def committed_batches(spark: SparkSession, store: str) -> list[str]:
    """Names of all batches that count, oldest first."""
    names = [n for n in list_children(spark, f"{store}/ledger") if n.startswith("batch=")]
    return [n.removeprefix("batch=") for n in names if path_exists(spark, f"{store}/ledger/{n}/_SUCCESS")]


def read_store(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    """The four tables as of the last commit, None before the first one."""
    batches = committed_batches(spark, store)
    if not batches:
        return None
    paths = [f"{store}/batches/{b}/ratings" for b in batches]
    tables = {kind: spark.read.parquet(f"{store}/batches/{batches[-1]}/{kind}") for kind in ENTRIES}
    return tables | {"ratings": spark.read.parquet(*paths)}


def _commit(store: str, tables: dict[str, DataFrame], folders: DataFrame, number: int) -> None:
    """Write a batch, then the ledger entry with the folders that it applied."""
    batch = f"{number:08d}-{uuid.uuid4().hex[:8]}"
    for name, table in tables.items():
        table.write.mode("errorifexists").parquet(f"{store}/batches/{batch}/{name}")
    folders.write.mode("errorifexists").parquet(f"{store}/ledger/batch={batch}")


def _place(delivered: bool) -> Column:
    folder = F.col("folder") if delivered else F.lit("")
    return F.struct(F.lit(delivered).alias("delivered"), folder.alias("folder"), F.col("line_no").alias("line"))


def create_store(store: str, ratings: DataFrame, movies: DataFrame, users: DataFrame, occupations: DataFrame) -> None:
    """The first batch: all ratings, and the last line of every user, occupation and movie."""
    spark = ratings.sparkSession
    tables = {"movies": movies, "users": users, "occupations": occupations}
    entries = {
        kind: latest_by_key(tables[kind].withColumn("place", _place(False)), key, columns=[*RL.TYPED_COLUMNS[kind][1:], "line_no", "place"])
        for kind, key in ENTRIES.items()
    }
    _commit(store, entries | {"ratings": ratings.select(*_RATINGS)}, spark.createDataFrame([], "folder string"), 0)


def apply_deliveries(raw: DataFrame, store: str) -> None:
    """Apply every delivery folder of `raw` (file, line_no, line) that the store doesn't have yet.

    Good rating lines are added, repeats included. A good line of another file replaces the entry of
    its id, or adds one; the greatest folder wins, and within it the last line. Bad lines go to the
    batch's quarantine with their reason.
    """
    spark = raw.sparkSession
    applied = committed_batches(spark, store)
    done = spark.read.parquet(*[f"{store}/ledger/batch={b}" for b in applied])
    lines = raw.withColumn("folder", RL.folder_name("file")).join(done.select("folder"), "folder", "left_anti")
    folders = materialize(lines.select("folder").distinct(), "new-deliveries")
    if folders.isEmpty():
        return
    parsed = {kind: materialize(rows, f"parsed-{kind}") for kind, rows in parse_folders(lines.drop("folder")).items()}
    good = {kind: RL.good_rows(parsed[kind], kind).withColumn("folder", RL.folder_name("file")) for kind in KINDS}
    stored = read_store(spark, store)
    tables = {
        "ratings": good["ratings"].withColumns({"shard": F.col("file"), "loaded_at": F.current_timestamp()}).select(*_RATINGS),
        "quarantine": reduce(DataFrame.unionByName, [RL.quarantine_rows(rows) for rows in parsed.values()]),
    }
    for kind, key in ENTRIES.items():
        new = good[kind].withColumn("place", _place(True)).select(*stored[kind].columns)
        both = stored[kind].unionByName(new).withColumn("order", F.col("place"))
        tables[kind] = latest_by_key(both, key, "order", [c for c in stored[kind].columns if c != key])
    _commit(store, tables, folders, len(applied))


def delivery_update_job(
    raw: DataFrame,
    ratings: DataFrame,
    movies: DataFrame,
    users: DataFrame,
    occupations: DataFrame,
    out_dir: str,
    min_count: int = 5,
) -> DataFrame:
    """Bring the store under `out_dir` and its six reports up to date with all deliveries.

    The four tables are where the store starts; once it exists they are not read again. Returns the
    reports' body lines (report, section, rank, line). Running it again changes nothing.
    """
    spark, store = raw.sparkSession, f"{out_dir.rstrip('/')}/store"
    if not committed_batches(spark, store):
        create_store(store, ratings, movies, users, occupations)
    apply_deliveries(raw, store)
    now = read_store(spark, store)
    tables = (now["ratings"], now["movies"], now["users"], now["occupations"])
    return reports.named_bodies(reports.write_all_reports(*tables, f"{out_dir.rstrip('/')}/reports", min_count))
