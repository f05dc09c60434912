"""Delivery folders: restartable loading of their text files, and per-folder reports.

A delivery folder holds ``ratings_1.txt``, ``ratings_2.txt``, ``movies.txt``,
``users.txt`` and ``occupation.txt``; ``raw_lines`` carries their lines.

Loading is batch-wise and idempotent. A run takes every folder not yet in
the ledger, parses all of their lines in one distributed pass, and writes
each typed table and the quarantine into a new batch folder, partitioned by
delivery folder. Only after every table is written does the run add the
batch's line counts to the ledger. A run that stops part-way leaves a batch
without a ledger entry, which readers ignore and the next run redoes, so a
folder is loaded whole or not at all, and exactly once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import reports as REP
from reelstats.plans.loading import BadLinesError
from reelstats.session import materialize
from reelstats.sources import raw_lines as RL
from reelstats.sources.sinks import list_children, path_exists, publish_parquet
from reelstats.sources.text import read_lines

KINDS = ["ratings", "movies", "users", "occupations"]
LEDGER_SCHEMA = (
    "batch string, folder string, file_name string, "
    "good_lines bigint, bad_lines bigint, blank_lines bigint"
)


def parse_folders(raw: DataFrame) -> dict[str, DataFrame]:
    """Parsed lines per file kind, each with its delivery ``folder``."""
    return {
        kind: RL.PARSERS[kind](raw).withColumn("folder", RL.folder_name("file"))
        for kind in KINDS
    }


def line_counts(parsed: dict[str, DataFrame]) -> DataFrame:
    """(folder, file_name, good_lines, bad_lines, blank_lines) over all parsed files."""
    out = None
    for df in parsed.values():
        counts = df.groupBy("folder", RL.file_name("file").alias("file_name")).agg(
            F.count(F.when(F.col("status") == "good", 1)).alias("good_lines"),
            F.count(F.when(F.col("status") == "bad", 1)).alias("bad_lines"),
            F.count(F.when(F.col("status") == "blank", 1)).alias("blank_lines"),
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def _ledger_path(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/ledger"


def read_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """Committed batches: one row per (folder, file_name) loaded."""
    path = _ledger_path(out_dir)
    entries = [n for n in list_children(spark, path) if n.startswith("batch=")]
    committed = [f"{path}/{n}" for n in entries if path_exists(spark, f"{path}/{n}/_SUCCESS")]
    if not committed:
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.parquet(*committed).select(
        "batch", "folder", "file_name", "good_lines", "bad_lines", "blank_lines"
    )


def read_loaded(spark: SparkSession, out_dir: str, table: str) -> DataFrame | None:
    """Union of a loaded table over committed batches ('ratings', ..., 'quarantine')."""
    batches = sorted({r.batch for r in read_ledger(spark, out_dir).select("batch").distinct().collect()})
    paths = [f"{out_dir.rstrip('/')}/batches/{b}/{table}" for b in batches]
    paths = [p for p in paths if path_exists(spark, p)]
    return spark.read.parquet(*paths) if paths else None


def drop_load_job(raw: DataFrame, out_dir: str) -> DataFrame:
    """Load every delivery folder not yet loaded; return line counts of all loaded folders."""
    spark = raw.sparkSession
    done = read_ledger(spark, out_dir).select("folder").distinct()
    pending = raw.withColumn("_folder", RL.folder_name("file")).join(
        done.withColumnRenamed("folder", "_folder"), on="_folder", how="left_anti"
    ).drop("_folder")
    # Lines are parsed once; the tables, the quarantine and the counts all come from that.
    parsed = {k: materialize(df, f"parsed-{k}") for k, df in parse_folders(pending).items()}
    counts = line_counts(parsed)
    if counts.limit(1).count():
        batch = f"b{uuid.uuid4().hex[:16]}"
        base = f"{out_dir.rstrip('/')}/batches/{batch}"
        for kind, df in parsed.items():
            typed = RL.good_rows(df, kind).withColumn("folder", RL.folder_name("file"))
            typed.write.mode("errorifexists").partitionBy("folder").parquet(f"{base}/{kind}")
        quarantine = None
        for df in parsed.values():
            q = RL.quarantine_rows(df).withColumn("folder", RL.folder_name("file"))
            quarantine = q if quarantine is None else quarantine.unionByName(q)
        quarantine.write.mode("errorifexists").partitionBy("folder").parquet(f"{base}/quarantine")
        # Committing the ledger entry last makes the batch visible.
        counts.withColumn("batch", F.lit(batch)).write.mode("errorifexists").parquet(
            f"{_ledger_path(out_dir)}/batch={batch}"
        )
    return read_ledger(spark, out_dir).drop("batch")


def parsed_tables(lines: DataFrame, what: str, strict: bool = False) -> dict[str, DataFrame]:
    """Typed ratings, movies, users and occupations of all good lines, and the quarantine.

    In strict mode any bad line fails with nothing written.
    """
    parsed = {k: materialize(df, f"parsed-{k}") for k, df in parse_folders(lines).items()}
    if strict:
        for kind, df in parsed.items():
            if df.where(F.col("status") == "bad").limit(1).count():
                raise BadLinesError(f"{what}: {kind} lines that do not parse; no report written")
    tables = {kind: RL.good_rows(df, kind) for kind, df in parsed.items()}
    return tables | {"quarantine": reduce(DataFrame.unionByName, [RL.quarantine_rows(df) for df in parsed.values()])}


def drop_reports_job(
    raw: DataFrame,
    folder: str,
    out_dir: str,
    strict: bool = False,
    min_count: int = 5,
) -> DataFrame:
    """The six reports of one delivery folder, written under ``out_dir``.

    Returns (report, section, rank, line) of all six report bodies.
    """
    t = parsed_tables(raw.where(RL.folder_name("file") == folder), folder, strict)
    base = out_dir.rstrip("/")
    t["quarantine"].write.mode("errorifexists").parquet(f"{base}/quarantine-{uuid.uuid4().hex[:8]}")
    tables = (t["ratings"], t["movies"], t["users"], t["occupations"])
    return REP.named_bodies(REP.write_all_reports(*tables, base, min_count))


def text_reports_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    headers: dict[str, str] | None = None,
    strict: bool = False,
    min_count: int = 5,
) -> DataFrame:
    """The six reports of all text files under `data_dir`, in all its folders together.

    Files are told apart by name and have no header line. Where an id has several lines, the greatest
    path wins, and in it the last line. Reports go to `out_dir`, each replacing an earlier one, under
    `headers` by report name; bad lines go to its quarantine, or fail the job in strict mode before
    anything is written. Returns the body lines (report, section, rank, line).
    """
    t = parsed_tables(read_lines(spark, data_dir), data_dir, strict)
    publish_parquet(t["quarantine"], f"{out_dir.rstrip('/')}/quarantine")
    place = F.struct("file", "line_no")
    movies, users, occupations = (t[k].withColumn("line_no", place) for k in ("movies", "users", "occupations"))
    bodies = REP.write_all_reports(t["ratings"], movies, users, occupations, out_dir, min_count, headers=headers)
    return REP.named_bodies(bodies)
