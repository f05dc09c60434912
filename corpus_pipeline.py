"""From raw documents to training tokens, in five stages that each work on what the last one kept."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import bpe, language, mixing, near_duplicates, quality
from reelstats.llm.jobs import rank_table
from reelstats.session import materialize

#: Least probability of the language found.
CONFIDENT = 0.5


def _filtered(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], kept: Column) -> DataFrame:
    """Rows of `docs` for which `kept` holds after `judge`, which may add columns of any name."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    judged = judge(docs.select(others, "text")).where(kept)
    return judged.select(*[F.col("text" if c == "text" else f"others.`{c}`") for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the base rule or a rule learned from the labels rejects."""
    rules = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return _filtered(docs, lambda rows: quality.judge(rows, rules), F.col("kept"))


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is in no language that can be told.

    If no document names its language, there is nothing to learn from: only texts without a letter go.
    """
    model = language.train(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= CONFIDENT)
    return _filtered(docs, lambda rows: language.identify(rows, model), found)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, that with the smallest doc_id.

    Documents without a doc_id belong to no group and stay. Of rows that repeat both doc_id and
    text, one stays. Where a doc_id repeats, rows are told apart by a key of their own.
    """
    named = docs.where("doc_id is not null")
    if named.groupBy("doc_id").count().where("count > 1").isEmpty():
        groups = near_duplicates.near_duplicates(docs)
        leaders = materialize(groups.where("doc_id = component_id").select("doc_id"), "group-leaders")
        kept = named.join(leaders, "doc_id", "left_semi")
    else:
        keyed = materialize(named.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")
        groups = near_duplicates.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text"))
        rows = groups.withColumnRenamed("doc_id", "row_key").join(keyed.select("row_key", "doc_id"), "row_key")
        first = rows.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"))
        leaders = materialize(first.select("first.row_key"), "group-leaders")
        kept = keyed.join(leaders, "row_key", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.select(docs.columns).unionByName(docs.where("doc_id is null"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that each source has its target share of all words."""
    return mixing.repeat_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document (ids), and whether they decode to its text."""
    ranks = rank_table()
    rows = docs.select("doc_id", "source", "lang", "text")
    encoded = bpe.encode_documents(rows, ranks).withColumn("digest", F.xxhash64(F.coalesce("text", F.lit(""))))
    decoded = bpe.decode_documents(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id", "source", "lang", F.size("ids").alias("n_tokens"), "ids",
        (F.xxhash64("decoded") == F.col("digest")).alias("decodes"),
    )


STAGES = [
    ("quality rules", quality_rules),
    ("language", language_id),
    ("near duplicates", one_of_each_group),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
