"""One function per job: each takes the session and a folder of tables and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    archives,
    bpe,
    embeddings,
    fingerprints,
    language,
    licences,
    likelihood,
    mixing,
    near_duplicates,
    quality,
    toxicity,
)
from reelstats.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document taken by a mix whose sources are weighed 5, 2, 1, repeating."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that each document is, or names in a line of its own."""
    return licences.scan_licences(_table(spark, folder, "documents"), licences.known_licences(spark))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether the base rule and the learned rules keep it."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    judged = quality.judge(documents, quality.train(documents, _table(spark, folder, "labels"))).drop("text")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def fold(parts: int) -> Column:
    """A document's fold, from 0: the remainder of the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % parts


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each text, learned from the documents outside fold 2 of 4."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(4) == 2
    model = language.train(documents.where(~held_out))
    found = language.identify(documents.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each text, learned from the labelled documents outside fold 1 of 3."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(3) == 1
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.train(documents, labels)
    scored = toxicity.score_documents(documents.withColumn("held_out", held_out), model)
    return scored.select(
        "doc_id", "held_out", F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.7).cast("int").alias("predicted"), "n_tokens", "passages",
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each text, learned from the labelled documents outside fold 0 of 5."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold(5) == 0
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(~held_out)
    scored = embeddings.score_quality(documents, embeddings.train(documents, labels))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def rank_table(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """A rank file of the folder, by default the one that TOKENIZER_DIR names, read on the driver."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each text's byte-pair tokens and of the text decoded from them."""
    ranks = rank_table()
    encoded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"), ranks)
    decoded = bpe.decode_documents(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of each text, learned from the documents outside fold 2 of 7."""
    return likelihood.score_documents(_table(spark, folder, "documents"), fold(7) == 2, rank_table())


def fingerprint_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how alike they are."""
    documents = _table(spark, folder, "documents")
    return fingerprints.compare_edited(documents, fingerprints.rarity(documents))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """What the WARC archives of all pages hold, read back from them."""
    target = scratch_path(spark, "archives")
    index = archives.write_archives(_table(spark, folder, "pages"), target)
    records = archives.read_records(index, target, with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
