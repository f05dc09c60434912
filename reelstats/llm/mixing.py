"""Mixing sources to target weights, by pivotal dependent rounding of copy numbers.

Every document of a source gets the same expected number of copies, target words over words at
hand. Its whole part is certain; the fraction is a probability. Rounding each fraction alone would
miss the target by the square root of the source's size. Instead documents are paired: words move
from one to the other, in a random direction that keeps both expectations, until one of the two is
decided. One undecided document is left per group; those meet in the next level of a reduction
tree, so a source misses its target by less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.operators.ordering import global_rank
from reelstats.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources, in order of their names and repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: No document is taken more often.
MOST_COPIES = 3
#: Undecided documents settled by one call; groups are kept near this size.
GROUP = 4096
SEED = 20


def count_words(text: Column) -> Column:
    """Number of words in a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = MOST_COPIES
) -> DataFrame:
    """Words to take from each source: source, source_size, n_docs, target.

    The words of all sources are shared out by weight. A source gets at most `most` times its own
    size; what it can't take goes to the others by weight, until none is above its limit.
    """
    totals = sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")
    )
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = ranked.withColumn("weight", turn[((F.col("place") - 1) % len(weights)).cast("int")])
    limit = F.col("source_size") * float(most)
    level, before = 0.0, -1.0
    while level > before:  # words for a weight of 1; it rises as sources reach their limits
        full = limit < level * F.col("weight")
        row = ranked.agg(
            F.sum("source_size").alias("words"),
            F.sum(F.when(full, limit).otherwise(0.0)).alias("taken"),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not row["weight"]:
            break
        before, level = level, (row["words"] - row["taken"]) / row["weight"]
    return ranked.select(
        "source", "source_size", "n_docs", F.least(limit, level * F.col("weight")).alias("target")
    )


def settle(sizes: np.ndarray, chances: np.ndarray, seed: Sequence[int]) -> np.ndarray:
    """Decide copy chances pair by pair; at most one stays strictly between 0 and 1.

    The chance-weighted sum of sizes is kept exactly and each chance is kept on average.
    """
    out = chances.astype(float).copy()
    draws = np.random.default_rng(list(seed)).random(len(out))
    held = -1
    for k in range(len(out)):
        if not 0.0 < out[k] < 1.0:
            continue
        if held < 0:
            held = k
            continue
        a, b, p, q = float(sizes[held]), float(sizes[k]), out[held], out[k]
        up, down = min(a * (1 - p), b * q), min(a * p, b * (1 - q))
        if draws[k] * (up + down) < down:
            p, q = (1.0, q - up / b) if up == a * (1 - p) else (p + up / a, 0.0)
        else:
            p, q = (0.0, q + down / b) if down == a * p else (p - down / a, 1.0)
        out[held], out[k] = p, min(1.0, max(0.0, q))
        held = held if 0.0 < out[held] < 1.0 else (k if 0.0 < out[k] < 1.0 else -1)
    return out


def _settle_group(seed: int, level: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Long documents first: the one left undecided tends to be short.
        rows = rows.sort_values(["size", "draw", "doc_id"], ascending=False, kind="stable")
        bucket = int(rows["bucket"].iloc[0])
        key = int(rows["draw"].iloc[0]) & 0xFFFFFFFF
        chance = settle(rows["size"].to_numpy(), rows["chance"].to_numpy(), (seed, level, bucket, key))
        return rows.assign(chance=chance, bucket=rows["bucket"] // GROUP)

    return run


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Copies of each document in a mix whose sources meet their targets.

    Returns one row per row of `documents` (doc_id, source, text): doc_id, source, size (words),
    source_size, target (words of its source in the mix), copies and taken (size times copies).
    Null texts and texts without words have size 0 and no copies. A null source is a source of its
    own, the last in order. Repeated rows are separate documents. The result depends on the rows
    and the seed alone, not on their order or partitions.
    """
    sized = materialize(
        documents.select("doc_id", "source", count_words(F.col("text")).alias("size")), "sizes"
    )
    targets = materialize(source_targets(sized, weights, most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "d.source", "size", "source_size", "target", "n_docs", rate.alias("rate"))
        .withColumn("whole", F.when(F.col("size") > 0, F.floor("rate")).otherwise(0).cast("long"))
        .withColumn("chance", F.when(F.col("size") > 0, F.col("rate") - F.floor("rate")).otherwise(0.0))
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("bucket", F.expr(f"pmod(draw, greatest(1, ceil(n_docs / {GROUP})))").cast("long"))
        .drop("n_docs", "rate")
    )
    largest = targets.agg(F.max("n_docs")).first()[0] or 1
    decided, level = None, 0
    for level in range(1 + math.ceil(math.log(math.ceil(largest / GROUP), GROUP))):
        grouped = rows.groupBy("source", "bucket").applyInPandas(_settle_group(seed, level), rows.schema)
        grouped = materialize(grouped, "settled")
        open_rows = (F.col("chance") > 0) & (F.col("chance") < 1)
        settled = grouped.where(~open_rows)
        decided = settled if decided is None else decided.unionByName(settled)
        rows = grouped.where(open_rows)
    # One document per source may be left; it goes to the nearer side.
    last = rows.withColumn("chance", (F.col("chance") >= 0.5).cast("double"))
    copies = F.col("whole") + F.col("chance").cast("long")
    return decided.unionByName(last).select(
        "doc_id", "source", "size", "source_size", "target",
        copies.alias("copies"), (F.col("size") * copies).alias("taken"),
    )


def repeat_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of `documents` as often as `mix_sources` takes it.

    Rows that agree in doc_id, source and size are told apart by their order within that key.
    """
    key = ["doc_id", "source", "size"]
    order = f"row_number() over (partition by {', '.join(key)} order by %s)"
    mixed = mix_sources(documents, **options).select(
        *[F.col(k).alias(f"mix_{k}") for k in key], "copies",
        F.expr(order % "copies").alias("mix_turn"),
    )
    own = documents.select(F.struct("*").alias("row"), "doc_id", "source", count_words(F.col("text")).alias("size"))
    own = own.withColumn("turn", F.expr(order % "xxhash64(row.text)"))
    same = F.col("turn") == F.col("mix_turn")
    for k in key:
        same = same & F.col(k).eqNullSafe(F.col(f"mix_{k}"))
    return (
        own.join(mixed.where("copies > 0"), same)
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("row.*")
    )
