"""Toxic passages: maximum-scoring segments over token log-odds, calibrated by extreme values.

Every token has a score, the log-odds of meeting it in toxic rather than in other text. A passage
is a run of tokens whose summed score can't be raised by growing or cutting it; one linear scan
finds them all. How high the best of a clean text of n tokens gets by chance follows an
extreme-value distribution, which makes texts of any length comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm import totals
from reelstats.llm import words as W

#: Labelled documents of each class that the scores are learned from.
PER_CLASS = 8_000
#: Pseudo-count of the symmetric Dirichlet prior: rarely seen tokens stay near even odds.
PRIOR = 1.0
#: Tokens with a score of their own; the log-likelihood ratio and the log-odds that they need at least.
MOST_TOKENS, SURE, LEAST = 50_000, 25.0, 3.0
#: Score of all other tokens, as a share of the mean learned score: passages end after a few.
OTHERS = 0.1

_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
TOKEN = r"[A-Za-z\x{80}-\x{10FFFF}]+"


def segments(places: np.ndarray, scores: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last token, score), in order.

    Only tokens with a score of their own are given, by place; every token between them scores
    `other`, below 0. Each is merged with earlier candidates as long as that raises the sum.
    """
    found: list[tuple] = []  # first, last, sum before, sum at the end, nearest earlier one with a lower sum before
    total, before = 0.0, -1
    for place, score in zip(places.tolist(), scores.tolist(), strict=True):
        total += other * (place - before - 1)
        before = place
        first, low = place, total
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k = found[k][4]  # those between begin no lower
            if k < 0 or found[k][3] >= total:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, place, low, total, k))
    return [(a, b, right - left) for a, b, left, right, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    hashes: np.ndarray  # sorted
    scores: np.ndarray
    other: float
    scale: float  # of the extreme-value distribution of clean texts' best scores
    place: float
    slope: float
    shift: float

    def passages(self, tokens: np.ndarray) -> list[tuple[int, int, float]]:
        if not len(self.hashes) or not len(tokens):
            return []
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        hit = np.flatnonzero(self.hashes[at] == tokens)
        return segments(hit, self.scores[at[hit]], self.other)

    def surprise(self, best: np.ndarray, n: np.ndarray) -> np.ndarray:
        """-log10 of the chance that a clean text of n tokens has so high a best score."""
        expected = np.exp(-(best - self.place) / self.scale) * np.maximum(n, 1) / 1000.0
        chance = np.where(best > 0, -np.expm1(-np.minimum(expected, 700.0)), 1.0)
        return np.minimum(-np.log10(np.maximum(chance, 1e-30)), 30.0)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * surprise + self.shift, -30, 30)))


def tokens_of(column: pa.Array) -> Iterator[np.ndarray]:
    """Token hashes of each text: runs of letters, A to Z folded."""
    yield from (tokens for _, tokens in W.texts_as_words(column, lower=True, inside=_LETTERS))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and shift of a logistic curve over weighted points, by Newton's method with a weak ridge."""
    w, design = np.zeros(2), np.column_stack([x, np.ones_like(x)])
    ridge = np.diag([0.01, 0.01])
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-np.clip(design @ w, -30, 30)))
        move = np.linalg.solve(
            design.T @ (design * (weight * p * (1 - p))[:, None]) + ridge, design.T @ (weight * (y - p)) - ridge @ w
        )
        w = w + move
        if np.abs(move).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def train(documents: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Token scores and calibration from `documents` (doc_id, text) and `labels` (doc_id, toxic).

    About `per_class` documents of each class are used, chosen by a hash of doc_id. Documents with
    contradicting labels count as toxic.
    """
    one = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    parts = [totals.bounded_sample(one.where(f"toxic = {k}"), "doc_id", per_class) for k in (0, 1)]
    chosen = documents.select("doc_id", "text").join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
    chosen = chosen.dropDuplicates(["toxic", "text"])  # copies would vouch for each other's words
    tokens = F.regexp_extract_all(F.translate("text", _UPPER, _UPPER.lower()), F.lit(TOKEN), F.lit(0))
    # A token counts once per document, so that one long document can't teach much by itself.
    counted = (
        chosen.select("toxic", F.array_distinct(tokens).alias("tokens"))
        .select("toxic", F.explode("tokens").alias("token"))
        .groupBy("token")
        .agg(F.sum("toxic").cast("double").alias("bad"), F.sum(1 - F.col("toxic")).cast("double").alias("good"))
    )
    sums = counted.agg(F.sum("bad"), F.sum("good")).first()
    bad, good = sums[0] or 0.0, sums[1] or 0.0
    a, b = F.col("bad") + PRIOR, F.col("good") + PRIOR
    odds = F.log(a / b) + float(np.log((good + PRIOR) / (bad + PRIOR)))
    share = bad / max(1.0, bad + good)
    both = F.col("bad") + F.col("good")
    gain = lambda n, part: F.when(n > 0, n * F.log(n / (both * max(part, 1e-9)))).otherwise(0.0)
    ratio = 2 * (gain(F.col("bad"), share) + gain(F.col("good"), 1 - share))
    scored = (
        counted.withColumn("score", odds).withColumn("ratio", ratio)
        .where((F.col("score") >= LEAST) & (F.col("ratio") >= SURE))
        .orderBy(F.desc("ratio"), "token").limit(MOST_TOKENS)
        .select("token", "score").toPandas()
    )
    hashes = np.concatenate([*tokens_of(pa.array(scored["token"], pa.string())), np.zeros(0, np.uint64)])
    order = np.argsort(hashes)
    scores = scored["score"].to_numpy(float)[order]
    other = -OTHERS * float(scores.mean()) if len(scores) else -1.0
    draft = ToxicityModel(hashes[order], scores, other, 1.0, 0.0, 1.0, 0.0)
    seen = score_documents(chosen, draft).select("toxic", "best", "n_tokens").toPandas()
    # A class that was sampled counts as much as all its labels, so scores mean the same at every size.
    labelled, sampled = (
        {row["toxic"]: row["count"] for row in rows.groupBy("toxic").count().collect()}
        for rows in (one, parts[0].unionByName(parts[1]))
    )
    weight = seen["toxic"].map({k: labelled[k] / n for k, n in sampled.items()})
    return calibrate(draft, *(x.to_numpy(float) for x in (seen["best"], seen["n_tokens"], seen["toxic"], weight)))


def calibrate(
    model: ToxicityModel, best: np.ndarray, n: np.ndarray, toxic: np.ndarray, weight: np.ndarray
) -> ToxicityModel:
    """Fit the extreme-value scale on clean texts, then the chance of toxicity on all, by weight."""
    clean = best[(toxic == 0) & (best > 0)]
    rest = max(1.0, float(n[toxic == 0].sum()) / 1000.0)
    scale = max(0.25, float(clean.std()) * np.sqrt(6) / np.pi) if len(clean) > 1 else 1.0
    # Chance passages per 1000 clean tokens set the place; one is assumed if none was seen.
    place = scale * np.log(max(1, len(clean)) / rest) + (float(clean.mean()) if len(clean) else 0.0)
    out = ToxicityModel(model.hashes, model.scores, model.other, scale, place, 1.0, 0.0)
    if not len(toxic):
        return ToxicityModel(*list(out.__dict__.values())[:5], 1.0, -3.0)
    slope, shift = _logistic(out.surprise(best, n), toxic, weight)
    return ToxicityModel(*list(out.__dict__.values())[:5], slope, shift)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def score_documents(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """`documents` with n_tokens, best (its highest passage score), passages and toxicity (0 to 1).

    passages: first and last token and score of every maximal passage, in order of place. Null and
    empty texts have none; their toxicity is that of a text without any passage.
    """
    added = "n_tokens long, best double, passages array<struct<first:long,last:long,score:double>>, toxicity double"
    kept = documents.drop(*[x.split()[0] for x in ("n_tokens", "best", "passages", "toxicity")])
    schema = StructType(kept.schema.fields + StructType.fromDDL(added).fields)
    passage = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, n = [], []
            for tokens in tokens_of(batch.column("text")):
                found.append([dict(zip(("first", "last", "score"), x, strict=True)) for x in model.passages(tokens)])
                n.append(len(tokens))
            best = np.array([max((x["score"] for x in row), default=0.0) for row in found])
            chance = model.probability(model.surprise(best, np.array(n, float)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(n, pa.int64()), pa.array(best, pa.float64()), pa.array(found, passage), pa.array(chance, pa.float64())],
                names=[*batch.schema.names, "n_tokens", "best", "passages", "toxicity"],
            )

    return kept.mapInArrow(run, schema)
