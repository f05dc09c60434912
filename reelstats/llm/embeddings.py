"""Quality classifier: learned vectors of hashed words and character n-grams, averaged per document.

Every word, pair of neighbouring words and character n-gram of a text has a vector, found by hash in
one table. Their mean goes through a linear layer and a softmax. Both are learned together by
stochastic gradient descent. The output is linear in the vectors, so scoring needs a single number
for each slot of the table.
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

#: Slots of the table of vectors, and the length of each vector.
SLOTS, WIDTH = 1 << 17, 8
#: Lengths of character n-grams; they lie within a word and the marks around it.
LENGTHS = (3, 4)
#: Labelled documents that the vectors are learned from, chosen by a hash of doc_id if there are more.
MOST_LABELLED = 5_000

_AGAIN = np.uint64(0xA6A1)  # stands for any word that repeats the one before
_SEPARATOR = np.uint64(0x20)


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _word_slots(words: np.ndarray) -> np.ndarray:
    """Slots of all words of a text and of all pairs of neighbours."""
    with np.errstate(over="ignore"):
        pairs = W.mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    pairs[words[:-1] == words[1:]] = W.mix(np.array([_AGAIN]))[0]
    return _slot(np.concatenate([words, pairs]))


def _ngram_slots(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Text number and slot of all character n-grams, a bounded number at a time."""
    points = np.frombuffer((" " + " ".join(texts) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    for start in range(0, len(points), W.PIECE):
        part = points[start : start + W.PIECE + max(LENGTHS) - 1].astype(np.uint64)
        space = (part == 0x20) | ((part >= 0x09) & (part <= 0x0D))
        part[space] = _SEPARATOR
        before = np.concatenate(([0], np.cumsum(space)))
        for length in LENGTHS:
            n = min(W.PIECE, len(part) - length + 1)
            if n > 0:
                whole = np.flatnonzero(before[length - 1 : length - 1 + n] == before[1 : 1 + n])
                code = np.full(len(whole), np.uint64(length))
                with np.errstate(over="ignore"):
                    for k in range(length):
                        code = code * np.uint64(0x110001) + part[whole + k]
                    yield np.minimum(np.searchsorted(ends, whole + start, side="right"), len(texts) - 1), _slot(W.mix(code))


def _features(column: pa.Array) -> Iterator[tuple[int, int, list[tuple[np.ndarray, np.ndarray]]]]:
    """Ranges of texts (first, last) with the text number and slot of every feature in them.

    Each range holds at most PIECE bytes of text, or one longer text.
    """
    _, offsets = W.utf8(column)
    words = W.texts_as_words(column, lower=False)
    for first, last in W.groups(offsets):
        texts = [t or "" for t in column.slice(first, last - first).to_pylist()]
        found = [_word_slots(next(words)[1]) for _ in texts]
        numbers = np.repeat(np.arange(len(texts)), [len(x) for x in found])
        yield first, last, _chain((numbers, np.concatenate(found)), _ngram_slots(texts))


def _chain(head, rest):
    yield head
    yield from rest


@dataclass(frozen=True)
class QualityModel:
    """The chance of label 1 is the logistic function of `shift` plus the mean of a text's `weights`."""

    weights: np.ndarray
    shift: float

    def scores(self, column: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(column)), np.zeros(len(column))
        for first, last, parts in _features(column):
            for number, slots in parts:
                total[first:last] += np.bincount(number, self.weights[slots], last - first)
                count[first:last] += np.bincount(number, minlength=last - first)
        return 1.0 / (1.0 + np.exp(-np.clip(total / np.maximum(count, 1) + self.shift, -30, 30)))


_SAMPLE = "doc_id long, quality int, slots binary, shares binary"


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct slots of each document and the share of its features in each."""
    for batch in batches:
        slots, shares = [], []
        for k in range(batch.num_rows):
            parts = [p for _, _, found in _features(batch.column("text").slice(k, 1)) for _, p in found]
            own, counts = np.unique(np.concatenate(parts), return_counts=True)
            slots.append(own.astype(np.uint32).tobytes())
            shares.append((counts / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("quality"), pa.array(slots, pa.binary()), pa.array(shares, pa.binary())],
            ["doc_id", "quality", "slots", "shares"],
        )


def fit(
    rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, *, passes: int = 8, rate: float = 1.0, boost: float = 40.0,
    seed: int = 11,
) -> QualityModel:
    """Learn vectors and output layer from documents (slots, shares) with labels 0 and 1.

    A slot holds a small share of a long document, so vectors move `boost` times as fast as the
    output layer. Both rates fall to 0 in a straight line.
    """
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (SLOTS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((2, WIDTH)), np.log([1 + np.sum(labels == 0), 1 + np.sum(labels == 1)])
    step, steps = 0, passes * len(rows)
    for _ in range(passes):
        for k in random.permutation(len(rows)):
            slots, shares = rows[k]
            pace = rate * (1 - step / steps)
            mean = shares @ vectors[slots]
            chance = layer @ mean + bias
            chance = np.exp(chance - chance.max())
            error = chance / chance.sum()
            error[labels[k]] -= 1.0
            back = (error @ layer).astype(np.float32)
            layer -= pace * np.outer(error, mean)
            bias = bias - 0.1 * pace * error
            vectors[slots] -= np.float32(pace * boost) * shares[:, None] * back
            step += 1
    return QualityModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> QualityModel:
    """A model from `documents` (doc_id, text) and `labels` (doc_id, quality: 1 is good).

    About `most` labelled documents are used. A doc_id with both labels counts as 0; one on several
    rows teaches once, by its greatest text. Without labels every text scores 0.5.
    """
    known = labels.where("quality in (0, 1) and doc_id is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        F.broadcast(totals.bounded_sample(known, "doc_id", most)), "doc_id"
    )
    chosen = chosen.groupBy("doc_id", "quality").agg(F.max("text").alias("text"))
    rows = chosen.select("doc_id", "quality", "text").mapInArrow(_sample, _SAMPLE).toPandas().sort_values("doc_id")
    if rows.empty:
        return QualityModel(np.zeros(SLOTS, np.float32), 0.0)
    vectors = [
        (np.frombuffer(a, np.uint32).astype(np.int64), np.frombuffer(b, np.float32))
        for a, b in zip(rows["slots"], rows["shares"], strict=True)
    ]
    return fit(vectors, rows["quality"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """`documents` with quality_score, the chance from 0 to 1 that a text is good, from text alone.

    Null and empty texts have no feature; they score as documents do on the whole. A column of that
    name is replaced; all others are kept.
    """
    kept = documents.drop("quality_score")
    schema = StructType(kept.schema.fields + StructType.fromDDL("quality_score double").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], [*batch.schema.names, "quality_score"])

    return kept.mapInArrow(run, schema)
