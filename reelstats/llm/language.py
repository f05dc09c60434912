"""Language identification: sparse multinomial logistic regression on character n-grams.

A text is a vector of TF-IDF weights of its hashed character n-grams. The regression is trained by
follow-the-regularised-leader with an elastic net, so most weights are exactly zero, and a
temperature fitted on rows kept aside turns its scores into honest probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm import totals
from reelstats.llm.words import PIECE, mix

#: N-gram lengths and the number of slots that they are hashed into.
LENGTHS = (1, 2, 3)
SLOTS = 1 << 15
#: Labelled texts of each language that the regression is fitted on.
PER_LANGUAGE = 400
UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")  # or a number that isn't a digit, such as ½


def ngram_counts(text: str) -> np.ndarray:
    """How often each slot's character n-grams occur in a text, ignoring case."""
    out = np.zeros(SLOTS, np.int64)
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, max(1, len(points)), PIECE):
            part = points[start : start + PIECE + max(LENGTHS) - 1]
            for length in LENGTHS:
                n = min(PIECE, len(part) - length + 1)
                if n > 0:
                    code = np.full(n, np.uint64(length))
                    for k in range(length):
                        code = code * np.uint64(0x110001) + part[k : k + n]
                    out += np.bincount((mix(code) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    return out


def has_letter(text: str | None) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text or ""))


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, text: str) -> np.ndarray:
        scores = self.weights @ _vector(ngram_counts(text), self.idf) / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()


def _vector(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    out = np.log1p(counts) * idf
    return out / (np.sqrt(out @ out) or 1.0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def fit(
    vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, *, alpha: float = 2.0, beta: float = 1.0,
    l1: float = 0.02, l2: float = 0.1, passes: int = 3, seed: int = 5,
) -> np.ndarray:
    """Weights (class, slot) by follow-the-regularised-leader with per-coordinate rates.

    A vector is given by its slots that aren't 0 and their values.
    """
    z, n = np.zeros((classes, SLOTS)), np.zeros((classes, SLOTS))

    def weights(slots) -> np.ndarray:
        own = z[:, slots]
        rate = (beta + np.sqrt(n[:, slots])) / alpha + l2
        return np.where(np.abs(own) <= l1, 0.0, -(own - np.sign(own) * l1) / rate)

    random = np.random.default_rng(seed)
    for _ in range(passes):
        for k in random.permutation(len(vectors)):
            slots, values = vectors[k]
            w = weights(slots)
            error = _softmax(w @ values)
            error[labels[k]] -= 1.0
            gradient = error[:, None] * values
            grown = n[:, slots] + gradient**2
            z[:, slots] += gradient - (np.sqrt(grown) - np.sqrt(n[:, slots])) / alpha * w
            n[:, slots] = grown
    return weights(slice(None))


def calibrate(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the kept-aside rows are likeliest."""
    if not len(labels):
        return 1.0
    steps = np.geomspace(0.02, 5.0, 80)
    rows = np.arange(len(labels))
    loss = [-np.log(_softmax(scores / t)[rows, labels] + 1e-12).sum() for t in steps]
    return float(steps[int(np.argmin(loss))])


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(SLOTS + 1, np.int64)  # the last one counts the texts
    for batch in batches:
        for text in batch.column("text"):
            if text.is_valid:
                seen[:-1] += ngram_counts(text.as_py()) > 0
                seen[-1] += 1
    yield totals.vector_rows(seen, totals.task_number())


def train(documents: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """A model from `documents` (text, lang); rows without either teach nothing.

    N-gram document frequencies cover all rows. The regression is fitted on `per_language` texts of
    each language, the first by a hash of the text; a fifth of them is kept aside for calibration.
    None if no row is labelled.
    """
    known = documents.where("lang is not null and text is not null").select("text", "lang")
    seen = totals.total(known.select("text").mapInArrow(_document_frequencies, totals.SCHEMA), SLOTS + 1)
    if not seen[-1]:
        return None
    idf = np.log((1.0 + seen[-1]) / (1.0 + seen[:-1])) + 1.0
    hashed = known.withColumn("draw", F.xxhash64("text"))
    first = (
        hashed.select("lang", "draw").distinct()
        .withColumn("place", F.expr("row_number() over (partition by lang order by draw)"))
        .where(F.col("place") <= per_language)
    )
    rows = hashed.join(F.broadcast(first), ["lang", "draw"]).dropDuplicates(["lang", "draw"])
    rows = rows.select("lang", "draw", "text").mapInArrow(_sample_vectors, _SAMPLE).toPandas()
    rows = rows.sort_values(["lang", "draw"])
    languages = tuple(sorted(rows["lang"].unique()))
    labels = rows["lang"].map({name: k for k, name in enumerate(languages)}).to_numpy()
    vectors = []
    for slots, counts in zip(rows["slots"], rows["counts"], strict=True):
        own = np.frombuffer(slots, np.uint16)
        vectors.append((own, _vector(np.frombuffer(counts, np.uint32), idf[own])))
    aside = np.arange(len(rows)) % 5 == 4
    weights = fit([v for v, a in zip(vectors, aside, strict=True) if not a], labels[~aside], len(languages))
    scores = np.array([weights[:, own] @ v for (own, v), a in zip(vectors, aside, strict=True) if a])
    return LanguageModel(languages, idf, weights, calibrate(scores, labels[aside]))


_SAMPLE = "lang string, draw long, slots binary, counts binary"


def _sample_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, draw, text in totals.columns_of(batches, "lang", "draw", "text"):
        slots, counts = [], []
        for one in text:
            found = ngram_counts(one.as_py())
            slots.append(np.flatnonzero(found).astype(np.uint16).tobytes())
            counts.append(found[found > 0].astype(np.uint32).tobytes())
        yield pa.RecordBatch.from_arrays(
            [lang.cast(pa.string()), draw, pa.array(slots, pa.binary()), pa.array(counts, pa.binary())],
            ["lang", "draw", "slots", "counts"],
        )


def identify(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """`documents` with lang_pred and score (the probability of that language), from text alone.

    Null texts, and texts without a letter, are `und` with score 0, as is every text without a model.
    """
    kept = documents.drop("lang_pred", "score")
    names = kept.columns
    schema = StructType(kept.schema.fields + StructType.fromDDL("lang_pred string, score double").fields)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, scores = [], []
            for text in batch.column("text"):
                text = text.as_py()
                if model is None or not has_letter(text):
                    best.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                chances = model.probabilities(text)
                best.append(model.languages[int(chances.argmax())])
                scores.append(float(chances.max()))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(best, pa.string()), pa.array(scores, pa.float64())],
                [*names, "lang_pred", "score"],
            )

    return kept.mapInArrow(predict, schema)
