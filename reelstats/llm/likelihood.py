"""Language-model scores: the likelihood of a text over all ways to write it in subword pieces.

The pieces are those of an existing byte-level vocabulary. How often each is used in the training
texts' words gives its probability. A word's probability sums over every split into pieces; a forward
recursion over its bytes does so in linear time, in logarithms. A word of the training texts is one
more piece as a whole, weighted by how often it occurs there. Words are independent, and an end
token closes each text, so a text's score is the sum over its words and its end.

Scores are computed once per distinct word. The most frequent words travel to the texts; the rarer
ones, whose number grows with the collection, meet them in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import exp, log, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm import totals
from reelstats.llm.bpe import Encoder, encoder_of
from reelstats.session import materialize

#: Distinct words that are sent to all tasks with their scores; the others are joined.
MOST_SENT = 200_000
#: Distinct words that a task counts before it passes its counts on.
MOST_HELD = 400_000
#: Added to the count of each piece.
SMOOTHING = 0.1
#: Stands for the end of a text where words are listed; no word has a space.
END = b" "

_COUNTS = "word binary, times long"
_SCORES = "word binary, times long, base double, score double"


def split_words(text: str | None) -> list[bytes]:
    """Words of a text, A to Z folded: bytes split at space and the characters tab to return."""
    return text.encode().lower().split() if text else []


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and ends of all texts; those held out are listed with a count of 0."""
    counts: Counter[bytes] = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "times"]
        )

    for batch in batches:
        for text, held_out in zip(batch.column("text"), batch.column("held_out"), strict=True):
            words = split_words(text.as_py())
            words.append(END)
            if held_out.as_py():
                for word in words:
                    counts.setdefault(word, 0)
            else:
                counts.update(words)
            if len(counts) >= MOST_HELD:
                yield rows()
                counts.clear()
    yield rows()


def _count_pieces(ranks: bytes, size: int):
    """Uses of each piece in the distinct training words, as new words resemble the rare ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, counts = encoder_of(ranks), np.zeros(size + 1, np.int64)
        for word, times in _rows(batches):
            if word == END:
                counts[size] += 1
            elif times:
                for piece in encoder.encode_bytes(b" " + word):
                    counts[piece] += 1
        yield totals.vector_rows(counts, totals.task_number())

    return run


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int]]:
    for batch in batches:
        yield from zip(batch.column("word").to_pylist(), batch.column("times").to_pylist(), strict=True)


def log_marginal(data: bytes, encoder: Encoder, scores: list[float]) -> float:
    """Natural logarithm of the summed probability of all splits of `data` into pieces."""
    child, token = encoder.trie
    arriving: list[list[float]] = [[] for _ in range(len(data) + 1)]
    here = 0.0
    for start in range(len(data)):
        if start:
            terms = arriving[start]
            if not terms:
                continue
            most = max(terms)
            here = most if len(terms) == 1 else most + log(sum([exp(x - most) for x in terms]))
            arriving[start] = []
        node = 0
        for end in range(start, len(data)):
            node = child.get(node << 8 | data[end], -1)
            if node < 0:
                break
            piece = token[node]
            if piece >= 0:
                arriving[end + 1].append(here + scores[piece])
    most = max(arriving[-1])
    return most + log(sum([exp(x - most) for x in arriving[-1]]))


def _score_words(ranks: bytes, scores: np.ndarray, n: int, distinct: int):
    """Both parts of a word's score: log10 of its count plus 1, and of its marginal probability.

    New words are as likely as distinct ones among all (the Witten-Bell estimate); that share of the
    probability goes to words spelled in pieces, the rest to whole words.
    """
    known, spelled = scores.tolist(), distinct / max(1, n + distinct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks)
        for batch in batches:
            words, times = batch.column("word").to_pylist(), batch.column("times").to_numpy()
            marginal = np.array(
                [known[-1] if word == END else log_marginal(b" " + word, encoder, known) for word in words]
            )
            if n:
                with np.errstate(divide="ignore"):
                    marginal = np.logaddexp(np.log(spelled) + marginal, np.log((1 - spelled) * times / n))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.log10(times + 1.0)), pa.array(marginal / log(10))],
                ["word", "times", "base", "score"],
            )

    return run


_PARTIAL = (
    "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, score double, "
    "word binary, repeats long"
)


def _sum_sent(sent: dict[bytes, int], known: np.ndarray, base: np.ndarray, score: np.ndarray):
    """One row per text with the sums over the words sent, and one for each of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = totals.task_number() << 33
        for batch in batches:
            texts, others, kept = [], [], zip(*(batch.column(c) for c in ("doc_id", "held_out", "text")), strict=True)
            for doc_id, held_out, text in kept:
                words = split_words(text.as_py())
                words.append(END)
                at = np.fromiter(map(sent.get, words, [-1] * len(words)), np.int64, len(words))
                rest = Counter([words[k] for k in np.flatnonzero(at < 0)])
                at = at[at >= 0]
                sums = int(known[at].sum()), float(base[at].sum()), float(score[at].sum())
                # A word of its own, with a space, keeps this row apart from all real words.
                texts.append((row, doc_id.as_py(), held_out.as_py(), len(words), *sums, b" %d" % row, 0))
                others += [(row, word, n) for word, n in rest.items()]
                row += 1
            yield _partial(list(zip(*texts, strict=True)))
            if others:
                rows, words, repeats = zip(*others, strict=True)
                none = [None] * len(rows)
                yield _partial([rows, *[none] * 6, words, repeats])

    return run


_KINDS = (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.int64())


def _partial(columns: list) -> pa.RecordBatch:
    columns = columns or [[] for _ in _KINDS]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, _KINDS, strict=True)], [x.split()[0] for x in _PARTIAL.split(", ")]
    )


def _most_frequent(words: DataFrame, most: int) -> DataFrame:
    """At most `most` rows, all those whose count (times) is above some level; no row is sorted."""
    level = F.floor(F.log2(F.col("times") + 1.0) * 16)
    sizes = words.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, lowest = 0, None
    for row in sizes:
        total += row["count"]
        if total > most:
            break
        lowest = row["level"]
    return words.where(F.lit(False) if lowest is None else level >= lowest)


def score_documents(documents: DataFrame, held_out: Column, ranks: bytes) -> DataFrame:
    """Scores of each row of `documents` (doc_id, text), learned from those not `held_out`.

    n_tokens: words and the end. n_known: those that occur in training texts. train_tokens: all
    tokens there. base_score: log10 probability under single word counts, with 1 added to each.
    score: log10 of the marginal probability over all splits into known words and the pieces of
    `ranks`, the content of a rank file. A null or empty text is its end token alone.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    counted = documents.select("text", "held_out").mapInArrow(_count_words, _COUNTS)
    counted = materialize(counted.groupBy("word").agg(F.sum("times").alias("times")), "word-counts")
    n, distinct = counted.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count_if(F.col("times") > 0)).first()

    size = 1 + max(encoder_of(ranks).tokens)
    uses = totals.total(counted.mapInArrow(_count_pieces(ranks, size), totals.SCHEMA), size + 1) + SMOOTHING
    scores = np.log(uses / uses.sum())
    words = materialize(counted.mapInArrow(_score_words(ranks, scores, n, distinct), _SCORES), "word-scores")

    sent = _most_frequent(words, MOST_SENT).toPandas()
    places = {bytes(word): k for k, word in enumerate(sent["word"])}
    arrays = (sent["times"].to_numpy() > 0, sent["base"].to_numpy(float), sent["score"].to_numpy(float))
    partial = documents.mapInArrow(_sum_sent(places, *arrays), _PARTIAL).alias("d")
    joined = partial.join(words.alias("w"), F.col("d.word") == F.col("w.word"), "left")
    add = lambda own, other: F.sum(F.coalesce(own, F.lit(0)) + F.coalesce(F.col("repeats") * other, F.lit(0)))
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            add(F.col("n_known"), (F.col("w.times") > 0).cast("long")).alias("n_known"),
            add(F.col("d.base"), F.col("w.base")).alias("base"),
            add(F.col("d.score"), F.col("w.score")).alias("score"),
        )
        .select(
            "doc_id", "held_out", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
            (F.col("base") - F.col("n_tokens") * log10(n + distinct + 1)).alias("base_score"), "score",
        )
    )
