"""Document fingerprints from improbable byte windows.

Every window of 64 bytes has an entropy; windows whose entropy is rare in the whole collection tell
texts apart best. Those that are the rarest of their surroundings often enough go into Bloom
filters, a new one once the last is full. Two texts are as alike as their filters overlap beyond
what chance gives.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm import totals
from reelstats.llm import words as W

#: Bytes of a window, and neighbouring windows among which the rarest is looked for.
WINDOW = 64
#: A window is selected if it is the rarest in so many of its neighbourhoods.
OFTEN = 16
#: Texts under SHORT bytes have too few windows; theirs are of SMALL bytes, the best of every NEAR.
SHORT, SMALL, NEAR = 512, 16, 4
#: Steps of entropy that are told apart, from 0 to the 6 bits of 64 different bytes.
STEPS = 1024
#: Bits of a filter, bits set for a window, and windows in a full filter.
BITS, SET_BITS, FULL = 2048, 5, 160

_COUNT = np.arange(WINDOW + 2)
#: c log2 c for each count c, as whole numbers so that sums are exact.
_TERM = np.round(_COUNT * np.log2(np.maximum(_COUNT, 1)) * (1 << 16)).astype(np.int64)
#: What one more occurrence adds to the term of a count.
_GAIN = np.diff(_TERM)
_TOP = int(_TERM[WINDOW])
#: Bytes compared at once, few enough to stay in a processor's cache.
_NEARBY = 1 << 16
_POWERS = np.full(WINDOW, 0xD1342543DE82EF95, np.uint64)
_POWERS[0] = 1
with np.errstate(over="ignore"):
    _POWERS = np.cumprod(_POWERS)


def _step_of(sums: np.ndarray) -> np.ndarray:
    """Entropy step of windows whose terms add up to `sums`."""
    return np.minimum((_TOP - sums) * STEPS // _TOP, STEPS - 1)


def window_entropies(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Entropy step of the window that begins at each byte; windows may run out of their text.

    Moving on by one byte changes the counts of two values only: the one that enters is compared with
    the 63 bytes before it, the one that leaves with the 63 after it.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for first in range(0, n, _NEARBY):
        last = min(n, first + _NEARBY)
        for k in range(1, WINDOW):
            start = max(first, k)
            same = (data[start:last] == data[start - k : last - k]).view(np.uint8)
            before[start:last] += same
            after[start - k : last - k] += same
    change = _GAIN[before]
    change[WINDOW:] -= _GAIN[after[:-WINDOW]]
    change[WINDOW:][data[WINDOW:] == data[:-WINDOW]] = 0
    return _step_of(np.cumsum(change)[WINDOW - 1 :])


def _histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(STEPS, np.int64)
    for batch in batches:
        data, offsets = W.utf8(batch.column("text"))
        for first, last in W.groups(offsets):
            part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            steps = window_entropies(part, at)
            inside = np.ones(len(steps), bool)
            crossing = (at[1:-1, None] - np.arange(1, WINDOW)).ravel()
            inside[crossing[(crossing >= 0) & (crossing < len(steps))]] = False
            counts += np.bincount(steps[inside], minlength=STEPS)
    yield totals.vector_rows(counts, totals.task_number())


def rarity(documents: DataFrame) -> np.ndarray:
    """Rank of each entropy step, the rarest first, counted over every window of all texts.

    Windows of one or two different bytes say nothing; their steps rank last.
    """
    counts = totals.total(documents.select("text").mapInArrow(_histogram, totals.SCHEMA), STEPS)
    ranks = np.empty(STEPS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(STEPS)
    ranks[: STEPS // 6] = STEPS
    return ranks


def _select(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Where the selected windows of each text begin."""
    steps = window_entropies(data, offsets)
    keys = ranks[steps] << 32 | np.arange(len(steps))  # the leftmost of equally rare ones wins
    lowest = keys
    for width in (1, 2, 4, 8, 16, 32):
        lowest = np.minimum(lowest[:-width], lowest[width:]) if len(lowest) > width else lowest[:0]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    ends = np.arange(len(lowest)) + 2 * WINDOW - 2
    inside = text[: len(lowest)] == text[ends] if len(lowest) else np.zeros(0, bool)
    often = np.bincount(lowest[inside] & 0xFFFFFFFF, minlength=len(steps)) >= OFTEN
    chosen = np.flatnonzero(often)
    bounds = np.searchsorted(chosen, offsets)
    for k in range(len(offsets) - 1):
        own = chosen[bounds[k] : bounds[k + 1]]
        if not len(own) and offsets[k + 1] - offsets[k] >= WINDOW:
            own = np.array([keys[offsets[k] : offsets[k + 1] - WINDOW + 1].min() & 0xFFFFFFFF])
        yield own


def _hash_windows(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        hashes = np.full(len(starts), np.uint64(size))
        for k in range(size):
            hashes += W._BYTE_VALUE[data[starts + k]] * _POWERS[k]
        return W.mix(hashes)


def _short_features(data: np.ndarray) -> np.ndarray:
    """Hashes of the small windows with the most different bytes among their neighbours."""
    size = min(SMALL, len(data))
    windows = np.sort(np.lib.stride_tricks.sliding_window_view(data, size), axis=1)
    repeated = (windows[:, 1:] == windows[:, :-1]).sum(axis=1)
    keys = repeated << 16 | np.arange(len(windows))
    near = np.lib.stride_tricks.sliding_window_view(keys, min(NEAR, len(keys)))
    return _hash_windows(data, np.unique(near.min(axis=1)) & 0xFFFF, size)


def fingerprints(texts: list[str], ranks: np.ndarray) -> list[np.ndarray]:
    """The chained filters of each text, one row of bytes per filter; none for an empty text."""
    data, offsets = W.utf8(pa.array(texts, pa.large_string()))
    out = []
    for first, last in W.groups(offsets):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        chosen = list(_select(part, at, ranks))
        hashes = _hash_windows(part, np.concatenate([np.zeros(0, np.int64), *chosen]), WINDOW)
        done = 0
        for k, own in enumerate(chosen):
            features = hashes[done : done + len(own)]
            done += len(own)
            if 0 < at[k + 1] - at[k] < SHORT:
                features = np.concatenate([_short_features(part[at[k] : at[k + 1]]), features])
            out.append(_filters(features))
    return out


def _filters(features: np.ndarray) -> np.ndarray:
    bits = np.zeros((-(-len(features) // FULL), BITS), bool)
    row = np.arange(len(features)) // FULL
    for k in range(SET_BITS):
        bits[row, (features >> np.uint64(11 * k) & np.uint64(BITS - 1)).astype(np.int64)] = True
    return np.packbits(bits, axis=1)


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0, no more in common than by chance, to 1; two empty texts are alike.

    Each filter of the shorter chain is compared with all of the other, the best counts.
    """
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    if len(one) > len(other):
        one, other = other, one
    a, b = (np.unpackbits(x, axis=1).astype(np.float32) for x in (one, other))
    n, m = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance = n * m / BITS
    scores = (a @ b.T - chance) / np.maximum(np.minimum(n, m) - chance, 1e-6)
    return float(np.clip(scores.max(axis=1), 0.0, 1.0).mean())


def as_text(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, BITS // 8)


def fingerprint_documents(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """doc_id and fingerprint of each row; null and empty texts have the empty fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x or "" for x in batch.column("text").to_pylist()]
            found = [as_text(x) for x in fingerprints(texts, ranks)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint string")


def with_followers(documents: DataFrame) -> DataFrame:
    """Rows (part, guest, doc_id, text), so that each text is followed by its next one.

    Texts are in descending order of doc_id, nulls last, within a part and from one part to the
    next. The first text of the following part stands at the end of each, as a guest; that of the
    first part follows the last text of all. There is one part per shuffle partition.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.select("doc_id").approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)
    splits = [-float("inf"), *sorted(set(cuts) or {0.0}), float("inf")]
    place = Bucketizer(splits=splits, inputCol="at", outputCol="place", handleInvalid="keep")
    rows = rows.withColumn("at", F.coalesce(F.col("doc_id").cast("double"), F.lit(-float("inf"))))
    rows = place.transform(rows).withColumn("draw", F.xxhash64("text"))
    rows = rows.select(
        F.when(F.col("doc_id").isNull(), -1).otherwise(F.col("place")).cast("int").alias("part"),
        F.lit(False).alias("guest"), "doc_id", "draw", "text",
    )
    heads = rows.groupBy("part").agg(F.max(F.struct("doc_id", "draw")).alias("head")).orderBy(F.desc("part")).collect()
    if not heads:
        return rows
    follow = [(heads[k - 1]["part"], *heads[k]["head"]) for k in range(len(heads))]
    follow = spark.createDataFrame(follow, "part int, head_id long, head_draw long")
    same = F.col("head_id").eqNullSafe(F.col("doc_id")) & (F.col("head_draw") == F.col("draw"))
    guests = rows.drop("part").join(F.broadcast(follow), same).dropDuplicates(["part", "doc_id", "draw"])
    guests = guests.select("part", F.lit(True).alias("guest"), "doc_id", "draw", "text")
    order = ["part", "guest", F.desc_nulls_last("doc_id"), F.desc("draw")]
    return rows.union(guests).repartition(parts, "part").sortWithinPartitions(*order)


_EDITED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def compare_edited(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """How fingerprints follow edits: each text against an edited copy and against the next text.

    The edited copy has the last third of its characters replaced by the first ones of the next
    text in descending order of doc_id. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            _, offsets = W.utf8(batch.column("text"))
            for first, last in W.groups(offsets, 2 * W.PIECE):
                part = batch.slice(first, last - first)
                rows = held + list(zip(*(part.column(c).to_pylist() for c in ("guest", "doc_id", "text")), strict=True))
                yield _compare(rows, ranks)
                held = rows[-1:]

    return with_followers(documents).mapInArrow(run, _EDITED)


def _compare(rows: list[tuple], ranks: np.ndarray) -> pa.RecordBatch:
    """A row of _EDITED for each text but the last, which only follows, and guests."""
    own = fingerprints([text for _, _, text in rows], ranks)
    pairs = [k for k in range(len(rows) - 1) if not rows[k][0]]
    edited = []
    for k in pairs:
        text, after = rows[k][2], rows[k + 1][2]
        third = len(text) // 3
        edited.append(text[: len(text) - third] + after[:third])
    changed = fingerprints(edited, ranks)
    columns = (
        [rows[k][1] for k in pairs],
        [len(rows[k][2]) for k in pairs],
        [hashlib.sha256(text.encode()).hexdigest() for text in edited],
        [as_text(own[k]) for k in pairs],
        [as_text(x) for x in changed],
        [likeness(own[k], x) for k, x in zip(pairs, changed, strict=True)],
        [likeness(own[k], own[k + 1]) for k in pairs],
    )
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
    names = [x.split()[0] for x in _EDITED.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)
