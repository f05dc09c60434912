"""Periodic runs: stretches of words that repeat with a fixed period, at least four times over.

Two places of a text form a maximal pair if the words from each on agree, and neither the words
before them nor those after the agreement do. A run of period q is exactly such a pair q words apart
whose common words span at least three periods. All pairs come from the intervals of the text's
sorted suffixes that share a beginning, visited from the longest beginning down; places that follow
the same word form one class, and only places of different classes are paired.

Any run repeats its first five words, so only suffixes whose five first words occur again are sorted.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelstats.llm import words as W

#: A run is at least LEAST words long and holds at least PERIODS periods.
LEAST, PERIODS = 6, 4
#: Words that the two places of any such pair have in common at least.
COMMON = min(max(LEAST - q, (PERIODS - 1) * q) for q in range(1, LEAST + 1))


def _dense(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows by these columns, the first one foremost, and where a new row begins."""
    order = np.lexsort(columns[::-1])
    new = np.ones(len(order), bool)
    new[1:] = False
    for column in columns:
        own = column[order]
        new[1:] |= own[1:] != own[:-1]
    return order, new


def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places whose COMMON words from there on occur elsewhere in the same text."""
    if len(words) <= COMMON:
        return np.zeros(0, np.int64)
    inside = np.flatnonzero(text[: -COMMON + 1] == text[COMMON - 1 :])
    with np.errstate(over="ignore"):
        own = W.mix(text.astype(np.uint64))[inside]
        for k in range(COMMON):
            own = W.mix(own + words[inside + k])
    order = np.argsort(own)
    same = np.concatenate(([False], own[order][1:] == own[order][:-1], [False]))
    return np.sort(inside[order[same[1:] | same[:-1]]])


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places with repeated beginnings by text and suffix, and how many words each shares with the one before.

    Suffixes are ranked by their first COMMON words, then by twice as many in each round.
    """
    starts = _repeated(words, text)
    if not len(starts):
        return starts, starts
    n = len(words)
    ranked = np.unique(np.concatenate([starts, starts + COMMON]))
    ranked = ranked[ranked < n]
    # A word beyond the end of the text ranks as 0, below all others.
    window = [text[ranked]]
    for k in range(COMMON):
        at = np.minimum(ranked + k, n - 1)
        window.append(np.where((ranked + k < n) & (text[at] == text[ranked]), words[at] | np.uint64(1), np.uint64(0)))
    order, new = _dense(*window)
    rank = np.full(n + 1, -1, np.int32)
    rank[ranked[order]] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    levels, width = [rank], COMMON
    while True:
        own = rank[starts]
        order = np.argsort(own, kind="stable")
        tied = np.concatenate(([False], own[order][1:] == own[order][:-1], [False]))
        open_ = starts[order[tied[1:] | tied[:-1]]]
        if not len(open_):
            break
        second = rank[np.minimum(open_ + width, n)]
        order, new = _dense(rank[open_], second)
        first = rank[open_][order]
        begins = np.concatenate(([True], first[1:] != first[:-1]))
        at = np.arange(len(order))
        rank = rank.copy()
        rank[open_[order]] = (
            first + np.maximum.accumulate(np.where(new, at, 0)) - np.maximum.accumulate(np.where(begins, at, 0))
        )
        levels.append(rank)
        width *= 2
    suffixes = starts[np.argsort(rank[starts])]
    return suffixes, _common_words(suffixes, words, text, levels)


def _common_words(suffixes: np.ndarray, words: np.ndarray, text: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the one before it, by ever shorter equal blocks."""
    n, a, b = len(words), suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        rank, width = levels[k], COMMON << k
        left, right = rank[np.minimum(a + shared, n)], rank[np.minimum(b + shared, n)]
        shared += np.where((left == right) & (left >= 0), width, 0)
    going = np.ones(len(a), bool)
    for _ in range(COMMON - 1):
        i, j = a + shared, b + shared
        going &= (i < n) & (j < n)
        i, j = np.minimum(i, n - 1), np.minimum(j, n - 1)
        going &= (words[i] == words[j]) & (text[i] == text[a]) & (text[j] == text[a])
        shared += going
    shared[text[a] != text[b]] = 0
    return np.concatenate(([0], shared))


def maximal_pairs(suffixes: np.ndarray, shared: np.ndarray, before: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """First place, distance and common words of all maximal pairs close enough to be a run.

    `before` names the word that each suffix follows. Neighbouring intervals are joined two at a time,
    the smaller one into the larger. Places of a single class can't form a pair and stay an unsorted
    list; in a joined list, only neighbours can be one smallest period apart.
    """
    if not len(suffixes):
        return
    class_of = dict(zip(suffixes.tolist(), before.tolist(), strict=True))
    depths = np.where(shared >= COMMON, shared, 0).tolist()[1:] + [0]
    waiting: list[tuple[int, int | None, list[int]]] = []  # words in common, class if only one, places
    for place, depth in zip(suffixes.tolist(), depths, strict=True):
        kind, own = class_of[place], [place]
        while waiting and waiting[-1][0] >= depth:
            common, other_kind, other = waiting.pop()
            small, large = (own, other) if len(own) < len(other) else (other, own)
            if kind == other_kind and kind is not None:
                large += small
                own = large
                continue
            if kind is not None:
                own.sort()
            if other_kind is not None:
                other.sort()
            reach = common // (PERIODS - 1)
            for x in small:
                k = bisect_left(large, x)
                for a, b in ((large[k - 1], x) if k else (x, x), (x, large[k]) if k < len(large) else (x, x)):
                    if 0 < b - a <= reach and common + b - a >= LEAST and class_of[a] != class_of[b]:
                        yield a, b - a, common
            if 8 * len(small) < len(large):
                for x in small:
                    insort(large, x)
            else:
                large += small
                large.sort()
            kind, own = None, large
        if depth:
            waiting.append((depth, kind, own))


def _runs(words: np.ndarray, text: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Text, start, length and period of all runs, in that order; `first` is each text's first word."""
    suffixes, shared = sorted_suffixes(words, text)
    # The first word of a text follows no word: it is in a class of its own.
    before = np.where(suffixes == first[text[suffixes]], np.uint64(0), words[suffixes - 1] | np.uint64(1))
    rows = [(a, common + period, period) for a, period, common in maximal_pairs(suffixes, shared, before)]
    found = np.array(sorted(rows), np.int64).reshape(-1, 3)
    # A multiple of the period pairs up, too; the smallest one counts.
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[new]
    owner = text[found[:, 0]]
    found[:, 0] -= first[owner]
    out = np.column_stack([owner, found])
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _collapse(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The given words of n texts, one space between them, as bytes; and the length of each text."""
    joined = np.concatenate((text[1:] == text[:-1], [False])).astype(np.int64) if len(text) else text
    size = ends - starts + joined
    total = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(total[-1]) + np.repeat(starts - total[:-1], size)
    out = np.append(data, np.uint8(0x20))[source]
    out[total[1:][joined > 0] - 1] = 0x20
    return out, np.bincount(text, size, n).astype(np.int64)


_ADDED = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _scan(column: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Number of words, runs and collapsed text of every text."""
    data, offsets = W.utf8(column)
    counts, found, sizes, pieces = [], [], [], []
    for first, last in W.groups(offsets):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, edges = W.word_bounds(part, at)
        n = np.diff(edges)
        text = np.repeat(np.arange(last - first), n)
        runs = _runs(W.word_hashes(part, starts, ends, lower=False), text, edges)
        change = np.zeros(len(starts) + 1, np.int64)
        places = edges[runs[:, 0]] + runs[:, 1]
        np.add.at(change, places + runs[:, 3], 1)
        np.add.at(change, places + runs[:, 2], -1)
        kept = np.cumsum(change)[:-1] == 0
        out, size = _collapse(part, starts[kept], ends[kept], text[kept], last - first)
        counts.append(n)
        sizes.append(size)
        pieces.append(out)
        runs[:, 0] += first
        found.append(runs)
    join = lambda parts, empty: np.concatenate([empty, *parts])
    none = np.zeros(0, np.int64)
    runs = join(found, np.zeros((0, 4), np.int64))
    ends = np.concatenate(([0], np.cumsum(np.bincount(runs[:, 0], minlength=len(column))))).astype(np.int32)
    structs = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(_RUN))
    at = np.concatenate(([0], np.cumsum(join(sizes, none)))).astype(np.int64)
    text = pa.py_buffer(join(pieces, np.zeros(0, np.uint8)))
    collapsed = pa.Array.from_buffers(pa.large_string(), len(column), [None, pa.py_buffer(at), text])
    return pa.array(join(counts, none)), pa.ListArray.from_arrays(pa.array(ends), structs), collapsed.cast(pa.string())


def find_runs(documents: DataFrame) -> DataFrame:
    """`documents` with n_words, runs and collapsed, found in each whole text.

    A run (start, length, period, in words counted from 0) is a stretch whose words recur `period`
    words later, with no smaller period, that no neighbouring word extends; it has at least LEAST
    words and PERIODS periods. Runs are ordered by start, then period. collapsed: the text's words,
    one space between them, without those that a run contains after its first period. Null and empty
    texts have no words and an empty collapsed text. Columns of these names are replaced.
    """
    kept = documents.drop("n_words", "runs", "collapsed")
    schema = StructType(kept.schema.fields + StructType.fromDDL(_ADDED).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small(batches):
            added = _scan(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "n_words", "runs", "collapsed"])

    return kept.mapInArrow(run, schema)
