"""Words of whole texts as 64-bit hashes, computed for Arrow batches at once.

A word is a run of characters other than space and the control characters tab to carriage return.
All work is on the UTF-8 bytes of a batch, in pieces of bounded size, so one very long text needs
only a few bytes of memory for each of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes that end a word.
SPACES = (0x20, *range(0x09, 0x0E))
#: Words in a shingle.
SHINGLE = 5
#: Bytes of text worked on at once.
PIECE = 1 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SPACES)] = False
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def small(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most so many rows, for what is larger than the texts it comes from."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, nulls as empty texts, and where each text begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    column = pc.fill_null(column, "") if column.null_count else column
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def groups(offsets: np.ndarray, most: int = PIECE) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most `most` bytes together, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + most, side="right")) - 1
        last = min(n, max(first + 1, last))
        yield first, last
        first = last


def word_bounds(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = _IS_WORD
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and how many words come before each text.

    `inside` says for each byte value whether it belongs to words.
    """
    inside = inside[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[offsets] = True  # words never run from one text into the next
    cuts = np.flatnonzero(edge)
    kept = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][kept], cuts[1:][kept]
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash of each word; `lower` folds A to Z first."""
    out = np.empty(len(starts), np.uint64)
    fold, first = (_LOWER if lower else _SAME), 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, side="right")))
        a, b = starts[first:last], ends[first:last]
        length = b - a
        place = np.arange(a[0], b[-1]) - np.repeat(a, np.diff(np.append(a, b[-1])))
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(place.max()) + 1, _STEP))
            value = _BYTE_VALUE[fold[data[a[0] : b[-1]]]] * powers[place]
            value[place >= np.repeat(length, np.diff(np.append(a, b[-1])))] = 0  # what lies between words
            out[first:last] = mix(np.add.reduceat(value, a - a[0]) + length.astype(np.uint64))
        first = last
    return out


def shingle_hashes(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hashes of all runs of `size` words of one text; of the whole text if it has fewer."""
    if not len(words):
        return words
    with np.errstate(over="ignore"):
        run, step = min(size, len(words)), _BASE
        total = np.zeros(len(words) - run + 1, np.uint64)
        for k in range(run):
            total += words[k : k + len(total)] * step
            step = step * _STEP
        return mix(total + np.uint64(run))


def texts_as_words(
    column: pa.Array, lower: bool, inside: np.ndarray = _IS_WORD
) -> Iterator[tuple[int, np.ndarray]]:
    """Position in the column and word hashes of each text, in order."""
    data, offsets = utf8(column)
    for first, last in groups(offsets):
        part, at = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        starts, ends, before = word_bounds(part, at, inside)
        hashes = word_hashes(part, starts, ends, lower)
        for k in range(last - first):
            yield first + k, hashes[before[k] : before[k + 1]]
