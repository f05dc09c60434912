"""Byte-level byte-pair encoding by a finite-state transducer, and streaming decoding.

Merging pairs by rank gives the only sequence of tokens in which every neighbouring pair, merged on
its own, stays as it is. So the merges compile into a machine whose states are the last token
written. It looks ahead as far as a token goes on, at most the length of the longest one, and writes
the longest token that stays as it is behind the last. Which one that is depends on the state and the
longest token ahead alone; these transitions are made deterministic one by one, when first met. Now
and then a token leads to a place where none can follow. It is taken back for the next shorter one,
and the place is never tried again, so the work stays in proportion to the text.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from reelstats.llm import words as W

#: How texts are split before encoding, with white space as Unicode defines it.
PATTERN = (
    r" ?\p{L}++|'(?:s|t|re|ve|m|ll|d)| ?\p{N}++| ?[^\p{White_Space}\p{L}\p{N}]++"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Transitions, and tokens of space-separated parts of up to LONGEST characters, that are kept.
MOST_KEPT, LONGEST = 500_000, 48
#: Token ids that the decoder reads at once.
CHUNK = 1 << 16


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks by token, from lines of a base64 token and its rank."""
    return {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}


class Encoder:
    """The transducer of one rank table."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._child: dict[int, int] = {}  # (node, byte) to node; the root is 0
        self._token: list[int] = [-1]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self._child.setdefault(node << 8 | byte, len(self._token))
                if node == len(self._token):
                    self._token.append(-1)
            self._token[node] = rank
        self._length = {rank: len(token) for token, rank in ranks.items()}
        self._most = max(self._length.values())
        self._made_of: dict[int, tuple[int, int]] = {}
        self._shorter: dict[int, int] = {}
        self._next: dict[int, int] = {}  # (last token or -1, longest ahead) to the next token
        self._parts: dict[str, bytes] = {}

    @property
    def trie(self) -> tuple[dict[int, int], list[int]]:
        """Next node by node << 8 | byte, from the root 0, and the token that ends at each node or -1."""
        return self._child, self._token

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens that were merged last to make `token`; a single byte is both itself."""
        if token not in self._made_of:
            data = self.tokens[token]
            parts = [data[k : k + 1] for k in range(len(data))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
                k = ranks.index(min(ranks))
                parts[k : k + 2] = [parts[k] + parts[k + 1]]
            self._made_of[token] = self.ranks[parts[0]], self.ranks[parts[-1]]
        return self._made_of[token]

    def stable(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are when their bytes are merged anew.

        Goes back through the merges at their border, the latest first. The two tokens that meet
        there would have been merged if that came before the merge just undone, or, for one that
        begins at the border, at the same rank: equal pairs are merged from left to right.
        """
        tokens, ranks, limit = self.tokens, self.ranks, 1 << 60
        while True:
            if ranks.get(tokens[left] + tokens[right], 1 << 60) < limit:
                return False
            last_left, last_right = len(tokens[left]) == 1, len(tokens[right]) == 1
            if last_left and last_right:
                return True
            if last_right or (not last_left and left > right):
                left, limit = self._halves(left)[1], left
            else:
                right, limit = self._halves(right)[0], right + 1

    def shorter(self, token: int) -> int:
        """The longest token that `token` begins with, other than itself; -1 if there is none."""
        if token not in self._shorter:
            data = self.tokens[token]
            parts = (self.ranks.get(data[:k], -1) for k in range(len(data) - 1, 0, -1))
            self._shorter[token] = next((part for part in parts if part >= 0), -1)
        return self._shorter[token]

    def follow(self, last: int, ahead: int) -> int:
        """The longest token at the beginning of `ahead` that stays as it is behind `last`, or -1.

        At the start of a piece `last` is -1.
        """
        key = last << 32 | ahead
        if key not in self._next:
            if len(self._next) >= MOST_KEPT:
                self._next.clear()
            token = ahead
            while last >= 0 <= token and not self.stable(last, token):
                token = self.shorter(token)
            self._next[key] = token
        return self._next[key]

    def encode_bytes(self, data: bytes) -> list[int]:
        """Tokens of one piece of text."""
        child, token_at, length, known = self._child, self._token, self._length, self._next
        if data in self.ranks:
            return [self.ranks[data]]
        out: list[int] = []
        closed: set[int] = set()  # places where no token can follow
        longest: dict[int, int] = {}
        place, last, end = 0, -1, len(data)
        while place < end:
            token = longest.get(place, -1)
            if token < 0:
                node = 0
                for byte in data[place : place + self._most]:
                    node = child.get(node << 8 | byte, -1)
                    if node < 0:
                        break
                    if token_at[node] >= 0:
                        token = token_at[node]
                longest[place] = token
            while True:
                found = known.get(last << 32 | token)
                token = self.follow(last, token) if found is None else found
                if token >= 0 and place + length[token] in closed:
                    token = self.shorter(token)
                    if token >= 0:
                        continue
                if token >= 0:
                    break
                closed.add(place)
                taken = out.pop()
                place -= length[taken]
                last, token = (out[-1] if out else -1), self.shorter(taken)
            out.append(token)
            last = token
            place += length[token]
        return out

    def forget_parts(self) -> None:
        self._parts.clear()

    def _encode_pieces(self, text: str) -> bytes:
        out = []
        for piece in _SPLIT.findall(text):
            known = self._parts.get(piece[1:]) if piece[0] == " " else None
            out.append(known or array("i", self.encode_bytes(piece.encode())).tobytes())
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a whole text, each match of PATTERN encoded separately.

        No match goes on from another character to a space. So texts whose spaces all follow such
        characters are cut before every space, and most parts are known already.
        """
        if _AFTER_SPACE.search(text):
            return np.frombuffer(self._encode_pieces(text), np.int32)
        first, *parts = text.split(" ")
        known, long = self._parts, {}
        new = {part for part in set(parts) if part not in known}
        if len(known) + len(new) > MOST_KEPT:
            known.clear()
            new = set(parts)
        for part in new:
            (known if len(part) <= LONGEST else long)[part] = self._encode_pieces(" " + part)
        find = (lambda part: known.get(part) or long[part]) if long else known.__getitem__
        return np.frombuffer(self._encode_pieces(first) + b"".join(map(find, parts)), np.int32)


_SPLIT = regex.compile(PATTERN)
_AFTER_SPACE = regex.compile(r"\p{White_Space} ")


@lru_cache(maxsize=2)
def encoder_of(content: bytes) -> Encoder:
    """One encoder for each rank table and Python worker."""
    return Encoder(parse_ranks(content))


def decode(ids: Iterable[int], tokens: dict[int, bytes]) -> Iterator[str]:
    """The text of a stream of tokens, as it becomes known.

    Tokens may end inside a character; an incremental UTF-8 decoder holds back its first bytes
    until the rest arrives. Bytes that no text has become the replacement character.
    """
    machine = codecs.getincrementaldecoder("utf-8")("replace")
    ids = list(ids)
    for start in range(0, len(ids), CHUNK):
        yield machine.decode(b"".join(map(tokens.__getitem__, ids[start : start + CHUNK])))
    yield machine.decode(b"", True)


def _with(frame: DataFrame, dropped: str, added: str) -> tuple[DataFrame, StructType]:
    kept = frame.drop(dropped)
    return kept, StructType(kept.schema.fields + StructType.fromDDL(added).fields)


def encode_documents(documents: DataFrame, ranks: bytes) -> DataFrame:
    """`documents` with their tokens in ids; null and empty texts have none."""
    kept, schema = _with(documents, "ids", "ids array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(ranks)
        for batch in batches:
            _, offsets = W.utf8(batch.column("text"))
            for first, last in W.groups(offsets, 2 * W.PIECE):
                part = batch.slice(first, last - first)
                ids = [encoder.encode(text.as_py() or "") for text in part.column("text")]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "ids"])
        encoder.forget_parts()  # the worker lives on and may do other work next

    return kept.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """`encoded` with the text of its ids in decoded; null and empty ids give the empty text."""
    kept, schema = _with(encoded, "decoded", "decoded string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
        for batch in batches:
            column = batch.column("ids")
            texts = ["".join(decode(ids.values.to_numpy().tolist() if ids.is_valid else (), tokens)) for ids in column]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return kept.mapInArrow(run, schema)
