"""Repair of conversations: the cheapest edits after which user and assistant take turns.

A well-formed conversation is empty, or an optional system turn and then pairs of a user's and an
assistant's turn. Four states say how far one has come, and a turn may be kept, given another role or
deleted, or an empty one inserted. Costs of reaching each state from the front and from the back meet
in the middle of a conversation; the best state there splits the work in two, so that the edits are
found again in memory that grows with the number of turns alone, one byte for each.

Spark sorts the turns of each conversation twice into one stream: first what the edits depend on,
then the texts. No task ever holds the texts of a conversation.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cache, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Costs(NamedTuple):
    """Of each edit, and of a turn that stays though its text is cut off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    cut_off: int = 5


#: States: nothing yet, after the system turn, after a user's turn, after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Role that an inserted or changed turn takes in each state.
_ROLE = ("user", "user", "assistant", "user")
#: A turn's code is its initial's place here plus one of the three kinds below.
_INITIALS = "sua?"
FINE, CUT_OFF, USELESS = 0, 4, 8
_END = 12

Moves = tuple[dict[int, tuple[int, str]], ...]


@cache
def _moves(costs: Costs) -> tuple[Moves, ...]:
    """For each code and state: cost and letters of the best way to every next state.

    Turns inserted before one belong to its letters, so no way's letters begin another's.
    """
    table = []
    for code in range(_END + 1):
        ways = []
        for state in range(4):
            found: dict[int, tuple[int, str]] = {}
            at = state
            for inserted in range(3):  # more would only come round again
                paid, letters = inserted * costs.insert, "I" * inserted
                if code == _END:
                    options = [(START, 0, "")] if at in (START, ASSISTANT) else []
                else:
                    options = [(at, costs.delete, "D")]
                    if code < USELESS:
                        more = costs.cut_off if code >= CUT_OFF else 0
                        options.append((_NEXT[at][_ROLE[at][0]], costs.rerole + more, "R"))
                        if (kept := _NEXT[at].get(_INITIALS[code % 4])) is not None:
                            options.append((kept, more, "K"))
                for to, cost, letter in options:
                    found[to] = min(found.get(to, (paid + cost, "~")), (paid + cost, letters + letter))
                at = _NEXT[at][_ROLE[at][0]]
            ways.append(found)
        table.append(tuple(ways))
    return tuple(table)


def _from_front(codes: bytes, state: int, table: tuple[Moves, ...]) -> dict[int, tuple[int, int]]:
    """Least cost of reaching each state, and how its letters rank among those of the others."""
    front = {state: (0, 0)}
    for code in codes:
        moves, best = table[code], {}
        for at, (cost, rank) in front.items():
            for to, (more, letters) in moves[at].items():
                way = (cost + more, rank, letters)
                if to not in best or way < best[to]:
                    best[to] = way
        order = sorted(best, key=lambda to: best[to][1:])
        front = {to: (best[to][0], k) for k, to in enumerate(order)}
    return front


def _from_back(codes: bytes, state: int, table: tuple[Moves, ...]) -> dict[int, int]:
    """Least cost of getting from each state to the given one."""
    back = {state: 0}
    for code in reversed(codes):
        back = {
            at: min(reached)
            for at in range(4)
            if (reached := [more + back[to] for to, (more, _) in table[code][at].items() if to in back])
        }
    return back


def _letters(codes: bytes, first: int, last: int, table: tuple[Moves, ...]) -> str:
    """Least letters among the cheapest ways through all codes from one state to another."""
    if len(codes) == 1:
        return table[codes[0]][first][last][1]
    half = len(codes) // 2
    front, back = _from_front(codes[:half], first, table), _from_back(codes[half:], last, table)
    middle = min(front.keys() & back.keys(), key=lambda s: (front[s][0] + back[s], front[s][1]))
    return _letters(codes[:half], first, middle, table) + _letters(codes[half:], middle, last, table)


def cheapest_edits(codes: bytes, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and letters (K keep, R give another role, D delete, I insert) of the best repair.

    Of equally cheap ones, that with the least letters.
    """
    table, codes = _moves(costs), codes + bytes([_END])
    return _from_back(codes, START, table)[START], _letters(codes, START, START, table)


_edits_of_short = lru_cache(1 << 16)(cheapest_edits)  # most short conversations are alike

_FACTS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = f"conv_id long, edit string, role string, text string, found struct<{_FACTS.replace(' ', ':').replace(',:', ',')}>"
_OUT = pa.schema([
    ("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string()),
    ("found", pa.struct([(x.split()[0], pa.string() if x.endswith("string") else pa.int64()) for x in _FACTS.split(", ")])),
])


class _Conversation:
    """What is known of the conversation that the stream has come to."""

    def __init__(self, costs: Costs):
        self.costs, self.codes, self.digests = costs, bytearray(), array("q")
        self.illegal, self.turns, self.least, self.latest, self.letters = 0, 0, None, None, None

    def add(self, turn: int | None, initial: str, kind: int, digest: int) -> None:
        if self.codes and _INITIALS[self.codes[-1] % 4] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.codes.append(_INITIALS.find(initial if initial in ("s", "u", "a") else "?") + kind)
        self.digests.append(digest)
        if turn is not None and turn != self.latest:
            self.turns, self.latest = self.turns + 1, turn
            self.least = turn if self.least is None else self.least

    def solve(self) -> dict[str, object]:
        """Counts of faults, cost and edits; turns seen before are useless, too."""
        codes, blank, twice = np.frombuffer(bytes(self.codes), np.uint8).copy(), 0, 0
        blank = int((codes >= USELESS).sum())
        again = np.ones(len(codes), bool)
        again[np.unique(np.frombuffer(self.digests, np.int64), return_index=True)[1]] = False
        again &= codes < USELESS
        codes[again] = codes[again] % 4 + USELESS
        solve = _edits_of_short if len(codes) <= 64 else cheapest_edits
        cost, audit = solve(codes.tobytes(), self.costs)
        self.letters, self.at, self.state = audit, 0, START
        return {
            "gaps": self.latest - self.least + 1 - self.turns if self.turns else 0, "blank": blank,
            "duplicate": int(again.sum()), "truncated": int(((codes >= CUT_OFF) & (codes < USELESS)).sum()),
            "illegal": self.illegal, "cost": cost, "audit": audit,
        }

    def repair(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """The next turn (edit, role, text), with those inserted before it."""
        while True:
            edit, self.at = self.letters[self.at], self.at + 1
            if edit in "IR":
                role_now = _ROLE[self.state]
                self.state = _NEXT[self.state][role_now[0]]
                yield edit, role_now, "" if edit == "I" else text
            else:
                if edit == "K":
                    self.state = _NEXT[self.state][role[0]]
                yield edit, role, text
            if edit != "I":
                return

    def rest(self) -> Iterator[tuple[str, str, str]]:
        """Turns inserted at the end."""
        for edit in self.letters[self.at :] if self.letters else "":
            role = _ROLE[self.state]
            self.state = _NEXT[self.state][role[0]]
            yield edit, role, ""


def _repair(costs: Costs) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, key = None, None
        for batch in batches:
            out = []
            for row in zip(*(batch.column(c).to_pylist() for c in _STREAM), strict=True):
                conv_id, second, turn, role, text, kind, digest = row
                if current is None or conv_id != key:
                    out += [(key, *x, None) for x in current.rest()] if current else []
                    current, key = _Conversation(costs), conv_id
                if not second:
                    current.add(turn, role[:1], kind, digest)
                    continue
                if current.letters is None:
                    out.append((key, None, None, None, current.solve()))
                out += [(key, *x, None) for x in current.repair(role, text)]
            yield _rows(out)
        if current:
            yield _rows([(key, *x, None) for x in current.rest()])

    return run


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(_OUT)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _OUT, strict=True)], schema=_OUT)


_STREAM = ("conv_id", "second", "turn", "role", "text", "kind", "digest")


def repair_conversations(conversations: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Repaired turns of all `conversations` (conv_id, turn, role, text), in order within a partition.

    For each conversation comes one row with `found`: how many turns are missing in their numbering,
    blank, repeated and cut off (a turn counts for the first of these), how many neighbours' roles do
    not follow each other, and the cost and letters of the edits. Then comes a row for each turn with
    its edit, role and text; deleted turns (edit D) are listed, too.

    Turns are taken by number, those without one first; equal numbers by role, then text. Null roles
    and texts count as a single space. Rows without a conv_id form a conversation of their own. Other
    columns are left out.
    """
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    kind = F.when(last == "", USELESS).when(last.isin(".", "!", "?"), FINE).otherwise(CUT_OFF)
    turns = (
        conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
        .withColumns({"kind": kind, "digest": F.xxhash64("role", "text"), "begins": F.substring("text", 1, 40)})
        .withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("text", F.when(F.col("second"), F.col("text")))
    )
    order = ["conv_id", "second", "turn", "role", "begins", "digest"]
    return turns.repartition("conv_id").sortWithinPartitions(*order).select(*_STREAM).mapInArrow(_repair(costs), REPAIRED)
