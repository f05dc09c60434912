"""Repaired conversations against every possible list of edits. All turns are made up for these tests."""

import itertools
import random
import re

import pytest

from reelstats.llm import conversations as C

FORM = re.compile(r"(s?(ua)+)?\Z")


def every_repair(codes, costs):
    """Cost and letters of the best repair among all with at most two insertions in each gap."""
    best = None
    gaps = [""] + ["I" * k + r for k in (1, 2) for r in [""]]
    for inserts in itertools.product(range(3), repeat=len(codes) + 1):
        for edits in itertools.product("DKR", repeat=len(codes)):
            cost, letters, roles = 0, "", [""]
            for k, n in enumerate(inserts):
                letters += gaps[n]
                cost += n * costs.insert
                roles = [r + "".join(x) for r in roles for x in itertools.product("ua", repeat=n)]
                if k < len(codes):
                    letters += edits[k]
                    if edits[k] == "D":
                        cost += costs.delete
                        continue
                    if codes[k] >= C.USELESS:
                        break
                    cost += costs.cut_off * (codes[k] >= C.CUT_OFF) + costs.rerole * (edits[k] == "R")
                    new = "ua" if edits[k] == "R" else "sua?"[codes[k] % 4]
                    roles = [r + x for r in roles for x in new]
            else:
                if (best is None or (cost, letters) < best) and any(FORM.match(r) for r in roles):
                    best = (cost, letters)
    return best


@pytest.mark.parametrize("costs", [C.Costs(), C.Costs(3, 4, 1, 2), C.Costs(1, 1, 1, 1), C.Costs(2, 6, 2, 0)])
def test_edits_are_the_least_of_the_cheapest(costs):
    draw = random.Random(4)
    for n in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3, 3, 3):
        codes = bytes(draw.randrange(12) for _ in range(n))
        assert C.cheapest_edits(codes, costs) == every_repair(codes, costs), codes


def test_long_conversations_are_repaired_in_pieces():
    codes = bytes([0] + [1, 2] * 5000 + [2] + [1, 2] * 5000)
    cost, letters = C.cheapest_edits(codes)
    assert (cost, len(letters), letters.count("D")) == (2, len(codes), 1)


def test_turns_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
        (2, 0, "system", "Rules."), (2, 1, "user", "Why?"), (2, 2, "user", "Why?"), (2, 4, "assistant", "So."),
        (3, None, None, None), (3, 5, "user", "cut"), (3, 5, "user", "\n\t "),
        (None, 1, "user", "Hm."), (None, 2, "user", "Ah!"), (4, 7, "assistant", ""),
    ]
    made = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn int, role string, text string, found int")
    out = C.repair_conversations(made).collect()
    found = {r.conv_id: tuple(r.found) for r in out if r.found}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (1, 0, 1, 0, 1, 2, "KKDK"), 3: (0, 2, 0, 1, 2, 6, "DDD"),
        None: (0, 0, 0, 0, 1, 1, "KR"), 4: (0, 1, 0, 0, 0, 2, "D"),
    }
    kept = lambda key: [(r.edit, r.role, r.text) for r in out if r.conv_id == key and r.edit]
    assert kept(None) == [("K", "user", "Hm."), ("R", "assistant", "Ah!")]
    assert kept(2)[2] == ("D", "user", "Why?")
    assert C.repair_conversations(made.limit(0)).count() == 0


def test_inserted_turns_are_written(spark):
    made = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "You?")], "conv_id long, turn long, role string, text string")
    out = C.repair_conversations(made, C.Costs(9, 9, 1, 9)).where("edit is not null").collect()
    assert [(r.edit, r.role, r.text) for r in out] == [
        ("K", "user", "Hi."), ("I", "assistant", ""), ("K", "user", "You?"), ("I", "assistant", ""),
    ]
