"""Periodic runs against a search by every period, on random words from small vocabularies."""

import random
import re

from reelstats.llm import periods

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_every_period(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = None
        for k, equal in enumerate(same):
            if equal and start is None:
                start = k
            elif not equal and start is not None:
                length = k - start + q
                if length >= max(6, 4 * q):
                    found.setdefault((start, length), q)  # smaller periods come first
                start = None
    return sorted([(a, n, q) for (a, n), q in found.items()], key=lambda r: (r[0], r[2]))


def without_repeats(words, runs):
    inside = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in inside)


def random_text(draw):
    words = [draw.choice("abcdé"[: draw.randint(1, 4)]) for _ in range(draw.randint(0, 80))]
    if words and draw.random() < 0.7:
        a = draw.randrange(len(words))
        p = 1 + (len(words) - a) // draw.randint(3, 10)
        words = [w if k < a else words[a + (k - a) % p] for k, w in enumerate(words)] + words[: draw.randint(0, 9)]
    return draw.choice(["", " "]) + draw.choice([" ", "\n", " \t"]).join(words) + draw.choice(["", "\n"])


def test_runs_equal_those_of_every_period(spark):
    draw = random.Random(8)
    texts = [None, "", " \n ", "a", "a " * 5, "a " * 6, "ab " * 3000, "a b\x1c " * 2000 + "c"]
    texts += [random_text(draw) for _ in range(1500)]
    rows = spark.createDataFrame([(k, t, 3) for k, t in enumerate(texts)], "doc_id long, text string, runs int")
    out = {r.doc_id: r for r in periods.find_runs(rows).collect()}
    assert len(out) == len(texts)
    for k, text in enumerate(texts):
        words = WORD.findall(text or "")
        want = runs_by_every_period(words)
        got = [tuple(r) for r in out[k].runs]
        assert (out[k].n_words, got, out[k].collapsed) == (len(words), want, without_repeats(words, want)), text
    assert sum(bool(r.runs) for r in out.values()) > 500


def test_an_empty_table_gives_an_empty_one(spark):
    assert periods.find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_runs_of_one_very_long_text():
    import pyarrow as pa

    words = [str(k % 997) for k in range(200_000)]
    _, runs, text = periods._scan(pa.array([" ".join(["start", *words, "end"]), None]))
    assert runs.to_pylist() == [[{"start": 1, "length": 200_000, "period": 997}], []]
    assert text[0].as_py() == " ".join(["start", *words[:997], "end"])
