"""Corpus operators on small invented rows, compared with brute force, round trips and held-out rows."""

import base64
import hashlib
import math
import os
import random
import re
import textwrap
import time
from collections import Counter

import numpy as np
import pytest
import tiktoken

from reelstats.llm import (
    archives,
    bpe,
    fingerprints,
    language,
    licences,
    likelihood,
    mixing,
    near_duplicates,
    quality,
    toxicity,
)
from reelstats.llm.jobs import rank_table

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
DOCUMENTS = "doc_id long, text string, lang string, source string"


def prose(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n))


def odd_texts():
    """Texts with every oddity that the operators promise to handle."""
    long = prose(1, 30_000)
    base = prose(2, 60)
    near = base.split()
    near[30] = "changed"
    return [
        None, "", "  \n\t ", "one", "one two three", "  é\x1c語🙂", "!!! ### 12", long, long + " end",
        base, base, base.upper(), " ".join(near), " ".join(near[:-1]), base + "\n" + base, prose(3, 8),
    ]


@pytest.fixture
def odd(spark):
    """Odd texts under distinct ids, two repeated rows, a row without an id and an extra column."""
    rows = [(k * 7, text, "en", None if k % 3 == 0 else "b") for k, text in enumerate(odd_texts())]
    rows += [rows[9], rows[9], (None, "no id but words here now", None, "a")]
    rows = [(*row, 5) for row in rows]
    return spark.createDataFrame(rows, DOCUMENTS + ", n_words int")


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text):
    words = WORDS.findall((text or "").encode().lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(rows):
    sets = [(key, shingles(text)) for key, text in rows]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            (i, x), (j, y) = sets[a], sets[b]
            if None not in (i, j) and x and y and 100 * len(x & y) >= 80 * len(x | y):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    ids = {r: min([k for (k, _), own in zip(sets, root) if own == r and k is not None], default=None) for r in root}
    return sorted(((k, len(s), ids[r]) for (k, s), r in zip(sets, root)), key=str)


def test_near_duplicates_equal_brute_force(odd):
    found = near_duplicates.near_duplicates(odd).collect()
    assert sorted(map(tuple, found), key=str) == groups_by_brute_force([(r["doc_id"], r["text"]) for r in odd.collect()])


def test_near_duplicates_in_a_large_group(spark, monkeypatch):
    """A chain of edits and many near copies, linked through hubs instead of all pairs."""
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_ROW", 1)
    draw, base = random.Random(4), prose(5, 120).split()
    rows = [(k, prose(100 + k, 30)) for k in range(40)]
    for k in range(40, 120):
        copy = list(base)
        for _ in range(draw.randint(1, 3)):
            copy[draw.randrange(len(copy))] = f"new{k}"
        rows.append((k, " ".join(copy)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == groups_by_brute_force(rows)


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 40)] + [(90, 95), (95, 91)], "a long, b long")
    found = dict(map(tuple, near_duplicates.components(links).collect()))
    assert found == {**{k: 1 for k in range(1, 41)}, 90: 90, 91: 90, 95: 90}


def test_components_write_few_files_however_many_parts_a_shuffle_has(spark, monkeypatch):
    written, real = [], near_duplicates.materialize
    monkeypatch.setattr(near_duplicates, "materialize", lambda rows, name: written.append(real(rows, name)) or written[-1])
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        links = spark.range(2000).selectExpr("id a", "id % 10 b")
        found = dict(map(tuple, near_duplicates.components(links).collect()))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found == {k: k % 10 for k in range(2000)}
    assert written and max(len(x.inputFiles()) for x in written) <= spark.sparkContext.defaultParallelism


def test_archives_round_trip(spark, scratch_dir):
    pages = [
        (4, "http://a/4", "<p>é WARC/1.1\r\n\r\n</p>"), (2, "http://a/2", "<p>é WARC/1.1\r\n\r\n</p>"), (9, None, None),
        (3, "http://a/\r\n3", ""), (None, "http://a/n", "<p>x</p>"), (8, "http://a/8", "<p>x</p>"), (8, "http://a/8", "<p>x</p>"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file://{scratch_dir}/archives"
    index = archives.write_archives(frame, folder)
    rows = archives.read_records(index, folder).collect()
    found = {(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows}
    assert len(rows) == len(pages) and found == {
        (2, "response", None, 22), (4, "revisit", 2, 22), (3, "response", None, 0), (9, "revisit", 3, 0),
        (None, "response", None, 8), (8, "response", None, 8),
    }
    for row in rows:
        payload = next((h or "") for p, _, h in pages if p == row["page_id"]).encode()
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert row["payload"] == (None if row["record_type"] == "revisit" else payload)
    one = archives.read_records(index.where("page_id = 2"), folder).collect()
    assert [r["url"] for r in one] == ["http://a/2"]
    none = archives.write_archives(frame.where("false"), folder)
    assert archives.read_records(none, folder).count() == 0


def test_nearby_records_share_a_request():
    near = [(0, 10), (10, 10), (40, 5), (archives.GAP + 100, 5)]
    assert [len(run) for run in archives._ranges(near)] == [3, 1]


def test_mix_meets_targets(spark, odd, empty):
    draw = random.Random(6)
    sizes = {"a": 300, "b": 400, "c": 30, None: 500}
    rows = [(len(sizes) * k, "w " * draw.randint(0, 60), None, s) for s, n in sizes.items() for k in range(n)]
    documents = spark.createDataFrame(rows, DOCUMENTS)
    found = mixing.mix_sources(documents).collect()
    totals, targets, taken = Counter(), {}, Counter()
    for row in found:
        totals[row["source"]] += row["size"]
        targets[row["source"]] = row["target"]
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 3 * row["size"]
    # Weights 5, 2, 1, 5; c is too small for a share of 1/13 and stops at three times its size.
    assert targets["c"] == pytest.approx(min(3 * totals["c"], sum(totals.values()) / 13))
    assert sum(targets.values()) == pytest.approx(sum(totals.values()))
    assert all(abs(taken[s] - targets[s]) <= 60 for s in sizes)
    again = mixing.mix_sources(documents.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    assert mixing.mix_sources(odd).count() == odd.count()
    assert mixing.mix_sources(empty).count() == 0
    repeated = mixing.repeat_documents(odd)
    assert repeated.columns == odd.columns
    copies = sum(r["copies"] for r in mixing.mix_sources(odd).collect())
    assert repeated.count() == copies


def test_settle_keeps_the_sum_and_the_chances():
    sizes, chances = np.array([5.0, 3.0, 8.0, 1.0, 9.0]), np.array([0.3, 0.6, 0.5, 0.2, 0.7])
    runs = np.array([mixing.settle(sizes, chances, (seed,)) for seed in range(4000)])
    assert np.allclose(runs @ sizes, chances @ sizes)
    assert (((runs > 0) & (runs < 1)).sum(axis=1) <= 1).all()
    assert np.abs(runs.mean(axis=0) - chances).max() < 0.03


@pytest.fixture(scope="module")
def library():
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = bpe.parse_ranks(rank_table())
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_transducer_equals_merging(library):
    encoder, draw = bpe.encoder_of(rank_table()), random.Random(8)
    texts = ["".join(draw.choices("aeinrst  \n\t'é語🙂0129.,!\x1c\x85", k=draw.randint(0, 40))) for _ in range(3000)]
    texts += [x for x in odd_texts() if x] + ["".join(draw.choices("abcde", k=70_000))]
    for text in texts:
        ids = list(encoder.encode(text))
        assert ids == library.encode_ordinary(text)
        assert "".join(bpe.decode(ids, encoder.tokens)) == text


def test_decoder_waits_for_whole_characters(monkeypatch):
    monkeypatch.setattr(bpe, "CHUNK", 1)
    tokens = {0: b"a\xe8", 1: b"\xaa", 2: b"\x9e", 3: b"\xff"}
    assert list(bpe.decode([0, 1, 2, 3], tokens)) == ["a", "", "語", "�", ""]


def test_documents_round_trip(odd, empty, library):
    encoded = bpe.encode_documents(odd, rank_table())
    for row in bpe.decode_documents(encoded, rank_table()).collect():
        assert row["decoded"] == (row["text"] or "") and row["n_words"] == 5
        assert row["ids"] == library.encode_ordinary(row["text"] or "")
    assert bpe.encode_documents(empty, rank_table()).count() == 0


def test_language_of_unseen_texts(spark, odd, empty):
    letters = {"aa": "abcdefgh", "bb": "defghijk", "cc": "äöüabcd"}
    rows = [(k, prose(k, 12, x), lang, "s") for lang, x in letters.items() for k in range(60)]
    model = language.train(spark.createDataFrame(rows, DOCUMENTS))
    unseen = [(k, prose(1000 + k, 12, x), lang, "s") for lang, x in letters.items() for k in range(40)]
    found = language.identify(spark.createDataFrame(unseen, DOCUMENTS), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.5
    for row in language.identify(odd, model).collect():
        assert (row["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", row["text"] or ""))
    assert language.train(empty) is None
    assert {r["lang_pred"] for r in language.identify(odd, None).collect()} == {"und"}


def test_marginal_sums_all_splits():
    encoder = bpe.Encoder({b"a": 0, b"b": 1, b"ab": 2, b"ba": 3, b"aba": 4})
    chances = [0.4, 0.3, 0.1, 0.1, 0.1]

    def total(data):
        if not data:
            return 1.0
        return sum(p * total(data[len(t) :]) for t, p in zip(encoder.ranks, chances) if data.startswith(t))

    for data in (b"a", b"abab", b"ababbaab", b"b" * 12):
        found = likelihood.log_marginal(data, encoder, [math.log(p) for p in chances])
        assert found == pytest.approx(math.log(total(data)))


@pytest.mark.parametrize("sent", [200_000, 3])
def test_likelihood_equals_counting(odd, monkeypatch, sent):
    """Whether words are sent or joined, the base score is that of plain counts."""
    monkeypatch.setattr(likelihood, "MOST_SENT", sent)
    from pyspark.sql import functions as F

    held_out = F.coalesce(F.col("doc_id") % 4 == 3, F.lit(False))
    found = likelihood.score_documents(odd, held_out, rank_table()).collect()
    rows = [(r["doc_id"], WORDS.findall((r["text"] or "").encode().lower()) + [b" "]) for r in odd.collect()]
    counts = Counter()
    for key, words in rows:
        if key is None or key % 4 != 3:
            counts.update(words)
    n, distinct = sum(counts.values()), len(counts)
    expected = sorted(
        (str(k), len(w), sum(x in counts for x in w), n, round(sum(math.log10((counts[x] + 1) / (n + distinct + 1)) for x in w), 4))
        for k, w in rows
    )
    got = [(str(r["doc_id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 4)) for r in found]
    assert sorted(got) == expected
    assert all(r["score"] < 0 for r in found)


def test_likelihood_of_no_texts(empty):
    from pyspark.sql import functions as F

    assert likelihood.score_documents(empty, F.lit(False), rank_table()).count() == 0


def test_numbers_are_no_letters():
    assert not any(map(language.has_letter, [None, "", "½ ² ③ 12 _ -", "!?"]))
    assert all(map(language.has_letter, ["½a", "語", "ª", "_é"]))


def test_archive_folders_under_all_names_of_a_store(monkeypatch):
    asked = []
    monkeypatch.setattr(archives, "FileSystem", type("FS", (), {"from_uri": staticmethod(asked.append)}))
    for folder in ("s3a://b/x", "s3://b/x", "hdfs://h/x", "file:///x", "file:/x", "/x"):
        archives._open(folder)
    assert asked == ["s3://b/x", "s3://b/x", "hdfs://h/x", "/x", "/x", "/x"]


def test_texts_with_a_common_passage_are_hardly_compared(spark, monkeypatch):
    """Made-up texts that are near copies of nothing, though half of each is the same."""
    common, compared = prose(70, 60), []
    rows = [(k, f"{prose(k + 100, 60)} {common}") for k in range(300)]
    real = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or real(pairs, *rest))
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == r.doc_id for r in out) and sum(compared) < 300


def test_near_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    """Made-up copies of one text, each with another word changed."""
    base, compared, rows = prose(71, 200).split(), [], []
    for k in range(30):
        rows.append((k, " ".join(base[: 6 * k] + [f"new{k}"] + base[6 * k + 1 :])))
    real = near_duplicates._verified
    monkeypatch.setattr(near_duplicates, "_verified", lambda pairs, *rest: compared.append(pairs.count()) or real(pairs, *rest))
    out = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.component_id == 0 for r in out) and sum(compared) < 2 * len(rows)


def test_segments_of_many_sparse_hits_take_linear_time():
    places, scores = np.arange(0, 2_000_000, 10), np.full(200_000, 3.0)
    start = time.process_time()
    found = toxicity.segments(places, scores, -1.0)
    assert len(found) == 200_000 and time.process_time() - start < 5


def test_segments_are_maximal():
    """Against the definition, by brute force: no better part inside, and not to be grown."""
    draw = random.Random(9)
    for _ in range(300):
        scores = [draw.choice([-1.0, -1.0, 2.0, 0.5, 3.0]) for _ in range(draw.randint(1, 14))]
        sums = np.concatenate([[0.0], np.cumsum(scores)])

        def search(first, last):
            best = max(((sums[j] - sums[i], -(j - i), i, j) for i in range(first, last) for j in range(i + 1, last + 1)), default=None)
            if not best or best[0] <= 0:
                return []
            return search(first, best[2]) + [(best[2], best[3] - 1)] + search(best[3], last)

        own = np.array([k for k, x in enumerate(scores) if x > 0], int)
        found = toxicity.segments(own, np.array(scores)[own], -1.0)
        assert [sums[b + 1] - sums[a] for a, b, _ in found] == pytest.approx([x for _, _, x in found])
        assert sum(x for _, _, x in found) == pytest.approx(sum(sums[b + 1] - sums[a] for a, b in search(0, len(scores))))


def test_toxic_texts_held_out(spark, odd, empty):
    """Invented insults stand in for real ones."""
    draw, insults = random.Random(10), ["grobble", "snarkel", "fuzzwit", "plonk"]
    rows, labels = [], []
    for k in range(500):
        words = prose(k, draw.randint(5, 80)).split()
        if k % 5 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(insults) + draw.choice(["", ".", ","]))
        rows.append((k, " ".join(words), "en", "s"))
        labels.append((k, int(k % 5 == 0)))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    known = spark.createDataFrame(labels, "doc_id long, toxic int").where("doc_id % 3 != 1")
    model = toxicity.train(documents, known)
    found = toxicity.score_documents(documents.where("doc_id % 3 = 1"), model).collect()
    assert np.mean([(r["toxicity"] >= 0.7) == (r["doc_id"] % 5 == 0) for r in found]) > 0.97
    scored = toxicity.score_documents(odd, model).collect()
    assert len(scored) == odd.count() and all(0 <= r["toxicity"] < 0.7 for r in scored)
    none = toxicity.train(empty, known.where("false"))
    assert toxicity.score_documents(odd, none).count() == odd.count()


def test_toxicity_of_sampled_classes(spark):
    """An invented insult is in half of the toxic texts; the other half looks clean."""
    rows = [(k, prose(k, 20) + (" grobble" if k < 60 else ""), None, None) for k in range(1200)]
    labels = spark.createDataFrame([(k, int(k < 120)) for k in range(1200)], "doc_id long, toxic int")
    model = toxicity.train(spark.createDataFrame(rows, DOCUMENTS), labels, per_class=120)
    assert model.probability(np.zeros(1))[0] < 0.12  # 60 of 1140; without weights about a third


def test_entropies_of_all_windows():
    draw = np.random.default_rng(11)
    data = np.concatenate([draw.integers(97, 97 + k, 150) for k in (2, 9, 26)]).astype(np.uint8)
    found = fingerprints.window_entropies(data, np.array([0, len(data)]))
    for start in range(len(data) - 63):
        counts = np.unique(data[start : start + 64], return_counts=True)[1] / 64
        entropy = -(counts * np.log2(counts)).sum()
        assert abs(found[start] - entropy / 6 * fingerprints.STEPS) <= 1.01


def test_rarity_counts_every_window(spark):
    """Also where texts are short, and however rows are dealt to batches."""
    texts = [prose(200 + k, 5 + 7 * (k % 9), "abcdefghijklmnopqrstuvwxyz"[: 3 + k % 20]) for k in range(120)] + [None, ""]
    counts = np.zeros(fingerprints.STEPS, np.int64)
    for text in texts:
        data = np.frombuffer((text or "").encode(), np.uint8)
        for start in range(len(data) - 63):
            counts[fingerprints.window_entropies(data[start : start + 64], np.array([0, 64]))[0]] += 1
    expected = np.empty(fingerprints.STEPS, np.int64)
    expected[np.argsort(counts, kind="stable")] = np.arange(fingerprints.STEPS)
    expected[: fingerprints.STEPS // 6] = fingerprints.STEPS
    documents = spark.createDataFrame([(text,) for text in texts], "text string")
    for parts in (1, 7):
        assert (fingerprints.rarity(documents.repartition(parts)) == expected).all()


def test_fingerprints_follow_edits(odd, empty):
    ranks = fingerprints.rarity(odd)
    found = {r["doc_id"]: r for r in fingerprints.compare_edited(odd, ranks).collect()}
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    assert fingerprints.compare_edited(odd, ranks).count() == odd.count()
    order = sorted((k for k in texts if k is not None), reverse=True) + [None]
    for key, after in zip(order, order[1:] + order[:1]):
        if key == 63:  # repeated rows follow each other
            after = 63 if found[key]["near_next"] == 1 else after
        text, third = texts[key], len(texts[key]) // 3
        edited = text[: len(text) - third] + texts[after][:third]
        if key != 63:
            assert found[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[key]["n_chars"] == len(text)
    assert found[63]["fingerprint"] == found[70]["fingerprint"]
    plain = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_documents(odd, ranks).collect()}
    assert plain == {k: r["fingerprint"] for k, r in found.items()}
    long = fingerprints.fingerprints([texts[49], prose(77, 30_000)], ranks)
    assert fingerprints.likeness(long[0], long[0]) == pytest.approx(1)
    assert fingerprints.likeness(*long) < 0.2
    assert (fingerprints.from_text(fingerprints.as_text(long[0])) == long[0]).all()
    assert fingerprints.compare_edited(empty, ranks).count() == 0


def test_licences_by_canonical_text(spark, odd, empty):
    mit = licences.TEXTS["MIT"]
    rows = [
        (1, "Copyright (c) 2020 Somebody\n" + mit.upper().replace("\n\n", "\n \n"), None, None),
        (2, "Some words.\n*** Released under the MIT License! ***\nLicensed under CC BY-NC 4.0", None, None),
        (3, mit + " and more", None, None),
        (4, "This work is licensed under the GNU General Public Licence, version 3.", None, None),
    ]
    known = licences.known_licences(spark)
    found = {r["doc_id"]: (r["licence"], r["notices"]) for r in licences.scan_licences(spark.createDataFrame(rows, DOCUMENTS), known).collect()}
    assert found[1][0] == "MIT" and found[2] == (None, ["CC-BY-NC-4.0", "MIT"])
    assert found[3][0] is None and found[4] == ("GPL-3.0-only", ["GPL-3.0-only"])
    assert all(r["licence"] is None and r["notices"] == [] for r in licences.scan_licences(odd, known).collect())
    assert licences.scan_licences(odd, known).count() == odd.count()
    assert licences.scan_licences(empty, known).count() == 0


def test_every_licence_by_its_full_text(spark):
    """With a made-up holder; lines may begin with the word copyright wherever they are broken."""
    longest = {}
    for key, text in licences.full_texts():
        longest[key] = max(longest.get(key, ""), text, key=len)
    assert set(longest) == set(licences.NAMES)
    texts = [(key, "Copyright (c) 2020 Somebody\nAll rights reserved.\n\n" + text) for key, text in longest.items()]
    for key in ("ISC", "MIT", "BSD-2-Clause", "BSD-3-Clause", *(k for k in longest if k.startswith("CC-"))):
        texts += [(key, "Copyright Somebody\n" + textwrap.fill(longest[key], width, break_long_words=False)) for width in (50, 72)]
    isc = licences.TEXTS["ISC"].replace("\n", " ").replace("above copyright", "above\ncopyright")
    texts.append(("ISC", "ISC License\n\nCopyright 2020, Somebody\n\n" + isc))
    rows = [(k, text, None, None) for k, (_, text) in enumerate(texts)]
    found = licences.scan_licences(spark.createDataFrame(rows, DOCUMENTS), licences.known_licences(spark)).collect()
    assert {r["doc_id"]: r["licence"] for r in found} == {k: key for k, (key, _) in enumerate(texts)}


def test_text_counts(odd):
    for row in quality.measure(odd).collect():
        text = row["text"] or ""
        words = [w.decode() for w in WORDS.findall(text.encode())]
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_repeat_words"] == len(repeated) and row["n_dup_lines"] == len(lines) - len(set(lines))


def test_quality_rules_held_out(spark, odd, empty):
    draw = random.Random(12)
    rows, labels = [], []
    for k in range(600):
        words = prose(k, draw.randint(20, 60)).split()
        if k % 6 == 0:
            words = [w + "###" for w in words]
        elif k % 6 == 1:
            words = [w.upper() for w in words]
        rows.append((k, " ".join(words), "en", "s"))
        labels.append((k, int(k % 6 > 1)))
    documents = spark.createDataFrame(rows, DOCUMENTS)
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    rules = quality.train(documents, known.where("doc_id % 4 != 1"))
    assert 1 <= len(rules) <= 4
    found = quality.judge(documents.where("doc_id % 4 = 1"), rules).collect()
    assert all(r["kept"] == (r["doc_id"] % 6 > 1) for r in found)
    assert quality.train(empty, known) == []
    judged = quality.judge(odd, []).collect()
    assert len(judged) == odd.count() and all(r["kept"] == (not r["base_failed"]) for r in judged)


def test_language_stage_without_known_languages(spark):
    import corpus_pipeline

    rows = [(1, "plain words", None, "s"), (2, "12 !", None, "s"), (3, None, None, "s"), (4, "語", None, "s")]
    kept = corpus_pipeline.language_id(spark, spark.createDataFrame(rows, DOCUMENTS), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 4}


def test_one_of_each_group_where_ids_repeat(spark):
    import corpus_pipeline

    base = prose(5, 60)
    texts = [(5, base), (5, base + " end"), (5, prose(6, 60)), (3, base + " other"), (9, prose(7, 60)), (None, base)]
    docs = spark.createDataFrame([(*row, None, "s") for row in texts], DOCUMENTS)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == set(texts[2:]) and len(kept) == 4


def test_pipeline_on_odd_rows(spark, odd, tmp_path):
    import corpus_pipeline

    labels = spark.createDataFrame([(7, 1), (None, 0), (14, None)], "doc_id long, quality int")
    for name, rows in (("some", odd), ("none", odd.where("false"))):
        folder = os.path.join(tmp_path, name)
        rows.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
        docs = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, folder)
            assert docs.columns == rows.columns
        result = corpus_pipeline.run(spark, folder).collect()
        assert all(r["decodes"] for r in result) and (name == "some") == bool(result)
