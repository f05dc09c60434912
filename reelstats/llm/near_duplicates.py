"""Near duplicates by an exact Jaccard join on word shingles.

Texts with equal shingle sets form one class; a join finds the classes with enough shingles in
common. Each class is listed under its rarest shingles only: two sets as similar as asked for share
one of their first n - ceil(t n) + 1 shingles in any common order. Length, positional and suffix
filters drop most candidates before the sets themselves are compared, once per pair.

Thousands of near copies would all be listed under the same shingles. Only their groups matter, so a
long list is not expanded into all pairs: a few of its members, the hubs, are compared with all
others, which links most of them; members already in one group need no comparison, and what is still
apart goes on to the next round, without the hubs. Short lists are expanded in full, each list by its
own length. Of all candidates, each class first meets only the one it shares most lists with, and the
others if that has not put them into one group. No link between two groups is lost either way.

On a cluster each shuffle and each file costs time, even for a few rows, so a round makes few of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm import totals
from reelstats.llm import words as W
from reelstats.session import materialize

#: Two sets are linked when SIMILAR percent of their union is in both.
SIMILAR = 80
#: Slots that shingles are counted in; the rarest-first order comes from these counts.
SLOTS = 1 << 18
#: Parts of the value range in which the suffix filter compares whether a set has an odd number of shingles.
PARTS = 2048
#: Slots of the table that says which documents are wanted; it lets some others pass, the more it is full.
WANTED = 1 << 24
#: Slots in one row of that table.
_PER_ROW = 1 << 15
#: A list is expanded in full if that gives at most so many pairs for each of its rows.
PAIRS_PER_ROW = 16
#: Each round multiplies that number, and that of the hubs of a longer list (one at first), by this.
#: Rounds cost many small stages on a cluster, so few rounds are worth some more comparisons.
GROWTH = 16
#: Rows written to one file, at least, unless that leaves cores idle.
ROWS_PER_FILE = 100_000

_SIZES = "doc_id long, size long, digest long, " + totals.SCHEMA
_ENTRIES = "shingle long, digest long, size int, place int"
_SETS = "digest long, size int, shingles array<long>, parts array<long>"


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


def _shingle_sets(column: pa.Array) -> Iterator[tuple[int, np.ndarray, int]]:
    """Position, sorted distinct shingles, and a digest of them that ignores their order."""
    for k, words in W.texts_as_words(column, lower=True):
        own = np.unique(W.shingle_hashes(words))
        with np.errstate(over="ignore"):
            digest = W.mix(np.array([W.mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))
        yield k, own, int(digest.view(np.int64)[0])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and digest of each document's set; at the end of a task, its shingle counts."""
    counts = np.zeros(SLOTS, np.int64)
    names = ["doc_id", "size", "digest", "slice", "task", "counts"]
    for batch in W.small(batches):
        sizes, digests = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for k, own, digest in _shingle_sets(batch.column("text")):
            sizes[k], digests[k] = len(own), digest
            np.add.at(counts, _slots(own), 1)
        ids, empty = batch.column("doc_id").cast(pa.int64()), [None] * batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [
                ids, pa.array(sizes), pa.array(digests),
                *(pa.array(empty, kind) for kind in (pa.int32(), pa.int32(), pa.binary())),
            ],
            names,
        )
    rows = totals.vector_rows(counts, totals.task_number())
    empty = pa.array([None] * rows.num_rows, pa.int64())
    yield pa.RecordBatch.from_arrays([empty, empty, empty, *rows.columns], names)


def prefix_length(size: int, similar: int = SIMILAR) -> int:
    """Shingles of a set under which it must be listed."""
    return size - -(-similar * size // 100) + 1


def _list_prefixes(counts: np.ndarray, similar: int):
    """Rows of _ENTRIES: each set under its rarest shingles, one set per class and task."""
    # Counts on a fine logarithmic scale; the shingle itself decides between equal ones.
    rank = (np.log2(counts + 1.0) * 256).astype(np.uint64) << np.uint64(50)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in W.small(batches):
            found, digests, sizes = [], [], []
            for _, own, digest in _shingle_sets(batch.column("text")):
                if len(own) and digest not in seen:
                    seen.add(digest)
                    ordered = np.sort(rank[_slots(own)] | own >> np.uint64(14))
                    found.append(ordered[: prefix_length(len(own), similar)])
                    digests.append(digest)
                    sizes.append(len(own))
            if not found:
                continue
            each = [len(x) for x in found]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found).view(np.int64)),
                    pa.array(np.repeat(np.array(digests, np.int64), each)),
                    pa.array(np.repeat(np.array(sizes, np.int32), each)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in each])),
                ],
                ["shingle", "digest", "size", "place"],
            )

    return run


def _full_sets(wanted: np.ndarray):
    """Rows of _SETS for documents that may be wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column("doc_id").cast(pa.int64()).to_numpy() & (WANTED - 1)
            chosen = wanted[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
            for part in W.small([batch.filter(pa.array(chosen.astype(bool)))]):
                out = []
                for _, own, digest in _shingle_sets(part.column("text")):
                    odd = np.bincount((own >> np.uint64(53)).astype(np.int64), minlength=PARTS) & 1
                    parts = np.packbits(odd.astype(np.uint8)).view(np.int64)
                    out.append((digest, len(own), own.view(np.int64), parts))
                columns = zip(*out, strict=True) if out else ([], [], [], [])
                longs = pa.list_(pa.int64())
                kinds = (pa.int64(), pa.int32(), longs, longs)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, kinds, strict=True)],
                    ["digest", "size", "shingles", "parts"],
                )

    return run


def _sets_of(documents: DataFrame, classes: DataFrame, digests: DataFrame) -> DataFrame:
    """Full sets of at least the given classes (digest), from their first documents. No text is moved.

    A class may come more than once, always with the same set.
    """
    slot = F.col("first").bitwiseAND(F.lit(WANTED - 1))
    rows = (
        classes.join(digests, "digest", "left_semi")
        .groupBy((slot / _PER_ROW).cast("int").alias("row"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot % _PER_ROW + 1)).alias("slots"))
    )
    wanted = np.zeros((WANTED // _PER_ROW, _PER_ROW // 8), np.uint8)
    for row in rows.collect():
        wanted[row["row"]] = np.frombuffer(row["slots"], np.uint8)
    sets = documents.select("doc_id", "text").mapInArrow(_full_sets(wanted.ravel()), _SETS)
    return materialize(sets, "shingle-sets")


def _similar_enough(overlap, sizes, similar: int):
    return (100 + similar) * overlap >= similar * sizes


def _may_be_similar(similar: int) -> Column:
    """Length and positional filter of two rows of a list: what two sets have in common lies from here on.

    That holds where the shingle is the first one they share. If they are similar, they meet there, so
    it does no harm that they may fail the test in other lists.
    """
    left = F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))
    return _similar_enough(left, F.col("size_a") + F.col("size_b"), similar)


def _parts_allow(similar: int) -> Column:
    """Suffix filter: shingles that are in one of two sets only make at most one part differ each."""
    differ = F.zip_with("parts_a", "parts_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    in_one = F.aggregate(differ, F.lit(0), lambda total, n: total + n)
    sizes = F.col("size_a") + F.col("size_b")
    return _similar_enough((sizes - in_one) / 2, sizes, similar)


def _written(rows: DataFrame, name: str, about: int) -> DataFrame:
    """`rows`, of which there are `about` so many or fewer, after they were written to few files."""
    return materialize(rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, about // ROWS_PER_FILE)), name)


def _verified(pairs: DataFrame, sets: DataFrame, similar: int, about: int) -> DataFrame:
    """The pairs (a, b), `about` so many or fewer, whose sets are similar enough.

    Most others fail the suffix filter; only the rest meet whole sets. Sets that no pair needs stay where
    they are as long as the pairs are few enough to be sent to them; else each is moved once.
    """
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    shared = _similar_enough(common, F.col("size_a") + F.col("size_b"), similar)
    for column, enough in (("parts", _parts_allow(similar)), ("shingles", shared)):
        ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("digest"))
        both = ends.join(sets.select("digest", "size", column), "digest").groupBy("a", "b").agg(*[
            F.max(F.when(F.col("digest") == F.col(side), F.col(c))).alias(f"{c}_{side}")
            for side in ("a", "b") for c in ("size", column)
        ])
        pairs = _written(both.where(enough).select("a", "b"), "similar-pairs", about)
    return pairs


def components(links: DataFrame) -> DataFrame:
    """The least node (root) that each node of `links` (a, b) reaches, for every node.

    Each round ties the larger neighbours of a node, then the smaller ones, to the least of them.
    In a few rounds the links are stars: no root is tied to another node, no other node to two roots.
    A round never makes more links than it gets.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    least, n = F.min("b").over(Window.partitionBy("a")), links.count()
    while True:
        both = links.union(links.select("b", "a")).withColumn("root", F.least("a", least))
        large = both.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        small = large.withColumn("root", least).selectExpr("if(b = root, a, b) a", "root b")
        links = _written(small, "stars", n)
        ends = links.selectExpr("a node", "b root").union(links.select("b", "b"))
        ends = ends.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("other"))
        if not ends.where("root != other").limit(1).count():
            return ends.select("node", "root")


def _side(rows: DataFrame, name: str) -> DataFrame:
    """Rows of lists as one side (a or b) of their pairs."""
    own = [F.col(c).alias(f"{c}_{name}") for c in ("size", "place", "root", "parts") if c in rows.columns]
    return rows.select("shingle", F.col("digest").alias(name), *own)


def _mark_nearest(pairs: DataFrame, draw: Callable[[str], Column]) -> DataFrame:
    """Adds whether each pair is the one in which its later drawn class shares most lists (nearest)."""
    later = F.when(draw("a") < draw("b"), F.col("b")).otherwise(F.col("a"))
    best = F.struct("shared", -F.least(draw("a"), draw("b")), "a", "b")
    nearest = best == F.max(best).over(Window.partitionBy("later"))
    return pairs.withColumn("later", later).select("a", "b", nearest.alias("nearest"))


def _still_apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The pairs whose classes are in different groups."""
    for side in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}")), side, "left")
    own = [F.coalesce(f"root_{side}", side) for side in ("a", "b")]
    return pairs.where(own[0] != own[1]).drop("root_a", "root_b")


def _link_classes(entries: DataFrame, classes: DataFrame, documents: DataFrame, similar: int) -> DataFrame | None:
    """Root of every class that is linked with another one; None if there is no entry."""
    roots, sets, compared, round_, n = None, None, None, 0, entries.count()
    apart = (F.col("root_a") != F.col("root_b")) & _may_be_similar(similar)
    while True:
        if roots is None:
            rows = entries.withColumn("root", F.col("digest"))
        else:
            rows = entries.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
            rows = rows.withColumn("root", F.coalesce("root", "digest"))
            if "parts" not in rows.columns:  # long lists of texts with little in common would give many pairs
                rows = rows.join(sets.select("digest", "parts").dropDuplicates(["digest"]), "digest")
                apart = apart & _parts_allow(similar)
        rows = rows.repartition("shingle")  # all that follows finds the rows of a list together
        lists = (
            rows.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("shingle")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"), F.count(F.lit(1)).alias("groups"))
            .where("groups > 1")
            .select("shingle", (F.expr("n * n - within") <= F.lit(2 * PAIRS_PER_ROW * GROWTH**round_) * F.col("n")).alias("short"))
        )
        rows = _written(rows.join(lists, "shingle"), "open-lists", n)
        n = rows.count()
        if not n:
            return roots
        short, long = rows.where("short"), rows.where("not short")
        draw = lambda column, seed=round_: F.xxhash64(column, F.lit(seed))
        hubs = (
            long.groupBy("shingle", F.pmod(draw("digest"), F.lit(GROWTH**round_)).alias("turn"))
            .agg(F.min_by(F.struct([c for c in long.columns if c not in ("shingle", "short")]), draw("digest")).alias("hub"))
            .select("shingle", "hub.*")
        )
        pairs = _side(short, "a").join(_side(short, "b"), "shingle").where(apart & (F.col("a") < F.col("b")))
        with_hubs = _side(hubs, "a").join(_side(long, "b"), "shingle").where(apart)
        ordered = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
        pairs = pairs.select("a", "b").union(with_hubs.select(*ordered))
        pairs = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = _written(_mark_nearest(pairs, draw), "candidates", n)
        n_pairs = pairs.count()
        done = pairs.select("a", "b")
        compared = done if compared is None else compared.union(done)
        if sets is None:  # what later rounds compare is in the long lists
            digests = pairs.selectExpr("explode(array(a, b)) digest").union(long.select("digest"))
            sets = _sets_of(documents, classes, digests)
        links = _verified(pairs.where("nearest"), sets, similar, n_pairs)
        roots = components(links if roots is None else links.union(roots))
        links = _verified(_still_apart(pairs.where("not nearest"), roots), sets, similar, n_pairs)
        if not links.isEmpty():
            roots = components(links.union(roots))
        entries = long.drop("root", "short").join(hubs.select("shingle", "digest"), ["shingle", "digest"], "left_anti")
        round_ += 1


def near_duplicates(documents: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Groups of near duplicates, one row per row of `documents` (doc_id, text).

    n_shingles: distinct runs of five words, A to Z folded; a shorter text is one shingle.
    component_id: the smallest doc_id that links reach, the document's own included. Null texts and
    texts without words have no shingle and no link. Rows without a doc_id are counted but not
    linked; their component_id is null.
    """
    documents = documents.select("doc_id", "text")
    first = materialize(documents.mapInArrow(_measure, _SIZES), "shingle-sizes")
    sizes = first.where("slice is null").select("doc_id", "size", "digest")
    counts = totals.total(first.where("slice is not null").select("slice", "task", "counts"), SLOTS)
    usable = documents.where("doc_id is not null")
    lists = usable.select("text").mapInArrow(_list_prefixes(counts, similar), _ENTRIES)
    # Shingles that a single class is listed under lead nowhere.
    shared = F.expr("min(digest) over (partition by shingle) < max(digest) over (partition by shingle)")
    entries = lists.withColumn("shared", shared).where("shared").drop("shared")
    entries = materialize(entries.dropDuplicates(["shingle", "digest"]), "shared-shingles")

    classes = sizes.where("size > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    classes = _written(classes, "classes", sizes.count())
    roots = _link_classes(entries, classes, usable, similar)

    groups = classes.selectExpr("digest class", "first component")
    if roots is not None:
        # Each class with its root, or itself, and then with the least document of that root.
        both = classes.selectExpr("digest", "first", "cast(null as long) root").union(
            roots.selectExpr("node", "cast(null as long)", "root")
        )
        rooted = both.groupBy("digest").agg(F.min("first").alias("first"), F.min("root").alias("root"))
        rooted = rooted.withColumn("root", F.coalesce("root", "digest"))
        least = rooted.groupBy("root").agg(F.min("first").alias("component"))
        groups = rooted.join(least, "root").selectExpr("digest class", "component")
    own = (F.col("digest") == F.col("class")) & (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return sizes.join(groups, own, "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )
