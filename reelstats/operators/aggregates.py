"""Mean-and-count aggregation in two steps: totals, then means.

A mean is carried as ``rating_sum`` and ``rating_count`` until the end, so it
can be computed at a fine grain (for example per user and movie), joined to a
dimension, and re-aggregated at a coarse grain without loss. Aggregating
before a join is the rewrite Catalyst does not do on its own; it shrinks the
joined side from the fact table to the number of groups and absorbs hot keys
(one movie with a tenth of all rows) in the map-side partial aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: About so many rows are grouped or sorted by one task.
ROWS_PER_TASK = 1 << 20


def spread(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """``rows`` dealt out by ``keys`` to as many tasks as their number asks for.

    A task's memory then stays the same however large the table is. Groups and windows by these keys,
    or by these and others, need no other shuffle. ``like`` is a table with about as many rows that is
    cheaper to count.
    """
    tasks = -(-(rows if like is None else like).count() // ROWS_PER_TASK)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def counted(ratings: DataFrame) -> DataFrame:
    """Ratings that count: a NULL score is an empty field and is ignored."""
    return ratings.where(F.col("rating").isNotNull())


def rating_totals(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Sum and number of non-NULL ratings per key."""
    return df.groupBy(*keys).agg(
        F.sum("rating").alias("rating_sum"), F.count("rating").alias("rating_count")
    )


def merge_totals(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Re-aggregate partial totals to a coarser key."""
    return df.groupBy(*keys).agg(
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_count").cast("bigint").alias("rating_count"),
    )


def with_mean(df: DataFrame, keep_sum: bool = False) -> DataFrame:
    """Add the unrounded ``avg_rating``; drop the sum unless asked to keep it."""
    out = df.withColumn("avg_rating", F.col("rating_sum") / F.col("rating_count"))
    return out if keep_sum else out.drop("rating_sum")


def mean_count_by_key(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """``avg_rating`` and ``rating_count`` of counted ratings per key."""
    out = with_mean(rating_totals(counted(df), list(keys)))
    key_cols = [c for c in out.columns if c not in ("avg_rating", "rating_count")]
    return out.select(*key_cols, "avg_rating", "rating_count")


def pivot_fixed_segments(
    df: DataFrame,
    keys: Sequence[str],
    segment: str | Column,
    values: Sequence[str],
    prefixes: Sequence[str],
    raw: bool = True,
) -> DataFrame:
    """Spread segments over fixed columns ``<prefix>_avg`` / ``<prefix>_count``.

    ``raw`` input has one ``rating`` per row; otherwise rows carry
    ``rating_sum`` / ``rating_count`` totals. One conditional aggregate per
    listed value gives a single exchange, unlike ``pivot()``, which plans two.
    Unlisted segments count in no cell but the key keeps its row; an empty
    cell has NULL mean and count 0.
    """
    seg = F.col(segment) if isinstance(segment, str) else segment
    aggs = []
    for value, prefix in zip(values, prefixes):
        hit = seg == F.lit(value)
        if raw:
            aggs.append(F.sum(F.when(hit, F.col("rating"))).alias(f"_{prefix}_sum"))
            aggs.append(F.count(F.when(hit, F.col("rating"))).alias(f"_{prefix}_n"))
        else:
            aggs.append(F.sum(F.when(hit, F.col("rating_sum"))).alias(f"_{prefix}_sum"))
            aggs.append(
                F.sum(F.when(hit, F.col("rating_count")).otherwise(0)).alias(f"_{prefix}_n")
            )
    grouped = df.groupBy(*keys).agg(*aggs)
    cells = []
    for prefix in prefixes:
        n = F.col(f"_{prefix}_n").cast("bigint")
        cells.append(F.when(n > 0, F.col(f"_{prefix}_sum") / n).alias(f"{prefix}_avg"))
        cells.append(n.alias(f"{prefix}_count"))
    return grouped.select(*keys, *cells)


def collect_segment_map(segment: str | Column, where: Column | None = None) -> Column:
    """Aggregate expression: map segment -> (avg_rating, rating_count) over the group's rows.

    Rows carry one (segment, avg_rating, rating_count) each; ``where`` keeps
    only some of them (``collect_list`` skips the NULLs it leaves). Entries
    are sorted by segment; the number of segments per group is small and
    fixed by the segment definition, so the map stays bounded.
    """
    seg = F.col(segment) if isinstance(segment, str) else segment
    entry = F.struct(
        seg.alias("key"),
        F.struct(F.col("avg_rating").alias("avg_rating"), F.col("rating_count").alias("rating_count")).alias("value"),
    )
    picked = entry if where is None else F.when(where, entry)
    return F.map_from_entries(F.array_sort(F.collect_list(picked)))


def mean_count_by_segment(df: DataFrame, key: str, segment: str | Column) -> DataFrame:
    """``avg_rating`` and ``rating_count`` per (key, segment), hidden segments included."""
    seg = F.col(segment) if isinstance(segment, str) else segment
    return mean_count_by_key(df.withColumn("segment", seg), [key, "segment"])


def filter_min_count(stats: DataFrame, min_count: int, count_col: str = "rating_count") -> DataFrame:
    """HAVING: keep groups with at least ``min_count`` ratings (inclusive)."""
    return stats.where(F.col(count_col) >= min_count)
