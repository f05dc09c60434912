"""Sorting, top-k and ranking without funnelling rows through one task.

* ``top_k`` is ``orderBy(...).limit(k)``: Spark plans it as
  ``TakeOrderedAndProject`` (a bounded heap per partition), not a global sort.
* ``top_k_per_group`` filters ``row_number() <= k``; Spark inserts a
  per-partition group limit before the shuffle, so only k rows per group and
  partition cross the network.
* ``global_rank`` numbers a whole DataFrame 1..N in a total order with a range
  shuffle: the sorted rows are written once, numbered within their partition,
  and shifted by the row counts of the partitions before it (a table with one
  row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import materialize

# monotonically_increasing_id puts the partition index in the upper 31 bits
# and the record number within the partition in the lower 33 bits.
_ROW_BITS = 33


def sort_by_mean_desc(df: DataFrame, tie_key: str | Sequence[str]) -> DataFrame:
    ties = [tie_key] if isinstance(tie_key, str) else list(tie_key)
    return df.orderBy(F.desc("avg_rating"), *[F.asc(t) for t in ties])


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in ``order``; each task keeps a k-row heap."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k
    )


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add 1-based positions in a total order, distributed.

    ``order`` must be a total order (end with a unique key) so the numbering
    is deterministic. The sorted rows are written once with their partition
    and place in it; offsets and ranks both come from what was written, so
    they agree however a later read is split.
    """
    placed = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
        .drop("_mid"),
        "ranked",
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: its offset is the number of rows in earlier ones.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    ranked = placed.join(F.broadcast(offsets), on="_part", how="inner")
    return ranked.withColumn(rank_col, F.col("_offset") + F.col("_local") + 1).drop(
        "_part", "_local", "_offset"
    )


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort on the key columns (a range shuffle, then local sorts)."""
    return df.orderBy(*[F.asc(k) for k in keys])


def first_or_notice(lines: DataFrame, notice: str, column: str = "line") -> DataFrame:
    """Exactly one row: the first value of ``column``, or ``notice`` when there is none.

    A global aggregate always yields one row, so an empty input still gives
    the notice without a separate emptiness check.
    """
    return lines.agg(F.coalesce(F.first(column), F.lit(notice)).alias(column))
