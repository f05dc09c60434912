"""Sums of long count vectors that many tasks have each filled in part."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counts in one row; a vector travels as rows of this many counts.
SLICE = 4096
#: Vectors that one task adds up in the first of the two steps.
FAN_IN = 256
SCHEMA = "slice int, task int, counts binary"


def vector_rows(counts: np.ndarray, task: int) -> pa.RecordBatch:
    """Rows of SCHEMA that hold a vector of counts; slices without any count are left out."""
    parts = [(k, counts[k * SLICE : (k + 1) * SLICE]) for k in range(-(-len(counts) // SLICE))]
    parts = [(k, x.astype(np.int64).tobytes()) for k, x in parts if x.any()]
    return pa.record_batch(
        [
            pa.array([k for k, _ in parts], pa.int32()),
            pa.array([task] * len(parts), pa.int32()),
            pa.array([x for _, x in parts], pa.binary()),
        ],
        names=["slice", "task", "counts"],
    )


def _add(rows: pa.Table) -> pa.Table:
    total = np.zeros(SLICE, np.int64)
    for counts in rows["counts"]:
        part = np.frombuffer(counts.as_py(), np.int64)
        total[: len(part)] += part
    first = rows.slice(0, 1)
    return pa.table(
        {"slice": first["slice"], "task": first["task"], "counts": pa.array([total.tobytes()], pa.binary())}
    )


def total(rows: DataFrame, size: int) -> np.ndarray:
    """The sum of all vectors in `rows` (see SCHEMA), `size` counts long.

    Tasks are added up in groups of FAN_IN first, so no task reads the vectors of all others. Only
    the one summed vector, whose length is fixed, comes to the driver.
    """
    grouped = rows.withColumn("task", F.expr(f"task div {FAN_IN}").cast("int"))
    partial = grouped.groupBy("slice", "task").applyInArrow(_add, SCHEMA)
    out = np.zeros(-(-size // SLICE) * SLICE, np.int64)
    for row in partial.groupBy("slice").applyInArrow(_add, SCHEMA).collect():
        out[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["counts"], np.int64)
    return out[:size]


def task_number() -> int:
    from pyspark import TaskContext

    context = TaskContext.get()
    return context.partitionId() if context else 0


def columns_of(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple[pa.Array, ...]]:
    for batch in batches:
        yield tuple(batch.column(name) for name in names)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About `most` rows, or all if there are fewer, chosen by a hash of `key`; no row is sorted."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1 << 40)) < int(share * (1 << 40)))
