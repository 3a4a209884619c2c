"""Consecutive row numbers in a total order, computed without a single-task step.

``row_number()`` over a window with no partition key pulls every row into one
task.  Here the rows are range-partitioned and sorted by the order instead;
the sorted result is checkpointed so its partition boundaries are fixed, each
row gets its position inside its partition, and a small table of per-partition
counts turns that into a global position.  The count table has one row per
(partition, group) pair, so it is bounded by the number of partitions when
there are no groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earshot.storage import checkpoint_root

PID = "_slice_id"
ROW = "_slice_row"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_frozen(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort by ``order``, tag partition and row ids, checkpoint.

    The result's partitions hold consecutive slices of the order; ``PID`` is
    the slice index and ``ROW`` grows by one per row inside a slice.
    """
    checkpoint_root(df.sparkSession)
    cols = [_as_col(c) for c in order]
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = ranged.withColumn(PID, F.spark_partition_id()).withColumn(
        ROW, F.monotonically_increasing_id()
    )
    return tagged.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    groups: Sequence[str] = (),
    name: str = "pos",
    start: int = 1,
) -> DataFrame:
    """Add ``name``: consecutive numbers from ``start`` in ``order``, restarting per group.

    ``order`` must be a total order (ties broken by a unique column) for the
    numbering to be repeatable.  ``groups`` are leading sort keys; keep them to
    a handful of values, since the offset table has a row per (partition,
    group) pair.
    """
    group_cols = list(groups)
    frozen = sorted_frozen(df, [*group_cols, *order])
    counts = frozen.groupBy(PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min(ROW).alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy(PID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if group_cols:
        cond = [frozen[PID] == offsets[PID]] + [
            frozen[g].eqNullSafe(offsets[g]) for g in group_cols
        ]
        # One row per partition and group; both are few.
        joined = frozen.join(F.broadcast(offsets), cond, "inner").drop(offsets[PID])
        for g in group_cols:
            joined = joined.drop(offsets[g])
    else:
        # One row per partition: bounded by the partition count.
        joined = frozen.join(F.broadcast(offsets), PID, "inner")
    numbered = joined.withColumn(
        name, (F.col(ROW) - F.col("_first") + F.col("_before") + F.lit(start)).cast("bigint")
    )
    return numbered.select(*df.columns, name)
