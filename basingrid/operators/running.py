"""Running totals over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basingrid.workspace import materialize


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Column,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry of ``totals``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned,
    each partition is summed independently, and only the partition totals are accumulated across
    the group. ``order_by`` must be unique within a group.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable across both uses below.
    partitioned = materialize(
        df.repartitionByRange(*group_by, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*group_by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*group_by, "_range")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns({name: F.sum(name).over(offset_window) for name in totals})
    )
    running_window = (
        Window.partitionBy(*group_by, "_range")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(offsets, [*group_by, "_range"])
        .withColumns(
            {
                name: F.zeroifnull(name) + F.sum(value).over(running_window)
                for name, value in totals.items()
            }
        )
        .drop("_range")
    )
