"""Running aggregates over ordered groups of any size.

A window sorts each group in a single task, which does not scale to few or heavily skewed groups. Instead, rows are
range-partitioned by group and sort order into evenly sized slices, and the window runs within each slice. A group that
spans slices is then corrected with the aggregate of its other slices. Only the first and last group of a slice can
cross a slice boundary, so the correction table has at most two rows per slice and is safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.runtime import materialize

_SLICE = "_slice"
_GROUP = "_group"


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    """Add ``running_<column>``, the cumulative sum including the current row, and ``total_<column>``, the group sum.

    ``order_by`` must be unique within a group. Set ``small_groups`` if every group is known to fit in one task. This
    skips range partitioning, and rows that are already partitioned by one of the keys are not shuffled again.
    """
    if small_groups:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        frames = {
            "running": group_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            ),
            "total": group_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            ),
        }
        return df.withColumns(
            {
                f"{prefix}_{c}": F.sum(c).over(frames[prefix])
                for prefix in frames
                for c in columns
            }
        )
    sliced = _partition_into_slices(
        df,
        keys,
        order_by,
        per_slice={name: F.sum(name) for name in columns},
        across_slices={
            **{
                f"_before_{name}": F.sum(name).over(_preceding_slices_window())
                for name in columns
            },
            **{
                f"_overall_{name}": F.sum(name).over(Window.partitionBy(_GROUP))
                for name in columns
            },
        },
    )
    slice_window = Window.partitionBy(_SLICE, *keys).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_sums = [
        (F.sum(c).over(running_window) + F.coalesce(f"_before_{c}", F.lit(0))).alias(
            f"running_{c}"
        )
        for c in columns
    ]
    totals = [
        F.coalesce(f"_overall_{c}", F.sum(c).over(total_window)).alias(f"total_{c}")
        for c in columns
    ]
    return sliced.select(*df.columns, *running_sums, *totals)


def fill_forward(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns`` with the last preceding non-null value in the group.

    ``order_by`` must be unique among the rows of a group that have a non-null value.
    """
    sliced = _partition_into_slices(
        df,
        keys,
        order_by,
        per_slice={
            name: F.max_by(name, F.when(F.isnotnull(name), F.struct(*order_by)))
            for name in columns
        },
        across_slices={
            f"_before_{name}": F.last(name, ignorenulls=True).over(
                _preceding_slices_window()
            )
            for name in columns
        },
    )
    running_window = (
        Window.partitionBy(_SLICE, *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = {
        name: F.coalesce(
            F.last(name, ignorenulls=True).over(running_window), f"_before_{name}"
        )
        for name in columns
    }
    return sliced.withColumns(filled).select(*df.columns)


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy(_GROUP)
        .orderBy(_SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _partition_into_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    per_slice: Mapping[str, Column],
    across_slices: Mapping[str, Column],
) -> DataFrame:
    """Range-partition ``df`` into one slice per partition and add ``across_slices``, null for single-slice groups."""
    # Range boundaries are sampled, so materialize the result to give every downstream reader the same slices.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    num_slices = partitioned.rdd.getNumPartitions()
    if num_slices <= 1:
        return partitioned.withColumns(dict.fromkeys(across_slices, F.lit(None)))
    sliced = partitioned.withColumn(_GROUP, F.struct(*keys))
    corrections = (
        sliced.groupBy(_GROUP, _SLICE)
        .agg(*[aggregate.alias(name) for name, aggregate in per_slice.items()])
        .withColumns(
            {**across_slices, "_slices": F.count("*").over(Window.partitionBy(_GROUP))}
        )
        .filter(F.col("_slices") > 1)
        .select(_GROUP, _SLICE, *across_slices)
    )
    # Partition directly by slice ID: hash partitioning would assign several slices to some tasks and none to others.
    return sliced.repartitionById(num_slices, _SLICE).join(
        F.broadcast(corrections), [_GROUP, _SLICE], "left"
    )
