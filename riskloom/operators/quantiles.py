"""Exact quartiles for groups of any size.

Spark's ``percentile`` holds all distinct values of a group in a single task's memory. These operators rank the values
instead and compute quartiles from the ranks, interpolating linearly at position ``(n - 1) * q``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskloom.operators.running import running_totals
from riskloom.operators.skew import HotKeys
from riskloom.runtime import materialize

QUARTILES = {"q25": 0.25, "median_value": 0.5, "q75": 0.75}
IQR_MULTIPLIER = 1.5


def rank_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``weight`` per group and distinct ``value``, then add running and total weights."""
    frequencies = df.groupBy(*keys, "value").agg(F.sum("weight").alias("weight"))
    return running_totals(frequencies, keys, ["value"], ["weight"])


def quantile(q: float, over: WindowSpec | None = None) -> Column:
    """Return quantile ``q`` of ranked values as an aggregate expression, or a window expression if ``over`` is given."""
    position = (F.col("total_weight") - 1) * q

    def group_min(value: Column) -> Column:
        return F.min(value).over(over) if over else F.min(value)

    lower_value = group_min(
        F.when(F.col("running_weight") > F.floor(position), F.col("value"))
    )
    upper_value = group_min(
        F.when(F.col("running_weight") > F.ceil(position), F.col("value"))
    )
    return lower_value + (upper_value - lower_value) * group_min(
        position - F.floor(position)
    )


def quartile_columns(over: WindowSpec | None = None) -> list[Column]:
    return [quantile(q, over).alias(name) for name, q in QUARTILES.items()]


def with_quartiles(df: DataFrame, keys: Sequence[str], hot: HotKeys) -> DataFrame:
    """Add each group's ``value_count`` and quartiles of ``value`` to every row in the group.

    Non-skewed groups are ranked with a window in a single shuffle. Hot groups are ranked across tasks and their
    quartiles are broadcast-joined back, with the broadcast size bounded by the number of hot keys. ``df`` is evaluated
    only once.
    """
    ordered_window = Window.partitionBy(*keys).orderBy("value")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed, skewed = hot.split(materialize(df), *keys) if hot else (df, None)
    rank_cols = {
        "running_weight": F.row_number().over(ordered_window),
        "total_weight": F.count("*").over(unbounded_window),
    }
    ranked = non_skewed.withColumns(rank_cols)
    non_skewed_result = ranked.select(
        *df.columns,
        F.col("total_weight").alias("value_count"),
        *quartile_columns(unbounded_window),
    )
    if not hot:
        return non_skewed_result
    skewed = materialize(skewed)
    group_key = F.struct(*keys).alias("_group")
    skewed_quartiles = (
        rank_values(skewed.withColumn("weight", F.lit(1)), keys)
        .groupBy(group_key)
        .agg(F.sum("weight").alias("value_count"), *quartile_columns())
    )
    return non_skewed_result.unionByName(
        skewed.select("*", group_key)
        .join(F.broadcast(skewed_quartiles), "_group")
        .drop("_group")
    )


def lower_fence() -> Column:
    return F.col("q25") - IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))


def upper_fence() -> Column:
    return F.col("q75") + IQR_MULTIPLIER * (F.col("q75") - F.col("q25"))
