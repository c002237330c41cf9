"""Distribution statistics for numeric features: moments, quartiles, outliers, histograms and densities.

Most operators take ``values``, a long-format DataFrame of ``feature``, ``value`` and ``weight``. This format profiles
any number of columns in one pass, and lets a report pre-aggregate equal values once with ``compute_frequencies`` and
reuse the result for all its tables.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import (
    exact_sum,
    is_finite,
    rounded_ratio,
    round_with_tolerance,
)
from riskloom.operators.quantiles import (
    QUARTILES,
    lower_fence,
    quantile,
    quartile_columns,
    rank_values,
    upper_fence,
)
from riskloom.sources.datasets import LABEL

FENCE_TOLERANCE = 1e-9
SKETCH_ACCURACY = 10_000
SKETCH_LOG_BUCKETS = 15

# Density estimation replaces the values in each bin with their mean and truncates the kernel at its radius. Both
# constants are in bandwidths; the combined error is less than 0.3 percent of the peak density.
DENSITY_BIN_WIDTH = 1 / 64
KERNEL_RADIUS = 10


def unpivot_numeric_features(
    df: DataFrame, features: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot ``features`` to one row per finite value, retaining ``keep_cols``."""
    return (
        df.select(*keep_cols, *[F.col(name).cast("double") for name in features])
        .unpivot(list(keep_cols), list(features), "feature", "value")
        .filter(is_finite(F.col("value")))
        .withColumn("weight", F.lit(1).cast("long"))
    )


def compute_frequencies(values: DataFrame) -> DataFrame:
    return values.groupBy(*[name for name in values.columns if name != "weight"]).agg(
        F.sum("weight").alias("weight")
    )


def compute_exact_quantiles(
    df: DataFrame, features: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float]]:
    """Compute interpolated quantiles of each feature's finite values, omitting features that have none."""
    if not features:
        return {}
    ranked = rank_values(unpivot_numeric_features(df, features), ["feature"])
    return dict(
        ranked.groupBy("feature").agg(F.array(*map(quantile, probabilities))).collect()
    )


def compute_summary_stats(
    values: DataFrame, cohorts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles per feature, and per cohort if given."""
    ranked, keys = _rank_values_by_cohort(values, cohorts)
    return _aggregate_summary_stats(ranked, keys)


def describe(
    values: DataFrame, cohorts: Mapping[str, Column] | None = None
) -> DataFrame:
    """Extend ``compute_summary_stats`` with dispersion, adjusted skewness, outlier counts and box-plot whiskers."""
    ranked, keys = _rank_values_by_cohort(values, cohorts)
    summary = _aggregate_summary_stats(ranked, keys).withColumns(
        {
            "iqr": F.col("q75") - F.col("q25"),
            "lower_fence": lower_fence(),
            "upper_fence": upper_fence(),
        }
    )
    value = F.col("value")
    weight = F.col("weight")
    n = F.col("value_count").cast("double")
    is_below = value < F.col("lower_fence") - FENCE_TOLERANCE
    is_above = value > F.col("upper_fence") + FENCE_TOLERANCE
    deviation = F.when(
        F.col("distinct_count") > 1, value - F.col("mean_value")
    ).otherwise(0.0)
    sum_squares = F.sum(weight * deviation * deviation)
    sum_cubes = F.sum(weight * deviation * deviation * deviation)
    return (
        # The summary is safe to broadcast: it has one row per feature and cohort.
        ranked.join(F.broadcast(summary), keys)
        .groupBy(*summary.columns)
        .agg(
            F.sqrt(F.try_divide(sum_squares, n - 1)).alias("std_value"),
            F.try_divide(
                sum_cubes * n * F.sqrt(n - 1), F.pow(sum_squares, 1.5) * (n - 2)
            ).alias("skew_value"),
            F.sum(F.when(is_below, weight).otherwise(0)).alias("below_count"),
            F.sum(F.when(is_above, weight).otherwise(0)).alias("above_count"),
            F.least(F.min(F.when(~is_below, value)), "q25").alias("whisker_low"),
            F.greatest(F.max(F.when(~is_above, value)), "q75").alias("whisker_high"),
        )
        .withColumn("outlier_count", F.col("below_count") + F.col("above_count"))
    )


def outcome_cohorts() -> dict[str, Column]:
    return {"repaid": F.col(LABEL) == 0, "defaulted": F.col(LABEL) == 1}


def compare_outcomes(values: DataFrame) -> DataFrame:
    """Compare each feature's rounded mean and median for repaid and defaulted loans. Requires the label column."""
    cohorts = outcome_cohorts()
    stat_cols = [
        round_with_tolerance(
            F.max(F.when(F.col("cohort") == name, F.col(f"{stat}_value"))), 2
        ).alias(f"{stat}_{name}")
        for stat in ("mean", "median")
        for name in cohorts
    ]
    mean_diff = exact_sum(F.col("mean_defaulted"), -F.col("mean_repaid"))
    return (
        compute_summary_stats(values, cohorts)
        .groupBy("feature")
        .agg(*stat_cols)
        .withColumn(
            "mean_diff_pct",
            rounded_ratio(mean_diff, F.abs("mean_repaid"), 1, times=100),
        )
    )


def compute_approx_stats(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Estimate quartiles and cardinality per feature in a single scan that shuffles only fixed-size sketches."""
    values = unpivot_numeric_features(df, features)
    quartiles = F.percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY)
    # Adding zero normalises -0.0 to 0.0 before hashing.
    hll_sketch = F.hll_sketch_agg(F.xxhash64(F.col("value") + 0.0), SKETCH_LOG_BUCKETS)
    return values.groupBy("feature").agg(
        F.count("*").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(("approx_q25", "approx_median", "approx_q75"))
        ],
        F.hll_sketch_estimate(hll_sketch).alias("approx_distinct"),
    )


def histograms(values: DataFrame, bins: int) -> DataFrame:
    """Build an equal-width histogram per feature, including empty bins. The maximum falls in the last bin."""
    margin = F.when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("feature").agg(
        (F.min("value") - margin).alias("low"), (F.max("value") + margin).alias("high")
    )
    low = F.col("low")
    width = F.col("high") - F.col("low")
    bin_no = F.least(
        F.floor(F.try_divide(bins * (F.col("value") - low), width)), F.lit(bins - 1)
    ).cast("int")
    counts = (
        values.join(F.broadcast(ranges), "feature")
        .groupBy("feature", bin_no.alias("bin_no"))
        .agg(F.sum("weight").alias("value_count"))
    )
    return (
        ranges.withColumn("bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
        .join(F.broadcast(counts), ["feature", "bin_no"], "left")
        .select(
            "feature",
            "bin_no",
            (low + F.col("bin_no") * width / bins).alias("lower_edge"),
            (low + (F.col("bin_no") + 1) * width / bins).alias("upper_edge"),
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
        )
    )


def density_by_outcome(df: DataFrame, feature: str, n_points: int = 200) -> DataFrame:
    """Estimate the Gaussian kernel density of ``feature`` per class on a uniform grid, using Scott's bandwidth.

    Values are first aggregated into narrow bins, and each bin contributes only to grid points within the kernel
    radius, so the work after the scan does not grow with the row count. Classes with zero variance are omitted.
    """
    values = unpivot_numeric_features(
        df.filter(F.col(LABEL).isin(0, 1)), [feature], LABEL
    )
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    start = F.col("start")
    step = F.col("step")
    grids = (
        values.groupBy(LABEL)
        .agg(
            F.count("*").alias("value_count"),
            (F.stddev_samp(value) * F.pow(F.count("*"), -0.2)).alias("bandwidth"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .filter((F.col("high") > F.col("low")) & (bandwidth > 0))
        .withColumn("start", F.col("low") - 3 * bandwidth)
        .withColumn("step", (F.col("high") + 3 * bandwidth - start) / (n_points - 1))
    )
    grid_value = start + F.col("point_no") * step
    first_point = F.greatest(
        F.floor((value - KERNEL_RADIUS * bandwidth - start) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((value + KERNEL_RADIUS * bandwidth - start) / step), F.lit(n_points - 1)
    )
    kernel_sums = (
        values.join(F.broadcast(grids), LABEL)
        .groupBy(
            LABEL,
            bandwidth,
            start,
            step,
            F.floor((value - start) / (bandwidth * DENSITY_BIN_WIDTH)),
        )
        .agg(F.avg(value).alias("value"), F.count("*").alias("weight"))
        .withColumn(
            "point_no",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy(LABEL, "point_no")
        .agg(
            F.sum(
                F.col("weight") * F.exp(-F.pow((grid_value - value) / bandwidth, 2) / 2)
            ).alias("kernel_sum")
        )
    )
    density = F.coalesce("kernel_sum", F.lit(0.0)) / (
        F.col("value_count") * bandwidth * math.sqrt(2 * math.pi)
    )
    return (
        grids.withColumn(
            "point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
        )
        .join(F.broadcast(kernel_sums), [LABEL, "point_no"], "left")
        .select(
            LABEL,
            "point_no",
            bandwidth,
            grid_value.alias("grid_value"),
            density.alias("density"),
        )
    )


def _rank_values_by_cohort(
    values: DataFrame, cohorts: Mapping[str, Column] | None
) -> tuple[DataFrame, list[str]]:
    keys = ["feature"]
    if cohorts:
        memberships = F.array(
            *[F.when(condition, name) for name, condition in cohorts.items()]
        )
        values = values.withColumn("cohort", F.explode(memberships)).dropna(
            subset="cohort"
        )
        keys.append("cohort")
    return rank_values(values, keys), keys


def _aggregate_summary_stats(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    return ranked.groupBy(*keys).agg(
        F.sum("weight").alias("value_count"),
        F.count("*").alias("distinct_count"),
        (F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("mean_value"),
        F.min("value").alias("min_value"),
        *quartile_columns(),
        F.max("value").alias("max_value"),
    )
