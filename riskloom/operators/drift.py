"""Drift metrics for model scores and input features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.calibration import PROBABILITY_BINS, probability_bin
from riskloom.operators.metrics import BY_MODEL

# Pseudocount added to every bin so that the logarithm stays finite for empty bins.
SMOOTHING = 0.5


def compute_population_stability(
    scores: DataFrame,
    group_cols: Sequence[str] = BY_MODEL,
    bins: int = PROBABILITY_BINS,
) -> DataFrame:
    """Compute the monthly population stability index (PSI) of each group's scores against its first month."""
    bin_shares = [
        (F.count_if(F.col("bin_no") == bin_no) + SMOOTHING)
        / (F.count("*") + SMOOTHING * bins)
        for bin_no in range(1, bins + 1)
    ]
    terms = F.zip_with(
        "shares",
        "first_shares",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    return (
        scores.withColumn("bin_no", probability_bin(F.col("estimated_pd"), bins))
        .groupBy(*group_cols, "month_start")
        .agg(
            F.count("*").alias("loan_count"),
            F.avg("estimated_pd").alias("mean_pd"),
            F.array(*bin_shares).alias("shares"),
        )
        .withColumn(
            "first_shares",
            F.first("shares").over(
                Window.partitionBy(*group_cols).orderBy("month_start")
            ),
        )
        .withColumn(
            "stability_index",
            F.aggregate(terms, F.lit(0.0), lambda total, term: total + term),
        )
        .drop("shares", "first_shares")
    )


def compute_scaled_moments(
    df: DataFrame, scaled_features: Mapping[str, Column], group_col: str
) -> DataFrame:
    """Compute each scaled feature's mean and population standard deviation per group (0 and 1 on the training set)."""
    return (
        df.select(
            group_col, *[value.alias(name) for name, value in scaled_features.items()]
        )
        .unpivot([group_col], list(scaled_features), "feature", "value")
        .groupBy("feature", group_col)
        .agg(
            F.count("*").alias("row_count"),
            F.avg("value").alias("scaled_mean"),
            F.stddev_pop("value").alias("scaled_std"),
        )
    )
