"""Associations between features and default: class balance, default rates by band and code, and correlations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.logic import translate
from riskloom.functions.numbers import (
    clip,
    is_binary,
    is_finite,
    percent,
    rounded_ratio,
)
from riskloom.operators.reshape import (
    explode_records,
    literal_table,
    with_all_keys,
    with_rank,
)
from riskloom.operators.running import running_totals
from riskloom.runtime import materialize
from riskloom.sources.datasets import LABEL

# Bin edges that analysts use for each feature. Bands are right-closed: (lower, upper].
BAND_EDGES = {
    "credit_score": (599, 650, 720, 850),
    "debt_to_income_ratio": (0, 0.25, 0.35, 1),
    "credit_utilization_pct": (0, 40, 70, 100),
    "monthly_income": (0, 50_000, 90_000, 200_000),
}

HIGH_DEFAULT_PCT = 30
RARE_DEFAULT_PCT = 15
REDUNDANT_CORRELATION = 0.80
# A correlation matrix with an eigenvalue below this is singular within floating-point summation error.
SINGULARITY_TOLERANCE = 1e-12


def class_balance(df: DataFrame) -> DataFrame:
    """Return a single-row summary of class imbalance, including balanced class weights."""
    repaid = F.count_if(F.col(LABEL) == 0)
    defaulted = F.count_if(F.col(LABEL) == 1)
    labelled = repaid + defaulted
    default_pct = percent(defaulted, labelled)
    balance_label = (
        F.when(default_pct > HIGH_DEFAULT_PCT, "high_default_rate")
        .when(default_pct >= RARE_DEFAULT_PCT, "moderate_imbalance")
        .when(default_pct.isNotNull(), "significant_imbalance")
    )
    return df.agg(
        repaid.alias("non_defaults"),
        defaulted.alias("defaults"),
        (F.count("*") - labelled).alias("unlabelled"),
        default_pct.alias("default_pct"),
        F.try_divide(repaid, defaulted).alias("imbalance_ratio"),
        balance_label.alias("balance_label"),
        F.try_divide(labelled, 2 * repaid).alias("weight_non_default"),
        F.try_divide(labelled, 2 * defaulted).alias("weight_default"),
    )


def default_rates_by_band(
    df: DataFrame, edges: Mapping[str, Sequence[float]] = BAND_EDGES
) -> DataFrame:
    """Return the labelled row count and default rate per feature and band, including empty bands."""
    count_exprs, records = [], []
    for feature, feature_edges in edges.items():
        for bin_no, (lower, upper) in enumerate(
            pairwise(map(float, feature_edges)), start=1
        ):
            in_band = (F.col(feature) > lower) & (F.col(feature) <= upper)
            applicants = f"applicants_{len(records)}"
            defaults = f"defaults_{len(records)}"
            count_exprs += [
                F.count_if(in_band).alias(applicants),
                F.count_if(in_band & (F.col(LABEL) == 1)).alias(defaults),
            ]
            records.append(
                {
                    "feature": feature,
                    "bin_no": bin_no,
                    "lower_edge": lower,
                    "upper_edge": upper,
                    "applicants": F.col(applicants),
                    "defaults": F.col(defaults),
                }
            )
    return (
        df.filter(is_binary(F.col(LABEL)))
        .agg(*count_exprs)
        .select(explode_records(records))
        .withColumn(
            "default_rate_pct",
            rounded_ratio(F.col("defaults"), F.col("applicants"), 1, times=100),
        )
    )


def default_rates_by_code(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the frequency and default rate of each non-null code of the categorical ``features``."""
    code_counts = materialize(
        df.unpivot([LABEL], list(features), "feature", "code")
        .dropna(subset="code")
        .groupBy("feature", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_binary(F.col(LABEL))).alias("labelled_count"),
            F.count_if(F.col(LABEL) == 1).alias("defaults"),
        )
    )
    feature_totals = code_counts.groupBy("feature").agg(
        F.sum("row_count").alias("feature_rows")
    )
    return code_counts.join(F.broadcast(feature_totals), "feature").select(
        "feature",
        "code",
        "row_count",
        percent(F.col("row_count"), F.col("feature_rows")).alias("share_pct"),
        "labelled_count",
        "defaults",
        percent(F.col("defaults"), F.col("labelled_count")).alias("default_rate_pct"),
    )


def summarise_codes(code_counts: DataFrame) -> DataFrame:
    """Return each feature's sorted codes and mode from ``default_rates_by_code``. Ties go to the smallest code."""
    return code_counts.groupBy("feature").agg(
        F.sort_array(F.collect_list("code")).alias("codes"),
        F.min_by("code", F.struct(-F.col("row_count"), "code")).alias("top_code"),
        F.max("row_count").alias("top_count"),
    )


def correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over rows where both are finite (0 or 1 for the label).

    All pairs are computed in a single scan, and each task shuffles one row of partial moments per pair.
    """
    columns = list(dict.fromkeys(name for pair in pairs for name in pair))

    def null_if_invalid(name: str) -> Column:
        return F.when(
            is_binary(F.col(name)) if name == LABEL else is_finite(F.col(name)),
            F.col(name).cast("double"),
        )

    def get_pair_value(position: int) -> Column:
        return F.col("cells")[
            F.lit([columns.index(pair[position]) for pair in pairs])[F.col("pair_no")]
        ]

    has_variance = (F.max("a") > F.min("a")) & (F.max("b") > F.min("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    pair_stats = (
        df.select(F.array(*map(null_if_invalid, columns)).alias("cells"))
        .select(
            "cells",
            F.explode(F.sequence(F.lit(0), F.lit(len(pairs) - 1))).alias("pair_no"),
        )
        .select("pair_no", get_pair_value(0).alias("a"), get_pair_value(1).alias("b"))
        .dropna()
        .groupBy("pair_no")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(has_variance, clip(pearson, -1.0, 1.0)).alias("correlation"),
        )
    )
    pair_names = [
        {"pair_no": pair_no, "column_a": a, "column_b": b}
        for pair_no, (a, b) in enumerate(pairs)
    ]
    return (
        literal_table(df.sparkSession, pair_names)
        .join(F.broadcast(pair_stats), "pair_no", "left")
        .fillna(0, ["pair_count"])
        .drop("pair_no")
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the correlation of every ordered pair of ``columns``, flagging highly correlated (redundant) pairs."""
    a, b = F.col("column_a"), F.col("column_b")
    upper_triangle = correlations(
        df, [(left, right) for i, left in enumerate(columns) for right in columns[i:]]
    )
    symmetric_pairs = F.array_distinct(F.array(F.array(a, b), F.array(b, a)))
    return upper_triangle.withColumn("pair", F.explode(symmetric_pairs)).select(
        F.col("pair")[0].alias("column_a"),
        F.col("pair")[1].alias("column_b"),
        "pair_count",
        F.when(a == b, F.signum("correlation"))
        .otherwise(F.col("correlation"))
        .alias("correlation"),
        F.coalesce(
            (a != b) & (F.abs("correlation") > REDUNDANT_CORRELATION), F.lit(False)
        ).alias("is_high"),
    )


def rank_by_label_correlation(pairs: DataFrame) -> DataFrame:
    """Rank features by descending correlation with the label, dropping null correlations."""
    label_pairs = pairs.filter(
        (F.col("column_b") == LABEL) & (F.col("column_a") != LABEL)
    ).dropna(subset="correlation")
    return with_rank(
        label_pairs.select(
            F.col("column_a").alias("column_name"),
            F.col("correlation").alias("target_correlation"),
        ),
        "correlation_rank",
        [F.desc("target_correlation"), "column_name"],
    )


def compute_multicollinearity(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's correlations, highly correlated features and variance inflation factor (VIF).

    Expects rows with no missing values. The VIFs are the diagonal of the inverse correlation matrix, and are null if
    the matrix is not invertible.
    """
    matrix = np.full((len(features), len(features)), np.nan)
    row_count = 0
    for pair in correlations(
        df, list(combinations_with_replacement(features, 2))
    ).collect():
        a = features.index(pair.column_a)
        b = features.index(pair.column_b)
        row_count = pair.pair_count
        if pair.correlation is not None:
            matrix[a, b] = matrix[b, a] = 1.0 if a == b else pair.correlation
    is_invertible = (
        not np.isnan(matrix).any()
        and np.linalg.eigvalsh(matrix)[0] > SINGULARITY_TOLERANCE
    )
    vifs = (
        np.linalg.inv(matrix).diagonal().clip(1)
        if is_invertible
        else np.full(len(features), np.nan)
    )
    records = [
        {
            "feature": name,
            "correlations": matrix_row.tolist(),
            "variance_inflation": vif,
        }
        for name, matrix_row, vif in zip(features, matrix, vifs.tolist())
    ]

    def is_redundant(other: Column, index: Column) -> Column:
        return (other != F.col("feature")) & (
            F.abs(F.col("correlations")[index]) > REDUNDANT_CORRELATION
        )

    nullable_correlations = F.transform(
        "correlations", lambda value: F.nanvl(value, F.lit(None))
    )
    return (
        literal_table(df.sparkSession, records)
        .withColumn("correlations", nullable_correlations)
        .select(
            "feature",
            F.lit(row_count).cast("long").alias("row_count"),
            "correlations",
            F.filter(F.lit(list(features)), is_redundant).alias("redundant_with"),
            F.nanvl("variance_inflation", F.lit(None)).alias("variance_inflation"),
        )
    )


def find_optimal_cutoffs(df: DataFrame, rule_cutoffs: Mapping[str, float]) -> DataFrame:
    """Find the cutoff per measure that best separates defaults from non-defaults, and compare it with the rule's.

    Separation is Youden's J: the fraction of defaults above the cutoff minus the fraction of non-defaults above it.
    Every distinct value is a candidate. Candidates are compared by their integer numerators over a common
    denominator, and ties go to the smallest cutoff.
    """
    class_counts = (
        df.filter(is_binary(F.col(LABEL)))
        .unpivot([LABEL], list(rule_cutoffs), "measure", "value")
        .dropna(subset="value")
        .groupBy("measure", "value")
        .agg(
            F.count_if(F.col(LABEL) == 1).alias("bad"),
            F.count_if(F.col(LABEL) == 0).alias("good"),
        )
    )
    good_below, bad_below = (
        F.col(name).cast("decimal(18)") for name in ("running_good", "running_bad")
    )
    separation_numerator = good_below * F.col("total_bad") - bad_below * F.col(
        "total_good"
    )
    candidate = F.struct("value", "gap", "running_bad", "running_good")
    passes_rule = F.col("value") <= translate(F.col("measure"), rule_cutoffs)
    best_cutoffs = (
        running_totals(class_counts, ["measure"], ["value"], ["bad", "good"])
        .withColumn("gap", separation_numerator)
        .groupBy("measure")
        .agg(
            F.sum(F.col("bad") + F.col("good")).alias("application_count"),
            F.sum("bad").alias("defaults"),
            F.max_by(candidate, F.struct("gap", -F.col("value"))).alias("best"),
            F.max_by("gap", F.when(passes_rule, F.col("value"))).alias("rule_gap"),
        )
    )
    total = F.col("application_count")
    defaults = F.col("defaults")
    n_pairs = defaults.cast("double") * (total - defaults)
    n_below = F.col("best.running_bad") + F.col("best.running_good")
    metrics = {
        "best_cutoff": F.col("best.value"),
        "best_separation": F.try_divide("best.gap", n_pairs),
        "default_rate_below": F.try_divide("best.running_bad", n_below),
        "default_rate_above": F.try_divide(
            defaults - F.col("best.running_bad"), total - n_below
        ),
        "rule_separation": F.try_divide(F.coalesce("rule_gap", F.lit(0)), n_pairs),
    }
    metric_cols = [
        F.when(n_pairs > 0, value).alias(name) for name, value in metrics.items()
    ]
    report = best_cutoffs.select("measure", total, defaults, *metric_cols)
    return with_all_keys(
        report, "measure", list(rule_cutoffs), zero=["application_count", "defaults"]
    )
