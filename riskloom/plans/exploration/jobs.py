"""Exploration jobs. Duplicate and out-of-range values are kept; nulls, NaNs and infinities are excluded per column."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.logic import count_true, translate
from riskloom.operators import associations, distributions, quality
from riskloom.operators.codes import label_column
from riskloom.operators.reshape import with_all_keys
from riskloom.plans.inputs import read_code_lookup
from riskloom.plans.quality.jobs import dataset_gates
from riskloom.runtime import run_concurrently, materialize, resolve_output_folder
from riskloom.sources.datasets import CREDIT_CASES, LABEL, LOAN_HISTORY
from riskloom.sources.tables import read_raw_table, read_table, write_tables

LOAN_HISTOGRAM_BINS = 15
CREDIT_HISTOGRAM_BINS = 20
DISCRETE_LOAN_COLUMNS = (
    "employment_type",
    "loan_term_months",
    "late_payment_count",
    "previous_defaults",
)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles and skewness, for each numerical loan history feature."""
    return _with_all_features(
        distributions.describe(_read_loan_values(spark, data_dir)), "value_count"
    ).select(
        "feature",
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        "q25",
        "median_value",
        "q75",
        "max_value",
        "iqr",
        "skew_value",
    )


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts for each numerical feature in a single scan."""
    approx_stats_df = distributions.compute_approx_stats(
        read_table(spark, data_dir, LOAN_HISTORY.name), LOAN_HISTORY.numerical
    )
    return _with_all_features(approx_stats_df, "value_count", "approx_distinct")


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each numerical feature's outliers: values more than 1.5 * IQR below Q1 or above Q3."""
    count_cols = ("below_count", "above_count", "outlier_count")
    return _with_all_features(
        distributions.describe(_read_loan_values(spark, data_dir)), *count_cols
    ).select("feature", "q25", "q75", "iqr", "lower_fence", "upper_fence", *count_cols)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numerical feature, overall and by outcome."""
    cohorts = {"all": F.lit(True), **distributions.outcome_cohorts()}
    return distributions.describe(_read_loan_values(spark, data_dir), cohorts).select(
        "feature",
        "cohort",
        "value_count",
        "q25",
        "median_value",
        "q75",
        "whisker_low",
        "whisker_high",
        F.col("outlier_count").alias("flier_count"),
    )


def target_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numerical feature's mean and median between repaid and defaulted loans."""
    return _with_all_features(
        distributions.compare_outcomes(_read_loan_values(spark, data_dir))
    )


def feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = LOAN_HISTOGRAM_BINS
) -> DataFrame:
    """Compute an equal-width histogram for each numerical feature."""
    return distributions.histograms(_read_loan_values(spark, data_dir), bins)


def density_curve(
    spark: SparkSession, data_dir: str, feature: str = "debt_to_income_ratio"
) -> DataFrame:
    """Estimate the density of ``feature`` separately for repaid and defaulted loans."""
    return distributions.density_by_outcome(
        read_table(spark, data_dir, LOAN_HISTORY.name), feature
    )


def bin_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rates by credit score, debt, utilisation and income band."""
    return associations.default_rates_by_band(
        read_table(spark, data_dir, LOAN_HISTORY.name)
    )


def category_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and default rate of each category code in the credit cases table."""
    return associations.default_rates_by_code(
        read_table(spark, data_dir, CREDIT_CASES.name), CREDIT_CASES.categorical
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numerical loan history features and label, flagging redundant pairs."""
    loans_df = read_table(spark, data_dir, LOAN_HISTORY.name)
    return associations.correlation_matrix(loans_df, [*LOAN_HISTORY.numerical, LABEL])


def target_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numerical loan history features by correlation with the default label, most positive first."""
    pairs = [(feature, LABEL) for feature in LOAN_HISTORY.numerical]
    correlations_df = associations.correlations(
        read_table(spark, data_dir, LOAN_HISTORY.name), pairs
    )
    return associations.rank_by_label_correlation(correlations_df)


def value_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = DISCRETE_LOAN_COLUMNS
) -> DataFrame:
    """Count loans and defaults for each value of the discrete loan history columns."""
    loans_df = read_table(spark, data_dir, LOAN_HISTORY.name)
    stringified_df = loans_df.withColumns(
        {name: F.col(name).cast("string") for name in columns}
    )
    return associations.default_rates_by_code(
        stringified_df, columns
    ).withColumnRenamed("code", "value")


def head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first and last rows of the loan history table, where export errors tend to appear."""
    return quality.first_and_last_rows(
        read_table(spark, data_dir, LOAN_HISTORY.name), LOAN_HISTORY.row_id, count
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution and balanced class weights for each modelling table."""
    balance_dfs = [
        associations.class_balance(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("dataset"), "*"
        )
        for name in (LOAN_HISTORY.name, CREDIT_CASES.name)
    ]
    return reduce(DataFrame.unionByName, balance_dfs)


def decode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each credit case's category codes to readable labels and count the unmapped codes."""
    features = CREDIT_CASES.categorical
    cases_df = read_table(spark, data_dir, CREDIT_CASES.name)
    unknown_count = count_true(
        F.col(name).isNotNull() & F.col(label_column(name)).isNull()
        for name in features
    )
    return (
        read_code_lookup(spark, data_dir)
        .with_labels(cases_df, features, CREDIT_CASES.row_id)
        .select(
            CREDIT_CASES.row_id,
            *map(label_column, features),
            unknown_count.alias("unknown_count"),
        )
    )


def profile_loan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profiling report for the loan history table and return one summary row per column.

    The report covers schema, first and last rows, duplicates, validity, class balance, distributions, default
    rates and correlations.
    """
    loans_df = read_table(spark, data_dir, LOAN_HISTORY.name)
    frequencies_df = materialize(
        distributions.compute_frequencies(
            distributions.unpivot_numeric_features(
                loans_df, LOAN_HISTORY.numerical, LABEL
            )
        )
    )
    stats_df, outcome_stats_df = run_concurrently(
        spark,
        [
            partial(distributions.describe, frequencies_df),
            partial(distributions.compare_outcomes, frequencies_df),
        ],
    )
    report = write_tables(
        resolve_output_folder(spark, output_dir, "profile_loan_history"),
        {
            "schema_review": quality.schema_review(
                read_raw_table(spark, data_dir, LOAN_HISTORY.name), LOAN_HISTORY
            ),
            "column_census": quality.column_census(loans_df, LOAN_HISTORY.content),
            "first_and_last_rows": quality.first_and_last_rows(
                loans_df, LOAN_HISTORY.row_id
            ),
            "repeats": quality.summarise_duplicates(
                quality.find_duplicate_keys(
                    loans_df, "applicant_id", LOAN_HISTORY.row_id
                )
            ),
            "validity_rules": quality.count_rule_violations(loans_df),
            "class_balance": associations.class_balance(loans_df),
            "default_rates_by_employment": associations.default_rates_by_code(
                loans_df, LOAN_HISTORY.categorical
            ),
            "default_rates_by_band": associations.default_rates_by_band(loans_df),
            "histograms": distributions.histograms(frequencies_df, LOAN_HISTOGRAM_BINS),
            "distributions_and_outliers": stats_df,
            "class_comparison": _with_all_features(outcome_stats_df),
            "correlations": associations.correlation_matrix(
                loans_df, [*LOAN_HISTORY.numerical, LABEL]
            ),
        },
    )
    numeric_stats_df = report["distributions_and_outliers"].select(
        F.col("feature").alias("column_name"),
        "min_value",
        "max_value",
        "mean_value",
        "median_value",
    )
    role = translate(F.col("column_name"), LOAN_HISTORY.roles).alias("column_role")
    return (
        report["column_census"]
        .select(
            "column_name",
            role,
            "row_count",
            "missing_count",
            "missing_pct",
            "distinct_count",
        )
        .join(numeric_stats_df, "column_name", "left")
        .join(
            associations.rank_by_label_correlation(report["correlations"]),
            "column_name",
            "left",
        )
    )


def profile_credit_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profiling report and quality gates for the credit cases table and return one row per feature."""
    cases_df = read_table(spark, data_dir, CREDIT_CASES.name)
    frequencies_df = materialize(
        distributions.compute_frequencies(
            distributions.unpivot_numeric_features(cases_df, CREDIT_CASES.numerical)
        )
    )
    duplicate_counts = quality.count_duplicates(cases_df.select(*CREDIT_CASES.content))
    report = write_tables(
        resolve_output_folder(spark, output_dir, "profile_credit_cases"),
        {
            "shape": quality.compute_table_metrics(
                cases_df, CREDIT_CASES, duplicate_counts
            ),
            "schema_review": quality.schema_review(
                read_raw_table(spark, data_dir, CREDIT_CASES.name), CREDIT_CASES
            ),
            "column_census": quality.column_census(cases_df, CREDIT_CASES.features),
            "class_balance": associations.class_balance(cases_df),
            "default_rates_by_code": associations.default_rates_by_code(
                cases_df, CREDIT_CASES.categorical
            ),
            "histograms": distributions.histograms(
                frequencies_df, CREDIT_HISTOGRAM_BINS
            ),
            "distributions_and_outliers": distributions.describe(frequencies_df),
            "correlations": associations.correlation_matrix(
                cases_df, [*CREDIT_CASES.numerical, LABEL]
            ),
            "gates": dataset_gates(spark, data_dir, duplicate_counts),
        },
    )
    is_numerical = F.col("feature").isin(CREDIT_CASES.numerical)
    return (
        report["column_census"]
        .withColumnRenamed("column_name", "feature")
        .join(
            report["distributions_and_outliers"].drop("distinct_count"),
            "feature",
            "left",
        )
        .join(
            associations.summarise_codes(report["default_rates_by_code"]),
            "feature",
            "left",
        )
        .select(
            "feature",
            translate(F.col("feature"), CREDIT_CASES.roles).alias("feature_role"),
            "missing_count",
            "distinct_count",
            "mean_value",
            "std_value",
            "median_value",
            "skew_value",
            F.when(is_numerical, F.coalesce("outlier_count", F.lit(0))).alias(
                "outlier_count"
            ),
            F.when(~is_numerical, F.coalesce("codes", F.array())).alias("codes"),
            "top_code",
            "top_count",
        )
    )


def _read_loan_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return distributions.unpivot_numeric_features(
        read_table(spark, data_dir, LOAN_HISTORY.name), LOAN_HISTORY.numerical, LABEL
    )


def _with_all_features(summary_df: DataFrame, *count_cols: str) -> DataFrame:
    return with_all_keys(summary_df, "feature", LOAN_HISTORY.numerical, count_cols)
