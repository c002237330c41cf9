"""Data quality jobs that profile unfiltered rows and report problems instead of failing on them."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.operators import quality
from riskloom.sources.datasets import CREDIT_CASES, LOAN_HISTORY, Dataset
from riskloom.sources.tables import read_raw_table, read_table

LOG = logging.getLogger(__name__)

POSITIVE_COLUMNS = {
    "positive_duration": "duration_in_months",
    "positive_amount": "credit_amount",
}


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every column of both modelling tables with its type, role, row count and minimum value as an example."""
    return _report_on_both_datasets(spark, data_dir, quality.column_examples)


def missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in every column of both modelling tables."""
    return _report_on_both_datasets(
        spark, data_dir, lambda df, dataset: quality.column_census(df, dataset.content)
    )


def validity_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule in the lending table."""
    return quality.count_rule_violations(read_table(spark, data_dir, LOAN_HISTORY.name))


def dataset_gates(
    spark: SparkSession,
    data_dir: str,
    duplicate_count: quality.DuplicateCount | None = None,
) -> DataFrame:
    """Run pre-modelling quality checks on the credit table, logging any missing or undeclared columns.

    Pass ``duplicate_count`` if the table's duplicate rows have already been counted.
    """
    raw_df = read_raw_table(spark, data_dir, CREDIT_CASES.name)
    for name in CREDIT_CASES.roles.keys() - set(raw_df.columns):
        LOG.warning("%s lacks the expected column %s", CREDIT_CASES.name, name)
    for name in set(raw_df.columns) - CREDIT_CASES.roles.keys():
        LOG.warning(
            "%s has a column without a declared role: %s", CREDIT_CASES.name, name
        )
    return quality.run_table_checks(
        raw_df, CREDIT_CASES, POSITIVE_COLUMNS, duplicate_count
    )


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate applicant IDs in the lending table and report whether their rows conflict."""
    return quality.find_duplicate_keys(
        read_table(spark, data_dir, LOAN_HISTORY.name),
        "applicant_id",
        LOAN_HISTORY.row_id,
    )


def derived_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored debt-to-income ratio matches ``existing_emi / monthly_income``."""
    loans_df = read_table(spark, data_dir, LOAN_HISTORY.name)
    return quality.check_stored_ratio(
        loans_df, "debt_to_income_ratio", "existing_emi", "monthly_income"
    )


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the shape and quality of the two modelling tables. Only their aggregate metrics are joined."""

    def compute_metrics(dataset: Dataset) -> DataFrame:
        df = read_table(spark, data_dir, dataset.name)
        if df.isEmpty():
            raise InputError(f"missing input: {dataset.name} has no rows")
        return quality.compute_table_metrics(df, dataset).withColumnRenamed(
            "value", f"{dataset.name}_value"
        )

    return compute_metrics(LOAN_HISTORY).join(compute_metrics(CREDIT_CASES), "metric")


def _report_on_both_datasets(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    loans_report_df, cases_report_df = (
        build_report(read_table(spark, data_dir, dataset.name), dataset).select(
            F.lit(dataset.name).alias("dataset"), "*"
        )
        for dataset in (LOAN_HISTORY, CREDIT_CASES)
    )
    return loans_report_df.unionByName(cases_report_df)
