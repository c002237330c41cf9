"""Readers for the cleaned inputs shared across job packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numbers import is_binary, is_in_unit_interval
from riskloom.models.artifacts import ModelBundle
from riskloom.models.matrix import FeatureMatrix
from riskloom.operators.banking import build_monthly_statements, summarise_statements
from riskloom.operators.codes import CodeLookup
from riskloom.operators.identity import (
    find_hot_tax_ids,
    with_identity_verdict,
    with_kyc,
    with_mobile_verification,
    with_pan_verification,
)
from riskloom.operators.records import current_forms, deduplicate
from riskloom.runtime import resolve_output_folder
from riskloom.sources.datasets import CREDIT_CASES, LABEL, Dataset
from riskloom.sources.tables import read_table


def read_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each application."""
    return current_forms(read_table(spark, data_dir, "applications"))


def read_registered_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current applications with their PAN verification results."""
    applications_df = read_table(spark, data_dir, "applications")
    registry_df = read_table(spark, data_dir, "pan_registry")
    return with_pan_verification(
        current_forms(applications_df), registry_df, find_hot_tax_ids(applications_df)
    )


def read_identified_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current applications with all identity check results and the overall identity status."""
    sessions_df = read_table(spark, data_dir, "otp_sessions")
    attempts_df = read_table(spark, data_dir, "otp_attempts")
    return (
        read_registered_forms(spark, data_dir)
        .transform(with_kyc, read_table(spark, data_dir, "kyc_checks"))
        .transform(with_mobile_verification, sessions_df, attempts_df)
        .transform(with_identity_verdict)
    )


def read_account_summaries(
    spark: SparkSession, data_dir: str, named_on: DataFrame | None = None
) -> DataFrame:
    """Return a statement summary per account, optionally filtered to accounts in the ``named_on`` applications."""
    return summarise_statements(
        build_monthly_statements(
            read_table(spark, data_dir, "bank_transactions"), named_on
        )
    )


def read_code_lookup(spark: SparkSession, data_dir: str) -> CodeLookup:
    return CodeLookup(read_table(spark, data_dir, "category_codes"))


def read_feature_matrix(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> FeatureMatrix:
    return FeatureMatrix.prepare(read_table(spark, data_dir, dataset.name), dataset)


def read_production_model(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> ModelBundle:
    """Load the model from ``model_dir``. If it is None, first train a model on the credit cases table and save it."""
    if model_dir is None:
        model_dir = resolve_output_folder(spark, None, "model")
        ModelBundle.train(
            read_table(spark, data_dir, CREDIT_CASES.name), CREDIT_CASES
        ).save(spark, model_dir)
    return ModelBundle.load(spark, model_dir)


def read_valid_scores(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    """Return one row per loan and model with a PD in [0, 1], including the label (if known) and ``extra_cols``."""
    valid_df = read_table(spark, data_dir, "loan_scores").filter(
        is_in_unit_interval(F.col("estimated_pd"))
    )
    return deduplicate(
        valid_df, "model_name", "loan_id", "estimated_pd", LABEL, *extra_cols
    )


def read_labelled_scores(
    spark: SparkSession, data_dir: str, *extra_cols: Column | str
) -> DataFrame:
    """Return the valid scores that have a binary label."""
    return read_valid_scores(spark, data_dir, *extra_cols).filter(
        is_binary(F.col(LABEL))
    )
