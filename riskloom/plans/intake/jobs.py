"""Intake jobs for raw decision requests. Each deduplicates requests and tolerates malformed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_month
from riskloom.models.encoding import Encoding, fit_scales, scale_features
from riskloom.models.split import is_usable
from riskloom.operators import requests
from riskloom.operators.drift import compute_scaled_moments
from riskloom.operators.records import deduplicate
from riskloom.plans.inputs import read_code_lookup
from riskloom.sources.datasets import CREDIT_CASES
from riskloom.sources.tables import read_table


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each request's validation errors: missing fields, unknown codes and invalid numeric values."""
    validated_df = requests.validate(
        read_table(spark, data_dir, "score_requests"), read_code_lookup(spark, data_dir)
    )
    error_count = F.array_size("errors")
    return deduplicate(validated_df, "request_id", "errors").select(
        "request_id",
        (error_count == 0).alias("is_valid"),
        error_count.alias("error_count"),
        "errors",
    )


def project_request_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each request payload into the model's 20 typed inputs and list the dropped fields."""
    return deduplicate(
        requests.project(read_table(spark, data_dir, "score_requests")), "*"
    )


def request_type_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request fields whose values do not match their declared feature type."""
    return requests.review_field_types(read_table(spark, data_dir, "score_requests"))


def encode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale and one-hot encode valid requests using statistics fitted only on historical credit cases."""
    encoding = Encoding.fit(
        _read_usable_credit_cases(spark, data_dir).select(*CREDIT_CASES.features)
    )
    indexed_df = encoding.with_positions(
        _read_valid_requests(spark, data_dir), "request_id"
    )
    scaled_cols = [
        value.alias(name) for name, value in scale_features(encoding.scales).items()
    ]
    unseen_count = len(encoding.code_counts) - F.array_size("hot_positions")
    one_hot_indices = F.array_compact("code_positions").alias("hot_positions")
    return deduplicate(
        indexed_df, "request_id", *scaled_cols, one_hot_indices
    ).withColumns(
        {"unseen_count": unseen_count, "feature_width": F.lit(encoding.width)}
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly drift in the numerical features of valid requests relative to historical credit cases."""
    month = utc_month("requested_at").alias("month_start")
    inputs_df = deduplicate(
        _read_valid_requests(spark, data_dir),
        "request_id",
        month,
        *CREDIT_CASES.numerical,
    )
    scales = fit_scales(
        _read_usable_credit_cases(spark, data_dir).select(*CREDIT_CASES.numerical)
    )
    return compute_scaled_moments(
        inputs_df, scale_features(scales), "month_start"
    ).withColumnRenamed("row_count", "request_count")


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.get_valid_inputs(
        read_table(spark, data_dir, "score_requests"), read_code_lookup(spark, data_dir)
    )


def _read_usable_credit_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CREDIT_CASES.name).filter(
        is_usable(CREDIT_CASES)
    )
