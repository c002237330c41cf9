"""Identity jobs. Each uses the latest revision of an application and deduplicates its input rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.identifiers import (
    count_identifiers,
    mask_number,
    mask_pan,
    redacted,
)
from riskloom.operators.identity import name_matches, with_kyc, with_mobile_verification
from riskloom.operators.otp import resolve_attempts
from riskloom.operators.records import deduplicate
from riskloom.plans.inputs import (
    read_forms,
    read_identified_forms,
    read_registered_forms,
)
from riskloom.sources.tables import read_table


def pan_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each application's PAN (tax ID) format and match its name and date of birth against the registry."""
    pan_results_df = read_registered_forms(spark, data_dir)
    result_cols = ("format_valid", "name_match", "dob_match", "status", "reason")
    return pan_results_df.select(
        "application_id",
        *[F.col(f"pan_{name}").alias(name) for name in result_cols],
        "pan_verified",
    )


def kyc_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to its latest KYC result, defaulting to PENDING if there is none."""
    return with_kyc(
        read_forms(spark, data_dir), read_table(spark, data_dir, "kyc_checks")
    ).select(
        "application_id",
        "kyc_reference_id",
        "name_from_kyc",
        "dob_from_kyc",
        "kyc_status",
        "kyc_verified",
        "address_verified",
        "address_from_kyc",
    )


def otp_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each OTP attempt against its session's expiry and attempt limit, using device event time."""
    results_df = resolve_attempts(
        read_table(spark, data_dir, "otp_attempts"),
        read_table(spark, data_dir, "otp_sessions"),
    )
    return results_df.select("attempt_id", "session_id", "status", "attempts_remaining")


def mobile_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each application's mobile number is well-formed and was verified by OTP."""
    sessions_df = read_table(spark, data_dir, "otp_sessions")
    attempts_df = read_table(spark, data_dir, "otp_attempts")
    return with_mobile_verification(
        read_forms(spark, data_dir), sessions_df, attempts_df
    ).select(
        "application_id",
        F.col("mobile_format_valid").alias("format_valid"),
        "session_count",
        "attempt_count",
        "verified_at",
        "mobile_verified",
    )


def name_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match the name on each application against the PAN registry, KYC and bank account names."""
    return (
        read_registered_forms(spark, data_dir)
        .transform(with_kyc, read_table(spark, data_dir, "kyc_checks"))
        .transform(name_matches)
    )


def identity_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's identity status, with an audit trail of checks performed and issues found."""
    return read_identified_forms(spark, data_dir).select(
        "application_id",
        "identity_status",
        "checks_performed",
        "issues",
        "issue_count",
        F.col("identity_remarks").alias("remarks"),
    )


def mask_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask each application's PAN, mobile number and account number for use in logs and dashboards."""
    return read_forms(spark, data_dir).select(
        "application_id",
        mask_pan("pan_number").alias("pan_masked"),
        mask_number("mobile_number").alias("mobile_masked"),
        mask_number("account_number").alias("account_masked"),
    )


def redact_transaction_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PANs and phone, account and national ID numbers in bank transaction descriptions."""
    description = F.col("description")
    return deduplicate(
        read_table(spark, data_dir, "bank_transactions"), "txn_id", description
    ).select(
        "txn_id",
        redacted(description).alias("redacted"),
        count_identifiers(description).alias("masked_count"),
    )
