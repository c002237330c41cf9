"""Bank statement jobs. Transactions are deduplicated and assigned to their UTC posting month, even if they arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import banking
from riskloom.operators.hindsight import audit_bank_features
from riskloom.plans.inputs import read_account_summaries, read_forms
from riskloom.sources.tables import read_table


def monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions into monthly statements with closing balances, filling in missing months."""
    return banking.build_monthly_statements(
        read_table(spark, data_dir, "bank_transactions")
    )


def bank_statement_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each account for underwriting: average cash flows, income stability, balances and bounced payments."""
    return read_account_summaries(spark, data_dir)


def salary_emi_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each account's salary credits and loan repayments from transaction narrations."""
    return banking.detect_salary_and_repayments(
        read_table(spark, data_dir, "bank_transactions")
    )


def large_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credits and debits that are unusually large for their account."""
    return banking.find_large_outliers(read_table(spark, data_dir, "bank_transactions"))


def point_in_time_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each application's bank features as of submission time, and flag leakage of later data."""
    return audit_bank_features(
        read_forms(spark, data_dir), read_table(spark, data_dir, "bank_transactions")
    )
