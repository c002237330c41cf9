"""Affordability jobs. Each returns one row per application; invalid amounts fail a job only in ``strict`` mode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.finance import STANDARD_RULES, LendingRules
from riskloom.operators.affordability import with_foir, with_obligations
from riskloom.plans.affordability.findings import (
    debt_findings,
    forms_with_debt,
    forms_with_reports,
    income_findings,
)
from riskloom.plans.inputs import read_account_summaries
from riskloom.sources.tables import read_table


def income_verification(
    spark: SparkSession,
    data_dir: str,
    rules: LendingRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Compare each applicant's declared income with the average credits to their bank account."""
    applications = read_table(spark, data_dir, "applications")
    return income_findings(
        applications, read_account_summaries(spark, data_dir), rules, strict
    )


def bureau_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each application to its credit report as of submission time, and assign a score band."""
    return forms_with_reports(*_read_applications_and_reports(spark, data_dir)).select(
        "application_id",
        "report_id",
        "credit_score",
        "active_loans",
        "credit_cards",
        "credit_utilization_ratio",
        "late_payment_count",
        "previous_defaults",
        "credit_history_length_months",
        "recent_credit_enquiries",
        "score_band",
    )


def existing_obligations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the loan payments on each applicant's credit report, and compute the undeclared amount."""
    return with_obligations(
        forms_with_reports(*_read_applications_and_reports(spark, data_dir))
    ).select(
        "application_id",
        "bureau_loan_count",
        "bureau_emi",
        "skipped_entries",
        "undeclared_emi",
    )


def debt_analysis(
    spark: SparkSession,
    data_dir: str,
    rules: LendingRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    """Assess each applicant's debt-to-income ratio before and after the requested loan."""
    return debt_findings(
        *_read_applications_and_reports(spark, data_dir), rules, strict
    )


def foir_check(
    spark: SparkSession, data_dir: str, rules: LendingRules = STANDARD_RULES
) -> DataFrame:
    """Check the fixed obligation to income ratio (FOIR), including the new loan and rent, against the lending limit."""
    return with_foir(
        forms_with_debt(*_read_applications_and_reports(spark, data_dir), rules), rules
    ).select("application_id", "fixed_obligations", "foir", "foir_status")


def _read_applications_and_reports(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "applications"), read_table(
        spark, data_dir, "bureau_reports"
    )
