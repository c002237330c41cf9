"""Income verification and debt analysis for jobs that supply their own application DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.finance import STANDARD_RULES, LendingRules
from riskloom.operators import affordability
from riskloom.operators.gates import require_no_faults
from riskloom.operators.records import current_forms
from riskloom.operators.skew import find_hot_keys

_DEBT_COLUMNS = (
    "total_existing_emi",
    "debt_to_income_ratio",
    "loan_to_income_ratio",
    "new_emi",
    "projected_total_emi",
    "projected_dti",
)


def income_findings(
    applications: DataFrame,
    summaries: DataFrame,
    rules: LendingRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    hot_keys = find_hot_keys(applications, "account_id")
    forms = affordability.with_bank_summary(
        current_forms(applications), summaries, hot_keys
    )
    findings = affordability.with_income_verification(forms, rules).select(
        "application_id",
        "detected_income",
        "difference_pct",
        "income_status",
        F.col("income_remarks").alias("remarks"),
    )
    error = F.when(
        F.col("income_status") == "INVALID",
        "monthly_income_declared is not a positive number",
    )
    return (
        require_no_faults(findings.withColumn("fault", error), "application_id")
        if strict
        else findings
    )


def debt_findings(
    applications: DataFrame,
    reports: DataFrame,
    rules: LendingRules = STANDARD_RULES,
    strict: bool = False,
) -> DataFrame:
    findings = forms_with_debt(applications, reports, rules).select(
        "application_id",
        *_DEBT_COLUMNS,
        "assessment",
        affordability.debt_input_error().alias("fault"),
    )
    return (
        require_no_faults(findings, "application_id")
        if strict
        else findings.drop("fault")
    )


def forms_with_reports(applications: DataFrame, reports: DataFrame) -> DataFrame:
    forms = current_forms(applications).select(*affordability.FINANCIAL_FIELDS)
    return affordability.with_bureau_report(
        forms, reports, affordability.hot_applicants(applications, reports)
    )


def forms_with_debt(
    applications: DataFrame, reports: DataFrame, rules: LendingRules
) -> DataFrame:
    forms = affordability.with_obligations(forms_with_reports(applications, reports))
    return affordability.with_debt_analysis(forms, rules)
