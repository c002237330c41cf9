"""Loan affordability checks. Each step appends its results as columns to the current application forms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.finance import (
    STANDARD_RULES,
    LendingRules,
    bureau_score_band,
    debt_to_income,
    income_diff_pct,
    loan_to_income,
    monthly_payment,
)
from riskloom.functions.logic import first_match, translate
from riskloom.functions.numbers import (
    exact_sum,
    is_non_negative,
    is_positive,
    rounded_ratio,
)
from riskloom.operators.asof import as_of_join
from riskloom.operators.skew import HotKeys, find_hot_keys, salted_left_join

# The only form fields exposed to the financial checks. Excludes name, tax ID, phone and account number.
FINANCIAL_FIELDS = (
    "application_id",
    "applicant_id",
    "account_id",
    "submitted_at",
    "employment_type",
    "employment_length_years",
    "monthly_income_declared",
    "existing_emi_monthly",
    "existing_loan_count",
    "monthly_expenses",
    "loan_amount_requested",
    "loan_tenure_months",
)

INCOME_STATUS_DESCRIPTIONS = {
    "PASS": "close enough to accept",
    "MANUAL_REVIEW": "wide enough for an officer to look into",
    "FAIL": "too wide to trust the form",
}


def hot_applicants(applications: DataFrame, reports: DataFrame) -> HotKeys:
    return find_hot_keys(
        applications.select("applicant_id").union(reports.select("applicant_id")),
        "applicant_id",
    )


def with_bureau_report(
    forms: DataFrame, reports: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join the applicant's latest credit report as of submission time and add its score band."""
    band = F.when(F.col("report_id").isNull(), "No Report").otherwise(
        bureau_score_band(F.col("credit_score"))
    )
    joined = as_of_join(
        forms,
        reports,
        "applicant_id",
        "submitted_at",
        "pulled_at",
        tiebreak="report_id",
        hot=hot,
    )
    return joined.withColumn("score_band", band)


def with_bank_summary(
    forms: DataFrame, summaries: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join statement summaries on ``account_id``, salting the key because many forms may share it or leave it null."""
    return salted_left_join(forms, summaries, ["account_id"], "application_id", hot)


def with_income_verification(
    forms: DataFrame, rules: LendingRules = STANDARD_RULES
) -> DataFrame:
    """Compare declared income with the account's average monthly credits. Requires ``with_bank_summary``."""
    declared = F.col("monthly_income_declared")
    detected = F.col("avg_monthly_credits")
    status = F.when(detected.isNull(), "MANUAL_REVIEW").otherwise(
        rules.income_status(F.col("difference_pct"))
    )
    comparison_msg = F.format_string(
        "The form says %s a month and the account shows %s: a gap of %s%%, %s.",
        F.format_number(declared, 2),
        F.format_number(detected, 2),
        F.format_number("difference_pct", 2),
        translate(F.col("income_status"), INCOME_STATUS_DESCRIPTIONS),
    )
    invalid_msg = F.format_string(
        "The form gives no usable income; the account shows %s.",
        F.format_number(detected, 2),
    )
    remarks = (
        F.when(
            detected.isNull(),
            "There are no bank transactions to compare the declared income with.",
        )
        .when(F.col("income_status") == "INVALID", invalid_msg)
        .otherwise(comparison_msg)
    )
    return (
        forms.withColumns(
            {
                "detected_income": detected,
                "difference_pct": income_diff_pct(declared, detected),
            }
        )
        .withColumn("income_status", status)
        .withColumn("income_remarks", remarks)
    )


def with_obligations(forms: DataFrame) -> DataFrame:
    """Sum the EMIs of open loans and compare the total with the declared EMI. Requires ``with_bureau_report``."""
    payments = F.filter(F.col("open_loans.emi"), is_non_negative)
    declared = F.col("existing_emi_monthly")
    reported = F.col("bureau_emi")
    undeclared = F.greatest(exact_sum(reported, -declared), F.lit(0.0))
    return forms.withColumns(
        {
            "bureau_loan_count": F.array_size(payments),
            "bureau_emi": F.aggregate(payments, F.lit(0.0), exact_sum),
            "skipped_entries": F.array_size("open_loans") - F.array_size(payments),
        }
    ).withColumn(
        "undeclared_emi",
        F.when(is_non_negative(declared) & reported.isNotNull(), undeclared),
    )


def with_debt_analysis(
    forms: DataFrame, rules: LendingRules = STANDARD_RULES
) -> DataFrame:
    """Add debt burden metrics before and after the requested loan. Requires ``with_obligations``.

    The bureau's EMI total takes precedence over the declared one. If any input is invalid, all of the application's
    metrics are null.
    """
    income = F.col("monthly_income_declared")
    principal = F.col("loan_amount_requested")
    months = F.col("loan_tenure_months")
    existing_emi = F.col("total_existing_emi")
    resolved_emi = F.coalesce("bureau_emi", "existing_emi_monthly")
    is_valid = (
        is_non_negative(resolved_emi)
        & is_positive(income)
        & is_positive(principal)
        & is_positive(months)
    )

    def null_if_invalid(metric: Column) -> Column:
        return F.when(existing_emi.isNotNull(), metric)

    return (
        forms.withColumn("total_existing_emi", F.when(is_valid, resolved_emi))
        .withColumns(
            {
                "debt_to_income_ratio": debt_to_income(existing_emi, income),
                "loan_to_income_ratio": null_if_invalid(
                    loan_to_income(principal, income)
                ),
                "new_emi": null_if_invalid(
                    monthly_payment(principal, months, rules.annual_rate_pct)
                ),
            }
        )
        .withColumn(
            "projected_total_emi", F.round(exact_sum(existing_emi, F.col("new_emi")), 2)
        )
        .withColumn(
            "projected_dti", rounded_ratio(F.col("projected_total_emi"), income, 4)
        )
        .withColumn("assessment", rules.debt_assessment(F.col("projected_dti")))
    )


def debt_input_error() -> Column:
    """Return an error message naming the input that invalidated the debt analysis, or null if it is valid."""
    input_cols = (
        "monthly_income_declared",
        "loan_amount_requested",
        "loan_tenure_months",
    )
    error_cases = [
        (~is_positive(F.col(name)), f"{name} is not a positive number")
        for name in input_cols
    ]
    error_msg = first_match(
        error_cases, otherwise="existing_emi_monthly is not a number of 0 or more"
    )
    return F.when(F.col("assessment") == "INVALID", error_msg)


def with_foir(forms: DataFrame, rules: LendingRules = STANDARD_RULES) -> DataFrame:
    """Add the fixed obligations to income ratio (FOIR). Requires ``with_debt_analysis``.

    Fixed obligations are all loan payments plus rent and other fixed costs.
    """
    expenses = F.col("monthly_expenses")
    obligations = F.when(
        is_non_negative(expenses), exact_sum(F.col("projected_total_emi"), expenses)
    )
    return (
        forms.withColumn("fixed_obligations", obligations)
        .withColumn(
            "foir",
            rounded_ratio(
                F.col("fixed_obligations"), F.col("monthly_income_declared"), 4
            ),
        )
        .withColumn("foir_status", rules.foir_status(F.col("foir")))
    )
