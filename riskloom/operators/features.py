"""Credit-risk feature engineering for applications, with checks against identity and label leakage."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import OutputValidationError
from riskloom.functions.dates import age_on, parse_birth_date, utc_date
from riskloom.functions.finance import debt_to_income, loan_to_income
from riskloom.functions.text import is_non_empty
from riskloom.sources.datasets import LABEL

BUREAU_FEATURES = (
    "credit_score",
    "credit_utilization_ratio",
    "late_payment_count",
    "previous_defaults",
    "credit_history_length_months",
    "recent_credit_enquiries",
)

# Column name tokens that indicate an identifier or an identity verification result.
IDENTITY_KEYWORDS = frozenset(
    {
        "id",
        "name",
        "pan",
        "kyc",
        "aadhaar",
        "mobile",
        "otp",
        "identity",
        "verified",
        "dob",
    }
)
EXCLUDED_COLUMNS = frozenset(
    {LABEL, "date_of_birth", "account_number", "route", "issue_count"}
)


def find_leaking_columns(columns: Iterable[str]) -> list[str]:
    """Return the columns that must not be used to predict default: IDs, the label and identity signals."""
    return [
        name
        for name in columns
        if name in EXCLUDED_COLUMNS
        or IDENTITY_KEYWORDS.intersection(name.lower().split("_"))
    ]


def require_no_leakage(columns: Iterable[str]) -> None:
    leaking_cols = find_leaking_columns(columns)
    if leaking_cols:
        raise OutputValidationError(
            f"ids, labels and identity signals must not be features: {', '.join(leaking_cols)}"
        )


def with_age(forms: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Add the exact ``age`` on ``as_of`` (the submission date by default) and its ``age_source``.

    Falls back to the stated age when the birth date is missing, but not when it is invalid.
    """
    has_dob = is_non_empty("date_of_birth")
    stated_age = F.col("stated_age")
    dob = parse_birth_date(F.col("date_of_birth"))
    age = F.when(
        has_dob, age_on(dob, utc_date("submitted_at") if as_of is None else as_of)
    ).otherwise(stated_age)
    source = (
        F.when(dob.isNotNull(), "birth_date")
        .when(has_dob, "invalid")
        .when(stated_age.isNotNull(), "stated")
        .otherwise("missing")
    )
    return forms.withColumns({"age": age, "age_source": source})


def build_feature_table(forms: DataFrame, *keep_cols: str) -> DataFrame:
    """Select ``keep_cols`` and the 22 features without imputing nulls.

    Requires ``with_age``, ``with_bureau_report`` and ``with_income_verification``.
    """
    income = F.col("monthly_income_declared")
    features = forms.select(
        *keep_cols,
        "age",
        "employment_type",
        "employment_length_years",
        income.alias("monthly_income"),
        "income_stability_score",
        F.col("difference_pct").alias("declared_vs_detected_income_diff_pct"),
        "existing_emi_monthly",
        debt_to_income(F.col("existing_emi_monthly"), income).alias(
            "debt_to_income_ratio"
        ),
        loan_to_income(F.col("loan_amount_requested"), income).alias(
            "loan_to_income_ratio"
        ),
        "existing_loan_count",
        "loan_amount_requested",
        *BUREAU_FEATURES,
        F.col("avg_monthly_balance").cast("double"),
        F.col("avg_monthly_cashflow").cast("double"),
        "expense_to_income_ratio",
        "negative_balance_frequency",
        "bounce_count",
    )
    require_no_leakage(features.columns[len(keep_cols) :])
    return features
