"""Loan payments, debt ratios and underwriting bands. Calculations return null for invalid inputs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.logic import first_match
from riskloom.functions.numbers import (
    exact_sum,
    is_non_negative,
    is_positive,
    rounded_ratio,
    round_with_tolerance,
)

MONTHS_PER_YEAR = 12

# Credit bureau score bands as inclusive (min, max) ranges.
BUREAU_SCORE_BANDS = {
    "Poor": (300, 599),
    "Fair": (600, 649),
    "Good": (650, 699),
    "Very Good": (700, 749),
    "Excellent": (750, 900),
}
NO_SCORE = "No Score"


@dataclass(frozen=True)
class LendingRules:
    """Interest rate and thresholds for income verification and debt assessment."""

    annual_rate_pct: float = 14.0
    income_pass_pct: float = 10.0
    income_review_pct: float = 30.0
    low_debt: float = 0.30
    moderate_debt: float = 0.50
    high_debt: float = 0.60
    foir_within: float = 0.50
    foir_borderline: float = 0.60

    def income_status(self, difference_pct: Column) -> Column:
        return (
            F.when(difference_pct.isNull(), "INVALID")
            .when(difference_pct <= self.income_pass_pct, "PASS")
            .when(difference_pct <= self.income_review_pct, "MANUAL_REVIEW")
            .otherwise("FAIL")
        )

    def debt_assessment(self, projected_dti: Column) -> Column:
        return (
            F.when(projected_dti.isNull(), "INVALID")
            .when(projected_dti < self.low_debt, "LOW_DEBT")
            .when(projected_dti < self.moderate_debt, "MODERATE_DEBT")
            .when(projected_dti < self.high_debt, "HIGH_DEBT")
            .otherwise("VERY_HIGH_DEBT")
        )

    def foir_status(self, foir: Column) -> Column:
        return (
            F.when(foir.isNull(), "INVALID")
            .when(foir <= self.foir_within, "WITHIN")
            .when(foir <= self.foir_borderline, "BORDERLINE")
            .otherwise("EXCEEDED")
        )


STANDARD_RULES = LendingRules()


def monthly_payment(
    principal: Column, months: Column, annual_rate_pct: float
) -> Column:
    """Compute the equated monthly instalment (EMI) of an amortising loan, rounded to 2 decimals."""
    if not annual_rate_pct > 0:
        raise ValueError("the interest rate must be positive")
    monthly_rate = annual_rate_pct / (100 * MONTHS_PER_YEAR)
    # Discount instead of compounding to avoid overflow on very long tenures.
    annuity_factor = -F.expm1(months * -math.log1p(monthly_rate)) / monthly_rate
    return F.when(
        is_positive(principal) & is_positive(months),
        round_with_tolerance(F.try_divide(principal, annuity_factor), 2),
    )


def debt_to_income(payments: Column, monthly_income: Column) -> Column:
    """Compute the ratio of monthly payments to monthly income, rounded to 4 decimals."""
    return F.when(
        is_non_negative(payments) & is_positive(monthly_income),
        rounded_ratio(payments, monthly_income, 4),
    )


def loan_to_income(principal: Column, monthly_income: Column) -> Column:
    """Compute the ratio of loan principal to annual income, rounded to 4 decimals."""
    ratio = rounded_ratio(principal, monthly_income, 4, per=MONTHS_PER_YEAR)
    return F.when(is_positive(principal) & is_positive(monthly_income), ratio)


def income_diff_pct(declared: Column, detected: Column) -> Column:
    """Compute the absolute percentage difference of detected income relative to declared income, to 2 decimals."""
    abs_diff = F.abs(exact_sum(declared, -detected.cast("double")))
    return F.when(
        is_positive(declared), rounded_ratio(abs_diff, declared, 2, times=100)
    )


def is_valid_bureau_score(score: Column) -> Column:
    """Check that a bureau score is in a valid band rather than null or a placeholder."""
    return bureau_score_band(score) != NO_SCORE


def bureau_score_band(
    score: Column, bands: Mapping[str, tuple[int, int]] = BUREAU_SCORE_BANDS
) -> Column:
    return first_match(
        [(score.between(*bounds), band) for band, bounds in bands.items()], NO_SCORE
    )
