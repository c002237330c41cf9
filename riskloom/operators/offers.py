"""Build loan offers from lending decisions, with risk-based pricing and amounts capped by repayment capacity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.finance import MONTHS_PER_YEAR
from riskloom.functions.logic import translate

_EXACT_AMOUNT = "decimal(28,12)"
_EXACT_SHARE = "decimal(7,6)"


@dataclass(frozen=True)
class Pricing:
    """Pricing parameters. The rate is base + PD * spread; ceilings cap the fixed-obligation-to-income ratio (FOIR)."""

    base_rate_pct: float = 14.0
    spread_pct: float = 10.0
    approved_ceiling: float = 0.60
    review_ceiling: float = 0.50


STANDARD_PRICING = Pricing()


def price_offers(
    decisions: DataFrame, pricing: Pricing = STANDARD_PRICING
) -> DataFrame:
    """Return one offer per application. Requires the PD, decision, debt and FOIR columns."""
    max_foir_by_decision = {
        "APPROVE": pricing.approved_ceiling,
        "MANUAL REVIEW": pricing.review_ceiling,
    }
    max_foir = F.when(
        F.col("foir_status") != "INVALID",
        translate(F.col("decision"), max_foir_by_decision),
    )
    annual_rate_pct = F.when(
        max_foir.isNotNull(),
        pricing.base_rate_pct + F.col("estimated_pd") * pricing.spread_pct,
    )
    monthly_rate = F.col("annual_rate_pct") / (100 * MONTHS_PER_YEAR)
    months = F.col("loan_tenure_months")
    annuity_factor = F.coalesce(
        F.try_divide(-F.expm1(-months * F.log1p(monthly_rate)), monthly_rate), months
    )

    repayment_capacity = F.col("room")
    requested_amount = F.col("loan_amount_requested")
    credit_limit = repayment_capacity * annuity_factor
    status = (
        F.when(F.col("foir_status") == "INVALID", "INVALID")
        .when(repayment_capacity.isNull(), "DECLINED")
        .when(repayment_capacity == 0, "NO_ROOM")
        .when(credit_limit < requested_amount, "REDUCED")
        .otherwise("FULL")
    )
    return decisions.withColumns(
        {
            "annual_rate_pct": annual_rate_pct,
            "room": _monthly_repayment_capacity(max_foir),
        }
    ).select(
        "application_id",
        "estimated_pd",
        "decision",
        status.alias("offer_status"),
        "annual_rate_pct",
        credit_limit.alias("credit_limit"),
        F.when(
            repayment_capacity.isNotNull(), F.least(credit_limit, requested_amount)
        ).alias("offered_amount"),
        F.when(
            repayment_capacity.isNotNull(),
            F.least(repayment_capacity, F.try_divide(requested_amount, annuity_factor)),
        ).alias("offered_emi"),
    )


def _monthly_repayment_capacity(max_foir: Column) -> Column:
    """Return the monthly amount available for a new repayment, floored at 0.

    Uses decimal arithmetic so that a fully used budget gives exactly 0, falling back to doubles only on overflow.
    """
    amounts = [
        F.col(name)
        for name in (
            "monthly_income_declared",
            "monthly_expenses",
            "total_existing_emi",
        )
    ]

    def compute_capacity(
        income_share: Column, income: Column, expenses: Column, existing_emi: Column
    ) -> Column:
        return (income_share * income - expenses - existing_emi).cast("double")

    exact_capacity = compute_capacity(
        max_foir.try_cast(_EXACT_SHARE),
        *(amount.try_cast(_EXACT_AMOUNT) for amount in amounts),
    )
    return F.when(
        max_foir.isNotNull(),
        F.greatest(
            F.coalesce(exact_capacity, compute_capacity(max_foir, *amounts)), F.lit(0.0)
        ),
    )
