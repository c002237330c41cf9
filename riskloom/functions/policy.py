"""Lending policy that maps a probability of default (PD) to a risk score, a tier and a decision."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.logic import translate
from riskloom.functions.numbers import is_finite, is_in_unit_interval

# Decision for each risk tier, ordered from lowest to highest risk.
DECISION_BY_TIER = {"LOW": "APPROVE", "MEDIUM": "MANUAL REVIEW", "HIGH": "REJECT"}

DEFAULT_THRESHOLD = 0.5
RISK_SCORE_FORMULA = "(1 - estimated_pd) * 100"


@dataclass(frozen=True)
class RiskPolicy:
    """PD cut-offs for the risk tiers. A PD equal to a cut-off gets the riskier tier unless that cut-off is inclusive."""

    low_cutoff: float = 0.20
    medium_cutoff: float = 0.45
    low_inclusive: bool = False
    medium_inclusive: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.low_cutoff <= self.medium_cutoff <= 1:
            raise InputError(
                f"cut-offs must rise within [0, 1], got {self.low_cutoff} and {self.medium_cutoff}"
            )

    def tier(self, pd: Column) -> Column:
        """Return LOW, MEDIUM or HIGH, or null if ``pd`` is not a valid probability."""
        is_low = pd <= self.low_cutoff if self.low_inclusive else pd < self.low_cutoff
        is_medium = (
            pd <= self.medium_cutoff
            if self.medium_inclusive
            else pd < self.medium_cutoff
        )
        return (
            F.when(~is_in_unit_interval(pd), None)
            .when(is_low, "LOW")
            .when(is_medium, "MEDIUM")
            .otherwise("HIGH")
        )

    def decision(self, pd: Column) -> Column:
        return tier_to_decision(self.tier(pd))


STANDARD_POLICY = RiskPolicy()
INCLUSIVE_POLICY = RiskPolicy(low_inclusive=True, medium_inclusive=True)
STRICT_POLICY = RiskPolicy(0.15, 0.40)
CAUTIOUS_POLICY = RiskPolicy(0.10, 0.30, medium_inclusive=True)


def tier_to_decision(tier: Column) -> Column:
    return translate(tier, DECISION_BY_TIER)


def risk_score(pd: Column, digits: int | None = 4) -> Column:
    """Compute (1 - PD) * 100, rounded half up, or null if ``pd`` is not a valid probability. Higher is safer."""
    if digits is None:
        return F.when(is_in_unit_interval(pd), (1 - pd) * 100)
    return F.when(
        is_in_unit_interval(pd),
        F.round((1 - pd.try_cast("decimal(25,24)")) * 100, digits).cast("double"),
    )


def predicted_default(pd: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    return F.when(is_in_unit_interval(pd), (pd >= threshold).cast("int"))


def pd_error(pd: Column) -> Column:
    """Return the validation error code for ``pd``, or null if it is a valid probability."""
    return (
        F.when(pd.isNull(), "missing")
        .when(~is_finite(pd), "not_finite")
        .when(~is_in_unit_interval(pd), "out_of_range")
    )
