"""Guards against null, NaN and infinity, and decimal-accurate rounding for amounts stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Amounts are scaled to integer ten-thousandths, which doubles represent exactly.
_FIXED_POINT_SCALE = 10_000.0
# Above this limit a double has no decimal places to preserve, and scaling it could overflow.
_MAX_AMOUNT = 1e15
# Relative error that can accumulate over a few floating-point operations.
_FLOAT_TOLERANCE = 1e-14


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and +/-infinity. Spark orders NaN above infinity, so one comparison is enough."""
    return F.coalesce(F.abs(value.cast("double")) < INFINITY, F.lit(False))


def finite_or_null(value: Column) -> Column:
    return F.when(is_finite(value), value.cast("double"))


def is_positive(value: Column) -> Column:
    return is_finite(value) & (value > 0)


def is_non_negative(value: Column) -> Column:
    return is_finite(value) & (value >= 0)


def is_in_unit_interval(value: Column) -> Column:
    """Check whether ``value`` is in [0, 1]; false for null and NaN."""
    return value.isNotNull() & value.between(0.0, 1.0)


def is_binary(label: Column) -> Column:
    """Check whether ``label`` is exactly 0 or 1; false for null."""
    return label.isNotNull() & label.isin(0, 1)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part * 100.0, total)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(log_odds: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-log_odds))


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to [low, high], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def exact_sum(left: Column, right: Column) -> Column:
    """Return the double nearest to the decimal sum of two amounts, so that 0.1 + 0.2 equals 0.3."""
    return F.when(
        _within_amount_limit(left, right),
        (_to_fixed_point(left) + _to_fixed_point(right)) / _FIXED_POINT_SCALE,
    ).otherwise(left + right)


def rounded_ratio(
    numerator: Column, denominator: Column, digits: int, times: int = 1, per: int = 1
) -> Column:
    """Compute ``times * numerator / (per * denominator)``, rounding exact decimal ties away from zero.

    Scaling after division can produce a value just below a tie. All scaling is therefore done first, in fixed point, so
    the single division preserves exact ties for amounts into the billions. Division by zero returns null.
    """
    numerator = numerator.cast("double")
    denominator = denominator.cast("double")
    scaled = F.try_divide(
        _to_fixed_point(numerator) * (times * 10**digits),
        _to_fixed_point(denominator) * per,
    )
    fallback = F.round(F.try_divide(numerator, denominator) * (times / per), digits)
    return F.when(
        _within_amount_limit(numerator, denominator), F.round(scaled) / 10**digits
    ).otherwise(fallback)


def round_with_tolerance(value: Column, digits: int) -> Column:
    """Round a computed mean, power or root, treating values within floating-point error of a tie as exact ties."""
    return F.round(value + (value + F.signum(value)) * _FLOAT_TOLERANCE, digits)


def _within_amount_limit(left: Column, right: Column) -> Column:
    return F.abs(left) + F.abs(right) < _MAX_AMOUNT


def _to_fixed_point(amount: Column) -> Column:
    """Scale an amount to ten-thousandths. The result is an exact integer if the amount has at most four decimals."""
    rounded = F.rint(amount * _FIXED_POINT_SCALE)
    return F.when(rounded / _FIXED_POINT_SCALE == amount, rounded).otherwise(
        amount * _FIXED_POINT_SCALE
    )
