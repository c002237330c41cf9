"""Data quality checks, evaluated in a single pass and reported as ``gate``, ``observed`` and ``passed`` columns."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import OutputValidationError, InvalidValueError
from riskloom.operators.reshape import explode_records
from riskloom.runtime import materialize


class QualityCheck(NamedTuple):
    """An aggregate expression and its inclusive bounds. ``highest=None`` means no upper bound."""

    observed: Column | int
    lowest: int = 0
    highest: int | None = 0


def expect_equal(observed: Column | int, expected: int) -> QualityCheck:
    return QualityCheck(observed, expected, expected)


def expect_at_least_one(observed: Column | int) -> QualityCheck:
    return QualityCheck(observed, 1, None)


def expect_all_rows(condition: Column) -> QualityCheck:
    """Build a check that counts the rows where ``condition`` is false or null and expects zero."""
    return QualityCheck(F.count("*") - F.count_if(condition))


def evaluate_checks(df: DataFrame, checks: Mapping[str, QualityCheck]) -> DataFrame:
    def is_within_bounds(name: str, check: QualityCheck) -> Column:
        return (
            F.col(name) >= check.lowest
            if check.highest is None
            else F.col(name).between(check.lowest, check.highest)
        )

    observed = df.agg(
        *[
            F.coalesce(F.lit(check.observed), F.lit(0)).cast("long").alias(name)
            for name, check in checks.items()
        ]
    )
    return observed.select(
        explode_records(
            {
                "gate": name,
                "observed": F.col(name),
                "passed": is_within_bounds(name, check),
            }
            for name, check in checks.items()
        )
    )


def require_passed(results: DataFrame) -> None:
    """Raise ``OutputValidationError`` if any check in an ``evaluate_checks`` result failed."""
    failed = results.filter(~F.col("passed")).collect()
    if failed:
        raise OutputValidationError(
            "failed checks: "
            + ", ".join(f"{row.gate} (observed {row.observed})" for row in failed)
        )


def require_no_faults(df: DataFrame, *keys: str) -> DataFrame:
    """Validate that ``fault`` is null in every row, then drop the column.

    Raises ``InvalidValueError`` otherwise. The message contains only the keys and fault of the first invalid row.
    """
    materialized = materialize(df)
    invalid_row = (
        materialized.dropna(subset="fault")
        .select(*keys, "fault")
        .orderBy(*keys)
        .first()
    )
    if invalid_row:
        raise InvalidValueError(
            ", ".join(f"{key} {invalid_row[key]}" for key in keys)
            + f": {invalid_row.fault}"
        )
    return materialized.drop("fault")
