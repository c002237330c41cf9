"""Small combinators for building conditions and decision tables."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    return reduce(
        operator.add,
        (F.when(condition, 1).otherwise(0) for condition in conditions),
        F.lit(0),
    )


def first_match(rules: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the result of the first matching ``(condition, result)`` rule."""
    case_expr = None
    for condition, result in rules:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key`` in a small literal mapping, returning null if it is not found."""
    return first_match((key == map_key, result) for map_key, result in mapping.items())
