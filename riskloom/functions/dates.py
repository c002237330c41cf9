"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.text import is_full_match

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC calendar month."""
    return F.trunc(utc_date(timestamp), "month")


def months_spanned(first_month: Column, last_month: Column) -> Column:
    """Count the calendar months between two dates, inclusive."""
    return (
        (F.year(last_month) - F.year(first_month)) * 12
        + F.month(last_month)
        - F.month(first_month)
        + 1
    )


def parse_birth_date(text: Column) -> Column:
    """Parse a year-month-day date with optional zero padding, returning null if it is invalid."""
    return F.when(
        is_full_match(text, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"),
        text.try_cast("date"),
    )


def age_on(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in completed years on ``as_of_date``. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date: Column) -> Column:
        return (
            F.year(date).cast("long") * 10_000
            + F.month(date) * 100
            + F.dayofmonth(date)
        )

    return F.floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10_000).cast(
        "int"
    )
