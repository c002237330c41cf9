"""Validate one-time password (OTP) attempts submitted by applicants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.text import trim_whitespace
from riskloom.operators.records import deduplicate
from riskloom.operators.skew import HotKeys, find_hot_keys, salted_left_join
from riskloom.runtime import materialize

MAX_ATTEMPTS = 3


def resolve_attempts(
    attempts: DataFrame,
    sessions: DataFrame,
    time_col: str = "attempted_at",
    max_attempts: int = MAX_ATTEMPTS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute each attempt's ``status`` and the ``attempts_remaining`` after it, in order of ``time_col``, then ID.

    Only an incorrect code submitted before expiry counts against the limit, and a success does not close the session,
    so the only state needed is the number of earlier failures. Hot sessions (e.g. brute-force attacks) are never
    processed in a single task: their first ``max_attempts`` failures are computed once and compared with each attempt.

    ``sessions`` may include ``attempts_used``, the number of failures recorded before this batch.
    """
    if "attempts_used" not in sessions.columns:
        sessions = sessions.withColumn("attempts_used", F.lit(0))
    if hot is None:
        hot = find_hot_keys(attempts, "session_id")
    # Without hot keys, deduplication, the session join and the failure count share a single shuffle.
    partition_by = None if hot else "session_id"
    checked_attempts = salted_left_join(
        deduplicate(
            attempts,
            "session_id",
            "attempt_id",
            time_col,
            "submitted_otp",
            partition_by=partition_by,
        ),
        sessions.select("session_id", "otp_code", "expires_at", "attempts_used"),
        ["session_id"],
        "attempt_id",
        hot,
    ).select(
        "attempt_id",
        "session_id",
        time_col,
        "expires_at",
        "attempts_used",
        (F.col(time_col) > F.col("expires_at")).alias("is_expired"),
        trim_whitespace("submitted_otp")
        .eqNullSafe(F.col("otp_code"))
        .alias("is_correct"),
    )
    remaining_before = F.greatest(
        max_attempts - F.col("attempts_used") - F.col("earlier_failures"), F.lit(0)
    )
    status = (
        F.when(F.col("expires_at").isNull(), "NO_SESSION")
        .when(F.col("is_expired"), "EXPIRED")
        .when(remaining_before == 0, "MAX_ATTEMPTS")
        .when(F.col("is_correct"), "VERIFIED")
        .otherwise("FAILED")
    )
    remaining_after = F.when(F.col("status") == "FAILED", remaining_before - 1).when(
        F.col("status") != "NO_SESSION", remaining_before
    )
    return (
        _with_earlier_failures(checked_attempts, time_col, max_attempts, hot)
        .withColumn("status", status)
        .select(
            "attempt_id",
            "session_id",
            time_col,
            "expires_at",
            "status",
            remaining_after.alias("attempts_remaining"),
        )
    )


def _with_earlier_failures(
    attempts: DataFrame, time_col: str, max_attempts: int, hot: HotKeys
) -> DataFrame:
    non_skewed, skewed = (
        hot.split(materialize(attempts), "session_id") if hot else (attempts, None)
    )
    preceding_window = (
        Window.partitionBy("session_id")
        .orderBy(time_col, "attempt_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_counts = non_skewed.withColumn(
        "earlier_failures", F.count_if(_is_failure()).over(preceding_window).cast("int")
    )
    return (
        with_counts.unionByName(
            _with_earlier_failures_for_hot_keys(skewed, time_col, max_attempts, hot)
        )
        if hot
        else with_counts
    )


def _is_failure() -> Column:
    return ~F.col("is_expired") & ~F.col("is_correct")


def _with_earlier_failures_for_hot_keys(
    attempts: DataFrame, time_col: str, max_attempts: int, hot: HotKeys
) -> DataFrame:
    sort_key = F.struct(time_col, "attempt_id")
    # Spark also applies the row_number limit before the shuffle, so each task emits only a few rows per session.
    first_failures = (
        attempts.filter(_is_failure())
        .withColumn(
            "failure_no",
            F.row_number().over(
                Window.partitionBy("session_id").orderBy(time_col, "attempt_id")
            ),
        )
        .filter(F.col("failure_no") <= max_attempts)
        .groupBy("session_id")
        .agg(F.collect_list(sort_key).alias("first_failures"))
    )
    earlier_failures = F.array_size(
        F.filter("first_failures", lambda failure: failure < sort_key)
    )
    joined = salted_left_join(
        attempts, first_failures, ["session_id"], "attempt_id", hot
    )
    return joined.select(
        *attempts.columns,
        F.coalesce(earlier_failures, F.lit(0)).alias("earlier_failures"),
    )
