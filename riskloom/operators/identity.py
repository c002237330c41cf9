"""Applicant identity verification. Each step adds its results as columns to the current application forms.

The verdict determines whether an application proceeds to scoring. These columns must not be used as model features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.identifiers import (
    CONSISTENT_NAME_MATCHES,
    is_valid_mobile,
    is_valid_pan,
    classify_name_match,
)
from riskloom.functions.logic import translate
from riskloom.functions.text import normalize_text, is_non_empty, trim_whitespace
from riskloom.operators.otp import resolve_attempts
from riskloom.operators.records import get_latest_records
from riskloom.operators.reshape import explode_records
from riskloom.operators.skew import HotKeys, find_hot_keys, salted_left_join

# Reference columns for the applicant's name and date of birth, by source.
NAME_SOURCES = {
    "PAN": "registered_name",
    "KYC": "name_from_kyc",
    "BANK": "bank_account_name",
}
BIRTH_DATE_SOURCES = {"PAN": "registered_dob", "KYC": "dob_from_kyc"}

PAN_STATUS_BY_REASON = {
    "not_given": "PENDING",
    "bad_format": "FAILED",
    "not_registered": "MANUAL_REVIEW",
    "name_mismatch": "MANUAL_REVIEW",
    "dob_mismatch": "MANUAL_REVIEW",
}
ROUTE_BY_IDENTITY_STATUS = {
    "PASS": "SCORING",
    "MANUAL_REVIEW": "REVIEW",
    "FAIL": "HALTED",
}
MAX_REVIEWABLE_ISSUES = 2


def find_hot_tax_ids(applications: DataFrame) -> HotKeys:
    """Find skewed PANs in the raw applications, which reads only one column and avoids resolving revisions."""
    return find_hot_keys(applications, _valid_pan())


def with_pan_verification(
    forms: DataFrame, registry: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Validate the PAN (tax ID) format, then verify the name and date of birth against the registry.

    Forms are shuffled by PAN for the registry join and later back by application. Names are compared before each
    shuffle so that Spark can prune the name columns in jobs that only need the result.
    """
    registry_lookup = registry.select(
        F.col("pan_number").alias("valid_pan"),
        "registered_name",
        "registered_dob",
        F.lit(True).alias("is_registered"),
    )
    keyed_forms = _with_name_matches(forms).withColumns(
        {"valid_pan": _valid_pan(), "has_pan": F.isnotnull("pan_number")}
    )

    def matches_registry(declared: Column, registered: Column) -> Column:
        return F.when(
            F.col("is_registered"), F.coalesce(declared == registered, F.lit(False))
        )

    reason = (
        F.when(~F.col("has_pan"), "not_given")
        .when(~F.col("pan_format_valid"), "bad_format")
        .when(F.col("is_registered").isNull(), "not_registered")
        .when(~F.col("pan_name_match"), "name_mismatch")
        .when(~F.col("pan_dob_match"), "dob_mismatch")
    )
    return (
        salted_left_join(
            keyed_forms, registry_lookup, ["valid_pan"], "application_id", hot
        )
        .withColumns(
            {
                "pan_format_valid": F.col("valid_pan").isNotNull(),
                "pan_name_match": matches_registry(
                    normalize_text("full_name"), normalize_text("registered_name")
                ),
                "pan_dob_match": matches_registry(
                    F.col("date_of_birth"), F.col("registered_dob")
                ),
            }
        )
        .withColumn("pan_reason", reason)
        .withColumn(
            "pan_status",
            F.coalesce(
                translate(F.col("pan_reason"), PAN_STATUS_BY_REASON), F.lit("VERIFIED")
            ),
        )
        .withColumn("pan_verified", _is_verified("pan_status"))
        .drop("valid_pan", "has_pan", "is_registered")
        .transform(_with_name_matches)
    )


def with_kyc(forms: DataFrame, checks: DataFrame) -> DataFrame:
    """Join the latest KYC result for each application, even if an earlier check had a better outcome."""
    latest_checks = get_latest_records(
        checks, "application_id", ["verification_timestamp", "kyc_reference_id"]
    )
    address = F.col("address_from_kyc")
    return (
        forms.join(latest_checks, "application_id", "left")
        .withColumns(
            {
                "kyc_status": F.coalesce("kyc_status", F.lit("PENDING")),
                "address_verified": F.coalesce("address_verified", F.lit(False)),
                "address_from_kyc": F.when(is_non_empty(address), address).otherwise(
                    "Not provided"
                ),
            }
        )
        .withColumn("kyc_verified", _is_verified("kyc_status"))
    )


def with_mobile_verification(
    forms: DataFrame, sessions: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Validate the mobile number format and check whether an OTP sent to that same number was verified."""
    session_outcomes = (
        resolve_attempts(attempts, sessions)
        .groupBy("session_id")
        .agg(
            F.count("*").alias("attempt_count"),
            F.min(F.when(F.col("status") == "VERIFIED", F.col("attempted_at"))).alias(
                "verified_at"
            ),
        )
    )
    sent = sessions.join(session_outcomes, "session_id", "left").select(
        F.col("application_id").alias("sent_for"),
        trim_whitespace("mobile_number").alias("sent_to"),
        "attempt_count",
        "verified_at",
    )
    is_verified = (
        F.when(~F.col("mobile_format_valid"), False)
        .when(F.col("verified_at").isNotNull(), True)
        .when(F.col("attempt_count") > 0, False)
    )
    return (
        forms.withColumn("dialled", trim_whitespace("mobile_number"))
        .transform(
            _with_session_totals, sent, find_hot_keys(sessions, "application_id")
        )
        .fillna(0, ["session_count", "attempt_count"])
        .withColumn("mobile_format_valid", is_valid_mobile("dialled"))
        .withColumn("mobile_verified", is_verified)
        .drop("dialled")
    )


def name_matches(forms: DataFrame) -> DataFrame:
    """Return one match result per application and source that has a name. Requires the PAN registry and KYC columns."""
    match_records = explode_records(
        {"name_source": source, "match_kind": _match(column)}
        for source, column in NAME_SOURCES.items()
    )
    return (
        _with_name_matches(forms)
        .select("application_id", match_records)
        .dropna(subset="match_kind")
        .withColumn("is_consistent", F.col("match_kind").isin(*CONSISTENT_NAME_MATCHES))
    )


def with_identity_verdict(forms: DataFrame) -> DataFrame:
    """Derive the identity status from the PAN, KYC, mobile, name and date of birth checks.

    A pending verification counts as an issue, but only a failed PAN or KYC check is enough to fail an application
    on its own.
    """
    checks_performed, issues = [], []
    for check in ("PAN", "KYC", "MOBILE"):
        is_verified = F.col(f"{check.lower()}_verified")
        checks_performed.append(F.lit(check))
        issues.append(
            F.when(is_verified.isNull(), f"{check}_PENDING").when(
                ~is_verified, f"{check}_FAILED"
            )
        )
    for field, sources, match_fn in (
        ("NAME", NAME_SOURCES, _name_matches),
        ("DOB", BIRTH_DATE_SOURCES, _birth_date_matches),
    ):
        for source, column in sources.items():
            checks_performed.append(
                F.when(match_fn(column).isNotNull(), f"{field}_{source}")
            )
            issues.append(F.when(~match_fn(column), f"{field}_{source}_MISMATCH"))

    document_failed = ~F.col("pan_verified") | ~F.col("kyc_verified")
    status = (
        F.when(document_failed | (F.col("issue_count") > MAX_REVIEWABLE_ISSUES), "FAIL")
        .when(F.col("issue_count") > 0, "MANUAL_REVIEW")
        .otherwise("PASS")
    )
    remarks_prefix = (
        F.when(
            document_failed, "Halted because an identity document was not accepted: "
        )
        .when(
            F.col("identity_status") == "FAIL",
            "Halted because too many records disagree: ",
        )
        .when(
            F.col("identity_status") == "MANUAL_REVIEW", "An officer should look into: "
        )
        .otherwise("Identity confirmed by every check")
    )
    return (
        _with_name_matches(forms)
        .select(
            *forms.columns,
            F.array_compact(F.array(*checks_performed)).alias("checks_performed"),
            F.array_compact(F.array(*issues)).alias("issues"),
        )
        .withColumn("issue_count", F.array_size("issues"))
        .withColumn("identity_status", status)
        .withColumns(
            {
                "identity_remarks": F.concat(
                    remarks_prefix, F.array_join("issues", ", "), F.lit(".")
                ),
                "route": translate(F.col("identity_status"), ROUTE_BY_IDENTITY_STATUS),
            }
        )
    )


def _valid_pan() -> Column:
    return F.when(is_valid_pan("pan_number"), trim_whitespace("pan_number"))


def _with_session_totals(forms: DataFrame, sent: DataFrame, hot: HotKeys) -> DataFrame:
    """Add OTP session totals, matching ``sent_for`` to ``application_id`` and ``sent_to`` to ``dialled``.

    ``forms`` is already partitioned by application, so normally only the sessions are shuffled. If an application has
    too many sessions for one task, both sides are partitioned by application and mobile number instead.
    """
    keys = ["sent_for", "sent_to"]
    form_number = F.col("dialled")
    sent_to = F.col("sent_to")
    aggregations = {
        "session_count": F.count("*"),
        "attempt_count": F.sum("attempt_count"),
        "verified_at": F.min("verified_at"),
    }
    if hot:
        session_totals = sent.groupBy(*keys).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        same_number = form_number == sent_to
    else:
        # A window reuses the join's sort, whereas groupBy would add hash aggregation tables to the same task.
        ordered_window = Window.partitionBy(*keys).orderBy("verified_at")
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        window_cols = {
            name: expr.over(unbounded_window) for name, expr in aggregations.items()
        }
        ranked_sessions = sent.repartition("sent_for").withColumns(
            {**window_cols, "session_no": F.row_number().over(ordered_window)}
        )
        session_totals = ranked_sessions.filter(F.col("session_no") == 1).drop(
            "session_no"
        )
        # Use between(): Spark would treat == as a join key and reshuffle the forms by application and number.
        same_number = form_number.between(sent_to, sent_to)
    return forms.join(
        session_totals,
        (F.col("application_id") == F.col("sent_for")) & same_number,
        "left",
    ).drop(*keys)


def _is_verified(status_col: str) -> Column:
    """Return whether the status is VERIFIED, or null if the check is still pending."""
    return F.when(F.col(status_col) != "PENDING", F.col(status_col) == "VERIFIED")


def _with_name_matches(forms: DataFrame) -> DataFrame:
    """Add the match type between each source's name and the declared name, or null if the source has no name.

    Skips name columns that are not present yet or were already compared by an earlier step.
    """
    name_cols = [
        name
        for name in NAME_SOURCES.values()
        if name in forms.columns and f"{name}_match" not in forms.columns
    ]
    normalized_cols = {
        f"folded_{name}": normalize_text(name) for name in ("full_name", *name_cols)
    }
    declared_name = F.coalesce("folded_full_name", F.lit(""))
    match_cols = {
        f"{name}_match": F.when(
            is_non_empty(name),
            classify_name_match(declared_name, F.col(f"folded_{name}")),
        )
        for name in name_cols
    }
    return (
        forms.withColumns(normalized_cols)
        .withColumns(match_cols)
        .drop(*normalized_cols)
    )


def _match(other_name: str) -> Column:
    return F.col(f"{other_name}_match")


def _name_matches(other_name: str) -> Column:
    """Return whether the source's name is consistent with the declared name, or null if the source has none."""
    return _match(other_name).isin(*CONSISTENT_NAME_MATCHES)


def _birth_date_matches(other_date: str) -> Column:
    """Return whether the source's date of birth matches the declared date, or null if the source has none."""
    return F.when(
        is_non_empty(other_date),
        trim_whitespace("date_of_birth").eqNullSafe(trim_whitespace(other_date)),
    )
