"""Detect data leakage by comparing bank features as of application submission with full-history features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.banking import (
    cents_to_money,
    select_ledger_entries,
    statements_from_totals,
    summarise_statements,
)
from riskloom.operators.records import deduplicate
from riskloom.operators.reshape import explode_records
from riskloom.operators.running import running_totals
from riskloom.operators.skew import find_hot_keys, salted_left_join
from riskloom.runtime import materialize

BANK_FEATURES = (
    "avg_monthly_credits",
    "avg_monthly_cashflow",
    "avg_monthly_balance",
    "income_stability_score",
    "expense_to_income_ratio",
    "negative_balance_frequency",
    "bounce_count",
)

_TXN_TYPE_BY_AMOUNT_COLUMN = {
    "credits": "CREDIT",
    "debits": "DEBIT",
    "brought_forward": "OPENING",
}
_MONTH_KEYS = ["account_id", "month_start"]
# Ledger entries have a null application_id and nulls sort first, so applications see entries with the same timestamp.
_ORDER = ["known_at", "application_id", "txn_id"]
_SNAPSHOT_KEYS = ["account_id", "application_id", "is_known"]


def audit_bank_features(forms: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute point-in-time bank features per application and flag whether later transactions would change them.

    A transaction is included if it was both posted and received by submission time. Pooled accounts have many
    transactions and many applications, so to avoid a many-to-many join, each application is unioned into the timeline
    of each of its account's months and takes the running totals at that position. Non-skewed accounts need a single
    shuffle; only hot accounts are split across tasks.
    """
    forms = materialize(
        forms.select(
            "application_id", "account_id", F.col("submitted_at").alias("known_at")
        )
    )
    known_at = F.greatest("posted_at", "received_at").alias("known_at")
    ledger_entries = select_ledger_entries(transactions, known_at)
    account_months = materialize(
        ledger_entries.groupBy("account_id").agg(
            F.collect_set("month_start").alias("months"),
            F.count("*").alias("row_count"),
        )
    )
    forms_with_months = materialize(
        salted_left_join(
            forms, account_months.drop("row_count"), ["account_id"], "application_id"
        )
    )
    has_history = (
        F.col("application_id").isNotNull()
        & F.col("months").isNotNull()
        & (F.array_size("months") > 0)
    )
    cutoffs = forms_with_months.filter(has_history).select(
        *forms.columns, F.explode("months").alias("month_start")
    )
    timeline = ledger_entries.unionByName(cutoffs, allowMissingColumns=True)

    # Counts include duplicates, so a heavily duplicated account is treated as hot and deduplicated before the shuffle.
    row_counts = account_months.select("account_id", "row_count").union(
        cutoffs.select("account_id", F.lit(1))
    )
    hot = find_hot_keys(row_counts, "account_id", weight=F.col("row_count"))
    non_skewed, skewed = hot.split(timeline, "account_id") if hot else (timeline, None)
    deduplicated = deduplicate(
        non_skewed,
        *_MONTH_KEYS,
        *_ORDER,
        "txn_type",
        "cents",
        partition_by="account_id",
    )
    compared = _compare_snapshots(deduplicated, small_groups=True)
    if hot:
        compared = compared.unionByName(
            _compare_snapshots(materialize(skewed.distinct()), small_groups=False)
        )

    without_history = forms_with_months.filter(~has_history).select("application_id")
    audited = compared.unionByName(without_history, allowMissingColumns=True).fillna(
        0, ["known_txns", "later_txns"]
    )
    has_leak = ~F.col("known").eqNullSafe(F.col("whole"))
    return audited.select(
        "application_id",
        "known_txns",
        "later_txns",
        "known.*",
        has_leak.alias("has_leak"),
    )


def _compare_snapshots(timeline: DataFrame, small_groups: bool) -> DataFrame:
    """Return transaction counts and point-in-time (``known``) and full-history (``whole``) features per application.

    ``timeline`` must already be deduplicated.
    """
    amounts = {
        name: F.when(F.col("txn_type") == txn_type, F.col("cents"))
        for name, txn_type in _TXN_TYPE_BY_AMOUNT_COLUMN.items()
    }
    amounts |= {
        "bounce_count": (F.col("txn_type") == "BOUNCE").cast("long"),
        "txn_count": F.col("application_id").isNull().cast("long"),
    }
    entries = (
        timeline.withColumns(amounts).drop("txn_type", "cents").fillna(0, list(amounts))
    )
    totals = running_totals(
        entries, _MONTH_KEYS, _ORDER, list(amounts), small_groups
    ).dropna(subset="application_id")

    def build_snapshot(prefix: str) -> dict[str, Column]:
        total_cols = {name: F.col(f"{prefix}_{name}") for name in amounts}
        money_cols = {
            name: cents_to_money(total_cols[name])
            for name in _TXN_TYPE_BY_AMOUNT_COLUMN
        }
        return {"is_known": F.lit(prefix == "running"), **total_cols, **money_cols}

    # Aggregate each application's point-in-time and full-history snapshots as if they were separate accounts.
    monthly_totals = totals.select(
        *_MONTH_KEYS,
        "application_id",
        explode_records(map(build_snapshot, ("running", "total"))),
    ).filter("txn_count > 0")
    summaries = summarise_statements(
        statements_from_totals(monthly_totals, _SNAPSHOT_KEYS),
        _SNAPSHOT_KEYS,
        txn_count=F.sum("txn_count"),
    )
    is_known = F.col("is_known")
    features = F.struct(*BANK_FEATURES)
    return summaries.groupBy("account_id", "application_id").agg(
        F.sum(F.when(is_known, F.col("txn_count"))).alias("known_txns"),
        F.sum(F.when(is_known, -1).otherwise(1) * F.col("txn_count")).alias(
            "later_txns"
        ),
        F.max(F.when(is_known, features)).alias("known"),
        F.max(F.when(~is_known, features)).alias("whole"),
    )
