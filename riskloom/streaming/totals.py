"""Aggregate tables maintained incrementally from streams.

Each micro-batch's new rows are aggregated and merged into the affected partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import utc_date
from riskloom.functions.numbers import percent
from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy
from riskloom.operators.banking import MONEY, select_ledger_entries, monthly_totals
from riskloom.sources.merging import VersionedTable
from riskloom.streaming.accepted import accept
from riskloom.streaming.feeds import start_query

TRANSACTION_COLUMNS = ("txn_id", "account_id", "posted_at", "txn_type", "amount")
SCORE_COLUMNS = ("loan_id", "model_name", "scored_at", "estimated_pd")

# Each month is partitioned by account ID range, so a late-arriving row rewrites only its own bucket. Changing either
# constant moves rows between partitions and requires rebuilding existing tables.
ACCOUNTS_PER_RANGE = 100_000
ACCOUNT_BUCKETS = 1_024

_TOTALS_SCHEMA = f"account_id bigint, month_start date, credits {MONEY}, debits {MONEY}, bounce_count bigint, txn_count bigint"
_COUNTS_SCHEMA = (
    "model_name string, score_date date, decision string, loan_count bigint"
)


def get_monthly_totals_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/monthly_totals", _TOTALS_SCHEMA)


def decision_counts(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, f"{folder}/decision_counts", _COUNTS_SCHEMA)


def keep_monthly_totals(
    transactions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update each account's monthly credits, debits and bounces in ``get_monthly_totals_table``."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_df = monthly_totals(
            accept(batch_df, batch_id, folder, ["txn_id"], "posted_on")
        ).drop("brought_forward")
        bucket = F.pmod(
            F.expr(f"account_id div {ACCOUNTS_PER_RANGE}"), F.lit(ACCOUNT_BUCKETS)
        )
        table = get_monthly_totals_table(batch_df.sparkSession, folder)
        _add_to(
            table,
            totals_df,
            ["account_id", "month_start"],
            F.concat_ws("_", "month_start", bucket),
            batch_id,
        )

    return start_query(
        select_ledger_entries(transactions, utc_date("posted_at").alias("posted_on")),
        process_batch,
        folder,
        interval,
    )


def keep_decision_counts(
    scores: DataFrame,
    folder: str,
    policy: RiskPolicy = STANDARD_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Update daily loan counts by model and decision in ``decision_counts``. Unusable scores count as INVALID."""
    keys = ["model_name", "score_date", "decision"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = accept(
            batch_df, batch_id, folder, ["loan_id", "model_name"], "score_date"
        )
        counts_df = new_df.groupBy(*keys).agg(F.count("*").alias("loan_count"))
        _add_to(
            decision_counts(batch_df.sparkSession, folder),
            counts_df,
            keys,
            F.trunc("score_date", "month"),
            batch_id,
        )

    decisions_df = scores.select(
        "loan_id",
        "model_name",
        utc_date("scored_at").alias("score_date"),
        F.coalesce(policy.decision(F.col("estimated_pd")), F.lit("INVALID")).alias(
            "decision"
        ),
    )
    return start_query(decisions_df, process_batch, folder, interval)


def read_daily_decision_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Read the decision counts and add each one's percentage of the model's daily total."""
    daily_total = F.sum("loan_count").over(
        Window.partitionBy("model_name", "score_date")
    )
    return (
        decision_counts(spark, folder)
        .read()
        .withColumn("share_pct", percent(F.col("loan_count"), daily_total))
    )


def _add_to(
    table: VersionedTable,
    totals_df: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    batch_id: int,
) -> None:
    sums = [
        F.sum(name).try_cast(data_type).alias(name)
        for name, data_type in totals_df.dtypes
        if name not in keys
    ]
    table.merge(
        totals_df,
        partition_expr,
        lambda df: df.groupBy(*keys).agg(*sums),
        version=batch_id,
    )
