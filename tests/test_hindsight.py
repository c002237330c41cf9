"""Tests for point-in-time bank features as of application submission. All transactions are synthetic."""

from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from riskloom.operators.hindsight import audit_bank_features
from riskloom.operators.records import current_forms
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.plans.banking.jobs import point_in_time_audit
from tests.support import (
    at,
    collect_by_key,
    records,
    count_shuffled_rows,
    settings,
    table,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def run_audit(spark, applications, transactions):
    def to_timestamp(day):
        return None if day is None else at(days=day)

    application_rows = [
        {
            "application_id": application_id,
            "revision": 1,
            "account_id": account_id,
            "submitted_at": to_timestamp(day),
        }
        for application_id, account_id, day in applications
    ]
    transaction_rows = [
        (
            txn_id,
            account_id,
            to_timestamp(posted_day),
            to_timestamp(received_day),
            txn_type,
            amount and Decimal(amount),
            None,
        )
        for txn_id, account_id, posted_day, received_day, txn_type, amount in transactions
    ]
    return audit_bank_features(
        current_forms(table(spark, "applications", application_rows)),
        table(spark, "bank_transactions", transaction_rows),
    )


@pytest.mark.parametrize("hot_key_rows", [1_000, 1_000_000])
def test_non_skewed_accounts_are_shuffled_once(spark, small_dir, hot_key_rows):
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}), count_shuffled_rows(
        spark
    ) as shuffle_counts:
        point_in_time_audit(spark, small_dir).collect()
    assert (
        0
        < shuffle_counts.total()
        < 2 * pq.read_metadata(f"{small_dir}/bank_transactions.parquet").num_rows
    )


@pytest.mark.parametrize("hot_key_rows", [1, 1_000])
def test_handles_nulls_duplicates_and_reused_ids_regardless_of_skew(
    spark, hot_key_rows
):
    transactions = [
        (1, 7, 0, 0, "CREDIT", "100"),
        (1, 7, 0, 0, "CREDIT", "20"),
        (2, 7, 5, None, "CREDIT", None),
        (None, 7, 10, 10, None, "9"),
        (3, 7, 8, 40, "BOUNCE", "1"),
        (4, 7, 65, 65, "CREDIT", "30"),
        (5, 7, None, 1, "CREDIT", "999"),
        (6, 8, None, 1, "CREDIT", "999"),
        (7, None, 1, 1, "CREDIT", "999"),
    ]
    applications = [
        (1, 7, 10),
        (2, 7, 65),
        (3, 7, -1),
        (4, 7, None),
        (5, 8, 9),
        (6, None, 9),
        (7, 9, 9),
        (None, 7, 65),
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: hot_key_rows}):
        results = collect_by_key(
            run_audit(spark, applications * 2, transactions * 2), "application_id"
        )
    columns = (
        "known_txns",
        "later_txns",
        "avg_monthly_credits",
        "bounce_count",
        "has_leak",
    )
    assert {
        application_id: tuple(row[name] for name in columns)
        for application_id, row in results.items()
    } == {
        1: (4, 2, 120, 0, True),
        2: (6, 0, 50, 1, False),
        **dict.fromkeys([3, 4], (0, 6, None, None, True)),
        **dict.fromkeys([5, 6, 7, None], (0, 0, None, None, False)),
    }


def test_account_with_many_applications_is_spread_across_partitions(spark):
    transactions = [
        (month, 7, 31 * month, 31 * month, "CREDIT", "10") for month in range(6)
    ]
    with settings(spark, {HOT_KEY_ROWS_SETTING: 500}):
        audit_df = run_audit(spark, [(day, 7, day) for day in range(180)], transactions)
        rows = records(audit_df.withColumn("task", F.spark_partition_id()))
    assert {row["application_id"]: row["known_txns"] for row in rows} == {
        day: day // 31 + 1 for day in range(180)
    }
    assert max(Counter(row["task"] for row in rows).values()) < 90


def test_repeated_transactions_are_deduplicated_before_shuffle(spark):
    with count_shuffled_rows(spark) as shuffle_counts:
        (row,) = run_audit(
            spark, [(1, 7, 1)], [(1, 7, 0, 0, "CREDIT", "10")] * 20_000
        ).collect()
    assert row.known_txns == 1
    assert shuffle_counts.total() < 2_000
