"""Streaming tests for late data, duplicate records and crash recovery. All OTP codes are synthetic test data."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskloom.models.artifacts import ModelBundle
from riskloom.models.serving import read_responses
from riskloom.plans.feeds import jobs
from riskloom.plans.inputs import read_code_lookup
from riskloom.plans.serving.jobs import batch_score_requests
from riskloom.plans.statements import render_statement
from riskloom.runtime import get_shared_folder
from riskloom.sources.files import glob_paths
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import read_table
from riskloom.streaming import applications, otp, scoring, totals
from riskloom.streaming.accepted import accept
from riskloom.streaming.feeds import (
    split_into_batches,
    read_file_stream,
    replay_in_order,
    replay_in_place,
)
from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_by_key,
    count_scanned_rows,
    run_sql,
    table,
)


@pytest.fixture
def deliver(spark, out, monkeypatch):
    """Return a helper that appends rows to a file source and runs a streaming query to completion.

    If ``crash_after`` is set, the query first fails right after that step's writes and is then restarted.
    """

    def append_and_run(table_name, rows, start_query, crash_after=None):
        (
            table(spark, table_name, rows) if isinstance(rows, list) else rows
        ).write.parquet(f"{out}/feed", mode="append")
        if crash_after:
            original_step = getattr(*crash_after)

            def write_then_fail(*args):
                original_step(*args)
                raise OSError("power cut")

            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(*crash_after, write_then_fail)
                start_query(
                    read_file_stream(spark, f"{out}/feed", table_name)
                ).awaitTermination()
        start_query(
            read_file_stream(spark, f"{out}/feed", table_name)
        ).awaitTermination()

    return append_and_run


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_retried_batch_deduplicates_against_earlier_batches_only(
    spark, out, max_broadcast_ids
):
    def accept_batch(batch_id, *rows):
        batch_df = create_df(spark, "id long, happened date", rows)
        return sorted(
            collect_by_key(
                accept(batch_df, batch_id, out, ["id"], "happened", max_broadcast_ids),
                "id",
            )
        )

    january, june = date(2025, 1, 1), date(2025, 6, 1)
    assert [
        accept_batch(0, (1, january)),
        accept_batch(1, (2, june)),
        accept_batch(2, (3, june)),
    ] == [[1], [2], [3]]
    assert accept_batch(
        2, (1, january), (2, june), (3, june), (4, june), (4, june)
    ) == [3, 4]
    assert accept_batch(3) == []


def test_batch_with_late_data_reads_and_writes_only_affected_partitions(
    spark, out, deliver
):
    def make_credit(day, account):
        return (
            day * 10 + account,
            account * 10**6,
            at(days=day),
            at(days=400),
            "CREDIT",
            Decimal(1),
            None,
        )

    def start_query(stream_df):
        return totals.keep_monthly_totals(stream_df, out)

    deliver(
        "bank_transactions",
        [make_credit(day, account) for day in range(0, 370, 5) for account in range(3)],
        start_query,
    )
    with count_scanned_rows(spark) as scan_counts:
        deliver(
            "bank_transactions",
            [make_credit(0, 1), make_credit(1, 2), make_credit(365, 1)],
            start_query,
        )
    expected_dates = {str(date(2025, 1, 1) + timedelta(day)) for day in (0, 365)}
    ((paths, row_count),) = [
        (paths, row_count)
        for paths, row_count in scan_counts.items()
        if "accepted" in paths
    ]
    assert ({path[-10:] for path in paths.split(", ")}, row_count) == (
        expected_dates,
        6,
    )
    assert [
        path.name for path in Path(out).glob("monthly_totals/version=1/part=*")
    ] == ["part=2025-01-01_20"]


@pytest.mark.parametrize("last_step", ["accept", "_add_to"])
def test_totals_count_late_and_duplicate_transactions_exactly_once(
    spark, out, deliver, last_step
):
    def make_credit(txn_id, day, amount):
        return (txn_id, 7, at(days=day), at(days=400), "CREDIT", Decimal(amount), None)

    def start_query(stream_df):
        return totals.keep_monthly_totals(stream_df, out)

    deliver(
        "bank_transactions",
        [make_credit(1, 0, 10), make_credit(2, 340, 20)],
        start_query,
    )
    deliver(
        "bank_transactions",
        [make_credit(1, 0, 10), make_credit(3, 1, 5)],
        start_query,
        crash_after=(totals, last_step),
    )
    totals_by_month = collect_by_key(
        totals.get_monthly_totals_table(spark, out).read(), "month_start"
    )
    assert {
        month: (row["credits"], row["txn_count"])
        for month, row in totals_by_month.items()
    } == {
        date(2025, 1, 1): (15, 2),
        date(2025, 12, 1): (20, 1),
    }


@pytest.fixture(scope="module")
def many_files_dir(tmp_path_factory, awkward_dir):
    folder = tmp_path_factory.mktemp("many_files")
    for table_name in TABLE_SCHEMAS:
        arrow_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        chunk_size = len(arrow_table) // 5 + 1
        pq.write_to_dataset(
            arrow_table,
            folder / f"{table_name}.parquet",
            max_rows_per_file=chunk_size,
            row_group_size=chunk_size,
        )
    return str(folder)


def get_stored_columns(folder):
    return {
        column
        for path in Path(folder).rglob("*.parquet")
        for column in pq.read_schema(path).names
    }


@pytest.mark.parametrize(
    ("name", "options"),
    [
        ("stream_monthly_totals", {"replay": replay_in_order}),
        ("stream_monthly_totals", {"replay": replay_in_place}),
        ("stream_decision_counts", {"replay": replay_in_place}),
        ("stream_otp_resolution", {}),
    ],
)
def test_multi_file_replay_does_not_retain_otp_codes_or_descriptions(
    spark, many_files_dir, out, name, options
):
    actual_df = getattr(jobs, name)(spark, many_files_dir, out, **options)
    assert_same_rows(
        actual_df.toArrow(), run_sql(render_statement(name), many_files_dir)
    )
    assert sorted(
        path.name for path in Path(out).glob("checkpoint/commits/[0-9]*")
    ) == ["0", "1", "2"]
    assert not get_stored_columns(out) & {"submitted_otp", "otp_code", "description"}
    assert not glob_paths(spark, f"{get_shared_folder(spark)}/riskloom/feed-*")


def test_in_place_replay_of_multi_file_requests_matches_batch_scoring(
    spark, many_files_dir, model_dir
):
    actual_df = jobs.stream_score_requests(
        spark, many_files_dir, model_dir=model_dir, replay=replay_in_place
    )
    assert_same_rows(
        actual_df.toArrow(),
        batch_score_requests(spark, many_files_dir, model_dir=model_dir).toArrow(),
    )


def test_attempt_counts_persist_across_restarts_until_session_expires(
    spark, out, deliver
):
    sessions_df = table(
        spark,
        "otp_sessions",
        [(n, 1, "9000000000", "123456", at(0), at(300 * n)) for n in (1, 2)],
    )

    def make_attempt(attempt_id, session_id, offset_seconds, code="000000"):
        return (attempt_id, session_id, at(0), at(offset_seconds), code)

    def start_query(stream_df):
        return otp.judge_attempts(stream_df, sessions_df, out)

    def get_attempt_counts(batch_id):
        return {
            row.session_id: row.attempts_used
            for row in otp.open_sessions(spark, out, batch_id).collect()
        }

    deliver(
        "otp_attempts",
        [make_attempt(1, 1, 10), make_attempt(2, 2, 11), make_attempt(3, 1, 300)],
        start_query,
    )
    second_batch = [
        make_attempt(3, 1, 300),
        make_attempt(4, 1, 300, "123456"),
        make_attempt(5, 1, 300),
        make_attempt(6, 1, 300, "123456"),
    ]
    deliver("otp_attempts", second_batch, start_query, crash_after=(otp, "write_batch"))
    deliver(
        "otp_attempts",
        [make_attempt(7, 1, 301), make_attempt(8, 2, 302), make_attempt(9, 3, 303)],
        start_query,
    )
    attempt_results = otp.read_attempt_results(spark, out).sort("attempt_id").collect()
    assert [(row.status, row.attempts_remaining) for row in attempt_results] == [
        ("FAILED", 2),
        ("FAILED", 2),
        ("FAILED", 1),
        ("VERIFIED", 1),
        ("FAILED", 0),
        ("MAX_ATTEMPTS", 0),
        ("EXPIRED", None),
        ("FAILED", 1),
        ("NO_SESSION", None),
    ]
    assert (get_attempt_counts(1), get_attempt_counts(2)) == ({1: 3, 2: 1}, {2: 2})


def test_streamed_decisions_equal_batch_decisions(
    spark, awkward_dir, model_dir, out, deliver
):
    expected = batch_score_requests(spark, awkward_dir, model_dir=model_dir).toArrow()
    assert_same_rows(
        jobs.stream_score_requests(spark, awkward_dir, model_dir=model_dir).toArrow(),
        expected,
    )

    requests_df = read_table(spark, awkward_dir, "score_requests")
    code_lookup = read_code_lookup(spark, awkward_dir)
    bundle = ModelBundle.load(spark, model_dir)

    def start_query(stream_df):
        return scoring.serve_decisions(stream_df, code_lookup, bundle, out)

    deliver(
        "score_requests", requests_df.filter(F.month("requested_at") > 6), start_query
    )
    deliver(
        "score_requests",
        requests_df,
        start_query,
        crash_after=(scoring, "store_answers"),
    )
    assert_same_rows(read_responses(spark, out).toArrow(), expected)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 2, 0)])
def test_upsert_keeps_highest_revision_regardless_of_arrival_order(spark, out, order):
    def make_application(revision, day, city):
        return {
            "application_id": -5,
            "revision": revision,
            "received_at": at(days=day),
            "city": city,
        }

    batches = [
        [make_application(2, 1, "Northtown")],
        [make_application(3, 2, None)],
        [make_application(1, 3, "Southtown")],
    ]
    target_table = applications.get_applications_table(spark, out)
    for batch_index in order:
        applications.merge_delivery(
            target_table, table(spark, "applications", batches[batch_index])
        )
    (current,) = collect_by_key(target_table.read(), "application_id").values()
    assert (current["revision"], current["city"], current["first_received_at"]) == (
        3,
        None,
        at(days=1),
    )


def test_split_into_batches_preserves_arrival_order_and_row_count(spark, tiny_dir):
    scores_df = read_table(spark, tiny_dir, "loan_scores")
    batch_stats = [
        df.agg(F.min("received_at"), F.max("received_at"), F.count("*")).first()
        for df in split_into_batches(scores_df)
    ]
    assert (
        batch_stats[0][1] < batch_stats[1][0] and batch_stats[1][1] < batch_stats[2][0]
    )
    assert sum(count for _, _, count in batch_stats) == scores_df.count()
