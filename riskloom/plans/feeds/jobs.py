"""Backfill jobs. Each replays a stored table in batches through the code that processes the live feed.

The ``replay`` argument defaults to arrival order; pass ``replay_in_place`` to stream without copying the data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy
from riskloom.models.serving import read_responses
from riskloom.plans.inputs import read_code_lookup, read_production_model
from riskloom.runtime import resolve_output_folder
from riskloom.sources.tables import read_table
from riskloom.streaming.applications import get_applications_table, merge_delivery
from riskloom.streaming.feeds import Replay, split_into_batches, replay_in_order
from riskloom.streaming.otp import ATTEMPT_COLUMNS, judge_attempts, read_attempt_results
from riskloom.streaming.scoring import REQUEST_COLUMNS, serve_decisions
from riskloom.streaming.totals import (
    SCORE_COLUMNS,
    TRANSACTION_COLUMNS,
    get_monthly_totals_table,
    read_daily_decision_mix,
    keep_decision_counts,
    keep_monthly_totals,
)


def upsert_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert batches of new, revised, late-arriving and duplicate forms into the current applications table."""
    table = get_applications_table(
        spark,
        f"{resolve_output_folder(spark, output_dir, 'upsert_applications')}/applications",
    )
    for batch_df in split_into_batches(read_table(spark, data_dir, "applications")):
        merge_delivery(table, batch_df)
    return table.read().select(
        "application_id",
        "revision",
        "applicant_id",
        "submitted_at",
        "loan_amount_requested",
        "monthly_income_declared",
        "defaulted",
        "first_received_at",
    )


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
    replay: Replay = replay_in_order,
) -> DataFrame:
    """Score a stream of decision requests with exactly-once semantics, loading the model only once."""
    folder = resolve_output_folder(spark, output_dir, "stream_score_requests")
    bundle = read_production_model(spark, data_dir, model_dir)
    code_lookup = read_code_lookup(spark, data_dir)
    start_query = partial(
        serve_decisions, codes=code_lookup, bundle=bundle, folder=folder, policy=policy
    )
    replay(spark, data_dir, "score_requests", REQUEST_COLUMNS, start_query)
    return read_responses(spark, folder)


def stream_otp_resolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate OTP attempts in arrival order, preserving per-session state across micro-batches and restarts."""
    folder = resolve_output_folder(spark, output_dir, "stream_otp_resolution")
    start_query = partial(
        judge_attempts,
        sessions=read_table(spark, data_dir, "otp_sessions"),
        folder=folder,
    )
    replay_in_order(spark, data_dir, "otp_attempts", ATTEMPT_COLUMNS, start_query)
    return read_attempt_results(spark, folder)


def stream_decision_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
    replay: Replay = replay_in_order,
) -> DataFrame:
    """Incrementally update each model's daily decision counts from a stream of scores."""
    folder = resolve_output_folder(spark, output_dir, "stream_decision_counts")
    replay(
        spark,
        data_dir,
        "loan_scores",
        SCORE_COLUMNS,
        partial(keep_decision_counts, folder=folder, policy=policy),
    )
    return read_daily_decision_mix(spark, folder)


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    replay: Replay = replay_in_order,
) -> DataFrame:
    """Incrementally update each account's monthly totals, handling late-arriving and duplicate transactions."""
    folder = resolve_output_folder(spark, output_dir, "stream_monthly_totals")
    replay(
        spark,
        data_dir,
        "bank_transactions",
        TRANSACTION_COLUMNS,
        partial(keep_monthly_totals, folder=folder),
    )
    return get_monthly_totals_table(spark, folder).read()
