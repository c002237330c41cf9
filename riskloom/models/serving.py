"""Batch and streaming scoring of decision requests with a saved model."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_date
from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy
from riskloom.models.artifacts import ModelBundle
from riskloom.operators.codes import CodeLookup
from riskloom.operators.decisions import DECISION_COLUMNS, decide
from riskloom.operators.records import deduplicate
from riskloom.operators.requests import validate
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.batches import read_batches, write_batch

DECISIONS = "decisions"
QUARANTINE = "quarantine"

_REQUEST_SCHEMA = "request_id bigint, requested_on date"
# Training record fields stored with every decision so that it can be traced back to its model.
_PROVENANCE_COLUMNS = ("model_name", "model_version", "dataset")
_DECISION_SCHEMA = (
    f"{_REQUEST_SCHEMA}, estimated_pd double, risk_score double, risk_tier string, decision string, "
    "model_name string, model_version string, dataset string"
)
_QUARANTINE_SCHEMA = f"{_REQUEST_SCHEMA}, payload string, errors array<string>"


def answer_requests(
    requests_df: DataFrame,
    codes: CodeLookup,
    bundle: ModelBundle,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Validate, score and decide requests in one row-wise pass. Invalid ones keep their payload and errors instead."""
    is_valid = F.array_size("errors") == 0
    validated_df = validate(
        requests_df.select("request_id", "requested_at", "payload"), codes
    )
    scored_df = bundle.score(validated_df, "request_id").select(
        "request_id",
        utc_date("requested_at").alias("requested_on"),
        "errors",
        F.when(~is_valid, F.col("payload")).alias("payload"),
        F.when(is_valid, F.col("estimated_pd")).alias("estimated_pd"),
        *[
            F.when(is_valid, bundle.record.get(name)).cast("string").alias(name)
            for name in _PROVENANCE_COLUMNS
        ],
    )
    return decide(scored_df, policy)


def score_requests(
    requests_df: DataFrame,
    codes: CodeLookup,
    bundle: ModelBundle,
    folder: str,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score a batch of requests, write the deduplicated responses to ``folder``, and return the stored responses."""
    store_answers(
        deduplicate(answer_requests(requests_df, codes, bundle, policy), "*"), folder
    )
    return read_responses(requests_df.sparkSession, folder)


def store_answers(responses_df: DataFrame, folder: str, batch_id: int = 0) -> None:
    """Write decisions, partitioned by ``decision``, and quarantine invalid requests. Rerunning a batch overwrites it."""
    responses_df = materialize(responses_df)
    is_valid = F.array_size("errors") == 0
    request_cols = ("request_id", "requested_on")
    decisions_df = responses_df.filter(is_valid).select(
        *request_cols, *DECISION_COLUMNS, *_PROVENANCE_COLUMNS
    )
    quarantine_df = responses_df.filter(~is_valid).select(
        *request_cols, "payload", "errors"
    )
    run_concurrently(
        responses_df.sparkSession,
        [
            partial(
                write_batch,
                decisions_df,
                f"{folder}/{DECISIONS}",
                batch_id,
                partition_by="decision",
            ),
            partial(write_batch, quarantine_df, f"{folder}/{QUARANTINE}", batch_id),
        ],
    )


def read_decisions(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/{DECISIONS}", _DECISION_SCHEMA)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per processed request: SCORED with its decision, or INVALID with its error count."""
    quarantine_df = read_batches(spark, f"{folder}/{QUARANTINE}", _QUARANTINE_SCHEMA)
    return (
        read_decisions(spark, folder)
        .unionByName(quarantine_df, allowMissingColumns=True)
        .select(
            "request_id",
            F.when(F.isnull("errors"), "SCORED").otherwise("INVALID").alias("status"),
            F.coalesce(F.array_size("errors"), F.lit(0)).alias("error_count"),
            *DECISION_COLUMNS,
            "model_name",
        )
    )
