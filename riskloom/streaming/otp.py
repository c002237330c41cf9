"""Streaming OTP verification based on the server-side ``received_at`` timestamp.

Each micro-batch is verified by the batch operator, which spreads a session under brute-force attack across many
tasks. The only state carried between batches is the number of attempts used by each unexpired session, stored in a
small table alongside the results. A session is evicted as soon as the stream advances past its expiry time.
"""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import utc_date
from riskloom.operators.otp import resolve_attempts
from riskloom.sources.batches import read_batch, read_batches, write_batch
from riskloom.streaming.accepted import MAX_BROADCAST_IDS, accept
from riskloom.streaming.feeds import start_query

ATTEMPT_COLUMNS = ("attempt_id", "session_id", "received_at", "submitted_otp")
SESSION_RANGES = 32

_RESULT_SCHEMA = (
    "attempt_id bigint, session_id bigint, status string, attempts_remaining int"
)
_STATE_SCHEMA = "session_id bigint, expires_at timestamp, attempts_used int"


def judge_attempts(
    attempts: DataFrame, sessions: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Write one verification result per attempt in a stream ordered by ``received_at``. OTPs are never written."""
    stream_df = attempts.select(
        *ATTEMPT_COLUMNS, utc_date("received_at").alias("received_on")
    )
    return start_query(
        stream_df, partial(_process_attempt_batch, sessions, folder), folder, interval
    )


def read_attempt_results(spark: SparkSession, folder: str) -> DataFrame:
    return read_batches(spark, f"{folder}/verdicts", _RESULT_SCHEMA).drop("batch_id")


def open_sessions(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """Read the state saved at the end of batch ``batch_id``: unexpired sessions that have used attempts."""
    return read_batch(spark, f"{folder}/open_sessions", batch_id, _STATE_SCHEMA)


def _process_attempt_batch(
    sessions: DataFrame, folder: str, batch: DataFrame, batch_id: int
) -> None:
    new_df = accept(batch, batch_id, folder, ["attempt_id"], "received_on")
    stats_exprs = (
        F.count("*"),
        F.max(F.unix_micros("received_at")),
        F.min("session_id"),
        F.max("session_id"),
    )
    row_count, max_received_micros, min_session_id, max_session_id = new_df.agg(
        *stats_exprs
    ).first()
    sessions = sessions.filter(
        _session_range_filter(
            new_df, max_session_id - min_session_id if row_count else 0
        )
    )
    if row_count <= MAX_BROADCAST_IDS:
        sessions = sessions.join(
            F.broadcast(new_df.select("session_id")), "session_id", "left_semi"
        )
    prev_state_df = open_sessions(batch.sparkSession, folder, batch_id - 1)
    session_state_df = sessions.join(
        prev_state_df.drop("expires_at"), "session_id", "left"
    ).fillna(0, ["attempts_used"])

    remaining = F.when(F.col("status") != "EXPIRED", F.col("attempts_remaining"))
    resolved_df = resolve_attempts(new_df, session_state_df, "received_at").withColumn(
        "attempts_remaining", remaining
    )
    results_df = write_batch(resolved_df, f"{folder}/verdicts", batch_id)

    failures_df = results_df.filter(F.col("status") == "FAILED").withColumn(
        "attempts_used", F.lit(1)
    )
    counts_df = prev_state_df.unionByName(failures_df.select(*prev_state_df.columns))
    if max_received_micros is not None:
        counts_df = counts_df.filter(F.unix_micros("expires_at") >= max_received_micros)
    next_state_df = counts_df.groupBy("session_id", "expires_at").agg(
        F.sum("attempts_used").cast("int").alias("attempts_used")
    )
    write_batch(next_state_df, f"{folder}/open_sessions", batch_id)


def _session_range_filter(attempts: DataFrame, id_span: int) -> Column:
    """Build a filter from a few ID ranges that cover the attempts' sessions.

    Unlike a join, range predicates can be pushed down to Parquet to skip unrelated sessions.
    """
    range_bucket = F.expr(f"session_id div {id_span // SESSION_RANGES + 1}")
    ranges = (
        attempts.groupBy(range_bucket)
        .agg(F.min("session_id"), F.max("session_id"))
        .collect()
    )
    return reduce(
        operator.or_,
        (F.col("session_id").between(low, high) for _, low, high in ranges),
        F.lit(False),
    )
