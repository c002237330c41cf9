"""Serve credit decisions from a stream of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from riskloom.functions.dates import utc_date
from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy
from riskloom.models.artifacts import ModelBundle
from riskloom.models.serving import answer_requests, store_answers
from riskloom.operators.codes import CodeLookup
from riskloom.streaming.accepted import accept
from riskloom.streaming.feeds import start_query

REQUEST_COLUMNS = ("request_id", "requested_at", "payload")


def serve_decisions(
    requests: DataFrame,
    codes: CodeLookup,
    bundle: ModelBundle,
    folder: str,
    policy: RiskPolicy = STANDARD_POLICY,
    interval: str | None = None,
) -> StreamingQuery:
    """Score or quarantine each request exactly once, even if late or duplicated, using the batch job's logic."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = accept(batch_df, batch_id, folder, ["request_id"], "requested_on")
        store_answers(answer_requests(new_df, codes, bundle, policy), folder, batch_id)

    stream_df = requests.select(
        *REQUEST_COLUMNS, utc_date("requested_at").alias("requested_on")
    )
    return start_query(stream_df, process_batch, folder, interval)
