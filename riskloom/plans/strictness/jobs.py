"""Trial runs of strict mode that show which jobs would fail on current data and whether the valid rows would pass."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InvalidValueError
from riskloom.operators.decisions import decide_delivered
from riskloom.operators.reshape import literal_table
from riskloom.plans.affordability.findings import debt_findings, income_findings
from riskloom.plans.inputs import read_account_summaries
from riskloom.runtime import run_concurrently, materialize, resolve_output_folder
from riskloom.sources.tables import read_table, write_table


class _StrictJob(NamedTuple):
    """A job that supports strict mode.

    ``run`` takes the input DataFrame and a ``strict`` flag. ``is_bad`` is a SQL predicate on the non-strict output
    that matches the rows that would fail in strict mode.
    """

    name: str
    table: str
    keys: list[str]
    run: Callable[..., DataFrame]
    is_bad: str


def strict_mode_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the debt, income and policy jobs in strict mode, once on the full input and once on valid rows only.

    Returns one row per run. Completed runs write to ``<job>/<input_set>``; failed runs only report their error.
    """
    folder = resolve_output_folder(spark, output_dir, "strict_mode_runs")
    analyze_debt = partial(
        debt_findings, reports=read_table(spark, data_dir, "bureau_reports")
    )
    verify_income = partial(
        income_findings, summaries=materialize(read_account_summaries(spark, data_dir))
    )
    jobs = [
        _StrictJob(
            "debt_analysis",
            "applications",
            ["application_id"],
            analyze_debt,
            "assessment = 'INVALID'",
        ),
        _StrictJob(
            "income_verification",
            "applications",
            ["application_id"],
            verify_income,
            "income_status = 'INVALID'",
        ),
        _StrictJob(
            "apply_risk_policy",
            "loan_scores",
            ["loan_id", "model_name"],
            decide_delivered,
            "pd_error IS NOT NULL",
        ),
    ]

    def run_trials(job: _StrictJob) -> list[dict[str, Any]]:
        input_df = read_table(spark, data_dir, job.table)
        flagged_df = materialize(
            job.run(input_df).select(*job.keys, F.expr(job.is_bad).alias("is_bad"))
        )
        total_count, invalid_count = flagged_df.agg(
            F.count("*"), F.count_if("is_bad")
        ).first()
        valid_df = input_df.join(flagged_df.filter("is_bad"), job.keys, "left_anti")
        trials = [
            ("all", input_df, total_count, invalid_count),
            ("clean", valid_df, total_count - invalid_count, 0),
        ]
        return [_run_strict_job(job, *trial_args, folder) for trial_args in trials]

    runs = [
        run
        for job_runs in run_concurrently(
            spark, [partial(run_trials, job) for job in jobs]
        )
        for run in job_runs
    ]
    return literal_table(spark, runs).withColumn(
        "error_message", F.nullif("error_message", F.lit(""))
    )


def _run_strict_job(
    job: _StrictJob,
    input_set: str,
    df: DataFrame,
    item_count: int,
    invalid_count: int,
    folder: str,
) -> dict[str, Any]:
    run_summary = {
        "job_name": job.name,
        "input_set": input_set,
        "item_count": item_count,
        "bad_count": invalid_count,
    }
    try:
        written_df = write_table(
            job.run(df, strict=True), f"{folder}/{job.name}", input_set
        )
    except InvalidValueError as error:
        return {
            **run_summary,
            "status": "FAILED",
            "rows_written": 0,
            "error_message": str(error),
        }
    return {
        **run_summary,
        "status": "COMPLETED",
        "rows_written": written_df.count(),
        "error_message": "",
    }
