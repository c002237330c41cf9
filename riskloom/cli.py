"""Command-line interface. Prints an error and exits with status 1 on bad input, a bad saved model or a failed check."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riskloom.errors import InputError, RiskloomError
from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy
from riskloom.models.artifacts import ModelBundle, read_training_record
from riskloom.models.learners import CREDIT_LEARNERS
from riskloom.models.serving import score_requests
from riskloom.operators.codes import CodeLookup
from riskloom.plans.catalog import discover_jobs, purpose
from riskloom.session import build_session
from riskloom.sources.csv import ingest_csv, read_csv
from riskloom.sources.datasets import CREDIT_CASES
from riskloom.sources.schemas import TABLE_SCHEMAS
from riskloom.sources.tables import read_parquet, write_table
from riskloom.streaming.applications import get_applications_table, merge_delivery
from riskloom.streaming.feeds import read_file_stream, replay_in_place
from riskloom.streaming.otp import judge_attempts
from riskloom.streaming.scoring import serve_decisions
from riskloom.streaming.totals import keep_decision_counts, keep_monthly_totals

CSV_TABLES = ("loan_history", "credit_cases", "category_codes")


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except RiskloomError as error:
        print(f"riskloom: {error}", file=sys.stderr)
        return 1
    return 0


def list_jobs(args: Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name:28} {purpose(job)}")


def run_job(args: Namespace) -> None:
    """Run a job on a directory of tables, writing its main result to OUTPUT/result alongside its other outputs."""
    job = discover_jobs()[args.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {"output_dir": args.output} if "output_dir" in parameters else {}
    cli_options = {
        "model_dir": args.model,
        "strict": args.strict,
        "replay": args.replay,
    }
    for name, description in (
        ("model_dir", "saved model"),
        ("strict", "strict mode"),
        ("replay", "choice of replay"),
    ):
        if cli_options[name]:
            if name not in parameters:
                raise InputError(f"{args.job} uses no {description}")
            job_kwargs[name] = cli_options[name]
    if _get_cutoff_overrides(args):
        if "policy" not in parameters:
            raise InputError(f"{args.job} uses no cut-offs")
        job_kwargs["policy"] = _build_policy(args, parameters["policy"].default)
    write_table(job(build_session(), args.input, **job_kwargs), args.output, "result")


def train(args: Namespace) -> None:
    """Train the production model on past credit cases and save it."""
    spark = build_session()
    is_csv = args.format == "csv" or (
        args.format is None and args.input.endswith(".csv")
    )
    cases = (read_csv if is_csv else read_parquet)(spark, args.input, CREDIT_CASES.name)
    bundle = ModelBundle.train(
        cases.select(*TABLE_SCHEMAS[CREDIT_CASES.name]),
        CREDIT_CASES,
        CREDIT_LEARNERS[args.learner],
    )
    bundle.save(spark, args.model)
    read_training_record(spark, args.model).show(vertical=True, truncate=False)


def score(args: Namespace) -> None:
    """Score a table of decision requests with a saved model."""
    spark = build_session()
    policy = _build_policy(args)
    bundle = ModelBundle.load(spark, args.model)
    requests = read_parquet(spark, args.input, "score_requests")
    score_requests(requests, _codes(args), bundle, args.output, policy).groupBy(
        "status", "decision"
    ).count().show()


def ingest(args: Namespace) -> None:
    """Load CSV files with headers into a typed table, quarantining malformed rows."""
    ingest_csv(build_session(), args.input, args.table, args.output).groupBy(
        "load_status"
    ).count().show()


def merge_applications(args: Namespace) -> None:
    """Upsert a batch of application forms into the current applications table."""
    spark = build_session()
    merge_delivery(
        get_applications_table(spark, args.output),
        read_parquet(spark, args.input, "applications"),
    )


def stream_decisions(args: Namespace) -> None:
    """Score decision requests from a file stream."""
    bundle = ModelBundle.load(build_session(), args.model)
    requests = _read_input(args, "score_requests")
    serve_decisions(
        requests, _codes(args), bundle, args.output, _build_policy(args), args.interval
    ).awaitTermination()


def stream_otp(args: Namespace) -> None:
    """Verify one-time password (OTP) attempts from a file stream."""
    sessions = read_parquet(build_session(), args.sessions, "otp_sessions")
    judge_attempts(
        _read_input(args, "otp_attempts"), sessions, args.output, args.interval
    ).awaitTermination()


def stream_decision_counts(args: Namespace) -> None:
    """Incrementally update daily decision counts from a file stream of scores."""
    keep_decision_counts(
        _read_input(args, "loan_scores"),
        args.output,
        _build_policy(args),
        args.interval,
    ).awaitTermination()


def stream_monthly_totals(args: Namespace) -> None:
    """Incrementally update monthly account totals from a file stream of transactions."""
    keep_monthly_totals(
        _read_input(args, "bank_transactions"), args.output, args.interval
    ).awaitTermination()


def _codes(args: Namespace) -> CodeLookup:
    return CodeLookup(read_parquet(build_session(), args.codes, "category_codes"))


def _read_input(args: Namespace, table: str) -> DataFrame:
    return read_file_stream(build_session(), args.input, table, args.max_files)


def _get_cutoff_overrides(args: Namespace) -> dict[str, float]:
    cutoffs = {"low_cutoff": args.low_cutoff, "medium_cutoff": args.medium_cutoff}
    return {name: value for name, value in cutoffs.items() if value is not None}


def _build_policy(
    args: Namespace, base_policy: RiskPolicy = STANDARD_POLICY
) -> RiskPolicy:
    return replace(base_policy, **_get_cutoff_overrides(args))


def _build_parser() -> ArgumentParser:
    source, output, model, codes, cutoffs, streaming = (
        ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument("--input", required=True, help="the data to read")
    output.add_argument("--output", required=True, help="the folder to write into")
    model.add_argument("--model", required=True, help="the folder of the saved model")
    codes.add_argument(
        "--codes", required=True, help="the table of allowed category codes"
    )
    cutoffs.add_argument(
        "--low-cutoff",
        type=float,
        help="the PD from which a loan is no longer approved",
    )
    cutoffs.add_argument(
        "--medium-cutoff", type=float, help="the PD from which a loan is rejected"
    )
    streaming.add_argument(
        "--interval",
        help="keep running, such as '5 minutes'; by default stop once caught up",
    )
    streaming.add_argument(
        "--max-files", type=int, help="the most files to take into one batch"
    )

    parser = ArgumentParser(
        prog="riskloom",
        description="Credit underwriting and risk analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", list_jobs)
    run_parser = add_command("run", run_job, source, output, cutoffs)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="JOB",
        help="a name from 'riskloom list'",
    )
    run_parser.add_argument(
        "--model", help="a saved model for the jobs that would otherwise build one"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on a bad amount or probability"
    )
    run_parser.add_argument(
        "--in-place",
        dest="replay",
        action="store_const",
        const=replay_in_place,
        help="stream the files where they lie",
    )
    train_parser = add_command("train", train, source, model)
    train_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        help="by default csv if the input ends in .csv",
    )
    train_parser.add_argument("--learner", choices=CREDIT_LEARNERS, default="logistic")
    add_command("score", score, source, codes, model, output, cutoffs)
    add_command("ingest", ingest, source, output).add_argument(
        "table", choices=CSV_TABLES
    )
    add_command("merge-applications", merge_applications, source, output)
    add_command(
        "stream-decisions",
        stream_decisions,
        source,
        codes,
        model,
        output,
        cutoffs,
        streaming,
    )
    add_command("stream-otp", stream_otp, source, output, streaming).add_argument(
        "--sessions", required=True, help="the codes sent"
    )
    add_command(
        "stream-decision-counts",
        stream_decision_counts,
        source,
        output,
        cutoffs,
        streaming,
    )
    add_command(
        "stream-monthly-totals", stream_monthly_totals, source, output, streaming
    )
    return parser
