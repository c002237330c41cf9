"""Jobs that train and serve the production model.

Scoring jobs load the model from ``model_dir`` without retraining. If it is omitted, they first train a model on the
credit table, save it to a new folder and load it from there.
"""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import ArtifactError
from riskloom.functions.logic import translate
from riskloom.functions.policy import STANDARD_POLICY, RiskPolicy, predicted_default
from riskloom.models.artifacts import (
    MODEL_VERSION,
    PRODUCTION_LEARNER,
    ModelBundle,
    read_training_record,
)
from riskloom.models.learners import Learner
from riskloom.models.linear import with_input_contributions
from riskloom.models.reasons import strongest_reasons
from riskloom.models.releases import with_training_metadata
from riskloom.models.serving import (
    answer_requests,
    score_requests,
    store_answers,
    read_decisions,
)
from riskloom.models.split import TEST_SIZE
from riskloom.operators.codes import label_column
from riskloom.operators.decisions import decide
from riskloom.operators.records import deduplicate
from riskloom.operators.requests import get_valid_inputs
from riskloom.plans.inputs import read_code_lookup, read_production_model
from riskloom.runtime import run_concurrently, resolve_output_folder
from riskloom.sources.datasets import CREDIT_CASES
from riskloom.sources.tables import read_table

REFITTED_VERSION = "1.1.0"
RELEASED_AT = datetime(2025, 7, 1, tzinfo=UTC)


def build_model_artifacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = PRODUCTION_LEARNER,
) -> DataFrame:
    """Train the production model on the credit table, save it, and return the saved training metadata."""
    folder = resolve_output_folder(spark, output_dir, "model")
    ModelBundle.train(
        read_table(spark, data_dir, CREDIT_CASES.name), CREDIT_CASES, learner
    ).save(spark, folder)
    return read_training_record(spark, folder)


def reload_model_artifacts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every complete credit case before and after a model save/load round trip, for comparison."""
    folder = resolve_output_folder(spark, output_dir, "model")
    cases_df = read_table(spark, data_dir, CREDIT_CASES.name)
    trained_bundle = ModelBundle.train(cases_df, CREDIT_CASES)
    trained_bundle.save(spark, folder)
    loaded_bundle = ModelBundle.load(spark, folder)
    baseline_df = trained_bundle.score(
        cases_df.dropna(subset=CREDIT_CASES.features),
        CREDIT_CASES.row_id,
        "pd_before_save",
    )
    return loaded_bundle.score(baseline_df, CREDIT_CASES.row_id).select(
        CREDIT_CASES.row_id,
        "pd_before_save",
        "estimated_pd",
        predicted_default(F.col("estimated_pd")).alias("predicted_default"),
        F.lit(loaded_bundle.record["model_version"]).alias("model_version"),
    )


def batch_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score all requests with the saved model, writing results to ``decisions`` and invalid ones to ``quarantine``."""
    bundle = read_production_model(spark, data_dir, model_dir)
    folder = resolve_output_folder(spark, output_dir, "batch_score_requests")
    requests_df = read_table(spark, data_dir, "score_requests")
    return score_requests(
        requests_df, read_code_lookup(spark, data_dir), bundle, folder, policy
    )


def trace_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    released_at: datetime = RELEASED_AT,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Score requests across a model release, and join each stored decision to its version's training metadata.

    Requests made before ``released_at`` use the production model; the rest use a version refitted on all usable cases.
    Writes both versions under ``models``, along with the ``decisions`` and ``quarantine`` tables.
    """
    folder = resolve_output_folder(spark, output_dir, "trace_decisions")
    code_lookup = read_code_lookup(spark, data_dir)
    cases_df = read_table(spark, data_dir, CREDIT_CASES.name)
    requests_df = read_table(spark, data_dir, "score_requests")

    def train_and_score(
        version: str, test_size: float, request_filter: Column
    ) -> DataFrame:
        model_dir = f"{folder}/models/{version}"
        ModelBundle.train(
            cases_df, CREDIT_CASES, version=version, test_size=test_size
        ).save(spark, model_dir)
        return answer_requests(
            requests_df.filter(request_filter),
            code_lookup,
            ModelBundle.load(spark, model_dir),
            policy,
        )

    is_before_release = F.col("requested_at") < released_at
    releases = [
        (MODEL_VERSION, TEST_SIZE, is_before_release),
        (REFITTED_VERSION, 0.0, ~is_before_release),
    ]
    response_dfs = run_concurrently(
        spark, [partial(train_and_score, *release) for release in releases]
    )
    store_answers(deduplicate(reduce(DataFrame.unionByName, response_dfs), "*"), folder)
    columns = ("request_id", "model_version", "dataset", "estimated_pd", "decision")
    decisions_df = read_decisions(spark, folder).select(*columns)
    return with_training_metadata(decisions_df, f"{folder}/models")


def adverse_action_reasons(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    policy: RiskPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the top three risk-increasing features for each rejected request, with human-readable labels."""
    bundle = read_production_model(spark, data_dir, model_dir)
    if not isinstance(bundle.model, LogisticRegressionModel):
        raise ArtifactError(
            f"reasons need a logistic model, but the saved one is {bundle.record['model_name']}"
        )
    code_lookup = read_code_lookup(spark, data_dir)
    inputs_df = get_valid_inputs(
        read_table(spark, data_dir, "score_requests"), code_lookup
    )
    rejected_df = decide(bundle.score(inputs_df, "request_id"), policy).filter(
        F.col("decision") == "REJECT"
    )
    deduplicated_df = deduplicate(
        rejected_df, "request_id", "estimated_pd", *CREDIT_CASES.features
    )
    labelled_df = code_lookup.with_labels(
        deduplicated_df, CREDIT_CASES.categorical, "request_id"
    )
    contributions_df = with_input_contributions(
        bundle.model, bundle.encoding, labelled_df, "request_id"
    )
    labels = {name: F.col(label_column(name)) for name in CREDIT_CASES.categorical}
    return strongest_reasons(contributions_df, ["raises"]).select(
        "request_id",
        "reason_rank",
        "feature",
        translate(F.col("feature"), labels).alias("code_label"),
        F.col("attribution").alias("contribution"),
        "estimated_pd",
    )
