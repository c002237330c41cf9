"""Explainability jobs. Attributions describe model behaviour and do not imply that a feature causes default."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import reasons, shapley
from riskloom.models.learners import CREDIT_LEARNERS, Learner
from riskloom.models.linear import HOUSE_SCORECARD, Scorecard, explain_logistic
from riskloom.models.matrix import FeatureMatrix
from riskloom.models.trees import Ensemble, feature_importances, save_ensembles
from riskloom.operators import decisions
from riskloom.plans.inputs import read_labelled_scores, read_feature_matrix
from riskloom.runtime import run_concurrently, materialize, resolve_output_folder
from riskloom.sources.datasets import CREDIT_CASES, LOAN_HISTORY
from riskloom.sources.tables import read_table, write_table

TREE_LEARNERS = {
    name: CREDIT_LEARNERS[name] for name in ("random_forest", "boosted_trees")
}


def linear_attribution(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = HOUSE_SCORECARD
) -> DataFrame:
    """Decompose each loan's scorecard log-odds into per-feature contributions relative to the average loan."""
    contributions_df = scorecard.explain(
        read_table(spark, data_dir, LOAN_HISTORY.name), LOAN_HISTORY.row_id
    )
    return contributions_df.select(
        LOAN_HISTORY.row_id, F.inline("contributions"), "base_value"
    )


def reason_codes(
    spark: SparkSession, data_dir: str, scorecard: Scorecard = HOUSE_SCORECARD
) -> DataFrame:
    """Return the top three risk-increasing and top three risk-reducing scorecard features for each loan."""
    contributions_df = scorecard.explain(
        read_table(spark, data_dir, LOAN_HISTORY.name), LOAN_HISTORY.row_id
    )
    return reasons.strongest_reasons(contributions_df.drop("base_value"))


def logistic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold-out log-odds attributions for the logistic credit model, relative to the training mean."""
    matrix = read_feature_matrix(spark, data_dir, CREDIT_CASES)
    attributions_df = explain_logistic(
        matrix.fit(CREDIT_LEARNERS["logistic"]), matrix.encoding, matrix.held_out()
    )
    return attributions_df.select(
        matrix.row_id, "model_output", "base_value", "attributions"
    )


def representative_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each model's highest-risk, lowest-risk and most borderline loan for case review."""
    return decisions.representative_cases(
        read_labelled_scores(spark, data_dir), "loan_id"
    )


def tree_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Rank the encoded credit features by split gain in the random forest and boosted tree models."""
    matrix = read_feature_matrix(spark, data_dir, CREDIT_CASES).laid_out()
    ensembles = _train_ensembles(
        matrix, learners, resolve_output_folder(spark, output_dir, "tree_importance")
    )
    return feature_importances(ensembles, matrix.feature_names())


def tree_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learners: Mapping[str, Learner] = TREE_LEARNERS,
) -> DataFrame:
    """Compute exact Shapley values for every hold-out prediction of the random forest and boosted tree models.

    Writes both models and a ``feature_names`` table in the same order as the attributions.
    """
    folder = resolve_output_folder(spark, output_dir, "tree_attribution")
    matrix = read_feature_matrix(spark, data_dir, CREDIT_CASES).laid_out()
    write_table(matrix.feature_names(), folder, "feature_names")
    attribution_dfs = [
        shapley.explain(ensemble, matrix.held_out()).select(
            F.lit(name).alias("model_name"),
            matrix.row_id,
            "model_output",
            "base_value",
            "attributions",
        )
        for name, ensemble in _train_ensembles(matrix, learners, folder).items()
    ]
    return reduce(DataFrame.unionByName, attribution_dfs)


def global_attribution(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = TREE_LEARNERS["boosted_trees"],
) -> DataFrame:
    """Return the boosted model's top 15 features by Shapley importance on the hold-out set.

    Writes each test case's value and attribution for those features as ``case_attributions``.
    """
    folder = resolve_output_folder(spark, output_dir, "global_attribution")
    matrix = read_feature_matrix(spark, data_dir, CREDIT_CASES).laid_out()
    (ensemble,) = _train_ensembles(matrix, {"boosted_trees": learner}, folder).values()
    attributions_df = materialize(
        shapley.explain(ensemble, matrix.held_out()).select(
            matrix.row_id, "features", "attributions"
        )
    )
    top_features_df = write_table(
        reasons.leading_features(attributions_df, matrix.feature_names()),
        folder,
        "leading_features",
    )
    write_table(
        reasons.named_attributions(
            attributions_df, F.broadcast(top_features_df), matrix.row_id
        ),
        folder,
        "case_attributions",
    )
    return top_features_df.withColumnRenamed("row_count", "test_rows").drop("position")


def _train_ensembles(
    matrix: FeatureMatrix, learners: Mapping[str, Learner], folder: str
) -> dict[str, Ensemble]:
    spark = matrix.rows.sparkSession
    models = run_concurrently(
        spark, [partial(matrix.fit, learner) for learner in learners.values()]
    )
    return save_ensembles(spark, dict(zip(learners, models)), folder)
