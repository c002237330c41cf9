"""Model evaluation jobs. Each model is evaluated on its own deduplicated loans with a valid score and a known label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.dates import utc_month
from riskloom.operators import (
    calibration,
    decisions,
    drift,
    metrics,
    ranking,
    recalibration,
)
from riskloom.plans.inputs import read_labelled_scores, read_valid_scores
from riskloom.sources.tables import read_table


def scoring_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each model's raw scores for duplicates, invalid probabilities and invalid labels."""
    return decisions.delivery_gates(
        read_table(spark, data_dir, "loan_scores"), "loan_id"
    )


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, classification metrics and type I/II errors at a PD threshold of 0.5."""
    return metrics.confusion_metrics(read_labelled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's precision, recall and F1 per class, with accuracy and the averages over classes."""
    return metrics.classification_report(read_labelled_scores(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and approvals across a range of thresholds."""
    return metrics.threshold_sweep(read_labelled_scores(spark, data_dir))


def cost_optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's minimum-cost rejection threshold when a false negative costs 1, 2, 5 or 10 false positives."""
    return ranking.cheapest_thresholds(read_labelled_scores(spark, data_dir))


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC-AUC and average precision."""
    metrics_df = ranking.model_quality(read_labelled_scores(spark, data_dir))
    return metrics_df.select(
        "model_name", "defaults", "non_defaults", "roc_auc", "average_precision"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast approximation of each model's monthly ROC-AUC, accurate to within 0.002."""
    scores_df = read_labelled_scores(
        spark, data_dir, utc_month("scored_at").alias("month_start")
    )
    return ranking.sketched_roc_auc(scores_df, ["model_name", "month_start"])


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every point of each model's ROC and precision-recall curves."""
    return ranking.curve_points(read_labelled_scores(spark, data_dir))


def best_model_by_criterion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models on seven criteria and identify the best model for each."""
    return ranking.rank_models(
        ranking.model_quality(read_labelled_scores(spark, data_dir))
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted and observed default rates in five probability bins."""
    return calibration.calibration_curve(read_labelled_scores(spark, data_dir))


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's Brier score and the gap between its mean PD and the observed default rate."""
    return calibration.calibration_summary(read_labelled_scores(spark, data_dir))


def platt_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling to each model's probabilities and report the improvement."""
    return recalibration.platt_scaling(read_labelled_scores(spark, data_dir))


def beta_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonic beta calibration curve per model, which also corrects miscalibration in a single tail."""
    return recalibration.beta_calibration(read_labelled_scores(spark, data_dir))


def isotonic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each model's scores to observed default rates using isotonic (non-decreasing) regression."""
    return recalibration.isotonic_mapping(read_labelled_scores(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's population stability index (PSI) against its first month, including unlabelled loans."""
    return drift.compute_population_stability(
        read_valid_scores(spark, data_dir, utc_month("scored_at").alias("month_start"))
    )
