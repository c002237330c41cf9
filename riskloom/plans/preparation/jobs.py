"""Data preparation jobs. Only complete, labelled rows are used, and test rows are excluded from fitted statistics."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import split
from riskloom.models.encoding import fit_scales, scale_features, with_dense_features
from riskloom.operators.associations import compute_multicollinearity
from riskloom.operators.drift import compute_scaled_moments
from riskloom.operators.gates import require_passed
from riskloom.plans.inputs import read_feature_matrix
from riskloom.runtime import resolve_output_folder
from riskloom.sources.datasets import CREDIT_CASES, LABEL, LOAN_HISTORY, Dataset
from riskloom.sources.tables import read_table, write_table, write_tables

# Features to check for multicollinearity: overlapping affordability measures, plus the credit score.
RELATED_FEATURES = (
    "monthly_income",
    "existing_emi",
    "debt_to_income_ratio",
    "loan_amount",
    "loan_term_months",
    "monthly_expenses",
    "credit_score",
)


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = split.SEED,
) -> DataFrame:
    """Create a reproducible, stratified 80/20 train/test split of the credit cases and write a ``split_summary``."""
    cases_df = read_table(spark, data_dir, CREDIT_CASES.name).withColumn(
        "is_usable", split.is_usable(CREDIT_CASES)
    )
    split_df = split.StratifiedSplit.fit(
        cases_df.filter("is_usable"), CREDIT_CASES.row_id, seed=seed
    ).assign(cases_df)
    folder = resolve_output_folder(spark, output_dir, "stratified_split")
    write_table(
        split.split_summary(split_df.filter("is_usable")), folder, "split_summary"
    )
    split_name = F.when(F.col("is_usable"), F.col("split_name")).otherwise("excluded")
    return split_df.select(
        CREDIT_CASES.row_id, LABEL, "is_usable", split_name.alias("split_name")
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = split.SEED
) -> DataFrame:
    """Assign the training cases to five shuffled, stratified cross-validation folds."""
    return _assign_splits(spark, data_dir, CREDIT_CASES, seed).select(
        CREDIT_CASES.row_id, LABEL, "split_name", "fold_no"
    )


def split_summary(
    spark: SparkSession, data_dir: str, seed: int = split.SEED
) -> DataFrame:
    """Report row counts and class balance for all usable, train and test credit cases to verify stratification."""
    return split.split_summary(stratified_folds(spark, data_dir, seed))


def scaling_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check scaling for data leakage: only the train split should have exactly mean 0 and standard deviation 1."""
    split_df = _assign_splits(spark, data_dir, CREDIT_CASES)
    scales = fit_scales(
        split_df.filter(F.col("split_name") == "train").select(*CREDIT_CASES.numerical)
    )
    return compute_scaled_moments(split_df, scale_features(scales), "split_name")


def matrix_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality checks that the encoded credit cases must pass before training."""
    return read_feature_matrix(spark, data_dir, CREDIT_CASES).gates()


def train_redundancy_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity among related lending features, using only the train split to avoid data leakage."""
    train_df = _assign_splits(spark, data_dir, LOAN_HISTORY).filter(
        F.col("split_name") == "train"
    )
    return compute_multicollinearity(train_df, RELATED_FEATURES).withColumnRenamed(
        "row_count", "train_rows"
    )


def preprocess_loan_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build validated train and test matrices from the lending table, and save the fitted preprocessing."""
    return _preprocess(spark, data_dir, LOAN_HISTORY, output_dir)


def preprocess_credit_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build validated train and test matrices from the credit table, and save the fitted preprocessing."""
    return _preprocess(spark, data_dir, CREDIT_CASES, output_dir)


def _assign_splits(
    spark: SparkSession, data_dir: str, dataset: Dataset, seed: int = split.SEED
) -> DataFrame:
    usable_df = read_table(spark, data_dir, dataset.name).filter(
        split.is_usable(dataset)
    )
    return split.StratifiedSplit.fit(usable_df, dataset.row_id, seed=seed).assign(
        usable_df
    )


def _preprocess(
    spark: SparkSession, data_dir: str, dataset: Dataset, output_dir: str | None
) -> DataFrame:
    """Write the train and test ``matrix`` as vectors, then validate and summarize the written data."""
    folder = resolve_output_folder(spark, output_dir, f"preprocess_{dataset.name}")
    matrix = read_feature_matrix(spark, data_dir, dataset)
    written_df = write_table(
        matrix.rows.drop("features"), folder, "matrix", partition_by="split_name"
    )
    stored_matrix = replace(matrix, rows=written_df)
    reports = {
        "feature_names": stored_matrix.feature_names(),
        "scaling_check": stored_matrix.scaling_check(),
        "split_summary": split.split_summary(stored_matrix.rows),
        "gates": stored_matrix.gates(),
    }
    require_passed(write_tables(folder, reports)["gates"])
    matrix.encoding.save(folder)
    return with_dense_features(stored_matrix.rows).select(
        dataset.row_id, "split_name", LABEL, "features"
    )
