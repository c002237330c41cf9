"""Hyperparameters and Spark ML training for the three default risk model families.

A learner takes encoded rows, or rows with a plain ``features`` array, along with the row count of each class.
"""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.logic import translate
from riskloom.models import boosting, forests
from riskloom.models.encoding import VECTOR_COL
from riskloom.models.split import SEED
from riskloom.sources.datasets import LABEL

Model = ProbabilisticClassificationModel

# Below this row count, the overhead of starting a Python task per tree level outweighs the savings from packing rows.
MIN_PACKED_ROWS = 250_000

_PADDING_DISTANCE = 1e8
_PADDING_SQUARES = 5.0

_COLUMN_PARAMS = {"featuresCol": VECTOR_COL, "labelCol": LABEL}


class Learner(Protocol):
    title: ClassVar[str]
    solver: ClassVar[str]
    strengths: ClassVar[str]

    def fit(self, rows: DataFrame, class_sizes: Mapping[int, int]) -> Model: ...


@dataclass(frozen=True)
class Logistic:
    """L2-regularised logistic regression with an unpenalised intercept.

    Minimises the summed log loss plus ``penalty`` times half the sum of squared coefficients.
    """

    title: ClassVar[str] = "Logistic Regression"
    solver: ClassVar[str] = "L-BFGS"
    strengths: ClassVar[str] = (
        "each decision splits exactly into reasons, and its mean PD is the default rate"
    )

    penalty: float = 1.0
    max_iterations: int = 1000
    tolerance: float = 1e-6

    def fit(
        self, rows: DataFrame, class_sizes: Mapping[int, int]
    ) -> LogisticRegressionModel:
        # Spark averages the loss, so the penalty is divided by the number of rows.
        estimator = LogisticRegression(
            regParam=self.penalty / sum(class_sizes.values()),
            standardization=False,
            family="binomial",
            maxIter=self.max_iterations,
            tol=self.tolerance,
            weightCol="weight",
            **_COLUMN_PARAMS,
        )
        return estimator.fit(_with_variance_floor_row(_with_feature_vector(rows)))


@dataclass(frozen=True)
class Forest:
    """A random forest with balanced class weights."""

    title: ClassVar[str] = "Random Forest"
    solver: ClassVar[str] = "greedy Gini splits on bootstrap samples"
    strengths: ClassVar[str] = (
        "it catches more defaults at a given cut-off, because both classes weigh the same"
    )

    trees: int = 100
    depth: int = 6
    seed: int = SEED

    def fit(
        self, rows: DataFrame, class_sizes: Mapping[int, int]
    ) -> RandomForestClassificationModel:
        class_weights = {
            label: sum(class_sizes.values()) / (2 * size)
            for label, size in class_sizes.items()
            if size
        }
        estimator = RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.depth,
            featureSubsetStrategy="sqrt",
            impurity="gini",
            weightCol="class_weight",
            seed=self.seed,
            **_COLUMN_PARAMS,
        )
        weighted_df = _with_feature_vector(rows).withColumn(
            "class_weight", translate(F.col(LABEL), class_weights)
        )
        if (
            sum(class_sizes.values()) >= MIN_PACKED_ROWS
            and forests.can_be_packed(estimator, _get_num_features(weighted_df))
            and not forests.has_mirrored_features(estimator, weighted_df)
        ):
            with suppress(forests.TiedFeatures):
                return forests.fit_packed(
                    estimator, weighted_df, class_weights, refuse_ties=True
                )
        return estimator.fit(weighted_df)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted trees with log loss; ``sample`` is the fraction of rows per tree and of features per split."""

    title: ClassVar[str] = "Gradient-Boosted Trees"
    solver: ClassVar[str] = "first-order gradient boosting"
    strengths: ClassVar[str] = (
        "it finds thresholds and interactions that a linear model cannot"
    )

    trees: int = 100
    depth: int = 4
    learning_rate: float = 0.1
    sample: float = 1.0
    seed: int = SEED

    def fit(
        self, rows: DataFrame, class_sizes: Mapping[int, int]
    ) -> GBTClassificationModel:
        estimator = GBTClassifier(
            maxIter=self.trees,
            maxDepth=self.depth,
            stepSize=self.learning_rate,
            subsamplingRate=self.sample,
            featureSubsetStrategy="all" if self.sample == 1 else str(self.sample),
            seed=self.seed,
            **_COLUMN_PARAMS,
        )
        row_count = sum(class_sizes.values())
        if row_count < MIN_PACKED_ROWS:
            return estimator.fit(_with_feature_vector(rows))
        return boosting.fit_packed(estimator, _with_feature_vector(rows), row_count)


CREDIT_LEARNERS: dict[str, Learner] = {
    "logistic": Logistic(),
    "random_forest": Forest(),
    "boosted_trees": BoostedTrees(),
}
LOAN_LEARNERS: dict[str, Learner] = {
    "logistic": Logistic(),
    "random_forest": Forest(trees=200, depth=4),
    "boosted_trees": BoostedTrees(depth=3, learning_rate=0.05, sample=0.8),
}


def predict(
    model: Model, rows: DataFrame, output_col: str = "estimated_pd"
) -> DataFrame:
    """Add the model's unrounded probability of default to encoded rows."""
    probability = vector_to_array(F.col(model.getProbabilityCol()))[1]
    return model.transform(_with_feature_vector(rows)).select(
        *rows.columns, probability.alias(output_col)
    )


def predict_log_odds(
    model: GBTClassificationModel, rows: DataFrame, output_col: str
) -> DataFrame:
    """Add a boosted model's log-odds of default, computed from the raw margin to preserve precision at the extremes."""
    margins = vector_to_array(F.col(model.getRawPredictionCol()))
    return model.transform(_with_feature_vector(rows)).select(
        *rows.columns, (2 * margins[1]).alias(output_col)
    )


def _with_variance_floor_row(rows: DataFrame) -> DataFrame:
    """Append a synthetic outlier row with near-zero weight to set a lower bound on every feature's variance.

    Spark's solver divides each feature by its standard deviation. For a near-constant feature this inflates the
    penalty, and the solver stalls far from the minimum. The extra row adds weight * distance**2 to each sum of squares,
    enough to prevent that, but only weight * distance to the gradient, far too little to move the minimum.
    """
    outlier_vector = array_to_vector(
        F.array_repeat(F.lit(_PADDING_DISTANCE), _get_num_features(rows))
    )
    weight = F.lit(_PADDING_SQUARES / _PADDING_DISTANCE**2)
    padding_df = rows.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), outlier_vector, weight
    )
    return rows.select(LABEL, VECTOR_COL, F.lit(1.0).alias("weight")).union(padding_df)


def _get_num_features(rows: DataFrame) -> int:
    return rows.schema[VECTOR_COL].metadata.get("ml_attr", {}).get("num_attrs") or len(
        rows.first()[VECTOR_COL]
    )


def _with_feature_vector(rows: DataFrame) -> DataFrame:
    return (
        rows
        if VECTOR_COL in rows.columns
        else rows.withColumn(VECTOR_COL, array_to_vector(F.col("features")))
    )
