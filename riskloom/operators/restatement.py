"""Select a calibration method per model by out-of-time validation, and restate the loan portfolio with it."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.logic import translate
from riskloom.functions.numbers import is_binary, sigmoid
from riskloom.operators import recalibration
from riskloom.operators.portfolio import loss_at_default
from riskloom.operators.skew import salted_left_join
from riskloom.runtime import run_concurrently, materialize
from riskloom.sources.datasets import LABEL

# Listed in order of preference for breaking ties.
CALIBRATION_METHODS = ("none", "platt", "isotonic", "beta")
TIE_TOLERANCE = 1e-9

_SCORE_KEYS = ("model_name", "estimated_pd")
_TOTAL_COLUMNS = (
    "fit_defaults",
    "fit_repaid",
    "test_defaults",
    "test_repaid",
    "loss_at_default",
)


@dataclass(frozen=True)
class RecalibrationResult:
    """Fitted calibrations and their evaluation.

    ``mapped`` holds every distinct score with its probability under each method. ``comparison`` holds the metrics for
    each model and method, and flags the selected method.
    """

    curves: DataFrame
    isotonic: DataFrame
    mapped: DataFrame
    comparison: DataFrame

    @classmethod
    def fit(
        cls, loans: DataFrame, fit_before: datetime, test_before: datetime
    ) -> RecalibrationResult:
        """Fit on labelled loans scored before ``fit_before`` and evaluate on the rest scored before ``test_before``."""
        is_train = is_binary(F.col(LABEL)) & (F.col("scored_at") < fit_before)
        is_test = ~is_train & (F.col("scored_at") < test_before)
        fitters = (
            recalibration.platt_scaling,
            recalibration.beta_calibration,
            recalibration.isotonic_mapping,
        )
        platt, beta, isotonic = run_concurrently(
            loans.sparkSession,
            [partial(fit, loans.filter(is_train)) for fit in fitters],
        )
        platt_params = platt.select(
            "model_name", F.struct("slope", "intercept").alias("platt")
        )
        beta_params = beta.select(
            "model_name", F.struct("coef_a", "coef_b", "intercept").alias("beta")
        )
        curves = materialize(platt_params.join(beta_params, "model_name"))
        isotonic = materialize(isotonic)

        counts = [
            F.count_if(in_split & (F.col(LABEL) == label))
            for in_split in (is_train, is_test)
            for label in (1, 0)
        ]
        totals = [
            total.alias(name)
            for name, total in zip(_TOTAL_COLUMNS, [*counts, F.sum(loss_at_default())])
        ]
        scores = materialize(loans.groupBy(*_SCORE_KEYS).agg(*totals))
        pd = F.col("estimated_pd")
        x, y = recalibration.beta_terms(pd)
        interpolated = materialize(recalibration.with_interpolated_pd(scores, isotonic))
        mapped = salted_left_join(
            interpolated, curves, ["model_name"], "estimated_pd"
        ).select(
            *_SCORE_KEYS,
            *_TOTAL_COLUMNS,
            pd.alias("none"),
            sigmoid(
                F.col("platt.slope") * recalibration.log_odds(pd)
                + F.col("platt.intercept")
            ).alias("platt"),
            F.col("calibrated_pd").alias("isotonic"),
            sigmoid(
                F.col("beta.coef_a") * x
                + F.col("beta.coef_b") * y
                + F.col("beta.intercept")
            ).alias("beta"),
        )
        mapped = materialize(mapped)
        return cls(curves, isotonic, mapped, materialize(_compare_methods(mapped)))

    def selected_curves(self) -> DataFrame:
        """Return each model's selected ``method`` and its parameters, if any."""
        selected = self._selected().join(self.curves, "model_name", "left")
        return selected.withColumns(
            {
                name: F.when(F.col("method") == name, F.col(name))
                for name in ("platt", "beta")
            }
        )

    def selected_points(self) -> DataFrame:
        """Return the fitted scores of the models whose selected method is isotonic."""
        with_method = salted_left_join(
            self.isotonic, self._selected(), ["model_name"], "point_no"
        )
        return with_method.filter(F.col("method") == "isotonic").select(
            *_SCORE_KEYS, "calibrated_pd"
        )

    def restate(self, loans: DataFrame) -> DataFrame:
        """Return each loan's PD under its model's selected method, and its expected loss where it can be computed."""
        calibrated_pd = translate(
            F.col("method"), {name: F.col(name) for name in CALIBRATION_METHODS}
        ).alias("calibrated_pd")
        with_method = salted_left_join(
            self.mapped, self._selected(), ["model_name"], "estimated_pd"
        )
        pd_lookup = with_method.select(*_SCORE_KEYS, "method", calibrated_pd)
        expected_loss = (F.col("calibrated_pd") * loss_at_default()).alias(
            "expected_loss"
        )
        return salted_left_join(loans, pd_lookup, _SCORE_KEYS, "loan_id").select(
            "loan_id", *_SCORE_KEYS, "method", "calibrated_pd", expected_loss
        )

    def _selected(self) -> DataFrame:
        return self.comparison.filter("is_selected").select("model_name", "method")


def _compare_methods(mapped: DataFrame) -> DataFrame:
    p, brier = F.col("p"), F.col("test_brier")
    has_both_classes = (F.sum("fit_defaults") > 0) & (F.sum("fit_repaid") > 0)
    is_defined = (F.col("method") == "none") | (has_both_classes & (F.count(p) > 0))
    squared_error_sum = F.sum(
        F.col("test_defaults") * (1 - p) * (1 - p) + F.col("test_repaid") * p * p
    )
    test_count = F.sum(F.col("test_defaults") + F.col("test_repaid"))
    expected_loss = F.coalesce(F.sum(p * F.col("loss_at_default")), F.lit(0.0))
    metrics = (
        mapped.unpivot(
            ["model_name", *_TOTAL_COLUMNS], list(CALIBRATION_METHODS), "method", "p"
        )
        .groupBy("model_name", "method")
        .agg(
            F.sum(F.col("fit_defaults") + F.col("fit_repaid")).alias("fit_loans"),
            test_count.alias("test_loans"),
            F.when(is_defined, F.try_divide(squared_error_sum, test_count)).alias(
                "test_brier"
            ),
            F.when(is_defined, expected_loss).alias("total_expected_loss"),
        )
    )
    model_window = Window.partitionBy("model_name")
    preference = F.array_position(F.lit(list(CALIBRATION_METHODS)), F.col("method"))
    candidates = metrics.withColumn(
        "is_best", brier <= F.min(brier).over(model_window) + TIE_TOLERANCE
    )
    rank = F.row_number().over(
        model_window.orderBy(F.desc_nulls_last("is_best"), preference)
    )
    return candidates.withColumn("is_selected", rank == 1).drop("is_best")
