"""Binary classification metrics at a decision threshold.

Like all evaluation operators, these take *scores*: one row per scored loan with a valid ``estimated_pd`` and a
``defaulted`` label of 0 or 1. Metrics are grouped by the ``by`` columns, which default to the model name.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import percent, ratio_or_zero
from riskloom.functions.policy import DEFAULT_THRESHOLD
from riskloom.operators.reshape import explode_records
from riskloom.sources.datasets import LABEL

BY_MODEL = ("model_name",)
SWEEP_THRESHOLDS_PCT = (20, 30, 40, 50, 60, 70)


@dataclass(frozen=True)
class ConfusionMatrix:
    """A confusion matrix with loan default as the positive class. Metrics with a zero denominator evaluate to 0."""

    tn: Column
    fp: Column
    fn: Column
    tp: Column

    @classmethod
    def at(
        cls,
        threshold: float,
        repaid: Column | None = None,
        defaulted: Column | None = None,
    ) -> ConfusionMatrix:
        """Build the cell aggregates from per-loan scores, or from pre-aggregated ``repaid`` and ``defaulted`` counts."""
        if repaid is None or defaulted is None:
            repaid, defaulted = 1 - F.col(LABEL), F.col(LABEL)
        predicted_positive = (F.col("estimated_pd") >= threshold).cast("int")
        predicted_negative = 1 - predicted_positive
        return cls(
            tn=F.sum(repaid * predicted_negative),
            fp=F.sum(repaid * predicted_positive),
            fn=F.sum(defaulted * predicted_negative),
            tp=F.sum(defaulted * predicted_positive),
        )

    @classmethod
    def named(cls, suffix: str = "") -> ConfusionMatrix:
        """Build a matrix that references the columns produced by ``cells``."""
        return cls(*[F.col(cell + suffix) for cell in ("tn", "fp", "fn", "tp")])

    def cells(self, suffix: str = "") -> list[Column]:
        return [value.alias(cell + suffix) for cell, value in vars(self).items()]

    @property
    def mirrored(self) -> ConfusionMatrix:
        """The same matrix with repayment as the positive class."""
        return ConfusionMatrix(tn=self.tp, fp=self.fn, fn=self.fp, tp=self.tn)

    @property
    def total(self) -> Column:
        return self.tn + self.fp + self.fn + self.tp

    @property
    def predicted(self) -> Column:
        return self.tp + self.fp

    @property
    def actual(self) -> Column:
        return self.tp + self.fn

    @property
    def accuracy(self) -> Column:
        return ratio_or_zero(self.tp + self.tn, self.total)

    @property
    def scores(self) -> dict[str, Column]:
        return {
            "precision_score": ratio_or_zero(self.tp, self.predicted),
            "recall_score": ratio_or_zero(self.tp, self.actual),
            "f1_score": ratio_or_zero(2 * self.tp, self.predicted + self.actual),
        }


def confusion_metrics(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall, F1, and error, false negative and false positive rates."""
    matrix = ConfusionMatrix.named()
    return (
        scores.groupBy(*by)
        .agg(F.count("*").alias("loan_count"), *ConfusionMatrix.at(threshold).cells())
        .withColumns(
            {
                "accuracy": matrix.accuracy,
                **matrix.scores,
                "error_rate_pct": percent(matrix.fp + matrix.fn, matrix.total),
                "missed_default_pct": percent(matrix.fn, matrix.actual),
                "false_alarm_pct": percent(matrix.fp, matrix.mirrored.actual),
            }
        )
    )


def classification_report(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return five rows per group: one per class, accuracy, macro average and support-weighted average."""
    positive = ConfusionMatrix.named()
    negative = positive.mirrored
    class_metrics = {
        name: (score, positive.scores[name]) for name, score in negative.scores.items()
    }
    macro_avg = {name: (a + b) / 2 for name, (a, b) in class_metrics.items()}
    weighted_avg = {
        name: (a * negative.actual + b * positive.actual) / positive.total
        for name, (a, b) in class_metrics.items()
    }
    report_rows = {
        "non_default": (negative.scores, negative.actual),
        "default": (positive.scores, positive.actual),
        "accuracy": (
            {**dict.fromkeys(class_metrics), "f1_score": positive.accuracy},
            positive.total,
        ),
        "macro_avg": (macro_avg, positive.total),
        "weighted_avg": (weighted_avg, positive.total),
    }
    report = explode_records(
        {"report_line": name, **metrics, "support_count": support}
        for name, (metrics, support) in report_rows.items()
    )
    return (
        scores.groupBy(*by)
        .agg(*ConfusionMatrix.at(threshold).cells())
        .select(*by, report)
    )


def threshold_sweep(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    thresholds_pct: Sequence[int] = SWEEP_THRESHOLDS_PCT,
) -> DataFrame:
    """Compute precision, recall, F1 and approval rate at each threshold in one pass, without exploding the input."""
    cells = [
        cell
        for pct in thresholds_pct
        for cell in ConfusionMatrix.at(pct / 100).cells(f"_{pct}")
    ]
    matrices = explode_records(
        {"threshold_pct": pct, **vars(ConfusionMatrix.named(f"_{pct}"))}
        for pct in thresholds_pct
    )
    matrix = ConfusionMatrix.named()
    rejection_pct = percent(matrix.predicted, matrix.total)
    return (
        scores.groupBy(*by)
        .agg(*cells)
        .select(*by, matrices)
        .select(
            *by,
            "threshold_pct",
            matrix.predicted.alias("predicted_defaults"),
            *[score.alias(name) for name, score in matrix.scores.items()],
            (100 - rejection_pct).alias("approval_pct"),
            rejection_pct.alias("rejection_pct"),
        )
    )
