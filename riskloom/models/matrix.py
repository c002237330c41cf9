"""Training data preparation: filter to usable rows, split, and encode without leakage from the test set."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.numbers import is_binary, is_finite
from riskloom.models.encoding import (
    VECTOR_COL,
    Encoding,
    stored_vector_values,
    with_dense_features,
)
from riskloom.models.learners import Learner, Model, predict
from riskloom.models.split import TEST_SIZE, StratifiedSplit, is_usable
from riskloom.operators.drift import compute_scaled_moments
from riskloom.operators.features import find_leaking_columns
from riskloom.operators.gates import (
    QualityCheck,
    evaluate_checks,
    expect_all_rows,
    expect_equal,
)
from riskloom.runtime import materialize
from riskloom.sources.datasets import LABEL, Dataset

# Training makes hundreds of passes, so partitions must be large enough to amortise task startup overhead.
# Tables that would fill only a few maximum-size partitions use smaller ones to retain some parallelism.
MIN_PARTITION_ROWS = 20_000
MAX_PARTITION_ROWS = 250_000
SMALL_TABLE_PARTITIONS = 8


@dataclass(frozen=True)
class FeatureMatrix:
    """``rows`` holds the row id, ``split_name``, ``fold_no``, the label, and the features as both vector and array."""

    rows: DataFrame
    split: StratifiedSplit
    encoding: Encoding

    @classmethod
    def prepare(
        cls, df: DataFrame, dataset: Dataset, test_size: float = TEST_SIZE
    ) -> FeatureMatrix:
        """Fit the split and the encoding without materializing or repartitioning the rows."""
        usable_df = df.filter(is_usable(dataset))
        split = StratifiedSplit.fit(usable_df, dataset.row_id, test_size)
        encoding = Encoding.fit(
            split.assign(usable_df)
            .filter(F.col("split_name") == "train")
            .select(*dataset.features)
        )
        encoded_df = encoding.encode(split.assign(usable_df), dataset.row_id)
        return cls(
            encoded_df.select(
                dataset.row_id, "split_name", "fold_no", LABEL, VECTOR_COL, "features"
            ),
            split,
            encoding,
        )

    def laid_out(self) -> FeatureMatrix:
        """Return a copy materialized in a deterministic order, for tree ensembles and jobs that fit many models.

        Ensembles sample by row position, so rows are partitioned and sorted by id, and the partition count depends only
        on the row count. The same table then yields the same samples regardless of cluster or file order.
        """
        sorted_df = (
            self.rows.drop("features")
            .repartition(self.partitions, self.row_id)
            .sortWithinPartitions(self.row_id)
        )
        return replace(self, rows=with_dense_features(materialize(sorted_df)))

    @property
    def partitions(self) -> int:
        row_count = self.split.train_rows + self.split.test_rows
        min_partitions = min(
            math.ceil(row_count / MIN_PARTITION_ROWS), SMALL_TABLE_PARTITIONS
        )
        return max(math.ceil(row_count / MAX_PARTITION_ROWS), min_partitions)

    @property
    def row_id(self) -> str:
        return self.split.row_id

    def held_out(self, fold: int | None = None) -> DataFrame:
        """Return the rows of the given fold, or the test set if ``fold`` is None."""
        return self.rows.filter(F.col("fold_no").eqNullSafe(fold))

    def fit(self, learner: Learner, holdout_fold: int | None = None) -> Model:
        """Fit the learner on the training set, optionally holding out one fold."""
        train_df = self.rows.filter(
            F.col("fold_no").isNotNull() & ~F.col("fold_no").eqNullSafe(holdout_fold)
        )
        class_sizes = self.split.class_sizes(holdout_fold)
        require_both_classes(class_sizes)
        return learner.fit(train_df, class_sizes)

    def predictions(self, model: Model) -> DataFrame:
        """Return the id, ``split_name``, label and ``estimated_pd`` of every row."""
        return predict(model, self.rows).select(
            self.row_id, "split_name", LABEL, "estimated_pd"
        )

    def feature_names(self) -> DataFrame:
        return self.encoding.feature_names()

    def scaling_check(self) -> DataFrame:
        """Return each scaled feature's mean and standard deviation in the training and test sets."""
        scaled_cols = {
            name: stored_vector_values()[position]
            for position, name in enumerate(self.encoding.scales)
        }
        return compute_scaled_moments(self.rows, scaled_cols, "split_name")

    def gates(self) -> DataFrame:
        """Run the pre-training quality checks: row counts, binary labels, vector size, finite values and leakage."""
        checks = {
            "train_rows_kept": expect_equal(
                F.count_if(F.col("split_name") == "train"), self.split.train_rows
            ),
            "test_rows_kept": expect_equal(
                F.count_if(F.col("split_name") == "test"), self.split.test_rows
            ),
            "target_binary": expect_all_rows(is_binary(F.col(LABEL))),
            **build_vector_checks(self.encoding),
        }
        return evaluate_checks(self.rows, checks)


def build_vector_checks(encoding: Encoding) -> dict[str, QualityCheck]:
    """Build quality checks for encoded rows. Fitting rejects leaking features, but a loaded encoding may have them."""
    return {
        "equal_width": expect_all_rows(
            F.coalesce(F.unwrap_udt(VECTOR_COL)["size"], F.size(stored_vector_values()))
            == encoding.width
        ),
        "all_finite": expect_all_rows(F.forall(stored_vector_values(), is_finite)),
        "no_leakage": QualityCheck(
            len(find_leaking_columns([*encoding.scales, *encoding.code_counts]))
        ),
    }


def require_both_classes(class_sizes: Mapping[int, int]) -> None:
    for label in (0, 1):
        if not class_sizes.get(label):
            raise InputError(
                f"absent class: no usable training row has {LABEL} = {label}"
            )
