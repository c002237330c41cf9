"""Preprocessing for incomplete data that keeps every row: impute, drop redundant features, then scale and encode."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.logic import count_true
from riskloom.functions.numbers import finite_or_null, is_finite
from riskloom.models.encoding import Encoding
from riskloom.operators.associations import REDUNDANT_CORRELATION, correlations
from riskloom.operators.distributions import compute_exact_quantiles
from riskloom.sources.files import read_document, write_document


@dataclass(frozen=True)
class Imputation:
    """The fill value for each numerical feature, the features dropped as redundant, and the encoding of the rest."""

    fills: Mapping[str, float]
    dropped: Sequence[str]
    encoding: Encoding

    @classmethod
    def fit(
        cls, features: DataFrame, max_correlation: float = REDUNDANT_CORRELATION
    ) -> Imputation:
        """Use the exact median as the fill value (0 if undefined), and keep the first of two highly correlated features."""
        numerical = [
            name for name, data_type in features.dtypes if data_type != "string"
        ]
        medians = compute_exact_quantiles(features, numerical, [0.5])
        fill_values = {name: medians.get(name, [0.0])[0] for name in numerical}
        imputed_df = _fill_missing(features, fill_values)
        corr_rows = (
            correlations(imputed_df, list(combinations(numerical, 2))).collect()
            if len(numerical) > 1
            else []
        )
        correlated = {
            (row.column_a, row.column_b)
            for row in corr_rows
            if abs(row.correlation or 0) > max_correlation
        }
        dropped: list[str] = []
        for name in numerical:
            if any(
                (earlier, name) in correlated and earlier not in dropped
                for earlier in numerical
            ):
                dropped.append(name)
        return cls(fill_values, dropped, Encoding.fit(imputed_df.drop(*dropped)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Imputation:
        return cls(
            **read_document(spark, f"{folder}/imputation"),
            encoding=Encoding.load(spark, folder),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        write_document(
            spark,
            f"{folder}/imputation",
            {"fills": self.fills, "dropped": self.dropped},
        )
        self.encoding.save(folder)

    def encode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Impute missing values, count them in ``imputed_count``, and add the feature vector."""
        counted_df = df.withColumn(
            "imputed_count", count_true(~is_finite(F.col(name)) for name in self.fills)
        )
        return self.encoding.encode(_fill_missing(counted_df, self.fills), id_col)


def _fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    imputed_cols = {
        name: F.coalesce(finite_or_null(F.col(name)), F.lit(value))
        for name, value in fill_values.items()
    }
    return df.withColumns(imputed_cols)
