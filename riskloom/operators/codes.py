"""Lookup of valid categorical feature codes and their human-readable labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.logic import translate
from riskloom.operators.skew import salted_left_join
from riskloom.runtime import materialize

MAX_INLINED_CODES = 1_000


def label_column(feature: str) -> str:
    return f"{feature}_label"


class CodeLookup:
    """A lookup table with ``feature``, ``code`` and ``code_label`` columns.

    A small table is collected once and inlined into the query plan to avoid a join. A large one is joined.
    """

    def __init__(self, codes: DataFrame, max_inlined: int = MAX_INLINED_CODES) -> None:
        self._codes = codes
        entries = codes.limit(max_inlined + 1).collect()
        self._entries = entries if len(entries) <= max_inlined else None

    def with_labels(
        self, df: DataFrame, features: Sequence[str], id_col: str
    ) -> DataFrame:
        """Add ``<feature>_label``, which is null unless the value exactly matches a code defined for that feature."""
        if self._entries is None:
            return self._joined(df, features, id_col)
        labels = {}
        for feature in features:
            code_to_label = {
                entry.code: entry.code_label
                for entry in self._entries
                if entry.feature == feature
            }
            labels[label_column(feature)] = translate(
                F.col(feature), code_to_label
            ).cast("string")
        return df.withColumns(labels)

    def _joined(self, df: DataFrame, features: Sequence[str], id_col: str) -> DataFrame:
        for feature in features:
            codes = self._codes.filter(F.col("feature") == feature)
            labels = codes.select(
                F.col("code").alias(feature),
                F.col("code_label").alias(label_column(feature)),
            )
            df = salted_left_join(materialize(df), labels, [feature], id_col)
        return df
