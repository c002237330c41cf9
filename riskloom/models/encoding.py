"""Standardisation and one-hot encoding, fitted on training rows only.

Categories are never dropped or grouped, and the number of rare ones may grow with the table. The vocabulary is
therefore a DataFrame, wide rows use sparse vectors, and query plans have one expression per feature, not per category.
"""

from __future__ import annotations

import hashlib
import json
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.functions.logic import all_of
from riskloom.functions.numbers import is_finite
from riskloom.functions.vectors import one_hot, sparse_vector
from riskloom.operators.features import require_no_leakage
from riskloom.operators.reshape import explode_records
from riskloom.operators.running import running_totals
from riskloom.operators.skew import salted_left_join
from riskloom.runtime import materialize
from riskloom.sources.datasets import LABEL
from riskloom.sources.files import read_document, write_document
from riskloom.sources.tables import write_table

VECTOR_COL = "feature_vector"
PREPROCESSING = "preprocessing"
VOCABULARY = "vocabulary"

# These thresholds only select the position lookup strategy: inline literals, a broadcast join, or a salted join.
MAX_INLINE_CODES = 500
MAX_BROADCAST_CODES = 500_000

_CODE_SCHEMA = "feature string, code string, position int, share double"


@dataclass(frozen=True)
class FeatureScale:
    """Mean and population standard deviation (1 if constant). Spark's ``StandardScaler`` uses the sample deviation."""

    mean: float
    deviation: float


class CategoryCode(NamedTuple):
    """A category's index in the feature vector and its relative frequency in the training data."""

    feature: str
    code: str
    position: int
    share: float


def fit_scales(numeric_df: DataFrame) -> dict[str, FeatureScale]:
    return dict(Encoding.fit(numeric_df).scales)


def scale_features(scales: Mapping[str, FeatureScale]) -> dict[str, Column]:
    return {
        name: (F.col(name) - scale.mean) / scale.deviation
        for name, scale in scales.items()
    }


def stored_vector_values() -> Column:
    """Return the vector's stored values: all scaled features, then the indicators (only the active ones if sparse)."""
    return F.unwrap_udt(VECTOR_COL)["values"]


def with_dense_features(df: DataFrame) -> DataFrame:
    """Add the vector as a dense ``features`` array, which is only computed if the column is read."""
    return df.withColumn("features", vector_to_array(F.col(VECTOR_COL)))


@dataclass(frozen=True)
class Encoding:
    """A fitted encoder, holding the scale of each numerical feature and the cardinality of each categorical one.

    The vector holds the scaled numerical features, then one indicator per category in code point order. ``codes`` is
    the full vocabulary table; a small vocabulary is also kept inline in ``listed`` to avoid joins.
    """

    scales: Mapping[str, FeatureScale]
    code_counts: Mapping[str, int]
    listed: Sequence[CategoryCode] | None
    codes: DataFrame = field(compare=False)

    @classmethod
    def fit(
        cls, features: DataFrame, max_inline_codes: int = MAX_INLINE_CODES
    ) -> Encoding:
        """Fit on rows with no missing numerical values. String columns are categorical, and null is not a category.

        All model inputs pass through here, so this is where ids, labels and identity signals are rejected.
        """
        return cls._learn(features, features.columns, max_inline_codes)[0]

    @classmethod
    def fit_with_classes(
        cls, df: DataFrame, features: Sequence[str]
    ) -> tuple[Encoding, dict[int, int]]:
        """Like ``fit``, but also count the rows per class in the same pass."""
        labelled_df = df.select(*features, F.col(LABEL).cast("string"))
        encoding, summary_rows = cls._learn(labelled_df, features, MAX_INLINE_CODES)
        return encoding, {
            int(row.code): row.rows for row in summary_rows if row.feature == LABEL
        }

    @classmethod
    def _learn(
        cls, df: DataFrame, features: Sequence[str], max_inline_codes: int
    ) -> tuple[Encoding, list[Row]]:
        require_no_leakage(features)
        categorical = [
            name
            for name, data_type in df.dtypes
            if data_type == "string" and name in features
        ]
        numerical = [name for name in features if name not in categorical]
        summary_df = _summarise_columns(df)
        summary_rows, is_code = summary_df.limit(max_inline_codes + 1).collect(), F.col(
            "feature"
        ).isin(categorical)
        can_inline = len(summary_rows) <= max_inline_codes
        if not can_inline:
            summary_df = materialize(summary_df)
            summary_rows = summary_df.filter(~is_code).collect()
        if not summary_rows:
            raise InputError("there are no usable training rows")
        feature_stats = {row.feature: row for row in summary_rows}
        scales = {
            name: FeatureScale(feature_stats[name].mean, feature_stats[name].deviation)
            for name in numerical
        }
        total_rows = feature_stats[""].rows

        if can_inline:
            code_list = _build_code_list(
                summary_rows, categorical, len(scales), total_rows
            )
            codes, counts = _create_code_table(df.sparkSession, code_list), Counter(
                code.feature for code in code_list
            )
        else:
            code_list, codes = None, _index_codes(
                summary_df.filter(is_code), categorical, len(scales), total_rows
            )
            counts = dict(codes.groupBy("feature").count().collect())
        return (
            cls(
                scales,
                {name: counts.get(name, 0) for name in categorical},
                code_list,
                codes,
            ),
            summary_rows,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Encoding:
        document = read_document(spark, f"{folder}/{PREPROCESSING}")
        scales = {
            name: FeatureScale(float(s["mean"]), float(s["deviation"]))
            for name, s in document["scales"].items()
        }
        if document["listed"] is None:
            vocabulary_df = spark.read.schema(_CODE_SCHEMA).parquet(
                f"{folder}/{VOCABULARY}"
            )
            return cls(scales, document["code_counts"], None, vocabulary_df)
        code_list = [CategoryCode(*code) for code in document["listed"]]
        return cls(
            scales,
            document["code_counts"],
            code_list,
            _create_code_table(spark, code_list),
        )

    def save(self, folder: str) -> None:
        """Write the ``preprocessing`` document, plus a ``vocabulary`` table if it is too large to inline."""
        write_document(
            self.codes.sparkSession, f"{folder}/{PREPROCESSING}", self._document()
        )
        if self.listed is None:
            write_table(materialize(self.codes), folder, VOCABULARY)

    def fingerprint(self) -> str:
        """Return a hash that changes whenever a scale, category code or position changes."""
        codes_hash = (
            None
            if self.listed is not None
            else self.codes.agg(F.bit_xor(F.xxhash64(*CategoryCode._fields))).first()[0]
        )
        return hashlib.sha256(
            json.dumps([self._document(), codes_hash]).encode()
        ).hexdigest()

    @property
    def width(self) -> int:
        return len(self.scales) + sum(self.code_counts.values())

    def feature_names(self) -> DataFrame:
        """Return each vector ``position`` with its ``feature``: the column name, suffixed with the code if categorical."""
        numerical = [
            CategoryCode(name, None, position, 0.0)
            for position, name in enumerate(self.scales)
        ]
        names_df = _create_code_table(
            self.codes.sparkSession, [*numerical, *(self.listed or ())]
        )
        names_df = names_df if self.listed is not None else names_df.union(self.codes)
        return names_df.select(
            "position", F.concat_ws("_", "feature", "code").alias("feature")
        )

    def training_means(self) -> np.ndarray:
        """Return the mean training feature vector, which is the same size as a linear model of this width."""
        means = np.zeros(self.width)
        frequencies = self.codes.select("position", "share").toArrow()
        means[frequencies["position"].to_numpy()] = frequencies["share"].to_numpy()
        return means

    def is_complete(self) -> Column:
        return all_of(
            [
                *(is_finite(F.col(name)) for name in self.scales),
                *map(F.isnotnull, self.code_counts),
            ]
        )

    def with_positions(
        self, df: DataFrame, id_col: str, max_broadcast: int = MAX_BROADCAST_CODES
    ) -> DataFrame:
        """Add ``code_positions``: one vector index per categorical feature, null for categories unseen in training."""
        indexed_df = df
        positions = []
        offset = len(self.scales)
        for name, cardinality in self.code_counts.items():
            if self.listed is not None:
                positions.append(
                    F.when(self._place(name) > 0, self._place(name) + (offset - 1))
                )
                offset += cardinality
                continue
            # Join on a fixed-width hash so that broadcast size depends on the number of codes, not their length.
            feature_codes_df = self.codes.filter(F.col("feature") == name)
            lookup_df = feature_codes_df.select(
                _digest("code"), F.col("position").alias(f"_{name}")
            )
            keyed_df = indexed_df.select("*", _digest(name))
            if cardinality <= max_broadcast:
                indexed_df = keyed_df.join(
                    F.broadcast(lookup_df), "_digest", "left"
                ).drop("_digest")
            else:
                indexed_df = salted_left_join(
                    materialize(keyed_df), lookup_df, ["_digest"], id_col
                ).drop("_digest")
            positions.append(F.col(f"_{name}"))
        return indexed_df.select(
            *df.columns, F.array(*positions).cast("array<int>").alias("code_positions")
        )

    def encode(self, df: DataFrame, id_col: str) -> DataFrame:
        """Add ``feature_vector`` and its array form, ``features``. Missing numerical values are imputed with the mean."""
        # ``transform`` also keeps Spark's codegen from fusing all features into a method too large for the JVM to compile.
        scaled_values = F.array(*scale_features(self.scales).values()).cast(
            "array<double>"
        )
        imputed_values = F.transform(
            scaled_values, lambda value: F.coalesce(value, F.lit(0.0))
        )
        if self.listed is not None:
            indicators = [
                one_hot(self._place(name), cardinality)
                for name, cardinality in self.code_counts.items()
            ]
            source_df = df
            vector = array_to_vector(F.concat(imputed_values, *indicators))
        else:
            active_positions = F.array_compact("code_positions")
            positions = F.concat(
                F.lit(list(range(len(self.scales)))).cast("array<int>"),
                active_positions,
            )
            values = F.concat(
                imputed_values, F.array_repeat(F.lit(1.0), F.size(active_positions))
            )
            source_df = self.with_positions(df, id_col)
            vector = sparse_vector(self.width, positions, values)
        size_metadata = {"ml_attr": {"num_attrs": self.width}}
        return with_dense_features(
            source_df.select(
                *df.columns, vector.alias(VECTOR_COL, metadata=size_metadata)
            )
        )

    def _place(self, feature: str) -> Column:
        """Return the 1-based index of a row's category in the feature's inline vocabulary, or 0 if absent."""
        vocabulary = F.lit(
            [code.code for code in self.listed if code.feature == feature]
        ).cast("array<string>")
        return F.coalesce(
            F.array_position(vocabulary, F.col(feature)).cast("int"), F.lit(0)
        )

    def _document(self) -> dict[str, Any]:
        scales = {name: asdict(scale) for name, scale in self.scales.items()}
        return {
            "scales": scales,
            "code_counts": self.code_counts,
            "listed": self.listed,
        }


def _summarise_columns(df: DataFrame) -> DataFrame:
    """Compute statistics per string category, per non-string column, and for the whole table (empty feature name)."""
    records = [{"feature": "", "code": F.lit(None).cast("string"), "number": 0.0}]
    for name, data_type in df.dtypes:
        code, number = (
            (F.col(name), None)
            if data_type == "string"
            else (None, F.col(name).cast("double"))
        )
        records.append({"feature": name, "code": code, "number": number})
    stddev = F.when(
        F.max("number") > F.min("number"), F.stddev_pop("number")
    ).otherwise(1.0)
    return (
        df.select(explode_records(records))
        .dropna("all", subset=["code", "number"])
        .groupBy("feature", "code")
        .agg(
            F.count("*").alias("rows"),
            F.avg("number").alias("mean"),
            stddev.alias("deviation"),
        )
    )


def _build_code_list(
    counts: Iterable[Row], features: Sequence[str], offset: int, total_rows: int
) -> list[CategoryCode]:
    ordered = sorted(
        (features.index(row.feature), row.code, row.rows)
        for row in counts
        if row.feature in features
    )
    return [
        CategoryCode(features[i], code, pos, count / total_rows)
        for pos, (i, code, count) in enumerate(ordered, offset)
    ]


def _index_codes(
    counts_df: DataFrame, features: Sequence[str], offset: int, total_rows: int
) -> DataFrame:
    increments_df = counts_df.withColumns({"everything": F.lit(0), "one": F.lit(1)})
    order_by = [
        F.array_position(F.lit(list(features)).cast("array<string>"), F.col("feature")),
        "code",
    ]
    position = (F.col("running_one") + offset - 1).cast("int").alias("position")
    indexed_df = running_totals(increments_df, ["everything"], order_by, ["one"])
    return materialize(
        indexed_df.select(
            "feature", "code", position, (F.col("rows") / total_rows).alias("share")
        )
    )


def _create_code_table(spark: SparkSession, codes: Iterable[CategoryCode]) -> DataFrame:
    schema = pa.schema(
        zip(CategoryCode._fields, (pa.string(), pa.string(), pa.int32(), pa.float64()))
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([code._asdict() for code in codes], schema)
    )


def _digest(column: str) -> Column:
    return F.unhex(F.sha2(column, 256)).alias("_digest")
