"""Data quality checks for modelling tables: schema, missing values, duplicates and invalid values."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.logic import count_true
from riskloom.functions.numbers import is_binary, is_finite, percent
from riskloom.operators.gates import (
    QualityCheck,
    expect_at_least_one,
    evaluate_checks,
    expect_equal,
)
from riskloom.operators.reshape import explode_records, literal_table, with_all_keys
from riskloom.sources.datasets import LABEL, Dataset
from riskloom.sources.schemas import TABLE_SCHEMAS

# Conditions that identify invalid values in the lending table.
VALIDITY_RULES = (
    ("age", "<", 0),
    ("age", ">", 120),
    ("monthly_income", "<", 0),
    ("loan_amount", "<", 0),
    ("loan_term_months", "<=", 0),
    ("existing_emi", "<", 0),
    ("credit_score", "<", 0),
    ("credit_utilization_pct", "<", 0),
    ("late_payment_count", "<", 0),
    ("previous_defaults", "<", 0),
    ("employment_years", "<", 0),
    ("average_bank_balance", "<", 0),
    ("monthly_expenses", "<", 0),
    ("debt_to_income_ratio", "<", 0),
)

# Maximum rounding error for a ratio stored to two decimal places, plus a margin for floating-point error.
STORED_RATIO_TOLERANCE = 0.0051

_COMPARISONS = {
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}
_FLOATING = ("float", "double")
# Types whose values are equal if and only if their string representations are equal.
_LOSSLESS_STRING_CAST_TYPES = ("string", "tinyint", "smallint", "int", "bigint")


class DuplicateCount(NamedTuple):
    """The number of duplicate ``rows`` in a table, and the names and types of the columns ``compared``."""

    rows: int
    compared: Mapping[str, str]


def schema_review(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Compare stored and declared schemas, listing each column's types, role and status (ok, retyped, missing, undeclared)."""
    actual_types = dict(raw_df.dtypes)
    expected_types = TABLE_SCHEMAS[dataset.name]

    def classify_column(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in expected_types:
            return "undeclared"
        return "ok" if actual_types[name] == expected_types[name] else "retyped"

    report_rows = [
        {
            "column_name": name,
            "stored_type": actual_types.get(name),
            "declared_type": expected_types.get(name),
            "column_role": dataset.roles.get(name),
            "finding": classify_column(name),
        }
        for name in {**expected_types, **actual_types}
    ]
    return literal_table(raw_df.sparkSession, report_rows)


def column_examples(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each column's position, type, role and minimum value as a string, along with the table's row count."""
    min_values = rows.agg(
        F.count("*").alias("_rows"),
        *[F.min(name).cast("string").alias(name) for name in rows.columns],
    )
    return min_values.select(
        explode_records(
            {
                "position": position,
                "column_name": name,
                "data_type": data_type,
                "column_role": dataset.roles[name],
                "row_count": F.col("_rows"),
                "example": F.col(name),
            }
            for position, (name, data_type) in enumerate(rows.dtypes, start=1)
        )
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and distinct value, cast to string. NaN and infinite values are counted as null."""
    dtypes = dict(rows.dtypes)

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        value = (
            F.when(is_finite(F.col(name)), F.col(name) + 0)
            if dtypes[name] in _FLOATING
            else F.col(name)
        )
        return value.cast("string").alias(name)

    return (
        rows.select(*map(cast_to_string, columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("row_count"))
    )


def column_census(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each column: row count, missing count and percentage, and exact count of distinct non-missing values."""
    profile = (
        value_counts(rows, columns)
        .groupBy("column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("row_count"))).alias(
                "missing_count"
            ),
            F.count("value").alias("distinct_count"),
        )
    )
    return with_all_keys(
        profile,
        "column_name",
        columns,
        ["row_count", "missing_count", "distinct_count"],
    ).select(
        "column_name",
        "row_count",
        "missing_count",
        percent(F.col("missing_count"), F.col("row_count")).alias("missing_pct"),
        "distinct_count",
    )


def first_and_last_rows(rows: DataFrame, row_id: str, count: int = 5) -> DataFrame:
    """Return the first and last ``count`` rows by ``row_id``, labelled ``head`` or ``tail`` in ``table_end``."""
    head = (
        rows.orderBy(F.asc(row_id))
        .limit(count)
        .select(F.lit("head").alias("table_end"), "*")
    )
    tail = (
        rows.orderBy(F.desc(row_id))
        .limit(count)
        .select(F.lit("tail").alias("table_end"), "*")
    )
    return head.unionByName(tail)


def count_duplicates(
    df: DataFrame, cached_duplicates: DuplicateCount | None = None
) -> DuplicateCount:
    """Count duplicate rows, excluding first occurrences and treating nulls as equal.

    This shuffles every distinct row, so ``cached_duplicates``, an earlier result for the same table, is reused if it
    compared the same columns.
    """
    if cached_duplicates is not None and cached_duplicates.compared == dict(df.dtypes):
        return cached_duplicates
    return DuplicateCount(
        _deduplicate_with_counts(df).agg(F.sum(F.col("copies") - 1)).first()[0] or 0,
        dict(df.dtypes),
    )


def compute_table_metrics(
    rows: DataFrame, dataset: Dataset, cached_duplicates: DuplicateCount | None = None
) -> DataFrame:
    """Return ten ``metric``/``value`` rows covering table shape, class counts, null or NaN cells and duplicate rows."""
    content = rows.select(*dataset.content)
    repaid_count = _count_rows_where(F.col(LABEL) == 0)
    default_count = _count_rows_where(F.col(LABEL) == 1)
    metrics = {
        "records": _count_rows_where(F.lit(True)),
        "columns": len(dataset.content),
        "predictive_features": len(dataset.features),
        "numerical_features": len(dataset.numerical),
        "categorical_features": len(dataset.categorical),
        "non_default_count": repaid_count,
        "default_count": default_count,
        "default_rate_pct": percent(default_count, repaid_count + default_count),
        "missing_values": _count_missing_cells(content),
        "duplicate_rows": count_duplicates(content, cached_duplicates).rows,
    }
    metrics_df = content.agg(
        *[F.lit(value).cast("double").alias(name) for name, value in metrics.items()]
    )
    return metrics_df.unpivot([], list(metrics), "metric", "value")


def run_table_checks(
    raw_df: DataFrame,
    dataset: Dataset,
    positive_checks: Mapping[str, str],
    cached_duplicates: DuplicateCount | None = None,
) -> DataFrame:
    """Run pre-modelling quality checks. ``positive_checks`` maps check names to columns that must be strictly positive.

    The table is validated as stored, so a missing or extra column is reported in the results instead of failing the job.
    """
    content = raw_df.drop(dataset.row_id)
    feature_types = [
        data_type
        for name, data_type in content.dtypes
        if name not in (*dataset.other_ids, LABEL)
    ]

    def to_double_or_null(name: str) -> Column:
        return (
            F.col(name).try_cast("double")
            if name in content.columns
            else F.lit(None).cast("double")
        )

    label = to_double_or_null(LABEL)
    checks = {
        "has_rows": expect_at_least_one(_count_rows_where(F.lit(True))),
        "has_numerical": expect_at_least_one(
            len(feature_types) - feature_types.count("string")
        ),
        "has_categorical": expect_at_least_one(feature_types.count("string")),
        "column_count": expect_equal(len(content.columns), len(dataset.content)),
        "both_classes": expect_equal(
            count_true([F.bool_or(label == 0), F.bool_or(label == 1)]), 2
        ),
        "no_missing": QualityCheck(_count_missing_cells(content)),
        "no_duplicates": QualityCheck(
            count_duplicates(content, cached_duplicates).rows
        ),
        "target_binary": QualityCheck(_count_rows_where(~is_binary(label))),
        **{
            check: QualityCheck(
                _count_rows_where(
                    to_double_or_null(name).isNull() | (to_double_or_null(name) <= 0)
                )
            )
            for check, name in positive_checks.items()
        },
    }
    return evaluate_checks(content, checks)


def count_rule_violations(
    rows: DataFrame, rules: Sequence[tuple[str, str, float]] = VALIDITY_RULES
) -> DataFrame:
    """Count the rows that match each rule's violation condition. Null and NaN values are not violations."""
    counts = rows.agg(
        *[
            F.count_if(~F.isnan(name) & _COMPARISONS[op](F.col(name), threshold)).alias(
                f"rule_{index}"
            )
            for index, (name, op, threshold) in enumerate(rules)
        ]
    )
    report = explode_records(
        {
            "column_name": name,
            "rule_text": f"{op} {threshold}",
            "violations": F.col(f"rule_{index}"),
        }
        for index, (name, op, threshold) in enumerate(rules)
    )
    return counts.select(report).withColumn("passed", F.col("violations") == 0)


def find_duplicate_keys(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return keys that occur more than once, distinguishing exact duplicates from conflicting records."""
    return (
        rows.groupBy(*[name for name in rows.columns if name != row_id])
        .agg(F.count("*").alias("copies"), F.min(row_id).alias("first_id"))
        .groupBy(key)
        .agg(
            F.sum("copies").alias("row_count"),
            F.min("first_id").alias(f"first_{row_id}"),
            F.count("*").alias("distinct_records"),
            (F.sum("copies") - F.count("*")).alias("duplicate_rows"),
            (F.count("*") > 1).alias("is_conflicting"),
        )
        .filter(F.col("row_count") > 1)
    )


def summarise_duplicates(duplicate_keys: DataFrame) -> DataFrame:
    """Aggregate ``find_duplicate_keys`` output into one row. Duplicate row and key counts exclude first occurrences."""
    return duplicate_keys.agg(
        F.coalesce(F.sum("duplicate_rows"), F.lit(0)).alias("repeated_rows"),
        F.coalesce(F.sum(F.col("row_count") - 1), F.lit(0)).alias("repeated_ids"),
        F.count_if("is_conflicting").alias("conflicting_ids"),
    )


def check_stored_ratio(
    rows: DataFrame,
    ratio: str,
    numerator: str,
    denominator: str,
    tolerance: float = STORED_RATIO_TOLERANCE,
) -> DataFrame:
    """Reconcile a stored ratio against ``numerator / denominator`` and return a one-row summary."""
    is_checkable = (
        (F.col(denominator) > 0) & (F.col(numerator) >= 0) & is_finite(F.col(ratio))
    )
    abs_error = F.when(
        is_checkable, F.abs(F.col(ratio) - F.try_divide(numerator, denominator))
    )
    return rows.select(abs_error.alias("gap")).agg(
        F.count("*").alias("row_count"),
        F.count("gap").alias("checked_count"),
        F.count_if(F.col("gap").isNull()).alias("unchecked_count"),
        F.count_if(F.col("gap") > tolerance).alias("mismatch_count"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and record the number of occurrences in ``copies``.

    Spark pads every column of a shuffled row, which dominates the size of short strings and small integers. These
    columns are serialized into one comma-separated grouping key instead, escaped so that distinct rows never collide.
    """

    def serialize_column(name: str, data_type: str) -> Column:
        text = F.col(name).cast("string")
        if data_type == "string":
            for special_char in ("\\", ","):
                text = F.replace(text, F.lit(special_char), F.lit("\\" + special_char))
        return F.coalesce(text, F.lit("\\N"))

    row_key = F.concat_ws(
        ",",
        *[
            serialize_column(name, data_type)
            for name, data_type in df.dtypes
            if data_type in _LOSSLESS_STRING_CAST_TYPES
        ],
    )
    other_cols = [
        name
        for name, data_type in df.dtypes
        if data_type not in _LOSSLESS_STRING_CAST_TYPES
    ]
    return df.groupBy(row_key.alias("_line"), *other_cols).agg(
        F.count("*").alias("copies")
    )


def _count_rows_where(condition: Column) -> Column:
    return F.count_if(condition)


def _count_missing_cells(df: DataFrame) -> Column:
    missing_flags = [
        F.isnull(name) | F.isnan(name) if data_type in _FLOATING else F.isnull(name)
        for name, data_type in df.dtypes
    ]
    return F.coalesce(F.sum(count_true(missing_flags)), F.lit(0))
