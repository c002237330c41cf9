"""Reshaping helpers for reports: unpivoting, small literal tables, filling in missing groups and ranking."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column with one row per record. Each record maps column names to columns or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))


def literal_table(
    spark: SparkSession, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from a small list of records. Using Arrow keeps Python workers out of the query plan."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))


def with_all_keys(
    summary: DataFrame, key: str, expected_keys: Sequence[Any], zero: Sequence[str] = ()
) -> DataFrame:
    """Add missing keys to a summary with at most one row per expected key, filling null ``zero`` columns with 0."""
    keys_df = literal_table(
        summary.sparkSession, [{key: value} for value in expected_keys]
    )
    return keys_df.join(F.broadcast(summary), key, "left").fillna(0, list(zero))


def with_rank(
    summary: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number to a summary with one row per feature or model. Use ``running`` to rank large data."""
    return summary.withColumn(
        name, F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )


def with_optimiser_barrier(value: Column) -> Column:
    """Wrap ``value`` in a single-row generator to prevent the optimiser from inlining it.

    Predicate pushdown inlines a regular column's expression into every downstream filter that references it.
    Generator output is never inlined, so an expensive expression is evaluated only once per row.
    """
    return F.explode(F.array(value))
