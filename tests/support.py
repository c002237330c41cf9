"""Shared test helpers for building small DataFrames, running SQL in DuckDB, and comparing results."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.models.encoding import Encoding
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl

NAN, INF = float("nan"), float("inf")

# Force small tables through the large-scale code paths: hot keys, multiple shuffle partitions,
# no automatic broadcast joins, and a non-UTC session time zone.
CLUSTER_LIKE_CONF = {
    HOT_KEY_ROWS_SETTING: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the timestamp at the given offset from 2025-01-01 00:00 UTC."""
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=days, seconds=seconds)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | Mapping[str, Any]]
) -> DataFrame:
    """Create a small DataFrame from tuples or mappings. Columns missing from a mapping are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[tuple | Mapping[str, Any]]
) -> DataFrame:
    return create_df(spark, get_schema_ddl(name), rows)


def records(df: DataFrame) -> list[dict[str, Any]]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *keys: str) -> dict[Any, dict[str, Any]]:
    """Collect rows into a dict indexed by the key columns, asserting that the key is unique."""
    rows = records(df)
    rows_by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{keys} is not unique"
    return rows_by_key


def to_indexed_pandas(df: DataFrame, *keys: str) -> pd.DataFrame:
    return df.toPandas().set_index(list(keys), verify_integrity=True).sort_index()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, Any]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def count_scanned_rows(spark: SparkSession) -> AbstractContextManager[Counter[str]]:
    """Count Parquet scan output rows per path within the block, including eagerly triggered jobs."""
    return _collect_metric_totals(
        spark, "Scan parquet", "number of output rows", r"paths\)\[(.*?)\]"
    )


def count_shuffled_rows(spark: SparkSession) -> AbstractContextManager[Counter[str]]:
    """Count shuffle records written per partitioning scheme within the block, including eagerly triggered jobs."""
    return _collect_metric_totals(
        spark, "Exchange", "shuffle records written", r"Exchange (\w+)"
    )


@contextmanager
def _collect_metric_totals(
    spark: SparkSession, step: str, metric_name: str, label: str
) -> Iterator[Counter[str]]:
    store = spark._jsparkSession.sharedState().statusStore()
    totals = Counter()
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id = get_last_execution_id()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield totals
    seen_accumulators = set()
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        values = {
            entry._1(): entry._2()
            for entry in as_java(store.executionMetrics(execution_id).toSeq())
        }
        for node in as_java(store.planGraph(execution_id).allNodes()):
            for metric in (
                as_java(node.metrics()) if node.name().startswith(step) else ()
            ):
                accumulator_id = metric.accumulatorId()
                if (
                    metric.name() == metric_name
                    and accumulator_id in values
                    and accumulator_id not in seen_accumulators
                ):
                    seen_accumulators.add(accumulator_id)
                    totals[re.search(label, node.desc())[1]] += int(
                        values[accumulator_id].replace(",", "")
                    )


def get_feature_names(encoding: Encoding) -> list[str]:
    return [
        row.feature for row in encoding.feature_names().orderBy("position").collect()
    ]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in an in-process DuckDB against the tables in ``folder``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing for floating-point summation error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]

    def sort_rows(arrow_table: pa.Table) -> list[dict[str, Any]]:
        return sorted(
            arrow_table.to_pylist(),
            key=lambda row: [(row[name] is None, row[name]) for name in sort_columns],
        )

    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        mismatches = {
            name: (value, expected_row[name])
            for name, value in actual_row.items()
            if not _values_match(value, expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
