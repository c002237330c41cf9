"""Read source tables with their declared schemas and write job outputs."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.errors import InputError
from riskloom.runtime import run_concurrently
from riskloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), table)


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table without schema enforcement, for jobs that report on its actual schema."""
    return _read_parquet(spark, table_path(data_dir, table), table)


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet data with exactly the declared schema of ``table``, raising ``InputError`` on missing columns."""
    raw_df = _read_parquet(spark, path, table)
    if raw_df.dtypes == list(TABLE_SCHEMAS[table].items()):
        return raw_df
    require_columns(raw_df.columns, table, path)
    return (
        spark.read.schema(get_schema_ddl(table))
        .parquet(path)
        .select(*TABLE_SCHEMAS[table])
    )


def require_columns(actual_columns: list[str], table: str, path: str) -> None:
    missing_columns = [
        name for name in TABLE_SCHEMAS[table] if name not in actual_columns
    ]
    if missing_columns:
        raise InputError(f"missing columns in {path}: {', '.join(missing_columns)}")


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite ``<folder>/<name>`` with ``frame`` and return a DataFrame backed by the written files."""
    path = f"{folder}/{name}"
    frame.write.option("partitionOverwriteMode", "static").parquet(
        path, mode="overwrite", partitionBy=partition_by
    )
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    written_dfs = run_concurrently(
        spark, [partial(write_table, df, folder, name) for name, df in tables.items()]
    )
    return dict(zip(tables, written_dfs))


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        raise InputError(f"missing input: no {table} data at {path}") from error
