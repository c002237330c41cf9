"""Tables partitioned by batch ID. Writes are idempotent: rewriting a batch overwrites its partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.sources.files import exists
from riskloom.sources.tables import empty_table, write_table


def write_batch(
    frame: DataFrame, path: str, batch_id: int, partition_by: str | None = None
) -> DataFrame:
    """Write ``frame`` as one batch partition of the table at ``path``, and return the written data."""
    return write_table(frame, path, f"batch_id={batch_id}", partition_by)


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all batches, including the ``batch_id`` partition column."""
    if exists(spark, path):
        batches_df = spark.read.schema(schema).parquet(path)
        if "batch_id" in batches_df.columns:
            return batches_df
    return empty_table(spark, schema).withColumn("batch_id", F.lit(0))


def read_batch(
    spark: SparkSession, path: str, batch_id: int, schema: StructType | str
) -> DataFrame:
    """Read a single batch without listing the other partitions."""
    partition_path = f"{path}/batch_id={batch_id}"
    return (
        spark.read.schema(schema).parquet(partition_path)
        if exists(spark, partition_path)
        else empty_table(spark, schema)
    )
