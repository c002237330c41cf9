"""Streaming deduplication whose cost scales with the micro-batch rather than the full history.

Rows must be processed however late they arrive, which rules out a watermark. Without one, Spark's streaming
deduplication keeps every ID in executor state indefinitely. It also shuffles all duplicates of a row to one task.
Accepted IDs are therefore stored in a table partitioned by event date. Duplicates share the original's event date,
so each batch reads only the partitions for the dates it contains.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.runtime import materialize
from riskloom.sources.files import glob_paths
from riskloom.sources.tables import empty_table

MAX_BROADCAST_IDS = 1_000_000
IDS_PER_FILE = 5_000_000


def accept(
    batch_df: DataFrame,
    batch_id: int,
    folder: str,
    id_columns: Sequence[str],
    date_column: str,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> DataFrame:
    """Return the distinct rows whose IDs were not accepted by an earlier batch, and append their IDs to the store.

    Replaying a batch returns the same rows. Their IDs are appended again, which is harmless.
    """
    new_df = materialize(batch_df.distinct())
    counts_by_date = dict(
        new_df.groupBy(F.col(date_column).cast("string")).count().collect()
    )
    row_count = sum(counts_by_date.values())
    spark = batch_df.sparkSession
    if batch_id > 0:
        stored_ids_df = read_accepted_ids(
            spark, folder, counts_by_date, new_df.select(*id_columns).schema
        )
        seen_ids_df = stored_ids_df.filter(F.col("batch_id") < batch_id).select(
            *id_columns
        )
        if row_count <= max_broadcast_ids:
            seen_ids_df = seen_ids_df.join(
                F.broadcast(new_df.select(*id_columns)), list(id_columns), "left_semi"
            )
        new_df = materialize(new_df.join(seen_ids_df, list(id_columns), "left_anti"))

    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / IDS_PER_FILE)
    )
    ids_df = new_df.select(
        *id_columns,
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.col(date_column).alias("day"),
    )
    num_salts = math.ceil(max(counts_by_date.values(), default=1) / IDS_PER_FILE)
    repartitioned_df = ids_df.repartition(
        num_partitions, "day", F.pmod(F.xxhash64(*id_columns), F.lit(num_salts))
    )
    repartitioned_df.write.parquet(
        f"{folder}/accepted", mode="append", partitionBy="day"
    )
    return new_df


def read_accepted_ids(
    spark: SparkSession, folder: str, dates: Collection[str], id_schema: StructType
) -> DataFrame:
    """Read the stored IDs for the given event dates, each with the ``batch_id`` that accepted it."""
    schema = StructType(list(id_schema)).add("batch_id", "long")
    paths = (
        glob_paths(spark, f"{folder}/accepted/day={{{','.join(dates)}}}")
        if dates
        else []
    )
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )
