"""Maintain the current applications table by upserting batches of new, revised and duplicate applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.merging import VersionedTable
from riskloom.sources.schemas import TABLE_SCHEMAS, get_schema_ddl

# Partition by ID range so that a batch of recent applications rewrites only a few partitions. Changing either
# constant moves rows between partitions and requires rebuilding existing tables.
IDS_PER_RANGE = 10_000_000
PARTITIONS = 1_024


def get_applications_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(
        spark, path, f"{get_schema_ddl('applications')}, first_received_at timestamp"
    )


def merge_delivery(table: VersionedTable, batch_df: DataFrame) -> None:
    """Upsert a batch, keeping each application's highest revision and earliest arrival time.

    Out-of-order and replayed batches give the same result.
    """
    partition_expr = F.pmod(
        F.expr(f"application_id div {IDS_PER_RANGE}"), F.lit(PARTITIONS)
    )
    table.merge(
        batch_df.withColumn("first_received_at", F.col("received_at")),
        partition_expr,
        _merge_revisions,
    )


def _merge_revisions(forms: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*TABLE_SCHEMAS["applications"]), "revision").alias(
        "current"
    )
    merged_df = forms.groupBy("application_id").agg(
        latest, F.min("first_received_at").alias("first_received_at")
    )
    return merged_df.select("current.*", "first_received_at")
