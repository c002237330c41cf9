"""Deduplication and latest-record selection.

Both operators reduce rows map-side before the shuffle, so a record with millions of duplicates or revisions does not
cause skew. The exception is ``partition_by``, which is only for columns without hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deduplicate(
    df: DataFrame, *columns: Column | str, partition_by: str | None = None
) -> DataFrame:
    """Select the given columns and drop duplicates. The columns must include the record ID.

    Duplicates are identical in every column, so only the columns the caller needs are compared and shuffled.

    With ``partition_by``, rows are repartitioned by that column, which must be selected and have no hot keys, and
    sorted by all selected columns. Duplicates are then adjacent, and downstream joins and windows reuse both the
    partitioning and the sort order.
    """
    if partition_by:
        partitioned = df.select(*columns).repartition(partition_by)
        row_number = F.row_number().over(
            Window.partitionBy(*partitioned.columns).orderBy(partition_by)
        )
        return (
            partitioned.withColumn("_copy_no", row_number)
            .filter(F.col("_copy_no") == 1)
            .drop("_copy_no")
        )
    return df.select(*columns).distinct()


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order_by``, which must have no ties within a key except for duplicates.

    Spark optimises the row-number filter into a partial group limit, so each task shuffles only one row per key.
    """
    latest_first = Window.partitionBy(key).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter(F.col("_age") == 1)
        .drop("_age")
    )


def current_forms(applications: DataFrame) -> DataFrame:
    """Return the latest revision of each application."""
    return get_latest_records(applications, "application_id", ["revision"])
