"""Read file streams and replay stored tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.files import scratch_folder
from riskloom.sources.schemas import get_schema_ddl
from riskloom.sources.tables import read_table, table_path

StartJob = Callable[[DataFrame], StreamingQuery]
# Backfills a streaming job from a table in a data directory, given the columns that the job reads.
Replay = Callable[[SparkSession, str, str, Sequence[str], StartJob], None]

DEFAULT_BATCH_COUNT = 3


def read_file_stream(
    spark: SparkSession, folder: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(get_schema_ddl(table))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(folder)


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` every ``interval``, or until all available data is processed if no interval is given.

    Progress is checkpointed to ``<folder>/checkpoint``. After a restart, the last batch may be replayed with the same
    batch ID, so ``process_batch`` must be idempotent.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.trigger(**trigger).start()


def split_into_batches(
    df: DataFrame, num_batches: int = DEFAULT_BATCH_COUNT
) -> Iterator[DataFrame]:
    """Split a DataFrame by ``received_at`` into ``num_batches`` batches of roughly equal size, in arrival order."""
    percentiles = [i / num_batches for i in range(1, num_batches + 1)]
    cutoffs = (
        df.agg(F.percentile_approx(F.unix_micros("received_at"), percentiles)).first()[
            0
        ]
        or [0] * num_batches
    )
    for cutoff in cutoffs[:-1]:
        in_batch = F.col("received_at") <= F.timestamp_micros(F.lit(cutoff))
        yield df.filter(in_batch)
        df = df.filter(~in_batch)
    yield df


def replay_in_order(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    start: StartJob,
) -> None:
    """Replay a table in arrival order, regardless of its file layout.

    Only ``columns`` are copied to a staging directory, which is separate from the job's output and deleted after the
    backfill. The job resumes only after each batch is fully written, so it never reads a partial batch.
    """
    with scratch_folder(spark, "feed") as staging_dir:
        for batch_df in split_into_batches(read_table(spark, data_dir, table)):
            batch_df.select(*columns).write.parquet(staging_dir, mode="append")
            # A glob path also lets the job finish a batch that an interrupted backfill left in another directory.
            start(
                read_file_stream(spark, f"{staging_dir}/*.parquet", table)
            ).awaitTermination()


def replay_in_place(
    spark: SparkSession,
    data_dir: str,
    table: str,
    columns: Sequence[str],
    start: StartJob,
) -> None:
    """Replay the files in a table's directory in micro-batches, oldest first, without copying them."""
    num_files = len(read_table(spark, data_dir, table).inputFiles())
    stream_df = read_file_stream(
        spark,
        table_path(data_dir, table),
        table,
        math.ceil(num_files / DEFAULT_BATCH_COUNT),
    )
    start(stream_df.select(*columns)).awaitTermination()
