"""Cluster runtime helpers: shared scratch storage, reliable checkpoints and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import InputError

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 12


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise InputError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for this run under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark)}/riskloom/{job_name}-{uuid.uuid4().hex}"
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so it is computed once and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def materialized(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` for the duration of a ``with`` block, deleting the checkpoint on exit."""
    checkpointed_df = materialize(frame)
    spark = frame.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(
        checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    try:
        yield checkpointed_df
    finally:
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions in a thread pool and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
