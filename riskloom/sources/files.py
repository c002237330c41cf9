"""Helpers for paths and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from riskloom.runtime import resolve_output_folder


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a Hadoop glob pattern."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in matches or ()]


def exists(spark: SparkSession, path: str) -> bool:
    return bool(glob_paths(spark, path))


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new scratch path in the shared folder, deleted on success but kept on failure so the run can resume."""
    folder = resolve_output_folder(spark, None, purpose)
    yield folder
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_document(spark: SparkSession, folder: str, document: dict[str, Any]) -> None:
    """Write a JSON document as a single-row text dataset, so the write uses Spark's commit protocol."""
    document_df = spark.range(1, numPartitions=1).select(F.lit(json.dumps(document)))
    document_df.write.mode("overwrite").text(folder)


def read_document(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read a document saved by ``write_document``; raises ``ValueError`` unless it is exactly one JSON object."""
    rows = spark.read.text(folder, wholetext=True).take(2)
    document = json.loads(rows[0].value) if len(rows) == 1 else None
    if not isinstance(document, dict):
        raise ValueError("expected exactly one JSON object")
    return document
