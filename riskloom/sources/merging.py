"""Crash-safe upserts into plain Parquet directories."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from riskloom.sources.files import glob_paths
from riskloom.sources.tables import empty_table

_PARTITION_PATH = re.compile(r"/version=(\d+)/part=([^/]+)$")
_COMMIT_PATH = re.compile(r"/version=(\d+)/_SUCCESS$")


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer, copy-on-write table stored as ``<path>/version=<n>/part=<p>``.

    A merge writes only the affected partitions to a new version, and readers load each partition from its latest
    committed version. Nothing is modified in place, so an interrupted merge leaves the table unchanged and is safe
    to retry.
    """

    spark: SparkSession
    path: str
    schema: str

    def versions(self) -> list[int]:
        markers = glob_paths(self.spark, f"{self.path}/version=*/_SUCCESS")
        return sorted(int(_COMMIT_PATH.search(marker)[1]) for marker in markers)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        partition_glob = "*" if partitions is None else f"{{{','.join(partitions)}}}"
        latest_paths = [paths[-1] for paths in self._history(partition_glob).values()]
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return (
            reader.parquet(*latest_paths)
            if latest_paths
            else empty_table(self.spark, self.schema)
        )

    def merge(
        self,
        updates_df: DataFrame,
        partition_expr: Column,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``merge_fn`` to the union of their rows and ``updates_df``.

        Each partition is a directory, so ``partition_expr`` must have bounded cardinality, such as months or fixed
        buckets. An already committed ``version`` is skipped, which makes replaying a micro-batch idempotent.
        """
        committed_versions = self.versions()
        if version in committed_versions:
            return
        affected_partitions = {
            name
            for (name,) in updates_df.select(partition_expr.cast("string"))
            .distinct()
            .collect()
        }
        merged_df = merge_fn(
            self.read(affected_partitions).unionByName(updates_df)
        ).withColumn("part", partition_expr)
        target_version = (
            max(committed_versions, default=-1) + 1 if version is None else version
        )
        (
            merged_df.hint("rebalance", "part")
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(
                f"{self.path}/version={target_version}",
                mode="overwrite",
                partitionBy="part",
            )
        )

    def superseded_folders(self) -> list[str]:
        """List superseded partition directories, which a retention job can delete once active readers finish."""
        return [path for paths in self._history().values() for path in paths[:-1]]

    def _history(self, partition_glob: str = "*") -> dict[str, list[str]]:
        """Return the committed directories of each matching partition, oldest first."""
        committed_versions = set(self.versions())
        matches = map(
            _PARTITION_PATH.search,
            glob_paths(self.spark, f"{self.path}/version=*/part={partition_glob}"),
        )
        history: dict[str, list[str]] = {}
        for match in sorted(matches, key=lambda match: int(match[1])):
            if int(match[1]) in committed_versions:
                history.setdefault(match[2], []).append(match.string)
        return history
