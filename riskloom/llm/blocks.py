"""Process a corpus in blocks of whole documents.

Some operators need a corpus-wide lookup for nearly every word or position. One row per lookup would be many times
larger than the text, so each block pre-aggregates its requests, sends one row of packed records to each key-space
partition (``part``), and is later cogrouped with the results. The text itself is shuffled once, and Spark reuses that
shuffle for every pass.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import numpy.typing as npt
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.llm.grouping import get_num_groups, get_shuffle_partitions
from riskloom.llm.words import to_binary_array, to_text_buffer, is_run_start

# Per-document overhead added to the text size, which bounds the number of documents in a block.
_DOCUMENT_BYTES = 64


@dataclass(frozen=True)
class Blocks:
    """Documents hash-partitioned into ``count`` blocks. The key space has the same number of partitions."""

    docs: DataFrame
    count: int

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int) -> Blocks:
        """Assign documents to blocks by hashing their id and text length.

        Duplicate texts are distributed like any other documents, and a retried task assigns the same blocks.
        """
        total_bytes = docs.agg(
            F.sum(F.octet_length("text").cast("long") + _DOCUMENT_BYTES)
        ).first()[0]
        num_blocks = get_num_groups(total_bytes or 0, block_bytes)
        doc_hash = F.xxhash64("doc_id", F.octet_length("text"))
        return cls(
            docs.withColumn("block", F.pmod(doc_hash, F.lit(num_blocks)).cast("int")),
            num_blocks,
        )

    def each(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the documents of each block."""
        return self._grouped(self.docs, "block").applyInArrow(
            lambda docs: func(_sort_documents(docs)), schema
        )

    def each_part(
        self, df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to the rows of each key-space partition, sorted by block."""
        return self._grouped(df, "part").applyInArrow(
            lambda rows: func(rows.sort_by("block")), schema
        )

    def each_with(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block's documents and its cogrouped rows from ``df``, sorted by partition."""
        cogrouped = self._grouped(self.docs, "block").cogroup(
            self._grouped(df, "block")
        )
        return cogrouped.applyInArrow(
            lambda docs, rows: func(_sort_documents(docs), rows.sort_by("part")), schema
        )

    def _grouped(self, df: DataFrame, key: str) -> GroupedData:
        num_partitions = min(self.count, get_shuffle_partitions(df))
        # Both sides of a cogroup derive from the documents, so Spark needs fresh column ids to disambiguate them.
        aliased_df = df.toDF(*df.columns)
        return aliased_df.repartitionById(num_partitions, key).groupBy(key)


def _sort_documents(docs: pa.Table) -> pa.Table:
    return docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_partitions`` equal-width ranges."""
    return (((hashes >> 32) * np.uint64(num_partitions)) >> 32).astype(np.int32)


def build_partition_index(
    docs: pa.Table, partition_ids: np.ndarray
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return the key columns and record offsets of a block's output rows. Records must be sorted by partition."""
    starts = np.flatnonzero(is_run_start(partition_ids))
    key_columns = {
        "block": np.full(len(starts), docs["block"][0].as_py(), np.int32),
        "part": partition_ids[starts],
    }
    return key_columns, np.append(starts, len(partition_ids))


def pack_records(records: np.ndarray, offsets: npt.ArrayLike) -> pa.Array:
    """Pack the records between each pair of consecutive offsets into one binary value."""
    return to_binary_array(records.tobytes(), np.asarray(offsets) * records.itemsize)


def unpack_records(
    column: pa.Array | pa.ChunkedArray, dtype: npt.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into records and offsets. The inverse of ``pack_records``."""
    data, offsets = to_text_buffer(column)
    return np.frombuffer(data, dtype), offsets // np.dtype(dtype).itemsize


def compress_column(column: pa.Array) -> pa.Array:
    """Entropy-code each value with zstd. The shuffle codec only compresses repeats, which are rare in sorted text."""
    return pa.array(
        map(zstandard.ZstdCompressor(level=3).compress, column.to_pylist()), pa.binary()
    )


def decompress_column(column: pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, column.to_pylist()),
        pa.large_binary(),
    )
