"""Uniform random shuffle into shards of exact sizes, using only DataFrame operations.

Under a uniform random permutation, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution (Gustedt, 2003). This small communication matrix is sampled first, from the partition sizes
alone. Each partition then permutes its rows and splits them by its row of the matrix, the rows are exchanged, and each
shard permutes the rows it received. There is no global sort, and no task has to hold an entire shard.

Partitions and permutations depend on hashes of the key and the seed rather than on file layout or input order, so
tasks recomputed after an executor failure produce the same output.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm.grouping import get_num_groups, row_as_struct

PARTITION_ROWS = 1_000_000
MIN_PARTITIONS = 256
# Cap the matrix size because it is broadcast. Beyond this many cells, partitions grow in size instead of in number.
MATRIX_CELLS = 4_000_000


def shuffle_into_shards(
    rows: DataFrame, num_shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous 0-based ``slot`` within it, replacing any columns of those names.

    Shard sizes differ by at most one, so with fewer rows than shards the last shards are empty. Rows containing nulls
    are preserved. Rows with duplicate or null keys get distinct positions, in nondeterministic relative order.
    """
    if num_shards < 1:
        raise InputError("at least one shard is needed")
    total = rows.count()
    num_partitions = max(
        1,
        min(
            max(MIN_PARTITIONS, get_num_groups(total, PARTITION_ROWS)),
            MATRIX_CELLS // num_shards,
        ),
    )
    df = rows.select(
        row_as_struct(rows, "shard", "slot").alias("row"),
        F.xxhash64(F.lit(seed), key).alias("draw"),
    )
    df = df.withColumn("partition", F.pmod("draw", F.lit(num_partitions)).cast("int"))

    partition_sizes = dict(df.groupBy("partition").count().collect())
    shard_sizes = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    matrix = sample_communication_matrix(
        [partition_sizes.get(i, 0) for i in range(num_partitions)], shard_sizes, seed
    )

    ranked_df = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("partition").orderBy("draw")) - 1
    )
    sharded_df = _permute_shards(
        _cut(ranked_df, matrix),
        get_num_groups(total / num_shards, PARTITION_ROWS),
        seed,
    )
    return sharded_df.select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, folder: str, file_rows: int = 100_000) -> None:
    """Write one Parquet file per ``shard=<n>/chunk=<m>`` partition, sorted by slot. ``folder`` must not exist yet."""
    chunked_df = sharded_df.withColumn("chunk", F.expr(f"slot div {file_rows}"))
    sorted_df = chunked_df.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    sorted_df.write.partitionBy("shard", "chunk").parquet(folder)


def sample_communication_matrix(
    partition_sizes: Sequence[int], shard_sizes: Sequence[int], seed: int
) -> np.ndarray:
    """Sample how many rows each partition sends to each shard, distributed exactly as under a uniform permutation."""
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(partition_sizes), len(shard_sizes)), np.int64)
    capacities = list(shard_sizes)
    for partition, num_unsent in enumerate(partition_sizes):
        remaining_capacity = sum(capacities)
        for shard, capacity in enumerate(capacities):
            remaining_capacity -= capacity
            matrix[partition, shard] = num_sent = _sample_hypergeometric(
                rng, capacity, remaining_capacity, num_unsent
            )
            capacities[shard] -= num_sent
            num_unsent -= num_sent
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, good: int, bad: int, draws: int
) -> int:
    """Draw one value by inverse transform sampling. NumPy's sampler rejects populations of a billion or more."""
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    # Truncate the tails, where probabilities are too small to sample at double precision.
    mean = draws * good // (good + bad)
    max_deviation = 40 + 10 * math.isqrt(mean)
    low = max(low, mean - max_deviation)
    high = min(high, mean + max_deviation)
    successes = np.arange(low, high, dtype=float)
    log_ratios = np.log(
        (good - successes)
        * (draws - successes)
        / ((successes + 1) * (bad - draws + successes + 1))
    )
    log_mass = np.concatenate([[0.0], np.cumsum(log_ratios)])
    cumulative = np.cumsum(np.exp(log_mass - log_mass.max()))
    return low + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _cut(ranked_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Assign each row a shard by binary searching for its rank in its partition's cumulative row counts."""
    bounds = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<long>>"
    )
    bounds_df = ranked_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(bounds).alias("partition", "cuts")
    )
    df = ranked_df.join(F.broadcast(bounds_df), "partition").withColumn(
        "shard", F.lit(0)
    )
    shard = F.col("shard")
    for power in reversed(range(matrix.shape[1].bit_length())):
        is_past_bound = F.get("cuts", shard + (2**power - 1)) <= F.col("rank")
        df = df.withColumn(
            "shard", F.when(is_past_bound, shard + 2**power).otherwise(shard)
        )
    return df.drop("cuts")


def _permute_shards(sharded_df: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Permute each shard by hashing its rows into buckets, permuting each bucket and assigning consecutive slots."""
    df = sharded_df.withColumn("draw", F.xxhash64(F.lit(seed), "partition", "rank"))
    df = df.withColumn("pile", F.pmod("draw", F.lit(num_buckets)))
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("pile")) - F.col(
        "count"
    )
    offsets_df = (
        df.groupBy("shard", "pile")
        .count()
        .select("shard", "pile", offset.alias("first_slot"))
    )
    rank_in_bucket = (
        F.row_number().over(
            Window.partitionBy("shard", "pile").orderBy("draw", "partition", "rank")
        )
        - 1
    )
    return df.join(F.broadcast(offsets_df), ["shard", "pile"]).withColumn(
        "slot", F.col("first_slot") + rank_in_bucket
    )
