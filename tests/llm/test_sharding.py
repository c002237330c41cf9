"""Tests that shards have exact sizes and that the shuffle is uniform and reproducible."""

import math
import zlib
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm import queries, sharding
from riskloom.llm.queries import shard_assignment
from riskloom.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import to_indexed_pandas, records


def assert_balanced_shards(sharded_df, num_shards):
    assert sorted(zip(sharded_df.slot, sharded_df.shard)) == [
        divmod(i, num_shards) for i in range(len(sharded_df))
    ]


def test_communication_matrix_distribution_matches_uniform_permutation():
    partition_sizes = [3, 1, 2]
    shard_sizes = [2, 2, 2]
    num_samples = 6_000
    margin_factor = math.prod(
        map(math.factorial, partition_sizes + shard_sizes)
    ) / math.factorial(sum(partition_sizes))
    observed = Counter(
        tuple(sample_communication_matrix(partition_sizes, shard_sizes, seed).ravel())
        for seed in range(num_samples)
    )
    expected = {
        cells: num_samples * margin_factor / math.prod(map(math.factorial, cells))
        for cells in observed
    }
    assert sum(expected.values()) == pytest.approx(num_samples)
    assert all(
        abs(count - expected[cells]) < 4 * math.sqrt(expected[cells])
        for cells, count in observed.items()
    )


def test_communication_matrix_has_exact_margins_and_expected_std_at_scale():
    matrix = sample_communication_matrix([10**8] * 300, [10**10] * 3, seed=1)
    assert set(matrix.sum(axis=1)) == {10**8} and set(matrix.sum(axis=0)) == {10**10}
    assert matrix.std() == pytest.approx(math.sqrt(10**8 * 2 / 9), rel=0.1)


def test_shard_assignment_is_uncorrelated_with_ids_and_deterministic_per_seed(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "PARTITION_ROWS", 50)
    df = spark.range(20_003)
    sharded_df = to_indexed_pandas(shuffle_into_shards(df, 7, "id"), "id")
    assert_balanced_shards(sharded_df, 7)
    assert sharded_df.reset_index().corr().id.drop("id").abs().max() < 0.03
    assert (sharded_df.shard.diff() == 0).mean() == pytest.approx(1 / 7, abs=0.01)
    assert to_indexed_pandas(
        shuffle_into_shards(df.repartition(3), 7, "id"), "id"
    ).equals(sharded_df)
    reseeded_df = to_indexed_pandas(shuffle_into_shards(df, 7, "id", seed=1), "id")
    assert (reseeded_df.shard == sharded_df.shard).mean() == pytest.approx(
        1 / 7, abs=0.01
    )


@pytest.mark.parametrize("shards", [1, 4, 40])
def test_sharding_preserves_edge_case_and_duplicate_rows(spark, shards):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "a", "a", "b"],
            [*range(len(EDGE_CASE_TEXTS)), 50, 50, None],
        )
    )
    sharded_df = shuffle_into_shards(docs_df, shards)
    assert_balanced_shards(sharded_df.toPandas(), shards)
    actual, expected = (
        sorted(records(df.drop("shard", "slot")), key=repr)
        for df in (sharded_df, docs_df)
    )
    assert actual == expected


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert shuffle_into_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(InputError):
        shuffle_into_shards(documents(spark, []), 0)


def test_shard_files_are_sorted_by_slot(spark, out):
    write_shards(shuffle_into_shards(spark.range(50), 2, "id"), out, file_rows=10)
    slots = [
        slot
        for chunk in range(3)
        for slot in pd.read_parquet(f"{out}/shard=1/chunk={chunk}").slot
    ]
    assert slots == list(range(25))


def test_sizes_and_checksums_are_computed_after_sharding(spark, tiny_dir, monkeypatch):
    def shuffle_and_append_marker(df, shards):
        return shuffle_into_shards(df, shards).withColumn(
            "text", F.concat("text", F.lit("!"))
        )

    monkeypatch.setattr(queries, "shuffle_into_shards", shuffle_and_append_marker)
    sharded_df = to_indexed_pandas(shard_assignment(spark, tiny_dir), "doc_id")
    texts = (
        pd.read_parquet(f"{tiny_dir}/documents.parquet").sort_values("doc_id").text
        + "!"
    ).str.encode("utf-8")
    assert list(zip(sharded_df["size"], sharded_df.text_crc32)) == [
        (len(text) + 16, zlib.crc32(text)) for text in texts
    ]


def test_query_output_and_physical_plan_on_sample_data(spark, small_dir, capsys):
    result_df = shard_assignment(spark, small_dir)
    sharded_df = to_indexed_pandas(result_df, "doc_id")
    texts = (
        pd.read_parquet(f"{small_dir}/documents.parquet")
        .sort_values("doc_id")
        .text.str.encode("utf-8")
    )
    assert_balanced_shards(sharded_df, 40)
    assert list(sharded_df["size"]) == [len(text) + 16 for text in texts]
    assert list(sharded_df.text_crc32) == list(map(zlib.crc32, texts))
    assert set(sharded_df.law) == {"rows"} and sharded_df.grown_shard.isna().all()
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [
        operator
        for operator in ("Python", "Arrow", "SinglePartition", "Cartesian")
        if operator in plan
    ]
