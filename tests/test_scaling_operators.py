"""Tests that operators that distribute skewed groups across tasks match naive single-task implementations."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators.asof import as_of_join
from riskloom.operators.quantiles import with_quartiles
from riskloom.operators.records import get_latest_records
from riskloom.operators.running import running_totals
from riskloom.operators.skew import HotKeys, find_hot_keys, salted_left_join
from tests.support import create_df, collect_by_key, records

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_skewed_keys(count, seed=0):
    rng = random.Random(seed)
    return [rng.choice([1, 1, None, rng.randrange(2, 200)]) for _ in range(count)]


def test_running_totals_accumulate_across_partitions(spark):
    rows = [(key, seq, seq % 7 - 2) for seq, key in enumerate(make_skewed_keys(600))]
    actual = collect_by_key(
        running_totals(
            create_df(spark, "k int, t int, n long", rows), ["k"], [F.desc("t")], ["n"]
        ),
        "t",
    )
    assert len(actual) == len(rows)
    for key, seq, _ in rows:
        group = [(t, n) for k, t, n in rows if k == key]
        assert actual[seq]["running_n"] == sum(n for t, n in group if t >= seq)
        assert actual[seq]["total_n"] == sum(n for _, n in group)


def test_running_totals_small_group_path_matches_partitioned_path(spark):
    df = create_df(
        spark,
        "k int, t int, n long",
        [(key, t, t % 7 - 2) for t, key in enumerate(make_skewed_keys(600))],
    )
    partitioned_df, small_group_df = (
        running_totals(df, ["k"], [F.desc("t")], ["n"], small)
        for small in (False, True)
    )
    assert small_group_df.dtypes == partitioned_df.dtypes
    assert collect_by_key(small_group_df, "t") == collect_by_key(partitioned_df, "t")


def test_running_totals_distribute_single_group_across_partitions(spark):
    df = spark.range(5000).withColumns({"k": F.lit("only"), "n": F.lit(1)})
    ranked = records(
        running_totals(df, ["k"], ["id"], ["n"]).withColumn(
            "task", F.spark_partition_id()
        )
    )
    assert all(row["running_n"] == row["id"] + 1 for row in ranked)
    assert max(Counter(row["task"] for row in ranked).values()) < 1500


def test_salted_join_distributes_hot_keys_and_preserves_rows(spark):
    rows = list(enumerate(make_skewed_keys(2000)))
    labels = {key: f"label {key}" for key in range(1, 100)}
    lookup_df = create_df(
        spark, "k int, label string", [*labels.items(), (None, "matches nothing")]
    )
    joined_df = salted_left_join(
        create_df(spark, "id long, k long", rows), lookup_df, ["k"], "id"
    )
    actual = collect_by_key(joined_df.withColumn("task", F.spark_partition_id()), "id")
    assert {row_id: row["label"] for row_id, row in actual.items()} == {
        row_id: labels.get(key) for row_id, key in rows
    }
    for hot_key in (1, None):
        assert len({row["task"] for row in actual.values() if row["k"] == hot_key}) == 5


@pytest.mark.parametrize("hot_keys", [3, 1_500])
def test_salt_factor_is_computed_per_hot_key(spark, hot_keys):
    sizes = {0: 500, **dict.fromkeys(range(1, hot_keys), 11), -1: 10}
    df = create_df(
        spark, "k int", [(key,) for key, size in sizes.items() for _ in range(size)]
    )
    salt_factors_df = find_hot_keys(df, "k").with_spread(df.distinct(), "k")
    assert dict(salt_factors_df.collect()) == {
        key: -(-size // 10) for key, size in sizes.items()
    }


def test_finds_hot_keys_in_preaggregated_counts(spark):
    sizes_df = create_df(
        spark, "k int, size long", [(1, 10), (2, 35), (None, 6), (None, 6)]
    )
    hot_keys = find_hot_keys(sizes_df, "k", weight=F.col("size"))
    assert dict(hot_keys.with_spread(sizes_df.select("k"), "k").collect()) == {
        1: 1,
        2: 4,
        None: 2,
    }


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not find_hot_keys(spark.range(1000), "id")


def test_as_of_join_matches_latest_fact_at_or_before_event(spark):
    rng = random.Random(3)
    events = [
        (event_id, key, rng.randrange(40))
        for event_id, key in enumerate(make_skewed_keys(400, 1))
    ]
    facts = [
        (n, key, rng.randrange(5, 40), rng.choice([None, n]))
        for n, key in enumerate(make_skewed_keys(400, 2))
    ]
    joined_df = as_of_join(
        create_df(spark, "event long, k int, happened int", events),
        create_df(spark, "fact long, k int, known int, detail int", facts),
        "k",
        "happened",
        "known",
        tiebreak="fact",
    )
    expected = {}
    for event_id, key, event_ts in events:
        candidates = [
            (fact_ts, n, detail)
            for n, k, fact_ts, detail in facts
            if k and k == key and fact_ts <= event_ts
        ]
        expected[event_id] = max(candidates, default=(None, None, None))[1:]
    assert {
        event_id: (row["fact"], row["detail"])
        for event_id, row in collect_by_key(joined_df, "event").items()
    } == expected


@pytest.mark.parametrize("spread_hot_groups", [True, False])
def test_quartiles_are_exact_with_and_without_skew_handling(spark, spread_hot_groups):
    rng = random.Random(4)
    rows = [
        (row_id, key, float(rng.randrange(60)))
        for row_id, key in enumerate(make_skewed_keys(900))
    ]
    df = create_df(spark, "id long, k int, value double", rows)
    actual = collect_by_key(
        with_quartiles(
            df, ["k"], find_hot_keys(df, "k") if spread_hot_groups else HotKeys()
        ),
        "id",
    )
    for row_id, key, _ in rows:
        group = [value for _, k, value in rows if k == key]
        row = actual[row_id]
        assert row["value_count"] == len(group)
        assert [row["q25"], row["median_value"], row["q75"]] == list(
            np.quantile(group, [0.25, 0.5, 0.75])
        )


def test_get_latest_records_preserves_nulls(spark):
    df = create_df(
        spark,
        "k int, revision int, note string",
        [(1, 2, None), (1, 1, "old"), (1, 2, None), (2, 1, "only")],
    )
    assert sorted(get_latest_records(df, "k", ["revision"]).collect()) == [
        (1, 2, None),
        (2, 1, "only"),
    ]
