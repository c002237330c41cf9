"""Tests for source mixing: weighted targets, exponentially tilted sampling rates and rounding to copy counts."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm.mixing import apply_mix, cyclic_weights, fixed_weights, plan_mix
from riskloom.llm.queries import source_mix
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import create_df, collect_by_key, records, settings


def reference_mixture_targets(sizes, weights):
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            3 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weights[source] for source in sizes if source not in capped
        )
        targets = {
            source: (
                3 * sizes[source]
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        over_cap = {source for source in sizes if targets[source] > 3 * sizes[source]}
        if not over_cap:
            return targets
        capped |= over_cap


def assert_balanced(plan_df):
    groups = dict(list(plan_df.fillna({"source": "\U0010ffff"}).groupby("source")))
    sizes = {source: source_df["size"].sum() for source, source_df in groups.items()}
    targets = reference_mixture_targets(
        sizes, {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    )
    assert (
        plan_df.taken == plan_df.copies * plan_df["size"]
    ).all() and plan_df.copies.between(0, 3).all()
    assert (plan_df.copies - plan_df.rate).abs().max() < 1
    for source, source_df in groups.items():
        assert set(source_df.source_size) == {sizes[source]}
        np.testing.assert_allclose(source_df.target, targets[source], rtol=1e-12)
        assert source_df.rate @ source_df["size"] == pytest.approx(
            targets[source], rel=2e-6
        )
        assert (
            abs(source_df.taken.sum() - targets[source]) <= source_df["size"].max() / 2
        )
        unclipped_df = source_df[(source_df.rate > 1e-200) & (source_df.rate < 3)]
        assert (
            unclipped_df.empty
            or np.ptp(np.log(unclipped_df.rate) / unclipped_df["size"]) < 1e-9
        )


def test_plan_handles_skew_capped_sources_and_code_point_order(spark):
    rng = random.Random(0)
    counts = {
        "Z": 900,
        "a": 3,
        "b": 125,
        "": 40,
        "\N{FULLWIDTH TILDE}": 100,
        "\N{GRINNING FACE}": 300,
        None: 60,
    }
    rows = [
        (source, int(rng.lognormvariate(4, 1)))
        for source, count in counts.items()
        for _ in range(count)
    ]
    docs_df = create_df(
        spark,
        "doc_id long, source string, n long",
        [(n, *row) for n, row in enumerate([*rows, ("c", None)])],
    )
    plan_df = (
        plan_mix(docs_df, cyclic_weights([1, 2, 3]), size=F.col("n"))
        .toPandas()
        .sort_values("doc_id")
    )
    assert_balanced(plan_df)
    with settings(spark, NO_BROADCAST_SETTINGS):
        repartitioned_plan_df = plan_mix(
            docs_df.repartition(3), cyclic_weights([1, 2, 3]), size=F.col("n")
        ).toPandas()
    assert list(repartitioned_plan_df.sort_values("doc_id").taken) == list(
        plan_df.taken
    )


def test_applies_fixed_weights_with_reduced_budget(spark):
    rows = [
        (doc_id, "four words of text", ["news", "spam", None][doc_id % 3])
        for doc_id in range(300)
    ]
    docs_df = create_df(spark, "doc_id long, text string, source string", rows)
    mixed_df = apply_mix(
        docs_df,
        plan_mix(docs_df, fixed_weights({"news": 4, None: 1, "absent": 5}), budget=0.5),
    )
    assert Counter(row["source"] for row in records(mixed_df)) == {
        "news": 120,
        None: 30,
    }


def test_handles_edge_case_texts_duplicate_rows_and_conflicting_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 9),
        generate_text(1, 9),
        generate_text(2, 9),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), 50, 50, None])
    )
    plan_df = plan_mix(docs_df, cyclic_weights([1]))
    assert sorted(row["size"] for row in records(plan_df)) == sorted(
        len(tokenize(text)) for text in texts
    )
    non_empty_rows = [row for row in records(docs_df) if tokenize(row["text"])]
    assert sorted(records(apply_mix(docs_df, plan_df)), key=repr) == sorted(
        non_empty_rows, key=repr
    )


def test_distinct_texts_with_null_or_duplicate_ids_are_sampled_separately(spark):
    texts = [generate_text(seed, 9) for seed in range(8)]
    docs_df = documents(spark, texts, [None] * 4 + [7] * 4)
    mixed_df = apply_mix(docs_df, plan_mix(docs_df, cyclic_weights([1]), budget=3))
    assert Counter(row["text"] for row in records(mixed_df)) == dict.fromkeys(texts, 3)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_yields_no_samples(spark, texts):
    plan = collect_by_key(
        plan_mix(documents(spark, texts), cyclic_weights([1, 2, 3])), "doc_id"
    )
    assert [(row["target"], row["taken"]) for row in plan.values()] == [(0, 0)] * len(
        texts
    )


def test_query_balances_sources_on_sample_data(spark, small_dir):
    plan_df = source_mix(spark, small_dir).toPandas().sort_values("doc_id")
    docs_df = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id")
    assert list(plan_df["size"]) == [len(tokenize(text)) for text in docs_df.text]
    assert_balanced(plan_df)
