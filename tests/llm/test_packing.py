"""Tests for best-fit sequence packing and lossless reconstruction of each document's tokens."""

import random
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm import packing
from riskloom.llm.packing import (
    SEQUENCE_COSTS,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from riskloom.llm.queries import packed_sequences
from riskloom.llm.words import word_list
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_same_rows, collect_by_key, records

COST_BY_CAPACITY = {16: 20, 32: 33, 64: 70}


def reference_bin_packing(lengths):
    bins = []
    for length in lengths:
        candidate_bins = [
            bin_ for bin_ in bins if bin_["size"] - sum(bin_["items"]) >= length
        ]
        if not candidate_bins:
            bins.append(
                {
                    "size": min(
                        (s for s in COST_BY_CAPACITY if s >= length),
                        key=lambda s: COST_BY_CAPACITY[s] / s,
                    ),
                    "items": [],
                }
            )
        min(
            candidate_bins or bins[-1:],
            key=lambda bin_: bin_["size"] - sum(bin_["items"]),
        )["items"].append(length)
    return [
        (
            bin_["items"],
            min(size for size in COST_BY_CAPACITY if size >= sum(bin_["items"])),
        )
        for bin_ in bins
    ]


def assert_contiguous_packing(chunks_df, costs):
    sorted_df = chunks_df.sort_values(["sequence_id", "offset"])
    lengths_by_sequence = sorted_df.groupby("sequence_id").length
    assert (lengths_by_sequence.cumsum() - sorted_df.length == sorted_df.offset).all()
    assert (lengths_by_sequence.transform("sum") == sorted_df.filled).all()
    assert list(chunks_df.capacity) == [
        min(size for size in costs if size >= used) for used in chunks_df.filled
    ]


def test_best_fit_allocates_lowest_cost_per_token_then_shrinks_to_fit():
    sequence_ids, offsets, capacities, filled = (
        values.tolist()
        for values in pack_best_fit([40, 30, 20, 10, 2], COST_BY_CAPACITY)
    )
    assert (sequence_ids, offsets) == ([0, 1, 0, 2, 1], [0, 0, 40, 0, 30])
    assert (capacities, filled) == ([64, 32, 16], [60, 32, 10])


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_reference_implementation(seed):
    rng = random.Random(seed)
    lengths = sorted(
        (min(64, 1 + int(rng.expovariate(1 / 15))) for _ in range(300)), reverse=True
    )
    sequence_ids, _, capacities, _ = pack_best_fit(lengths, COST_BY_CAPACITY)
    actual = [
        ([n for n, sequence_id in zip(lengths, sequence_ids) if sequence_id == i], size)
        for i, size in enumerate(capacities)
    ]
    assert actual == reference_bin_packing(lengths)


def test_packing_round_trips_every_document_copy(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(1, 131)),
        *[generate_text(0, 70)] * 40,
        generate_text(200, 5),
    ]
    ids = [*range(len(texts) - 41), *[900] * 40, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    placements_df = pack_documents(docs_df, costs=COST_BY_CAPACITY, group_pieces=100)
    assert_contiguous_packing(placements_df.toPandas(), COST_BY_CAPACITY)

    sequences = collect_by_key(
        assemble_sequences(placements_df, docs_df, word_list("text")), "sequence_id"
    )
    reconstructed = defaultdict(list)
    for chunk in sorted(records(placements_df), key=lambda chunk: chunk["start"]):
        tokens = sequences[chunk["sequence_id"]]["tokens"]
        assert chunk["start"] % 64 == 0
        reconstructed[chunk["doc_id"], chunk["copy"]] += tokens[
            chunk["offset"] : chunk["offset"] + chunk["length"]
        ]
    expected = Counter(
        (doc_id, *tokenize(text)) for doc_id, text in zip(ids, texts) if tokenize(text)
    )
    assert (
        Counter((doc_id, *words) for (doc_id, _), words in reconstructed.items())
        == expected
    )
    repartitioned_placements_df = pack_documents(
        docs_df.repartition(5), costs=COST_BY_CAPACITY, group_pieces=100
    )
    assert sorted(records(repartitioned_placements_df), key=repr) == sorted(
        records(placements_df), key=repr
    )


def test_preserves_tokens_of_distinct_texts_with_duplicate_ids(spark):
    texts = [
        generate_text(seed, num_words)
        for seed, num_words in enumerate([5, 5, 70, 9, 9, 64])
    ]
    docs_df = documents(spark, texts, [None, None, None, 7, 7, 7])
    sequences = records(
        assemble_sequences(
            pack_documents(docs_df, costs=COST_BY_CAPACITY), docs_df, word_list("text")
        )
    )
    assert Counter(word for row in sequences for word in row["tokens"]) == Counter(
        tokenize(" ".join(texts))
    )


def test_query_output_is_derived_from_assembled_sequences(spark, tiny_dir, monkeypatch):
    placements_df = pack_documents(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    ).drop("digest")
    monkeypatch.setattr(
        packing,
        "assemble_sequences",
        lambda *args: assemble_sequences(*args).where("sequence_id > 0"),
    )
    assert_same_rows(
        packed_sequences(spark, tiny_dir).toArrow(),
        placements_df.where("sequence_id > 0").toArrow(),
    )


def test_handles_custom_size_and_empty_input_and_rejects_empty_costs(spark):
    placements_df = pack_documents(
        documents(spark, ["abc", None]), size=F.length("text")
    )
    assert [(row["length"], row["capacity"]) for row in records(placements_df)] == [
        (3, 512)
    ]
    assert pack_documents(documents(spark, [])).isEmpty()
    with pytest.raises(InputError):
        pack_documents(documents(spark, []), costs={})


def test_query_achieves_high_packing_efficiency_on_sample_data(spark, small_dir):
    chunks_df = packed_sequences(spark, small_dir).toPandas()
    docs_df = pd.read_parquet(f"{small_dir}/documents.parquet")
    assert_contiguous_packing(chunks_df, SEQUENCE_COSTS)
    token_counts = {
        doc_id: len(tokenize(text))
        for doc_id, text in zip(docs_df.doc_id, docs_df.text)
        if tokenize(text)
    }
    assert chunks_df.groupby("doc_id").length.sum().to_dict() == token_counts
    assert (
        chunks_df.length.sum()
        >= 0.99 * chunks_df.groupby("sequence_id").capacity.max().sum()
    )
