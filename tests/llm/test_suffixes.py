"""Tests that substring deduplication exactly matches a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskloom.errors import InputError
from riskloom.llm.queries import repeated_passages
from riskloom.llm.runs import (
    decode,
    front_encode,
    merge_runs,
    common_prefix_lengths,
    argsort_keys,
)
from riskloom.llm.suffixes import remove_duplicate_substrings
from riskloom.llm.words import sizes_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_by_key, records


def brute_force_remove_duplicate_spans(ids, texts, length):
    """Yield the document ID, removed spans and retained bytes for each row."""
    rows = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in zip(ids, texts)
    ]
    first_seen = {}
    for sort_key, data in sorted(rows):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], sort_key)
    for doc_id, (sort_key, data) in zip(ids, rows):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_seen[data[start : start + length]] < sort_key:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], retained_bytes


def assert_matches_brute_force(spark, texts, length=50, ids=None, **options):
    ids = ids or list(range(len(texts)))
    rows = records(
        remove_duplicate_substrings(
            with_conflicting_columns(documents(spark, texts, ids)), length, **options
        )
    )
    actual = [
        (
            row["doc_id"],
            [(span["start"], span["end"]) for span in row["spans"]],
            row["kept"],
        )
        for row in rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_remove_duplicate_spans(ids, texts, length), key=repr
    )


def make_overlapping_texts(seed, count, length):
    """Build texts from random substrings of a shared source, with substring lengths above and below the threshold."""
    rng = random.Random(seed)
    source = generate_text(seed, 150) + "ab" * 60 + "\x00" * 120 + "é" * 70

    def sample_substring():
        start = rng.randrange(len(source))
        return source[
            start : start
            + rng.choice([length - 1, length, length + 1, rng.randint(0, 4 * length)])
        ]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 6)))
        for _ in range(count)
    ]


@pytest.mark.parametrize("runs", [1, 2, 3, 7, 16])
def test_loser_tree_merges_runs_and_computes_common_prefix_lengths(runs):
    rng = np.random.default_rng(runs)
    unsorted_runs = [
        rng.choice(np.array([0, 1, 255], np.uint8), (rng.integers(0, 60), 5))
        for _ in range(runs)
    ]
    sorted_runs = [keys[argsort_keys(keys)] for keys in unsorted_runs]
    keys = np.concatenate(sorted_runs)
    prefix_lengths = np.concatenate([common_prefix_lengths(run) for run in sorted_runs])
    suffixes = front_encode(keys, prefix_lengths)
    order, merged_prefix_lengths = merge_runs(
        prefix_lengths, suffixes, sizes_to_offsets([len(run) for run in sorted_runs]), 5
    )
    assert keys[order].tolist() == sorted(keys.tolist()) and sorted(order) == list(
        range(len(keys))
    )
    assert merged_prefix_lengths.tolist() == common_prefix_lengths(keys[order]).tolist()
    assert (
        decode(prefix_lengths, suffixes, 5, np.arange(len(keys))).tolist()
        == keys.tolist()
    )
    assert len(suffixes) == keys.size - prefix_lengths.sum()


@pytest.mark.parametrize(
    ("length", "hot"), [(50, 10**6), (50, 6), (50, 2), (1, 10**6), (7, 20), (130, 10)]
)
def test_deduplicates_overlapping_substrings_across_blocks(spark, length, hot):
    assert_matches_brute_force(
        spark,
        make_overlapping_texts(length + hot, 150, length),
        length,
        block_bytes=4_000,
        hot_anchor_count=hot,
    )


def test_handles_edge_case_texts_and_null_or_duplicate_ids(spark):
    passage = generate_text(1, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        passage * 3,
        passage,
        passage,
        passage,
        generate_text(2, 20),
        generate_text(2, 20),
    ]
    ids = [*range(2 * len(EDGE_CASE_TEXTS)), 50, 50, 51, None, None, None]
    assert_matches_brute_force(spark, texts, ids=ids, block_bytes=100_000)


def test_handles_single_byte_repeats_spanning_multiple_sort_batches(spark):
    assert_matches_brute_force(
        spark, ["a" * 150_000, "b" + "a" * 140_000 + "c", "a" * 49]
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(3, 30)[:60]
    assert_matches_brute_force(spark, [text[:30], text[30:], text])


@pytest.mark.parametrize("texts", [[], [None], ["short"], [generate_text(4, 50)]])
def test_handles_input_without_duplicates(spark, texts):
    assert_matches_brute_force(spark, texts)


def test_rejects_invalid_min_length(spark):
    with pytest.raises(InputError):
        remove_duplicate_substrings(documents(spark, []), 0)


def test_text_shuffle_exchange_is_reused(spark, capsys):
    result_df = remove_duplicate_substrings(
        documents(spark, make_overlapping_texts(5, 40, 50)), block_bytes=3_000
    )
    result_df.collect()
    result_df.explain()
    assert capsys.readouterr().out.split("Initial Plan")[0].count("ReusedExchange") == 2


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    actual = collect_by_key(repeated_passages(spark, tiny_dir), "doc_id")
    assert len(actual) == len(docs["doc_id"]) and any(
        row["n_spans"] for row in actual.values()
    )
    for doc_id, spans, retained_bytes in brute_force_remove_duplicate_spans(
        docs["doc_id"], docs["text"], 50
    ):
        num_removed = sum(end - start for start, end in spans)
        expected = [
            doc_id,
            num_removed + len(retained_bytes),
            num_removed,
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        ]
        assert list(actual[doc_id].values()) == expected
