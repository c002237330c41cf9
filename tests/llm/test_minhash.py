"""Tests that MinHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.errors import InputError
from riskloom.llm import minhash
from riskloom.llm.components import connected_components
from riskloom.llm.minhash import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
    compute_shingle_sets,
    compute_signatures,
)
from riskloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    NO_BROADCAST_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import create_df, collect_by_key, records, settings


def reference_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_deduplicate(texts, similarity):
    size, shingles = similarity.shingle_words, {}
    for doc_id, text in texts.items():
        words = tokenize(lowered(text))
        shingles[doc_id] = {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
            if words
        }

    def is_similar(left, right):
        return left & right and 100 * len(left & right) >= similarity.min_pct * len(
            left | right
        )

    labels = reference_component_labels(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b])
        ],
    )
    return {
        n: {
            "doc_id": n,
            "n_shingles": len(shingles[n]),
            "component_id": labels[n],
            "kept": n == labels[n],
        }
        for n in shingles
    }


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 160)),
        (7, 7),
        (900, 901),
        (901, 900),
    ]
    labels = reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        create_df(spark, "a long, b long", [*edges, (None, 3)])
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(
        item for item in labels.items() if item[0] != item[1]
    )


def test_signature_agreement_estimates_jaccard_similarity():
    similarity = SimilaritySettings(shingle_words=1)
    texts = [
        " ".join(f"{pair}w{n}" for n in span)
        for pair in range(200)
        for span in (range(90), range(10, 100))
    ]
    signatures = compute_signatures(
        *compute_shingle_sets(pa.array(texts), 1), similarity
    )
    agreement = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert agreement.mean() == pytest.approx(0.8 * similarity.hashes, rel=0.01)
    assert agreement.std() == pytest.approx(np.sqrt(0.16 * similarity.hashes), rel=0.2)
    assert agreement.min() >= similarity.min_agreement()


def test_large_clusters_near_threshold_match_brute_force(spark):
    base_text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    outliers = [apply_random_edits(base_text, 4, seed) for seed in range(100, 130)]
    texts = [
        *[base_text] * 25,
        *(apply_random_edits(base_text, 1 + seed % 3, seed) for seed in range(60)),
        *outliers,
    ]
    texts += [
        apply_random_edits(text, 2, 200 + seed) for seed, text in enumerate(outliers)
    ]
    texts += [apply_random_edits(other_text, 2, seed) for seed in range(300, 330)]
    random.Random(3).shuffle(texts)
    similarity = SimilaritySettings(shingle_words=3, min_pct=85)
    with settings(spark, NO_BROADCAST_SETTINGS):
        actual = collect_by_key(
            find_near_duplicates(
                documents(spark, texts), similarity, tile_shingles=2_000
            ),
            "doc_id",
        )
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), similarity)


def test_templated_documents_avoid_all_pairs_comparison(spark, monkeypatch):
    template = generate_text(1, 102)
    pair_counts = []
    original_links = minhash._links
    texts = [
        f"{template} {generate_text(seed, 10 + seed % 2 * 10)}"
        for seed in range(10, 310)
    ] + [template]
    monkeypatch.setattr(
        minhash,
        "_links",
        lambda pairs_df, *args: pair_counts.append(pairs_df.count())
        or original_links(pairs_df, *args),
    )
    similarity = SimilaritySettings(shingle_words=3, min_pct=85)
    actual = collect_by_key(
        find_near_duplicates(documents(spark, texts), similarity, tile_shingles=3_000),
        "doc_id",
    )
    assert actual == brute_force_deduplicate(dict(enumerate(texts)), similarity)
    assert sum(row["kept"] for row in actual.values()) == 151 and sum(
        pair_counts
    ) < 4 * len(texts)


def test_handles_edge_case_texts_and_pairs_at_threshold(spark):
    words = generate_text(5, 24).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n\nwords",
        "words two",
        "É",
        "é",
        " ".join(words),
        " ".join(words[:20]),
    ]
    texts += [" ".join(words[5:])]
    actual = collect_by_key(
        find_near_duplicates(with_conflicting_columns(documents(spark, texts))),
        "doc_id",
    )
    assert actual == brute_force_deduplicate(
        dict(enumerate(texts)), SimilaritySettings()
    )
    assert [actual[len(texts) - offset]["kept"] for offset in (3, 2, 1)] == [
        True,
        False,
        True,
    ]


def test_drop_near_duplicates_preserves_columns_and_removes_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [generate_text(1, 30)] * 4 + [None, None], ids=[4, 4, 9, None, 1, 2]
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row["doc_id"] for row in records(deduped_df)), key=str) == [
        1,
        2,
        4,
        None,
    ]


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(InputError):
        find_near_duplicates(documents(spark, []), SimilaritySettings(min_pct=0))


def test_query_matches_brute_force_on_sample_data(spark, tiny_dir):
    docs = pq.read_table(f"{tiny_dir}/documents.parquet").to_pydict()
    expected = brute_force_deduplicate(
        dict(zip(docs["doc_id"], docs["text"])),
        SimilaritySettings(shingle_words=3, min_pct=85),
    )
    assert collect_by_key(near_duplicate_groups(spark, tiny_dir), "doc_id") == expected
