"""Test quality metrics against a Python reference, and the label model against known accuracies and held-out labels."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.llm.quality import BAD, fit_label_model, score_quality
from riskloom.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import collect_by_key, records


def reference_quality_metrics(text):
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": num_repeated,
        "base_failed": len(words) < 50 or 100 * num_repeated > 50 * len(words),
    }


def assert_quality_metrics(row, text):
    expected = reference_quality_metrics(text)
    assert {name: row[name] for name in expected} == expected
    assert 0 <= row["quality"] <= 1 and row["kept"] == (
        not row["base_failed"] and row["quality"] >= 0.5
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "a", "\n", "\r\n", " \n", "#<", "é ", "\x0b", " "]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=size)) for size in range(150)),
    ]
    texts += [
        f"{generate_text(1, 13)} {generate_text(2, filler_length)} {generate_text(1, 13)}"
        for filler_length in (23, 24, 25, 26)
    ]
    for doc_id, row in collect_by_key(
        score_quality(with_conflicting_columns(documents(spark, texts))), "doc_id"
    ).items():
        assert_quality_metrics(row, texts[doc_id])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    assert (
        len(records(score_quality(documents(spark, ["same"] * 3, ids=[1, 1, None]))))
        == 3
    )
    assert score_quality(documents(spark, [])).isEmpty()


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.99, 0.95, 0.9, 0.6, 0.97])
    accuracy_on_bad = np.array([0.5, 0.8, 0.9, 0.45, 0.3])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((200_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((200_000, 5)) < 0.8)
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    np.testing.assert_allclose(
        [model.accuracy_on_good, model.accuracy_on_bad],
        [accuracy_on_good, accuracy_on_bad],
        atol=0.015,
    )


def test_document_with_negative_vote_can_pass_quality_threshold(spark, small_dir):
    scored_rows = records(
        score_quality(spark.read.parquet(f"{small_dir}/documents.parquet"))
    )
    assert any(BAD in row["votes"] and row["quality"] >= 0.5 for row in scored_rows)


def test_query_matches_reference_metrics_and_labels_on_sample_data(
    spark, small_dir, capsys
):
    result_df = quality_verdicts(spark, small_dir)
    actual = collect_by_key(result_df, "doc_id")
    docs_df = pd.read_parquet(f"{small_dir}/documents.parquet")
    assert len(actual) == len(docs_df)
    for doc_id, text in zip(docs_df.doc_id, docs_df.text):
        assert_quality_metrics(actual[doc_id], text)
    labels_df = pd.read_parquet(f"{small_dir}/labels.parquet")
    labelled_rows = [
        (true_label, actual[doc_id])
        for doc_id, true_label in zip(labels_df.doc_id, labels_df.quality)
    ]
    predictions = [
        (true_label, row["kept"])
        for true_label, row in labelled_rows
        if not row["base_failed"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == true_label
                    for true_label, predicted in predictions
                    if true_label == label
                ]
            )
            >= 0.95
        )
    result_df.explain()
    assert "Python" not in capsys.readouterr().out
