"""Tests for the attention model: causality, normalised probabilities, gradient correctness and training."""

import math
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm.attention import AttentionModel, ModelSettings, Trainer
from riskloom.llm.language_model import score_texts
from riskloom.llm.queries import language_model_scores
from riskloom.llm.subwords import load_subwords
from riskloom.llm.words import sizes_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    generate_text,
    with_conflicting_columns,
    tokenize,
)
from tests.support import to_indexed_pandas, records

SMALL_MODEL_SETTINGS = ModelSettings(
    width=6, inner_width=8, stride=4, overlap=3, classes=3, batch_windows=32
)


@pytest.fixture(scope="module")
def subwords():
    return load_subwords()


@pytest.fixture
def model():
    model = AttentionModel(
        np.array([9, 0, 30, 4, 4, 0, 2, 7, 1, 5]), SMALL_MODEL_SETTINGS
    )
    model.parameters = np.random.default_rng(0).normal(0, 0.5, len(model.parameters))
    return model


def compute_token_scores(model, *texts):
    return model.token_scores(
        np.concatenate(texts), sizes_to_offsets([len(text) for text in texts])
    )


def unigram_baseline_scores(texts, held_out):
    tokens = [[*tokenize(lowered(text)), None] for text in texts]
    counts = Counter(
        token
        for text, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in text
    )
    total = sum(counts.values())
    for text in tokens:
        score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in text
        )
        yield len(text), sum(token in counts for token in text), total, pytest.approx(
            score, rel=1e-10, abs=1e-10
        )


def test_gradients_match_finite_differences(model):
    batch = model.windows(
        np.random.default_rng(1).integers(0, 10, 30), np.array([0, 1, 19, 30])
    )
    gradient = np.zeros_like(model.parameters)
    model.evaluate(model.named(model.parameters), *batch, model.named(gradient))

    def compute_loss(delta):
        return -model.evaluate(model.named(model.parameters + delta), *batch).sum()

    numerical_gradient = [
        (compute_loss(delta) - compute_loss(-delta)) / 2e-6
        for delta in 1e-6 * np.eye(len(gradient))
    ]
    np.testing.assert_allclose(gradient, numerical_gradient, atol=1e-5)


@pytest.mark.parametrize("length", [0, 3, 4, 9])
def test_next_token_probabilities_sum_to_one(model, length):
    prefix = np.arange(length)
    assert sum(
        np.exp(compute_token_scores(model, np.append(prefix, token))[-1])
        for token in range(10)
    ) == pytest.approx(1)


def test_each_token_is_scored_once_using_causal_context_within_document(model):
    text, other_text = np.random.default_rng(2).integers(0, 10, (2, 301))
    scores = compute_token_scores(model, text)
    assert len(scores) == len(text)
    np.testing.assert_allclose(compute_token_scores(model, text[:150]), scores[:150])
    np.testing.assert_allclose(
        compute_token_scores(model, other_text, text, other_text)[301:602], scores
    )
    perturbed = np.where(np.arange(301) == 5, 2 + (text[5] == 2), text)
    assert np.flatnonzero(
        ~np.isclose(compute_token_scores(model, perturbed), scores, rtol=1e-12)
    ).tolist() == list(range(5, 12))


def test_attention_learns_dependencies_beyond_previous_token():
    def generate_copy_task(seed, count):
        symbols = np.random.default_rng(seed).integers(0, 4, count)
        return np.column_stack(
            [symbols, np.full(count, 4), np.full(count, 5), symbols, np.full(count, 6)]
        ).ravel()

    tokens = generate_copy_task(0, 20_000)
    model = AttentionModel(
        np.bincount(tokens, minlength=8), ModelSettings(batch_windows=16)
    )
    trainer = Trainer(model)
    trainer.learn(tokens, np.array([0, len(tokens)]))
    model.parameters = trainer.parameters
    assert (
        np.exp(compute_token_scores(model, generate_copy_task(1, 200))[3::5]).mean()
        > 0.9
    )


@pytest.mark.parametrize("width", [12, 11])
def test_large_batch_uses_chunked_matmul_and_matches_small_batches(monkeypatch, width):
    tokens = np.random.default_rng(3).integers(0, 200, 9_000)
    model = AttentionModel(np.bincount(tokens), ModelSettings(width=width))
    weights = model.named(
        np.random.default_rng(4).normal(0, 0.3, len(model.parameters))
    )
    windows, targets = model.windows(tokens, np.array([0, 4_001, 9_000]))
    matmul_sizes, original_matmul = [], np.matmul

    def matmul_spy(left, right, out):
        matmul_sizes.append(left.size * right.shape[1])
        return original_matmul(left, right, out=out)

    def evaluate_batch(batch):
        gradient = np.zeros(len(model.parameters))
        return (
            model.evaluate(
                weights, windows[batch], targets[batch], model.named(gradient)
            ),
            gradient,
        )

    scores, gradients = zip(
        *map(evaluate_batch, np.array_split(np.arange(len(windows)), 20))
    )
    np.testing.assert_allclose(
        evaluate_batch(slice(None))[1], sum(gradients), atol=1e-9
    )
    monkeypatch.setattr(np, "matmul", matmul_spy)
    np.testing.assert_allclose(
        model.evaluate(weights, windows, targets), np.concatenate(scores), rtol=1e-12
    )
    assert max(matmul_sizes) <= 10**6


def test_subword_encoding_round_trips(subwords):
    words = [word for text in EDGE_CASE_TEXTS for word in tokenize(text)[:50]] + [
        "<|endoftext|>",
        "it's",
        "12,5",
    ]
    ids, offsets = subwords.encode("".join(f" {word}" for word in words).encode())
    decoded = [
        b"".join(subwords.pieces[token_id] for token_id in ids[start:end])
        for start, end in zip(offsets, offsets[1:])
    ]
    assert decoded == [f" {word}".encode() for word in words]


def test_scores_edge_cases_and_duplicate_rows_across_blocks(spark, subwords):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 7, n).title() for n in range(60)),
        "same text",
        "SAME\n text",
        "same text",
    ]
    ids = [*range(len(texts) - 3), 100, 100, None]
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    scored_df = score_texts(
        docs_df, F.col("doc_id") % 3 == 0, subwords, block_bytes=40_000
    )
    actual = records(scored_df.orderBy(F.asc_nulls_last("doc_id")))
    expected = unigram_baseline_scores(
        texts, [doc_id is None or doc_id % 3 == 0 for doc_id in ids]
    )
    assert [tuple(row.values())[2:6] for row in actual] == list(expected)
    assert all(-math.inf < row["score"] < 0 for row in actual)
    assert [row["score"] for row in actual[-2:]] == pytest.approx(
        [actual[-3]["score"]] * 2, rel=1e-5
    )


def test_handles_empty_training_set(spark, subwords):
    assert score_texts(documents(spark, []), F.lit(False), subwords).isEmpty()
    (row,) = records(score_texts(documents(spark, [None]), F.lit(True), subwords))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (1, 0, 0, 0)
    assert row["score"] == pytest.approx(-math.log10(subwords.end + 1))


def test_query_outperforms_subword_unigram_baseline_on_sample_data(
    spark, small_dir, subwords
):
    actual = to_indexed_pandas(language_model_scores(spark, small_dir), "doc_id")
    texts = pd.read_parquet(f"{small_dir}/documents.parquet").sort_values("doc_id").text
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in actual.index
    ]
    baseline_df = actual[["n_tokens", "n_known", "train_tokens", "base_score"]]
    assert list(baseline_df.itertuples(index=False, name=None)) == list(
        unigram_baseline_scores(texts, actual.held_out)
    )

    def encode_texts(mask):
        return subwords.encode(
            "".join(
                f" {w}" for text in texts[mask] for w in tokenize(lowered(text))
            ).encode()
        )[0]

    counts = (
        np.bincount(encode_texts(~actual.held_out.to_numpy()), minlength=subwords.end)
        + 0.01
    )
    unigram_score = np.log10(counts / counts.sum())[
        encode_texts(actual.held_out.to_numpy())
    ].sum()
    assert actual.score[actual.held_out].sum() > 0.8 * unigram_score
