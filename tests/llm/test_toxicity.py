"""Tests that the toxicity model trains on positive and unlabelled data and generalises to unseen texts."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.errors import InputError
from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import (
    SparseFeatureMatrix,
    ToxicitySettings,
    fit_classifiers,
    fit_toxicity,
)
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, to_indexed_pandas

# Made-up words used as placeholders for insults.
INSULTS = ["grobnick", "snarfle", "blighterwump", "krunzel"]


def insulting(seed, words=80):
    rng = random.Random(seed)
    return f"{generate_text(seed, words)} {' '.join(rng.choices(INSULTS, k=2 + words // 50))}!"


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return to_indexed_pandas(toxicity_scores(spark, small_dir), "doc_id")


def test_unlabelled_toxic_texts_are_not_treated_as_negatives(spark):
    texts = [
        *(insulting(n) if n % 5 == 0 else generate_text(n, 80) for n in range(500)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 80),
        "no id",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [*range(len(texts) - 2), 1, None])
    )
    positives_df = create_df(
        spark, "doc_id long", [(n,) for n in (*range(0, 150, 5), 0, 9_999, None)]
    )
    model = fit_toxicity(
        docs, positives_df, prior=0.2, settings=ToxicitySettings(max_unlabelled=400)
    )

    scores = [row[0] for row in docs.select(model.score("text")).collect()]
    assert [score >= 0.7 for score in scores] == [
        n % 5 == 0 and n < 500 for n in range(len(texts))
    ]
    assert all(0 <= score <= 1 for score in scores)
    unseen_texts = [
        insulting(7, 20_000),
        f"{generate_text(8, 60)} GROBNICKS, you snarfler, you Krunzels",
    ]
    assert (model.probabilities(pa.array(unseen_texts)) >= 0.7).all()


def test_heavily_duplicated_long_toxic_text_does_not_affect_scores(spark, tmp_path):
    texts = [
        insulting(0, 2_500),
        *(insulting(n) if n % 5 == 0 else generate_text(n, 80) for n in range(1, 600)),
    ]
    results = []
    for num_duplicates in (0, 300):
        input_dir = tmp_path / str(num_duplicates)
        input_dir.mkdir()
        docs = pd.DataFrame(
            {
                "doc_id": range(600 + num_duplicates),
                "text": texts + texts[:1] * num_duplicates,
            }
        )
        docs.to_parquet(input_dir / "documents.parquet")
        labels = docs[["doc_id"]].assign(
            toxic=((docs.doc_id % 5 == 0) | (docs.doc_id >= 600)).astype(int)
        )
        labels[labels.doc_id % 2 == 0].to_parquet(
            input_dir / "labels.parquet", index=False
        )
        results.append(
            to_indexed_pandas(toxicity_scores(spark, str(input_dir)), "doc_id")
        )
        assert list(results[-1].predicted) == list(labels.toxic)
    assert list(results[1].score)[:600] == list(results[0].score)


def test_retains_and_weights_all_informative_features(spark):
    long_text = insulting(0, 36_000)
    texts = [*(f"{long_text} v{n}" for n in range(12)), *map(insulting, range(12, 40))]
    docs = documents(spark, [*texts, *(generate_text(n, 80) for n in range(40, 400))])
    model = fit_toxicity(docs, docs.where("doc_id < 40"), prior=0.1)
    assert len(model.features) == len(model.weights) > 2**16
    unseen_scores = model.probabilities(
        pa.array([insulting(500), generate_text(501, 80)])
    )
    assert list(unseen_scores >= 0.7) == [True, False]


def test_risk_correction_prevents_overfitting():
    is_toxic = np.arange(1_000) < 200
    is_labelled = np.arange(1_000) < 60
    rows = np.concatenate([np.flatnonzero(is_toxic), np.flatnonzero(is_labelled)])
    columns = np.concatenate([np.zeros(200, int), 1 + np.arange(60)])
    matrix = SparseFeatureMatrix(rows, columns, np.ones(len(rows)))
    weights, bias = fit_classifiers(
        matrix, 61, is_labelled, np.ones(1_000, bool), 0.2, ToxicitySettings()
    )
    assert bias < -2 and bias + weights[0] > 0


@pytest.mark.parametrize("texts", [[], [None, "some text"]])
def test_scores_default_to_prior_without_positive_examples(spark, texts):
    docs = documents(spark, texts)
    model = fit_toxicity(docs, docs.limit(0), prior=0.1)
    assert [
        row[0] for row in docs.select(model.score("text")).collect()
    ] == pytest.approx([0.1] * len(texts))


def test_positives_without_shared_features_score_below_prior(spark):
    docs = documents(spark, [generate_text(seed, 20) for seed in range(10)])
    assert (
        fit_toxicity(docs, docs.where("doc_id = 3"), prior=0.1).probabilities(
            pa.array([generate_text(3, 20)])
        )
        < 0.1
    )


def test_rejects_out_of_range_prior(spark):
    with pytest.raises(InputError):
        fit_toxicity(documents(spark, []), documents(spark, []), prior=1.5)


def test_held_out_accuracy_on_sample_data(small_dir, scored):
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(len(scored))
    ]
    assert list(scored.predicted) == list(scored.score >= 0.7)
    test_set = (
        pd.read_parquet(f"{small_dir}/labels.parquet")
        .join(scored, "doc_id")
        .query("held_out")
    )
    assert brute_force.roc_auc(test_set.toxic, test_set.score) >= 0.9
    assert (
        test_set.query("toxic == 1").predicted.mean() >= 0.8
        and test_set.query("toxic == 0").predicted.mean() <= 0.02
    )


def test_held_out_labels_and_unrelated_columns_do_not_affect_scores(
    spark, small_dir, scored, tmp_path
):
    labels = pd.read_parquet(f"{small_dir}/labels.parquet")
    flipped_labels = labels.toxic.mask(
        scored.held_out[labels.doc_id].to_numpy(), 1 - labels.toxic
    )
    labels.assign(toxic=flipped_labels, quality=0).to_parquet(
        tmp_path / "labels.parquet"
    )
    docs = pd.read_parquet(f"{small_dir}/documents.parquet").assign(
        lang="xx", source="other"
    )
    docs[::-1].to_parquet(tmp_path / "documents.parquet", index=False)
    assert list(
        to_indexed_pandas(toxicity_scores(spark, str(tmp_path)), "doc_id").score
    ) == list(scored.score)
