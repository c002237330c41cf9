"""Toxicity scoring from confirmed examples and unlabelled text.

Moderators label toxic text, but the rest is not verified as clean. Non-negative positive-unlabelled (nnPU) learning
(Kiryo et al., 2017) needs no negative examples: unlabelled text is a mixture with a known toxic fraction, the class
prior, so the negative-class risk is the unlabelled risk minus the prior-weighted risk on confirmed examples. A flexible
model can drive that estimate below zero by overfitting; when it does, the optimiser takes a gradient ascent step.

Features are terms and their prefixes, which generalise to inflected forms. Spark counts them in both samples and
selects those that are significantly more frequent in the confirmed texts. Several linear classifiers are fitted on the
selected features with random sample weights, then averaged. A text's score depends only on its own content.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm.blocks import pack_records, unpack_records
from riskloom.llm.grouping import broadcast_if_small, materialize_and_count
from riskloom.llm.words import (
    TERM_BYTES,
    to_text_buffer,
    find_words,
    hash_ranges,
    select_id_and_text,
    slice_batches,
    is_run_start,
    sizes_to_offsets,
    text_digest,
)
from riskloom.runtime import materialize

STEM_BYTES = (4, 5, 6, 7)

_MAX_COUNT_PER_TEXT = 3
_MIN_CONFIRMED_TEXTS = 2
_MIN_EVIDENCE = 5.0
_FEATURE_BUFFER_SIZE = 2_000_000
_SPARSE_ENTRY_DTYPE = np.dtype([("column", "<u4"), ("value", "<f4")])


@dataclass(frozen=True)
class ToxicitySettings:
    """Training hyperparameters. The sample size limits bound the number of rows in the training matrix."""

    max_confirmed: int = 10_000
    max_unlabelled: int = 30_000
    classifiers: int = 3
    steps: int = 300
    learning_rate: float = 0.1
    penalty: float = 1e-5
    seed: int = 0


class SparseFeatureMatrix(NamedTuple):
    """A sparse document-feature matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier stored as sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the whole text from 0 to 1; higher means more likely toxic. Null or empty text has no features."""

        def score_batch(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate(
                    [[], *(self.probabilities(batch["text"]) for batch in batches)]
                )
            )

        # Marked non-deterministic only to stop Spark from evaluating the UDF twice when filtering on the score.
        return F.arrow_udf(score_batch, "double").asNondeterministic()(
            F.coalesce(text, F.lit(""))
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            _margins(
                build_feature_matrix(texts, self.features),
                self.weights,
                self.bias,
                len(texts),
            )
        )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a toxicity model on ``docs``, using the ``doc_id`` values in ``confirmed`` as positive examples.

    Texts are deduplicated and count as confirmed if any copy is, so ``prior`` is the toxic fraction of distinct texts
    (see ``estimate_class_prior``). Both samples are drawn deterministically by text hash. Null text is treated as
    empty; rows with a null id and confirmed ids with no matching document are ignored. If there are no confirmed texts,
    as with empty input, the model always predicts the prior.
    """
    if not 0 <= prior <= 1:
        raise InputError("the class prior must be a share from 0 to 1")
    texts = _with_digests(docs)
    confirmed_ids = confirmed.select("doc_id", F.lit(True).alias("known")).distinct()
    flagged_docs = texts.drop("text").join(confirmed_ids, "doc_id", "left")
    dedup_aggs = [F.min("doc_id").alias("doc_id"), F.bool_or("known").alias("known")]
    distinct_docs, _ = materialize_and_count(
        flagged_docs.groupBy("digest").agg(*dedup_aggs)
    )
    positives = _sample_texts(
        distinct_docs.filter("known"), settings.max_confirmed, settings.seed
    )
    unlabelled = _sample_texts(distinct_docs, settings.max_unlabelled, settings.seed)
    combined = positives.withColumn("positive", F.lit(True)).union(
        unlabelled.withColumn("positive", F.lit(False))
    )
    membership_aggs = [
        F.bool_or("positive").alias("confirmed"),
        (~F.bool_and("positive")).alias("unlabelled"),
    ]
    sample_keys, num_sampled = materialize_and_count(
        combined.groupBy("doc_id", "digest").agg(*membership_aggs)
    )
    sample_sizes = sample_keys.agg(
        F.count_if("confirmed"), F.count_if("unlabelled")
    ).first()
    if not sample_sizes[0] or prior in (0, 1):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), _log_odds(prior))

    sample = texts.join(
        broadcast_if_small(sample_keys, num_sampled), ["doc_id", "digest"]
    )
    sample = materialize(sample.dropDuplicates(["digest"]))
    features = _select_features(sample, sample_sizes[0] / sample_sizes[1])
    matrix, is_confirmed, is_unlabelled = _build_training_set(sample, features)
    weights, bias = fit_classifiers(
        matrix, len(features), is_confirmed, is_unlabelled, prior, settings
    )
    return ToxicityModel(features, weights, bias)


def estimate_class_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the toxic fraction of distinct texts with ``labels`` (``doc_id``, ``toxic`` as 0 or 1), or 0 if none."""
    labelled_docs = (
        _with_digests(docs)
        .drop("text")
        .join(labels.select("doc_id", "toxic").distinct(), "doc_id")
    )
    return (
        labelled_docs.groupBy("digest")
        .agg(F.max("toxic").alias("toxic"))
        .agg(F.avg("toxic"))
        .first()[0]
        or 0.0
    )


def _with_digests(docs: DataFrame) -> DataFrame:
    texts = select_id_and_text(docs).dropna()
    return texts.select("*", text_digest(texts))


def _sample_texts(texts: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` texts by hash. A pre-filter limits the sort to a small multiple of that size."""
    sample_hash = F.xxhash64(F.lit(seed), "digest")
    candidates = texts.filter(
        F.pmod(sample_hash, F.lit(texts.count() + 1)) < 2 * max_rows + 100
    )
    return candidates.orderBy(sample_hash).limit(max_rows)


def _build_training_set(
    sample: DataFrame, features: np.ndarray
) -> tuple[SparseFeatureMatrix, np.ndarray, np.ndarray]:
    """Collect the sample's feature matrix, ordered by id, with masks for its confirmed and unlabelled rows."""
    schema = "doc_id long, digest binary, confirmed boolean, unlabelled boolean, cells binary"
    table = sample.mapInArrow(partial(_rows, features), schema).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
    entries, bounds = unpack_records(table["cells"], _SPARSE_ENTRY_DTYPE)
    row_indices = np.repeat(np.arange(len(table)), np.diff(bounds))
    matrix = SparseFeatureMatrix(
        row_indices, entries["column"].astype(np.intp), entries["value"]
    )
    return matrix, table["confirmed"].to_numpy(), table["unlabelled"].to_numpy()


def fit_classifiers(
    matrix: SparseFeatureMatrix,
    num_features: int,
    is_confirmed: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, float]:
    """Fit an ensemble of classifiers with random sample weights and return their mean weights and bias."""
    fitted_parameters = []
    for sample_weights in np.random.default_rng(settings.seed).gamma(
        8, size=(settings.classifiers, len(is_confirmed))
    ):
        positive_weights, unlabelled_weights = (
            sample_weights * mask / sample_weights[mask].sum()
            for mask in (is_confirmed, is_unlabelled)
        )
        fitted_parameters.append(
            _minimise_risk(
                matrix,
                num_features,
                prior * positive_weights,
                unlabelled_weights,
                settings,
            )
        )
    mean_parameters = np.mean(fitted_parameters, axis=0)
    return mean_parameters[:-1], float(mean_parameters[-1])


def _minimise_risk(
    matrix: SparseFeatureMatrix,
    num_features: int,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Minimise the sigmoid-loss nnPU risk with Adam. Positive weights sum to the prior, unlabelled weights to one."""
    parameters, first_moment, second_moment = np.zeros((3, num_features + 1))
    parameters[-1] = _log_odds(positive_weights.sum())
    for step in range(1, settings.steps + 1):
        scores = _sigmoid(
            _margins(matrix, parameters[:-1], parameters[-1], len(unlabelled_weights))
        )
        negative_risk = (unlabelled_weights - positive_weights) @ scores
        margin_gradient = (
            scores
            * (1 - scores)
            * (
                unlabelled_weights - 2 * positive_weights
                if negative_risk >= 0
                else positive_weights - unlabelled_weights
            )
        )
        weight_gradient = (
            np.bincount(
                matrix.column, margin_gradient[matrix.row] * matrix.value, num_features
            )
            + settings.penalty
        )
        gradient = np.append(weight_gradient, margin_gradient.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            settings.learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        # Keep weights non-negative so that benign words cannot offset toxic ones.
        parameters[:-1] = parameters[:-1].clip(0)
    return parameters


def _select_features(sample: DataFrame, size_ratio: float) -> np.ndarray:
    """Select features that are significantly more frequent in confirmed texts than in unlabelled ones."""
    count_columns = ("texts", "confirmed", "unlabelled")
    partial_counts = sample.mapInArrow(
        _count_features,
        "feature long, " + ", ".join(f"{name} long" for name in count_columns),
    )
    totals = partial_counts.groupBy("feature").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
    observed = F.col("confirmed")
    expected = size_ratio * (F.col("unlabelled") + 1)
    candidates = totals.filter(
        (F.col("texts") >= _MIN_CONFIRMED_TEXTS) & (observed > 2 * expected)
    )
    candidates = candidates.withColumn(
        "evidence", observed * F.log(observed / expected) - observed + expected
    )
    selected = candidates.filter(F.col("evidence") >= _MIN_EVIDENCE).select("feature")
    return np.sort(selected.toArrow()["feature"].to_numpy())


def extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of all terms and their prefixes, per-text offsets into them, and per-text term counts."""
    lowered = to_text_buffer(texts).lowered()
    terms = find_words(lowered, TERM_BYTES)
    lengths = terms.ends - terms.starts
    prefix_lengths = np.column_stack(
        [lengths, np.broadcast_to(STEM_BYTES, (len(lengths), len(STEM_BYTES)))]
    )
    counts = 1 + np.searchsorted(STEM_BYTES, lengths)
    starts = np.repeat(terms.starts, counts)
    hashes = hash_ranges(
        lowered.data,
        starts,
        starts + prefix_lengths[np.arange(prefix_lengths.shape[1]) < counts[:, None]],
    )
    return (
        hashes.view(np.int64),
        sizes_to_offsets(counts)[terms.bounds],
        np.diff(terms.bounds),
    )


def build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseFeatureMatrix:
    """Count features, normalised by the square root of text length to limit both dilution and chance matches."""
    hashes, bounds, term_counts = extract_text_features(texts)
    prefilter = np.zeros(2**16, np.bool_)
    prefilter[features.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    column_indices = np.searchsorted(features, hashes[candidates]).clip(
        max=len(features) - 1
    )
    flat_indices = (np.searchsorted(bounds, candidates, side="right") - 1) * len(
        features
    ) + column_indices
    nonzero_indices, counts = np.unique(
        flat_indices[features[column_indices] == hashes[candidates]], return_counts=True
    )
    row_indices, column_indices = np.divmod(nonzero_indices, len(features))
    return SparseFeatureMatrix(
        row_indices,
        column_indices,
        counts * np.sqrt(300 / (term_counts[row_indices] + 50)),
    )


def _rows(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        matrix = build_feature_matrix(batch["text"], features)
        entries = np.rec.fromarrays(
            [matrix.column, matrix.value], dtype=_SPARSE_ENTRY_DTYPE
        )
        bounds = np.searchsorted(matrix.row, range(len(batch) + 1))
        yield batch.drop_columns("text").append_column(
            "cells", pack_records(entries, bounds)
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count feature occurrences in each sample, capped per text and pre-aggregated to reduce shuffle size."""
    pending: list[tuple[np.ndarray, ...]] = []

    def aggregate_pending() -> pa.RecordBatch:
        hashes, *counts = map(np.concatenate, zip(*pending))
        features, feature_indices = np.unique(hashes, return_inverse=True)
        totals = [
            np.bincount(feature_indices, values, len(features)).astype(np.int64)
            for values in counts
        ]
        return pa.record_batch(
            [features, *totals], ["feature", "texts", "confirmed", "unlabelled"]
        )

    for batch in slice_batches(batches):
        hashes, bounds, _ = extract_text_features(batch["text"])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            hashes[start:end].sort()
        row_indices = np.repeat(np.arange(len(batch)), np.diff(bounds))
        run_starts = np.flatnonzero(is_run_start(hashes) | is_run_start(row_indices))
        counts = np.minimum(
            np.diff(run_starts, append=len(hashes)), _MAX_COUNT_PER_TEXT
        ).astype(np.uint8)
        is_confirmed, is_unlabelled = (
            batch[name].to_numpy(False)[row_indices[run_starts]]
            for name in ("confirmed", "unlabelled")
        )
        pending.append(
            (
                hashes[run_starts],
                is_confirmed,
                counts * is_confirmed,
                counts * is_unlabelled,
            )
        )
        if sum(len(chunk[0]) for chunk in pending) >= _FEATURE_BUFFER_SIZE:
            yield aggregate_pending()
            pending.clear()
    if pending:
        yield aggregate_pending()


def _margins(
    matrix: SparseFeatureMatrix, weights: np.ndarray, bias: float, num_rows: int
) -> np.ndarray:
    return bias + np.bincount(
        matrix.row, weights[matrix.column] * matrix.value, num_rows
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _log_odds(probability: float) -> float:
    return math.log(max(probability, 1e-9) / max(1 - probability, 1e-9))
