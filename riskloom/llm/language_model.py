"""Score texts with a self-attention language model trained on the corpus, alongside a unigram baseline.

The baseline's word counts are exact and stay distributed: each block of documents shuffles its distinct words to the
vocabulary partitions and receives their global counts and subword ids, so each word is tokenized only once.

The model trains for one epoch, in stages of increasing size. In each stage, all tasks start from the same parameters
and take gradient steps on their own partition, and the results are averaged by tree aggregation
(McMahan et al., 2017). Scoring then needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.attention import AttentionModel, ModelSettings, Trainer
from riskloom.llm.blocks import (
    Blocks,
    build_partition_index,
    pack_records,
    hash_to_partition,
    unpack_records,
)
from riskloom.llm.grouping import get_num_groups
from riskloom.llm.subwords import SubwordVocabulary
from riskloom.llm.words import (
    WHITESPACE_BYTES,
    TextBuffer,
    to_binary_array,
    to_text_buffer,
    find_words,
    hash_ranges,
    slice_batches,
    sizes_to_offsets,
)
from riskloom.runtime import materialize

BLOCK_BYTES = 6 * 2**20
# Averaging works best when models have not diverged, so the early stages, where parameters change most, are short.
STAGE_SIZES = (1, 3, 9, 27)

_MODELS_PER_TASK = 16
_TRAINED_MODEL_SCHEMA = "task int, tokens long, parameters binary"
_ENCODED_SCHEMA = "doc_id long, held_out boolean, n_words long, n_seen long, log_counts double, rarity double, ids binary"


def score_texts(
    docs: DataFrame,
    held_out: Column,
    subwords: SubwordVocabulary,
    settings: ModelSettings = ModelSettings(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Train on the rows that are not ``held_out`` and score every row's full text, with ASCII letters lowercased.

    ``score`` is the model's log10 probability of the text's subwords and end token. ``base_score`` is the log10
    probability of its words and end token under a unigram model with add-one smoothing. Of these ``n_tokens`` tokens,
    ``n_known`` occur in the training set, which has ``train_tokens`` tokens in total.

    A null or blank text consists of the end token only. Duplicate rows and null ids are treated like other rows, and
    rows with a null ``held_out`` are excluded from training. With no training data, all subwords are equally likely
    and ``base_score`` is 0. Empty input returns an empty result.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    flagged_df = docs.select(
        F.col("doc_id").cast("long"),
        text,
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    encoded_df = materialize(
        _encode_blocks(Blocks.of(flagged_df, block_bytes), subwords)
    )
    train_df = encoded_df.filter(~F.col("held_out"))
    # Each occurrence of a word has a rarity of 1 / count, so summing the rarities gives the distinct word count.
    totals = train_df.agg(F.count("*"), F.sum("n_words"), F.sum("rarity")).first()
    num_texts, num_words, num_distinct_words = (total or 0 for total in totals)
    denominator = (
        num_words + num_texts + round(num_distinct_words) + (num_texts > 0) + 1
    )

    model = train(train_df, subwords, settings)
    num_tokens = F.col("n_words") + 1
    return encoded_df.select(
        "doc_id",
        "held_out",
        num_tokens.alias("n_tokens"),
        (F.col("n_seen") + int(num_texts > 0)).alias("n_known"),
        F.lit(num_words + num_texts).cast("long").alias("train_tokens"),
        (
            F.col("log_counts")
            + math.log10(num_texts + 1)
            - num_tokens * math.log10(denominator)
        ).alias("base_score"),
        _build_score_column(model, subwords.dtype).alias("score"),
        (F.length("ids") / subwords.dtype.itemsize).cast("long").alias("n_subwords"),
    )


def train(
    encoded_df: DataFrame, subwords: SubwordVocabulary, settings: ModelSettings
) -> AttentionModel:
    """Fit the model on a materialized DataFrame of ``doc_id`` and packed subword ``ids``."""
    counts = np.zeros(subwords.end + 1, np.int64)
    count_subwords = partial(_count_subwords, subwords.dtype, len(counts))
    partial_counts_df = encoded_df.select("ids").mapInArrow(
        count_subwords, "id long, count long"
    )
    for subword_id, count in partial_counts_df.groupBy("id").sum("count").collect():
        counts[subword_id] = count
    model = AttentionModel(counts, settings)

    bucket = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(sum(STAGE_SIZES)))
    for start, end in pairwise(accumulate(STAGE_SIZES, initial=0)):
        stage_df = encoded_df.filter(bucket.between(start, end - 1)).select(
            "ids", F.spark_partition_id().alias("task")
        )
        models_df = stage_df.mapInArrow(
            partial(_learn, model, subwords.dtype), _TRAINED_MODEL_SCHEMA
        )
        for row in _tree_average_parameters(
            models_df, encoded_df.rdd.getNumPartitions()
        ).collect():
            model.parameters = np.frombuffer(row.parameters, np.float32)
    return model


def _tree_average_parameters(models_df: DataFrame, num_tasks: int) -> DataFrame:
    """Return the token-weighted mean of all tasks' parameters as one row, or no rows if no task had any text."""
    while num_tasks > 1:
        regrouped_df = models_df.withColumn(
            "task", F.floor(F.col("task") / _MODELS_PER_TASK).cast("int")
        )
        models_df = regrouped_df.groupBy("task").applyInArrow(
            _average_parameters, _TRAINED_MODEL_SCHEMA
        )
        num_tasks = get_num_groups(num_tasks, _MODELS_PER_TASK)
    return models_df


def _encode_blocks(blocks: Blocks, subwords: SubwordVocabulary) -> DataFrame:
    counts_df = blocks.each(
        partial(_emit_word_counts, blocks.count),
        "block int, part int, words binary, counts binary",
    )
    totals_schema = "block int, part int, counts binary, ids binary"
    totals_df = blocks.each_part(
        counts_df, partial(_tokenize_words, subwords), totals_schema
    )
    return blocks.each_with(
        totals_df, partial(_encode_block, blocks.count, subwords), _ENCODED_SCHEMA
    )


class _BlockVocabulary(NamedTuple):
    """A block's distinct words, space-prefixed and sorted by partition, with its texts as indices into those words."""

    spaced: TextBuffer
    parts: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, docs: pa.Table, part_count: int) -> _BlockVocabulary:
        texts = to_text_buffer(docs["text"]).lowered()
        words = find_words(texts)
        word_array = to_binary_array(
            texts.data.translate(None, WHITESPACE_BYTES),
            sizes_to_offsets(words.ends - words.starts),
        )
        encoded = word_array.dictionary_encode()
        data, offsets = to_text_buffer(encoded.dictionary)
        partition_ids = hash_to_partition(
            hash_ranges(data, offsets[:-1], offsets[1:]), part_count
        )
        order = np.argsort(partition_ids, kind="stable")
        inverse_order = np.empty(len(order), np.int32)
        inverse_order[order] = np.arange(len(order))
        prefixed_words = to_text_buffer(
            pc.binary_join_element_wise(b"", encoded.dictionary.take(order), b" ")
        )
        return cls(
            prefixed_words,
            partition_ids[order],
            inverse_order[encoded.indices.to_numpy()],
            words.bounds,
        )


def _emit_word_counts(part_count: int, docs: pa.Table) -> pa.Table:
    vocab = _BlockVocabulary.of(docs, part_count)
    train_mask = np.repeat(~docs["held_out"].to_numpy(), np.diff(vocab.bounds))
    counts = np.bincount(vocab.numbers[train_mask], minlength=len(vocab.parts)).astype(
        np.uint32
    )
    key_columns, bounds = build_partition_index(docs, vocab.parts)
    words = to_binary_array(vocab.spaced.data, vocab.spaced.offsets[bounds])
    return pa.table(
        {**key_columns, "words": words, "counts": pack_records(counts, bounds)}
    )


def _tokenize_words(subwords: SubwordVocabulary, rows: pa.Table) -> pa.Table:
    data, (counts, bounds) = to_text_buffer(rows["words"]).data, unpack_records(
        rows["counts"], np.uint32
    )
    space_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) == ord(" "))
    words = to_binary_array(data, space_offsets).dictionary_encode()
    word_indices = words.indices.to_numpy()
    totals = np.bincount(word_indices, counts).astype(np.int64)
    ids, id_bounds = _gather_subword_ids(
        *subwords.encode(to_text_buffer(words.dictionary).data), word_indices
    )
    result = rows.select(["block", "part"]).append_column(
        "counts", pack_records(totals[word_indices], bounds)
    )
    return result.append_column("ids", pack_records(ids, id_bounds[bounds]))


def _gather_subword_ids(
    ids: np.ndarray, word_bounds: np.ndarray, word_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated subword ids of the words at ``word_indices``, and each word's bounds."""
    return unpack_records(pack_records(ids, word_bounds).take(word_indices), ids.dtype)


def _encode_block(
    part_count: int, subwords: SubwordVocabulary, docs: pa.Table, totals: pa.Table
) -> pa.Table:
    *_, word_indices, bounds = _BlockVocabulary.of(docs, part_count)
    counts = unpack_records(totals["counts"], np.int64)[0]
    doc_indices = np.repeat(np.arange(len(docs)), np.diff(bounds))

    def sum_per_doc(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_indices, values[word_indices], len(docs)).astype(float)

    vocab_subword_ids = unpack_records(totals["ids"], subwords.dtype)[0]
    text_subword_ids, word_bounds = _gather_subword_ids(
        vocab_subword_ids, subwords.word_bounds(vocab_subword_ids), word_indices
    )
    ids = np.insert(text_subword_ids, word_bounds[bounds[1:]], subwords.end)
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "held_out": docs["held_out"],
            "n_words": np.diff(bounds),
            "n_seen": sum_per_doc(counts > 0).astype(np.int64),
            "log_counts": sum_per_doc(np.log10(counts + 1)),
            "rarity": sum_per_doc(1 / np.maximum(counts, 1)),
            "ids": pack_records(ids, word_bounds[bounds] + np.arange(len(bounds))),
        }
    )


def _count_subwords(
    dtype: np.dtype, size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(size, np.int64)
    for batch in slice_batches(batches, "ids"):
        counts += np.bincount(unpack_records(batch["ids"], dtype)[0], minlength=size)
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _learn(
    model: AttentionModel, dtype: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    trainer = Trainer(model)
    for batch in slice_batches(batches, "ids", size=2**22):
        trainer.learn(*unpack_records(batch["ids"], dtype))
    if trainer.tokens:
        model_columns = {
            "tokens": [trainer.tokens],
            "parameters": [trainer.parameters.tobytes()],
        }
        yield pa.record_batch({"task": batch["task"][:1], **model_columns})


def _average_parameters(models: pa.Table) -> pa.Table:
    models = models.sort_by("parameters")
    token_counts = models["tokens"].to_numpy()
    parameters = unpack_records(models["parameters"], np.float32)[0]
    mean = (token_counts / token_counts.sum()).astype(np.float32) @ parameters.reshape(
        len(models), -1
    )
    return pa.table(
        {
            "task": models["task"][:1],
            "tokens": [token_counts.sum()],
            "parameters": [mean.tobytes()],
        }
    )


def _build_score_column(model: AttentionModel, dtype: np.dtype) -> Column:
    def score_batch(packed_ids: pa.Array) -> pa.Array:
        slices = (
            unpack_records(batch["ids"], dtype)
            for batch in slice_batches([pa.record_batch({"ids": packed_ids})], "ids")
        )
        log_probs = (
            np.add.reduceat(model.token_scores(ids, bounds), bounds[:-1])
            for ids, bounds in slices
        )
        return pa.array(np.concatenate([[], *log_probs]) / math.log(10))

    return F.arrow_udf(score_batch, "double")("ids")
