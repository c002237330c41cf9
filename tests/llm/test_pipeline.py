"""End-to-end tests that each stage's output feeds the next. The injected email address and toxic text are synthetic."""

from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from riskloom.llm.identifiers import find_identifiers
from riskloom.llm.queries import packed_sequences, repeated_passages, shard_assignment
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    generate_text,
    tokenize,
)


def stored_stages(spark, docs_df, small_dir, tmp_path):
    docs_df.to_parquet(tmp_path / "documents.parquet", index=False)
    pd.read_parquet(f"{small_dir}/labels.parquet").to_parquet(
        tmp_path / "labels.parquet"
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert all(list(df.columns) == list(docs_df.columns) for df in stage_outputs[:-1])
    return stage_outputs


def test_pipeline_processes_injected_and_edge_case_documents(
    spark, small_dir, tmp_path
):
    sample_df, labels_df = (
        pd.read_parquet(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    clean_text = generate_text(1, 200)
    injected = {
        5_000: f"{generate_text(2, 60)} you stupid worthless clown",
        5_001: clean_text,
        5_002: clean_text.upper(),
        5_003: f"{clean_text} and a new ending",
        5_004: f"{generate_text(3, 60)} write to kim@mail.test",
        **dict(enumerate(EDGE_CASE_TEXTS, start=6_000)),
    }
    injected_df = pd.DataFrame(
        {
            "doc_id": [*injected, 5_004, None],
            "text": [*injected.values(), injected[5_004], generate_text(4, 9)],
        }
    )
    docs_df = pd.concat([sample_df, injected_df]).astype(
        {"doc_id": "Int64", "n_chars": "Int64"}
    )
    docs_df = docs_df.assign(**dict.fromkeys(CONFLICTING_COLUMNS, 1))
    non_toxic_df, deduped_df, masked_df, mixed_df, packed_df = stored_stages(
        spark, docs_df, small_dir, tmp_path
    )

    retention_rate = (
        labels_df.doc_id.isin(non_toxic_df.doc_id).groupby(labels_df.toxic).mean()
    )
    assert (
        retention_rate[0] >= 0.98
        and retention_rate[1] <= 0.15
        and set(injected) - set(non_toxic_df.doc_id) == {5_000}
    )
    assert (
        set(injected) - set(deduped_df.doc_id) == {5_000, 5_002, 5_003}
        and deduped_df.doc_id.is_unique
    )
    assert set(deduped_df.doc_id.dropna()) < set(non_toxic_df.doc_id.dropna())

    original_texts, masked_texts = (
        dict(zip(df.doc_id.fillna(-1), df.text)) for df in (deduped_df, masked_df)
    )
    assert masked_texts[5_004].endswith("write to [EMAIL]")
    assert not any(find_identifiers(text or "") for text in masked_texts.values())
    assert all(
        (masked_texts[doc_id] == text) != bool(find_identifiers(text or ""))
        for doc_id, text in original_texts.items()
    )

    word_counts = Counter()
    for doc_id, text in zip(mixed_df.doc_id.fillna(-1), mixed_df.text):
        assert text == masked_texts[doc_id]
        word_counts[doc_id] += len(tokenize(text))
    assert 1 < mixed_df.doc_id.value_counts().max() <= 3
    assert word_counts.total() == pytest.approx(
        sum(len(tokenize(text)) for text in masked_texts.values()), rel=0.05
    )
    assert (
        packed_df.groupby(packed_df.doc_id.fillna(-1)).length.sum().to_dict()
        == word_counts
    )

    sequences = (
        pd.read_parquet(tmp_path / "out" / "sequences").set_index("sequence_id").tokens
    )
    for chunk in packed_df.fillna({"doc_id": -1}).itertuples():
        packed_tokens = sequences[chunk.sequence_id][
            chunk.offset : chunk.offset + chunk.length
        ]
        assert (
            list(packed_tokens)
            == tokenize(masked_texts[chunk.doc_id])[
                chunk.start : chunk.start + chunk.length
            ]
        )


def test_empty_corpus_produces_empty_stage_outputs(spark, small_dir, tmp_path):
    empty_df = pd.read_parquet(f"{small_dir}/documents.parquet").convert_dtypes()[:0]
    assert all(df.empty for df in stored_stages(spark, empty_df, small_dir, tmp_path))
