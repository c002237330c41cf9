"""Corpus pipeline: filter, deduplicate, sanitise, mix and pack raw documents into training sequences.

Every stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.disclosure import sanitise_documents
from riskloom.llm.minhash import drop_near_duplicates
from riskloom.llm.mixing import apply_mix, cyclic_weights, plan_mix
from riskloom.llm.packing import explode_pieces, build_word_sequences
from riskloom.llm.queries import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    train_toxicity_model,
)
from riskloom.runtime import resolve_output_folder
from riskloom.sources.tables import read_raw_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more. Rows are scored independently; null text counts as empty."""
    return docs.filter(
        train_toxicity_model(docs, sf_dir).score("text") < TOXICITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the smallest id.

    Documents with no words are never near-duplicates and are retained. Exact duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and the terms that disclose them, and recompute ``n_chars``. Other rows are unchanged."""
    return sanitise_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target source weights, with at most three copies of each.

    Copies keep their id. A null source is treated as a separate source, and documents with no words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)))


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training sequences to ``sequences`` in ``output_dir`` and return one row per packed document piece.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``. Documents with no words yield no pieces.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'corpus_packing')}/sequences"
    build_word_sequences(docs).write.parquet(path)
    return explode_pieces(spark.read.parquet(path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each_group),
    ("pii", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed document pieces.

    Each stage's output is written under its name in ``output_dir``, and the training sequences under ``sequences``. The
    directory must not contain a previous run and defaults to a new one under ``spark.checkpoint.dir``. Extra columns of
    ``documents`` are passed through until packing, and empty input produces empty output at every stage.
    """
    run_dir = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = (
            stage(spark, docs, sf_dir, run_dir)
            if stage is pack_sequences
            else stage(spark, docs, sf_dir)
        )
        result.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
