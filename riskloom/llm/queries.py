"""Queries that run the corpus operators with production settings on the full tables in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic) and ``embeddings``
(vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.disclosure import sanitise
from riskloom.llm.identifiers import IDENTIFIER_KINDS
from riskloom.llm.language_model import score_texts
from riskloom.llm.minhash import SimilaritySettings, find_near_duplicates
from riskloom.llm.mixing import cyclic_weights, plan_mix
from riskloom.llm.packing import explode_pieces, build_word_sequences
from riskloom.llm.quality import score_quality
from riskloom.llm.search import quantise, top_inner_products
from riskloom.llm.sharding import shuffle_into_shards
from riskloom.llm.subwords import load_subwords
from riskloom.llm.suffixes import remove_duplicate_substrings
from riskloom.llm.toxicity import ToxicityModel, estimate_class_prior, fit_toxicity
from riskloom.llm.words import select_id_and_text
from riskloom.sources.tables import read_raw_table

SOURCE_WEIGHTS = (1, 2, 3)
NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.7


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 85 percent of their three-word shingles, and keep the first of each group."""
    return find_near_duplicates(
        _read_documents(spark, data_dir),
        SimilaritySettings(shingle_words=3, min_pct=85),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's training word budget, weighting the sources 1, 2, 3, 1, ... in name order."""
    return plan_mix(
        _read_documents(spark, data_dir), cyclic_weights(SOURCE_WEIGHTS)
    ).drop("digest")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, with a third of the documents held out from training."""
    docs = _read_documents(spark, data_dir)
    score = train_toxicity_model(docs, data_dir).score("text")
    scored_df = docs.select(
        "doc_id", _is_in_fold(1, of=3).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on positive (toxic) labels, holding out a third of the data. Negative labels only set the class prior."""
    is_train = ~_is_in_fold(1, of=3)
    labels = read_raw_table(docs.sparkSession, data_dir, "labels").filter(
        is_train & F.col("toxic").isin(0, 1)
    )
    prior = estimate_class_prior(docs.filter(is_train), labels)
    return fit_toxicity(
        docs.filter(is_train), labels.filter(F.col("toxic") == 1), prior
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's spans of identifiers and of terms that disclose them, without exposing the matched text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(select_id_and_text(_read_documents(spark, data_dir))).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, quality score and whether it passes the quality filter."""
    scored_df = score_quality(_read_documents(spark, data_dir))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50 bytes or more that occur in an earlier document, and report per-document statistics."""
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 512 to 8,192 words, and return one row per piece."""
    return explode_pieces(build_word_sequences(_read_documents(spark, data_dir)))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into 40 shards of equal row counts, and return their positions, sizes and checksums."""
    text_bytes = F.col("text").cast("binary")
    return shuffle_into_shards(
        select_id_and_text(_read_documents(spark, data_dir)), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Compute every document's log10 probability under a model trained on six sevenths of the corpus."""
    return score_texts(
        _read_documents(spark, data_dir),
        _is_in_fold(2, of=7),
        load_subwords(vocabulary),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every fiftieth embedding by inner product, after quantising to steps of 1/256."""
    embeddings = read_raw_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
