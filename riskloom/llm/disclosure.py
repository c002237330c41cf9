"""Redact personal data and the terms that could re-identify it (Sánchez and Batet, 2016).

The protected entities are the identifiers in the texts. Masking one is not enough if the document also contains a term
that is associated with it across the corpus, such as a rare surname. A term's *disclosure* of an entity is their
pointwise mutual information divided by the entity's information content, estimated from document frequencies:

    log(P(entity | term) / P(entity)) / -log P(entity)

It is 0 for a term that is independent of the entity, and 1 for a term that only occurs with it. In documents that
contain the entity, terms that reach a first threshold are generalised to their class and terms that reach a second are
removed.

Most identifiers occur in only one document, where every rare word would score 1, if only by chance. An association
based on a single document is therefore smoothed by adding pseudo-counts to the term's document frequency: one for each
other document containing the entity, one for every ``stretch_terms`` terms between the term and the identifier, and one
if the term is a plain word (not a name, a number or part of the identifier).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.grouping import (
    broadcast_if_small,
    salted_join,
    materialize_and_count,
    row_as_struct,
    with_group_aggregates,
)
from riskloom.llm.identifiers import (
    PREFILTER_PATTERN,
    Span,
    normalize_identifier,
    find_identifiers,
)
from riskloom.llm.words import (
    TERM_BYTES,
    TextBuffer,
    distinct_per_text,
    to_text_buffer,
    find_words,
    hash_ranges,
    slice_batches,
    to_list_array,
)
from riskloom.runtime import materialize

GENERALISED, REMOVED = "generalised", "removed"

_TERM_BUFFER_SIZE = 4_000_000
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_SPAN_ARROW_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_MENTIONS_SCHEMA = "doc long, entity string, nearby map<long, long>"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Disclosure thresholds, and smoothing settings for associations with low support.

    A term that co-occurs with an entity in at least ``min_documents`` documents is not smoothed, regardless of its
    position. Otherwise, smoothing increases by one document for every ``stretch_terms`` terms between it and the
    identifier.
    """

    generalise_from: float = 0.9
    remove_from: float = 1.0
    min_documents: int = 2
    stretch_terms: int = 8


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the documents with ``text`` sanitised and a ``spans`` column of the ranges redacted from the original.

    An identifier is replaced with its kind in brackets, a generalised term with ``[NAME]``, ``[NUMBER]`` or ``[WORD]``,
    and a removed term with ``[REMOVED]``. Spans are sorted and use code point offsets; only identifier spans can overlap.

    Texts without identifiers, including null and empty texts, are unchanged and have no spans. Duplicate rows and rows
    with a null id count as ordinary documents. Other columns are preserved, except that ``n_chars`` is recomputed for
    changed texts and an existing ``spans`` column is replaced. Empty input returns an empty result.
    """
    return _apply_redactions(docs.drop("spans"), policy).select("row.*", "spans")


def sanitise_documents(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Like ``sanitise``, but return exactly the columns of ``docs``."""
    return _apply_redactions(docs, policy).select("row.*")


def _apply_redactions(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed_docs = docs.select(
        F.xxhash64("doc_id", text).alias("doc"),
        text.alias("text"),
        row_as_struct(docs).alias("row"),
    )
    disclosive_terms, num_terms = materialize_and_count(
        find_disclosive_terms(keyed_docs.drop("row"), policy)
    )
    term_action = F.struct(
        "term", (F.col("disclosure") >= policy.remove_from).alias("remove")
    )
    actions_by_doc = disclosive_terms.groupBy("doc").agg(
        F.collect_list(term_action).alias("terms")
    )

    redact_udf = F.arrow_udf(
        _redact_batch, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    joined = keyed_docs.join(
        broadcast_if_small(actions_by_doc, num_terms), "doc", "left"
    )
    redacted = joined.withColumn(
        "change",
        redact_udf(
            F.when(F.col("text").rlike(PREFILTER_PATTERN), F.col("text")), "terms"
        ),
    )
    row = F.col("row").withField(
        "text", F.coalesce("change.text", F.col("row.text").cast("string"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.coalesce(F.length("change.text"), "row.n_chars")
        )
    return redacted.select(row.alias("row"), "change.spans")


def find_disclosive_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Given ``doc`` and ``text`` columns, return each hashed ``term`` to redact per document and its ``disclosure``."""
    num_docs = texts.count()
    # At this level of smoothing, even a term that occurs nowhere else cannot reach the generalisation threshold.
    smoothing_cutoff = int(max(num_docs, 1) ** (1 - policy.generalise_from) + 1e-9)
    candidate_docs = texts.filter(F.col("text").rlike(PREFILTER_PATTERN))
    mentions = candidate_docs.mapInArrow(
        partial(_extract_mentions, policy.stretch_terms, smoothing_cutoff),
        _MENTIONS_SCHEMA,
    )
    mentions, _ = materialize_and_count(
        mentions.withColumn("entity", F.xxhash64("entity"))
    )
    # Group entities with identical document sets into one case, so a long address list is not joined to every term.
    entity_aggs = {
        "with_entity": F.count("*"),
        "case": F.xxhash64(F.sum(F.col("doc").cast("decimal(28)"))),
    }
    mentions, _ = materialize_and_count(
        with_group_aggregates(mentions, ["entity"], "doc", entity_aggs)
    )
    frequent_mentions = mentions.filter(F.col("with_entity") >= policy.min_documents)
    cases, num_case_rows = materialize_and_count(
        frequent_mentions.select("doc", "case", "with_entity").distinct()
    )

    matched_docs = candidate_docs.join(
        broadcast_if_small(cases, num_case_rows), "doc", "left_semi"
    )
    doc_terms = materialize(
        matched_docs.mapInArrow(_extract_terms, "doc long, terms array<long>")
    )
    case_terms = doc_terms.join(broadcast_if_small(cases, num_case_rows), "doc").select(
        *cases.columns, F.explode("terms").alias("term")
    )
    pair_aggs = {"with_both": F.count("*")}
    pairs = with_group_aggregates(
        case_terms,
        ["case", "term"],
        "doc",
        pair_aggs,
        having=F.col("with_both") >= policy.min_documents,
    )

    nearby_pairs = mentions.select(
        "doc", "with_entity", F.explode("nearby").alias("term", "smoothing")
    )
    nearby_pairs = nearby_pairs.withColumns(
        {
            "with_both": F.lit(1),
            "smoothing": F.col("smoothing") + F.col("with_entity") - 1,
        }
    )
    pairs = (
        pairs.drop("case")
        .withColumn("smoothing", F.lit(0))
        .unionByName(nearby_pairs.filter(F.col("smoothing") < smoothing_cutoff))
    )

    partial_counts = texts.mapInArrow(
        _count_document_frequencies, "term long, with_term long"
    )
    doc_frequencies = partial_counts.groupBy("term").agg(
        F.sum("with_term").alias("with_term")
    )
    pair_stats = salted_join(pairs, doc_frequencies, "term", "doc")
    conditional_information = F.log(
        (F.col("with_term") + F.col("smoothing")) / F.col("with_both")
    )
    entity_information = F.log(num_docs / F.col("with_entity"))
    scored_pairs = pair_stats.withColumn(
        "disclosure", 1 - F.try_divide(conditional_information, entity_information)
    )
    disclosive_pairs = scored_pairs.filter(
        F.col("disclosure") >= policy.generalise_from
    )
    return disclosive_pairs.groupBy("doc", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _extract_mentions(
    stretch: int, hopeless: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        entities_per_doc = [
            _find_nearby_terms(text, stretch, hopeless)
            for text in batch["text"].to_pylist()
        ]
        nearby_terms = [
            list(terms.items())
            for entities in entities_per_doc
            for terms in entities.values()
        ]
        yield pa.record_batch(
            {
                "doc": np.repeat(
                    batch["doc"].to_numpy(), list(map(len, entities_per_doc))
                ),
                "entity": pa.array(
                    [entity for entities in entities_per_doc for entity in entities],
                    pa.string(),
                ),
                "nearby": pa.array(nearby_terms, pa.map_(pa.int64(), pa.int64())),
            }
        )


def _find_nearby_terms(
    text: str, stretch: int, hopeless: int
) -> dict[str, dict[int, int]]:
    """Map each entity in the text to its nearby terms and their minimum smoothing, based on distance and term class.

    Terms whose smoothing reaches the ``hopeless`` cutoff are omitted.
    """
    identifiers = find_identifiers(text)
    if not identifiers:
        return {}
    hashes, starts, ends = _locate_terms(text)
    entities: dict[str, dict[int, int]] = {}
    for span in identifiers:
        min_smoothing = entities.setdefault(normalize_identifier(text, span), {})
        start_idx = int(ends.searchsorted(span.start, "right"))
        end_idx = int(starts.searchsorted(span.end))
        for i in range(
            max(0, start_idx - stretch * hopeless),
            min(len(hashes), end_idx + stretch * hopeless),
        ):
            term = int(hashes[i])
            gap = max(start_idx - i - 1, i - end_idx)
            smoothing = (
                0
                if gap < 0
                else gap // stretch
                + (_classify_term(text[starts[i] : ends[i]]) == "WORD")
            )
            if smoothing < min_smoothing.get(term, hopeless):
                min_smoothing[term] = smoothing
    return entities


def _locate_terms(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's hash and its start and end offsets in code points."""
    data = text.encode().lower()
    terms = find_words(TextBuffer(data, np.array([0, len(data)])), TERM_BYTES)
    continuation_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) >> 6 == 2)
    byte_offsets = np.array([terms.starts, terms.ends])
    starts, ends = byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
    return hash_ranges(data, terms.starts, terms.ends).view(np.int64), starts, ends


def _distinct_term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = to_text_buffer(column).lowered()
    terms = find_words(texts, TERM_BYTES)
    return distinct_per_text(
        hash_ranges(texts.data, terms.starts, terms.ends).view(np.int64), terms.bounds
    )


def _extract_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        yield pa.record_batch(
            {
                "doc": batch["doc"],
                "terms": to_list_array(*_distinct_term_hashes(batch["text"])),
            }
        )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each term, pre-aggregated across batches before the shuffle."""
    buffer: list[np.ndarray] = []

    def aggregate_buffer() -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(buffer), return_counts=True)),
            ["term", "with_term"],
        )

    for batch in slice_batches(batches):
        buffer.append(_distinct_term_hashes(batch["text"])[0])
        if sum(map(len, buffer)) >= _TERM_BUFFER_SIZE:
            yield aggregate_buffer()
            buffer.clear()
    if buffer:
        yield aggregate_buffer()


def _redact_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
    redactions = []
    for text_scalar, actions in zip(texts, terms):
        text = text_scalar.as_py()
        spans = find_identifiers(text) if text else []
        if spans and actions.is_valid:
            spans = sorted(
                [*spans, *_find_term_spans(text, actions.as_py(), spans)],
                key=lambda span: span.start,
            )
        redactions.append((_redact_spans(text, spans) if spans else None, spans))
    return pa.array(
        redactions,
        pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_ARROW_TYPE))]),
    )


def _find_term_spans(
    text: str, actions: list[dict], identifiers: list[Span]
) -> Iterator[Span]:
    """Yield the spans of the terms to redact, skipping any that overlap an identifier."""
    hashes, starts, ends = _locate_terms(text)
    kind_by_term = {
        action["term"]: REMOVED if action["remove"] else GENERALISED
        for action in actions
    }
    is_flagged = np.isin(hashes, list(kind_by_term))
    identifier_mask = np.zeros(len(text), np.bool_)
    for span in identifiers:
        identifier_mask[span.start : span.end] = True
    for term, start, end in zip(
        hashes[is_flagged].tolist(),
        starts[is_flagged].tolist(),
        ends[is_flagged].tolist(),
    ):
        if not identifier_mask[start:end].any():
            yield Span(kind_by_term[term], start, end)


def _redact_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.end > cursor:
            label = (
                _classify_term(text[span.start : span.end])
                if span.kind == GENERALISED
                else span.kind.upper()
            )
            segments += [text[cursor : span.start], f"[{label}]"]
            cursor = span.end
    return "".join([*segments, text[cursor:]])


def _classify_term(term: str) -> str:
    return (
        "NUMBER"
        if any(map(str.isdigit, term))
        else "NAME" if term[0].isupper() else "WORD"
    )
