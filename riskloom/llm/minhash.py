"""Near-duplicate detection with MinHash LSH (Broder, 1997).

A document's signature holds the minimum of each of many universal hash functions over its shingles. Documents that
match on a whole band share an LSH bucket and become candidates. Candidate pairs are filtered by signature and then
verified on their full shingle sets, and the verified edges are grouped into connected components.

A bucket's pairs are never enumerated, because one duplicate cluster may hold a third of the corpus. Instead,
candidates are compared in tiles of bounded size, and each task returns only a spanning forest of the edges it finds:

1. Documents are grouped by ``home``, the smallest id in any of their buckets. Each group is split into tiles, and each
   tile is compared with itself and its parent tile. This is linear work and connects nearly all of every cluster.
2. Buckets that still span several components have their tiles compared pairwise, except where no new edge is possible:
   within one component, and between documents with too many unique shingles, such as those generated from a template.
   No candidate is missed, however large its bucket.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm.blocks import pack_records, hash_to_partition, unpack_records
from riskloom.llm.components import connected_components
from riskloom.llm.grouping import (
    broadcast_or_salted_join,
    broadcast_if_small,
    get_num_groups,
    materialize_and_count,
    row_as_struct,
    with_group_aggregates,
)
from riskloom.llm.words import (
    concat_aranges,
    distinct_per_text,
    to_text_buffer,
    find_words,
    hash_ranges,
    select_id_and_text,
    slice_batches,
    to_list_array,
    sizes_to_offsets,
    splitmix64_mix,
)
from riskloom.runtime import materialize

TILE_SHINGLES = 250_000

# Fixed weight added to each document's shingle count, which bounds the number of documents per tile.
_DOCUMENT_OVERHEAD = 256
_SHINGLE_BATCH_SIZE = 1_024
_COUNT_BATCH_BYTES = 2**23
_OCCURRENCE_DTYPE = np.dtype([("shingle", "<u8"), ("text", "<i8"), ("is_single", "?")])


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash settings. Documents match if their shingle sets have a Jaccard similarity of at least ``min_pct`` percent.

    Banding and the signature filter are each sized for a false negative rate of ``max_miss`` at that threshold.
    """

    shingle_words: int = 5
    min_pct: int = 80
    hashes: int = 192
    max_miss: float = 1e-6
    seed: int = 0

    def band_rows(self) -> int:
        """Return the largest band size that satisfies ``max_miss``, which yields the fewest candidates."""
        threshold = self.min_pct / 100
        band_sizes = range(1, self.hashes + 1)
        return max(
            (
                n
                for n in band_sizes
                if (1 - threshold**n) ** (self.hashes // n) <= self.max_miss
            ),
            default=1,
        )

    def min_agreement(self) -> int:
        """Return the minimum number of matching signature entries, derived from Hoeffding's inequality."""
        return math.floor(
            self.hashes * self.min_pct / 100
            - math.sqrt(self.hashes * -math.log(self.max_miss) / 2)
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for each input row.

    Matching is ASCII case-insensitive, and shingles are compared by 64-bit hash. A text shorter than a shingle counts
    as one shingle; a null or blank text has none and never matches. Rows that share an id are one document with
    several texts. Rows with a null id never match and are kept. Empty input returns an empty result.
    """
    if (
        similarity.shingle_words < 1
        or similarity.hashes < 1
        or not 0 < similarity.min_pct <= 100
    ):
        raise InputError(
            "shingles need a word, signatures a hash, and the threshold must be 1 to 100 percent"
        )
    texts_df = select_id_and_text(docs)
    banded_df = texts_df.mapInArrow(
        partial(_compute_lsh_bands, similarity),
        "doc_id long, n_shingles long, buckets array<long>",
    )
    banded_df = materialize(banded_df)
    candidates_df, num_rows = materialize_and_count(_find_candidates(banded_df))
    candidate_texts_df = texts_df.join(
        broadcast_if_small(candidates_df.select("doc_id"), num_rows),
        "doc_id",
        "left_semi",
    )
    shingles_df = candidate_texts_df.mapInArrow(
        partial(_compute_sets_and_signatures, similarity),
        "doc_id long, signature binary, shingles binary",
    )
    shingles_df = materialize(shingles_df)

    tiled_df = _assign_tiles(
        candidates_df.withColumn("component", F.col("doc_id")),
        F.col("home"),
        tile_shingles,
    )
    num_tasks = get_num_groups(
        candidates_df.agg(F.sum("weight")).first()[0] or 0, tile_shingles
    )
    comparisons_df = _pair_tiles_with_parents(
        tiled_df.drop("buckets").join(shingles_df, "doc_id"), num_tasks
    )
    components_df = connected_components(_links(comparisons_df, similarity))

    unresolved_df, num_rows = materialize_and_count(
        _filter_unresolved_buckets(_with_components(tiled_df, components_df))
    )
    if num_rows:
        shingles_df, _ = materialize_and_count(
            shingles_df.join(
                broadcast_if_small(unresolved_df.select("doc_id"), num_rows), "doc_id"
            ),
            1_000,
        )
        matchable_df, _ = materialize_and_count(
            unresolved_df.join(
                _filter_by_shared_shingles(shingles_df, similarity), "doc_id"
            )
        )
        new_edges_df = _links(
            _pair_tiles_by_bucket(matchable_df, shingles_df, tile_shingles), similarity
        )
        components_df = connected_components(components_df.union(new_edges_df))
    is_kept = F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")
    labelled_df = _with_components(banded_df.drop("buckets"), components_df)
    return labelled_df.select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"), is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the lowest-id document of each component with all its columns, deduplicated on id and text."""
    duplicates_df, num_duplicates = materialize_and_count(
        find_near_duplicates(docs, similarity).filter(~F.col("kept")).select("doc_id")
    )
    keyed_df = docs.select(
        "doc_id", F.xxhash64("text").alias("digest"), row_as_struct(docs).alias("row")
    )
    canonical_df = keyed_df.join(
        broadcast_if_small(duplicates_df, num_duplicates), "doc_id", "left_anti"
    )
    return canonical_df.dropDuplicates(["doc_id", "digest"]).select("row.*")


def _find_candidates(banded_df: DataFrame) -> DataFrame:
    """Return the documents that share a bucket with another, with their shared ``buckets``, ``home`` and ``weight``."""
    members_df = banded_df.filter(F.isnotnull("doc_id")).select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    id_range_aggs = {"first": F.min("doc_id"), "last": F.max("doc_id")}
    collisions_df = with_group_aggregates(
        members_df,
        ["bucket"],
        "doc_id",
        id_range_aggs,
        having=F.col("first") < F.col("last"),
    )
    return collisions_df.groupBy("doc_id").agg(
        F.min("first").alias("home"),
        (F.max("n_shingles") + _DOCUMENT_OVERHEAD).alias("weight"),
        F.collect_set("bucket").alias("buckets"),
    )


def _with_components(docs: DataFrame, components_df: DataFrame) -> DataFrame:
    joined_df = docs.drop("component").join(
        components_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return joined_df.withColumn("component", F.coalesce("component", "doc_id"))


def _with_tile_counts(
    docs: DataFrame, key: str, name: str, tile_shingles: int
) -> DataFrame:
    tile_counts_df = docs.groupBy(key).agg(
        F.ceil(F.sum("weight") / tile_shingles).alias(name)
    )
    large_groups_df, num_large_groups = materialize_and_count(
        tile_counts_df.filter(F.col(name) > 1)
    )
    return broadcast_or_salted_join(
        docs, large_groups_df, num_large_groups, key, "doc_id"
    ).fillna({name: 1})


def _assign_tiles(docs: DataFrame, family: Column, tile_shingles: int) -> DataFrame:
    """Hash-partition each ``family`` group into ``tiles`` tiles, with local index ``number`` and global id ``tile``."""
    counted_df = _with_tile_counts(
        docs.withColumn("family", family), "family", "tiles", tile_shingles
    )
    indexed_df = counted_df.withColumn("number", F.pmod(F.xxhash64("doc_id"), "tiles"))
    return indexed_df.withColumn("tile", F.xxhash64("family", "number"))


def _pair_tiles_with_parents(tiled_df: DataFrame, num_tasks: int) -> DataFrame:
    """Pair each tile with its binary tree parent in a comparison group. Most groups are tiny, so they share tasks."""
    tile_index = F.col("number")
    self_and_children = F.filter(
        F.array(tile_index, 2 * tile_index + 1, 2 * tile_index + 2),
        lambda index: index < F.col("tiles"),
    )
    comparisons_df = tiled_df.withColumn(
        "host", F.explode(self_and_children)
    ).withColumn("meeting", F.xxhash64("family", "host"))
    return comparisons_df.withColumn("task", F.pmod("meeting", F.lit(num_tasks)))


def _filter_unresolved_buckets(docs: DataFrame) -> DataFrame:
    """Return the documents in buckets that span multiple components and multiple tiles, with only those buckets."""
    members_df = docs.select(
        "doc_id",
        "home",
        "weight",
        "component",
        "tile",
        F.explode("buckets").alias("bucket"),
    )
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("tile") < F.max("tile")
    )
    unresolved_df = with_group_aggregates(
        members_df,
        ["bucket"],
        "doc_id",
        {"is_open": is_unresolved},
        having=F.col("is_open"),
    )
    return unresolved_df.groupBy("doc_id", "home", "weight", "component").agg(
        F.collect_set("bucket").alias("buckets")
    )


def _filter_by_shared_shingles(
    shingles_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the documents that share enough shingles with all others combined to possibly match one of them.

    At threshold t, both documents in a match share at least t of their shingles. The shorter one shares at least
    2t / (1 + t), and ``can_lead`` flags the documents that could be the shorter one.
    """
    texts_df = shingles_df.withColumn("text", F.xxhash64("doc_id", "shingles"))
    num_partitions = get_num_groups(
        shingles_df.agg(F.sum(F.length("shingles"))).first()[0], _COUNT_BATCH_BYTES
    )
    occurrences_df = texts_df.select("text", "shingles").mapInArrow(
        partial(_emit_shingle_occurrences, num_partitions), "part int, sightings binary"
    )
    unique_by_text = (
        occurrences_df.groupBy("part")
        .applyInArrow(_count_unique_shingles, "text long, unique long")
        .groupBy("text")
    )
    sizes_df = texts_df.select(
        "doc_id", "text", (F.length("shingles") / 8).alias("size")
    )
    size, min_pct = F.col("size"), similarity.min_pct
    num_shared = size - F.coalesce("unique", F.lit(0))
    matchable_df = sizes_df.join(
        unique_by_text.agg(F.sum("unique").alias("unique")), "text", "left"
    ).filter(100 * num_shared >= min_pct * size)
    return matchable_df.groupBy("doc_id").agg(
        F.bool_or((100 + min_pct) * num_shared >= 2 * min_pct * size).alias("can_lead")
    )


def _pair_tiles_by_bucket(
    docs: DataFrame, shingles_df: DataFrame, tile_shingles: int
) -> DataFrame:
    """Pair all tiles that share a bucket, unless both are in its largest component or neither has ``can_lead`` set.

    To make this pruning effective, large components get dedicated tiles; the rest are tiled by ``home`` and ``can_lead``.
    """
    sized_df = _with_tile_counts(docs, "component", "span", tile_shingles)
    group_key = F.when(F.col("span") > 1, F.xxhash64("component", "span")).otherwise(
        F.xxhash64("home", "can_lead")
    )
    tiled_df = _assign_tiles(sized_df, group_key, tile_shingles)

    # Documents in a tile share most of their buckets, so deduplicate the buckets before exploding them.
    buckets = F.array_distinct(F.flatten(F.collect_set("buckets"))).alias("bucket")
    tile_summary_df = tiled_df.groupBy("tile", "family", "span").agg(
        buckets, F.bool_or("can_lead").alias("can_lead")
    )
    tile_buckets_df, _ = materialize_and_count(
        tile_summary_df.withColumn("bucket", F.explode("bucket"))
    )
    with_largest_df = with_group_aggregates(
        tile_buckets_df,
        ["bucket"],
        "tile",
        {"largest": F.max(F.struct("span", "family"))},
    )
    non_dominant_df = with_largest_df.filter(
        (F.col("span") == 1) | (F.col("family") != F.col("largest.family"))
    )
    other_can_lead = F.explode(
        F.array_distinct(F.array(F.lit(True), ~F.col("can_lead")))
    ).alias("can_lead")
    probe_df = non_dominant_df.select(
        "bucket", F.col("tile").alias("outsider"), other_can_lead
    )
    joined_df = probe_df.join(tile_buckets_df, ["bucket", "can_lead"])
    pairs_df = joined_df.select(
        F.array_distinct(F.sort_array(F.array("outsider", "tile"))).alias("pair")
    ).distinct()
    comparisons_df = pairs_df.select(
        F.xxhash64("pair").alias("meeting"), F.explode("pair").alias("tile")
    )
    tile_docs_df = tiled_df.select("doc_id", "component", "tile").join(
        shingles_df, "doc_id"
    )
    return tile_docs_df.join(comparisons_df, "tile").withColumn(
        "task", F.col("meeting")
    )


def _links(met: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def find_edges(rows: pa.Table) -> pa.Table:
        return _find_spanning_edges(rows, similarity)

    projected_df = met.select("task", "meeting", "component", "signature", "shingles")
    return projected_df.groupBy("task").applyInArrow(
        find_edges, "component long, smallest long"
    )


def _find_spanning_edges(rows: pa.Table, similarity: SimilaritySettings) -> pa.Table:
    """Link each component to the smallest id reachable in its comparison group, skipping pairs already connected."""
    rows = rows.sort_by([("meeting", "ascending"), ("component", "ascending")])
    group_ids = rows["meeting"].to_numpy()
    components = rows["component"].to_numpy()
    signatures = unpack_records(rows["signature"], np.uint8)[0].reshape(len(rows), -1)
    hashes, bounds = unpack_records(rows["shingles"], np.uint64)
    _, shingle_ids, doc_freqs = np.unique(
        hashes, return_inverse=True, return_counts=True
    )
    sizes = np.diff(bounds)
    in_doc = np.zeros(len(doc_freqs), np.bool_)
    labels = components.copy()
    min_agreement = similarity.min_agreement()
    shared_counts = np.diff(sizes_to_offsets(doc_freqs[shingle_ids] > 1)[bounds])

    def meets_threshold(
        overlap: np.ndarray, doc: int, candidates: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= similarity.min_pct * (
            sizes[doc] + sizes[candidates] - overlap
        )

    for doc, end in enumerate(
        np.searchsorted(group_ids, group_ids, side="right").tolist()
    ):
        candidates = doc + np.flatnonzero(labels[doc:end] != labels[doc])
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_counts[doc], shared_counts[candidates]),
                doc,
                candidates,
            )
        ]
        candidates = candidates[
            (signatures[candidates] == signatures[doc]).sum(axis=1) >= min_agreement
        ]
        if not len(candidates):
            continue
        doc_shingles = shingle_ids[bounds[doc] : bounds[doc + 1]]
        lengths = sizes[candidates]
        in_doc[doc_shingles] = True
        hits = in_doc[
            shingle_ids[
                np.repeat(bounds[candidates], lengths) + concat_aranges(lengths)
            ]
        ]
        in_doc[doc_shingles] = False
        overlap = np.add.reduceat(hits, sizes_to_offsets(lengths)[:-1], dtype=np.int64)
        labels_to_merge = np.append(
            labels[candidates[meets_threshold(overlap, doc, candidates)]], labels[doc]
        )
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    changed = labels != components
    return pa.table({"component": components[changed], "smallest": labels[changed]})


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and each text's bounds."""
    lowered = to_text_buffer(texts).lowered()
    words = find_words(lowered)
    word_hashes = hash_ranges(lowered.data, words.starts, words.ends)
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    # Zero-pad between texts so that a text shorter than one shingle needs no special case.
    padded = np.insert(word_hashes, np.repeat(words.bounds[1:], shingle_words - 1), 0)
    window_hashes = padded
    for step in range(1, shingle_words):
        window_hashes = splitmix64_mix(window_hashes[:-1]) + padded[step:]
    starts = words.bounds[:-1] + (shingle_words - 1) * np.arange(len(word_counts))
    return distinct_per_text(
        window_hashes[
            np.repeat(starts, shingle_counts) + concat_aranges(shingle_counts)
        ],
        sizes_to_offsets(shingle_counts),
    )


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, similarity: SimilaritySettings
) -> np.ndarray:
    """Compute each set's MinHash signature using multiply-add hashes modulo 2 ** 32 with random odd multipliers."""
    rng = np.random.default_rng(similarity.seed)
    multipliers, addends = rng.integers(
        2**32, size=(2, similarity.hashes, 1), dtype=np.uint32
    )
    multipliers |= 1
    keys = shingles.astype(np.uint32)
    signatures = np.full((len(bounds) - 1, similarity.hashes), 2**32 - 1, np.uint32)
    for signature, set_start, set_end in zip(
        signatures, bounds[:-1].tolist(), bounds[1:].tolist()
    ):
        for start in range(set_start, set_end, _SHINGLE_BATCH_SIZE):
            hashes = (
                multipliers * keys[start : min(set_end, start + _SHINGLE_BATCH_SIZE)]
            )
            hashes += addends
            np.minimum(signature, hashes.min(axis=1), out=signature)
    return signatures


def _compute_lsh_bands(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows_per_band = similarity.band_rows()
    num_bands = similarity.hashes // rows_per_band
    for batch in slice_batches(batches):
        shingles, bounds = compute_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.diff(bounds)
        signatures = compute_signatures(shingles, bounds, similarity)[sizes > 0]
        buckets = splitmix64_mix(np.arange(1, num_bands + 1, dtype=np.uint64))
        for row in range(rows_per_band):
            buckets = splitmix64_mix(
                buckets ^ signatures[:, row : num_bands * rows_per_band : rows_per_band]
            )
        bucket_lists = to_list_array(
            buckets.ravel().view(np.int64), sizes_to_offsets(num_bands * (sizes > 0))
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "n_shingles": sizes, "buckets": bucket_lists}
        )


def _compute_sets_and_signatures(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, bounds = compute_shingle_sets(batch["text"], similarity.shingle_words)
        # One byte per MinHash value is enough: equal values still match, and a collision only costs an exact check.
        signatures = compute_signatures(shingles, bounds, similarity).astype(np.uint8)
        packed = pack_records(
            signatures.ravel(), similarity.hashes * np.arange(len(bounds))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "signature": packed,
                "shingles": pack_records(shingles, bounds),
            }
        )


def _emit_shingle_occurrences(
    parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit each distinct shingle once per batch, with a ``text`` that contains it, packed by hash range partition."""
    for batch in slice_batches(batches, "shingles", _COUNT_BATCH_BYTES):
        hashes, bounds = unpack_records(batch["shingles"], np.uint64)
        shingles, first_indices, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        text_ids = batch["text"].to_numpy()[
            np.searchsorted(bounds, first_indices, side="right") - 1
        ]
        occurrences = np.rec.fromarrays(
            [shingles, text_ids, counts == 1], dtype=_OCCURRENCE_DTYPE
        )
        partition_ids, starts = np.unique(
            hash_to_partition(shingles, parts), return_index=True
        )
        yield pa.record_batch(
            {
                "part": partition_ids,
                "sightings": pack_records(
                    occurrences, np.append(starts, len(occurrences))
                ),
            }
        )


def _count_unique_shingles(rows: pa.Table) -> pa.Table:
    """Count, for each text, the shingles in this partition that occur in no other text."""
    occurrences = unpack_records(rows["sightings"], _OCCURRENCE_DTYPE)[0]
    _, first_indices, counts = np.unique(
        occurrences["shingle"], return_index=True, return_counts=True
    )
    singletons = occurrences[first_indices[counts == 1]]
    text_ids, unique_counts = np.unique(
        singletons["text"][singletons["is_single"]], return_counts=True
    )
    return pa.table({"text": text_ids, "unique": unique_counts})
