"""Exact substring deduplication across documents, using a distributed sparse suffix array.

Suffixes are sorted with a longest-common-prefix (LCP) merge sort (Bingmann, Sanders and Schimek, 2020). Each block of
documents sorts its suffixes locally and emits front-coded runs, and each partition of the array merges its runs with a
loser tree. The merge yields the LCP of adjacent suffixes, which identifies duplicates.

Sorting every suffix would shuffle fifty times the corpus size. Two optimisations avoid that without missing a match:

- Only suffixes that start at an *anchor* are sorted. A window's anchor is its minimiser: the substring of about half
  its length with the smallest hash. Equal windows therefore have the same anchor at the same offset. The sort key is
  the suffix followed by the bytes before the anchor, so one key represents all adjacent windows sharing that anchor.
- An initial shuffle of anchor fingerprints identifies anchors that occur only once. Their suffixes are not shuffled.

Keys are range-partitioned by anchor fingerprint, which balances partitions without sampling for boundaries. Equal keys
are deduplicated before the shuffle. To avoid skew, the windows of a hot anchor are partitioned individually by their
own fingerprints. Hashes are used only to select and partition suffixes; matches are determined by comparing bytes.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm.blocks import (
    Blocks,
    build_partition_index,
    compress_column,
    decompress_column,
    pack_records,
    hash_to_partition,
    unpack_records,
)
from riskloom.llm.runs import (
    decode,
    front_encode,
    merge_runs,
    common_prefix_lengths,
    argsort_keys,
)
from riskloom.llm.words import (
    TextBuffer,
    concat_aranges,
    sliding_uint64,
    to_text_buffer,
    select_id_and_text,
    is_run_start,
    to_list_array,
    sizes_to_offsets,
    splitmix64_mix,
)

BLOCK_BYTES = 6 * 2**20
HOT_ANCHOR_COUNT = 50_000

_WINDOW_BATCH_SIZE = 2**15
_KEY_BATCH_SIZE = 2**17
_UNIQUE, _REPEATED, _HOT = range(3)

_OCCURRENCE_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u2")])
_ENTRY_DTYPE = np.dtype([("shared", "<u2"), ("key", "<u4"), ("doc_id", "<i8")])
# ``shifts`` is a bitmask: bit ``s`` represents the window that starts ``s`` bytes before the anchor.
_LOCATION_DTYPE = np.dtype([("key", "<u4"), ("position", "<u4"), ("shifts", "<u4")])
_MATCH_DTYPE = np.dtype([("key", "<u4"), ("shifts", "<u4")])


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_anchor_count: int = HOT_ANCHOR_COUNT,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (UTF-8 byte offsets, end
    exclusive) and the ``kept`` bytes, which may contain partial characters. Matches are computed on the original input
    and never cross document boundaries.

    Null text is treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicates within a document, or
    between rows with the same id, are kept. Null ids sort last. Empty input produces an empty result.
    """
    if not 1 <= min_bytes <= 1_000:
        raise InputError("repeats can be 1 to 1,000 bytes long")
    blocks = Blocks.of(
        select_id_and_text(docs).withColumn("text", F.col("text").cast("binary")),
        block_bytes,
    )
    sorter = _SuffixSort(
        min_bytes,
        min(min_bytes // 2 + 1, min_bytes - 1, 31),
        blocks.count,
        hot_anchor_count,
    )
    routing_schema = "block int, part int"
    anchor_counts = blocks.each(
        sorter.report_anchors, f"{routing_schema}, sightings binary"
    )
    anchor_states = blocks.each_part(
        anchor_counts, sorter.classify_anchors, f"{routing_schema}, states binary"
    )
    runs = blocks.each_with(
        anchor_states,
        sorter.sorted_runs,
        f"{routing_schema}, entries binary, tails binary, places binary",
    )
    matches = blocks.each_part(
        runs, sorter.judge_runs, f"{routing_schema}, verdicts binary, places binary"
    )
    output_schema = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    return blocks.each_with(matches, sorter.cut_texts, output_schema)


class _Anchors(NamedTuple):
    """Anchor positions, each shared by the windows that start ``nearest`` to ``farthest`` bytes before it."""

    position: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def take(self, indices: np.ndarray | slice) -> _Anchors:
        return _Anchors(*(values[indices] for values in self))


@dataclass(frozen=True)
class _SuffixSort:
    """The five deduplication passes. A window is ``window`` bytes long, with its anchor at offset ``reach`` or less.

    A sort key consists of the suffix at the anchor, the preceding bytes in reverse order, ``nearest`` and ``farthest``.
    Bytes outside all of the key's windows are zeroed.
    """

    window: int
    reach: int
    parts: int
    hot_count: int

    @property
    def width(self) -> int:
        return self.window + self.reach + 2

    def report_anchors(self, docs: pa.Table) -> pa.Table:
        texts = to_text_buffer(docs["text"])
        fingerprints = _compute_fingerprints(
            texts, self._anchors(texts).position, self.window - self.reach
        )
        fingerprints, counts = np.unique(fingerprints, return_counts=True)
        routing_columns, bounds = build_partition_index(
            docs, hash_to_partition(fingerprints, self.parts)
        )
        occurrences = np.rec.fromarrays(
            [fingerprints, np.minimum(counts, 2**16 - 1)], dtype=_OCCURRENCE_DTYPE
        )
        return pa.table(
            {**routing_columns, "sightings": pack_records(occurrences, bounds)}
        )

    def classify_anchors(self, anchor_counts: pa.Table) -> pa.Table:
        occurrences, bounds = unpack_records(
            anchor_counts["sightings"], _OCCURRENCE_DTYPE
        )
        anchor_ids = np.unique(occurrences["fingerprint"], return_inverse=True)[1]
        states = np.digitize(
            np.bincount(anchor_ids, occurrences["count"]), [2, max(2, self.hot_count)]
        ).astype(np.uint8)
        return anchor_counts.select(["block", "part"]).append_column(
            "states", pack_records(states[anchor_ids], bounds)
        )

    def sorted_runs(self, docs: pa.Table, anchor_states: pa.Table) -> pa.Table:
        texts = to_text_buffer(docs["text"])
        anchors = self._anchors(texts)
        fingerprints = _compute_fingerprints(
            texts, anchors.position, self.window - self.reach
        )
        states = unpack_records(anchor_states["states"], np.uint8)[0][
            np.unique(fingerprints, return_inverse=True)[1]
        ]

        keys_per_anchor = np.choose(
            states, [0, 1, anchors.farthest - anchors.nearest + 1]
        )
        anchor_ids = np.repeat(np.arange(len(states)), keys_per_anchor)
        anchors, fingerprints, is_hot = (
            anchors.take(anchor_ids),
            fingerprints[anchor_ids],
            states[anchor_ids] == _HOT,
        )
        shifts = anchors.nearest[is_hot] + concat_aranges(
            keys_per_anchor[states == _HOT]
        )
        anchors.nearest[is_hot] = anchors.farthest[is_hot] = shifts
        fingerprints[is_hot] = _compute_fingerprints(
            texts, anchors.position[is_hot] - shifts, self.window
        )

        batches = [
            slice(start, start + _KEY_BATCH_SIZE)
            for start in range(0, len(fingerprints) or 1, _KEY_BATCH_SIZE)
        ]
        runs = [
            self._runs(
                docs, texts, anchors.take(batch), fingerprints[batch], batch.start
            )
            for batch in batches
        ]
        return pa.concat_tables(runs)

    def judge_runs(self, runs: pa.Table) -> pa.Table:
        entries, bounds = unpack_records(
            decompress_column(runs["entries"]), _ENTRY_DTYPE
        )
        run_lcps = entries["shared"].astype(np.int64)
        tails = unpack_records(decompress_column(runs["tails"]), np.uint8)[0]
        order, lcps = merge_runs(run_lcps, tails, bounds, self.width)
        doc_ids = entries["doc_id"][order]
        is_new_key = lcps < self.width
        key_ids = np.cumsum(is_new_key) - 1
        key_starts = np.flatnonzero(is_new_key)
        left_context = decode(
            run_lcps, tails, self.width, order[key_starts], first_column=self.window
        )
        min_doc_ids = np.minimum.reduceat(doc_ids, key_starts)
        shifts = np.where(
            doc_ids > min_doc_ids[key_ids],
            _shift_range_mask(left_context[:, -2], left_context[:, -1])[key_ids],
            0,
        )

        # Distinct keys with the same anchor may still have windows in common.
        anchor_ids = np.cumsum(lcps[key_starts] < self.window - self.reach)
        shares_anchor = np.bincount(anchor_ids)[anchor_ids] > 1
        candidate_rows = np.flatnonzero(shares_anchor[key_ids])
        candidate_keys = (np.cumsum(shares_anchor) - 1)[key_ids[candidate_rows]]
        for shift, window_min_ids in enumerate(
            self._first_holders(
                lcps[key_starts][shares_anchor],
                left_context[shares_anchor],
                min_doc_ids[shares_anchor],
            )
        ):
            shifts[
                candidate_rows[window_min_ids[candidate_keys] < doc_ids[candidate_rows]]
            ] |= (1 << shift)

        matches = np.empty(len(entries), _MATCH_DTYPE)
        matches["key"], matches["shifts"][order] = entries["key"], shifts
        return runs.select(["block", "part", "places"]).add_column(
            2, "verdicts", pack_records(matches, bounds)
        )

    def cut_texts(self, docs: pa.Table, match_results: pa.Table) -> pa.Table:
        data, offsets = to_text_buffer(docs["text"])
        locations = unpack_records(
            decompress_column(match_results["places"]), _LOCATION_DTYPE
        )[0]
        matches = unpack_records(match_results["verdicts"], _MATCH_DTYPE)[0]
        shifts_by_key = np.zeros(len(locations), np.uint32)
        shifts_by_key[matches["key"]] = matches["shifts"]
        positions = locations["position"].astype(np.int64)
        shifts = locations["shifts"] | shifts_by_key[locations["key"]]
        is_duplicate = np.zeros(len(data) + 2, np.bool_)
        for shift in range(self.reach + 1):
            is_duplicate[positions[(shifts >> shift) & 1 == 1] - shift + 1] = True

        transitions = np.flatnonzero(is_duplicate[1:] != is_duplicate[:-1])
        starts, ends = _merge_spans(
            transitions[::2], transitions[1::2] + self.window - 1, offsets
        )
        segment_lengths = np.diff(
            np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [len(data)]])
        )
        retained_bytes = np.frombuffer(data, np.uint8)[
            np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
        ]
        bounds = np.searchsorted(starts, offsets)
        doc_starts = np.repeat(offsets[:-1], np.diff(bounds))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, bounds),
                "kept": pack_records(
                    retained_bytes, offsets - sizes_to_offsets(ends - starts)[bounds]
                ),
            }
        )

    def _anchors(self, texts: TextBuffer) -> _Anchors:
        sizes = np.diff(texts.offsets)
        window_counts = np.maximum(sizes - self.window + 1, 0)
        is_window_start = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([window_counts, sizes - window_counts]).ravel(),
        )
        positions = np.arange(_WINDOW_BATCH_SIZE + self.reach, dtype=np.uint64)
        anchor_batches = [
            (np.empty(0, np.int64), np.empty(0, np.uint8), np.empty(0, np.uint8))
        ]
        for batch_start in range(
            0, len(is_window_start) - self.window + 1, _WINDOW_BATCH_SIZE
        ):
            data = texts.data[
                batch_start : batch_start + _WINDOW_BATCH_SIZE + self.window - 1
            ]
            num_windows = len(data) - self.window + 1
            # Store the position in the low 16 bits so that hash ties resolve to the leftmost substring.
            hashes = _rolling_hashes(data, self.window - self.reach)
            ranks = hashes & ~np.uint64(2**16 - 1) | positions[: len(hashes)]
            min_positions = _sliding_minima(ranks, self.reach + 1).astype(np.uint16)
            window_anchors = np.where(
                is_window_start[batch_start : batch_start + num_windows],
                min_positions,
                2**16 - 1,
            )
            run_starts = np.flatnonzero(is_run_start(window_anchors))
            is_valid = is_window_start[batch_start + run_starts]
            run_starts, run_ends = (
                run_starts[is_valid],
                np.append(run_starts[1:], num_windows)[is_valid] - 1,
            )
            anchor_offsets = window_anchors[run_starts].astype(np.int64)
            anchor_batches.append(
                (
                    batch_start + anchor_offsets,
                    (anchor_offsets - run_ends).astype(np.uint8),
                    (anchor_offsets - run_starts).astype(np.uint8),
                )
            )
        return _Anchors(*map(np.concatenate, zip(*anchor_batches)))

    def _keys(self, texts: TextBuffer, anchors: _Anchors) -> np.ndarray:
        padded = np.frombuffer(
            bytes(self.reach) + texts.data + bytes(self.window), np.uint8
        )
        context = sliding_window_view(padded, self.reach + self.window)[
            anchors.position
        ]
        shifts = np.arange(self.reach + 1)[:, None]
        suffixes = (
            context[:, self.reach :]
            * (np.arange(self.window) < self.window - shifts)[anchors.nearest]
        )
        left_context = (
            context[:, : self.reach][:, ::-1]
            * (np.arange(self.reach) < shifts)[anchors.farthest]
        )
        return np.column_stack(
            [suffixes, left_context, anchors.nearest, anchors.farthest]
        )

    def _runs(
        self,
        docs: pa.Table,
        texts: TextBuffer,
        anchors: _Anchors,
        fingerprints: np.ndarray,
        key_offset: int,
    ) -> pa.Table:
        """Build one front-coded run per partition, plus a pass-through row with this block's key locations."""
        doc_ids = docs["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        keys = self._keys(texts, anchors)
        partition_ids = hash_to_partition(fingerprints, self.parts)
        order = argsort_keys(keys)
        order = order[np.argsort(partition_ids[order], kind="stable")]
        keys = keys[order]
        partition_ids = partition_ids[order]
        anchors = anchors.take(order)
        key_doc_ids = doc_ids[
            np.searchsorted(texts.offsets, anchors.position, side="right") - 1
        ]
        lcps = np.where(is_run_start(partition_ids), 0, common_prefix_lengths(keys))

        # Documents are ordered by id and the sort is stable, so deduplicating keys keeps the one with the smallest id.
        is_new_key = lcps < self.width
        key_ids = np.cumsum(is_new_key) - 1
        local_matches = np.where(
            key_doc_ids > key_doc_ids[is_new_key][key_ids],
            _shift_range_mask(anchors.nearest, anchors.farthest),
            0,
        )
        locations = np.rec.fromarrays(
            [key_offset + key_ids, anchors.position, local_matches],
            dtype=_LOCATION_DTYPE,
        )
        entries = np.rec.fromarrays(
            [
                lcps[is_new_key],
                key_offset + key_ids[is_new_key],
                key_doc_ids[is_new_key],
            ],
            dtype=_ENTRY_DTYPE,
        )

        routing_columns, bounds = build_partition_index(docs, partition_ids[is_new_key])
        block_id = np.int32(docs["block"][0].as_py())
        bounds = np.append(bounds, bounds[-1])
        return pa.table(
            {
                **{
                    name: np.append(column, block_id)
                    for name, column in routing_columns.items()
                },
                "entries": compress_column(pack_records(entries, bounds)),
                "tails": compress_column(
                    pack_records(
                        front_encode(keys, lcps),
                        sizes_to_offsets(self.width - lcps[is_new_key])[bounds],
                    )
                ),
                "places": compress_column(
                    pack_records(locations, [*[0] * (len(bounds) - 1), len(locations)])
                ),
            }
        )

    def _first_holders(
        self, lcps: np.ndarray, left_context: np.ndarray, doc_ids: np.ndarray
    ) -> list[np.ndarray]:
        """For each shift and sorted key, return the minimum document id among the keys with the same window.

        Two windows are equal if they match on both sides of the anchor. Matching suffixes are adjacent in the merged
        order, and matching left contexts are adjacent when sorted by ``left_context``.
        """
        order = argsort_keys(left_context)
        left_lcps = common_prefix_lengths(left_context[order])
        left_group_ids = np.empty(len(order), np.int64)
        min_ids_by_shift = []
        for shift in range(self.reach + 1):
            left_group_ids[order] = np.cumsum(left_lcps < shift)
            active_keys = np.flatnonzero(
                (left_context[:, -2] <= shift) & (shift <= left_context[:, -1])
            )
            composite_keys = (
                np.cumsum(lcps < self.window - shift)[active_keys] * (len(order) + 1)
                + left_group_ids[active_keys]
            )
            window_ids = np.unique(composite_keys, return_inverse=True)[1]
            min_id_by_window, min_id_by_key = np.full(
                (2, len(order)), np.iinfo(np.int64).max
            )
            np.minimum.at(min_id_by_window, window_ids, doc_ids[active_keys])
            min_id_by_key[active_keys] = min_id_by_window[window_ids]
            min_ids_by_shift.append(min_id_by_key)
        return min_ids_by_shift


def _shift_range_mask(min_shift: np.ndarray, max_shift: np.ndarray) -> np.ndarray:
    return (2 << max_shift.astype(np.int64)) - (1 << min_shift.astype(np.int64))


def _limb_masks(length: int) -> list[tuple[int, np.uint64]]:
    return [
        (offset, np.uint64(256 ** min(8, length - offset) - 1))
        for offset in range(0, length, 8)
    ]


def _rolling_hashes(data: bytes, length: int) -> np.ndarray:
    """Compute a fast hash of every substring of ``length`` bytes. Only the high bits are well mixed."""
    limbs = sliding_uint64(data).copy()
    hashes = np.ones(len(data) - length + 1, np.uint64)
    for offset, mask in _limb_masks(length):
        hashes += limbs[offset : offset + len(hashes)] & mask
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _compute_fingerprints(
    texts: TextBuffer, starts: np.ndarray, length: int
) -> np.ndarray:
    limbs = sliding_uint64(texts.data)
    hashes = np.ones(len(starts), np.uint64)
    for offset, mask in _limb_masks(length):
        hashes = splitmix64_mix(hashes + (limbs[starts + offset] & mask))
    return hashes


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted spans that overlap or are adjacent, splitting them at document boundaries."""
    has_gap = starts[1:] > ends[:-1]
    starts = np.append(starts[:1], starts[1:][has_gap])
    ends = np.append(ends[:-1][has_gap], ends[-1:])
    boundaries = np.unique(offsets)
    split_points = boundaries[
        np.searchsorted(starts, boundaries)
        > np.searchsorted(ends, boundaries, side="right")
    ]
    return np.sort(np.append(starts, split_points)), np.sort(
        np.append(ends, split_points)
    )
