"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing with variable bin size and cost (Crainic et al., 2011). Pieces are placed longest
first, each into the open sequence it fits most tightly. If none has room, a new sequence is opened at the length with
the lowest cost per token that fits the piece. Finally, each sequence is resized to the cheapest length that fits its
contents. Only documents longer than the maximum sequence length are split, and no tokens are dropped.

Pieces are hash-partitioned into groups of bounded size that are packed independently. Each group is a random sample of
the corpus, so partitioning wastes at most the last few sequences of each group.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.errors import InputError
from riskloom.llm.grouping import get_num_groups, row_as_struct
from riskloom.llm.words import (
    concat_aranges,
    splitmix64_mix,
    text_digest,
    word_count,
    word_list,
)
from riskloom.runtime import materialize

# Cost of a training step in token equivalents: fixed overhead, a linear token term and a quadratic attention term.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 49_152
    for length in (512, 1_024, 2_048, 4_096, 8_192)
}
GROUP_PIECES = 50_000

_PLACEMENTS_SCHEMA = (
    "doc_id long, copy long, start long, length int, sequence_id long, offset int, capacity int, filled int, "
    "digest binary"
)
_SEQUENCE = "_sequence"
_PLACE = "_place"
_CUT = "_cut"


def pack_documents(
    docs: DataFrame,
    size: Column | None = None,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """Assign all tokens to sequences. ``costs`` maps allowed lengths to costs; ``size`` counts tokens (default: words).

    Returns one row per piece: tokens ``start`` up to ``start + length`` of ``doc_id`` go at ``offset`` in
    ``sequence_id``, which uses ``filled`` of its ``capacity`` tokens. Duplicate rows are all packed, numbered by
    ``copy``. Null is a valid id, and ``digest`` distinguishes texts that share an id. Null or empty texts produce no
    rows. Ties in length are broken by hash, so the output is deterministic. Empty input returns an empty result.
    """
    if not costs or min(costs) < 1:
        raise InputError(
            "at least one sequence length is needed, and all must be positive"
        )
    max_length = max(costs)
    num_tokens = word_count("text") if size is None else size.cast("long")
    counts_df = docs.groupBy(
        _doc_id_as_long(), num_tokens.alias("size"), text_digest(docs)
    ).count()
    copy_offset = F.sum("count").over(
        Window.partitionBy("doc_id", "size").orderBy("digest")
    ) - F.col("count")
    non_empty_df = materialize(counts_df.withColumn("earlier", copy_offset)).filter(
        F.col("size") > 0
    )
    pieces_df = non_empty_df.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(max_length)))
    )
    num_groups = get_num_groups(
        pieces_df.agg(F.sum("count")).first()[0] or 0, group_pieces
    )

    # Assign the copies of a piece to groups round-robin, so heavily duplicated documents do not cause skew.
    assigned_df = pieces_df.select(
        "doc_id",
        "digest",
        "earlier",
        "count",
        "start",
        F.least(F.col("size") - F.col("start"), F.lit(max_length))
        .cast("int")
        .alias("length"),
        F.xxhash64("doc_id", "size", "start").alias("draw"),
        F.explode(F.sequence(F.lit(0), F.least("count", F.lit(num_groups)) - 1)).alias(
            "first_copy"
        ),
    ).withColumn(
        "group",
        (F.pmod("draw", F.lit(num_groups)) + F.col("earlier") + F.col("first_copy"))
        % num_groups,
    )

    def pack_group(rows: pa.Table) -> pa.Table:
        first_copy = rows["first_copy"].to_numpy()
        repeats = -((first_copy - rows["count"].to_numpy()) // num_groups)
        row_indices = np.repeat(np.arange(len(rows)), repeats)
        copy_indices = (rows["earlier"].to_numpy() + first_copy)[
            row_indices
        ] + num_groups * concat_aranges(repeats)
        tiebreaker = splitmix64_mix(
            (rows["draw"].to_numpy()[row_indices] + copy_indices).view(np.uint64)
        )
        order = np.lexsort((tiebreaker, -rows["length"].to_numpy()[row_indices]))
        sorted_pieces = rows.take(row_indices[order])
        sequence_ids, offsets, capacities, filled = pack_best_fit(
            sorted_pieces["length"].to_pylist(), costs
        )
        return pa.table(
            {
                "doc_id": sorted_pieces["doc_id"],
                "copy": copy_indices[order],
                "start": sorted_pieces["start"],
                "length": sorted_pieces["length"],
                "sequence_id": sequence_ids.astype(np.int64) * num_groups
                + rows["group"][0].as_py(),
                "offset": offsets,
                "capacity": capacities[sequence_ids],
                "filled": filled[sequence_ids],
                "digest": sorted_pieces["digest"],
            }
        )

    return assigned_df.groupBy("group").applyInArrow(pack_group, _PLACEMENTS_SCHEMA)


def pack_best_fit(
    lengths: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, ...]:
    """Return each piece's sequence id and offset, followed by each sequence's final capacity and token count."""
    sizes = sorted(costs)
    initial_capacities = [
        min(sizes[i:], key=lambda size: costs[size] / size) for i in range(len(sizes))
    ]
    final_capacities = [
        min(sizes[i:], key=costs.__getitem__) for i in range(len(sizes))
    ]
    open_bins: list[tuple[int, int]] = []
    sequence_ids, offsets, filled = [], [], []
    for length in lengths:
        best_fit_index = bisect_left(open_bins, (length, 0))
        if best_fit_index < len(open_bins):
            free_space, sequence_id = open_bins.pop(best_fit_index)
        else:
            free_space = initial_capacities[bisect_left(sizes, length)]
            sequence_id = len(filled)
            filled.append(0)
        sequence_ids.append(sequence_id)
        offsets.append(filled[sequence_id])
        filled[sequence_id] += length
        if free_space > length:
            insort(open_bins, (free_space - length, sequence_id))
    capacities = [final_capacities[bisect_left(sizes, used)] for used in filled]
    return tuple(
        np.array(values, np.int32)
        for values in (sequence_ids, offsets, capacities, filled)
    )


def assemble_sequences(
    placements_df: DataFrame, docs: DataFrame, tokens: Column
) -> DataFrame:
    """Return one row per sequence with its unpadded ``tokens``, their count ``filled``, and piece metadata arrays.

    The arrays are ``doc_ids``, ``offsets``, ``copies``, ``starts`` and ``lengths``. The ``tokens`` argument must be the
    array whose size was used for packing. Rows with the same id and text are treated as duplicates.
    """
    keyed_docs_df = docs.select(
        F.struct(_doc_id_as_long(), text_digest(docs)).alias("key"),
        row_as_struct(docs).alias("row"),
    )
    keyed_placements_df = placements_df.select(
        F.struct(_doc_id_as_long(), "digest").alias("key"),
        row_as_struct(placements_df, "digest").alias(_PLACE),
    )
    joined_df = keyed_placements_df.join(
        keyed_docs_df.dropDuplicates(["key"]), "key"
    ).select(_PLACE, "row.*")

    # Text is far smaller than its token array, so shuffle the raw document unless only a slice of it is needed.
    placement = F.col(_PLACE)
    token_slice = F.slice(tokens, (placement.start + 1).cast("int"), placement.length)
    is_whole_doc = (placement.start == 0) & (placement.length < placement.capacity)
    payload_df = joined_df.select(
        _PLACE,
        F.when(is_whole_doc, row_as_struct(docs)).alias("row"),
        F.when(~is_whole_doc, token_slice).alias(_CUT),
    )
    shuffled_df = payload_df.withColumn(_SEQUENCE, placement.sequence_id).repartition(
        _SEQUENCE
    )
    shuffled_df = shuffled_df.select(_SEQUENCE, _PLACE, _CUT, "row.*")
    metadata_columns = [
        placement[name].alias(name) for name in ("offset", "doc_id", "copy", "start")
    ]
    piece_struct = F.struct(
        *metadata_columns, F.coalesce(_CUT, token_slice).alias("tokens")
    )
    sequences_df = shuffled_df.groupBy(F.col(_SEQUENCE).alias("sequence_id")).agg(
        F.max(placement.capacity).alias("capacity"),
        F.sort_array(F.collect_list(piece_struct)).alias("pieces"),
    )
    return sequences_df.select(
        "sequence_id",
        "capacity",
        F.flatten("pieces.tokens").alias("tokens"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.col("pieces.copy").alias("copies"),
        F.col("pieces.start").alias("starts"),
        F.transform("pieces", lambda piece: F.size(piece.tokens)).alias("lengths"),
    ).withColumn("filled", F.size("tokens"))


def build_word_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize documents into words, then pack and assemble them into sequences."""
    texts_df = docs.select("doc_id", "text")
    return assemble_sequences(pack_documents(texts_df), texts_df, word_list("text"))


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Return one row per piece, like ``pack_documents`` without ``digest``, with sizes from the assembled tokens."""
    piece_columns = F.inline(
        F.arrays_zip("doc_ids", "copies", "starts", "lengths", "offsets")
    )
    pieces_df = sequences_df.select(
        "sequence_id",
        "capacity",
        "filled",
        piece_columns.alias("doc_id", "copy", "start", "length", "offset"),
    )
    return pieces_df.select(
        "doc_id",
        "copy",
        "start",
        "length",
        "sequence_id",
        "offset",
        "capacity",
        "filled",
    )


def _doc_id_as_long() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")
