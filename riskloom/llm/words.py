"""Words of texts: as column expressions, and as NumPy arrays for tasks that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_BYTES = b" \t\n\v\f\r"

# Which bytes belong to a word, and which to a term: a word without its ASCII punctuation.
WORD_BYTES = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
TERM_BYTES = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just the two columns that most operators read, with a null text as an empty one."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )


def text_digest(docs: DataFrame) -> Column:
    """A ``digest`` that tells different texts apart. It is empty for a null text, and in a table without texts."""
    text = F.col("text") if "text" in map(str.lower, docs.columns) else F.lit(None)
    return F.unhex(F.coalesce(F.md5(text.cast("string")), F.lit(""))).alias("digest")


def word_count(text: Column | str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def word_list(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


class TextBuffer(NamedTuple):
    """UTF-8 texts end to end; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def lowered(self) -> TextBuffer:
        """With A to Z in lower case."""
        return TextBuffer(self.data.lower(), self.offsets)


class WordSpans(NamedTuple):
    """Byte ranges of words; those of text ``i`` are numbers ``bounds[i]`` up to ``bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """The rows in slices with about ``size`` bytes in ``column``, which bounds a task's arrays. No value is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        firsts = np.flatnonzero(
            is_run_start(sizes_to_offsets(sizes)[:-1] // size)
        ).tolist()
        for first, last in zip(firsts, [*firsts[1:], len(sizes)]):
            yield batch.slice(first, last - first)


def to_text_buffer(column: pa.Array | pa.ChunkedArray) -> TextBuffer:
    """A string or binary column without nulls as one run of bytes."""
    values = column.cast(pa.large_binary())
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    offsets = sizes_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return TextBuffer(b"", offsets)
    first = np.frombuffer(values.buffers()[1], np.int64, values.offset + 1)[-1]
    return TextBuffer(
        values.buffers()[2].slice(first, offsets[-1]).to_pybytes(), offsets
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``end_to_end``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_words(texts: TextBuffer, member_bytes: bytes = WORD_BYTES) -> WordSpans:
    member = np.frombuffer(texts.data.translate(member_bytes), np.bool_)
    joined = np.zeros(len(member) + 1, np.bool_)
    joined[1:-1] = member[1:] & member[:-1]
    joined[texts.offsets] = False
    starts = np.flatnonzero(member & ~joined[:-1])
    return WordSpans(
        starts,
        np.flatnonzero(member & ~joined[1:]) + 1,
        np.searchsorted(starts, texts.offsets),
    )


def hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, read eight bytes at a time."""
    limbs = sliding_uint64(data)
    lengths = ends - starts
    hashes = splitmix64_mix(
        splitmix64_mix(limbs[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64)
    )
    longer = np.flatnonzero(lengths > 8)
    more = (lengths[longer] - 1) // 8
    owner = np.repeat(longer, more)
    skip = 8 * (concat_aranges(more) + 1)
    limb = (
        limbs[starts[owner] + skip]
        & _LOW_BYTE_MASKS[np.minimum(lengths[owner] - skip, 8)]
    )
    np.add.at(
        hashes, owner, splitmix64_mix(limb ^ splitmix64_mix(skip.astype(np.uint64)))
    )
    return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """For every position, the next eight bytes as one number."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of 64-bit numbers in which every bit affects every other."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def distinct_per_text(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's hashes in order and without repeats, with their new bounds."""
    ordered = hashes.copy()
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        ordered[first:last].sort()
    fresh = is_run_start(ordered)
    fresh[bounds[bounds < len(ordered)]] = True
    kept = np.flatnonzero(fresh)
    return ordered[kept], np.searchsorted(kept, bounds)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True where a run of equal values begins."""
    first = np.ones(len(values), np.bool_)
    first[1:] = values[1:] != values[:-1]
    return first


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where items of these sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_aranges(sizes: np.ndarray) -> np.ndarray:
    """``0, 1, ..., size - 1`` for each of the sizes in turn."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)
