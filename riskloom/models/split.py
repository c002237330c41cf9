"""Exact, reproducible stratified splits and folds that never sort or shuffle the table.

Within each class, rows are ranked by a seeded hash of their id; by default the first 20% form the test set and the rest
are divided into equal folds. Only the boundary hashes are needed, and they are found by radix selection: each pass
resolves 12 more bits of every boundary, and only the first two need a full table scan. Assignment is then a plain
column expression, independent of row order and partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.logic import all_of, count_true, first_match
from riskloom.functions.numbers import is_binary, is_finite, percent
from riskloom.operators.reshape import explode_records
from riskloom.runtime import materialize
from riskloom.sources.datasets import LABEL, Dataset

SEED = 42
TEST_SIZE = 0.2
FOLDS = 5
MAX_RATE_GAP = 0.01

_BITS_PER_PASS = 12
_FIRST_SHIFT = 64 - _BITS_PER_PASS
# Above this many candidates for a boundary, further passes are likely, so the candidates are materialized for reuse.
_MAX_SINGLE_PASS_ROWS = 64


def is_usable(dataset: Dataset) -> Column:
    """Return whether a row is usable for training: all features are present and finite, and the label is 0 or 1."""
    return all_of(
        [
            is_binary(F.col(LABEL)),
            *[is_finite(F.col(name)) for name in dataset.numerical],
            *[F.col(name).isNotNull() for name in dataset.categorical],
        ]
    )


@dataclass(frozen=True)
class StratifiedSplit:
    """Per-class row counts of the test set and folds (``sizes``), and lower hash bounds of non-empty folds (``cuts``)."""

    row_id: str
    seed: int
    sizes: Mapping[int, list[int]]
    cuts: Mapping[int, list[int]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        id_col: str,
        test_size: float = TEST_SIZE,
        num_folds: int = FOLDS,
        seed: int = SEED,
    ) -> StratifiedSplit:
        """Compute the split boundaries for labelled ``rows``. Values in ``id_col`` must be unique."""
        hashes_df = rows.select(LABEL, _shuffle_key(id_col, seed).alias("key"))
        histograms = _count_prefixes(
            hashes_df.withColumn("parent", F.lit(0)), _FIRST_SHIFT
        )
        sizes, searches = {}, []
        for (label, _), histogram in histograms.items():
            total = sum(histogram.values())
            test_count = math.floor(total * test_size + 0.5)
            sizes[label] = [
                test_count,
                *(
                    len(range(fold, total - test_count, num_folds))
                    for fold in range(num_folds)
                ),
            ]
            ranks = (rank for rank in accumulate(sizes[label]) if rank < total)
            searches += [
                _BoundarySearch(label, 0, rank, total).narrowed(histogram)
                for rank in ranks
            ]
        boundaries = sorted(_find_split_boundaries(hashes_df, searches, _FIRST_SHIFT))
        return cls(
            id_col,
            seed,
            sizes,
            {
                label: [cut for cut_label, cut in boundaries if cut_label == label]
                for label in sizes
            },
        )

    @property
    def test_rows(self) -> int:
        return sum(sizes[0] for sizes in self.sizes.values())

    @property
    def train_rows(self) -> int:
        return sum(self.class_sizes().values())

    def class_sizes(self, holdout_fold: int | None = None) -> dict[int, int]:
        """Return the training row count per class, excluding ``holdout_fold`` if given."""
        return {
            label: sum(
                size for fold, size in enumerate(sizes[1:]) if fold != holdout_fold
            )
            for label, sizes in self.sizes.items()
        }

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``split_name`` (train or test) and ``fold_no`` (null for test rows)."""
        key = _shuffle_key(self.row_id, self.seed)
        bucket = first_match(
            [
                (F.col(LABEL) == label, count_true(key >= cut for cut in cuts))
                for label, cuts in self.cuts.items()
            ]
        )
        is_train = F.col("_part") > 0
        return (
            rows.withColumn("_part", bucket.cast("int"))
            .withColumns(
                {
                    "split_name": F.when(is_train, "train").when(~is_train, "test"),
                    "fold_no": F.when(is_train, F.col("_part") - 1),
                }
            )
            .drop("_part")
        )


def split_summary(split_df: DataFrame) -> DataFrame:
    """Summarise class counts overall and per split; ``is_balanced`` means train and test default rates are similar."""
    filters = {
        "all": F.lit(True),
        "train": F.col("split_name") == "train",
        "test": F.col("split_name") == "test",
    }
    counts_df = split_df.agg(
        *[
            F.count_if(condition).alias(f"{name}_rows")
            for name, condition in filters.items()
        ],
        *[
            F.count_if(condition & (F.col(LABEL) == 1)).alias(f"{name}_defaults")
            for name, condition in filters.items()
        ],
    )
    rate_gap = F.abs(
        F.try_divide("train_defaults", "train_rows")
        - F.try_divide("test_defaults", "test_rows")
    )

    def build_summary_row(split_name: str) -> dict[str, Column | str]:
        row_count = F.col(f"{split_name}_rows")
        defaults = F.col(f"{split_name}_defaults")
        return {
            "split_name": split_name,
            "row_count": row_count,
            "non_defaults": row_count - defaults,
            "defaults": defaults,
            "non_default_pct": percent(row_count - defaults, row_count),
            "default_pct": percent(defaults, row_count),
            "is_balanced": rate_gap < MAX_RATE_GAP,
        }

    return counts_df.select(explode_records(map(build_summary_row, filters)))


class _BoundarySearch(NamedTuple):
    """Search state for a boundary at 0-based ``rank`` among the class's ``rows`` whose hash starts with ``prefix``."""

    label: int
    prefix: int
    rank: int
    rows: int

    def narrowed(self, histogram: Mapping[int, int]) -> _BoundarySearch:
        prefixes = sorted(histogram)
        offsets = list(
            accumulate((histogram[prefix] for prefix in prefixes), initial=0)
        )
        index = bisect_right(offsets, self.rank) - 1
        return _BoundarySearch(
            self.label,
            prefixes[index],
            self.rank - offsets[index],
            histogram[prefixes[index]],
        )


def _find_split_boundaries(
    hashes_df: DataFrame, searches: list[_BoundarySearch], shift: int
) -> Iterator[tuple[int, int]]:
    """Yield the label and hash of each boundary, given searches whose lowest ``shift`` bits are unresolved."""
    yield from (
        (search.label, search.prefix << shift)
        for search in searches
        if search.rank == 0 or shift == 0
    )
    searches = [search for search in searches if search.rank > 0 and shift > 0]
    if searches:
        prefixes = [search.prefix for search in searches]
        candidates_df = hashes_df.withColumn(
            "parent", F.shiftright("key", shift)
        ).filter(F.col("parent").isin(prefixes))
        if any(search.rows > _MAX_SINGLE_PASS_ROWS for search in searches):
            candidates_df = materialize(candidates_df)
        shift = max(shift - _BITS_PER_PASS, 0)
        histograms = _count_prefixes(candidates_df, shift)
        narrowed_searches = [
            search.narrowed(histograms[search.label, search.prefix])
            for search in searches
        ]
        yield from _find_split_boundaries(candidates_df, narrowed_searches, shift)


def _shuffle_key(id_col: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), id_col)


def _count_prefixes(
    hashes_df: DataFrame, shift: int
) -> dict[tuple[int, int], dict[int, int]]:
    """Count rows per child hash prefix for each class and parent prefix; a parent has at most 4096 children."""
    histograms: dict[tuple[int, int], dict[int, int]] = defaultdict(dict)
    for label, parent, prefix, count in (
        hashes_df.groupBy(LABEL, "parent", F.shiftright("key", shift)).count().collect()
    ):
        histograms[label, parent][prefix] = count
    return histograms
