"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.reshape import literal_table
from riskloom.runtime import materialize

HOT_KEY_ROWS_SETTING = "spark.riskloom.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Caps the broadcast table of hot keys at 1 / MIN_HOT_KEY_FRACTION rows. A key below this fraction of all hot-key rows
# is smaller than the average task on any cluster, so it is not salted.
MIN_HOT_KEY_FRACTION = 1 / 4_000_000

_MAX_COLLECTED_KEYS = 1_000
_SALT = "_salt"
_SPREAD = "_spread"
_HASH = "_key_hash"


@dataclass(frozen=True)
class HotKeys:
    """Hot keys and the number of salt buckets for each. ``spreads`` is None if there are no hot keys.

    Keys are stored as hashes to keep personal identifiers out of query plans and logs. Treating a key as hot only
    affects how its rows are partitioned, never the result.
    """

    spreads: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.spreads is not None

    def with_spread(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        hashed = rows.withColumn(_HASH, F.xxhash64(*keys))
        return (
            hashed.join(F.broadcast(self.spreads), _HASH, "left")
            .drop(_HASH)
            .fillna({_SPREAD: 1})
        )

    def split(
        self, rows: DataFrame, *keys: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into two DataFrames: rows with regular keys and rows with hot keys."""
        annotated = self.with_spread(rows, *keys)
        return annotated.filter(F.col(_SPREAD) == 1).drop(_SPREAD), annotated.filter(
            F.col(_SPREAD) > 1
        ).drop(_SPREAD)


def find_hot_keys(
    rows: DataFrame, *keys: Column | str, weight: Column | None = None
) -> HotKeys:
    """Find keys with more than ``spark.riskloom.hotKeyRows`` rows by counting key hashes. Null keys are included.

    If ``rows`` is pre-aggregated, ``weight`` gives the number of source rows that each row represents.
    """
    spark = rows.sparkSession
    threshold = int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))
    row_count = F.count("*") if weight is None else F.sum(weight)
    hot_counts = (
        rows.groupBy(F.xxhash64(*keys).alias(_HASH))
        .agg(row_count.alias("count"))
        .filter(F.col("count") > threshold)
    )
    collected = hot_counts.orderBy(_HASH).limit(_MAX_COLLECTED_KEYS + 1).collect()
    if not collected:
        return HotKeys()
    if len(collected) <= _MAX_COLLECTED_KEYS:
        hot_counts = literal_table(spark, [row.asDict() for row in collected])
    else:
        hot_counts = materialize(hot_counts)
        hot_counts = hot_counts.filter(
            F.col("count")
            > MIN_HOT_KEY_FRACTION * hot_counts.agg(F.sum("count")).first()[0]
        )
    return HotKeys(
        hot_counts.select(
            _HASH, F.ceil(F.col("count") / threshold).cast("int").alias(_SPREAD)
        )
    )


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a ``lookup`` table with at most one row per join key, salting the hot keys of ``rows``.

    The salt is a hash of ``row_id`` rather than a random number, so partitioning is deterministic across task retries.
    Pass ``hot_keys`` if the keys can be counted more cheaply than by computing ``rows``.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, *keys)
    if not hot_keys:
        return rows.join(lookup, list(keys), "left")
    cast_keys = [F.col(key).try_cast(rows.schema[key].dataType) for key in keys]
    salt = F.pmod(F.xxhash64(row_id), _SPREAD).cast("int")
    all_salts = F.sequence(F.lit(0), F.col(_SPREAD) - 1)
    salted = hot_keys.with_spread(rows, *keys).withColumn(_SALT, salt)
    replicated = hot_keys.with_spread(lookup, *cast_keys).withColumn(
        _SALT, F.explode(all_salts)
    )
    return salted.join(replicated, [*keys, _SALT], "left").drop(_SALT, _SPREAD)
