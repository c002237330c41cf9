"""Joins and group aggregations that are robust to key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.runtime import materialize

BROADCAST_ROWS_CONF_KEY = "spark.riskloom.llm.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

_SALT_COL = "_salt"


def get_num_groups(total: float, group_size: int) -> int:
    """Return ``total / group_size`` rounded up, with a minimum of one."""
    return max(1, int(-(-total // group_size)))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_count(
    df: DataFrame, rows_per_partition: int = 200_000
) -> tuple[DataFrame, int]:
    """Materialise ``df`` to shared storage and return it, coalesced according to its size, with its row count."""
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    num_partitions = max(
        get_num_groups(row_count, rows_per_partition),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return materialized_df.coalesce(num_partitions), row_count


def can_broadcast(df: DataFrame, row_count: int) -> bool:
    """Return whether ``row_count`` is within the broadcast threshold. Assumes narrow, fixed-width rows."""
    return row_count <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_CONF_KEY, str(DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    return F.broadcast(df) if can_broadcast(df, row_count) else df


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows, keeping only groups that satisfy ``having``.

    A window function would sort a whole group in one task. Instead, each group is pre-aggregated and its result is
    replicated only to the salts present in its rows. Rows with a null key are dropped.
    """
    salted_df = _with_salt(df, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = salted_df.groupBy(*keys).agg(
        *agg_exprs, F.collect_set(_SALT_COL).alias(_SALT_COL)
    )
    filtered_groups = groups if having is None else groups.filter(having)
    return salted_df.join(
        filtered_groups.withColumn(_SALT_COL, F.explode(_SALT_COL)), [*keys, _SALT_COL]
    ).drop(_SALT_COL)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one row per key, salting the join key by the ``salt_by`` column."""
    salted_df = _with_salt(df, salt_by)
    salts = salted_df.groupBy(key).agg(F.collect_set(_SALT_COL).alias(_SALT_COL))
    return salted_df.join(
        lookup_df.join(salts, key).withColumn(_SALT_COL, F.explode(_SALT_COL)),
        [key, _SALT_COL],
        how,
    ).drop(_SALT_COL)


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, lookup_row_count: int, key: str, salt_by: str
) -> DataFrame:
    """Left-join a narrow lookup table, using a broadcast join if it is small enough and a salted join otherwise."""
    if can_broadcast(lookup_df, lookup_row_count):
        return df.join(F.broadcast(lookup_df), key, "left")
    return salted_join(df, lookup_df, key, salt_by, "left")


def row_as_struct(df: DataFrame, *exclude: str) -> Column:
    """Wrap the columns in a struct so that their names cannot collide with an operator's temporary columns."""
    return F.struct(
        *[
            "`{}`".format(name.replace("`", "``"))
            for name in df.columns
            if name.lower() not in exclude
        ]
    )


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a salt column with as many values as shuffle partitions; more would only replicate group results further."""
    # Use a hash rather than a random number, so that a retried task sends each row to the same partition.
    return df.withColumn(
        _SALT_COL,
        F.pmod(F.xxhash64(salt_by), F.lit(get_shuffle_partitions(df))).cast("int"),
    )
