"""Point-in-time (as-of) joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.running import fill_forward
from riskloom.operators.skew import HotKeys, find_hot_keys

_ORDER = ["_time", "_is_event", "_tiebreak"]


def as_of_join(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_time_col: str,
    fact_time_col: str,
    tiebreak: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each event to the latest fact with the same key at or before the event time.

    Timestamp ties resolve to the fact with the greatest ``tiebreak``. Both sides are unioned into one timeline per key
    and the fact columns are forward-filled, so each event matches at most one fact. Hot keys are split across multiple
    tasks; pass ``hot`` when they can be detected without evaluating both inputs.
    """
    fact_cols = [name for name in facts.columns if name != key]
    # Wrap each column in its own struct so the forward fill preserves a fact's nulls and unused columns are pruned.
    fact_rows = facts.dropna(subset=[key, fact_time_col]).select(
        key,
        F.col(fact_time_col).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.col(tiebreak).alias("_tiebreak"),
        *[F.struct(name).alias(name) for name in fact_cols],
    )
    event_rows = events.withColumns(
        {"_time": F.col(event_time_col), "_is_event": F.lit(True)}
    )
    timeline = event_rows.unionByName(fact_rows, allowMissingColumns=True)

    if hot is None:
        hot = find_hot_keys(timeline, key)
    window = (
        Window.partitionBy(key)
        .orderBy(*_ORDER)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    regular_rows, hot_rows = hot.split(timeline, key) if hot else (timeline, None)
    filled = regular_rows.withColumns(
        {name: F.last(name, ignorenulls=True).over(window) for name in fact_cols}
    )
    if hot:
        filled = filled.unionByName(fill_forward(hot_rows, [key], _ORDER, fact_cols))
    return filled.filter("_is_event").select(
        *events.columns, *[F.col(name)[name].alias(name) for name in fact_cols]
    )
