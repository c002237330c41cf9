"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target token count, the mix uses those closest in relative entropy
to sampling every document once. The solution is an exponential tilt, ``rate = min(cap, exp(tilt * size))``, with one
Lagrange multiplier per source. Long documents' rates change most, as they meet the constraint with the fewest changes.
The multipliers minimise the convex dual, whose gradient is sampled minus target tokens and whose Hessian is diagonal.
Each Newton step is one aggregation. The multipliers stay in a DataFrame, so the number of sources is not limited.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.grouping import (
    broadcast_or_salted_join,
    get_num_groups,
    row_as_struct,
)
from riskloom.llm.words import text_digest, word_count
from riskloom.operators.running import running_totals
from riskloom.runtime import materialize

# Takes a DataFrame with one row per ``source`` and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

TOLERANCE = 1e-6

_NEWTON_STEPS = 20
_SUMMARY_ROWS_PER_TASK = 500_000
_ROUNDING_STARTS = 32
# Fractional copies are stored as fixed-point integers so that their sums do not depend on summation order.
_FIXED_POINT_SCALE = 2**24


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that assigns each listed source its given weight and all other sources 0."""
    weight_map = F.create_map(
        *[
            F.lit(item)
            for name, w in weights.items()
            if name is not None
            for item in (name, float(w))
        ]
    )
    mapped_weight = F.try_element_at(
        weight_map.cast("map<string,double>"), F.col("source")
    )
    weight = F.when(F.isnull("source"), float(weights.get(None, 0))).otherwise(
        F.coalesce(mapped_weight, F.lit(0.0))
    )
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ones_df = sources_df.withColumns({"everything": F.lit(0), "one": F.lit(1)})
        ranked_df = running_totals(
            ones_df, ["everything"], [F.asc_nulls_last("source")], ["one"]
        )
        index = ((F.col("running_one") - 1) % len(cycle)).cast("int")
        return ranked_df.select(
            *sources_df.columns,
            F.lit([float(weight) for weight in cycle])[index].alias("weight"),
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``rate`` and ``copies`` for each input row.

    A total of ``budget`` times the corpus size is allocated to sources by weight. Each is capped at ``max_copies``
    times its own size, and the excess is redistributed. ``size`` is a document's token count and defaults to its word
    count. A source's sampled tokens differ from its target by less than its longest document, and usually by far less.
    The last column, ``digest``, distinguishes different texts that share an id.

    Null is a valid source. A null or empty text has size 0 and is not sampled. Duplicate rows and null ids are
    treated like other rows, and empty input returns an empty plan. The plan is deterministic for a given seed.
    """
    num_tokens = (
        word_count("text") if size is None else F.greatest(size.cast("long"), F.lit(0))
    )
    # The hashed join key is non-null and fixed-width, so row count bounds the size of any per-source table.
    source = F.col("source").cast("string")
    source_key = F.unhex(F.coalesce(F.md5(source), F.lit("")))
    metadata_columns = [
        source.alias("source"),
        source_key.alias("key"),
        num_tokens.alias("size"),
        text_digest(docs),
    ]
    doc_sizes_df = materialize(docs.select("doc_id", *metadata_columns))
    sources_df = doc_sizes_df.groupBy("key", "source").agg(
        F.sum("size").alias("source_size")
    )
    targets_df = materialize(
        _allocate_budget(weighting(sources_df), budget, max_copies)
    )
    num_sources = targets_df.count()

    tilts_df = _solve_dual(doc_sizes_df, targets_df, num_sources, max_copies)
    rates_df = broadcast_or_salted_join(
        doc_sizes_df, tilts_df, num_sources, "key", "doc_id"
    ).withColumn("rate", _sampling_rate(max_copies))
    sampled_tokens = (F.col("copies") * F.col("size")).alias("taken")
    rounded_df = _round_to_copies(rates_df, num_sources, seed)
    return rounded_df.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_tokens,
        "source",
        "rate",
        "copies",
        "digest",
    )


def apply_mix(docs: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each document as many times as planned, preserving all columns including ``doc_id``.

    Each distinct text is replicated separately, even with a null or shared id. Rows with the same id, source and text
    are treated as duplicates. ``docs`` must contain the texts that the plan was built from.
    """
    join_key = F.struct(
        "doc_id", F.col("source").cast("string").alias("source"), "digest"
    ).alias("identity")
    copy_counts_df = (
        plan_df.filter(F.col("copies") > 0)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_df = docs.select(
        "doc_id", "source", text_digest(docs), row_as_struct(docs).alias("row")
    ).select(join_key, "row")
    sampled_df = (
        keyed_df.join(copy_counts_df, "identity")
        .groupBy("identity", "copies")
        .agg(F.first("row").alias("row"))
    )
    return sampled_df.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the token budget by weight, subject to each source's cap (water-filling).

    Sources reach their caps in order of size / weight. Assuming that exactly the sources before a given one are capped
    yields a candidate number of tokens per unit weight; the true value is the largest candidate.
    """
    weight = F.col("weight")
    cap = F.when(weight > 0, max_copies * F.col("source_size")).otherwise(0)
    caps_df = sources_df.withColumns({"everything": F.lit(0), "ceiling": cap})
    sort_keys = [F.try_divide("ceiling", weight), "key"]
    cumulative_df = running_totals(
        caps_df, ["everything"], sort_keys, ["ceiling", "weight", "source_size"]
    )
    remaining_budget = budget * F.col("total_source_size") - (
        F.col("running_ceiling") - F.col("ceiling")
    )
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    tokens_per_weight = (
        cumulative_df.agg(
            F.max(F.try_divide(remaining_budget, remaining_weight))
        ).first()[0]
        or 0.0
    )
    return cumulative_df.select(
        "key",
        "source_size",
        F.least(F.col("ceiling").cast("double"), weight * tokens_per_weight).alias(
            "target"
        ),
    )


def _sampling_rate(max_copies: int) -> Column:
    return (
        F.when((F.col("size") == 0) | (F.col("target") == 0), 0.0)
        .when(F.col("target") >= max_copies * F.col("source_size"), float(max_copies))
        .otherwise(
            F.least(F.lit(float(max_copies)), F.exp(F.col("tilt") * F.col("size")))
        )
    )


def _solve_dual(
    doc_sizes_df: DataFrame, targets_df: DataFrame, num_sources: int, max_copies: int
) -> DataFrame:
    """Solve for each source's ``tilt`` using bracketed Newton iteration on the logarithm of its constraint."""
    histogram_df = materialize(
        doc_sizes_df.groupBy("key", "size").agg(F.sum("size").alias("tokens"))
    )
    histogram_df = histogram_df.coalesce(
        get_num_groups(histogram_df.count(), _SUMMARY_ROWS_PER_TASK)
    )
    tilt = F.col("tilt")
    sampled_tokens = F.col("taken")
    target = F.col("target")
    # Sizes are at least 1, so the tilt is bounded by the value that documents of size 1 would need.
    tilt_bound = F.coalesce(F.log(F.try_divide(target, "source_size")), F.lit(0.0))
    zero = F.lit(0.0)
    state_df = targets_df.withColumns(
        {
            "tilt": zero,
            "low": F.least(tilt_bound, zero),
            "high": F.greatest(tilt_bound, zero),
        }
    )

    expected_tokens = F.col("tokens") * _sampling_rate(max_copies)
    curvature = F.sum(
        F.when(_sampling_rate(max_copies) < max_copies, expected_tokens * F.col("size"))
    ).alias("curvature")
    bracket = {
        "low": F.when(sampled_tokens < target, tilt).otherwise(F.col("low")),
        "high": F.when(sampled_tokens > target, tilt).otherwise(F.col("high")),
    }
    newton_tilt = tilt + F.log(F.try_divide(target, sampled_tokens)) * F.try_divide(
        sampled_tokens, "curvature"
    )
    midpoint = (F.col("low") + F.col("high")) / 2

    def is_in_bracket(value: Column) -> Column:
        return (F.col("low") < value) & (value < F.col("high"))

    converged = (F.abs(sampled_tokens - target) <= TOLERANCE * target) | ~is_in_bracket(
        midpoint
    )
    state_columns, iteration = state_df.columns, 0
    while True:
        iteration += 1
        joined_df = broadcast_or_salted_join(
            histogram_df, state_df, num_sources, "key", "size"
        )
        totals_df = joined_df.groupBy(*state_columns).agg(
            F.sum(expected_tokens).alias("taken"), curvature
        )
        # Fall back to bisection if a step leaves the bracket or after _NEWTON_STEPS, which guarantees termination.
        next_tilt = (
            F.when(converged, tilt)
            .when(
                is_in_bracket(newton_tilt) & F.lit(iteration <= _NEWTON_STEPS),
                newton_tilt,
            )
            .otherwise(midpoint)
        )
        next_state_df = (
            totals_df.withColumns(bracket)
            .withColumns({"tilt": next_tilt, "settled": converged})
            .select(*state_columns, "settled")
        )
        state_df = materialize(
            next_state_df.coalesce(get_num_groups(num_sources, _SUMMARY_ROWS_PER_TASK))
        )
        if state_df.filter(~F.col("settled")).isEmpty():
            return state_df.select("key", "source_size", "target", "tilt")


def _round_to_copies(rates_df: DataFrame, num_sources: int, seed: int) -> DataFrame:
    """Round rates to integer copy counts by systematic sampling over each source's documents, sorted by size.

    Adjacent documents have similar sizes, so their rounding errors cancel. From several evenly spaced start offsets,
    each source uses the one that comes closest to its target token count.
    """
    fraction = F.round((F.col("rate") - F.floor("rate")) * _FIXED_POINT_SCALE).cast(
        "long"
    )
    sort_keys = ["size", F.xxhash64(F.lit(seed), "doc_id"), "digest"]
    cumulative_df = running_totals(
        rates_df.withColumn("fraction", fraction), ["key"], sort_keys, ["fraction"]
    )

    def count_copies(start: Column | int) -> Column:
        remainder = (F.col("running_fraction") + start) % _FIXED_POINT_SCALE
        return F.floor("rate") + (remainder < F.col("fraction")).cast("long")

    def compute_error(start: int) -> Column:
        abs_error = F.abs(F.sum(count_copies(start) * F.col("size")) - F.col("target"))
        return F.struct(abs_error.alias("gap"), F.lit(start).alias("start"))

    errors = map(
        compute_error,
        range(0, _FIXED_POINT_SCALE, _FIXED_POINT_SCALE // _ROUNDING_STARTS),
    )
    best_starts_df = (
        cumulative_df.groupBy("key", "target")
        .agg(F.least(*errors).start.alias("start"))
        .drop("target")
    )
    return broadcast_or_salted_join(
        cumulative_df, best_starts_df, num_sources, "key", "doc_id"
    ).withColumn("copies", count_copies(F.col("start")).cast("int"))
