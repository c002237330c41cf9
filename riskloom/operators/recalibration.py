"""Probability calibration with Platt scaling, beta calibration and isotonic regression.

All groups are fitted together, on their distinct scores, without binning or sampling.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numbers import clip, sigmoid
from riskloom.operators.asof import as_of_join
from riskloom.operators.metrics import BY_MODEL
from riskloom.operators.ranking import score_counts
from riskloom.operators.reshape import explode_records
from riskloom.operators.running import running_totals
from riskloom.operators.skew import find_hot_keys, salted_left_join
from riskloom.runtime import materialize

LOG = logging.getLogger(__name__)

PD_CLIP = 1e-6
MAX_NEWTON_PASSES = 100
NEWTON_TOLERANCE = 1e-9
MAX_BROADCAST_GROUPS = 100_000

ISOTONIC_SLICE_POINTS = 100_000
ISOTONIC_FAN_IN = 64

_PARAMETERS = ("a", "b", "level")


def log_odds(pd: Column) -> Column:
    clipped = clip(pd, PD_CLIP, 1 - PD_CLIP)
    return F.log(clipped / (1 - clipped))


def beta_terms(pd: Column) -> tuple[Column, Column]:
    """Return the beta calibration features ``ln(pd)`` and ``-ln(1 - pd)``, both increasing in the clipped score."""
    clipped = clip(pd, PD_CLIP, 1 - PD_CLIP)
    return F.log(clipped), -F.log(1 - clipped)


def platt_scaling(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Fit ``sigmoid(slope * logit(pd) + intercept)`` to the outcomes by maximum likelihood, per group.

    If a class is missing or the scores perfectly separate the classes, no finite fit exists and its columns are null.
    """
    points, group_stats = _prepare_fit_inputs(
        scores, by, log_odds(F.col("estimated_pd")), F.lit(0.0)
    )
    candidates = _expand_term_choices(
        group_stats.filter(F.col("has_rise") & F.col("has_fall")), "x"
    )
    fits = _fit_curves(points, candidates, by, max_broadcast_groups).select(
        *by, "a", "intercept", "brier_after"
    )
    return group_stats.join(fits, list(by), "left").select(
        *by,
        "loan_count",
        F.col("a").alias("slope"),
        "intercept",
        "brier_before",
        "brier_after",
    )


def beta_calibration(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    max_broadcast_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Fit a non-decreasing ``sigmoid(coef_a * ln(pd) - coef_b * ln(1 - pd) + intercept)`` (Kull et al., 2017).

    The loss is convex, so a fit with a coefficient fixed at 0 is optimal if increasing it would not reduce the loss.
    Only groups without such a boundary solution need both coefficients, and for them the unconstrained optimum exists.
    The fit's columns are null with fewer than three distinct scores, or if no repaid loan scores above a defaulted one.
    """
    points, group_stats = _prepare_fit_inputs(
        scores, by, *beta_terms(F.col("estimated_pd"))
    )
    fittable = group_stats.filter(F.col("has_fall") & (F.col("distinct_scores") >= 3))
    boundary_candidates = _expand_term_choices(fittable, "", "x", "y").filter(
        F.col("has_rise") | ~(F.col("uses_x") | F.col("uses_y"))
    )

    def is_optimal(term: str, coefficient: str) -> Column:
        cannot_reduce_loss = F.col(f"pull_{term}") <= NEWTON_TOLERANCE * F.col(
            "loan_count"
        )
        return F.when(F.col(f"uses_{term}"), F.col(coefficient) >= 0).otherwise(
            cannot_reduce_loss
        )

    fit = F.struct("a", "b", "intercept", "brier_after")
    optimal_fits = _fit_curves(
        points, boundary_candidates, by, max_broadcast_groups
    ).filter(is_optimal("x", "a") & is_optimal("y", "b"))
    boundary_fits = optimal_fits.groupBy(*by).agg(
        F.min_by(fit, F.struct("uses_x", "uses_y")).alias("fit")
    )
    interior_candidates = _expand_term_choices(
        fittable.join(boundary_fits, list(by), "left_anti"), "xy"
    )
    interior_fits = _fit_curves(
        points, interior_candidates, by, max_broadcast_groups
    ).select(*by, fit.alias("fit"))
    return group_stats.join(
        boundary_fits.union(interior_fits), list(by), "left"
    ).select(
        *by,
        "loan_count",
        F.col("fit.a").alias("coef_a"),
        F.col("fit.b").alias("coef_b"),
        "fit.intercept",
        "brier_before",
        "fit.brier_after",
    )


def _expand_term_choices(group_stats: DataFrame, *choices: str) -> DataFrame:
    """Return one row per group for each given subset of the terms ``x`` and ``y``."""
    return group_stats.select(
        "*",
        explode_records(
            {"uses_x": "x" in terms, "uses_y": "y" in terms} for terms in choices
        ),
    )


def _prepare_fit_inputs(
    scores: DataFrame, by: Sequence[str], x: Column, y: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct scores with their terms ``x`` and ``y``, and per-group statistics to initialise the fits."""
    points = materialize(score_counts(scores, by).withColumns({"x": x, "y": y}))
    pd = F.col("estimated_pd")
    defaults = F.col("defaults")
    non_defaults = F.col("non_defaults")
    loan_count = defaults + non_defaults
    at_floor = pd <= PD_CLIP
    at_ceiling = pd >= 1 - PD_CLIP

    def has_higher_score(class_count: Column, other_class_count: Column) -> Column:
        return F.max(F.when(class_count > 0, F.col("x"))) > F.min(
            F.when(other_class_count > 0, F.col("x"))
        )

    group_stats = points.groupBy(*by).agg(
        F.sum(loan_count).alias("loan_count"),
        (
            F.count_if(~at_floor & ~at_ceiling)
            + F.max(at_floor.cast("int"))
            + F.max(at_ceiling.cast("int"))
        ).alias("distinct_scores"),
        _brier_score(pd).alias("brier_before"),
        has_higher_score(defaults, non_defaults).alias("has_rise"),
        has_higher_score(non_defaults, defaults).alias("has_fall"),
        *[
            (F.sum(F.col(term) * loan_count) / F.sum(loan_count)).alias(f"mean_{term}")
            for term in "xy"
        ],
        F.log(F.try_divide(F.sum(defaults), F.sum(non_defaults))).alias("level"),
    )
    return points, materialize(group_stats)


def _fit_curves(
    points: DataFrame,
    candidates: DataFrame,
    by: Sequence[str],
    max_broadcast_groups: int,
) -> DataFrame:
    """Fit a logistic regression on each candidate's terms. Each Newton step is a single aggregation over all fits."""
    fixed_columns = [*by, "loan_count", "uses_x", "uses_y", "mean_x", "mean_y"]
    zeros = [
        F.lit(0.0).alias(name)
        for name in ("a", "b", *(f"{name}_step" for name in _PARAMETERS))
    ]
    initial_metrics = F.struct(
        *[
            F.lit(float("inf")).alias(name)
            for name in ("loss", "brier_after", "pull_x", "pull_y")
        ]
    )
    fits = materialize(
        candidates.select(
            *fixed_columns, "level", *zeros, initial_metrics.alias("best")
        )
    )
    hot_keys = (
        None if fits.count() <= max_broadcast_groups else find_hot_keys(points, *by)
    )
    for _ in range(MAX_NEWTON_PASSES):
        joined = (
            points.join(F.broadcast(fits), list(by))
            if hot_keys is None
            else salted_left_join(points, fits, by, "x", hot_keys)
        )
        fits = materialize(_newton_pass(joined.dropna(subset="level"), fixed_columns))
        if fits.filter(~F.col("is_settled")).isEmpty():
            break
    else:
        LOG.warning(
            "a recalibration was still moving after %d passes; it keeps its best fit so far",
            MAX_NEWTON_PASSES,
        )
    intercept = (
        F.col("level") - F.col("a") * F.col("mean_x") - F.col("b") * F.col("mean_y")
    )
    return fits.select(*fixed_columns, "a", "b", intercept.alias("intercept"), "best.*")


def _newton_pass(
    points_with_fits: DataFrame, fixed_columns: Sequence[str]
) -> DataFrame:
    """Run one Newton iteration with step halving for every fit.

    If the pending step does not increase the loss, accept it and compute the next one; otherwise halve it.
    The terms are mean-centred to keep the equations well conditioned, so ``level`` is the log-odds at their means.
    """
    defaults, non_defaults, p, logit = map(
        F.col, ("defaults", "non_defaults", "p", "odds")
    )
    x = F.col("x") - F.col("mean_x")
    y = F.col("y") - F.col("mean_y")
    trial_params = {name: F.col(name) + F.col(f"{name}_step") for name in _PARAMETERS}
    softplus = F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))
    residual = defaults * (1 - p) - non_defaults * p
    weight = (defaults + non_defaults) * p * (1 - p)
    moments = {
        "r": residual,
        "rx": residual * x,
        "ry": residual * y,
        "w": weight,
        "wx": weight * x,
        "wy": weight * y,
    }
    moments |= {"wxx": weight * x * x, "wxy": weight * x * y, "wyy": weight * y * y}
    sums = (
        points_with_fits.withColumn(
            "odds",
            trial_params["a"] * x + trial_params["b"] * y + trial_params["level"],
        )
        .withColumn("p", sigmoid(logit))
        .groupBy(
            *fixed_columns,
            *_PARAMETERS,
            *[f"{name}_step" for name in _PARAMETERS],
            "best",
        )
        .agg(
            F.sum((defaults + non_defaults) * softplus - defaults * logit).alias(
                "loss"
            ),
            _brier_score(p).alias("brier_after"),
            *[F.sum(moment).alias(name) for name, moment in moments.items()],
        )
    )

    # Eliminating the level leaves a 2x2 system. An unused term gets a trivial equation whose solution is 0.
    def eliminate_level(
        name: str, left: str, right: str, is_used: Column, fallback: float
    ) -> Column:
        return F.when(
            is_used, F.col(name) - F.try_divide(F.col(left) * F.col(right), "w")
        ).otherwise(fallback)

    uses_x, uses_y = F.col("uses_x"), F.col("uses_y")
    reduced_system = {
        "gx": eliminate_level("rx", "wx", "r", uses_x, 0.0),
        "gy": eliminate_level("ry", "wy", "r", uses_y, 0.0),
        "xx": eliminate_level("wxx", "wx", "wx", uses_x, 1.0),
        "yy": eliminate_level("wyy", "wy", "wy", uses_y, 1.0),
        "xy": eliminate_level("wxy", "wx", "wy", uses_x & uses_y, 0.0),
    }
    gx, gy, xx, yy, xy = map(F.col, reduced_system)
    r, rx, ry, w, wx, wy, next_a, next_b = map(
        F.col, ("r", "rx", "ry", "w", "wx", "wy", "next_a", "next_b")
    )
    determinant = xx * yy - xy * xy
    solved = (
        sums.withColumns(reduced_system)
        .withColumn("next_a", F.try_divide(yy * gx - xy * gy, determinant))
        .withColumn("next_b", F.try_divide(xx * gy - xy * gx, determinant))
        .withColumn("next_level", F.try_divide(r - wx * next_a - wy * next_b, w))
    )
    mean_square_shift = F.try_divide(
        next_a * rx + next_b * ry + F.col("next_level") * r, w
    )
    is_accepted = (
        F.col("loss") <= F.col("best.loss") * (1 + NEWTON_TOLERANCE)
    ) & F.isnotnull("next_level")
    trial_metrics = F.struct(
        "loss", "brier_after", rx.alias("pull_x"), ry.alias("pull_y")
    )
    return solved.select(
        *fixed_columns,
        *[
            F.when(is_accepted, trial_params[name]).otherwise(F.col(name)).alias(name)
            for name in _PARAMETERS
        ],
        *[
            F.when(is_accepted, F.col(f"next_{n}"))
            .otherwise(F.col(f"{n}_step") / 2)
            .alias(f"{n}_step")
            for n in _PARAMETERS
        ],
        F.when(is_accepted, trial_metrics).otherwise(F.col("best")).alias("best"),
        (is_accepted & (mean_square_shift < NEWTON_TOLERANCE**2)).alias("is_settled"),
    )


def _brier_score(pd: Column) -> Column:
    defaults = F.col("defaults")
    non_defaults = F.col("non_defaults")
    return F.sum(defaults * (1 - pd) * (1 - pd) + non_defaults * pd * pd) / F.sum(
        defaults + non_defaults
    )


def isotonic_mapping(
    scores: DataFrame,
    by: Sequence[str] = BY_MODEL,
    slice_points: int = ISOTONIC_SLICE_POINTS,
) -> DataFrame:
    """Fit an exact, unbinned isotonic regression: the least-squares non-decreasing map from score to default rate.

    The pool adjacent violators algorithm (PAVA) gives the same blocks in any merge order. Slices of consecutive scores
    are therefore pooled independently, then the remaining blocks are pooled in wider slices until one spans the group.
    """
    by = list(by)
    points = materialize(
        running_totals(
            score_counts(scores, by), by, ["estimated_pd"], ["points"]
        ).select(
            *by,
            F.col("running_points").alias("point_no"),
            "estimated_pd",
            (F.col("defaults") + F.col("non_defaults")).alias("loan_count"),
            "defaults",
        )
    )
    max_group_size = points.agg(F.max("point_no")).first()[0] or 0
    point_no = F.col("point_no")
    first = F.col("first")
    last = F.col("last")
    blocks = points.select(
        *by, point_no.alias("first"), point_no.alias("last"), "loan_count", "defaults"
    )
    slice_size = slice_points
    blocks = _pool_adjacent_violators(blocks, by, slice_size)
    while slice_size < max_group_size:
        slice_size *= ISOTONIC_FAN_IN
        blocks = _pool_adjacent_violators(blocks, by, slice_size)
    # Split large blocks into chunks and repartition before exploding them into points, to avoid skew.
    chunk_end = F.least(F.col("piece") + slice_points - 1, last)
    fitted = (
        blocks.withColumn(
            "piece",
            F.explode(F.sequence(first, last, F.lit(slice_points).cast("long"))),
        )
        .repartition(*by, "piece")
        .select(
            *by,
            F.explode(F.sequence("piece", chunk_end)).alias("point_no"),
            (F.col("defaults") / F.col("loan_count")).alias("calibrated_pd"),
        )
    )
    # Hint a sort-merge join: Spark estimates a generator's size from its input and might broadcast every point.
    return points.join(fitted.hint("merge"), [*by, "point_no"])


def with_interpolated_pd(
    scores: DataFrame, mapping: DataFrame, key: str = "model_name"
) -> DataFrame:
    """Add ``calibrated_pd`` by linear interpolation of an ``isotonic_mapping``, clamped outside its score range."""
    lower = mapping.select(
        key,
        "point_no",
        F.col("estimated_pd").alias("low"),
        F.col("calibrated_pd").alias("at_low"),
    )
    upper = lower.toDF(key, "point_no", "high", "at_high").withColumn(
        "point_no", F.col("point_no") - 1
    )
    intervals = lower.join(upper, [key, "point_no"], "full").withColumn(
        "start", F.coalesce("low", F.lit(-1.0))
    )
    joined = as_of_join(
        scores,
        materialize(intervals),
        key,
        "estimated_pd",
        "start",
        tiebreak="point_no",
    )
    fraction = F.try_divide(
        F.col("estimated_pd") - F.col("low"), F.col("high") - F.col("low")
    )
    interpolated = F.col("at_low") + fraction * (F.col("at_high") - F.col("at_low"))
    return joined.select(
        *scores.columns,
        F.coalesce(interpolated, "at_low", "at_high").alias("calibrated_pd"),
    )


def _pool_adjacent_violators(
    blocks: DataFrame, by: Sequence[str], slice_size: int
) -> DataFrame:
    """Merge adjacent blocks within each slice of ``slice_size`` points until their default rates strictly increase.

    Strictly increasing rates are distinct fractions, so a slice of n loans yields at most about n ** (2/3) blocks.
    """

    def pool_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("first")
        cum_loans, cum_defaults = (
            np.append(0, np.cumsum(table[name])) for name in ("loan_count", "defaults")
        )
        edges = np.arange(len(cum_loans))
        while not (
            is_increasing := np.diff(
                np.diff(cum_defaults[edges]) / np.diff(cum_loans[edges])
            )
            > 0
        ).all():
            edges = edges[np.concatenate([[True], is_increasing, [True]])]
        pooled = (
            table.select([*by, "first"])
            .take(edges[:-1])
            .append_column("last", table["last"].take(edges[1:] - 1))
        )
        pooled = pooled.append_column("loan_count", [np.diff(cum_loans[edges])])
        return pooled.append_column("defaults", [np.diff(cum_defaults[edges])])

    sliced = blocks.withColumn("slice_no", F.expr(f"(first - 1) div {slice_size}"))
    return sliced.groupBy(*by, "slice_no").applyInArrow(pool_slice, blocks.schema)
