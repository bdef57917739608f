"""Resample sources to target mixture weights using entropy balancing.

Among all per-document sampling rates that meet each source's token target, those closest in
relative entropy to sampling every document once are `min(max_copies, exp(tilt * size))`, with one
exponential tilt per source (Hainmueller, "Entropy balancing for causal effects", 2012). The tilts
minimize a convex dual whose gradient is each source's expected token count minus its target. The
Hessian is diagonal, so one aggregation computes a Newton step for all sources.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.errors import CheckFailed
from tipsight.llm.columns import (
    filter_preserving_columns,
    look_up,
    unused_column_name,
    uniform_hash,
)
from tipsight.operators.blocks import build_range_blocks
from tipsight.operators.sequences import with_running_totals
from tipsight.sources.storage import Workspace, materialize

_TOLERANCE = 1e-4
_MAX_NEWTON_STEPS = 100
_PRIORITY_BUCKETS = 4096


@dataclass(frozen=True)
class MixSettings:
    """Settings for source mixing. `budget` is the output size as a multiple of the corpus size.

    The tilt is applied to document size raised to `length_power`. At 1, documents are weighted
    equally in the entropy, so long ones are dropped or repeated first and the fewest documents are
    affected. At 0, tokens are weighted equally, so each source has a single sampling rate and keeps
    its length distribution.
    """

    budget: float = 1.0
    max_copies: int = 3
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or not 0 <= self.length_power <= 1:
            raise ValueError(
                "Needed are budget >= 0, max_copies >= 1 and length_power in [0, 1]"
            )

    def lever(self, size: Column) -> Column:
        return F.pow(size, self.length_power)

    def rate(self, plan: Column, size: Column) -> Column:
        capped_rate = F.least(
            F.exp(plan["tilt"] * self.lever(size)), F.lit(float(self.max_copies))
        )
        return F.when(plan["target"] > 0, capped_rate).otherwise(0.0)


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    settings: MixSettings = MixSettings(),
    size_col: str = "size",
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Add each document's `source_size`, source `target`, sampling `rate` and number of `copies`.

    `weights_df` has `source` and `weight` columns. The budget is allocated by weight, with each
    source capped at `max_copies` times its size and the excess redistributed to the others.
    `copies` is the rate rounded down or up so that each source is within about half a document of
    its target, or within a few parts in ten thousand for large sources.

    Null is treated as a separate source. A source with no tokens or no positive weight gets no
    copies. Null or negative sizes count as 0. Rows with the same source, id and size, including
    null ids, are rounded identically. Empty input produces empty output, and existing columns with
    the output names are overwritten. Only sizes are aggregated, so the aggregations do not shuffle
    the documents.
    """
    size = F.greatest(F.col(size_col).cast("long"), F.lit(0))
    random_draw = uniform_hash(settings.seed, F.col(id_col), size)
    with Workspace(docs_df.sparkSession) as workspace:
        sizes_df = workspace.materialize(
            docs_df.select(source_col, size, random_draw).toDF("source", "size", "luck")
        )
        histogram_df = workspace.materialize(sizes_df.groupBy("source", "size").count())
        targets_df = _compute_targets(histogram_df, weights_df, settings, workspace)
        tilts_df = _solve_tilts(histogram_df, targets_df, settings, workspace)
        plans_df = materialize(_with_priority_cutoffs(sizes_df, tilts_df, settings))

    plan_col = unused_column_name(docs_df, "plan")
    plan = F.col(plan_col)
    rate = settings.rate(plan, size)
    is_rounded_up = F.coalesce(
        _sampling_priority(rate, random_draw) <= plan["last_served"], F.lit(False)
    )
    output_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "rate": rate,
        "copies": F.floor(rate).cast("int") + is_rounded_up.cast("int"),
    }
    return (
        look_up(docs_df, F.col(source_col), plans_df, plan_col)
        .withColumns(output_columns)
        .drop(plan_col)
    )


def mix_documents(
    docs_df: DataFrame,
    weights_df: DataFrame,
    settings: MixSettings = MixSettings(),
    size_col: str = "size",
    source_col: str = "source",
    id_col: str = "doc_id",
) -> DataFrame:
    """Emit each row once per copy assigned by `plan_mix`, with its columns unchanged."""

    def replicate_rows(df: DataFrame) -> DataFrame:
        planned_df = plan_mix(df, weights_df, settings, size_col, source_col, id_col)
        return planned_df.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )

    return filter_preserving_columns(
        docs_df, [size_col, source_col, id_col], replicate_rows
    )


def cyclic_weights(
    docs_df: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign weights round-robin from `weight_cycle` to sources in code point order, nulls last.

    Sources are indexed in range blocks, so this scales to high-cardinality sources like web hosts.
    """
    sources_df = materialize(
        docs_df.select(F.col(source_col).alias("source")).distinct()
    )
    order_cols = ["source"]
    indexed_df = with_running_totals(
        sources_df,
        {"place": F.lit(1)},
        keys=[],
        order=order_cols,
        blocks=build_range_blocks(sources_df, order_cols),
    )
    weight = F.lit([float(w) for w in weight_cycle])[F.col("place") % len(weight_cycle)]
    return indexed_df.select("source", weight.alias("weight"))


def _compute_targets(
    histogram_df: DataFrame,
    weights_df: DataFrame,
    settings: MixSettings,
    workspace: Workspace,
) -> DataFrame:
    """Compute token targets by water-filling: equal tokens per unit weight, up to each source's cap."""
    size = F.col("size")
    count = F.col("count")
    weight = F.col("weight")
    clamped_weight = F.greatest(F.nanvl(weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    sources_df = workspace.materialize(
        histogram_df.unionByName(
            weights_df.select("source", clamped_weight.alias("weight")), True
        )
        .groupBy("source")
        .agg(
            F.sum(size * count).alias("source_size"),
            (F.sum(settings.lever(size) * count) / F.sum(count)).alias("mean_lever"),
            F.coalesce(F.max(weight), F.lit(0.0)).alias("weight"),
        )
        .filter(F.col("source_size").isNotNull())
    )
    token_cap = F.when(
        weight > 0, F.col("source_size") * float(settings.max_copies)
    ).otherwise(0.0)
    target = F.least(
        token_cap, weight * _solve_fill_level(sources_df, token_cap, settings.budget)
    )
    return sources_df.select(
        "source", "source_size", target.alias("target"), "mean_lever"
    )


def _solve_fill_level(sources_df: DataFrame, token_cap: Column, budget: float) -> float:
    """Solve for the water-filling level, in tokens per unit weight.

    The remaining budget is redistributed among uncapped sources until no more reach their cap.
    This is Newton's method on a concave function, so it takes few iterations, each one aggregation.
    """
    level = 0.0
    weight = F.col("weight")
    prev_num_capped = None
    while True:
        is_capped = token_cap <= weight * level
        num_capped, total_tokens, capped_tokens, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum("source_size"),
            F.sum(F.when(is_capped, token_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return level
        level = max(level, (budget * total_tokens - capped_tokens) / uncapped_weight)
        prev_num_capped = num_capped


def _solve_tilts(
    histogram_df: DataFrame,
    targets_df: DataFrame,
    settings: MixSettings,
    workspace: Workspace,
) -> DataFrame:
    """Solve the dual with Newton's method, bisecting whenever a step would leave the bracket."""
    tilt, low, high, target, size = map(
        F.col, ("tilt", "low", "high", "target", "size")
    )
    log_ratio = F.log(F.try_divide(target, F.col("source_size")))
    max_tilt = math.log(settings.max_copies) + 1
    initial_tilt = F.when(
        target >= settings.max_copies * F.col("source_size"), max_tilt
    )
    initial_state = {
        "tilt": initial_tilt.otherwise(
            log_ratio / F.greatest("mean_lever", F.lit(1.0))
        ),
        "low": F.least(log_ratio, F.lit(0.0)),
        "high": F.lit(max_tilt),
    }
    state_df = workspace.materialize(
        targets_df.withColumns(initial_state).drop("mean_lever")
    )

    rate = settings.rate(F.col("plan"), size)
    expected_tokens = F.col("count") * size * rate
    derivative = F.when(
        rate < settings.max_copies, expected_tokens * settings.lever(size)
    )
    gradient = F.col("expected") - target
    newton_tilt = tilt - F.try_divide(gradient, F.col("curvature"))
    bracket_updates = {
        "low": F.when(gradient < 0, tilt).otherwise(low),
        "high": F.when(gradient > 0, tilt).otherwise(high),
        "settled": F.abs(gradient) <= _TOLERANCE * target,
    }
    next_tilt = F.when(F.col("settled"), tilt).when(
        (low < newton_tilt) & (newton_tilt < high), newton_tilt
    )
    for _ in range(_MAX_NEWTON_STEPS):
        totals_df = (
            look_up(histogram_df, F.col("source"), state_df, "plan")
            .groupBy("plan")
            .agg(
                F.sum(expected_tokens).alias("expected"),
                F.sum(derivative).alias("curvature"),
            )
            .select("plan.*", "expected", "curvature")
        )
        updated_df = totals_df.withColumns(bracket_updates).withColumn(
            "tilt", next_tilt.otherwise((low + high) / 2)
        )
        state_df = workspace.materialize(updated_df.drop("expected", "curvature"))
        if state_df.agg(F.count_if(~F.col("settled"))).first()[0] == 0:
            # Round to single precision so that summation order does not change results across runs.
            return state_df.select(
                "source", "source_size", target, tilt.cast("float").cast("double")
            )
    raise CheckFailed(
        f"The mixing rates did not settle in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _sampling_priority(rate: Column, random_draw: Column) -> Column:
    """Return a document's priority bucket for an extra copy, or null if its rate is an integer.

    Within a source, lower buckets are selected first. This is the Pareto sampling order, in which
    the inclusion probability is very close to the fractional part of the rate.
    """
    fraction = rate - F.floor(rate)
    reject_weight = random_draw * (1 - fraction)
    accept_weight = fraction * (1 - random_draw)
    return F.when(
        fraction > 0,
        F.floor(_PRIORITY_BUCKETS * reject_weight / (reject_weight + accept_weight)),
    )


def _with_priority_cutoffs(
    sizes_df: DataFrame, tilts_df: DataFrame, settings: MixSettings
) -> DataFrame:
    """Add the priority cutoff (`last_served`) that brings each source closest to its target."""
    size = F.col("size")
    rate = settings.rate(F.col("plan"), size)
    buckets_df = (
        look_up(sizes_df, F.col("source"), tilts_df, "plan")
        .groupBy("plan", _sampling_priority(rate, F.col("luck")).alias("place"))
        .agg(F.sum(size * F.floor(rate)).alias("certain"), F.sum(size).alias("waiting"))
    )
    source_window = Window.partitionBy("plan")
    priority_window = source_window.orderBy(F.asc_nulls_last("place"))
    midpoint_tokens = (
        F.sum("certain").over(source_window)
        + F.sum("waiting").over(priority_window)
        - F.col("waiting") / 2
    )
    selected_bucket = F.when(midpoint_tokens <= F.col("plan.target"), F.col("place"))
    grouped_by_plan = buckets_df.select(
        "plan", selected_bucket.alias("served")
    ).groupBy("plan")
    return grouped_by_plan.agg(F.max("served").alias("last_served")).select(
        "plan.*", "last_served"
    )
