"""Time gaps between each user's consecutive orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tipsight.functions.calendar import MICROS_PER_HOUR, micros_between
from tipsight.operators.blocks import BlockPartitioner
from tipsight.operators.frames import create_literal_df
from tipsight.operators.median import exact_median
from tipsight.operators.sequences import with_lags
from tipsight.operators.tip_history import TIME_ORDER, build_user_blocks
from tipsight.sources.storage import Workspace

# Default median gap when the input has no orders.
FALLBACK_GAP_HOURS = 24.0


def with_gap_micros(orders: DataFrame, partitioner: BlockPartitioner) -> DataFrame:
    """Add `gap_micros` since the user's previous order; null for first and undated orders."""
    lagged_df = with_lags(
        orders,
        "order_date",
        ["previous_date"],
        keys=["user_id"],
        order=TIME_ORDER,
        blocks=partitioner,
    )
    gap = micros_between(F.col("previous_date"), F.col("order_date"))
    return lagged_df.withColumn("gap_micros", gap).drop("previous_date")


def gap_hours(default_hours: float | None) -> Column:
    """Convert `gap_micros` to hours, filling nulls with `default_hours`."""
    return F.coalesce(F.col("gap_micros") / MICROS_PER_HOUR, F.lit(default_hours))


def compute_median_gap(orders: DataFrame) -> DataFrame:
    """Return a single row with `n_gaps` and the exact `median_hours` across all users."""
    with Workspace(orders.sparkSession) as workspace:
        gaps = with_gap_micros(orders, build_user_blocks(orders)).select("gap_micros")
        median_row = collect_median_gap(workspace.materialize(gaps))
    schema = {"n_gaps": "bigint", "median_hours": "double"}
    return create_literal_df(orders.sparkSession, [median_row], schema)


def collect_median_gap(gaps: DataFrame) -> Row:
    """Collect `n_gaps` and `median_hours` from the materialized output of `with_gap_micros`."""
    return _convert_median_to_hours(exact_median(gaps, "gap_micros"), gaps).first()


def approximate_median_gap(
    orders: DataFrame, relative_error: float = 1e-4
) -> DataFrame:
    """Approximate `compute_median_gap` in one pass, with rank error bounded by `relative_error`."""
    approx_median_df = with_gap_micros(orders, build_user_blocks(orders)).agg(
        F.count("gap_micros").alias("n_values"),
        F.percentile_approx("gap_micros", 0.5, int(1 / relative_error)).alias("median"),
    )
    return _convert_median_to_hours(approx_median_df, orders)


def compute_order_gaps(orders: DataFrame) -> DataFrame:
    """Return hours since the user's previous order; `is_default` flags median-imputed values."""
    median_hours = compute_median_gap(orders).first().median_hours
    return with_gap_micros(orders, build_user_blocks(orders)).select(
        "order_id",
        "user_id",
        gap_hours(median_hours).alias("order_time_since_last_hours"),
        F.col("gap_micros").isNull().alias("is_default"),
    )


def _convert_median_to_hours(median_df: DataFrame, orders: DataFrame) -> DataFrame:
    hours = (
        F.lit(FALLBACK_GAP_HOURS)
        if orders.isEmpty()
        else F.col("median") / MICROS_PER_HOUR
    )
    return median_df.select(
        F.col("n_values").alias("n_gaps"), hours.alias("median_hours")
    )
