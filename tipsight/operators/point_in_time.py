"""Point-in-time user features, computed from prior orders only to prevent data leakage.

An order's history consists of the same user's orders with a strictly earlier date. Undated orders
have no history and are excluded from other orders' histories. Lines are first aggregated into
per-order increments, and features are derived from running totals over earlier timestamps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.functions.calendar import (
    DAYS_PER_WEEK,
    HOURS_PER_DAY,
    MICROS_PER_HOUR,
    MONTHS_PER_YEAR,
    epoch_micros,
)
from tipsight.operators.basket_sequences import REPEAT_COUNTS, build_order_baskets
from tipsight.operators.baskets import ALCOHOL
from tipsight.operators.blocks import build_tie_aware_blocks
from tipsight.operators.frames import alias_columns
from tipsight.operators.labels import DEFAULT_TIP_RATE, filter_dated, with_tips
from tipsight.operators.line_history import LineBlocks, compute_product_tip_rates
from tipsight.operators.sequences import with_lags, with_strictly_prior_totals
from tipsight.operators.users import DEFAULT_HOUR, DEFAULT_MONTH, DEFAULT_WEEKDAY
from tipsight.sources.storage import Workspace

# Feature names and their default values for orders with no history.
PRIOR_FEATURE_DEFAULTS = {
    "prior_orders": 0,
    "prior_lines": 0,
    "prior_alcohol_lines": 0,
    "prior_unique_products": 0,
    "prior_unique_ratio": None,
    "prior_frequent_hour": DEFAULT_HOUR,
    "prior_frequent_dow": DEFAULT_WEEKDAY,
    "prior_frequent_month": DEFAULT_MONTH,
    "prior_interval_hours": None,
    "prior_tip_rate": DEFAULT_TIP_RATE,
}

_ORDER_COLUMNS = ["order_id", "user_id", "order_date", "tip"]
_CALENDAR_LEVELS = {
    "hour": range(HOURS_PER_DAY),
    "weekday": range(DAYS_PER_WEEK),
    "month": range(1, MONTHS_PER_YEAR + 1),
}


def point_in_time_features(
    orders: DataFrame,
    lines: DataFrame,
    tips: DataFrame,
    work: Workspace,
    alcohol_department: str = ALCOHOL,
) -> DataFrame:
    """Return each order with its user, the features in `PRIOR_FEATURE_DEFAULTS` and its tip.

    The result is only valid while `work` is open.
    """
    increments = work.materialize(
        _compute_order_increments(orders, lines, tips, work, alcohol_department)
    )
    undated = increments.filter(F.col("order_date").isNull()).select(_ORDER_COLUMNS)
    raw_features = _accumulate_prior_features(filter_dated(increments)).unionByName(
        undated, allowMissingColumns=True
    )
    features = {
        name: F.coalesce(name, F.lit(default))
        for name, default in PRIOR_FEATURE_DEFAULTS.items()
    }
    return work.materialize(
        raw_features.select("order_id", "user_id", *alias_columns(features), "tip")
    )


def _compute_order_increments(
    orders: DataFrame,
    lines: DataFrame,
    tips: DataFrame,
    work: Workspace,
    alcohol_department: str,
) -> DataFrame:
    """Count each order's lines, alcohol lines and products its user bought for the first time."""
    blocks = LineBlocks.of(orders, lines)
    is_alcohol = F.col("department").eqNullSafe(alcohol_department).alias("is_alcohol")
    flagged_lines = lines.select("order_id", "product_id", is_alcohol)
    baskets = build_order_baskets(
        with_tips(orders, tips).select(_ORDER_COLUMNS), flagged_lines, blocks.by_order
    )

    def count_lines(predicate: Callable[[Column], Column]) -> Column:
        def count_entry_lines(flag: Column, index: Column) -> Column:
            return F.when(
                predicate(flag), F.coalesce(F.get(REPEAT_COUNTS, index), F.lit(1))
            ).otherwise(0)

        entry_counts = F.transform("is_alcohol", count_entry_lines)
        return F.aggregate(
            entry_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )

    line_counts = {
        "n_lines": count_lines(lambda flag: F.lit(True)),
        "n_alcohol": count_lines(lambda flag: flag),
    }
    baskets = work.materialize(baskets.withColumns(line_counts).drop("is_alcohol"))
    non_empty_orders = compute_product_tip_rates(baskets, blocks).select(
        *_ORDER_COLUMNS, *line_counts, "n_new_products"
    )
    empty_orders = baskets.filter(F.col("product_id").isNull()).select(_ORDER_COLUMNS)
    return non_empty_orders.unionByName(empty_orders, allowMissingColumns=True)


def _accumulate_prior_features(increments: DataFrame) -> DataFrame:
    timestamped = increments.withColumn("moment", epoch_micros(F.col("order_date")))
    blocks = build_tie_aware_blocks(timestamped, "moment", "order_id", key="user_id")
    totals = {
        "prior_orders": F.lit(1),
        "prior_lines": F.col("n_lines"),
        "prior_alcohol_lines": F.col("n_alcohol"),
        "prior_unique_products": F.col("n_new_products"),
        "labelled": F.col("tip").isNotNull().cast("int"),
        "tipped": F.col("tip"),
        "span": F.col("moment") - F.col("previous"),
    }
    for part, levels in _CALENDAR_LEVELS.items():
        for level in levels:
            totals[f"{part}_{level}"] = F.expr(f"int({part} = {level})")
    date_parts = {part: F.expr(f"{part}(order_date)") for part in _CALENDAR_LEVELS}
    orders_with_blocks = blocks.assign(
        timestamped.withColumns(date_parts).drop("order_date")
    )
    by_user = {"keys": ["user_id"], "blocks": blocks}
    lagged = with_lags(
        orders_with_blocks,
        "moment",
        ["previous"],
        order=["moment", "order_id"],
        **by_user,
    )
    prior_totals = with_strictly_prior_totals(
        lagged, totals, moment="moment", **by_user
    )

    def compute_mode(part: str) -> Column:
        levels = _CALENDAR_LEVELS[part]
        counts = F.array(*(f"{part}_{level}" for level in levels))
        return (F.array_position(counts, F.array_max(counts)) - 1 + levels.start).cast(
            "int"
        )

    derived = {
        "prior_unique_ratio": F.try_divide("prior_unique_products", "prior_lines"),
        "prior_frequent_hour": compute_mode("hour"),
        "prior_frequent_dow": compute_mode("weekday"),
        "prior_frequent_month": compute_mode("month"),
        "prior_interval_hours": F.try_divide("span", F.col("prior_orders") - 1)
        / MICROS_PER_HOUR,
        "prior_tip_rate": F.try_divide("tipped", "labelled"),
    }
    features = {
        name: F.when(F.col("prior_orders") > 0, value)
        for name, value in derived.items()
    }
    return prior_totals.withColumns(features).select(
        "order_id", "user_id", *PRIOR_FEATURE_DEFAULTS, "tip"
    )
