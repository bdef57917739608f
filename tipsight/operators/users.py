"""Per-user purchase, order timing and tipping features.

All aggregates use fixed-size buffers, and rows of very active users are pre-aggregated before the
shuffle, so these hot keys do not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.functions.calendar import (
    HOURS_PER_DAY,
    MONTHS_PER_YEAR,
    cyclical_encoding,
    hours_between,
)
from tipsight.functions.numeric import clip
from tipsight.operators.baskets import ALCOHOL
from tipsight.operators.blocks import BlockSample
from tipsight.operators.frames import alias_columns, explode_records
from tipsight.operators.gaps import compute_median_gap
from tipsight.operators.joins import sort_merge_join, join_many_to_one
from tipsight.operators.labels import with_tips

# Defaults for users without dated orders: noon, Monday, January.
DEFAULT_HOUR = 12
DEFAULT_WEEKDAY = 0
DEFAULT_MONTH = 1

# Minimum order counts used when counting users by history length.
HISTORY_LENGTH_THRESHOLDS = (1, 4, 5, 10, 20, 40, 100)


def join_lines_to_users(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `user_id` to order lines, dropping lines without a matching order."""
    return join_many_to_one(lines, orders.select("order_id", "user_id"), "order_id")


def product_purchase_counts(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Count order lines per user and product."""
    return _count_per_product(
        orders, lines, {"user_product_purchase_count": F.lit(True)}
    )


def _count_per_product(
    orders: DataFrame, lines: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Count the lines matching each condition per user and product, partitioned by user.

    There are almost as many user-product pairs as lines, so partitions are sized by line count.
    """
    sample = BlockSample.of(lines.select("order_id"))
    blocks = sample.of_parents(orders, "order_id").hot_keys("user_id")
    indicators = {
        name: condition.eqNullSafe(True).cast("bigint")
        for name, condition in conditions.items()
    }
    flagged_df = lines.select("order_id", "product_id", *alias_columns(indicators))
    purchases_df = join_lines_to_users(orders, flagged_df).drop("order_id")

    def sum_by_user_product(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "product_id").agg(
            *(F.sum(name).alias(name) for name in indicators)
        )

    is_hot_key = blocks.is_cut().eqNullSafe(True)
    combined_df = purchases_df.filter(~is_hot_key).unionByName(
        sum_by_user_product(purchases_df.filter(is_hot_key))
    )
    return sum_by_user_product(blocks.gather(combined_df, "user_id"))


def purchase_feature_columns(
    n_lines: Column, n_alcohol: Column, n_products: Column
) -> dict[str, Column]:
    """Build purchase features from per-user counts, which are null for users without lines."""
    return {
        "user_alcohol_purchase_count": F.coalesce(n_alcohol, F.lit(0)),
        "user_total_purchase_count": n_lines,
        "user_unique_product_count": n_products,
        "user_unique_to_total_ratio": n_products / n_lines,
        "user_total_product_purchase_count": F.coalesce(n_lines, F.lit(0)),
    }


def compute_purchase_features(
    orders: DataFrame, lines: DataFrame, alcohol_department: str = ALCOHOL
) -> DataFrame:
    """Compute purchase volume, product variety and alcohol purchase features for every user."""
    conditions = {
        "n_lines": F.lit(True),
        "n_alcohol": F.col("department") == alcohol_department,
    }
    user_counts_df = (
        _count_per_product(orders, lines, conditions)
        .groupBy("user_id")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_alcohol").alias("n_alcohol"),
            F.count("product_id").alias("n_products"),
        )
    )
    all_users_df = sort_merge_join(
        orders.select("user_id").distinct(), user_counts_df, "user_id", "left"
    )
    features = purchase_feature_columns(
        F.col("n_lines"), F.col("n_alcohol"), F.col("n_products")
    )
    return all_users_df.select("user_id", *alias_columns(features))


def approximate_distinct_products(
    orders: DataFrame, lines: DataFrame, sketch_bits: int = 12
) -> DataFrame:
    """Return the exact line count and approximate distinct product count for each user with lines.

    The HyperLogLog sketch is small and exact for short histories, and has a standard error of about
    `1.04 / sqrt(2 ** sketch_bits)` for long ones. It avoids a shuffle by user and product.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("product_id", sketch_bits))
    user_counts_df = (
        join_lines_to_users(orders, lines)
        .groupBy("user_id")
        .agg(F.count("*").alias("total_purchases"), estimate.alias("unique_products"))
    )
    total_count = F.col("total_purchases")
    distinct_count = clip(F.col("unique_products"), 1, total_count)
    return user_counts_df.withColumns(
        {
            "unique_products": distinct_count,
            "unique_ratio": distinct_count / total_count,
        }
    )


def time_habit_aggregates(default_gap_hours: float | None) -> dict[str, Column]:
    """Build aggregates for per-user order timing features. Modes break ties by smallest value."""

    def mode_or_default(date_part: Column, default: int) -> Column:
        return F.coalesce(F.mode(date_part, deterministic=True), F.lit(default))

    hour = mode_or_default(F.hour("order_date"), DEFAULT_HOUR)
    month = mode_or_default(F.month("order_date"), DEFAULT_MONTH)
    # Gaps between consecutive orders sum to the total span, so their mean needs no sort.
    span_hours = hours_between(F.min("order_date"), F.max("order_date"))
    mean_gap = F.try_divide(span_hours, F.count("order_date") - 1)
    return {
        "user_frequent_purchase_hour": hour,
        "user_frequent_purchase_dow": mode_or_default(
            F.weekday("order_date"), DEFAULT_WEEKDAY
        ),
        **cyclical_encoding("user_frequent_hour", hour, HOURS_PER_DAY),
        **cyclical_encoding("user_frequent_season", month, MONTHS_PER_YEAR),
        "user_avg_order_interval_hours": F.coalesce(mean_gap, F.lit(default_gap_hours)),
    }


def compute_time_habits(orders: DataFrame) -> DataFrame:
    """Compute each user's most frequent order hour, weekday and month, and mean order interval.

    The interval defaults to the global median for users with fewer than two dated orders.
    """
    median_hours = compute_median_gap(orders).first().median_hours
    return orders.groupBy("user_id").agg(
        *alias_columns(time_habit_aggregates(median_hours))
    )


def summarise_user_tips(orders: DataFrame, tips: DataFrame) -> DataFrame:
    """Return each user's order count and summary statistics of their non-null tips."""
    return (
        with_tips(orders, tips)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_orders"),
            F.sum("tip").alias("n_tips"),
            F.avg("tip").alias("mean_tip"),
            F.stddev_samp("tip").alias("std_tip"),
            F.min("tip").alias("min_tip"),
            F.max("tip").alias("max_tip"),
        )
    )


def count_orders_per_user(orders: DataFrame) -> DataFrame:
    """Return the number of orders for each user."""
    return orders.groupBy("user_id").agg(F.count("*").alias("n_orders"))


def count_users_by_history_length(
    orders: DataFrame, thresholds: Sequence[int] = HISTORY_LENGTH_THRESHOLDS
) -> DataFrame:
    """For each threshold, count the users with at least that many orders."""
    counts = (
        {
            "min_orders": min_orders,
            "n_users": F.count_if(F.col("n_orders") >= min_orders),
        }
        for min_orders in thresholds
    )
    return count_orders_per_user(orders).select(explode_records(counts))
