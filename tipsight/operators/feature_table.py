"""The feature table: 29 features and the label, with one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.concurrency import run_concurrently
from tipsight.operators.basket_sequences import REPEAT_COUNTS, build_order_baskets
from tipsight.operators.baskets import (
    ALCOHOL,
    basket_feature_columns,
    calendar_feature_columns,
)
from tipsight.operators.blocks import BLOCK_ID
from tipsight.operators.frames import alias_columns
from tipsight.operators.gaps import gap_hours, collect_median_gap, with_gap_micros
from tipsight.operators.joins import sort_merge_join
from tipsight.operators.labels import DEFAULT_TIP_RATE, with_tips
from tipsight.operators.line_history import (
    LineBlocks,
    compute_category_tip_rates,
    compute_product_tip_rates,
    with_category_code,
)
from tipsight.operators.tip_history import build_user_blocks
from tipsight.operators.users import time_habit_aggregates, purchase_feature_columns
from tipsight.sources.storage import (
    Materialiser,
    Workspace,
    materialize,
    release_shuffle_files,
)

# The feature columns, in output schema order.
FEATURES = (
    "order_has_alcohol",
    "order_product_count",
    "order_unique_dept_count",
    "order_unique_aisle_count",
    "order_unique_dept_ratio",
    "order_unique_aisle_ratio",
    "order_dept_tip_rate",
    "order_aisle_tip_rate",
    "order_placed_hour",
    "order_placed_dow",
    "order_is_weekend",
    "order_placed_hour_sin",
    "order_placed_hour_cos",
    "order_placed_season_sin",
    "order_placed_season_cos",
    "order_time_since_last_hours",
    "user_alcohol_purchase_count",
    "user_total_purchase_count",
    "user_unique_product_count",
    "user_unique_to_total_ratio",
    "user_frequent_purchase_hour",
    "user_frequent_purchase_dow",
    "user_avg_order_interval_hours",
    "user_frequent_hour_sin",
    "user_frequent_hour_cos",
    "user_frequent_season_sin",
    "user_frequent_season_cos",
    "user_total_product_purchase_count",
    "user_product_tip_prob",
)
FEATURE_TABLE_COLUMNS = ("order_id", "user_id", *FEATURES, "tip")

RATE_FEATURES = ("order_dept_tip_rate", "order_aisle_tip_rate", "user_product_tip_prob")


def build_feature_table(
    orders: DataFrame,
    lines: DataFrame,
    tips: DataFrame,
    *,
    default_rate: float = DEFAULT_TIP_RATE,
    alcohol: str = ALCOHOL,
    keep: Materialiser = materialize,
) -> DataFrame:
    """Build and materialize each order's label and basket, calendar, user and tip-history features.

    Order lines, by far the largest input, are aggregated to one row per order. Those rows are
    sorted by time for the category rates, and then by user and time for the remaining features.
    """
    spark = orders.sparkSession
    with Workspace(spark) as workspace:
        encoded_lines, line_blocks, user_blocks = run_concurrently(
            spark,
            lambda: with_category_code(lines, alcohol, workspace.materialize),
            lambda: LineBlocks.of(orders, lines),
            lambda: build_user_blocks(orders),
        )
        orders_with_tips = with_tips(orders, tips).select(
            "order_id", "user_id", "order_date", "tip"
        )
        line_items = encoded_lines.select("order_id", "product_id", "shelf")
        baskets = workspace.materialize(
            build_order_baskets(orders_with_tips, line_items, line_blocks.by_order)
        )
        release_shuffle_files(spark)
        category_rates = compute_category_tip_rates(baskets, line_blocks, default_rate)
        nonempty_orders = compute_product_tip_rates(
            category_rates, line_blocks, default_rate, baskets
        ).drop(REPEAT_COUNTS, "n_rated")
        empty_orders = baskets.filter(F.col("shelf").isNull()).select(
            orders_with_tips.columns
        )
        all_orders = nonempty_orders.unionByName(empty_orders, allowMissingColumns=True)
        order_features = workspace.materialize(user_blocks.assign(all_orders))
        release_shuffle_files(spark)

        # Use the gap computation's partition keys as the join keys to avoid reshuffling the orders.
        orders_with_gaps = with_gap_micros(order_features, user_blocks)
        user_features = _build_user_features_by_block(order_features)
        joined_df = sort_merge_join(
            orders_with_gaps,
            user_features,
            ["user_id", BLOCK_ID] if user_blocks.hot_keys else "user_id",
        )
        materialized_df = keep(joined_df.drop(BLOCK_ID, "n_new_products"))

    median_hours = collect_median_gap(materialized_df).median_hours
    release_shuffle_files(spark)
    count_cols = map(F.col, ("n_lines", "n_alcohol", "n_departments", "n_aisles"))
    defaults = {
        "user_product_tip_prob": default_rate,
        "user_avg_order_interval_hours": median_hours,
    }
    features = {
        **basket_feature_columns(*count_cols),
        **calendar_feature_columns(),
        "order_time_since_last_hours": gap_hours(median_hours),
        **{
            name: F.coalesce(name, F.lit(default)) for name, default in defaults.items()
        },
    }
    return materialized_df.withColumns(features).select(*FEATURE_TABLE_COLUMNS)


def _build_user_features_by_block(order_features: DataFrame) -> DataFrame:
    """Aggregate user features and replicate them across each user's blocks to avoid join skew."""
    # Each product is new to a user exactly once, so summing new products gives a distinct count.
    features = {
        **purchase_feature_columns(
            F.sum("n_lines"), F.sum("n_alcohol"), F.sum("n_new_products")
        ),
        **time_habit_aggregates(default_gap_hours=None),
        BLOCK_ID: F.sequence(F.min(BLOCK_ID), F.max(BLOCK_ID)),
    }
    return (
        order_features.groupBy("user_id")
        .agg(*alias_columns(features))
        .withColumn(BLOCK_ID, F.explode(BLOCK_ID))
    )
