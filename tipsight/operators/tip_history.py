"""Chronological tip history and lag features per user."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipsight.errors import NotEnoughData
from tipsight.operators.blocks import BlockPartitioner, build_hot_key_blocks
from tipsight.operators.frames import explode_records
from tipsight.operators.labels import (
    DEFAULT_TIP_RATE,
    filter_dated,
    labelled_orders,
    predicted_tip,
    with_tips,
)
from tipsight.operators.sequences import get_last_n_rows, with_lags, with_running_totals

# Chronological sort key for orders; undated orders sort last.
TIME_ORDER = ("order_date", "order_id")


def build_user_blocks(orders: DataFrame) -> BlockPartitioner:
    """Build a partitioner that splits hot `user_id` keys; valid for any subset of `orders`."""
    return build_hot_key_blocks(orders, "user_id", TIME_ORDER)


def lag_names(lags: int, prefix: str = "tip_") -> list[str]:
    """Return the column names for lags 1 through `lags`."""
    return [f"{prefix}{lag}" for lag in range(1, lags + 1)]


def with_previous_tips(
    orders_with_tips: DataFrame, lag_columns: Sequence[str], blocks: BlockPartitioner
) -> DataFrame:
    """Add lagged tip columns per user; lags before the start of the history are null."""
    return with_lags(
        orders_with_tips,
        "tip",
        lag_columns,
        keys=["user_id"],
        order=TIME_ORDER,
        blocks=blocks,
    )


def tip_lags(orders: DataFrame, tips: DataFrame, lags: int = 30) -> DataFrame:
    """Return all orders with `tip_lag1`, `tip_lag2`, ...; lag offsets count unlabelled orders."""
    lag_columns = lag_names(lags, "tip_lag")
    return with_previous_tips(
        with_tips(orders, tips), lag_columns, build_user_blocks(orders)
    )


def tip_history(
    orders: DataFrame,
    tips: DataFrame,
    lags: int = 10,
    *,
    padding: int | None = 0,
    tips_only: bool = False,
    complete_only: bool = False,
) -> DataFrame:
    """Return dated, labelled orders with the user's previous known tips as `tip_1`, `tip_2`, ...

    Lags before the start of a history are filled with `padding`, or left null if it is None.
    `complete_only` drops those rows instead, and `tips_only` selects only the user and tip columns.
    """
    labelled_df = labelled_orders(orders, tips)
    if labelled_df.isEmpty():
        raise NotEnoughData("No order has a label")
    lag_columns = lag_names(lags)
    history_df = with_previous_tips(
        filter_dated(labelled_df), lag_columns, build_user_blocks(orders)
    )
    if complete_only:
        history_df = history_df.dropna(subset=lag_columns)
    elif padding is not None:
        history_df = history_df.fillna(padding, lag_columns)
    return (
        history_df.select("user_id", "tip", *lag_columns) if tips_only else history_df
    )


def preview_labelled_orders(
    orders: DataFrame, tips: DataFrame, n: int = 10
) -> DataFrame:
    """Return the first `n` labelled orders, sorted by user and time, with row numbers."""
    sort_columns = [F.asc_nulls_last(name) for name in ("user_id", *TIME_ORDER)]
    preview_df = labelled_orders(orders, tips).orderBy(*sort_columns).limit(n)
    return preview_df.select(
        F.row_number().over(Window.orderBy(*sort_columns)).alias("row_no"), "*"
    )


def tip_transitions(orders: DataFrame, tips: DataFrame) -> DataFrame:
    """Compute the tip rate per combination of the previous two tips; missing tips count as 0."""
    history_df = filter_dated(labelled_orders(orders, tips))
    lagged_df = with_previous_tips(
        history_df, lag_names(2), build_user_blocks(orders)
    ).fillna(0, lag_names(2))
    states = []
    for tip_1, tip_2 in product((0, 1), repeat=2):
        in_state = (F.col("tip_1") == tip_1) & (F.col("tip_2") == tip_2)
        counts = {
            "n_orders": F.count_if(in_state),
            "n_tips": F.count_if(in_state & (F.col("tip") == 1)),
        }
        states.append({"tip_1": tip_1, "tip_2": tip_2, **counts})
    state_counts_df = lagged_df.select(explode_records(states))
    return state_counts_df.withColumn("tip_rate", F.try_divide("n_tips", "n_orders"))


def compute_baseline_scores(
    orders: DataFrame, tips: DataFrame, default_rate: float = DEFAULT_TIP_RATE
) -> DataFrame:
    """Score dated, labelled orders with the baseline predictor.

    `score` is the mean of the user's earlier tips, and `predicted` is the label derived from it.
    """
    running_totals_df = with_running_totals(
        filter_dated(labelled_orders(orders, tips)),
        {"orders_before": F.lit(1), "tips_before": F.col("tip")},
        keys=["user_id"],
        order=TIME_ORDER,
        blocks=build_user_blocks(orders),
    )
    score = F.coalesce(
        F.try_divide("tips_before", "orders_before"), F.lit(default_rate)
    )
    scored_df = running_totals_df.withColumns(
        {"score": score, "predicted": predicted_tip(score)}
    )
    return scored_df.drop("orders_before", "tips_before")


def get_latest_tips(orders_with_tips: DataFrame, n: int) -> DataFrame:
    """Collect each user's last `n` dated, labelled orders into the `latest` array.

    Each element holds the order's date, ID and tip, with the newest order first.
    """
    labelled_df = filter_dated(orders_with_tips).filter(F.col("tip").isNotNull())
    latest_df = get_last_n_rows(
        labelled_df, n, keys=["user_id"], order=TIME_ORDER, recency="recency"
    )
    newest_first = F.sort_array(F.collect_list(F.struct(*TIME_ORDER, "tip")), asc=False)
    return latest_df.groupBy("user_id").agg(newest_first.alias("latest"))
