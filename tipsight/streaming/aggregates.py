"""Streaming aggregations for hourly tip shares, basket features and per-user tip statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.functions.periods import period_start
from tipsight.operators.baskets import summarise_baskets
from tipsight.operators.joins import KeySet, sort_merge_join
from tipsight.operators.labels import filter_dated, with_tips
from tipsight.operators.rates import COUNT_COLUMNS
from tipsight.operators.tip_history import lag_names, get_latest_tips
from tipsight.plans.forecasts import MIN_HOURLY_ORDERS
from tipsight.sources.change_log import BATCH_COLUMN, ChangeLog, make_latest_batch_merge
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import child
from tipsight.streaming.runner import (
    TriggerConfig,
    RunningStream,
    for_each_batch,
    upsert_into_table,
)

NUM_RECENT_TIPS = 2

_HOURLY_SHARE_TABLE = "hourly_tip_share"
_HOURLY_SHARE_SCHEMA = (
    "ts timestamp_ntz, n_orders bigint, n_labelled bigint, n_tips bigint, "
    f"tip_share double, is_stable boolean, {BATCH_COLUMN} bigint"
)
_USER_STATE_TABLE = "user_tip_state"
_USER_STATE_SCHEMA = (
    "user_id bigint, n_orders bigint, n_labelled bigint, n_tips bigint, "
    "last_order_date timestamp_ntz, "
    "latest array<struct<order_date: timestamp_ntz, order_id: bigint, tip: int>>, "
    f"{BATCH_COLUMN} bigint"
)


def track_hourly_shares(
    inputs: Inputs,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
    min_orders: int = MIN_HOURLY_ORDERS,
) -> RunningStream:
    """Incrementally update `hourly_tip_share` from the order stream and the static tips table."""
    orders_df = filter_dated(inputs.stream("orders", pace.files_per_batch))
    location = child(output, _HOURLY_SHARE_TABLE)
    tips_df = inputs.tips
    change_log = ChangeLog(
        inputs.spark, location, _HOURLY_SHARE_SCHEMA, make_latest_batch_merge(["ts"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_orders_df = batch_df.withColumn("ts", period_start("order_date", "H"))
        updates_df = (
            _join_stored_tips(hourly_orders_df, tips_df)
            .groupBy("ts")
            .agg(*_build_count_aggregates())
        )
        if change_log.exists():
            updates_df = _merge_with_stored_state(
                updates_df,
                change_log.read(only=KeySet.of(hourly_orders_df, "ts")),
                batch_id,
            )
        derived_columns = {
            "tip_share": F.col("n_tips") / F.col("n_orders"),
            "is_stable": F.col("n_orders") >= min_orders,
            BATCH_COLUMN: F.lit(batch_id),
        }
        change_log.append(updates_df.withColumns(derived_columns))

    def read_table() -> DataFrame:
        hourly_df = change_log.read().withColumnRenamed("n_orders", "num_orders")
        return hourly_df.select("ts", "num_orders", "tip_share", "is_stable")

    return RunningStream(
        [for_each_batch(orders_df, process_batch, output, _HOURLY_SHARE_TABLE, pace)],
        read_table,
    )


def track_baskets(
    inputs: Inputs, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Incrementally update `basket_features` as an order's lines arrive across micro-batches."""
    baskets_df = summarise_baskets(inputs.stream("lines", pace.files_per_batch))
    return upsert_into_table(baskets_df, output, "basket_features", pace)


def track_users(
    inputs: Inputs, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Incrementally update each user's counts and two most recent tips in `user_tip_state`.

    The output table serves as the state. Each micro-batch is pre-aggregated to one row per user,
    avoiding the skew of a keyed state function, which sends all of a user's orders to one task.
    """
    location = child(output, _USER_STATE_TABLE)
    change_log = ChangeLog(
        inputs.spark, location, _USER_STATE_SCHEMA, make_latest_batch_merge(["user_id"])
    )
    tips_df = inputs.tips

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        updates_df = _summarise_users(_join_stored_tips(batch_df, tips_df))
        if change_log.exists():
            tips_newest_first = F.sort_array(
                F.flatten(F.collect_list("latest")), asc=False
            )
            updates_df = _merge_with_stored_state(
                updates_df,
                change_log.read(only=KeySet.of(batch_df, "user_id")),
                batch_id,
                F.max("last_order_date").alias("last_order_date"),
                F.slice(tips_newest_first, 1, NUM_RECENT_TIPS).alias("latest"),
            )
        change_log.append(updates_df.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    def read_table() -> DataFrame:
        indexed_names = enumerate(lag_names(NUM_RECENT_TIPS))
        lag_columns = {
            name: F.get("latest", index).tip for index, name in indexed_names
        }
        return change_log.read().withColumns(lag_columns).drop("latest", BATCH_COLUMN)

    orders_df = inputs.stream("orders", pace.files_per_batch)
    return RunningStream(
        [for_each_batch(orders_df, process_batch, output, _USER_STATE_TABLE, pace)],
        read_table,
    )


def _join_stored_tips(batch_df: DataFrame, tips_df: DataFrame) -> DataFrame:
    """Left join tips, pre-filtered by order ID to avoid a full scan and shuffle for every batch."""
    return with_tips(batch_df, KeySet.of(batch_df, "order_id").rows_in(tips_df))


def _build_count_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_orders"),
        F.count("tip").alias("n_labelled"),
        F.count_if(F.col("tip") == 1).alias("n_tips"),
    ]


def _summarise_users(order_tips_df: DataFrame) -> DataFrame:
    totals_df = order_tips_df.groupBy("user_id").agg(
        *_build_count_aggregates(), F.max("order_date").alias("last_order_date")
    )
    return sort_merge_join(
        totals_df, get_latest_tips(order_tips_df, NUM_RECENT_TIPS), "user_id", "left"
    )


def _merge_with_stored_state(
    updates_df: DataFrame, state_df: DataFrame, batch_id: int, *extra_aggs: Column
) -> DataFrame:
    """The new state of a batch's keys. Those whose row already holds this batch are left out."""
    return (
        updates_df.unionByName(state_df, allowMissingColumns=True)
        .groupBy(state_df.columns[0])
        .agg(
            *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
            *extra_aggs,
            F.count_if(F.col(BATCH_COLUMN) >= batch_id).alias("replays"),
        )
        .filter(F.col("replays") == 0)
    )
