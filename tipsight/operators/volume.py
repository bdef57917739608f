"""Order volume counts and thresholds for excluding periods with too few orders for a stable rate."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tipsight.functions.calendar import is_weekend
from tipsight.functions.periods import period_start_date
from tipsight.operators.frames import explode_records
from tipsight.operators.joins import broadcast_if_small
from tipsight.operators.labels import filter_dated
from tipsight.reporting import log_summary
from tipsight.sources.storage import materialize


@dataclass(frozen=True)
class VolumeThreshold:
    """Minimum order count for a day or longer period to qualify as high-volume."""

    name: str
    period: str
    min_orders: int

    @property
    def start_column(self) -> str:
        return f"{self.name}_start"

    @property
    def flag_column(self) -> str:
        return f"busy_{self.name}"


# Default thresholds, in orders per period.
DAY_THRESHOLD = VolumeThreshold("day", "D", 300)
WEEK_THRESHOLD = VolumeThreshold("week", "W", 1200)
MONTH_THRESHOLD = VolumeThreshold("month", "M", 3500)


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Return `order_count` and a weekend flag for each `order_day` that has orders."""
    by_day = filter_dated(orders).groupBy(F.to_date("order_date").alias("order_day"))
    daily_counts_df = by_day.agg(F.count("*").alias("order_count"))
    return daily_counts_df.withColumn("is_weekend", is_weekend("order_day"))


def flag_high_volume_periods(
    orders: DataFrame,
    thresholds: Sequence[VolumeThreshold] = (
        DAY_THRESHOLD,
        WEEK_THRESHOLD,
        MONTH_THRESHOLD,
    ),
) -> DataFrame:
    """Return dated orders with a period start and a high-volume flag for each threshold.

    Logs how many orders each threshold would remove and keep.
    """
    daily_counts_df = orders.groupBy(F.to_date("order_date").alias("order_day")).count()
    start_columns = {
        threshold.start_column: period_start_date("order_day", threshold.period)
        for threshold in thresholds
    }
    flag_columns = {
        threshold.flag_column: _meets_threshold(threshold) for threshold in thresholds
    }
    daily_counts_df = materialize(
        daily_counts_df.withColumns(start_columns).withColumns(flag_columns)
    )

    impacts = (
        {
            "floor": threshold.name,
            **_threshold_impact_aggregates(
                F.col("count"),
                F.col(threshold.flag_column),
                F.col(threshold.start_column),
            ),
        }
        for threshold in thresholds
    )
    log_summary("Volume floor", daily_counts_df.select(explode_records(impacts)))

    lookup_df = broadcast_if_small(daily_counts_df.drop("count"))
    return orders.join(lookup_df, F.to_date("order_date") == F.col("order_day")).drop(
        "order_day"
    )


def filter_high_volume_periods(
    orders: DataFrame, threshold: VolumeThreshold
) -> DataFrame:
    """Return the orders in periods that meet the threshold, with their period start."""
    return (
        flag_high_volume_periods(orders, [threshold])
        .filter(threshold.flag_column)
        .drop(threshold.flag_column)
    )


def report_threshold_impact(title: str, counts: DataFrame, min_orders: int) -> Row:
    """Log and return a threshold's impact on period counts; undated orders count as removed."""
    volume = F.col("n_orders")
    period = F.col("period_start")
    impact = _threshold_impact_aggregates(
        volume, period.isNotNull() & (volume >= min_orders), period
    )
    return log_summary(title, counts.select(explode_records([impact])))[0]


def _meets_threshold(threshold: VolumeThreshold) -> Column:
    period_total = F.sum("count").over(Window.partitionBy(threshold.start_column))
    return F.col("order_day").isNotNull() & (period_total >= threshold.min_orders)


def _threshold_impact_aggregates(
    volume: Column, is_kept: Column, period: Column
) -> dict[str, Column]:
    return {
        "orders_removed": F.coalesce(F.sum(F.when(~is_kept, volume)), F.lit(0)),
        "periods_kept": F.count_distinct(F.when(is_kept, period)),
        "orders_kept": F.coalesce(F.sum(F.when(is_kept, volume)), F.lit(0)),
    }
