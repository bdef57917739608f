"""Transformations for aggregated time series with one row per series key and `period_start`."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tipsight.functions.calendar import add_hours
from tipsight.operators.rates import COUNT_COLUMNS

TRAIN_SHARE = 0.8

_HOURS_PER_CHUNK = 1000


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over all periods of a series."""
    return Window.partitionBy(*keys)


def ordered_series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window over a series, ordered by `period_start`."""
    return series_window(keys).orderBy("period_start")


def series_row_index(keys: Sequence[str]) -> Column:
    """Return the zero-based row index within a series, consecutive even if periods are missing."""
    return F.row_number().over(ordered_series_window(keys)) - 1


def series_length(keys: Sequence[str]) -> Column:
    """Return the number of rows in the current row's series."""
    return F.count("*").over(series_window(keys))


def is_training_row(keys: Sequence[str], train_share: float = TRAIN_SHARE) -> Column:
    """Flag the earliest `train_share` of each series' rows, rounding the row count down."""
    if not 0 < train_share < 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_share}"
        )
    # Use Decimal to avoid floating-point error: as a double, 0.7 * 90 is slightly less than 63.
    return series_row_index(keys) < F.floor(
        series_length(keys) * F.lit(Decimal(str(train_share)))
    )


def fill_empty_hours(hourly_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Insert zero-count rows for missing hours between each series' first and last hour."""
    hour = F.col("period_start")
    fill_end = F.coalesce(
        add_hours(F.lead(hour).over(ordered_series_window(keys)), -1), hour
    )
    # Explode into chunks, then into hours, to bound the array size even for very long gaps.
    chunk_starts = F.sequence(
        hour, "until", F.expr(f"INTERVAL {_HOURS_PER_CHUNK} HOURS")
    )
    chunk_end = F.least(add_hours(F.col("stretch"), _HOURS_PER_CHUNK - 1), "until")
    chunk_hours = F.sequence("stretch", chunk_end, F.expr("INTERVAL 1 HOUR"))
    exploded_df = (
        hourly_counts.withColumn("until", fill_end)
        .withColumn("stretch", F.explode(chunk_starts))
        .withColumn("hour", F.explode(chunk_hours))
    )
    is_observed = F.col("hour") == hour
    count_columns = (
        F.when(is_observed, F.col(name)).otherwise(0).alias(name)
        for name in COUNT_COLUMNS
    )
    return exploded_df.select(
        *keys, F.col("hour").alias("period_start"), *count_columns
    )


def trim_low_volume_ends(
    counts: DataFrame, min_orders: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Drop each series' leading and trailing periods with fewer than `min_orders` orders."""
    high_volume_period = F.when(F.col("n_orders") >= min_orders, F.col("period_start"))
    first_period, last_period = (
        agg_fn(high_volume_period).over(series_window(keys))
        for agg_fn in (F.min, F.max)
    )
    flagged_df = counts.withColumn(
        "inside", F.col("period_start").between(first_period, last_period)
    )
    return flagged_df.filter("inside").drop("inside")


def find_low_volume_series(
    counts: DataFrame, min_orders: int, keys: Sequence[str]
) -> DataFrame:
    """Return the series whose peak order count per period (`busiest`) is below `min_orders`."""
    peak_volume_df = counts.groupBy(*keys).agg(F.max("n_orders").alias("busiest"))
    return peak_volume_df.filter(F.col("busiest") < min_orders)


def compute_hourly_shares(
    hourly_counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return gap-filled hourly `num_orders` and `tip_share`; unlabelled orders count as untipped."""
    return fill_empty_hours(hourly_counts, keys).select(
        *keys,
        "period_start",
        F.col("n_orders").alias("num_orders"),
        F.try_divide("n_tips", "n_orders").alias("tip_share"),
    )


def prepare_forecast_shares(
    hourly_counts: DataFrame, min_orders: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Prepare hourly tip shares for forecasting.

    Leading and trailing low-volume hours are trimmed. `d_tip_share` is the change from the previous
    hour, and `filled_share` is the tip share forward-filled over hours without orders.
    """
    shares_df = compute_hourly_shares(
        trim_low_volume_ends(hourly_counts, min_orders, keys), keys
    )
    tip_share = F.col("tip_share")
    return shares_df.withColumns(
        {
            "d_tip_share": tip_share
            - F.lag(tip_share).over(ordered_series_window(keys)),
            "filled_share": F.last(tip_share, ignorenulls=True).over(
                ordered_series_window(keys)
            ),
        }
    )
