"""Classical additive decomposition of multiple time series into trend, seasonality and residual."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipsight.functions.calendar import DAYS_PER_WEEK, HOURS_PER_DAY
from tipsight.operators.rates import tip_percentages
from tipsight.operators.series import (
    TRAIN_SHARE,
    fill_empty_hours,
    ordered_series_window,
    is_training_row,
    series_row_index,
    series_length,
    series_window,
)

# A rate must exceed the mean by more than this, so a constant series is never "above average".
_ABOVE_MEAN_MARGIN = 1e-9


def decompose(
    series_df: DataFrame,
    period: int = DAYS_PER_WEEK,
    keys: Sequence[str] = (),
    value: str = "tip_percentage",
) -> DataFrame:
    """Add `trend`, `seasonal`, `adjusted` (the seasonally adjusted value) and `residual`.

    The trend is a centred moving average over one seasonal period, and is null for half a period at
    each end. `period` is measured in rows, so a missing time step shifts the phase. All added
    columns are null for series shorter than two periods.
    """
    if period < 2:
        raise ValueError(f"A cycle needs at least 2 rows, not {period}")
    half = period // 2
    # An even period has no centre row, so the two windows differ and the end rows get half weight.
    left_sum = F.sum(value).over(
        ordered_series_window(keys).rowsBetween(-half, period - 1 - half)
    )
    right_sum = F.sum(value).over(
        ordered_series_window(keys).rowsBetween(half + 1 - period, half)
    )
    row_index = series_row_index(keys)
    length = series_length(keys)
    has_trend = (length >= 2 * period) & row_index.between(half, length - 1 - half)
    trend_df = series_df.withColumns(
        {
            "row": row_index,
            "trend": F.when(has_trend, (left_sum + right_sum) / (2 * period)),
        }
    )

    phase_window = series_window(keys).orderBy(F.col("row") % period)
    same_phase_window = phase_window.rangeBetween(Window.currentRow, Window.currentRow)
    phase_mean_df = trend_df.withColumn(
        "phase_mean", F.avg(F.col(value) - F.col("trend")).over(same_phase_window)
    )
    first_cycle_means = F.when(F.col("row") < period, F.col("phase_mean"))
    seasonal = F.col("phase_mean") - F.avg(first_cycle_means).over(series_window(keys))
    return (
        phase_mean_df.withColumn("seasonal", seasonal)
        .withColumn("adjusted", F.col(value) - F.col("seasonal"))
        .withColumn("residual", F.col("adjusted") - F.col("trend"))
        .drop("row", "phase_mean")
    )


def decompose_hourly(hourly_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Decompose hourly tip percentages with daily seasonality, filling unlabelled hours with 0."""
    filled_df = fill_empty_hours(hourly_counts.filter(F.col("n_labelled") > 0), keys)
    rates = tip_percentages(filled_df, min_labelled=0).fillna({"tip_percentage": 0.0})
    return decompose(rates, HOURS_PER_DAY, keys)


def hour_profile(hourly_counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the mean tip percentage per `hour_of_day`, before and after seasonal adjustment."""
    return (
        decompose_hourly(hourly_counts, keys)
        .dropna(subset="seasonal")
        .groupBy(*keys, F.hour("period_start").alias("hour_of_day"))
        .agg(
            F.avg("tip_percentage").alias("raw_percentage"),
            F.avg("adjusted").alias("adjusted_percentage"),
        )
    )


def residual_lag_names(num_lags: int) -> list[str]:
    """Return the feature column names produced by `build_supervised_dataset`."""
    return [f"lag_{lag}" for lag in range(1, num_lags + 1)]


def build_supervised_dataset(
    daily_rates: DataFrame,
    keys: Sequence[str] = (),
    num_lags: int = 3,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Build a dataset for predicting whether the next day's tip percentage is above average.

    The features are lagged daily residuals, and `is_train` marks a chronological split. The trend
    and the average include the test days, so this leakage makes test scores optimistic.
    """
    lag_cols = residual_lag_names(num_lags)
    rate = F.col("tip_percentage")
    next_day_deviation = F.lead(rate).over(ordered_series_window(keys)) - F.avg(
        rate
    ).over(series_window(keys))
    examples = (
        decompose(daily_rates, DAYS_PER_WEEK, keys)
        .dropna(subset="residual")
        .select(
            *keys,
            "period_start",
            *(
                F.lag("residual", lag).over(ordered_series_window(keys)).alias(name)
                for lag, name in enumerate(lag_cols, 1)
            ),
            (next_day_deviation > _ABOVE_MEAN_MARGIN).cast("int").alias("target"),
        )
        .dropna(subset=[*lag_cols, "target"])
    )
    return examples.withColumn("is_train", is_training_row(keys, train_share))
