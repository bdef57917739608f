"""Measure and adjust for the weekend effect. All functions take daily or hourly period counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tipsight.functions.calendar import is_weekend
from tipsight.functions.numeric import clip, percentage
from tipsight.functions.periods import period_start, period_start_date
from tipsight.operators.frames import alias_columns, explode_records

_WEEKEND_FLAG_BY_COLUMN = {"weekday_rate": False, "weekend_rate": True}


def weekend_gap(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute weekday and weekend tip percentages and their `gap`; a missing rate defaults to 0."""
    rate_columns = {
        name: F.coalesce(_day_type_rate(weekend), F.lit(0.0))
        for name, weekend in _WEEKEND_FLAG_BY_COLUMN.items()
    }
    return _with_gap(counts.groupBy(*keys).agg(*alias_columns(rate_columns)))


def weekend_gap_by_period(
    counts: DataFrame, periods: Sequence[str] = ("W", "M"), keys: Sequence[str] = ()
) -> DataFrame:
    """Compute weekday and weekend tip percentages and their gap per period with labelled orders.

    A day type's rate is null if it has no orders in the period, or 0 if it has none in the entire
    series.
    """
    buckets = (
        {
            "period_code": period_code,
            "first_day": period_start_date("period_start", period_code),
        }
        for period_code in periods
    )
    rates_df = (
        counts.filter(F.col("n_labelled") > 0)
        .select("*", explode_records(buckets))
        .groupBy(*keys, "period_code", "first_day")
        .agg(
            *(
                _day_type_rate(weekend).alias(name)
                for name, weekend in _WEEKEND_FLAG_BY_COLUMN.items()
            )
        )
        .withColumnRenamed("first_day", "period_start")
    )
    series_window = Window.partitionBy(*keys, "period_code")
    filled_rates = {
        name: F.when(F.count(name).over(series_window) == 0, 0.0).otherwise(F.col(name))
        for name in _WEEKEND_FLAG_BY_COLUMN
    }
    return _with_gap(rates_df.withColumns(filled_rates))


def with_weekend_adjusted_rates(
    counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add tip percentages adjusted for the weekend effect, using the weekly and monthly gaps.

    The gap for the week or month is subtracted from each weekend order's tip, and the result is
    clipped to [0, 1]. Tips are binary, so this can be computed from counts. Weekend rows get null
    if their period has no weekday orders, unless the series has no weekday orders at all.
    """
    series_window = Window.partitionBy(*keys)
    has_weekdays = _day_type_rate(False, series_window).isNotNull()
    n_tips = F.col("n_tips")
    n_labelled = F.col("n_labelled")

    def compute_adjusted_rate(gap_period: str) -> Column:
        start_date = period_start_date("period_start", gap_period)
        period_window = series_window.orderBy(start_date).rangeBetween(
            Window.currentRow, Window.currentRow
        )
        weekday_rate = F.when(
            has_weekdays, _day_type_rate(False, period_window)
        ).otherwise(0.0)
        gap = (_day_type_rate(True, period_window) - weekday_rate) / 100
        adjusted_tips = n_tips * clip(1 - gap, 0, 1) + (n_labelled - n_tips) * clip(
            -gap, 0, 1
        )
        return percentage(
            F.when(is_weekend("period_start"), adjusted_tips).otherwise(n_tips),
            n_labelled,
        )

    return counts.withColumns(
        {
            "weekly_adjusted": compute_adjusted_rate("W"),
            "monthly_adjusted": compute_adjusted_rate("M"),
        }
    )


def weekend_adjusted_rates(
    counts: DataFrame, period: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute order-weighted raw and adjusted tip percentages per `period`, ignoring nulls."""

    def compute_weighted_mean(name: str) -> Column:
        weight = F.when(F.col(name).isNotNull(), F.col("n_labelled"))
        return F.try_divide(F.sum(F.col(name) * weight), F.sum(weight)).alias(name)

    return (
        with_weekend_adjusted_rates(counts.filter(F.col("n_labelled") > 0), keys)
        .groupBy(*keys, period_start("period_start", period).alias("period_start"))
        .agg(
            F.sum("n_labelled").alias("n_orders"),
            percentage(F.sum("n_tips"), F.sum("n_labelled")).alias("tip_percentage"),
            compute_weighted_mean("weekly_adjusted"),
            compute_weighted_mean("monthly_adjusted"),
        )
    )


def _day_type_rate(weekend: bool, window: WindowSpec | None = None) -> Column:
    """Return the weekend or weekday tip percentage as a group aggregate or over a window."""

    def sum_for_day_type(name: str) -> Column:
        total = F.sum(F.when(is_weekend("period_start") == weekend, F.col(name)))
        return total if window is None else total.over(window)

    return percentage(sum_for_day_type("n_tips"), sum_for_day_type("n_labelled"))


def _with_gap(rates_df: DataFrame) -> DataFrame:
    return rates_df.withColumn("gap", F.col("weekend_rate") - F.col("weekday_rate"))
