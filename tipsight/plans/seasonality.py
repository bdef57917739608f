"""Analyse seasonality in the daily tip rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipsight.concurrency import run_concurrently
from tipsight.models.next_day import next_day_metrics, predict_next_day
from tipsight.operators.decomposition import decompose, hour_profile
from tipsight.operators.labels import with_tips
from tipsight.operators.rates import count_by_period, roll_up, tip_percentages
from tipsight.operators.trends import (
    fit_trends,
    expand_parameter_columns,
    with_trend_line,
)
from tipsight.operators.volume import report_threshold_impact
from tipsight.operators.weekends import weekend_gap, with_weekend_adjusted_rates
from tipsight.plans.forecasts import MIN_DAILY_ORDERS
from tipsight.reporting import log_summary
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import materialize

_ADJUSTED_RATE_COLUMNS = ["weekly_adjusted", "monthly_adjusted"]


@dataclass(frozen=True)
class SeasonalityAnalysis:
    """Seasonality results for the days that meet the volume threshold."""

    days: DataFrame
    weekend_gap: DataFrame
    trends: DataFrame
    hour_profile: DataFrame
    next_day_metrics: DataFrame


def analyse_seasonality(
    inputs: Inputs, min_orders: int = MIN_DAILY_ORDERS
) -> SeasonalityAnalysis:
    """Drop low-volume days, adjust for weekends, fit a trend, decompose and evaluate a classifier.

    Orders are scanned once and aggregated into hourly counts, from which all results are derived.
    """
    orders = with_tips(inputs.orders, inputs.tips)
    hourly_counts = materialize(count_by_period(orders, "H", keep_undated=True))
    day_volume = F.sum("n_orders").over(Window.partitionBy(F.to_date("period_start")))
    filtered_counts = (
        hourly_counts.dropna(subset="period_start")
        .withColumn("day_volume", day_volume)
        .filter(F.col("day_volume") >= min_orders)
    )
    daily_rates = materialize(
        with_weekend_adjusted_rates(tip_percentages(roll_up(filtered_counts, "D")))
    )

    adjusted_rates = daily_rates.unpivot(
        "period_start", _ADJUSTED_RATE_COLUMNS, "series", "rate"
    )
    trends = fit_trends(adjusted_rates, ["sqrt"], ["series"], "rate")
    analysis = SeasonalityAnalysis(
        days=_fit_trend_and_decompose(daily_rates),
        weekend_gap=weekend_gap(daily_rates),
        trends=trends.select("series", *expand_parameter_columns("ab"), "r_squared"),
        hour_profile=hour_profile(filtered_counts),
        next_day_metrics=next_day_metrics(predict_next_day(daily_rates)),
    )
    run_concurrently(
        inputs.spark,
        lambda: report_threshold_impact(
            "Daily floor", roll_up(hourly_counts, "D"), min_orders
        ),
        lambda: log_summary("Weekend gap", analysis.weekend_gap),
        lambda: log_summary("Square-root trend", analysis.trends),
        lambda: log_summary("Next-day classifier", analysis.next_day_metrics),
    )
    return analysis


def classify_next_day(
    inputs: Inputs, min_orders: int = MIN_DAILY_ORDERS, lags: int = 3
) -> DataFrame:
    """Predict whether the next day's rate is above average for the latest days, and log metrics."""
    daily_counts = count_by_period(with_tips(inputs.orders, inputs.tips), "D")
    rates = tip_percentages(daily_counts.filter(F.col("n_orders") >= min_orders))
    predictions = materialize(predict_next_day(rates, lags=lags))
    log_summary("Next-day classifier", next_day_metrics(predictions))
    return predictions


def _fit_trend_and_decompose(daily_rates: DataFrame) -> DataFrame:
    """Fit a square-root trend to the monthly adjusted rate and decompose the series.

    Days without that rate are decomposed as a separate series whose components are all null.
    """
    fitted = with_trend_line(daily_rates, "sqrt", F.col("monthly_adjusted"))
    flagged = fitted.withColumn("has_rate", F.col("monthly_adjusted").isNotNull())
    return decompose(flagged, keys=["has_rate"], value="monthly_adjusted").select(
        F.to_date("period_start").alias("order_day"),
        "tip_percentage",
        *_ADJUSTED_RATE_COLUMNS,
        F.col("fitted").alias("sqrt_fit"),
        "trend",
        "seasonal",
        "residual",
    )
