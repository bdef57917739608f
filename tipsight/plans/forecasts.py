"""Forecast the tip share and backtest the forecasts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipsight.errors import NotEnoughData
from tipsight.functions.calendar import DAYS_PER_WEEK, HOURS_PER_DAY
from tipsight.operators.decomposition import decompose
from tipsight.operators.forecasting import backtest, forecast_hours, get_unfitted_series
from tipsight.operators.labels import expand_orders_by_category, with_tips
from tipsight.operators.rates import count_by_period, tip_percentages
from tipsight.operators.series import (
    TRAIN_SHARE,
    find_low_volume_series,
    prepare_forecast_shares,
)
from tipsight.operators.volume import report_threshold_impact
from tipsight.plans.trends import compute_rates_by_category
from tipsight.reporting import log, warn_about_findings
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import child, materialize, store

FORECAST_TABLE = "forecast"

# Minimum order count in the first and last hour of the overall and per-category series.
MIN_HOURLY_ORDERS = 30
MIN_CATEGORY_HOURLY_ORDERS = 20
# Minimum order count for a day to be included in a daily series.
MIN_DAILY_ORDERS = 10


@dataclass(frozen=True)
class CategoryHourlyShares:
    """Hourly series for categories that meet the volume threshold; `too_quiet` lists the rest."""

    hours: DataFrame
    too_quiet: DataFrame


def forecast_tip_share(
    inputs: Inputs,
    min_orders: int = MIN_HOURLY_ORDERS,
    horizon: int = DAYS_PER_WEEK * HOURS_PER_DAY,
) -> DataFrame:
    """Return the hourly tip share history followed by `horizon` forecast hours.

    Leading and trailing low-volume hours are trimmed from the history.
    """
    counts = count_by_period(with_tips(inputs.orders, inputs.tips), "H")
    history = materialize(prepare_forecast_shares(counts, min_orders))
    if history.isEmpty():
        raise NotEnoughData(f"No hour has {min_orders} or more orders")
    forecast = materialize(forecast_hours(history, horizon))
    warn_about_findings(
        "Series without a settled forecast", get_unfitted_series(forecast, [])
    )
    forecast = forecast.withColumnRenamed("forecast", "tip_share")
    return (
        history.withColumn("is_forecast", F.lit(False))
        .unionByName(
            forecast.withColumn("is_forecast", F.lit(True)), allowMissingColumns=True
        )
        .withColumnRenamed("period_start", "ts")
        .select(
            "ts",
            "tip_share",
            "num_orders",
            "d_tip_share",
            "is_forecast",
            "coefficients",
        )
    )


def save_forecast(inputs: Inputs, output: str) -> DataFrame:
    """Write the hourly history and next week's forecast to the `forecast` table."""
    return store(forecast_tip_share(inputs), child(output, FORECAST_TABLE))


def prepare_category_hourly_shares(
    inputs: Inputs,
    category: str = "department_id",
    min_orders: int = MIN_CATEGORY_HOURLY_ORDERS,
) -> CategoryHourlyShares:
    """Prepare hourly tip shares per category for forecasting, and warn about low-volume series."""
    category_orders = expand_orders_by_category(
        with_tips(inputs.orders, inputs.tips), inputs.lines, category
    )
    counts = materialize(count_by_period(category_orders, "H", [category]))
    low_volume = find_low_volume_series(counts, min_orders, [category])
    warn_about_findings(f"Series in which no hour has {min_orders} orders", low_volume)
    return CategoryHourlyShares(
        prepare_forecast_shares(counts, min_orders, [category]), low_volume
    )


def forecast_per(
    inputs: Inputs,
    category: str = "department_id",
    min_orders: int = MIN_CATEGORY_HOURLY_ORDERS,
    horizon: int = HOURS_PER_DAY,
) -> CategoryHourlyShares:
    """Forecast the hourly tip share per category. Warn if a series is too short or fails to fit."""
    shares = prepare_category_hourly_shares(inputs, category, min_orders)
    forecasts = materialize(forecast_hours(shares.hours, horizon, [category]))
    warn_about_findings(
        "Series without a settled forecast", get_unfitted_series(forecasts, [category])
    )
    return CategoryHourlyShares(forecasts, shares.too_quiet)


def backtest_daily_rate(
    inputs: Inputs,
    min_orders: int = MIN_DAILY_ORDERS,
    season: int = DAYS_PER_WEEK,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Decompose the daily tip rate and backtest a forecast on the most recent days.

    Days with fewer than `min_orders` labelled orders are excluded.
    """
    orders = with_tips(inputs.orders, inputs.tips)
    counts = materialize(count_by_period(orders, "D", keep_undated=True))
    labelled = counts.filter("n_labelled > 0").withColumn(
        "n_orders", F.col("n_labelled")
    )
    n_retained = report_threshold_impact(
        "Daily floor on labelled orders", labelled, min_orders
    ).orders_kept
    n_total = counts.agg(F.sum("n_orders")).first()[0] or 0
    log.info("Orders removed, counting the unlabelled ones: %d", n_total - n_retained)

    rates = tip_percentages(labelled.dropna(subset="period_start"), min_orders)
    results = materialize(
        backtest(decompose(rates, season), season=season, train_share=train_share)
    )
    warn_about_findings(
        "Series without a settled backtest", get_unfitted_series(results, [])
    )
    return results.select(
        F.to_date("period_start").alias("order_day"),
        "tip_percentage",
        "trend",
        "seasonal",
        "residual",
        "is_test",
        "forecast",
        "rmse",
        "coefficients",
    )


def backtest_per(
    inputs: Inputs,
    category: str = "aisle_id",
    min_orders: int = MIN_DAILY_ORDERS,
    season: int = DAYS_PER_WEEK,
    train_share: float = TRAIN_SHARE,
) -> DataFrame:
    """Backtest the daily tip rate per category. Warn if a series is too short or fails to fit."""
    keys = [category]
    rates = compute_rates_by_category(inputs, category, "D", min_orders)
    summary = materialize(
        backtest(rates, keys, season=season, train_share=train_share)
        .groupBy(category)
        .agg(
            F.count("*").alias("n_days"),
            F.count_if(~F.col("is_test")).alias("n_train"),
            *(F.first(name).alias(name) for name in ("coefficients", "rmse", "status")),
        )
    )
    warn_about_findings(
        "Series without a settled backtest", get_unfitted_series(summary, keys)
    )
    return summary
