"""Queries for hourly tip shares, forecasts and daily tip rate backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators.labels import expand_orders_by_category, with_tips
from tipsight.operators.rates import count_by_period
from tipsight.operators.series import compute_hourly_shares
from tipsight.plans import forecasts
from tipsight.queries.sql_parts import ORDERS_WITH_TIPS_CTES, members
from tipsight.sources.inputs import Inputs


def hourly_tip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the order count and tip share for every hour from the first order to the last."""
    inputs = Inputs(spark, folder)
    counts = count_by_period(with_tips(inputs.orders, inputs.tips), "H")
    return compute_hourly_shares(counts).withColumnRenamed("period_start", "ts")


HOURLY_TIP_SHARE_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
placed AS (SELECT date_trunc('hour', order_date) AS ts, coalesce(tip, 0) AS tip FROM tipped),
hours AS (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM placed)
SELECT ts, count(tip) AS num_orders, avg(tip) AS tip_share
FROM hours LEFT JOIN placed USING (ts) GROUP BY ts
"""


def department_hourly_tip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly order counts and tip shares from each department's first order to its last."""
    inputs = Inputs(spark, folder)
    keys = ["department_id"]
    orders = expand_orders_by_category(
        with_tips(inputs.orders, inputs.tips), inputs.lines, *keys
    )
    shares = compute_hourly_shares(count_by_period(orders, "H", keys), keys)
    return shares.withColumnRenamed("period_start", "ts")


DEPARTMENT_HOURLY_TIP_SHARE_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}, {members("department_id", "tipped")},
placed AS (
    SELECT department_id, date_trunc('hour', order_date) AS ts, coalesce(tip, 0) AS tip FROM members
),
hours AS (
    SELECT department_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
    FROM placed GROUP BY department_id
)
SELECT department_id, ts, count(tip) AS num_orders, avg(tip) AS tip_share
FROM hours LEFT JOIN placed USING (department_id, ts) GROUP BY department_id, ts
"""


def department_stable_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return each department's hourly tip share with first differences and forward-filled values.

    Leading and trailing low-volume hours are trimmed.
    """
    hourly_shares = forecasts.prepare_category_hourly_shares(
        Inputs(spark, folder)
    ).hours
    return hourly_shares.withColumnRenamed("period_start", "ts")


DEPARTMENT_STABLE_HOURS_SQL = f"""
WITH trimmed AS (
    SELECT * FROM ({DEPARTMENT_HOURLY_TIP_SHARE_SQL})
    QUALIFY bool_or(num_orders >= 20) OVER (PARTITION BY department_id ORDER BY ts)
        AND bool_or(num_orders >= 20) OVER (PARTITION BY department_id ORDER BY ts DESC)
)
SELECT *, tip_share - lag(tip_share) OVER w AS d_tip_share,
    last_value(tip_share IGNORE NULLS) OVER w AS filled_share
FROM trimmed WINDOW w AS (PARTITION BY department_id ORDER BY ts)
"""


def tip_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly tip share, extended with a one-week seasonal forecast."""
    return forecasts.forecast_tip_share(Inputs(spark, folder))


def department_sarima_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each department's tip share for the next 24 hours."""
    return forecasts.forecast_per(Inputs(spark, folder)).hours.select(
        "department_id",
        F.col("period_start").alias("ts"),
        "n_hours",
        "forecast",
        "coefficients",
    )


def daily_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the daily tip rate and backtest a forecast, holding out the last 20% of days."""
    return forecasts.backtest_daily_rate(Inputs(spark, folder))


def aisle_sarima_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute backtest errors for each aisle's daily tip rate forecast with weekly seasonality."""
    return forecasts.backtest_per(Inputs(spark, folder)).drop("status")
