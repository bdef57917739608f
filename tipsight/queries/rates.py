"""Queries for order volume and tip rates by calendar period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators import rates, volume, weekends
from tipsight.operators.labels import labelled_orders
from tipsight.plans.trends import compute_rates_by_category
from tipsight.queries.sql_parts import (
    ORDERS_WITH_TIPS_CTES,
    members,
    build_weekend_adjustment_ctes,
)
from tipsight.sources.inputs import Inputs

PERIOD_CODES = ("H", "D", "W", "M", "Q", "Y", "W-MON", "Q-JAN", "Y-JUN")


def _load_period_counts(spark: SparkSession, folder: str, period: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return rates.count_by_period(labelled_orders(inputs.orders, inputs.tips), period)


def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per day and flag weekends."""
    return volume.daily_order_counts(Inputs(spark, folder).orders)


DAILY_ORDER_COUNTS_SQL = """
SELECT order_date::DATE AS order_day, count(*) AS order_count, isodow(order_day) >= 6 AS is_weekend
FROM grocery_orders WHERE order_date IS NOT NULL GROUP BY order_day
"""


def busy_period_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each dated order's day, week and month have enough volume for a stable rate."""
    return volume.flag_high_volume_periods(Inputs(spark, folder).orders).drop(
        "order_date"
    )


BUSY_PERIOD_ORDERS_SQL = """
SELECT order_id, user_id, order_date::DATE AS day_start,
    date_trunc('week', order_date)::DATE AS week_start,
    date_trunc('month', order_date)::DATE AS month_start,
    count(*) OVER (PARTITION BY day_start) >= 300 AS busy_day,
    count(*) OVER (PARTITION BY week_start) >= 1200 AS busy_week,
    count(*) OVER (PARTITION BY month_start) >= 3500 AS busy_month
FROM grocery_orders WHERE order_date IS NOT NULL
"""


def orders_in_busy_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders from weeks that meet the minimum volume threshold."""
    return volume.filter_high_volume_periods(
        Inputs(spark, folder).orders, volume.WEEK_THRESHOLD
    )


ORDERS_IN_BUSY_WEEKS_SQL = """
SELECT order_id, user_id, order_date, date_trunc('week', order_date)::DATE AS week_start
FROM grocery_orders WHERE order_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY week_start) >= 1200
"""


def tip_rate_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tip rate at every grain from hourly to yearly, including anchored periods."""
    counts = rates.roll_up_to_periods(
        _load_period_counts(spark, folder, "H"), PERIOD_CODES
    )
    return rates.tip_percentages(counts).drop("n_labelled", "n_tips")


TIP_RATE_BY_PERIOD_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
periods(period_code, unit, shift) AS (
    VALUES ('H', 'hour', '0 days'), ('D', 'day', '0 days'), ('W', 'week', '0 days'),
        ('M', 'month', '0 days'), ('Q', 'quarter', '0 days'), ('Y', 'year', '0 days'),
        ('W-MON', 'week', '1 day'), ('Q-JAN', 'quarter', '1 month'), ('Y-JUN', 'year', '6 months')
)
SELECT period_code,
    date_trunc(unit, order_date - shift::INTERVAL) + shift::INTERVAL AS period_start,
    count(*) AS n_orders, 100 * sum(tip) / count(*) AS tip_percentage
FROM rated, periods GROUP BY ALL
"""


def calendar_profiles_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tip rate by hour of day, day of week, month and season."""
    inputs = Inputs(spark, folder)
    return rates.calendar_profiles(inputs.orders, inputs.tips)


CALENDAR_PROFILES_JOB_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
observed AS (
    UNPIVOT (
        SELECT tip, hour(order_date) AS "hour", isodow(order_date) - 1 AS weekday,
            month(order_date) AS "month", (month(order_date) + 9) % 12 // 3 + 1 AS season
        FROM rated
    ) ON "hour", weekday, "month", season INTO NAME profile VALUE ordinal
),
buckets AS (
    SELECT DISTINCT profile, ordinal, ordinal::VARCHAR AS bucket_name
    FROM observed WHERE profile = 'hour'
    UNION ALL SELECT 'weekday', k, dayname(make_date(2024, 1, k + 1)) FROM range(7) days(k)
    UNION ALL SELECT 'month', k, monthname(make_date(2024, k, 1)) FROM range(1, 13) months(k)
    UNION ALL SELECT 'season', k, ['Spring', 'Summer', 'Autumn', 'Winter'][k]
    FROM range(1, 5) seasons(k)
)
SELECT profile, ordinal::INT AS ordinal, bucket_name, count(tip) AS n_orders,
    round_even(10000 * sum(tip) / count(tip), 0) / 100 AS tip_percentage
FROM buckets LEFT JOIN observed USING (profile, ordinal) GROUP BY ALL
"""


def weekend_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekday and weekend tip rates and their difference."""
    return weekends.weekend_gap(_load_period_counts(spark, folder, "D"))


WEEKEND_GAP_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT coalesce(100 * avg(tip) FILTER (isodow(order_date) < 6), 0) AS weekday_rate,
    coalesce(100 * avg(tip) FILTER (isodow(order_date) >= 6), 0) AS weekend_rate,
    weekend_rate - weekday_rate AS gap
FROM rated
"""


def weekend_gap_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the difference between weekend and weekday tip rates per week and per month."""
    return weekends.weekend_gap_by_period(_load_period_counts(spark, folder, "D"))


WEEKEND_GAP_BY_PERIOD_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
sides AS (
    SELECT period_code, date_trunc(unit, order_date)::DATE AS period_start,
        100 * avg(tip) FILTER (isodow(order_date) < 6) AS weekdays,
        100 * avg(tip) FILTER (isodow(order_date) >= 6) AS weekends
    FROM rated, (VALUES ('W', 'week'), ('M', 'month')) periods(period_code, unit) GROUP BY ALL
)
SELECT period_code, period_start,
    if(count(weekdays) OVER () = 0, 0, weekdays) AS weekday_rate,
    if(count(weekends) OVER () = 0, 0, weekends) AS weekend_rate,
    weekend_rate - weekday_rate AS gap
FROM sides
"""


def weekend_adjusted_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overall weekly tip rate, both raw and adjusted for the weekend effect."""
    return weekends.weekend_adjusted_rates(_load_period_counts(spark, folder, "D"), "W")


WEEKEND_ADJUSTED_BY_WEEK_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}, {build_weekend_adjustment_ctes("rated", "true")}
SELECT date_trunc('week', order_date)::TIMESTAMP AS period_start, count(*) AS n_orders,
    100 * avg(tip) AS tip_percentage,
    100 * avg(by_week) AS weekly_adjusted, 100 * avg(by_month) AS monthly_adjusted
FROM adjusted GROUP BY ALL
"""


def department_weekend_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each department's daily tip rate, both raw and adjusted for the weekend effect."""
    daily_rates = compute_rates_by_category(Inputs(spark, folder), "department_id", "D")
    return weekends.with_weekend_adjusted_rates(daily_rates, ["department_id"]).select(
        "department_id",
        F.to_date("period_start").alias("order_day"),
        "n_orders",
        "tip_percentage",
        "weekly_adjusted",
        "monthly_adjusted",
    )


DEPARTMENT_WEEKEND_ADJUSTED_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}, {members("department_id")}, {build_weekend_adjustment_ctes("members", "department_id")}
SELECT department_id, order_date::DATE AS order_day, count(*) AS n_orders,
    100 * avg(tip) AS tip_percentage,
    100 * avg(by_week) AS weekly_adjusted, 100 * avg(by_month) AS monthly_adjusted
FROM adjusted GROUP BY ALL
"""
