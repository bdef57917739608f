"""Daily and weekly seasonality of the tip rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators import decomposition
from tipsight.operators.labels import labelled_orders
from tipsight.operators.rates import count_by_period
from tipsight.plans.seasonality import classify_next_day, analyse_seasonality
from tipsight.plans.trends import compute_rates_by_category
from tipsight.queries.sql_parts import (
    ORDERS_WITH_TIPS_CTES,
    build_decomposition_ctes,
    members,
    build_weekend_adjustment_ctes,
)
from tipsight.sources.inputs import Inputs

_HOURLY_DECOMPOSITION_CTES = f"""{ORDERS_WITH_TIPS_CTES},
observed AS (
    SELECT date_trunc('hour', order_date) AS ts, 100 * avg(tip) AS rate FROM rated GROUP BY ts
),
hours AS (
    SELECT 0 AS series, ts, coalesce(rate, 0) AS y
    FROM (SELECT unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM observed)
    LEFT JOIN observed USING (ts)
), {build_decomposition_ctes("hours", "series", 24)}"""

_AISLE_DECOMPOSITION_CTES = f"""{ORDERS_WITH_TIPS_CTES}, {members("aisle_id")},
days AS (
    SELECT aisle_id, order_date::DATE AS ts, 100 * avg(tip) AS y FROM members GROUP BY ALL
), {build_decomposition_ctes("days", "aisle_id", 7)}"""


def _load_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return count_by_period(labelled_orders(inputs.orders, inputs.tips), "H")


def hourly_rate_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the hourly tip rate into trend, daily seasonality and residual."""
    return decomposition.decompose_hourly(_load_hourly_counts(spark, folder)).select(
        F.col("period_start").alias("ts"),
        "tip_percentage",
        "trend",
        "seasonal",
        "residual",
    )


HOURLY_RATE_DECOMPOSITION_SQL = f"""
WITH {_HOURLY_DECOMPOSITION_CTES}
SELECT ts, y AS tip_percentage, trend, seasonal, residual FROM decomposed
"""


def hour_profile_adjusted(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and seasonally adjusted mean tip rate by hour of day."""
    return decomposition.hour_profile(_load_hourly_counts(spark, folder))


HOUR_PROFILE_ADJUSTED_SQL = f"""
WITH {_HOURLY_DECOMPOSITION_CTES}
SELECT hour(ts)::INT AS hour_of_day, avg(y) AS raw_percentage,
    avg(y) - any_value(seasonal) AS adjusted_percentage
FROM decomposed WHERE seasonal IS NOT NULL GROUP BY ALL
"""


def aisle_seasonal_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each aisle's daily tip rate into trend, weekly seasonality and residual."""
    daily_rates = compute_rates_by_category(Inputs(spark, folder), "aisle_id", "D")
    components = decomposition.decompose(daily_rates, keys=["aisle_id"]).dropna(
        subset="seasonal"
    )
    return components.select(
        "aisle_id",
        F.to_date("period_start").alias("order_day"),
        "tip_percentage",
        "trend",
        "seasonal",
        "adjusted",
        "residual",
    )


AISLE_SEASONAL_DECOMPOSITION_SQL = f"""
WITH {_AISLE_DECOMPOSITION_CTES}
SELECT aisle_id, ts AS order_day, y AS tip_percentage, trend, seasonal, y - seasonal AS adjusted,
    residual
FROM decomposed QUALIFY count(*) OVER (PARTITION BY aisle_id) >= 14
"""


def aisle_supervised_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Build lagged residuals, a next-day target and a chronological train/test split per aisle."""
    daily_rates = compute_rates_by_category(Inputs(spark, folder), "aisle_id", "D")
    examples = decomposition.build_supervised_dataset(daily_rates, ["aisle_id"])
    dated_examples = examples.withColumn("period_start", F.to_date("period_start"))
    return dated_examples.withColumnRenamed("period_start", "order_day")


AISLE_SUPERVISED_FRAME_SQL = f"""
WITH {_AISLE_DECOMPOSITION_CTES},
examples AS (
    SELECT aisle_id, ts AS order_day, lag(residual, 1) OVER w AS lag_1,
        lag(residual, 2) OVER w AS lag_2, lag(residual, 3) OVER w AS lag_3,
        (lead(y) OVER w > avg(y) OVER (PARTITION BY aisle_id) + 1e-9)::INT AS target
    FROM decomposed WHERE residual IS NOT NULL WINDOW w AS (PARTITION BY aisle_id ORDER BY ts)
)
SELECT *, row_number() OVER (PARTITION BY aisle_id ORDER BY order_day)
    <= count(*) OVER (PARTITION BY aisle_id) * 4 // 5 AS is_train
FROM examples WHERE lag_3 IS NOT NULL AND target IS NOT NULL
"""


def next_day_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of an above-average next-day tip rate for the latest days."""
    return classify_next_day(Inputs(spark, folder))


def seasonality_study_job(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose the weekend-adjusted daily tip rate, excluding low-volume days."""
    return analyse_seasonality(Inputs(spark, folder)).days


SEASONALITY_STUDY_JOB_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
kept AS (
    SELECT * FROM rated WHERE order_date::DATE IN (
        SELECT order_date::DATE FROM grocery_orders GROUP BY ALL HAVING count(*) >= 10)
), {build_weekend_adjustment_ctes("kept", "true")},
days AS (
    SELECT order_date::DATE AS order_day, 100 * avg(tip) AS tip_percentage,
        100 * avg(by_week) AS weekly_adjusted, 100 * avg(by_month) AS monthly_adjusted
    FROM adjusted GROUP BY ALL
),
points AS (
    SELECT 0 AS series, order_day AS ts, monthly_adjusted AS y,
        sqrt(row_number() OVER (ORDER BY order_day) - 1) AS root
    FROM days WHERE monthly_adjusted IS NOT NULL
),
fit AS (
    SELECT regr_intercept(y, root) AS a, regr_slope(y, root) AS b FROM points HAVING count(*) > 1
), {build_decomposition_ctes("points", "series", 7)}
SELECT days.*, a + b * root AS sqrt_fit, trend, seasonal, residual
FROM days LEFT JOIN decomposed ON ts = order_day LEFT JOIN fit ON true
"""
