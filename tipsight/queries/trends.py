"""Trend curves fitted to the tip rate, overall and per product, aisle or department."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators.trends import (
    CURVES,
    LINEAR_TRANSFORMS,
    POLYNOMIAL_DEGREES,
    fit_trends,
    expand_parameter_columns,
    with_fit_rank,
)
from tipsight.plans.trends import (
    elapsed_week_trend,
    compute_rate_trend,
    compute_rates_by_category,
    weekly_trend,
)
from tipsight.queries.sql_parts import ORDERS_WITH_TIPS_CTES, members
from tipsight.sources.inputs import Inputs

# Iterative curve fitting needs enough orders per week and weeks per series to be stable.
MIN_ORDERS_PER_WEEK = 10
MIN_WEEKS = 6

_LINEAR_FIT_AGGREGATES = """regr_intercept(y, t) AS a, regr_slope(y, t) AS b,
    if(min(y) = max(y), 0, regr_r2(y, t)) AS r_squared"""


def weekly_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the tip rate per calendar week and fit a square-root trend to high-volume weeks."""
    return weekly_trend(Inputs(spark, folder))


WEEKLY_TREND_JOB_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
weeks AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, count(*) AS n_orders,
        n_orders >= 1200 AS kept, 100 * sum(tip) / count(tip) AS tip_percentage
    FROM tipped WHERE order_date IS NOT NULL GROUP BY week_start
),
points AS (
    SELECT week_start, tip_percentage AS y, sqrt(row_number() OVER (ORDER BY week_start) - 1) AS t
    FROM weeks WHERE kept AND tip_percentage IS NOT NULL
),
fit AS (SELECT {_LINEAR_FIT_AGGREGATES} FROM points HAVING count(*) > 1)
SELECT weeks.*, a, b, r_squared, a + b * t AS fitted
FROM weeks LEFT JOIN (SELECT * FROM points, fit) USING (week_start)
"""


def elapsed_week_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tip rates by week since the first order and fit a sqrt trend to high-volume weeks."""
    return elapsed_week_trend(Inputs(spark, folder))


ELAPSED_WEEK_TREND_JOB_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
origin AS (SELECT epoch_us(min(order_date)) AS micros FROM grocery_orders),
weeks AS (
    SELECT ((epoch_us(order_date) - micros) // 604800000000)::INT AS week_no,
        count(*) AS total_orders, sum(tip)::BIGINT AS tipped_orders,
        100 * sum(tip) / count(*) AS tip_percentage, total_orders >= 1000 AS kept
    FROM rated, origin GROUP BY week_no
),
points AS (SELECT week_no, tip_percentage AS y, sqrt(week_no) AS t FROM weeks WHERE kept),
fit AS (SELECT {_LINEAR_FIT_AGGREGATES} FROM points HAVING count(*) > 1)
SELECT weeks.*, a, b, a + b * t AS fitted
FROM weeks LEFT JOIN (SELECT * FROM points, fit) USING (week_no)
"""


def monthly_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly tip rate with period labels and a linear trend for plotting."""
    return compute_rate_trend(Inputs(spark, folder), "M", "linear")


MONTHLY_RATE_TREND_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
points AS (
    SELECT date_trunc('month', order_date)::TIMESTAMP AS period_start, count(*) AS n_orders,
        100 * sum(tip) / count(*) AS y, row_number() OVER (ORDER BY period_start) - 1 AS t
    FROM rated GROUP BY period_start
),
fit AS (SELECT {_LINEAR_FIT_AGGREGATES} FROM points HAVING count(*) > 1)
SELECT period_start, strftime(period_start, '%Y-%m') AS period_label, n_orders,
    y AS tip_percentage, a + b * t AS fitted, r_squared
FROM points LEFT JOIN fit ON true
"""


def product_trend_simple(spark: SparkSession, folder: str) -> DataFrame:
    """Fit linear, square-root and logarithmic trends to each product's weekly tip rate."""
    weekly_rates = compute_rates_by_category(Inputs(spark, folder), "product_id", "W")
    return fit_trends(weekly_rates, list(LINEAR_TRANSFORMS), ["product_id"]).select(
        "product_id",
        "trend_type",
        "n_points",
        *expand_parameter_columns("ab"),
        "r_squared",
    )


PRODUCT_TREND_SIMPLE_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}, {members("product_id")},
weeks AS (
    SELECT product_id, date_trunc('week', order_date) AS week_start, 100 * sum(tip) / count(*) AS y,
        row_number() OVER (PARTITION BY product_id ORDER BY week_start) - 1 AS x
    FROM members GROUP BY product_id, week_start
),
points AS (
    SELECT product_id, y, unnest(['linear', 'sqrt', 'log']) AS trend_type,
        unnest([x, sqrt(x), ln(x + 1)]) AS t
    FROM weeks
)
SELECT product_id, trend_type, count(*) AS n_points, {_LINEAR_FIT_AGGREGATES}
FROM points GROUP BY product_id, trend_type HAVING count(*) > 1
"""


def aisle_trend_polynomial(spark: SparkSession, folder: str) -> DataFrame:
    """Fit quadratic and cubic trends to each aisle's daily tip rate."""
    daily_rates = compute_rates_by_category(Inputs(spark, folder), "aisle_id", "D")
    return fit_trends(daily_rates, list(POLYNOMIAL_DEGREES), ["aisle_id"]).select(
        "aisle_id",
        "trend_type",
        "n_points",
        *expand_parameter_columns("abcd"),
        "r_squared",
    )


def _fit_stable_weeks(
    inputs: Inputs, category_column: str, curves: Sequence[str]
) -> DataFrame:
    weekly_rates = compute_rates_by_category(
        inputs, category_column, "W", MIN_ORDERS_PER_WEEK
    )
    return fit_trends(weekly_rates, curves, [category_column], min_points=MIN_WEEKS)


def aisle_trend_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Fit exponential and power curves to each aisle's weekly tip rate (null if not converged)."""
    fits = _fit_stable_weeks(
        Inputs(spark, folder), "aisle_id", ["exponential", "power"]
    )
    converged_values = {
        name: F.when(fits.converged, fits[name])
        for name in ("params", "rmse", "r_squared")
    }
    fit_columns = [
        "aisle_id",
        "trend_type",
        "n_points",
        "converged",
        *expand_parameter_columns("ab"),
    ]
    return fits.withColumns(converged_values).select(*fit_columns, "rmse", "r_squared")


def aisle_trend_sigmoid_sine(spark: SparkSession, folder: str) -> DataFrame:
    """Fit sigmoid and sine curves to each aisle's weekly tip rate."""
    fits = _fit_stable_weeks(Inputs(spark, folder), "aisle_id", ["sigmoid", "sinus"])
    fit_columns = ["aisle_id", "trend_type", "n_points", "converged"]
    return fits.select(*fit_columns, *expand_parameter_columns("abcd"), "rmse")


def trend_curve_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all nine curves to each department's weekly tip rate and rank them by R-squared."""
    fits = _fit_stable_weeks(Inputs(spark, folder), "department_id", CURVES)
    return with_fit_rank(fits, ["department_id"]).drop("converged", "rmse")
