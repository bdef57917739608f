"""Queries for the full feature table and its individual feature groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipsight.functions import calendar
from tipsight.operators import baskets, gaps, line_history, users
from tipsight.operators.basket_sequences import build_order_baskets
from tipsight.operators.frames import alias_columns
from tipsight.operators.labels import with_tips
from tipsight.plans.checks import count_orphan_lines, warn_of_orphan_lines
from tipsight.plans.features import build_features, build_point_in_time_features
from tipsight.queries.sql_parts import (
    PRECEDING_ROWS_FRAME,
    ORDER_GAPS_CTE,
    ORDERS_WITH_TIPS_CTES,
)
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import materialize, create_scratch_folder


def order_basket_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's basket size, department and aisle diversity, and alcohol flag."""
    inputs = Inputs(spark, folder)
    return baskets.basket_features(inputs.orders, inputs.lines)


BASKET_SUMMARY_SQL = """
SELECT order_id,
    coalesce(bool_or(department = 'alcohol'), false)::INT AS order_has_alcohol,
    count(*) AS order_product_count,
    count(DISTINCT department) AS order_unique_dept_count,
    count(DISTINCT aisle) AS order_unique_aisle_count,
    count(DISTINCT department) / count(*) AS order_unique_dept_ratio,
    count(DISTINCT aisle) / count(*) AS order_unique_aisle_ratio
FROM order_lines GROUP BY order_id
"""

ORDER_BASKET_FEATURES_SQL = f"""
SELECT * REPLACE (coalesce(order_has_alcohol, 0) AS order_has_alcohol)
FROM (SELECT order_id FROM grocery_orders) LEFT JOIN ({BASKET_SUMMARY_SQL}) USING (order_id)
"""


def order_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each order's date parts, cyclical encodings, and day, month and season names."""
    return Inputs(spark, folder).orders.select(
        "order_id",
        *alias_columns(baskets.calendar_feature_columns()),
        calendar.day_name("order_date").alias("day_name"),
        calendar.month_name("order_date").alias("month_name"),
        calendar.season_name("order_date").alias("season"),
    )


ORDER_CALENDAR_FEATURES_SQL = """
SELECT order_id,
    hour(order_date)::INT AS order_placed_hour,
    (isodow(order_date) - 1)::INT AS order_placed_dow,
    (isodow(order_date) >= 6)::INT AS order_is_weekend,
    sin(2 * pi() * hour(order_date) / 24) AS order_placed_hour_sin,
    cos(2 * pi() * hour(order_date) / 24) AS order_placed_hour_cos,
    sin(2 * pi() * month(order_date) / 12) AS order_placed_season_sin,
    cos(2 * pi() * month(order_date) / 12) AS order_placed_season_cos,
    dayname(order_date) AS day_name,
    monthname(order_date) AS month_name,
    ['Winter', 'Spring', 'Summer', 'Autumn', 'Winter'][month(order_date) // 3 + 1] AS season
FROM grocery_orders
"""


def calendar_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each order's day of week and hour into 31 columns for linear models."""
    indicators = calendar.calendar_indicators("order_date")
    return Inputs(spark, folder).orders.select("order_id", *alias_columns(indicators))


CALENDAR_INDICATORS_SQL = f"""
SELECT order_id,
    {", ".join(f"coalesce(isodow(order_date) = {k + 1}, false)::INT AS wd_{k}" for k in range(7))},
    {", ".join(f"coalesce(hour(order_date) = {k}, false)::INT AS hour_{k}" for k in range(24))}
FROM grocery_orders
"""


def order_gap_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hours since the user's previous order; first and undated orders use the median."""
    return gaps.compute_order_gaps(Inputs(spark, folder).orders)


ORDER_GAP_HOURS_SQL = f"""
WITH {ORDER_GAPS_CTE}
SELECT order_id, user_id,
    coalesce(gap, (SELECT median(gap) FROM gaps)) AS order_time_since_last_hours,
    gap IS NULL AS is_default
FROM gaps
"""


def user_purchase_features(spark: SparkSession, folder: str) -> DataFrame:
    """Count each user's total purchases, distinct products and alcohol purchases."""
    inputs = Inputs(spark, folder)
    return users.compute_purchase_features(inputs.orders, inputs.lines)


USER_PURCHASE_FEATURES_SQL = """
SELECT user_id,
    count(*) FILTER (department = 'alcohol') AS user_alcohol_purchase_count,
    nullif(count(product_id), 0) AS user_total_purchase_count,
    nullif(count(DISTINCT product_id), 0) AS user_unique_product_count,
    user_unique_product_count / user_total_purchase_count AS user_unique_to_total_ratio,
    count(product_id) AS user_total_product_purchase_count
FROM grocery_orders LEFT JOIN order_lines USING (order_id)
GROUP BY user_id
"""


def user_time_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's most frequent order times and mean interval between orders."""
    return users.compute_time_habits(Inputs(spark, folder).orders)


USER_TIME_HABITS_SQL = f"""
WITH {ORDER_GAPS_CTE},
parts AS (
    UNPIVOT (
        SELECT user_id, hour(order_date) AS h, isodow(order_date) - 1 AS d, month(order_date) AS m
        FROM grocery_orders
    ) ON h, d, m INTO NAME part VALUE level
),
commonest AS (
    SELECT user_id, part, level FROM parts GROUP BY user_id, part, level
    QUALIFY row_number() OVER (PARTITION BY user_id, part ORDER BY count(*) DESC, level) = 1
),
habits AS (
    SELECT user_id, any_value(mean_gap) AS mean_gap,
        coalesce(max(level) FILTER (part = 'h'), 12)::INT AS h,
        coalesce(max(level) FILTER (part = 'd'), 0)::INT AS d,
        coalesce(max(level) FILTER (part = 'm'), 1) AS m
    FROM (SELECT user_id, avg(gap) AS mean_gap FROM gaps GROUP BY user_id)
    LEFT JOIN commonest USING (user_id) GROUP BY user_id
)
SELECT user_id, h AS user_frequent_purchase_hour, d AS user_frequent_purchase_dow,
    sin(2 * pi() * h / 24) AS user_frequent_hour_sin,
    cos(2 * pi() * h / 24) AS user_frequent_hour_cos,
    sin(2 * pi() * m / 12) AS user_frequent_season_sin,
    cos(2 * pi() * m / 12) AS user_frequent_season_cos,
    coalesce(mean_gap, (SELECT median(gap) FROM gaps)) AS user_avg_order_interval_hours
FROM habits
"""


def order_category_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tip rates over all prior order lines in each order's departments and aisles."""
    inputs = Inputs(spark, folder)
    category_lines = line_history.with_category_code(inputs.lines).select(
        "order_id", "shelf"
    )
    tip_rates = line_history.compute_category_tip_rates(
        *_build_tipped_baskets(inputs, category_lines)
    )
    return tip_rates.select("order_id", "order_dept_tip_rate", "order_aisle_tip_rate")


def _build_tipped_baskets(
    inputs: Inputs, lines: DataFrame
) -> tuple[DataFrame, line_history.LineBlocks]:
    blocks = line_history.LineBlocks.of(inputs.orders, inputs.lines)
    baskets = build_order_baskets(
        with_tips(inputs.orders, inputs.tips), lines, blocks.by_order
    )
    return materialize(baskets), blocks


def _line_rate_sql(partition_by: str) -> str:
    return f"""avg(coalesce(tip, 0)) OVER (
            PARTITION BY {partition_by} ORDER BY order_date NULLS LAST, order_id {PRECEDING_ROWS_FRAME})"""


ORDER_CATEGORY_TIP_RATES_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
line_rates AS (
    SELECT *, {_line_rate_sql("department")} AS dept_rate, {_line_rate_sql("aisle")} AS aisle_rate
    FROM order_lines JOIN tipped USING (order_id)
)
SELECT order_id,
    coalesce(avg(dept_rate) FILTER (department IS NOT NULL), 0.500111) AS order_dept_tip_rate,
    coalesce(avg(aisle_rate) FILTER (aisle IS NOT NULL), 0.500111) AS order_aisle_tip_rate
FROM line_rates GROUP BY order_id
"""


def user_product_tip_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the user's mean historical tip rate across the products in each order."""
    inputs = Inputs(spark, folder)
    warn_of_orphan_lines(count_orphan_lines(inputs))
    product_lines = inputs.lines.select("order_id", "product_id")
    tip_rates = line_history.compute_product_tip_rates(
        *_build_tipped_baskets(inputs, product_lines)
    )
    return tip_rates.select("order_id", "n_rated", "user_product_tip_prob")


USER_PRODUCT_TIP_PROBABILITY_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
line_rates AS (
    SELECT order_id, {_line_rate_sql("user_id, product_id")} AS rate
    FROM order_lines JOIN tipped USING (order_id)
)
SELECT order_id, count(rate) AS n_rated, coalesce(avg(rate), 0.500111) AS user_product_tip_prob
FROM line_rates GROUP BY order_id
"""


def prior_order_tip_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute department and aisle tip rates from prior orders only, avoiding target leakage."""
    inputs = Inputs(spark, folder)
    return line_history.compute_prior_order_rates(
        inputs.orders, inputs.lines, inputs.tips
    )


PRIOR_ORDER_TIP_RATES_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
held AS (
    SELECT order_id, 'department' AS kind, department AS item FROM order_lines
    UNION SELECT order_id, 'aisle', aisle FROM order_lines
),
rates AS (
    SELECT order_id, kind, avg(coalesce(tip, 0)) OVER (
        PARTITION BY kind, item ORDER BY epoch_us(order_date)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS rate
    FROM held JOIN tipped USING (order_id)
    WHERE item IS NOT NULL AND order_date IS NOT NULL
)
SELECT order_id,
    coalesce(avg(rate) FILTER (kind = 'department'), 0.500111) AS prior_dept_tip_rate,
    coalesce(avg(rate) FILTER (kind = 'aisle'), 0.500111) AS prior_aisle_tip_rate
FROM grocery_orders LEFT JOIN rates USING (order_id) GROUP BY order_id
"""


def feature_table_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and save the 29 features and the label for every order."""
    return build_features(
        Inputs(spark, folder), create_scratch_folder(spark, "features")
    )


FEATURE_TABLE_JOB_SQL = f"""
SELECT order_id, user_id, baskets.* EXCLUDE (order_id), order_dept_tip_rate, order_aisle_tip_rate,
    placed.* EXCLUDE (order_id, day_name, month_name, season), order_time_since_last_hours,
    bought.* EXCLUDE (user_id, user_total_product_purchase_count),
    user_frequent_purchase_hour, user_frequent_purchase_dow, user_avg_order_interval_hours,
    user_frequent_hour_sin, user_frequent_hour_cos,
    user_frequent_season_sin, user_frequent_season_cos, user_total_product_purchase_count,
    coalesce(user_product_tip_prob, 0.500111) AS user_product_tip_prob, tip::INT AS tip
FROM ({ORDER_GAP_HOURS_SQL})
JOIN ({ORDER_BASKET_FEATURES_SQL}) baskets USING (order_id)
JOIN ({ORDER_CALENDAR_FEATURES_SQL}) placed USING (order_id)
JOIN ({USER_PURCHASE_FEATURES_SQL}) bought USING (user_id)
JOIN ({USER_TIME_HABITS_SQL}) USING (user_id)
LEFT JOIN ({ORDER_CATEGORY_TIP_RATES_SQL}) USING (order_id)
LEFT JOIN ({USER_PRODUCT_TIP_PROBABILITY_SQL}) USING (order_id)
LEFT JOIN order_tips USING (order_id)
"""


def point_in_time_features_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and save point-in-time user features from data preceding each order."""
    return build_point_in_time_features(
        Inputs(spark, folder), create_scratch_folder(spark, "features")
    )


def _mode_sql(expr: str, default: int) -> str:
    counts = f"map_entries(list_histogram(list({expr}) OVER history))"
    sort_keys = f"list_transform({counts}, lambda e: [-e.value::INT, e.key])"
    return f"coalesce(list_min({sort_keys})[2], {default})::INT"


POINT_IN_TIME_FEATURES_JOB_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
baskets AS (
    SELECT order_id, list(product_id) AS products,
        count(*) FILTER (department = 'alcohol') AS alcohol
    FROM order_lines GROUP BY order_id
),
known AS (
    SELECT order_id, user_id, tip, count(*) OVER history AS prior_orders,
        coalesce(flatten(list(products) OVER history), []) AS bought,
        coalesce(sum(alcohol) OVER history, 0)::BIGINT AS prior_alcohol_lines,
        {_mode_sql("hour(order_date)", 12)} AS prior_frequent_hour,
        {_mode_sql("isodow(order_date) - 1", 0)} AS prior_frequent_dow,
        {_mode_sql("month(order_date)", 1)} AS prior_frequent_month,
        epoch_us(max(order_date) OVER history) - epoch_us(min(order_date) OVER history) AS span,
        coalesce(avg(tip) OVER history, 0.500111) AS prior_tip_rate
    FROM tipped LEFT JOIN baskets USING (order_id)
    WINDOW history AS (
        PARTITION BY user_id, order_date IS NULL ORDER BY coalesce(epoch_us(order_date), 0)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT order_id, user_id, prior_orders, len(bought) AS prior_lines, prior_alcohol_lines,
    len(list_distinct(bought)) AS prior_unique_products,
    prior_unique_products / nullif(prior_lines, 0) AS prior_unique_ratio,
    prior_frequent_hour, prior_frequent_dow, prior_frequent_month,
    span / 3.6e9 / nullif(prior_orders - 1, 0) AS prior_interval_hours, prior_tip_rate, tip
FROM known
"""
