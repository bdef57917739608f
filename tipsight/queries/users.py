"""User statistics: order counts, purchases, tips and time between orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipsight.operators import gaps, users
from tipsight.queries.sql_parts import ORDER_GAPS_CTE, ORDERS_WITH_TIPS_CTES
from tipsight.sources.inputs import Inputs


def orders_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders per user."""
    return users.count_orders_per_user(Inputs(spark, folder).orders)


ORDERS_PER_USER_SQL = (
    "SELECT user_id, count(*) AS n_orders FROM grocery_orders GROUP BY user_id"
)


def users_with_at_least(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users who meet each minimum order count threshold."""
    return users.count_users_by_history_length(Inputs(spark, folder).orders)


USERS_WITH_AT_LEAST_SQL = f"""
SELECT min_orders,
    (SELECT count(*) FROM ({ORDERS_PER_USER_SQL}) WHERE n_orders >= min_orders) AS n_users
FROM unnest([1, 4, 5, 10, 20, 40, 100]) lengths(min_orders)
"""


def user_tip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's order count and tip sum, mean, standard deviation, min and max."""
    inputs = Inputs(spark, folder)
    return users.summarise_user_tips(inputs.orders, inputs.tips)


USER_TIP_SUMMARY_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT user_id, count(*) AS n_orders, sum(tip)::BIGINT AS n_tips, avg(tip) AS mean_tip,
    stddev_samp(tip) AS std_tip, min(tip) AS min_tip, max(tip) AS max_tip
FROM tipped GROUP BY user_id
"""


def user_product_purchase_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count purchases per user and product."""
    inputs = Inputs(spark, folder)
    return users.product_purchase_counts(inputs.orders, inputs.lines)


USER_PRODUCT_PURCHASE_COUNTS_SQL = """
SELECT user_id, product_id, count(*) AS user_product_purchase_count
FROM order_lines JOIN grocery_orders USING (order_id) GROUP BY user_id, product_id
"""


def approx_user_unique_products(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct products per user, for histories too large to count exactly."""
    inputs = Inputs(spark, folder)
    return users.approximate_distinct_products(inputs.orders, inputs.lines)


def median_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact median time between consecutive orders across all users."""
    return gaps.compute_median_gap(Inputs(spark, folder).orders)


MEDIAN_ORDER_GAP_SQL = f"""
WITH {ORDER_GAPS_CTE}
SELECT count(gap) AS n_gaps, if(count(*) = 0, 24, median(gap)) AS median_hours FROM gaps
"""


def approx_order_gap_median(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median time between orders in a single pass."""
    return gaps.approximate_median_gap(Inputs(spark, folder).orders)
