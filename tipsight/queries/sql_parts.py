"""SQL fragments shared by multiple queries."""

from __future__ import annotations

# `tipped` has all orders, `labelled` requires a non-null tip, and `rated` also requires a date.
ORDERS_WITH_TIPS_CTES = """
tipped AS (
    SELECT order_id, user_id, order_date, tip::INT AS tip
    FROM grocery_orders LEFT JOIN order_tips USING (order_id)
),
labelled AS (SELECT * FROM tipped WHERE tip IS NOT NULL),
rated AS (SELECT * FROM labelled WHERE order_date IS NOT NULL)"""

USER_WINDOW_SPEC = "PARTITION BY user_id ORDER BY order_date NULLS LAST, order_id"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

ORDER_GAPS_CTE = f"""
gaps AS (
    SELECT *, (epoch_us(order_date) - epoch_us(lag(order_date) OVER ({USER_WINDOW_SPEC}))) / 3.6e9 AS gap
    FROM grocery_orders
)"""

# The six normalised tables, keeping all catalogue entry versions, plus row counts in `table_sizes`.
NORMALISED_TABLES_CTES = f"""{ORDERS_WITH_TIPS_CTES},
stored_user AS (SELECT DISTINCT user_id FROM grocery_orders),
stored_orders AS (SELECT order_id, order_date AS "date", tip, user_id FROM tipped),
stored_department AS (
    SELECT DISTINCT department_id, department AS department_name
    FROM order_lines WHERE department_id IS NOT NULL
),
stored_aisle AS (
    SELECT DISTINCT aisle_id, aisle AS aisle_name, department_id
    FROM order_lines WHERE aisle_id IS NOT NULL
),
stored_product AS (SELECT DISTINCT product_id, product_name, aisle_id FROM order_lines),
stored_invoice AS (SELECT order_id, product_id, add_to_cart_order FROM order_lines),
table_sizes AS (
    SELECT 'user' AS table_name, count(*) AS row_count FROM stored_user
    UNION ALL SELECT 'orders', count(*) FROM stored_orders
    UNION ALL SELECT 'department', count(*) FROM stored_department
    UNION ALL SELECT 'aisle', count(*) FROM stored_aisle
    UNION ALL SELECT 'product', count(*) FROM stored_product
    UNION ALL SELECT 'invoice', count(*) FROM stored_invoice
)"""


def members(category_column: str, orders_table: str = "rated") -> str:
    """Build the `members` CTE: one row per order and distinct non-null category in its lines."""
    return f"""
members AS (
    SELECT * FROM {orders_table}
    JOIN (SELECT DISTINCT order_id, {category_column} FROM order_lines) USING (order_id)
    WHERE {category_column} IS NOT NULL
)"""


def build_foreign_key_audit_sql(
    child_label: str, child_table: str, parent_table: str, key: str
) -> str:
    """Build a one-row query counting null and orphaned foreign keys and unused parent keys."""
    return f"""
SELECT '{child_label}' AS child_table, '{key}' AS child_column, count(*) AS child_rows,
    count(*) - count({key}) AS null_rows, count({key}) FILTER (orphan) AS orphan_rows,
    count(DISTINCT {key}) FILTER (orphan) AS orphan_keys,
    (SELECT count(*) FROM (SELECT {key} FROM {parent_table} EXCEPT SELECT {key} FROM {child_table}))
        AS unused_parent_keys
FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent_table}) AS orphan FROM {child_table})"""


def build_decomposition_ctes(series_table: str, key: str, period: int) -> str:
    """Build CTEs ending in `decomposed`: rows (key, ts, y) plus trend, seasonal and residual."""
    half_window = period // 2
    endpoint_correction = (
        f"(lag(y, {half_window}) OVER w + lead(y, {half_window}) OVER w) / 2"
        if period % 2 == 0
        else 0
    )
    return f"""
trended AS (
    SELECT *, (row_number() OVER w - 1) % {period} AS phase,
        CASE WHEN count(*) OVER around = {2 * half_window + 1}
            AND count(*) OVER (PARTITION BY {key}) >= {2 * period}
        THEN (sum(y) OVER around - {endpoint_correction}) / {period} END AS trend
    FROM {series_table}
    WINDOW w AS (PARTITION BY {key} ORDER BY ts),
        around AS (PARTITION BY {key} ORDER BY ts
            ROWS BETWEEN {half_window} PRECEDING AND {half_window} FOLLOWING)
),
phases AS (
    SELECT {key}, phase, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY {key}) AS seasonal
    FROM trended GROUP BY {key}, phase
),
decomposed AS (
    SELECT *, y - trend - seasonal AS residual FROM trended JOIN phases USING ({key}, phase)
)"""


def build_weekend_adjustment_ctes(orders_table: str, key: str) -> str:
    """Build CTEs ending in `adjusted`: tips minus the weekend effect, by week and by month."""

    def build_adjusted_tip_sql(unit: str) -> str:
        period_window = f"OVER (PARTITION BY {key}, date_trunc('{unit}', order_date))"
        return f"""CASE WHEN NOT weekend THEN tip
            ELSE tip - avg(tip) FILTER (weekend) {period_window}
                + CASE WHEN bool_and(weekend) OVER (PARTITION BY {key}) THEN 0
                    ELSE avg(tip) FILTER (NOT weekend) {period_window} END END"""

    return f"""
shifted AS (
    SELECT *, {build_adjusted_tip_sql("week")} AS by_week, {build_adjusted_tip_sql("month")} AS by_month
    FROM (SELECT *, isodow(order_date) >= 6 AS weekend FROM {orders_table})
),
adjusted AS (
    SELECT * REPLACE (
        CASE WHEN by_week < 0 THEN 0 WHEN by_week > 1 THEN 1 ELSE by_week END AS by_week,
        CASE WHEN by_month < 0 THEN 0 WHEN by_month > 1 THEN 1 ELSE by_month END AS by_month)
    FROM shifted
)"""
