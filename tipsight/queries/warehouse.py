"""Queries for the normalised warehouse tables and the stored orders table.

Each load here registers a new `tipsight_*` database. A persistent metastore keeps that entry after
the scratch files are deleted, so use the jobs in `tipsight.plans.warehouse` in that case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators.normalise import build_catalogue_dimensions
from tipsight.plans import order_updates, warehouse
from tipsight.queries.sql_parts import (
    NORMALISED_TABLES_CTES,
    ORDERS_WITH_TIPS_CTES,
    build_foreign_key_audit_sql,
)
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import create_scratch_folder
from tipsight.sources.warehouse import Warehouse

_ORDER_COLUMNS = ("order_id", "user_id", "order_date", "tip")


def catalog_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each distinct name and parent of departments, aisles and products in order lines."""
    return build_catalogue_dimensions(Inputs(spark, folder).lines)


CATALOG_DIMENSIONS_SQL = f"""
WITH {NORMALISED_TABLES_CTES},
versions(dimension, entry_id, entry_name, parent_id) AS (
    SELECT 'product', * FROM stored_product
    UNION ALL SELECT 'aisle', * FROM stored_aisle
    UNION ALL SELECT 'department', *, NULL FROM stored_department
)
SELECT *, count(*) OVER (PARTITION BY dimension, entry_id) AS n_versions FROM versions
"""


def warehouse_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six tables and return row and duplicate key counts for each."""
    return warehouse.rebuild_warehouse(
        Inputs(spark, folder), create_scratch_folder(spark, "warehouse")
    )


WAREHOUSE_REBUILD_JOB_SQL = f"""
WITH {NORMALISED_TABLES_CTES}
SELECT table_name, row_count, 0::BIGINT AS duplicate_keys
FROM table_sizes WHERE table_name IN ('user', 'orders')
UNION ALL SELECT 'department', count(DISTINCT department_id), 0 FROM order_lines
UNION ALL SELECT 'aisle', count(DISTINCT aisle_id), 0 FROM order_lines
UNION ALL SELECT 'product', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM stored_product GROUP BY product_id)
UNION ALL SELECT 'invoice', coalesce(sum(n), 0)::BIGINT, count(*) FILTER (n > 1)
FROM (SELECT count(*) AS n FROM stored_invoice GROUP BY order_id, product_id)
"""


def warehouse_keyed_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tables deduplicated by key and join them back into order lines."""
    return warehouse.load_deduplicated(
        Inputs(spark, folder), create_scratch_folder(spark, "warehouse")
    )


def _build_dimension_lookup_sql(
    key_column: str, name_column: str, parent_column: str
) -> str:
    return f"""(
    SELECT {key_column} AS entry, {name_column} AS entry_name, {parent_column} AS parent FROM order_lines
    QUALIFY row_number() OVER (PARTITION BY {key_column} ORDER BY order_id,
        add_to_cart_order NULLS LAST, {name_column} NULLS LAST, {parent_column} NULLS LAST) = 1
)"""


WAREHOUSE_KEYED_LOAD_JOB_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT order_id, product_id, add_to_cart_order, user_id, order_date, tip,
    p.entry_name AS product_name, a.entry_name AS aisle_name, d.entry_name AS department_name
FROM order_lines LEFT JOIN tipped USING (order_id)
LEFT JOIN {_build_dimension_lookup_sql("product_id", "product_name", "aisle_id")} p ON p.entry = product_id
LEFT JOIN {_build_dimension_lookup_sql("aisle_id", "aisle", "department_id")} a ON a.entry = p.parent
LEFT JOIN {_build_dimension_lookup_sql("department_id", "department", "0")} d ON d.entry = a.parent
"""


def _load_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    output_folder = create_scratch_folder(spark, "warehouse")
    warehouse.resume_load(Inputs(spark, folder), output_folder)
    return warehouse.open_warehouse(spark, output_folder)


def warehouse_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six tables and list their columns, data types, keys and non-null counts."""
    return warehouse.describe_tables(_load_warehouse(spark, folder))


WAREHOUSE_DESCRIBE_SQL = f"WITH {NORMALISED_TABLES_CTES}" + " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, {ordinal} AS ordinal,
    '{data_type}' AS data_type, {key_position} AS key_position, nullif('{parent_table}', '') AS refers_to,
    count("{column}") AS filled_rows
FROM stored_{table}"""
    for table, ordinal, column, data_type, key_position, parent_table in [
        ("user", 1, "user_id", "bigint", 1, ""),
        ("orders", 1, "order_id", "bigint", 1, ""),
        ("orders", 2, "date", "timestamp_ntz", 0, ""),
        ("orders", 3, "tip", "int", 0, ""),
        ("orders", 4, "user_id", "bigint", 0, "user"),
        ("department", 1, "department_id", "bigint", 1, ""),
        ("department", 2, "department_name", "string", 0, ""),
        ("aisle", 1, "aisle_id", "bigint", 1, ""),
        ("aisle", 2, "aisle_name", "string", 0, ""),
        ("aisle", 3, "department_id", "bigint", 0, "department"),
        ("product", 1, "product_id", "bigint", 1, ""),
        ("product", 2, "product_name", "string", 0, ""),
        ("product", 3, "aisle_id", "bigint", 0, "aisle"),
        ("invoice", 1, "order_id", "bigint", 1, "orders"),
        ("invoice", 2, "product_id", "bigint", 2, "product"),
        ("invoice", 3, "add_to_cart_order", "int", 0, ""),
    ]
)


def warehouse_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six tables and audit their foreign keys, which are declared but not enforced."""
    return warehouse.audit_referential_integrity(_load_warehouse(spark, folder))


WAREHOUSE_LINK_AUDIT_SQL = f"WITH {NORMALISED_TABLES_CTES}" + " UNION ALL ".join(
    build_foreign_key_audit_sql(
        child_table, f"stored_{child_table}", f"stored_{parent_table}", key
    )
    for child_table, key, parent_table in [
        ("orders", "user_id", "user"),
        ("aisle", "department_id", "department"),
        ("product", "aisle_id", "aisle"),
        ("invoice", "order_id", "orders"),
        ("invoice", "product_id", "product"),
    ]
)


def orders_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append feed orders that are not already in the orders table and return the result."""
    stored_orders = order_updates.append_orders(
        Inputs(spark, folder), create_scratch_folder(spark, "orders")
    )
    return stored_orders.select(
        *_ORDER_COLUMNS, (F.col("outcome") == "inserted").alias("appended")
    )


ORDERS_APPEND_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT *, false AS appended FROM tipped
UNION ALL
SELECT order_id, user_id, order_date, tip::INT, true
FROM order_feed ANTI JOIN tipped USING (order_id)
WHERE order_id IS NOT NULL AND user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, delivery_id) = 1
"""


def orders_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert new orders, corrections and late-arriving tips, and return the orders table."""
    stored_orders = order_updates.upsert_orders(
        Inputs(spark, folder), create_scratch_folder(spark, "orders")
    )
    return stored_orders.select(*_ORDER_COLUMNS, "outcome")


def _build_last_non_null_sql(column: str) -> str:
    return f"last({column} ORDER BY received_at, delivery_id) FILTER ({column} IS NOT NULL)"


MERGED_ORDERS_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES},
news AS (
    SELECT order_id, max(received_at) AS last_received_at, {_build_last_non_null_sql("user_id")} AS user_id,
        {_build_last_non_null_sql("order_date")} AS order_date, {_build_last_non_null_sql("tip::INT")} AS tip
    FROM order_feed WHERE order_id IS NOT NULL AND user_id IS NOT NULL GROUP BY order_id
)
SELECT order_id, coalesce(news.user_id, tipped.user_id) AS user_id,
    coalesce(news.order_date, tipped.order_date) AS order_date,
    coalesce(news.tip, tipped.tip) AS tip, last_received_at
FROM tipped FULL JOIN news USING (order_id)
"""

ORDERS_UPSERT_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT merged.* EXCLUDE (last_received_at), CASE
    WHEN tipped.order_id IS NULL THEN 'inserted'
    WHEN merged.user_id <> tipped.user_id OR merged.tip IS DISTINCT FROM tipped.tip
        OR merged.order_date IS DISTINCT FROM tipped.order_date THEN 'updated'
    ELSE 'unchanged' END AS outcome
FROM ({MERGED_ORDERS_SQL}) merged LEFT JOIN tipped ON merged.order_id = tipped.order_id
"""
