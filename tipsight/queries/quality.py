"""Input data quality checks and type coercion of raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators.frames import union_all
from tipsight.operators.ingest import VERDICT_OK, parse_raw_orders
from tipsight.operators.normalise import TABLES, build_dimension_tables
from tipsight.operators.quality import (
    duplicate_keys,
    max_text_lengths,
    check_trainability,
)
from tipsight.plans import checks
from tipsight.plans.ingestion import ingest_line_records
from tipsight.queries.sql_parts import (
    NORMALISED_TABLES_CTES,
    ORDERS_WITH_TIPS_CTES,
    build_foreign_key_audit_sql,
)
from tipsight.sources.inputs import Inputs
from tipsight.sources.schemas import LINES
from tipsight.sources.storage import create_scratch_folder

_ORDER_CHILD_TABLES = ("order_lines", "order_tips", "tip_template", "order_feed")


def input_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Run preflight checks for empty inputs, null IDs and labelled orders without a date."""
    return checks.check_inputs(Inputs(spark, folder))


def _build_null_counts_sql(table_name: str, relation: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, column_name, row_count, row_count - filled AS null_count
    FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM {relation})
        ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled)"""


INPUT_CHECKS_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT *, row_count > 0 AND NOT (null_count > 0 AND (
    column_name IN ('order_id', 'user_id', 'product_id') OR table_name = 'labelled_orders'
)) AS passed
FROM ({_build_null_counts_sql("grocery_orders", "grocery_orders")}
    UNION ALL {_build_null_counts_sql("order_lines", "order_lines")}
    UNION ALL {_build_null_counts_sql("tip_template", "tip_template")}
    UNION ALL {_build_null_counts_sql("order_tips", "(SELECT order_id, tip FROM order_tips)")}
    UNION ALL {_build_null_counts_sql("labelled_orders", "(SELECT order_date FROM labelled)")})
"""


def join_row_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the row fan-out from joining each child table to the orders."""
    return checks.check_joins(Inputs(spark, folder))


JOIN_ROW_COUNT_CHECK_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS table_name, count(*) AS rows_before,
    coalesce(sum(joined), 0)::BIGINT AS rows_after,
    count(*) FILTER (matches = 0) AS unmatched_orders,
    count(*) FILTER (matches > 1) AS multiplied_orders, rows_before = rows_after AS passed
FROM (
    SELECT count(*) AS joined, count(child.order_id) AS matches
    FROM grocery_orders parent LEFT JOIN {table} child ON parent.order_id = child.order_id
    GROUP BY parent.order_id
)""" for table in _ORDER_CHILD_TABLES)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report orphan rows that reference a nonexistent order or user."""
    return checks.check_links(Inputs(spark, folder))


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    build_foreign_key_audit_sql(table, table, "grocery_orders", key)
    for table, key in [
        *((name, "order_id") for name in _ORDER_CHILD_TABLES),
        ("order_feed", "user_id"),
    ]
)


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in the tables derived from the order lines."""
    lines = Inputs(spark, folder).lines
    dfs_by_table = {**build_dimension_tables(lines), "invoice": lines}
    return union_all(
        duplicate_keys(dfs_by_table[table.name], table.primary_key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in TABLES
        if table.name in dfs_by_table
    )


PRIMARY_KEY_AUDIT_SQL = f"""
WITH {NORMALISED_TABLES_CTES}
SELECT table_name, key_text, count(*) AS n_rows
FROM (
    SELECT 'department' AS table_name, department_id::VARCHAR AS key_text FROM stored_department
    UNION ALL SELECT 'aisle', aisle_id::VARCHAR FROM stored_aisle
    UNION ALL SELECT 'product', product_id::VARCHAR FROM stored_product
    UNION ALL SELECT 'invoice', order_id || '/' || product_id FROM stored_invoice
)
GROUP BY ALL HAVING count(*) > 1
"""


def max_column_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum length of each order line column when cast to string."""
    return max_text_lengths(Inputs(spark, folder).lines)


MAX_COLUMN_LENGTHS_SQL = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name, max(coalesce(length({column}::VARCHAR), 3))::INT AS max_length
FROM order_lines""" for column in LINES.columns)


def product_trainability(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each product has sufficient labels to fit a model or compute autocorrelation."""
    inputs = Inputs(spark, folder)
    return check_trainability(inputs.orders, inputs.lines, inputs.tips, "product_id")


PRODUCT_TRAINABILITY_SQL = f"""
WITH {ORDERS_WITH_TIPS_CTES}
SELECT product_id, count(DISTINCT labelled.order_id) AS n_labelled,
    count(DISTINCT tip)::INT AS n_classes, n_classes = 2 AS can_fit,
    n_labelled >= 12 AS can_correlate,
    CASE WHEN can_correlate THEN least(30, n_labelled // 2)::INT END AS max_lag
FROM order_lines LEFT JOIN labelled ON order_lines.order_id = labelled.order_id
GROUP BY product_id
"""


def order_text_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw orders into typed IDs, timestamps and labels, counting parse failures per row."""
    return parse_raw_orders(Inputs(spark, folder).order_texts)


ORDER_TEXT_COERCION_SQL = r"""
WITH stripped AS (
    SELECT record_id, trim(order_id_text, ' ') AS o, trim(user_id_text, ' ') AS u,
        trim(order_date_text, ' ') AS d, lower(trim(tip_text, ' ')) AS t
    FROM order_texts
)
SELECT record_id,
    CASE WHEN o SIMILAR TO '\d{1,18}(\.0)?' THEN split_part(o, '.', 1)::BIGINT END AS order_id,
    CASE WHEN u SIMILAR TO '\d{1,18}(\.0)?' THEN split_part(u, '.', 1)::BIGINT END AS user_id,
    CASE WHEN d SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?'
        AND d NOT LIKE '0000%' THEN try_cast(d AS TIMESTAMP) END AS order_date,
    CASE WHEN t IN ('true', '1', '1.0') THEN 1 WHEN t IN ('false', '0', '0.0') THEN 0 END AS tip,
    (len(list_filter([o, u, d, t], lambda given: given <> ''))
        - (order_id IS NOT NULL)::INT - (user_id IS NOT NULL)::INT
        - (order_date IS NOT NULL)::INT - (tip IS NOT NULL)::INT)::INT AS n_failed
FROM stripped
"""


def line_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw CSV records and return each as a typed order line or with its quarantine reason."""
    result = ingest_line_records(
        Inputs(spark, folder), create_scratch_folder(spark, "ingest")
    )
    valid_lines = result.lines.select(
        "record_id", F.lit(VERDICT_OK).alias("verdict"), *LINES.columns
    )
    return valid_lines.unionByName(
        result.quarantine.drop("csv_text"), allowMissingColumns=True
    )


LINE_CSV_INGEST_SQL = r"""
WITH shaped AS (
    SELECT *, '^("(?:[^"]|"")*"|[^,"]*)' || repeat(',("(?:[^"]|"")*"|[^,"]*)', 7) || '$' AS shape
    FROM line_csv
),
split AS (
    SELECT *, list_transform(
        [regexp_extract(csv_text, shape, 1), regexp_extract(csv_text, shape, 2),
         regexp_extract(csv_text, shape, 3), regexp_extract(csv_text, shape, 4),
         regexp_extract(csv_text, shape, 5), regexp_extract(csv_text, shape, 6),
         regexp_extract(csv_text, shape, 7), regexp_extract(csv_text, shape, 8)],
        lambda raw: nullif(if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw), '')) AS f
    FROM shaped
),
judged AS (
    SELECT record_id, CASE
        WHEN coalesce(csv_text, '') = '' THEN 'blank'
        WHEN NOT regexp_matches(csv_text, shape) THEN 'bad_shape'
        WHEN f[1] = 'order_id' THEN 'header'
        WHEN f[1] SIMILAR TO '\d{1,18}' AND f[2] SIMILAR TO '\d{1,18}'
            AND coalesce(f[3], '0') SIMILAR TO '\d{1,9}'
            AND coalesce(f[5], '0') SIMILAR TO '\d{1,18}'
            AND coalesce(f[7], '0') SIMILAR TO '\d{1,18}' THEN 'ok'
        ELSE 'bad_number' END AS verdict,
        if(verdict = 'ok', f, NULL) AS good
    FROM split
)
SELECT record_id, verdict, good[1]::BIGINT AS order_id, good[2]::BIGINT AS product_id,
    good[3]::INT AS add_to_cart_order, good[4] AS product_name, good[5]::BIGINT AS aisle_id,
    good[6] AS aisle, good[7]::BIGINT AS department_id, good[8] AS department
FROM judged
"""
