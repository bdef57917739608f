"""Data quality checks. Each returns a report; with `strict`, failed checks raise an error."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tipsight.errors import CheckFailed
from tipsight.operators.autocorrelation import max_usable_lag
from tipsight.operators.frames import explode_records, union_all
from tipsight.operators.joins import sort_merge_join
from tipsight.operators.labels import labelled_orders
from tipsight.reporting import format_row
from tipsight.sources.schemas import require_columns

# Nulls are exported as this string, so column widths must accommodate it.
NULL_PLACEHOLDER = "nan"


class TableExpectation(NamedTuple):
    """A table with its required `columns` and non-nullable (`filled`) columns.

    The table must have at least one row unless `allow_empty` is set.
    """

    rows: DataFrame
    columns: Sequence[str]
    filled: Sequence[str]
    allow_empty: bool = False


def check_columns(
    expectations: Mapping[str, TableExpectation], strict: bool = False
) -> DataFrame:
    """Report `row_count`, `null_count` and `passed` per table and column.

    Missing columns raise an error regardless of `strict`.
    """

    def check_column(
        name: str, expectation: TableExpectation, column: str
    ) -> dict[str, Column | str]:
        row_count = F.count("*")
        null_count = F.count_if(F.col(column).isNull())
        passes_row_check = (row_count > 0) | F.lit(expectation.allow_empty)
        passes_null_check = (null_count == 0) | F.lit(column not in expectation.filled)
        return {
            "table_name": name,
            "column_name": column,
            "row_count": row_count,
            "null_count": null_count,
            "passed": passes_row_check & passes_null_check,
        }

    def check_table(name: str, expectation: TableExpectation) -> DataFrame:
        require_columns(expectation.rows, expectation.columns, name)
        results = (
            check_column(name, expectation, column) for column in expectation.columns
        )
        return expectation.rows.select(explode_records(results))

    checks = union_all(
        check_table(name, expectation) for name, expectation in expectations.items()
    )
    if strict:
        require_checks_passed(checks)
    return checks


def require_checks_passed(
    checks: DataFrame, error_type: type[Exception] = CheckFailed
) -> list[Row]:
    """Collect a report with one row per check, raising `error_type` unless all have `passed`."""
    rows = checks.collect()
    failures = [format_row(row) for row in rows if not row.passed]
    if failures:
        raise error_type(f"Checks not passed: {'; '.join(failures)}")
    return rows


def check_join_sizes(
    orders: DataFrame, tables: Mapping[str, DataFrame], strict: bool = False
) -> DataFrame:
    """Report the row count of left joining each table onto the orders, without running the join."""
    order_count = F.col("parent_rows")

    def check_fanout(name: str, match_count: Column) -> dict[str, Column | str]:
        rows_before = _sum(order_count)
        rows_after = _sum(order_count * F.greatest(match_count, F.lit(1)))
        return {
            "table_name": name,
            "rows_before": rows_before,
            "rows_after": rows_after,
            "unmatched_orders": _sum(F.when(match_count == 0, order_count)),
            "multiplied_orders": _sum(F.when(match_count > 1, order_count)),
            "passed": rows_before == rows_after,
        }

    has_id = F.col("order_id").isNotNull()
    results = (
        check_fanout(name, F.when(has_id, F.col(name)).otherwise(0)) for name in tables
    )
    checks = _count_rows_per_value(orders, tables, "order_id").select(
        explode_records(results)
    )
    if strict:
        require_checks_passed(checks)
    return checks


def audit_foreign_keys(
    parent: DataFrame, children: Mapping[str, DataFrame], column: str
) -> DataFrame:
    """Report null foreign keys, orphan rows and unreferenced parent keys for each child table."""
    is_null = F.col(column).isNull()
    is_orphan = ~is_null & (F.col("parent_rows") == 0)
    is_parent_key = ~is_null & (F.col("parent_rows") > 0)
    results = (
        {
            "child_table": name,
            "child_column": column,
            "child_rows": _sum(F.col(name)),
            "null_rows": _sum(F.when(is_null, F.col(name))),
            "orphan_rows": _sum(F.when(is_orphan, F.col(name))),
            "orphan_keys": F.count_if(is_orphan & (F.col(name) > 0)),
            "unused_parent_keys": F.count_if(is_parent_key & (F.col(name) == 0)),
        }
        for name in children
    )
    return _count_rows_per_value(parent, children, column).select(
        explode_records(results)
    )


def duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key as `key_text`, with its row count in `n_rows`."""
    duplicates = _count_rows_per_key(df, key_cols).filter(F.col("n_rows") > 1)
    return duplicates.select(F.concat_ws("/", *key_cols).alias("key_text"), "n_rows")


def summarise_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row with the table's `row_count` and number of `duplicate_keys`."""
    return _count_rows_per_key(df, key_cols).agg(
        _sum(F.col("n_rows")).alias("row_count"),
        F.count_if(F.col("n_rows") > 1).alias("duplicate_keys"),
    )


def max_text_lengths(df: DataFrame) -> DataFrame:
    """Return each column's `max_length` when cast to string, in code points."""

    def compute_max_length(column: str) -> Column:
        return F.max(
            F.length(F.coalesce(F.col(column).cast("string"), F.lit(NULL_PLACEHOLDER)))
        )

    lengths = (
        {"column_name": column, "max_length": compute_max_length(column)}
        for column in df.columns
    )
    return df.select(explode_records(lengths))


def check_trainability(
    orders: DataFrame, lines: DataFrame, tips: DataFrame, category_col: str
) -> DataFrame:
    """Report whether each category's labels suffice to fit a model and compute autocorrelations."""
    order_categories = lines.select("order_id", category_col).distinct()
    labelled = sort_merge_join(
        order_categories, labelled_orders(orders, tips), "order_id", "left"
    )
    label_counts = labelled.groupBy(category_col).agg(
        F.count("tip").alias("n_labelled"),
        F.coalesce(F.max("tip") - F.min("tip") + 1, F.lit(0)).alias("n_classes"),
    )
    max_lag = max_usable_lag(F.col("n_labelled"))
    return label_counts.withColumns(
        {
            "can_fit": F.col("n_classes") == 2,
            "can_correlate": max_lag.isNotNull(),
            "max_lag": max_lag,
        }
    )


def _count_rows_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).agg(F.count("*").alias("n_rows"))


def _count_rows_per_value(
    parent: DataFrame, children: Mapping[str, DataFrame], column: str
) -> DataFrame:
    """Count the rows per value of `column` in the parent and in each child table.

    Aggregating the union avoids a join per table, and partial aggregation reduces hot keys before
    the shuffle.
    """
    tables = {"parent_rows": parent, **children}
    values = union_all(
        df.select(column, F.lit(source_index).alias("source"))
        for source_index, df in enumerate(tables.values())
    )
    counts = (
        F.count_if(F.col("source") == i).alias(name) for i, name in enumerate(tables)
    )
    return values.groupBy(column).agg(*counts)


def _sum(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))
