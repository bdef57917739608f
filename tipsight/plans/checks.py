"""Data quality checks to run on the input tables before a job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tipsight.errors import InputError
from tipsight.operators.labels import labelled_orders
from tipsight.operators.quality import (
    TableExpectation,
    audit_foreign_keys,
    check_columns,
    check_join_sizes,
    require_checks_passed,
)
from tipsight.reporting import log
from tipsight.sources.inputs import Inputs
from tipsight.sources.schemas import FEED, INPUT_TABLES, LINES

CORE_INPUTS = ("orders", "lines", "tips")


def check_inputs(inputs: Inputs, strict: bool = False) -> DataFrame:
    """Check for empty inputs, missing columns, null IDs and labelled orders without a date."""
    labelled_df = labelled_orders(inputs.orders, inputs.tips)
    expectations = {
        table.name: TableExpectation(
            getattr(inputs, name), list(table.columns), table.ids
        )
        for name, table in INPUT_TABLES.items()
        if name in (*CORE_INPUTS, "template")
    }
    expectations["labelled_orders"] = TableExpectation(
        labelled_df, ["order_date"], ["order_date"]
    )
    return check_columns(expectations, strict)


def validate_inputs(
    inputs: Inputs, allow_empty: bool = False, names: Sequence[str] = CORE_INPUTS
) -> dict[str, int]:
    """Validate the inputs, then log and return their row counts.

    Raises `InputError` on a null ID, or on an empty input unless `allow_empty` is set. Only the ID
    columns are scanned.
    """
    expectations = {
        name: TableExpectation(getattr(inputs, name), table.ids, table.ids, allow_empty)
        for name, table in INPUT_TABLES.items()
        if name in names
    }
    checks = require_checks_passed(check_columns(expectations), InputError)
    row_counts = {check.table_name: check.row_count for check in checks}
    for name, count in row_counts.items():
        log.info(
            "Input %s: %d rows, columns %s", name, count, getattr(inputs, name).columns
        )
    return row_counts


def check_joins(inputs: Inputs, strict: bool = False) -> DataFrame:
    """Check whether joining each child table to the orders would change the row count."""
    return check_join_sizes(inputs.orders, _get_child_tables(inputs), strict)


def check_links(inputs: Inputs) -> DataFrame:
    """Report orphan rows for each foreign key from a child table to the orders."""
    order_audit_df = audit_foreign_keys(
        inputs.orders, _get_child_tables(inputs), "order_id"
    )
    user_audit_df = audit_foreign_keys(
        inputs.orders, {FEED.name: inputs.feed}, "user_id"
    )
    return order_audit_df.unionByName(user_audit_df)


def count_orphan_lines(inputs: Inputs) -> int:
    """Count the order lines without a matching order."""
    audit_df = audit_foreign_keys(inputs.orders, {LINES.name: inputs.lines}, "order_id")
    return audit_df.first().orphan_rows


def warn_of_orphan_lines(orphan_count: int) -> None:
    """Log a warning with the number of orphan lines excluded from a job, if any."""
    if orphan_count:
        log.warning("%d lines have no order and are left out", orphan_count)


def _get_child_tables(inputs: Inputs) -> dict[str, DataFrame]:
    names = ("lines", "tips", "template", "feed")
    return {INPUT_TABLES[name].name: getattr(inputs, name) for name in names}
