"""Load the six normalised warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.concurrency import run_concurrently
from tipsight.errors import CheckFailed
from tipsight.operators.frames import create_literal_df, explode_records, union_all
from tipsight.operators.normalise import (
    DIMENSIONS,
    TABLES,
    denormalise,
    build_dimension_tables,
    build_order_tables,
)
from tipsight.operators.quality import audit_foreign_keys, summarise_keys
from tipsight.reporting import format_row, log
from tipsight.sources.inputs import Inputs
from tipsight.sources.storage import child
from tipsight.sources.warehouse import TableDefinition, Warehouse

WAREHOUSE_FOLDER = "warehouse"


def open_warehouse(
    spark: SparkSession, output: str, database: str | None = None
) -> Warehouse:
    """Open the warehouse under the given output path."""
    return Warehouse(spark, child(output, WAREHOUSE_FOLDER), database)


def rebuild_warehouse(
    inputs: Inputs, output: str, database: str | None = None, strict_keys: bool = False
) -> DataFrame:
    """Drop and rebuild the tables, and return each table's row and duplicate key counts.

    Departments and aisles are deduplicated by id. With `strict_keys`, a duplicate key fails the job
    before any table is dropped; otherwise a warning is logged.
    """
    dfs = _build_table_rows(inputs, TABLES, first_version_of=["department", "aisle"])
    warehouse = _replace_tables(inputs, output, database, TABLES, dfs, strict_keys)
    return _summarise_table_keys(
        TABLES, {table.name: warehouse.table(table.name) for table in TABLES}
    )


def resume_load(
    inputs: Inputs, output: str, database: str | None = None, strict_keys: bool = False
) -> DataFrame:
    """Create missing tables and load empty ones, so that an interrupted load can be resumed.

    Returns, for each table, whether this run `loaded` it and its final `row_count`.
    """
    spark = inputs.spark
    warehouse = open_warehouse(spark, output, database)
    warehouse.create_missing(TABLES)
    pending = [table for table in TABLES if warehouse.needs_load(table.name)]
    if pending:
        dfs = _build_table_rows(inputs, pending)
        _check_primary_keys(pending, dfs, strict_keys)
        run_concurrently(
            spark, *(partial(warehouse.load, t.name, dfs[t.name]) for t in pending)
        )
    counts = run_concurrently(
        spark, *(warehouse.table(table.name).count for table in TABLES)
    )
    return create_literal_df(
        spark,
        [(table.name, table in pending, count) for table, count in zip(TABLES, counts)],
        {"table_name": "string", "loaded": "boolean", "row_count": "bigint"},
    )


def load_deduplicated(
    inputs: Inputs, output: str, database: str | None = None
) -> DataFrame:
    """Rebuild the tables with the first row per dimension key and return denormalised order lines.

    The `invoice` table retains duplicate lines, so it declares no primary key.
    """
    tables = [replace(t, primary_key=()) if t.name == "invoice" else t for t in TABLES]
    dfs = _build_table_rows(inputs, tables, first_version_of=DIMENSIONS)
    warehouse = _replace_tables(inputs, output, database, tables, dfs, strict_keys=True)
    log.info("Stored %s", warehouse.definition("invoice"))
    table_names = ("invoice", "orders", *DIMENSIONS)
    return denormalise(**{name: warehouse.table(name) for name in table_names})


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return each column's data type, primary and foreign key metadata, and non-null count."""

    def describe_columns(table_name: str) -> DataFrame:
        definition = warehouse.definition(table_name)
        key_positions = {
            column: pos for pos, column in enumerate(definition.primary_key, 1)
        }
        column_metadata = (
            {
                "table_name": table_name,
                "column_name": column,
                "ordinal": ordinal,
                "data_type": data_type,
                "key_position": key_positions.get(column, 0),
                "refers_to": F.lit(definition.foreign_keys.get(column)).cast("string"),
                "filled_rows": F.count(column),
            }
            for ordinal, (column, data_type) in enumerate(definition.columns.items(), 1)
        )
        return warehouse.table(table_name).select(explode_records(column_metadata))

    return union_all(describe_columns(table.name) for table in TABLES)


def audit_referential_integrity(warehouse: Warehouse) -> DataFrame:
    """Check every declared foreign key for orphan rows."""
    return union_all(
        audit_foreign_keys(
            warehouse.table(parent), {table.name: warehouse.table(table.name)}, key
        )
        for table in TABLES
        for key, parent in warehouse.definition(table.name).foreign_keys.items()
    )


def _build_table_rows(
    inputs: Inputs,
    tables: Sequence[TableDefinition],
    first_version_of: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Build DataFrames keyed by table name. Dimensions are built only if `tables` includes one."""
    dfs = build_order_tables(inputs.orders, inputs.lines, inputs.tips)
    if any(table.name in DIMENSIONS for table in tables):
        dfs |= build_dimension_tables(inputs.lines, first_version_of)
    return dfs


def _replace_tables(
    inputs: Inputs,
    output: str,
    database: str | None,
    tables: Sequence[TableDefinition],
    dfs: Mapping[str, DataFrame],
    strict_keys: bool,
) -> Warehouse:
    _check_primary_keys(tables, dfs, strict_keys)
    warehouse = open_warehouse(inputs.spark, output, database)
    warehouse.recreate(tables)
    run_concurrently(
        inputs.spark, *(partial(warehouse.load, t.name, dfs[t.name]) for t in tables)
    )
    return warehouse


def _check_primary_keys(
    tables: Sequence[TableDefinition], dfs: Mapping[str, DataFrame], strict: bool
) -> None:
    summaries = _summarise_table_keys(
        [table for table in tables if table.primary_key], dfs
    )
    violations = "; ".join(
        map(format_row, summaries.filter(F.col("duplicate_keys") > 0).collect())
    )
    if violations and strict:
        raise CheckFailed(f"Duplicate primary keys: {violations}")
    if violations:
        log.warning("Duplicate primary keys: %s", violations)


def _summarise_table_keys(
    tables: Sequence[TableDefinition], dfs: Mapping[str, DataFrame]
) -> DataFrame:
    return union_all(
        summarise_keys(dfs[table.name], table.primary_key).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in tables
    )
