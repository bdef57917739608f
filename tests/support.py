"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tipsight.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_input_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the declared schema of the named input."""
    columns = INPUT_TABLES[name].columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def input_path(folder: Path | str, name: str) -> Path:
    return Path(folder) / f"{INPUT_TABLES[name].name}.parquet"


def write_inputs(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        table = build_input_table(name, tables.get(name, []))
        if name == "tips":
            # Tip exports include an index column, which must not leak into any job's output.
            table = table.append_column(
                "row_index", pa.array(np.arange(table.num_rows))
            )
        pq.write_table(table, input_path(folder, name))
    return str(folder)


def copy_orders_with_time_type(
    folder: str, target_folder: Path, time_type: pa.DataType
) -> str:
    """Copy the orders table with `order_date` cast to `time_type` and return the new path."""
    orders = pq.read_table(input_path(folder, "orders"))
    cast_orders = orders.set_column(
        2, "order_date", orders["order_date"].cast(time_type)
    )
    pq.write_table(cast_orders, target_folder / "retyped.parquet")
    return str(target_folder / "retyped.parquet")


def create_series_df(
    spark: SparkSession,
    series: Mapping[str, Iterable[float]],
    step: timedelta = timedelta(1),
) -> DataFrame:
    """Create named tip percentage time series that span a daylight saving time transition."""
    rows = [
        (name, datetime(2024, 3, 7) + i * step, float(value))
        for name, values in series.items()
        for i, value in enumerate(values)
    ]
    schema = "name string, period_start timestamp_ntz, tip_percentage double"
    return spark.createDataFrame(rows[::-1], schema)


def run_sql(folder: Path | str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a folder."""
    with duckdb.connect() as conn:
        for name, table in INPUT_TABLES.items():
            conn.sql(f"CREATE VIEW {table.name} AS FROM '{input_path(folder, name)}'")
        return conn.sql(sql).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that schemas and rows match, ignoring row order. Floats may differ by `tolerance`."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"Nulls differ in {field.name}"
            np.testing.assert_allclose(
                actual_col, expected_col, tolerance, tolerance, err_msg=field.name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert [pair for pair in pairs if pair[0] != pair[1]][:5] == [], field.name


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = map(tuple, selected_df.collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After a collect, only the final AQE plan is included."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue().partition("== Initial Plan ==")[0]


def read_saved_csv(folder: Path | str) -> pd.DataFrame:
    """Read a folder's CSV part files in filename order, without using Spark."""
    parts = [pd.read_csv(part) for part in sorted(Path(folder).glob("part-*.csv"))]
    return pd.concat([part for part in parts if len(part)] or parts, ignore_index=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
