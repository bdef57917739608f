"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tipsight.errors import InputError


@dataclass(frozen=True)
class InputTable:
    """An input table's default name, stored column types and non-nullable ID columns."""

    name: str
    columns: Mapping[str, str]
    ids: tuple[str, ...]

    @property
    def ddl(self) -> str:
        return to_ddl(self.columns)


ORDERS = InputTable(
    "grocery_orders",
    {"order_id": "bigint", "user_id": "bigint", "order_date": "timestamp_ntz"},
    ids=("order_id", "user_id"),
)
LINES = InputTable(
    "order_lines",
    {
        "order_id": "bigint",
        "product_id": "bigint",
        "add_to_cart_order": "int",
        "product_name": "string",
        "aisle_id": "bigint",
        "aisle": "string",
        "department_id": "bigint",
        "department": "string",
    },
    ids=("order_id", "product_id"),
)
TIPS = InputTable(
    "order_tips", {"order_id": "bigint", "tip": "boolean"}, ids=("order_id",)
)
TEMPLATE = InputTable(
    "tip_template", {"row_index": "bigint", "order_id": "bigint"}, ids=("order_id",)
)
FEED = InputTable(
    "order_feed",
    {
        "delivery_id": "bigint",
        "received_at": "timestamp_ntz",
        "order_id": "bigint",
        "user_id": "bigint",
        "order_date": "timestamp_ntz",
        "tip": "boolean",
    },
    ids=("delivery_id",),
)
ORDER_TEXTS = InputTable(
    "order_texts",
    {
        "record_id": "bigint",
        "order_id_text": "string",
        "user_id_text": "string",
        "order_date_text": "string",
        "tip_text": "string",
    },
    ids=("record_id",),
)
LINE_RECORDS = InputTable(
    "line_csv", {"record_id": "bigint", "csv_text": "string"}, ids=("record_id",)
)

INPUT_TABLES = {
    "orders": ORDERS,
    "lines": LINES,
    "tips": TIPS,
    "template": TEMPLATE,
    "feed": FEED,
    "order_texts": ORDER_TEXTS,
    "line_records": LINE_RECORDS,
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def require_columns(
    available: DataFrame | Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `InputError` listing any required columns that are missing from the source."""
    names = set(available.columns if isinstance(available, DataFrame) else available)
    missing = [name for name in required if name not in names]
    if missing:
        raise InputError(f"Missing columns in {source_name}: {', '.join(missing)}")
