"""Build the six normalised tables from the flat orders, lines and tips."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.operators.frames import alias_columns, explode_records
from tipsight.operators.joins import broadcast_if_small, join_many_to_one
from tipsight.operators.labels import with_tips
from tipsight.sources.storage import materialize
from tipsight.sources.warehouse import TableDefinition

TABLES = (
    TableDefinition("user", {"user_id": "bigint"}, ("user_id",)),
    TableDefinition(
        "orders",
        {
            "order_id": "bigint",
            "date": "timestamp_ntz",
            "tip": "int",
            "user_id": "bigint",
        },
        ("order_id",),
        {"user_id": "user"},
    ),
    TableDefinition(
        "department",
        {"department_id": "bigint", "department_name": "string"},
        ("department_id",),
    ),
    TableDefinition(
        "aisle",
        {"aisle_id": "bigint", "aisle_name": "string", "department_id": "bigint"},
        ("aisle_id",),
        {"department_id": "department"},
    ),
    TableDefinition(
        "product",
        {"product_id": "bigint", "product_name": "string", "aisle_id": "bigint"},
        ("product_id",),
        {"aisle_id": "aisle"},
    ),
    TableDefinition(
        "invoice",
        {"order_id": "bigint", "product_id": "bigint", "add_to_cart_order": "int"},
        ("order_id", "product_id"),
        {"order_id": "orders", "product_id": "product"},
    ),
)


class Dimension(NamedTuple):
    """Source column names in the flat lines for one level of the catalogue hierarchy."""

    id: str
    name: str
    parent: str | None


DIMENSIONS = {
    "department": Dimension("department_id", "department", None),
    "aisle": Dimension("aisle_id", "aisle", "department_id"),
    "product": Dimension("product_id", "product_name", "aisle_id"),
}
_VERSION_COLUMNS = ("dimension", "entry_id", "entry_name", "parent_id")


def extract_catalogue_versions(lines: DataFrame) -> DataFrame:
    """Return each distinct name and parent per `dimension` and `entry_id`, with its `first_line`.

    All three dimensions share a single aggregation of the lines by their catalogue columns.
    """
    columns = [
        column for level in DIMENSIONS.values() for column in (level.id, level.name)
    ]
    combinations = lines.groupBy(*columns).agg(
        F.min(_line_sort_key()).alias("first_line")
    )
    entries = (
        {
            "dimension": dimension,
            "entry_id": F.col(level.id),
            "entry_name": F.col(level.name),
            "parent_id": (
                F.col(level.parent) if level.parent else F.lit(None).cast("bigint")
            ),
        }
        for dimension, level in DIMENSIONS.items()
    )
    return (
        combinations.select(explode_records(entries), "first_line")
        .dropna(subset="entry_id")
        .groupBy(*_VERSION_COLUMNS)
        .agg(F.min("first_line").alias("first_line"))
    )


def build_catalogue_dimensions(lines: DataFrame) -> DataFrame:
    """Return all versions of each catalogue entry, with its version count in `n_versions`."""
    versions = extract_catalogue_versions(lines).select(*_VERSION_COLUMNS)
    counts = versions.groupBy("dimension", "entry_id").agg(
        F.count("*").alias("n_versions")
    )
    return versions.join(counts, ["dimension", "entry_id"])


def build_order_tables(
    orders: DataFrame, lines: DataFrame, tips: DataFrame
) -> dict[str, DataFrame]:
    """Build the `user`, `orders` and `invoice` tables. Invoice lines are not deduplicated."""
    return {
        "user": orders.select("user_id").distinct(),
        "orders": with_tips(orders, tips).withColumnRenamed("order_date", "date"),
        "invoice": lines.select("order_id", "product_id", "add_to_cart_order"),
    }


def build_dimension_tables(
    lines: DataFrame, dedup_dimensions: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Build the `department`, `aisle` and `product` tables in one pass over the lines.

    All versions of an entry are kept by default. Tables in `dedup_dimensions` keep only the
    version from the entry's first line, which makes their primary key unique.
    """
    versions = extract_catalogue_versions(lines)
    versions = materialize(
        versions if dedup_dimensions else versions.select(*_VERSION_COLUMNS)
    )
    tables = {}
    for dimension, level in DIMENSIONS.items():
        entries = versions.filter(F.col("dimension") == dimension)
        if dimension in dedup_dimensions:
            entries = _keep_first_versions(entries)
        columns = {
            level.id: F.col("entry_id"),
            f"{dimension}_name": F.col("entry_name"),
        }
        if level.parent:
            columns[level.parent] = F.col("parent_id")
        tables[dimension] = entries.select(alias_columns(columns))
    return tables


def denormalise(
    invoice: DataFrame,
    orders: DataFrame,
    product: DataFrame,
    aisle: DataFrame,
    department: DataFrame,
) -> DataFrame:
    """Left join orders and catalogue names onto the invoice rows; unmatched keys yield nulls."""
    catalogue = product.join(aisle, "aisle_id", "left").join(
        department, "department_id", "left"
    )
    return (
        join_many_to_one(invoice, orders, "order_id", "left")
        .join(broadcast_if_small(catalogue), "product_id", "left")
        .select(
            *invoice.columns,
            "user_id",
            F.col("date").alias("order_date"),
            "tip",
            "product_name",
            "aisle_name",
            "department_name",
        )
    )


def _keep_first_versions(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by lowest `first_line`, breaking ties by name then parent, nulls last."""
    name = F.col("entry_name")
    parent = F.col("parent_id")
    sort_key = F.struct("first_line", name.isNull(), name, parent.isNull(), parent)
    first_versions = entries.groupBy("entry_id").agg(F.min(sort_key).alias("first"))
    return first_versions.select("entry_id", "first.entry_name", "first.parent_id")


def _line_sort_key() -> Column:
    """Encode the order id and cart position (nulls last) as a single numeric sort key.

    `min` over a number uses hash aggregation, whereas `min` over a struct would sort all lines.
    """
    cart_position = F.coalesce(F.col("add_to_cart_order").cast("bigint"), F.lit(2**31))
    return F.col("order_id").cast("decimal(19, 0)") * 10**10 + cart_position
