"""Validation, versioning and upsert logic for feed deliveries of new and corrected orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.operators.frames import alias_columns
from tipsight.operators.joins import sort_merge_join

ORDER_VALUE_TYPES = {"user_id": "bigint", "order_date": "timestamp_ntz", "tip": "int"}

# Deliveries are ordered by these columns.
_VERSION_COLUMN_TYPES = {"received_at": "timestamp_ntz", "delivery_id": "bigint"}


def is_valid_delivery() -> Column:
    """Return a predicate matching deliveries with a non-null `order_id` and `user_id`."""
    return F.col("order_id").isNotNull() & F.col("user_id").isNotNull()


def get_first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the values of the earliest valid delivery for each order, including nulls."""
    first_delivery = F.min(F.struct(*_VERSION_COLUMN_TYPES, *ORDER_VALUE_TYPES)).alias(
        "first"
    )
    deduplicated_df = (
        feed.filter(is_valid_delivery()).groupBy("order_id").agg(first_delivery)
    )
    return deduplicated_df.select(
        "order_id", *(f"first.{name}" for name in ORDER_VALUE_TYPES)
    )


def versioned_schema() -> str:
    """Return the DDL schema of versioned orders, where each value records its source delivery."""
    version_fields = ", ".join(
        f"{name}: {dtype}" for name, dtype in _VERSION_COLUMN_TYPES.items()
    )
    value_fields = (
        f"{name} struct<{version_fields}, value: {dtype}>"
        for name, dtype in ORDER_VALUE_TYPES.items()
    )
    return f"order_id bigint, {', '.join(value_fields)}, last_received_at timestamp_ntz"


def to_versioned_deliveries(feed: DataFrame) -> DataFrame:
    """Convert valid deliveries to versioned orders. Nulls are not updates and get no version."""
    return _add_version_columns(feed.filter(is_valid_delivery()))


def to_versioned_baseline(orders: DataFrame) -> DataFrame:
    """Give orders a null version, so that any delivery supersedes them."""
    return _add_version_columns(
        orders.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in _VERSION_COLUMN_TYPES.items()
            }
        )
    )


def merge_versioned_orders(stamped: DataFrame) -> DataFrame:
    """Keep each order's latest non-null values, regardless of row order, batching or duplicates."""
    latest_values = {
        name: F.max(name) for name in [*ORDER_VALUE_TYPES, "last_received_at"]
    }
    return stamped.groupBy("order_id").agg(*alias_columns(latest_values))


def drop_version_columns(stamped: DataFrame) -> DataFrame:
    """Unwrap versioned columns into plain values, keeping `last_received_at`."""
    values = {name: F.col(name).value for name in ORDER_VALUE_TYPES}
    return stamped.withColumns(values)


def with_upsert_outcome(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Add `outcome`: whether an order was `inserted`, `updated` or left `unchanged`."""
    values = F.struct(*ORDER_VALUE_TYPES)
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == values, "unchanged")
        .otherwise("updated")
    )
    previous_values_df = before_df.select("order_id", values.alias("before"))
    joined_df = sort_merge_join(after_df, previous_values_df, "order_id", "left")
    return joined_df.withColumn("outcome", outcome).drop("before")


def _add_version_columns(df: DataFrame) -> DataFrame:
    versioned_cols = {
        name: F.when(
            F.col(name).isNotNull(),
            F.struct(*_VERSION_COLUMN_TYPES, F.col(name).alias("value")),
        )
        for name in ORDER_VALUE_TYPES
    }
    return df.select(
        "order_id",
        *alias_columns(versioned_cols),
        F.col("received_at").alias("last_received_at"),
    )
