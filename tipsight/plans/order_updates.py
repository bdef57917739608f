"""Incrementally update the orders table from feed deliveries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.operators import feed
from tipsight.operators.joins import KeySet, sort_merge_join
from tipsight.operators.labels import with_tips
from tipsight.reporting import warn_about_stored_rows
from tipsight.sources.change_log import ChangeLog
from tipsight.sources.inputs import Inputs
from tipsight.sources.schemas import FEED, to_ddl
from tipsight.sources.storage import SharedPath, child

ORDERS_TABLE = "current_orders"
REJECTED_TABLE = "rejected_feed"


class OrderStore:
    """Storage for orders with their tips, and for rejected deliveries, under an output path.

    Updates are idempotent and write only the affected orders.
    """

    def __init__(self, spark: SparkSession, output: str):
        path = child(output, ORDERS_TABLE)
        self._log = ChangeLog(
            spark, path, feed.versioned_schema(), feed.merge_versioned_orders
        )
        self._quarantine = SharedPath(spark, output) / REJECTED_TABLE

    @classmethod
    def open(cls, inputs: Inputs, output: str) -> OrderStore:
        """Open the store at `output`, initialising it from the orders and tips if it is missing."""
        store = cls(inputs.spark, output)
        if not store._log.exists():
            store._log.replace(
                feed.to_versioned_baseline(with_tips(inputs.orders, inputs.tips))
            )
        return store

    def read(self, only: KeySet | None = None) -> DataFrame:
        """Return a snapshot of the current orders that is unaffected by later updates."""
        return feed.drop_version_columns(self._log.read(only))

    def rejected(self) -> DataFrame:
        """Return the full, deduplicated delivery records missing an order id or user id."""
        self._quarantine.make_folder()
        reader = self._quarantine.spark.read.schema(
            to_ddl({**FEED.columns, "tip": "int"})
        )
        return reader.parquet(self._quarantine.uri)

    def append_new(self, deliveries: DataFrame) -> None:
        """Insert the first delivery of each order that is not already stored."""
        self._set_rejected_aside(deliveries)
        existing = KeySet.of(deliveries, "order_id").rows_in(self._log.entries())
        inserts = sort_merge_join(
            feed.get_first_deliveries(deliveries), existing, "order_id", "left_anti"
        )
        self._log.append(feed.to_versioned_baseline(inserts))

    def merge(self, deliveries: DataFrame) -> None:
        """Upsert each order's latest non-null values, handling out-of-order and duplicate rows."""
        self._set_rejected_aside(deliveries)
        self._log.append(
            feed.merge_versioned_orders(feed.to_versioned_deliveries(deliveries))
        )

    def _set_rejected_aside(self, deliveries: DataFrame) -> None:
        quarantined = self.rejected()
        rejected = deliveries.filter(~feed.is_valid_delivery()).select(
            quarantined.columns
        )
        if n_rejected := rejected.count():
            existing = KeySet.of(rejected, "delivery_id").rows_in(quarantined)
            rejected.subtract(existing).write.parquet(
                self._quarantine.uri, mode="append"
            )
            title = "Feed rows rejected for a missing order or user id"
            warn_about_stored_rows(title, n_rejected, self._quarantine.uri)


def append_orders(inputs: Inputs, output: str) -> DataFrame:
    """Append the feed's new orders and return the stored table with this run's `outcome`."""
    return _upsert_orders(inputs, output, OrderStore.append_new)


def upsert_orders(inputs: Inputs, output: str) -> DataFrame:
    """Upsert the feed and return the stored table with this run's `outcome` for each order."""
    return _upsert_orders(inputs, output, OrderStore.merge)


def _upsert_orders(
    inputs: Inputs, output: str, apply_updates: Callable[[OrderStore, DataFrame], None]
) -> DataFrame:
    """Apply the feed and diff only the orders it contains, marking the rest as unchanged."""
    feed_keys = KeySet.of(inputs.feed, "order_id")
    store = OrderStore.open(inputs, output)
    before = store.read(only=feed_keys)
    apply_updates(store, inputs.feed)
    unchanged = feed_keys.other_rows_in(store.read()).withColumn(
        "outcome", F.lit("unchanged")
    )
    return feed.with_upsert_outcome(store.read(only=feed_keys), before).unionByName(
        unchanged
    )
