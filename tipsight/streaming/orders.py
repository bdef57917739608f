"""Streaming jobs that ingest, label and upsert orders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tipsight.operators.feed import is_valid_delivery
from tipsight.operators.labels import labelled_orders
from tipsight.plans.order_updates import ORDERS_TABLE, OrderStore
from tipsight.sources.inputs import Inputs
from tipsight.streaming.runner import (
    TriggerConfig,
    RunningStream,
    append_to_table,
    for_each_batch,
)


def join_order_and_tip_streams(
    inputs: Inputs, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Join the order and tip streams into `labelled_orders`. Either side may arrive first."""
    orders_df, tips_df = (
        inputs.stream(name, pace.files_per_batch) for name in ("orders", "tips")
    )
    return append_to_table(
        labelled_orders(orders_df, tips_df), output, "labelled_orders", pace
    )


def ingest_deliveries(
    inputs: Inputs, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Append each delivery once to `deliveries`, and rows without ids to `rejected_deliveries`."""
    feed_df = inputs.stream("feed", pace.files_per_batch)
    locally_deduped_df = feed_df.filter(is_valid_delivery()).mapInArrow(
        _deduplicate_locally, feed_df.schema
    )
    deduped_df = locally_deduped_df.dropDuplicates(["delivery_id"])
    accepted_stream = append_to_table(deduped_df, output, "deliveries", pace)
    rejected_stream = append_to_table(
        feed_df.filter(~is_valid_delivery()), output, "rejected_deliveries", pace
    )
    return RunningStream(
        [*accepted_stream.queries, *rejected_stream.queries], accepted_stream.read
    )


def upsert_deliveries(
    inputs: Inputs, output: str, pace: TriggerConfig = TriggerConfig()
) -> RunningStream:
    """Upsert new orders, corrections and late-arriving tips into `current_orders`."""
    feed_df = inputs.stream("feed", pace.files_per_batch)
    store = OrderStore.open(inputs, output)
    query = for_each_batch(
        feed_df, lambda batch_df, _: store.merge(batch_df), output, ORDERS_TABLE, pace
    )
    return RunningStream([query], store.read)


def _deduplicate_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by `delivery_id` before the shuffle.

    Streaming deduplication runs only after the shuffle, where a hot key would overload one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["delivery_id"], return_index=True)
        yield batch.take(first_indices)
