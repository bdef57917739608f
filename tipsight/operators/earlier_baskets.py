"""Point-in-time tip rates from strictly earlier baskets containing the same items.

As in `basket_sequences`, each order is shuffled as a single row, and each task scans a sorted block
seeded with the totals of earlier blocks. Here a basket counts once per distinct item, and baskets
with the same timestamp are excluded from each other's history.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipsight.operators.blocks import BLOCK_ID, BlockPartitioner
from tipsight.operators.frames import alias_columns

# The number of orders aggregated into a carry-over row; null for regular order rows.
_ORDERS = "_orders"


def compute_mean_prior_rates(
    baskets: DataFrame,
    item_col: str,
    masks: Mapping[str, int],
    partitioner: BlockPartitioner,
) -> DataFrame:
    """Return the mean prior tip rate of the items in each `order_id`, with one column per bitmask.

    The mean is null if no item has a prior rate. `baskets` must have an integer `moment`, a `tip`,
    a `BLOCK_ID` from `build_tie_aware_blocks` and the array column `item_col`. Each bitmask
    extracts a separate item ID from the array elements, where 0 means no item.
    """
    input_df = baskets.withColumn(_ORDERS, F.lit(None).cast("bigint"))
    if partitioner.cuts:
        carryover_df = _carried(baskets, item_col, list(masks.values()))
        input_df = input_df.unionByName(carryover_df, allowMissingColumns=True)
    schema = StructType([input_df.schema[BLOCK_ID], input_df.schema["order_id"]])
    for name in masks:
        schema.add(f"{name}_sum", "double").add(f"{name}_count", "long")

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block_id, states = None, []
        for block_id, batch in _split_by_block(batches):
            if block_id != current_block_id:
                current_block_id = block_id
                states = [_ItemHistoryState() for _ in masks]
            columns = [batch[BLOCK_ID], batch["order_id"]]
            for state, mask in zip(states, masks.values()):
                columns += map(
                    pa.array,
                    state.advance(
                        batch, *_distinct_item_basket_pairs(batch[item_col], mask)
                    ),
                )
            yield pa.record_batch(columns, schema.names).filter(
                batch[_ORDERS].is_null()
            )

    sorted_df = partitioner.distribute(input_df, []).sortWithinPartitions(
        BLOCK_ID, "moment"
    )
    mean_rates = (
        F.try_divide(F.sum(f"{n}_sum"), F.sum(f"{n}_count")).alias(n) for n in masks
    )
    rate_totals_df = sorted_df.mapInArrow(scan_partition, schema).repartition(
        "order_id"
    )
    return rate_totals_df.groupBy(BLOCK_ID, "order_id").agg(*mean_rates).drop(BLOCK_ID)


class _ItemHistoryState:
    """Running order and tip counts, as two entries per item: before and at its latest timestamp."""

    def __init__(self) -> None:
        self._held = np.zeros((5, 0), np.int64)

    def advance(
        self, batch: pa.RecordBatch, items: np.ndarray, basket_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Update the state with a batch and return the sum and count of prior rates per basket."""
        columns = (
            batch[name].fill_null(default).to_numpy()[basket_idx]
            for name, default in (("moment", 0), (_ORDERS, 1), ("tip", 0))
        )
        entries = np.hstack([self._held, [items, basket_idx, *columns]])
        entries = entries.take(entries[0].argsort(kind="stable"), axis=1)
        (items, basket_idx, timestamps), increments = entries[:3], entries[3:]

        is_item_start = _is_run_start(items)
        prefix_sums = increments.cumsum(axis=1) - increments
        prefix_sums -= _get_run_start_values(prefix_sums, is_item_start)
        prior_totals = _get_run_start_values(
            prefix_sums, is_item_start | _is_run_start(timestamps)
        )

        last_idx = np.flatnonzero(np.roll(is_item_start, -1))
        sentinel_idx = np.full(len(last_idx), -1)
        totals_before_latest = prior_totals[:, last_idx]
        totals_at_latest = (
            prefix_sums[:, last_idx] + increments[:, last_idx] - totals_before_latest
        )
        self._held = np.hstack(
            [
                [
                    items[last_idx],
                    sentinel_idx,
                    timestamps[last_idx] - 1,
                    *totals_before_latest,
                ],
                [
                    items[last_idx],
                    sentinel_idx,
                    timestamps[last_idx],
                    *totals_at_latest,
                ],
            ]
        )

        order_counts, tip_counts = prior_totals
        valid_idx = np.flatnonzero((basket_idx >= 0) & (order_counts > 0))
        rate_sums = np.bincount(
            basket_idx[valid_idx],
            tip_counts[valid_idx] / order_counts[valid_idx],
            len(batch),
        )
        return rate_sums.astype(float), np.bincount(
            basket_idx[valid_idx], minlength=len(batch)
        )


def _distinct_item_basket_pairs(
    item_arrays: pa.Array, mask: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (item, basket index) pairs in ascending order."""
    items = item_arrays.flatten().to_numpy() & mask
    basket_idx = np.repeat(
        np.arange(len(item_arrays)), item_arrays.value_lengths().fill_null(0).to_numpy()
    )
    sort_idx = items.argsort(kind="stable")
    items = items[sort_idx]
    basket_idx = basket_idx[sort_idx]
    is_distinct_pair = (items != 0) & (_is_run_start(items) | _is_run_start(basket_idx))
    return items[is_distinct_pair], basket_idx[is_distinct_pair]


def _is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _get_run_start_values(totals: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    return totals.take(np.flatnonzero(is_start)[is_start.cumsum() - 1], axis=1)


def _split_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        block_ids = batch[BLOCK_ID].to_numpy()
        for start, stop in pairwise(
            [*np.flatnonzero(_is_run_start(block_ids)), len(batch)]
        ):
            yield block_ids[start], batch[start:stop]


def _carried(baskets: DataFrame, item_col: str, masks: Sequence[int]) -> DataFrame:
    """Build a carry-over row per block and item with its totals from strictly earlier blocks."""

    def explode_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, basket_idx in (
                _distinct_item_basket_pairs(batch[item_col], mask) for mask in masks
            ):
                yield batch.drop_columns(item_col).take(basket_idx).append_column(
                    item_col, pa.array(items)
                )

    input_df = baskets.drop("order_id")
    aggregates = {_ORDERS: F.count("*"), "tip": F.sum("tip")}
    block_totals_df = (
        input_df.mapInArrow(
            explode_items,
            StructType([*input_df.drop(item_col).schema]).add(item_col, "long"),
        )
        .groupBy(BLOCK_ID, item_col)
        .agg((F.min("moment") - 1).alias("moment"), *alias_columns(aggregates))
    )
    prior_window = (
        Window.partitionBy(item_col)
        .orderBy("moment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    prior_totals = (F.sum(name).over(prior_window).alias(name) for name in aggregates)
    carryover_df = block_totals_df.select(
        BLOCK_ID, "moment", F.array(item_col).alias(item_col), *prior_totals
    )
    return carryover_df.dropna(subset=_ORDERS)
