"""Running tip rates per item over a sequence of baskets.

Each order is shuffled as one row with its lines in arrays, rather than as one row per line. Spark
splits the sequences into blocks with a `BlockPartitioner` and sorts them, and each task processes
its partition batch by batch. Totals from earlier blocks are prepended to each block as synthetic
single-item baskets, which are dropped from the output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tipsight.functions.numeric import reciprocal_sums
from tipsight.operators.blocks import BLOCK_ID, BlockPartitioner
from tipsight.operators.joins import sort_merge_join
from tipsight.operators.tip_history import TIME_ORDER

# Array column with the line count of each basket entry; null if every count is 1.
REPEAT_COUNTS = "repeats"
_CARRIED_TIPS = "_carried_tips"


def build_order_baskets(
    orders: DataFrame, lines: DataFrame, order_blocks: BlockPartitioner
) -> DataFrame:
    """Return every order with one array per non-key line column, or nulls if it has no lines.

    Duplicate lines are aggregated into counts, which bounds a basket by the catalogue size. Lines
    of skewed orders are pre-aggregated before being shuffled to a single task.
    """
    item_columns = [name for name in lines.columns if name != "order_id"]
    is_skewed = order_blocks.is_cut()
    regular_lines = lines.filter(~is_skewed).withColumn(
        REPEAT_COUNTS, F.lit(1).cast("bigint")
    )
    skewed_line_counts = (
        lines.filter(is_skewed)
        .groupBy(lines.columns)
        .agg(F.count("*").alias(REPEAT_COUNTS))
    )
    entries = F.col("entries")
    baskets = (
        order_blocks.gather(regular_lines.unionByName(skewed_line_counts), "order_id")
        .groupBy(lines.columns)
        .agg(F.sum(REPEAT_COUNTS).alias(REPEAT_COUNTS))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct(*item_columns, REPEAT_COUNTS)).alias("entries"))
        .select(
            "order_id",
            *(entries[name].alias(name) for name in item_columns),
            F.when(
                F.array_max(entries[REPEAT_COUNTS]) > 1, entries[REPEAT_COUNTS]
            ).alias(REPEAT_COUNTS),
        )
    )
    return sort_merge_join(
        order_blocks.spread(orders, "order_id"), baskets, "order_id", "left"
    )


@dataclass(frozen=True)
class BasketEntries:
    """Flattened entries of a batch of baskets, with each item's prior `lines` and `tips` totals."""

    basket: np.ndarray
    items: pa.Array
    size: np.ndarray
    tip: np.ndarray
    lines: np.ndarray
    tips: np.ndarray
    is_first_in_basket: np.ndarray

    def total(self, counts: np.ndarray) -> np.ndarray:
        """Sum `counts` per basket."""
        return np.bincount(self.basket, counts).astype(np.int64)

    def distinct_items(self) -> np.ndarray:
        return self.total(self.is_first_in_basket & self._has_item())

    def rated_lines(self) -> np.ndarray:
        """Count lines with a rate per basket, excluding null items and each item's first line."""
        return self.total((self.size - (self.lines == 0)) * self._has_item())

    def mean_rate(self, default_rate: float) -> np.ndarray:
        """Return the mean line rate per basket without expanding entries into individual lines.

        Given `lines` prior lines with `tips` tips, an entry's j-th additional line has the rate
        (tips + j * tip) / (lines + j), which equals tip + (tips - lines * tip) / (lines + j).
        """
        rates = self.tips / np.maximum(self.lines, 1)
        repeated = np.flatnonzero(self.size > 1)
        size = self.size[repeated]
        tip = self.tip[repeated]
        lines = self.lines[repeated]
        tips = self.tips[repeated]
        reciprocals = reciprocal_sums(lines + 1, lines + size)
        rates[repeated] += (size - 1) * tip + (tips - lines * tip) * reciprocals
        rate_sums = np.bincount(self.basket, rates * self._has_item())
        rate_counts = self.rated_lines()
        return np.where(
            rate_counts > 0, rate_sums / np.maximum(rate_counts, 1), default_rate
        )

    def _has_item(self) -> np.ndarray:
        return self.items.is_valid().to_numpy(zero_copy_only=False)


def with_item_history(
    baskets: DataFrame,
    item_column: str,
    summarise: Callable[..., Sequence[np.ndarray]],
    summary_ddl: str,
    *,
    keys: Sequence[str],
    blocks: BlockPartitioner,
    stored: DataFrame,
    masks: Sequence[int] = (),
) -> DataFrame:
    """Replace the `item_column` array with the item history columns declared in `summary_ddl`.

    `baskets` must have a `tip` column, and baskets without lines are dropped. `summarise` computes
    the new columns from each batch's `BasketEntries`. If `masks` is given, each bitmask extracts a
    separate item (0 means none), and `summarise` receives one `BasketEntries` per mask. Totals for
    earlier blocks are computed from `stored`, a materialised table of the same baskets.
    """
    rows = blocks.assign(baskets.filter(F.col(item_column).isNotNull()))
    rows = rows.withColumn(_CARRIED_TIPS, F.lit(None).cast("bigint"))
    if blocks.cuts:
        carryover_rows = _carried(stored, item_column, masks, keys, blocks)
        rows = rows.unionByName(carryover_rows, allowMissingColumns=True)
    sequence_key = [*keys, BLOCK_ID]
    sorted_rows = blocks.distribute(rows, keys).sortWithinPartitions(
        *sequence_key, F.isnull(_CARRIED_TIPS), *map(F.asc_nulls_last, TIME_ORDER)
    )
    passthrough_columns = [name for name in baskets.columns if name != item_column]
    schema = StructType(
        [
            *(rows.schema[name] for name in passthrough_columns),
            *StructType.fromDDL(summary_ddl),
        ]
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        states = [_ItemHistoryState() for _ in range(max(len(masks), 1))]
        last_key = None
        for batch in filter(len, batches):
            sequence_ids, last_key = _assign_sequence_ids(
                batch.select(sequence_key), last_key
            )
            items = batch[item_column].flatten()
            masked_items = (items.to_numpy() & mask for mask in masks)
            item_arrays = [
                pa.array(codes, mask=codes == 0) for codes in masked_items
            ] or [items]
            basket_indices = np.repeat(
                np.arange(len(batch)), batch[item_column].value_lengths().to_numpy()
            )
            entries = (
                state.advance(batch, sequence_ids, basket_indices, item_array)
                for state, item_array in zip(states, item_arrays)
            )
            output_arrays = [
                *batch.select(passthrough_columns).columns,
                *map(pa.array, summarise(*entries)),
            ]
            yield pa.record_batch(output_arrays, schema.names).filter(
                batch[_CARRIED_TIPS].is_null()
            )

    return sorted_rows.mapInArrow(process_partition, schema)


class _ItemHistoryState:
    """Running line and tip totals per item for the last sequence of the previous batch."""

    def __init__(self) -> None:
        self._items: list[pa.Array] = []
        self._totals = np.zeros((2, 0), np.int64)

    def advance(
        self,
        batch: pa.RecordBatch,
        sequence_ids: np.ndarray,
        basket_indices: np.ndarray,
        items: pa.Array,
    ) -> BasketEntries:
        """Update the state with a batch and return its entries with their prior totals.

        `sequence_ids` maps baskets to sequences, and `basket_indices` maps items to baskets.
        """
        line_counts = np.ones(len(items), np.int64)
        has_repeats = batch[REPEAT_COUNTS].is_valid().to_numpy(zero_copy_only=False)
        line_counts[has_repeats[basket_indices]] = (
            batch[REPEAT_COUNTS].flatten().to_numpy()
        )
        tip = batch["tip"].fill_null(0).to_numpy()[basket_indices]
        tip_counts = (
            line_counts * tip
            + batch[_CARRIED_TIPS].fill_null(0).to_numpy()[basket_indices]
        )

        state_size = self._totals.shape[1]
        all_items = pa.concat_arrays([*self._items, items])
        entry_sequence_ids = np.pad(sequence_ids[basket_indices], (state_size, 0))
        group_ids = entry_sequence_ids * len(all_items) + _dictionary_encode(all_items)
        sort_order = group_ids.argsort(kind="stable")
        is_group_start = np.diff(group_ids[sort_order], prepend=-1) != 0
        increments = np.hstack([self._totals, [line_counts, tip_counts]]).take(
            sort_order, axis=1
        )
        prior_totals = increments.cumsum(axis=1) - increments
        prior_totals -= prior_totals[:, is_group_start].take(
            is_group_start.cumsum() - 1, axis=1
        )

        keep_in_state = np.roll(is_group_start, -1) & (
            entry_sequence_ids[sort_order] == sequence_ids[-1]
        )
        self._items = [all_items.take(sort_order[keep_in_state])]
        self._totals = prior_totals[:, keep_in_state] + increments[:, keep_in_state]

        sorted_baskets = np.pad(basket_indices, (state_size, 0), constant_values=-1)[
            sort_order
        ]
        is_first = is_group_start | (np.diff(sorted_baskets, prepend=-1) != 0)
        inverse_order = np.empty_like(sort_order)
        inverse_order[sort_order] = np.arange(len(sort_order))
        batch_positions = inverse_order[state_size:]
        return BasketEntries(
            basket_indices,
            items,
            line_counts,
            tip,
            *prior_totals.take(batch_positions, axis=1),
            is_first[batch_positions],
        )


def _assign_sequence_ids(
    keys: pa.RecordBatch, last_key: list | None
) -> tuple[np.ndarray, list]:
    """Assign an ID to each run of equal keys, using 0 if it continues from the previous batch."""
    is_run_start = np.zeros(len(keys), bool)
    is_run_start[0] = keys[:1].to_pylist() != last_key
    for column in keys.columns:
        is_run_start[1:] |= np.diff(_dictionary_encode(column)) != 0
    return is_run_start.cumsum(), keys[len(keys) - 1 :].to_pylist()


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def _carried(
    baskets: DataFrame,
    item_column: str,
    masks: Sequence[int],
    keys: Sequence[str],
    blocks: BlockPartitioner,
) -> DataFrame:
    """Build one synthetic basket per block and item with its totals from all earlier blocks."""

    def sum_per_block(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("lines", "tips"))
        return df.groupBy(*keys, BLOCK_ID, item_column).agg(*totals)

    line_count = F.coalesce(F.get(REPEAT_COUNTS, F.col("place")), F.lit(1))
    block_totals = sum_per_block(
        blocks.assign(baskets.filter(blocks.is_cut()))
        .select(
            *keys,
            BLOCK_ID,
            "tip",
            REPEAT_COUNTS,
            F.posexplode(item_column).alias("place", item_column),
        )
        .withColumns(
            {"lines": line_count, "tips": line_count * F.coalesce("tip", F.lit(0))}
        )
    )
    if masks:
        masked_items = F.array(*(F.col(item_column).bitwiseAND(mask) for mask in masks))
        block_totals = sum_per_block(
            block_totals.withColumn(item_column, F.explode(masked_items))
        )
    item_window = Window.partitionBy(*keys, item_column).orderBy(BLOCK_ID)
    preceding_window = item_window.rowsBetween(Window.unboundedPreceding, -1)
    return block_totals.select(
        *keys,
        BLOCK_ID,
        F.array(item_column).alias(item_column),
        F.array(F.sum("lines").over(preceding_window)).alias(REPEAT_COUNTS),
        F.sum("tips").over(preceding_window).alias(_CARRIED_TIPS),
    ).dropna(subset=_CARRIED_TIPS)
