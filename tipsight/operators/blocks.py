"""Range partitioning of long ordered sequences into blocks that fit in a single task.

A window function processes each partition in one task, and adaptive query execution (AQE) cannot
split it. One guest account, department or campaign hour may hold a third of all rows, so
partitioning by key, or by key and calendar period, is prone to skew. Blocks are instead ranges of
the sort order, split at sampled quantiles, so they stay balanced for any data distribution.

Boundaries are embedded in the query plan as literals. Block assignment is therefore deterministic
when a lost task is recomputed, and valid for any DataFrame derived from the sampled one. Sampling
only affects load balancing: results do not depend on the boundaries.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tipsight.session import BROADCAST_BYTES, get_shuffle_partitions
from tipsight.sources.storage import Workspace

BLOCK_ID = "_block"

BLOCK_ROWS_SETTING = "spark.tipsight.minBlockRows"
DEFAULT_BLOCK_ROWS = 16_384
MAX_BLOCK_ROWS_SETTING = "spark.tipsight.maxBlockRows"
DEFAULT_MAX_BLOCK_ROWS = 8_000_000
TASK_ROWS_SETTING = "spark.tipsight.taskRows"
DEFAULT_TASK_ROWS = 1_000_000
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 32

# A position in the sort order, keyed by column name. Missing columns are treated as null.
BlockBoundary = dict[str, Any]


@dataclass(frozen=True)
class BlockPartitioner:
    """Assigns rows to blocks using ascending boundaries (`cuts`) in a sort `order` (nulls last).

    With no boundaries, all rows are in one block. If `hot_keys` is set, only rows with a hot key in
    the first sort column are split. `row_count` is the size of the table that was sampled.
    """

    order: Sequence[str] = ()
    cuts: Sequence[BlockBoundary] = ()
    hot_keys: Sequence[Any] = ()
    row_count: int = 0

    def is_cut(self) -> Column:
        """Return a predicate matching rows whose sequence may span multiple blocks."""
        if self.hot_keys:
            return F.col(self.order[0]).isin(*self.hot_keys)
        return F.lit(bool(self.cuts))

    def assign(self, frame: DataFrame) -> DataFrame:
        """Add `BLOCK_ID`, the number of boundaries at or before each row, if it is missing."""
        if BLOCK_ID in frame.columns:
            return frame
        if not self.cuts:
            return frame.withColumn(BLOCK_ID, F.lit(0))
        # As JSON, thousands of boundaries reach the JVM in one call and are constant-folded.
        boundary_arrays = {
            name: F.from_json(
                F.lit(json.dumps([boundary.get(name) for boundary in self.cuts])),
                ArrayType(frame.schema[name].dataType),
            )
            for name in self.order
        }

        def advance_search(offset: Column, step: Column) -> Column:
            index = offset + step - 1
            is_at_or_after = index < len(self.cuts)
            for name in reversed(self.order):
                boundary = F.get(boundary_arrays[name], index)
                value = F.col(name)
                is_at_or_after = (
                    F.when(boundary < value, True)
                    .when(boundary.eqNullSafe(value), is_at_or_after)
                    .otherwise(value.isNull())
                )
            return F.when(is_at_or_after, offset + step).otherwise(offset)

        # Binary search with an expression size that is independent of the number of boundaries.
        steps = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        block_id = F.aggregate(F.lit(steps), F.lit(0), advance_search)
        return frame.withColumn(BLOCK_ID, F.when(self.is_cut(), block_id).otherwise(0))

    def distribute(self, assigned_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition evenly, co-locating rows with the same key and block ID."""
        if self.hot_keys:
            return self.gather(assigned_df, *keys, BLOCK_ID)
        if self.cuts or not keys:
            return assigned_df.repartitionById(len(self.cuts) + 1, BLOCK_ID)
        return self.gather(assigned_df, *keys)

    def gather(self, frame: DataFrame, *keys: str) -> DataFrame:
        """Repartition by `keys`, scaling the partition count with the table size."""
        num_partitions = self._partitions(frame.sparkSession)
        return (
            frame.repartition(num_partitions, *keys)
            if num_partitions
            else frame.repartition(*keys)
        )

    def spread(self, frame: DataFrame, *keys: str) -> DataFrame:
        """Repartition by `keys` before a join, unless the table fits in a single task."""
        return (
            self.gather(frame, *keys) if self._partitions(frame.sparkSession) else frame
        )

    def _partitions(self, spark: SparkSession) -> int | None:
        """Return a partition count that bounds the rows per task, or None if one task is enough.

        Spark starts with a fixed partition count and coalesces partitions by compressed size. IDs
        compress so well that a task could otherwise get many millions of rows to sort or hash.
        """
        rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        min_partitions = -(-self.row_count // rows_per_task)
        return (
            max(min_partitions, get_shuffle_partitions(spark))
            if min_partitions > 1
            else None
        )


@dataclass(frozen=True)
class BlockSample:
    """A row sample for computing block boundaries, reusable across sort orders.

    `stride` is the number of sampled `rows` per block, or 0 if the table fits in one block.
    """

    rows: DataFrame
    stride: int = 0
    blocks: int = 1
    row_count: int = 0

    @classmethod
    def of(cls, frame: DataFrame) -> BlockSample:
        """Sample `frame`, targeting a few blocks per shuffle partition within block size limits."""
        return _draw_sample(frame, _get_block_limits(frame))

    def of_parents(self, parent_df: DataFrame, key: str) -> BlockSample:
        """Replace each sampled row with its parent, so blocks are balanced by child row count."""
        keys_df = self.rows.select(key)
        can_broadcast = 8 * self.stride * self.blocks <= BROADCAST_BYTES
        return replace(
            self,
            rows=parent_df.join(
                F.broadcast(keys_df) if can_broadcast else keys_df, key
            ),
        )

    def stored(self, workspace: Workspace) -> BlockSample:
        return (
            replace(self, rows=workspace.materialize(self.rows))
            if self.stride
            else self
        )

    def ranges(self, order: Sequence[str]) -> BlockPartitioner:
        """Build a partitioner with evenly sized ranges of `order`."""
        return BlockPartitioner(
            order, _compute_boundaries(self, tuple(order)), row_count=self.row_count
        )

    def hot_keys(self, key: str, order: Sequence[str] = ()) -> BlockPartitioner:
        """Build a range partitioner that splits only keys with more rows than fit in one block."""
        boundaries = _compute_boundaries(self, (key, *order))
        boundary_counts = Counter(
            boundary[key] for boundary in boundaries if key in boundary
        )
        hot_keys = {value for value, count in boundary_counts.items() if count > 1}
        hot_key_boundaries = [
            boundary for boundary in boundaries if boundary.get(key) in hot_keys
        ]
        return BlockPartitioner(
            [key, *order], hot_key_boundaries, sorted(hot_keys), self.row_count
        )


def build_range_blocks(frame: DataFrame, order: Sequence[str]) -> BlockPartitioner:
    """Build a partitioner that splits `frame` into evenly sized ranges of `order`."""
    return BlockSample.of(frame).ranges(order)


def build_hot_key_blocks(
    frame: DataFrame, key: str, order: Sequence[str] = ()
) -> BlockPartitioner:
    """Build a partitioner that splits only keys with more rows than fit in one block."""
    return BlockSample.of(frame).hot_keys(key, order)


def build_tie_aware_blocks(
    frame: DataFrame, time_col: str, id_col: str, key: str | None = None
) -> BlockPartitioner:
    """Build range blocks in which an integer timestamp spanning several blocks gets dedicated ones.

    If `key` is given, only keys with more rows than fit in one block are split.
    """
    order = [time_col, id_col]
    partitioner = (
        build_hot_key_blocks(frame, key, order)
        if key
        else build_range_blocks(frame, order)
    )
    boundaries: list[BlockBoundary] = []
    for (key_value, timestamp), group in groupby(
        partitioner.cuts, lambda b: (b.get(key), b.get(time_col))
    ):
        tied_boundaries = list(group)
        key_prefix = {key: key_value} if key else {}
        # A boundary without an ID sorts immediately after all rows with its timestamp.
        if timestamp is None:
            boundaries += tied_boundaries
        elif len(tied_boundaries) == 1:
            boundaries += [key_prefix | {time_col: timestamp}]
        else:
            boundaries += [
                key_prefix | {time_col: timestamp - 1},
                *tied_boundaries,
                key_prefix | {time_col: timestamp},
            ]
    return replace(partitioner, cuts=boundaries)


def _get_block_limits(frame: DataFrame) -> tuple[int, int, int]:
    """Return the min and max rows per block, and the block count that saturates the cluster."""
    spark = frame.sparkSession
    return (
        int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))),
        int(spark.conf.get(MAX_BLOCK_ROWS_SETTING, str(DEFAULT_MAX_BLOCK_ROWS))),
        BLOCKS_PER_PARTITION * get_shuffle_partitions(spark),
    )


# Cache recent results, since the steps of a job often partition the same DataFrame the same way.
@lru_cache(maxsize=8)
def _draw_sample(frame: DataFrame, limits: tuple[int, int, int]) -> BlockSample:
    min_rows, max_rows, target_blocks = limits
    row_count = frame.count()
    num_blocks = max(
        min(row_count // min_rows, target_blocks), -(-row_count // max_rows)
    )
    if num_blocks < 2:
        return BlockSample(frame, row_count=row_count)
    stride = min(SAMPLES_PER_BLOCK, row_count // num_blocks)
    return BlockSample(
        frame.sample(num_blocks * stride / row_count, seed=0),
        stride,
        num_blocks,
        row_count,
    )


@lru_cache(maxsize=8)
def _compute_boundaries(
    sample: BlockSample, order: tuple[str, ...]
) -> Sequence[BlockBoundary]:
    """Return every `stride`-th row of the sorted sample as a block boundary."""
    if not sample.stride:
        return []
    row_number = F.row_number().over(Window.orderBy(*map(F.asc_nulls_last, order)))
    ranked_df = sample.rows.select(
        row_number.alias("place"), F.struct(*order).alias("cut")
    )
    boundaries = F.sort_array(F.collect_list(F.struct("place", "cut")))["cut"]
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    boundaries_df = ranked_df.filter(F.col("place") % sample.stride == 0)
    return json.loads(boundaries_df.agg(F.to_json(boundaries, json_options)).first()[0])
