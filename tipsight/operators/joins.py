"""Join strategies that are robust to table size and data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.operators.blocks import BlockPartitioner, build_hot_key_blocks
from tipsight.session import BROADCAST_BYTES
from tipsight.sources.storage import materialize

_PUSHED_RANGES = 32
_ENTRY = "_entry"


def sort_merge_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the number of orders.

    ID columns compress so well that file-size estimates can make Spark broadcast millions of rows.
    A sort-merge join needs no size estimate and can spill to disk.
    """
    return left.join(right.hint("merge"), on, how)


def join_many_to_one(
    many: DataFrame,
    one: DataFrame,
    key: str,
    how: str = "inner",
    blocks: BlockPartitioner | None = None,
) -> DataFrame:
    """Inner or left join `many` to a large table with one row per key, handling skew in `many`.

    Hot keys use a broadcast join to avoid a shuffle. The broadcast side stays small: one row per
    hot key, and no more hot keys than blocks. `blocks` is computed from `many` if not provided.
    """
    blocks = blocks or build_hot_key_blocks(many, key)
    right_df = blocks.spread(one, key)
    if not blocks.hot_keys:
        return sort_merge_join(blocks.spread(many, key), right_df, key, how)
    is_hot_key = blocks.is_cut()
    hot_joined_df = many.filter(is_hot_key).join(
        F.broadcast(one.filter(is_hot_key)), key, how
    )
    non_hot_df = many.filter(~is_hot_key | F.col(key).isNull())
    return sort_merge_join(
        blocks.spread(non_hot_df, key), right_df, key, how
    ).unionByName(hot_joined_df)


def join_with_dictionary_encoding(
    many: DataFrame,
    one: DataFrame,
    key: str,
    description: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run `join_many_to_one` on rows with wide, repeated `description` columns, as in a catalogue.

    If the distinct descriptions are small enough to broadcast, they are dictionary-encoded so that
    only their IDs are shuffled.
    """
    distinct_df = many.select(*description).distinct()
    dictionary_df = materialize(
        distinct_df.withColumn(_ENTRY, F.monotonically_increasing_id())
    )
    if not _fits_broadcast(dictionary_df):
        return join_many_to_one(many, one, key, how)
    encoded_df = look_up(many, F.broadcast(dictionary_df), description).drop(
        *description
    )
    joined_df = join_many_to_one(
        encoded_df, one, key, how, build_hot_key_blocks(many, key)
    )
    output_cols = dict.fromkeys([key, *many.columns, *one.columns])
    return joined_df.join(F.broadcast(dictionary_df), _ENTRY).select(*output_cols)


def look_up(rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left join `rows` to a lookup table using null-safe equality on the join keys."""
    key_aliases = {name: f"_known_{name}" for name in on}
    join_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, "left"
    ).drop(*key_aliases.values())


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Measure a lookup table and add a broadcast hint if it fits, to avoid shuffling hot keys.

    Larger tables use a regular join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup_df) if _fits_broadcast(lookup_df) else lookup_df


def _fits_broadcast(lookup_df: DataFrame) -> bool:
    column_bytes = (
        (
            F.coalesce(F.octet_length(name), F.lit(0)) + 16
            if dtype == "string"
            else F.lit(8)
        )
        for name, dtype in lookup_df.dtypes
    )
    return (
        lookup_df.agg(F.sum(reduce(add, column_bytes))).first()[0] or 0
    ) <= BROADCAST_BYTES


@dataclass(frozen=True)
class KeySet:
    """The distinct keys of a batch, used to filter stored tables without shuffling them.

    The keys are broadcast if their measured size allows. A few range predicates covering the keys
    are pushed down to the scan, so it can skip row groups outside those ranges.
    """

    keys: DataFrame
    in_range: Column

    @classmethod
    def of(cls, batch_df: DataFrame, key: str) -> KeySet:
        keys_df = batch_df.select(key).dropna().distinct()
        if keys_df.dtypes[0][1] not in ("int", "bigint"):
            return cls(broadcast_if_small(keys_df), F.lit(True))
        key_count, min_key, max_key = keys_df.agg(
            F.count("*"), F.min(key), F.max(key)
        ).first()
        if not key_count:
            return cls(keys_df.limit(0), F.lit(False))
        bucket = F.floor(F.col(key) / ((max_key - min_key) // _PUSHED_RANGES + 1))
        ranges = (
            batch_df.dropna(subset=key)
            .groupBy(bucket)
            .agg(F.min(key), F.max(key))
            .collect()
        )
        in_range = reduce(
            or_, (F.col(key).between(low, high) for _, low, high in ranges)
        )
        return cls(
            F.broadcast(keys_df) if 8 * key_count <= BROADCAST_BYTES else keys_df,
            in_range,
        )

    def rows_in(self, table: DataFrame) -> DataFrame:
        return table.filter(self.in_range).join(
            self.keys, self.keys.columns, "left_semi"
        )

    def other_rows_in(self, table: DataFrame) -> DataFrame:
        return table.join(self.keys, self.keys.columns, "left_anti")
