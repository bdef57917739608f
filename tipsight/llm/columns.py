"""Column expressions and small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipsight.operators.frames import alias_columns
from tipsight.operators.joins import broadcast_if_small

# Spark's regular expressions treat only the space character and ASCII codes 9-13 as whitespace.
WORD_PATTERN = r"\S+"

# A full Bloom filter is 16 MB of longs, with a false positive rate of about 5% at ten million keys.
BLOOM_FILTER_SLOTS = 1 << 20


def text_or_empty(col_name: str) -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def utf8_bytes(col_name: str) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return text_or_empty(col_name).cast("binary")


def word_count(col_name: str) -> Column:
    return F.regexp_count(text_or_empty(col_name), F.lit(WORD_PATTERN)).cast("long")


def uniform_hash(*values: Any) -> Column:
    """A repeatable uniform number strictly between 0 and 1, made from columns and constants."""
    bits = F.shiftrightunsigned(F.xxhash64(*map(F.lit, values)), 12)
    return (bits + 0.5) / float(1 << 52)


def row_hash(df: DataFrame, *salt: Any) -> Column:
    """Return a 64-bit hash of all values in a row, including which of them are null."""
    hash_inputs = [F.lit(value) for value in salt]
    for name, dtype in df.dtypes:
        column = F.col(f"`{name.replace('`', '``')}`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [column.isNull(), column if is_hashable else F.to_json(column)]
    return F.xxhash64(*hash_inputs)


def make_struct(**fields: Any) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*alias_columns(fields))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` uses it, even inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as top-level columns.

    The struct passes through a generator, so Spark cannot inline and re-evaluate it in each
    downstream projection or filter.
    """
    struct_col = unused_column_name(df, "fields")
    struct_df = df.withColumn(struct_col, F.explode_outer(F.array(struct)))
    fields = struct_df.schema[struct_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def filter_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows that `filter_fn` selects based on `input_cols`, with their original columns."""
    row_col = unused_column_name(df, "row")
    return filter_fn(df.select(*input_cols, F.struct("*").alias(row_col))).select(
        f"{row_col}.*"
    )


def look_up(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join a materialized lookup table, adding the matching row as the struct `output_col`.

    `join_key` is compared null-safely with the table's first column, and the struct is null for
    unmatched rows. The table is measured and broadcast if it is small enough; otherwise adaptive
    query execution handles skewed keys.
    """
    struct_df = broadcast_if_small(lookup_df).select(F.struct("*").alias(output_col))
    return df.join(
        struct_df, join_key.eqNullSafe(F.col(output_col)[lookup_df.columns[0]]), "left"
    )


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, key_col: str, num_slots: int = BLOOM_FILTER_SLOTS
) -> DataFrame:
    """Keep all rows whose `key_col` is in `keys_df`, plus false positives, without shuffling `df`.

    This is a blocked Bloom filter: each key sets three bits in one of `num_slots` 64-bit masks, so
    the broadcast has at most `num_slots` rows. False positives increase with the number of keys
    and must be removed by an exact join. The key must have the same type in both DataFrames.
    """
    key_hash = F.xxhash64(key_col)
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (46, 52, 58)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    key_slot = F.pmod(key_hash, F.lit(num_slots))
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), bits)

    slot_col = unused_column_name(df, "slot")
    mask_col = unused_column_name(df, "mask")
    masks_df = keys_df.groupBy(key_slot.alias(slot_col)).agg(
        F.bit_or(key_mask).alias(mask_col)
    )
    might_contain = (key_slot == F.col(slot_col)) & (
        F.col(mask_col).bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(masks_df), might_contain, "left_semi")
