"""Helpers for reshaping and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(column).alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator column for `select` that explodes each row into one row per record."""
    return F.inline(F.array(*(F.struct(*alias_columns(record)) for record in records)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from literals without using Python workers."""
    records = [
        {
            name: F.lit(value).cast(dtype)
            for (name, dtype), value in zip(schema.items(), row)
        }
        for row in rows
    ]
    if not records:
        return create_literal_df(spark, [[None] * len(schema)], schema).limit(0)
    return spark.range(1, numPartitions=1).select(explode_records(records))
