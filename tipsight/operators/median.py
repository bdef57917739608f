"""Exact median for datasets too large to fit in a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipsight.functions.numeric import clip

# Histogram buckets per natural-log unit in the first pass: at most 45,000 over the bigint range.
_LOG_RESOLUTION = 1024
MAX_BUCKETS = 65_536


def exact_median(
    df: DataFrame, column: str, max_buckets: int = MAX_BUCKETS
) -> DataFrame:
    """Return one row with `n_values` and `median` for a non-negative bigint column, ignoring nulls.

    `df` must be materialized. The built-in `median` collects every distinct value in one buffer.
    This function instead uses histograms to narrow the range containing the median until its
    values are few enough to count individually. Clipping to that range preserves the median.
    """
    value = F.col("value")
    values = df.select(F.col(column).alias("value")).dropna()
    median_range = _find_median_buckets(
        values, F.floor(F.log1p(value) * _LOG_RESOLUTION)
    ).first()
    while median_range.n_values:
        values = values.select(
            clip(value, median_range.low, median_range.high).alias("value")
        )
        if median_range.n_candidates <= max_buckets:
            break
        width = (median_range.high - median_range.low) // max_buckets + 1
        bucket = F.call_function("div", value - median_range.low, F.lit(width))
        median_range = _find_median_buckets(values, bucket).first()
    median = (F.col("low") / 2 + F.col("high") / 2).alias("median")
    return _find_median_buckets(values, value).select("n_values", median)


def _find_median_buckets(values: DataFrame, bucket: Column) -> DataFrame:
    """Return one row with a range containing the median and an upper bound on its cardinality."""
    histogram = values.groupBy(bucket).agg(
        F.count("*").alias("size"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    cumulative = histogram.withColumns(
        {
            "through": F.sum("size").over(Window.orderBy("least")),
            "total": F.sum("size").over(Window.partitionBy()),
        }
    )
    # Middle values that span two buckets must be the max of the first and the min of the second.
    bounds = F.min("most"), F.max("least")
    max_distinct = F.least(F.sum("size"), F.max("most") - F.min("least") + 1)
    return cumulative.filter(
        "2 * through >= total AND 2 * (through - size) <= total"
    ).agg(
        F.coalesce(F.max("total"), F.lit(0)).alias("n_values"),
        F.least(*bounds).alias("low"),
        F.greatest(*bounds).alias("high"),
        F.when(F.count("*") == 1, max_distinct).otherwise(2).alias("n_candidates"),
    )
