"""Check that block-partitioned operators match plain windows and spread hot keys across tasks."""

from __future__ import annotations

import random
import statistics

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import get_physical_plan, collect_sorted_rows, settings
from tipsight.operators import sequences
from tipsight.operators.blocks import (
    BLOCK_ID,
    MAX_BLOCK_ROWS_SETTING,
    BlockPartitioner,
    BlockSample,
    build_hot_key_blocks,
    build_range_blocks,
    build_tie_aware_blocks,
)
from tipsight.operators.joins import KeySet, broadcast_if_small, join_many_to_one
from tipsight.operators.median import exact_median

ORDER = ["moment", "id"]
LAYOUTS = {
    "whole": lambda df: BlockPartitioner(),
    "ranges": lambda df: build_range_blocks(df, ORDER),
    "hot keys": lambda df: build_hot_key_blocks(df, "key", ORDER),
}


def reference_window():
    return Window.partitionBy("key").orderBy(F.asc_nulls_last("moment"), "id")


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    records = [
        (
            rng.choice(["hot"] * 8 + ["warm"] * 3 + [f"rare {rng.randrange(9)}", None]),
            rng.choice([None, 50, 50, rng.randrange(100), rng.randrange(100)]),
            row_id,
            rng.choice([None, 0, 1, 5]),
        )
        for row_id in range(500)
    ]
    return spark.createDataFrame(
        records, "key string, moment bigint, id int, value int"
    ).cache()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_lags_match_window_when_offset_exceeds_block_size(rows, tiny_blocks, layout):
    lag_cols = [f"lag_{lag}" for lag in range(1, 41)]
    result_df = sequences.with_lags(
        rows, "value", lag_cols, keys=["key"], order=ORDER, blocks=LAYOUTS[layout](rows)
    )
    expected_df = rows.select(
        "*", *(F.lag("value", k).over(reference_window()) for k in range(1, 41))
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_running_totals_match_window(rows, tiny_blocks, layout):
    result_df = sequences.with_running_totals(
        rows,
        {"total": F.col("value")},
        keys=["key"],
        order=ORDER,
        blocks=LAYOUTS[layout](rows),
    )
    prior_window = reference_window().rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*", F.coalesce(F.sum("value").over(prior_window), F.lit(0))
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("partitions", ["1", "3", "40"])
def test_strictly_prior_totals_exclude_ties_across_blocks(
    spark, rows, tiny_blocks, partitions
):
    timestamped_df = rows.dropna(subset="moment")
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        blocks = build_tie_aware_blocks(rows, *ORDER)
    result_df = sequences.with_strictly_prior_totals(
        timestamped_df,
        {"total": F.col("value")},
        keys=["key"],
        moment="moment",
        blocks=blocks,
    )
    prior_window = (
        Window.partitionBy("key")
        .orderBy("moment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected_df = timestamped_df.select(
        "*", F.coalesce(F.sum("value").over(prior_window), F.lit(0))
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(600_000).withColumns({"key": key, "moment": F.lit(0)})
    blocks = build_hot_key_blocks(skewed_df, "key", ORDER)
    max_block_size = (
        blocks.assign(skewed_df)
        .groupBy("key", BLOCK_ID)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert blocks.hot_keys == [-1]
    assert max_block_size < 2 * 600_000 / 32


def test_key_with_few_parent_rows_but_many_child_rows_is_split(spark):
    orders_df = spark.range(100_000).withColumn("key", F.floor(F.col("id") / 100))
    is_hot_key_line = F.col("id") % 3 == 0
    parent_id = F.when(is_hot_key_line, F.col("id") % 100).otherwise(
        F.col("id") % 100_000
    )
    lines_df = spark.range(600_000).select(parent_id.alias("id"))
    assert not build_hot_key_blocks(orders_df, "key", ["id"]).cuts

    blocks = (
        BlockSample.of(lines_df).of_parents(orders_df, "id").hot_keys("key", ["id"])
    )
    block_sizes_df = (
        lines_df.join(blocks.assign(orders_df), "id").groupBy("key", BLOCK_ID).count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < 2 * 600_000 / 32


def test_block_count_scales_with_row_count_without_limit(spark, tiny_blocks):
    df = spark.range(200_000)
    with settings(spark, {MAX_BLOCK_ROWS_SETTING: "8"}):
        blocks = build_range_blocks(df, ["id"])
    block_ids = [block_id for _, block_id in collect_sorted_rows(blocks.assign(df))]
    assert len(blocks.cuts) == pytest.approx(25_000, rel=0.01)
    assert block_ids == sorted(block_ids)
    assert set(block_ids) == set(range(len(blocks.cuts) + 1))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_join_keys_use_broadcast_join(spark, rows, tiny_blocks, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("rare 1", 2), ("unused", 3)], "key string, n int"
    )
    joined_df = join_many_to_one(rows, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        rows.join(lookup_df, "key", how)
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


@pytest.mark.parametrize("width, is_broadcast", [(1, True), (100_000, False)])
def test_lookup_is_broadcast_only_if_small(spark, width, is_broadcast):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lookup_df = spark.range(1000).withColumn(
            "name", F.repeat(F.col("id").cast("string"), width)
        )
        joined_df = spark.range(10).join(broadcast_if_small(lookup_df), "id")
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_key_set_pushes_down_tight_range_filters_despite_outliers(spark, output):
    spark.range(-100, 1000).write.parquet(output)
    ids = [-(2**63), -7, 5, 5, 6, None, 2**63 - 1]
    key_set = KeySet.of(spark.createDataFrame([(i,) for i in ids], "id long"), "id")
    matched_df = key_set.rows_in(spark.read.parquet(output))
    assert collect_sorted_rows(matched_df) == [(-7,), (5,), (6,)]
    assert "And(GreaterThanOrEqual(id,5),LessThanOrEqual(id,6))" in get_physical_plan(
        matched_df
    )
    assert key_set.other_rows_in(spark.read.parquet(output)).count() == 1097


CLUSTERED_INTEGERS = st.integers(0, 40).map(lambda step: 10**12 + 977 * step)


@examples(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.one_of(
            st.none(), st.integers(0, 10**15), CLUSTERED_INTEGERS, CLUSTERED_INTEGERS
        ),
        max_size=60,
    )
)
def test_exact_median(spark, values):
    df = spark.createDataFrame([(value,) for value in values], "gap bigint")
    non_null_values = [value for value in values if value is not None]
    expected = (
        len(non_null_values),
        statistics.median(non_null_values) if non_null_values else None,
    )
    assert collect_sorted_rows(exact_median(df, "gap", max_buckets=3)) == [expected]


@pytest.mark.parametrize("count", [20_000, 20_001])
def test_exact_median_converges_on_densely_clustered_values(spark, count):
    df = spark.range(count).select((10**13 + F.col("id") * F.col("id")).alias("gap"))
    expected = statistics.median(10**13 + n * n for n in range(count))
    assert collect_sorted_rows(exact_median(df, "gap", max_buckets=16)) == [
        (count, expected)
    ]
