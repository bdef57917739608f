"""Physical plan checks for queries that process the full orders or order lines table."""

from __future__ import annotations

import re

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, settings
from tipsight import Inputs
from tipsight.operators.labels import labelled_orders, expand_orders_by_category
from tipsight.queries import all_queries

QUERIES = all_queries()


@pytest.fixture
def plan_of(spark, awkward_folder):
    """Yield a plan lookup with AQE and auto-broadcast off, mimicking initial plans at scale."""
    plan_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, {**plan_conf, "spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: get_physical_plan(QUERIES[name](spark, awkward_folder))


def find_shuffles(plan):
    return re.findall(r"- Exchange (\w+)", plan)


def find_scanned_line_columns(plan):
    scans = re.findall(r"order_lines\.parquet.*ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", scan)) for scan in scans]


def test_tip_lags_use_single_window_without_hot_keys(plan_of):
    plan = plan_of("tip_lags")
    assert (len(find_shuffles(plan)), plan.count("Window ["), plan.count("Union")) == (
        3,
        1,
        0,
    )


def test_tip_lags_rescan_only_hot_key_orders(plan_of, tiny_blocks):
    plan = plan_of("tip_lags")
    assert "EqualTo(user_id,2)" in plan
    assert plan.count("order_tips.parquet") == 1


@pytest.mark.parametrize(
    "name",
    [
        "tip_lags",
        "order_gap_hours",
        "order_category_tip_rates",
        "user_product_tip_probability",
        "prior_order_tip_rates",
        "department_autocorrelation",
        "busy_period_orders",
    ],
)
def test_plan_has_no_single_partition_shuffle(plan_of, tiny_blocks, name):
    assert "SinglePartition" not in find_shuffles(plan_of(name))


@pytest.mark.parametrize(
    "name, columns",
    [
        ("order_basket_features", {"order_id", "department", "aisle"}),
        ("prior_order_tip_rates", {"order_id", "department", "aisle"}),
        ("product_trend_simple", {"order_id", "product_id"}),
        ("aisle_seasonal_decomposition", {"order_id", "aisle_id"}),
        ("department_autocorrelation", {"order_id", "department_id"}),
        ("trend_curve_comparison", {"order_id", "department_id"}),
    ],
)
def test_order_lines_are_scanned_once_with_column_pruning(
    plan_of, tiny_blocks, name, columns
):
    assert find_scanned_line_columns(plan_of(name)) == [columns]


@pytest.mark.parametrize(
    "name", ["order_calendar_features", "order_text_coercion", "busy_period_orders"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert find_shuffles(plan_of(name)) == []


def test_inputs_bucketed_by_order_id_join_without_shuffle(spark, awkward_folder):
    def join_orders_to_aisles(inputs):
        return expand_orders_by_category(
            labelled_orders(inputs.orders, inputs.tips), inputs.lines, "aisle_id"
        )

    file_inputs = Inputs(spark, awkward_folder)
    bucketed_tables = {}
    for name in ("orders", "lines", "tips"):
        getattr(file_inputs, name).write.bucketBy(4, "order_id").saveAsTable(
            f"bucketed_{name}"
        )
        bucketed_tables[name] = spark.table(f"bucketed_{name}")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_orders_to_aisles(Inputs(spark, **bucketed_tables))
        assert find_shuffles(get_physical_plan(joined_df)) == []
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            join_orders_to_aisles(file_inputs)
        )


@pytest.mark.parametrize("name", ["order_gap_hours", "tip_lags", "history_roc_auc"])
def test_result_is_recomputable_after_executor_loss(
    spark, awkward_folder, tiny_blocks, name
):
    result_df = QUERIES[name](spark, awkward_folder)
    expected = collect_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_rows(result_df) == expected
