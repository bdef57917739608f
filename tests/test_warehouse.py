from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.event_log import record_events
from tests.support import collect_sorted_rows
from tipsight import CheckFailed, Inputs
from tipsight.operators.normalise import TABLES
from tipsight.plans import order_updates, warehouse
from tipsight.sources.warehouse import Warehouse

NOON = datetime(2024, 1, 1, 12)
ORDERS = [(1, 70, NOON), (2, 70, None), (3, 80, NOON)]
LINES = [
    (1, 10, 1, "milk", 5, "dairy", 9, "chilled"),
    (2, 11, 1, "ale", 6, "beer", None, None),
]
EXPECTED_ROW_COUNTS = {
    "user": 2,
    "orders": 3,
    "department": 1,
    "aisle": 2,
    "product": 2,
    "invoice": 2,
}


@pytest.fixture
def inputs(make_inputs):
    return make_inputs(orders=ORDERS, lines=LINES, tips=[(1, True)])


def get_loaded_tables(summary_df):
    assert (
        dict(collect_sorted_rows(summary_df, "table_name", "row_count"))
        == EXPECTED_ROW_COUNTS
    )
    return {row.table_name for row in summary_df.collect() if row.loaded}


def reset_catalog(spark, output):
    """Drop the tables but keep their files, simulating a new session with an in-memory catalog."""
    database = warehouse.open_warehouse(spark, output).database
    for table in TABLES:
        spark.sql(f"DROP TABLE {database}.`{table.name}`")


def test_rebuild_writes_columns_by_name_and_stores_keys(spark, inputs, tmp_path):
    output = str(tmp_path / "it's a folder")
    warehouse.rebuild_warehouse(inputs, output, database="named_by_test")
    assert collect_sorted_rows(spark.table("named_by_test.orders")) == [
        (1, NOON, 1, 70),
        (2, None, None, 70),
        (3, NOON, None, 80),
    ]
    db = warehouse.open_warehouse(spark, output, "named_by_test")
    assert tuple(db.definition(table.name) for table in TABLES) == TABLES
    assert list(Path(output, "warehouse", "orders").glob("*.parquet"))


@pytest.mark.parametrize("new_session", [False, True])
def test_rebuild_overwrites_existing_data(
    spark, inputs, awkward_folder, output, new_session
):
    warehouse.rebuild_warehouse(Inputs(spark, awkward_folder), output)
    if new_session:
        reset_catalog(spark, output)
    assert (
        dict(
            collect_sorted_rows(
                warehouse.rebuild_warehouse(inputs, output), "table_name", "row_count"
            )
        )
        == EXPECTED_ROW_COUNTS
    )


def test_strict_key_check_fails_before_dropping_tables(
    inputs, make_inputs, output, job_log
):
    warehouse.rebuild_warehouse(inputs, output, strict_keys=True)
    duplicate_inputs = make_inputs(orders=ORDERS[:1], lines=LINES * 2)
    with pytest.raises(
        CheckFailed, match="table_name=invoice, row_count=4, duplicate_keys=2"
    ):
        warehouse.rebuild_warehouse(duplicate_inputs, output, strict_keys=True)
    assert get_loaded_tables(warehouse.resume_load(inputs, output)) == set()

    warehouse.rebuild_warehouse(duplicate_inputs, output)
    assert "Duplicate primary keys: table_name=invoice" in job_log.text


@pytest.mark.parametrize("new_session", [False, True])
def test_resume_reloads_partially_written_table(
    spark, inputs, output, monkeypatch, new_session
):
    original_append = Warehouse.append

    def failing_append(self, name, rows):
        original_append(self, name, rows.limit(1) if name == "orders" else rows)
        if name == "orders":
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Warehouse, "append", failing_append)
        warehouse.resume_load(inputs, output)
    if new_session:
        reset_catalog(spark, output)
    invoice_files_before = sorted(Path(output, "warehouse", "invoice").iterdir())

    assert get_loaded_tables(warehouse.resume_load(inputs, output)) == {"orders"}
    assert get_loaded_tables(warehouse.resume_load(inputs, output)) == set()
    assert (
        sorted(Path(output, "warehouse", "invoice").iterdir()) == invoice_files_before
    )


def test_resume_skips_externally_populated_table(spark, inputs, output):
    db = warehouse.open_warehouse(spark, output)
    db.create_missing(TABLES[:2])
    db.append("user", spark.range(2).toDF("user_id"))
    assert get_loaded_tables(warehouse.resume_load(inputs, output)) == set(
        EXPECTED_ROW_COUNTS
    ) - {"user"}
    assert collect_sorted_rows(db.table("user")) == [(0,), (1,)]


def test_deduplicated_load_declares_no_invoice_primary_key(
    spark, inputs, output, job_log
):
    warehouse.load_deduplicated(inputs, output)
    assert (
        warehouse.open_warehouse(spark, output).definition("invoice").primary_key == ()
    )
    assert "'order_id': 'orders', 'product_id': 'product'" in job_log.text


@pytest.mark.parametrize(
    "update", [order_updates.append_orders, order_updates.upsert_orders]
)
def test_applying_feed_is_idempotent(spark, awkward_folder, output, job_log, update):
    feed_df = Inputs(spark, awkward_folder).feed
    feed_with_nulls_df = feed_df.withColumn(
        "user_id", F.when(feed_df.delivery_id % 5 > 0, feed_df.user_id)
    )
    inputs = Inputs(spark, awkward_folder, feed=feed_with_nulls_df)
    first_run_df = update(inputs, output)
    second_run_df = update(inputs, output)
    assert collect_sorted_rows(first_run_df.drop("outcome")) == collect_sorted_rows(
        second_run_df.drop("outcome")
    )
    assert ("inserted",) in collect_sorted_rows(first_run_df, "outcome")
    assert set(collect_sorted_rows(second_run_df, "outcome")) == {("unchanged",)}
    rejected_df = inputs.feed.filter("order_id IS NULL OR user_id IS NULL")
    assert f"missing order or user id: {rejected_df.count()} " in job_log.text
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{output}/{order_updates.REJECTED_TABLE}")
    )
    assert len(stored_rows) > 20 and stored_rows == collect_sorted_rows(
        rejected_df.distinct()
    )


@pytest.mark.parametrize(
    "update", [order_updates.append_orders, order_updates.upsert_orders]
)
def test_small_feed_does_not_shuffle_stored_orders(
    spark, medium_folder, make_inputs, output, no_broadcasts, update
):
    feed_df = make_inputs(
        feed=[(1, NOON, 5, 70, NOON, True), (2, NOON, None, 70, None, None)]
    ).feed
    inputs = Inputs(spark, medium_folder, feed=feed_df)
    order_updates.OrderStore.open(inputs, output)
    with record_events(spark) as metrics:
        assert update(inputs, output).toArrow().num_rows > 20_000
    assert metrics.shuffled_rows < 100
