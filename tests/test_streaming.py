"""Check that streaming output is independent of micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.event_log import record_events
from tests.support import (
    assert_same_table,
    input_path,
    collect_sorted_rows,
    run_sql,
    settings,
    copy_orders_with_time_type,
)
from tipsight import InputError, Inputs
from tipsight.queries import streams
from tipsight.sources.change_log import ChangeLog
from tipsight.streaming import aggregates, orders, scoring
from tipsight.streaming.runner import TriggerConfig

NUM_CHUNKS = 4
ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

APPEND_STREAMS = {
    orders.join_order_and_tip_streams: (
        ["orders", "tips"],
        streams.STREAM_ORDER_TIP_JOIN_SQL,
    ),
    orders.ingest_deliveries: (["feed"], streams.STREAM_FEED_DEDUP_SQL),
}
UPDATE_STREAMS = {
    aggregates.track_hourly_shares: (["orders"], streams.STREAM_HOURLY_TIP_SHARE_SQL),
    aggregates.track_baskets: (["lines"], streams.STREAM_BASKET_FEATURES_SQL),
    aggregates.track_users: (["orders"], streams.STREAM_USER_TIP_STATE_SQL),
    orders.upsert_deliveries: (["feed"], streams.STREAM_ORDERS_UPSERT_SQL),
}
STREAMED_COLUMNS = [
    (orders.join_order_and_tip_streams, "tips", "tip"),
    (orders.ingest_deliveries, "feed", "user_id"),
    (orders.upsert_deliveries, "feed", "received_at"),
    (aggregates.track_hourly_shares, "orders", "order_date"),
    (aggregates.track_baskets, "lines", "department"),
    (aggregates.track_users, "orders", "user_id"),
    (scoring.score_requests, "template", "row_index"),
]


class IncrementalInputs:
    """Inputs whose named tables arrive in random row order, a few files at a time."""

    def __init__(self, spark, folder, landing_dir: Path, names):
        self._tables = {name: pq.read_table(input_path(folder, name)) for name in names}
        self._inbox = landing_dir
        for name in names:
            (landing_dir / name).mkdir()
        self.locations = {name: str(landing_dir / name) for name in names}
        self.inputs = Inputs(spark, folder, **self.locations)

    def deliver(self, *chunk_ids: int) -> None:
        for seed, (name, table) in enumerate(self._tables.items()):
            shuffled_indices = np.random.default_rng(seed).permutation(table.num_rows)
            for chunk_id in chunk_ids:
                chunk = table.take(shuffled_indices[chunk_id::NUM_CHUNKS])
                pq.write_table(chunk, self._inbox / name / f"{chunk_id}.parquet")


@pytest.mark.parametrize("job", [*APPEND_STREAMS, *UPDATE_STREAMS])
def test_stream_resumes_from_checkpoint(spark, awkward_folder, tmp_path, output, job):
    names, sql = {**APPEND_STREAMS, **UPDATE_STREAMS}[job]
    source = IncrementalInputs(spark, awkward_folder, tmp_path, names)
    for chunk_ids in [(), (0, 1), (2, 3), ()]:
        source.deliver(*chunk_ids)
        result = job(source.inputs, output, ONE_FILE_PER_BATCH).finish().toArrow()
    assert_same_table(result, run_sql(awkward_folder, sql))


@pytest.mark.parametrize("job", UPDATE_STREAMS)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, awkward_folder, tmp_path, output, monkeypatch, job
):
    names, sql = UPDATE_STREAMS[job]
    source = IncrementalInputs(spark, awkward_folder, tmp_path, names)
    source.deliver(0)
    job(source.inputs, output).finish()
    original_append = ChangeLog.append

    def append_then_fail(self, changes):
        original_append(self, changes)
        self.compact()
        raise OSError("power cut")

    source.deliver(1, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(ChangeLog, "append", append_then_fail)
        job(source.inputs, output, ONE_FILE_PER_BATCH).finish()
    result_df = job(source.inputs, output, ONE_FILE_PER_BATCH).finish()
    assert_same_table(result_df.toArrow(), run_sql(awkward_folder, sql))


def test_rejected_deliveries_are_quarantined(spark, awkward_folder, output):
    inputs = Inputs(spark, awkward_folder)
    orders.ingest_deliveries(inputs, output).finish()
    expected = collect_sorted_rows(
        inputs.feed.filter("order_id IS NULL OR user_id IS NULL")
    )
    assert (
        expected
        and collect_sorted_rows(spark.read.parquet(f"{output}/rejected_deliveries"))
        == expected
    )


def test_accepts_streaming_dataframe_as_input(spark, awkward_folder, tmp_path, output):
    feed_df = Inputs(spark, awkward_folder).feed
    feed_df.write.orc(str(tmp_path / "feed"))
    stream_df = spark.readStream.schema(feed_df.schema).orc(str(tmp_path / "feed"))
    result_df = orders.ingest_deliveries(Inputs(spark, feed=stream_df), output).finish()
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_folder, streams.STREAM_FEED_DEDUP_SQL)
    )


def test_scoring_stream_reuses_model_after_restart(
    spark, awkward_folder, small_folder, tmp_path, output
):
    source = IncrementalInputs(spark, awkward_folder, tmp_path, ["template"])
    source.deliver(0, 1)
    scoring.score_requests(source.inputs, output, ONE_FILE_PER_BATCH).finish()
    source.deliver(2, 3)
    other_training_inputs = Inputs(spark, small_folder, **source.locations)
    predictions_df = scoring.score_requests(
        other_training_inputs, output, ONE_FILE_PER_BATCH
    ).finish()
    expected_df = streams.stream_tip_scoring(spark, awkward_folder)
    assert_same_table(predictions_df.toArrow(), expected_df.toArrow())


@pytest.mark.parametrize(
    "job, name",
    [
        (aggregates.track_hourly_shares, "orders"),
        (aggregates.track_users, "orders"),
        (scoring.score_requests, "template"),
        (orders.upsert_deliveries, "feed"),
    ],
)
def test_small_batch_does_not_shuffle_stored_tables(
    spark, medium_folder, tmp_path, output, no_broadcasts, job, name
):
    source_table = pq.read_table(input_path(medium_folder, name))
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    inputs = Inputs(spark, medium_folder, **{name: str(landing_dir)})
    pq.write_table(source_table[5:], landing_dir / "most.parquet")
    job(inputs, output).finish()
    pq.write_table(source_table[:5], landing_dir / "few.parquet")
    with record_events(spark) as run:
        stream = job(inputs, output)
        stream.queries[0].awaitTermination()
    assert 0 < run.shuffled_rows < 150 and stream.read().count() > 1000


@pytest.mark.parametrize("job, name, column", STREAMED_COLUMNS)
def test_invalid_files_are_rejected_before_writing_output(
    spark, awkward_folder, tmp_path, output, job, name, column
):
    source = IncrementalInputs(spark, awkward_folder, tmp_path, [name])
    source.deliver(0, 2)
    valid_table = pq.read_table(input_path(awkward_folder, name))
    pq.write_table(valid_table.drop_columns(column), tmp_path / name / "1.parquet")
    with pytest.raises(InputError, match=f"1.parquet: {column}"):
        job(source.inputs, output)
    for filename, expected_error in [
        ("export.csv", "is CSV"),
        ("export.txt", "not a Parquet file"),
    ]:
        (tmp_path / filename).write_text(",".join(valid_table.column_names))
        with pytest.raises(InputError, match=expected_error):
            job(
                Inputs(spark, awkward_folder, **{name: str(tmp_path / filename)}),
                output,
            )
    assert not Path(output).exists()


@pytest.mark.parametrize(
    "job, name, column",
    [
        (aggregates.track_hourly_shares, "orders", "order_date"),
        (aggregates.track_baskets, "lines", "department"),
    ],
)
def test_running_stream_fails_on_file_with_missing_column(
    spark, awkward_folder, tmp_path, output, job, name, column
):
    source = IncrementalInputs(spark, awkward_folder, tmp_path, [name])
    stream = job(source.inputs, output, TriggerConfig("1 second"))
    late_file = tmp_path / "late.parquet"
    pq.write_table(
        pq.read_table(input_path(awkward_folder, name)).drop_columns(column), late_file
    )
    late_file.rename(tmp_path / name / late_file.name)
    try:
        with pytest.raises(Exception, match=f"Missing columns in a file .*: {column}"):
            stream.queries[0].awaitTermination(60)
    finally:
        stream.stop()
    assert stream.read().isEmpty()


def test_stream_reads_nanosecond_timestamps(spark, awkward_folder, tmp_path, output):
    orders_path = copy_orders_with_time_type(
        awkward_folder, tmp_path, pa.timestamp("ns", "UTC")
    )
    result_df = aggregates.track_users(
        Inputs(spark, awkward_folder, orders=orders_path), output
    ).finish()
    assert_same_table(
        result_df.toArrow(), run_sql(awkward_folder, streams.STREAM_USER_TIP_STATE_SQL)
    )


def test_stream_uses_configured_state_store_provider(spark, awkward_folder, output):
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        stream = orders.join_order_and_tip_streams(
            Inputs(spark, awkward_folder), output
        )
    expected = run_sql(awkward_folder, streams.STREAM_ORDER_TIP_JOIN_SQL)
    assert_same_table(stream.finish().toArrow(), expected)
    assert (
        "rocksdbGetCount"
        not in stream.queries[0].lastProgress.stateOperators[0].customMetrics
    )


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, awkward_folder, output
):
    stream = aggregates.track_baskets(
        Inputs(spark, awkward_folder), output, TriggerConfig("1 second")
    )
    try:
        (query,) = stream.queries
        query.processAllAvailable()
        assert query.isActive
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
        expected = run_sql(awkward_folder, streams.STREAM_BASKET_FEATURES_SQL)
        assert_same_table(stream.read().toArrow(), expected)
    finally:
        stream.stop()
    assert not query.isActive
