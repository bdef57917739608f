"""Helpers for starting streaming queries that write to tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tipsight.sources.change_log import BATCH_COLUMN, ChangeLog, make_latest_batch_merge
from tipsight.sources.storage import SharedPath, child

_STATE_STORE_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
# State never expires, so keep it on disk in RocksDB, not on the heap, unless a provider is set.
_STATE_STORE_DEFAULTS = {
    _STATE_STORE_PROVIDER_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # With version 3, a join opens one state store per partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    With an `interval` such as "1 minute", the query runs until stopped. Otherwise it processes the
    available files and terminates. `files_per_batch` limits the number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


@dataclass(frozen=True)
class RunningStream:
    """A handle to started queries, with `read` returning their output table's current contents."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the queries to terminate and return the output table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def append_to_table(
    stream_df: DataFrame, output: str, table: str, trigger_config: TriggerConfig
) -> RunningStream:
    """Append a stream to a Parquet table with exactly-once semantics."""
    location = child(output, table)
    writer = stream_df.writeStream.format("parquet").option("path", location)
    query = _start(stream_df.sparkSession, writer, output, table, trigger_config)
    reader = stream_df.sparkSession.read.schema(stream_df.schema)
    return RunningStream([query], lambda: reader.parquet(location))


def append_per_batch(
    stream_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    output: str,
    table: str,
    trigger_config: TriggerConfig,
) -> RunningStream:
    """Apply `transform` to each micro-batch and append the result to a Parquet table exactly once.

    Each batch is written to a hidden staging directory, then renamed to its partition path.
    Batches whose partition already exists are skipped.
    """
    table_path = SharedPath(stream_df.sparkSession, output) / table
    table_path.make_folder()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_path = table_path / f"{BATCH_COLUMN}={batch_id}"
        staging_path = table_path / f"_{uuid.uuid4().hex}"
        if not partition_path.exists():
            transform(batch_df).write.parquet(staging_path.uri)
            staging_path.rename(partition_path)

    query = for_each_batch(stream_df, append_batch, output, table, trigger_config)
    reader = stream_df.sparkSession.read.schema(schema)
    return RunningStream(
        [query], lambda: reader.parquet(table_path.uri).drop(BATCH_COLUMN)
    )


def upsert_into_table(
    aggregate_df: DataFrame, output: str, table: str, trigger_config: TriggerConfig
) -> RunningStream:
    """Upsert a streaming aggregate keyed by its first column, writing only changed keys."""
    schema = f"{aggregate_df.schema.toDDL()}, {BATCH_COLUMN} bigint"
    merge = make_latest_batch_merge(aggregate_df.columns[:1])
    change_log = ChangeLog(
        aggregate_df.sparkSession, child(output, table), schema, merge
    )

    def append_changes(updates_df: DataFrame, batch_id: int) -> None:
        change_log.append(updates_df.withColumn(BATCH_COLUMN, F.lit(batch_id)))

    query = for_each_batch(aggregate_df, append_changes, output, table, trigger_config)
    return RunningStream([query], lambda: change_log.read().drop(BATCH_COLUMN))


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    table: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start(stream_df.sparkSession, writer, output, table, trigger_config)


def _start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    table: str,
    trigger_config: TriggerConfig,
) -> StreamingQuery:
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    checkpoint = child(output, f"checkpoints/{table}")
    # A query copies the session config at startup, so the defaults can be unset afterwards.
    defaults = (
        _STATE_STORE_DEFAULTS
        if spark.conf.get(_STATE_STORE_PROVIDER_SETTING, None) is None
        else {}
    )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        return (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", checkpoint)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
