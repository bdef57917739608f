"""SparkSession setup for scripts and the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Maximum number of bytes this library broadcasts per table.
BROADCAST_BYTES = 64 << 20

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if this adds a shuffle in the next stage.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs exceed the default codegen cache of 100 classes, which would cause recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Random forest training shuffles node statistics as objects, and Java serialisation is slow.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "512m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit.

    The default settings do not affect results, so any other session can be used instead.
    """
    builder = SparkSession.builder.appName("tipsight")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, used as a proxy for cluster size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def suppress_unpartitioned_window_warnings(spark: SparkSession) -> None:
    """Suppress Spark's warnings about unpartitioned windows.

    This library uses them only on aggregates whose size is bounded by the date range or a constant.
    """
    configurator = spark._jvm.org.apache.logging.log4j.core.config.Configurator
    configurator.setLevel("org.apache.spark.sql.execution.window.WindowExec", "ERROR")
