"""Capture executed plans and shuffle metrics for a block of code using a temporary Spark event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class Run:
    """The final physical plan of each action and the total shuffle records written by all tasks."""

    plans: dict[int, dict] = field(default_factory=dict)
    shuffled_rows: int = 0

    def steps(self, name_prefix: str, substring: str = "") -> list[dict]:
        """Return matching plan nodes. Subtrees of reused exchanges execute once, so are counted once."""
        matches, stack = [], list(self.plans.values())
        while stack:
            node = stack.pop()
            description = f"{node['simpleString']} {node['metadata']}"
            if node["nodeName"].startswith(name_prefix) and substring in description:
                matches.append(node)
            if node["nodeName"] != "ReusedExchange":
                stack += node["children"]
        return matches

    def scans_of(self, table: str) -> int:
        return len(self.steps("Scan parquet", f"{table}.parquet"))


@contextmanager
def record_events(spark: SparkSession) -> Iterator[Run]:
    """Record Spark events and yield a `Run` that is populated when the context exits."""
    sc, jvm, run = spark._jsc.sc(), spark._jvm, Run()
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            log_conf,
            sc.hadoopConfiguration(),
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.addSparkListener(listener)
        try:
            yield run
        finally:
            sc.listenerBus().waitUntilEmpty(60_000)
            sc.removeSparkListener(listener)
            listener.stop()
        with open(Path(log_dir, "events"), "rb") as log_file:
            for event in map(json.loads, log_file):
                if "sparkPlanInfo" in event:
                    run.plans[event["executionId"]] = event["sparkPlanInfo"]
                elif metrics := event.get("Task Metrics"):
                    run.shuffled_rows += metrics["Shuffle Write Metrics"][
                        "Shuffle Records Written"
                    ]
