"""Collect workload metrics from the Spark event log."""

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path


@dataclass
class WorkloadMetrics:
    jobs: int = 0
    read_rows: int = 0
    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_bytes: int = 0
    largest_task_rows: int = 0


@contextmanager
def measured(spark) -> Iterator[WorkloadMetrics]:
    """Yield metrics for all jobs run within the block. They are populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = WorkloadMetrics()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    with tempfile.TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            task_metrics = event.get("Task Metrics", {})
            shuffle_write = task_metrics.get("Shuffle Write Metrics", {})
            metrics.read_rows += task_metrics.get("Input Metrics", {}).get(
                "Records Read", 0
            )
            metrics.jobs += event["Event"] == "SparkListenerJobStart"
            metrics.shuffled_rows += shuffle_write.get("Shuffle Records Written", 0)
            metrics.shuffled_bytes += shuffle_write.get("Shuffle Bytes Written", 0)
            metrics.written_bytes += task_metrics.get("Output Metrics", {}).get(
                "Bytes Written", 0
            )
            shuffle_read_rows = task_metrics.get("Shuffle Read Metrics", {}).get(
                "Total Records Read", 0
            )
            metrics.largest_task_rows = max(
                metrics.largest_task_rows, shuffle_read_rows
            )
