"""Collect Spark task metrics and query plans from a dedicated event log for the jobs under test."""

import json
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    """Task metrics, physical query plans, and output row counts per plan node."""

    tasks: list[dict] = field(default_factory=list)
    plans: list[str] = field(default_factory=list)
    rows_by_step: Counter = field(default_factory=Counter)
    step_names: dict[int, str] = field(default_factory=dict)

    def rows_of(self, node_type: str) -> int:
        return sum(
            rows
            for accumulator_id, rows in self.rows_by_step.items()
            if node_type in self.step_names.get(accumulator_id, "")
        )

    def total(self, group: str, name: str) -> int:
        return sum(task[group][name] for task in self.tasks)

    @property
    def rows_read(self) -> int:
        return self.total("Input Metrics", "Records Read")

    @property
    def rows_written(self) -> int:
        return self.total("Output Metrics", "Records Written")

    @property
    def shuffled_bytes(self) -> int:
        return self.total("Shuffle Write Metrics", "Shuffle Bytes Written")


@contextmanager
def measured(spark: SparkSession, folder: Path) -> Iterator[ExecutionMetrics]:
    """Capture metrics for the jobs run inside the block. The yielded object is populated when the block exits."""
    jvm = spark._jvm
    sc = spark._jsc.sc()
    log_name = f"events-{uuid.uuid4().hex}"
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name,
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / log_name).read_bytes().splitlines()):
        if event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics.tasks.append(event["Task Metrics"])
            row_counters = (
                acc
                for acc in event["Task Info"]["Accumulables"]
                if acc["Name"] == "number of output rows"
            )
            metrics.rows_by_step.update(
                {counter["ID"]: int(counter["Update"]) for counter in row_counters}
            )
        elif event["Event"].endswith("SQLExecutionStart"):
            metrics.plans.append(event["physicalPlanDescription"])
        plan_nodes = [event["sparkPlanInfo"]] if "sparkPlanInfo" in event else []
        for node in plan_nodes:
            metrics.step_names |= {
                metric["accumulatorId"]: node["nodeName"] for metric in node["metrics"]
            }
            plan_nodes += node["children"]
