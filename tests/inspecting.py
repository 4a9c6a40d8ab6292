"""Helpers for inspecting Spark query plans and task metrics."""

import io
import json
from collections.abc import Callable
from contextlib import redirect_stdout
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_EXCLUDED_EVENTS = (
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return Spark settings that record completed tasks in a single uncompressed event log."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.includeTaskMetricsAccumulators": "false",
        "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
    }


def _collect_task_metrics(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[dict]:
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with log_path.open() as log_file:
        log_file.seek(0, io.SEEK_END)
        job().write.format("noop").mode("append").save()
        listener_bus.waitUntilEmpty()
        return [
            json.loads(line)["Task Metrics"]
            for line in log_file
            if '"Task Metrics"' in line
        ]


def max_task_shuffle_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and return the maximum number of shuffle rows read by any one task."""
    tasks = _collect_task_metrics(spark, job)
    return max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)


def max_writer_task_shuffle_rows(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> int:
    """Like :func:`max_task_shuffle_rows`, but only for tasks that write shuffle or table output.

    This excludes histogram merges, which aggregate many rows into a small, fixed number of groups.
    """
    return max(
        task["Shuffle Read Metrics"]["Total Records Read"]
        for task in _collect_task_metrics(spark, job)
        if task["Shuffle Write Metrics"]["Shuffle Records Written"]
        or task["Output Metrics"]["Records Written"]
    )


def rows_shuffled(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and return the total number of shuffle rows written."""
    tasks = _collect_task_metrics(spark, job)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def count_rows_written(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Run a job and return the number of rows written to tables."""
    return sum(
        task["Output Metrics"]["Records Written"]
        for task in _collect_task_metrics(spark, job)
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including the details of each node."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_table_scans(df: DataFrame, table: str) -> list[str]:
    """Return the physical plan's file scan nodes for ``table``."""
    nodes = get_physical_plan(df).split("\n\n")
    return [node for node in nodes if "ReadSchema" in node and f"/{table}" in node]
