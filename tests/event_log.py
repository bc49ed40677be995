"""Run labelled steps in an isolated Spark session and read task metrics from its event log."""

from __future__ import annotations

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable, Iterable
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

from tests.conftest import SESSION_SETTINGS
from tillhouse.session import build_session

# Disable automatic broadcast joins, as if every table were too large to broadcast.
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

Step = Callable[[SparkSession], None]


def set_metrics_label(spark: SparkSession, label: str | None) -> None:
    """Set the metrics label for subsequent tasks submitted from this thread."""
    spark.sparkContext.setLocalProperty("measured", label)


def collect_task_metrics(
    steps: Iterable[Step], settings: dict[str, str], folder: Path
) -> dict[str, list]:
    """Run the steps and return their task metrics, grouped by label."""
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(_run_steps, list(steps), settings, folder).result()
    label_by_stage = {}
    metrics_by_label = defaultdict(list)
    with next(folder.glob("local-*")).open() as log:
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerJobStart":
                label = event["Properties"].get("measured")
                label_by_stage |= dict.fromkeys(event["Stage IDs"], label)
            elif "Task Metrics" in event:
                metrics_by_label[label_by_stage[event["Stage ID"]]].append(
                    event["Task Metrics"]
                )
    return metrics_by_label


def _run_steps(steps: list[Step], settings: dict[str, str], folder: Path) -> None:
    log_settings = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(folder),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.warehouse.dir": str(folder / "catalog"),
    }
    spark = build_session(
        "logged",
        "local[8]",
        SESSION_SETTINGS | NO_BROADCAST_SETTINGS | settings | log_settings,
    )
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(lambda step: step(spark), steps))
    spark.stop()
