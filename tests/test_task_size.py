"""Check that jobs scale by adding tasks rather than increasing task size.

Each job runs on a small synthetic dataset and on one eight times larger, with the session's task
size scaled down to match. Peak task memory is read from the Spark event log.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import Shop, loaded, make_product, sale
from tests.event_log import set_metrics_label, collect_task_metrics
from tillhouse.jobs import JOBS

SMALL, LARGE = 5000, 40_000
CHECKED_JOBS = ["product_recommendations", "duplicate_keys"]
SETTINGS = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.files.maxPartitionBytes": "4m",
    "spark.buffer.pageSize": "64k",
    "spark.tillhouse.rowsPerTask": "1000",
}


def run_job(name: str, size: int, folder: Path, spark: SparkSession) -> None:
    """Run a job on ``size`` synthetic sales, with five products per customer and 1% duplicates."""
    builder = Shop(spark, folder / f"{name}-{size}")
    builder.add("products", *[make_product(f"Q{n}") for n in range(50)])
    for batch_start in range(0, size, SMALL):
        sales = [
            loaded(
                sale(
                    f"T{n}",
                    "2024-01-10",
                    customer_id=f"C{n // 5}",
                    product_id=f"Q{n % 47}",
                )
            )
            for n in range(batch_start, batch_start + SMALL)
        ]
        builder.add("sales_staging", *sales, *sales[::100])
    set_metrics_label(spark, f"{name} {size}")
    JOBS[name](spark.newSession(), builder.dir).write.format("noop").mode(
        "overwrite"
    ).save()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("sizes")
    event_log_dir = tmp_path_factory.mktemp("events")
    runs = [
        partial(run_job, job, size, data_dir)
        for job in CHECKED_JOBS
        for size in (SMALL, LARGE)
    ]
    return collect_task_metrics(runs, SETTINGS, event_log_dir)


@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_peak_task_memory_stays_bounded_as_input_grows(tasks, job):
    def get_peak_memory(size: int) -> int:
        return max(task["Peak Execution Memory"] for task in tasks[f"{job} {size}"])

    assert 0 < get_peak_memory(LARGE) < 2 * get_peak_memory(SMALL)
