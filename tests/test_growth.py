"""Test that nightly and micro-batch costs scale with the batch size, not the stored history.

Each job runs on a small synthetic history and on one ten times larger, then processes the same
small batch of inserts and updates. Metrics for that incremental run come from Spark's event log.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import Shop, utc_timestamp, change, loaded, message, sale, stock
from tests.event_log import set_metrics_label, collect_task_metrics
from tillhouse.jobs import JOBS

SMALL, LARGE = 300, 3000
NIGHTLY_JOBS = ["staged_sales", "fact_sales_by_load_time"]
STREAMING_JOBS = [
    "live_daily_summary",
    "customer_visits",
    "sale_stock_matches",
    "stock_alerts",
    "live_fact_sales",
    "live_inventory",
    "feed_health",
]


def write_sales_loads(shop: Shop, ids: range, load_time: str | None = None) -> None:
    """Stage a fixed number of sales per day, assigning earlier dates to higher IDs."""
    sale_dates = {
        n: (utc_timestamp("2024-03-01") - timedelta(days=n // SMALL)).isoformat()
        for n in ids
    }
    shop.add(
        "sales_staging",
        *[
            loaded(sale(f"T{n}", day), load_time or day)
            for n, day in sale_dates.items()
        ],
    )


def write_stream_messages(shop: Shop, ids: range, first_offset: int) -> None:
    """Write one day of sales, each with a distinct customer and inventory CDC record."""
    event_times = [
        (n, (utc_timestamp("2024-03-01 01:00") + timedelta(seconds=20 * n)).isoformat())
        for n in ids
    ]
    sales = [sale(f"T{n}", ts, customer_id=f"C{n}") for n, ts in event_times]
    offsets = range(first_offset, first_offset + len(sales))
    shop.add("sales_topic", *map(message, offsets, sales))
    shop.add("sales_cdc", *map(change, offsets, sales))
    shop.add(
        "inventory_cdc",
        *map(change, offsets, [stock(f"I{n}", 5, ts) for n, ts in event_times]),
    )


def run_twice(name: str, size: int, folder: Path, spark: SparkSession) -> None:
    shop = Shop(spark, folder / f"{name}-{size}")
    run_job = partial(JOBS[name], spark, shop.dir, f"{shop.dir}/lake")
    set_metrics_label(spark, None)
    if name in NIGHTLY_JOBS:
        run_job = partial(run_job, cutoffs=[None])
        write_sales_loads(shop, range(size))
        run_job()
        write_sales_loads(shop, range(-20, 5), "2024-03-03")
    else:
        shop.add(
            "customer_staging", *[loaded({"customer_id": f"C{n}"}) for n in range(size)]
        )
        write_stream_messages(shop, range(size), 0)
        run_job()
        write_stream_messages(shop, range(-20, 5), LARGE)
    set_metrics_label(spark, f"{name} {size}")
    run_job()


@pytest.fixture(scope="module")
def total(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("histories")
    event_log_dir = tmp_path_factory.mktemp("events")
    runs = [
        partial(run_twice, job, n, data_dir)
        for job in STREAMING_JOBS + NIGHTLY_JOBS
        for n in (SMALL, LARGE)
    ]
    task_metrics = collect_task_metrics(
        runs, {"spark.sql.shuffle.partitions": "2"}, event_log_dir
    )
    return lambda job, size, group, metric: sum(
        task[group][metric] for task in task_metrics[f"{job} {size}"]
    )


@pytest.mark.parametrize("job", NIGHTLY_JOBS + STREAMING_JOBS)
def test_shuffle_records_do_not_scale_with_history(total, job):
    shuffle_metric = "Shuffle Write Metrics", "Shuffle Records Written"
    assert (
        0
        < total(job, LARGE, *shuffle_metric)
        < 1.25 * total(job, SMALL, *shuffle_metric)
    )


@pytest.mark.parametrize("job", NIGHTLY_JOBS)
def test_output_records_do_not_scale_with_history(total, job):
    output_metric = "Output Metrics", "Records Written"
    assert 0 < total(job, LARGE, *output_metric) == total(job, SMALL, *output_metric)
