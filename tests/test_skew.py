"""Test that no task reads all rows of a hot key, using shuffle metrics from Spark's event log.

In each synthetic staging table, a third of the rows are versions of one ID, and another third
differ only in their ID.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import (
    write_raw_file,
    utc_timestamp,
    change,
    loaded,
    message,
    make_product,
    sale,
    stock,
)
from tests.event_log import set_metrics_label, collect_task_metrics
from tillhouse.jobs import JOBS

HOT_KEY_ROWS = 6000
FILES = 8
CHECKED_JOBS = [
    "fact_sales",
    "customer_history",
    "duplicate_keys",
    "sales_tier_as_of",
    "refund_matching",
    "sales_beyond_book_stock",
    "stockout_episodes",
    "customer_identities",
    "product_recommendations",
    "sales_anomaly_scores",
    "feed_health",
    "stock_alerts",
]
# Lower the AQE thresholds so that partitions of a few kilobytes count as large.
SETTINGS = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def write_tables(data_dir: Path) -> None:
    sales = []
    customers = []
    inventory = []
    messages = []
    changes = []
    for n in range(HOT_KEY_ROWS):
        timestamp = (utc_timestamp("2024-02-25") + timedelta(minutes=n)).isoformat()
        overrides = {
            "product_id": f"P{n}",
            "customer_id": f"C{n}",
            "total_amount": Decimal(n % 9 - 2),
        }
        sales += [loaded(sale("hot"), timestamp), loaded(sale(f"A{n}", quantity=9))]
        sales += [loaded(sale(f"B{n}", timestamp, **overrides))]
        customers += [
            loaded({"customer_id": "C1", "loyalty_tier": f"tier {n % 3}"}, timestamp)
        ]
        customers += [loaded({"customer_id": f"A{n}", "email": "none@shop.test"})]
        customers += [loaded({"customer_id": f"C{n}", "email": f"{n // 2}@shop.test"})]
        inventory += [
            loaded(stock("hot", n % 3, timestamp), timestamp),
            loaded(stock(f"A{n}", 1)),
        ]
        inventory += [loaded(stock(f"B{n}", 0, "2024-01-01", product_id=f"P{n}"))]
        messages += [message(0, sale("hot")), message(1 + n, sale(f"A{n}"))]
        changes += [
            change(0, stock("hot", 1)),
            change(1000 * (1 + n), stock("hot", n % 20)),
        ]
    tables = {
        "sales_topic": messages,
        "inventory_cdc": changes,
        "sales_staging": sales,
        "customer_staging": customers,
        "inventory_staging": inventory,
        "products": [make_product(f"P{n}") for n in range(HOT_KEY_ROWS)],
        "stores": [{"store_id": 1}],
    }
    for name, records in tables.items():
        for file_index in range(FILES):
            write_raw_file(data_dir, name, records[file_index::FILES])


def run_job(name: str, data: Path, spark: SparkSession) -> None:
    set_metrics_label(spark, name)
    JOBS[name](spark, str(data)).write.format("noop").mode("overwrite").save()


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("hot")
    event_log_dir = tmp_path_factory.mktemp("events")
    write_tables(data_dir)
    return collect_task_metrics(
        [partial(run_job, name, data_dir) for name in CHECKED_JOBS],
        SETTINGS,
        event_log_dir,
    )


@pytest.mark.parametrize("job", CHECKED_JOBS)
def test_hot_key_is_distributed_across_tasks(tasks, job):
    max_records_read = max(
        task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks[job]
    )
    assert 0 < max_records_read < 0.75 * HOT_KEY_ROWS
