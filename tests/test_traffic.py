"""Check that warehouse builds and customer erasure avoid unnecessary shuffles and rewrites.

The synthetic sales have long random IDs that dominate the row size, so the shuffle bytes in the
Spark event log indicate how many times each step shuffled the sales.
"""

from __future__ import annotations

from datetime import date
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import SparkSession

from tests.builders import Shop, loaded, sale
from tests.event_log import set_metrics_label, collect_task_metrics
from tillhouse.maintenance.erasure import erase_customers
from tillhouse.plans.facts import fact_table
from tillhouse.plans.staging import take_over_loads
from tillhouse.plans.warehouse import build_models
from tillhouse.quality.rules import Unique, run_tests
from tillhouse.schemas import ENTITIES, SALES
from tillhouse.sources.lake import Lake

SALE_COUNT, ID_BYTES = 6000, 600


def run_steps(folder: Path, spark: SparkSession) -> None:
    builder = Shop(spark, folder / "raw")
    lake = Lake(spark, str(folder / "lake"))
    rng = Random(1)

    def make_sale(index: int) -> dict:
        sale_date = f"2024-02-0{1 + index % 3}"
        return loaded(
            sale(
                rng.randbytes(ID_BYTES // 2).hex(),
                sale_date,
                customer_id=f"C{index % 100}",
            )
        )

    def build_warehouse() -> None:
        staging = {entity: builder.raw.staging(entity) for entity in ENTITIES}
        build_models(staging, builder.raw.master, lake, date(2024, 3, 4))

    builder.add("sales_staging", *map(make_sale, range(SALE_COUNT)))
    builder.add(
        "customer_staging", *[loaded({"customer_id": f"C{n}"}) for n in range(100)]
    )
    set_metrics_label(spark, "build")
    take_over_loads(builder.raw, SALES, lake)
    build_warehouse()
    set_metrics_label(spark, "uniqueness")
    run_tests([Unique("fact", SALES.key)], {"fact": fact_table(lake).read()}).collect()
    upgraded_customer = {"customer_id": "C1", "loyalty_tier": "Gold"}
    builder.add("customer_staging", loaded(upgraded_customer, "2024-03-03"))
    set_metrics_label(spark, "new tier")
    build_warehouse()
    set_metrics_label(spark, "erasure")
    erase_customers(lake, spark.sql("SELECT 'C7' AS customer_id"))


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("traffic")
    event_log_dir = tmp_path_factory.mktemp("events")
    return collect_task_metrics(
        [partial(run_steps, data_dir)],
        {"spark.sql.shuffle.partitions": "2"},
        event_log_dir,
    )


def shuffle_amplification(task_metrics: list[dict]) -> float:
    shuffle_bytes = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in task_metrics
    )
    return shuffle_bytes / (SALE_COUNT * ID_BYTES)


def test_initial_build_shuffles_sales_once(tasks):
    assert 0 < shuffle_amplification(tasks["build"]) < 1.5


def test_erasure_does_not_shuffle_unaffected_sales(tasks):
    assert 0 < shuffle_amplification(tasks["erasure"]) < 0.5


def test_uniqueness_check_does_not_shuffle_unique_ids(tasks):
    assert 0 < shuffle_amplification(tasks["uniqueness"]) < 0.1


def test_tier_update_writes_unchanged_fact_rows_once(tasks):
    records_written = sum(
        task["Output Metrics"]["Records Written"] for task in tasks["new tier"]
    )
    assert SALE_COUNT <= records_written < 1.2 * SALE_COUNT
