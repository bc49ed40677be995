"""Test that warehouse steps avoid redundant scans of the sales data.

The synthetic sales outnumber all other rows, so the records read in Spark's event log show how
many times each step scanned them.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.builders import Shop, loaded, sale
from tests.event_log import set_metrics_label, collect_task_metrics
from tillhouse.maintenance.erasure import erase_customers
from tillhouse.operators.joins import cogroup_with_lookups
from tillhouse.plans.facts import apply_new_loads
from tillhouse.quality.rules import NotNull, Relationship, run_tests
from tillhouse.schemas import SALES
from tillhouse.sources.lake import BY_SALE_DATE, Lake

SALE_COUNT = 4000


def build_large_dataset(spark: SparkSession, folder: Path) -> Shop:
    set_metrics_label(spark, None)
    builder = Shop(spark, folder)
    sales = [
        sale(f"T{n}", f"2024-02-{10 + n % 16}", customer_id=f"C{n % 25}")
        for n in range(SALE_COUNT)
    ]
    builder.add("sales_staging", *map(loaded, sales))
    builder.add(
        "customer_staging", *[loaded({"customer_id": f"C{n}"}) for n in range(25)]
    )
    return builder


def audit(folder: Path, spark: SparkSession) -> None:
    raw = build_large_dataset(spark, folder).raw
    models = {
        "sales": raw.staging(SALES),
        "stores": raw.stores,
        "customers": raw.customers,
    }
    tests = [
        NotNull("sales", "total_amount"),
        Relationship("sales", "store_id", parent="stores"),
        Relationship("sales", "customer_id", parent="customers"),
    ]
    set_metrics_label(spark, "audit")
    run_tests(tests, models).collect()


def gather(folder: Path, spark: SparkSession) -> None:
    raw = build_large_dataset(spark, folder).raw
    lookups = {
        "store_id": raw.stores,
        "product_id": raw.products,
        "customer_id": raw.customers,
    }
    set_metrics_label(spark, "gather")
    cogroup_with_lookups(
        raw.staging(SALES), "transaction_date", SALES.key, lookups
    ).collect()


def erase(folder: Path, spark: SparkSession) -> None:
    raw = build_large_dataset(spark, folder).raw
    lake = Lake(spark, str(folder / "lake"))
    lake.table("silver", "sales", BY_SALE_DATE).load(raw.staging(SALES))
    set_metrics_label(spark, "erase")
    erase_customers(lake, spark.sql("SELECT 'C7' AS customer_id"))


def update_fact(folder: Path, spark: SparkSession) -> None:
    builder = build_large_dataset(spark, folder)
    lake = Lake(spark, str(folder / "lake"))
    set_metrics_label(spark, "first load")
    apply_new_loads(lake, builder.raw)
    builder.add(
        "sales_staging", *[loaded(sale(f"T{n}"), "2024-03-03") for n in range(16)]
    )
    set_metrics_label(spark, "corrections")
    apply_new_loads(lake, builder.raw)
    builder.add(
        "sales_staging",
        *[loaded(sale(f"N{n}"), "2024-03-04") for n in range(SALE_COUNT)],
    )
    set_metrics_label(spark, "new sales")
    apply_new_loads(lake, builder.raw)


STEPS = [audit, gather, erase, update_fact]


@pytest.fixture(scope="module")
def times_read(tmp_path_factory):
    steps = [partial(step, tmp_path_factory.mktemp(step.__name__)) for step in STEPS]
    event_log_dir = tmp_path_factory.mktemp("events")
    task_metrics = collect_task_metrics(
        steps, {"spark.sql.shuffle.partitions": "2"}, event_log_dir
    )
    return (
        lambda label: sum(
            t["Input Metrics"]["Records Read"] for t in task_metrics[label]
        )
        / SALE_COUNT
    )


def test_row_and_relationship_checks_share_one_scan(times_read):
    assert 1 <= times_read("audit") < 1.5


def test_cogroup_finds_all_lookup_keys_in_one_scan(times_read):
    assert 1 <= times_read("gather") < 3.5


def test_erasure_scans_table_only_to_search_stage_and_rewrite(times_read):
    assert 1 <= times_read("erase") < 3.5


def test_initial_fact_load_scans_source_once(times_read):
    assert 1 <= times_read("first load") < 1.5


def test_corrections_scan_fact_table_only_to_search_stage_and_rewrite(times_read):
    assert 1 <= times_read("corrections") < 3.5


def test_new_sales_and_existing_ids_are_each_scanned_once(times_read):
    assert 2 <= times_read("new sales") < 2.5
