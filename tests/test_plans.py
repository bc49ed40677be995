"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.builders import loaded, sale
from tests.support import assert_same_table, sample_data_dir
from tillhouse.analytics.revenue import payment_mix
from tillhouse.periods import Period
from tillhouse.plans.facts import enrich_sales
from tillhouse.plans.silver import revenue_by_store
from tillhouse.plans.staging import update_staged_model
from tillhouse.quality.message_logs import find_invalid_messages
from tillhouse.schemas import SALES
from tillhouse.session import changed_settings
from tillhouse.sources.messages import decode_changes
from tillhouse.sources.raw import WAREHOUSE_CONF_KEY, RawData

# Disable automatic broadcast joins and treat partitions of a few kilobytes as skewed.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def raw(spark):
    return RawData(spark, sample_data_dir("sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_partial_deduplication_runs_before_shuffle(raw, plan_of):
    assert re.search(
        r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan_of(raw.sales)
    )


def test_unused_columns_are_pruned_before_deduplication(raw, plan_of):
    [read_schema] = re.findall(
        r"ReadSchema: (.*)", plan_of(revenue_by_store(raw.sales), "formatted")
    )
    column_names = re.findall(r"(\w+):", read_schema)
    assert column_names == [
        "transaction_id",
        "store_id",
        "total_amount",
        "_etl_loaded_at",
    ]


def test_report_on_materialized_warehouse_skips_deduplication(
    spark, awkward_dir, lake, plan_of
):
    update_staged_model(RawData(spark, awkward_dir).staging(SALES), SALES, lake)
    with changed_settings(spark, {WAREHOUSE_CONF_KEY: str(lake.root)}):
        report_df = payment_mix(spark, awkward_dir)
    assert "Window" not in plan_of(report_df)
    assert_same_table(report_df, payment_mix(spark, awkward_dir))


def test_export_date_filter_is_pushed_down(raw, plan_of):
    plan = plan_of(raw.export(SALES, Period.day(date(2024, 3, 1))), "formatted")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(transaction_date.*LessThan\(", plan
    )


def test_load_time_lower_bound_is_pushed_down(raw, plan_of):
    plan = plan_of(raw.sales_of(Period.day(date(2024, 3, 1))), "formatted")
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(_etl_loaded_at", plan)


def test_unused_message_fields_are_not_decoded(raw, plan_of):
    changes_df = decode_changes(raw.table("sales_cdc"), SALES)
    assert "unbase64" in plan_of(changes_df.select("total_amount"))
    assert "unbase64" not in plan_of(changes_df.select("change_type", "quantity"))


def test_message_json_is_parsed_once_regardless_of_filters(raw, plan_of):
    assert (
        plan_of(find_invalid_messages(raw.table("sales_topic"))).count("from_json") == 1
    )


def test_customer_join_splits_skewed_partition(spark, shop, plan_of):
    for file_index in range(4):
        shop.add(
            "sales_staging", *[loaded(sale(f"T{file_index}-{n}")) for n in range(500)]
        )
    shop.add("customer_staging", loaded({"customer_id": "C1", "loyalty_tier": "Gold"}))
    with changed_settings(spark, LARGE_TABLE_SETTINGS):
        fact_df = enrich_sales(shop.raw.sales, shop.raw.master, shop.raw.customers)
        assert len(fact_df.collect()) == 2000
        assert re.search(r"SortMergeJoin\(skew=true\) \[customer_id", plan_of(fact_df))
