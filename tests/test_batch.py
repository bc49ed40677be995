"""Tests for batch job output: lake layout, quarantine tables, reruns and crash recovery."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.awkward import LOCATION_CSV_LINES
from tests.builders import (
    Shop,
    utc_timestamp,
    make_exported_sale,
    loaded,
    make_product,
    sale,
    stock,
)
from tests.support import (
    Stopped,
    assert_same_table,
    list_data_files,
    connect_duckdb,
    run_query,
    to_sorted_rows,
    sample_data_dir,
    stopped_while_publishing,
)
from tillhouse.definitions import load_job_sql
from tillhouse.periods import Period
from tillhouse.plans import (
    bronze,
    dashboard,
    dimensions,
    facts,
    history,
    silver,
    warehouse,
)
from tillhouse.plans.daily_summary import (
    daily_sales_summary,
    merge_days,
    refreshed_daily_summary,
    summary_table,
)
from tillhouse.plans.nightly import NightlyRun, audited_nights, run_nightly
from tillhouse.quality.declared import quality_report
from tillhouse.schemas import CUSTOMERS, INVENTORY, SALES, to_ddl
from tillhouse.sources.database import ShopDatabase
from tillhouse.sources.external import ExternalTable, sales_by_date
from tillhouse.sources.lake import calendar_partitioning
from tillhouse.sources.staged import staged_model, staging_table
from tillhouse.sources.store_locations import store_dimension

MARCH_1 = Period.day(date(2024, 3, 1))
MARCH_2 = Period.day(date(2024, 3, 2))


def test_extract_quarantines_invalid_rows_with_original_values(shop, lake):
    shop.add(
        "oltp_sales",
        make_exported_sale("half", total_amount=-1.005),
        make_exported_sale("null", total_amount=None),
        make_exported_sale("huge", total_amount=math.inf, quantity=2**31),
        make_exported_sale("next day", "2024-03-02 00:00"),
    )
    extracted_df = bronze.extract(shop.raw, SALES, MARCH_1, lake)
    assert dict(to_sorted_rows(extracted_df, SALES.key, "total_amount")) == {
        "half": Decimal("-1.01"),
        "null": None,
    }
    quarantine_df = lake.table("quarantine", "sales_daily").read()
    assert to_sorted_rows(
        quarantine_df, "quantity", "total_amount", "unfit_columns"
    ) == [(2**31, math.inf, "quantity,total_amount")]


def test_rerun_overwrites_only_its_day_in_month_partition(spark, shop, lake, tmp_path):
    shop.add(
        "oltp_inventory", stock("I1", 1, "2024-03-01"), stock("I2", 2, "2024-03-02")
    )
    table = bronze.extract_table(lake, INVENTORY)
    bronze.extract(shop.raw, INVENTORY, MARCH_2, lake)
    march_2_files = list_data_files(table)
    bronze.extract(shop.raw, INVENTORY, MARCH_1, lake)
    assert to_sorted_rows(table.read(), "inventory_id") == [("I1",), ("I2",)]

    bronze.extract(Shop(spark, tmp_path / "emptied").raw, INVENTORY, MARCH_1, lake)
    assert list_data_files(table) == march_2_files
    assert all(path.startswith("year=2024/month=3/") for path in march_2_files)


def test_create_bronze_tables_is_idempotent(spark, shop, lake):
    shop.add("oltp_sales", make_exported_sale("T1"), make_exported_sale("T2", None))
    bronze.set_up_bronze(spark, shop.dir, str(lake.root))
    table = bronze.full_copy_table(lake, SALES)
    files_before = list_data_files(table)
    bronze.create_bronze_tables(lake)
    assert list_data_files(table) == files_before
    assert spark.table(lake.catalog_name("bronze", "sales")).count() == 2
    assert (
        "last_updated"
        not in spark.table(lake.catalog_name("bronze", "customer")).columns
    )
    assert (lake.root / "gold" / "product").exists()


@pytest.mark.parametrize(
    "stopped_at",
    [lambda lake: staged_model(lake, SALES), facts.fact_table, summary_table],
)
def test_nightly_rerun_recovers_from_crash_at_any_table(shop, lake, stopped_at):
    shop.add(
        "oltp_sales",
        make_exported_sale("T1"),
        make_exported_sale("T2", "2024-03-02 09:00"),
    )
    first_run = NightlyRun.on_schedule(Period.through(MARCH_2.last))
    run_nightly(shop.raw, shop.raw.master, lake, first_run)

    shop.add("oltp_sales", make_exported_sale("T3", "2024-03-02 10:00"))
    second_run = NightlyRun.on_schedule(MARCH_2).retry()
    with stopped_while_publishing(stopped_at(lake)), pytest.raises(Stopped):
        run_nightly(shop.raw, shop.raw.master, lake, second_run)
    run_nightly(shop.raw, shop.raw.master, lake, second_run)

    assert to_sorted_rows(
        summary_table(lake).read(), "sale_date", "transaction_count", "last_updated"
    ) == [
        (MARCH_1.last, 1, first_run.time),
        (MARCH_2.last, 2, second_run.time),
    ]
    assert to_sorted_rows(staged_model(lake, SALES).read(), SALES.key) == [
        ("T1",),
        ("T2",),
        ("T3",),
    ]
    assert staging_table(lake, SALES).read().count() == 6


@pytest.mark.parametrize("last_load", ["2024-03-02 02:05", "2024-03-03 02:00"])
def test_rejects_run_time_before_last_load_without_writing(shop, lake, last_load):
    shop.add("sales_staging", loaded(sale("T1"), last_load))
    staging_table(lake, SALES).append(shop.raw.staging(SALES))
    with pytest.raises(ValueError, match="later run time"):
        run_nightly(shop.raw, shop.raw.master, lake, NightlyRun.on_schedule(MARCH_1))
    assert not bronze.extract_table(lake, SALES).exists()


def test_warehouse_is_queryable_by_name_and_reflects_new_loads(spark, shop, lake):
    shop.add("sales_staging", loaded(sale("T1")), loaded(sale("T2")))
    first_result = to_sorted_rows(
        warehouse.build_warehouse(spark, shop.dir, str(lake.root))
    )
    files_before = list_data_files(facts.fact_table(lake))
    assert (
        to_sorted_rows(warehouse.build_warehouse(spark, shop.dir, str(lake.root)))
        == first_result
    )
    assert list_data_files(facts.fact_table(lake)) == files_before

    corrections = [sale("T1", "2024-01-01"), sale("T2", product_id="gone")]
    shop.add("sales_staging", *[loaded(row, "2024-03-03 02:00") for row in corrections])
    warehouse.build_warehouse(spark, shop.dir, str(lake.root))
    for name in ("fact_sales", lake.catalog_name("marts", "fact_sales")):
        fact_df = spark.table(name)
        assert to_sorted_rows(fact_df, SALES.key, "sale_date", "gross_profit") == [
            ("T1", date(2024, 1, 1), 6)
        ]
    assert lake.table("quality", "test_results").read().count() == 17


def test_stored_facts_and_summaries_reflect_dimension_changes(
    spark, shop, lake, tmp_path
):
    def build_fact_and_summary() -> tuple:
        warehouse.build_warehouse(spark, shop.dir, str(lake.root))
        summary_df = refreshed_daily_summary(
            spark, shop.dir, str(tmp_path / "other"), cutoffs=[None]
        )
        return spark.table("fact_sales").select(*facts.FACT_COLUMNS), summary_df

    customer = {"customer_id": "C1", "loyalty_tier": "Bronze"}
    product_by_sale = {"late": "P4", "recosted": "P3", "delisted": "P5"}
    sales = [
        sale(sale_id, product_id=product_id, customer_id=None)
        for sale_id, product_id in product_by_sale.items()
    ]
    sales += [sale("retiered"), sale("new store", store_id=3)]
    shop.add("sales_staging", *map(loaded, sales))
    shop.add("customer_staging", loaded(customer))
    shop.add("products", make_product("P3"), make_product("P5"))
    build_fact_and_summary()

    shop.replace_last(
        "products", make_product("P3", unit_cost=Decimal(9)), make_product("P4")
    )
    shop.add("stores", {"store_id": 3})
    shop.add(
        "customer_staging",
        loaded(customer | {"loyalty_tier": "Gold"}, "2024-03-03 02:00"),
    )
    fact_df, summary_df = build_fact_and_summary()
    assert to_sorted_rows(fact_df, SALES.key, "gross_profit", "loyalty_tier") == [
        ("late", 6, None),
        ("new store", 6, "Gold"),
        ("recosted", 1, None),
        ("retiered", 6, "Gold"),
    ]
    assert_same_table(fact_df, facts.fact_sales(spark, shop.dir))
    assert_same_table(summary_df, daily_sales_summary(spark, shop.dir))


def test_nightly_audit_reports_each_run_and_is_idempotent(spark, shop, lake):
    def audit_null_amounts(period: Period) -> list[tuple]:
        audits_df = audited_nights(spark, shop.dir, str(lake.root), period)
        assert audits_df.count() == 2 * 17
        null_checks_df = audits_df.filter(
            "column_name = 'total_amount' AND rule = 'not_null'"
        )
        return to_sorted_rows(
            null_checks_df, "run_time", "checked_rows", "failing_rows", "failing_change"
        )

    shop.add(
        "sales_staging", loaded(sale("T1")), loaded(sale("not yet"), "2024-03-02 02:05")
    )
    shop.add(
        "oltp_sales", make_exported_sale("T2", "2024-03-02 09:00", total_amount=None)
    )
    expected = [
        (utc_timestamp("2024-03-02 02:00"), 1, 0, None),
        (utc_timestamp("2024-03-03 02:00"), 2, 1, 1),
    ]
    assert audit_null_amounts(MARCH_2) == audit_null_amounts(MARCH_2) == expected


def test_latest_audit_matches_quality_report_over_all_sample_loads(spark):
    data_dir = sample_data_dir("sf0.001")
    cutoff = "2024-03-03 02:00:00"
    extracts = {
        "sales_staging": (
            "(SELECT * EXCLUDE (fit) FROM typed_source_sales WHERE fit)",
            SALES,
        ),
        "customer_staging": ("oltp_customers", CUSTOMERS),
        "inventory_staging": ("fit_source_inventory", INVENTORY),
    }
    with connect_duckdb(data_dir) as connection:
        for name, (source, entity) in extracts.items():
            loads_sql = f"""
                -- uses: typed_source_sales, fit_source_inventory
                SELECT * FROM {name} WHERE _etl_loaded_at <= '{cutoff}' UNION ALL BY NAME
                SELECT *, TIMESTAMPTZ '{cutoff}' + INTERVAL 1 DAY AS _etl_loaded_at
                FROM {source} WHERE {entity.changed_at}::DATE = '2024-03-03'
            """
            connection.register(name, run_query(data_dir, loads_sql))
        expected = connection.sql(load_job_sql(quality_report)).to_arrow_table()
    audits_df = audited_nights(spark, data_dir, days=Period.day(date(2024, 3, 3)))
    assert_same_table(
        audits_df.dropna(subset="failing_change")[expected.column_names], expected
    )


@pytest.mark.parametrize(
    ("days", "kept"), [(0, ["first"]), (2, ["first", "late", "same time"])]
)
def test_incremental_load_by_sale_time_needs_lookback_for_late_sales(
    spark, shop, days, kept
):
    late_sales = [
        sale("late", "2024-02-29"),
        sale("same time"),
        sale("too late", "2024-01-01"),
    ]
    shop.add(
        "sales_staging",
        loaded(sale("first")),
        *[loaded(row, "2024-03-04") for row in late_sales],
    )
    fact_df = facts.fact_sales_by_sale_time(
        spark,
        shop.dir,
        cutoffs=[utc_timestamp("2024-03-03"), None],
        lookback=timedelta(days=days),
    )
    assert [sale_id for (sale_id,) in to_sorted_rows(fact_df, SALES.key)] == kept


def test_merge_preserves_summary_rows_not_matched_by_source(shop, lake):
    shop.add("sales_staging", loaded(sale("T1")), loaded(sale("T2", store_id=2)))
    summary = summary_table(lake)
    merge_days(summary, shop.raw.facts, MARCH_1, utc_timestamp("2024-03-02"))
    shop.add("sales_staging", loaded(sale("T2", total_amount=None), "2024-03-03"))
    for _ in range(2):
        merge_days(summary, shop.raw.facts, MARCH_1, utc_timestamp("2024-03-03"))
        assert to_sorted_rows(summary.read_rows()) == [
            (1, MARCH_1.last, 10, 2, 1, 10.0, utc_timestamp("2024-03-03")),
            (2, MARCH_1.last, 10, 1, 1, 10.0, utc_timestamp("2024-03-02")),
        ]


def test_summary_refresh_restates_only_changed_days(spark, shop, lake):
    def refresh_summary() -> list[tuple]:
        refreshed_daily_summary(spark, shop.dir, str(lake.root), cutoffs=[None])
        rows = to_sorted_rows(
            summary_table(lake).read(), "sale_date", "daily_revenue", "last_updated"
        )
        return [
            (sale_date.day, revenue, last_updated.day)
            for sale_date, revenue, last_updated in rows
        ]

    day_by_sale = {"same": 1, "repriced": 2, "moves": 3, "dropped": 4, "stays": 4}
    initial_sales = [
        sale(sale_id, f"2024-02-0{day}") for sale_id, day in day_by_sale.items()
    ]
    shop.add("sales_staging", *[loaded(row, "2024-02-10") for row in initial_sales])
    assert refresh_summary() == [(1, 10, 10), (2, 10, 10), (3, 10, 10), (4, 20, 10)]

    corrections = [
        sale("repriced", "2024-02-02", total_amount=Decimal(7)),
        sale("moves", "2024-02-05"),
        sale("dropped", "2024-02-04", store_id=99),
    ]
    shop.add("sales_staging", *[loaded(row, "2024-02-20") for row in corrections])
    assert refresh_summary() == [(1, 10, 10), (2, 7, 20), (4, 10, 20), (5, 10, 20)]
    files_before = list_data_files(summary_table(lake))
    refresh_summary()
    assert list_data_files(summary_table(lake)) == files_before


def test_inventory_status_at_threshold_boundaries(spark, shop):
    expected = {
        10: "Restock Required",
        11: "Low Stock",
        14: "Low Stock",
        15: "Healthy",
        90: "Healthy",
        91: "Overstocked",
        None: "Healthy",
    }
    shop.add(
        "inventory_staging", *[loaded(stock(f"I{units}", units)) for units in expected]
    )
    inventory_df = dimensions.store_inventory(spark, shop.dir)
    assert (
        dict(to_sorted_rows(inventory_df, "current_quantity", "inventory_status"))
        == expected
    )


def test_scd2_history_adds_version_only_on_change_and_rerun_is_noop(spark, shop, lake):
    tiers = {
        "01-01": "Gold",
        "01-02": "Gold",
        "02-01": None,
        "02-02": None,
        "03-01": "Gold",
    }
    tiers["03-02"] = "Gold"
    for day, tier in tiers.items():
        customer = {"customer_id": "C", "loyalty_tier": tier}
        shop.add("customer_staging", loaded(customer, f"2024-{day}"))
    history_df = history.customer_history(spark, shop.dir, str(lake.root))
    assert to_sorted_rows(history_df, "valid_from", "valid_to", "loyalty_tier") == [
        (utc_timestamp("2024-01-01"), utc_timestamp("2024-02-01"), "Gold"),
        (utc_timestamp("2024-02-01"), utc_timestamp("2024-03-01"), None),
        (utc_timestamp("2024-03-01"), None, "Gold"),
    ]
    files_before = list_data_files(history.history_table(lake))
    history.customer_history(spark, shop.dir, str(lake.root), cutoffs=[None])
    assert list_data_files(history.history_table(lake)) == files_before


def test_silver_rerun_moves_corrected_sale_from_valid_to_rejected(spark, shop, lake):
    shop.add("sales_staging", loaded(sale("T1")))
    silver.silver_sales(spark, shop.dir, str(lake.root))
    shop.add("sales_staging", loaded(sale("T1", total_amount=Decimal(0)), "2024-03-03"))
    all_sales_df = silver.silver_sales(spark, shop.dir, str(lake.root))
    assert to_sorted_rows(all_sales_df, SALES.key, "reject_reason") == [
        ("T1", "amount")
    ]


def test_dashboard_refresh_reads_new_files_and_drops_expired_hours(
    spark, shop, lake, caplog
):
    def refresh_hourly_revenue(now: str) -> list[tuple]:
        dashboard_df = dashboard.refreshed_dashboard(
            spark, shop.dir, str(lake.root), utc_timestamp(now), None
        )
        return to_sorted_rows(dashboard_df, "sale_hour", "revenue")

    shop.add("sales_staging", loaded(sale("T1", "2024-03-01 12:30")))
    assert refresh_hourly_revenue("2024-03-02 12:30") == [
        (utc_timestamp("2024-03-01 12:00"), 10)
    ]
    shop.add("sales_staging", loaded(sale("T2", "2024-03-02 12:00"), "2024-03-03"))
    with caplog.at_level("INFO", "tillhouse"):
        assert refresh_hourly_revenue("2024-03-02 12:31") == [
            (utc_timestamp("2024-03-02 12:00"), 10)
        ]
    assert "refreshed at 2024-03-02T12:31" in caplog.text


def test_external_table_reads_only_parquet_files_as_of_last_refresh(spark, shop):
    table_dir = shop.folder / "sales_staging.parquet"
    shop.add("sales_staging", sale("T1"))
    (table_dir / "notes.txt").write_text("no data")
    (table_dir / "copy.parquet.tmp").write_bytes(
        (table_dir / "0001.parquet").read_bytes()
    )
    table = ExternalTable(spark, "inbox", str(table_dir), to_ddl(SALES.columns))
    assert table.refresh().count() == 1

    (table_dir / "late" / "deep").mkdir(parents=True)
    (table_dir / "late" / "deep" / "more.parquet").write_bytes(
        (table_dir / "0001.parquet").read_bytes()
    )
    assert spark.table("inbox").count() == 1
    assert to_sorted_rows(sales_by_date(table.refresh())) == [(MARCH_1.last, 2, 20)]

    stream_writer = (
        table.stream().writeStream.format("memory").queryName("streamed_inbox")
    )
    stream_writer.trigger(availableNow=True).start().awaitTermination()
    assert spark.table("streamed_inbox").count() == 2


def test_refresh_from_date_prunes_older_partitions(shop, lake):
    days = [
        "2023-12-31",
        "2024-02-29",
        "2024-03-09",
        "2024-03-10",
        "2024-10-01",
        "2031-01-01",
    ]
    shop.add("sales_staging", *[loaded(sale(day, day)) for day in [*days, None]])
    daily_partitioning = calendar_partitioning(
        "transaction_date", "year", "month", "day"
    )
    table = lake.table("bronze", "sales/landed", daily_partitioning).load(
        shop.raw.staging(SALES)
    )
    pruned_df = dashboard.landed_sales_view(lake, str(table.location)).refresh(
        date(2024, 3, 9)
    )
    assert len(pruned_df.inputFiles()) == 4
    assert to_sorted_rows(pruned_df, SALES.key) == list(zip(days[2:]))


def test_invalid_location_lines_are_quarantined(spark, awkward_dir, lake):
    store_dimension(spark, awkward_dir, str(lake.root))
    lines = to_sorted_rows(lake.table("quarantine", "store_locations").read())
    cities = [text.split(",")[1] for _, text in lines]
    assert cities == ["Bad", "Short", "Long", "Trailing", "Word", "Nobody"]


def test_store_dimension_from_csv_file_matches_raw_lines(spark, awkward_dir, tmp_path):
    csv_file = tmp_path / "locations.csv"
    csv_file.write_bytes("\r\n".join(LOCATION_CSV_LINES).encode())
    csv_stores_df = store_dimension(spark, awkward_dir, csv_file=str(csv_file))
    assert to_sorted_rows(csv_stores_df) == to_sorted_rows(
        store_dimension(spark, awkward_dir)
    )


def test_jdbc_extract_is_partitioned_by_date_range(spark):
    table_names = {"oltp_sales": "shop.till_lines"}
    database = ShopDatabase(
        spark, "jdbc:mysql://shop.example/shop", connections=6, tables=table_names
    )
    options = database.options(SALES, MARCH_1)
    assert options["dbtable"] == "shop.till_lines"
    assert (options["partitionColumn"], options["numPartitions"]) == (
        "transaction_date",
        "6",
    )
    assert options["lowerBound"] == "2024-03-01 00:00:00"
    assert options["upperBound"] == "2024-03-02 00:00:00"
    backfill_options = database.options(SALES, Period.through(MARCH_1.last))
    assert backfill_options["lowerBound"] == "2020-01-01 00:00:00"
