"""Test that table maintenance rewrites files without altering retained rows."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from tests.builders import loaded, sale
from tests.support import (
    Stopped,
    assert_same_table,
    list_data_files,
    to_sorted_rows,
    sample_data_dir,
    stopped_while_publishing,
)
from tillhouse.maintenance.catalog_sync import sync_and_count
from tillhouse.maintenance.compaction import (
    compact,
    compact_lake,
    compact_sales,
    get_file_statistics,
)
from tillhouse.maintenance.erasure import find_deleted_customers, erase_customers
from tillhouse.maintenance.layout import compute_quantiles, tune_sales_layout
from tillhouse.maintenance.retention import (
    expire_and_deduplicate,
    expire_and_deduplicate_sales,
)
from tillhouse.operators.screening import BLOOM_WORDS_CONF
from tillhouse.plans.facts import enrich_sales, fact_table
from tillhouse.schemas import CUSTOMERS, SALES
from tillhouse.session import changed_settings
from tillhouse.sources import catalog
from tillhouse.sources.lake import BY_LOAD_DATE, BY_SALE_DATE, calendar_partitioning
from tillhouse.sources.raw import RawData
from tillhouse.sources.staged import staging_table

TODAY = date(2024, 3, 4)


@pytest.fixture
def sales(shop):
    unique_sales = [sale("old", "2024-02-29 23:59:59"), sale("fresh", "2024-03-02")]
    duplicated_sales = [sale("edge", "2024-03-01 00:00"), sale("undated", None)]
    shop.add(
        "sales_staging",
        *map(loaded, unique_sales + duplicated_sales * 2),
        loaded(duplicated_sales[0], "2024-03-03"),
    )
    return shop.raw.staging(SALES)


@pytest.fixture
def table(lake, sales):
    return lake.table("bronze", "sales/history", BY_SALE_DATE).load(sales)


def files_per_partition(table) -> Counter:
    return Counter(path.rpartition("/")[0] for path in list_data_files(table))


def test_cleanup_removes_only_expired_partitions_and_exact_duplicates(table):
    unaffected_files = {path for path in list_data_files(table) if "2024-03-02" in path}
    assert to_sorted_rows(
        expire_and_deduplicate_sales(table, TODAY, retention_days=3)
    ) == [
        (None, False, 2, 1, 10),
        (date(2024, 2, 29), True, 1, 0, None),
        (date(2024, 3, 1), False, 3, 2, 20),
        (date(2024, 3, 2), False, 1, 1, 10),
    ]
    files = list_data_files(table)
    assert unaffected_files < files
    assert not any("2024-02-29" in path for path in files)
    expire_and_deduplicate(table, TODAY, retention_days=3)
    assert list_data_files(table) == files


def test_cleanup_supports_calendar_partitions_only_at_daily_granularity(lake, sales):
    def create_partitioned_table(*fields: str):
        partitioning = calendar_partitioning("transaction_date", *fields)
        return lake.table("bronze", f"by_{fields[-1]}", partitioning).load(sales)

    daily_table = create_partitioned_table("year", "month", "day")
    expire_and_deduplicate(daily_table, TODAY, retention_days=3)
    assert to_sorted_rows(daily_table.read(), SALES.key) == [
        ("edge",),
        ("edge",),
        ("fresh",),
        ("undated",),
    ]
    with pytest.raises(ValueError, match="by day"):
        expire_and_deduplicate(
            create_partitioned_table("year", "month"), TODAY, retention_days=3
        )


def test_cleanup_recovers_from_crash_without_data_loss(table):
    with stopped_while_publishing(table), pytest.raises(Stopped):
        expire_and_deduplicate(table, TODAY, retention_days=3)
    expire_and_deduplicate(table, TODAY, retention_days=3)
    assert to_sorted_rows(table.read(), SALES.key) == [
        ("edge",),
        ("edge",),
        ("fresh",),
        ("undated",),
    ]


def test_compaction_preserves_duplicates_and_skips_unselected_partitions(table, sales):
    expected = table.append(sales).append(sales).read().toArrow()
    report_df = compact_sales(table, ["sale_date=2024-03-01"])
    assert to_sorted_rows(report_df) == [(date(2024, 3, 1), 9, 1, 2, 90, 3, 1)]
    assert sorted(files_per_partition(table).values()) == [1, 3, 3, 3]
    assert_same_table(table.read(), expected)


def test_compact_lake_covers_all_layers_and_rewrites_only_fragmented_partitions(
    lake, table, sales
):
    loads = (
        lake.table("loads", "sales_staging", BY_LOAD_DATE).append(sales).append(sales)
    )
    lake.publish(sales, "marts", "unpartitioned")
    assert compact_lake(lake) == {
        str(table.location): [],
        str(loads.location): ["load_date=2024-03-02", "load_date=2024-03-03"],
    }
    assert len(list_data_files(loads)) == 2
    assert_same_table(loads.read_rows(), sales.union(sales))


def test_compaction_recovers_from_crash_without_losing_or_duplicating_rows(
    table, sales
):
    expected = table.append(sales).read().toArrow()
    with stopped_while_publishing(table), pytest.raises(Stopped):
        compact(table)
    compact(table)
    assert set(files_per_partition(table).values()) == {1}
    assert_same_table(table.read(), expected)


def test_compaction_splits_identical_rows_evenly_by_target_size(spark, lake):
    table = lake.table("bronze", "copies", {"part": "part"})
    table.overwrite(
        spark.range(0, 9000, 1, 12).selectExpr("1 AS v", "7 AS part"), lambda df: df
    )
    [(_, file_count, total_bytes)] = to_sorted_rows(get_file_statistics(table))
    assert file_count == 12
    compact(table, target_bytes=total_bytes // 3 + 1)
    rows_per_file = [
        count
        for _, count in to_sorted_rows(
            table.read().groupBy("_metadata.file_path").count()
        )
    ]
    assert sum(rows_per_file) == 9000
    assert rows_per_file == pytest.approx([3000] * 3, rel=0.1)


def test_catalog_sync_matches_partition_directories_without_modifying_files(
    spark, lake, table, tmp_path
):
    table_name = lake.catalog_name("bronze", "history")
    catalog.register(table, table_name)
    table_dir = tmp_path / "lake" / "bronze" / "sales" / "history"
    (table_dir / "sale_date=2024-02-29").rename(table_dir / "sale_date=2024-03-09")
    files = list_data_files(table)
    assert to_sorted_rows(sync_and_count(spark, table_name)) == [
        (None, "kept", 2),
        (date(2024, 2, 29), "dropped", 0),
        (date(2024, 3, 1), "kept", 3),
        (date(2024, 3, 2), "kept", 1),
        (date(2024, 3, 9), "added", 1),
    ]
    assert set(to_sorted_rows(sync_and_count(spark, table_name), "action")) == {
        ("kept",)
    }
    assert list_data_files(table) == files


def test_catalog_sync_drops_expired_partition(spark, lake, table):
    table_name = lake.catalog_name("bronze", "history")
    catalog.register(table, table_name)
    expire_and_deduplicate(table, TODAY, retention_days=3)
    assert to_sorted_rows(
        sync_and_count(spark, table_name).filter("action != 'kept'")
    ) == [(date(2024, 2, 29), "dropped", 0)]


def test_compaction_skips_files_at_target_size(spark, lake):
    source_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "xxhash64(id) AS v", "7 AS part"
    )
    table = lake.table("bronze", "numbers", {"part": "part"}).overwrite(
        source_df, lambda df: df
    )
    original_files, [(_, _, total_bytes)] = list_data_files(table), to_sorted_rows(
        get_file_statistics(table)
    )
    assert (
        compact(table.append(source_df.limit(1)), target_bytes=total_bytes // 4) == []
    )
    assert compact(table.append(source_df.limit(2)), target_bytes=total_bytes // 4) == [
        "part=7"
    ]
    assert original_files < list_data_files(table)
    assert (len(list_data_files(table)), table.read().count()) == (5, 40_003)


def test_erasure_recovers_from_crash_and_anonymizes_sales(shop, lake):
    customers = [
        {"customer_id": customer_id, "loyalty_tier": "Gold"}
        for customer_id in ("gone", "stays")
    ]
    shop.add("customer_staging", *map(loaded, customers))
    shop.add("oltp_customers", customers[1])
    customer_ids = ["gone", "gone", "stays", "never staged", None]
    shop.add(
        "sales_staging",
        *[loaded(sale(f"T{n}", customer_id=c)) for n, c in enumerate(customer_ids)],
    )
    loads = staging_table(lake, CUSTOMERS).load(shop.raw.staging(CUSTOMERS))
    profiles = lake.table("intermediate", "profiles").load(shop.raw.customers)
    fact = fact_table(lake).load(
        enrich_sales(shop.raw.sales, shop.raw.master, shop.raw.customers)
    )

    def run_erasure() -> int:
        deleted_ids_df = find_deleted_customers(lake, shop.raw.export(CUSTOMERS))
        return sum(erase_customers(lake, deleted_ids_df).values())

    with stopped_while_publishing(fact), pytest.raises(Stopped):
        run_erasure()
    run_erasure()
    assert (
        to_sorted_rows(loads.read(), "customer_id")
        == to_sorted_rows(profiles.read(), "customer_id")
        == [("stays",)]
    )
    expected_rows = [*[(None, None)] * 3, ("never staged", None), ("stays", "Gold")]
    assert to_sorted_rows(fact.read(), "customer_id", "loyalty_tier") == expected_rows
    files = list_data_files(fact)
    assert (run_erasure(), list_data_files(fact)) == (0, files)


@pytest.mark.parametrize("words", ["1", "1000"], ids=["screened", "broadcast"])
def test_erasure_handles_null_empty_and_duplicate_ids(spark, lake, words):
    customer_ids = ["gone", "gone", "", "Gone", "stays", "stays", None]
    customers_df = spark.createDataFrame(
        [(c, "Gold") for c in customer_ids], ["customer_id", "loyalty_tier"]
    )
    profiles = lake.table("silver", "profiles").load(customers_df)
    sales = lake.table("silver", "sales").load(
        customers_df.selectExpr("'T1' AS transaction_id", "*")
    )
    empty_table = lake.table("silver", "empty").create(like=customers_df)
    deleted_ids_df = spark.createDataFrame(
        [("gone",), ("gone",), ("",), (None,)], ["customer_id"]
    )
    with changed_settings(spark, {BLOOM_WORDS_CONF: words}):
        assert not any(erase_customers(lake, deleted_ids_df.limit(0)).values())
        erased_counts = {
            table.location.name: n
            for table, n in erase_customers(lake, deleted_ids_df).items()
        }
    assert erased_counts == {"empty": 0, "profiles": 3, "sales": 3}
    retained_rows = [
        (None, "Gold"),
        ("Gone", "Gold"),
        ("stays", "Gold"),
        ("stays", "Gold"),
    ]
    assert (to_sorted_rows(profiles.read()), to_sorted_rows(empty_table.read())) == (
        retained_rows,
        [],
    )
    assert to_sorted_rows(sales.read()) == [
        ("T1", *row) for row in [(None, None)] * 3 + retained_rows
    ]


def test_layout_boundaries_are_exact_quantiles_of_all_rows(spark):
    values_df = spark.range(1024).selectExpr(
        "greatest(id, 511) AS v", "cast(NULL AS date) AS none"
    )
    boundaries, null_boundaries = (
        spark.range(1)
        .select(*compute_quantiles(values_df, ["v", "none"]).values())
        .first()
    )
    assert boundaries == [511] * 128 + list(range(512, 1024, 4))
    assert null_boundaries == [None] * 256


def test_clustering_enables_data_skipping_on_each_clustered_column(spark):
    report_df = tune_sales_layout(spark, sample_data_dir("sf0.01"))
    scan_fractions = to_sorted_rows(report_df, "share_read_before", "share_read_after")
    assert len(scan_fractions) == 3
    assert all(before == 1 and after < 0.5 for before, after in scan_fractions)


def test_clustering_preserves_all_rows(spark, awkward_dir, lake):
    tune_sales_layout(spark, awkward_dir, str(lake.root), min_files=8)
    clustered_df = lake.table("silver", "sales/clustered").read()
    assert_same_table(clustered_df, RawData(spark, awkward_dir).staging(SALES))
