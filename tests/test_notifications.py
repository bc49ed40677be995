"""Test that data quality alerts are raised once, resolved when fixed, and re-raised if they recur."""

from __future__ import annotations

from tests.builders import utc_timestamp, loaded, sale, stock
from tests.support import list_data_files, to_sorted_rows
from tillhouse.quality.notifications import (
    get_findings_as_of,
    outbox_table,
    quality_notifications,
    update_outbox,
)


def test_each_monitor_reports_expected_finding(shop):
    normal_load = [loaded(sale(f"T{n}"), "2024-03-02 02:00") for n in range(10)]
    low_volume_load = loaded(
        sale("T10", "2024-03-02 12:00", total_amount=None), "2024-03-03 02:00"
    )
    shop.add("sales_staging", *normal_load, low_volume_load)
    shop.add("customer_staging", loaded({"customer_id": "C1"}, "2024-03-03 02:05"))
    shop.add("inventory_staging", loaded(stock("I1", 5), "2024-03-02 02:00"))
    assert to_sorted_rows(
        get_findings_as_of(shop.raw, utc_timestamp("2024-03-03 06:00"))
    ) == [
        ("data_test", "stg_sales.total_amount.not_null", "1 of 11 rows fail."),
        ("load_late", "customer_staging 2024-03-02", "The load of 2024-03-02 is late."),
        (
            "load_missing",
            "inventory_staging 2024-03-02",
            "The load of 2024-03-02 is missing.",
        ),
        ("load_volume", "sales_staging 2024-03-02", "1 rows came where 10 are usual."),
        ("silent_store", "2", "No sales came for 2024-03-02."),
    ]


def test_outbox_tracks_findings_across_daily_runs(spark, lake):
    outbox = outbox_table(lake)

    def record_findings(day: int, *subjects: str) -> None:
        rows = [("silent_store", subject, f"day {day}") for subject in subjects]
        findings_df = spark.createDataFrame(
            rows, "check_name string, subject string, message string"
        )
        update_outbox(outbox, findings_df, utc_timestamp(f"2024-03-0{day}"))

    record_findings(1, "returns", "stays")
    record_findings(2, "stays")
    record_findings(3, "returns", "stays")
    assert to_sorted_rows(
        outbox.read(), "subject", "message", "raised_at", "resolved_at"
    ) == [
        ("returns", "day 1", utc_timestamp("2024-03-01"), utc_timestamp("2024-03-02")),
        ("returns", "day 3", utc_timestamp("2024-03-03"), None),
        ("stays", "day 1", utc_timestamp("2024-03-01"), None),
    ]
    files = list_data_files(outbox)
    record_findings(3, "returns", "stays")
    assert list_data_files(outbox) == files


def test_missing_load_alert_stays_open_until_backfilled(spark, shop, lake):
    for day in (1, 2, 3):
        load_time = f"2024-03-0{day + 1} 02:00"
        shop.add("customer_staging", loaded({"customer_id": "C1"}, load_time))
        shop.add(
            "sales_staging",
            *[loaded(sale(f"T{day}", f"2024-03-0{day}"), load_time)] * (day > 1),
        )
    shop.add("sales_staging", loaded(sale("T1"), "2024-03-04 02:00"))
    for day in (2, 3, 4):
        outbox_df = quality_notifications(
            spark, shop.dir, str(lake.root), utc_timestamp(f"2024-03-0{day} 06:00")
        )
    missing_loads_df = outbox_df.filter("check_name = 'load_missing'")
    assert to_sorted_rows(
        missing_loads_df.selectExpr("subject", "day(raised_at)", "day(resolved_at)")
    ) == [
        ("inventory_staging 2024-03-01", 2, None),
        ("inventory_staging 2024-03-02", 3, None),
        ("inventory_staging 2024-03-03", 4, None),
        ("sales_staging 2024-03-01", 2, 4),
    ]
