"""Streams give the batch answer whatever the batches, their order, repeats and restarts."""

from __future__ import annotations

import time
from collections.abc import Callable
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tests import awkward
from tests.builders import write_raw_file, utc_timestamp, change, message, sale, stock
from tests.support import (
    Stopped,
    assert_same_table,
    list_data_files,
    connect_duckdb,
    to_sorted_rows,
    run_ahead,
    stopped_while_publishing,
)
from tillhouse.definitions import load_job_sql
from tillhouse.maintenance.compaction import compact_stream_batches
from tillhouse.session import changed_settings
from tillhouse.sources.table import Table
from tillhouse.streaming import (
    alerts,
    change_logs,
    hourly,
    landing,
    stock_match,
    topic_sales,
    visits,
    windows,
)

LOG_TABLES = ("sales_topic", "sales_cdc", "inventory_cdc")
NUM_BATCHES = 3
# Spark's own defaults, which the library replaces by faster ones on a single machine.
CLUSTER_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileContextBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "true",
}

# Each job, and the order in which it needs its messages; most take them in any.
ARRIVAL_ORDERS = {
    landing.landed_sales: (),
    landing.streamed_dashboard: (),
    topic_sales.ingested_sales: (),
    topic_sales.live_fact_sales: (),
    hourly.hourly_sales: (),
    change_logs.current_sales: (),
    change_logs.live_inventory: (),
    change_logs.live_daily_summary: (),
    stock_match.sale_stock_matches: (),
    visits.customer_visits: (),
    windows.feed_health: (),
    windows.closed_hours: ("msg_time",),
    alerts.stock_alerts: ("msg_offset", "msg_partition"),
}


def append_log_batch(
    folder: Path, tables: dict[str, list[dict]], part: int, order: tuple[str, ...]
) -> None:
    """Add the next part of each log, starting with some rows that were delivered before."""
    for name in LOG_TABLES:
        records = sorted(
            tables[name], key=lambda record: [record[column] for column in order]
        )
        start, end = (len(records) * n // NUM_BATCHES for n in (part, part + 1))
        write_raw_file(folder, name, records[max(0, start - 20) : end])


@pytest.fixture(scope="module")
def resumed(request, spark, tmp_path_factory):
    tables = awkward.generate_tables(seed=2)
    root = tmp_path_factory.mktemp("resumed")

    def resume_after_each_delivery(job: Callable) -> tuple[str, DataFrame]:
        folder = root / job.__name__ / "raw"
        for name in tables.keys() - set(LOG_TABLES):
            write_raw_file(folder, name, tables[name])
        for part in range(NUM_BATCHES):
            append_log_batch(folder, tables, part, ARRIVAL_ORDERS[job])
            result = job(spark, str(folder), str(folder.with_name("lake")))
        return str(folder), result

    with run_ahead(request, resume_after_each_delivery) as runs:
        yield runs


@pytest.mark.parametrize("job", ARRIVAL_ORDERS, ids=lambda job: job.__name__)
def test_a_job_resumed_after_each_delivery_gives_the_batch_answer(
    request, resumed, job
):
    folder, result = resumed[request.node.name].result()
    with connect_duckdb(folder) as connection:
        assert_same_table(result, connection.sql(load_job_sql(job)).to_arrow_table())


@pytest.mark.parametrize(
    "stopped_at", ["silver/sales/daily_basis", "marts/live_daily_sales_summary"]
)
def test_a_batch_stopped_half_way_is_neither_lost_nor_counted_twice(
    spark, shop, lake, stopped_at
):
    def catch_up():
        with changed_settings(spark, CLUSTER_CHECKPOINT_SETTINGS):
            return change_logs.live_daily_summary(spark, shop.dir, str(lake.root))

    days = {"stays": "2024-03-01", "moves": "2024-03-02", "goes": "2024-03-03"}
    shop.add(
        "sales_cdc", *[change(n, sale(*entry)) for n, entry in enumerate(days.items())]
    )
    assert catch_up().count() == 3
    shop.add(
        "sales_cdc", change(8, sale("moves")), change(9, sale("goes"), deleted=True)
    )
    with stopped_while_publishing(lake.table(*stopped_at.split("/", 1))):
        with pytest.raises(StreamingQueryException):
            catch_up()
    assert to_sorted_rows(catch_up(), "sale_date", "transaction_count") == [
        (date(2024, 3, 1), 2)
    ]


def test_hourly_totals_take_a_repeated_batch_once(spark, shop, lake):
    def catch_up() -> list[tuple]:
        figures = hourly.hourly_sales(spark, shop.dir, str(lake.root))
        return [
            (hour.day, count)
            for hour, count in to_sorted_rows(figures, "sale_hour", "transactions")
        ]

    def store_then_stop(*arguments, add_batch=hourly.add_batch) -> None:
        add_batch(*arguments)
        raise Stopped

    shop.add(
        "sales_topic", message(5, sale("T1")), message(6, sale("moves", "2024-03-02"))
    )
    assert catch_up() == [(1, 1), (2, 1)]
    shop.add(
        "sales_topic", message(7, sale("T2")), message(0, sale("moves", "2024-03-03"))
    )
    with patch.object(hourly, "add_batch", store_then_stop), pytest.raises(
        StreamingQueryException
    ):
        catch_up()
    assert catch_up() == [(1, 2), (3, 1)]


@pytest.mark.parametrize(
    "stopped_at", ["streams/stock_alerts_offsets", "gold/inventory/stock_alerts"]
)
def test_an_alert_survives_a_stop_and_is_not_repeated(spark, shop, lake, stopped_at):
    def catch_up():
        return alerts.stock_alerts(spark, shop.dir, str(lake.root))

    shop.add("inventory_cdc", change(0, stock("I1", 5)), change(1, stock("I1", 4)))
    catch_up()
    shop.add(
        "inventory_cdc",
        *[change(2 + n, stock("I1", q)) for n, q in enumerate([3, 50, 10])],
    )
    with stopped_while_publishing(lake.table(*stopped_at.split("/", 1))):
        with pytest.raises(StreamingQueryException):
            catch_up()
    assert to_sorted_rows(catch_up(), "msg_offset", "previous_quantity") == [
        (0, None),
        (4, 50),
    ]


def test_a_stock_change_that_comes_out_of_order_is_set_aside_but_a_repeat_is_not(
    spark, shop, lake
):
    first, overtaken, last = (
        change(n, stock("I1", units)) for n, units in enumerate([5, 50, 4])
    )
    for delivery in ([first, last], [first, overtaken, overtaken, last]):
        shop.add("inventory_cdc", *delivery)
        assert to_sorted_rows(
            alerts.stock_alerts(spark, shop.dir, str(lake.root)), "msg_offset"
        ) == [(0,)]
    set_aside = lake.table("quarantine", "stock_changes_out_of_order").read()
    assert to_sorted_rows(set_aside, "msg_offset", "quantity") == [(1, 50)]


def test_new_sales_and_resends_rewrite_no_file_and_junk_is_kept_once(spark, shop, lake):
    junk = message(1, "made-up junk")
    shop.add("sales_topic", message(0, sale("T1")), junk)
    topic_sales.ingested_sales(spark, shop.dir, str(lake.root))
    table = lake.table("bronze", "sales/ingested")
    before = list_data_files(table)

    shop.add(
        "sales_topic", junk, message(2, sale("T1", quantity=9)), message(3, sale("T2"))
    )
    result = topic_sales.ingested_sales(spark, shop.dir, str(lake.root))
    assert to_sorted_rows(result, "transaction_id", "quantity") == [
        ("T1", 1),
        ("T2", 1),
    ]
    assert before < list_data_files(table)
    assert to_sorted_rows(lake.table("quarantine", "ingested").read(), "msg_value") == [
        ("made-up junk",)
    ]


def test_a_stream_goes_on_after_its_batch_folders_were_folded(spark, shop, lake):
    def catch_up():
        return change_logs.start_current_sales(
            shop.raw.stream("sales_cdc", 1), lake
        ).finish()

    for offset in range(3):
        shop.add("sales_cdc", change(offset, sale(f"T{offset}")))
    catch_up()
    table = Table.open(spark, lake.path("silver", "sales/current"))
    assert len(list_data_files(table)) == 3
    compact_stream_batches(table, before_batch=4)
    assert len(list_data_files(table)) == 1

    shop.add("sales_cdc", change(3, sale("T1"), deleted=True))
    assert to_sorted_rows(catch_up(), "transaction_id") == [("T0",), ("T2",)]


def test_landed_files_are_closed_at_the_record_limit(spark, shop, lake):
    sales = [
        sale(f"T{n}", coupon_code="SPRING") if n else sale("T0") for n in range(25)
    ]
    shop.add(
        "sales_cdc",
        *map(change, range(25), sales),
        change(99, sale("T0"), msg_value="{"),
    )
    log = shop.raw.stream("sales_cdc")
    landed = landing.start_landing(log, lake, every=None, records_per_file=4).finish()
    files = dict(to_sorted_rows(landed.groupBy(col("_metadata.file_path")).count()))
    assert (max(files.values()), sum(files.values())) == (4, 25)
    assert all("/year=2024/month=3/day=1/hour=12/" in path for path in files)
    assert to_sorted_rows(landed.groupBy("coupon_code").count()) == [
        (None, 1),
        ("SPRING", 24),
    ]
    malformed = spark.read.parquet(lake.path("quarantine", "landing_malformed"))
    assert to_sorted_rows(malformed, "msg_offset", "msg_value") == [(99, "{")]


def test_a_small_hour_gets_a_file_per_batch_and_stays_exact_when_folded(
    spark, shop, lake
):
    def files_after(*offsets: int) -> int:
        shop.add("sales_cdc", *[change(n, sale(f"T{n}")) for n in offsets])
        with changed_settings(spark, {"spark.sql.shuffle.partitions": "24"}):
            landing.start_landing(shop.raw.stream("sales_cdc"), lake, every=None).wait()
        return len(list_data_files(table))

    table = landing.landing_table(lake)
    assert [files_after(*range(200)), files_after(*range(100, 300))] == [1, 2]
    compact_stream_batches(table, before_batch=2)
    assert files_after(-1, 0, 299, 2**40) == 2
    assert to_sorted_rows(table.read(), "msg_offset") == list(
        zip([*range(-1, 300), 2**40])
    )


def test_closed_hours_account_for_old_and_overtaken_sales_across_a_stop(
    spark, shop, lake
):
    def sent(offset: int, when: str) -> dict:
        return message(offset, sale(f"T{offset}", when), when)

    def catch_up() -> DataFrame:
        return windows.closed_hours(spark, shop.dir, str(lake.root))

    hours = windows.FinalizedHourlyTotals(lake)
    first = [
        sent(0, "1969-12-31 20:30"),
        sent(1, "2024-03-01 10:10"),
        sent(2, "2024-03-01 12:00"),
    ]
    shop.add("sales_topic", *first)
    catch_up()
    shop.add(
        "sales_topic",
        first[1],
        sent(3, "2024-03-01 10:20"),
        sent(4, "2024-03-05 09:00"),
    )
    with stopped_while_publishing(lake.table("streams", "closed_hours_progress")):
        with pytest.raises(StreamingQueryException):
            catch_up()
    closed = ["1969-12-31 20:00", "2024-03-01 10:00", "2024-03-01 12:00"]
    assert to_sorted_rows(catch_up(), "sale_hour", "sale_count") == [
        (utc_timestamp(hour), 1) for hour in closed
    ]
    assert to_sorted_rows(hours.set_aside.read(), "msg_offset", "reason") == [
        (3, "hour_closed")
    ]
    assert to_sorted_rows(hours.waiting.read(), "transaction_id") == [
        ("T1",),
        ("T2",),
        ("T4",),
    ]


def test_an_hour_closes_once_and_takes_sales_that_are_just_in_time(spark, shop, lake):
    def closed_after(*messages: dict) -> list[tuple]:
        shop.add("sales_topic", *messages)
        return to_sorted_rows(
            windows.closed_hours(spark, shop.dir, str(lake.root)), "sale_count"
        )

    def sent(offset: int, sold: str, when: str) -> dict:
        return message(
            offset, sale(f"T{offset}", f"2024-03-01 {sold}"), f"2024-03-01 {when}"
        )

    assert (
        closed_after(sent(0, "10:10", "10:10"), sent(1, "11:59:59", "11:59:59")) == []
    )
    assert closed_after(sent(2, "10:59:59", "11:59:59"), sent(3, "12:00", "12:00")) == [
        (2,)
    ]
    assert closed_after(sent(4, "10:30", "12:01"), sent(5, "23:00", "12:02")) == [(2,)]
    aside = spark.read.parquet(lake.path("quarantine", "closed_hours_set_aside"))
    assert to_sorted_rows(aside, "msg_offset", "reason") == [
        (4, "late"),
        (5, "dated_ahead"),
    ]


def test_a_late_sale_joins_two_visits_across_midnight(spark, shop, lake):
    def visits_after(*messages: dict) -> list[tuple]:
        shop.add("sales_topic", *messages)
        return to_sorted_rows(
            visits.customer_visits(spark, shop.dir, str(lake.root)), "sale_count"
        )

    apart = [sale("T0", "2024-03-01 23:30"), sale("T1", "2024-03-02 00:30")]
    assert visits_after(*map(message, range(2), apart)) == [(1,), (1,)]
    assert visits_after(message(2, sale("T2", "2024-03-02 00:00"))) == [(3,)]


def test_a_visit_that_lasts_for_days_is_joined_and_split_by_single_sales(
    spark, shop, lake
):
    def visits_after(*messages: dict) -> int:
        shop.add("sales_topic", *messages)
        found = visits.customer_visits(spark, shop.dir, str(lake.root)).toArrow()
        with connect_duckdb(shop.dir) as connection:
            expected = connection.sql(
                load_job_sql(visits.customer_visits)
            ).to_arrow_table()
        assert_same_table(found, expected)
        return found.num_rows

    times = [
        utc_timestamp("2024-02-20 21:15") + n * visits.VISIT_GAP for n in range(300)
    ]
    sent = [
        message(1 + n, sale(f"T{n}", when.isoformat())) for n, when in enumerate(times)
    ]
    assert visits_after(*sent[:150], *sent[151:]) == 2
    assert visits_after(sent[150]) == 1
    assert visits_after(message(0, sale("T80", customer_id=None))) == 2


def test_the_running_dashboard_ages_out_without_new_sales(shop, lake):
    def wait_until(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 180
        while not condition():
            assert time.monotonic() < deadline
            time.sleep(0.2)

    def rows_at(now: str) -> int:
        log = shop.raw.stream("sales_cdc")
        every = timedelta(days=1)
        job = landing.start_dashboard(
            log, shop.raw, lake, every, clock=lambda: utc_timestamp(now)
        )
        try:
            wait_until(lambda: job.queries[-1].lastProgress)
        finally:
            job.stop()
        return job.result().count()

    shop.add("sales_cdc", change(0, sale("T1", "2024-03-01 12:00")))
    landing.start_landing(shop.raw.stream("sales_cdc"), lake, every=None).wait()
    assert rows_at("2024-03-02 12:00") == 1
    assert rows_at("2024-03-02 12:05") == 0
