"""The command line through which people and schedulers start the jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import JOBS
from tillhouse.maintenance.catalog_sync import sync_partitions
from tillhouse.maintenance.compaction import (
    compact,
    compact_lake,
    get_file_statistics,
    compact_stream_batches,
)
from tillhouse.maintenance.erasure import erase_customers
from tillhouse.maintenance.retention import expire_and_deduplicate
from tillhouse.options import (
    add_job_options,
    get_job_arguments,
    key_and_value,
    utc_time,
)
from tillhouse.periods import Period, nightly_run_time
from tillhouse.plans.daily_summary import refresh_stale_days
from tillhouse.plans.nightly import NightlyRun, run_nightly
from tillhouse.session import build_session, changed_settings, temporary_work_area
from tillhouse.sources.database import ShopDatabase
from tillhouse.sources.kafka import KafkaTopic
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import TABLE_NAME_CONF_KEY, WAREHOUSE_CONF_KEY, RawData
from tillhouse.sources.table import Table
from tillhouse.streaming import (
    alerts,
    change_logs,
    evolution,
    hourly,
    landing,
    stock_match,
    topic_sales,
    visits,
    windows,
)

# Each stream's start function, and what it takes before the lake: message logs and the dimensions.
_DIMENSIONS = "dimensions"
STREAMS = {
    "landing": (landing.start_landing, "sales_cdc"),
    "dashboard": (landing.start_dashboard, "sales_cdc", _DIMENSIONS),
    "sales_ingest": (topic_sales.start_sales_ingest, "sales_topic"),
    "live_facts": (topic_sales.start_live_facts, "sales_topic", _DIMENSIONS),
    "hourly_sales": (hourly.start_hourly_sales, "sales_topic", _DIMENSIONS),
    "current_sales": (change_logs.start_current_sales, "sales_cdc"),
    "live_inventory": (change_logs.start_live_inventory, "inventory_cdc", _DIMENSIONS),
    "live_daily_summary": (
        change_logs.start_live_daily_summary,
        "sales_cdc",
        _DIMENSIONS,
    ),
    "evolving_sales": (evolution.start_evolving_sales, "sales_cdc"),
    "stock_alerts": (alerts.start_stock_alerts, "inventory_cdc"),
    "closed_hours": (windows.start_closed_hours, "sales_topic"),
    "feed_health": (windows.start_feed_health, "sales_topic"),
    "hourly_uniques": (windows.start_hourly_uniques, "sales_topic", _DIMENSIONS),
    "stock_matching": (
        stock_match.start_stock_matching,
        "sales_topic",
        "inventory_cdc",
    ),
    "visits": (visits.start_visits, "sales_topic"),
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and carry out its command."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    """List the jobs that `run` can start."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run one job over the raw tables, and show or save its result."""
    spark, job = build_session(), JOBS[options.job]
    with temporary_work_area(spark), changed_settings(spark, _input_settings(options)):
        result = job(spark, options.data, **get_job_arguments(options, job))
        if options.output:
            result.write.parquet(options.output)
        else:
            result.show()


def _nightly(options: argparse.Namespace) -> None:
    """Run the nightly job for one business day."""
    spark = build_session()
    source = raw = _open_raw_data(spark, options)
    if options.jdbc_url:
        properties = dict(options.option)
        tables = dict(options.table)
        source = ShopDatabase(spark, options.jdbc_url, properties, tables=tables)
    days = Period.through(options.day) if options.backfill else Period.day(options.day)
    run = NightlyRun(days, options.run_time or nightly_run_time(options.day))
    lake = Lake(spark, options.lake)
    run_nightly(source, raw.master, lake, run, follow_tiers=options.follow_tiers)
    if options.restate:
        with temporary_work_area(spark):
            refresh_stale_days(lake)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or for good with --every."""
    start, *needs = STREAMS[options.job]
    for name in ("records_per_file", "baseline"):
        if value := getattr(options, name):
            if name not in inspect.signature(start).parameters:
                raise SystemExit(f"{options.job} takes no --{name.replace('_', '-')}.")
            start = partial(start, **{name: value})
    spark = build_session()
    raw = _open_raw_data(spark, options)
    inputs = [
        raw if need == _DIMENSIONS else _read_log_stream(raw, options, need)
        for need in needs
    ]
    every = timedelta(seconds=options.every) if options.every else None
    start(*inputs, Lake(spark, options.lake), every).wait()


def _input_settings(options: argparse.Namespace) -> dict[str, str]:
    settings = {f"{TABLE_NAME_CONF_KEY}.{name}": own for name, own in options.table}
    return settings | (
        {WAREHOUSE_CONF_KEY: root} if (root := vars(options).get("warehouse")) else {}
    )


def _open_raw_data(spark: SparkSession, options: argparse.Namespace) -> RawData:
    with changed_settings(spark, _input_settings(options)):
        return RawData(spark, options.data)


def _read_log_stream(raw: RawData, options: argparse.Namespace, name: str) -> DataFrame:
    if options.kafka:
        return KafkaTopic(options.kafka, raw.names[name], dict(options.option)).stream(
            raw.spark
        )
    return raw.stream(name, options.files_per_batch)


def _compact(options: argparse.Namespace) -> None:
    """Merge the small files of a stored table."""
    table = Table.open(build_session(), options.table)
    if options.fold_batches_before:
        compact_stream_batches(table, options.fold_batches_before)
    compact(table, options.partition, options.target_mb * 2**20)
    get_file_statistics(table, options.partition).show()


def _maintain(options: argparse.Namespace) -> None:
    """Finish stopped rewrites and merge small files in all tables of an idle lake."""
    rewritten = compact_lake(
        Lake(build_session(), options.lake), options.target_mb * 2**20
    )
    for table, partitions in rewritten.items():
        print(f"{len(partitions):6} partitions compacted in {table}")


def _expire(options: argparse.Namespace) -> None:
    """Drop the expired days and the exact duplicates of a stored table."""
    expire_and_deduplicate(
        Table.open(build_session(), options.table), options.today, options.days
    ).show()


def _erase(options: argparse.Namespace) -> None:
    """Erase customers from all tables of an idle lake, and make their sales anonymous."""
    spark = build_session()
    with temporary_work_area(spark):
        erased = erase_customers(
            Lake(spark, options.lake), spark.read.parquet(options.customers)
        )
    for table, count in erased.items():
        print(f"{count:12} rows erased in {table.location}")


def _sync(options: argparse.Namespace) -> None:
    """Bring a catalog table's partitions in line with its folders."""
    sync_partitions(build_session(), options.name).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse")
    commands = parser.add_subparsers(required=True)

    data, warehouse, connector = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    data.add_argument("--data", required=True, help="folder of the raw tables")
    pairs = {"action": "append", "default": [], "type": key_and_value}
    data.add_argument(
        "--table", **pairs, metavar="NAME=YOURS", help="rename a raw table or topic"
    )
    connector.add_argument(
        "--option", **pairs, metavar="KEY=VALUE", help="for JDBC or Kafka"
    )
    warehouse.add_argument(
        "--warehouse", help="lake from which to read loads and current rows"
    )

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            action.__name__.lstrip("_"), help=action.__doc__, parents=shared
        )
        own.set_defaults(command=action)
        return own

    command(_list)

    jobs = command(_run).add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        run = jobs.add_parser(
            name, description=inspect.getdoc(job), parents=[data, warehouse]
        )
        run.add_argument("--output", help="new folder for the result as Parquet")
        add_job_options(run, job)

    nightly = command(_nightly, data, connector)
    nightly.add_argument("--lake", required=True, help="storage root")
    nightly.add_argument("--day", required=True, type=date.fromisoformat)
    nightly.add_argument(
        "--backfill", action="store_true", help="also cover all earlier days"
    )
    nightly.add_argument(
        "--restate", action="store_true", help="also correct earlier summaries"
    )
    nightly.add_argument(
        "--follow-tiers", action="store_true", help="update tiers in older facts"
    )
    nightly.add_argument(
        "--run-time", type=utc_time, help="default: 02:00 UTC on the next day"
    )
    nightly.add_argument(
        "--jdbc-url", help="read the shop database instead of its exports"
    )

    stream = command(_stream, data, warehouse, connector)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--lake", required=True, help="storage root")
    stream.add_argument("--every", type=int, metavar="SECONDS")
    stream.add_argument(
        "--files-per-batch", type=int, help="most log files in one micro-batch"
    )
    stream.add_argument(
        "--records-per-file", type=int, help="size of the hourly folders' files"
    )
    stream.add_argument(
        "--baseline", nargs="+", metavar="FIELD:TYPE:OPTIONAL", help="first schema"
    )
    stream.add_argument(
        "--kafka", metavar="SERVERS", help="read topics named like the raw logs"
    )

    merge = command(_compact)
    merge.add_argument("table", help="folder of the table")
    merge.add_argument(
        "--partition", action="append", help="such as sale_date=2024-03-01"
    )
    merge.add_argument("--target-mb", type=int, default=128)
    merge.add_argument("--fold-batches-before", type=int, metavar="BATCH_ID")

    maintain = command(_maintain)
    maintain.add_argument("lake", help="storage root")
    maintain.add_argument("--target-mb", type=int, default=128)

    expire = command(_expire)
    expire.add_argument("table", help="folder of the table")
    expire.add_argument("--today", required=True, type=date.fromisoformat)
    expire.add_argument("--days", required=True, type=int, help="days to keep")

    erase = command(_erase)
    erase.add_argument("lake", help="storage root")
    erase.add_argument("customers", help="Parquet table with a column customer_id")

    command(_sync).add_argument("name", help="DATABASE.TABLE")
    return parser
