"""Near-real-time pipeline: land sales CDC records in hourly partitions and refresh the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.operators.reuse import cached
from tillhouse.periods import NOW
from tillhouse.plans.dashboard import (
    dashboard_table,
    landed_sales_view,
    refresh_dashboard,
)
from tillhouse.schemas import SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake, calendar_partitioning
from tillhouse.sources.master import Dimensions
from tillhouse.sources.messages import DELETE, MALFORMED, RECORD_KEY, decode_changes
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table
from tillhouse.streaming.deliveries import deduplicate_batch
from tillhouse.streaming.runner import (
    BY_BATCH,
    StreamJob,
    with_batch_id,
    start_foreach_batch,
    start,
)

# File rollover thresholds (record count or elapsed time) and the dashboard refresh interval.
RECORDS_PER_FILE = 1000
ROLL_INTERVAL = timedelta(seconds=60)
REFRESH_INTERVAL = timedelta(minutes=5)

_HOURLY_PARTITIONS = calendar_partitioning(
    "coalesce(transaction_date, msg_time)", "year", "month", "day", "hour"
)
ADDED_FIELDS = {"coupon_code": "string"}


def landing_table(lake: Lake) -> Table:
    """Return the landing table, partitioned by hour and, until compaction, by micro-batch."""
    return lake.table("bronze", "sales/streaming", {**_HOURLY_PARTITIONS, **BY_BATCH})


def start_landing(
    log: DataFrame,
    lake: Lake,
    every: timedelta | None = ROLL_INTERVAL,
    records_per_file: int = RECORDS_PER_FILE,
    later_fields: Mapping[str, str] = ADDED_FIELDS,
) -> StreamJob:
    """Write each upsert in the sales change log to its hourly partition exactly once.

    ``later_fields`` extends the nine-column sales schema. More fields can be added on restart.
    """
    table = landing_table(lake)
    quarantine = lake.table("quarantine", "landing_malformed", BY_BATCH)
    is_malformed = col("change_type") == MALFORMED
    raw_columns = ["msg_key", "msg_value"]
    columns = [*RECORD_KEY, *SALES.columns, *later_fields]
    partition_columns = [
        F.expr(expr).alias(name) for name, expr in _HOURLY_PARTITIONS.items()
    ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(deduplicate_batch(batch, batch_id, lake, "landing")) as records:
            sales = with_batch_id(
                records.filter(~is_malformed).select(*columns, *partition_columns),
                batch_id,
            )
            rejects = with_batch_id(
                records.filter(is_malformed).select(
                    *RECORD_KEY, "msg_time", *raw_columns
                ),
                batch_id,
            )
            writes = [
                partial(
                    table.overwrite_partitions,
                    sales,
                    maxRecordsPerFile=records_per_file,
                ),
                partial(quarantine.overwrite_partitions, rejects),
            ]
            run_concurrently(lake.spark, writes)

    changes = decode_changes(log, SALES, later_fields).filter(
        col("change_type") != DELETE
    )
    raw_payloads = [when(is_malformed, col(name)).alias(name) for name in raw_columns]
    records = changes.select(*columns, "msg_time", "change_type", *raw_payloads)
    query = start_foreach_batch(records, write_batch, lake, "landing", every)
    return StreamJob([query], lambda: table.read().drop("batch_id"))


def start_dashboard(
    log: DataFrame,
    dimensions: Dimensions,
    lake: Lake,
    every: timedelta | None = REFRESH_INTERVAL,
    clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    records_per_file: int = RECORDS_PER_FILE,
) -> StreamJob:
    """Land the sales change log and refresh the dashboard from the landed files."""
    landing_job = start_landing(
        log, lake, every and min(every, ROLL_INTERVAL), records_per_file
    )
    landed_view = landed_sales_view(lake, str(landing_table(lake).location))

    def refresh(*_: object) -> None:
        refresh_dashboard(landed_view, dimensions.master, lake, clock())

    if every is None:
        landing_job.wait()
        refresh()
        return StreamJob([], dashboard_table(lake).read)
    # Trigger the refresh on a timer so that old hours age out even when no sales arrive.
    timer = (
        lake.spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", 1)
        .load()
    )
    refresh_query = start(
        timer.writeStream.foreachBatch(refresh), lake, "dashboard", every
    )
    return StreamJob([*landing_job.queries, refresh_query], dashboard_table(lake).read)


def landed_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Archive each upsert in the sales change log exactly once, partitioned by hour."""
    log = RawData(spark, data_dir).stream("sales_cdc")
    return start_landing(log, Lake(spark, lake_root), every=None).finish()


def streamed_dashboard(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Land the sales change log and return the refreshed hourly dashboard for the last day."""
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    job = start_dashboard(
        raw.stream("sales_cdc"), raw, lake, every=None, clock=lambda: now
    )
    return job.finish().drop("refreshed_at")
