"""Windowed aggregations on the sales topic: final hourly totals, feed health and distinct counts."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, window

from tillhouse.functions.dates import (
    micros,
    micros_between,
    sale_hour,
    time_bucket,
    count_whole_intervals,
)
from tillhouse.functions.sketches import estimated_distinct
from tillhouse.operators.reuse import cached
from tillhouse.operators.upsert import upsert
from tillhouse.schemas import SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import BY_SALE_DATE, Lake, monthly_partitioning
from tillhouse.sources.master import Dimensions
from tillhouse.sources.messages import RECORD_KEY, decode_sales
from tillhouse.sources.raw import RawData
from tillhouse.streaming.deliveries import deduplicate_batch
from tillhouse.streaming.runner import (
    BY_BATCH,
    StreamJob,
    with_batch_id,
    start_foreach_batch,
)
from tillhouse.streaming.totals import upsert_totals

HOUR = timedelta(hours=1)
ALLOWED_LATENESS = timedelta(hours=1)

_MIN_HOUR_SENTINEL = -(2**62)


class FinalizedHourlyTotals:
    """Manages append-only hourly totals, buffered sales for open hours and quarantined records.

    Spark's built-in watermark would silently drop late records, so the watermark (the first open
    hour) is tracked in a table. Each step overwrites its own batch partition and is idempotent.
    """

    def __init__(self, lake: Lake) -> None:
        self.lake = lake
        self.totals = lake.table("gold", "sales/closed_hours", BY_BATCH)
        self.set_aside = lake.table("quarantine", "closed_hours_set_aside", BY_BATCH)
        self.waiting = lake.table(
            "streams", "closed_hours_sales", {**BY_SALE_DATE, **BY_BATCH}
        )
        self._progress = lake.table("streams", "closed_hours_progress")

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Buffer or quarantine a batch's decoded records, then close hours behind the watermark."""
        hour = time_bucket("transaction_date", HOUR)
        is_valid = col("reason").isNull()
        watermark = self._first_open_hour(batch_id)
        records = deduplicate_batch(
            batch, batch_id, self.lake, "closed_hours"
        ).withColumn(
            "reason", _rejection_reason().when(hour < watermark, "hour_closed")
        )
        with cached(records):
            sales = records.filter(is_valid).select(*SALES.columns)
            rejects = records.filter(~is_valid).select(
                *RECORD_KEY, "msg_time", "msg_value", "reason"
            )
            batch_watermark = time_bucket(
                F.max("transaction_date") - lit(ALLOWED_LATENESS), HOUR
            )
            actions = [
                sales.agg(greatest(batch_watermark, lit(watermark))).first,
                partial(
                    self.waiting.overwrite_partitions, with_batch_id(sales, batch_id)
                ),
                partial(
                    self.set_aside.overwrite_partitions,
                    with_batch_id(rejects, batch_id),
                ),
            ]
            (new_watermark,), *_ = run_concurrently(self.lake.spark, actions)
        if new_watermark > watermark or not self.totals.exists():
            self._close(watermark, new_watermark, batch_id)

    def _first_open_hour(self, batch_id: int) -> int:
        """Return the bucket index of the earliest hour that was open before this batch."""
        self._progress.recover()
        progress = self._progress.read().first() if self._progress.exists() else None
        if progress is None:
            return _MIN_HOUR_SENTINEL
        return progress.before if progress.batch_id == batch_id else progress.after

    def _close(self, start_hour: int, stop_hour: int, batch_id: int) -> None:
        if not self.totals.present([f"batch_id={batch_id}"]):
            in_range = time_bucket("transaction_date", HOUR).between(
                start_hour, stop_hour - 1
            )
            sales = self.waiting.read_rows().filter(in_range).distinct()
            totals = sales.groupBy(sale_hour(), "store_id").agg(
                F.count("*").alias("sale_count"),
                F.sum("quantity").alias("units_sold"),
                F.sum("total_amount").alias("revenue"),
            )
            self.totals.overwrite_partitions(with_batch_id(totals, batch_id))
        progress = self.lake.spark.sql(
            f"SELECT 0 AS id, {start_hour}L AS before, {stop_hour}L AS after"
        )
        upsert(self._progress, with_batch_id(progress, batch_id), ["id"])
        # The latest sale is in an open hour, so all but the last two date partitions are closed.
        if expired_partitions := self.waiting.location.find("sale_date=*")[:-2]:
            self.waiting.overwrite_partitions(
                self.waiting.read(partitions=[]), expired_partitions
            )


def start_closed_hours(
    topic: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Append each store's hourly totals once, when event time is an hour past the window's end.

    Records that are malformed, undated, future-dated, sent late or delivered after their hour closed
    are quarantined with a reason and do not advance the watermark. No records are lost.
    """
    hourly_totals = FinalizedHourlyTotals(lake)
    records = decode_sales(topic).select(
        *RECORD_KEY, "msg_time", "msg_value", *SALES.columns
    )
    query = start_foreach_batch(
        records, hourly_totals.take, lake, "closed_hours", every
    )
    return StreamJob([query], hourly_totals.totals.read_rows)


def start_feed_health(
    topic: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Track volume, malformed messages and delay in one-hour windows sliding every five minutes."""
    table = lake.table("quality", "feed_health", monthly_partitioning("window_start"))
    counts = {
        "record_count": F.count("*"),
        "unreadable_count": count_if(~col("readable")),
        "late_count": count_if(col("delay") > ALLOWED_LATENESS.total_seconds()),
    }

    def update_metrics(batch: DataFrame, batch_id: int) -> None:
        window_metrics = (
            deduplicate_batch(batch, batch_id, lake, "feed_health")
            .groupBy(window("msg_time", "1 hour", "5 minutes"))
            .agg(*[count.alias(name) for name, count in counts.items()], F.max("delay"))
            .select("window.*", *counts, "max(delay)")
            .toDF("window_start", "window_end", *counts, "max_delay_seconds")
        )
        keys = ["window_start", "window_end"]
        upsert_totals(
            table, window_metrics, keys, batch_id, maxima=["max_delay_seconds"]
        )

    delay_seconds = when(
        col("readable"),
        count_whole_intervals(_arrival_delay_micros(), timedelta(seconds=1)),
    )
    records = decode_sales(topic).select(
        *RECORD_KEY, "msg_time", "readable", delay_seconds.alias("delay")
    )
    query = start_foreach_batch(records, update_metrics, lake, "feed_health", every)
    return StreamJob([query], lambda: table.read_rows().drop("batch_id"))


def start_hourly_uniques(
    topic: DataFrame, dimensions: Dimensions, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Maintain approximate distinct counts per hour and region using three bounded-size sketches."""
    sales = decode_sales(topic).filter(
        col("readable") & col("transaction_date").isNotNull()
    )
    estimates = (
        dimensions.master.with_store(sales)
        .groupBy(sale_hour(), "region")
        .agg(
            estimated_distinct("transaction_id").alias("transactions"),
            estimated_distinct("customer_id").alias("customers"),
            estimated_distinct("product_id").alias("products"),
        )
    )
    table = lake.table(
        "gold", "sales/hourly_uniques", monthly_partitioning("sale_hour")
    )

    def upsert_estimates(batch: DataFrame, _: int) -> None:
        partitions = table.partitions_of(batch)
        upsert(
            table, batch, ["sale_hour", "region"], within=partitions, match_nulls=True
        )

    query = start_foreach_batch(
        estimates, upsert_estimates, lake, "hourly_uniques", every
    )
    return StreamJob([query], table.read_rows)


def closed_hours(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Append each store's hourly totals once final, for consumers that cannot handle updates."""
    topic = RawData(spark, data_dir).stream("sales_topic")
    return start_closed_hours(topic, Lake(spark, lake_root)).finish()


def feed_health(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Monitor the sales topic's volume, malformed messages and delay over each trailing hour."""
    topic = RawData(spark, data_dir).stream("sales_topic")
    return start_feed_health(topic, Lake(spark, lake_root)).finish()


def hourly_uniques(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Estimate distinct sales, customers and products per hour and region using bounded state."""
    raw = RawData(spark, data_dir)
    return start_hourly_uniques(
        raw.stream("sales_topic"), raw, Lake(spark, lake_root)
    ).finish()


def _arrival_delay_micros() -> Column:
    return micros_between("transaction_date", "msg_time")


def _rejection_reason() -> Column:
    return (
        when(col(SALES.key).isNull(), "unreadable")
        .when(col("transaction_date").isNull(), "undated")
        .when(_arrival_delay_micros() < 0, "dated_ahead")
        .when(_arrival_delay_micros() > micros(ALLOWED_LATENESS), "late")
    )
