"""Sessionize streamed sales into store visits per customer.

Visits are split into daily segments, so a batch recomputes only the affected visitors and dates.
The few segments near midnight are merged per night. Only visits that span consecutive midnights,
such as those of a web shop house account, need a further merge, which uses one row per night.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lit,
    to_date,
    when,
)

from tillhouse.functions.dates import micros, micros_between, sale_date, time_bucket
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import cached
from tillhouse.operators.upsert import upsert
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table, collect_partition_paths
from tillhouse.streaming.mirror import (
    BY_SALE_DATE_AND_BATCH,
    AppliedBatch,
    ChangeFeed,
    MirrorTable,
    lookup_by_keys,
)
from tillhouse.streaming.runner import BY_BATCH, StreamJob, with_batch_id

# Session gap: a longer period of inactivity starts a new visit.
VISIT_GAP = timedelta(minutes=30)

_VISITOR_KEYS = ["customer_id", "store_id"]
_BY_VISIT_DATE = {"sale_date": "to_date(visit_start)", **BY_BATCH}
_BY_NIGHT = {"goes_on": "goes_on", "night": "night"}
_WHOLE, _GOING_ON = "goes_on=0", "goes_on=1"


def sessionize_by_day(sales: DataFrame) -> DataFrame:
    """Sessionize sales into visits per customer and store, split at midnight.

    Sales in the same gap-sized time bucket always belong to the same visit. Pre-aggregating them
    leaves at most 48 rows per visitor per day, regardless of sales volume.
    """
    buckets = (
        sales.dropna(subset=[*_VISITOR_KEYS, "transaction_date"])
        .groupBy(
            *_VISITOR_KEYS, sale_date(), time_bucket("transaction_date", VISIT_GAP)
        )
        .agg(
            *_visit_aggregates(
                "transaction_date", "transaction_date", lit(1), "total_amount"
            )
        )
    )
    return merge_adjacent_visits(buckets, [*_VISITOR_KEYS, "sale_date"])


def merge_overnight_visits(segments: DataFrame) -> DataFrame:
    """Merge visit segments across each midnight and flag visits that reach another midnight.

    ``night`` is the date that starts at that midnight. An all-day segment appears in both of its
    nights, but its sales are counted only in the first.
    """
    day = col("sale_date")
    near_day_start = _padded_start_date() < day
    near_day_end = _padded_end_date() > day
    morning_segments = segments.filter(near_day_start).withColumn("night", day)
    evening_metrics = {
        name: when(~near_day_start, col(name)) for name in ("sale_count", "revenue")
    }
    evening_segments = segments.filter(near_day_end).withColumns(
        {"night": date_add(day, 1), **evening_metrics}
    )
    merged = merge_adjacent_visits(
        morning_segments.unionByName(evening_segments), [*_VISITOR_KEYS, "night"]
    )
    return merged.withColumn("goes_on", (_count_midnights_spanned() > 1).cast("int"))


def merge_adjacent_visits(segments: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's visit segments that are at most ``VISIT_GAP`` apart."""
    window = Window.partitionBy(*keys).orderBy("visit_start")
    gap = micros_between(lag("visit_end").over(window), "visit_start")
    return (
        segments.withColumn("opens", gap > micros(VISIT_GAP))
        .withColumn("visit_no", count_if("opens").over(window))
        .groupBy(*keys, "visit_no")
        .agg(
            *_visit_aggregates("visit_start", "visit_end", col("sale_count"), "revenue")
        )
        .drop("visit_no")
    )


def start_visits(
    topic: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Maintain visits from the sales topic. A late-arriving sale may merge two visits into one."""
    sales = lake.table("silver", "sales/visit_basis", BY_SALE_DATE_AND_BATCH)
    night_segments = lake.table("silver", "customer/night_visit_pieces", _BY_VISIT_DATE)
    day_visits = lake.table("gold", "customer/day_visits", _BY_VISIT_DATE)
    night_visits = lake.table("gold", "customer/night_visits", _BY_NIGHT)
    long_visits = lake.table("gold", "customer/long_visits")

    def replace_visits(
        table: Table, visits: DataFrame, affected_keys: DataFrame, partitions: set[str]
    ) -> None:
        upsert(
            table,
            visits,
            affected_keys.columns,
            withdrawn=affected_keys,
            within=partitions,
        )

    def recompute_days(days: DataFrame, batch_id: int) -> None:
        partitions = collect_partition_paths(days, "sale_date")
        near_midnight = _count_midnights_spanned() > 0
        segments = with_batch_id(
            sessionize_by_day(lookup_by_keys(sales, days, days.columns)), batch_id
        )
        with cached(segments):
            writes = [
                partial(
                    replace_visits,
                    day_visits,
                    segments.filter(~near_midnight),
                    days,
                    partitions,
                ),
                partial(
                    replace_visits,
                    night_segments,
                    segments.filter(near_midnight),
                    days,
                    partitions,
                ),
            ]
            run_concurrently(lake.spark, writes)

    def recompute_nights(nights: DataFrame) -> None:
        adjacent_days = explode(array(date_sub("night", 1), "night")).alias("sale_date")
        segment_keys = nights.select(*_VISITOR_KEYS, adjacent_days)
        merged = merge_overnight_visits(
            lookup_by_keys(night_segments, segment_keys, segment_keys.columns)
        )
        night_paths = collect_partition_paths(nights, "night")
        partitions = {
            f"{prefix}/{path}" for prefix in (_WHOLE, _GOING_ON) for path in night_paths
        }
        replace_visits(
            night_visits,
            merged.join(nights, nights.columns, "left_semi"),
            nights,
            partitions,
        )

    def recompute_visits(batch: AppliedBatch) -> None:
        with cached(
            batch.changes.select(*_VISITOR_KEYS, sale_date()).dropna().distinct()
        ) as days:
            recompute_days(days, batch.batch_id)
            adjacent_nights = array("sale_date", date_add("sale_date", 1))
            recompute_nights(
                days.select(*_VISITOR_KEYS, explode(adjacent_nights).alias("night"))
            )
        long_visits.overwrite(
            merge_adjacent_visits(night_visits.read([_GOING_ON]), _VISITOR_KEYS)
        )

    def read_all_visits() -> DataFrame:
        visit_dfs = [day_visits.read(), night_visits.read([_WHOLE]), long_visits.read()]
        return union_all(visit_dfs).select(*visit_dfs[-1].columns)

    query = MirrorTable(ChangeFeed.of_sales_topic(topic), sales, lake).start(
        every, then=recompute_visits
    )
    return StreamJob([query], read_all_visits)


def customer_visits(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Group each customer's sales into store visits for accurate visit counts and basket values."""
    topic = RawData(spark, data_dir).stream("sales_topic")
    return start_visits(topic, Lake(spark, lake_root)).finish()


def _padded_start_date() -> Column:
    return to_date(col("visit_start") - lit(VISIT_GAP))


def _padded_end_date() -> Column:
    return to_date(col("visit_end") + lit(VISIT_GAP))


def _count_midnights_spanned() -> Column:
    return datediff(_padded_end_date(), _padded_start_date())


def _visit_aggregates(
    start_column: str, end_column: str, sale_count: Column, amount_column: str
) -> list[Column]:
    return [
        F.min(start_column).alias("visit_start"),
        F.max(end_column).alias("visit_end"),
        F.sum(sale_count).alias("sale_count"),
        F.sum(amount_column).cast("decimal(20,2)").alias("revenue"),
    ]
