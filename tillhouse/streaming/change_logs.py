"""Tables maintained from the CDC logs. Each row reflects the latest change for its id."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tillhouse.functions.dates import sale_date
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import union_all
from tillhouse.plans.daily_summary import SUMMARY_KEY
from tillhouse.plans.dimensions import enrich_inventory
from tillhouse.schemas import INVENTORY, SALES
from tillhouse.sources.lake import Lake, monthly_partitioning
from tillhouse.sources.master import Dimensions
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table
from tillhouse.streaming.mirror import (
    BY_SALE_DATE_AND_BATCH,
    AppliedBatch,
    ChangeFeed,
    MirrorTable,
    lookup_by_keys,
)
from tillhouse.streaming.runner import BY_BATCH, StreamJob
from tillhouse.streaming.totals import upsert_totals, sum_or_null, signed_sum

_INPUT_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "store_id",
    "customer_id",
    "total_amount",
]
_METRIC_COLUMNS = [
    "daily_revenue",
    "transaction_count",
    "customer_count",
    "avg_basket_size",
]


def start_current_sales(
    log: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Maintain a table of current sales by applying inserts, updates and deletes."""
    table = lake.table("silver", "sales/current", BY_SALE_DATE_AND_BATCH)
    query = MirrorTable(ChangeFeed.of_change_log(log, SALES), table, lake).start(every)
    return StreamJob([query], table.read_rows)


def start_live_inventory(
    log: DataFrame, dimensions: Dimensions, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Keep the store inventory dimension up to date.

    Records are partitioned by the date and batch of their last update, so a change rewrites only
    the record's previous partition.
    """
    partitions = {"update_date": "to_date(last_updated)", **BY_BATCH}
    table = lake.table("marts", "live_store_inventory", partitions)

    def enrich_records(df: DataFrame) -> DataFrame:
        return enrich_inventory(df, dimensions.master)

    query = MirrorTable(
        ChangeFeed.of_change_log(log, INVENTORY), table, lake, shape=enrich_records
    ).start(every)
    return StreamJob([query], table.read_rows)


def start_live_daily_summary(
    log: DataFrame, dimensions: Dimensions, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Update the daily summary incrementally, adding new rows and subtracting removed ones."""
    sales_table = lake.table("silver", "sales/daily_basis", BY_SALE_DATE_AND_BATCH)
    summary_table = lake.table(
        "marts", "live_daily_sales_summary", monthly_partitioning("sale_date")
    )

    def prepare_sales(df: DataFrame) -> DataFrame:
        return dimensions.master.describe(df.dropna(subset="transaction_date")).select(
            *_INPUT_COLUMNS
        )

    def update_summary(batch: AppliedBatch) -> None:
        deltas_df = _compute_daily_deltas(
            batch.changes.select("*", sale_date()), sales_table
        )
        upsert_totals(
            summary_table,
            deltas_df,
            SUMMARY_KEY,
            batch.batch_id,
            finish=_compute_daily_metrics,
        )

    query = MirrorTable(
        ChangeFeed.of_change_log(log, SALES), sales_table, lake, prepare_sales
    ).start(every, then=update_summary)
    return StreamJob(
        [query], lambda: summary_table.read().select(*SUMMARY_KEY, *_METRIC_COLUMNS)
    )


def current_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Replicate the shop database's sales from their change log, including deletes."""
    log = RawData(spark, data_dir).stream("sales_cdc")
    return start_current_sales(log, Lake(spark, lake_root)).finish()


def live_inventory(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain the store inventory dimension and its stock status from the change log."""
    raw = RawData(spark, data_dir)
    return start_live_inventory(
        raw.stream("inventory_cdc"), raw, Lake(spark, lake_root)
    ).finish()


def live_daily_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain the daily summary as sales are added, corrected, moved or deleted."""
    raw = RawData(spark, data_dir)
    return start_live_daily_summary(
        raw.stream("sales_cdc"), raw, Lake(spark, lake_root)
    ).finish()


def _compute_daily_deltas(changes_df: DataFrame, sales_table: Table) -> DataFrame:
    """Compute deltas per store and day from signed changes already applied to ``sales_table``.

    The distinct customer count rises with a customer's first sale for a store and day, and falls
    when their last one is removed.
    """
    customer_keys = [*SUMMARY_KEY, "customer_id"]
    signed_df = changes_df.select(*customer_keys, "sign").dropna()
    stored_df = lookup_by_keys(sales_table, signed_df, customer_keys).select(
        *customer_keys, lit(1).alias("held")
    )
    count_after = count("held")
    count_before = count("held") - F.sum("sign")
    delta = (count_after > 0).cast("bigint") - (count_before > 0).cast("bigint")
    customer_deltas_df = (
        union_all([signed_df, stored_df])
        .groupBy(*customer_keys)
        .agg(delta.alias("customers"))
    )
    return (
        union_all([changes_df, customer_deltas_df])
        .groupBy(*SUMMARY_KEY)
        .agg(
            *signed_sum("total_amount", "daily_revenue", "decimal(20,2)"),
            F.sum("sign").alias("transaction_count"),
            zeroifnull(F.sum("customers")).alias("customer_count"),
        )
    )


def _compute_daily_metrics(totals: DataFrame) -> DataFrame:
    return (
        totals.filter("transaction_count > 0")
        .withColumn("daily_revenue", sum_or_null("daily_revenue"))
        .withColumn(
            "avg_basket_size", safe_divide("daily_revenue", "daily_revenue_count")
        )
    )
