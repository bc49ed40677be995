"""The silver layer: validated sales, stock positions and revenue by store."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, when

from tillhouse.functions.dates import days_until, sale_date
from tillhouse.functions.stock import stock_status
from tillhouse.operators.latest import get_first_per_key, latest_of_rare
from tillhouse.periods import EARLIEST_SALE, NOW, TODAY
from tillhouse.schemas import INVENTORY, LOADED_AT, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import BY_SALE_DATE, Lake
from tillhouse.sources.raw import RawData


def revenue_by_store(sales: DataFrame) -> DataFrame:
    """Aggregate revenue and transaction count by store, without deduplicating."""
    return sales.groupBy("store_id").agg(
        F.sum("total_amount").alias("total_revenue"),
        count("transaction_id").alias("transaction_count"),
    )


def reject_reason(now: datetime) -> Column:
    """Return the first check a sale fails (store, amount or date), or null if it is valid."""
    checks = {
        "store": col("store_id").isNotNull(),
        "amount": col("total_amount") > 0,
        "date": col("transaction_date").between(EARLIEST_SALE, now),
    }
    return coalesce(
        *[when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    )


def get_stock_positions(staging: DataFrame, today: date) -> DataFrame:
    """Return the latest inventory record per product and store, with its age and stock status."""
    keys = ["product_id", "store_id"]
    newest_first = [desc("last_updated"), desc(LOADED_AT), desc("inventory_id")]
    return get_first_per_key(staging.dropna(subset=keys), keys, newest_first).select(
        *INVENTORY.columns,
        days_until(today, "last_updated").alias("days_since_update"),
        stock_status().alias("inventory_status"),
    )


def store_revenue_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Aggregate the raw sales by store and publish the result to the silver layer."""
    sales = spark.read.parquet(RawData(spark, data_dir).path(SALES.staging_table))
    return Lake(spark, lake_root).publish(
        revenue_by_store(sales), "silver", "sales/summary"
    )


def silver_sales(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Split the current sales into silver and quarantine tables, and return their union."""
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    reason = reject_reason(now)
    columns = [*SALES.columns, sale_date()]
    valid = raw.sales.filter(reason.isNull()).select(*columns)
    invalid = latest_of_rare(raw.staging(SALES), SALES.key, reason.isNotNull())
    invalid = invalid.select(*columns, reason.alias("reject_reason"))
    writes = [
        partial(lake.publish, valid, "silver", "sales/validated", BY_SALE_DATE),
        partial(lake.publish, invalid, "quarantine", "rejected_sales"),
    ]
    accepted, rejected = run_concurrently(spark, writes)
    return accepted.unionByName(rejected, allowMissingColumns=True)


def silver_inventory(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Publish the latest stock position of each product in each store to the silver layer."""
    positions = get_stock_positions(RawData(spark, data_dir).staging(INVENTORY), today)
    return Lake(spark, lake_root).publish(positions, "silver", "inventory/positions")
