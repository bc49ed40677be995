"""Hourly sales dashboard for the last 24 hours, recomputed from the landed sales files."""

from __future__ import annotations

import logging
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit

from tillhouse.functions.dates import sale_hour
from tillhouse.functions.measures import exact_mean
from tillhouse.operators.upsert import greatest_time, filter_after_watermark
from tillhouse.schemas import LOADED_AT, SALES, to_ddl
from tillhouse.sources.external import ExternalTable
from tillhouse.sources.lake import Lake, calendar_partitioning
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table

log = logging.getLogger(__name__)

LOOKBACK_WINDOW = timedelta(days=1)


def dashboard_table(lake: Lake) -> Table:
    """Return the sales dashboard table."""
    return lake.table("marts", "realtime_sales_dashboard")


def landed_sales_view(lake: Lake, path: str) -> ExternalTable:
    """Return an external table over landed sales files, partitioned by year, month and day."""
    schema = to_ddl({**SALES.columns, "year": "int", "month": "int", "day": "int"})
    return ExternalTable(
        lake.spark, f"{lake.name}_landed_sales", path, schema, partitioned=True
    )


def summarize_hours(sales: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate sales by hour, store and category. Only ``transactions`` ignores duplicate ids."""
    return (
        master.describe(sales.filter(col("transaction_date").isNotNull()))
        .groupBy(sale_hour(), "store_id", "store_name", "region", "product_category")
        .agg(
            count_distinct(SALES.key).alias("transactions"),
            F.sum("quantity").alias("units_sold"),
            F.sum("total_amount").alias("revenue"),
            exact_mean("total_amount").alias("avg_transaction_value"),
        )
    )


def refresh_dashboard(
    landed: ExternalTable, master: MasterData, lake: Lake, now: datetime
) -> str:
    """Discover new files, overwrite the dashboard and return a status message.

    File listing skips partitions older than the lookback window.
    """
    since = (now - LOOKBACK_WINDOW).astimezone(UTC)
    recent_sales = landed.refresh(since.date()).filter(col("transaction_date") >= since)
    hourly_sales = summarize_hours(recent_sales, master).withColumn(
        "refreshed_at", lit(now)
    )
    dashboard_table(lake).overwrite(hourly_sales)
    message = f"The sales dashboard was refreshed at {now.isoformat()}."
    log.info(message)
    return message


def refreshed_dashboard(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = datetime(2024, 3, 4, 12, 35, tzinfo=UTC),
    earlier_refresh: datetime | None = datetime(2024, 3, 3, 2, tzinfo=UTC),
) -> DataFrame:
    """Land new sales and recompute the dashboard for the last 24 hours, dropping older hours.

    If ``earlier_refresh`` is set, first replay a refresh using the rows loaded as of that time.
    """
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    by_day = calendar_partitioning("transaction_date", "year", "month", "day")
    landing_table = lake.table(
        "bronze", "sales/landed", {**by_day, "loaded_after": "loaded_after"}
    )
    landed = landed_sales_view(lake, str(landing_table.location))

    def land_and_refresh(sales: DataFrame, refresh_time: datetime) -> None:
        # Partition each batch by its starting watermark, so a retry overwrites the same partitions.
        watermark = landing_table.marks().get("sales")
        batch = filter_after_watermark(sales, LOADED_AT, watermark)
        if (max_loaded_at := greatest_time(batch, LOADED_AT)) is not None:
            landing_table.overwrite_partitions(
                batch.withColumn("loaded_after", lit(watermark).cast("bigint"))
            )
            landing_table.set_marks({"sales": max_loaded_at})
        refresh_dashboard(landed, raw.master, lake, refresh_time)

    loads = raw.staging(SALES)
    if earlier_refresh:
        land_and_refresh(
            loads.filter(col(LOADED_AT) <= earlier_refresh), earlier_refresh
        )
    land_and_refresh(loads, now)
    return dashboard_table(lake).read()
