"""Exact hourly sales metrics from the sales topic, including arbitrarily late sales.

The metrics are additive, so each batch adds its new sales to the stored totals and subtracts those
superseded by an out-of-order record. No other sales are read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import sale_hour
from tillhouse.functions.measures import safe_divide
from tillhouse.sources.lake import Lake
from tillhouse.sources.master import Dimensions, MasterData
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table
from tillhouse.streaming.mirror import (
    BY_SALE_DATE_AND_BATCH,
    AppliedBatch,
    ChangeFeed,
    MirrorTable,
)
from tillhouse.streaming.runner import StreamJob
from tillhouse.streaming.totals import upsert_totals, sum_or_null, signed_sum

_GROUP_KEYS = ["sale_hour", "store_id", "product_category"]
_INPUT_COLUMNS = [
    "transaction_id",
    "transaction_date",
    "quantity",
    "total_amount",
    *_GROUP_KEYS[1:],
]
_OUTPUT_COLUMNS = [
    "sale_hour",
    "store_id",
    "store_name",
    "region",
    "product_category",
    "transactions",
    "units_sold",
    "revenue",
    "avg_transaction_value",
]


def add_batch(hours: Table, batch: AppliedBatch, master: MasterData) -> None:
    """Apply a batch's signed sales changes to the hourly totals."""

    def compute_metrics(totals_df: DataFrame) -> DataFrame:
        stores_df = master.stores.select("store_id", "store_name", "region")
        return (
            totals_df.filter("transactions > 0")
            .join(stores_df, "store_id", "left")
            .withColumns(
                {name: sum_or_null(name) for name in ("units_sold", "revenue")}
            )
            .withColumn(
                "avg_transaction_value", safe_divide("revenue", "revenue_count")
            )
        )

    deltas_df = batch.changes.groupBy(sale_hour(), *_GROUP_KEYS[1:]).agg(
        F.sum("sign").alias("transactions"),
        *signed_sum("quantity", "units_sold", "bigint"),
        *signed_sum("total_amount", "revenue", "decimal(20,2)"),
    )
    upsert_totals(hours, deltas_df, _GROUP_KEYS, batch.batch_id, finish=compute_metrics)


def start_hourly_sales(
    topic: DataFrame, dimensions: Dimensions, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Maintain exact metrics per hour, store and category, counting each sale in the topic once."""
    sales_table = lake.table("silver", "sales/hourly_basis", BY_SALE_DATE_AND_BATCH)
    hourly_table = lake.table(
        "marts", "hourly_sales", {"sale_date": "to_date(sale_hour)"}
    )

    def prepare_sales(df: DataFrame) -> DataFrame:
        return dimensions.master.describe(df.dropna(subset="transaction_date")).select(
            *_INPUT_COLUMNS
        )

    mirror = MirrorTable(
        ChangeFeed.of_sales_topic(topic), sales_table, lake, shape=prepare_sales
    )
    query = mirror.start(
        every, lambda batch: add_batch(hourly_table, batch, dimensions.master)
    )
    return StreamJob([query], lambda: hourly_table.read().select(*_OUTPUT_COLUMNS))


def hourly_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain exact metrics per hour, store and category; late sales update their event hour."""
    raw = RawData(spark, data_dir)
    return start_hourly_sales(
        raw.stream("sales_topic"), raw, Lake(spark, lake_root)
    ).finish()
