"""Inventory history, reconstructed from all loaded versions of the inventory records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    greatest,
    inline,
    lead,
    lit,
    min_by,
    struct,
    to_date,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import micros, micros_between, time_bucket
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.latest import get_first_per_key
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import TIME_SLOT, as_of_join, forward_fill
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.schemas import INVENTORY, LOADED_AT, STORE_PRODUCT_KEY
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData


def find_stockouts(staging: DataFrame) -> DataFrame:
    """Find each inventory record's runs of consecutive snapshots with quantity at or below zero.

    The next in-stock timestamp is backward-filled onto each out-of-stock snapshot. Snapshots that
    share that timestamp form one episode.
    """
    valid_rows = staging.dropna(subset=["last_updated", "quantity"])
    snapshots = get_first_per_key(
        valid_rows, ["inventory_id", "last_updated"], [desc(LOADED_AT)]
    )
    in_stock = col("quantity") > 0
    snapshots = snapshots.withColumns(
        {
            "back_at": when(in_stock, col("last_updated")),
            "age": -unix_micros("last_updated"),
        }
    )
    reverse_bucket = -time_bucket("last_updated", TIME_SLOT)
    episodes = (
        forward_fill(snapshots, ["inventory_id"], ["age"], reverse_bucket, "back_at")
        .filter(~in_stock)
        .groupBy("inventory_id", "back_at")
        .agg(
            F.min("last_updated").alias("out_since"),
            min_by(struct("product_id", "store_id"), "last_updated").alias("shelf"),
            count("*").alias("reading_count"),
            F.min("quantity").alias("lowest_quantity"),
        )
    )
    hours = micros_between("out_since", "back_at") / micros(timedelta(hours=1))
    return episodes.select(
        "inventory_id",
        "out_since",
        "shelf.*",
        "back_at",
        "reading_count",
        "lowest_quantity",
        hours.alias("hours_out"),
    )


def compute_closing_stock(
    staging: DataFrame, master: MasterData, period: Period
) -> DataFrame:
    """Compute each store's closing stock for every day of the period.

    A snapshot is added as a delta on the day it takes effect and subtracted when it is superseded.
    A running sum covers the days in between, which avoids exploding records into one row per day.
    """
    effective_date = greatest(to_date("last_updated"), lit(period.first))
    snapshots = staging.filter(Period.through(period.last).contains("last_updated"))
    latest_first = [desc("last_updated"), desc(LOADED_AT)]
    closing_snapshots = get_first_per_key(
        snapshots.withColumn("day", effective_date),
        ["inventory_id", "day"],
        latest_first,
    )
    # Each record has at most one row per day of the period, which bounds the window partition size.
    replaced_on = lead("day").over(Window.partitionBy("inventory_id").orderBy("day"))
    enriched = master.with_product(
        closing_snapshots.withColumn("replaced_on", replaced_on)
    )

    def build_delta(date_column: str, sign: int) -> Column:
        return struct(col(date_column).alias("stock_date"), lit(sign).alias("sign"))

    sign = col("sign")
    quantity = col("quantity").cast("bigint")
    measures = {
        "record_count": sign,
        "units_on_hand": sign * quantity,
        "stock_value": sign * quantity * col("unit_cost"),
        "out_of_stock": when(quantity <= 0, sign),
    }
    daily_deltas = (
        enriched.filter(quantity.isNotNull())
        .select(
            "*", inline(array(build_delta("day", 1), build_delta("replaced_on", -1)))
        )
        .groupBy("store_id", "stock_date")
        .agg(*[F.sum(value).alias(name) for name, value in measures.items()])
    )
    running_window = Window.partitionBy("store_id").orderBy("stock_date")
    return (
        master.stores.select("store_id", period.each_day().alias("stock_date"))
        .join(daily_deltas, ["store_id", "stock_date"], "left")
        .withColumns(
            {name: zeroifnull(F.sum(name).over(running_window)) for name in measures}
        )
        .withColumn("stock_value", col("stock_value").cast("decimal(32,2)"))
    )


def find_oversold_sales(sales: DataFrame, staging: DataFrame) -> DataFrame:
    """Find sales whose quantity exceeds the latest prior snapshot for their store and product."""
    valid_rows = staging.dropna(subset=[*STORE_PRODUCT_KEY, "last_updated", "quantity"])
    latest_first = [desc(LOADED_AT), desc("inventory_id")]
    snapshots = get_first_per_key(
        valid_rows, [*STORE_PRODUCT_KEY, "last_updated"], latest_first
    ).select(
        *STORE_PRODUCT_KEY,
        "inventory_id",
        col("quantity").alias("book_quantity"),
        col("last_updated").alias("book_time"),
    )
    sales = sales.select(
        "transaction_id", *STORE_PRODUCT_KEY, "transaction_date", "quantity"
    )
    # Prefilter to reduce the sort: only sales above their key's all-time minimum stock can qualify.
    min_stock = valid_rows.groupBy(*STORE_PRODUCT_KEY).agg(
        F.min("quantity").alias("lowest")
    )
    candidates = skew_aware_join(
        sales.filter(col("quantity") > 0), min_stock, STORE_PRODUCT_KEY, "inner"
    )
    candidates = candidates.filter(col("quantity") > col("lowest")).select(
        *sales.columns
    )
    candidates = materialize(candidates, "suspects")
    return (
        as_of_join(
            candidates,
            snapshots,
            STORE_PRODUCT_KEY,
            "transaction_date",
            "book_time",
            strictly_before=True,
        )
        .filter(col("quantity") > col("match.book_quantity"))
        .select(*sales.columns, "match.*")
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each inventory record's stockout episodes and their durations."""
    return find_stockouts(RawData(spark, data_dir).staging(INVENTORY))


def daily_stock_value(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Report each store's daily closing stock and its value at cost."""
    raw = RawData(spark, data_dir)
    return compute_closing_stock(raw.staging(INVENTORY), raw.master, period)


def sales_beyond_book_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales that exceed book stock at the time of sale, a sign of inaccurate records."""
    raw = RawData(spark, data_dir)
    return find_oversold_sales(raw.sales, raw.staging(INVENTORY))
