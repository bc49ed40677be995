"""Inventory replenishment reports: days of supply, restock orders and inter-store transfers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    last,
    lead,
    when,
    zeroifnull,
)

from tillhouse.functions.measures import safe_divide
from tillhouse.functions.stock import (
    low_stock_threshold,
    needs_restock,
    overstock_threshold,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.reuse import materialize
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.schemas import STORE_PRODUCT_KEY
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData

SUPPLY_DAYS = 28


def compute_days_of_supply(
    inventory: DataFrame, recent_sales: DataFrame, master: MasterData
) -> DataFrame:
    """Compute days of supply per store and product. Expects the last four weeks of net sales."""
    stock = inventory.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sum("quantity").alias("on_hand")
    )
    units_sold = recent_sales.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sum("quantity").alias("units")
    )
    on_hand = col("on_hand")
    units = zeroifnull("units")
    return master.describe(stock.join(units_sold, STORE_PRODUCT_KEY, "left")).select(
        *STORE_PRODUCT_KEY,
        on_hand,
        units.alias("units_28d"),
        when(units > 0, safe_divide(SUPPLY_DAYS * on_hand, units)).alias(
            "days_of_supply"
        ),
        ((zeroifnull(on_hand) > 0) & (units <= 0)).alias("dead_stock"),
        (on_hand * col("unit_cost")).cast("decimal(32,2)").alias("stock_value"),
    )


def compute_reorder_quantities(inventory: DataFrame, master: MasterData) -> DataFrame:
    """Compute units and cost per store and product to refill low-stock records to their maximum."""
    shortfall = col("max_stock_level").cast("bigint") - col("quantity")
    quantities = (
        inventory.filter(needs_restock() & (shortfall > 0))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(count("*").alias("record_count"), F.sum(shortfall).alias("order_units"))
    )
    cost = (
        (col("order_units") * col("unit_cost"))
        .cast("decimal(32,2)")
        .alias("order_cost")
    )
    orders = materialize(
        master.describe(quantities).select(*quantities.columns, cost), "orders"
    )
    store_totals = orders.groupBy("store_id").agg(
        F.sum("order_cost").cast("decimal(32,2)").alias("store_order_cost")
    )
    return skew_aware_join(orders, store_totals, ["store_id"], "inner")


def plan_transfers(inventory: DataFrame, master: MasterData) -> DataFrame:
    """Match the largest deficits to the largest surpluses within each region and product.

    Deficits and surpluses each get a running total. Every interval between two consecutive totals,
    from either side, is one transfer. Each window partition has at most one row per store.
    """
    region_window = Window.partitionBy("region", "product_id")
    has_surplus = col("surplus") > 0
    units = F.abs("surplus")
    running_window = region_window.orderBy(units.desc(), "store_id").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def running_total(condition: Column) -> Column:
        return when(condition, F.sum(when(condition, units)).over(running_window))

    boundaries = _find_stock_imbalances(inventory, master).withColumn(
        "end", coalesce(running_total(has_surplus), running_total(~has_surplus))
    )
    descending_window = region_window.orderBy(desc("end"), has_surplus)

    def next_store(condition: Column) -> Column:
        fill_window = descending_window.rowsBetween(Window.unboundedPreceding, 0)
        return last(when(condition, col("store_id")), ignorenulls=True).over(
            fill_window
        )

    return boundaries.select(
        "region",
        "product_id",
        next_store(has_surplus).alias("from_store_id"),
        next_store(~has_surplus).alias("to_store_id"),
        (col("end") - lead("end", default=0).over(descending_window)).alias("units"),
    ).filter("units > 0 AND from_store_id IS NOT NULL AND to_store_id IS NOT NULL")


def _find_stock_imbalances(inventory: DataFrame, master: MasterData) -> DataFrame:
    """Find over- and understocked store-product pairs. A negative ``surplus`` is a deficit."""
    level_columns = ["quantity", "min_stock_level", "max_stock_level"]
    stock = inventory.dropna(subset=level_columns).groupBy(*STORE_PRODUCT_KEY)
    stock = stock.agg(*[F.sum(name).alias(name) for name in level_columns])
    quantity = col("quantity")
    low = ceil(low_stock_threshold())
    high = greatest(low, floor(overstock_threshold()))
    surplus = when(quantity < low, quantity - low).when(
        quantity > high, quantity - high
    )
    enriched = master.describe(stock)
    return enriched.select(
        "region", *STORE_PRODUCT_KEY, surplus.cast("bigint").alias("surplus")
    ).dropna()


def inventory_days_of_supply(
    spark: SparkSession, data_dir: str, last_day: date = TRADING_DAYS.last
) -> DataFrame:
    """Report days of supply per store and product, and flag dead stock."""
    raw = RawData(spark, data_dir)
    recent_sales = raw.sales_of(Period.ending(last_day, SUPPLY_DAYS))
    return compute_days_of_supply(raw.inventory, recent_sales, raw.master)


def restock_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each store's replenishment order, with line costs and the order total."""
    raw = RawData(spark, data_dir)
    return compute_reorder_quantities(raw.inventory, raw.master)


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from overstocked to understocked stores in a region, ahead of reordering."""
    raw = RawData(spark, data_dir)
    return plan_transfers(raw.inventory, raw.master)
