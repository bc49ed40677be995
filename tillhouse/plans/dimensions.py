"""Full-refresh models: customer profiles, store inventory and product metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, when, zeroifnull

from tillhouse.functions.dates import days_until
from tillhouse.functions.measures import safe_divide
from tillhouse.functions.stock import stock_status
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.reuse import materialize
from tillhouse.periods import TODAY
from tillhouse.sources.lake import Lake
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData


def build_customer_profiles(
    customers: DataFrame, sales: DataFrame, today: date
) -> DataFrame:
    """Return every customer with totals aggregated from their current sales.

    Sales are aggregated before the join to avoid skew from hot keys such as house accounts.
    """
    totals = sales.groupBy("customer_id").agg(
        count("*").alias("sale_count"),
        F.sum("total_amount").alias("lifetime_spend"),
        F.max("transaction_date").alias("last_purchase_date"),
    )
    return customers.join(totals, "customer_id", "left").select(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "loyalty_tier",
        "registration_date",
        zeroifnull("sale_count").alias("total_transactions"),
        "lifetime_spend",
        "last_purchase_date",
        days_until(today, "last_purchase_date").alias("days_since_last_purchase"),
    )


def enrich_inventory(inventory: DataFrame, master: MasterData) -> DataFrame:
    """Add master data and stock status to inventory, dropping unknown products and stores."""
    return master.describe(inventory).select(
        "inventory_id",
        "product_id",
        "store_id",
        col("quantity").alias("current_quantity"),
        "min_stock_level",
        "max_stock_level",
        "product_name",
        "product_category",
        "unit_cost",
        col("list_price").alias("unit_price"),
        "store_name",
        "region",
        stock_status().alias("inventory_status"),
        "last_updated",
    )


def compute_product_metrics(sales: DataFrame, master: MasterData) -> DataFrame:
    """Compute each product's sales metrics, plus its revenue share and rank within its category."""
    totals = materialize(_aggregate_product_sales(sales, master), "product-totals")
    rank_keys = ["product_category", "revenue"]
    revenue_ranks = with_running_totals(
        totals.groupBy(*rank_keys).agg(
            count("*").alias("tied"), F.sum("revenue").alias("amount")
        ),
        keys=["product_category"],
        order=[desc("revenue")],
        amounts={"products": col("tied"), "revenue": col("amount")},
    ).select(
        *rank_keys,
        safe_divide("revenue", "total_revenue").alias("revenue_share"),
        (col("running_products") - col("tied") + 1).cast("int").alias("category_rank"),
    )
    return skew_aware_join(totals, revenue_ranks, rank_keys, "inner", match_nulls=True)


def _aggregate_product_sales(sales: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate sales by product before the product join, then apply unit cost to the totals."""
    is_complete = col("total_amount").isNotNull() & col("quantity").isNotNull()
    product_sales = (
        master.with_store(sales)
        .groupBy("product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_amount").alias("amount"),
            F.sum(when(is_complete, col("quantity"))).alias("complete_units"),
            F.sum(when(is_complete, col("total_amount"))).alias("complete_amount"),
            count_distinct("customer_id").alias("buyers"),
            F.max("transaction_date").alias("last_sale"),
        )
    )
    profit = col("complete_amount") - col("complete_units") * col("unit_cost")
    return master.products.join(product_sales, "product_id", "left").select(
        "product_id",
        "product_category",
        zeroifnull("units").alias("units_sold"),
        zeroifnull("amount").alias("revenue"),
        zeroifnull(profit).cast("decimal(32,2)").alias("gross_profit"),
        zeroifnull("buyers").alias("buyer_count"),
        "last_sale",
    )


def customer_profile(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    today: date = TODAY,
) -> DataFrame:
    """Rebuild the customer profiles: purchase count, lifetime spend and recency."""
    raw = RawData(spark, data_dir)
    profiles = build_customer_profiles(raw.customers, raw.sales, today)
    return Lake(spark, lake_root).publish(
        profiles, "intermediate", "int_customer_profile"
    )


def store_inventory(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the store inventory dimension, with the stock status of every record."""
    raw = RawData(spark, data_dir)
    inventory = enrich_inventory(raw.inventory, raw.master)
    return Lake(spark, lake_root).publish(inventory, "marts", "dim_store_inventory")


def product_metrics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the product metrics: units, revenue, profit, buyers, and category share and rank."""
    raw = RawData(spark, data_dir)
    metrics = compute_product_metrics(raw.sales, raw.master)
    return Lake(spark, lake_root).publish(
        metrics, "intermediate", "int_product_metrics"
    )
