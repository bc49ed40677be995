"""Completeness checks: load arrivals, late-arriving sales and fact table coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    greatest,
    isnull,
    lit,
    to_date,
    when,
)

from tillhouse.functions.dates import sale_date, sale_month
from tillhouse.functions.measures import safe_divide, sum_or_zero
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.latest import get_first_per_key
from tillhouse.periods import LOAD_DELAY, TRADING_DAYS, Period
from tillhouse.schemas import ENTITIES, LOADED_AT, SALES
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData


def check_load_arrivals(raw: RawData, period: Period) -> DataFrame:
    """For each staging table and business day, summarize the loads that arrived the next day.

    ``status`` is the first that applies, in order: missing, late, repeated, on_time.
    """
    business_day = date_sub(to_date(LOADED_AT), 1).alias("business_day")
    loads = union_all(
        raw.staging(entity)
        .filter(period.shifted(days=1).contains(LOADED_AT))
        .groupBy(lit(entity.staging_table).alias("table_name"), business_day, LOADED_AT)
        .count()
        for entity in ENTITIES
    )
    tables = raw.spark.tvf.explode(lit([entity.staging_table for entity in ENTITIES]))
    expected_loads = tables.toDF("table_name").withColumn(
        "business_day", period.each_day()
    )
    due_at = date_add("business_day", 1).cast("timestamp") + lit(LOAD_DELAY)
    status = (
        when(col("load_count") == 0, "missing")
        .when(col("first_loaded") > due_at, "late")
        .when(col("load_count") > 1, "repeated")
        .otherwise("on_time")
    )
    return (
        union_all([loads, expected_loads])
        .groupBy("table_name", "business_day")
        .agg(
            F.min(LOADED_AT).alias("first_loaded"),
            count(LOADED_AT).alias("load_count"),
            sum_or_zero("count").alias("row_count"),
        )
        .withColumn("status", status)
    )


def compute_arrival_delays(staging: DataFrame, period: Period) -> DataFrame:
    """Aggregate sales by store and arrival delay in nights, with the cumulative share loaded.

    Uses the first loaded version of each sale. Window partitions stay small because each store
    has at most one row per night of delay.
    """
    first_seen = get_first_per_key(staging, [SALES.key], [LOADED_AT])
    nights_late = greatest(datediff(LOADED_AT, sale_date()) - 1, lit(0))
    store_window = Window.partitionBy("store_id")
    running_count = F.sum("sale_count").over(store_window.orderBy("nights_late"))
    return (
        first_seen.filter(period.contains("transaction_date"))
        .groupBy("store_id", nights_late.alias("nights_late"))
        .agg(
            count("*").alias("sale_count"), sum_or_zero("total_amount").alias("revenue")
        )
        .withColumn(
            "share_known",
            safe_divide(running_count, F.sum("sale_count").over(store_window)),
        )
    )


def reconcile_sales_to_facts(sales: DataFrame, master: MasterData) -> DataFrame:
    """Aggregate monthly sales by ``outcome``: in the fact table, or the first exclusion reason.

    A ``misspelt_product`` id matches a known product after normalizing case and whitespace, so
    its sales are recoverable.
    """
    stores = master.stores.select("store_id", lit(True).alias("known_store"))
    products = master.products.select("product_id", lit(True).alias("known_product"))
    normalized_ids = products.select(
        normalize_text("product_id").alias("spelling"), "known_product"
    ).distinct()
    store_reject_reason = when(isnull("store_id"), "no_store").when(
        isnull("known_store"), "unknown_store"
    )
    outcome = coalesce(
        "store_fault",
        when(col("known_product"), "in_fact")
        .when(isnull("product_id"), "no_product")
        .when(col("known_spelling"), "misspelt_product")
        .otherwise("unknown_product"),
    )
    product_sales = (
        sales.join(stores, "store_id", "left")
        .groupBy(sale_month(), store_reject_reason.alias("store_fault"), "product_id")
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("amount"))
        .join(products, "product_id", "left")
        .withColumn("spelling", normalize_text("product_id"))
    )
    monthly_sale_count = F.sum("sale_count").over(Window.partitionBy("sale_month"))
    return (
        skew_aware_join(
            product_sales,
            normalized_ids.toDF("spelling", "known_spelling"),
            ["spelling"],
        )
        .groupBy("sale_month", outcome.alias("outcome"))
        .agg(
            F.sum("sales").alias("sale_count"),
            sum_or_zero("amount").cast("decimal(20,2)").alias("revenue"),
        )
        .withColumn("share", safe_divide("sale_count", monthly_sale_count))
    )


def load_arrivals(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Report whether each staging table's nightly loads were on time, late, repeated or missing."""
    return check_load_arrivals(RawData(spark, data_dir), period)


def late_arrival_curve(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Report the distribution of sales arrival delays by store, for sizing lookback windows."""
    return compute_arrival_delays(RawData(spark, data_dir).staging(SALES), period)


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly sales and revenue included in or excluded from the fact table, by reason."""
    raw = RawData(spark, data_dir)
    return reconcile_sales_to_facts(raw.sales, raw.master)
