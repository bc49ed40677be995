"""Product rankings: top sellers per store and ABC classification of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, when, zeroifnull

from tillhouse.functions.dates import sale_month
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.ranking import with_running_totals
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of all
# higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def rank_top_products(sales_df: DataFrame, master: MasterData, count: int) -> DataFrame:
    """Return the top ``count`` products by revenue for each store and month."""
    monthly_df = (
        master.with_store(sales_df.dropna(subset=["transaction_date", "total_amount"]))
        .groupBy("store_id", sale_month(), "product_id")
        .agg(
            F.sum("total_amount").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    group_keys = ["store_id", "sale_month"]
    order_cols = [desc("revenue"), "product_id"]
    top_products_df = get_top_n_per_key(
        master.with_product(monthly_df), group_keys, order_cols, count, "sales_rank"
    )
    return top_products_df.select(
        *group_keys, "sales_rank", "product_id", "product_name", "revenue", "units_sold"
    )


def assign_abc_classes(sales_df: DataFrame, master: MasterData) -> DataFrame:
    """Compute each product's revenue rank, cumulative revenue share and ABC class.

    Products without positive revenue are unranked and assigned to class C.
    """
    sales_totals_df = (
        master.with_store(sales_df)
        .groupBy("product_id")
        .agg(F.sum("total_amount").alias("sum"))
    )
    revenue_df = master.products.join(sales_totals_df, "product_id", "left").select(
        "product_id", zeroifnull("sum").alias("revenue")
    )
    has_revenue = col("revenue") > 0
    ranked_df = with_running_totals(
        revenue_df,
        keys=[],
        order=[desc("revenue"), "product_id"],
        amounts={"products": lit(1), "earned": when(has_revenue, col("revenue"))},
    )
    preceding_revenue = col("running_earned") - col("revenue")
    class_exprs = [
        when(
            has_revenue
            & (100 * preceding_revenue < threshold_pct * col("total_earned")),
            label,
        )
        for label, threshold_pct in ABC_THRESHOLDS.items()
    ]
    return ranked_df.select(
        "product_id",
        "revenue",
        when(has_revenue, col("running_products")).alias("revenue_rank"),
        when(has_revenue, safe_divide("running_earned", "total_earned")).alias(
            "cumulative_share"
        ),
        coalesce(*class_exprs, lit("C")).alias("abc_class"),
    )


def top_products_per_store(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Report the top-selling products by revenue for each store and month."""
    raw = RawData(spark, data_dir)
    return rank_top_products(raw.sales, raw.master, count)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each catalog product as A, B or C by cumulative revenue share."""
    raw = RawData(spark, data_dir)
    return assign_abc_classes(raw.sales, raw.master)
