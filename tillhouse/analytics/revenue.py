"""Revenue reports: margin rollups, store trends, weekly revenue bridge and payment mix."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    grouping_id,
    lag,
    lit,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import sale_date, sale_month
from tillhouse.functions.measures import gross_profit, safe_divide, sum_or_zero
from tillhouse.functions.text import normalize_text
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.sources.raw import RawData

# Grouping columns for each grain of the margin report, in addition to the month.
GRAINS = {
    "total": (),
    "region": ("region",),
    "store": ("region", "store_id"),
    "category": ("product_category",),
    "region_category": ("region", "product_category"),
    "store_category": ("region", "store_id", "product_category"),
}

# The payment methods that are settled separately.
PAYMENT_METHODS = ("credit", "debit", "cash", "mobile")


def roll_up_margins(facts: DataFrame) -> DataFrame:
    """Compute monthly revenue and margin at every grain, rolling up from the finest grain."""
    finest_grain = GRAINS["store_category"]
    costed_amount = when(gross_profit().isNotNull(), col("total_amount"))
    base_totals = (
        facts.filter(col("transaction_date").isNotNull())
        .groupBy(sale_month(), *finest_grain)
        .agg(
            count("*").alias("sales"),
            F.sum("total_amount").alias("amount"),
            F.sum(gross_profit()).alias("profit"),
            F.sum(costed_amount).alias("costed_amount"),
        )
    )
    grouping_sets = [["sale_month", *columns] for columns in GRAINS.values()]
    grain = coalesce(
        *[
            when(grouping_id() == _grouping_id(c, finest_grain), name)
            for name, c in GRAINS.items()
        ]
    )
    return (
        base_totals.groupingSets(grouping_sets, "sale_month", *finest_grain)
        .agg(
            grain.alias("grain"),
            F.sum("sales").alias("sale_count"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
            F.sum("profit").cast("decimal(32,2)").alias("gross_profit"),
            safe_divide(F.sum("profit"), F.sum("costed_amount")).alias("margin"),
        )
        .select(
            "sale_month",
            "grain",
            *finest_grain,
            "sale_count",
            "revenue",
            "gross_profit",
            "margin",
        )
    )


def compute_store_trends(
    facts: DataFrame, stores: DataFrame, period: Period
) -> DataFrame:
    """Compute daily store revenue with rolling 7-day, month-to-date and week-over-week metrics."""
    daily = (
        facts.filter(period.contains("transaction_date"))
        .groupBy("store_id", sale_date())
        .agg(F.sum("total_amount").alias("revenue"))
    )
    date_spine = stores.select("store_id", period.each_day().alias("sale_date"))
    store_days = date_spine.join(daily, ["store_id", "sale_date"], "left")
    store_days = store_days.withColumn("revenue", zeroifnull("revenue"))

    store_window = Window.partitionBy("store_id").orderBy("sale_date")
    month_window = Window.partitionBy("store_id", trunc("sale_date", "month")).orderBy(
        "sale_date"
    )
    prior_revenue = lag("revenue", 7).over(store_window)
    return store_days.withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(store_window.rowsBetween(-6, 0))
            .cast("decimal(20,2)"),
            "month_to_date": F.sum("revenue").over(month_window).cast("decimal(20,2)"),
            "week_change": when(
                prior_revenue > 0,
                safe_divide(col("revenue") - prior_revenue, prior_revenue),
            ),
        }
    )


def decompose_weekly_revenue_change(facts: DataFrame, period: Period) -> DataFrame:
    """Decompose each category's week-over-week change in gross revenue into four effects.

    A product sold in both weeks contributes a volume effect, at its prior average price, and a
    price effect. Other products count as gained or lost. Only full weeks in the period are compared.
    """
    weekly = (
        facts.filter(period.contains("transaction_date"))
        .filter("quantity > 0 AND total_amount > 0")
        .groupBy(
            "product_category",
            "product_id",
            trunc(sale_date(), "week").alias("sold_in"),
        )
        .agg(F.sum("quantity").alias("units"), F.sum("total_amount").alias("amount"))
    )

    def value_for_week(column: str, weeks_ago: int) -> Column:
        return F.max(when(col("weeks_ago") == weeks_ago, col(column)))

    min_week_start = period.first + timedelta(days=7)
    max_week_start = period.last - timedelta(days=6)
    week_pairs = (
        weekly.withColumn("weeks_ago", explode(lit([0, 1])))
        .withColumn("week", date_add("sold_in", 7 * col("weeks_ago")))
        .filter(col("week").between(min_week_start, max_week_start))
        .groupBy("week", "product_category", "product_id")
        .agg(
            value_for_week("amount", 1).alias("before"),
            value_for_week("amount", 0).alias("after"),
            safe_divide(value_for_week("units", 0), value_for_week("units", 1)).alias(
                "growth"
            ),
        )
    )
    prior_revenue = col("before")
    revenue = col("after")
    revenue_at_prior_price = prior_revenue * col("growth")

    def sum_money(amount: Column) -> Column:
        return sum_or_zero(amount).cast("decimal(20,2)")

    return week_pairs.groupBy("week", "product_category").agg(
        sum_money(prior_revenue).alias("revenue_before"),
        sum_money(revenue).alias("revenue"),
        sum_or_zero(revenue_at_prior_price - prior_revenue).alias("volume_effect"),
        sum_or_zero(revenue - revenue_at_prior_price).alias("price_effect"),
        sum_money(when(prior_revenue.isNull(), revenue)).alias(
            "gained_products_effect"
        ),
        sum_money(when(revenue.isNull(), -prior_revenue)).alias("lost_products_effect"),
    )


def sum_revenue_by_payment_method(sales: DataFrame) -> DataFrame:
    """Sum daily store revenue by payment method, ignoring the method's case and padding."""

    def sum_amount_if(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("total_amount")))

    method = when(col("spelled").isin(*PAYMENT_METHODS), col("spelled")).otherwise(
        "other"
    )
    return (
        sales.filter(col("transaction_date").isNotNull())
        .withColumn("spelled", normalize_text("payment_method"))
        .withColumn("method", method)
        .groupBy("store_id", sale_date())
        .agg(
            count("*").alias("sale_count"),
            *[
                sum_amount_if(col("method") == name).alias(f"{name}_amount")
                for name in (*PAYMENT_METHODS, "other")
            ],
            sum_or_zero("total_amount").alias("total_amount"),
        )
    )


def margin_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue and gross margin by region, store and category, with all subtotals."""
    return roll_up_margins(RawData(spark, data_dir).facts)


def store_revenue_trend(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Report daily store revenue and rolling metrics, filling missing days with zero revenue."""
    raw = RawData(spark, data_dir)
    return compute_store_trends(raw.facts, raw.stores, period)


def weekly_revenue_bridge(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Attribute each category's week-over-week revenue change to volume, price and assortment."""
    return decompose_weekly_revenue_change(RawData(spark, data_dir).facts, period)


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily store revenue by payment method, for settlement with banks and cash offices."""
    raw = RawData(spark, data_dir)
    return sum_revenue_by_payment_method(raw.master.with_store(raw.sales))


def _grouping_id(grouping_set: tuple[str, ...], columns: tuple[str, ...]) -> int:
    """Compute Spark's ``grouping_id`` for a grouping set: a bitmask of the excluded columns."""
    return sum(
        2**bit for bit, name in enumerate(reversed(columns)) if name not in grouping_set
    )
