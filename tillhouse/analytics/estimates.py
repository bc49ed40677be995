"""Sketch-based approximate metrics for large histories, avoiding a shuffle of every ID."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    struct,
    when,
)

from tillhouse.functions.dates import sale_date, sale_month
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.operators.joins import union_all
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.schemas import MONEY_TYPE, SALES
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData

REACH_WINDOWS = (7, 28)
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of each quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def build_daily_customer_sketches(sales_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of customer IDs for each ``region`` and day."""
    valid_df = sales_df.dropna(subset=["transaction_date", "customer_id"])
    return valid_df.groupBy("region", sale_date()).agg(
        distinct_sketch("customer_id").alias("sketch")
    )


def estimate_reach_from_sketches(
    sketches_df: DataFrame, regions_df: DataFrame, period: Period
) -> DataFrame:
    """Estimate distinct customers per region and day over trailing windows by merging sketches."""
    max_window_days = max(REACH_WINDOWS)
    input_period = Period(
        period.first - timedelta(days=max_window_days - 1), period.last
    )
    exploded_df = (
        sketches_df.filter(input_period.contains("sale_date"))
        .withColumn("age", explode(sequence(lit(0), lit(max_window_days - 1))))
        .withColumn("reach_date", date_add("sale_date", "age"))
        .filter(period.contains("reach_date"))
    )
    date_spine_df = (
        regions_df.select("region")
        .distinct()
        .withColumn("reach_date", period.each_day())
    )

    def estimate_customers(window_days: int) -> Column:
        merged_sketch = hll_union_agg(when(col("age") < window_days, col("sketch")))
        return hll_sketch_estimate(merged_sketch).alias(f"customers_{window_days}d")

    grouped_sketches = union_all([exploded_df, date_spine_df]).groupBy(
        "region", "reach_date"
    )
    return grouped_sketches.agg(*map(estimate_customers, REACH_WINDOWS))


def estimate_amount_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate quantiles of positive sale amounts per store and month, without interpolation."""
    cents = (col("total_amount") * 100).cast("bigint")
    quantile_cents = percentile_approx(
        cents, list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = {
        name: (col("cents")[index].cast("decimal(10,0)") / 100).cast(MONEY_TYPE)
        for index, name in enumerate(QUANTILES)
    }
    return (
        sales_df.filter(col("transaction_date").isNotNull() & (col("total_amount") > 0))
        .groupBy("store_id", sale_month())
        .agg(count("*").alias("sale_count"), quantile_cents.alias("cents"))
        .withColumns(quantile_cols)
        .drop("cents")
    )


def find_heavy_hitters(df: DataFrame, columns: list[str], one_in: int) -> DataFrame:
    """Return values that occur in at least ``1 / one_in`` of the rows, with their exact counts.

    The first pass finds a bounded list of candidates with a Misra-Gries sketch, and the second
    counts only those candidates. The long tail of values is never shuffled.
    """
    values_df = df.select(*[col(name).cast("string") for name in columns])
    candidates = values_df.stat.freqItems(columns, support=1 / one_in).first()
    entries = [
        struct(
            lit(name).alias("column_name"),
            when(col(name).isin(candidate_values), col(name)).alias("key_value"),
        )
        for name, candidate_values in zip(columns, candidates, strict=True)
    ]
    # Non-candidates are grouped under null, so each column's counts sum to the total row count.
    grouped_values = values_df.select(inline(array(*entries))).groupBy(
        "column_name", "key_value"
    )
    return (
        grouped_values.agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows",
            F.sum("estimated_rows").over(Window.partitionBy("column_name")),
        )
        .filter(col("key_value").isNotNull())
        .filter(col("estimated_rows") * one_in >= col("total_rows"))
    )


def rolling_customer_reach(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    period: Period = TRADING_DAYS,
) -> DataFrame:
    """Store daily customer sketches per region, and estimate the 7- and 28-day reach from them."""
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    sketches_df = build_daily_customer_sketches(raw.master.with_store(raw.sales))
    published_df = lake.publish(sketches_df, "gold", "customer/daily_sketches")
    return estimate_reach_from_sketches(published_df, raw.stores, period)


def sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and upper percentiles of sale amounts, which are robust to bulk orders."""
    raw = RawData(spark, data_dir)
    return estimate_amount_quantiles(raw.master.with_store(raw.sales))


def sales_heavy_hitters(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Report the most frequent customers, products and stores in the raw sales."""
    sales_df = RawData(spark, data_dir).staging(SALES)
    return find_heavy_hitters(
        sales_df, ["customer_id", "product_id", "store_id"], one_in
    )
