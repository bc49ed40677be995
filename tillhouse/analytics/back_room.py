"""Supplier performance and inventory shrinkage reports from deliveries and physical stock counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import micros, micros_between, time_bucket
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import get_first_per_key, get_latest_records
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import forward_fill, with_adjacent_rows
from tillhouse.schemas import STORE_PRODUCT_KEY
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData

_TIME_BUCKET_WIDTH = timedelta(hours=6)
_MICROS_PER_DAY = micros(timedelta(days=1))


def reconcile_stock_counts(
    counts_df: DataFrame,
    deliveries_df: DataFrame,
    sales_df: DataFrame,
    master: MasterData,
) -> DataFrame:
    """Compute shrinkage between consecutive stock counts for each store and product.

    Shrinkage is the stock loss not explained by sales or deliveries. Each period excludes its
    start and includes its end. Movements and counts are unioned into one sorted timeline rather
    than range-joined, so the work stays linear for hot keys.
    """
    valid_counts_df = counts_df.dropna(
        subset=[*STORE_PRODUCT_KEY, "counted_at", "quantity"]
    )
    snapshots_df = get_first_per_key(
        valid_counts_df, [*STORE_PRODUCT_KEY, "counted_at"], [desc("count_id")]
    ).select(
        *STORE_PRODUCT_KEY,
        col("counted_at").alias("period_start"),
        col("quantity").alias("opening_units"),
    )
    bucket = time_bucket("period_start", _TIME_BUCKET_WIDTH)
    periods_df = with_adjacent_rows(
        snapshots_df,
        STORE_PRODUCT_KEY,
        ["period_start"],
        bucket,
        snapshots_df.columns[2:],
    )
    periods_df = master.describe(periods_df.filter(col("following").isNotNull()))
    movements_df = _sum_movements_between_readings(
        snapshots_df, deliveries_df, sales_df
    )

    closing_units = col("following.opening_units")
    delivered_units = zeroifnull("delivered")
    sold_units = zeroifnull("sold")
    lost_units = col("opening_units") + delivered_units - sold_units - closing_units
    return periods_df.join(
        movements_df, [*STORE_PRODUCT_KEY, "period_start"], "left"
    ).select(
        *STORE_PRODUCT_KEY,
        "period_start",
        col("following.period_start").alias("period_end"),
        "opening_units",
        delivered_units.alias("delivered_units"),
        sold_units.alias("sold_units"),
        closing_units.alias("closing_units"),
        lost_units.alias("lost_units"),
        (lost_units * col("unit_cost")).cast("decimal(32,2)").alias("lost_value"),
    )


def compute_lead_times(deliveries_df: DataFrame, master: MasterData) -> DataFrame:
    """Compute order lead time statistics and the fill rate for each product.

    The 90th percentile is exact. It is derived from running totals over distinct lead times, so no
    single task has to hold all of a product's orders.
    """
    units_ordered = col("units_ordered")
    is_received = col("received_at").isNotNull()
    lead_micros = micros_between("ordered_at", "received_at")
    has_received_quantity = is_received & col("units_received").isNotNull()
    units_filled = least(greatest("units_received", lit(0)), units_ordered)
    histogram_df = (
        master.describe(deliveries_df.filter(units_ordered > 0))
        .groupBy("product_id", when(lead_micros >= 0, lead_micros).alias("lead"))
        .agg(
            count("*").alias("orders"),
            count_if(~is_received).alias("open"),
            F.sum(when(has_received_quantity, units_filled)).alias("filled"),
            F.sum(when(has_received_quantity, units_ordered)).alias("due"),
        )
    )
    weight = when(col("lead").isNotNull(), col("orders"))
    measures = {"timed": weight, "time": weight * col("lead").cast("decimal(19,0)")}
    materialized_df = materialize(histogram_df, "lead-times")
    cumulative_df = with_running_totals(
        materialized_df, ["product_id"], ["lead"], measures
    )
    mean_lead_micros = col("total_time") / col("total_timed")
    squared_deviation = F.pow(
        (col("lead") - mean_lead_micros).cast("double") / _MICROS_PER_DAY, 2
    )
    reaches_p90 = 10 * col("running_timed") >= 9 * col("total_timed")
    return cumulative_df.groupBy("product_id").agg(
        F.sum("orders").alias("order_count"),
        F.sum("open").alias("open_orders"),
        (F.max(mean_lead_micros).cast("double") / _MICROS_PER_DAY).alias(
            "mean_lead_days"
        ),
        sqrt(F.sum(weight * squared_deviation) / F.sum(weight)).alias(
            "stddev_lead_days"
        ),
        (F.min(when(reaches_p90, col("lead"))) / _MICROS_PER_DAY).alias(
            "p90_lead_days"
        ),
        safe_divide(F.sum("filled"), F.sum("due")).alias("fill_rate"),
    )


def stock_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexplained stock loss between physical counts for each store and product."""
    raw = RawData(spark, data_dir)
    counts_df = get_latest_records(raw.table("stock_counts"), "count_id")
    return reconcile_stock_counts(
        counts_df, _get_latest_deliveries(raw), raw.sales, raw.master
    )


def delivery_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery lead times and the fill rate for each product."""
    raw = RawData(spark, data_dir)
    return compute_lead_times(_get_latest_deliveries(raw), raw.master)


def _get_latest_deliveries(raw: RawData) -> DataFrame:
    return get_latest_records(raw.table("deliveries"), "delivery_id")


def _sum_movements_between_readings(
    snapshots_df: DataFrame, deliveries_df: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Sum units ``delivered`` and ``sold`` after each stock count, up to and including the next."""
    sum_exprs = [F.sum(name).alias(name) for name in ("delivered", "sold")]
    movement_dfs = [
        deliveries_df.selectExpr(
            *STORE_PRODUCT_KEY, "received_at AS moment", "units_received AS delivered"
        ),
        sales_df.selectExpr(
            *STORE_PRODUCT_KEY, "transaction_date AS moment", "quantity AS sold"
        ),
    ]
    grouped_movements = (
        union_all(movement_dfs)
        .dropna(subset=[*STORE_PRODUCT_KEY, "moment"])
        .groupBy(*STORE_PRODUCT_KEY, "moment")
    )
    boundaries_df = snapshots_df.select(
        *STORE_PRODUCT_KEY, col("period_start").alias("moment"), "period_start"
    )
    # Nulls sort first, so a movement precedes a stock count with the same timestamp.
    timeline_df = union_all([grouped_movements.agg(*sum_exprs), boundaries_df])
    order_cols = ["moment", "period_start"]
    filled_df = forward_fill(
        timeline_df,
        STORE_PRODUCT_KEY,
        order_cols,
        time_bucket("moment", _TIME_BUCKET_WIDTH),
        "period_start",
    )
    return filled_df.groupBy(*STORE_PRODUCT_KEY, "period_start").agg(*sum_exprs)
