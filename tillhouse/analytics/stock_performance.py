"""Inventory performance reports: turnover, sales lost to stockouts and reorder points."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    greatest,
    inline,
    lead,
    lit,
    sqrt,
    struct,
    to_date,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.analytics.stock_history import compute_closing_stock
from tillhouse.functions.dates import sale_date, sale_month
from tillhouse.functions.measures import (
    exact_mean,
    gross_profit,
    safe_divide,
    sum_or_zero,
)
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.latest import get_first_per_key
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.schemas import INVENTORY, LOADED_AT, STORE_PRODUCT_KEY
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData

_LAST_EIGHT_WEEKS = Period.ending(TRADING_DAYS.last, 56)


def compute_inventory_turnover(
    facts: DataFrame, staging: DataFrame, master: MasterData, period: Period
) -> DataFrame:
    """Compute annualized ratios of COGS and gross profit to mean stock value, by store and month.

    Stock is known only for store-product pairs with an inventory record, so sales count from the
    date of the pair's first snapshot. The cost of other sales is reported as ``uncovered_cost``.
    """
    first_snapshot_date = F.min(to_date("last_updated")).alias("recorded_from")
    coverage = (
        staging.dropna(subset="quantity")
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(first_snapshot_date)
    )
    is_covered = (col("recorded_from") <= to_date("transaction_date")).eqNullSafe(True)
    cost = col("quantity") * col("unit_cost")
    monthly_sales = (
        skew_aware_join(
            facts.filter(period.contains("transaction_date")),
            coverage,
            STORE_PRODUCT_KEY,
        )
        .groupBy("store_id", sale_month())
        .agg(
            F.sum(when(is_covered, cost)).alias("cost"),
            F.sum(when(~is_covered, cost)).alias("uncovered"),
            F.sum(when(is_covered, gross_profit())).alias("profit"),
        )
    )
    daily_stock = compute_closing_stock(staging, master, period)
    monthly_stock = daily_stock.groupBy(
        "store_id", trunc("stock_date", "month").alias("sale_month")
    ).agg(count("*").alias("days"), exact_mean("stock_value").alias("mean_stock_value"))

    def annualized_ratio(column: str) -> Column:
        value_days = col("mean_stock_value") * col("days")
        return when(value_days > 0, 365 * safe_divide(zeroifnull(column), value_days))

    return monthly_stock.join(monthly_sales, ["store_id", "sale_month"], "left").select(
        *monthly_stock.columns,
        zeroifnull("cost").cast("decimal(32,2)").alias("cost_of_goods"),
        zeroifnull("uncovered").cast("decimal(32,2)").alias("uncovered_cost"),
        annualized_ratio("cost").alias("turns_per_year"),
        annualized_ratio("profit").alias("return_on_stock"),
    )


def estimate_lost_sales(
    sales: DataFrame, staging: DataFrame, master: MasterData, period: Period
) -> DataFrame:
    """Estimate lost sales per store and product on days that opened out of stock.

    Stock is the sum of the latest snapshots of the pair's inventory records. Demand is estimated
    from days that opened in stock. The estimate is null if there are no such days.
    """

    def sum_by_status(column: str, out_of_stock: bool) -> Column:
        return sum_or_zero(when((col("opening") <= 0) == out_of_stock, col(column)))

    stockouts = (
        _build_stock_intervals(sales, staging, period)
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(
            sum_by_status("days", out_of_stock=True).alias("empty_days"),
            sum_by_status("units", out_of_stock=True).alias("units_on_empty_days"),
            safe_divide(
                sum_by_status("units", out_of_stock=False),
                sum_by_status("days", out_of_stock=False),
            ).alias("daily_demand"),
        )
        .filter("empty_days > 0")
    )
    unmet_demand = col("daily_demand") * col("empty_days") - col("units_on_empty_days")
    lost_units = when(unmet_demand < 0, 0.0).otherwise(unmet_demand)
    return master.describe(stockouts).select(
        *stockouts.columns,
        lost_units.alias("lost_units"),
        (lost_units * col("list_price")).alias("lost_revenue"),
    )


def compute_reorder_points(
    inventory: DataFrame,
    sales: DataFrame,
    master: MasterData,
    period: Period,
    lead_days: int,
    service_level: float,
) -> DataFrame:
    """Compute the reorder point per store and product, and compare it to the minimum stock level.

    The reorder point is mean lead-time demand plus safety stock that covers demand variability
    with probability ``service_level``. Days without sales count as zero demand.
    """
    days = (period.day_after - period.first).days
    units = col("units").cast("double")
    variance = (days * F.sum(units * units) - F.pow(F.sum(units), 2)) / days**2
    demand = _daily_units(sales, period).groupBy(*STORE_PRODUCT_KEY)
    demand = demand.agg(
        (F.sum(units) / days).alias("daily_mean"),
        sqrt(greatest(variance, lit(0))).alias("daily_deviation"),
    )
    min_levels = inventory.groupBy(*STORE_PRODUCT_KEY).agg(
        F.sum("min_stock_level").alias("min_stock_level")
    )
    store_products = min_levels.join(demand, STORE_PRODUCT_KEY, "left").fillna(
        0, ["daily_mean", "daily_deviation"]
    )
    safety_stock = (
        NormalDist().inv_cdf(service_level) * lead_days**0.5 * col("daily_deviation")
    )
    reorder_point = ceil(lead_days * col("daily_mean") + safety_stock)
    return master.describe(store_products).select(
        *store_products.columns,
        reorder_point.alias("reorder_point"),
        (zeroifnull("min_stock_level") < reorder_point).alias("minimum_too_low"),
    )


def stock_turnover(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Report each store's inventory turnover and gross margin return on inventory (GMROI)."""
    raw = RawData(spark, data_dir)
    return compute_inventory_turnover(
        raw.facts, raw.staging(INVENTORY), raw.master, period
    )


def stockout_lost_sales(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Estimate the units and revenue lost to stockouts per store and product."""
    raw = RawData(spark, data_dir)
    return estimate_lost_sales(raw.sales, raw.staging(INVENTORY), raw.master, period)


def reorder_points(
    spark: SparkSession,
    data_dir: str,
    period: Period = _LAST_EIGHT_WEEKS,
    lead_days: int = 7,
    service_level: float = 0.95,
) -> DataFrame:
    """Compute reorder points from recent demand, and flag minimum stock levels below them."""
    raw = RawData(spark, data_dir)
    return compute_reorder_points(
        raw.inventory,
        raw.sales_of(period),
        raw.master,
        period,
        lead_days,
        service_level,
    )


def _daily_units(sales: DataFrame, period: Period) -> DataFrame:
    period_sales = sales.filter(
        period.contains("transaction_date") & (col("quantity") > 0)
    )
    return period_sales.groupBy(*STORE_PRODUCT_KEY, sale_date().alias("day")).agg(
        F.sum("quantity").alias("units")
    )


def _build_stock_intervals(
    sales: DataFrame, staging: DataFrame, period: Period
) -> DataFrame:
    """Build store-product intervals starting on each day with a sale or new ``opening`` stock.

    ``days`` is the interval length. A snapshot is added as a delta on the following day and
    subtracted when it is superseded. Each record and each store-product pair has at most one row
    per day of the period, which bounds the window partition sizes.
    """
    effective_date = greatest(date_add(to_date("last_updated"), 1), lit(period.first))
    snapshots = staging.dropna(subset=["last_updated", "quantity"]).withColumn(
        "day", effective_date
    )
    latest_first = [desc("last_updated"), desc(LOADED_AT)]
    period_snapshots = snapshots.filter(period.contains("day"))
    opening_snapshots = get_first_per_key(
        period_snapshots, [INVENTORY.key, "day"], latest_first
    )
    replaced_on = lead("day").over(Window.partitionBy(INVENTORY.key).orderBy("day"))

    def build_delta(date_column: str, sign: int) -> Column:
        stock = (sign * col("quantity").cast("bigint")).alias("stock")
        return struct(col(date_column).alias("day"), lit(sign).alias("records"), stock)

    deltas = opening_snapshots.withColumn("replaced_on", replaced_on).select(
        *STORE_PRODUCT_KEY,
        inline(array(build_delta("day", 1), build_delta("replaced_on", -1))),
    )
    events = union_all([deltas.dropna(), _daily_units(sales, period)]).groupBy(
        *STORE_PRODUCT_KEY, "day"
    )
    window = Window.partitionBy(*STORE_PRODUCT_KEY).orderBy("day")
    next_day = coalesce(lead("day").over(window), lit(period.day_after))
    return events.agg(
        *[F.sum(name).alias(name) for name in ("records", "stock", "units")]
    ).select(
        *STORE_PRODUCT_KEY,
        "units",
        when(F.sum("records").over(window) > 0, F.sum("stock").over(window)).alias(
            "opening"
        ),
        datediff(next_day, "day").alias("days"),
    )
