"""Monitor the nightly loads: volume, store reporting gaps and source reconciliation."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from tillhouse.functions.dates import sale_date
from tillhouse.functions.measures import safe_divide
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.conform import cast_to_schema
from tillhouse.operators.latest import get_latest_records, latest_of_rare
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import bloom_filtered_join
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.schemas import LOADED_AT, SALES
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData

# Lookback window, in days, for the trailing mean that each load is compared with.
BASELINE_DAYS = 7


def compute_load_volumes(staging: DataFrame) -> DataFrame:
    """Count rows, new and reloaded IDs, and late and incomplete rows per load date."""
    load_date = to_date(LOADED_AT)
    is_incomplete = expr(
        "store_id IS NULL OR total_amount IS NULL OR transaction_date IS NULL"
    )
    counts_by_id = staging.groupBy(SALES.key, load_date.alias("load_date")).agg(
        count("*").alias("rows"),
        count_if(datediff(load_date, sale_date()) >= 2).alias("late"),
        count_if(is_incomplete).alias("incomplete"),
    )
    # Each ID has at most one row per load date here, which bounds the window partition size.
    is_new = col("load_date") == F.min("load_date").over(Window.partitionBy(SALES.key))
    return (
        counts_by_id.withColumn("is_new", is_new)
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if("is_new").alias("new_ids"),
            count_if(~col("is_new")).alias("reloaded_ids"),
            F.sum("late").alias("late_rows"),
            F.sum("incomplete").alias("incomplete_rows"),
        )
    )


def with_volume_alerts(volumes: DataFrame) -> DataFrame:
    """Flag load dates whose row count deviates from the trailing mean by more than 50%."""
    exploded = volumes.select(
        struct(*volumes.columns).alias("load"),
        explode(sequence(lit(0), lit(BASELINE_DAYS))).alias("age"),
    )
    baseline_rows = when(col("age") > 0, col("load.row_count"))
    daily_stats = exploded.groupBy(date_add("load.load_date", "age")).agg(
        F.max(when(col("age") == 0, col("load"))).alias("load"),
        F.sum(baseline_rows).alias("earlier_rows"),
        count(baseline_rows).alias("earlier_loads"),
    )
    deviation = F.abs(
        col("load.row_count") * col("earlier_loads") - col("earlier_rows")
    )
    return daily_stats.filter(col("load").isNotNull()).select(
        "load.*",
        safe_divide("earlier_rows", "earlier_loads").alias("usual_rows"),
        coalesce(2 * deviation > col("earlier_rows"), lit(False)).alias("volume_alert"),
    )


def find_sales_gaps(sales: DataFrame, stores: DataFrame, period: Period) -> DataFrame:
    """Return each store's ranges of consecutive days without sales within ``period``."""
    sale_dates = sales.filter(period.contains("transaction_date")).select(
        "store_id", sale_date()
    )
    # A sentinel row on the day after the period closes any ongoing gap.
    sentinels = stores.select("store_id", lit(period.day_after).alias("sale_date"))
    store_dates = (
        sale_dates.join(stores, "store_id", "left_semi").union(sentinels).distinct()
    )
    previous_date = lag("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    gaps = store_dates.select(
        "store_id",
        coalesce(date_add(previous_date, 1), lit(period.first)).alias("gap_start"),
        date_sub("sale_date", 1).alias("gap_end"),
    )
    return gaps.filter("gap_start <= gap_end").withColumns(
        {
            "gap_days": datediff("gap_end", "gap_start") + 1,
            "ongoing": col("gap_end") == lit(period.last),
        }
    )


def find_source_mismatches(
    source: DataFrame, staging: DataFrame, since: datetime
) -> DataFrame:
    """Return missing or mismatched sales dated on or after ``since`` in source or staging.

    The first pass joins only recent sales. Its few mismatches are rechecked without the date
    filter, since the other side may have them under an older date.
    """
    is_recent = col("transaction_date") >= lit(since)
    join_keys = [SALES.key]
    recent_diff = _diff_sales(
        source.filter(is_recent), latest_of_rare(staging, SALES.key, is_recent)
    )
    candidate_keys = materialize(recent_diff.select(*join_keys), "suspects")
    source_rows, staging_rows = (
        bloom_filtered_join(df, candidate_keys, join_keys, "left_semi")
        for df in (source, staging)
    )
    return _diff_sales(source_rows, get_latest_records(staging_rows, SALES.key))


def _diff_sales(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    def pack_as_struct(sales: DataFrame, alias: str) -> DataFrame:
        return sales.select(SALES.key, struct(*value_columns).alias(alias))

    value_columns = [name for name in SALES.columns if name != SALES.key]
    warehouse_row = col("warehouse")
    source_row = col("source")
    exists_in_both = warehouse_row.isNotNull() & source_row.isNotNull()
    differing_columns = concat_matching_names(
        {
            name: ~warehouse_row[name].eqNullSafe(source_row[name])
            for name in value_columns
        }
    )
    status = (
        when(warehouse_row.isNull(), "source_only")
        .when(source_row.isNull(), "warehouse_only")
        .otherwise("different")
    )
    return (
        pack_as_struct(cast_to_schema(source, SALES.columns), "source")
        .join(pack_as_struct(warehouse, "warehouse"), SALES.key, "full")
        .filter(~warehouse_row.eqNullSafe(source_row))
        .select(
            SALES.key,
            status.alias("status"),
            when(exists_in_both, differing_columns).alias("differing_columns"),
            source_row["total_amount"].alias("source_amount"),
            warehouse_row["total_amount"].alias("warehouse_amount"),
        )
    )


def load_monitor(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish daily sales load metrics, with alerts for volume anomalies."""
    volumes = with_volume_alerts(
        compute_load_volumes(RawData(spark, data_dir).staging(SALES))
    )
    return Lake(spark, lake_root).publish(volumes, "quality", "load_monitor")


def store_reporting_gaps(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Return date ranges in which a store reported no sales, a sign of outages or lost files."""
    raw = RawData(spark, data_dir)
    return find_sales_gaps(raw.sales, raw.stores, period)


def source_reconciliation(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2024, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Return row-level sales mismatches between the source database and the warehouse."""
    raw = RawData(spark, data_dir)
    return find_source_mismatches(raw.export(SALES), raw.staging(SALES), since)
