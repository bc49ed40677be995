"""The daily sales summary per store: full rebuilds, incremental upserts and drift checks."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lead,
    lit,
    struct,
    timestamp_micros,
    to_date,
    when,
    xxhash64,
)

from tillhouse.functions.dates import sale_date
from tillhouse.functions.measures import exact_mean, sum_or_zero
from tillhouse.functions.sketches import estimated_distinct
from tillhouse.operators.latest import get_first_per_key
from tillhouse.operators.reuse import materialize
from tillhouse.operators.upsert import upsert
from tillhouse.periods import LOAD_CUTOFFS, LOAD_DELAY, NOW, Cutoffs, Period, end_of_day
from tillhouse.plans.facts import apply_new_loads, fact_table
from tillhouse.schemas import LOADED_AT, SALES
from tillhouse.sources.lake import Lake, monthly_partitioning
from tillhouse.sources.master import MasterData
from tillhouse.sources.messages import LOG_ORDER, MALFORMED, UPSERT, decode_changes
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table

SUMMARY_KEY = ["store_id", "sale_date"]

_BACKFILL_TIME = datetime(2024, 2, 19, 2, tzinfo=UTC)
_MERGED_DAYS = Period(date(2024, 2, 12), date(2024, 2, 25))


def summary_table(lake: Lake) -> Table:
    """Return the daily sales summary table."""
    return lake.table("marts", "daily_sales_summary", monthly_partitioning("sale_date"))


def summarize_days(facts: DataFrame, estimate_customers: bool = False) -> DataFrame:
    """Aggregate revenue, transactions, customers and average basket size per store and day.

    ``facts`` must have one row per sale. ``estimate_customers`` uses an approximate distinct
    count, which avoids shuffling customer IDs.
    """
    count_customers = estimated_distinct if estimate_customers else count_distinct
    return (
        facts.filter(col("transaction_date").isNotNull())
        .groupBy("store_id", sale_date())
        .agg(
            F.sum("total_amount").alias("daily_revenue"),
            count("*").alias("transaction_count"),
            count_customers("customer_id").alias("customer_count"),
            exact_mean("total_amount").alias("avg_basket_size"),
        )
    )


def merge_days(
    summary: Table, facts: DataFrame, days: Period, run_time: datetime
) -> None:
    """Recompute and upsert the given days. Existing rows with no new match are preserved."""
    if "sale_date" in facts.columns:
        facts = facts.filter(days.contains("sale_date"))
    recomputed_df = summarize_days(facts.filter(days.contains("transaction_date")))
    months = Period(days.first.replace(day=1), days.last)
    updates_df = recomputed_df.withColumn("last_updated", lit(run_time))
    summary.recover()
    upsert(summary, updates_df, SUMMARY_KEY, within=summary.partitions_in(months))


def refresh_stale_days(lake: Lake) -> None:
    """Recompute every day whose facts have changed, however old, reading only those days' sales.

    A day is stale if its set of fact files has changed since this function last summarized it.
    This is detected from a file listing, so missed or interrupted runs do not affect the result.
    """
    summary = summary_table(lake)
    facts = fact_table(lake)
    checkpoint_table = lake.table("intermediate", "summarised_files")
    facts.recover()
    summary.recover()
    fingerprints_df = (
        facts.files().groupBy("sale_date").agg(bit_xor(xxhash64("path")).alias("files"))
    )
    stale_df = (
        fingerprints_df.subtract(checkpoint_table.create(like=fingerprints_df).read())
        .select("sale_date")
        .dropna()
    )
    if summary.exists():
        stale_df = stale_df.union(
            summary.read()
            .select("sale_date")
            .subtract(fingerprints_df.select("sale_date"))
        )
    stale_df = materialize(stale_df, "stale-days")
    watermark_ts = timestamp_micros(lit(facts.marks().get("sales")).cast("bigint"))
    sales_df = facts.read(facts.partitions_of(stale_df))
    updates_df = summarize_days(sales_df).withColumn("last_updated", watermark_ts)
    upsert(
        summary,
        updates_df,
        ["sale_date"],
        withdrawn=stale_df,
        within=summary.partitions_of(stale_df),
    )
    checkpoint_table.overwrite(fingerprints_df)


def find_restated_days(staging_df: DataFrame, master: MasterData) -> DataFrame:
    """Return the store-days whose metrics now differ from those their nightly run published."""
    # The first business day whose nightly run included the row; the 02:00 cutoff is inclusive.
    seen_from = to_date(col(LOADED_AT) - lit(LOAD_DELAY + timedelta(microseconds=1)))
    nightly_df = get_first_per_key(
        staging_df.withColumn("seen_from", seen_from),
        [SALES.key, "seen_from"],
        [desc(LOADED_AT)],
    )
    # Deduplication leaves at most one version of a sale per night, which bounds the window size.
    next_version = lead("seen_from").over(
        Window.partitionBy(SALES.key).orderBy("seen_from")
    )
    versions_df = nightly_df.select(
        "*", sale_date(), next_version.alias("replaced_from")
    )

    is_current = col("replaced_from").isNull()
    day = col("sale_date")
    was_published = (col("seen_from") <= day) & (
        is_current | (day < col("replaced_from"))
    )
    revenue_change = col("current_revenue") - col("published_revenue")
    return (
        master.describe(versions_df.filter(day.isNotNull()))
        .groupBy(*SUMMARY_KEY)
        .agg(
            *_build_comparison_aggregates(
                {"published": was_published, "current": is_current}
            )
        )
        .withColumn("revenue_change", revenue_change.cast("decimal(22,2)"))
        .filter("published_count != current_count OR revenue_change != 0")
    )


def overlay_changes(sales_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Compute daily sales metrics before and after applying each sale's latest CDC event."""
    sale_struct = struct("store_id", sale_date(), "total_amount")
    latest_changes_df = get_first_per_key(
        changes_df.filter(col("change_type") != MALFORMED),
        [SALES.key],
        [*map(desc, LOG_ORDER)],
    )
    joined_df = sales_df.select(SALES.key, sale_struct.alias("stored")).join(
        latest_changes_df.select(
            SALES.key, "change_type", sale_struct.alias("changed")
        ),
        SALES.key,
        "full",
    )

    def build_entry(sale_col: str, in_batch: Column, in_live: Column) -> Column:
        return struct(
            col(sale_col).alias("sale"), in_batch.alias("batch"), in_live.alias("live")
        )

    entries = array(
        build_entry("stored", col("stored").isNotNull(), col("change_type").isNull()),
        build_entry("changed", lit(False), col("change_type") == UPSERT),
    )
    return (
        joined_df.select(inline(entries))
        .filter("batch OR live")
        .select("sale.*", "batch", "live")
        .groupBy(*SUMMARY_KEY)
        .agg(
            *_build_comparison_aggregates({"batch": col("batch"), "live": col("live")})
        )
    )


def _build_comparison_aggregates(conditions: dict[str, Column]) -> list[Column]:
    counts = [
        count_if(condition).alias(f"{prefix}_count")
        for prefix, condition in conditions.items()
    ]
    revenues = [
        sum_or_zero(when(condition, col("total_amount"))).alias(f"{prefix}_revenue")
        for prefix, condition in conditions.items()
    ]
    return counts + revenues


def daily_sales_summary(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    run_time: datetime = NOW,
) -> DataFrame:
    """Backfill the daily summary for all stores over the full sales history."""
    summary = summary_table(Lake(spark, lake_root))
    daily_df = summarize_days(RawData(spark, data_dir).facts)
    summary.overwrite(daily_df.withColumn("last_updated", lit(run_time)))
    return summary.read().select(*daily_df.columns)


def merged_daily_summary(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    days: Period = _MERGED_DAYS,
    run_time: datetime = NOW,
    backfill_time: datetime = _BACKFILL_TIME,
) -> DataFrame:
    """Upsert recomputed business days into the summary and return the full table.

    If the table does not exist, it is first backfilled from the data loaded through the date of
    ``backfill_time``.
    """
    raw = RawData(spark, data_dir)
    summary = summary_table(Lake(spark, lake_root))
    if not summary.exists():
        backfill_df = summarize_days(
            RawData(spark, data_dir, end_of_day(backfill_time.date())).facts
        )
        summary.load(backfill_df.withColumn("last_updated", lit(backfill_time)))
    merge_days(summary, raw.master.describe(raw.sales_of(days)), days, run_time)
    return summary.read_rows()


def refreshed_daily_summary(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = LOAD_CUTOFFS[-2:],
) -> DataFrame:
    """For each cutoff, update the fact table and refresh the summary for the affected days.

    Unlike upserting only recent days, this keeps the summary identical to a full rebuild.
    """
    lake = Lake(spark, lake_root)
    for cutoff in cutoffs:
        apply_new_loads(lake, RawData(spark, data_dir, cutoff))
        refresh_stale_days(lake)
    return summary_table(lake).read_rows().drop("last_updated")


def estimated_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary with approximate customer counts, which is cheaper on long histories."""
    return summarize_days(RawData(spark, data_dir).facts, estimate_customers=True)


def daily_summary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-days that need reprocessing due to late-arriving sales or corrections."""
    raw = RawData(spark, data_dir)
    return find_restated_days(raw.staging(SALES), raw.master)


def batch_stream_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the nightly batch's daily metrics with and without the CDC stream applied."""
    raw = RawData(spark, data_dir)
    return overlay_changes(raw.sales, decode_changes(raw.table("sales_cdc"), SALES))
