"""Sales fact table: each sale with its product, store, customer tier and gross profit."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    inline_outer,
    lit,
    struct,
    timestamp_micros,
    to_json,
    xxhash64,
)

from tillhouse.functions.dates import micros
from tillhouse.functions.measures import gross_profit
from tillhouse.operators.joins import cogroup_with_lookups, skew_aware_join, union_all
from tillhouse.operators.latest import get_latest_records, latest_of_recent
from tillhouse.operators.reuse import cached
from tillhouse.operators.screening import bloom_filtered_join
from tillhouse.operators.upsert import (
    greatest_time,
    get_high_watermark,
    filter_after_watermark,
    upsert,
)
from tillhouse.periods import LOAD_CUTOFFS, Cutoffs, Period
from tillhouse.schemas import LOADED_AT, SALES, STORE_PRODUCT_KEY
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import BY_SALE_DATE, Lake
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table, as_they_lie

FACT_COLUMNS = [
    *SALES.columns,
    "product_name",
    "product_category",
    "product_subcategory",
    "unit_cost",
    "gross_profit",
    "loyalty_tier",
    "store_name",
    "region",
    "store_format",
]


def fact_table(lake: Lake) -> Table:
    """Return the fact table, partitioned by sale date. Each row retains its sale's load time."""
    return lake.table("marts", "fact_sales", BY_SALE_DATE)


def enrich_sales(
    sales: DataFrame, master: MasterData, customers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Build fact rows for sales with a known product and store; the customer may be unknown."""
    tiers = customers.select("customer_id", "loyalty_tier")
    facts = master.describe(skew_aware_join(sales, tiers, ["customer_id"]))
    return facts.withColumn("gross_profit", gross_profit()).select(
        *FACT_COLUMNS, *extra_columns
    )


def update_facts(
    lake: Lake,
    sales: DataFrame,
    master: MasterData,
    customers: DataFrame,
    *,
    follow_tiers: bool,
    loads: DataFrame | None = None,
) -> Table:
    """Incrementally update the fact table from the current sales, customers and master data.

    Each run processes sales loaded since the previous run, plus sales whose product or store has
    since been inserted, updated or deleted. With ``follow_tiers``, it also reprocesses sales whose
    customer tier has changed, so the result matches a full rebuild. Sales that no longer qualify
    are deleted.

    Watermarks and master data hashes are saved last, so an interrupted run is retried in full.
    Tier changes affect most files, so with ``follow_tiers`` the retained rows are not backed up.
    If such a run is interrupted while rewriting them, the next run rebuilds the table.

    :param loads: all versions of the sales, if they have not been deduplicated yet. Only the
        sales selected for processing are then deduplicated.
    """
    is_deduplicated = loads is None
    loads = sales if is_deduplicated else loads
    table = fact_table(lake)
    master_snapshot = lake.table("intermediate", "fact_master_data")
    table.recover()
    watermarks = table.marks()
    master_hashes = _hash_master_records(master)
    sources = {"sales": loads, **({"customers": customers} if follow_tiers else {})}
    new_rows = {
        name: filter_after_watermark(df, LOADED_AT, watermarks.get(name))
        for name, df in sources.items()
    }

    # These three helpers return the latest load time of the new sales, or None if there are none.
    def upsert_changes(*changes: DataFrame) -> int | None:
        candidates = union_all(df.select(*SALES.columns, LOADED_AT) for df in changes)
        with cached(get_latest_records(candidates, SALES.key)) as latest:
            max_loaded_at = greatest_time(
                filter_after_watermark(latest, LOADED_AT, watermarks.get("sales")),
                LOADED_AT,
            )
            facts = enrich_sales(latest, master, customers, LOADED_AT)
            key = [SALES.key]
            upsert(
                table,
                facts,
                key,
                withdrawn=latest,
                covers_rows=True,
                rebuildable=follow_tiers,
            )
        return max_loaded_at

    def rebuild() -> int | None:
        if is_deduplicated:
            facts = _build_facts_by_day(sales, master, customers)
            layout = as_they_lie
        else:
            facts = enrich_sales(sales, master, customers, LOADED_AT)
            layout = None
        writes = [
            partial(table.overwrite, facts, layout),
            partial(master_snapshot.overwrite, master_hashes),
        ]
        run_concurrently(lake.spark, writes)
        return _get_latest_load_time(loads, table)

    def update_incrementally() -> int | None:
        stale_tier_facts = (
            [_find_stale_tier_facts(table.read(), new_rows["customers"])]
            if follow_tiers
            else []
        )
        all_hashes = master_hashes.union(master_snapshot.read())
        master_changes = (
            all_hashes.groupBy(*all_hashes.columns).count().filter("count = 1")
        )
        if master_changes.isEmpty():
            return upsert_changes(new_rows["sales"], *stale_tier_facts)
        max_loaded_at = upsert_changes(
            new_rows["sales"],
            *stale_tier_facts,
            _find_affected_sales(loads, master_changes),
        )
        master_snapshot.overwrite(master_hashes)
        return max_loaded_at

    watermark_queries = (
        [partial(greatest_time, new_rows["customers"], LOADED_AT)]
        if follow_tiers
        else []
    )
    max_load_times = run_concurrently(
        lake.spark,
        [update_incrementally if watermarks else rebuild, *watermark_queries],
    )
    new_watermarks = {
        name: time
        for name, time in zip(new_rows, max_load_times, strict=True)
        if time is not None
    }
    table.set_marks(watermarks | new_watermarks)
    return table


def apply_new_loads(lake: Lake, raw: RawData) -> Table:
    """Update the fact table from the raw tables. Each sale keeps the tier from its last write."""
    loads = raw.staging(SALES)
    return update_facts(
        lake, raw.sales, raw.master, raw.customers, follow_tiers=False, loads=loads
    )


def fact_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Rebuild the fact table: each sale with its product, store, customer tier and gross profit."""
    raw = RawData(spark, data_dir)
    table = fact_table(Lake(spark, lake_root))
    table.overwrite(enrich_sales(raw.sales, raw.master, raw.customers, LOADED_AT))
    return table.read().select(*FACT_COLUMNS)


def fact_sales_by_sale_time(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = LOAD_CUTOFFS,
    lookback: timedelta = timedelta(0),
) -> DataFrame:
    """For each cutoff, upsert the sales dated after the fact table's event-time high watermark.

    Late-arriving sales outside ``lookback`` are missed, and a single future-dated sale advances
    the watermark past all others. ``fact_sales_by_load_time`` avoids both problems.
    """
    table = fact_table(Lake(spark, lake_root))
    for cutoff in cutoffs:
        raw = RawData(spark, data_dir, cutoff)
        if (watermark := get_high_watermark(table, "transaction_date")) is None:
            new_sales = raw.sales
        else:
            since = timestamp_micros(lit(watermark - micros(lookback)))
            is_newer = col("transaction_date") > since
            new_sales = latest_of_recent(raw.staging(SALES), SALES.key, is_newer)
        upsert(
            table,
            enrich_sales(new_sales, raw.master, raw.customers, LOADED_AT),
            [SALES.key],
        )
    return table.read().select(*FACT_COLUMNS)


def fact_sales_by_load_time(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = LOAD_CUTOFFS,
) -> DataFrame:
    """For each cutoff, upsert newly loaded sales into the fact table, regardless of sale date."""
    lake = Lake(spark, lake_root)
    for cutoff in cutoffs:
        apply_new_loads(lake, RawData(spark, data_dir, cutoff))
    return fact_table(lake).read().select(*FACT_COLUMNS)


def _build_facts_by_day(
    sales: DataFrame, master: MasterData, customers: DataFrame
) -> DataFrame:
    """Enrich stored sales like ``enrich_sales``, clustering by day and shuffling each sale once."""
    [(partition_column, partition_expr)] = BY_SALE_DATE.items()
    lookups = {
        "store_id": master.stores,
        "customer_id": customers.select("customer_id", "loyalty_tier"),
        "product_id": master.products.drop("unit_price"),
    }
    dated_sales = sales.select(
        *SALES.columns, LOADED_AT, expr(partition_expr).alias(partition_column)
    )
    facts = cogroup_with_lookups(dated_sales, partition_column, SALES.key, lookups)
    facts = facts.select("*", inline_outer("customer_id_partners"))
    for key in STORE_PRODUCT_KEY:
        facts = facts.select("*", inline(f"{key}_partners"))
    return facts.withColumn("gross_profit", gross_profit()).select(
        *FACT_COLUMNS, LOADED_AT
    )


def _get_latest_load_time(loads: DataFrame, facts: Table) -> int | None:
    """Return the latest load time of the sales from which the fact table was just built.

    The latest date partition provides a lower bound, which lets the scan skip earlier loads.
    """
    last_partition = facts.partitions_in(Period.through(date.max))[-1:]
    lower_bound = greatest_time(facts.read(last_partition), LOADED_AT)
    max_loaded_at = greatest_time(
        filter_after_watermark(loads, LOADED_AT, lower_bound), LOADED_AT
    )
    return lower_bound if max_loaded_at is None else max_loaded_at


def _hash_master_records(master: MasterData) -> DataFrame:
    """Return each product and store id with a hash of its full row, for change detection."""
    return union_all(
        df.select(key, xxhash64(to_json(struct("*"))).alias("version"))
        for key, df in {
            "store_id": master.stores,
            "product_id": master.products,
        }.items()
    )


def _find_affected_sales(sales: DataFrame, changed_ids: DataFrame) -> DataFrame:
    """Return all versions of sales that ever referenced one of the given stores or products."""
    matches = union_all(
        bloom_filtered_join(sales, changed_ids, [key], "left_semi")
        for key in STORE_PRODUCT_KEY
    )
    return bloom_filtered_join(
        sales, matches.select(SALES.key).distinct(), [SALES.key], "left_semi"
    )


def _find_stale_tier_facts(facts: DataFrame, customers: DataFrame) -> DataFrame:
    tiers = customers.select("customer_id", col("loyalty_tier").alias("new_tier"))
    customer_facts = bloom_filtered_join(facts, tiers, ["customer_id"], "inner")
    return customer_facts.filter("loyalty_tier IS DISTINCT FROM new_tier")
