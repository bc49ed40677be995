"""Tables built from the JSON sales topic, keeping the first parseable record for each sale id."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.screening import apply_bloom_filter
from tillhouse.operators.upsert import greatest_time, filter_after_watermark, upsert
from tillhouse.plans.facts import enrich_sales
from tillhouse.schemas import CUSTOMERS, LOADED_AT
from tillhouse.sources.lake import Lake, monthly_partitioning
from tillhouse.sources.master import Dimensions
from tillhouse.sources.raw import RawData
from tillhouse.streaming.mirror import BY_SALE_DATE_AND_BATCH, ChangeFeed, MirrorTable
from tillhouse.streaming.runner import StreamJob


def start_sales_ingest(
    topic: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Ingest the sales topic into a typed, deduplicated table partitioned by sale date."""
    table = lake.table("bronze", "sales/ingested", BY_SALE_DATE_AND_BATCH)
    query = MirrorTable(ChangeFeed.of_sales_topic(topic), table, lake).start(every)
    return StreamJob([query], lambda: table.read().drop("batch_id"))


def start_live_facts(
    topic: DataFrame, dimensions: Dimensions, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Maintain a fact table from the sales topic, enriching each sale on arrival.

    Loyalty tiers come from a narrow lookup table, updated only when new customer loads arrive.
    """
    table = lake.table("marts", "live_fact_sales", BY_SALE_DATE_AND_BATCH)
    tiers = lake.table("streams", "current_tiers", monthly_partitioning(LOADED_AT))
    keys = [CUSTOMERS.key]

    def enrich(sales: DataFrame) -> DataFrame:
        new_loads = filter_after_watermark(
            dimensions.staging(CUSTOMERS), LOADED_AT, tiers.marks().get("loads")
        )
        if (
            new_watermark := greatest_time(new_loads, LOADED_AT)
        ) is not None or not tiers.exists():
            upsert(
                tiers,
                get_latest_records(
                    new_loads.select(*keys, "loyalty_tier", LOADED_AT), *keys
                ),
                keys,
            )
            tiers.set_marks({"loads": new_watermark})
        customer_tiers = apply_bloom_filter(tiers.read(), sales, keys)
        return enrich_sales(sales, dimensions.master, customer_tiers)

    query = MirrorTable(
        ChangeFeed.of_sales_topic(topic), table, lake, shape=enrich
    ).start(every)
    return StreamJob([query], table.read_rows)


def ingested_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Ingest the JSON sales topic into a typed, deduplicated table, with no lateness limit."""
    topic = RawData(spark, data_dir).stream("sales_topic")
    return start_sales_ingest(topic, Lake(spark, lake_root)).finish()


def live_fact_sales(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Enrich streamed sales on arrival so that facts are available before the nightly batch."""
    raw = RawData(spark, data_dir)
    return start_live_facts(
        raw.stream("sales_topic"), raw, Lake(spark, lake_root)
    ).finish()
