"""The bronze layer: typed full copies and daily extracts of the shop database."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tillhouse.operators.conform import split_cast_failures
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import cached
from tillhouse.periods import Period
from tillhouse.schemas import CUSTOMERS, ENTITIES, INVENTORY, SALES, Entity, to_ddl
from tillhouse.session import run_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.database import ShopSource
from tillhouse.sources.lake import Lake, calendar_partitioning
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table, create_empty_df

_FULL_COPY_PARTITIONING = {
    SALES: calendar_partitioning("transaction_date", "year", "month", "day"),
    CUSTOMERS: {},
    INVENTORY: calendar_partitioning("last_updated", "year", "month"),
}
# Partition by day so that a rerun overwrites only that day's data.
_EXTRACT_PARTITIONING = {
    SALES: _FULL_COPY_PARTITIONING[SALES],
    CUSTOMERS: {"extract_day": "to_date(last_updated)"},
    INVENTORY: {
        **_FULL_COPY_PARTITIONING[INVENTORY],
        "extract_day": "to_date(last_updated)",
    },
}
_CONTROL_COLUMNS = {SALES: "total_amount", INVENTORY: "quantity"}

_FEB_29, _MAR_1, _MAR_2, _MAR_3 = date(2024, 2, 29), *(
    date(2024, 3, day) for day in (1, 2, 3)
)


def control_total(entity: Entity) -> Column:
    """Return the sum used to reconcile a load with its source; null for customers."""
    amount = col(_CONTROL_COLUMNS[entity]) if entity in _CONTROL_COLUMNS else lit(None)
    return F.sum(amount).cast("decimal(22,2)").alias("control_total")


def full_copy_table(lake: Lake, entity: Entity) -> Table:
    """Return the bronze table that holds a full copy of an entity's source table."""
    return lake.table("bronze", f"{entity.name}/full", _FULL_COPY_PARTITIONING[entity])


def extract_table(lake: Lake, entity: Entity) -> Table:
    """Return the bronze table that holds an entity's daily extracts."""
    return lake.table("bronze", f"{entity.name}/daily", _EXTRACT_PARTITIONING[entity])


def create_bronze_tables(lake: Lake) -> None:
    """Create the lake layout and register the three full-copy tables, preserving existing ones."""
    lake.lay_out()
    for entity in ENTITIES:
        empty_df = create_empty_df(
            lake.spark, StructType.fromDDL(to_ddl(entity.model_columns))
        )
        table = full_copy_table(lake, entity).create(like=empty_df)
        catalog.register(table, lake.catalog_name("bronze", entity.name))


def copy_in_full(rows: DataFrame, entity: Entity, lake: Lake) -> DataFrame:
    """Overwrite an entity's full copy with the valid source rows and quarantine cast failures."""
    valid_df, invalid_df = split_cast_failures(rows, entity.model_columns)
    lake.publish(invalid_df, "quarantine", f"{entity.name}_full")
    table = full_copy_table(lake, entity).overwrite(valid_df)
    return catalog.register(table, lake.catalog_name("bronze", entity.name))


def extract(source: ShopSource, entity: Entity, days: Period, lake: Lake) -> DataFrame:
    """Overwrite the bronze partitions for the given business days and return the written rows.

    Rows that fail casting go to a quarantine table, also partitioned by day. A day that no longer
    has any source rows is cleared; other partitions are not touched.
    """
    table = extract_table(lake, entity)
    daily_partitioning = {"extract_day": f"to_date({entity.changed_at})"}
    quarantine = lake.table("quarantine", f"{entity.name}_daily", daily_partitioning)

    def overwrite_daily_partitions(target: Table, rows: DataFrame) -> None:
        target.overwrite_partitions(rows, target.partitions_in(days))

    with cached(source.export(entity, days)) as source_df:
        valid_df, invalid_df = split_cast_failures(source_df, entity.columns)
        # Write sequentially: concurrent writes would both miss the cache and read the source.
        overwrite_daily_partitions(table, valid_df)
        overwrite_daily_partitions(quarantine, invalid_df)
    return table.read(table.partitions_in(days))


def set_up_bronze(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Create and load the bronze tables; return each partition's row count and control total."""
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    create_bronze_tables(lake)
    bronze_dfs = run_concurrently(
        spark, [partial(copy_in_full, raw.export(e), e, lake) for e in ENTITIES]
    )
    totals_df = union_all(
        df.groupBy(
            lit(entity.name).alias("table_name"), *_FULL_COPY_PARTITIONING[entity]
        ).agg(count("*").alias("row_count"), control_total(entity))
        for entity, df in zip(ENTITIES, bronze_dfs, strict=True)
    )
    return totals_df.select(
        "table_name", "year", "month", "day", "row_count", "control_total"
    )


def extract_sales_days(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    days: Sequence[date] = (_MAR_2, _MAR_3, _MAR_2),
) -> DataFrame:
    """Extract each business day's sales to bronze. A rerun overwrites only that day's partition."""
    return _extract_each(RawData(spark, data_dir), SALES, days, Lake(spark, lake_root))


def extract_customer_days(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    days: Sequence[date] = (_MAR_1, _MAR_2, _MAR_3, _MAR_2),
) -> DataFrame:
    """Extract daily customer changes to bronze. A rerun overwrites only that day's partition."""
    return _extract_each(
        RawData(spark, data_dir), CUSTOMERS, days, Lake(spark, lake_root)
    )


def extract_inventory_days(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    days: Sequence[date] = (_FEB_29, _MAR_1, _MAR_2, _MAR_1),
) -> DataFrame:
    """Extract daily inventory changes under their month's partition, preserving other days."""
    return _extract_each(
        RawData(spark, data_dir), INVENTORY, days, Lake(spark, lake_root)
    )


def _extract_each(
    raw: RawData, entity: Entity, days: Sequence[date], lake: Lake
) -> DataFrame:
    for day in days:
        extract(raw, entity, Period.day(day), lake)
    return extract_table(lake, entity).read()
