"""Append-only staging tables, and staged models deduplicated to the latest record per key."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import get_latest_records
from tillhouse.operators.screening import split_possible_duplicates
from tillhouse.operators.upsert import filter_incremental_rows, upsert
from tillhouse.periods import (
    LOAD_CUTOFFS,
    NOW,
    RETRY_DELAY,
    TRADING_DAYS,
    Cutoffs,
    Period,
)
from tillhouse.plans.bronze import control_total, extract
from tillhouse.schemas import CUSTOMERS, ENTITIES, INVENTORY, LOADED_AT, SALES, Entity
from tillhouse.session import run_concurrently
from tillhouse.sources.database import ShopSource
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData
from tillhouse.sources.staged import staged_model, staging_table
from tillhouse.sources.table import Table, as_they_lie

# The final run finds no new rows, simulating a night without a load.
_RUN_CUTOFFS = (*LOAD_CUTOFFS, None)


def extract_and_load(
    source: ShopSource, entity: Entity, days: Period, lake: Lake, loaded_at: datetime
) -> DataFrame:
    """Extract the given days to bronze, append them to staging, and return the staging table.

    Rerunning a load appends duplicate rows, which the staged model deduplicates.
    """
    extracted = extract(source, entity, days, lake)
    batch = extracted.select(*entity.columns, lit(loaded_at).alias(LOADED_AT))
    return staging_table(lake, entity).append(batch).read()


def take_over_loads(
    raw: RawData, entity: Entity, lake: Lake, through: datetime | None = None
) -> DataFrame:
    """Return the staging table, bootstrapping it from the raw loads if it does not exist.

    If ``through`` is set, only loads up to and including that time are copied.
    """
    table = staging_table(lake, entity)
    loads = raw.staging(entity)
    if not table.exists():
        loads = loads.filter(col(LOADED_AT) <= through) if through else loads
        table.load(loads, as_they_lie if table.lie_together(loads) else None)
    return table.read()


def update_staged_model(staging: DataFrame, entity: Entity, lake: Lake) -> Table:
    """Upsert the latest record per key from the staging rows loaded since the model's last update.

    Most sales have no duplicates. Where possible, the initial build writes those without a shuffle.
    """
    model = staged_model(lake, entity)
    new_rows = filter_incremental_rows(staging, model, LOADED_AT).select(
        *entity.model_columns, LOADED_AT
    )
    if entity is SALES and not model.location.exists() and model.lie_together(new_rows):
        possible_duplicates, unique_rows = split_possible_duplicates(
            new_rows, entity.key
        )
        latest = model.gathered(get_latest_records(possible_duplicates, entity.key))
        model.load(unique_rows.unionByName(latest), as_they_lie)
    else:
        upsert(model, get_latest_records(new_rows, entity.key), [entity.key])
    return model


def append_staging_load(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    day: date = TRADING_DAYS.last,
    loaded_at: datetime = NOW + RETRY_DELAY,
) -> DataFrame:
    """Append one business day to staging, and return counts and control totals for every load.

    Missing staging tables are first bootstrapped from the raw staging tables.
    """
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)

    def load_and_summarize(entity: Entity) -> DataFrame:
        take_over_loads(raw, entity, lake)
        staging = extract_and_load(raw, entity, Period.day(day), lake, loaded_at)
        return staging.groupBy(
            lit(entity.staging_table).alias("table_name"), LOADED_AT
        ).agg(
            count("*").alias("row_count"),
            count_distinct(entity.key).alias("id_count"),
            control_total(entity),
        )

    return union_all(
        run_concurrently(
            spark, [partial(load_and_summarize, entity) for entity in ENTITIES]
        )
    )


def staged_sales(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = _RUN_CUTOFFS,
) -> DataFrame:
    """For each cutoff, upsert newly loaded sales, keeping the latest record per key."""
    return _replay_loads(SALES, data_dir, Lake(spark, lake_root), cutoffs)


def staged_customers(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = _RUN_CUTOFFS,
) -> DataFrame:
    """For each cutoff, upsert newly loaded customers, keeping the latest record per key."""
    return _replay_loads(CUSTOMERS, data_dir, Lake(spark, lake_root), cutoffs)


def staged_inventory(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = _RUN_CUTOFFS,
) -> DataFrame:
    """For each cutoff, upsert newly loaded inventory, keeping the latest record per key."""
    return _replay_loads(INVENTORY, data_dir, Lake(spark, lake_root), cutoffs)


def _replay_loads(
    entity: Entity, data_dir: str, lake: Lake, cutoffs: Cutoffs
) -> DataFrame:
    for cutoff in cutoffs:
        update_staged_model(
            RawData(lake.spark, data_dir, cutoff).staging(entity), entity, lake
        )
    return staged_model(lake, entity).read_rows()
