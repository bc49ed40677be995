"""SCD Type 2 customer history: one row per version of a customer's attributes."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from tillhouse.functions.dates import time_bucket
from tillhouse.operators.joins import union_all
from tillhouse.operators.screening import split_possible_matches
from tillhouse.operators.sequences import with_adjacent_rows
from tillhouse.operators.upsert import filter_incremental_rows, upsert
from tillhouse.periods import LOAD_CUTOFFS, Cutoffs
from tillhouse.schemas import CUSTOMER_ATTRIBUTES, CUSTOMERS, LOADED_AT
from tillhouse.sources.lake import Lake, monthly_partitioning
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import NULL_PARTITION, Table

_CURRENT_PARTITIONS = [f"month={NULL_PARTITION}"]

# Time bucketing adds four shuffles, so it is only worthwhile above this many loads per customer.
_LONG_HISTORY_THRESHOLD = 1000


def history_table(lake: Lake) -> Table:
    """Return the history table, partitioned by the month of ``valid_to``.

    Current versions share the null partition, so updates never need to read closed versions.
    """
    return lake.table("gold", "customer/history", monthly_partitioning("valid_to"))


def update_history(history: Table, staging: DataFrame) -> None:
    """Close the versions superseded by newly loaded rows and insert the new versions."""
    loads = staging.select(*CUSTOMERS.model_columns, col(LOADED_AT).alias("valid_from"))
    new_rows = filter_incremental_rows(
        loads, history, "valid_from", within=_CURRENT_PARTITIONS
    )
    snapshots = [new_rows.withColumn("is_new", lit(True))]
    if history.exists():
        current = history.read(_CURRENT_PARTITIONS).select(*loads.columns)
        affected = current.join(
            new_rows.select(CUSTOMERS.key).distinct(), CUSTOMERS.key, "left_semi"
        )
        snapshots.append(affected.withColumn("is_new", lit(False)))
    hot_keys = (
        new_rows.groupBy(CUSTOMERS.key)
        .count()
        .filter(col("count") > _LONG_HISTORY_THRESHOLD)
    )
    skewed, regular = split_possible_matches(
        union_all(snapshots), hot_keys, [CUSTOMERS.key]
    )
    hour_bucket = time_bucket("valid_from", timedelta(hours=1))
    versions = union_all(
        [
            _build_scd2_versions(skewed.distinct(), hour_bucket),
            _build_scd2_versions(regular, None),
        ]
    )
    changes = versions.filter("is_new OR NOT is_current").drop("is_new")
    upsert(history, changes, [CUSTOMERS.key, "valid_from"], within=_CURRENT_PARTITIONS)


def _build_scd2_versions(snapshots: DataFrame, bucket: Column | None) -> DataFrame:
    """Drop consecutive duplicate snapshots and end each version where the next one starts."""

    def add_lag_lead(df: DataFrame, *columns: str) -> DataFrame:
        return with_adjacent_rows(df, [CUSTOMERS.key], ["valid_from"], bucket, columns)

    is_unchanged = struct(*CUSTOMER_ATTRIBUTES).eqNullSafe(col("previous"))
    changes = (
        add_lag_lead(snapshots, *CUSTOMER_ATTRIBUTES)
        .filter(~is_unchanged)
        .select(*snapshots.columns)
    )
    return add_lag_lead(changes, "valid_from").select(
        *snapshots.columns,
        col("following.valid_from").alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )


def customer_history(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    cutoffs: Cutoffs = LOAD_CUTOFFS,
) -> DataFrame:
    """Update the SCD Type 2 customer history once per cutoff and return it."""
    history = history_table(Lake(spark, lake_root))
    for cutoff in cutoffs:
        update_history(history, RawData(spark, data_dir, cutoff).staging(CUSTOMERS))
    return history.read_rows()
