"""Alert once when a stock record falls to its minimum level, and not again while it stays low."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, shiftright, struct, to_json
from pyspark.sql.streaming.state import GroupState

from tillhouse.functions.stock import needs_restock
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.reuse import cached
from tillhouse.operators.sequences import with_adjacent_rows
from tillhouse.schemas import INVENTORY
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.messages import LOG_ORDER, MALFORMED, RECORD_KEY, decode_changes
from tillhouse.sources.raw import RawData
from tillhouse.streaming.deliveries import deduplicate_batch
from tillhouse.streaming.runner import (
    BY_BATCH,
    StreamJob,
    with_batch_id,
    start_foreach_batch,
)

_ALERT_COLUMNS = [
    *RECORD_KEY,
    "inventory_id",
    "product_id",
    "store_id",
    "quantity",
    "min_stock_level",
    "last_updated",
]
_KEY = [INVENTORY.key]
_PandasFrames = Iterable[pd.DataFrame]


def start_stock_alerts(
    log: DataFrame, lake: Lake, every: timedelta | None = None
) -> StreamJob:
    """Append alerts as inventory changes arrive. Spark's state store holds each id's latest change.

    Alerts are never retracted, so a change that arrives in a later batch than its successor in the
    log can no longer be evaluated. It is written to a quarantine table.
    """
    alerts_table = lake.table("gold", "inventory/stock_alerts", BY_BATCH)
    quarantine_table = lake.table("quarantine", "stock_changes_out_of_order", BY_BATCH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = batch_df.where("is_known")
        new_df = deduplicate_batch(
            batch_df.where("is_known IS NULL"), batch_id, lake, "stock_alerts"
        )
        position = struct(*LOG_ORDER)
        with cached(
            skew_aware_join(
                new_df, previous_df.select(*_KEY, position.alias("last")), _KEY
            )
        ) as joined_df:
            is_in_order = col("last").isNull() | (position > col("last"))
            outputs = {
                alerts_table: _detect_low_stock_alerts(
                    joined_df.where(is_in_order), previous_df
                ),
                quarantine_table: joined_df.where(~is_in_order).select(
                    *_ALERT_COLUMNS, "change_type"
                ),
            }
            writes = [
                partial(table.overwrite_partitions, with_batch_id(df, batch_id))
                for table, df in outputs.items()
            ]
            run_concurrently(lake.spark, writes)

    changes_df = (
        decode_changes(log, INVENTORY)
        .where(col("change_type") != MALFORMED)
        .select(
            *_ALERT_COLUMNS, "msg_time", "change_type", needs_restock().alias("short")
        )
    )
    combined_df = union_all(
        [
            changes_df,
            _get_previous_changes(changes_df).withColumn("is_known", lit(True)),
        ]
    )
    return StreamJob(
        [start_foreach_batch(combined_df, process_batch, lake, "stock_alerts", every)],
        alerts_table.read_rows,
    )


def stock_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Alert each time a stock record falls to its minimum, but not again while it stays low."""
    log = RawData(spark, data_dir).stream("inventory_cdc")
    return start_stock_alerts(log, Lake(spark, lake_root)).finish()


def _get_previous_changes(changes_df: DataFrame) -> DataFrame:
    """For each id in a micro-batch, return its latest change from earlier batches."""
    stock_json = to_json(struct("quantity", "short")).alias("stock")
    projected_df = changes_df.select(*_KEY, *LOG_ORDER, stock_json)
    columns = projected_df.columns
    state_schema = projected_df.drop(*_KEY).schema

    def keep_latest_per_key(pdfs: _PandasFrames) -> _PandasFrames:
        for pdf in pdfs:
            yield pdf.sort_values(LOG_ORDER).drop_duplicates(_KEY, keep="last")

    def update_state(
        key: tuple, pdfs: _PandasFrames, state: GroupState
    ) -> _PandasFrames:
        previous = state.getOption
        latest = max(tuple(row[1:]) for pdf in pdfs for row in pdf.to_numpy().tolist())
        state.update(max(latest, previous or latest))
        if previous:
            yield pd.DataFrame([(*key, *previous)], columns=columns)

    return (
        projected_df.mapInPandas(keep_latest_per_key, projected_df.schema)
        .groupBy(*_KEY)
        .applyInPandasWithState(
            update_state, projected_df.schema, state_schema, "update", "NoTimeout"
        )
        .withColumn("stock", from_json("stock", "quantity int, short boolean"))
        .select(*_KEY, *LOG_ORDER, "stock.*")
    )


def _detect_low_stock_alerts(new_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the new changes that leave stock low when the preceding change, if any, did not."""
    changes_df = union_all([new_df.withColumn("is_fresh", lit(True)), previous_df])
    offset_bucket = shiftright("msg_offset", 16)
    return (
        with_adjacent_rows(
            changes_df, _KEY, LOG_ORDER, offset_bucket, ["short", "quantity"]
        )
        .where(col("is_fresh") & col("short") & ~col("previous.short").eqNullSafe(True))
        .select(*_ALERT_COLUMNS, col("previous.quantity").alias("previous_quantity"))
    )
