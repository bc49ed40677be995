"""Match streamed sales to subsequent stock updates to find sales with no stock movement.

A stream-stream join cannot retract a sale or wait indefinitely. Instead, one query materializes both
feeds as tables, and each batch recomputes matches only for the affected store-product time slots.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    lit,
    struct,
    timestamp_micros,
    to_date,
    unix_micros,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import micros, time_bucket, count_whole_intervals
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.reuse import cached
from tillhouse.operators.screening import bloom_filtered_join
from tillhouse.operators.upsert import upsert
from tillhouse.schemas import INVENTORY, SALES, STORE_PRODUCT_KEY
from tillhouse.sources.lake import Lake
from tillhouse.sources.messages import UPSERT, decode_changes
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table, collect_partition_paths
from tillhouse.streaming.mirror import BY_SALE_DATE_AND_BATCH, ChangeFeed, MirrorTable
from tillhouse.streaming.runner import (
    BY_BATCH,
    StreamJob,
    batch_time,
    with_batch_id,
    start_foreach_batch,
)

MATCH_WINDOW = timedelta(minutes=10)


def match_stock_updates(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each sale with the count and earliest time of stock updates in the window after it.

    To avoid a range join, sales and updates are unioned into one timeline per store and product,
    bucketed into window-sized slots. Each count is the difference between two running sums.
    """
    sales = sales.select(
        "transaction_id", *STORE_PRODUCT_KEY, "transaction_date"
    ).dropna()
    sales = sales.withColumn("instant", unix_micros("transaction_date"))
    slot = count_whole_intervals(col("instant"), MATCH_WINDOW)
    sale_events = sales.select(
        *STORE_PRODUCT_KEY, "instant", slot.alias("slot"), lit(0).alias("updates")
    )
    # An update can also match sales in the previous slot.
    update_events = updates.withColumn("instant", unix_micros("last_updated")).select(
        *STORE_PRODUCT_KEY,
        "instant",
        explode(array(slot - 1, slot)).alias("slot"),
        lit(1).alias("updates"),
    )
    timeline = (
        sale_events.union(update_events)
        .groupBy(*STORE_PRODUCT_KEY, "slot", "instant")
        .agg(
            F.sum("updates").alias("updates"), (F.min("updates") == 0).alias("has_sale")
        )
    )

    latest_first = Window.partitionBy(*STORE_PRODUCT_KEY, "slot").orderBy(
        desc("instant")
    )
    at_or_after_event = latest_first.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    after_match_window = latest_first.rangeBetween(
        Window.unboundedPreceding, -micros(MATCH_WINDOW) - 1
    )
    update_count = F.sum("updates").over(at_or_after_event) - zeroifnull(
        F.sum("updates").over(after_match_window)
    )
    next_update = F.min(when(col("updates") > 0, col("instant"))).over(
        at_or_after_event
    )
    matches = (
        timeline.withColumns(
            {"stock_updates": update_count, "next_update": next_update}
        )
        .filter("has_sale")
        .select(*STORE_PRODUCT_KEY, "instant", "stock_updates", "next_update")
    )
    return skew_aware_join(
        sales, matches, [*STORE_PRODUCT_KEY, "instant"], "inner"
    ).select(
        "transaction_id",
        *STORE_PRODUCT_KEY,
        "transaction_date",
        "stock_updates",
        when(col("stock_updates") > 0, timestamp_micros("next_update")).alias(
            "first_update"
        ),
    )


def start_stock_matching(
    topic: DataFrame,
    inventory_log: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
) -> StreamJob:
    """Keep the matches up to date as either the sales topic or the inventory log advances."""
    sales = lake.table("silver", "sales/match_basis", BY_SALE_DATE_AND_BATCH)
    updates = lake.table(
        "silver",
        "inventory/updates",
        {"update_date": "to_date(last_updated)", **BY_BATCH},
    )
    matches = lake.table("gold", "sales/stock_matches", BY_SALE_DATE_AND_BATCH)
    mirror = MirrorTable(ChangeFeed.of_sales_topic(topic), sales, lake)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        applied = mirror.apply(batch.filter(col("update").isNull()), batch_id)
        new_updates = batch.filter(col("update").isNotNull()).select("update.*")
        updates.overwrite_partitions(with_batch_id(new_updates, batch_id))

        sale_slots = applied.changes.select(
            *STORE_PRODUCT_KEY, _match_slot("transaction_date")
        )
        update_slots = _with_adjacent_slots(
            new_updates.select(*STORE_PRODUCT_KEY, _match_slot("last_updated")), step=-1
        )
        with cached(
            sale_slots.union(update_slots).dropna().distinct()
        ) as affected_slots:
            new_matches = match_stock_updates(
                _read_rows_in_slots(sales, "transaction_date", affected_slots),
                _read_rows_in_slots(
                    updates,
                    "last_updated",
                    _with_adjacent_slots(affected_slots, step=1),
                ),
            )
            partitions = _get_slot_partitions(affected_slots, matches)
            changed_sales = applied.changes
            upsert(
                matches,
                with_batch_id(new_matches, batch_id),
                [SALES.key],
                withdrawn=changed_sales,
                within=partitions,
            )

    combined_stream = union_all(
        [mirror.decisions(), _deduplicate_updates(inventory_log)]
    )
    return StreamJob(
        [
            start_foreach_batch(
                combined_stream, process_batch, lake, "stock_matches", every
            )
        ],
        matches.read_rows,
    )


def sale_stock_matches(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Match each sale to the stock updates shortly after it to find sales with no stock movement."""
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    job = start_stock_matching(
        raw.stream("sales_topic"), raw.stream("inventory_cdc"), lake
    )
    return job.finish()


def _match_slot(time_column: str) -> Column:
    return time_bucket(time_column, MATCH_WINDOW).alias("slot")


def _with_adjacent_slots(slots: DataFrame, step: int) -> DataFrame:
    return slots.withColumn("slot", explode(array("slot", col("slot") + step)))


def _get_slot_partitions(slots: DataFrame, table: Table) -> set[str]:
    """Return the table's date partition paths for the given slots. Slots never span midnight."""
    date_column = next(iter(table.partitions))
    slot_start = timestamp_micros(col("slot") * micros(MATCH_WINDOW))
    return collect_partition_paths(
        slots.select(to_date(slot_start).alias(date_column)), date_column
    )


def _read_rows_in_slots(table: Table, time_column: str, slots: DataFrame) -> DataFrame:
    df = table.read(_get_slot_partitions(slots, table)).select(
        "*", _match_slot(time_column)
    )
    return bloom_filtered_join(df, slots, slots.columns, "left_semi")


def _deduplicate_updates(inventory_log: DataFrame) -> DataFrame:
    """Emit each update on first arrival only. Aggregating merges duplicates before the shuffle."""
    update_columns = [INVENTORY.key, *STORE_PRODUCT_KEY, "last_updated"]
    return (
        decode_changes(inventory_log, INVENTORY)
        .filter(col("change_type") == UPSERT)
        .select(*update_columns, batch_time().alias("arrived"))
        .dropna()
        .groupBy(*update_columns)
        .agg(F.min("arrived").alias("first_arrived"))
        .filter(col("first_arrived") == batch_time())
        .select(struct(*update_columns).alias("update"))
    )
