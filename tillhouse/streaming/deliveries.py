"""Exact deduplication of redelivered records, using one bit of state per record.

Each stream tracks the offsets it has seen in a table of bitmaps, one per block of offsets in a log
partition. A duplicate has the same timestamp as its original, so a batch reads only the bitmaps
for the dates on which its messages were sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    bitmap_or_agg,
    col,
    conv,
    getbit,
    lit,
    shiftright,
    substring,
    to_date,
    when,
)

from tillhouse.operators.joins import union_all
from tillhouse.operators.upsert import upsert
from tillhouse.sources.lake import Lake
from tillhouse.sources.messages import RECORD_KEY, may_contain_duplicates
from tillhouse.streaming.runner import with_batch_id

# Spark's bitmaps hold 2^15 bits.
_BLOCK_BITS = 15
_BLOCK_KEYS = ["msg_date", "msg_partition", "block"]


def deduplicate_batch(
    batch_df: DataFrame, batch_id: int, lake: Lake, stream_name: str
) -> DataFrame:
    """Return the distinct records of a micro-batch that were not in any earlier batch.

    Replaying a batch returns the same records. No state is stored for a duplicate-free source.
    """
    if not may_contain_duplicates(batch_df):
        return batch_df
    offsets_table = lake.table(
        "streams", f"{stream_name}_offsets", {"msg_date": "msg_date"}
    )
    bit_position = col("msg_offset").bitwiseAND(2**_BLOCK_BITS - 1)
    keyed_df = batch_df.withColumns(
        {
            "msg_date": to_date("msg_time"),
            "block": shiftright("msg_offset", _BLOCK_BITS),
        }
    )
    bitmaps_df = keyed_df.groupBy(*_BLOCK_KEYS).agg(
        bitmap_construct_agg(bit_position).alias("offsets"),
        lit(None).cast("binary").alias("earlier"),
    )
    offsets_table.recover()
    if not offsets_table.exists():
        offsets_table.load(with_batch_id(bitmaps_df, batch_id))
        return batch_df.dropDuplicates(RECORD_KEY)

    partitions = offsets_table.partitions_of(keyed_df)
    previous_bitmap = when(col("batch_id") == batch_id, col("earlier")).otherwise(
        col("offsets")
    )

    def read_previous_bitmaps() -> DataFrame:
        return offsets_table.read(partitions).select(
            *_BLOCK_KEYS, previous_bitmap.alias("earlier")
        )

    matched_df = (
        read_previous_bitmaps()
        .join(bitmaps_df, _BLOCK_KEYS, "left_semi")
        .withColumn("offsets", col("earlier"))
    )
    merged = union_all([bitmaps_df, matched_df]).groupBy(*_BLOCK_KEYS)
    merged = merged.agg(
        bitmap_or_agg("offsets").alias("offsets"), F.max("earlier").alias("earlier")
    )
    upsert(
        offsets_table, with_batch_id(merged, batch_id), _BLOCK_KEYS, within=partitions
    )

    byte = conv(
        F.hex(substring("earlier", (bit_position / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    is_new = col("earlier").isNull() | (
        getbit(byte, (bit_position % 8).cast("int")) == 0
    )
    return (
        keyed_df.dropDuplicates(RECORD_KEY)
        .join(read_previous_bitmaps(), _BLOCK_KEYS, "left")
        .filter(is_new)[batch_df.columns]
    )
