"""Decode message logs: flat JSON sales events and CDC records in JSON envelopes.

The decoders are stateless, support batch and streaming DataFrames, and keep the raw message
columns. Each message is parsed once, and only the fields used downstream are converted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillhouse.functions import json_fields
from tillhouse.schemas import INVENTORY, MONEY_TYPE, SALES, Entity
from tillhouse.sources.raw import RawData

# Partition and offset uniquely identify a record, even if it is redelivered.
RECORD_KEY = ["msg_partition", "msg_offset"]
LOG_ORDER = ["msg_offset", "msg_partition"]

# Metadata key set on ``msg_offset`` by sources that never deliver duplicates.
DELIVERED_ONCE = "delivered_once"

UPSERT = "upsert"
DELETE = "delete"
MALFORMED = "malformed"

_FieldDecoders = Mapping[str, Callable[[Column], Column]]
_TOPIC_DECODERS: _FieldDecoders = {
    "string": json_fields.as_text,
    "int": partial(json_fields.as_integer, kind="int"),
    "bigint": partial(json_fields.as_integer, kind="bigint"),
    MONEY_TYPE: json_fields.as_money,
    "timestamp": json_fields.as_iso_time,
}
_CDC_DECODERS: _FieldDecoders = {
    **_TOPIC_DECODERS,
    MONEY_TYPE: json_fields.as_packed_money,
    "timestamp": json_fields.as_epoch_time,
}


def decode_sales(df: DataFrame) -> DataFrame:
    """Parse each topic message and add typed sales columns.

    ``body`` holds the raw fields and is null if the message is not a JSON object. A message is
    ``readable`` if it has a transaction ID. Fields that fail type conversion become null.
    """
    parsed_df = df.select(
        "*", _parse_json_object("msg_value", _variant_schema(SALES.columns), "body")
    )
    fields = _cast_columns(col("body"), SALES.columns, _TOPIC_DECODERS)
    return parsed_df.withColumns(fields).withColumn(
        "readable", col(SALES.key).isNotNull()
    )


def decode_changes(
    df: DataFrame, entity: Entity, extra_fields: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse each CDC record and add ``change_type`` and typed entity columns.

    The ID comes from the message key. Only a tombstone (null value) is a delete; empty or
    truncated values are malformed. Fields missing from a record's schema version are null, so all
    versions share one output schema.
    """
    columns = {**entity.columns, **(extra_fields or {})}
    del columns[entity.key]
    parsed_df = df.select(
        "*",
        _parse_json_object("msg_key", f"payload struct<{entity.key} variant>", "_key"),
    ).select(
        "*",
        _parse_json_object(
            "msg_value", f"payload struct<{_variant_schema(columns)}>", "_value"
        ),
    )
    row_id = json_fields.as_text(col("_key.payload")[entity.key])
    has_id = col(entity.key).isNotNull()
    keyed_df = parsed_df.withColumn(entity.key, row_id).withColumn(
        "_row", when(has_id, col("_value.payload"))
    )
    change_type = (
        when(has_id & col("msg_value").isNull(), DELETE)
        .when(col("_row").isNotNull(), UPSERT)
        .otherwise(MALFORMED)
    )
    fields = _cast_columns(col("_row"), columns, _CDC_DECODERS)
    return keyed_df.withColumns({**fields, "change_type": change_type}).drop(
        "_key", "_value", "_row"
    )


def may_contain_duplicates(df: DataFrame) -> bool:
    """Return whether the DataFrame's source may deliver duplicate records."""
    return not df.schema["msg_offset"].metadata.get(DELIVERED_ONCE)


def inventory_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated log of inventory upserts, deletes and malformed records."""
    cdc_df = decode_changes(RawData(spark, data_dir).table("inventory_cdc"), INVENTORY)
    return cdc_df.select(
        *RECORD_KEY, "msg_time", "change_type", *INVENTORY.columns
    ).distinct()


def _parse_json_object(json_col: str, schema_ddl: str, alias: str) -> Column:
    return json_fields.parse_json_object(json_col, schema_ddl).alias(alias)


def _variant_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(f"{name} variant" for name in columns)


def _cast_columns(
    source: Column, columns: Mapping[str, str], decoders: _FieldDecoders
) -> dict[str, Column]:
    return {name: decoders[dtype](source[name]) for name, dtype in columns.items()}
