"""Message log checks: delivery statistics, malformed sales messages and schema evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    lit,
    min_by,
    octet_length,
    size,
    struct,
    when,
)

from tillhouse.functions.json_fields import is_present, parse_json_object
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import concat_matching_names
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import SALES
from tillhouse.sources.lake import Lake
from tillhouse.sources.layouts import (
    ENVELOPE_SCHEMA_DDL,
    extract_declared_schema,
    format_field_specs,
    is_fully_compatible,
)
from tillhouse.sources.messages import LOG_ORDER, RECORD_KEY, decode_sales
from tillhouse.sources.raw import RawData

CHANGE_LOGS = ("sales_cdc", "inventory_cdc")
ALL_LOGS = ("sales_topic", *CHANGE_LOGS)


def compute_delivery_statistics(messages: DataFrame) -> DataFrame:
    """Compute volume, duplicate deliveries and offset gaps per ``topic`` and partition.

    Only message sizes are shuffled, never the payloads.
    """
    records = messages.groupBy("topic", *RECORD_KEY).agg(
        count("*").alias("deliveries"),
        F.max(octet_length("msg_value")).alias("bytes"),
        F.max("msg_time").alias("msg_time"),
    )
    record_count = count("*")
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return records.groupBy("topic", "msg_partition").agg(
        record_count.alias("record_count"),
        (F.sum("deliveries") - record_count).alias("repeated_rows"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset - (record_count - 1)).alias("missing_offsets"),
        count_if(col("bytes").isNull()).alias("null_values"),
        sum_or_zero("bytes").alias("value_bytes"),
        F.max("msg_time").alias("latest_time"),
    )


def find_invalid_messages(messages: DataFrame) -> DataFrame:
    """Return sales messages that are malformed or have a wrongly typed field, with the reason."""
    cast_failures = {
        name: is_present(col("body")[name]) & col(name).isNull()
        for name, dtype in SALES.columns.items()
        if dtype != "string"
    }
    reason = (
        when(col("body").isNull(), "not_json_object")
        .when(~col("readable"), "no_id")
        .when(col("bad_fields").isNotNull(), "bad_field")
    )
    return (
        decode_sales(messages)
        .withColumn(
            "bad_fields", when(col("readable"), concat_matching_names(cast_failures))
        )
        .select(
            *RECORD_KEY, "msg_time", reason.alias("reason"), "bad_fields", "msg_value"
        )
        .filter(col("reason").isNotNull())
        .distinct()
    )


def summarize_schema_versions(messages: DataFrame) -> DataFrame:
    """List schema versions per ``topic`` and whether each is fully compatible with the first."""
    schemas = materialize(_aggregate_schemas(messages), "layouts")
    baselines = schemas.groupBy("topic").agg(
        min_by("fields", "earliest").alias("baseline")
    )
    return skew_aware_join(schemas, baselines, ["topic"], "inner").select(
        "topic",
        array_join(format_field_specs("fields"), ",").alias("layout"),
        "record_count",
        col("earliest.msg_time").alias("first_seen"),
        "last_seen",
        is_fully_compatible("fields", "baseline").alias("fully_compatible"),
    )


def _aggregate_schemas(messages: DataFrame) -> DataFrame:
    fields = extract_declared_schema(col("envelope"))
    records = (
        messages.select(
            "*", parse_json_object("msg_value", ENVELOPE_SCHEMA_DDL).alias("envelope")
        )
        .filter(size("envelope.schema.fields") > 0)
        .select("topic", *RECORD_KEY, "msg_time", fields.alias("fields"))
        .distinct()
    )
    return records.groupBy("topic", "fields").agg(
        count("*").alias("record_count"),
        F.min(struct("msg_time", *LOG_ORDER)).alias("earliest"),
        F.max("msg_time").alias("last_seen"),
    )


def topic_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, duplicate deliveries and offset gaps for every message log partition."""
    return compute_delivery_statistics(
        _read_message_logs(RawData(spark, data_dir), ALL_LOGS)
    )


def dead_letters(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Publish invalid sales messages and their raw payloads to the dead-letter table for repair."""
    invalid_messages = find_invalid_messages(
        RawData(spark, data_dir).table("sales_topic")
    )
    return Lake(spark, lake_root).publish(
        invalid_messages, "quarantine", "dead_letters"
    )


def schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each CDC schema version for backward and forward compatibility with the first."""
    return summarize_schema_versions(
        _read_message_logs(RawData(spark, data_dir), CHANGE_LOGS)
    )


def _read_message_logs(raw: RawData, topics: tuple[str, ...]) -> DataFrame:
    return union_all(raw.table(name).withColumn("topic", lit(name)) for name in topics)
