"""Publish sales as JSON messages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    from_json,
    inline,
    lit,
    replace,
    struct,
    to_json,
    when,
)

from tillhouse.schemas import SALES, to_ddl
from tillhouse.session import new_scratch_dir
from tillhouse.sources.kafka import KafkaTopic
from tillhouse.sources.raw import RawData


def encode_messages(rows: DataFrame) -> DataFrame:
    """Serialize each row to a single-line JSON object in ``msg_value``, including null fields."""
    fields = [_to_json_value(name, dtype).alias(name) for name, dtype in rows.dtypes]
    message = to_json(struct(*fields), {"ignoreNullFields": "false"})
    return rows.select(message.alias("msg_value"))


def publish(rows: DataFrame, destination: KafkaTopic | str) -> None:
    """Send rows to a Kafka topic, or append them to a directory as UTF-8 JSON Lines."""
    messages_df = encode_messages(rows)
    if isinstance(destination, KafkaTopic):
        destination.send(messages_df)
    else:
        messages_df.write.mode("append").text(destination)


def publish_sales_json(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish all exported sales to a directory and read the messages back as a consumer would."""
    sales_df = RawData(spark, data_dir).export(SALES)
    destination = destination or new_scratch_dir(spark, "sales-messages")
    publish(sales_df, destination)
    schema = {
        name: "string" if _is_timestamp_type(dtype) else dtype
        for name, dtype in sales_df.dtypes
    }
    return spark.read.text(destination).select(
        inline(array(from_json("value", to_ddl(schema)))),
        col("value").alias("msg_value"),
    )


def _is_timestamp_type(kind: str) -> bool:
    return kind in ("timestamp", "timestamp_ntz")


def _to_json_value(name: str, kind: str) -> Column:
    """Format timestamps as ISO 8601 and replace NaN and infinity (invalid in JSON) with null."""
    if _is_timestamp_type(kind):
        iso_timestamp = date_format(name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        return replace(iso_timestamp, lit(".000000"))
    if kind in ("float", "double"):
        return when(F.abs(name) < math.inf, col(name))
    return col(name)
