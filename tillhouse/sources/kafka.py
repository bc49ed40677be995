"""Kafka source and sink. Requires the ``spark-sql-kafka-0-10`` package on the classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.sources.messages import DELIVERED_ONCE

MAX_RECORDS_PER_BATCH = 10_000_000


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic and its bootstrap servers.

    ``settings`` holds additional Spark connector options, such as ``kafka.security.protocol``.
    """

    servers: str
    name: str
    settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options, starting from the earliest offsets by default."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(MAX_RECORDS_PER_BATCH),
            **self.settings,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream with the schema that the streaming jobs expect."""
        return decode_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options()).load()
        )

    def send(self, messages_df: DataFrame) -> None:
        """Write each ``msg_value`` as a record without a key."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.settings,
        }
        values_df = messages_df.select(col("msg_value").alias("value"))
        values_df.write.format("kafka").options(**options).save()


def decode_kafka_records(df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source and decode key and value as UTF-8."""
    return df.select(
        col("offset").alias("msg_offset", metadata={DELIVERED_ONCE: True}),
        col("partition").alias("msg_partition"),
        col("timestamp").alias("msg_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )
