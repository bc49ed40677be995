"""Read the shop database over JDBC. The JDBC driver JAR must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillhouse.periods import Period
from tillhouse.schemas import Entity


class ShopSource(Protocol):
    """A source for nightly extracts: the live database or an export of it."""

    def export(self, entity: Entity, days: Period) -> DataFrame:
        """Extract an entity's rows for a date range, preserving the source data types."""


@dataclass(frozen=True)
class ShopDatabase:
    """The live database, read over parallel JDBC connections partitioned by timestamp.

    ``opened`` is the partitioning lower bound for backfills. Older rows go to the first partition.
    ``tables`` maps the library's table names, such as ``oltp_sales``, to database table names.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 24
    opened: date = date(2020, 1, 1)
    tables: Mapping[str, str] = field(default_factory=dict)

    def options(self, entity: Entity, days: Period) -> dict[str, str]:
        """Return the JDBC read options for one extract."""
        start_date = min(max(days.first, self.opened), days.last)
        return {
            "url": self.url,
            "dbtable": self.tables.get(entity.source_table, entity.source_table),
            "partitionColumn": entity.changed_at,
            "lowerBound": f"{start_date} 00:00:00",
            "upperBound": f"{days.day_after} 00:00:00",
            "numPartitions": str(self.connections),
            "fetchsize": "10000",
            **self.properties,
        }

    def export(self, entity: Entity, days: Period) -> DataFrame:
        """Extract an entity's rows for a date range, pushing the filter down to the database."""
        df = self.spark.read.format("jdbc").options(**self.options(entity, days)).load()
        return df.filter(days.contains(entity.changed_at))
