"""A temporary view over a directory tree that other jobs append Parquet files to."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillhouse.functions.dates import sale_date
from tillhouse.sources.files import Location
from tillhouse.sources.table import create_empty_df


@dataclass(frozen=True)
class ExternalTable:
    """A table over the ``*.parquet`` files under ``path``. Temporary and other files are ignored.

    With ``partitioned``, ``column=value`` directories become columns used for partition pruning.
    Otherwise, files are discovered recursively in any directory layout.
    """

    spark: SparkSession
    name: str
    path: str
    schema: str
    partitioned: bool = False

    def refresh(self, start_date: date | None = None) -> DataFrame:
        """Refresh the file listing and create or replace the view.

        In a year/month/day layout, files in partitions before ``start_date`` are never listed.
        """
        root = Location(self.spark, self.path)
        if start_date:
            paths = list(_iter_partition_dirs_since(root, start_date))
        else:
            paths = [root] if root.exists() else []
        reader = self.spark.read.schema(self.schema).options(**self._options)
        empty_df = create_empty_df(self.spark, StructType.fromDDL(self.schema))
        df = reader.parquet(*map(str, paths)) if paths else empty_df
        df.createOrReplaceTempView(self.name)
        return self.read()

    def read(self) -> DataFrame:
        """Read the files discovered by the last refresh."""
        return self.spark.table(self.name)

    def stream(self) -> DataFrame:
        """Read the table as a stream that discovers new files automatically."""
        reader = self.spark.readStream.schema(self.schema).options(**self._options)
        return reader.parquet(self.path)

    @property
    def _options(self) -> dict[str, str | bool]:
        options = (
            {"basePath": self.path}
            if self.partitioned
            else {"recursiveFileLookup": True}
        )
        return {"pathGlobFilter": "*.parquet", **options}


def _iter_partition_dirs_since(
    directory: Location, start_date: date
) -> Iterator[Location]:
    """Yield the year, month and day partition directories covering ``start_date`` onward."""
    for field in ("year", "month", "day"):
        start = getattr(start_date, field)
        partitions = directory.children(f"{field}=[0-9]*")
        yield from (
            child for child in partitions if int(child.name.partition("=")[2]) > start
        )
        directory /= f"{field}={start}"
    if directory.exists():
        yield directory


def sales_by_date(sales_df: DataFrame) -> DataFrame:
    """Aggregate row count and revenue by sale date, for reconciling landed data."""
    return sales_df.groupBy(sale_date()).agg(
        count("*").alias("row_count"), F.sum("total_amount").alias("revenue")
    )
