"""The directory layout of the data lake.

Bronze, silver and gold tables are stored at ``ROOT/LAYER/DOMAIN/TABLE``. The warehouse (loads,
staging, intermediate, marts) and auxiliary layers (quarantine, quality) use ``ROOT/LAYER/TABLE``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import configure, new_scratch_dir
from tillhouse.sources.files import Location
from tillhouse.sources.table import Table

# Every lake is initialized with a directory for each of these layers and business domains.
LAYERS = ("bronze", "silver", "gold")
DOMAINS = ("sales", "customer", "inventory", "product")

# Partition specs shared by several tables.
BY_SALE_DATE = {"sale_date": "to_date(transaction_date)"}
BY_LOAD_DATE = {"load_date": "to_date(_etl_loaded_at)"}


def calendar_partitioning(timestamp_expr: str, *fields: str) -> dict[str, str]:
    """Build a partition spec from calendar fields (year, month, day, hour) of a SQL expression."""
    return {field: f"{field}({timestamp_expr})" for field in fields}


def monthly_partitioning(timestamp_expr: str) -> dict[str, str]:
    """Build a monthly partition spec, suitable for aggregate tables with few rows per day."""
    return {"month": f"trunc(to_date({timestamp_expr}), 'month')"}


class Lake:
    """The tables and streaming checkpoints under one storage root.

    If ``root`` is omitted, a new path in the session's shared scratch directory is used. ``name``
    prefixes the lake's databases in the catalog; by default it is derived from the root.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, name: str | None = None
    ):
        self.spark = configure(spark)
        self.root = Location(spark, root or new_scratch_dir(spark, "lake"))
        self.name = (
            name or f"lake_{hashlib.sha256(str(self.root).encode()).hexdigest()[:10]}"
        )

    def lay_out(self) -> None:
        """Create any missing layer and domain directories."""
        for layer in LAYERS:
            for domain in DOMAINS:
                (self.root / layer / domain).make_folder()

    def path(self, layer: str, name: str) -> str:
        """Return a table's storage path."""
        return str(self.root / layer / name)

    def table(
        self, layer: str, name: str, partitions: Mapping[str, str] | None = None
    ) -> Table:
        """Return a handle to a table in this lake. The table need not exist yet."""
        return Table(self.spark, self.path(layer, name), partitions)

    def tables(self) -> list[Table]:
        """List all tables declared in this lake."""
        return Table.find_all(self.spark, self.root, "{*,*/*}")

    def publish(
        self,
        rows: DataFrame,
        layer: str,
        name: str,
        partitions: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written rows."""
        return (
            self.table(layer, name, partitions)
            .overwrite(rows)
            .read()
            .select(*rows.columns)
        )

    def checkpoint(self, query_name: str) -> str:
        """Return the checkpoint location for a streaming query's offsets and state."""
        return self.path("_checkpoints", query_name)

    def catalog_name(self, layer: str, name: str) -> str:
        """Return a table's database-qualified name in the catalog."""
        return f"{self.name}_{layer}.{name}"
