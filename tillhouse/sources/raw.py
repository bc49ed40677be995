"""Raw input tables, each stored as a ``NAME.parquet`` file or directory under a common root."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillhouse.operators.latest import get_latest_records, latest_of_recent
from tillhouse.periods import Period
from tillhouse.schemas import (
    CUSTOMERS,
    INVENTORY,
    LOADED_AT,
    RAW_TABLES,
    SALES,
    Entity,
    to_ddl,
)
from tillhouse.session import configure, scale_shuffle_partitions
from tillhouse.sources.files import Location
from tillhouse.sources.lake import Lake
from tillhouse.sources.master import MasterData
from tillhouse.sources.staged import staged_model, staging_table

# Config key for the root path of an existing warehouse.
WAREHOUSE_CONF_KEY = "spark.tillhouse.warehouse"
# Config key prefix for overriding raw table names, e.g. PREFIX.oltp_sales.
TABLE_NAME_CONF_KEY = "spark.tillhouse.table"


class RawData:
    """Readers for the raw tables and the derived views that most jobs use as input.

    With ``loaded_before``, staging tables are read as of that timestamp.

    Deduplicating across all loads is the largest shuffle in most reports. If a warehouse is
    configured, current rows are read from its staged models instead, and load history from its
    staging tables where they exist.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, loaded_before: datetime | None = None
    ):
        self.spark = configure(spark)
        self.folder = str(data_dir).rstrip("/")
        self.loaded_before = loaded_before
        root = spark.conf.get(WAREHOUSE_CONF_KEY, None)
        self.warehouse = Lake(spark, root) if root else None
        self.names = {
            name: spark.conf.get(f"{TABLE_NAME_CONF_KEY}.{name}", name)
            for name in RAW_TABLES
        }

    def path(self, name: str) -> str:
        """Return a raw table's storage path."""
        return f"{self.folder}/{self.names[name]}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a raw table with its declared schema and scale the session's shuffle partitions."""
        if (location := Location(self.spark, self.path(name))).exists():
            scale_shuffle_partitions(self.spark, location.size())
        return self.spark.read.schema(to_ddl(RAW_TABLES[name])).parquet(self.path(name))

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a message log as a stream. By default, each micro-batch processes all new files."""
        reader = self.spark.readStream.schema(to_ddl(RAW_TABLES[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{self.names[name]}.parquet}}")

    def export(self, entity: Entity, days: Period | None = None) -> DataFrame:
        """Read an entity's shop database export, optionally filtered to a date range."""
        df = self.table(entity.source_table)
        return df.filter(days.contains(entity.changed_at)) if days else df

    def staging(self, entity: Entity) -> DataFrame:
        """Return all loaded rows for an entity, including duplicates and older versions."""
        if self.warehouse and (table := staging_table(self.warehouse, entity)).exists():
            df = table.read_rows()
        else:
            df = self.table(entity.staging_table)
        if self.loaded_before is None:
            return df
        return df.filter(col(LOADED_AT) < lit(self.loaded_before))

    def current(self, entity: Entity) -> DataFrame:
        """Return the most recently loaded record for each entity key."""
        if self._reads_models:
            return staged_model(self.warehouse, entity).read_rows()
        return get_latest_records(self.staging(entity), entity.key)

    @property
    def sales(self) -> DataFrame:
        """The current version of each sale."""
        return self.current(SALES)

    def sales_of(self, days: Period) -> DataFrame:
        """Return current sales for a date range. For recent dates, only recent loads are read."""
        in_period = days.contains("transaction_date")
        if self._reads_models:
            return self.sales.filter(in_period)
        return latest_of_recent(self.staging(SALES), SALES.key, in_period)

    @property
    def customers(self) -> DataFrame:
        """The current version of each customer."""
        return self.current(CUSTOMERS)

    @property
    def inventory(self) -> DataFrame:
        """The current version of each inventory record."""
        return self.current(INVENTORY)

    @property
    def products(self) -> DataFrame:
        """The product master."""
        return self.table("products")

    @property
    def stores(self) -> DataFrame:
        """The store master."""
        return self.table("stores")

    @property
    def master(self) -> MasterData:
        """The product and store master data."""
        return MasterData(self.products, self.stores)

    @property
    def facts(self) -> DataFrame:
        """Current sales, inner joined with the product and store dimensions."""
        return self.master.describe(self.sales)

    @property
    def _reads_models(self) -> bool:
        return self.warehouse is not None and self.loaded_before is None
