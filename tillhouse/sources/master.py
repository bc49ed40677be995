"""Product and store master data, used to filter and enrich sales and inventory records."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame

from tillhouse.schemas import Entity


@dataclass(frozen=True)
class MasterData:
    """Product and store dimensions, each with one row per ID.

    The product catalog grows with the business, so the joins use no broadcast hints. Spark
    broadcasts a side automatically only if it is small enough.
    """

    products: DataFrame
    stores: DataFrame

    def with_store(self, df: DataFrame) -> DataFrame:
        """Inner join with stores on ``store_id``."""
        return df.join(self.stores, "store_id")

    def with_product(self, df: DataFrame) -> DataFrame:
        """Inner join with products on ``product_id``, renaming their price to ``list_price``."""
        return df.join(
            self.products.withColumnRenamed("unit_price", "list_price"), "product_id"
        )

    def describe(self, df: DataFrame) -> DataFrame:
        """Enrich rows with product and store columns, dropping rows that do not match both.

        Products are joined first so that the rows are still narrow if that join needs a shuffle.
        """
        return self.with_store(self.with_product(df))


class Dimensions(Protocol):
    """Dimension data for stream enrichment, reloaded for each micro-batch to pick up changes."""

    @property
    def master(self) -> MasterData:
        """The product and store master data."""

    def staging(self, entity: Entity) -> DataFrame:
        """Return all loaded rows for an entity."""
