"""Lake tables for each entity's load history and the current rows derived from it."""

from __future__ import annotations

from tillhouse.schemas import LOADED_AT, SALES, Entity
from tillhouse.sources.lake import BY_LOAD_DATE, Lake, monthly_partitioning
from tillhouse.sources.table import Table


def staging_table(lake: Lake, entity: Entity) -> Table:
    """Return the staging table that an entity's loads are appended to."""
    return lake.table("loads", entity.staging_table, BY_LOAD_DATE)


def staged_model(lake: Lake, entity: Entity) -> Table:
    """Return the table of an entity's current rows, partitioned by load time.

    Sales rarely change, so daily partitions avoid rewriting most rows. Customer and inventory
    records of any age can change, so they use monthly partitions; daily partitions would only
    produce smaller files.
    """
    partitions = BY_LOAD_DATE if entity is SALES else monthly_partitioning(LOADED_AT)
    return lake.table("staging", entity.staged_model, partitions)
