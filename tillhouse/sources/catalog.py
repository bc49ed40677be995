"""Register stored tables in the session catalog so they can be queried by name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.schemas import to_ddl
from tillhouse.sources.table import Table


def register(table: Table, name: str) -> DataFrame:
    """Register a table as ``DATABASE.TABLE`` if missing, add new columns and sync partitions.

    The table is external, and a new database uses an empty sibling directory as its location, so
    dropping either does not delete the data files.
    """
    spark = table.spark
    columns = {field.name: field.dataType.simpleString() for field in table.schema()}
    partition_clause = (
        f"PARTITIONED BY ({', '.join(table.partitions)})" if table.partitions else ""
    )
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path",
        {
            "name": name.rpartition(".")[0],
            "path": str(table.location.parent / "_database"),
        },
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({to_ddl(columns)}) "
        f"USING parquet {partition_clause} LOCATION :path",
        {"name": name, "path": str(table.data_location)},
    )
    existing = spark.table(name).columns
    if added := {
        column: dtype for column, dtype in columns.items() if column not in existing
    }:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD COLUMNS ({to_ddl(added)})",
            {"name": name},
        )
    if table.partitions:
        spark.sql("MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
    spark.catalog.refreshTable(name)
    return spark.table(name)
