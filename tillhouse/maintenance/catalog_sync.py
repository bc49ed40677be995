"""Sync a table's catalog partitions with its partition directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, str_to_map, when

from tillhouse.operators.joins import join_on


def sync_partitions(spark: SparkSession, table_name: str) -> DataFrame:
    """Register new partition directories and unregister missing ones. Data files are unchanged.

    Returns each partition's column values and an ``action``: added, dropped or kept.
    """

    def run_sql(statement: str) -> DataFrame:
        return spark.sql(statement, {"name": table_name})

    before = run_sql("SHOW PARTITIONS IDENTIFIER(:name)").withColumn(
        "before", lit(True)
    )
    run_sql("MSCK REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS")
    after = run_sql("SHOW PARTITIONS IDENTIFIER(:name)").withColumn("after", lit(True))

    partition_spec = str_to_map("partition", lit("/"), lit("="))
    columns = [
        partition_spec[column.name].try_cast(column.dataType).alias(column.name)
        for column in spark.catalog.listColumns(table_name)
        if column.isPartition
    ]
    action = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "dropped")
        .otherwise("kept")
    )
    return before.join(after, "partition", "full").select(
        *columns, action.alias("action")
    )


def sync_and_count(spark: SparkSession, table_name: str) -> DataFrame:
    """Sync a table's partitions and add each one's row count, as read through the catalog."""
    actions = sync_partitions(spark, table_name)
    keys = [column for column in actions.columns if column != "action"]
    counts = spark.table(table_name).groupBy(*keys).agg(count("*").alias("row_count"))
    return join_on(actions, counts, keys, "left", match_nulls=True).fillna(
        {"row_count": 0}
    )
