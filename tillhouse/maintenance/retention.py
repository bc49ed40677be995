"""Drop a table's expired daily partitions and remove exact duplicates from the rest."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, make_date, xxhash64

from tillhouse.operators.joins import join_on, union_all
from tillhouse.operators.reuse import materialize
from tillhouse.sources.table import Table


def expire_and_deduplicate(table: Table, today: date, retention_days: int) -> DataFrame:
    """Drop expired partitions from a table partitioned by day, and deduplicate the rest.

    Rows with a null date never expire. Unexpired partitions without duplicates are not rewritten.
    Returns one row per original partition, with its ``expired`` flag and ``rows_before`` count.
    """
    table.recover()
    df = table.read()
    cutoff_date = lit(today - timedelta(days=retention_days))
    is_expired = (_partition_day(table) < cutoff_date).eqNullSafe(True)

    expired = (
        df.filter(is_expired)
        .groupBy(*table.partitions)
        .agg(count("*").alias("rows_before"))
    )
    retained = (
        df.filter(~is_expired)
        .groupBy(*table.partitions, *_fingerprint(df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*table.partitions)
        .agg(
            F.sum("_copies").alias("rows_before"),
            (F.max("_copies") > 1).alias("has_repeats"),
        )
    )
    stats = materialize(
        union_all([expired, retained]).withColumn("expired", is_expired), "partitions"
    )

    if affected_partitions := table.partitions_of(
        stats.filter("expired OR has_repeats")
    ):
        deduplicated = table.read(
            table.partitions_of(stats.filter("has_repeats"))
        ).distinct()
        table.rewrite_partitions(deduplicated, affected_partitions)
    return stats.select(*table.partitions, "expired", "rows_before")


def expire_and_deduplicate_sales(
    table: Table, today: date, retention_days: int = 90
) -> DataFrame:
    """Expire and deduplicate sales, and report the remaining rows and revenue per partition."""
    before = expire_and_deduplicate(table, today, retention_days)
    after = table.read().groupBy(*table.partitions)
    after = after.agg(
        count("*").alias("rows_after"), F.sum("total_amount").alias("revenue_after")
    )
    report = join_on(before, after, list(table.partitions), "left", match_nulls=True)
    return report.fillna({"rows_after": 0})


def _fingerprint(columns: list[str]) -> list[Column]:
    """Return a 12-byte row hash. A collision causes an unnecessary rewrite, never data loss."""
    values = [*columns, *map(isnull, columns)]
    return [xxhash64(*values), F.hash(*values)]


def _partition_day(table: Table) -> Column:
    if {"year", "month", "day"} <= table.partitions.keys():
        return make_date("year", "month", "day")
    for name in table.partitions:
        if name.endswith(("_date", "_day")):
            return col(name)
    raise ValueError(f"The table at {table.location} is not filed by day.")
