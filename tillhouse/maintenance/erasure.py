"""Erase customers from a lake and its history, retaining their sales in anonymized form."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import (
    estimate_broadcast_bytes,
    fits_bloom_budget,
    bloom_filtered_join,
    split_possible_matches,
)
from tillhouse.schemas import CUSTOMERS, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.staged import staging_table
from tillhouse.sources.table import Table, as_they_lie

_CUSTOMER_KEY = [CUSTOMERS.key]
# Sales columns that contain personal data.
_PII_COLUMNS = (CUSTOMERS.key, "loyalty_tier")


def find_deleted_customers(lake: Lake, source: DataFrame) -> DataFrame:
    """Return customer ids that were loaded into the lake but are no longer in the source database."""
    staging = staging_table(lake, CUSTOMERS)
    staging.recover()
    return (
        staging.read()
        .select(*_CUSTOMER_KEY)
        .distinct()
        .join(source, _CUSTOMER_KEY, "left_anti")
    )


def erase_customers(lake: Lake, customers: DataFrame) -> dict[Table, int]:
    """Erase customers from every table with a ``customer_id`` and return the affected row counts.

    Rows with a ``transaction_id`` are kept, with the customer id and tier set to null. Other rows
    are deleted. Only affected partitions are rewritten, so erasure is idempotent. If interrupted,
    retry with the same ids. No other job may write to the lake concurrently.
    """
    ids = materialize(customers.select(*_CUSTOMER_KEY).dropna().distinct(), "erased")
    id_bytes = ids.agg(estimate_broadcast_bytes(_CUSTOMER_KEY)).first()[0]
    tables = [table for table in lake.tables() if CUSTOMERS.key in table.schema().names]
    # Process customer staging last, so ``find_deleted_customers`` returns the same ids on a retry.
    staging_path = str(staging_table(lake, CUSTOMERS).location)
    counts: dict[Table, int] = {}
    for is_staging in (False, True):
        batch = [
            table
            for table in tables
            if (str(table.location) == staging_path) == is_staging
        ]
        jobs = [partial(_erase_from_table, table, ids, id_bytes) for table in batch]
        counts |= zip(batch, run_concurrently(lake.spark, jobs), strict=True)
    return counts


def build_erasure_report(lake: Lake, erased_counts: Mapping[Table, int]) -> DataFrame:
    """Report the erased row count and current control totals for each table."""

    def compute_totals(table: Table) -> DataFrame:
        df = table.read()

        def coalesce_existing(*names: str) -> Column:
            return coalesce(*[name for name in names if name in df.columns], lit(None))

        _, *name_parts = str(table.location).removeprefix(f"{lake.root}/").split("/")
        amount = F.sum(coalesce_existing("total_amount", "lifetime_spend")).try_cast(
            "decimal(32,2)"
        )
        return df.agg(
            lit("_".join(name_parts)).alias("table_name"),
            lit(erased_counts[table]).cast("bigint").alias("rows_erased"),
            count("*").alias("row_count"),
            count_distinct(CUSTOMERS.key).alias("customer_count"),
            count(coalesce_existing("loyalty_tier")).alias("tier_rows"),
            amount.alias("control_total"),
        )

    return union_all(map(compute_totals, erased_counts))


def _erase_from_table(table: Table, ids: DataFrame, id_bytes: int) -> int:
    table.recover()
    matched = bloom_filtered_join(
        table.read(), ids, _CUSTOMER_KEY, "left_semi", key_bytes=id_bytes
    )
    counts = table.rows_per_partition(matched)
    if counts:
        existing = table.read(counts)
        flags = ids.withColumn("_erased", lit(True))
        if fits_bloom_budget(table.spark, id_bytes):
            retained = _anonymize_or_drop(
                bloom_filtered_join(
                    existing, flags, _CUSTOMER_KEY, "left", key_bytes=id_bytes
                )
            )
        else:
            candidates, unmatched = split_possible_matches(existing, ids, _CUSTOMER_KEY)
            # Only the joined rows may have been shuffled, so only they need regrouping by partition.
            retained = union_all(
                [
                    unmatched,
                    table.gathered(
                        _anonymize_or_drop(
                            candidates.join(flags, _CUSTOMER_KEY, "left")
                        )
                    ),
                ]
            )
        table.rewrite_partitions(retained, counts, as_they_lie)
    return sum(counts.values())


def _anonymize_or_drop(df: DataFrame) -> DataFrame:
    """Anonymize rows flagged ``_erased`` if they are sales, otherwise drop them."""
    not_erased = col("_erased").isNull()
    if SALES.key not in df.columns:
        return df.filter(not_erased).drop("_erased")
    masked_pii = {
        name: when(not_erased, col(name)) for name in _PII_COLUMNS if name in df.columns
    }
    return df.withColumns(masked_pii).drop("_erased")
