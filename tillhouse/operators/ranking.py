"""Running totals and ranks over window partitions that are too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import materialize


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_NAME`` (including the current row) and per-key ``total_NAME`` for each amount.

    Rows are range-partitioned evenly and materialized so that the boundaries stay fixed. One
    subtotal row per range is used to compute its offset, the sum of all preceding ranges. Each
    range is then summed independently, starting from its offset row. ``order`` must be unique
    within a key.
    """
    partitioned_df = df.repartitionByRange(*keys, *order).withColumn(
        "_range", spark_partition_id()
    )
    amount_cols = {name: f"_amount_{name}" for name in amounts}
    ranges_df = materialize(partitioned_df, "ranges").withColumns(
        {amount_cols[n]: v for n, v in amounts.items()}
    )
    range_keys = [*keys, "_range"]

    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = ranges_df.groupBy(*range_keys).agg(
        *[F.sum(column).alias(column) for column in amount_cols.values()]
    )
    offsets_df = subtotals_df.select(
        *range_keys,
        lit(True).alias("_opens"),
        *[
            F.sum(column).over(preceding_window).alias(column)
            for column in amount_cols.values()
        ],
        *[
            F.sum(column).over(key_window).alias(f"total_{name}")
            for name, column in amount_cols.items()
        ],
    )

    range_window = Window.partitionBy(*range_keys).orderBy(desc("_opens"), *order)
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals_df = union_all([ranges_df, offsets_df]).select(
        *df.columns,
        "_opens",
        *[
            F.sum(column).over(running_window).alias(f"running_{name}")
            for name, column in amount_cols.items()
        ],
        *[
            F.max(f"total_{name}").over(running_window).alias(f"total_{name}")
            for name in amounts
        ],
    )
    return totals_df.filter(col("_opens").isNull()).drop("_opens")
