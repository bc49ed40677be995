"""Skew-resistant window operations: lag and lead, forward fill and as-of join.

A plain window sorts all rows of a key in a single task. These operators split each key into ordered
buckets, process each bucket independently, and exchange only one or two boundary rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
)

from tillhouse.functions.dates import time_bucket
from tillhouse.operators.joins import skew_aware_join, union_all

TIME_SLOT = timedelta(minutes=10)


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous`` and ``following`` structs with the lag and lead values of ``columns``.

    They are null for a key's first and last row respectively. ``order`` must be unique within a
    key, and ``bucket`` must be non-null and non-decreasing in that order. Pass None as ``bucket``
    if every key is known to have few rows.
    """
    value = struct(*columns)
    if bucket is None:
        key_window = Window.partitionBy(*keys).orderBy(*order)
        return df.withColumns(
            {
                "previous": lag(value).over(key_window),
                "following": lead(value).over(key_window),
            }
        )
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    adjacent_df = df.withColumn("_slot", bucket).withColumns(
        {
            "previous": lag(value).over(bucket_window),
            "following": lead(value).over(bucket_window),
        }
    )
    # A key's bucket boundary rows share one window partition; interior rows stay in their bucket.
    is_interior = col("previous").isNotNull() & col("following").isNotNull()
    boundary_window = Window.partitionBy(*keys, "_group").orderBy(*order)
    return (
        adjacent_df.withColumn("_group", when(is_interior, col("_slot")))
        .withColumns(
            {
                "previous": coalesce("previous", lag(value).over(boundary_window)),
                "following": coalesce("following", lead(value).over(boundary_window)),
            }
        )
        .drop("_slot", "_group")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    column: str,
) -> DataFrame:
    """Fill nulls in ``column`` with the last preceding non-null value for the same key.

    ``bucket`` must be non-null and non-decreasing when rows are sorted by ``order``.
    """
    bucket_window = Window.partitionBy(*keys, "_slot").orderBy(*order)
    running_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = df.withColumn("_slot", bucket).withColumns(
        {
            column: last(column, ignorenulls=True).over(running_window),
            "_closes": lead("_slot").over(bucket_window).isNull(),
        }
    )
    # The last rows of a key's buckets share one window partition to carry values across buckets.
    preceding_window = (
        Window.partitionBy(*keys, when(~col("_closes"), col("_slot")))
        .orderBy("_slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_value = when(
        col("_closes"), last(column, ignorenulls=True).over(preceding_window)
    )
    carry_window = (
        Window.partitionBy(*keys, "_slot")
        .orderBy(desc("_closes"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        filled_df.withColumn("_inherited", carried_value)
        .withColumn(column, coalesce(column, first("_inherited").over(carry_window)))
        .drop("_slot", "_closes", "_inherited")
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
    *,
    strictly_before: bool = False,
    moments: DataFrame | None = None,
) -> DataFrame:
    """Add a ``match`` struct with the latest version of each row's key as of the row's timestamp.

    ``versions_df`` must have at most one row per key and timestamp. Null keys and timestamps never
    match. The distinct keys and timestamps of ``df`` are unioned with the versions and forward
    filled rather than range-joined, so the cost stays linear when a key is skewed on both sides.

    :param moments: a DataFrame that contains at least the keys and timestamps of ``df`` and is
        cheaper to read. If omitted, ``df`` is read twice.
    """
    join_keys = [*keys, time_col]
    value_cols = [name for name in versions_df.columns if name not in keys]
    events_df = versions_df.select(
        *keys,
        col(version_time_col).alias(time_col),
        lit(0).alias("_turn"),
        struct(*value_cols).alias("match"),
    )
    probes_df = (df if moments is None else moments).select(*join_keys).distinct()
    probes_df = probes_df.withColumn("_turn", lit(-1 if strictly_before else 1))
    timeline_df = union_all([probes_df, events_df]).dropna(subset=join_keys)
    bucket = time_bucket(time_col, TIME_SLOT)
    filled_df = forward_fill(timeline_df, keys, [time_col, "_turn"], bucket, "match")
    matches_df = filled_df.filter((col("_turn") != 0) & col("match").isNotNull()).drop(
        "_turn"
    )
    return skew_aware_join(df, matches_df, join_keys)
