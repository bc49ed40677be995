"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct, when

from tillhouse.schemas import LOADED_AT


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark plans this as a window group limit that also runs before the shuffle, so each task
    shuffles at most ``n`` rows per key. Spark omits that partial limit directly after a join on
    the same keys, so call this before such a join.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order`` must be exact duplicates."""
    return get_top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")


def get_latest_records(staging: DataFrame, key: str) -> DataFrame:
    """Return the most recently loaded record for each key in a staging table."""
    return get_first_per_key(staging, [key], [desc(LOADED_AT)])


def latest_of_recent(staging: DataFrame, key: str, condition: Column) -> DataFrame:
    """Filter the latest records by a condition that older loads rarely meet, such as a recent date.

    Loads before the first matching row cannot supersede a match, so they are skipped.
    """
    min_loaded_at = staging.filter(condition).agg(F.min(LOADED_AT)).scalar()
    return get_latest_records(
        staging.filter(col(LOADED_AT) >= min_loaded_at), key
    ).filter(condition)


def latest_of_rare(staging: DataFrame, key: str, condition: Column) -> DataFrame:
    """Filter the latest records by a highly selective condition.

    For non-matching rows, only the key and load timestamp are shuffled.
    """
    payload_cols = [name for name in staging.columns if name not in (key, LOADED_AT)]
    pruned_df = staging.select(
        key, LOADED_AT, when(condition, struct(*payload_cols)).alias("_content")
    )
    latest_df = get_latest_records(pruned_df, key).filter(col("_content").isNotNull())
    return latest_df.select(key, "_content.*", LOADED_AT)
