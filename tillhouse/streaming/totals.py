"""Incrementally maintain stored totals, applying each micro-batch's delta exactly once."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.operators.reuse import cached
from tillhouse.operators.screening import bloom_filtered_join
from tillhouse.operators.upsert import upsert
from tillhouse.sources.table import Table
from tillhouse.streaming.runner import has_batch, with_batch_id


def upsert_totals(
    table: Table,
    delta: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    *,
    maxima: Collection[str] = (),
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals,
) -> None:
    """Merge ``delta`` (one row per key) into the stored totals. Keys must determine the partition.

    Each stored row records the batch that wrote it, so a replayed batch is not double-counted.

    :param maxima: columns to aggregate with max. All other non-key columns are summed.
    :param finish: adds derived columns to the new totals and drops groups whose count is not
        positive. A batch that only empties groups stores no batch id, but replaying it is a no-op.
    """
    table.recover()
    if not table.exists():
        table.load(with_batch_id(finish(delta), batch_id))
        return
    aggregates = [
        (F.max if name in maxima else F.sum)(name).cast(dtype).alias(name)
        for name, dtype in delta.dtypes
        if name not in keys
    ]
    with cached(delta):
        partitions = table.partitions_of(delta)
        if has_batch(existing := table.read(partitions), batch_id):
            return
        affected = bloom_filtered_join(
            existing[delta.columns], delta, keys, "left_semi", match_nulls=True
        )
        totals = with_batch_id(
            finish(affected.union(delta).groupBy(*keys).agg(*aggregates)), batch_id
        )
        upsert(
            table, totals, keys, withdrawn=delta, within=partitions, match_nulls=True
        )


def signed_sum(column: str, name: str, kind: str) -> list[Column]:
    """Return a column's sum (``name``) and non-null count (``{name}_count``), weighted by ``sign``."""
    value = col(column).cast(kind)
    sign = col("sign")
    return [
        F.sum(when(sign > 0, value).otherwise(-value)).cast(kind).alias(name),
        F.sum(when(value.isNotNull(), sign).otherwise(0)).alias(f"{name}_count"),
    ]


def sum_or_null(name: str) -> Column:
    """Return a :func:`signed_sum` total, or null if all its values have been retracted."""
    return when(col(f"{name}_count") > 0, col(name))
