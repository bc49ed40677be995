"""Materialization and caching helpers that tolerate executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.session import new_scratch_dir


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back, truncating its lineage."""
    path = new_scratch_dir(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk within the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
