"""Distinct-count sketches of bounded size that can be stored and merged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    when,
    xxhash64,
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would skip empty strings, which are valid IDs.
    """
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def estimated_distinct(column: str) -> Column:
    """Estimate the number of distinct non-null values of a column."""
    return hll_sketch_estimate(distinct_sketch(column))
