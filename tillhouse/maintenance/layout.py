"""Cluster a table on multiple columns to improve data skipping for filters on any of them.

Rows are sorted on a Z-order curve over the quantile ranks of the columns. Unlike raw values, ranks
handle skew: a frequent product or store gets a share of the curve proportional to its row count.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.ranking import with_running_totals
from tillhouse.schemas import SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import TARGET_FILE_BYTES, Table

SALES_FILTER_COLUMNS = ("store_id", "product_id", "transaction_date")

_RANK_BITS = 8

# For each column, 2^_RANK_BITS ascending boundaries that split its rows into equal-sized buckets.
Quantiles = dict[str, Column]


def compute_quantiles(df: DataFrame, columns: Sequence[str]) -> Quantiles:
    """Compute exact quantiles per column from value counts, collecting only the boundaries."""
    num_buckets = 2**_RANK_BITS
    dtypes = dict(df.dtypes)

    def count_boundaries(row_count: Column) -> Column:
        total = col("total_rows")
        return call_function("div", row_count * num_buckets + total - 1, total)

    def compute_boundaries(name: str) -> Column:
        counts = df.groupBy(name).count().dropna()
        ranked = with_running_totals(counts, [], [name], {"rows": col("count")})
        cum_rows = col("running_rows")
        repeats = (
            count_boundaries(cum_rows) - count_boundaries(cum_rows - col("count"))
        ).alias("repeats")
        boundaries = ranked.select(cum_rows, col(name).cast("string"), repeats).filter(
            "repeats > 0"
        )
        values = [
            value
            for _, value, count in sorted(boundaries.collect())
            for _ in range(count)
        ]
        strings = from_json(
            lit(json.dumps(values or [None] * num_buckets)), "array<string>"
        )
        return strings.cast(f"array<{dtypes[name]}>")

    jobs = [partial(compute_boundaries, name) for name in columns]
    return dict(zip(columns, run_concurrently(df.sparkSession, jobs), strict=True))


def write_clustered(
    df: DataFrame,
    target: Table,
    quantiles: Quantiles,
    target_bytes: int,
    min_files: int,
) -> None:
    """Overwrite ``target`` with rows from Parquet files, writing one Z-order range per file."""
    file_sizes = df.select("_metadata.file_path", "_metadata.file_size").distinct()
    (total_bytes,) = file_sizes.agg(zeroifnull(F.sum("file_size"))).first()
    num_files = max(min_files, math.ceil(total_bytes / target_bytes))
    ranked = df.withColumn("_position", _hash_row_position())
    for name, boundaries in quantiles.items():
        ranked = _with_quantile_rank(ranked, name, boundaries)
    z_value = _interleave_bits([f"_rank_{name}" for name in quantiles])
    target.overwrite(
        ranked.withColumn("_curve", z_value)
        .select(*df.columns, "_curve", "_position")
        .repartitionByRange(num_files, "_curve", "_position")
        .sortWithinPartitions("_curve")
        .select(*df.columns)
    )


def estimate_scan_fraction(df: DataFrame, quantiles: Quantiles) -> DataFrame:
    """Estimate, per column, the fraction of rows a typical point filter scans after file skipping."""
    file_stats = df.groupBy("_metadata.file_path").agg(
        F.count("*").alias("rows"),
        *[
            struct(F.min(n).alias("low"), F.max(n).alias("high")).alias(n)
            for n in quantiles
        ],
    )

    def estimate_hit_rate(name: str, boundaries: Column) -> Column:
        in_range = F.filter(
            boundaries, lambda x: x.between(col(name).low, col(name).high)
        )
        hit_rate = size(in_range) / size(boundaries)
        return struct(lit(name).alias("column_name"), hit_rate.alias("share"))

    return (
        file_stats.select(
            "rows",
            inline(array(*[estimate_hit_rate(*entry) for entry in quantiles.items()])),
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.count("*").alias("files"),
            safe_divide(F.sum(col("rows") * col("share")), F.sum("rows")).alias(
                "share_read"
            ),
        )
    )


def tune_sales_layout(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    columns: Sequence[str] = SALES_FILTER_COLUMNS,
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 64,
) -> DataFrame:
    """Write the raw sales clustered by store, product and time, and report data skipping gains."""
    sales = RawData(spark, data_dir).staging(SALES)
    clustered = Lake(spark, lake_root).table("silver", "sales/clustered")
    quantiles = compute_quantiles(sales, columns)
    write_clustered(sales, clustered, quantiles, target_bytes, min_files)
    before, after = (
        estimate_scan_fraction(df, quantiles).toDF(
            "column_name", f"rows_{suffix}", f"files_{suffix}", f"share_read_{suffix}"
        )
        for suffix, df in (("before", sales), ("after", clustered.read()))
    )
    return before.join(after, "column_name")


def _hash_row_position() -> Column:
    """Hash the file name and row index to distinguish duplicate rows consistently across retries."""
    return xxhash64("_metadata.file_name", "_metadata.row_index")


def _with_quantile_rank(df: DataFrame, name: str, boundaries: Column) -> DataFrame:
    """Add the index of the last boundary at or below the value, using binary search; 0 for null."""
    rank = col(f"_rank_{name}")
    df = df.withColumn(f"_rank_{name}", lit(0))
    for bit in reversed(range(_RANK_BITS)):
        candidate = rank + 2**bit
        is_at_or_above = col(name) >= get(boundaries, candidate)
        df = df.withColumn(
            f"_rank_{name}", when(is_at_or_above, candidate).otherwise(rank)
        )
    return df


def _interleave_bits(rank_columns: Sequence[str]) -> Column:
    """Interleave the bits of the rank columns into a Z-value, most significant bits first."""
    bits = [
        f"shiftleft(bigint(getbit(`{column}`, {bit})), {bit * len(rank_columns) + offset})"
        for bit in range(_RANK_BITS)
        for offset, column in enumerate(reversed(rank_columns))
    ]
    return expr(" | ".join(bits))
