"""Compact the small files written by batch loads and streaming jobs."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    from_json,
    lit,
    pmod,
    when,
    xxhash64,
)

from tillhouse.operators.joins import join_on
from tillhouse.operators.reuse import materialize
from tillhouse.schemas import LOADED_AT
from tillhouse.sources.lake import Lake
from tillhouse.sources.table import TARGET_FILE_BYTES, Table, partition_path

# The batch_id of the partition that completed micro-batches are compacted into.
COMPACTED_BATCH_ID = -1


def get_file_statistics(
    table: Table, partitions: Collection[str] | None = None
) -> DataFrame:
    """Return the count of data ``files`` and total ``bytes`` per partition, without a data scan."""
    per_partition = table.files(partitions).groupBy(*table.partitions)
    return per_partition.agg(count("*").alias("files"), F.sum("length").alias("bytes"))


def compact(
    table: Table,
    partitions: Collection[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Merge files smaller than half the target size and return the rewritten partitions."""
    table.recover()
    files = table.files(partitions)
    is_small = 2 * col("length") < target_bytes
    fragmented = (
        files.groupBy(partition_path(*table.partitions).alias("folder"))
        .agg(
            count_if(is_small).alias("small"),
            ceil(F.sum(when(is_small, col("length"))) / target_bytes).alias("wanted"),
            collect_list(when(~is_small, table.file_name("path"))).alias("full"),
        )
        .filter("small > wanted")
        .collect()
    )
    if file_counts := {row.folder: row.wanted for row in fragmented}:
        to_compact = table.read(file_counts).filter(
            2 * col("_metadata.file_size") < target_bytes
        )
        large_files = [name for row in fragmented for name in row.full]
        layout = partial(_repartition_by_output_file, table, file_counts)
        table.rewrite_partitions(to_compact, file_counts, layout, spared=large_files)
    return sorted(file_counts)


def compact_lake(
    lake: Lake, target_bytes: int = TARGET_FILE_BYTES
) -> dict[str, list[str]]:
    """Recover interrupted rewrites and compact a lake's tables. No other job may be writing to it.

    Returns the rewritten partitions by table. Unpartitioned tables are skipped because they are
    always overwritten in full.
    """
    tables = [table for table in lake.tables() if table.partitions]
    return {str(table.location): compact(table, None, target_bytes) for table in tables}


def compact_sales(
    table: Table,
    partitions: Collection[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a table of loaded sales and report totals and file counts per partition."""
    keys = list(table.partitions)

    def count_files(alias: str) -> DataFrame:
        return get_file_statistics(table, partitions).select(
            *keys, col("files").alias(alias)
        )

    table.recover()
    files_before = materialize(count_files("files_before"), "files")
    compact(table, partitions, target_bytes)
    per_partition = table.read(partitions).groupBy(*keys)
    report = per_partition.agg(
        count("*").alias("row_count"),
        count_distinct("transaction_id").alias("transaction_count"),
        count_distinct(LOADED_AT).alias("load_count"),
        F.sum("total_amount").alias("revenue"),
    )
    for counts in (files_before, count_files("files_after")):
        report = join_on(report, counts, keys, "left", match_nulls=True)
    return report


def compact_stream_batches(table: Table, before_batch: int) -> None:
    """Merge the partitions of micro-batches before ``before_batch`` into one per day or hour.

    Run it while the stream is stopped, and only for batches that the stream has committed.
    """
    table.recover()
    split_paths = (path.rpartition("batch_id=") for path in table.stored_partitions())
    completed = [
        (parent, int(batch))
        for parent, _, batch in split_paths
        if int(batch) < before_batch
    ]
    uncompacted = {parent for parent, batch in completed if batch != COMPACTED_BATCH_ID}
    if paths := [
        f"{parent}batch_id={batch}"
        for parent, batch in completed
        if parent in uncompacted
    ]:
        compacted = table.read(paths).withColumn(
            "batch_id", lit(COMPACTED_BATCH_ID).cast("bigint")
        )
        table.rewrite_partitions(compacted, paths)


def _repartition_by_output_file(
    table: Table, file_counts: Mapping[str, int], rows: DataFrame
) -> DataFrame:
    """Assign each partition's rows to files by hashed row position, so duplicates cause no skew."""
    *task_offsets, num_tasks = accumulate(file_counts.values(), initial=0)
    entries = [
        {"_folder": path, "_files": num_files, "_first_task": task_offset}
        for (path, num_files), task_offset in zip(
            file_counts.items(), task_offsets, strict=True
        )
    ]
    schema = "array<struct<_folder string, _files int, _first_task int>>"
    task_ranges = table.spark.tvf.inline(from_json(lit(json.dumps(entries)), schema))
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index")
    task_id = col("_first_task") + pmod("_position", "_files")
    return (
        rows.withColumns(
            {"_folder": partition_path(*table.partitions), "_position": position_hash}
        )
        .join(task_ranges, "_folder")
        .repartitionById(num_tasks, task_id.cast("int"))
        .select(*rows.columns)
    )
