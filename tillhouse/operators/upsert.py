"""Incremental writes: select new rows by high watermark and upsert them by key."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, to_date, unix_micros

from tillhouse.operators.joins import join_on
from tillhouse.operators.reuse import cached, materialize
from tillhouse.operators.screening import (
    estimate_broadcast_bytes,
    bloom_filtered_join,
    split_possible_matches,
)
from tillhouse.schemas import LOADED_AT
from tillhouse.sources.table import Table, parse_partition_date, folder_of

log = logging.getLogger(__name__)


def greatest_time(rows: DataFrame, column: str) -> int | None:
    """Return a column's maximum timestamp in epoch microseconds, or None if there is none."""
    return rows.agg(unix_micros(F.max(column))).first()[0]


def filter_after_watermark(
    rows: DataFrame, column: str, watermark: int | None
) -> DataFrame:
    """Return rows strictly after the watermark, or all rows if it is None.

    The filter allows file skipping and partition pruning.
    """
    if watermark is None:
        return rows
    watermark_ts = timestamp_micros(lit(watermark))
    if column == LOADED_AT and "load_date" in rows.columns:
        rows = rows.filter(col("load_date") >= to_date(watermark_ts))
    return rows.filter(col(column) > watermark_ts)


def get_high_watermark(
    table: Table, column: str, within: Collection[str] | None = None
) -> int | None:
    """Return a table's maximum timestamp, which must lie in the ``within`` partitions if given.

    ``within`` is unnecessary if the table is partitioned by that column's date: older partitions
    are pruned automatically.
    """
    table.recover()
    if not table.exists():
        return None
    partition_col, partition_expr = next(iter(table.partitions.items()), ("", ""))
    if within is None and f"to_date({column})" in partition_expr:
        partition_dates = {
            path: parse_partition_date(path)
            for path in table.location.find(f"{partition_col}=*")
        }
        latest_date = max(filter(None, partition_dates.values()), default=None)
        within = [
            path for path, day in partition_dates.items() if day in (None, latest_date)
        ]
    return greatest_time(table.read(within), column)


def filter_incremental_rows(
    rows: DataFrame, table: Table, column: str, within: Collection[str] | None = None
) -> DataFrame:
    """Return rows strictly after the table's high watermark, or all rows if it has none."""
    return filter_after_watermark(
        rows, column, get_high_watermark(table, column, within)
    )


def upsert(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    *,
    withdrawn: DataFrame | None = None,
    covers_rows: bool = False,
    within: Collection[str] | None = None,
    match_nulls: bool = False,
    rebuildable: bool = False,
) -> None:
    """Upsert ``rows`` into the table, replacing rows with matching keys and keeping all others.

    Incoming rows are written once, as new files, and a row may change partition. Only files with
    replaced or deleted rows are rewritten, and small files in the same partitions are compacted
    with them. The call is idempotent, even after an interrupted run.

    Matching reads only the key columns. Existing keys and rows are prefiltered during the scan,
    so shuffle volume scales with the incoming rows rather than the table.

    :param withdrawn: additional keys to delete, whether or not ``rows`` replaces them.
    :param covers_rows: whether ``withdrawn`` contains every key in ``rows``, which avoids reading
        the written rows back.
    :param within: the only partitions that can contain the keys. By default the whole table is
        scanned.
    :param match_nulls: whether to use null-safe key equality. By default null keys never match.
    :param rebuildable: whether the caller rebuilds a table that has no watermarks. Retained rows
        are then written once, without a backup, and the watermarks are cleared. After an
        interruption, the table must be rebuilt instead of retrying the call.
    """
    table.recover()
    if not table.location.exists():
        table.load(rows)
        return
    with table.rewrite() as rewrite:
        delete_keys_df = rewrite.add(rows).select(*keys)
        if withdrawn is not None:
            withdrawn_keys_df = withdrawn.select(*keys)
            delete_keys_df = (
                withdrawn_keys_df
                if covers_rows
                else delete_keys_df.union(withdrawn_keys_df)
            )
        existing_df = table.read(within, with_file=True).select(*keys, "_file")
        with cached(
            bloom_filtered_join(
                existing_df, delete_keys_df, keys, "left_semi", match_nulls
            )
        ) as matched_df:
            bytes_per_file = dict(
                matched_df.groupBy("_file")
                .agg(estimate_broadcast_bytes(keys))
                .collect()
            )
            matched_files = set(bytes_per_file)
            key_bytes = sum(bytes_per_file.values())
            files = table.file_names(
                affected_partitions := set(map(folder_of, matched_files))
            )
            untouched_files = (
                _find_large_files(table, files) - matched_files
                if files != matched_files
                else set()
            )
            if matched_files and rebuildable:
                matched_keys_df = materialize(matched_df.select(*keys), "replaced")
                retained_df = _read_excluding_keys(
                    table, files - untouched_files, matched_keys_df, match_nulls
                )
            elif matched_files:
                existing_df, matched_keys_df = table.read(
                    files - untouched_files
                ), matched_df.select(*keys)
                retained_df = bloom_filtered_join(
                    existing_df,
                    matched_keys_df,
                    keys,
                    "left_anti",
                    match_nulls,
                    key_bytes,
                )
                rewrite.keep(retained_df)
        if matched_files and rebuildable:
            rewrite.publish_unsaved(retained_df, affected_partitions, untouched_files)
        else:
            rewrite.publish(affected_partitions, untouched_files)
    log.info("Files rewritten in %s: %d.", table.location, len(files - untouched_files))


def delete(
    table: Table,
    withdrawn: DataFrame,
    keys: Sequence[str],
    within: Collection[str] | None = None,
) -> None:
    """Delete rows whose keys are in ``withdrawn`` by running ``upsert`` with no new rows."""
    if table.exists():
        upsert(
            table, table.read(partitions=[]), keys, withdrawn=withdrawn, within=within
        )


def _read_excluding_keys(
    table: Table, files: set[str], keys_df: DataFrame, match_nulls: bool
) -> DataFrame:
    """Read rows not matching ``keys_df``, clustered by partition and with small files compacted."""
    large_files = _find_large_files(table, files)
    candidates_df, unmatched_df = split_possible_matches(
        table.read(large_files), keys_df, keys_df.columns
    )
    compaction_df = candidates_df.unionByName(table.read(files - large_files))
    retained_df = join_on(
        compaction_df, keys_df, keys_df.columns, "left_anti", match_nulls
    )
    return unmatched_df.unionByName(table.gathered(retained_df))


def _find_large_files(table: Table, file_names: Collection[str]) -> set[str]:
    """Return the files that are at least half the size of the largest in their partition."""
    sizes = {name: (table.location / name).size() for name in file_names}
    max_sizes = {
        folder_of(name): sizes[name] for name in sorted(file_names, key=sizes.get)
    }
    return {
        name for name, size in sizes.items() if 2 * size >= max_sizes[folder_of(name)]
    }
