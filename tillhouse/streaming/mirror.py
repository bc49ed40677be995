"""Mirror a message log into a table with one row per id, regardless of arrival order.

For each id, Spark's state store tracks the winning record and the partitions the id has been
written to. A micro-batch therefore emits only ids whose row actually changed. Table lookups are
limited to ids seen in earlier batches and pruned to their partitions. Lateness is unbounded, so the
state has no TTL; it is stored in RocksDB, and each batch reads only the state for its own ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.screening import bloom_filtered_join
from tillhouse.operators.upsert import delete
from tillhouse.schemas import SALES, Entity
from tillhouse.session import run_concurrently
from tillhouse.sources.lake import BY_SALE_DATE, Lake
from tillhouse.sources.messages import (
    LOG_ORDER,
    MALFORMED,
    RECORD_KEY,
    UPSERT,
    decode_changes,
    decode_sales,
)
from tillhouse.sources.table import Table, collect_partition_paths
from tillhouse.streaming.runner import (
    BY_BATCH,
    batch_time,
    has_batch,
    with_batch_id,
    start_foreach_batch,
)

# Subpartition each date by batch so that inserting new sales never rewrites existing files.
BY_SALE_DATE_AND_BATCH = {**BY_SALE_DATE, **BY_BATCH}


@dataclass(frozen=True)
class ChangeFeed:
    """A decoded message log with first-write-wins or last-write-wins semantics per id."""

    records: DataFrame
    entity: Entity
    raw_columns: tuple[str, ...]
    first_decides: bool

    @classmethod
    def of_sales_topic(cls, messages: DataFrame) -> ChangeFeed:
        """Build a sales feed in which the first parseable record for each id wins."""
        change_type = when(col("readable"), UPSERT).otherwise(MALFORMED)
        records = decode_sales(messages).withColumn("change_type", change_type)
        return cls(records, SALES, ("msg_value",), first_decides=True)

    @classmethod
    def of_change_log(cls, messages: DataFrame, entity: Entity) -> ChangeFeed:
        """Build a CDC feed in which the latest upsert or delete for each id wins."""
        records = decode_changes(messages, entity)
        return cls(records, entity, ("msg_key", "msg_value"), first_decides=False)

    def deciding(self, record: Column, arrival_time: Column) -> Column:
        """Aggregate to the winning record. Among duplicates, the earliest arrival wins."""
        if self.first_decides:
            return min_by(record, struct(*LOG_ORDER, arrival_time))
        return max_by(record, struct(*LOG_ORDER, -arrival_time))


@dataclass(frozen=True)
class AppliedBatch:
    """The changes a micro-batch applied to a mirrored table. A replay yields the same changes.

    ``changes`` holds inserted rows with ``sign`` 1 and removed rows with ``sign`` -1.
    """

    batch_id: int
    changes: DataFrame


@dataclass(frozen=True)
class MirrorTable:
    """A table kept in sync with a feed. Malformed records are quarantined with their raw payload.

    ``shape`` transforms changed rows before they are written; any id it filters out is deleted
    from the table. The table is partitioned by a single column and then by batch.
    """

    feed: ChangeFeed
    table: Table
    lake: Lake
    shape: Callable[[DataFrame], DataFrame] | None = None

    @property
    def quarantine(self) -> Table:
        """The table of the feed's deduplicated malformed records."""
        return self.lake.table("quarantine", self.table.location.name, BY_BATCH)

    def start(
        self,
        every: timedelta | None,
        then: Callable[[AppliedBatch], None] | None = None,
    ) -> StreamingQuery:
        """Start mirroring the feed, passing each batch's changes to the ``then`` callback."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            applied = self.apply(batch, batch_id, keep_removed=then is not None)
            if then:
                then(applied)

        return start_foreach_batch(
            self.decisions(), process_batch, self.lake, self.table.location.name, every
        )

    def decisions(self) -> DataFrame:
        """Return a stream of new winning records per id and previously unseen malformed records."""
        feed = self.feed
        is_malformed = col("change_type") == MALFORMED
        record = struct(
            *feed.entity.columns,
            "change_type",
            *RECORD_KEY,
            "msg_time",
            *[when(is_malformed, col(name)).alias(name) for name in feed.raw_columns],
            "arrived",
        )
        partition_expr = expr(self.table.partitions[self._home]).alias(self._home)
        return (
            feed.records.withColumn("arrived", batch_time())
            .groupBy(
                when(~is_malformed, col(feed.entity.key)).alias("id"),
                *[
                    when(is_malformed, col(name)).alias(f"malformed_{name}")
                    for name in RECORD_KEY
                ],
            )
            .agg(
                feed.deciding(record, col("arrived")).alias("decided"),
                collect_set(struct(partition_expr)).alias("homes"),
                (F.min("arrived") < F.max("arrived")).alias("seen_before"),
            )
            .filter(col("decided.arrived") == batch_time())
            .select("decided.*", "homes", "seen_before")
        )

    def apply(
        self, batch: DataFrame, batch_id: int, keep_removed: bool = True
    ) -> AppliedBatch:
        """Apply a micro-batch from :meth:`decisions`. Idempotent, even after an interrupted run.

        If ``keep_removed`` is false, removed rows are neither saved nor included in the result.
        """
        is_malformed = col("change_type") == MALFORMED
        rejects = batch.filter(is_malformed).select(
            *RECORD_KEY, "msg_time", *self.feed.raw_columns
        )
        revisions = batch.filter(~is_malformed & col("seen_before"))
        upserts = batch.filter(col("change_type") == UPSERT).select(
            *self.feed.entity.columns
        )
        if self.shape:
            upserts = self.shape(upserts)

        def write_changes() -> DataFrame:
            changes = upserts.withColumn("sign", lit(1))
            partition_values = revisions.select(inline("homes"))
            if self.table.exists() and (
                partitions := collect_partition_paths(partition_values, self._home)
            ):
                if keep_removed:
                    removed = self._saved(revisions, partitions, batch_id).select(
                        *upserts.columns
                    )
                    changes = changes.union(removed.withColumn("sign", lit(-1)))
                delete(self.table, revisions, [self.feed.entity.key], within=partitions)
            self.table.overwrite_partitions(with_batch_id(upserts, batch_id))
            return changes

        def write_rejects() -> None:
            self.quarantine.overwrite_partitions(with_batch_id(rejects, batch_id))

        return AppliedBatch(
            batch_id,
            run_concurrently(self.lake.spark, [write_changes, write_rejects])[0],
        )

    def _saved(
        self, revisions: DataFrame, partitions: set[str], batch_id: int
    ) -> DataFrame:
        """Snapshot and return the rows a batch will remove, retained until the next snapshot."""
        snapshot = self.lake.table("streams", f"{self.table.location.name}_removed")
        if not (snapshot.exists() and has_batch(snapshot.read(), batch_id)):
            self.table.recover()
            existing = self.table.read(partitions).filter(col("batch_id") != batch_id)
            to_remove = bloom_filtered_join(
                existing, revisions, [self.feed.entity.key], "left_semi"
            )
            snapshot.overwrite(with_batch_id(to_remove, batch_id))
        return snapshot.read()

    @property
    def _home(self) -> str:
        return next(iter(self.table.partitions))


def lookup_by_keys(table: Table, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows matching ``keys_df``, which must include the table's first partition column.

    Only those partitions are read, and non-matching rows are filtered out before the shuffle.
    """
    partition_column = next(iter(table.partitions))
    return bloom_filtered_join(
        table.read(collect_partition_paths(keys_df, partition_column)),
        keys_df,
        keys,
        "left_semi",
    )
