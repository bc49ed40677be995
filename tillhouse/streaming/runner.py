"""Run streaming queries against a lake, either as a one-off catch-up or on a recurring trigger."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, unix_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse.sources.lake import Lake

BatchHandler = Callable[[DataFrame, int], None]

BY_BATCH = {"batch_id": "batch_id"}


@dataclass(frozen=True)
class StreamJob:
    """A job's running queries and a callable that reads their output so far."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        running = list(self.queries)
        try:
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop the queries. Restarting the job resumes from their checkpoints."""
        for query in self.queries:
            query.stop()

    def finish(self) -> DataFrame:
        """Wait for the job to catch up and return its stored result."""
        self.wait()
        return self.result()


def start(
    writer: DataStreamWriter, lake: Lake, name: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint in the lake.

    ``every`` is the trigger interval. If it is None, the query processes available data and stops.
    """
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )
    named_writer = writer.queryName(f"{lake.name}_{name}")
    return named_writer.option("checkpointLocation", lake.checkpoint(name)).start()


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    lake: Lake,
    name: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``handler``, which must be idempotent.

    Rows are staged to Parquet first so the handler can reread them without rerunning stateful
    operators. Its joins also get adaptive query execution, which the streaming session disables.
    """

    def stage_and_handle(batch: DataFrame, batch_id: int) -> None:
        with (lake.root / "_batches").scratch_folder(name) as staging_dir:
            path = str(staging_dir / "rows")
            batch.write.parquet(path)
            handler(lake.spark.read.schema(batch.schema).parquet(path), batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(stage_and_handle)
    return start(writer, lake, name, every)


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column so that a replayed micro-batch overwrites its own partition."""
    return df.withColumn("batch_id", lit(batch_id).cast("bigint"))


def has_batch(df: DataFrame, batch_id: int) -> bool:
    """Return whether ``df`` already contains rows from this micro-batch, indicating a replay."""
    return not df.filter(col("batch_id") == batch_id).isEmpty()


def batch_time() -> Column:
    """Return the micro-batch timestamp in microseconds. Spark logs it and reuses it on replay."""
    return unix_micros(current_timestamp())
