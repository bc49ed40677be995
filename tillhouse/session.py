"""Spark session configuration, shared scratch directories and concurrent job submission."""

from __future__ import annotations

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.sources.files import Location

# Required for correct results.
REQUIRED_SETTINGS = {
    # Business dates are defined in UTC.
    "spark.sql.session.timeZone": "UTC",
    # A duplicate key within one field must not cause the whole message to fail parsing.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
DEFAULT_SETTINGS = {
    # Parquet keeps min/max statistics for this type, so timestamp filters can skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows decompress to many times their on-disk size, and a task may have to sort all its input.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Keep streaming state on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Additional defaults for local mode.
SINGLE_MACHINE_SETTINGS = {
    # List directories on the driver, and let small stages use every core.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # Sharing one class loader lets streaming queries reuse previously compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    # The default manager spawns several processes per local file. This one has its own checksums.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Static settings, which can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing each column expression's Python call site makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A nightly run or micro-batch reuses more plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Config key for the target rows per task, which determines the task count of large shuffles.
ROWS_PER_TASK_CONF = "spark.tillhouse.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000
_STORED_BYTES_PER_ROW = 32
# Above this limit, scheduling overhead outweighs the benefit of smaller tasks.
_MAX_TASKS = 20_000

_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_SCRATCH_DIR_CONF = "spark.tillhouse.workArea"


def build_session(
    app_name: str = "tillhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession configured for the library's jobs."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if master:
        builder = builder.master(master)
    return configure(builder.config(map=dict(settings or {})).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session."""
    defaults = dict(DEFAULT_SETTINGS)
    if _is_local_mode(spark):
        defaults.update(SINGLE_MACHINE_SETTINGS)
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Name an unused folder under ``spark.checkpoint.dir``, which all executors can reach."""
    scratch_root = spark.conf.get(_SCRATCH_DIR_CONF, None) or _get_shared_dir(spark)
    return f"{scratch_root}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_work_area(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch directories under a temporary root that is deleted on success.

    Results may be read from scratch directories, so they must be consumed inside the block.
    """
    with Location(spark, _get_shared_dir(spark)).scratch_folder("run") as scratch_root:
        with changed_settings(spark, {_SCRATCH_DIR_CONF: str(scratch_root)}):
            yield


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for large shuffles."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, None) or _DEFAULT_ROWS_PER_TASK)


def estimate_task_count(spark: SparkSession, num_rows: int) -> int:
    """Estimate the tasks needed to shuffle ``num_rows``, at least the shuffle partition count."""
    return max(
        get_shuffle_partitions(spark),
        min(num_rows // get_rows_per_task(spark) + 1, _MAX_TASKS),
    )


def scale_shuffle_partitions(spark: SparkSession, size_bytes: int) -> None:
    """Scale the initial shuffle partition count to a table's on-disk size.

    AQE coalesces small partitions but never splits those of a sort or aggregation, so the count
    is only ever increased.
    """
    target = estimate_task_count(spark, size_bytes // _STORED_BYTES_PER_ROW)
    if target > int(
        spark.conf.get(_INITIAL_PARTITIONS_CONF, None) or get_shuffle_partitions(spark)
    ):
        spark.conf.set(_INITIAL_PARTITIONS_CONF, str(target))


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, wait for all of them and return results in order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that the cluster shares."
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="tillhouse-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/tillhouse"


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
