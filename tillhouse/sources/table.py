"""A table stored as a plain directory of Parquet files with ``column=value`` partitions.

New files are staged next to the table and then moved in. Existing files are never deleted
directly: Spark's overwrite replaces them one partition at a time, so a failed write leaves the old
rows intact. ``_tables/NAME`` holds the table's schema, the progress markers of the job that writes
to it, and the staged rows of any in-progress rewrite. A table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    lit,
    size,
    spark_partition_id,
    substring_index,
)
from pyspark.sql.types import StructType

from tillhouse.periods import Period
from tillhouse.sources.files import Location

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Unlike Spark's default codec, zstd also compresses random ids, which are most of a sale's bytes.
_COMPRESSION = "zstd"

# Rebalancing is worthwhile if a write would produce more files than this per task and partition.
_MAX_FILES_PER_PARTITION = 4

# Spark replaces partitions only once they are fully written, but truncates an unpartitioned table
# before writing. Unpartitioned tables therefore store their files in a single dummy partition.
_SINGLE_PARTITION = {"table_part": "'all'"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

Layout = Callable[[DataFrame], DataFrame]


def as_they_lie(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged: a no-shuffle layout for data already clustered by partition."""
    return rows


class UnmanagedDirectoryError(ValueError):
    """Raised when a table's path is a non-empty directory that the lake does not manage."""


class Table:
    """A Parquet table whose partition columns are derived from its rows.

    ``partitions`` maps each partition column to the SQL expression that derives it when it is
    missing from the input. A partition is named by its relative path, such as ``year=2024/month=3``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitions: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.partitions = dict(partitions or {})
        self._folders = self.partitions or _SINGLE_PARTITION
        self._notes = self.location.parent / "_tables" / self.location.name

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Table:
        """Open an existing table with the partitioning it was created with."""
        return cls(spark, path, cls(spark, path)._declaration()["partitions"])

    @classmethod
    def find_all(cls, spark: SparkSession, root: Location, pattern: str) -> list[Table]:
        """Return the tables in the directories under ``root`` that match a glob pattern."""
        metadata_dirs = {
            str(file.parent) for file in root.children(f"{pattern}/_tables/*/schema-*")
        }
        paths = [
            "/".join(directory.rsplit("/_tables/", 1))
            for directory in sorted(metadata_dirs)
        ]
        return [cls.open(spark, path) for path in paths]

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self._schema_files()) and self.location.exists()

    def schema(self) -> StructType:
        """Return the stored schema, with the partition columns last."""
        return StructType.fromJson(self._declaration()["columns"])

    @property
    def data_location(self) -> Location:
        """The directory external readers should load to get exactly the stored columns."""
        return self.location if self.partitions else self.location / "table_part=all"

    def read(
        self, partitions: Collection[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the table, optionally adding each row's source file name as ``_file``.

        Passing ``partitions`` avoids listing all the other partitions.
        """
        schema = self.schema()
        df = self._scan(self.spark.read.format("parquet").schema(schema), partitions)
        if df is None:
            return create_empty_df(
                self.spark, schema.add("_file", "string") if with_file else schema
            )
        if with_file:
            df = df.withColumn("_file", self.file_name("_metadata.file_name"))
        return df if self.partitions else df.drop(*_SINGLE_PARTITION)

    def files(self, partitions: Collection[str] | None = None) -> DataFrame:
        """List each data file's partition columns, ``path`` and ``length`` without opening it."""
        table_schema = self.schema()
        schema = StructType(
            [
                *StructType.fromDDL(_BINARY_FILE_SCHEMA),
                *[table_schema[c] for c in self.partitions],
            ]
        )
        files_df = self._scan(
            self.spark.read.format("binaryFile").schema(schema), partitions
        )
        if files_df is None:
            files_df = create_empty_df(self.spark, schema)
        return files_df.select(*self.partitions, "path", "length")

    def read_rows(self) -> DataFrame:
        """Read the table without its partition columns."""
        return self.read().drop(*self.partitions)

    def stored_partitions(self) -> list[str]:
        """List the partition paths without opening any file."""
        return self.location.find("/".join(f"{name}=*" for name in self._folders))

    def partitions_in(self, period: Period) -> list[str]:
        """List the stored partitions whose date falls within the period."""
        partition_dates = (
            (path, parse_partition_date(path)) for path in self.stored_partitions()
        )
        return [
            path
            for path, day in partition_dates
            if day and period.first <= day <= period.last
        ]

    def present(self, partitions: Collection[str]) -> set[str]:
        """Return the subset of the given partitions that exist in storage."""
        return (
            set(self.location.find(_glob_any_of(partitions))) if partitions else set()
        )

    def file_names(self, partitions: Collection[str]) -> set[str]:
        """Return the relative paths of the partitions' data files, in the form ``read`` accepts."""
        depth = len(self._folders)
        return self.present(
            [p + "/*" * (depth - p.count("/")) + ".parquet" for p in partitions]
        )

    def file_name(self, path: str) -> Column:
        """Build a table-relative file path from a path column and the row's partition columns."""
        single_partition = lit(self.data_location.name)
        partition = (
            partition_path(*self.partitions) if self.partitions else single_partition
        )
        return concat_ws("/", partition, substring_index(path, "/", -1))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the paths of the partitions that the rows belong to."""
        return set(self.rows_per_partition(rows))

    def rows_per_partition(self, rows: DataFrame) -> dict[str, int]:
        """Count the given rows by partition."""
        grouped = _with_derived_columns(rows, self._folders).groupBy(
            partition_path(*self._folders)
        )
        return dict(grouped.count().collect())

    def lie_together(self, rows: DataFrame) -> bool:
        """Return whether scanned rows are clustered enough to write few files without a shuffle."""
        task = spark_partition_id().alias("task")
        partition = partition_path(*self._folders)
        files_df = (
            _with_derived_columns(rows, self._folders)
            .select(task, *self._folders)
            .distinct()
        )
        counts = count("*"), size(collect_set("task")) + size(collect_set(partition))
        num_files, num_tasks_and_partitions = files_df.agg(*counts).first()
        return num_files <= _MAX_FILES_PER_PARTITION * num_tasks_and_partitions

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that a small partition yields one file and a large one spans many tasks."""
        if not self.partitions:
            return rows
        rebalanced_df = _with_derived_columns(rows, self.partitions).hint(
            "rebalance", *self.partitions
        )
        return rebalanced_df.drop(
            *[name for name in self.partitions if name not in rows.columns]
        )

    def marks(self) -> dict[str, int | None]:
        """Return the progress markers of the job that writes the table. An overwrite resets them."""
        files = self._notes.children("marks-*.json")
        return json.loads(files[-1].read_text()) if files else {}

    def set_marks(self, marks: Mapping[str, int | None]) -> None:
        """Record the job's progress markers. Call this after its rows have been written."""
        if marks != self.marks():
            self._note("marks", marks)

    def create(self, like: DataFrame) -> Table:
        """Create an empty table with the schema of ``like``, unless the table already exists."""
        if not self.exists():
            self._claim(like)
            self.location.make_folder()
        return self

    def load(
        self, rows: DataFrame, layout: Layout | None = None, **options: object
    ) -> Table:
        """Create the table atomically from its initial rows."""
        rows = self._claim(rows)
        with self._notes.scratch_folder("load") as staging_dir:
            self._writer(rows, layout).options(**options).parquet(
                str(staging_dir / "rows")
            )
            (staging_dir / "rows").move_to(self.location)
        return self

    def overwrite(self, rows: DataFrame, layout: Layout | None = None) -> Table:
        """Overwrite the whole table, including its schema, with rows that can be recomputed."""
        self.recover()
        if not self._schema_files():
            return self.overwrite_partitions(rows, layout=layout)
        rows = _with_derived_columns(rows, self.partitions)
        self._publish(rows, self.stored_partitions(), layout)
        if _column_types(rows.schema) != _column_types(self.schema()):
            self._declare(rows.schema)
        self.set_marks({})
        return self

    def append(self, rows: DataFrame) -> Table:
        """Append rows without modifying the existing ones."""
        self.recover()
        self._writer(self._claim(rows)).mode("append").parquet(str(self.location))
        return self

    def overwrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str] = (),
        layout: Layout | None = None,
        **options: object,
    ) -> Table:
        """Overwrite the partitions that the rows belong to, and drop any others in ``partitions``.

        Use this for rows that can be recomputed from another source; otherwise use
        ``rewrite_partitions``. ``options`` are passed to Spark's writer.
        """
        self.recover()
        if not self.location.exists():
            return self.load(rows, layout, **options)
        self._publish(self._claim(rows), partitions, layout, **options)
        return self

    def rewrite_partitions(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        layout: Layout | None = None,
        spared: Collection[str] = (),
    ) -> Table:
        """Replace the given partitions with rows derived from them, using a crash-safe write.

        Files listed in ``spared`` are preserved unchanged.
        """
        with self.rewrite() as staged_write:
            staged_write.keep(rows)
            staged_write.publish(partitions, spared, layout or self.gathered)
        return self

    @contextmanager
    def rewrite(self) -> Iterator[StagedWrite]:
        """Stage a write that replaces and adds rows. It takes effect only when published."""
        with self._notes.scratch_folder("rewrite") as staging_dir:
            yield StagedWrite(self, staging_dir)

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before a read-modify-write."""
        for marker in self._notes.children("rewrite-*/{replacing,adding}"):
            StagedWrite(self, marker.parent).finish()

    def _scan(
        self, reader: DataFrameReader, paths: Collection[str] | None
    ) -> DataFrame | None:
        reader = reader.option("basePath", str(self.location))
        if paths is None:
            return reader.load(str(self.location)) if self.location.exists() else None
        existing = self.present(paths)
        return (
            reader.load(str(self.location / _glob_any_of(existing)))
            if existing
            else None
        )

    def _publish(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        layout: Layout | None,
        **options: object,
    ) -> None:
        old_files = self.file_names(partitions)
        writer = self._writer(rows, layout).options(
            partitionOverwriteMode="dynamic", **options
        )
        writer.mode("overwrite").parquet(str(self.location))
        # Dynamic overwrite skips partitions that receive no rows, so clear each of them separately.
        for partition in self._outermost(
            set(map(folder_of, old_files & self.file_names(partitions)))
        ):
            self._write_no_rows(partition)

    def _outermost(self, paths: set[str]) -> set[str]:
        """Collapse partition paths to their parent wherever all of its children are included."""
        parents = set(map(folder_of, paths)) - {""}
        covered = {
            parent
            for parent in parents
            if paths.issuperset(self.location.find(f"{parent}/*=*"))
        }
        remaining = {path for path in paths if folder_of(path) not in covered}
        return remaining | self._outermost(covered) if covered else remaining

    def _write_no_rows(self, partition: str) -> None:
        """Overwrite a partition with no rows, which makes Spark remove its directory."""
        partition_dir = self.location / partition
        column, *subpartition_cols = list(self._folders)[partition.count("/") :]
        schema_ddl = ", ".join(
            f"{name} string" for name in ["_any", column, *subpartition_cols]
        )
        reader = self.spark.read.schema(schema_ddl).option(
            "partitionOverwriteMode", "static"
        )
        spec = ", ".join(
            [f"{column} = '{partition_dir.name.partition('=')[2]}'", *subpartition_cols]
        )
        nulls = ", ".join(["NULL"] * (1 + len(subpartition_cols)))
        self.spark.sql(
            f"INSERT OVERWRITE {{level}} PARTITION ({spec}) SELECT {nulls} WHERE false",
            level=reader.parquet(str(partition_dir.parent)),
        )

    def _move_in(self, source: Location) -> None:
        """Move data files into the table from a directory with the same partition structure."""
        _move_paths(
            source.find("*/" * len(self._folders) + "*.parquet"), source, self.location
        )

    def _writer(self, rows: DataFrame, layout: Layout | None = None) -> DataFrameWriter:
        output_df = _with_derived_columns(
            (layout or self.gathered)(rows), self._folders
        )
        return output_df.write.option("compression", _COMPRESSION).partitionBy(
            *self._folders
        )

    def _claim(self, rows: DataFrame) -> DataFrame:
        """Validate that the table owns its directory and that the rows match its schema by name.

        Extra input columns are added to the table's schema and read as null in existing rows.
        """
        rows = _with_derived_columns(rows, self.partitions)
        if not self._schema_files():
            if self.location.children():
                raise UnmanagedDirectoryError(
                    f"{self.location} is not empty and is no table of a lake."
                )
            self._declare(rows.schema)
            return rows
        stored_types = _column_types(self.schema())
        input_types = _column_types(rows.schema)
        if not stored_types.items() <= input_types.items():
            raise ValueError(
                f"{self.location} holds {stored_types}, not {input_types}."
            )
        if stored_types != input_types:
            self._declare(rows.schema)
        return rows

    def _declare(self, schema: StructType) -> None:
        schema_json = schema.toNullable().jsonValue()
        self._note("schema", {"columns": schema_json, "partitions": self.partitions})

    def _note(self, kind: str, content: Mapping) -> None:
        version = len(self._notes.find(f"{kind}-*.json"))
        (self._notes / f"{kind}-{version:06}.json").write_text(json.dumps(content))

    def _declaration(self) -> dict:
        files = self._schema_files()
        if not files:
            raise FileNotFoundError(f"There is no table at {self.location}.")
        return json.loads(files[-1].read_text())

    def _schema_files(self) -> list[Location]:
        return self._notes.children("schema-*.json")


@dataclass(frozen=True)
class StagedWrite:
    """Rows staged to replace some of a table's partitions or to be appended to it.

    Spark replaces partitions one at a time, so a badly timed crash could lose the only copy of a
    row. All rows are therefore staged first, and ``Table.recover`` completes an interrupted write.
    Unchanged files are moved out while Spark overwrites their partition, and then moved back.
    """

    table: Table
    folder: Location

    def add(self, rows: DataFrame) -> DataFrame:
        """Write the new rows once, as staged data files, and return a DataFrame over those files."""
        rows = self.table._claim(rows)
        path = str(self.folder / "added")
        self.table._writer(rows).parquet(path)
        return self.table.spark.read.schema(rows.schema).parquet(path)

    def keep(self, rows: DataFrame) -> None:
        """Stage the rows that the replaced partitions will retain alongside the new ones."""
        self.table._claim(rows).write.parquet(
            str(self.folder / "kept"), compression=_COMPRESSION
        )

    def publish(
        self,
        partitions: Collection[str],
        spared: Collection[str],
        layout: Layout | None = None,
    ) -> None:
        """Replace all but the ``spared`` files with the retained rows, then append the new rows."""
        (self.folder / "replacing").write_text(
            json.dumps([sorted(partitions), sorted(spared)])
        )
        self.finish(layout)

    def publish_unsaved(
        self,
        retained_df: DataFrame,
        partitions: Collection[str],
        spared: Collection[str],
    ) -> None:
        """Publish without staging the retained rows, which must be clustered by partition.

        A crash can then lose rows or leave stale ones. Use this only if the table's job rebuilds it
        when it has no progress markers: they are cleared first, until the job sets them again.
        """
        self.table.set_marks({})
        (self.folder / "adding").write_text("")
        _move_paths(self.table.present(spared), self.table.location, self._waiting)
        self.table._publish(self.table._claim(retained_df), partitions, as_they_lie)
        self.finish()

    def finish(self, layout: Layout | None = None) -> None:
        """Complete the write, resuming from wherever an earlier attempt stopped."""
        replacing_marker = self.folder / "replacing"
        adding_marker = self.folder / "adding"
        if replacing_marker.exists():
            partitions, unchanged_files = json.loads(replacing_marker.read_text())
            if partitions:
                _move_paths(
                    self.table.present(unchanged_files),
                    self.table.location,
                    self._waiting,
                )
                self._replace(partitions, layout)
            replacing_marker.move_to(adding_marker)
        self.table._move_in(self._waiting)
        self.table._move_in(self.folder / "added")
        adding_marker.move_to(self.folder / "published")

    @property
    def _waiting(self) -> Location:
        """Temporary location for unchanged files, outside the staging directory, which is deleted."""
        return self.folder.parent / "spared"

    def _replace(self, partitions: Collection[str], layout: Layout | None) -> None:
        """Overwrite the partitions with the retained rows.

        Rows that were only filtered are still clustered by partition and need no shuffle.
        """
        retained_dir = self.folder / "kept"
        retained_df = self.table.spark.read.schema(self.table.schema()).parquet(
            str(retained_dir)
        )
        num_tasks = len(partitions) + retained_dir.size() // TARGET_FILE_BYTES
        self.table._publish(
            retained_df, partitions, layout or (lambda df: df.coalesce(num_tasks))
        )


def _move_paths(paths: Collection[str], source: Location, target: Location) -> None:
    for parent in set(map(folder_of, paths)):
        (target / parent).make_folder()
    for path in paths:
        (source / path).move_to(target / path)


def _with_derived_columns(rows: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Place the columns named in ``exprs`` last, deriving any that are missing from the rows."""
    columns = rows.columns
    if not exprs or columns[-len(exprs) :] == list(exprs):
        return rows
    data_cols = [f"`{name}`" for name in columns if name not in exprs]
    derived_cols = [
        name if name in columns else f"{expr} AS {name}" for name, expr in exprs.items()
    ]
    return rows.selectExpr(*data_cols, *derived_cols)


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def _glob_any_of(names: Collection[str]) -> str:
    return "{" + ",".join(sorted(names)) + "}"


def partition_path(*columns: str) -> Column:
    """Build a row's partition path from the given date or integer columns."""
    parts = [
        concat(lit(f"{name}="), coalesce(col(name).cast("string"), lit(NULL_PARTITION)))
        for name in columns
    ]
    return concat_ws("/", *parts)


def collect_partition_paths(rows: DataFrame, *columns: str) -> set[str]:
    """Collect the distinct partition paths: one value per partition, regardless of row count."""
    return {
        path for (path,) in rows.select(partition_path(*columns)).distinct().collect()
    }


def folder_of(name: str) -> str:
    """Return the parent directory of a file or subdirectory."""
    return name.rpartition("/")[0]


def parse_partition_date(partition: str) -> date | None:
    """Parse a partition's date from its last value or its year, month and day; otherwise None."""
    values = [part.partition("=")[2] for part in partition.split("/")]
    try:
        return (
            date.fromisoformat(values[-1])
            if "-" in values[-1]
            else date(*map(int, values))
        )
    except (TypeError, ValueError):
        return None


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    nulls = [
        f"CAST(NULL AS {dtype}) AS `{name}`"
        for name, dtype in _column_types(schema).items()
    ]
    return spark.range(0).selectExpr(*nulls).limit(0)
