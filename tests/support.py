"""Shared test helpers for sample data, DuckDB queries and order-independent row comparison."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tillhouse.definitions import prepend_shared_views
from tillhouse.schemas import RAW_TABLES
from tillhouse.sources.table import Table


class Stopped(Exception):
    """Raised to simulate an abrupt job failure."""


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC with a view for each raw table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            file_glob = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_glob)).create_view(name)
    return connection


def run_query(data_dir: str, query: str, **dataframes: DataFrame) -> pa.Table:
    """Run SQL in DuckDB against the raw tables, shared views and named Spark DataFrames."""
    with connect_duckdb(data_dir) as connection:
        for name, df in dataframes.items():
            connection.register(name, df.toArrow())
        return connection.sql(prepend_shared_views(query)).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with timestamps in UTC."""
    if isinstance(table, DataFrame):
        table = (table.select(*columns) if columns else table).toArrow()
    return sort_rows(
        zip(*[column.to_pylist() for column in table.columns], strict=True)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Floats only break ties, since their last digits may vary."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_values, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names and rows, ignoring row order and comparing floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, wanted {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} of {expected.num_rows} rows"


def list_data_files(table: Table) -> set[str]:
    """Return the paths of a table's data files, relative to the table root."""
    root = Path(str(table.location).removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}


@contextmanager
def stopped_while_publishing(table: Table) -> Iterator[None]:
    """Simulate a crash during a rewrite, after old rows are deleted but before new ones are added."""
    original_publish = Table._publish
    original_move_in = Table._move_in

    def crash_on_publish(
        self: Table, new_rows: DataFrame, partitions, layout, **options
    ) -> None:
        if str(self.location) != str(table.location):
            return original_publish(self, new_rows, partitions, layout, **options)
        original_publish(self, new_rows.limit(0), partitions, None)
        raise Stopped

    def crash_on_move_in(self: Table, source_dir) -> None:
        if str(self.location) != str(table.location):
            return original_move_in(self, source_dir)
        raise Stopped

    with patch.multiple(Table, _publish=crash_on_publish, _move_in=crash_on_move_in):
        yield


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, run: Callable
) -> Iterator[dict[str, Future]]:
    """Call ``run`` with the parameters of each selected test that uses the requesting fixture.

    Calls run concurrently, as a small job leaves most cores idle. Yields futures keyed by test name.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    try:
        yield {test.name: pool.submit(run, **test.callspec.params) for test in tests}
    finally:
        pool.shutdown(cancel_futures=True)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
