"""Tests for table storage and upserts, including recovery from interrupted writes."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.builders import utc_timestamp
from tests.support import (
    Stopped,
    list_data_files,
    to_sorted_rows,
    stopped_while_publishing,
)
from tillhouse.operators.screening import BLOOM_WORDS_CONF
from tillhouse.operators.upsert import (
    delete,
    get_high_watermark,
    filter_incremental_rows,
    upsert,
)
from tillhouse.session import changed_settings
from tillhouse.sources import catalog
from tillhouse.sources.table import UnmanagedDirectoryError, Table, parse_partition_date


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "id string, day int, value int"
    )


@pytest.fixture
def table(lake, frame):
    initial_df = frame(
        ("a", 1, 0), ("b", 1, 0), ("c", 2, 0), ("d", 3, 0), ("e", None, 0)
    )
    return lake.table("silver", "things", {"part": "day"}).load(initial_df)


def test_upsert_updates_inserts_and_preserves_other_rows(table, frame):
    upsert(table, frame(("a", 1, None), ("f", 4, 9)), ["id"])
    assert to_sorted_rows(table.read_rows()) == [
        ("a", 1, None),
        ("b", 1, 0),
        ("c", 2, 0),
        ("d", 3, 0),
        ("e", None, 0),
        ("f", 4, 9),
    ]


def test_upsert_rewrites_only_affected_partitions(table, frame):
    files_before = list_data_files(table)
    upsert(table, frame(("c", 2, 1)), ["id"])
    assert {path.split("/")[0] for path in files_before ^ list_data_files(table)} == {
        "part=2"
    }


def test_insert_only_upsert_rewrites_no_files(table, frame):
    files_before = list_data_files(table)
    upsert(table, frame(("f", 1, 1), ("g", 9, 1)), ["id"])
    assert files_before < list_data_files(table)
    assert table.read().count() == 7


def test_recovered_delete_rewrites_only_affected_and_small_files(spark, lake):
    numbers_df = spark.range(0, 3000, 1, 3)
    table = lake.table("silver", "numbers", {"part": "1"}).overwrite(
        numbers_df, lambda df: df
    )
    large_files = list_data_files(table)
    table.append(spark.range(3000, 3001))
    with stopped_while_publishing(table), pytest.raises(Stopped):
        delete(table, spark.range(1), ["id"])
    table.recover()
    assert to_sorted_rows(table.read_rows()) == list(zip(range(1, 3001)))
    assert (len(list_data_files(table)), len(list_data_files(table) & large_files)) == (
        3,
        2,
    )


@pytest.mark.parametrize("partitions", [{}, {"part": "day"}])
def test_failed_overwrite_preserves_data_and_schema(lake, frame, partitions):
    table = lake.table("silver", "things", partitions).overwrite(
        frame(("a", 1, 0), ("b", 2, 0))
    )
    with pytest.raises(Exception, match="stop"):
        table.overwrite(
            frame(("c", 1, 0)).withColumn("note", raise_error("stop").cast("int"))
        )
    assert to_sorted_rows(table.read_rows()) == [("a", 1, 0), ("b", 2, 0)]
    assert to_sorted_rows(table.overwrite(frame(("c", 1, 0))).read_rows()) == [
        ("c", 1, 0)
    ]
    assert to_sorted_rows(table.overwrite(frame()).read_rows()) == []


def test_delete_removes_empty_partition_directories_at_all_levels(lake, frame):
    initial_df = frame(
        ("a", 1, 0), ("b", 1, 1), ("c", 2, 0), ("d", 2, None), ("e", None, 0)
    )
    table = lake.table("silver", "things", {"part": "day", "sub": "value"}).load(
        initial_df
    )
    delete(table, initial_df.filter("id != 'c'"), ["id"])
    assert table.location.find("part=*") == ["part=2"]
    assert table.stored_partitions() == ["part=2/sub=0"]


def test_upsert_moves_rows_across_partitions_and_drops_empty_partitions(table, frame):
    upsert(table, frame(("c", 3, 1), ("e", 1, 1)), ["id"])
    assert to_sorted_rows(table.read(), "id", "part") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 3),
        ("e", 1),
    ]
    assert {path.split("/")[0] for path in list_data_files(table)} == {
        "part=1",
        "part=3",
    }


def test_table_remains_usable_after_deleting_all_keys(table, frame):
    upsert(table, frame(), ["id"], withdrawn=frame(*[(key, 0, 0) for key in "abcde"]))
    assert to_sorted_rows(table.read_rows()) == []
    upsert(table, frame(("a", 1, 1)), ["id"])
    assert to_sorted_rows(table.read_rows()) == [("a", 1, 1)]


def test_delete_scans_only_specified_partitions(table, frame):
    delete(
        table,
        frame(("a", 0, 0), ("c", 0, 0), ("d", 0, 0)),
        ["id"],
        within=["part=1", "part=2"],
    )
    assert to_sorted_rows(table.read(), "id") == [("b",), ("d",), ("e",)]


@pytest.mark.parametrize(("match_nulls", "copies"), [(False, 2), (True, 1)])
def test_null_safe_key_matching_is_opt_in(table, frame, match_nulls, copies):
    for _ in range(2):
        upsert(table, frame((None, 1, 5)), ["id"], match_nulls=match_nulls)
    assert table.read().filter("id IS NULL").count() == copies


@pytest.mark.parametrize("words", ["1", "1000"], ids=["screened", "broadcast"])
def test_upsert_replaces_all_duplicates_and_preserves_null_keys(
    spark, table, frame, words
):
    table.append(frame(("a", 1, 0), ("", 1, 0), (None, 1, 0)))
    with changed_settings(spark, {BLOOM_WORDS_CONF: words}):
        upsert(table, frame(("a", 1, 7), ("", 1, 7), (None, 1, 7)), ["id"])
    expected = [(None, 0), (None, 7), ("", 7), ("a", 7), ("b", 0)]
    assert to_sorted_rows(table.read(["part=1"]), "id", "value") == expected


def test_next_write_recovers_partition_lost_in_interrupted_rewrite(table, frame):
    with stopped_while_publishing(table), pytest.raises(Stopped):
        upsert(table, frame(("a", 2, 7)), ["id"])
    assert ("b", 1, 0) not in to_sorted_rows(table.read_rows())

    upsert(Table.open(table.spark, str(table.location)), frame(("d", 3, 8)), ["id"])
    expected = [("a", 2, 7), ("b", 1, 0), ("c", 2, 0), ("d", 3, 8), ("e", None, 0)]
    assert to_sorted_rows(table.read_rows()) == expected


def test_recovery_does_not_replay_completed_rewrite(table, frame):
    with stopped_while_publishing(table), pytest.raises(Stopped):
        upsert(table, frame(("a", 1, 1)), ["id"])
    upsert(table, frame(("a", 1, 2)), ["id"])
    table.recover()
    assert to_sorted_rows(table.read().filter("id = 'a'"), "value") == [(2,)]


def test_failed_initial_load_does_not_create_table(lake, frame):
    table = lake.table("silver", "things", {"part": "day"})
    failing_df = frame(("a", 1, 0)).withColumn("value", raise_error("stop").cast("int"))
    with pytest.raises(Exception, match="stop"):
        upsert(table, failing_df, ["id"])
    assert not table.exists()
    upsert(table, frame(("a", 1, 0)), ["id"])
    assert to_sorted_rows(table.read_rows()) == [("a", 1, 0)]


def test_writes_reject_unmanaged_directory(spark, tmp_path, frame):
    unrelated_file = tmp_path / "home" / "letter.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep me")
    table = Table(spark, str(unrelated_file.parent), {"part": "day"})
    write_fns = [
        table.overwrite,
        table.overwrite_partitions,
        lambda df: upsert(table, df, ["id"]),
    ]
    for write_fn in write_fns:
        with pytest.raises(UnmanagedDirectoryError):
            write_fn(frame(("a", 1, 0)))
    assert unrelated_file.read_text() == "keep me"


def test_schema_evolution_adds_columns_but_requires_overwrite_to_drop_or_retype(
    lake, table, frame
):
    table_name = lake.catalog_name("silver", "things")
    catalog.register(table, table_name)
    table.append(frame(("z", 1, 9)).withColumn("note", lit("new")))
    upsert(
        table,
        frame(("a", 1, 9)).withColumns({"note": lit("set"), "size": lit(2)}),
        ["id"],
    )
    for result_df in (table.read(), catalog.register(table, table_name)):
        expected = [("a", "set", 2), ("b", None, None), ("z", "new", None)]
        assert (
            to_sorted_rows(result_df.filter("day = 1"), "id", "note", "size")
            == expected
        )
    for incompatible_df in (frame(), table.read().withColumn("size", lit("two"))):
        with pytest.raises(ValueError, match="holds"):
            table.append(incompatible_df)
    assert to_sorted_rows(table.overwrite(frame(("z", 9, 9))).read_rows()) == [
        ("z", 9, 9)
    ]


def test_read_returns_only_requested_partitions_and_ignores_missing(table):
    assert to_sorted_rows(table.read(["part=2", "part=3", "part=77"]), "id") == [
        ("c",),
        ("d",),
    ]
    assert (
        to_sorted_rows(table.read(["part=77"])) == to_sorted_rows(table.read([])) == []
    )


def test_table_path_supports_spaces(spark, tmp_path, frame):
    table = Table(spark, str(tmp_path / "my lake" / "things"), {"part": "day"})
    for value in (1, 2):
        upsert(table, frame(("a", value, value)), ["id"])
    assert to_sorted_rows(table.read_rows()) == [("a", 2, 2)]


def test_registered_table_is_queryable_with_sql(spark, lake, table):
    table_name = lake.catalog_name("silver", "things")
    catalog.register(table, table_name)
    assert to_sorted_rows(
        spark.sql(f"SELECT count(*), count(part) FROM {table_name}")
    ) == [(5, 4)]


def test_incremental_filter_keeps_rows_strictly_after_high_watermark(spark, lake):
    times_df = spark.createDataFrame(
        [(utc_timestamp(f"2024-01-0{n}"),) for n in (1, 2, 3)], "time timestamp"
    )
    table = lake.table("silver", "times")
    assert filter_incremental_rows(times_df, table, "time").count() == 3
    assert (
        filter_incremental_rows(times_df, table.create(like=times_df), "time").count()
        == 3
    )
    table.append(times_df.filter("day(time) = 2"))
    assert to_sorted_rows(filter_incremental_rows(times_df, table, "time")) == [
        (utc_timestamp("2024-01-03"),)
    ]
    assert (
        get_high_watermark(table, "time")
        == utc_timestamp("2024-01-02").timestamp() * 10**6
    )


def test_high_watermark_reads_only_latest_date_partition(spark, lake, tmp_path):
    times_df = spark.createDataFrame(
        [(utc_timestamp("2024-01-01"),), (utc_timestamp("2024-01-02"),)],
        "time timestamp",
    )
    table = lake.table("silver", "times", {"day": "to_date(time)"}).load(times_df)
    # Corrupt the older partition's file so that any attempt to read it fails.
    next(tmp_path.glob("lake/silver/times/day=2024-01-01/*.parquet")).write_text(
        "spoilt"
    )
    assert (
        get_high_watermark(table, "time")
        == utc_timestamp("2024-01-02").timestamp() * 10**6
    )


@pytest.mark.parametrize(
    ("folder", "day"),
    [
        ("year=2024/month=3/day=2", date(2024, 3, 2)),
        ("year=2024/month=3/extract_day=2024-03-02", date(2024, 3, 2)),
        ("sale_date=__HIVE_DEFAULT_PARTITION__", None),
        ("year=2024/month=3", None),
    ],
)
def test_parse_partition_date(folder, day):
    assert parse_partition_date(folder) == day
