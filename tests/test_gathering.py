"""Test that shuffle-avoiding optimizations preserve results and keep file counts low."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, inline_outer, spark_partition_id

from tests.builders import utc_timestamp, loaded
from tests.support import assert_same_table, to_sorted_rows
from tillhouse.operators.joins import cogroup_with_lookups
from tillhouse.operators.screening import BLOOM_WORDS_CONF, split_possible_duplicates
from tillhouse.plans.history import customer_history
from tillhouse.session import ROWS_PER_TASK_CONF, changed_settings


def test_cogroup_matches_left_join_and_splits_skewed_group(spark):
    source_df = spark.range(300).selectExpr(
        "id", "IF(id < 280, NULL, id % 2) AS day", "nullif(id % 7, 0) AS key"
    )
    lookup_df = spark.range(8).selectExpr(
        "nullif(id % 5, 0) AS key", "nullif(id, 3) AS value"
    )
    with changed_settings(spark, {ROWS_PER_TASK_CONF: "50"}):
        cogrouped_df = cogroup_with_lookups(source_df, "day", "id", {"key": lookup_df})
    joined_df = cogrouped_df.select("key", "id", "day", inline_outer("key_partners"))
    assert_same_table(joined_df, source_df.join(lookup_df, "key", "left"))
    assert max(
        to_sorted_rows(cogrouped_df.groupBy(spark_partition_id()).count(), "count")
    ) < (100,)


def test_lookups_stay_independent_with_overlapping_null_and_duplicate_keys(spark):
    source_df = spark.range(60).selectExpr(
        "id", "id % 2 AS day", "nullif(id % 4, 0) AS a", "nullif(id % 5, 0) AS b"
    )
    lookups = {
        "a": spark.range(5).selectExpr("nullif(id % 3, 0) AS a", "id AS x"),
        "b": spark.range(5).selectExpr("nullif(id, 2) AS b", "-id AS y"),
    }
    for input_df in (source_df, source_df.limit(0)):
        joined_df = cogroup_with_lookups(input_df, "day", "id", lookups)
        for join_key in lookups:
            joined_df = joined_df.select("*", inline_outer(f"{join_key}_partners"))
        expected_df = input_df.join(lookups["a"], "a", "left").join(
            lookups["b"], "b", "left"
        )
        assert_same_table(joined_df.select(*expected_df.columns), expected_df)


def test_undersized_bloom_filter_preserves_rows_and_flags_all_duplicates(spark):
    source_df = spark.range(60).selectExpr("id", "nullif(id % 40, 0) AS key")
    with changed_settings(spark, {BLOOM_WORDS_CONF: "1"}):
        possible_duplicates_df, unique_df = split_possible_duplicates(source_df, "key")
    assert_same_table(possible_duplicates_df.union(unique_df), source_df)
    assert set() < set(to_sorted_rows(unique_df, "key")) < set(zip(range(20, 40)))


def test_rows_are_colocated_unless_every_task_spans_many_partitions(spark, lake):
    source_df = spark.range(0, 400, 1, 20)
    assert lake.table("silver", "runs", {"part": "id DIV 20"}).lie_together(source_df)
    assert not lake.table("silver", "mixed", {"part": "id % 20"}).lie_together(
        source_df
    )


def test_short_and_long_histories_ignore_duplicate_loads(spark, shop):
    def make_loads(customer_id: str, count: int) -> list[dict]:
        load_times = [
            utc_timestamp("2024-01-01") + timedelta(minutes=n) for n in range(count)
        ]
        records = [
            {"customer_id": customer_id, "loyalty_tier": str(n // 2 % 2)}
            for n in range(count)
        ]
        return 2 * list(map(loaded, records, map(str, load_times)))

    shop.add("customer_staging", *make_loads("long", 1200), *make_loads("short", 6))
    grouped_history = customer_history(spark, shop.dir, cutoffs=[None]).groupBy(
        "customer_id"
    )
    counts_df = grouped_history.agg(F.count("*"), count_if("is_current"))
    assert to_sorted_rows(counts_df) == [("long", 600, 1), ("short", 3, 1)]
