"""Test the generic operators against plain Python references on random data with a hot key."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql.functions import col, desc, floor

from tests.builders import utc_timestamp
from tests.support import sort_rows, to_sorted_rows
from tillhouse.operators.components import connected_components
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.joins import salted_join, union_all
from tillhouse.operators.latest import latest_of_rare, latest_of_recent
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.screening import (
    BLOOM_WORDS_CONF,
    apply_bloom_filter,
    bloom_filtered_join,
)
from tillhouse.operators.sequences import as_of_join, forward_fill, with_adjacent_rows
from tillhouse.session import changed_settings

KEYS = ["hot", "hot", "hot", "a", "b", None]


@pytest.fixture
def series():
    rng = random.Random(1)
    positions = sorted(rng.sample(range(-500, 500), 300))
    return [(rng.choice(KEYS), n, n if rng.random() < 0.1 else None) for n in positions]


@pytest.mark.parametrize("select", [latest_of_recent, latest_of_rare])
def test_filtering_latest_records_never_returns_stale_versions(spark, select):
    versions = {
        "old": [(1, 0)],
        "joins": [(1, 0), (3, 1)],
        "leaves": [(2, 1), (3, 0)],
        "blanked": [(2, 1), (4, None)],
        "repeated": [(2, 1), (2, 1)],
    }
    rows = [
        (key, value, loaded_at)
        for key, history in versions.items()
        for loaded_at, value in history
    ]
    staging_df = spark.createDataFrame(rows, "id string, value int, _etl_loaded_at int")
    assert to_sorted_rows(select(staging_df, "id", col("value") == 1)) == [
        ("joins", 1, 3),
        ("repeated", 1, 2),
    ]
    assert to_sorted_rows(select(staging_df, "id", col("value") == 9)) == []


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_adjacent_rows_are_independent_of_bucket_width(spark, series, width):
    df = spark.createDataFrame(series, "key string, n int, value int")
    adjacent_df = with_adjacent_rows(df, ["key"], ["n"], floor(col("n") / width), ["n"])
    expected = []
    for key in set(KEYS):
        positions = [None, *[n for row_key, n, _ in series if row_key == key], None]
        expected += zip(positions, positions[1:], positions[2:], strict=False)
    actual_df = adjacent_df.selectExpr(
        "previous.n AS before", "n", "following.n AS after"
    )
    assert to_sorted_rows(actual_df) == sort_rows(expected)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_forward_fill_propagates_values_across_buckets(spark, series, width):
    df = spark.createDataFrame(series, "key string, n int, value int")
    filled_df = forward_fill(df, ["key"], ["n"], floor(col("n") / width), "value")
    last_values, expected = {}, []
    for key, n, value in series:
        last_values[key] = last_values.get(key) if value is None else value
        expected.append((key, n, last_values[key]))
    assert to_sorted_rows(filled_df) == sort_rows(expected)


@pytest.mark.parametrize("strictly_before", [False, True])
def test_as_of_join_matches_latest_version(spark, strictly_before):
    rng = random.Random(2)
    times = [
        None,
        *[
            utc_timestamp("1969-12-31 23:00") + timedelta(minutes=4 * n)
            for n in range(40)
        ],
    ]
    probes = [(n, rng.choice(KEYS), rng.choice(times)) for n in range(300)]
    versions = {(rng.choice(KEYS), rng.choice(times)) for _ in range(30)}

    def get_latest_version_time(key, time):
        if key is None or time is None:
            return None
        candidates = [
            since for k, since in versions if k == key and since and since <= time
        ]
        return max(
            (since for since in candidates if since < time or not strictly_before),
            default=None,
        )

    joined_df = as_of_join(
        spark.createDataFrame(probes, "n int, key string, time timestamp"),
        spark.createDataFrame(list(versions), "key string, since timestamp"),
        ["key"],
        "time",
        "since",
        strictly_before=strictly_before,
    )
    assert to_sorted_rows(joined_df, "n", "match.since") == [
        (n, get_latest_version_time(key, time)) for n, key, time in probes
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_accumulate_across_range_partitions(spark, keys):
    row_count = 30_000
    df = spark.range(row_count).selectExpr("id", "nullif(id % 3, 2) AS key")
    totals_df = with_running_totals(df, keys, [desc("id")], {"sum": col("id")})
    step = 3 if keys else 1
    expected = []
    for start in range(step):
        ids = range(start, row_count, step)[::-1]
        expected += zip(ids, accumulate(ids), [sum(ids)] * len(ids), strict=True)
    assert to_sorted_rows(totals_df, "id", "running_sum", "total_sum") == sorted(
        expected
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    nodes = random.Random(3).sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *[(max(star), node) for node in star],
        *pairwise([*cycle, cycle[0]]),
        (2000, 2000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [
        (n, min(group))
        for group in (chain, star, cycle)
        for n in group
        if n != min(group)
    ]
    assert to_sorted_rows(components_df) == sorted(expected)


@pytest.mark.parametrize("block_size", [2, 5, 100])
def test_frequent_itemsets_are_exact_for_any_block_size(spark, block_size):
    rng = random.Random(4)
    baskets = [rng.sample(range(14), rng.randint(1, 6)) for _ in range(150)]
    # Items 14 and above co-occur only in the largest baskets; only 14-17 reach minimum support.
    baskets += [range(18), range(20), range(8, 24)]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    counts = Counter(
        s for b in baskets for n in (1, 2, 3) for s in combinations(sorted(b), n)
    )

    itemset_dfs = frequent_sets(
        spark.createDataFrame(basket_items, "basket int, item int"), 3, 3, block_size
    )
    assert to_sorted_rows(union_all(itemset_dfs)) == sorted(
        (list(s), n) for s, n in counts.items() if n >= 3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bloom_filtered_join_is_exact_with_undersized_filter(spark, how):
    large_df = spark.range(0, 3000, 1, 2).selectExpr(
        "nullif(id % 2000, 7) AS key", "id"
    )
    small_df = spark.range(0, 2500, 9, 2).selectExpr(
        "int(nullif(id, 9)) AS key", "'x' AS mark"
    )
    with changed_settings(spark, {BLOOM_WORDS_CONF: "10"}):
        joined_df = bloom_filtered_join(large_df, small_df, ["key"], how)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        large_df.join(small_df, "key", how)
    )


def test_bloom_filter_has_low_false_positive_rate(spark):
    with changed_settings(spark, {BLOOM_WORDS_CONF: "200"}):
        filtered_df = apply_bloom_filter(
            spark.range(100_000), spark.range(1000), ["id"]
        )
    assert 1000 <= filtered_df.count() < 3000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, series, how):
    skewed_df = spark.createDataFrame(series, "key string, position int, value int")
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4)], "key string, n int"
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "position", how)
    assert to_sorted_rows(joined_df) == to_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
