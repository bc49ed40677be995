"""Compare approximate aggregations with exact results on the largest sample and edge-case data."""

from __future__ import annotations

import pytest

from tests.builders import message, sale
from tests.support import (
    assert_same_table,
    connect_duckdb,
    run_query,
    to_sorted_rows,
    sample_data_dir,
)
from tillhouse.analytics import estimates
from tillhouse.definitions import load_job_sql
from tillhouse.functions.sketches import estimated_distinct
from tillhouse.plans.daily_summary import daily_sales_summary, estimated_daily_summary
from tillhouse.streaming.windows import hourly_uniques


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_data_dir("sf0.1")


def assert_close_counts(estimated: list[tuple], exact: list[tuple]) -> None:
    """Assert counts after the two key columns are within 3% or 2 of exact, and zeros match."""
    assert exact
    for actual, expected in zip(estimated, exact, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03, abs=2)
        assert [count == 0 for count in actual[2:]] == [
            count == 0 for count in expected[2:]
        ]


def test_estimated_distinct_is_accurate_for_one_million_ids(spark):
    ids_df = spark.range(2_000_000).selectExpr("concat('C', id DIV 2) AS id")
    assert ids_df.agg(estimated_distinct("id")).first()[0] == pytest.approx(
        1_000_000, rel=0.03
    )


def test_daily_summary_is_exact_except_for_customer_count(spark, folder):
    estimated = estimated_daily_summary(spark, folder).toArrow()
    with connect_duckdb(folder) as connection:
        exact = connection.sql(load_job_sql(daily_sales_summary)).to_arrow_table()
    assert_same_table(
        *(table.drop_columns("customer_count") for table in (estimated, exact))
    )
    columns = ["store_id", "sale_date", "customer_count"]
    assert_close_counts(
        to_sorted_rows(estimated.select(columns)), to_sorted_rows(exact.select(columns))
    )


def test_rolling_reach(spark, folder):
    exact_sql = """
        -- uses: current_sales, trading_days
        SELECT region, day,
               count(DISTINCT customer_id) FILTER (transaction_date::DATE > day - 7),
               count(DISTINCT customer_id)
        FROM (FROM stores, trading_days) AS grid
        LEFT JOIN current_sales AS s
               ON s.store_id = grid.store_id AND transaction_date::DATE BETWEEN day - 27 AND day
        GROUP BY ALL
    """
    estimated_df = estimates.rolling_customer_reach(spark, folder)
    assert_close_counts(
        to_sorted_rows(estimated_df), to_sorted_rows(run_query(folder, exact_sql))
    )


def test_hourly_uniques(spark, folder):
    exact_sql = """
        -- uses: topic_records
        SELECT date_trunc('hour', transaction_date), region, count(DISTINCT transaction_id),
               count(DISTINCT customer_id), count(DISTINCT product_id)
        FROM topic_records JOIN stores USING (store_id)
        WHERE transaction_id IS NOT NULL AND transaction_date IS NOT NULL
        GROUP BY ALL
    """
    assert_close_counts(
        to_sorted_rows(hourly_uniques(spark, folder)),
        to_sorted_rows(run_query(folder, exact_sql)),
    )


def test_hourly_uniques_deduplicates_ids_across_restarts(spark, shop, lake):
    shop.add("stores", {"store_id": 3, "region": None})
    for ids in (["T1", "T2"], ["T2", "T3"]):
        shop.add(
            "sales_topic",
            *[message(0, sale(i, store_id=3, customer_id=None)) for i in ids],
        )
        result_df = hourly_uniques(spark, shop.dir, str(lake.root))
    assert to_sorted_rows(result_df.drop("sale_hour")) == [(None, 3, 0, 1)]


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    grouped_amounts_sql = """
        -- uses: current_sales
        SELECT store_id, date_trunc('month', transaction_date)::DATE,
               list(total_amount ORDER BY total_amount)
        FROM current_sales SEMI JOIN stores USING (store_id)
        WHERE total_amount > 0 AND transaction_date IS NOT NULL
        GROUP BY ALL
    """
    estimated = to_sorted_rows(estimates.sale_amount_quantiles(spark, folder))
    for actual, (*group_key, amounts) in zip(
        estimated, to_sorted_rows(run_query(folder, grouped_amounts_sql)), strict=True
    ):
        n = len(amounts)
        assert actual[:3] == (*group_key, n)
        for quantile, value in zip(
            estimates.QUANTILES.values(), actual[3:], strict=True
        ):
            ranks = [rank for rank, amount in enumerate(amounts, 1) if amount == value]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def test_heavy_hitters_match_exact_counts(spark, folder):
    exact_sql = """
        SELECT column_name, key_value, count(*) AS estimated_rows,
               (SELECT count(*) FROM sales_staging) AS total_rows
        FROM (SELECT customer_id, product_id, store_id::VARCHAR AS store_id FROM sales_staging)
        UNPIVOT (key_value FOR column_name IN (customer_id, product_id, store_id))
        GROUP BY 1, 2
        HAVING count(*) * 200 >= (SELECT count(*) FROM sales_staging)
    """
    assert_same_table(
        estimates.sales_heavy_hitters(spark, folder), run_query(folder, exact_sql)
    )
