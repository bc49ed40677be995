"""Test that trained models outperform simple baselines on holdout dates without data leakage."""

from __future__ import annotations

import math
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest

from tests.builders import write_raw_file, loaded, sale
from tests.support import assert_same_table, run_query, to_sorted_rows, sample_data_dir
from tillhouse.learning.anomalies import sales_anomaly_scores
from tillhouse.learning.churn import customer_churn_scores
from tillhouse.learning.demand import demand_forecast
from tillhouse.learning.recommendations import product_recommendations
from tillhouse.learning.segments import customer_segments

PURCHASED_PRODUCTS_SQL = """
    -- uses: purchases
    WITH owned AS (
        SELECT DISTINCT customer_id, product_id FROM purchases SEMI JOIN products USING (product_id)
        WHERE sale_date BETWEEN '2023-11-01' AND '2024-02-18'
    ),
    candidates AS (
        FROM (FROM (SELECT DISTINCT customer_id FROM owned),
                   (SELECT product_id, count(*) AS buyers FROM owned GROUP BY ALL))
        ANTI JOIN owned USING (customer_id, product_id)
    )
"""


def copy_with_sales_before(cutoff_date: str, source_dir: str, target_dir: Path) -> str:
    """Copy products, stores and sales dated before the cutoff, and return the target directory."""
    sales_sql = f"-- uses: current_sales\nFROM current_sales WHERE transaction_date < '{cutoff_date}'"
    table_queries = {
        "sales_staging": sales_sql,
        "products": "FROM products",
        "stores": "FROM stores",
    }
    for table_name, query in table_queries.items():
        write_raw_file(target_dir, table_name, run_query(source_dir, query).to_pylist())
    return str(target_dir)


@pytest.mark.parametrize(
    ("job", "held_out_from", "outcome"),
    [
        (demand_forecast, "2024-02-19", ["actual_units"]),
        (customer_churn_scores, "2024-02-05", ["churned"]),
        (product_recommendations, "2024-02-19", []),
    ],
)
def test_holdout_sales_do_not_affect_predictions(
    spark, tmp_path, job, held_out_from, outcome
):
    full_dir = sample_data_dir("sf0.01")
    train_dir = copy_with_sales_before(held_out_from, full_dir, tmp_path)
    assert to_sorted_rows(job(spark, train_dir).drop(*outcome)) == to_sorted_rows(
        job(spark, full_dir).drop(*outcome)
    )


def test_forecast_outperforms_seasonal_naive_and_mean_baselines(spark):
    errors_sql = """
        -- uses: facts
        WITH daily AS (
            SELECT store_id, coalesce(product_category, '') AS category, sale_date,
                   sum(quantity) AS units
            FROM facts WHERE quantity > 0 GROUP BY ALL
        ),
        means AS (
            SELECT store_id, category, sum(units) / 110 AS mean FROM daily
            WHERE sale_date BETWEEN '2023-11-01' AND '2024-02-18' GROUP BY ALL
        ),
        days AS (
            SELECT *, coalesce(product_category, '') AS category, forecast_date AS sale_date,
                   DATE '2024-02-12' + (isodow(forecast_date) - 1)::INTEGER AS last_week
            FROM forecast
        )
        SELECT count(*) = 14 * (SELECT count(*) FROM means),
               bool_and(actual_units = coalesce(units, 0)),
               sum((forecast_units - actual_units) ** 2), sum((mean - actual_units) ** 2),
               sum((coalesce(repeated, 0) - actual_units) ** 2)
        FROM days JOIN means USING (store_id, category)
        LEFT JOIN daily USING (store_id, category, sale_date)
        LEFT JOIN daily AS d (store_id, category, last_week, repeated)
            USING (store_id, category, last_week)
    """
    data_dir = sample_data_dir("sf0.1")
    [result] = to_sorted_rows(
        run_query(data_dir, errors_sql, forecast=demand_forecast(spark, data_dir))
    )
    is_complete, actuals_match, model_sse, mean_sse, seasonal_naive_sse = result
    assert is_complete and actuals_match
    assert model_sse < mean_sse < seasonal_naive_sse


def test_churn_scores_rank_better_than_recency_and_are_calibrated(spark):
    data_dir = sample_data_dir("sf0.1")
    scores = customer_churn_scores(spark, data_dir).toArrow()
    expected_sql = """
        -- uses: purchases
        SELECT customer_id,
               DATE '2024-02-05' - max(sale_date) FILTER (sale_date < '2024-02-05') AS recency_days,
               max(sale_date) < '2024-02-05' AS churned
        FROM purchases WHERE sale_date BETWEEN '2023-11-01' AND '2024-03-03'
        GROUP BY customer_id HAVING recency_days IS NOT NULL
    """
    assert_same_table(
        scores.drop_columns("churn_probability"), run_query(data_dir, expected_sql)
    )

    scores = scores.to_pandas()
    # The mean rank of churned customers increases monotonically with ROC AUC.
    mean_ranks = (
        scores[["churn_probability", "recency_days"]].rank()[scores.churned].mean()
    )
    assert mean_ranks.churn_probability > mean_ranks.recency_days
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.05
    )


@pytest.mark.parametrize("data", ["sf0.1", "sf0.001", "awkward"])
def test_segment_inertia_does_not_exceed_spend_quintile_baseline(
    spark, awkward_dir, data
):
    data_dir = awkward_dir if data == "awkward" else sample_data_dir(data)
    customers = (
        customer_segments(spark, data_dir).orderBy("spend", "customer_id").toPandas()
    )
    features = np.log1p(
        customers[["spend", "recency_days", "frequency"]].to_numpy(float)
    )
    features = (features - features.mean(0)) / np.maximum(features.std(0), 1e-9)
    segments = customers.segment.to_numpy()
    assert set(segments) == set(range(5))

    centroids = np.array(
        [features[segments == segment_id].mean(0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.98
    baseline_inertia = sum(
        ((quintile - quintile.mean(0)) ** 2).sum()
        for quintile in np.array_split(features, 5)
    )
    assert ((features - centroids[segments]) ** 2).sum() <= baseline_inertia
    assert centroids[0, 0] < centroids[4, 0]


def test_recommendation_hits_exceed_twice_the_popularity_baseline(spark):
    hits_sql = f"""
        {PURCHASED_PRODUCTS_SQL},
        later AS (FROM purchases WHERE sale_date BETWEEN '2024-02-19' AND '2024-03-03'),
        popular AS (
            FROM candidates SEMI JOIN later USING (customer_id) QUALIFY row_number() OVER (
                PARTITION BY customer_id ORDER BY buyers DESC, product_id
            ) <= 10
        )
        SELECT (SELECT count(*) FROM picks SEMI JOIN later USING (customer_id, product_id)),
               (SELECT count(*) FROM popular SEMI JOIN later USING (customer_id, product_id))
    """
    data_dir = sample_data_dir("sf0.1")
    [(model_hits, baseline_hits)] = to_sorted_rows(
        run_query(data_dir, hits_sql, picks=product_recommendations(spark, data_dir))
    )
    assert model_hits > 2 * baseline_hits > 0


@pytest.mark.parametrize("data", ["sf0.001", "awkward"])
def test_recommends_up_to_ten_unpurchased_products_per_customer(
    spark, awkward_dir, data
):
    rankings_sql = f"""
        {PURCHASED_PRODUCTS_SQL}
        SELECT count(buyers), count(*), list(pick_rank ORDER BY score DESC, pick_rank)
                   FILTER (isfinite(score))
        FROM candidates FULL JOIN picks USING (customer_id, product_id)
        GROUP BY customer_id
    """
    data_dir = awkward_dir if data == "awkward" else sample_data_dir(data)
    customers = to_sorted_rows(
        run_query(
            data_dir, rankings_sql, picks=product_recommendations(spark, data_dir)
        )
    )
    assert any(candidate_count < 10 for candidate_count, _, _ in customers)
    for candidate_count, joined_count, ranks in customers:
        assert joined_count == candidate_count
        assert ranks == list(range(1, min(candidate_count, 10) + 1))


def test_injected_anomalies_score_highest_and_report_main_signal(spark, shop):
    half_price = {"unit_price": Decimal(5), "total_amount": Decimal(5)}
    normal_sales = [sale(f"A{n}", f"2024-03-01 {9 + n % 10:02}:00") for n in range(300)]
    # Store 2 operates at night and always sells P2 at half price, so neither is anomalous there.
    normal_sales += [
        sale(f"B{n}", "2024-03-01 03:00", store_id=2, product_id="P2", **half_price)
        for n in range(100)
    ]
    anomalous_sales = [
        sale("hour", "2024-03-01 03:00"),
        sale("price", **half_price),
        sale("quantity", quantity=50, total_amount=Decimal(500)),
        sale("tender", quantity=-1, total_amount=Decimal(-10), customer_id=None),
        sale("total", total_amount=Decimal(1)),
    ]
    shop.add("sales_staging", *map(loaded, normal_sales + anomalous_sales))
    scores_df = sales_anomaly_scores(spark, shop.dir)
    ranked_rows = sorted(
        to_sorted_rows(scores_df, "anomaly_score", "transaction_id", "main_signal"),
        reverse=True,
    )
    assert len(ranked_rows) == len(normal_sales + anomalous_sales)
    assert all(
        transaction_id == signal
        for _, transaction_id, signal in ranked_rows[: len(anomalous_sales)]
    )


@pytest.mark.parametrize(
    ("job", "column", "highest"),
    [
        (demand_forecast, "forecast_units", math.inf),
        (customer_churn_scores, "churn_probability", 1),
        (sales_anomaly_scores, "anomaly_score", math.inf),
    ],
)
def test_predictions_are_finite_on_edge_case_data(
    spark, awkward_dir, job, column, highest
):
    predictions = to_sorted_rows(job(spark, awkward_dir), column)
    assert predictions
    assert all(0 <= value < highest for (value,) in predictions)
