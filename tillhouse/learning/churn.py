"""Predict customer churn, defined as no purchases in the next four weeks."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count_if, exp, lit, log1p, when

from tillhouse.analytics.customers import filter_purchases
from tillhouse.functions.dates import days_until, sale_date
from tillhouse.operators.reuse import materialize
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.sources.raw import RawData

HORIZON_DAYS = 28

_FEATURE_COLUMNS = ["recency_days", "days_in_last_horizon", "days_in_last_two"]


def build_churn_examples(purchase_days: DataFrame, cutoff: date) -> DataFrame:
    """Build each customer's pre-cutoff features and ``churned`` label for the following horizon."""
    days_ago = days_until(cutoff, "sale_date")
    examples = purchase_days.groupBy("customer_id").agg(
        F.min(when(days_ago > 0, days_ago)).alias("recency_days"),
        count_if(days_ago.between(1, HORIZON_DAYS)).alias("days_in_last_horizon"),
        count_if(days_ago.between(1, 2 * HORIZON_DAYS)).alias("days_in_last_two"),
        (~bool_or(days_ago.between(1 - HORIZON_DAYS, 0))).alias("churned"),
    )
    return examples.filter(col("recency_days").isNotNull())


def fit_churn_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression for ``churned`` and return the probability as a column expression.

    Features are day counts, so the examples aggregate to a weighted table bounded by the date range
    regardless of customer count. Sorting that table makes training deterministic.
    """
    features = [log1p(name) for name in _FEATURE_COLUMNS]
    counts = examples.groupBy(*_FEATURE_COLUMNS, "churned").count()
    # One pseudo-observation per class keeps the fit well defined on sparse or single-class data.
    prior = examples.sparkSession.range(2).select(
        lit(HORIZON_DAYS), lit(1), lit(1), col("id") == 1, lit(1)
    )
    sorted_counts = (
        counts.union(prior).repartition(1).sortWithinPartitions(*counts.columns)
    )
    training = sorted_counts.select(
        array_to_vector(array(*features)).alias("features"),
        col("churned").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=0.001).fit(training)
    terms = [
        float(w) * feature
        for w, feature in zip(model.coefficients, features, strict=True)
    ]
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_churn(sales: DataFrame, period: Period, cutoff: date) -> DataFrame:
    """Score each customer as of the cutoff, using a model trained on the preceding horizon."""
    days = filter_purchases(sales, period).select("customer_id", sale_date()).distinct()
    days = materialize(days, "purchase-days")
    probability = fit_churn_probability(
        build_churn_examples(days, cutoff - timedelta(days=HORIZON_DAYS))
    )
    return build_churn_examples(days, cutoff).select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def customer_churn_scores(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Return existing customers' predicted and actual churn for the period's last four weeks."""
    cutoff = Period.ending(period.last, HORIZON_DAYS).first
    return score_churn(RawData(spark, data_dir).sales, period, cutoff)
