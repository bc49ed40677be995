"""Anomaly scoring for sales and refunds, relative to their product and store.

Each feature is discretised into a few bins. Bin frequencies are estimated per product or store and
smoothed with a chain-wide prior, which dominates when history is sparse. A feature's surprisal is
how much rarer its bin is than the most likely bin, in bits. The anomaly score is their sum.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    log2,
    map_from_entries,
    rint,
    struct,
    when,
)

from tillhouse.functions.measures import safe_divide
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.reuse import materialize
from tillhouse.sources.raw import RawData

# Weight of the chain-wide prior, as a pseudo-count of sales per product or store.
CHAIN_PRIOR_WEIGHT = 50
# Minimum score to flag a sale for review: 2^16 times rarer than the most likely sale.
REVIEW_THRESHOLD = 16

_SALE_COLUMNS = [
    "transaction_id",
    "store_id",
    "product_id",
    "transaction_date",
    "total_amount",
]
# Bins are integers between -_BIN_LIMIT and _BIN_LIMIT; the lower bound is the null sentinel.
_BIN_LIMIT = 500


def binned_features() -> Mapping[str, Mapping[str, Column]]:
    """Return the binning expressions, keyed by grouping column and then by feature name."""
    price_ratio = safe_divide("unit_price", "list_price")
    amount_ratio = safe_divide("total_amount", col("quantity") * col("unit_price"))
    is_refund = col("total_amount") < 0
    is_cash = normalize_text("payment_method") == "cash"
    flags = [is_refund, is_cash, isnull("customer_id")]
    return {
        "product_id": {
            "price": rint(4 * log2(price_ratio)),
            "quantity": floor(log2(F.abs(col("quantity").cast("double")))),
        },
        "store_id": {
            "hour": hour("transaction_date"),
            "tender": sum(
                when(flag, 2**bit).otherwise(0) for bit, flag in enumerate(flags)
            ),
            "total": rint(4 * log2(amount_ratio)),
        },
    }


def fit_surprisal_scores(
    binned: DataFrame, group_key: str, features: list[str]
) -> DataFrame:
    """Return a ``surprises`` map from bin to surprisal for each value of ``group_key``.

    Uses leave-one-out counts so that a single outlier cannot mask itself.
    """
    counts = binned.unpivot(group_key, features, "signal", "band").groupBy(
        group_key, "signal", "band"
    )
    counts = materialize(counts.count(), "band-counts")
    chain_prior = (
        counts.groupBy("signal", "band")
        .agg(F.sum("count").alias("all"))
        .withColumn(
            "usual", col("all") / F.sum("all").over(Window.partitionBy("signal"))
        )
    )
    smoothed = col("count") - 1 + CHAIN_PRIOR_WEIGHT * col("usual")
    surprisal = log2(
        F.max(smoothed).over(Window.partitionBy(group_key, "signal")) / smoothed
    )
    return (
        skew_aware_join(counts, chain_prior, ["signal", "band"], "inner")
        .withColumn("surprise", surprisal)
        .groupBy(group_key)
        .agg(
            map_from_entries(collect_list(struct("band", "surprise"))).alias(
                "surprises"
            )
        )
    )


def score_sales(facts: DataFrame) -> DataFrame:
    """Return each sale with its ``anomaly_score``, top contributing feature and review flag."""
    feature_groups = binned_features()
    bins = {
        name: expr
        for features in feature_groups.values()
        for name, expr in features.items()
    }
    # Offset each feature's bins into a disjoint range so that features can share one map.
    bin_ids = [
        (coalesce(expr.cast("int"), lit(-_BIN_LIMIT)) + 2 * _BIN_LIMIT * index).alias(
            name
        )
        for index, (name, expr) in enumerate(bins.items())
    ]
    scored = binned = materialize(facts.select(*_SALE_COLUMNS, *bin_ids), "bands")
    for group_key, features in feature_groups.items():
        surprisals = {name: col("surprises")[col(name)] for name in features}
        # Materialize so Spark knows the model's size and can broadcast a small one instead of
        # shuffling the sales.
        model = materialize(
            fit_surprisal_scores(binned, group_key, list(features)), "surprises"
        )
        scored = scored.join(model, group_key).withColumns(surprisals).drop("surprises")

    score = sum(map(col, bins))
    contributions = [
        struct(col(name).alias("bits"), lit(name).alias("name")) for name in bins
    ]
    return scored.select(
        *_SALE_COLUMNS,
        score.alias("anomaly_score"),
        when(score > 0, greatest(*contributions)["name"]).alias("main_signal"),
        (score >= REVIEW_THRESHOLD).alias("needs_review"),
    )


def sales_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every sale and refund for loss prevention; higher scores are more anomalous."""
    return score_sales(RawData(spark, data_dir).facts)
