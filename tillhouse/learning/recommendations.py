"""Product recommendations using item-based collaborative filtering on purchase sequences.

Each customer's products are ordered by first purchase, and nearby products in that sequence are
linked. A candidate's score is the sum of its link weights from the customer's purchased products,
plus a small popularity prior. Cost is linear in the number of purchases: there is no all-pairs join
of a customer's products, and no customer is scored against the full catalog.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.analytics.customers import filter_purchases
from tillhouse.functions.dates import time_bucket
from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.latest import get_top_n_per_key
from tillhouse.operators.ranking import with_running_totals
from tillhouse.operators.reuse import materialize
from tillhouse.operators.sequences import TIME_SLOT, with_adjacent_rows
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.session import get_rows_per_task, estimate_task_count
from tillhouse.sources.raw import RawData

# To filter out noise, a link needs this minimum count and minimum share of its product's links.
MIN_LINK_COUNT = 2
MIN_LINK_SHARE = 0.02

_CUSTOMER_PRODUCT_KEYS = ["customer_id", "product_id"]
# Sum scores as decimals so they don't depend on row order.
_WEIGHT_TYPE = "decimal(19,18)"
_RANKS_PER_ROW = 1024
# A candidate generation task can handle this many times as many rows as a scoring task.
_GENERATED_TO_SCORED_RATIO = 8


def fit_item_weights(interactions: DataFrame) -> DataFrame:
    """Compute each ``related`` product's ``weight``: its co-occurrence share per ``product_id``."""
    order = ["first_bought", "shuffled", "product_id"]
    bucket = time_bucket("first_bought", TIME_SLOT)
    sequenced = interactions.withColumn("shuffled", xxhash64(*_CUSTOMER_PRODUCT_KEYS))
    sequenced = with_adjacent_rows(
        sequenced, ["customer_id"], order, bucket, ["product_id"]
    )
    # Pair the previous product with the current and next ones to cover distances one and two.
    previous = col("previous.product_id")
    later_columns = ["product_id", "following.product_id"]
    pairs = [
        struct(source.alias("product_id"), target.alias("related"))
        for name in later_columns
        for source, target in ((previous, col(name)), (col(name), previous))
    ]
    counts = (
        sequenced.select(inline(array(*pairs)))
        .dropna()
        .groupBy("product_id", "related")
    )
    counts = materialize(counts.count(), "links")
    totals = counts.groupBy("product_id").agg(F.sum("count").alias("total"))
    return (
        skew_aware_join(
            counts.filter(col("count") >= MIN_LINK_COUNT),
            totals,
            ["product_id"],
            "inner",
        )
        .withColumn("weight", (col("count") / col("total")).cast(_WEIGHT_TYPE))
        .filter(col("weight") >= MIN_LINK_SHARE)
        .select("product_id", "related", "weight")
    )


def recommend(purchases: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` products among those bought only by other customers."""
    interactions = purchases.groupBy(*_CUSTOMER_PRODUCT_KEYS).agg(
        F.min("transaction_date").alias("first_bought")
    )
    interactions = materialize(interactions, "owned")
    popularity = materialize(_compute_popularity(interactions), "popularity")

    links = fit_item_weights(interactions).join(
        popularity.select(col("product_id").alias("related"), "prior"), "related"
    )
    links = materialize(links, "weights")

    # Set partition counts explicitly: Spark sizes tasks by input, and candidates far outnumber it.
    spark = purchases.sparkSession
    estimated_rows = _estimate_candidate_rows(interactions, popularity, links, count)
    generation_tasks = estimate_task_count(
        spark, estimated_rows // _GENERATED_TO_SCORED_RATIO
    )
    candidates = [
        _get_related_candidates(interactions, popularity, links, generation_tasks),
        _get_popular_candidates(interactions, popularity, count, generation_tasks),
        interactions.select(*_CUSTOMER_PRODUCT_KEYS, lit(True).alias("is_owned")),
    ]
    score = (zeroifnull(F.sum("weight")) + F.max("prior")).cast("double")
    scored = (
        union_all(candidates)
        .repartition(
            estimate_task_count(spark, estimated_rows), *_CUSTOMER_PRODUCT_KEYS
        )
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(score.alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(col("is_owned").isNull())
    )
    rank_order = [desc("score"), "product_id"]
    recommendations = get_top_n_per_key(
        scored, ["customer_id"], rank_order, count, "pick_rank"
    )
    return recommendations.select("customer_id", "pick_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    period: Period = TRADING_DAYS,
    held_out_days: int = 14,
    count: int = 10,
) -> DataFrame:
    """Recommend unpurchased products to each customer, holding out the last days for evaluation."""
    raw = RawData(spark, data_dir)
    training = Period(period.first, period.last - timedelta(days=held_out_days))
    return recommend(
        raw.master.with_product(filter_purchases(raw.sales, training)), count
    )


def _compute_popularity(interactions: DataFrame) -> DataFrame:
    """Compute each product's ``buyers``, popularity ``rank`` and interaction share (``prior``)."""
    ranked = with_running_totals(
        interactions.groupBy("product_id").count(),
        keys=[],
        order=[desc("count"), "product_id"],
        amounts={"products": lit(1), "buyers": col("count")},
    )
    prior = (col("count") / col("total_buyers")).cast(_WEIGHT_TYPE).alias("prior")
    buyers = col("count").alias("buyers")
    rank = col("running_products").alias("rank")
    return ranked.select("product_id", buyers, rank, prior)


def _estimate_candidate_rows(
    interactions: DataFrame, popularity: DataFrame, links: DataFrame, count: int
) -> int:
    """Estimate the number of related, popular and purchased rows without generating them."""
    related_count = links.join(popularity, "product_id").agg(F.sum("buyers"))
    other_count = interactions.agg(
        2 * F.count("*") + count * approx_count_distinct("customer_id")
    )
    return sum(
        num_rows or 0 for (num_rows,) in related_count.union(other_count).collect()
    )


def _get_related_candidates(
    interactions: DataFrame,
    popularity: DataFrame,
    links: DataFrame,
    num_partitions: int,
) -> DataFrame:
    """Join each customer's products to their related products, salting hot keys to avoid skew."""
    # A product has at most 1 / MIN_LINK_SHARE links.
    required_salts = ceil(
        col("buyers") / (MIN_LINK_SHARE * get_rows_per_task(interactions.sparkSession))
    )
    hot_products = popularity.select(
        "product_id", required_salts.alias("pieces")
    ).filter("pieces > 1")
    join_keys = ["product_id", "piece"]
    num_salts = coalesce("pieces", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = skew_aware_join(df, hot_products, ["product_id"]).withColumn(
            "piece", salt
        )
        return salted.drop("pieces").repartition(num_partitions, *join_keys)

    salted_interactions = salt_and_repartition(
        interactions, pmod(xxhash64("customer_id"), num_salts)
    )
    replicated_links = salt_and_repartition(
        links, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_interactions.join(replicated_links, join_keys).select(
        "customer_id", col("related").alias("product_id"), "weight", "prior"
    )


def _get_popular_candidates(
    interactions: DataFrame, popularity: DataFrame, count: int, num_partitions: int
) -> DataFrame:
    """Return every product that could be recommended to each customer on popularity alone.

    If a customer has bought n products, the top n + ``count`` include at least ``count`` new ones.
    """
    max_rank = col("count") + count
    first_rank = col("first")
    last_rank = least(first_rank + _RANKS_PER_ROW - 1, max_rank)
    ranks = (
        interactions.groupBy("customer_id")
        .count()
        .withColumn("first", explode(sequence(lit(1), max_rank, lit(_RANKS_PER_ROW))))
        .repartition(num_partitions, "customer_id", "first")
        .select(
            "customer_id",
            "first",
            explode(sequence(first_rank, last_rank)).alias("rank"),
        )
    )
    # Every customer joins to the top ranks, so broadcast them to avoid a skewed shuffle.
    top_products = broadcast(popularity.filter(col("rank") <= _RANKS_PER_ROW))
    head_candidates = ranks.filter(first_rank == 1).join(top_products, "rank")
    tail_candidates = ranks.filter(first_rank > 1).join(popularity, "rank")
    return union_all([head_candidates, tail_candidates]).select(
        *_CUSTOMER_PRODUCT_KEYS, "prior"
    )
