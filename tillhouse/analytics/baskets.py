"""Market basket analysis: product pairs with confidence and lift, and frequent itemsets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, size, struct

from tillhouse.functions.measures import safe_divide
from tillhouse.operators.itemsets import frequent_sets
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import materialize
from tillhouse.sources.raw import RawData


def build_baskets(facts_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the total number of baskets.

    A basket is the set of purchases with the same customer, store and timestamp.
    """
    basket_keys = ["customer_id", "store_id", "transaction_date"]
    line_items_df = facts_df.filter(col("quantity") > 0).dropna(subset=basket_keys)
    basket_items_df = line_items_df.select(
        struct(*basket_keys).alias("basket"), col("product_id").alias("item")
    )
    basket_items_df = materialize(basket_items_df.distinct(), "baskets")
    return basket_items_df, basket_items_df.select("basket").distinct().count()


def find_frequent_pairs(facts_df: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs found in at least ``min_baskets`` baskets, with confidence and lift."""
    basket_items_df, total_baskets = build_baskets(facts_df)
    singletons_df, pairs_df = frequent_sets(basket_items_df, min_baskets, max_size=2)
    pairs_df = pairs_df.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "basket_count AS pair_baskets"
    )
    joined_df = pairs_df
    for side in ("a", "b"):
        item_counts_df = singletons_df.selectExpr(
            f"items[0] AS product_{side}", f"basket_count AS baskets_{side}"
        )
        joined_df = joined_df.join(item_counts_df, f"product_{side}")
    confidence = safe_divide("pair_baskets", "baskets_a")
    return joined_df.select(
        *pairs_df.columns,
        "baskets_a",
        "baskets_b",
        confidence.alias("confidence"),
        safe_divide(confidence * total_baskets, "baskets_b").alias("lift"),
    )


def find_frequent_itemsets(
    facts_df: DataFrame, min_baskets: int, min_support: Fraction, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` that meet ``min_baskets`` and ``min_support``."""
    basket_items_df, total_baskets = build_baskets(facts_df)
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))
    return union_all(frequent_sets(basket_items_df, min_count, max_size)[1:]).select(
        array_join("items", ",").alias("product_ids"),
        size("items").alias("set_size"),
        "basket_count",
        safe_divide("basket_count", lit(total_baskets)).alias("support"),
    )


def basket_product_pairs(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Report co-purchased product pairs with confidence and lift, to guide product placement."""
    return find_frequent_pairs(RawData(spark, data_dir).facts, min_baskets)


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    min_baskets: int = 5,
    min_support: Fraction = Fraction(1, 100_000),
    max_size: int = 4,
) -> DataFrame:
    """Report sets of products frequently bought together, as candidates for bundles."""
    return find_frequent_itemsets(
        RawData(spark, data_dir).facts, min_baskets, min_support, max_size
    )
