"""Exact frequent itemset mining that extends known frequent itemsets one item at a time.

Three optimizations prevent large baskets from causing quadratic work in a single task:

* An itemset is extended only with items that are frequent together with its prefix.
* An itemset with support ``n`` occurs in at least one basket besides its ``n - 1`` largest. So the
  largest baskets only need to generate candidates from items that ``n - 1`` even larger baskets
  also contain. They still count towards support, through a bitmask per item.
* The remaining items of a large basket are split into blocks that are joined in separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.reuse import materialize

BLOCK_SIZE = 128
_MASK_BITS = 62


def frequent_sets(
    basket_items: DataFrame,
    min_baskets: int,
    max_size: int,
    block_size: int = BLOCK_SIZE,
) -> list[DataFrame]:
    """Return the itemsets in at least ``min_baskets`` baskets, per size from 1 to ``max_size``.

    ``basket_items`` must contain distinct ``basket`` and ``item`` pairs and is read several times.
    Each output row has the ``items`` in ascending order and their ``basket_count``.
    """
    indexed = skew_aware_join(
        basket_items, _index_largest_baskets(basket_items, block_size), ["basket"]
    )
    singletons = indexed.groupBy("item").agg(
        count("*").alias("basket_count"), zeroifnull(bit_or("bit")).alias("mask")
    )
    singletons = materialize(
        singletons.filter(col("basket_count") >= min_baskets), "items"
    )

    larger_basket_count = bit_count(col("mask").bitwiseAND(col("bit") - 1))
    occurrences = (
        skew_aware_join(indexed, singletons, ["item"], "inner")
        .filter(col("bit").isNull() | (larger_basket_count >= min_baskets - 1))
        .select(
            "basket",
            F.slice(array("item"), 1, 0).alias("prefix"),
            "item",
            "mask",
            col("bit").isNull().alias("ordinary"),
        )
    )

    itemsets = [singletons.select(array("item").alias("items"), "basket_count")]
    for size in range(2, max_size + 1):
        candidates = _extend(occurrences, block_size)
        support = count_if("ordinary") + bit_count(F.max("mask"))
        support_counts = candidates.groupBy("prefix", "item").agg(
            support.alias("basket_count")
        )
        frequent = materialize(
            support_counts.filter(col("basket_count") >= min_baskets), "sets"
        )
        items = array_append("prefix", col("item")).alias("items")
        itemsets.append(frequent.select(items, "basket_count"))
        if size < max_size:
            frequent_occurrences = candidates.join(
                frequent, ["prefix", "item"], "left_semi"
            )
            occurrences = materialize(frequent_occurrences, "survivors")
    return itemsets


def _index_largest_baskets(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Assign a unique ``bit`` to each of the largest baskets, with the lowest for the largest."""
    sizes = basket_items.groupBy("basket").count().filter(col("count") > block_size)
    largest = sizes.orderBy(desc("count"), "basket").limit(_MASK_BITS)
    sorted_baskets = sort_array(collect_list(struct("count", "basket")), asc=False)
    ranked = largest.agg(sorted_baskets.alias("baskets")).select(
        posexplode("baskets.basket")
    )
    bits = ranked.select(col("col").alias("basket"), expr("shiftleft(1L, pos) AS bit"))
    return materialize(bits, "largest-baskets")


def _extend(occurrences: DataFrame, block_size: int) -> DataFrame:
    """Generate candidates by self-joining a basket's itemsets that differ only in the last item."""
    join_keys = ["basket", "prefix"]
    sizes = occurrences.groupBy(*join_keys).count().filter(col("count") > 1)
    block_counts = sizes.select(
        *join_keys, ceil(col("count") / block_size).alias("blocks")
    )
    joined = materialize(
        skew_aware_join(occurrences, block_counts, join_keys, "inner"), "occurrences"
    )
    left = joined.withColumn("block", pmod(xxhash64("item"), "blocks"))
    right = joined.select(
        *join_keys,
        col("item").alias("next_item"),
        col("mask").alias("next_mask"),
        explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
    )
    # Use a sort-merge join: a broadcast would leave a basket's blocks in the task that read them.
    return (
        left.join(right.hint("merge"), [*join_keys, "block"])
        .filter(col("item") < col("next_item"))
        .select(
            "basket",
            array_append("prefix", col("item")).alias("prefix"),
            col("next_item").alias("item"),
            col("mask").bitwiseAND(col("next_mask")).alias("mask"),
            "ordinary",
        )
    )
