"""Shared join and union helpers.

These helpers never force a broadcast of either input. Spark broadcasts a side that is below its
threshold; otherwise it shuffles and splits skewed partitions across multiple tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    desc,
    first,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tillhouse.operators.reuse import materialize
from tillhouse.session import (
    get_rows_per_task,
    get_shuffle_partitions,
    estimate_task_count,
)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
) -> DataFrame:
    """Join on columns of the same name, using null-safe equality if ``match_nulls`` is set."""
    if not match_nulls:
        return left.join(right, list(keys), how)
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def skew_aware_join(
    df: DataFrame,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to one that was just aggregated or deduplicated by key.

    Spark would reuse the aggregated side's partitioning, which prevents it from splitting skewed
    partitions. Rebalancing that side first restores skew handling and gives Spark its actual size.
    """
    return join_on(df, aggregated_df.hint("rebalance"), keys, how, match_nulls)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting on ``salt_by`` to spread hot keys across all tasks.

    Spark detects skew from compressed sizes before the join, so it misses highly compressible rows
    and narrow rows that are each joined to a large value. Each row of ``lookup_df`` is replicated
    only for the salts its key has in ``df``, so rare keys are not inflated. ``df`` is read twice.
    """
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(salt_by), lit(num_salts)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def cogroup_with_lookups(
    df: DataFrame, group_col: str, salt_by: str, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Repartition rows by ``group_col`` and attach matches from several lookups in one shuffle.

    ``lookups`` maps each join key to its lookup DataFrame. The array ``KEY_partners`` holds the
    non-key columns of the matching rows, or null if there are none. One join per lookup would
    shuffle ``df`` each time. Instead, each group's distinct keys are joined to the lookups and the
    results are sent to that group's partition. Large groups are split into buckets by ``salt_by``.

    ``group_col`` must have low cardinality, like a partition column. ``df`` should be materialized,
    since it is read for the group sizes, for the keys of all lookups, and in full.
    """
    spark = df.sparkSession
    sizes = df.groupBy(group_col).agg(F.count("*").alias("_rows"))
    sizes = sizes.withColumn("_pieces", ceil(col("_rows") / get_rows_per_task(spark)))
    sizes = sizes.withColumn("_last", F.sum("_pieces").over(Window.orderBy(group_col)))
    sizes = materialize(sizes, "group-sizes")
    row_count = sum(count for (count,) in sizes.select("_rows").collect())
    bucket = (
        (col("_last") - pmod(xxhash64(salt_by), "_pieces")).cast("int").alias("_piece")
    )
    bucketed_df = join_on(df, broadcast(sizes), [group_col], "left", match_nulls=True)
    bucketed_df = bucketed_df.select(*df.columns, bucket)

    def aggregate_lookup(key: str, lookup_df: DataFrame) -> DataFrame:
        matches = collect_list(struct(*lookup_df.drop(key).columns)).alias(
            f"{key}_partners"
        )
        return lookup_df.filter(col(key).isNotNull()).groupBy(key).agg(matches)

    # As in the aggregated lookups, each row holds one lookup's key and null for the other keys.
    key_groups = bucketed_df.groupingSets(
        [["_piece", key] for key in lookups], "_piece", *lookups
    )
    keys_df = key_groups.agg(lit(True).alias("_answers"))
    values_df = union_all(map(aggregate_lookup, lookups, lookups.values()))
    combined_df = union_all(
        [
            bucketed_df,
            join_on(keys_df, values_df, list(lookups), "inner", match_nulls=True),
        ]
    )
    # The buckets of a large group are at least half full, so each can have its own task.
    combined_df = combined_df.repartitionById(
        estimate_task_count(spark, 2 * row_count), "_piece"
    )
    for key in lookups:
        lookup_first = Window.partitionBy("_piece", key).orderBy(desc("_answers"))
        window = lookup_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        combined_df = combined_df.withColumn(
            f"{key}_partners", first(f"{key}_partners").over(window)
        )
    return combined_df.filter(col("_answers").isNull()).drop("_piece", "_answers")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
