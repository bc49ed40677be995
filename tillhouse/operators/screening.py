"""Join a large table to a small key set, using a Bloom filter to avoid shuffling unmatched rows.

The keys are hashed into a blocked Bloom filter: a table with a bounded number of 64-bit words,
which is therefore safe to broadcast. It prefilters the large table during the scan, and an exact
join follows. At five keys per word, the false positive rate is about 1%. The rate rises with more
keys, until the cost is that of a plain join. The result does not depend on the filter size.

The build side is read twice, so it should be materialized or cached. Keys that are known to need no
more memory than a full filter are broadcast directly, which resolves every row in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    octet_length,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.joins import join_on

# Session config key for the maximum words per filter. Each uses about 80 bytes on every executor.
BLOOM_WORDS_CONF = "spark.tillhouse.screenWords"
_DEFAULT_BLOOM_WORDS = 1 << 20
_ENTRY_BYTES = 80
_BITS_PER_KEY = 4


def estimate_broadcast_bytes(keys: Sequence[str]) -> Column:
    """Return an aggregate that estimates the per-executor memory needed to broadcast the keys."""
    # Each hash table entry stores its columns twice: as the key and as the row.
    lengths = [2 * zeroifnull(octet_length(col(key).cast("string"))) for key in keys]
    return zeroifnull(F.sum(sum(lengths, _ENTRY_BYTES)))


def fits_bloom_budget(spark: SparkSession, key_bytes: int) -> bool:
    """Return whether a size from ``estimate_broadcast_bytes`` is at most that of a full filter."""
    return key_bytes <= _ENTRY_BYTES * _get_max_bloom_words(spark)


def apply_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose keys are in ``build_df``, plus false positives. Matching is null-safe."""
    return _probe_bloom_filter(df, build_df, keys, "left_semi")


def split_possible_matches(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into Bloom filter matches and non-matches. Rows sharing a key stay together."""
    return apply_bloom_filter(df, build_df, keys), _probe_bloom_filter(
        df, build_df, keys, "left_anti"
    )


def split_possible_duplicates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates and rows whose key is guaranteed to be unique.

    Only key hashes are shuffled. The candidates include hash collisions, so the caller must still
    compare their keys. ``df`` is read again for each output.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(key))
    duplicate_hashes_df = (
        hashed_df.groupBy("_key_hash").count().filter(col("count") > 1)
    )
    candidates_df, unique_df = split_possible_matches(
        hashed_df, duplicate_hashes_df, ["_key_hash"]
    )
    return candidates_df.drop("_key_hash"), unique_df.drop("_key_hash")


def bloom_filtered_join(
    df: DataFrame,
    build_df: DataFrame,
    keys: Sequence[str],
    how: str,
    match_nulls: bool = False,
    key_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``build_df``, prefiltering it with a Bloom filter.

    Supports ``inner``, ``left_semi``, ``left`` and ``left_anti``; the last two scan ``df`` twice.

    :param key_bytes: the ``estimate_broadcast_bytes`` result for a build side that consists mostly
        of its keys. If it fits the Bloom filter budget, a broadcast join is used instead, so
        ``df`` is scanned once and not shuffled.
    """
    if key_bytes is not None and fits_bloom_budget(df.sparkSession, key_bytes):
        cast_df = build_df.withColumns(
            {key: build_df[key].cast(df.schema[key].dataType) for key in keys}
        )
        return join_on(df, broadcast(cast_df), keys, how, match_nulls)
    joined_df = join_on(
        apply_bloom_filter(df, build_df, keys), build_df, keys, how, match_nulls
    )
    if how in ("inner", "left_semi"):
        return joined_df
    return _probe_bloom_filter(df, build_df, keys, "left_anti").unionByName(
        joined_df, allowMissingColumns=True
    )


def _get_max_bloom_words(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOOM_WORDS_CONF, None) or _DEFAULT_BLOOM_WORDS)


def _probe_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    cast_exprs = [
        f"CAST(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    ]
    hash_expr = f"xxhash64({', '.join(cast_exprs)})"
    num_words = _get_max_bloom_words(df.sparkSession)
    # A non-nullable word index lets Spark plan both sides of a split alike and reuse the work.
    word_index = expr(
        f"coalesce(pmod({hash_expr} >> {6 * _BITS_PER_KEY}, {num_words}), 0)"
    )
    bits = [
        f"shiftleft(1L, int(({hash_expr} >> {6 * n}) & 63))"
        for n in range(_BITS_PER_KEY)
    ]
    mask = expr(" | ".join(bits))
    bloom_df = build_df.groupBy(word_index.alias("_screen_slot")).agg(
        bit_or(mask).alias("_screen_bits")
    )
    might_contain = (word_index == bloom_df["_screen_slot"]) & (
        bloom_df["_screen_bits"].bitwiseAND(mask) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, how)
