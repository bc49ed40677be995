"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Only ids and hashes are shuffled for the full dataset; texts are shuffled only if their hash is
shared. A group of n texts is salted into about sqrt(n) buckets and deduplicated within each, then
one representative per distinct text in each bucket is compared across buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    floor,
    lit,
    pmod,
    row_number,
    sha2,
    sqrt,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import text_or_empty
from tillhouse.operators.joins import join_on, skew_aware_join
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import apply_bloom_filter, bloom_filtered_join

HASH_BYTES = 16

_VERSION_KEYS = ["doc_id", "digest"]


def find_exact_duplicates(
    docs: DataFrame,
    content: Column | None = None,
    stable_id: Column | None = None,
    hash_bytes: int = HASH_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest`` per row.

    Among rows with identical content, the one with the smallest stable id is kept, with ties broken
    by the smallest ``doc_id``. Null and empty texts are treated as equal. Repeated rows are counted
    and returned once per occurrence. A row with a null id forms its own group and is kept.

    :param content: the expression to compare. Defaults to the unmodified text.
    :param stable_id: the sort key that determines which row is kept. Defaults to ``doc_id``.
    :param hash_bytes: the digest prefix length used for grouping. Does not affect the result.
    """
    digests, duplicates = _compare_documents(docs, content, stable_id, hash_bytes)
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(duplicates, _VERSION_KEYS, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, content: Column | None = None, stable_id: Column | None = None
) -> DataFrame:
    """Return the documents kept by :func:`find_exact_duplicates`, with all columns.

    Repeated rows are returned once. Rows that share an id count as one document, which is retained
    if any of them is kept.
    """
    _, duplicates = _compare_documents(docs, content, stable_id, HASH_BYTES)
    unique_docs = bloom_filtered_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    canonical_ids = duplicates.filter(col("doc_id") == col("keep_id")).select("doc_id")
    canonical_docs = bloom_filtered_join(
        docs, canonical_ids, ["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id"])
    return unique_docs.unionByName(canonical_docs)


def _compare_documents(
    docs: DataFrame, content: Column | None, stable_id: Column | None, hash_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return all row digests and the deduplication result for each version with a shared hash."""
    content = text_or_empty() if content is None else coalesce(content, lit(""))
    content = content.cast("binary").alias("content")
    sort_key = col("doc_id") if stable_id is None else stable_id
    rank = struct(sort_key.alias("stable_id"), "doc_id").alias("rank")
    digest = unhex(sha2("content", 256)).alias("digest")

    digests = materialize(
        docs.select("doc_id", content).select("doc_id", digest), "digests"
    )
    hashed = digests.dropna().withColumn("hash", substring("digest", 1, hash_bytes))
    shared_hashes = hashed.groupBy("hash").count().filter(col("count") > 1)
    bucket_counts = shared_hashes.select("hash", floor(sqrt("count")).alias("cells"))
    candidates = materialize(
        skew_aware_join(hashed, bucket_counts, ["hash"], "inner"), "suspects"
    )

    texts = apply_bloom_filter(docs, candidates, ["doc_id"]).select(
        "doc_id", rank, content
    )
    # Use a null-safe join, or Spark pushes a digest null check into the scan and hashes every text.
    candidate_docs = join_on(
        texts.select("*", digest),
        candidates.distinct(),
        _VERSION_KEYS,
        "inner",
        match_nulls=True,
    )
    return digests, materialize(
        _merge_across_buckets(_deduplicate_within_buckets(candidate_docs)), "copies"
    )


def _deduplicate_within_buckets(candidate_docs: DataFrame) -> DataFrame:
    """Pick a representative (``head``) for each distinct text in each bucket.

    Content is retained only for representatives of groups split into multiple buckets.
    """
    bucket = pmod(xxhash64("doc_id"), col("cells"))
    content_window = Window.partitionBy("hash", "cell", "content").orderBy("rank")
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = candidate_docs.withColumn("cell", bucket).withColumns(
        {
            "head": first("rank").over(unbounded_window),
            "size": count("*").over(unbounded_window),
            "is_head": row_number().over(content_window) == 1,
        }
    )
    representative_content = when(col("is_head") & (col("cells") > 1), col("content"))
    projected = ranked.select(
        *_VERSION_KEYS, "hash", "head", "size", representative_content.alias("content")
    )
    return materialize(projected, "cells")


def _merge_across_buckets(bucket_results: DataFrame) -> DataFrame:
    content_window = Window.partitionBy("hash", "content")
    representatives = bucket_results.filter(col("content").isNotNull()).select(
        "digest",
        "head",
        F.min("head").over(content_window).alias("best_head"),
        F.sum("size").over(content_window).alias("total_size"),
    )
    joined = bucket_results.drop("content").join(
        representatives, ["digest", "head"], "left"
    )
    return joined.groupBy(*_VERSION_KEYS).agg(
        F.min(coalesce("best_head", "head")["doc_id"]).alias("keep_id"),
        F.max(coalesce("total_size", "size")).alias("group_size"),
    )
