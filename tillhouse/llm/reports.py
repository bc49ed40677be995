"""Reports that run each operator over a full corpus directory with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    bitwise_not,
    coalesce,
    col,
    lit,
    lower,
    sha2,
    size,
    sort_array,
)

from tillhouse.llm import recipes
from tillhouse.llm.columns import ascii_lower, text_or_empty
from tillhouse.llm.corpus import CorpusReader
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.extraction import extract_main_text
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.mixing import plan_mixture
from tillhouse.llm.near_dedup import find_near_duplicates
from tillhouse.llm.quality import score_quality
from tillhouse.llm.substring_dedup import remove_repeats
from tillhouse.llm.toxicity import score_toxicity


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = CorpusReader(spark, data_dir).pages
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report base phrase match positions and all detected licences for each document."""
    starts = col("phrases")["word"]
    labels = col("phrases")["label"]
    return scan_licenses(CorpusReader(spark, data_dir).documents).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min(starts).alias("first_word"),
        array_max(starts).alias("last_word"),
        array_join(sort_array(array_distinct(labels)), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def report_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the documents from training."""
    corpus = CorpusReader(spark, data_dir)
    scored = score_quality(corpus.documents, recipes.train_quality_model(corpus))
    return _select_predictions(
        scored, recipes.is_quality_holdout(), recipes.QUALITY_THRESHOLD
    )


def report_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out one third of the labels from training."""
    corpus = CorpusReader(spark, data_dir)
    scored = score_toxicity(corpus.documents, recipes.train_toxicity_model(corpus))
    return _select_predictions(
        scored, recipes.is_toxicity_holdout(), recipes.TOXICITY_THRESHOLD
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the newest (highest id) as kept."""
    largest_id_first = bitwise_not("doc_id")
    docs = CorpusReader(spark, data_dir).documents
    duplicate_groups = find_exact_duplicates(
        docs, ascii_lower(text_or_empty()), largest_id_first
    )
    return duplicate_groups.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def report_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, at 75% similarity on five-word shingles."""
    return find_near_duplicates(CorpusReader(spark, data_dir).documents)


def report_duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for the removal of repeated 200-byte substrings."""
    return remove_repeats(CorpusReader(spark, data_dir).documents).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: overlapping words and matched items."""
    corpus = CorpusReader(spark, data_dir)
    return find_contamination(corpus.documents, corpus.benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def report_language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's language posteriors and sampling rate for the target mixture."""
    corpus = CorpusReader(spark, data_dir)
    plan = plan_mixture(
        corpus.documents, recipes.train_language_model(corpus), recipes.LANGUAGE_MIXTURE
    )
    share_cols = [
        coalesce(col("posteriors")[language], lit(0.0)).alias(f"share_{language}")
        for language in recipes.LANGUAGE_MIXTURE.weights
    ]
    return plan.select("doc_id", "n_tokens", *share_cols, "rate", "copies")


def _select_predictions(
    scored: DataFrame, is_holdout: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_holdout.alias("held_out"), "score", predicted.alias("predicted")
    )
