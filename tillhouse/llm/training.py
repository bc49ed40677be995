"""Training data sampling and logistic functions shared by the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, exp, xxhash64

# Default limit on the number of labelled rows used to train a classifier.
MAX_EXAMPLES = 20_000


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` documents.

    Ids are sampled from ``labels`` by hash, so the sample is deterministic, and the size limit
    makes it safe to broadcast. Null ids and labels are dropped. Rows are deduplicated by id,
    keeping the maximum label and text.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled = valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return examples.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in ("text", "label")]
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert an array of log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def probability(margin: Column) -> Column:
    """Convert a column of log odds to probabilities."""
    return 1 / (1 + exp(-margin))
