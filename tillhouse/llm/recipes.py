"""Production settings and models shared by the reports and the pipeline."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.llm.corpus import CorpusReader
from tillhouse.llm.mixing import DomainModel, MixtureConfig, fit_domain_model
from tillhouse.llm.quality import RuleEnsemble, fit_quality
from tillhouse.llm.toxicity import ToxicityModel, fit_toxicity
from tillhouse.llm.training import in_fold

# Minimum scores for classifying a document as toxic or as good quality.
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# Target share of training tokens for each language.
LANGUAGE_MIXTURE = MixtureConfig({"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2})


def is_toxicity_holdout() -> Column:
    """Return a predicate for the toxicity model's holdout set (one third of the documents)."""
    return in_fold(3, 1)


def is_quality_holdout() -> Column:
    """Return a predicate for the quality model's holdout set (one fifth of the documents)."""
    return in_fold(5, 0)


def train_toxicity_model(corpus: CorpusReader) -> ToxicityModel:
    """Fit the toxicity lexicon and calibration on the corpus labels, excluding the holdout set."""
    return fit_toxicity(
        corpus.documents, corpus.labels("toxic").filter(~is_toxicity_holdout())
    )


def train_quality_model(corpus: CorpusReader) -> RuleEnsemble:
    """Fit the quality rule ensemble on the corpus labels, excluding the holdout set."""
    return fit_quality(
        corpus.documents, corpus.labels("quality").filter(~is_quality_holdout())
    )


def train_language_model(corpus: CorpusReader) -> DomainModel:
    """Fit a classifier for the mixture's languages, using the ``lang`` column as labels."""
    docs = corpus.documents
    labels = docs.select("doc_id", col("lang").alias("label"))
    return fit_domain_model(docs, labels, list(LANGUAGE_MIXTURE.weights))
