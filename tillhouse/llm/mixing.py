"""Resample a corpus to target domain proportions, using soft domain assignments.

A naive Bayes classifier gives each document a posterior over the domains. Projected gradient
descent then fits per-document sampling rates that minimise the squared error between each domain's
expected and target token counts. Everything runs as Spark expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    lower,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.columns import text_or_empty
from tillhouse.llm.training import MAX_EXAMPLES, sample_labelled_docs
from tillhouse.operators.joins import join_on
from tillhouse.operators.reuse import materialize

log = logging.getLogger(__name__)

# Size of the hashed feature space, which bounds the size of the broadcast model.
NUM_FEATURES = 1 << 17

# Interpolate word frequencies with the cross-domain mean, so unseen words have nonzero likelihood.
_SMOOTHING = 0.05
# Temper each text to at most this many independent words, so mixed texts keep soft posteriors.
_EFFECTIVE_WORDS = 4
_MAX_STEPS = 100
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class DomainModel:
    """The trained domains and each hashed word's per-domain log-likelihood ratio (``evidence``)."""

    domains: Sequence[str]
    words: DataFrame


@dataclass(frozen=True)
class MixtureConfig:
    """Target composition and size of the resampled corpus.

    :ivar weights: the relative share of tokens for each domain. Unlisted domains have weight 0.
    :ivar size: the target token count, as a multiple of the corpus token count.
    :ivar max_rate: the maximum number of copies of any document.
    """

    weights: Mapping[str, float]
    size: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.size, self.max_rate, *self.weights.values()) < 0:
            raise ValueError(
                "The weights, size and greatest rate of a mixture cannot be negative."
            )


def fit_domain_model(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
) -> DomainModel:
    """Fit a naive Bayes domain classifier from ``labels``, a table of ``doc_id`` and ``label``.

    Labels outside ``domains`` are ignored, and domains with no labelled tokens are omitted.

    :param max_examples: the maximum number of labelled rows to train on.
    """
    examples = sample_labelled_docs(
        docs, labels.filter(col("label").isin(*domains)), max_examples
    )
    counts = array(*[count_if(col("label") == domain) for domain in domains])
    word_counts = (
        _hash_token_features(examples, "label")
        .dropna()
        .groupBy("feature")
        .agg(counts.alias("uses"))
    )
    word_counts = materialize(word_counts, "words")
    totals = _collect_sums(word_counts, [col("uses")[i] for i in range(len(domains))])
    freqs = {
        domains[i]: col("uses")[i] / total for i, total in enumerate(totals) if total
    }
    mean_freq = sum(freqs.values()) / max(len(freqs), 1)
    log_ratios = [
        F.log((1 - _SMOOTHING) * freq / mean_freq + _SMOOTHING)
        for freq in freqs.values()
    ]
    evidence_cols = [
        column.alias(f"evidence_{i}") for i, column in enumerate(log_ratios)
    ]
    return DomainModel(list(freqs), word_counts.select("feature", *evidence_cols))


def predict_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``n_tokens`` and ``posteriors`` (in ``model.domains`` order) for each ``doc_id``.

    Text is tokenized on whitespace. A text with no known tokens gets a uniform posterior. Rows
    with the same id, including a null id, are aggregated into one document.
    """
    evidence_cols = [f"evidence_{i}" for i in range(len(model.domains))]
    token_scores = _hash_token_features(docs, "doc_id").join(
        broadcast(model.words), "feature", "left"
    )
    doc_scores = token_scores.groupBy("doc_id").agg(
        count("feature").alias("n_tokens"),
        *[F.sum(name).alias(name) for name in evidence_cols],
    )
    tempering = _EFFECTIVE_WORDS / greatest("n_tokens", lit(_EFFECTIVE_WORDS))
    likelihoods = [exp(tempering * coalesce(name, lit(0.0))) for name in evidence_cols]
    posteriors = array(*[x / sum(likelihoods) for x in likelihoods]).cast(
        "array<double>"
    )
    return doc_scores.select("doc_id", "n_tokens", posteriors.alias("posteriors"))


def plan_mixture(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Return ``n_tokens``, ``posteriors`` by domain, ``rate`` and ``copies`` for each ``doc_id``.

    ``copies`` is the sampling rate, stochastically rounded using a hash of the id so that its
    expected value equals the rate. Documents with no tokens get rate 0. Weights are renormalised
    over the domains in the model; if all of those are zero, rates are uniform. Targets that are
    infeasible under ``max_rate`` are approximated as closely as possible.
    """
    posteriors = materialize(predict_domain_posteriors(docs, model), "posteriors")
    weights = [config.weights.get(domain, 0.0) for domain in model.domains]
    rate = _sampling_rate(
        _run_gradient_descent(posteriors, weights, config) if any(weights) else [],
        config,
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64("doc_id", lit(config.seed)), 11) / 2.0**53
    )
    domain_names = lit(list(model.domains)).cast("array<string>")
    plan = posteriors.withColumn("rate", rate).withColumn(
        "copies", floor(col("rate") + uniform_draw)
    )
    return plan.withColumn("posteriors", map_from_arrays(domain_names, "posteriors"))


def resample_corpus(
    docs: DataFrame, model: DomainModel, config: MixtureConfig
) -> DataFrame:
    """Replicate or drop rows according to :func:`plan_mixture`, adding a 1-based ``copy`` index."""
    copy_counts = (
        plan_mixture(docs, model, config)
        .filter(col("copies") > 0)
        .select("doc_id", "copies")
    )
    packed = docs.select("doc_id", struct("*").alias("row"))
    replicated = join_on(
        packed, copy_counts, ["doc_id"], "inner", match_nulls=True
    ).withColumn("copy", explode(sequence(lit(1), col("copies").cast("int"))))
    return replicated.select(
        col("row").withField("copy", col("copy")).alias("row")
    ).select("row.*")


def _hash_token_features(docs: DataFrame, key_col: str) -> DataFrame:
    """Explode text into hashed tokens. Leading and trailing whitespace yields null features."""
    words = docs.select(
        key_col, explode(split(lower(text_or_empty()), r"\s+")).alias("word")
    )
    feature = when(col("word") != "", F.hash("word").bitwiseAND(NUM_FEATURES - 1))
    return words.select(key_col, feature.alias("feature"))


def _run_gradient_descent(
    posteriors: DataFrame, weights: Sequence[float], config: MixtureConfig
) -> list[list[float]]:
    """Return the descent steps, each a list of per-domain residuals divided by available tokens.

    Each domain's squared error is divided by its available tokens, and each document's update by
    its token count. This bounds the curvature by 1, so a step size of 1 converges. Each iteration
    runs one aggregation.
    """
    domain_tokens = [
        col("n_tokens") * col("posteriors")[i] for i in range(len(weights))
    ]
    available = _collect_sums(posteriors, domain_tokens)
    target_total = config.size * sum(available)
    targets = [target_total * weight / sum(weights) for weight in weights]
    steps: list[list[float]] = []
    previous = targets
    while target_total and len(steps) < _MAX_STEPS:
        with_rates = posteriors.withColumn("rate", _sampling_rate(steps, config))
        current = _collect_sums(
            with_rates, [col("rate") * tokens for tokens in domain_tokens]
        )
        log.info(
            "Tokens by domain after %d steps: %s of %s.", len(steps), current, targets
        )
        if (
            min(
                _max_abs_difference(current, targets),
                _max_abs_difference(current, previous),
            )
            <= _TOLERANCE * target_total
        ):
            break
        steps.append(
            [(t - c) / a for t, c, a in zip(targets, current, available, strict=True)]
        )
        previous = current
    return steps


def _sampling_rate(steps: list[list[float]], config: MixtureConfig) -> Column:
    """Compute a document's sampling rate by replaying ``steps``, so no iteration writes a table."""

    def apply_step(rate: Column, residuals: Column) -> Column:
        updated = rate + sum(
            col("posteriors")[i] * residuals[i] for i in range(len(steps[0]))
        )
        return least(greatest(updated, lit(0.0)), lit(float(config.max_rate)))

    initial_rate = lit(float(min(config.size, config.max_rate)))
    rate = aggregate(lit(steps), initial_rate, apply_step) if steps else initial_rate
    return when(col("n_tokens") > 0, rate).otherwise(0.0)


def _collect_sums(df: DataFrame, columns: Sequence[Column]) -> list[float]:
    return [total or 0.0 for total in df.agg(*map(F.sum, columns)).first()]


def _max_abs_difference(left: Sequence[float], right: Sequence[float]) -> float:
    return max(abs(a - b) for a, b in zip(left, right, strict=True))
