"""Score document toxicity from the abusive clauses weighted by :mod:`tillhouse.llm.abuse_grammar`.

Labelled examples extend the grammar's insult lexicon and calibrate the toxicity score. Scoring a
corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    log1p,
    pmod,
    signum,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.abuse_grammar import (
    CLAUSES_SCHEMA,
    ClauseMatcher,
    tokenize_lowercase,
)
from tillhouse.llm.columns import apply_text_udf, split_batches, expand_struct
from tillhouse.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_docs,
    logistic,
    probability,
)
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import materialize

MAX_INSULTS = 20_000

_WORD_USAGE_SCHEMA = "word string, side long, other long, fold long, uses long"
_NUM_FOLDS = 5
# Prior odds that a word is an insult, and the fraction of an insult's occurrences in toxic texts.
_INSULT_ODDS, _INSULT_PURITY = 1e-3, 0.97
_MIN_WEIGHT = 0.25


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult weights and logistic regression coefficients for toxicity scoring.

    :ivar coefficients: the intercept, then the coefficients for abuse density, total clause weight
        and maximum clause weight. With the defaults, a targeted insult or a threat is toxic, but a
        single offensive word is not.
    """

    insults: Mapping[str, float] = field(default_factory=dict)
    coefficients: Sequence[float] = (-5.0, 1.5, 1.0, 1.5)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_insults: int = MAX_INSULTS,
) -> ToxicityModel:
    """Fit a model on ``labels``, a table of ``doc_id`` and ``label`` (1 toxic, 0 harmless).

    The coefficients are fitted on out-of-fold features, so they account for the lexicon's errors
    on unseen text. Returns the default model unless both classes have examples.

    :param max_examples: maximum number of labelled rows to train on.
    :param max_insults: maximum size of the learned lexicon, which is sent to every task.
    """
    examples = sample_labelled_docs(docs, labels, max_examples).select(
        "text",
        (col("label") > 0).alias("toxic"),
        pmod(xxhash64("text"), lit(_NUM_FOLDS)).alias("fold"),
    )
    examples = materialize(examples, "examples")
    word_counts = materialize(_count_word_usage(examples), "uses")
    fold_counts = word_counts.select(inline(arrays_zip("toxic", "harmless")))
    n_toxic, n_harmless = fold_counts.groupBy().sum().first()
    if not n_toxic or not n_harmless:
        return ToxicityModel()
    insults, *fold_lexicons = _build_lexicons(
        word_counts, n_toxic / (n_toxic + n_harmless), max_insults
    )
    out_of_fold = union_all(
        expand_struct(examples.filter(col("fold") == fold), _match_clauses(lexicon))
        for fold, lexicon in enumerate(fold_lexicons)
    )
    table = out_of_fold.select(
        col("toxic").cast("double"), *_build_features()
    ).toArrow()
    targets, *features = (column.to_numpy() for column in table.columns)
    return ToxicityModel(insults, _calibrate(np.column_stack(features), targets))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Add ``n_words``, the matched ``clauses`` as weighted word ranges, and ``score`` from 0 to 1.

    Each row is scored independently from its text. An empty text gets the same score as a text
    with no matches.
    """
    matched = expand_struct(docs, _match_clauses(model.insults))
    terms = zip(model.coefficients, _build_features(), strict=True)
    return matched.withColumn(
        "score", probability(sum(weight * x for weight, x in terms))
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the documents that score below the threshold, preserving the input schema."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _match_clauses(insults: Mapping[str, float]) -> Column:
    return apply_text_udf(ClauseMatcher(insults).match, CLAUSES_SCHEMA, col("text"))


def _build_features() -> list[Column]:
    weights = col("clauses")["weight"]
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    per_hundred_words = 100 * total / (col("n_words") + 30)
    return [
        lit(1.0).alias("one"),
        sqrt(per_hundred_words).alias("density"),
        log1p(total).alias("total"),
        least(coalesce(array_max(weights), lit(0.0)), lit(4.0)).alias("worst"),
    ]


def _count_word_usage(examples: DataFrame) -> DataFrame:
    """Count each word's ``toxic`` and ``harmless`` occurrences, as arrays indexed by fold.

    The toxic count is the smaller of the distinct left and right neighbour counts. Otherwise every
    rare word in a heavily duplicated toxic text would be classified as an insult.
    """
    usage = examples.mapInArrow(_extract_word_usage, _WORD_USAGE_SCHEMA)
    is_harmless = col("side") == 0
    contexts = usage.groupBy(
        "word", "side", "other", when(is_harmless, col("fold"))
    ).agg(
        F.min("fold").alias("fold"),
        when(is_harmless, F.sum("uses")).otherwise(1).alias("uses"),
    )

    def sum_uses(side: int, fold: int) -> Column:
        condition = (col("side") == side) & (col("fold") == fold)
        return F.sum(when(condition, col("uses")).otherwise(0))

    return contexts.groupBy("word").agg(
        array(
            *[least(sum_uses(-1, n), sum_uses(1, n)) for n in range(_NUM_FOLDS)]
        ).alias("toxic"),
        array(*[sum_uses(0, n) for n in range(_NUM_FOLDS)]).alias("harmless"),
    )


def _extract_word_usage(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts by fold and context.

    Words in toxic texts are emitted for sides -1 and 1, with the neighbouring word's hash in
    ``other``. Words in harmless texts use side 0.
    """
    for batch in split_batches(batches):
        words = tokenize_lowercase(batch["text"])
        text_indices = words.owners()
        hashes = words.hashes().view(np.int64)
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        tokens = words.spellings().cast(pa.string())
        folds = batch["fold"].take(text_indices)
        for side, mask in ((-1, is_toxic), (0, ~is_toxic), (1, is_toxic)):
            neighbours = np.roll(hashes, side) * (
                np.roll(text_indices, side) == text_indices
            )
            keys = {
                "word": tokens,
                "side": np.full(len(words), side),
                "other": neighbours,
            }
            usage = pa.table(keys | {"fold": folds}).filter(mask)
            groups = usage.group_by(usage.column_names, use_threads=False)
            counts = groups.aggregate([([], "count_all")])
            yield from counts.rename_columns({"count_all": "uses"}).to_batches()


def _build_lexicons(
    word_counts: DataFrame, toxic_rate: float, max_insults: int
) -> list[dict[str, float]]:
    """Map words to insult probabilities, first using all folds, then holding out each fold."""
    purity = max(_INSULT_PURITY, toxic_rate)

    def compute_log_odds(folds: list[int]) -> Column:
        toxic, harmless = (
            [col(name)[n] for n in folds] for name in ("toxic", "harmless")
        )
        log_likelihood_ratio = sum(toxic) * log(purity / toxic_rate)
        log_likelihood_ratio += sum(harmless) * log((1 - purity) / (1 - toxic_rate))
        in_multiple_folds = sum(map(signum, toxic)) > 1
        return when(in_multiple_folds, log(_INSULT_ODDS) + log_likelihood_ratio)

    folds = range(_NUM_FOLDS)
    logits = [
        compute_log_odds([n for n in folds if n != held_out])
        for held_out in (None, *folds)
    ]
    candidates = word_counts.filter(probability(greatest(*logits)) >= _MIN_WEIGHT)
    top_words = candidates.orderBy(logits[0].desc(), "word").limit(max_insults)
    rows = top_words.select("word", array(*map(probability, logits))).collect()
    return [
        {word: weights[n] for word, weights in rows if (weights[n] or 0) >= _MIN_WEIGHT}
        for n in range(len(logits))
    ]


def _calibrate(features: np.ndarray, targets: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression, regularized towards the default coefficients.

    All coefficients except the intercept are kept non-negative, so abuse never lowers a score.
    """
    unique_rows, counts = np.unique(
        np.column_stack([features, targets]), axis=0, return_counts=True
    )
    features = unique_rows[:, :-1]
    targets = unique_rows[:, -1]
    defaults = np.array(ToxicityModel().coefficients)
    coefficients = defaults.copy()
    for _ in range(300):
        for n, values in enumerate(features.T):
            probs = logistic(features @ coefficients)
            gradient = (
                (counts * (probs - targets)) @ values + coefficients[n] - defaults[n]
            )
            curvature = (counts * probs * (1 - probs)) @ values**2 + 1
            updated = coefficients[n] - np.clip(gradient / curvature, -0.5, 0.5)
            coefficients[n] = max(updated, 0) if n else updated
    return tuple(coefficients.tolist())
