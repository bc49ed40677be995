"""An interpretable quality classifier: a sparse rule ensemble over text statistics.

Implements RuleFit from Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Every
path in a set of shallow boosted trees becomes a rule, and lasso logistic regression selects a few
of them. These are compiled into one column expression, so scoring a corpus needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tillhouse.llm.columns import expand_struct
from tillhouse.llm.text_statistics import STATISTICS, compute_text_statistics
from tillhouse.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_docs,
    logistic,
    probability,
)

_LEARNING_RATE = 0.15
_ROWS_PER_TREE = 3000
_STATISTICS_PER_SPLIT = 5
_MIN_LEAF_SIZE = 2
_LASSO_ITERATIONS = 1500


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]
Statistics = dict[str, np.ndarray]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as an intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = [
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def compile(self, features: Column) -> Column:
        """Build an expression for the probability of good quality from a struct of statistics."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return probability(sum(terms, lit(self.intercept)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    num_trees: int = 40,
    max_depth: int = 3,
    l1_penalty: float = 1e-3,
    max_examples: int = MAX_EXAMPLES,
) -> RuleEnsemble:
    """Fit a rule ensemble from ``labels``, a table of ``doc_id`` and ``label`` (1 good, 0 bad).

    Text statistics are computed in Spark, so the texts are never collected to the driver. With no
    examples every text scores 0.5; with only one class, every text gets the same score.

    :param l1_penalty: the lasso regularisation strength. Higher values select fewer rules.
    :param max_examples: the maximum number of labelled rows to train on.
    """
    examples = sample_labelled_docs(docs, labels, max_examples)
    features_df = expand_struct(examples, compute_text_statistics(col("text"))).drop(
        "text"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = {name: table[name].to_numpy() for name in STATISTICS}
    y = (table["label"].to_numpy() > 0).astype(float)
    rules = (
        sorted(set(_generate_boosted_rules(features, y, num_trees, max_depth)))
        if len(y)
        else []
    )
    if not rules:
        return RuleEnsemble(float(np.log((y.sum() + 1) / ((1 - y).sum() + 1))), {})
    rule_matrix = np.column_stack([_evaluate_rule(rule, features) for rule in rules])
    intercept, *weights = _fit_lasso_logistic(rule_matrix, y, l1_penalty).tolist()
    return RuleEnsemble(
        intercept, {r: w for r, w in zip(rules, weights, strict=True) if w}
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add a ``score`` from 0 to 1, based only on each row's text. Empty texts are scored too."""
    score = model.compile(compute_text_statistics(col("text")))
    return expand_struct(docs, struct(score.alias("score")))


def _evaluate_rule(rule: Rule, features: Statistics | Column) -> np.ndarray | Column:
    def evaluate_condition(condition: Condition) -> np.ndarray | Column:
        value = features[condition.statistic]
        return (
            value > condition.threshold
            if condition.above
            else value <= condition.threshold
        )

    return reduce(and_, map(evaluate_condition, rule))


def _generate_boosted_rules(
    features: Statistics, y: np.ndarray, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    """Fit gradient-boosted trees and yield the path to each non-root node as a rule."""
    rng = np.random.default_rng(0)
    residuals = y - y.mean()
    for _ in range(num_trees):
        sample_mask = rng.random(len(y)) < min(0.7, _ROWS_PER_TREE / len(y))
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.ones(len(y), bool))]
        while nodes:
            path, node_mask = nodes.pop()
            rows = np.flatnonzero(node_mask & sample_mask)
            feature_names = rng.choice(
                STATISTICS, _STATISTICS_PER_SPLIT, replace=False
            ).tolist()
            candidates = {name: features[name][rows] for name in feature_names}
            split = (
                _find_best_split(candidates, residuals[rows])
                if len(path) < max_depth
                else []
            )
            for condition in split:
                rule = tuple(sorted([*path, condition]))
                nodes.append((rule, _evaluate_rule(rule, features)))
                yield rule
            if not split and len(rows):
                residuals[node_mask] -= _LEARNING_RATE * residuals[rows].mean()


def _find_best_split(features: Statistics, residuals: np.ndarray) -> list[Condition]:
    """Return both conditions of the split that most reduces squared error, or [] if none does."""
    if len(residuals) < 2 * _MIN_LEAF_SIZE:
        return []
    n_left = np.arange(1, len(residuals))
    n_right = len(residuals) - n_left
    best_split, best_gain = [], 1e-12
    for name, values in features.items():
        order = np.argsort(values)
        sorted_values = values[order]
        gains = np.cumsum(residuals[order] - residuals.mean())[:-1] ** 2 / (
            n_left * n_right
        )
        gains[
            (np.diff(sorted_values) == 0)
            | (np.minimum(n_left, n_right) < _MIN_LEAF_SIZE)
        ] = 0
        split_idx = gains.argmax()
        if gains[split_idx] > best_gain:
            threshold = float(sorted_values[split_idx : split_idx + 2].mean())
            best_split = [Condition(name, above, threshold) for above in (False, True)]
            best_gain = gains[split_idx]
    return best_split


def _fit_lasso_logistic(
    rule_matrix: np.ndarray, y: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Fit the intercept and rule weights by accelerated proximal gradient descent (FISTA)."""
    # Collapse examples that match the same rules into one weighted row.
    _, first_idx, group_ids = np.unique(
        np.packbits(rule_matrix, axis=1), True, True, axis=0
    )
    row_weights = np.bincount(group_ids) / len(y)
    pos_weights = np.bincount(group_ids, y) / len(y)
    means = rule_matrix.mean(axis=0)
    design = np.column_stack([np.ones(len(first_idx)), rule_matrix[first_idx] - means])
    step_size = 4 / np.linalg.eigvalsh(design.T * row_weights @ design)[-1]
    shrinkage = step_size * l1_penalty * (np.arange(design.shape[1]) > 0)
    weights = lookahead = np.zeros(design.shape[1])
    for i in range(_LASSO_ITERATIONS):
        updated = lookahead - step_size * (
            (row_weights * logistic(design @ lookahead) - pos_weights) @ design
        )
        thresholded = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        weights, lookahead = thresholded, thresholded + i / (i + 3) * (
            thresholded - weights
        )
    return np.concatenate([[weights[0] - means @ weights[1:]], weights[1:]])
