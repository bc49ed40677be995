"""Tests for the rule-ensemble document quality classifier."""

from __future__ import annotations

import zlib

import pytest

from tests.llm.texts import (
    collect_by_id,
    documents,
    labels,
    random_text,
    read_sample_table,
)
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.quality import Condition, RuleEnsemble, fit_quality, score_quality
from tillhouse.llm.reports import report_quality_scores


def test_classifies_held_out_documents_accurately(spark):
    rows_by_id = collect_by_id(report_quality_scores(spark, sample_data_dir("sf0.1")))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out = [
        row
        for row in read_sample_table("sf0.1", "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    is_correct = [
        rows_by_id[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.99


def test_learns_conjunction_with_few_rules(spark):
    def make_text(n: int) -> str:
        return random_text(n, 80 if n % 2 else 10).replace(
            " ", " | " if n % 3 == 0 else " ", 5
        )

    labels_by_id = {n: int(n % 2 == 1 and n % 3 != 0) for n in range(400)}
    docs_df = documents(spark, {n: make_text(n) for n in labels_by_id})
    model = fit_quality(docs_df, labels(spark, labels_by_id), max_examples=200)
    assert 0 < len(model.weights) < 30
    assert " and " in str(model)
    rows_by_id = collect_by_id(score_quality(docs_df, model))
    assert (
        sum(round(rows_by_id[n]["score"]) == label for n, label in labels_by_id.items())
        >= 396
    )


def test_compiled_rules_match_log_odds_on_edge_cases(spark):
    long_and_varied = Condition("word_count", True, 2), Condition(
        "echoed_word_share", False, 0.5
    )
    model = RuleEnsemble(-1.0, {long_and_varied: 1.0})
    edge_cases = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, "so So so"),
        (3, random_text(1, 200_000)),
    ]
    scores = to_sorted_rows(
        score_quality(documents(spark, edge_cases), model), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(
        [0.268941] * 4 + [0.5], abs=1e-6
    )


def test_too_few_labels_produce_constant_model(spark):
    docs_df = documents(spark, {1: "one", 2: None, 3: "three"})
    assert fit_quality(docs_df, labels(spark, {})) == RuleEnsemble(0.0, {})
    single_class_model = fit_quality(docs_df, labels(spark, {1: 1, 2: 1, 3: None}))
    assert single_class_model.intercept > 0 and not single_class_model.weights
    assert score_quality(documents(spark, {}), single_class_model).isEmpty()
