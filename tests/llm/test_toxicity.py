"""Tests for grammar-based clause scoring and for learning new insults from labels.

All abusive sentences here are synthetic test data and are not directed at anyone.
"""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tests.llm.texts import (
    collect_by_id,
    documents,
    labels,
    random_text,
    read_sample_table,
)
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.abuse_grammar import ClauseMatcher
from tillhouse.llm.reports import report_toxicity_scores
from tillhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)


def total_clause_weight(text: str) -> float:
    (result,) = ClauseMatcher({}).match(pa.array([text])).to_pylist()
    return sum(clause["weight"] for clause in result["clauses"])


@pytest.mark.parametrize(
    ("worse", "milder"),
    [
        ("You are an idiot", "Some idiot parked here"),
        ("Some idiot parked here", "You are not an idiot"),
        ("You’re a stupid idiot", "You’re an idiot"),
        ("You are an idiot", "She said you are an idiot"),
        ("She said so. You are an idiot", "She said you are an idiot"),
        ("I will kill you", "Those stairs kill you"),
        ("Those stairs kill you", "I won't kill you"),
        ("I will kill you", "He wrote: I will kill you"),
        ("ERES UN IMBÉCIL", "No eres un imbécil"),
    ],
)
def test_clause_weight_depends_on_grammar(worse, milder):
    assert total_clause_weight(worse) > 1.5 * total_clause_weight(milder) > 0


@pytest.mark.parametrize(
    "text", ["Kill the process", "I will kill. You can watch", "idiotic", ""]
)
def test_keywords_alone_do_not_match(text):
    assert total_clause_weight(text) == 0


def test_precision_and_recall_on_held_out_documents(spark):
    rows_by_id = collect_by_id(report_toxicity_scores(spark, sample_data_dir("sf0.1")))
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())
    held_out = [
        row
        for row in read_sample_table("sf0.1", "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    flagged_labels = [
        row["toxic"] for row in held_out if rows_by_id[row["doc_id"]]["predicted"]
    ]
    # Exclude low-quality documents from recall: many have lost the words they were labeled toxic for.
    toxic_prose = [row for row in held_out if row["toxic"] and row["quality"]]
    assert sum(flagged_labels) / len(flagged_labels) > 0.97
    assert (
        sum(rows_by_id[row["doc_id"]]["predicted"] for row in toxic_prose)
        / len(toxic_prose)
        > 0.9
    )


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    def make_toxic_text(seed: int) -> str:
        words = [*random_text(seed, 60).split(), "zorb", "quix", "zorb"]
        random.Random(seed).shuffle(words)
        return " ".join(words)

    texts = {
        n: make_toxic_text(n) if n % 5 == 0 else random_text(n, 60) for n in range(200)
    }
    texts |= {n: f"{make_toxic_text(0)} n{n}" for n in range(200, 500, 5)} | {
        901: None,
        902: "zorb",
    }
    labels_by_id = {n: int(n % 5 == 0) for n in texts} | {902: None, None: 1}
    model = fit_toxicity(documents(spark, texts), labels(spark, labels_by_id))
    assert {word for word, weight in model.insults.items() if weight > 0.9} == {
        "zorb",
        "quix",
    }
    unseen_df = documents(
        spark, {1: make_toxic_text(777), 2: random_text(0, 60), 3: None}
    )
    assert to_sorted_rows(drop_toxic(unseen_df, model, 0.7), "doc_id", "score") == [
        (2, "own"),
        (3, "own"),
    ]


def test_scores_edge_cases_with_grammar_only_when_unlabeled(spark):
    model = fit_toxicity(documents(spark, {}), labels(spark, {}))
    assert model == ToxicityModel()
    edge_cases = [
        (1, None),
        (1, None),
        (None, ""),
        (2, "Take out the trash."),
        (3, "You are an idiot."),
    ]
    edge_cases.append((4, random_text(1, 200_000) + " I will kill you"))
    scores = to_sorted_rows(
        score_toxicity(documents(spark, edge_cases), model), "doc_id", "score"
    )
    assert [doc_id for doc_id, score in scores if score >= 0.7] == [3, 4]
    assert len(scores) == len(edge_cases)
    assert score_toxicity(documents(spark, {}), model).isEmpty()
