"""Tests that the fitted sampling rates give each domain its target token share."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.texts import (
    collect_by_id,
    documents,
    labels,
    random_text,
    read_sample_table,
)
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.mixing import (
    MixtureConfig,
    fit_domain_model,
    resample_corpus,
    plan_mixture,
)
from tillhouse.llm.recipes import LANGUAGE_MIXTURE
from tillhouse.llm.reports import report_language_mixture


def text_of(domain: str, seed: int, n_words: int) -> str:
    return random_text(seed, n_words, 50).replace("w", domain)


DOMAINS = {n: "news" if n % 10 else "code" for n in range(200)}
TEXTS = {n: text_of(domain, n, 20 + n % 50) for n, domain in DOMAINS.items()}
TEXTS |= {
    n: f"{text_of('news', n, 40)} {text_of('code', n, 40)}" for n in range(200, 220)
}


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, DOMAINS | {200: None, 201: "other"}, "string")
    return fit_domain_model(
        documents(spark, TEXTS), labels_df, ["news", "code", "unseen"]
    )


def expected_tokens(plan: dict, domain: str) -> float:
    return sum(
        r["rate"] * r["n_tokens"] * dict(r["posteriors"])[domain] for r in plan.values()
    )


def test_expected_tokens_match_targets_with_mixed_domain_documents(spark, model):
    mixture = MixtureConfig({"news": 3, "code": 2, "unseen": 9}, size=0.5)
    plan = collect_by_id(plan_mixture(documents(spark, TEXTS), model, mixture))
    total_tokens = sum(len(text.split()) for text in TEXTS.values())
    assert expected_tokens(plan, "news") == pytest.approx(0.3 * total_tokens, rel=1e-3)
    assert expected_tokens(plan, "code") == pytest.approx(0.2 * total_tokens, rel=1e-3)
    assert dict(plan[200]["posteriors"])["code"] == pytest.approx(0.5, abs=0.05)
    assert 0 < plan[1]["rate"] < plan[200]["rate"] < plan[0]["rate"]


def test_rates_stay_in_bounds_when_target_is_infeasible(spark, model):
    single_domain_texts = {n: TEXTS[n] for n in DOMAINS}
    plan = collect_by_id(
        plan_mixture(
            documents(spark, single_domain_texts),
            model,
            MixtureConfig({"code": 1}, max_rate=2),
        )
    )
    for doc_id, domain in DOMAINS.items():
        assert (
            0 <= plan[doc_id]["rate"] == pytest.approx(2 * (domain == "code"), abs=1e-3)
        )


def test_sampled_token_shares_by_true_language_match_targets(spark):
    plan = collect_by_id(report_language_mixture(spark, sample_data_dir("sf0.1")))
    sampled_tokens = Counter()
    for doc in read_sample_table("sf0.1", "documents"):
        sampled_tokens[doc["lang"]] += plan[doc["doc_id"]]["copies"] * len(
            doc["text"].split()
        )
    shares = {
        language: tokens / sampled_tokens.total()
        for language, tokens in sampled_tokens.items()
    }
    assert shares == pytest.approx(LANGUAGE_MIXTURE.weights, abs=0.02)


def test_resampling_handles_edge_case_rows_and_preserves_columns(spark, model):
    edge_cases = [
        (1, None),
        (2, " "),
        (3, "unknown"),
        (3, "unknown"),
        (None, random_text(1, 200_000)),
    ]
    docs = documents(spark, edge_cases)
    sampled_df = resample_corpus(docs, model, MixtureConfig({"unseen": 1}, size=2))
    assert sampled_df.columns == [*docs.columns, "copy"]
    expected_copies = [(None, 1), (None, 2), (3, 1), (3, 1), (3, 2), (3, 2)]
    assert to_sorted_rows(sampled_df, "doc_id", "copy", "copies") == [
        (*row, "own") for row in expected_copies
    ]


def test_handles_empty_inputs(spark, model):
    empty_df = documents(spark, {})
    mixture = MixtureConfig({"news": 1})
    assert resample_corpus(empty_df, model, mixture).isEmpty()
    untrained_model = fit_domain_model(empty_df, labels(spark, {}, "string"), ["news"])
    assert to_sorted_rows(
        plan_mixture(documents(spark, {1: "word"}), untrained_model, mixture), "rate"
    ) == [(1.0,)]


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixtureConfig({"news": -1})
