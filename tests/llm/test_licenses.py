"""Tests that the license join's candidate filters never drop a block that matches a template."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from tests.llm.brute_force import alphanumeric_words
from tests.llm.texts import collect_by_id, documents, random_text, read_sample_table
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.license_notices import PHRASES
from tillhouse.llm.licenses import scan_licenses
from tillhouse.llm.reports import report_licenses


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_template_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)
    templates = [(f"t{n}", random_text(n, n, 5)) for n in range(12)]
    blocks = {
        n: [random_text(rng.random(), rng.randrange(1, 40), 6) for _ in range(n % 4)]
        for n in range(150)
    }
    docs = documents(spark, {n: ".\n".join(texts) for n, texts in blocks.items()})
    results = collect_by_id(scan_licenses(docs, templates, [], percent))
    for doc_id, texts in blocks.items():
        expected, start = [], 0
        for words in map(str.split, texts):
            for label, template in templates:
                bigrams = set(pairwise(template.split()))
                overlap = len(bigrams & set(pairwise(words)))
                if overlap and 100 * overlap >= percent * len(bigrams):
                    expected.append(
                        (label, start, start + len(words), overlap / len(bigrams))
                    )
            start += len(words)
        assert [
            tuple(notice.values()) for notice in results[doc_id]["notices"]
        ] == expected


def test_report_finds_all_license_phrases_in_sample(spark):
    results = collect_by_id(report_licenses(spark, sample_data_dir("sf0.01")))
    for doc in read_sample_table("sf0.01", "documents"):
        words, row = alphanumeric_words(doc["text"]), results[doc["doc_id"]]
        label_by_position = {
            start: label
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.encode().split()
        }
        assert (row["n_words"], row["n_base"]) == (len(words), len(label_by_position))
        assert row["first_word"] == min(label_by_position, default=None)
        assert row["last_word"] == max(label_by_position, default=None)
        assert row["base_labels"] == ",".join(sorted(set(label_by_position.values())))
        assert ("mit" in row["labels"]) == ("MIT License" in doc["text"])
        assert ("apache-2.0" in row["labels"]) == ("Apache License" in doc["text"])


def test_handles_line_wrapped_trailing_and_missing_notices(spark):
    edge_cases = [
        (1, "# Licensed under the Apache\n# License, Version 2.0"),
        (2, random_text(1, 200_000) + ".\nLicensed under CC BY-SA 4.0"),
        (3, "all rights"),
        (4, "reserved. The license is not MIT, under the law"),
        *[(5, None), (None, "")] * 2,
    ]
    result_df = scan_licenses(documents(spark, edge_cases, partitions=1))
    assert to_sorted_rows(result_df, "doc_id", "labels", "score") == [
        *[(None, [], 0.0)] * 2,
        (1, ["apache-2.0"], 1.0),
        (2, ["cc-by", "cc-by-sa"], 1.0),
        *[(doc_id, [], 0.0) for doc_id in (3, 4, 5, 5)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_rows(scan_licenses(documents(spark, {})), "labels") == []
