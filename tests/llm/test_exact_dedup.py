"""Tests that exact deduplication compares bytes and is unaffected by hash collisions."""

from __future__ import annotations

import pytest

from tests.llm.texts import documents, random_text, query_sample_corpus
from tests.support import assert_same_table, sort_rows, to_sorted_rows, sample_data_dir
from tillhouse.definitions import load_job_sql
from tillhouse.llm.columns import ascii_lower, text_or_empty
from tillhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tillhouse.llm.reports import exact_copies

RESULT_COLUMNS = "doc_id", "keep_id", "group_size", "kept"
LONG_TEXT = random_text(1, 300_000)
EDGE_CASE_DOCS = [
    *[
        (1, None),
        (2, ""),
        (3, "Été"),
        (4, "ÉTé"),
        (5, "été"),
        (6, LONG_TEXT),
        (7, LONG_TEXT),
    ],
    *[
        (8, LONG_TEXT + "!"),
        (9, "twice"),
        (9, "twice"),
        (None, "twice"),
        (None, "twice"),
    ],
]


def test_report_matches_reference_sql(spark):
    expected = query_sample_corpus("sf0.01", load_job_sql(exact_copies))
    assert_same_table(exact_copies(spark, sample_data_dir("sf0.01")), expected)


@pytest.mark.parametrize("hash_bytes", [16, 1, 0])
def test_hash_collisions_and_skew_do_not_affect_results(spark, hash_bytes):
    texts = {n: "hot" if n % 3 == 0 else f"text {n % 170}" for n in range(-50, 400)}
    groups = {text: [n for n in texts if texts[n] == text] for text in texts.values()}
    expected = [
        (n, groups[t][0], len(groups[t]), n == groups[t][0]) for n, t in texts.items()
    ]
    assert (
        to_sorted_rows(
            find_exact_duplicates(documents(spark, texts), hash_bytes=hash_bytes),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_finds_duplicates_in_edge_case_rows(spark):
    result_df = find_exact_duplicates(
        documents(spark, EDGE_CASE_DOCS), ascii_lower(text_or_empty())
    )
    assert to_sorted_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        [
            *[(1, 1, 2, True), (2, 1, 2, False), (3, 3, 2, True), (4, 3, 2, False)],
            *[(5, 5, 1, True), (6, 6, 2, True), (7, 6, 2, False), (8, 8, 1, True)],
            *[(9, 9, 2, True), (None, None, 1, True)] * 2,
        ]
    )


def test_dedup_preserves_columns_and_keeps_one_of_identical_rows(spark):
    docs = documents(spark, EDGE_CASE_DOCS)
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_rows(deduped_df, "doc_id", "digest") == [
        (n, "own") for n in (None, None, 1, 3, 4, 5, 6, 8, 9)
    ]


def test_empty_input_has_no_duplicates(spark):
    assert (
        to_sorted_rows(find_exact_duplicates(documents(spark, {})), *RESULT_COLUMNS)
        == []
    )
