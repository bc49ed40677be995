"""Tests for detecting and removing verbatim benchmark passages."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.brute_force import alphanumeric_words, find_benchmark_matches
from tests.llm.texts import collect_by_id, documents, random_text, query_sample_corpus
from tests.support import assert_same_table, to_sorted_rows, sample_data_dir
from tillhouse.definitions import load_job_sql
from tillhouse.llm.decontamination import (
    ContaminationThresholds,
    decontaminate,
    find_contamination,
)
from tillhouse.llm.reports import benchmark_overlap
from tillhouse.llm.suffix_automaton import SuffixAutomaton


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


@settings(database=None, deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    lengths = [length for _, length in SuffixAutomaton(items).stream(text)]
    assert lengths == [
        max(
            [0, *(end - n for n in range(end) for item in items if text[n:end] in item)]
        )
        for end in range(1, len(text) + 1)
    ]


def test_report_matches_reference_sql(spark):
    expected = query_sample_corpus("sf0.01", load_job_sql(benchmark_overlap))
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_overlap(spark, sample_data_dir("sf0.01")), expected)


@pytest.mark.parametrize("shard_bytes", [10_000, 200])
def test_overlapping_long_and_short_items_match_brute_force(spark, shard_bytes):
    rng = random.Random(1)
    items = [(n, random_text(n, rng.randrange(4, 14), 3)) for n in range(5, 22)]
    items += [
        (1, "Lone"),
        (2, None),
        (3, "?!"),
        (4, items[0][1]),
        (None, "no id"),
        (30, "w1 É"),
    ]
    texts = {
        n: random_text(100 + n, n, 3).replace("w2 w2", "W2, w2") for n in range(120)
    }
    texts |= {200: None, 201: "lone", 202: "lone no-id w1 É w1 é", 203: "no", 204: "id"}
    docs = documents(spark, texts)
    results = collect_by_id(
        find_contamination(
            docs, benchmark(spark, items), ContaminationThresholds(6), shard_bytes
        )
    )
    for doc_id, text in texts.items():
        matched_positions, matched_item_ids = find_benchmark_matches(text, items, 6)
        row, words = results[doc_id], alphanumeric_words(text)
        assert (row["n_words"], row["n_hit"]) == (len(words), len(matched_positions))
        assert row["item_ids"] == sorted(map(str, matched_item_ids - {None}))
        assert row["contaminated"] == (
            bool(matched_positions) and 20 * len(matched_positions) >= len(words)
        )
        assert len(row["spans"]) == sum(
            position - 1 not in matched_positions for position in matched_positions
        )
        passages = [
            text.encode()[span["start"] : span["stop"]].decode()
            for span in row["spans"]
        ]
        assert alphanumeric_words(" ".join(passages)) == [
            words[n] for n in sorted(matched_positions)
        ]


def test_drops_contaminated_documents_and_removes_passages_below_threshold(spark):
    item = random_text(1, 13)
    long_text = random_text(2, 200_000)
    edge_cases = [
        (1, f"{item} {random_text(3, 247)}"),
        (2, f"{item}; {random_text(3, 248)}"),
    ]
    edge_cases += [(3, f"é {long_text} {item}."), (4, None), (4, None), (None, "")]
    docs = documents(spark, edge_cases).withColumn("n_chars", lit(-1))
    clean_df = decontaminate(docs, benchmark(spark, [(1, item)]))
    assert clean_df.dtypes == docs.dtypes
    expected_texts = {2: f" ; {random_text(3, 248)}", 3: f"é {long_text}  ."}
    assert to_sorted_rows(clean_df, "doc_id", "text", "n_chars", "spans") == [
        (None, "", -1, "own"),
        *[(doc_id, text, len(text), "own") for doc_id, text in expected_texts.items()],
        *[(4, None, -1, "own")] * 2,
    ]


def test_short_item_is_not_removed_from_clean_document(spark):
    passage = random_text(1, 13)
    filler = random_text(2, 400)
    texts = {
        1: f"True or false? {filler}",
        2: f"True or false? {filler} {passage}",
        3: "true or false",
    }
    items = benchmark(spark, [(1, "true or false"), (2, passage)])
    clean_df = decontaminate(documents(spark, texts), items)
    assert to_sorted_rows(clean_df, "doc_id", "text") == [
        (1, texts[1]),
        (2, f"{texts[1]}  "),
    ]


def test_sharding_does_not_affect_edge_case_results(spark):
    first = random_text(1, 30)
    second = random_text(2, 20)
    edge_cases = [
        (1, first),
        (1, first),
        (1, second),
        (None, f"{first} {second}"),
        (None, None),
        (2, ""),
    ]
    docs = documents(spark, edge_cases)
    items = benchmark(spark, [(1, first), (2, "other"), (3, second)])
    unsharded_df, sharded_df = (
        find_contamination(docs, items, shard_bytes=size) for size in (10_000, 1)
    )
    assert sharded_df.dtypes == unsharded_df.dtypes
    assert sorted(sharded_df.collect(), key=repr) == sorted(
        unsharded_df.collect(), key=repr
    )


def test_empty_inputs_produce_no_matches(spark):
    result_df = find_contamination(
        documents(spark, {1: "some words"}), benchmark(spark, [])
    )
    assert to_sorted_rows(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
    assert decontaminate(
        documents(spark, {}), benchmark(spark, [(1, "item")])
    ).isEmpty()
