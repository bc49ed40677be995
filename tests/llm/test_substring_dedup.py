"""Tests that substring deduplication removes exactly the bytes covered by repeated substrings."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import remove_duplicate_substrings
from tests.llm.texts import collect_by_id, documents, random_text, read_sample_table
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.reports import report_duplicate_substrings
from tillhouse.llm.substring_dedup import remove_repeats
from tillhouse.llm.suffixes import multikey_quicksort


def assert_equals_brute_force(spark, texts, min_length, bucket_pieces):
    rows_by_id = collect_by_id(
        remove_repeats(documents(spark, enumerate(texts)), min_length, bucket_pieces)
    )
    for doc_id, (deduped, spans) in enumerate(
        remove_duplicate_substrings(texts, min_length)
    ):
        assert [
            (span["start"], span["stop"]) for span in rows_by_id[doc_id]["spans"]
        ] == spans
        assert rows_by_id[doc_id]["kept"] == deduped
        assert rows_by_id[doc_id]["n_removed"] == rows_by_id[doc_id]["n_bytes"] - len(
            deduped
        )


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.sampled_from([0, 1, 2**64 - 1]), min_size=4, max_size=4)))
def test_multikey_quicksort_sorts_lexicographically(tokens):
    matrix = np.array(tokens, np.uint64).reshape(-1, 4)
    assert matrix[multikey_quicksort(matrix)].tolist() == sorted(tokens)


def test_report_matches_brute_force_on_sample_data(spark):
    sample = read_sample_table("sf0.001", "documents")
    results = remove_duplicate_substrings([row["text"] for row in sample], 200)
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for row, (deduped, spans) in zip(sample, results, strict=True)
        for n_bytes in [len(row["text"].encode())]
    ]
    assert to_sorted_rows(
        report_duplicate_substrings(spark, sample_data_dir("sf0.001"))
    ) == sorted(expected)


@pytest.mark.parametrize(("length", "bucket_pieces"), [(14, 150), (17, 10_000)])
def test_matches_brute_force_on_binary_alphabet(spark, length, bucket_pieces):
    rng = random.Random(length)
    texts = ["".join(rng.choices("a\0", k=rng.randrange(150))) for _ in range(150)]
    assert_equals_brute_force(spark, texts, length, bucket_pieces)


def test_matches_brute_force_near_min_length_across_buckets(spark):
    rng = random.Random(1)

    def make_noise(size: int) -> str:
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé€", k=size))

    passages = [
        random_text(size, 100)[:size]
        for size in (120, 190, 197, 198, 199, 200, 201, 420)
    ]
    texts = [
        make_noise(n % 89) + rng.choice(passages) + make_noise(n % 70)
        for n in range(400)
    ]
    texts += [None, "", "short", "short", "z" * 200, "y" * 201, "ab" * 3000]
    texts += [random_text(7, 50_000), random_text(7, 50_000)[130_900:131_300]]
    assert_equals_brute_force(spark, texts, 200, 100)


def test_detects_duplicates_across_rows_regardless_of_id(spark):
    duplicate = random_text(1, 60)
    shared = random_text(2, 60)
    unique = random_text(3, 60)
    edge_cases = [
        (1, duplicate),
        (1, duplicate),
        (None, f"<{shared}>"),
        (2, f"[{shared}]"),
        (2, unique),
    ]
    actual = to_sorted_rows(
        remove_repeats(documents(spark, edge_cases)), "doc_id", "kept", "row"
    )
    expected = [(None, b"<>"), (1, b""), (1, b""), (2, b"[]"), (2, unique.encode())]
    assert actual == [(*row, "own") for row in expected]


def test_empty_table_has_no_duplicates(spark):
    assert (
        to_sorted_rows(remove_repeats(documents(spark, {})), "doc_id", "n_removed")
        == []
    )
