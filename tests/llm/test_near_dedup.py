"""Tests that sketch estimates are accurate and connected components match an all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.brute_force import find_near_duplicate_components
from tests.llm.texts import documents, random_text, read_sample_table
from tests.support import to_sorted_rows, sample_data_dir
from tillhouse.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tillhouse.llm.reports import report_near_duplicates
from tillhouse.llm.setsketch import JointEstimate, merge_sketches, sketch_sets


def compute_sketches(sets: np.ndarray) -> np.ndarray:
    return sketch_sets(sets.ravel(), np.full(len(sets), sets.shape[1]), 160)


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_merged_sketches_equal_sketch_of_union():
    elements = np.random.default_rng(1).integers(0, 2**64, (20, 3000), np.uint64)
    merged = merge_sketches(
        compute_sketches(elements[:, :2]), compute_sketches(elements[:, 1:])
    )
    assert (merged == compute_sketches(elements)).all()


@pytest.mark.parametrize(
    ("only_one", "shared", "only_other"), [(1, 3, 0), (20, 120, 20), (90, 40, 30)]
)
def test_joint_estimate_is_unbiased_and_has_no_false_negatives(
    only_one, shared, only_other
):
    union_size = only_one + shared + only_other
    elements = np.random.default_rng(2).integers(
        0, 2**64, (2000, union_size), np.uint64
    )
    left_sets = elements[:, : only_one + shared]
    right_sets = elements[:, only_one:]
    sizes = [np.full(2000, sets.shape[1]) for sets in (left_sets, right_sets)]
    estimate = JointEstimate(
        compute_sketches(left_sets), compute_sketches(right_sets), *sizes
    )
    assert estimate.most_likely().mean() == pytest.approx(
        shared / union_size, abs=0.005
    )
    assert estimate.most_likely().std() < 0.037
    assert (estimate.may_reach(0.75) == (shared / union_size >= 0.75)).all()


def test_report_matches_brute_force_on_sample(spark):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_table("sf0.01", "documents")
    }
    assert to_sorted_rows(
        report_near_duplicates(spark, sample_data_dir("sf0.01"))
    ) == find_near_duplicate_components(texts)


def test_clusters_chains_and_borderline_pairs_match_brute_force(spark):
    texts = [apply_random_edits(random_text(1, 90), 1 + n % 4, n) for n in range(120)]
    for chain_index in range(8):
        texts.append(apply_random_edits(random_text(2, 100), 3, chain_index))
        for step in range(12):
            texts.append(
                apply_random_edits(texts[-1], 2 + step % 2, 100 * chain_index + step)
            )
    texts += [f"{random_text(3, 40)} {random_text(n, 2 + n % 12)}" for n in range(60)]
    texts += [
        random_text(4, 44),
        random_text(4, 34),
        random_text(5, 45),
        random_text(5, 34),
    ]
    texts += [None, "", " \n", "Two words", "two\tWORDS", "two words!", "É", "é"]
    texts += [
        random_text(6, 120_000),
        apply_random_edits(random_text(6, 120_000), 2000, 0),
    ]
    random.Random(0).shuffle(texts)
    texts_by_id = dict(enumerate(texts, -5))
    result_df = find_near_duplicates(documents(spark, texts_by_id), block_members=4)
    assert to_sorted_rows(result_df) == find_near_duplicate_components(texts_by_id)


def test_dedup_preserves_columns_and_unmatchable_rows(spark):
    text = random_text(1, 200)
    edge_cases = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 1, 0)),
        (None, text),
        (3, None),
        (4, None),
    ]
    docs = documents(spark, edge_cases)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert to_sorted_rows(deduped_df, "doc_id", "kept") == [
        (n, "own") for n in (None, 1, 1, 3, 4)
    ]
