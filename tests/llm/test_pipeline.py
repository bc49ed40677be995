"""Tests that each pipeline stage removes only the documents it targets."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from tests.llm.texts import collect_by_id, random_text, read_sample_table
from tests.support import sample_data_dir
from tillhouse.llm.corpus import CorpusReader
from tillhouse.operators.reuse import materialize


@pytest.fixture
def corpus_with(tmp_path):
    def write_corpus(texts: list[tuple]) -> str:
        for name in ("labels", "benchmark"):
            shutil.copy(f"{sample_data_dir('sf0.001')}/{name}.parquet", tmp_path)
        rows = [
            {"doc_id": doc_id, "text": text, "lang": text and "en", "score": 7}
            for doc_id, text in texts
        ]
        schema = pa.schema(
            {"doc_id": "int64", "text": "string", "lang": "string", "score": "int8"}
        )
        pq.write_table(
            pa.Table.from_pylist(rows, schema), tmp_path / "documents.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_removes_only_targeted_documents(spark, corpus_with):
    clean = {1000 + n: random_text(n, 200) for n in range(20)} | {
        1020: random_text(20, 100_000),
        1021: None,
    }
    removed_by_stage = {
        # Synthetic toxic text, written for this test.
        "toxicity": {2000: "You are a worthless idiot."},
        "exact_dedup": {2001: clean[1001].upper(), 2002: ""},
        "near_dedup": {2003: clean[1002] + " and more"},
        "decontamination": {2004: read_sample_table("sf0.001", "benchmark")[0]["text"]},
    }
    texts = [
        row for cases in (clean, *removed_by_stage.values()) for row in cases.items()
    ]
    data_dir = corpus_with([*texts, texts[0], (None, "no id")])
    docs_df = input_df = CorpusReader(spark, data_dir).documents
    for name, stage in STAGES[:-1]:
        before, docs_df = collect_by_id(docs_df), materialize(
            stage(spark, docs_df, data_dir), name
        )
        assert docs_df.dtypes == input_df.dtypes
        assert collect_by_id(docs_df) == {
            n: row for n, row in before.items() if n not in removed_by_stage[name]
        }
    sampled = STAGES[-1][1](spark, docs_df, data_dir).toArrow()
    assert sorted(sampled["doc_id"].fill_null(0).to_pylist()) == [0, *range(1000, 1021)]


def test_empty_corpus_returns_empty_result(spark, corpus_with):
    result_df = run(spark, corpus_with([]))
    assert result_df.columns == ["doc_id", "text", "lang", "score", "copy"]
    assert result_df.isEmpty()
