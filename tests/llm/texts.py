"""Test helpers for building small synthetic document tables and reading the sample corpus."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import sample_data_dir

# Names of the operators' output and intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "score spans kept row digest hash count content rank label copies n_words one _salt "
    "_screen_slot a.b"
).split()


def documents(
    spark: SparkSession,
    rows: Mapping[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that test for name collisions."""
    pairs = list(rows.items() if isinstance(rows, Mapping) else rows)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(partitions)
    return df.select("*", *[lit("own").alias(name) for name in CONFLICTING_COLUMNS])


def labels(
    spark: SparkSession, labels_by_id: Mapping[int | None, object], kind: str = "int"
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``label``, where ``kind`` is the label's SQL type."""
    return spark.createDataFrame(
        list(labels_by_id.items()), f"doc_id long, label {kind}"
    ).coalesce(1)


def random_text(seed: int, word_count: int, vocab_size: int = 5000) -> str:
    """Generate a reproducible string of random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(word_count))


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows as dictionaries, keyed by ``id_column``."""
    return {row[id_column]: row for row in df.toArrow().to_pylist()}


def read_sample_table(scale_factor: str, table_name: str) -> list[dict]:
    """Read a sample corpus table as a list of dictionaries."""
    return pq.read_table(
        Path(sample_data_dir(scale_factor)) / f"{table_name}.parquet"
    ).to_pylist()


def query_sample_corpus(scale_factor: str, query: str) -> pa.Table:
    """Run SQL against the sample corpus's ``documents`` and ``benchmark`` tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(
                f"{sample_data_dir(scale_factor)}/{name}.parquet"
            ).create_view(name)
        return connection.sql(query).to_arrow_table()
