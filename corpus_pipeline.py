"""From raw documents to a training mixture: filter, deduplicate, decontaminate and mix.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

Each stage takes the Spark session, the output of the previous stage, and the corpus directory,
from which it reads labels and the benchmark.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import recipes
from tillhouse.llm.columns import ascii_lower, text_or_empty
from tillhouse.llm.corpus import CorpusReader
from tillhouse.llm.decontamination import decontaminate
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.mixing import resample_corpus
from tillhouse.llm.near_dedup import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.operators.reuse import materialize
from tillhouse.session import build_session, temporary_work_area


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(
        docs,
        recipes.train_toxicity_model(CorpusReader(spark, sf_dir)),
        recipes.TOXICITY_THRESHOLD,
    )


def without_exact_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the smallest id in each group."""
    return drop_exact_duplicates(docs, ascii_lower(text_or_empty()))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    return decontaminate(docs, CorpusReader(spark, sf_dir).benchmark)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target language mixture, with one numbered row per sampled copy."""
    return resample_corpus(
        docs,
        recipes.train_language_model(CorpusReader(spark, sf_dir)),
        recipes.LANGUAGE_MIXTURE,
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_exact_copies),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each result in the shared work directory."""
    docs = CorpusReader(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_work_area(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
