"""Read corpus tables, each stored as a ``NAME.parquet`` file or directory under a common root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.session import configure


class CorpusReader:
    """Reader for the Parquet tables of a corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = configure(spark)
        self.folder = str(folder).rstrip("/")

    @property
    def documents(self) -> DataFrame:
        """Documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return self._table("documents")

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._table("pages")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
        return self._table("benchmark")

    def labels(self, label_column: str) -> DataFrame:
        """Return each annotated ``doc_id`` with ``quality`` or ``toxic`` aliased as ``label``."""
        return self._table("labels").select("doc_id", col(label_column).alias("label"))

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")
