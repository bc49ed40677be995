"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    char_length,
    coalesce,
    col,
    concat,
    explode,
    lit,
    lower,
    octet_length,
    substring,
    translate,
    when,
    zip_with,
)

from tillhouse.llm.arrays import chunk_by_size

# Bytes of text a task processes at once, sized so its arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
# Per-row overhead added to the text length when sizing chunks.
_ROW_OVERHEAD_BYTES = 64


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == char_length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def remove_spans(data: Column, spans: Column, separator: str = "") -> Column:
    """Remove the ``[start, stop)`` byte spans from ``data``. Spans must be sorted and disjoint."""
    gap_starts = concat(array(lit(0)), spans["stop"].cast("array<int>"))
    gap_stops = concat(spans["start"].cast("array<int>"), array(octet_length(data)))
    gaps = zip_with(
        gap_starts, gap_stops, lambda a, b: substring(data, a + 1, b - a).cast("string")
    )
    return array_join(gaps, separator).cast("binary")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply a vectorised function to a text column as an Arrow UDF, in size-bounded chunks."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in _chunk_texts(texts)])

    return arrow_udf(apply_in_chunks, return_type)(text.cast("string"))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks of bounded total ``text`` size."""
    for batch in batches:
        yield from (batch[chunk] for chunk in _chunk_texts(batch["text"]))


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into columns, replacing any with the same names."""
    temp_column = "_" * (1 + max(map(len, df.columns)))
    # Wrap the struct in a generator so that filter pushdown cannot duplicate the expression.
    with_struct = df.withColumn(temp_column, explode(array(struct)))
    names = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {name: col(temp_column)[name] for name in names}
    ).drop(temp_column)


def _chunk_texts(texts: pa.Array) -> Iterator[slice]:
    return chunk_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        CHUNK_BYTES,
    )
