"""Cast loosely typed source rows to the warehouse schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.text import concat_matching_names


def cast_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select and cast the schema's columns. Decimals round half up; failed casts become null."""
    return df.select(
        *[col(name).try_cast(dtype).alias(name) for name, dtype in schema.items()]
    )


def split_cast_failures(
    df: DataFrame, schema: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Return valid rows cast to the schema, and rejected rows uncast with ``unfit_columns`` added.

    A row is rejected if a non-null value cannot be cast, e.g. it is NaN, infinite or out of range.
    """
    source_types = dict(df.dtypes)
    cast_failures = {
        name: col(name).isNotNull() & col(name).try_cast(dtype).isNull()
        for name, dtype in schema.items()
        if source_types[name] != dtype
    }
    checked = df.withColumn("unfit_columns", concat_matching_names(cast_failures))
    is_valid = col("unfit_columns").isNull()
    return cast_to_schema(checked.filter(is_valid), schema), checked.filter(~is_valid)
