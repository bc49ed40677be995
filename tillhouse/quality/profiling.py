"""Data profiling for the raw staging tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, NumericType, StringType, StructField

from tillhouse.functions.measures import sum_or_zero
from tillhouse.operators.joins import union_all
from tillhouse.operators.screening import split_possible_duplicates
from tillhouse.schemas import ENTITIES, LOADED_AT
from tillhouse.sources.raw import RawData


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact null, blank, negative and distinct counts for each column in one scan.

    Columns of the same type are unpivoted into a shared value column. This keeps the shuffled
    rows much narrower than a distinct count per column would.
    """
    dtypes = dict.fromkeys(field.dataType for field in df.schema)
    value_columns = {dtype: f"value_{index}" for index, dtype in enumerate(dtypes)}
    has_value = _any_of([isnotnull(column) for column in value_columns.values()])

    def build_value_struct(field: StructField) -> Column:
        values = [
            (
                col(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            ).alias(column)
            for dtype, column in value_columns.items()
        ]
        return struct(*values).alias(field.name)

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("count")))

    def count_for_type(
        base_type: type[DataType], predicate: Callable[[Column], Column]
    ) -> Column:
        names = [
            field.name for field in df.schema if isinstance(field.dataType, base_type)
        ]
        conditions = [
            predicate(col(column))
            for dtype, column in value_columns.items()
            if isinstance(dtype, base_type)
        ]
        return when(
            col("column_name").isin(names), count_rows_where(_any_of(conditions))
        )

    unpivoted = df.select(*map(build_value_struct, df.schema)).unpivot(
        [], df.columns, "column_name", "cell"
    )
    value_counts = (
        unpivoted.select("column_name", "cell.*")
        .groupBy("column_name", *value_columns.values())
        .count()
    )
    all_columns = df.sparkSession.tvf.explode(lit(df.columns)).toDF("column_name")
    return (
        union_all([value_counts, all_columns])
        .groupBy("column_name")
        .agg(
            sum_or_zero("count").alias("row_count"),
            count_rows_where(~has_value).alias("null_count"),
            count_for_type(StringType, lambda text: trim(text) == "").alias(
                "blank_count"
            ),
            count_for_type(NumericType, lambda number: number < 0).alias(
                "negative_count"
            ),
            count_if(has_value).alias("distinct_count"),
        )
    )


def find_duplicate_keys(staging: DataFrame, key: str) -> DataFrame:
    """Return duplicate keys with their counts of rows, loads and distinct versions.

    Most rows with unique keys are filtered out during the scan. With a join on the key instead,
    each task would hold the join's sort buffer and all the aggregation hash tables at once.
    """
    candidates, _ = split_possible_duplicates(staging.filter(col(key).isNotNull()), key)
    versions = candidates.groupBy(
        *[name for name in staging.columns if name != LOADED_AT]
    ).agg(
        count("*").alias("row_count"),
        count_distinct(LOADED_AT).alias("load_count"),
        F.min(LOADED_AT).alias("first_loaded"),
        F.max(LOADED_AT).alias("last_loaded"),
    )
    # A load contains one version of a key, so the per-version load counts can be summed.
    key_stats = versions.groupBy(col(key).alias("key_value")).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("load_count").alias("load_count"),
        count("*").alias("version_count"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )
    return key_stats.filter(col("row_count") > 1)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, blank, negative and distinct counts for every raw staging column."""
    raw = RawData(spark, data_dir)
    return union_all(
        _with_table_name(profile_columns(raw.staging(e)), e.staging_table)
        for e in ENTITIES
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in raw staging tables, distinguishing exact duplicates from updates."""
    raw = RawData(spark, data_dir)
    return union_all(
        _with_table_name(find_duplicate_keys(raw.staging(e), e.key), e.staging_table)
        for e in ENTITIES
    )


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, lit(False))
