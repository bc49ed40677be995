"""Data tests, each declared as a model, a column and a rule. Nulls fail only ``NotNull``."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    find_in_set,
    inline,
    lit,
    struct,
    when,
)

from tillhouse.operators.joins import skew_aware_join, union_all
from tillhouse.operators.screening import split_possible_duplicates

Models = Mapping[str, DataFrame]
Bound = int | Decimal | datetime | None


@dataclass(frozen=True)
class DataTest(ABC):
    """A rule that the values in a model's column must satisfy."""

    model: str
    column: str
    rule: ClassVar[str]

    @abstractmethod
    def failing_rows(self, models: Models) -> DataFrame:
        """Return the model's rows that violate the rule."""


@dataclass(frozen=True)
class RowTest(DataTest):
    """A rule evaluated independently for each row. All row tests on a model share one scan."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def failing_rows(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.fails())


@dataclass(frozen=True)
class KeyTest(DataTest):
    """A rule evaluated once per distinct value, regardless of how many rows contain it."""

    @abstractmethod
    def failing_values(self, models: Models) -> DataFrame:
        """Return the values that violate the rule, each with its row ``count``."""

    def failing_rows(self, models: Models) -> DataFrame:
        return skew_aware_join(
            models[self.model], self.failing_values(models), [self.column], "left_semi"
        )

    def _value_counts(self, df: DataFrame) -> DataFrame:
        return df.filter(col(self.column).isNotNull()).groupBy(self.column).count()


@dataclass(frozen=True)
class NotNull(RowTest):
    """Check that the column is not null."""

    rule = "not_null"

    def fails(self) -> Column:
        return col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowTest):
    """Check that values are in range. Both bounds are optional; the lower may be exclusive."""

    low: Bound = None
    high: Bound = None
    strictly_above: bool = False
    rule = "between"

    def side(self) -> Column:
        """Return the violated bound, ``low`` or ``high``, or null if neither is violated."""
        value, low = col(self.column), lit(self.low)
        too_low = value <= low if self.strictly_above else value < low
        return when(too_low, "low").when(value > lit(self.high), "high")

    def fails(self) -> Column:
        return self.side().isNotNull()


@dataclass(frozen=True)
class NotNegative(Between):
    """Check that values are non-negative."""

    low: Bound = 0
    rule = "not_negative"


@dataclass(frozen=True)
class Equals(RowTest):
    """Check that the value equals a SQL expression over the same row, within a tolerance."""

    expression: str
    tolerance: Decimal = Decimal(0)
    rule = "equals"

    def fails(self) -> Column:
        return F.abs(col(self.column) - expr(self.expression)) > lit(self.tolerance)


@dataclass(frozen=True)
class Unique(KeyTest):
    """Check that values are unique. Only values with a repeated hash are shuffled and compared."""

    rule = "unique"

    def failing_values(self, models: Models) -> DataFrame:
        candidates, _ = split_possible_duplicates(
            models[self.model].select(self.column), self.column
        )
        return self._value_counts(candidates).filter(col("count") > 1)


@dataclass(frozen=True)
class Relationship(KeyTest):
    """Check referential integrity against the column of the same name in the ``parent`` model."""

    parent: str
    rule = "relationships"

    def failing_values(
        self, models: Models, counts: DataFrame | None = None
    ) -> DataFrame:
        """Return the values missing from the parent model, with their row counts.

        Pass ``counts`` to reuse pre-aggregated rows. Any of those with a null key are retained.
        """
        value_counts = (
            self._value_counts(models[self.model]) if counts is None else counts
        )
        return value_counts.join(models[self.parent], self.column, "left_anti")


def run_tests(tests: Sequence[DataTest], models: Models) -> DataFrame:
    """Return checked and failing row counts per test. A failing test does not abort the run."""
    counts = []
    for model in dict.fromkeys(test.model for test in tests):
        model_tests = {i: test for i, test in enumerate(tests) if test.model == model}
        relationships = {
            test.column: test
            for test in model_tests.values()
            if isinstance(test, Relationship)
        }
        counts.append(_scan(models[model], model_tests, relationships, models))
        for i, test in model_tests.items():
            if isinstance(test, KeyTest) and test not in relationships.values():
                failures = test.failing_values(models)
                counts.append(
                    failures.select(
                        *_build_test_label_columns(i, test),
                        col("count").alias("failing_rows"),
                    )
                )
    return (
        union_all(counts)
        .groupBy("test_no", "model", "column_name", "rule")
        .agg(*[F.sum(name).alias(name) for name in ("checked_rows", "failing_rows")])
        .withColumn("passed", col("failing_rows") == 0)
        .drop("test_no")
    )


def _scan(
    df: DataFrame,
    tests: Mapping[int, DataTest],
    relationships: Mapping[str, Relationship],
    models: Models,
) -> DataFrame:
    """Count a model's rows and its row test and relationship failures in one pass.

    ``relationships`` is keyed by foreign key column. Rows are grouped by the row tests they fail
    and, separately, by each foreign key. Only the aggregated counts are joined to the parents.
    """
    failure_tags = [
        when(t.fails(), str(i)) for i, t in tests.items() if isinstance(t, RowTest)
    ]
    tagged = df.select(concat_ws(",", *failure_tags).alias("_failed"), *relationships)
    counts = tagged.groupingSets(
        [[column] for column in tagged.columns], *tagged.columns
    ).count()
    for relationship in relationships.values():
        counts = relationship.failing_values(models, counts)

    def build_result_struct(test_index: int, test: DataTest) -> Column:
        if test in relationships.values():
            is_failing = col(test.column).isNotNull()
        else:
            is_failing = find_in_set(lit(str(test_index)), "_failed") > 0
        return struct(
            *_build_test_label_columns(test_index, test),
            when(col("_failed").isNotNull(), col("count"))
            .otherwise(0)
            .alias("checked_rows"),
            when(is_failing, col("count")).otherwise(0).alias("failing_rows"),
        )

    # Add a zero-count row so that an empty model still produces test results.
    zero_count_row = df.sparkSession.sql("SELECT 0 AS count")
    results = array(*map(build_result_struct, tests, tests.values()))
    return union_all([counts, zero_count_row]).select(inline(results))


def _build_test_label_columns(test_index: int, test: DataTest) -> list[Column]:
    labels = {
        "test_no": test_index,
        "model": test.model,
        "column_name": test.column,
        "rule": test.rule,
    }
    return [lit(value).alias(name) for name, value in labels.items()]
