"""Test that declarative data quality rules identify and count failing rows correctly."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.support import to_sorted_rows
from tillhouse.quality.rules import (
    Between,
    Equals,
    NotNegative,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)

FAILING_VALUES = {
    NotNull("child", "n"): [None, None],
    Unique("child", "n"): [5, 5, 5],
    Relationship("child", "n", parent="parent"): [-1, 9],
    Between("child", "n", low=0, high=5): [-1, 9],
    Between("child", "n", low=0, strictly_above=True): [-1, 0],
    Between("child", "n", high=9): [],
    NotNegative("child", "n"): [-1],
    Equals("child", "n", "2 + 2", tolerance=Decimal(4)): [-1, 9],
}


@pytest.fixture
def models(spark):
    model_values = {"child": [None, None, -1, 0, 5, 5, 5, 9], "parent": [0, 5, 5, None]}
    return {
        name: spark.createDataFrame(list(zip(values)), "n int")
        for name, values in model_values.items()
    }


@pytest.mark.parametrize("test", FAILING_VALUES, ids=lambda test: test.rule)
def test_failing_rows(models, test):
    assert [
        value for (value,) in to_sorted_rows(test.failing_rows(models))
    ] == FAILING_VALUES[test]


def test_report_has_one_row_per_rule(models):
    report_df = run_tests(list(FAILING_VALUES), models)
    assert to_sorted_rows(
        report_df, "rule", "checked_rows", "failing_rows", "passed"
    ) == sorted(
        (test.rule, 8, len(values), not values)
        for test, values in FAILING_VALUES.items()
    )


def test_empty_model_passes_all_rules(models):
    report_df = run_tests(
        list(FAILING_VALUES), {**models, "child": models["child"].limit(0)}
    )
    assert to_sorted_rows(report_df, "checked_rows", "passed") == [(0, True)] * len(
        FAILING_VALUES
    )


def test_rules_sharing_a_scan_count_failures_independently(spark):
    sales = [
        (1, "a"),
        (1, "a"),
        (1, "x"),
        (7, "x"),
        (7, None),
        (None, ""),
        (None, None),
        (2, "b"),
    ]
    models = {
        "sales": spark.createDataFrame(sales, "store int, buyer string"),
        "stores": spark.createDataFrame([(1,), (1,), (2,), (None,)], "store bigint"),
        "buyers": spark.createDataFrame([("a",), ("b",), (None,)], "buyer string"),
        "nobody": spark.createDataFrame([], "buyer string"),
    }
    cases = [
        (NotNull("sales", "store"), 2),
        (Relationship("sales", "store", parent="stores"), 2),
        (Relationship("sales", "store", parent="stores"), 2),
        (Relationship("sales", "buyer", parent="nobody"), 6),
        (Relationship("sales", "buyer", parent="buyers"), 3),
        (Unique("sales", "buyer"), 4),
    ]
    for subset in (cases, cases[1:2], cases[-1:]):
        report_df = run_tests([test for test, _ in subset], models)
        expected = sorted((test.column, test.rule, 8, count) for test, count in subset)
        assert (
            to_sorted_rows(
                report_df, "column_name", "rule", "checked_rows", "failing_rows"
            )
            == expected
        )
