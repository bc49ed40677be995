"""Data quality tests for the warehouse models, and reports on their failures."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from tillhouse.functions.measures import gross_profit
from tillhouse.operators.joins import union_all
from tillhouse.operators.latest import latest_of_rare
from tillhouse.operators.reuse import materialize
from tillhouse.periods import EARLIEST_SALE, NOW
from tillhouse.plans.dimensions import enrich_inventory
from tillhouse.quality.rules import (
    Between,
    DataTest,
    Equals,
    Models,
    NotNull,
    Relationship,
    Unique,
    run_tests,
)
from tillhouse.schemas import LOADED_AT, SALES
from tillhouse.sources.lake import Lake
from tillhouse.sources.raw import RawData

MODEL_KEYS = {
    "stg_sales": "transaction_id",
    "fact_sales": "transaction_id",
    "dim_store_inventory": "inventory_id",
}

# Refunds have negative gross profit, but values below this threshold are treated as errors.
MIN_GROSS_PROFIT = -1000

FOREIGN_KEYS = (
    Relationship("stg_sales", "store_id", parent="stores"),
    Relationship("stg_sales", "product_id", parent="products"),
    Relationship("stg_sales", "customer_id", parent="stg_customers"),
    Relationship("stg_inventory", "store_id", parent="stores"),
    Relationship("stg_inventory", "product_id", parent="products"),
)


def get_declared_tests(now: datetime) -> list[DataTest]:
    """Return the data tests that run on every warehouse build."""
    return [
        *(
            rule(model, key)
            for model, key in MODEL_KEYS.items()
            for rule in (Unique, NotNull)
        ),
        NotNull("stg_sales", "store_id"),
        Relationship("stg_sales", "store_id", parent="stores"),
        Relationship("stg_sales", "customer_id", parent="stg_customers"),
        NotNull("stg_sales", "total_amount"),
        Between("stg_sales", "total_amount", low=0, strictly_above=True),
        NotNull("stg_sales", "transaction_date"),
        Between("stg_sales", "transaction_date", low=EARLIEST_SALE, high=now),
        Between("fact_sales", "gross_profit", low=MIN_GROSS_PROFIT),
        NotNull("fact_sales", "transaction_date"),
        NotNull("dim_store_inventory", "current_quantity"),
        Between("dim_store_inventory", "current_quantity", low=0),
    ]


def find_out_of_range_values(tests: Sequence[Between], models: Models) -> DataFrame:
    """Return each value that fails a range test, with its row ID. Scans each model once."""

    def build_violation_struct(test: Between) -> Column:
        is_timestamp = dict(models[test.model].dtypes)[test.column] == "timestamp"
        value = col(test.column)
        null_value = lit(None)
        return struct(
            lit(test.model).alias("model"),
            lit(test.column).alias("column_name"),
            col(MODEL_KEYS[test.model]).alias("row_id"),
            test.side().alias("side"),
            (null_value if is_timestamp else value)
            .cast("decimal(22,2)")
            .alias("number_value"),
            (value if is_timestamp else null_value)
            .cast("timestamp")
            .alias("time_value"),
        )

    checked_values = union_all(
        models[model].select(inline(array(*map(build_violation_struct, model_tests))))
        for model, model_tests in _group_tests_by_model(tests).items()
    )
    return checked_values.filter(col("side").isNotNull())


def find_orphan_keys(tests: Sequence[Relationship], models: Models) -> DataFrame:
    """Return each orphaned foreign key with its row count and first and last load times.

    Each model is scanned once and aggregated to distinct keys before joining the parent tables.
    """

    def build_key_columns(column: str) -> list[Column]:
        value = col(column).cast("string")
        return [lit(column).alias("column_name"), value.alias("missing_value")]

    references = union_all(
        models[model].select(
            lit(model).alias("model"),
            inline(
                array(
                    *[struct(*build_key_columns(test.column)) for test in model_tests]
                )
            ),
            LOADED_AT,
        )
        for model, model_tests in _group_tests_by_model(tests).items()
    )
    parents = {test.column: test.parent for test in tests}
    parent_keys = union_all(
        models[parent].select(*build_key_columns(key))
        for key, parent in parents.items()
    )
    key_stats = (
        references.filter(col("missing_value").isNotNull())
        .groupBy("model", "column_name", "missing_value")
        .agg(
            count("*").alias("failing_rows"),
            F.min(LOADED_AT).alias("first_loaded"),
            F.max(LOADED_AT).alias("last_loaded"),
        )
    )
    return key_stats.join(
        parent_keys, ["column_name", "missing_value"], "left_anti"
    ).select(*key_stats.columns)


def check_raw_tables(raw: RawData, now: datetime) -> DataFrame:
    """Run all declared tests against model views derived from the raw tables."""
    sales = raw.sales.drop("unit_price", "payment_method", LOADED_AT)
    if raw.warehouse is None:
        sales = materialize(sales, "current-sales")
    return run_tests(get_declared_tests(now), _build_model_views(raw, sales))


def quality_report(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Run all declared tests and publish the failing row count for each."""
    results = check_raw_tables(RawData(spark, data_dir), now)
    return Lake(spark, lake_root).publish(results, "quality", "test_results")


def range_violations(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Publish the rows that fail the declared range tests, with the offending values."""
    raw = RawData(spark, data_dir)
    range_tests = [
        test for test in get_declared_tests(now) if isinstance(test, Between)
    ]
    violations = find_out_of_range_values(
        range_tests, _build_model_views(raw, raw.sales)
    )
    return Lake(spark, lake_root).publish(violations, "quality", "range_violations")


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return store, product and customer IDs in sales or inventory that have no master record."""
    raw = RawData(spark, data_dir)
    return find_orphan_keys(FOREIGN_KEYS, _build_model_views(raw, raw.sales))


def amount_mismatches(
    spark: SparkSession, data_dir: str, tolerance: Decimal = Decimal(0)
) -> DataFrame:
    """Return current sales whose total is not quantity times unit price, within ``tolerance``."""
    test = Equals("stg_sales", "total_amount", "quantity * unit_price", tolerance)
    expected = expr(test.expression)
    staging = RawData(spark, data_dir).staging(SALES)
    return latest_of_rare(staging, SALES.key, test.fails()).select(
        "transaction_id",
        "store_id",
        "quantity",
        "unit_price",
        "total_amount",
        expected.cast("decimal(22,2)").alias("expected_amount"),
        (col("total_amount") - expected).alias("difference"),
    )


def _build_model_views(raw: RawData, sales: DataFrame) -> Models:
    """Build the tested models as views of the raw tables, so checks need no built warehouse."""
    return {
        "stg_sales": sales,
        "stg_customers": raw.customers,
        "stg_inventory": raw.inventory,
        "fact_sales": raw.master.describe(sales).withColumn(
            "gross_profit", gross_profit()
        ),
        "dim_store_inventory": enrich_inventory(raw.inventory, raw.master),
        "products": raw.products,
        "stores": raw.stores,
    }


def _group_tests_by_model[T: DataTest](tests: Sequence[T]) -> dict[str, list[T]]:
    return {test.model: [t for t in tests if t.model == test.model] for test in tests}
