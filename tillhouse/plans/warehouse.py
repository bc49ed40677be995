"""Build the six warehouse models from the staging tables, and test them."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, zeroifnull

from tillhouse.operators.joins import union_all
from tillhouse.periods import NOW
from tillhouse.plans.dimensions import enrich_inventory, build_customer_profiles
from tillhouse.plans.facts import update_facts
from tillhouse.plans.staging import update_staged_model
from tillhouse.quality.declared import get_declared_tests
from tillhouse.quality.rules import run_tests
from tillhouse.schemas import ENTITIES, Entity
from tillhouse.session import run_concurrently
from tillhouse.sources import catalog
from tillhouse.sources.lake import Lake
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table

# Column summed for each model's control total in the build report.
_CONTROL_COLUMNS = {
    "stg_sales": "total_amount",
    "stg_inventory": "quantity",
    "int_customer_profile": "lifetime_spend",
    "fact_sales": "gross_profit",
    "dim_store_inventory": "current_quantity",
}


def build_models(
    staging: Mapping[Entity, DataFrame],
    master: MasterData,
    lake: Lake,
    today: date,
    follow_tiers: bool = True,
) -> list[Table]:
    """Update the three staged models, then the three downstream models, and return all six.

    Each model determines its own pending work, so an interrupted build is safe to rerun. Without
    ``follow_tiers``, existing facts keep their customer tiers until a later build enables it.
    """
    staged_models = run_concurrently(
        lake.spark,
        [partial(update_staged_model, staging[e], e, lake) for e in ENTITIES],
    )
    sales, customers, inventory = (model.read() for model in staged_models)

    def build_profiles() -> Table:
        table = lake.table("intermediate", "int_customer_profile")
        return table.overwrite(build_customer_profiles(customers, sales, today))

    def build_facts() -> Table:
        return update_facts(lake, sales, master, customers, follow_tiers=follow_tiers)

    def build_inventory() -> Table:
        table = lake.table("marts", "dim_store_inventory")
        return table.overwrite(enrich_inventory(inventory, master))

    return staged_models + run_concurrently(
        lake.spark, [build_profiles, build_facts, build_inventory]
    )


def register_models(tables: list[Table], lake: Lake) -> dict[str, DataFrame]:
    """Register each model in the catalog as ``LAKE_LAYER.MODEL`` and as temp view ``MODEL``."""

    def register_model(table: Table) -> tuple[str, DataFrame]:
        layer = table.location.parent.name
        name = table.location.name
        model = catalog.register(table, lake.catalog_name(layer, name))
        model.createOrReplaceTempView(name)
        return name, model

    return dict(
        run_concurrently(
            lake.spark, [partial(register_model, table) for table in tables]
        )
    )


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Build and test all models; return the row count, control total and test counts for each."""
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    staging = {entity: raw.staging(entity) for entity in ENTITIES}
    models = register_models(build_models(staging, raw.master, lake, now.date()), lake)
    results = run_tests(get_declared_tests(now), {**models, "stores": raw.stores})
    test_counts = (
        lake.publish(results, "quality", "test_results")
        .groupBy("model")
        .agg(count("*").alias("run"), count_if(~col("passed")).alias("failed"))
    )
    model_totals = union_all(
        _compute_control_totals(name, df) for name, df in models.items()
    )
    return model_totals.join(test_counts, "model", "left").select(
        *model_totals.columns,
        zeroifnull("run").cast("int").alias("tests_run"),
        zeroifnull("failed").cast("int").alias("tests_failed"),
    )


def _compute_control_totals(name: str, df: DataFrame) -> DataFrame:
    amount = col(_CONTROL_COLUMNS[name]) if name in _CONTROL_COLUMNS else lit(None)
    return df.agg(
        lit(name).alias("model"),
        count("*").alias("row_count"),
        F.sum(amount).cast("decimal(32,2)").alias("control_total"),
    )
