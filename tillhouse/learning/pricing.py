"""Estimate price elasticity from sale quantities and discounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, log, var_pop, when

from tillhouse.functions.measures import safe_divide
from tillhouse.sources.raw import RawData

MIN_OBSERVATIONS = 30


def fit_elasticities(facts: DataFrame) -> DataFrame:
    """Fit an OLS regression of log(quantity) on log(unit price / list price) per category.

    Estimates are null if there are too few sales, or if relative price or quantity is constant.
    """

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    # Whole cents are exact as doubles, so equal discounts produce identical ratios.
    relative_price = safe_divide(col("unit_price") * 100, col("list_price") * 100)
    observations = facts.filter(
        "quantity > 0 AND unit_price > 0 AND list_price > 0"
    ).select(
        "product_category", log(relative_price).alias("x"), log("quantity").alias("y")
    )
    can_fit = (count("*") >= MIN_OBSERVATIONS) & has_variance("x") & has_variance("y")
    slope = safe_divide(covar_pop("x", "y"), var_pop("x"))
    return observations.groupBy("product_category").agg(
        count("*").alias("sale_count"),
        when(can_fit, slope).alias("elasticity"),
        when(can_fit, avg("y") - slope * avg("x")).alias("intercept"),
        when(can_fit, slope * safe_divide(covar_pop("x", "y"), var_pop("y"))).alias(
            "r_squared"
        ),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's price elasticity from quantity per sale and discount off list."""
    return fit_elasticities(RawData(spark, data_dir).facts)
