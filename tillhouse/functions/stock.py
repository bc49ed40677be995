"""Column expressions for inventory thresholds and stock status."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

# Threshold multipliers, applied to the minimum and maximum stock levels respectively.
LOW_STOCK_FACTOR = Decimal("1.5")
OVERSTOCK_FACTOR = Decimal("0.9")

# Status labels shown in reports, most urgent first.
RESTOCK_REQUIRED = "Restock Required"
LOW_STOCK = "Low Stock"
OVERSTOCKED = "Overstocked"
HEALTHY = "Healthy"


def low_stock_threshold() -> Column:
    """Return the unrounded quantity below which stock is low."""
    return col("min_stock_level") * lit(LOW_STOCK_FACTOR)


def overstock_threshold() -> Column:
    """Return the unrounded quantity above which a product is overstocked."""
    return col("max_stock_level") * lit(OVERSTOCK_FACTOR)


def needs_restock() -> Column:
    """Return whether the quantity is at or below the minimum level; false if either is null."""
    return coalesce(col("quantity") <= col("min_stock_level"), lit(False))


def stock_status() -> Column:
    """Return the most urgent applicable status. Null quantities are reported as healthy."""
    return (
        when(needs_restock(), RESTOCK_REQUIRED)
        .when(col("quantity") < low_stock_threshold(), LOW_STOCK)
        .when(col("quantity") > overstock_threshold(), OVERSTOCKED)
        .otherwise(HEALTHY)
    )
