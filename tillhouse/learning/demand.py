"""Daily demand forecasts per store and category, and Croston rates for intermittent demand."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from statistics import median

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    datediff,
    get,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tillhouse.functions.dates import sale_date
from tillhouse.functions.measures import safe_divide
from tillhouse.operators.joins import join_on
from tillhouse.operators.reuse import materialize
from tillhouse.periods import TRADING_DAYS, Period
from tillhouse.schemas import STORE_PRODUCT_KEY
from tillhouse.sources.raw import RawData

# Smoothing factor for Croston's method: the weight of each new observation.
SMOOTHING = 0.1

# Lookback window for the median chain-wide volume per weekday.
RECENT_WEEKS = 8
# When computing shares, cap each day's volume at this multiple of the daily median.
PEAK_DAY_LIMIT = 2

_SERIES_KEYS = ["store_id", "product_category"]


def compute_croston_rates(facts: DataFrame, period: Period) -> DataFrame:
    """Compute the smoothed demand size, demand interval and their ratio per store and product.

    The recurrence runs over daily totals, so each array has at most one entry per day of the period.
    """

    def smooth(level: Column, value: Column) -> Column:
        return coalesce(
            (1 - SMOOTHING) * level + SMOOTHING * value, value.cast("double")
        )

    def update_state(state: Column, demand: Column) -> Column:
        return struct(
            demand["day"].alias("day"),
            smooth(state["units"], demand["units"]).alias("units"),
            smooth(state["gap"], datediff(demand["day"], state["day"])).alias("gap"),
        )

    null_double = lit(None).cast("double")
    day_before_start = lit(period.first - timedelta(days=1))
    initial_state = struct(
        day_before_start.alias("day"),
        null_double.alias("units"),
        null_double.alias("gap"),
    )
    return (
        _filter_demand(facts, period)
        .groupBy(*STORE_PRODUCT_KEY, sale_date().alias("day"))
        .agg(F.sum("quantity").alias("units"))
        .groupBy(*STORE_PRODUCT_KEY)
        .agg(sort_array(collect_list(struct("day", "units"))).alias("days"))
        .withColumn("state", aggregate("days", initial_state, update_state))
        .select(
            *STORE_PRODUCT_KEY,
            size("days").alias("demand_days"),
            col("state.units").alias("smoothed_units"),
            col("state.gap").alias("smoothed_gap"),
            safe_divide("state.units", "state.gap").alias("daily_demand"),
        )
    )


def forecast_units(facts: DataFrame, training: Period, horizon: Period) -> DataFrame:
    """Return forecast and actual units per store, category and day of the horizon.

    Individual series are too sparse to show weekly seasonality, so the forecast is top-down: the
    median chain-wide volume for the weekday times the series' share of that volume. Medians and a
    cap on peak days make both factors robust to promotions and holidays.
    """
    daily = _filter_demand(facts, Period(training.first, horizon.last)).groupBy(
        *_SERIES_KEYS, sale_date()
    )
    daily = materialize(daily.agg(F.sum("quantity").alias("units")), "daily-units")
    history = daily.filter(training.contains("sale_date"))
    observed_units = dict(history.groupBy("sale_date").sum("units").collect())
    units_by_day = {day: observed_units.get(day, 0) for day in training}

    daily_cap = PEAK_DAY_LIMIT * median(observed_units.values() or [1])
    weights = {
        day: min(1.0, daily_cap / max(units, 1)) for day, units in units_by_day.items()
    }
    weighted_total = sum(weights[day] * units for day, units in units_by_day.items())
    # Decimal weights keep the sums, and therefore the forecasts, independent of row order.
    weighted_units = col("units") * _lookup_by_day(weights, "sale_date").cast(
        "decimal(10,9)"
    )
    shares = history.groupBy(*_SERIES_KEYS).agg(
        safe_divide(F.sum(weighted_units), lit(weighted_total)).alias("share")
    )

    chain_forecast = {
        day: _median_weekday_volume(units_by_day, day.weekday()) for day in horizon
    }
    grid = shares.withColumn("sale_date", horizon.each_day())
    actual = daily.filter(horizon.contains("sale_date"))
    return join_on(
        grid, actual, [*_SERIES_KEYS, "sale_date"], "left", match_nulls=True
    ).select(
        *_SERIES_KEYS,
        col("sale_date").alias("forecast_date"),
        zeroifnull("units").alias("actual_units"),
        (col("share") * _lookup_by_day(chain_forecast, "sale_date")).alias(
            "forecast_units"
        ),
    )


def intermittent_demand_rate(
    spark: SparkSession, data_dir: str, period: Period = TRADING_DAYS
) -> DataFrame:
    """Estimate daily demand per store and product, including products that sell intermittently."""
    return compute_croston_rates(RawData(spark, data_dir).facts, period)


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    period: Period = TRADING_DAYS,
    backtest_days: int = 14,
) -> DataFrame:
    """Backtest daily unit forecasts per store and category against the period's last days."""
    horizon = Period.ending(period.last, backtest_days)
    return forecast_units(
        RawData(spark, data_dir).facts, period.before(horizon.first), horizon
    )


def _filter_demand(facts: DataFrame, period: Period) -> DataFrame:
    return facts.filter((col("quantity") > 0) & period.contains("transaction_date"))


def _median_weekday_volume(units_by_day: Mapping[date, int], weekday: int) -> float:
    weekday_units = [
        units for day, units in units_by_day.items() if day.weekday() == weekday
    ]
    return float(median(weekday_units[-RECENT_WEEKS:] or units_by_day.values()))


def _lookup_by_day(values: Mapping[date, float], date_column: str) -> Column:
    """Look up ``date_column`` in ``values``, whose keys must be consecutive ascending dates."""
    return get(lit(list(values.values())), datediff(date_column, lit(min(values))))
