"""Nightly pipeline: from the shop database through bronze and staging to the daily summary."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lag, lit

from tillhouse.periods import RETRY_DELAY, Period, nightly_run_time
from tillhouse.plans.daily_summary import merge_days, summary_table
from tillhouse.plans.facts import fact_table
from tillhouse.plans.staging import extract_and_load, take_over_loads
from tillhouse.plans.warehouse import build_models, register_models
from tillhouse.quality.declared import get_declared_tests
from tillhouse.quality.rules import run_tests
from tillhouse.schemas import ENTITIES, LOADED_AT
from tillhouse.session import run_concurrently
from tillhouse.sources.database import ShopSource
from tillhouse.sources.lake import Lake
from tillhouse.sources.master import MasterData
from tillhouse.sources.raw import RawData
from tillhouse.sources.staged import staging_table
from tillhouse.sources.table import Table, parse_partition_date

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRun:
    """The business days that a run covers and the load timestamp written to its rows."""

    days: Period
    time: datetime

    @classmethod
    def on_schedule(cls, days: Period) -> NightlyRun:
        """Return the run scheduled after the last day of the period."""
        return cls(days, nightly_run_time(days.last))

    def retry(self) -> NightlyRun:
        """Return a run for the same days, delayed by ``RETRY_DELAY``."""
        return NightlyRun(self.days, self.time + RETRY_DELAY)


# A backfill, a nightly run and its retry, and a regular nightly run.
FIRST_NIGHTS = (
    NightlyRun.on_schedule(Period.through(date(2024, 3, 1))),
    NightlyRun.on_schedule(Period.day(date(2024, 3, 2))),
    NightlyRun.on_schedule(Period.day(date(2024, 3, 2))).retry(),
    NightlyRun.on_schedule(Period.day(date(2024, 3, 3))),
)

# Default business days for ``audited_nights``.
_AUDITED_NIGHTS = Period(date(2024, 3, 2), date(2024, 3, 3))

_TEST_KEY = ["model", "column_name", "rule"]


def audit_table(lake: Lake) -> Table:
    """Return the table of data quality test results, partitioned by run."""
    return lake.table("quality", "test_history", {"run": "unix_micros(run_time)"})


def run_nightly(
    source: ShopSource,
    master: MasterData,
    lake: Lake,
    run: NightlyRun,
    *,
    audit: bool = True,
    follow_tiers: bool = False,
) -> None:
    """Extract and load the run's days, build and audit the models, and merge the daily summary.

    Every step overwrites or upserts, and staging rows are deduplicated downstream, so a run
    interrupted at any point is safe to retry. Models only process loads after their watermark, so
    picking up later source changes for a day requires a new run with a later timestamp.

    :param follow_tiers: also update existing facts with current customer tiers. This rewrites files
        across the whole history, so large warehouses should do it periodically rather than nightly.
    """
    _reject_backdated_run(run, lake)
    load_tasks = [
        partial(extract_and_load, source, e, run.days, lake, run.time) for e in ENTITIES
    ]
    staging = dict(zip(ENTITIES, run_concurrently(lake.spark, load_tasks), strict=True))
    log.info("Loaded the extracts through %s.", run.days.last)
    models = build_models(staging, master, lake, run.time.date(), follow_tiers)
    facts = fact_table(lake)
    sales = facts.read(facts.partitions_in(run.days))
    tasks = [partial(merge_days, summary_table(lake), sales, run.days, run.time)]
    if audit:
        tasks.append(partial(audit_models, models, master, lake, run.time))
    run_concurrently(lake.spark, tasks)
    log.info("Built the models and merged the summary through %s.", run.days.last)


def audit_models(
    models: list[Table], master: MasterData, lake: Lake, run_time: datetime
) -> None:
    """Register the models, test them by name and save the results. Failures are non-blocking."""
    models_by_name = {**register_models(models, lake), "stores": master.stores}
    results = run_tests(get_declared_tests(run_time), models_by_name)
    audit_table(lake).overwrite_partitions(
        results.select(lit(run_time).alias("run_time"), "*")
    )


def audited_nights(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    days: Period = _AUDITED_NIGHTS,
) -> DataFrame:
    """Run the pipeline for each day and return test results with run-over-run failure deltas.

    A lake with no audit history is first bootstrapped with earlier loads from raw staging tables.
    """
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    if not audit_table(lake).exists():
        start = nightly_run_time(days.first - timedelta(days=1))
        bootstrap_tasks = [
            partial(take_over_loads, raw, entity, lake, start) for entity in ENTITIES
        ]
        staging = dict(
            zip(ENTITIES, run_concurrently(spark, bootstrap_tasks), strict=True)
        )
        audit_models(
            build_models(staging, raw.master, lake, start.date()),
            raw.master,
            lake,
            start,
        )
    for day in map(Period.day, days):
        run_nightly(
            raw, raw.master, lake, NightlyRun.on_schedule(day), follow_tiers=True
        )
    results = audit_table(lake).read_rows()
    prev_failures = lag("failing_rows").over(
        Window.partitionBy(*_TEST_KEY).orderBy("run_time")
    )
    return results.withColumn("failing_change", col("failing_rows") - prev_failures)


def nightly_summary(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    runs: Sequence[NightlyRun] = FIRST_NIGHTS,
) -> DataFrame:
    """Execute each nightly run against the database exports and return the daily summary.

    The runs execute back to back, so the models are audited only after the last one.
    """
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    for run in runs:
        run_nightly(raw, raw.master, lake, run, audit=run is runs[-1])
    return summary_table(lake).read_rows()


def _reject_backdated_run(run: NightlyRun, lake: Lake) -> None:
    for entity in ENTITIES:
        table = staging_table(lake, entity)
        recent_partitions = [
            name
            for name in table.stored_partitions()
            if parse_partition_date(name) >= run.time.date()
        ]
        if (
            recent_partitions
            and not table.read(recent_partitions)
            .filter(col(LOADED_AT) > run.time)
            .isEmpty()
        ):
            raise ValueError(
                f"{entity.staging_table} holds loads from after {run.time}, so the models would "
                "pass over this run. Give it a later run time."
            )
