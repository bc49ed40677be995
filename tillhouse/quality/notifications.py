"""Daily quality check that records monitor findings in an outbox, one notification per issue.

A notification is raised when its finding first appears and resolved when it clears. Email and
paging consumers read the rows that were raised or resolved at the time of a check.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    first,
    format_string,
    lit,
    struct,
    to_date,
    when,
)

from tillhouse.operators.joins import union_all
from tillhouse.operators.upsert import upsert
from tillhouse.periods import NOW, Period
from tillhouse.quality.completeness import check_load_arrivals
from tillhouse.quality.declared import check_raw_tables
from tillhouse.quality.monitoring import (
    BASELINE_DAYS,
    find_sales_gaps,
    with_volume_alerts,
)
from tillhouse.schemas import ENTITIES, LOADED_AT, SALES, Entity
from tillhouse.sources.lake import Lake, monthly_partitioning
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import NULL_PARTITION, Table

_FINDING_KEY = ["check_name", "subject"]
_UNRESOLVED_PARTITIONS = [f"month={NULL_PARTITION}"]


class ExpectedLoad(NamedTuple):
    """A load of one business day's rows that is expected in an entity's staging table."""

    entity: Entity
    day: date


def outbox_table(lake: Lake) -> Table:
    """Return the notifications table, partitioned by resolution month."""
    return lake.table("quality", "notifications", monthly_partitioning("resolved_at"))


def get_findings_as_of(
    raw: RawData, now: datetime, unresolved_loads: Collection[ExpectedLoad] = ()
) -> DataFrame:
    """Return failed data tests and load issues, based on the rows loaded as of ``now``.

    Loads are checked for the business day before ``now``. Missing loads from earlier days
    (``unresolved_loads``) are reported until a later load backfills them. A store without sales
    counts as a single finding from the first day of the gap until it reports again.
    """
    raw = RawData(raw.spark, raw.folder, loaded_before=now + timedelta(microseconds=1))
    yesterday = Period.day(now.date() - timedelta(days=1))
    still_missing = [
        _recheck_missing_load(raw, *load)
        for load in unresolved_loads
        if load.day < yesterday.first
    ]
    checks = {
        "data_test": _find_failed_tests(raw, now),
        "load_missing": union_all(
            [_find_loads_by_status("missing", raw, yesterday), *still_missing]
        ),
        "load_late": _find_loads_by_status("late", raw, yesterday),
        "load_volume": _find_volume_anomalies(raw, now.date()),
        "silent_store": _find_stores_without_sales(raw, yesterday),
    }
    return union_all(
        df.select(lit(name), "*").toDF(*_FINDING_KEY, "message")
        for name, df in checks.items()
    )


def update_outbox(outbox: Table, findings: DataFrame, now: datetime) -> None:
    """Raise notifications for new findings and resolve those that have cleared. Idempotent."""
    outbox.recover()
    raised = findings.withColumns(
        {"raised_at": lit(now), "resolved_at": lit(None).cast("timestamp")}
    )
    unresolved = outbox.create(like=raised).read(_UNRESOLVED_PARTITIONS)
    resolved = unresolved.select(*raised.columns).withColumn("resolved_at", lit(now))
    # A finding on both sides of the union is still open and needs no update.
    changes = (
        raised.union(resolved)
        .groupBy(*_FINDING_KEY)
        .agg(count("*").alias("sides"), first(struct(*raised.columns)).alias("row"))
        .filter("sides = 1")
        .select("row.*")
    )
    upsert(outbox, changes, [*_FINDING_KEY, "raised_at"], within=_UNRESOLVED_PARTITIONS)


def quality_notifications(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    now: datetime = NOW,
) -> DataFrame:
    """Run the data tests and the load and store checks, recording each issue once in the outbox."""
    outbox = outbox_table(Lake(spark, lake_root))
    update_outbox(
        outbox,
        get_findings_as_of(
            RawData(spark, data_dir), now, _get_unresolved_loads(outbox)
        ),
        now,
    )
    return outbox.read_rows()


def _find_failed_tests(raw: RawData, now: datetime) -> DataFrame:
    failed_tests = check_raw_tables(raw, now).filter("NOT passed")
    return failed_tests.select(
        concat_ws(".", "model", "column_name", "rule"),
        _format_message("%s of %s rows fail.", "failing_rows", "checked_rows"),
    )


def _get_unresolved_loads(outbox: Table) -> list[ExpectedLoad]:
    """Collect the loads still flagged as missing. There is at most one per table and day."""
    outbox.recover()
    if not outbox.exists():
        return []
    subjects = (
        outbox.read(_UNRESOLVED_PARTITIONS)
        .filter("check_name = 'load_missing'")
        .select("subject")
    )
    entities_by_table = {entity.staging_table: entity for entity in ENTITIES}
    table_days = (subject.split() for (subject,) in subjects.collect())
    return [
        ExpectedLoad(entities_by_table[table], date.fromisoformat(day))
        for table, day in table_days
    ]


def _find_loads_by_status(status: str, raw: RawData, day: Period) -> DataFrame:
    loads = check_load_arrivals(raw, day).filter(col("status") == status)
    return loads.select(
        _format_message("%s %s", "table_name", "business_day").alias("subject"),
        _format_message("The load of %s is %s.", "business_day", "status").alias(
            "message"
        ),
    )


def _recheck_missing_load(raw: RawData, entity: Entity, day: date) -> DataFrame:
    """Report a load as missing if ``day`` has no rows or under half the trailing daily mean.

    The threshold stops a few late-arriving rows from counting as a backfill.
    """
    lookback = Period.ending(day, BASELINE_DAYS + 1)
    is_recent = (col(LOADED_AT) >= lookback.first) & lookback.contains(
        entity.changed_at
    )
    recent_rows = raw.staging(entity).filter(is_recent)
    baseline_date = when(col(entity.changed_at) < day, to_date(entity.changed_at))
    received_count = count_if(baseline_date.isNull())
    is_missing = (received_count == 0) | (
        2 * received_count * count_distinct(baseline_date) < count(baseline_date)
    )
    subject = f"{entity.staging_table} {day}"
    message = f"The load of {day} is missing."
    finding = recent_rows.agg(is_missing.alias("too_few")).filter("too_few")
    return finding.select(lit(subject).alias("subject"), lit(message).alias("message"))


def _find_volume_anomalies(raw: RawData, load_date: date) -> DataFrame:
    volumes = (
        raw.staging(SALES)
        .filter(Period.ending(load_date, BASELINE_DAYS + 1).contains(LOADED_AT))
        .groupBy(to_date(LOADED_AT).alias("load_date"))
        .agg(count("*").alias("row_count"))
    )
    has_alert = col("volume_alert") & (col("load_date") == lit(load_date))
    message = _format_message(
        "%s rows came where %s are usual.", "row_count", "floor(usual_rows)"
    )
    subject = lit(f"{SALES.staging_table} {load_date - timedelta(days=1)}")
    return with_volume_alerts(volumes).filter(has_alert).select(subject, message)


def _find_stores_without_sales(raw: RawData, day: Period) -> DataFrame:
    return find_sales_gaps(raw.sales_of(day), raw.stores, day).select(
        col("store_id").cast("string"),
        _format_message("No sales came for %s.", "gap_end"),
    )


def _format_message(template: str, *expressions: str) -> Column:
    return format_string(
        template, *[F.expr(expr).cast("string") for expr in expressions]
    )
