"""Sales tables whose schema evolves with their change log.

A record is accepted if its schema is fully compatible with the baseline. Each extra field that
such a schema declares becomes a column of both tables, with no code change. Other records are
quarantined with their raw text, so they can be replayed once the tables support them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_distinct,
    explode,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_filter,
    size,
    struct,
    to_json,
    when,
)

from tillhouse.functions import json_fields
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import cached
from tillhouse.schemas import SALES
from tillhouse.session import run_concurrently
from tillhouse.sources import layouts
from tillhouse.sources.lake import Lake
from tillhouse.sources.messages import (
    LOG_ORDER,
    MALFORMED,
    RECORD_KEY,
    UPSERT,
    decode_changes,
)
from tillhouse.sources.raw import RawData
from tillhouse.sources.table import Table
from tillhouse.streaming.deliveries import deduplicate_batch
from tillhouse.streaming.mirror import BY_SALE_DATE_AND_BATCH, ChangeFeed, MirrorTable
from tillhouse.streaming.runner import (
    BY_BATCH,
    StreamJob,
    with_batch_id,
    start_foreach_batch,
)

# The sales schema as originally declared by the change log.
SALES_BASELINE = (
    "transaction_id:string:false",
    "store_id:int64:true",
    "product_id:string:true",
    "customer_id:string:true",
    "quantity:int32:true",
    "unit_price:bytes:true",
    "total_amount:bytes:true",
    "transaction_date:int64:true",
    "payment_method:string:true",
)

_METADATA_COLUMNS = [*RECORD_KEY, *BY_SALE_DATE_AND_BATCH]
# A sale's extra fields are carried as a single JSON object until their types are known.
_SALES_WITH_EXTRA_FIELDS = replace(
    SALES, columns={**SALES.columns, "further": "string"}
)


class EvolvingSales:
    """``landed`` holds every accepted record once, and ``current`` the latest record per sale."""

    def __init__(self, log: DataFrame, lake: Lake, baseline: Sequence[str]) -> None:
        self.lake = lake
        self.landed = lake.table("bronze", "sales/evolving", BY_SALE_DATE_AND_BATCH)
        self.current = lake.table("silver", "sales/evolving", BY_SALE_DATE_AND_BATCH)
        self.held_back = lake.table("quarantine", "evolving_held_back", BY_BATCH)
        self._records = _validate_records(log, baseline)
        valid_feed = ChangeFeed(
            self._records.filter("reason IS NULL"),
            _SALES_WITH_EXTRA_FIELDS,
            (),
            first_decides=False,
        )
        self._mirror = MirrorTable(valid_feed, self.current, lake)

    def start(self, every: timedelta | None) -> StreamJob:
        """Start consuming the log. The job's result is a column profile of both tables."""
        raw_cols = [
            when(isnotnull("reason"), col(c)).alias(c) for c in ("msg_key", "msg_value")
        ]
        columns = [
            *RECORD_KEY,
            "msg_time",
            "change_type",
            *_SALES_WITH_EXTRA_FIELDS.columns,
            "reason",
            *raw_cols,
        ]
        combined_df = union_all(
            [self._records.select(*columns), self._mirror.decisions()]
        )
        query = start_foreach_batch(
            combined_df, self._store, self.lake, "evolving_sales", every
        )
        tables = {"landed": self.landed, "current": self.current}
        return StreamJob(
            [query], lambda: union_all(_profile_table(*item) for item in tables.items())
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df, decisions_df = (
            batch_df.filter(f"homes IS {null_check}")
            for null_check in ("NULL", "NOT NULL")
        )
        with cached(
            deduplicate_batch(incoming_df, batch_id, self.lake, "evolving_sales")
        ) as records_df:
            valid_df = records_df.filter(
                isnull("reason") & (col("change_type") == UPSERT)
            )
            extra_cols = [
                _cast_field(*field) for field in self._further_fields(valid_df).items()
            ]
            rejected_df = records_df.filter(isnotnull("reason"))
            outputs = {
                self.landed: valid_df.select(*RECORD_KEY, *SALES.columns, *extra_cols),
                self.held_back: rejected_df[
                    [*RECORD_KEY, "msg_time", "msg_key", "msg_value", "reason"]
                ],
            }
            mirror = replace(
                self._mirror, shape=lambda df: df.select(*SALES.columns, *extra_cols)
            )
            writes = [
                partial(table.overwrite_partitions, with_batch_id(df, batch_id))
                for table, df in outputs.items()
            ]
            writes.append(
                partial(mirror.apply, decisions_df, batch_id, keep_removed=False)
            )
            run_concurrently(self.lake.spark, writes)

    def _further_fields(self, valid_df: DataFrame) -> dict[str, str]:
        """Map the stored and newly declared extra columns to the first type seen for each."""
        stored_fields = (
            self.landed.read(partitions=[]).dtypes if self.landed.exists() else []
        )
        parsed = from_json(
            "further", "declared array<struct<field string, type string>>"
        )
        declared_fields = (
            valid_df.select(inline(parsed["declared"])).dropna().distinct().collect()
        )
        incoming_fields = [
            (name, layouts.COLUMN_TYPES.get(dtype, "string"))
            for name, dtype in sorted(declared_fields)
        ]
        extra_fields = {}
        seen_names = {*SALES.columns, *_METADATA_COLUMNS}
        for name, dtype in [*stored_fields, *incoming_fields]:
            if name.lower() not in seen_names:
                extra_fields[name] = dtype
                seen_names.add(name.lower())
        return extra_fields


def start_evolving_sales(
    log: DataFrame,
    lake: Lake,
    every: timedelta | None = None,
    baseline: Sequence[str] = SALES_BASELINE,
) -> StreamJob:
    """Maintain the landed and current sales tables, adding columns as optional fields appear."""
    return EvolvingSales(log, lake, baseline).start(every)


def evolving_sales(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    baseline: Sequence[str] = (),
) -> DataFrame:
    """Ingest the sales change log with schema evolution and return counts for each column.

    ``baseline`` defaults to the schema of the log's earliest record.
    """
    raw = RawData(spark, data_dir)
    lake = Lake(spark, lake_root)
    baseline = baseline or infer_baseline_schema(raw.table("sales_cdc"))
    return start_evolving_sales(
        raw.stream("sales_cdc"), lake, baseline=baseline
    ).finish()


def infer_baseline_schema(log: DataFrame) -> list[str]:
    """Return the fields of the first record that declares any, ordered by time then log position."""
    envelope = json_fields.parse_json_object(
        "msg_value", layouts.ENVELOPE_SCHEMA_DDL
    ).alias("envelope")
    with_schema_df = log.select("*", envelope).filter(
        size("envelope.schema.fields") > 0
    )
    earliest_df = with_schema_df.orderBy("msg_time", *LOG_ORDER).limit(1)
    fields = layouts.format_field_specs(
        layouts.extract_declared_schema(col("envelope"))
    )
    return [field for (field,) in earliest_df.select(explode(fields)).collect()]


def _validate_records(log: DataFrame, baseline: Sequence[str]) -> DataFrame:
    """Decode the records, adding their extra fields as ``further`` and any quarantine ``reason``."""
    envelope_ddl = f"{layouts.ENVELOPE_SCHEMA_DDL}, payload map<string, variant>"
    envelope = json_fields.parse_json_object("msg_value", envelope_ddl).alias(
        "envelope"
    )
    schema = layouts.extract_declared_schema(col("envelope"))
    is_compatible = (size(schema) > 0) & layouts.is_fully_compatible(
        schema, layouts.parse_field_specs(baseline)
    )
    reason = when(col("change_type") == MALFORMED, MALFORMED).when(
        (col("change_type") == UPSERT) & ~is_compatible.eqNullSafe(True), "incompatible"
    )
    extra_fields = F.filter(schema, lambda field: ~field["field"].isin(*SALES.columns))
    extra_names = col("declared")["field"]
    extra_values = map_filter(
        "envelope.payload", lambda name, _: array_contains(extra_names, name)
    )
    extra_json = to_json(struct("declared", extra_values.alias("values")))
    decoded_df = (
        decode_changes(log, SALES)
        .select("*", envelope)
        .withColumn("declared", extra_fields)
    )
    return decoded_df.withColumns({"reason": reason, "further": extra_json})


def _cast_field(name: str, kind: str) -> Column:
    value = from_json("further", "values map<string, variant>")["values"][name]
    return json_fields.as_type(value, kind).alias(name)


def _profile_table(name: str, table: Table) -> DataFrame:
    df = table.read().drop(*_METADATA_COLUMNS)
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(column not in SALES.columns).alias("added"),
            count("*").alias("row_count"),
            count(f"`{column}`").alias("filled_rows"),
            count_distinct(f"`{column}`").alias("distinct_values"),
        )
        for column in df.columns
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
