"""The layouts that change records declare: lists of ``field``, ``type`` and ``optional``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    coalesce,
    concat,
    concat_ws,
    forall,
    lit,
    sort_array,
    struct,
    transform,
)

# The part of a record's envelope that holds its layout.
ENVELOPE_SCHEMA_DDL = (
    "schema struct<fields array<struct<field string, type string, optional string>>>"
)

# The column type for each type that a layout can declare.
COLUMN_TYPES = {
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "float32": "float",
    "double": "double",
    "float64": "double",
    "boolean": "boolean",
    "string": "string",
    "bytes": "binary",
}


def extract_declared_schema(envelope: Column) -> Column:
    """The fields that an envelope declares, in order. One that doesn't say is not optional."""

    def with_default(field: Column) -> Column:
        return field.withField("optional", coalesce(field["optional"], lit("false")))

    return sort_array(transform(envelope["schema"]["fields"], with_default))


def parse_field_specs(fields: Sequence[str]) -> Column:
    """The layout of some fields, each written like ``quantity:int32:true``."""
    parts = [struct(*map(lit, field.rsplit(":", 2))) for field in fields]
    return array(*parts).cast(
        "array<struct<field string, type string, optional string>>"
    )


def format_field_specs(layout: Column | str) -> Column:
    """The fields of a layout in that written form, sorted."""

    def written(field: Column) -> Column:
        return concat_ws(":", field["field"], field["type"], field["optional"])

    return sort_array(transform(layout, written))


def is_fully_compatible(one: Column | str, other: Column | str) -> Column:
    """Each side can read the other if they differ only in optional fields that one side lacks."""
    added = array_except(one, other)
    removed = array_except(other, one)
    all_optional = forall(
        concat(added, removed), lambda field: field["optional"] == "true"
    )
    return all_optional & ~arrays_overlap(added["field"], removed["field"])
