"""Strict JSON object parsing with lenient field conversion.

Input must be exactly one complete object, or it parses to null. Fields are parsed as variants, so
a type mismatch affects only that field and can be distinguished from a missing field.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    explode,
    from_json,
    get,
    is_variant_null,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    size,
    timestamp_micros,
    transform,
    try_multiply,
    try_to_binary,
    when,
    xxhash64,
)

from tillhouse.schemas import MONEY_TYPE

_NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d{1,3})?\z"
_INTEGER_PATTERN = r"^([+-]?\d+)(\.0*)?\z"
_NON_STRING_PATTERN = r"^([-+\d.E]+|true|false|NaN|-?Infinity)\z|^[\[{]"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?\z"
)
_BASE64_PATTERN = r"^[A-Za-z0-9+/]{2,}={0,2}\z"

# A single 1,000-digit number makes the parser reject the whole document. After truncation to 300
# digits, oversized numbers still overflow and fractions retain enough precision.
_LONG_DIGITS_PATTERN = "[0-9]{300}"
_STRING_OR_LONG_DIGITS_PATTERN = (
    r'("(?:[^"\\]++|\\.)*+"?)|' + f"({_LONG_DIGITS_PATTERN})[0-9]+"
)


def parse_json_object(column: str, fields_ddl: str) -> Column:
    """Parse ``column`` into one struct per row, or null if it is not exactly one JSON object.

    ``from_json`` ignores content after the first value, so the input is wrapped in an array. The
    second and last element is a sentinel holding the input's hash, which input that closes the
    array early cannot forge. Returning a generator expression stops the optimizer from inlining
    the parse into every downstream filter.
    """
    checksum = xxhash64(column).cast("string")
    truncated = regexp_replace(column, _STRING_OR_LONG_DIGITS_PATTERN, "$1$2")
    sanitized = when(col(column).rlike(_LONG_DIGITS_PATTERN), truncated).otherwise(
        col(column)
    )
    wrapped = concat(
        lit('{"items":['), sanitized, lit(',{"_seal":'), checksum, lit("}]}")
    )
    options = {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"}
    schema = f"items array<struct<{fields_ddl}, _seal string>>, broken string"
    parsed = from_json(wrapped, schema, options)

    def extract_object(wrapper: Column) -> Column:
        items = wrapper["items"]
        has_valid_sentinel = (size(items) == 2) & (get(items, 1)["_seal"] == checksum)
        return when(wrapper["broken"].isNull() & has_valid_sentinel, get(items, 0))

    return explode(transform(array(parsed), extract_object))


def is_present(field: Column) -> Column:
    """Check whether a field is present and not JSON null."""
    return field.isNotNull() & ~is_variant_null(field)


def as_text(field: Column) -> Column:
    """Return a JSON string's value, or null for any other type, such as an unquoted NaN."""
    text = field.try_cast("string")
    # schema_of_variant is slow, so call it only when the text could represent a non-string value.
    return when(
        ~text.rlike(_NON_STRING_PATTERN) | (schema_of_variant(field) == "STRING"), text
    )


def as_integer(field: Column, kind: str) -> Column:
    """Parse an integer, quoted or not and in any notation. Return null unless it fits ``kind``."""
    text = field.try_cast("string")
    decimal_text = (
        regexp_extract(text, _NUMBER_PATTERN, 0)
        .try_cast("decimal(38,18)")
        .cast("string")
    )
    candidates = [
        regexp_extract(value, _INTEGER_PATTERN, 1).try_cast(kind)
        for value in (text, decimal_text)
    ]
    return coalesce(*candidates)


def as_money(field: Column) -> Column:
    """Parse a number, quoted or not, and round it half up to cents."""
    return regexp_extract(field.try_cast("string"), _NUMBER_PATTERN, 0).try_cast(
        MONEY_TYPE
    )


def as_iso_time(field: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    return regexp_extract(field.try_cast("string"), _ISO_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp"
    )


def as_epoch_time(field: Column) -> Column:
    """Parse a timestamp from Unix epoch milliseconds."""
    return timestamp_micros(try_multiply(as_integer(field, "bigint"), lit(1000)))


def as_packed_money(field: Column) -> Column:
    """Decode an amount from Base64-encoded cents (a big-endian two's-complement integer)."""
    raw_bytes = try_to_binary(
        regexp_extract(as_text(field), _BASE64_PATTERN, 0), lit("base64")
    )
    # Any valid amount fits in seven bytes. Extra leading bytes must be sign extension.
    hex_digits = regexp_extract(
        F.hex(raw_bytes), r"^(?:|0+(?=0)|F+(?=F))(.{2,14})\z", 1
    )
    shift_bits = 64 - 4 * length(hex_digits)
    left_aligned = call_function(
        "shiftleft", conv(hex_digits, 16, 10).cast("bigint"), shift_bits
    )
    cents = call_function("shiftright", left_aligned, shift_bits)
    return (cents.try_cast("decimal(10,0)") * lit(Decimal("0.01"))).cast(MONEY_TYPE)


def as_type(field: Column, kind: str) -> Column:
    """Convert a field to the primitive type ``kind``. Binary values are decoded from Base64."""
    if kind.endswith("int"):
        return as_integer(field, kind)
    if kind == "binary":
        return try_to_binary(as_text(field), lit("base64"))
    return as_text(field) if kind == "string" else field.try_cast(kind)
