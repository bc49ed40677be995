"""Read records from uncompressed or gzipped web archives (WARC, ISO 28500)."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, lit, lower, try_to_timestamp

_HEADERS_TYPE = pa.map_(pa.string(), pa.string())
_PARSED_TYPE = pa.struct(
    {
        "fields": _HEADERS_TYPE,
        "cut_short": pa.bool_(),
        "http_status": pa.int32(),
        "http_headers": _HEADERS_TYPE,
        "payload": pa.binary(),
    }
)
_PARSED_DDL = (
    "fields map<string,string>, cut_short boolean, http_status int, "
    "http_headers map<string,string>, payload binary"
)
_BATCH_BYTES = 8 << 20
_GZIP_MAGIC = b"\x1f\x8b"
_STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})")
_EMPTY_LINE = re.compile(rb"\n\r?\n")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read all WARC records at a path. Tasks load whole files, so each must be under 2 GB."""
    return parse_archives(spark.read.format("binaryFile").load(path))


def parse_archives(files: DataFrame) -> DataFrame:
    """Parse the binary ``content`` of WARC files into one row per record.

    The columns are ``record_id``, ``record_type``, ``url``, ``fetched_at``, ``profile``,
    ``payload_digest``, ``truncated``, ``http_status``, ``http_headers`` (keyed by lowercase name)
    and ``payload``. Missing or malformed fields are null. Bytes between records are skipped, and a
    corrupt archive is read as far as possible. Null or empty content yields no records.
    """
    get_field = col("fields").getItem
    return (
        files.select(col("content").cast("binary"))
        .mapInArrow(_parse_batches, _PARSED_DDL)
        .select(
            get_field("warc-record-id").alias("record_id"),
            lower(get_field("warc-type")).alias("record_type"),
            btrim(get_field("warc-target-uri"), lit("<>")).alias("url"),
            try_to_timestamp(get_field("warc-date")).alias("fetched_at"),
            get_field("warc-profile").alias("profile"),
            get_field("warc-payload-digest").alias("payload_digest"),
            (col("cut_short") | get_field("warc-truncated").isNotNull()).alias(
                "truncated"
            ),
            "http_status",
            "http_headers",
            "payload",
        )
    )


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for content in (
        cell.as_py() or b"" for batch in batches for cell in batch["content"]
    ):
        for fields, length, block in _records(content):
            rows.append((fields, len(block) != length, *_parse_http_response(block)))
            buffered_bytes += len(block) + 1000
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _PARSED_TYPE))
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _PARSED_TYPE))


def _records(content: bytes) -> Iterator[tuple[dict[str, str], int | None, bytes]]:
    """Yield the header fields, declared length and content block of each record."""
    stream = io.BytesIO(content)
    if content.startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    with suppress(EOFError, gzip.BadGzipFile, zlib.error):
        for line in stream:
            if line.startswith(b"WARC/"):
                fields = _parse_headers(takewhile(bytes.strip, stream))
                raw_length = fields.get("content-length", "")
                length = (
                    int(raw_length) if re.fullmatch("[0-9]{1,9}", raw_length) else None
                )
                yield fields, length, stream.read(length or 0)


def _parse_http_response(block: bytes) -> tuple[int | None, dict[str, str], bytes]:
    """Return the HTTP status, headers and body. Any other block is returned whole as the body."""
    if not (status_match := _STATUS_LINE.match(block)):
        return None, {}, block
    head, *body = _EMPTY_LINE.split(block, maxsplit=1)
    return int(status_match[1]), _parse_headers(head.splitlines()[1:]), b"".join(body)


def _parse_headers(lines: Iterable[bytes]) -> dict[str, str]:
    """Parse headers, joining folded lines with a space and repeated headers with a comma."""
    headers: dict[str, str] = {}
    name = None
    for line in (raw.decode(errors="replace") for raw in lines):
        if line.startswith((" ", "\t")) and name:
            headers[name] += " " + line.strip()
        elif ":" in line:
            name, _, value = line.partition(":")
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers
