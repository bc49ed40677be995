"""Tests for WARC record parsing and revisit resolution, using synthetic archives."""

from __future__ import annotations

import gzip
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, lit

from tests.llm.texts import collect_by_id
from tests.support import to_sorted_rows
from tillhouse.llm.revisits import canonical_url, resolve_revisits
from tillhouse.llm.warc import parse_archives, read_archives

START = datetime(2024, 1, 1, tzinfo=UTC)
PROFILES = "http://netpreserve.org/warc/1.1/revisit/"


def make_warc_record(
    kind, record_id, path, minute, status, headers=(), body=b"", fields=()
) -> bytes:
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + body
    warc_date = (
        "never" if minute is None else f"{START + timedelta(minutes=minute):%FT%TZ}"
    )
    warc_headers = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {warc_date}",
        *fields,
    ]
    warc_headers += [f"WARC-Target-URI: http://example.com{path}"] if path else []
    lines = ["WARC/1.1", *warc_headers, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def make_response_record(
    record_id, path, minute, *headers, status=200, fields=()
) -> bytes:
    return make_warc_record(
        "response", record_id, path, minute, status, headers, record_id.encode(), fields
    )


def make_revisit_record(record_id, path, minute, *headers, fields=()) -> bytes:
    return make_warc_record(
        "revisit", record_id, path, minute, 304, headers, fields=fields
    )


def parse_and_resolve(spark, *records: bytes):
    files_df = spark.createDataFrame(
        [(b"".join(records),), (None,)], "content binary"
    ).coalesce(1)
    conflicting_columns = {
        name: lit("own") for name in ("outcome", "match", "canonical_url", "_salt")
    }
    return resolve_revisits(parse_archives(files_df).withColumns(conflicting_columns))


def test_file_round_trip_preserves_payloads(spark, tmp_path):
    bodies = {
        "empty": b"",
        "nested": b"\r\n\r\nWARC/1.1\r\n\xff\0",
        "long": b"x" * 9_000_000,
    }
    folded_headers = ["A: 1", " 2", "a: 3"]
    records = [
        make_warc_record("response", name, "/", 0, 200, folded_headers, body)
        for name, body in bodies.items()
    ]
    (tmp_path / "plain.warc").write_bytes(
        b"junk\n".join([*records, make_response_record("cut", "/", 0)[:-6]])
    )
    (tmp_path / "cut.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records)) + b"\x1f\x8b\x08"
    )
    records_df = read_archives(spark, str(tmp_path))
    complete_rows = [(name, False, body) for name, body in bodies.items()] * 2
    assert to_sorted_rows(records_df, "record_id", "truncated", "payload") == sorted(
        [*complete_rows, ("cut", True, b"c")]
    )
    first_record = collect_by_id(records_df.drop("payload"), "record_id")["empty"]
    assert (first_record["fetched_at"], first_record["http_headers"]) == (
        START,
        [("a", "1 2, 3")],
    )


def test_canonicalizes_url_variants(spark):
    expected = {
        "HTTP://Example.COM:80": "http://example.com/",
        " https://user@example.com:443/A?b=2&utm_source=x&a=1#top": "https://example.com/A?a=1&b=2",
        "https://example.com:80/?gclid=1": "https://example.com:80/",
        "no url": "no url",
        " ": None,
        None: None,
    }
    urls_df = spark.createDataFrame(
        [(url,) for url in expected], "url string"
    ).coalesce(1)
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_assigns_expected_outcome_to_each_revisit(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    result_df = parse_and_resolve(
        spark,
        *[make_response_record("old", "/a", 0, 'ETag: "1"', last_modified)] * 2,
        make_response_record(
            "new", "/a", 500, 'ETag: "2"', fields=["WARC-Payload-Digest: sha1:N"]
        ),
        make_response_record("error", "/a", 600, status=503),
        make_response_record(
            "part", "/a", 610, 'ETag: "2"', fields=["WARC-Truncated: length"]
        ),
        *[
            make_response_record(name, "/b", 0, 'ETag: W/"3"')
            for name in ("tie1", "tie2")
        ],
        make_revisit_record("early", "/a", -1),
        make_revisit_record("same instant", "/a", 500, 'ETag: "1"'),
        make_revisit_record("by date", "/a?utm_medium=x#y", 20, last_modified),
        *[make_revisit_record("latest", "/a", 9000, 'ETag: W/"2"')] * 2,
        make_revisit_record("stale", "/a", 700, 'ETag: "1"'),
        make_revisit_record(
            "other digest",
            "/a",
            700,
            'ETag: "2"',
            fields=["WARC-Payload-Digest: sha1:O"],
        ),
        make_revisit_record("unproven", "/a", 700, last_modified),
        make_revisit_record("no validator", "/b", 1),
        make_revisit_record("strong for weak", "/b", 1, 'ETag: "3"'),
        make_revisit_record(
            "by digest",
            "/b",
            1,
            fields=[f"WARC-Profile: {PROFILES}identical-payload-digest"],
        ),
        make_revisit_record("no url", None, 1),
        make_revisit_record("no time", "/a", None),
    )
    assert to_sorted_rows(
        result_df, "record_id", "outcome", "original_id", "payload"
    ) == [
        ("by date", "resolved", "old", b"old"),
        ("by digest", "other_profile", "tie2", None),
        ("early", "no_original", None, None),
        *[("latest", "resolved", "new", b"new")] * 2,
        ("no time", "incomplete", None, None),
        ("no url", "incomplete", None, None),
        ("no validator", "resolved", "tie2", b"tie2"),
        ("other digest", "validators_differ", "new", None),
        ("same instant", "resolved", "old", b"old"),
        ("stale", "validators_differ", "new", None),
        ("strong for weak", "validators_differ", "tie2", None),
        ("unproven", "validators_differ", "new", None),
    ]


def test_resolves_hot_url_and_merges_only_allowed_headers(spark):
    original_headers = (
        "Content-Length: 4",
        "Content-Type: text/html",
        "Age: 1",
        "Keep-Alive: 5",
        "Server: s",
    )
    revisit_headers = (
        "Content-Length: 0",
        "AGE: 2",
        "Connection: close, X-Hop",
        "X-Hop: 1",
        "Expires: 0",
    )
    records = [
        make_response_record(f"{minute:04}", "/", minute, *original_headers)
        for minute in range(0, 900, 97)
    ]
    records += [
        make_revisit_record(str(minute), "/", minute, *revisit_headers)
        for minute in range(1, 900)
    ]
    rows_by_id = collect_by_id(parse_and_resolve(spark, *records), "record_id")
    retained_headers = {
        "content-length": "4",
        "content-type": "text/html",
        "server": "s",
    }
    for minute in range(1, 900):
        assert rows_by_id[str(minute)]["payload"] == b"%04d" % ((minute - 1) // 97 * 97)
        assert dict(rows_by_id[str(minute)]["http_headers"]) == retained_headers | {
            "age": "2",
            "expires": "0",
        }


def test_empty_archive_has_no_revisits(spark):
    assert to_sorted_rows(parse_and_resolve(spark), "outcome") == []
