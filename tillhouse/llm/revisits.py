"""Resolve "not modified" revisit records in a web archive to their original payloads.

On an HTTP 304, a crawler stores a revisit record without a body. Its payload is that of the latest
earlier full response for the same URL, provided their validators match. Headers are then merged
following the HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join runs on metadata and is bucketed by time, so frequently fetched URLs do not cause
skew. Payloads are joined last, after filtering to those that are needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    lit,
    lower,
    map_filter,
    map_zip_with,
    nullif,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    split,
    substring_index,
    to_json,
    trim,
    when,
)

from tillhouse.operators.joins import salted_join
from tillhouse.operators.latest import get_first_per_key
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import apply_bloom_filter
from tillhouse.operators.sequences import as_of_join

# Connection-specific headers, which are never forwarded.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)
# Headers that describe the stored payload, so a revisit must not override them.
CONTENT_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "transfer-encoding",
)

_URL_PARTS_PATTERN = (
    r"^(?:([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*))?([^?#]*)(?:\?([^#]*))?"
)
_DEFAULT_PORT_PATTERN = r"^(http://.*):80$|^(https://.*):443$"
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid)(=|$)"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it is null or blank.

    Lowercases the scheme and host, sorts the query parameters, and removes the user info, default
    port, tracking parameters and fragment.
    """
    scheme, host, path, query = (
        regexp_extract(trim(url), _URL_PARTS_PATTERN, n) for n in (1, 2, 3, 4)
    )
    origin = regexp_replace(lower(concat(scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2")
    params = F.filter(
        split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = nullif(array_join(sort_array(params), "&"), lit(""))
    base_url = concat(origin, regexp_replace(path, "^$", "/"))
    return when(trim(url) != "", concat_ws("?", base_url, sorted_query))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit in ``records``, which must have the ``parse_archives`` schema.

    Each row has ``record_id``, ``url``, ``canonical_url``, ``fetched_at``, the ``original_id`` and
    ``original_fetched_at`` of the matched response, and an ``outcome``:

    - ``resolved``: the only outcome that sets ``http_headers``, ``payload`` and ``payload_sha256``.
    - ``other_profile``: its profile (or status, as a fallback) does not indicate "not modified".
    - ``incomplete``: the URL or timestamp is missing.
    - ``no_original``: no complete 200 response was fetched strictly before it.
    - ``validators_differ``: the page changed since that response, or cannot be confirmed unchanged.

    Ties between responses with the same timestamp go to the highest id. Duplicate responses are
    deduplicated, while duplicate revisits are preserved. Null headers are treated as empty.
    """
    digest = sha2("payload", 256).alias("payload_sha256")
    is_revisit = col("record_type") == "revisit"
    is_full_response = (col("record_type") == "response") & (col("http_status") == 200)
    is_full_response &= ~col("truncated").eqNullSafe(True) & col("payload").isNotNull()
    metadata = records.filter(is_revisit | is_full_response).select(
        *("record_id", "record_type", "url", "fetched_at", "profile", "payload_digest"),
        "http_status",
        coalesce("http_headers", create_map()).alias("http_headers"),
        canonical_url(col("url")).alias("canonical_url"),
        digest,
    )
    metadata = materialize(metadata, "records")
    revisits = metadata.filter(is_revisit)
    responses = metadata.filter(~is_revisit)
    classified = materialize(_classify_revisits(revisits, responses), "revisits")

    join_keys = ["payload_sha256"]
    payloads = apply_bloom_filter(
        records.filter(is_full_response).select(digest, "payload"),
        classified,
        join_keys,
    )
    joined = salted_join(
        classified, payloads.dropDuplicates(join_keys), join_keys, "record_id", "left"
    )
    return joined.select(*classified.columns, "payload")


def _classify_revisits(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    fetch_keys = ["canonical_url", "fetched_at"]
    originals = get_first_per_key(
        responses.select(
            *fetch_keys, "record_id", "payload_digest", "http_headers", "payload_sha256"
        ),
        fetch_keys,
        [
            desc("record_id"),
            "payload_sha256",
            to_json("http_headers"),
            "payload_digest",
        ],
    )
    matched = as_of_join(
        revisits,
        originals,
        ["canonical_url"],
        "fetched_at",
        "fetched_at",
        strictly_before=True,
    )
    has_not_modified_profile = col("profile").endswith("/server-not-modified")
    outcome = (
        when(
            ~coalesce(has_not_modified_profile, col("http_status").eqNullSafe(304)),
            "other_profile",
        )
        .when(col("canonical_url").isNull() | col("fetched_at").isNull(), "incomplete")
        .when(col("match").isNull(), "no_original")
        .when(_validators_match(col("match")), "resolved")
        .otherwise("validators_differ")
    )
    is_resolved = col("outcome") == "resolved"
    merged_headers = _merge_headers(col("match.http_headers"), col("http_headers"))
    return matched.withColumn("outcome", outcome).select(
        "record_id",
        "url",
        *fetch_keys,
        "outcome",
        col("match.record_id").alias("original_id"),
        col("match.fetched_at").alias("original_fetched_at"),
        when(is_resolved, merged_headers).alias("http_headers"),
        when(is_resolved, col("match.payload_sha256")).alias("payload_sha256"),
    )


def _validators_match(original: Column) -> Column:
    """Compare ETags if both records have one, otherwise Last-Modified. Digests must not differ.

    A strong ETag requires the same strong ETag, while a weak one only requires the same value. A
    revisit with no validators is assumed to match.
    """
    new = col("http_headers")
    old = original["http_headers"]
    same_etag = (new["etag"] == old["etag"]) | (
        new["etag"] == concat(lit("W/"), old["etag"])
    )
    same_last_modified = new["last-modified"] == old["last-modified"]
    has_no_validators = new["etag"].isNull() & new["last-modified"].isNull()
    digests = lower("payload_digest"), lower(original["payload_digest"])
    algorithms = [substring_index(digest, ":", 1) for digest in digests]
    same_digest = when(algorithms[0] == algorithms[1], digests[0] == digests[1])
    return coalesce(
        same_etag, same_last_modified, same_digest, has_no_validators
    ) & ~same_digest.eqNullSafe(False)


def _merge_headers(original_headers: Column, revisit_headers: Column) -> Column:
    def drop_hop_by_hop(headers: Column) -> Column:
        connection_options = split(
            lower(coalesce(headers["connection"], lit(""))), r"\s*,\s*"
        )
        return map_filter(
            headers,
            lambda name, _: ~name.isin(*HOP_BY_HOP_HEADERS)
            & ~array_contains(connection_options, name),
        )

    updates = map_filter(
        drop_hop_by_hop(revisit_headers), lambda name, _: ~name.isin(*CONTENT_HEADERS)
    )
    return map_zip_with(
        drop_hop_by_hop(original_headers),
        updates,
        lambda _, old, new: coalesce(new, old),
    )
