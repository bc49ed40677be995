"""Exact substring deduplication using a distributed sparse suffix array.

Suffixes are sampled at anchors (see :mod:`tillhouse.llm.suffixes`), which misses no duplicates:

1. Shuffle a hash of each suffix's prefix. Suffixes with a unique prefix are pruned, so most of the
   text is never shuffled.
2. Range-partition the rest by prefix, using sampled boundaries. Each bucket sorts its suffixes with
   multikey quicksort and finds duplicates from their longest common prefixes.
3. A bucket's first and last prefixes may continue into adjacent buckets, and a very common passage
   can span many. Split their pieces and sort them again by longer prefixes, until only full
   windows, two per bucket, remain to be compared across bucket boundaries.

Every duplicate is verified byte for byte, and bucket sizes stay bounded regardless of data skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    when,
)

from tillhouse.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    is_duplicated,
    mix64,
    is_run_start,
    chunk_by_size,
    expand_segments,
)
from tillhouse.llm.columns import remove_spans, split_batches, text_or_empty
from tillhouse.llm.suffixes import AnchorConfig, SuffixArray, find_duplicate_spans
from tillhouse.llm.words import encode_utf8
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import bloom_filtered_join

Batches = Iterable[pa.RecordBatch]

PIECES_PER_BUCKET = 60_000

# Text segment size, and the number of segments over which equal prefixes are combined map-side.
_SEGMENT_BYTES = 1 << 17
_SEGMENTS_COMBINED = 512

# Key each text by both id and hash to tolerate null or duplicate ids.
_TEXT_KEY = ["id", "text_hash"]
_SPAN_SCHEMA = "id long, text_hash int, start long, stop long"
_PREFIX_SCHEMA = f"{_SPAN_SCHEMA}, lead long, shared boolean"
# A piece pending comparison or, if data is null, a confirmed duplicate span.
_CANDIDATE_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, data binary"


def remove_repeats(
    docs: DataFrame, length: int = 200, pieces_per_bucket: int = PIECES_PER_BUCKET
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    All occurrences are removed, whether they are in different rows or overlap in the same row.
    Matching runs on the original input and never crosses document boundaries. Adds the columns
    ``spans`` (maximal removed ranges, ``[start, stop)``), ``n_bytes``, ``n_removed`` and ``kept``.
    ``kept`` holds the remaining UTF-8 bytes and is binary because a removal may split a character.

    Texts shorter than ``length`` are unchanged. Duplicate rows count as duplicate text, and rows
    with a null id are processed like any other.

    :param pieces_per_bucket: number of suffixes sorted per task. Does not affect the result.
    """
    keyed = docs.select(
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        F.hash("text").alias("text_hash"),
        text_or_empty().cast("binary").alias("text"),
        struct("*").alias("row"),
    )
    anchoring = AnchorConfig.widest(length)
    candidates = _find_shared_prefix_pieces(keyed.drop("row"), anchoring)
    duplicate_spans = _merge_spans(
        _resolve_duplicate_spans(candidates, anchoring, pieces_per_bucket)
    )
    deduplicated = bloom_filtered_join(
        keyed, duplicate_spans, _TEXT_KEY, "left"
    ).select(
        "row",
        coalesce("spans", array()).alias("spans"),
        octet_length("text").cast("long").alias("n_bytes"),
        coalesce(remove_spans(col("text"), col("spans")), "text").alias("kept"),
    )
    deduplicated = deduplicated.withColumn(
        "n_removed", col("n_bytes") - octet_length("kept")
    )
    row = col("row")
    for name in ("spans", "n_bytes", "n_removed", "kept"):
        row = row.withField(name, col(name))
    return deduplicated.select(row.alias("row")).select("row.*")


def _find_shared_prefix_pieces(texts: DataFrame, anchoring: AnchorConfig) -> DataFrame:
    """Find pieces with a non-unique prefix hash. Spans here are ranges of window start offsets."""
    num_windows = greatest(octet_length("text") - anchoring.length + 1, lit(0))
    full_span = array(struct(lit(0).alias("start"), num_windows.alias("stop")))
    # Sort for determinism, so a retried task combines the same prefixes.
    sorted_texts = texts.sortWithinPartitions(*_TEXT_KEY).withColumn("spans", full_span)
    prefixes = sorted_texts.mapInArrow(
        partial(_hash_prefixes, anchoring), _PREFIX_SCHEMA
    )
    prefix_counts = prefixes.withColumn(
        "meetings", count("*").over(Window.partitionBy("lead"))
    )
    candidate_spans = _merge_spans(
        prefix_counts.filter(col("shared") | (col("meetings") > 1))
    )
    candidate_texts = bloom_filtered_join(texts, candidate_spans, _TEXT_KEY, "inner")
    pieces = candidate_texts.mapInArrow(
        partial(_extract_pieces, anchoring), _CANDIDATE_SCHEMA
    )
    return materialize(pieces, "pieces", compression="zstd")


def _resolve_duplicate_spans(
    candidates: DataFrame, anchoring: AnchorConfig, pieces_per_bucket: int
) -> DataFrame:
    """Return the already confirmed duplicate spans plus those found among the pending pieces."""
    is_pending = col("data").isNotNull()
    pieces = candidates.filter(is_pending)
    prefix = substring("data", col("anchor").cast("int") + 1, anchoring.lead)
    num_pieces = candidates.filter(col("anchor").isNotNull()).count()
    buckets = pieces.repartitionByRange(
        1 + num_pieces // pieces_per_bucket, prefix, *_TEXT_KEY, "start"
    )
    results = materialize(
        buckets.mapInArrow(
            partial(_find_bucket_duplicates, anchoring), _CANDIDATE_SCHEMA
        ),
        "sorted",
    )
    if anchoring.reach > 1:
        new_spans = _resolve_duplicate_spans(
            results, anchoring.finer(), pieces_per_bucket
        )
    else:
        occurrences = count("*").over(Window.partitionBy("data"))
        boundary_spans = (
            results.filter(is_pending)
            .withColumn("meetings", occurrences)
            .filter(col("meetings") > 1)
        )
        new_spans = union_all([results.filter(~is_pending), boundary_spans])
    return union_all([candidates.filter(col("anchor").isNull()), new_spans])


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans, and materialize one row per text."""
    preceding_rows = (
        Window.partitionBy(*_TEXT_KEY)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_max_stop = spans.withColumn("reached", F.max("stop").over(preceding_rows))
    after_gap = col("start") > col("reached")
    starts = array_append(collect_list(when(after_gap, col("start"))), F.min("start"))
    stops = array_append(collect_list(when(after_gap, col("reached"))), F.max("stop"))
    merged = arrays_zip(
        sort_array(starts).alias("start"), sort_array(stops).alias("stop")
    )
    return materialize(
        with_max_stop.groupBy(*_TEXT_KEY).agg(merged.alias("spans")), "spans"
    )


def _iter_pieces(
    anchoring: AnchorConfig, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray]]:
    """Yield the pieces for windows starting in ``spans``, a byte buffer and their offsets in it."""
    for batch in split_batches(batches):
        texts = encode_utf8(batch["text"])
        span_starts, span_stops = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        span_idx, steps = expand_segments(
            -((span_starts - span_stops) // _SEGMENT_BYTES)
        )
        rows = batch["spans"].value_parent_indices().to_numpy()[span_idx]
        offsets = span_starts[span_idx] + steps * _SEGMENT_BYTES
        sizes = (
            np.minimum(span_stops[span_idx] - offsets, _SEGMENT_BYTES)
            + anchoring.length
            - 1
        )
        for chunk in chunk_by_size(sizes, _SEGMENT_BYTES):
            segments = np.column_stack([rows, offsets, offsets + sizes])[chunk].tolist()
            data = b"".join(texts[row][start:stop] for row, start, stop in segments)
            segment_idx, starts, stops, anchors = anchoring.cut(data, sizes[chunk])
            shifts = (offsets[chunk] - lengths_to_offsets(sizes[chunk])[:-1])[
                segment_idx
            ]
            keys = {
                name: batch[name].take(rows[chunk][segment_idx]) for name in _TEXT_KEY
            }
            positions = {
                "start": starts + shifts,
                "stop": stops + shifts,
                "anchor": anchors - starts,
            }
            yield pa.record_batch(keys | positions), data, starts


def _hash_prefixes(anchoring: AnchorConfig, batches: Batches) -> Batches:
    """Hash each piece's prefix. Among local duplicates, all but the first get a salted hash."""

    def add_prefix_hash(
        pieces: pa.RecordBatch, data: bytes, starts: np.ndarray
    ) -> pa.RecordBatch:
        lengths = np.full(len(starts), anchoring.lead)
        prefix_hashes = hash_slices(data, starts + _get_piece_anchors(pieces), lengths)
        return pieces.drop_columns("anchor").append_column(
            "lead", pa.array(prefix_hashes)
        )

    hashed_batches = (
        add_prefix_hash(*chunk) for chunk in _iter_pieces(anchoring, batches)
    )
    for group in batched(hashed_batches, _SEGMENTS_COMBINED):
        pieces = pa.concat_batches(group)
        ids, text_hashes, starts, stops, prefix_hashes = (
            column.to_numpy() for column in pieces.columns
        )
        stops = stops - anchoring.length + 1
        _, first_idx, inverse, counts = np.unique(prefix_hashes, True, True, True)
        is_repeat = first_idx[inverse] != np.arange(len(prefix_hashes))
        is_contiguous = ~is_run_start(ids, text_hashes) & (starts == np.roll(stops, 1))
        run_starts = np.flatnonzero(
            ~(is_repeat & np.roll(is_repeat, 1) & is_contiguous)
        )
        salted = mix64(
            prefix_hashes[run_starts]
            + mix64(ids[run_starts].view(np.uint64))
            + run_starts.astype(np.uint64)
        )
        yield pa.record_batch(
            {
                "id": ids[run_starts],
                "text_hash": text_hashes[run_starts],
                "start": starts[run_starts],
                "stop": np.maximum.reduceat(stops, run_starts),
                "lead": np.where(
                    is_repeat[run_starts], salted, prefix_hashes[run_starts]
                ).view(np.int64),
                "shared": counts[inverse[run_starts]] > 1,
            }
        )


def _extract_pieces(anchoring: AnchorConfig, batches: Batches) -> Batches:
    for pieces, data, starts in _iter_pieces(anchoring, batches):
        bounds = zip(
            starts.tolist(), (starts + _get_piece_sizes(pieces)).tolist(), strict=True
        )
        texts = pa.array([data[start:stop] for start, stop in bounds], pa.binary())
        yield from _deduplicate_pieces(pieces.append_column("data", texts))


def _find_bucket_duplicates(anchoring: AnchorConfig, batches: Batches) -> Batches:
    """Yield a bucket's duplicate spans, plus finer pieces for its first and last prefixes."""
    if not (batches := list(batches)):
        return
    duplicate_spans, pieces = _deduplicate_pieces(pa.concat_batches(batches))
    yield duplicate_spans
    anchor_offsets = lengths_to_offsets(_get_piece_sizes(pieces))[
        :-1
    ] + _get_piece_anchors(pieces)
    suffixes = SuffixArray(
        b"".join(encode_utf8(pieces["data"])), anchor_offsets, anchoring.lead
    )
    prefix_ranks = suffixes.classes(anchoring.lead)
    is_boundary = (prefix_ranks == 1) | (prefix_ranks == prefix_ranks.max())

    interior = pieces.filter(is_duplicated(prefix_ranks) & ~is_boundary)
    piece_idx, starts, stops = find_duplicate_spans(
        encode_utf8(interior["data"]), _get_piece_anchors(interior), anchoring
    )
    yield _build_candidates(interior.take(piece_idx), starts, stops)

    boundary = pieces.filter(is_boundary)
    piece_idx, starts, stops, anchors = anchoring.finer().split(
        _get_piece_sizes(boundary), _get_piece_anchors(boundary)
    )
    for chunk in chunk_by_size(stops - starts, _SEGMENT_BYTES << 6):
        subpieces = _build_candidates(
            boundary.take(piece_idx[chunk]), starts[chunk], stops[chunk], anchors[chunk]
        )
        yield from _deduplicate_pieces(subpieces)


def _deduplicate_pieces(
    pieces: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of exact-duplicate pieces, and the distinct pieces to compare further."""
    codes = pieces["data"].dictionary_encode().indices.to_numpy()
    _, first_idx, inverse, counts = np.unique(codes, True, True, True)
    duplicates = pieces.filter(counts[inverse] > 1)
    return _build_candidates(duplicates, 0, _get_piece_sizes(duplicates)), pieces.take(
        first_idx
    )


def _build_candidates(
    pieces: pa.RecordBatch,
    starts: np.ndarray | int,
    stops: np.ndarray,
    anchors: np.ndarray | None = None,
) -> pa.RecordBatch:
    """Slice each piece to a smaller piece if ``anchors`` is given, otherwise to a duplicate span."""
    offsets = pieces["start"].to_numpy()
    columns = {name: pieces[name] for name in _TEXT_KEY} | {
        "start": offsets + starts,
        "stop": offsets + stops,
        "anchor": pa.nulls(len(pieces), pa.int64()),
        "data": pa.nulls(len(pieces), pa.binary()),
    }
    if anchors is not None:
        slices = zip(
            encode_utf8(pieces["data"]), starts.tolist(), stops.tolist(), strict=True
        )
        columns["data"] = pa.array(
            [data[start:stop] for data, start, stop in slices], pa.binary()
        )
        columns["anchor"] = anchors - starts
    return pa.record_batch(columns)


def _get_piece_sizes(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["stop"].to_numpy() - pieces["start"].to_numpy()


def _get_piece_anchors(pieces: pa.RecordBatch) -> np.ndarray:
    return pieces["anchor"].to_numpy()
