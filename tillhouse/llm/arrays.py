"""Vectorised ragged-array and hashing utilities for processing row batches within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_segments(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and position in its segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always true."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Test each value for membership in a sorted array using binary search."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def label_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node with the lowest ID in its connected component. ``edges`` has shape (2, n)."""
    roots = np.arange(num_nodes)
    while ((edge_roots := roots[edges])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices whose total size exceeds ``limit`` by at most one row."""
    starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def sliding_uint64(data: bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each slice of ``data``. Slices must be non-empty."""
    chunk_counts = (lengths + 7) >> 3
    slice_ids, chunk_indices = expand_segments(chunk_counts)
    chunks = sliding_uint64(data)[starts[slice_ids] + 8 * chunk_indices]
    remaining_bytes = lengths[slice_ids] - 8 * chunk_indices
    chunks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    chunks += remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
    return np.add.reduceat(mix64(chunks), lengths_to_offsets(chunk_counts)[:-1])


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    row_indices: np.ndarray, values: pa.Array, num_rows: int
) -> pa.ListArray:
    """Group values into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
