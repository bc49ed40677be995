"""Executor-side substring deduplication: suffix sampling, sorting and comparison.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position
with the smallest hash among its first few, so equal windows have the same anchor offset, and
adjacent windows usually share an anchor. A *piece* is the text covered by the windows that share
an anchor. The suffix at the anchor represents them all, and its *prefix* (``lead``) is the part
contained in every window that could have that anchor. Equal windows therefore belong to pieces
with equal prefixes.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    sliding_uint64,
    is_duplicated,
    is_run_start,
    expand_segments,
)


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for windows of ``length`` bytes, anchored within their first ``reach`` positions."""

    length: int
    reach: int

    @classmethod
    def widest(cls, length: int) -> AnchorConfig:
        """Return a config with sparse anchors and prefixes long enough to avoid chance matches."""
        return cls(length, length - max(length // 4, 1) + 1)

    @property
    def lead(self) -> int:
        """The prefix length: the number of bytes from an anchor that all its windows contain."""
        return self.length - self.reach + 1

    def finer(self) -> AnchorConfig:
        """Return a config with fewer windows per anchor and longer prefixes, up to a full window."""
        is_widest = self == AnchorConfig.widest(self.length)
        return AnchorConfig(self.length, isqrt(self.reach) if is_widest else 1)

    def cut(self, data: bytes, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split concatenated texts into pieces.

        Returns each piece's text index, and its start, stop and anchor offsets in ``data``.
        """
        offsets = lengths_to_offsets(sizes)
        keys = sliding_uint64(data) * (
            GOLDEN_GAMMA << np.uint64(8 * max(8 - self.lead, 0))
        )
        keys &= np.uint64(0xFFFFFFFF << 32)
        keys |= np.arange(len(data), dtype=np.uint64)
        covered = 1
        while covered < self.reach:
            step = min(covered, self.reach - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        is_piece_start = is_run_start(keys)
        is_piece_start[offsets[offsets < len(keys)]] = True
        starts = np.flatnonzero(is_piece_start)
        text_idx = np.searchsorted(offsets, starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(keys)) + self.length - 1, offsets[text_idx + 1]
        )
        has_full_window = stops - starts >= self.length
        anchors = keys[starts[has_full_window]].astype(np.uint32).astype(np.int64)
        return (
            text_idx[has_full_window],
            starts[has_full_window],
            stops[has_full_window],
            anchors,
        )

    def split(self, sizes: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, ...]:
        """Split wider pieces and return each subpiece's parent index, start, stop and anchor.

        Split points are relative to the old anchor, so equal windows still get equal anchors.
        """
        min_offsets = anchors - (sizes - self.length)
        piece_idx, steps = expand_segments(
            anchors // self.reach - min_offsets // self.reach + 1
        )
        new_anchors = (
            anchors[piece_idx]
            - (min_offsets[piece_idx] // self.reach + steps) * self.reach
        )
        starts = np.maximum(new_anchors - self.reach + 1, 0)
        return (
            piece_idx,
            starts,
            np.minimum(new_anchors + self.length, sizes[piece_idx]),
            new_anchors,
        )


class SuffixArray:
    """Sparse suffix array, sorted by at least the first ``depth`` bytes of each suffix.

    :ivar order: the suffix indices in lexicographic order.
    :ivar shared: the longest common prefix (LCP) length of each suffix and its predecessor.
    """

    def __init__(self, data: bytes, starts: np.ndarray, depth: int) -> None:
        width = depth // 8 * 8 + 8
        prefixes = sliding_window_view(
            np.frombuffer(data + bytes(width), np.uint8), width
        )[starts]
        self.order = multikey_quicksort(prefixes.view(">u8").astype(np.uint64))
        mismatches = np.diff(prefixes[self.order], axis=0) != 0
        mismatches[:, -1] = True
        self.shared = np.concatenate([[-1], mismatches.argmax(axis=1)])[: len(starts)]

    def classes(self, depth: int) -> np.ndarray:
        """Return the 1-based dense rank of each suffix by its first ``depth`` bytes."""
        ranks = np.empty(len(self.order), np.int64)
        ranks[self.order] = np.cumsum(self.shared < depth)
        return ranks


def multikey_quicksort(tokens: np.ndarray) -> np.ndarray:
    """Return the indices that sort a matrix's rows lexicographically (Bentley and Sedgewick, 1997).

    Each partition is split three ways around a pivot token, and rows equal to the pivot advance to
    their next token. Each step is vectorized across all partitions.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(tokens))
    starts, sizes, depths = np.array([[0], [len(tokens)], [0]])
    while (unsorted := (sizes > 1) & (depths < tokens.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        partition_idx, offsets = expand_segments(sizes)
        positions = starts[partition_idx] + offsets
        rows = order[positions]
        keys = tokens[rows, depths[partition_idx]]
        pivots = keys[lengths_to_offsets(sizes)[:-1] + rng.integers(sizes)][
            partition_idx
        ]
        subpartition_idx = 3 * partition_idx + (keys >= pivots) + (keys > pivots)
        order[positions] = rows[np.argsort(subpartition_idx, kind="stable")]
        subpartition_sizes = np.bincount(
            subpartition_idx, minlength=3 * len(sizes)
        ).reshape(-1, 3)
        starts = (
            starts[:, None] + subpartition_sizes.cumsum(axis=1) - subpartition_sizes
        ).ravel()
        sizes = subpartition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def find_duplicate_spans(
    pieces: list[bytes], anchors: np.ndarray, anchoring: AnchorConfig
) -> tuple[np.ndarray, ...]:
    """Return the piece index, start and stop of each run of windows also found in another piece.

    Two windows with the same anchor offset are equal if they match both forward from the anchor to
    the window end and backward from the anchor to the window start.
    """
    data = b"".join(pieces)
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    anchor_offsets = lengths_to_offsets(sizes)[:-1] + anchors
    forward = SuffixArray(data, anchor_offsets, anchoring.length)
    backward = SuffixArray(data[::-1], len(data) - anchor_offsets, anchoring.reach)
    duplicate_mask = np.zeros((len(pieces), anchoring.reach + 2), bool)
    for lookback in range(anchoring.reach):
        starts = anchors - lookback
        candidate_idx = np.flatnonzero(
            (starts >= 0) & (starts + anchoring.length <= sizes)
        )
        window_keys = forward.classes(
            anchoring.length - lookback
        ) << 32 | backward.classes(lookback)
        candidate_idx = candidate_idx[is_duplicated(window_keys[candidate_idx])]
        duplicate_mask[candidate_idx, starts[candidate_idx] + 1] = True
    piece_idx, run_bounds = np.nonzero(np.diff(duplicate_mask, axis=1))
    return piece_idx[::2], run_bounds[::2], run_bounds[1::2] - 1 + anchoring.length
