"""SetSketch (Ertl, 2021): a mergeable set sketch with locality-sensitive registers.

Each element generates an ascending sequence of exponentially spaced points, each assigned to a
random register. A register stores its minimum point as a truncated 16-bit logarithm. The register
collision probability of two sets is at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, mix64, chunk_by_size

# Logarithm base and exponential rate that the paper uses for 16-bit registers.
BASE = 1.001
RATE = 20.0
REGISTER_DTYPE = np.dtype("<u2")

# Critical value for the likelihood-ratio test (twice the log ratio): 5.5 standard deviations.
_REJECTION_THRESHOLD = 5.5**2


def sketch_sets(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    """Sketch concatenated sets of 64-bit hashes into one row of registers each (zeros if empty)."""
    sketches = np.zeros((len(sizes), num_registers), REGISTER_DTYPE)
    offsets = lengths_to_offsets(sizes)
    for chunk in chunk_by_size(sizes + 8 * num_registers, 1 << 17):
        chunk_elements = elements[offsets[chunk.start] : offsets[chunk.stop]]
        levels = 1 - np.log(
            _compute_min_points(chunk_elements, sizes[chunk], num_registers)
        ) / np.log(BASE)
        sketches[chunk] = np.clip(levels, 0, np.iinfo(REGISTER_DTYPE).max)
    return sketches


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities.

    One sketch has the greater register value when the union's minimum point comes only from its
    set. The counts of greater, less and equal registers therefore follow a multinomial distribution.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self.registers = left.shape[1]
        self.greater = np.count_nonzero(left > right, axis=1)
        self.less = np.count_nonzero(left < right, axis=1)
        self.shares = left_sizes / (left_sizes + right_sizes), right_sizes / (
            left_sizes + right_sizes
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity`` for each pair, up to a constant."""
        u, v = self.shares
        probs = u - v * similarity, v - u * similarity, similarity
        counts = self.greater, self.less, self.registers - self.greater - self.less
        return sum(
            n * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, probs, strict=True)
        )

    def most_likely(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form for a base close to 1."""
        u, v = self.shares
        a = u**2 * (self.registers - self.greater)
        b = v**2 * (self.registers - self.less)
        root = np.sqrt((a - b) ** 2 + 4 * self.greater * self.less * (u * v) ** 2)
        return (a + b - root) / (2 * self.registers * u * v)

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of pairs for which a similarity >= ``threshold`` cannot be ruled out."""
        estimate = self.most_likely()
        test_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (test_statistic <= _REJECTION_THRESHOLD)


def _compute_min_points(
    elements: np.ndarray, sizes: np.ndarray, num_registers: int
) -> np.ndarray:
    min_points = np.full((len(sizes), num_registers), np.inf)
    set_idx = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        counters = np.arange(
            num_drawn + 1, num_drawn + 2 + num_drawn // 2, dtype=np.uint64
        )
        draws = mix64(counters[:, None] * GOLDEN_GAMMA + elements).view(np.int64)
        uniform = ((draws & (1 << 40) - 1) + 0.5) / (1 << 40)
        points = last_points - np.log(uniform).cumsum(axis=0) / (RATE * num_registers)
        register_idx = set_idx * num_registers + (
            (draws >> 40 & (1 << 24) - 1) * num_registers >> 24
        )
        np.minimum.at(min_points.ravel(), register_idx.ravel(), points.ravel())
        # Drop an element once its points are too large to update any register of its set.
        is_active = points[-1] < min_points.max(axis=1)[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
        last_points = points[-1][is_active]
        num_drawn += len(counters)
    return min_points
