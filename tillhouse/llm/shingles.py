"""Executor-side near-duplicate detection: sketching, candidate generation and verification."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_slices,
    label_components,
    to_list_array,
    mix64,
    is_run_start,
    chunk_by_size,
    to_struct_array,
    expand_segments,
)
from tillhouse.llm.columns import CHUNK_BYTES
from tillhouse.llm.setsketch import REGISTER_DTYPE, JointEstimate, sketch_sets
from tillhouse.llm.words import WHITE_SPACE, TokenizedTexts

_PAIRS_PER_CHUNK = 1 << 13


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair of similarity s shares no band with probability ``(1 - s ** band_registers) ** bands``.
    With the defaults, that is 2.5e-7 at the threshold and 7e-10 at 0.8.

    :ivar percent: minimum Jaccard similarity of the shingle sets, as a percentage.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    band_registers: int = 4

    @property
    def band_bytes(self) -> int:
        """The size of one sketch band in bytes."""
        return self.band_registers * REGISTER_DTYPE.itemsize

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct shingles of each text as sorted 64-bit hashes."""
        words = TokenizedTexts(texts, WHITE_SPACE)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that one shorter than the shingle size still yields a shingle.
        padded = np.zeros(len(words) + pad_width * len(texts), np.uint64)
        padded[np.arange(len(words)) + pad_width * words.owners()] = words.hashes()
        shingles = padded
        for step in range(1, self.shingle_words):
            shingles = mix64(shingles[:-1] + GOLDEN_GAMMA) + padded[step:]
        starts = words.bounds[:-1] + pad_width * np.arange(len(texts))
        stops = starts + np.maximum(words.counts - pad_width, words.counts > 0)
        sorted_shingles = (
            np.sort(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=True)
        )
        return [values[is_run_start(values)] for values in sorted_shingles]

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return the cardinality, 128-bit digest and registers of each text's shingle set."""
        sets = self.shingle_sets(texts)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        sketches = sketch_sets(
            np.concatenate(sets), sizes, self.bands * self.band_registers
        )
        return to_struct_array(
            n_shingles=sizes,
            digest=pa.array(
                [blake2b(shingle_set, digest_size=16).digest() for shingle_set in sets]
            ),
            registers=pa.array([sketch.tobytes() for sketch in sketches]),
        )

    def may_be_linked(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Return whether each pair of sketches could meet the similarity threshold."""
        return pa.array(self._plausible(*self._unpack(left), *self._unpack(right)))

    def shortlist_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Find candidate pairs in LSH bucket tiles and yield the ``home`` of each member's matches.

        Pairs in the same connected component are skipped, and each pair is evaluated only in its
        first shared band.
        """
        for tiles in _chunk_tiles(batches, "registers"):
            members = tiles["members"].flatten()
            components, homes = (
                members.field(name).to_numpy() for name in ("component", "home")
            )
            sketches, sizes = self._unpack(members)
            band_hashes = self._band_codes(sketches)
            bands = np.repeat(
                tiles["band"].to_numpy(), tiles["members"].value_lengths()
            )
            home_ids, homes = np.unique(homes, return_inverse=True)
            member_home_keys = []
            for left, right in _iter_tile_pairs(tiles):
                is_cross_component = components[left] != components[right]
                left = left[is_cross_component]
                right = right[is_cross_component]
                is_first_shared_band = (band_hashes[left] == band_hashes[right]).argmax(
                    axis=1
                ) == bands[left]
                left = left[is_first_shared_band]
                right = right[is_first_shared_band]
                is_candidate = self._plausible(
                    sketches[left], sizes[left], sketches[right], sizes[right]
                )
                pairs = np.stack([left[is_candidate], right[is_candidate]])
                member_home_keys.append(
                    np.unique(pairs * len(home_ids) + homes[pairs[::-1]])
                )
            member_idx, home_idx = np.divmod(
                np.unique(np.concatenate(member_home_keys)), len(home_ids)
            )
            member_idx, row_idx = np.unique(member_idx, return_inverse=True)
            partner_homes = to_list_array(
                row_idx, pa.array(home_ids[home_idx]), len(member_idx)
            )
            columns = {
                name: members.field(name).take(member_idx)
                for name in ("doc_id", "home")
            }
            yield pa.record_batch(columns | {"partners": partner_homes})

    def verify_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Cluster each tile's texts by exact Jaccard similarity and yield member-to-root edges."""
        for tiles in _chunk_tiles(batches, "text"):
            members = tiles["members"].flatten()
            sets = self.shingle_sets(members.field("text"))
            roots = label_components(self._links(sets, *_partners(tiles)), len(sets))
            ids = members.field("doc_id").to_numpy()
            yield pa.record_batch({"one": ids, "other": ids[roots]}).filter(
                ids != ids[roots]
            )

    def _links(
        self, sets: list[np.ndarray], starts: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return edges from each set to the sets in its partner range that meet the threshold."""
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        offsets = lengths_to_offsets(sizes)
        vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
        in_left = np.zeros(len(vocabulary), bool)
        edges = [np.empty((2, 0), np.int64)]
        for left in np.flatnonzero(counts * sizes):
            left_shingles = shingle_ids[offsets[left] : offsets[left + 1]]
            start = starts[left]
            stop = starts[left] + counts[left]
            in_left[left_shingles] = True
            hits = np.flatnonzero(in_left[shingle_ids[offsets[start] : offsets[stop]]])
            in_left[left_shingles] = False
            intersection_sizes = np.diff(
                np.searchsorted(hits, offsets[start : stop + 1] - offsets[start])
            )
            union_sizes = sizes[left] + sizes[start:stop] - intersection_sizes
            matches = start + np.flatnonzero(
                100 * intersection_sizes >= self.percent * union_sizes
            )
            edges.append(np.stack([np.full(len(matches), left), matches]))
        return np.hstack(edges)

    def _plausible(
        self,
        left: np.ndarray,
        left_sizes: np.ndarray,
        right: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        smaller = np.minimum(left_sizes, right_sizes)
        larger = np.maximum(left_sizes, right_sizes)
        may_match = JointEstimate(left, right, left_sizes, right_sizes).may_reach(
            self.percent / 100
        )
        return may_match & (100 * smaller >= self.percent * larger)

    def _unpack(self, sketches: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        registers = np.frombuffer(
            b"".join(sketches.field("registers").to_pylist()), REGISTER_DTYPE
        )
        sizes = sketches.field("n_shingles").to_numpy()
        return registers.reshape(-1, self.bands * self.band_registers), sizes

    def _band_codes(self, sketches: np.ndarray) -> np.ndarray:
        starts = np.arange(0, sketches.nbytes, self.band_bytes)
        band_hashes = hash_slices(
            sketches.tobytes(), starts, np.full(len(starts), self.band_bytes)
        )
        return band_hashes.reshape(-1, self.bands)


def _chunk_tiles(
    batches: Iterable[pa.RecordBatch], payload_field: str
) -> Iterator[pa.RecordBatch]:
    """Chunk a task's tiles by the byte size of ``payload_field``, their members' largest field."""
    for tiles in batches:
        offsets = lengths_to_offsets(tiles["members"].value_lengths().to_numpy())
        lengths = pc.binary_length(
            tiles["members"].flatten().field(payload_field)
        ).fill_null(0)
        sizes = np.diff(lengths_to_offsets(lengths.to_numpy())[offsets])
        yield from (tiles[chunk] for chunk in chunk_by_size(sizes, CHUNK_BYTES))


def _partners(tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and count of the members to compare with each tile member.

    Members are sorted by block. Each member of the low block is paired with the later members of
    the high block, which may be the same block.
    """
    sizes = tiles["members"].value_lengths().to_numpy()
    tile_idx, _ = expand_segments(sizes)
    blocks = tiles["members"].flatten().field("block").to_numpy()
    in_low, in_high = (
        blocks == tiles[name].to_numpy()[tile_idx] for name in ("low", "high")
    )
    stops = lengths_to_offsets(sizes)[1:][tile_idx]
    high_starts = stops - np.bincount(tile_idx[in_high], minlength=len(sizes))[tile_idx]
    starts = np.maximum(high_starts, np.arange(len(tile_idx)) + 1)
    return starts, (stops - starts) * in_low


def _iter_tile_pairs(tiles: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    starts, counts = _partners(tiles)
    for chunk in chunk_by_size(counts, _PAIRS_PER_CHUNK):
        member_idx, partner_offsets = expand_segments(counts[chunk])
        yield starts[chunk][member_idx] + partner_offsets, chunk.start + member_idx
