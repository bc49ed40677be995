"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import combinations


def alphanumeric_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and tokenize on non-alphanumeric ASCII characters."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def shingles(text: str | None) -> set[bytes]:
    """Return the five-word shingles of a text. A shorter, non-empty text is a single shingle."""
    words = (text or "").encode().lower().split()
    return {
        b" ".join(words[n : n + 5])
        for n in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_near_duplicate_components(texts: Mapping[int, str | None]) -> list[tuple]:
    """Return (id, shingle count, smallest id in its component, keep flag) for each document."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in texts}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (n, len(shingle_sets[n]), min(components[n]), n == min(components[n]))
        for n in sorted(texts)
    ]


def remove_duplicate_substrings(
    texts: Sequence[str | None], min_length: int
) -> list[tuple[bytes, list[tuple]]]:
    """Remove duplicate substrings and return each text's remaining bytes and removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[n : n + min_length] for data in encoded for n in range(len(data))
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - min_length + 1):
            if counts[data[n : n + min_length]] > 1:
                duplicate_mask[n : n + min_length] = b"x" * min_length
        remaining = bytes(
            byte
            for byte, masked in zip(data, duplicate_mask, strict=True)
            if not masked
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(b"x+", duplicate_mask)])
        )
    return results


def find_benchmark_matches(
    text: str | None, items: Sequence[tuple], ngram_size: int
) -> tuple[set, set]:
    """Return the matched word positions and the ids of the matching benchmark items."""
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[n : n + size])
            for n in range(len(item_words) - size + 1)
            if size
        }
        for n in range(len(words) - size + 1):
            if tuple(words[n : n + size]) in ngrams:
                matched_positions.update(range(n, n + size))
                matched_item_ids.add(item_id)
    return matched_positions, matched_item_ids
