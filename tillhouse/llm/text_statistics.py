"""Text statistics for quality filtering in any language with whitespace-delimited words."""

from __future__ import annotations

from string import ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64, is_run_start, to_struct_array
from tillhouse.llm.columns import apply_text_udf
from tillhouse.llm.words import WHITE_SPACE, TokenizedTexts, encode_utf8

# Character classes, each measured as a fraction of the text's bytes.
_CHARACTER_SHARES = {
    "upper_case_share": ascii_uppercase,
    "digit_share": digits,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "symbol_share": "#$%&*+<=>@[\\]^_`{|}~",
    "line_break_share": "\n",
}

STATISTICS = (
    "word_count",
    "mean_word_length",
    "short_word_share",
    "echoed_word_share",
    "distinct_word_share",
    "distinct_pair_share",
    *_CHARACTER_SHARES,
)


def compute_text_statistics(text: Column) -> Column:
    """Return a struct column of the ``STATISTICS``. All fields are 0 for empty or null text."""
    return apply_text_udf(
        _compute_batch_statistics,
        ", ".join(f"{name} double" for name in STATISTICS),
        text,
    )


def _compute_batch_statistics(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts, WHITE_SPACE)
    text_idx = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    prev_hashes = np.where(words.opens_part(), 0, np.roll(hashes, 1))

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, values, len(texts)) / np.maximum(words.counts, 1)

    def compute_distinct_share(ngram_hashes: np.ndarray) -> np.ndarray:
        return mean_per_word(
            is_run_start(np.sort(text_idx.astype(np.uint64) << 44 | ngram_hashes >> 20))
        )

    raw_bytes = b" ".join([b"", *encode_utf8(texts)])
    sizes = np.maximum(np.diff(words.text_starts) - 1, 1)

    def compute_char_share(characters: str) -> np.ndarray:
        mask = raw_bytes.translate(
            bytes(chr(code) in characters for code in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(mask, bool))
        return np.diff(np.searchsorted(positions, words.text_starts)) / sizes

    return to_struct_array(
        word_count=words.counts.astype(float),
        mean_word_length=mean_per_word(lengths),
        short_word_share=mean_per_word(lengths <= 3),
        echoed_word_share=mean_per_word(hashes == prev_hashes),
        distinct_word_share=compute_distinct_share(hashes),
        distinct_pair_share=compute_distinct_share(
            mix64(prev_hashes * GOLDEN_GAMMA + hashes)
        ),
        **{
            name: compute_char_share(characters)
            for name, characters in _CHARACTER_SHARES.items()
        },
    )
