"""Tokenize a batch of texts without allocating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import lengths_to_offsets, hash_slices

# Alternative sets of separator bytes. Non-ASCII bytes are always treated as part of a word.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8. Nulls become empty byte strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


class TokenizedTexts:
    """A batch of texts flattened into one sequence of words, with ASCII letters lowercased.

    :ivar data: the concatenated texts, with a newline before and after each.
    :ivar text_starts: start offset of each text in ``data``, followed by the length of ``data``.
    :ivar starts: start offset of each word in ``data``; ``ends`` holds the exclusive end offsets.
    :ivar bounds: number of words before each text, followed by the total word count.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        encoded = encode_utf8(texts)
        self.separators = separators
        self.data = b"\n".join([b"", *encoded, b""]).lower()
        self.text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in encoded])
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        transitions = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self.starts = transitions[0::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def owners(self) -> np.ndarray:
        """Return the text index of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def opens_part(self, break_offsets: np.ndarray | tuple = ()) -> np.ndarray:
        """Flag the first word of each text and the first after each break offset in ``data``."""
        is_segment_start = np.zeros(len(self) + 1, bool)
        is_segment_start[self.bounds] = True
        is_segment_start[np.searchsorted(self.starts, break_offsets)] = True
        return is_segment_start[:-1]

    def spellings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = pa.py_buffer(lengths_to_offsets(self.ends - self.starts))
        values = pa.py_buffer(self.data.translate(None, self.separators))
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, values]
        )

    def ids(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's vocabulary index, or -1 for out-of-vocabulary words."""
        indices = pc.index_in(self.spellings(), value_set=vocabulary)
        return indices.fill_null(-1).to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return hash_slices(self.data, self.starts, self.ends - self.starts)
