"""Find licence notices by an exact set-similarity join of text blocks with templates.

Each block and template is a set of word bigram tokens. Tokens are ordered by ascending corpus
frequency, and candidate pairs are pruned with the prefix, length and positional filters of Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). The template list is small
enough to ship to every task, so only token counts are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_max,
    array_union,
    col,
    greatest,
    size,
    sort_array,
)

from tillhouse.llm.arrays import (
    isin_sorted,
    to_list_array,
    to_struct_array,
    expand_segments,
)
from tillhouse.llm.columns import apply_text_udf, split_batches, expand_struct
from tillhouse.llm.license_notices import NOTICES, PHRASES
from tillhouse.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

LabeledTexts = Sequence[tuple[str, str]]

_MATCHES_SCHEMA = (
    "n_words long, phrases array<struct<label:string,word:long>>, "
    "notices array<struct<label:string,first_word:long,stop_word:long,containment:double>>"
)
# A line break that ends a sentence or comes before an empty line. Others only wrap a paragraph.
_BLOCK_END = re.compile(rb"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))")
_TOKEN_BITS = 32


def scan_licenses(
    docs: DataFrame,
    notices: LabeledTexts = NOTICES,
    phrases: LabeledTexts = PHRASES,
    threshold_pct: int = 80,
) -> DataFrame:
    """Annotate each row with the licence notices and phrases found in its text.

    ``notices`` and ``phrases`` are lists of ``(label, text)`` pairs. Text is split into words on
    ASCII punctuation, space and control characters, and A to Z are lowercased. A block is a
    paragraph, whose lines may be wrapped. The added columns are:

    - ``n_words``: the word count.
    - ``notices``: the label, word range and containment of each block that contains at least
      ``threshold_pct`` percent of a template's tokens.
    - ``phrases``: the label and starting word offset of each exact phrase match.
    - ``labels``: the sorted, distinct labels of all matches.
    - ``score``: the highest containment, where a phrase match counts as 1; 0 if nothing matched.

    A row's matches depend only on its text, so duplicate rows get identical results. Templates
    with fewer than two words and phrases with no words never match.
    """
    index = _LicenseIndex(notices, phrases, threshold_pct)
    token_counts = docs.select("text").mapInArrow(
        index.count_tokens, "token long, blocks long"
    )
    index.order_tokens(dict(token_counts.groupBy("token").sum("blocks").collect()))
    matches = expand_struct(
        docs, apply_text_udf(index.scan, _MATCHES_SCHEMA, col("text"))
    )
    labels = array_union(col("phrases")["label"], col("notices")["label"])
    phrase_score = (size("phrases") > 0).cast("double")
    score = greatest(array_max(col("notices")["containment"]), phrase_score)
    return matches.withColumns({"labels": sort_array(labels), "score": score})


class _TokenSets:
    """Token sets stored as one sorted array of bit-packed (set id, token) entries."""

    def __init__(self, set_ids: np.ndarray, tokens: np.ndarray, num_sets: int) -> None:
        self.entries = np.unique(set_ids << _TOKEN_BITS | tokens)
        self.tokens = self.entries & (1 << _TOKEN_BITS) - 1
        self.sizes = np.bincount(self.entries >> _TOKEN_BITS, minlength=num_sets)
        self.owners, self.places = expand_segments(self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def hold(self, set_ids: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return isin_sorted(set_ids << _TOKEN_BITS | tokens, self.entries)


class _LicenseIndex:
    def __init__(
        self, notices: LabeledTexts, phrases: LabeledTexts, threshold_pct: int
    ) -> None:
        notice_words, phrase_words = (
            TokenizedTexts(
                pa.array([text for _, text in entries], pa.string()), NOT_ALPHANUMERIC
            )
            for entries in (notices, phrases)
        )
        self.notice_labels, self.phrase_labels = (
            pa.array([label for label, _ in entries], pa.string())
            for entries in (notices, phrases)
        )
        word_arrays = [notice_words.spellings(), phrase_words.spellings()]
        self.vocabulary = pa.concat_arrays(word_arrays).unique()
        self.phrases = np.split(
            phrase_words.ids(self.vocabulary), phrase_words.bounds[1:]
        )[:-1]
        self.percent = threshold_pct

        ends, bigrams = self._word_pairs(
            notice_words.ids(self.vocabulary), notice_words.opens_part()
        )
        self.pairs, self._template_tokens = np.unique(bigrams, return_inverse=True)
        self._template_of_token = notice_words.text_of(ends)
        self.order_tokens({})

    def order_tokens(self, frequencies: dict[int, int]) -> None:
        """Rank tokens by ascending frequency and build an inverted index of template prefixes.

        A block that shares no token with a template's prefix cannot meet the containment threshold.
        """
        counts = [frequencies.get(token, 0) for token in range(len(self.pairs))]
        self.ranks = np.argsort(np.argsort(counts, kind="stable"))
        tokens = self.ranks[self._template_tokens]
        self.templates = sets = _TokenSets(
            self._template_of_token, tokens, len(self.notice_labels)
        )
        self.needed = np.maximum(-(-self.percent * sets.sizes // 100), 1)
        prefixes = np.flatnonzero(
            sets.places <= (sets.sizes - self.needed)[sets.owners]
        )
        postings = prefixes[np.argsort(sets.tokens[prefixes])]
        self.posted = sets.owners[postings]
        self.posting_bounds = np.searchsorted(
            sets.tokens[postings], np.arange(len(counts) + 1)
        )

    def count_tokens(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Count the blocks in a partition that contain each template token."""
        totals = np.zeros(len(self.pairs), np.int64)
        for batch in split_batches(batches):
            words = TokenizedTexts(batch["text"], NOT_ALPHANUMERIC)
            _, blocks = self._blocks(words, words.ids(self.vocabulary))
            totals += np.bincount(blocks.tokens, minlength=len(totals))
        yield pa.record_batch(
            {"token": np.arange(len(totals)), "blocks": totals[self.ranks]}
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return the word count, phrase matches and notice matches for each text."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        word_ids = words.ids(self.vocabulary)
        bounds, blocks = self._blocks(words, word_ids)
        block_ids, template_ids, overlaps = self._join(blocks)
        text_ids = words.text_of(bounds[block_ids])
        notices = to_struct_array(
            label=self.notice_labels.take(template_ids),
            first_word=bounds[block_ids] - words.bounds[text_ids],
            stop_word=bounds[block_ids + 1] - words.bounds[text_ids],
            containment=overlaps / self.templates.sizes[template_ids],
        )
        return to_struct_array(
            n_words=words.counts,
            phrases=self._find_phrases(words, word_ids),
            notices=to_list_array(text_ids, notices, len(texts)),
        )

    def _word_pairs(
        self, word_ids: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the second word's index and an integer code for each in-vocabulary bigram."""
        ends = np.flatnonzero((word_ids >= 0) & np.roll(word_ids >= 0, 1) & ~is_start)
        return ends, word_ids[ends - 1] * len(self.vocabulary) + word_ids[ends]

    def _blocks(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> tuple[np.ndarray, _TokenSets]:
        """Return the block boundaries and token sets, keeping only tokens found in a template."""
        is_start = words.opens_part(
            [match.start() for match in _BLOCK_END.finditer(words.data)]
        )
        starts = np.flatnonzero(is_start)
        ends, bigrams = self._word_pairs(word_ids, is_start)
        is_known = isin_sorted(bigrams, self.pairs)
        block_ids = np.searchsorted(starts, ends[is_known], "right") - 1
        tokens = self.ranks[np.searchsorted(self.pairs, bigrams[is_known])]
        return np.append(starts, len(words)), _TokenSets(block_ids, tokens, len(starts))

    def _join(self, blocks: _TokenSets) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the block id, template id and overlap of each pair that meets the threshold."""
        entry_ids, offsets = expand_segments(
            np.diff(self.posting_bounds)[blocks.tokens]
        )
        block_ids = blocks.owners[entry_ids]
        template_ids = self.posted[
            self.posting_bounds[blocks.tokens[entry_ids]] + offsets
        ]
        length_mask = blocks.sizes[block_ids] >= self.needed[template_ids]
        position_mask = (
            blocks.sizes[block_ids] - blocks.places[entry_ids]
            >= self.needed[template_ids]
        )
        mask = length_mask & position_mask
        block_ids, template_ids = np.unique(
            np.stack([block_ids[mask], template_ids[mask]]), axis=1
        )

        pair_ids, positions = expand_segments(self.templates.sizes[template_ids])
        tokens = self.templates.tokens[
            self.templates.starts[template_ids[pair_ids]] + positions
        ]
        overlaps = np.bincount(
            pair_ids[blocks.hold(block_ids[pair_ids], tokens)], minlength=len(block_ids)
        )
        is_match = overlaps >= self.needed[template_ids]
        return block_ids[is_match], template_ids[is_match], overlaps[is_match]

    def _find_phrases(self, words: TokenizedTexts, word_ids: np.ndarray) -> pa.Array:
        matches = [np.empty((2, 0), np.int64)]
        for phrase_id, phrase in enumerate(self.phrases):
            starts = (
                np.flatnonzero(word_ids == phrase[0])
                if len(phrase)
                else np.empty(0, np.int64)
            )
            starts = starts[
                starts + len(phrase) <= words.bounds[words.text_of(starts) + 1]
            ]
            starts = starts[
                (word_ids[starts[:, None] + np.arange(len(phrase))] == phrase).all(
                    axis=1
                )
            ]
            matches.append(np.stack([starts, np.full(len(starts), phrase_id)]))
        starts, phrase_ids = np.unique(np.hstack(matches), axis=1)
        text_ids = words.text_of(starts)
        records = to_struct_array(
            label=self.phrase_labels.take(phrase_ids),
            word=starts - words.bounds[text_ids],
        )
        return to_list_array(text_ids, records, len(words.counts))
