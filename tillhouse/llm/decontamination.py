"""Detect and remove benchmark contamination in training documents.

Each document's words are streamed through a suffix automaton of the benchmark items, which tracks
the longest match ending at each word. This requires no shuffle. The automaton is sent to every
task, so its size is capped: larger benchmarks are sharded, with one document scan per shard. Only
each scan's hits are materialized, and only documents that may have a hit are shuffled for the join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_union,
    char_length,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    lit,
    sha2,
    sort_array,
    struct,
    try_element_at,
    unhex,
    when,
)

from tillhouse.llm.arrays import isin_sorted, to_list_array, to_struct_array
from tillhouse.llm.columns import (
    remove_spans,
    apply_text_udf,
    text_or_empty,
    expand_struct,
)
from tillhouse.llm.suffix_automaton import ROOT, SuffixAutomaton
from tillhouse.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from tillhouse.operators.joins import union_all
from tillhouse.operators.reuse import materialize
from tillhouse.operators.screening import bloom_filtered_join

# Bytes of item text per automaton. At this size, the automaton uses about 200 MB per task.
SHARD_BYTES = 2 << 20

_SPANS_TYPE = "array<struct<first_word:long,stop_word:long,start:long,stop:long>>"
_MATCHES_SCHEMA = (
    f"n_words long, longest_match long, item_ids array<string>, spans {_SPANS_TYPE}"
)


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for counting a match as a hit and flagging a document as contaminated.

    :ivar window: consecutive item words required for a hit. Shorter items must match in full.
    :ivar coverage_percent: minimum percentage of hit words for a document to be contaminated.
    :ivar span_words: minimum length, in words, of a span to remove from the remaining documents.
        Shorter spans are kept so that an item like "true or false" is not removed from every text.
    """

    window: int = 13
    coverage_percent: int = 5
    span_words: int = 13


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with ``items``, a table of ``item_id`` and ``text``.

    Text is split into words on ASCII punctuation, space and control characters, and A to Z are
    lowercased. The added columns are:

    - ``n_words``, ``n_hit`` and ``contaminated``.
    - ``spans``: each maximal run of hit words, as a word range and a UTF-8 byte range.
    - ``longest_match``: word count of the longest single-item match that ends in a hit, or 0.
    - ``item_ids``: the ids of the matched items, as distinct, sorted strings.

    Rows are evaluated independently, including duplicates. Items without words never match, items
    with identical words are all reported, and items with a null id are matched but not listed.
    """
    previous_hits, matches = [], None
    for shard in _shard_items(items, shard_bytes):
        if matches is not None:
            previous_hits.append(_materialize_hits(docs, matches))
        matches = apply_text_udf(
            _ItemIndex(shard, thresholds.window).match, _MATCHES_SCHEMA, col("text")
        )
    annotated = (
        _merge_shard_matches(docs, previous_hits, matches)
        if previous_hits
        else expand_struct(docs, matches)
    )
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span.stop_word - span.first_word
    )
    meets_coverage = 100 * col("n_hit") >= thresholds.coverage_percent * col("n_words")
    return annotated.withColumn("n_hit", n_hit).withColumn(
        "contaminated", (col("n_hit") > 0) & meets_coverage
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Drop contaminated documents and replace each long hit span in the rest with a space.

    The columns are preserved. Documents without a long span are returned unchanged. For edited
    documents, ``n_chars`` is recomputed if that column exists.
    """
    packed = docs.select(struct("*").alias("row"), "text")
    uncontaminated = find_contamination(packed, items, thresholds).filter(
        ~col("contaminated")
    )
    long_spans = F.filter(
        "spans", lambda span: span.stop_word - span.first_word >= thresholds.span_words
    )
    cleaned_text = remove_spans(col("text").cast("binary"), long_spans, " ").cast(
        "string"
    )
    cleaned_row = col("row").withField("text", cleaned_text)
    if "n_chars" in docs.columns:
        length = char_length(cleaned_text).cast(docs.schema["n_chars"].dataType)
        cleaned_row = cleaned_row.withField("n_chars", length)
    row = when(F.size(long_spans) > 0, cleaned_row).otherwise(col("row"))
    return uncontaminated.select(row.alias("row")).select("row.*")


def _shard_items(
    items: DataFrame, shard_bytes: int
) -> Iterator[list[tuple[str | None, bytes]]]:
    """Yield one or more shards, each with at most ``shard_bytes`` of text plus one item."""
    columns = col("item_id").cast("string"), col("text").cast("binary")
    shard, size = [], 0
    for item_id, text in items.select(*columns).dropna(subset="text").toLocalIterator():
        if size >= shard_bytes:
            yield shard
            shard, size = [], 0
        shard.append((item_id, text))
        size += len(text) + 1
    yield shard


def _text_digest() -> Column:
    """Hash the text for use as a join key. Hits depend only on the text, so no id is needed."""
    return unhex(sha2(text_or_empty().cast("binary"), 256)).alias("digest")


def _materialize_hits(docs: DataFrame, matches: Column) -> DataFrame:
    hits = expand_struct(docs.select("text"), matches).filter(F.size("spans") > 0)
    projected = hits.select(_text_digest(), "longest_match", "item_ids", "spans")
    return materialize(projected.dropDuplicates(["digest"]), "hits")


def _merge_shard_matches(
    docs: DataFrame, previous_hits: Sequence[DataFrame], last_matches: Column
) -> DataFrame:
    """Add the last shard's matches, merged with the materialized hits from previous shards."""
    by_digest = union_all(previous_hits).groupBy("digest")
    hits = by_digest.agg(
        F.max("longest_match").alias("earlier_longest"),
        flatten(collect_list("item_ids")).alias("earlier_item_ids"),
        flatten(collect_list("spans")).alias("earlier_spans"),
    )
    packed = docs.select(struct("*").alias("row"), _text_digest())
    joined = bloom_filtered_join(packed, materialize(hits, "hits"), ["digest"], "left")
    annotated = expand_struct(joined.withColumn("text", col("row.text")), last_matches)

    def union_across_shards(name: str) -> Column:
        return sort_array(array_union(name, coalesce(f"earlier_{name}", array())))

    row = (
        col("row")
        .withField("n_words", col("n_words"))
        .withField("longest_match", greatest("longest_match", "earlier_longest"))
        .withField("item_ids", union_across_shards("item_ids"))
        .withField("spans", _merge_spans(union_across_shards("spans")))
    )
    return annotated.select(inline(array(row)))


def _merge_spans(sorted_spans: Column) -> Column:
    def merge_span(merged: Column, span: Column) -> Column:
        last = try_element_at(merged, lit(-1))
        combined = last.withField("stop_word", greatest(last.stop_word, span.stop_word))
        combined = combined.withField("stop", greatest(last.stop, span.stop))
        extended = array_append(F.slice(merged, 1, F.size(merged) - 1), combined)
        can_merge = span.first_word <= last.stop_word
        return when(can_merge, extended).otherwise(array_append(merged, span))

    return aggregate(sorted_spans, array().cast(_SPANS_TYPE), merge_span)


class _ItemIndex:
    """A suffix automaton over benchmark items, marking each state that contains an item window."""

    def __init__(self, items: Sequence[tuple[str | None, bytes]], window: int) -> None:
        words = TokenizedTexts(
            pa.array([text for _, text in items], pa.binary()), NOT_ALPHANUMERIC
        )
        self.window = window
        self.vocabulary = words.spellings().unique()
        tokens = words.ids(self.vocabulary)
        self.pairs = np.unique(
            self._pair_codes(tokens, np.flatnonzero(~words.opens_part()))
        )
        sequences = [
            tokens[start:stop].tolist() for start, stop in pairwise(words.bounds)
        ]
        self.automaton = SuffixAutomaton(sequences)

        self.shortest_window_from = np.full(len(self.vocabulary), window)
        self.items_at: dict[int, set[str]] = defaultdict(set)
        window_state = self._window_states()
        for (item_id, _), sequence in zip(items, sequences, strict=True):
            size = min(window, len(sequence))
            np.minimum.at(self.shortest_window_from, sequence[:1], size)
            for state, length in self.automaton.stream(sequence):
                if length >= size:
                    self.items_at[window_state[state]].update({item_id} - {None})

        self.nearest_mark = [ROOT] * len(window_state)
        for state in self.automaton.shortest_first():
            inherited = self.nearest_mark[self.automaton.link[state]]
            self.nearest_mark[state] = state if state in self.items_at else inherited

    def match(self, texts: pa.Array) -> pa.Array:
        """Return each text's word count, longest match, matched item ids and hit spans."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        tokens = words.ids(self.vocabulary)
        is_text_start = words.opens_part()
        is_hit = np.zeros(len(words), bool)
        longest = [0] * len(texts)
        matched_ids: list[set[str]] = [set() for _ in range(len(texts))]
        starts, stops = self._stretches(tokens, is_text_start)
        for text_index, start, stop in zip(
            words.text_of(starts), starts.tolist(), stops, strict=True
        ):
            matches = self.automaton.stream(tokens[start:stop].tolist())
            for end, (state, length) in enumerate(matches, start + 1):
                for size, item_ids in self._windows_ending(state, length):
                    is_hit[end - size : end] = True
                    matched_ids[text_index] |= item_ids
                    longest[text_index] = max(longest[text_index], length)

        continues_span = is_hit & np.roll(is_hit, 1) & ~is_text_start
        first = np.flatnonzero(is_hit & ~continues_span)
        last = np.flatnonzero(is_hit & ~np.roll(continues_span, -1))
        text_indices = words.text_of(first)
        spans = to_struct_array(
            first_word=first - words.bounds[text_indices],
            stop_word=last + 1 - words.bounds[text_indices],
            start=words.starts[first] - words.text_starts[text_indices],
            stop=words.ends[last] - words.text_starts[text_indices],
        )
        return to_struct_array(
            n_words=words.counts,
            longest_match=pa.array(longest, pa.int64()),
            item_ids=pa.array(map(sorted, matched_ids), pa.list_(pa.string())),
            spans=to_list_array(text_indices, spans, len(texts)),
        )

    def _stretches(
        self, tokens: np.ndarray, is_text_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and stop offsets of token runs long enough to contain a window.

        A match cannot span a bigram that appears in no item, so it is safe to split at those
        bigrams and scan only the runs between them.
        """
        in_vocab = tokens >= 0
        continues_run = in_vocab & np.roll(in_vocab, 1) & ~is_text_start
        continues_run[continues_run] = isin_sorted(
            self._pair_codes(tokens, np.flatnonzero(continues_run)), self.pairs
        )
        starts = np.flatnonzero(in_vocab & ~continues_run)
        stops = np.flatnonzero(in_vocab & ~np.roll(continues_run, -1)) + 1
        min_lengths = self.shortest_window_from[tokens[in_vocab]]
        is_long_enough = stops - starts >= np.minimum.reduceat(
            min_lengths, np.flatnonzero(~continues_run[in_vocab])
        )
        return starts[is_long_enough], stops[is_long_enough]

    def _pair_codes(self, tokens: np.ndarray, second_indices: np.ndarray) -> np.ndarray:
        return (
            tokens[second_indices - 1] * len(self.vocabulary) + tokens[second_indices]
        )

    def _window_states(self) -> list[int]:
        """Map each state to the state for its last ``window`` words, or to itself if shorter."""
        states = list(range(len(self.automaton.link)))
        for state in self.automaton.shortest_first():
            link = self.automaton.link[state]
            if self.automaton.longest[link] >= self.window:
                states[state] = states[link]
        return states

    def _windows_ending(
        self, state: int, length: int
    ) -> Iterator[tuple[int, set[str]]]:
        """Yield the size and item ids of each window that is a suffix of the current match."""
        marked_state = self.nearest_mark[state]
        while marked_state != ROOT:
            size = min(self.window, self.automaton.longest[marked_state])
            if size <= length:
                yield size, self.items_at[marked_state]
            marked_state = self.nearest_mark[self.automaton.link[marked_state]]
