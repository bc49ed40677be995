"""Extract the main content of web pages using text-to-tag ratios.

The method follows Weninger et al., "CETR: Content Extraction via Tag Ratios" (2010). Each line's
ratio is smoothed with a Gaussian kernel, and the lines are clustered into dense and sparse groups.
The dense lines are then used to select a page region, which preserves an article's short lines.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.llm.arrays import lengths_to_offsets, to_struct_array
from tillhouse.llm.columns import apply_text_udf, expand_struct
from tillhouse.llm.html_lines import PROSE_TAGS, Element, Line, parse_html_lines
from tillhouse.llm.words import encode_utf8

# Score multiplier for dense text in a container that includes or directly follows the title.
_TITLE_WEIGHT = 4
# A line with a non-link text fraction below _PLAIN_SHARE is a link; _MENU_LINES in a row is a menu.
_PLAIN_SHARE = 0.25
_MENU_LINES = 3
# Comment section headings in English, German, French and Spanish, e.g. "12 Comments".
_COMMENTS_HEADING = re.compile(
    r"(?:(?:\d+ |readers?'? )?(?:comments?|replies|kommentare?|commentaires?|comentarios?)"
    r"|\d+ responses?|leave a (?:comment|reply))(?: \(\d+\))?:?",
    re.IGNORECASE,
)


def extract_main_text(pages: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Add ``text``, the article extracted from each row's ``html``, and its length ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments are
    removed. Character references are decoded, whitespace within a block is collapsed, and blocks
    are separated by a blank line. Malformed markup is parsed on a best-effort basis. Null pages and
    pages without an article produce an empty string. Rows are processed independently.

    :param smoothing: the standard deviation of the Gaussian kernel, in lines.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            extract_article(html.decode(errors="replace"), smoothing)
            for html in encode_utf8(html_batch)
        ]
        lengths = pa.array(map(len, texts), pa.int64())
        return to_struct_array(text=pa.array(texts, pa.string()), n_chars=lengths)

    return expand_struct(
        pages, apply_text_udf(extract_batch, "text string, n_chars long", col("html"))
    )


def extract_article(html: str, smoothing: float = 1.0) -> str:
    """Extract the article text from a single HTML page."""
    lines, blocks = parse_html_lines(html)
    is_boilerplate = _comment_mask(lines, blocks) | np.array(
        [line.is_furniture for line in lines], bool
    )
    char_counts = np.where(is_boilerplate, 0, [line.plain_chars for line in lines])
    if not char_counts.any():
        return ""
    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    # Use a log scale so that one very long paragraph does not form its own cluster.
    smoothed = _gaussian_smooth(np.log1p(ratios), smoothing)
    is_dense = (smoothed >= _cluster_threshold(smoothed)) & (char_counts > 0)
    is_dense[ratios.argmax()] = True
    is_candidate = ~(_navigation_mask(lines) | is_boilerplate)
    selected = is_candidate & _select_content_region(
        lines, blocks, is_candidate, char_counts * is_dense
    )
    return "\n\n".join(lines[i].text for i in np.flatnonzero(selected))


def _gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma)
    if not radius:
        return values
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    sums = np.convolve(values, kernel)
    weights = np.convolve(np.ones(len(values)), kernel)
    return (sums / weights)[radius:-radius]


def _cluster_threshold(values: np.ndarray) -> float:
    """Split the values into two clusters by Otsu's method and return the upper one's minimum."""
    sorted_values = np.sort(values)
    if len(values) == 1:
        return sorted_values[0]
    lower_counts = np.arange(1, len(values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_counts * lower_counts[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


def _select_content_region(
    lines: Sequence[Line],
    blocks: Sequence[Element],
    is_candidate: np.ndarray,
    dense_chars: np.ndarray,
) -> np.ndarray:
    """Return a mask of the main content lines, given the character count of each dense line.

    The best container is the one that directly holds the most dense text. The region is an
    ``article`` with dense text that encloses the title or the best container, excluding nested
    articles. If there is none, it is the best container and its similar siblings. A title just
    before the region is included.
    """
    container_lines = _group_lines_by_container(blocks, len(lines))
    dense_offsets = lengths_to_offsets(dense_chars)
    title_index = _find_title(lines, is_candidate, dense_offsets)

    def score_container(block: Element) -> int:
        has_title = block.first - 1 <= title_index < block.stop
        return dense_chars[container_lines[block]].sum() * (
            _TITLE_WEIGHT if has_title else 1
        )

    def is_content_block(block: Element) -> bool:
        direct_lines = container_lines[block]
        is_similar = (
            block.kind == best_container.kind
            and 2 * len(direct_lines) > block.stop - block.first
        )
        return block is best_container or (
            is_similar and (block.tag == "section" or dense_chars[direct_lines].any())
        )

    best_container = max(container_lines, key=score_container)
    articles = [block for block in container_lines if block.tag == "article"]
    dense_articles = [
        a for a in articles if dense_offsets[a.stop] > dense_offsets[a.first]
    ]
    if article := _find_enclosing_block(
        dense_articles, title_index
    ) or _find_enclosing_block(articles, container_lines[best_container][-1]):
        earlier_articles = articles[: articles.index(article)]
        selected = (
            is_candidate
            & _block_mask([article], len(lines))
            & ~_block_mask(earlier_articles, len(lines))
        )
    else:
        selected = _block_mask(filter(is_content_block, container_lines), len(lines))
        if is_candidate[title_index : selected.argmax()].all():
            selected[title_index : selected.argmax()] = True
        selected = _trim_to_prose(
            selected & is_candidate,
            np.array([line.in_prose for line in lines]),
            dense_chars,
        )
    return _include_heading(
        selected,
        lines,
        is_candidate,
        title_index,
        _find_enclosing_block(container_lines, title_index),
    )


def _find_title(
    lines: Sequence[Line], is_candidate: np.ndarray, dense_offsets: np.ndarray
) -> int:
    """Find the first ``h1`` with dense text before the next ``h1``, which skips the site name."""
    headings = [
        *(i for i in np.flatnonzero(is_candidate) if lines[i].heading == 1),
        len(lines),
    ]
    content_headings = (
        i
        for i, stop in pairwise(headings)
        if dense_offsets[stop] > dense_offsets[i + 1]
    )
    return next(content_headings, headings[0])


def _include_heading(
    selected: np.ndarray,
    lines: Sequence[Line],
    is_candidate: np.ndarray,
    title_index: int,
    title_container: Element | None,
) -> np.ndarray:
    """Add the preceding heading to a region that does not start with one.

    Up to two boilerplate lines may separate them, provided ``title_container`` also contains the
    region and is not the whole page.
    """
    first = selected.argmax()
    indices = np.arange(len(lines))
    if not first or lines[first].heading:
        return selected
    if is_candidate[first - 1] and lines[first - 1].heading in (1, 2):
        return selected | (indices == first - 1)
    shares_container = (
        title_container
        and title_container.number
        and title_container.tag not in ("body", "html")
        and first < title_container.stop
    )
    return (
        selected | (indices == title_index)
        if shares_container and 0 < first - title_index <= _MENU_LINES
        else selected
    )


def _comment_mask(lines: Sequence[Line], blocks: Sequence[Element]) -> np.ndarray:
    """Flag lines in containers that follow other text and start with a comment section heading."""
    comment_blocks: dict[int, Element] = {}
    for block in blocks:
        if (
            block.first
            and block.stop - block.first > 1
            and block.tag not in ("article", "main")
        ):
            first_line = lines[block.first]
            if first_line.heading > 1 and _COMMENTS_HEADING.fullmatch(first_line.text):
                comment_blocks.setdefault(block.first, block)
    return _block_mask(comment_blocks.values(), len(lines))


def _block_mask(blocks: Iterable[Element], n_lines: int) -> np.ndarray:
    """Return a mask of the lines contained in any of the blocks."""
    deltas = np.zeros(n_lines + 1, np.int64)
    for block in blocks:
        deltas[block.first] += 1
        deltas[block.stop] -= 1
    return deltas.cumsum()[:-1] > 0


def _group_lines_by_container(
    blocks: Sequence[Element], n_lines: int
) -> dict[Element, list[int]]:
    """Group line indices by innermost container, ignoring generic single-line blocks."""
    container_lines, unassigned, next_line = {}, [], 0
    for block in [*blocks, Element("main", 0, stop=n_lines)]:
        unassigned.extend(range(next_line, block.stop))
        next_line = block.stop
        is_group = block.stop - block.first > 1 and block.tag not in PROSE_TAGS
        if is_group or block.tag in ("article", "main", "section"):
            start = bisect_left(unassigned, block.first)
            container_lines[block] = unassigned[start:]
            del unassigned[start:]
    return container_lines


def _find_enclosing_block(blocks: Iterable[Element], line_index: int) -> Element | None:
    return next(
        (block for block in blocks if block.first <= line_index < block.stop), None
    )


def _trim_to_prose(
    selected: np.ndarray, is_prose: np.ndarray, dense_chars: np.ndarray
) -> np.ndarray:
    """Trim leading and trailing non-prose lines if most of the dense text is in prose elements."""
    if 2 * dense_chars[selected & is_prose].sum() <= dense_chars[selected].sum():
        return selected
    prose_indices = np.flatnonzero(selected & is_prose)
    indices = np.arange(len(selected))
    return selected & (prose_indices[0] <= indices) & (indices <= prose_indices[-1])


def _navigation_mask(lines: Sequence[Line]) -> np.ndarray:
    """Return a mask of the link lines that are outside prose or part of a list of links."""
    is_link = np.array(
        [
            not line.is_furniture and line.plain_chars < _PLAIN_SHARE * len(line.text)
            for line in lines
        ]
    )
    run_ids = np.cumsum(~is_link)
    in_menu = np.bincount(run_ids, is_link)[run_ids] >= _MENU_LINES
    return is_link & (in_menu | [not line.in_prose for line in lines])
