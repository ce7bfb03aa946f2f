"""Main text extraction for web pages, based on line-block text density.

After stripping the markup, a page is a sequence of lines: text for paragraphs, and blanks for links and layout
container boundaries. Text lengths are summed over a sliding window of lines. An article is a region where that sum
reaches a threshold, and it ends where the sum drops to zero. Pages are processed independently, without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillmart.llm.markup import HEADINGS, Line, extract_visible_lines
from tillmart.llm.workers import make_arrow_udf, sanitize_text

# Link density above which a line is treated as a menu entry.
_MENU_LINK_SHARE = 0.7

# Weight multiplier for a region that contains the page's headline.
_HEADLINE_WEIGHT = 4

# Maximum length of a user comment's byline (author and date), and maximum nesting depth of its lines.
_BYLINE_CHARS = 60
_COMMENT_DEPTH = 4

# Block elements that are normally short, so their length doesn't indicate a byline.
_SHORT_BLOCKS = HEADINGS | {"caption", "dd", "dt", "figcaption", "td", "th"}


class _TextRegion(NamedTuple):
    """A run of lines with a non-zero sliding window sum, along with their total text length and the peak sum."""

    lines: list[Line]
    chars: int
    peak: int

    @property
    def weight(self) -> int:
        return self.chars * (_HEADLINE_WEIGHT if _has_headline(self.lines) else 1)


def extract_main_text(html: str, window: int = 3, surge: int = 80) -> str:
    """Return the page's article text in order, one block per line, with entities decoded and whitespace collapsed.

    The highest-weighted region is always kept in full, and the article starts at the last headline in or before it.
    Regions with a lower weight must reach ``surge`` characters within ``window`` lines. They are kept if they are at
    or after the article start and are not boilerplate or comments, if they have over half the highest weight, or if
    they continue in the element where a kept region ended.

    If the page marks up an article, only that is considered. Comment threads never outrank text with a headline.
    """
    regions = list(
        _find_regions(
            _select_landmark_lines(extract_visible_lines(html), window, surge), window
        )
    )
    if any(_has_headline(region.lines[:-1]) for region in regions):
        regions = _drop_comment_threads(regions)
    if not regions:
        return ""
    best_index, best = max(enumerate(regions), key=lambda entry: entry[1].weight)
    start = max(
        (i for i in range(best_index + 1) if _has_headline(regions[i].lines)), default=0
    )
    preceding_texts, selected = {
        line.text for region in regions[:start] for line in region.lines
    }, []
    for i, region in enumerate(regions):
        is_content = 2 * region.weight > best.weight or (
            selected and _is_continuation(selected[-1], region.lines[0])
        )
        is_content = is_content or (
            i >= start and not _is_boilerplate(region, best, preceding_texts)
        )
        if region.weight == best.weight or (region.peak >= surge and is_content):
            selected += region.lines
    return "\n".join(line.text for line in selected)


def with_main_text(pages: DataFrame, window: int = 3, surge: int = 80) -> DataFrame:
    """Add ``text`` by applying `extract_main_text` to the full ``html``.

    The text is empty if the HTML is null, empty or only boilerplate.
    """
    if window < 2:
        raise ValueError("the window must have two lines or more")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(html, window, surge) for html in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        "text",
        make_arrow_udf(pages.sparkSession, extract_batch, "string")(
            sanitize_text("html")
        ),
    )


def _select_landmark_lines(lines: list[Line], window: int, surge: int) -> list[Line]:
    """Return the lines inside articles, falling back to those in the main landmark and then to all lines.

    Teasers and comments are also marked up as articles, so the headline's location identifies the actual article.
    """
    if headline_articles := {
        line.element.landmark
        for line in lines
        if _in_article(line) and _has_headline([line])
    }:
        return [line for line in lines if line.element.landmark in headline_articles]
    if len({line.element.landmark for line in lines if _in_article(line)}) > 1:
        outside = [line for line in lines if not _in_article(line)]
        if any(
            region.peak >= surge and _has_headline(region.lines[:-1])
            for region in _find_regions(outside, window)
        ):
            lines = outside
    for candidates in (
        list(filter(_in_article, lines)),
        [line for line in lines if line.element.landmark],
    ):
        is_minor = 3 * sum(map(_non_link_length, candidates)) < sum(
            map(_non_link_length, lines)
        )
        if candidates and not (
            is_minor and _has_headline(lines) and not _has_headline(candidates)
        ):
            return candidates
    return lines


def _pad_lines(lines: list[Line], window: int) -> list[Line | None]:
    """Insert blanks (None) at container boundaries. One boundary never zeroes the window sum, and two always do."""
    padded: list[Line | None] = []
    for prev_line, line in pairwise([None, *lines]):
        if prev_line:
            padded += [None] * (
                _count_boundaries_between(prev_line, line) * (window - 1)
            )
        if not _is_menu_entry(line):
            padded.append(line)
        elif not _in_article(line):
            padded.append(None)
    return padded


def _find_regions(lines: list[Line], window: int) -> Iterator[_TextRegion]:
    padded = _pad_lines(lines, window)
    lengths = np.array([*(_non_link_length(line) if line else 0 for line in padded), 0])
    sums = np.convolve(lengths, np.ones(window, int))
    region_bounds = np.flatnonzero(np.diff(sums > 0, prepend=False))
    for start, end in region_bounds.reshape(-1, 2):
        yield _TextRegion(
            [line for line in padded[start:end] if line],
            lengths[start:end].sum(),
            sums[start:end].max(),
        )


def _is_continuation(prev_line: Line, line: Line) -> bool:
    """Return whether two lines are sibling blocks in a container, such as paragraphs around an embedded link list."""
    parent = line.element.block.parent
    return (
        parent is not None
        and parent is prev_line.element.block.parent
        and 0 < parent.depth == line.element.depth
    )


def _is_boilerplate(
    region: _TextRegion, best: _TextRegion, preceding_texts: set[str]
) -> bool:
    """Return whether a region is boilerplate even though no tag, class or id marks it as such.

    A region is boilerplate if it is mostly comments or only repeats ``preceding_texts``, the lines before the article.
    Otherwise it is content if it shares a landmark with ``best`` and has paragraphs of any length inside a container.
    Any other region must be over half as long as ``best`` to count as content.
    """
    is_comment_thread = (
        2 * sum(map(_non_link_length, _find_comment_lines(region.lines))) > region.chars
    )
    if is_comment_thread or all(line.text in preceding_texts for line in region.lines):
        return True
    same_landmark = region.lines[0].element.landmark is best.lines[0].element.landmark
    return (
        not (same_landmark and any(map(_is_paragraph, region.lines)))
        and 2 * region.chars <= best.chars
    )


def _is_paragraph(line: Line) -> bool:
    """Return whether a line has its own block inside a container other than the page root or a layout table cell."""
    element = line.element
    return (
        element.depth > 0
        and element.block is not element.area
        and element.area.name != "td"
    )


def _drop_comment_threads(regions: list[_TextRegion]) -> list[_TextRegion]:
    """Drop regions that are more than half user comments, unless they contain the headline."""
    comments = _find_comment_lines(
        [
            line
            for region in regions
            if not _has_headline(region.lines)
            for line in region.lines
        ]
    )
    return [
        region
        for region in regions
        if 2 * sum(map(_non_link_length, comments.intersection(region.lines)))
        <= region.chars
    ]


def _find_comment_lines(lines: list[Line]) -> set[Line]:
    """Return the lines in sibling elements that share a tag and classes and each start or end with a byline."""
    lines_by_element = defaultdict(list)
    groups = defaultdict(list)
    for line in lines:
        element = line.element.block
        for _ in range(_COMMENT_DEPTH):
            if element.parent:
                lines_by_element[element].append(line)
                element = element.parent
    for element, element_lines in lines_by_element.items():
        if element.name in ("div", "li") and _is_byline(element_lines[0]) != _is_byline(
            element_lines[-1]
        ):
            groups[element.parent, element.name, element.classes].append(element_lines)
    return {
        line
        for group in groups.values()
        if len(group) > 1
        for element_lines in group
        for line in element_lines
    }


def _is_byline(line: Line) -> bool:
    is_short = len(line.text) <= _BYLINE_CHARS and not line.text.endswith(
        (".", "?", "!")
    )
    return is_short and line.element.block.name not in _SHORT_BLOCKS


def _non_link_length(line: Line) -> int:
    return max(1, round(len(line.text) * (1 - line.link_share)))


def _has_headline(lines: list[Line]) -> bool:
    return any(line.element.block.name == "h1" for line in lines)


def _in_article(line: Line) -> bool:
    return line.element.landmark is not None and line.element.landmark.name == "article"


def _is_menu_entry(line: Line) -> bool:
    block_tag = line.element.block.name
    is_prose = block_tag == "h1" or (
        _in_article(line) and (block_tag == "p" or block_tag in HEADINGS)
    )
    return line.link_share > _MENU_LINK_SHARE and not is_prose


def _count_boundaries_between(prev_line: Line, line: Line) -> int:
    """Count the container boundaries between two lines, capped at two. Lines in the same body of text have none."""
    first, second = prev_line.element, line.element
    if first.landmark is not second.landmark:
        return 2
    if (
        _in_article(line)
        or first.block.parent is second.block.parent
        or first.area is second.area
    ):
        return 0
    if first.block.name in HEADINGS and second.block.name != "h1":
        return 0
    outer, inner = sorted(
        (first.area, second.area), key=lambda container: container.depth
    )
    are_matching_siblings = outer.parent is inner.parent and (
        outer.name,
        outer.classes,
    ) == (inner.name, inner.classes)
    if are_matching_siblings and (outer.classes or outer.name == "section"):
        return 0
    is_nested = inner.parent.area is outer and second.block.name != "h1"
    return 1 if is_nested else 2
