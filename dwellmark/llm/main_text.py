"""Main text extraction from web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, and two-means clustering finds
the threshold between sparse and dense lines. The dense lines then vote for the page regions that contain
them. All lines of the selected region are kept, which preserves headings and short paragraphs.
Elements marked as boilerplate and link lists are treated as having no text.
"""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dwellmark.llm.batches import add_columns, counts_to_offsets, text_or_empty
from dwellmark.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    Line,
    read_lines,
)

_SMOOTHING_RADIUS = 3
_GAUSSIAN_KERNEL = np.exp(
    -0.5 * np.arange(-_SMOOTHING_RADIUS, _SMOOTHING_RADIUS + 1) ** 2
)
# A line with at least this fraction of its text in links is a menu entry, unless it is a heading or a paragraph.
_MENU_LINK_DENSITY = 0.7
# A region needs at least this fraction of the top region's votes to be a candidate.
_MIN_VOTE_RATIO = 0.25
# A region with the title and at least this many lines in total is a full article rather than just its lead.
_MIN_FULL_ARTICLE_LINES = 4


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add each page's main ``text`` and its length in code points, ``n_chars``. Requires no shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis. Duplicate rows are preserved, and empty input returns no rows.
    """

    def extract_batch(html_batch: pa.Array) -> tuple[pa.Array, pa.Array]:
        texts = pa.array(map(main_text, html_batch.to_pylist()), pa.string())
        return texts, pc.utf8_length(texts)

    return add_columns(
        pages, text_or_empty(html), extract_batch, "text string, n_chars bigint"
    )


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, separated by blank lines."""
    lines, elements = read_lines(html)
    char_counts = _count_content_chars(lines, elements)
    if not char_counts.any():
        return ""
    ratios = np.log1p(char_counts / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios)
    is_dense = smoothed >= min(
        two_means_threshold(smoothed), smoothed[char_counts > 0].max()
    )
    content_mask = _main_content_mask(lines, elements, char_counts * is_dense) & (
        char_counts > 0
    )
    return "\n\n".join(
        line.text
        for line, is_content in zip(lines, content_mask, strict=True)
        if is_content
    )


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing with a standard deviation of one line and zero padding at both ends."""
    return np.convolve(values, _GAUSSIAN_KERNEL / _GAUSSIAN_KERNEL.sum())[
        _SMOOTHING_RADIUS:-_SMOOTHING_RADIUS
    ]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal two-means split. The lower cluster includes 0, as in CETR."""
    sorted_values = np.sort(np.append(values, 0))
    n_lower = np.arange(1, len(sorted_values))
    prefix_sums = np.cumsum(sorted_values)
    n_upper = len(sorted_values) - n_lower
    separation = (
        n_lower
        * n_upper
        * ((prefix_sums[-1] - prefix_sums[:-1]) / n_upper - prefix_sums[:-1] / n_lower)
        ** 2
    )
    return sorted_values[separation.argmax() + 1]


def _count_content_chars(lines: list[Line], elements: list[Element]) -> np.ndarray:
    """Return each line's character count, or 0 for boilerplate, menu entries and lines outside the declared main content.

    Headings in an article's own header still count as content.
    """
    char_counts = np.array([len(line.text) for line in lines], np.int64)
    char_offsets = counts_to_offsets(char_counts)
    start_lines = [
        e.first_line
        for e in elements
        if e.tag in ("main", "h1") and e.first_line < e.end_line
    ]
    cumulative_starts = counts_to_offsets(np.isin(np.arange(len(lines)), start_lines))

    def has_content_start(element: Element) -> bool:
        """Return whether the page's title or its main element starts within the element."""
        return (
            cumulative_starts[element.end_line] > cumulative_starts[element.first_line]
        )

    def is_page_wrapper(element: Element) -> bool:
        """Detect page-level wrappers. Some sites put everything in one form, or in a layout named after its sidebar."""
        element_chars = (
            char_offsets[element.end_line] - char_offsets[element.first_line]
        )
        return has_content_start(element) and 2 * element_chars > char_offsets[-1]

    def build_mask(predicate: Callable[[Element], bool]) -> np.ndarray:
        return _line_coverage_mask(len(lines), list(filter(predicate, elements)))

    is_title = build_mask(lambda e: e.tag == "article") & build_mask(
        lambda e: e.tag in HEADING_TAGS
    )
    in_header = build_mask(lambda e: e.tag == "header") & ~is_title
    in_boilerplate = build_mask(
        lambda e: e.furniture and e.tag != "header" and not is_page_wrapper(e)
    )
    content_chars = char_counts * ~(
        in_header
        | in_boilerplate
        | np.array([_is_menu_entry(line) for line in lines], bool)
    )
    main_chars = content_chars * build_mask(
        lambda e: e.tag in ("main", "article") and has_content_start(e)
    )
    return main_chars if main_chars.any() else content_chars


def _is_menu_entry(line: Line) -> bool:
    is_prose = line.element.tag == "p" or line.element.tag in HEADING_TAGS
    return not is_prose and line.link_chars >= _MENU_LINK_DENSITY * (
        len(line.text) - line.text.count(" ")
    )


def _main_content_mask(
    lines: list[Line], elements: list[Element], votes: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in the top-ranked region, in its continuation regions, or between it and its title."""
    region_by_element = _map_elements_to_regions(elements)
    region_votes = Counter()
    for index in np.flatnonzero(votes):
        region_votes[region_by_element[lines[index].element]] += votes[index]
    min_votes = _MIN_VOTE_RATIO * max(region_votes.values())
    title_regions = {
        region_by_element[line.element] for line in lines if line.element.tag == "h1"
    }
    line_counts = Counter(region_by_element[line.element] for line in lines)

    def score_region(region: Element) -> tuple[bool, bool, int]:
        return (
            region.tag == "article",
            region in title_regions and line_counts[region] >= _MIN_FULL_ARTICLE_LINES,
            region_votes[region],
        )

    main_region = max(
        (region for region in region_votes if region_votes[region] >= min_votes),
        key=score_region,
    )
    siblings = (
        e
        for e in elements
        if (e.parent, e.tag, e.classes)
        == (main_region.parent, main_region.tag, main_region.classes)
    )
    selected_regions = {
        region
        for region in siblings
        if _is_repeatable(region) or region_votes[region] >= min_votes
    }
    # The root element acts as a region only for lines that are in no other container.
    content_mask = _line_coverage_mask(
        len(lines), [region for region in selected_regions if region.parent]
    )
    content_mask |= [
        region_by_element[line.element] in selected_regions for line in lines
    ]
    first_line = content_mask.argmax()
    content_mask[_find_start_line(lines, first_line, main_region) : first_line] = True
    return content_mask


def _find_start_line(lines: list[Line], first_line: int, main_region: Element) -> int:
    """Return the line where the text starts: a title in the region's parent, or else the headings just before the region."""
    if main_region.parent and main_region.parent.parent:
        for index in reversed(range(main_region.parent.first_line, first_line + 1)):
            if lines[index].element.tag == "h1":
                return index
    while first_line and lines[first_line - 1].element.tag in HEADING_TAGS:
        first_line -= 1
    return first_line


def _map_elements_to_regions(elements: list[Element]) -> dict[Element, Element]:
    """Map each element to its outermost enclosing article, or else to the nearest section or multi-line container."""
    region_by_element = {}
    for element in elements:
        region = region_by_element.get(element.parent)
        is_multiline_container = (
            element.tag in CONTAINER_TAGS and element.end_line - element.first_line > 1
        )
        if (
            region is None
            or region.tag != "article"
            and (element.tag in ("article", "section") or is_multiline_container)
        ):
            region = element
        elif region.parent is None and element.tag in CONTAINER_TAGS:
            region = element
        region_by_element[element] = region
    return region_by_element


def _is_repeatable(region: Element) -> bool:
    """Return whether siblings with the same tag and class are continuations of the same text."""
    return region.tag == "section" or region.tag == "div" and bool(region.classes)


def _line_coverage_mask(n_lines: int, elements: list[Element]) -> np.ndarray:
    """Return a mask of length ``n_lines`` marking the lines covered by any of the elements."""
    deltas = np.zeros(n_lines + 1, np.int64)
    for element in elements:
        deltas[element.first_line] += 1
        deltas[element.end_line] -= 1
    return np.cumsum(deltas[:-1]) > 0
