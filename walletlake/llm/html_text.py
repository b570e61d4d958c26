"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, WWW 2010).

Each line's text-to-tag ratio is smoothed with a Gaussian kernel, then classified as low or high by a threshold. The
high-ratio lines determine the content regions. Regions are selected as a whole, so an article keeps its short
paragraphs. Text that the page marks as boilerplate is treated as markup. Pages are processed within their input
partitions, without a shuffle.
"""

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletlake.llm.html_lines import (
    HEADINGS,
    Element,
    Line,
    LineParser,
    split_identifier,
)
from walletlake.llm.tasks import map_blocks

SMOOTHING_LINES = 1.0

# Region weight multiplier, applied once if the region contains the headline and again if it is marked as content.
_REGION_BONUS = 4
_MIN_NON_LINK_RATIO = 0.3
_PAGE_TAGS = ("", "html", "body")
# Class name keywords that identify an article without an <article> tag.
_ARTICLE_NAMES = frozenset("article entry post story".split())

# Headings of boilerplate that follows an article: reader comments (in four languages), related links and promotions.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|responses|replies|kommentare?|commentaires?|comentarios?)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|related(?: articles| posts| stories)?|share(?: this)?|newsletter|advertisement",
    re.IGNORECASE,
)


def extract_pages(pages: DataFrame, smoothing: float = SMOOTHING_LINES) -> DataFrame:
    """Return each row's `page_id` and `url`, with the result of `extract_main_text` on its full `html` as `text`.

    Null, empty or textless pages yield an empty string, and malformed HTML is parsed on a best-effort basis. Rows are
    processed independently, so null or duplicate IDs and URLs pass through. Other columns are ignored.
    """
    if smoothing <= 0:
        raise ValueError(f"the smoothing must be positive, got {smoothing}")

    def extract_block(block):
        return (
            block["page_id"],
            block["url"],
            [
                extract_main_text(html or "", smoothing)
                for html in block["html"].to_pylist()
            ],
        )

    input_df = pages.select(
        F.col("page_id").cast("long"), "url", F.make_valid_utf8("html").alias("html")
    )
    return map_blocks(
        input_df, extract_block, "page_id long, url string, text string", column="html"
    )


def extract_main_text(html: str, smoothing: float = SMOOTHING_LINES) -> str:
    """Return a page's article text, one block per line, with character references decoded and whitespace collapsed."""
    parser = LineParser()
    parser.feed(html)
    parser.close()
    lines = parser.lines
    is_eligible, regions = _layout(lines, parser.marked)
    is_eligible &= ~_flag_boilerplate_sections(lines)
    ratios = (
        np.array([line.plain_chars / max(line.tags, 1) for line in lines]) * is_eligible
    )
    if not ratios.any():
        return ""

    smoothed = _smooth(np.log1p(ratios), smoothing)
    is_high_ratio = smoothed >= min(
        _otsu_threshold(smoothed), smoothed[ratios > 0].max()
    )
    selected = np.flatnonzero(
        _choose_regions(lines, regions, is_high_ratio & (ratios > 0)) & is_eligible
    )
    body = _find_article_range(lines, regions, selected, is_high_ratio)
    keep_mask = is_eligible & ~_flag_link_lists(lines)
    return "\n".join(
        lines[i].text
        for i in (*_find_preceding_headline(lines, body), *body)
        if keep_mask[i]
    )


def _layout(
    lines: list[Line], marked: list[Element]
) -> tuple[np.ndarray, list[Element]]:
    """Return a mask of the lines whose markup makes them eligible as content, and the region of each line.

    A line's region is its outermost enclosing article, falling back to the page's main element and then to its own
    container. A smaller nested article that follows the body text of its parent is treated as a comment.
    """

    def count_chars(element: Element) -> int:
        return chars_before[element.end] - chars_before[element.first]

    chars_before = np.cumsum([0, *(line.plain_chars for line in lines)])
    headlines_before = np.cumsum([0, *(line.block.tag == "h1" for line in lines)])
    is_heading = np.array([line.block.tag in HEADINGS for line in lines], bool)
    is_eligible = np.ones(len(lines), bool)
    in_titled_content = np.zeros(len(lines), bool)
    content_elements: list[Element | None] = [None] * len(lines)
    has_body_text: dict[Element, bool] = {}
    for element in (element for element in marked if element.first < element.end):
        span = slice(element.first, element.end)
        parent = content_elements[element.first]
        has_headline = headlines_before[element.end] > headlines_before[element.first]
        # Some pages wrap everything in a form, in a class like "sidebar-left", or in an unclosed header.
        is_page_form = (
            element.tag == "form"
            and element.end - element.first == len(lines)
            and is_heading.any()
        )
        wraps_page = is_page_form or (
            has_headline and 2 * count_chars(element) > chars_before[-1]
        )
        wraps_page = wraps_page and not (
            element.tag == "header" and element.has_end_tag
        )
        is_table_header = (
            parent is not None
            and element.is_header
            and element.tag in ("tr", "th", "td")
        )
        if element.is_furniture and not (
            wraps_page
            or is_table_header
            or _is_heading_anchor(element, lines[element.first])
        ):
            is_title = (element.is_header or has_headline) and (
                parent is not None or _in_named_article(element)
            )
            is_eligible[span] &= is_heading[span] & is_title
        elif element.is_content and (parent is None or parent.tag != "article"):
            content_elements[span] = [element] * (element.end - element.first)
            in_titled_content[span] |= has_headline
        elif element.tag == "article":
            if parent not in has_body_text:
                preceding = slice(parent.first, element.first)
                has_body_text[parent] = (
                    is_eligible[preceding] & ~is_heading[preceding]
                ).any()
            if has_body_text[parent] and 2 * count_chars(element) <= count_chars(
                parent
            ):
                is_eligible[span] = False
    if (is_eligible & in_titled_content).any():
        is_eligible &= in_titled_content
    containers = (
        line.container.container if line.stands_alone else line.container
        for line in lines
    )
    return is_eligible, [
        content or container for content, container in zip(content_elements, containers)
    ]


def _in_named_article(element: Element) -> bool:
    """Check whether the element or its container has an article class name, such as "entry-header"."""
    nodes = (
        node for node in (element, element.container) if node.tag not in _PAGE_TAGS
    )
    return not all(
        _ARTICLE_NAMES.isdisjoint(split_identifier(node.classes)) for node in nodes
    )


def _is_heading_anchor(element: Element, first_line: Line) -> bool:
    """Check whether a section's id is just a slug of its heading, such as "binary-search", and so implies no role."""
    return (
        bool(element.anchor)
        and first_line.block.tag in HEADINGS
        and element.anchor == split_identifier(first_line.text)
    )


def _flag_boilerplate_sections(lines: list[Line]) -> np.ndarray:
    """Flag lines under a heading like "3 comments", up to the next heading of its level or the end of its container.

    The section must have its own container or list; otherwise it is treated as article text about comments.
    """
    is_boilerplate = np.zeros(len(lines), bool)
    heading = None
    for i, (line, next_line) in enumerate(zip(lines, [*lines[1:], None])):
        tag = line.block.tag
        if heading:
            starts_section = (
                tag in HEADINGS
                and line.container is heading.container
                and tag <= heading.block.tag
            )
            heading = (
                None
                if starts_section or tag == "h1" or i >= heading.container.end
                else heading
            )
        if (
            not heading
            and tag in HEADINGS
            and tag != "h1"
            and _BOILERPLATE_HEADING_PATTERN.fullmatch(line.text)
        ):
            is_followed_by_prose = (
                next_line
                and next_line.container is line.container
                and next_line.block.tag != "li"
            )
            heading = (
                line if i == line.container.first or not is_followed_by_prose else None
            )
        is_boilerplate[i] = heading is not None
    return is_boilerplate


def _smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def _otsu_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper class in the two-class split that minimises within-class variance.

    A zero is appended to represent pure markup, so a page with only content doesn't lose its lowest-scoring lines.
    """
    sorted_values = np.sort(np.append(values, 0))
    n_low = np.arange(1, len(sorted_values))
    sum_low = np.cumsum(sorted_values)[:-1]
    split_scores = sum_low**2 / n_low + (sorted_values.sum() - sum_low) ** 2 / (
        len(sorted_values) - n_low
    )
    return sorted_values[split_scores.argmax() + 1]


def _choose_regions(
    lines: list[Line], regions: list[Element], is_high_ratio: np.ndarray
) -> np.ndarray:
    """Return a mask of the lines in the region with the most high-ratio text, or in other sections of that article.

    Ties go to the first region.
    """
    weights = Counter()
    for i in np.flatnonzero(is_high_ratio):
        weights[regions[i]] += lines[i].plain_chars
    titled = {region for line, region in zip(lines, regions) if line.block.tag == "h1"}
    best = max(
        weights,
        key=lambda region: weights[region]
        * _REGION_BONUS ** (region.is_content + (region in titled)),
    )

    def is_sibling_section(region: Element) -> bool:
        matches_best = (region.container, region.tag, region.classes) == (
            best.container,
            best.tag,
            best.classes,
        )
        return matches_best and (
            best.tag == "section" or (best not in titled and region in weights)
        )

    return np.array(
        [region is best or is_sibling_section(region) for region in regions]
    )


def _find_article_range(
    lines: list[Line],
    regions: list[Element],
    selected: np.ndarray,
    is_high_ratio: np.ndarray,
) -> range:
    """Return the range from the first to the last selected line that looks like article text.

    On pages without content markup, a notice or legal footer may share the article's container. Such a line differs
    in tag or class from the longest block, or has a low text-to-tag ratio.
    """
    longest = max((lines[i] for i in selected), key=lambda line: line.plain_chars).block

    def looks_like_article(i: int) -> bool:
        block = lines[i].block
        is_whole_page = regions[i].tag in _PAGE_TAGS
        if regions[i].is_content or block is longest or block.tag in HEADINGS:
            return True
        if lines[i].stands_alone and block.tag != "td":
            return (block.tag, block.classes) == (longest.tag, longest.classes) and (
                is_high_ratio[i] or not is_whole_page
            )
        return is_high_ratio[i] or block.classes in ("", longest.classes)

    article_indices = list(filter(looks_like_article, selected))
    return range(article_indices[0], article_indices[-1] + 1)


def _find_preceding_headline(lines: list[Line], body: range) -> list[int]:
    """If the body has no h1, find the index of the last one before it, provided it is adjacent or shares a container."""
    h1_index = next(
        (i for i in reversed(range(body.stop)) if lines[i].block.tag == "h1"),
        body.start,
    )
    container = lines[h1_index].container
    is_above_menu = any(map(_is_mostly_links, lines[h1_index : body.start]))
    shares_container = (
        container.tag not in _PAGE_TAGS
        and container.end >= body.stop
        and not is_above_menu
    )
    return (
        [h1_index]
        if h1_index < body.start and (h1_index == body.start - 1 or shares_container)
        else []
    )


def _flag_link_lists(lines: list[Line]) -> np.ndarray:
    """Flag lines that are mostly links. In a list or table row, flag them only if most entries qualify."""
    link_flags = list(map(_is_mostly_links, lines))
    votes = Counter()
    for line, is_link_heavy in zip(lines, link_flags):
        votes[line.listing] += 1 if is_link_heavy else -1
    return np.array(link_flags) & [
        line.listing is None or votes[line.listing] > 0 for line in lines
    ]


def _is_mostly_links(line: Line) -> bool:
    """Check whether a line is mostly link text. Always false for paragraphs and headings."""
    return line.block.tag not in (
        "p",
        *HEADINGS,
    ) and line.plain_chars < _MIN_NON_LINK_RATIO * len(line.text)
