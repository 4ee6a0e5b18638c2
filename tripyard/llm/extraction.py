"""Article extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

Article content has a high text-to-tag ratio and boilerplate has a low one. Per-line ratios are
Gaussian-smoothed so that a short line between long ones scores like its neighbours. Lines are then
clustered into dense and sparse at the optimal threshold. Runs of dense lines form the content
regions, which identify the article element. Extraction extends to that element's boundaries so
that short leading and trailing lines are not lost.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripyard.llm.columns import batch_udf, text_or_empty
from tripyard.llm.html_lines import HEADINGS, Element, Line, Role, parse_html_lines

_SIGMA_LINES = 1.0
_KERNEL = np.exp(-0.5 * (np.arange(-3, 4) / _SIGMA_LINES) ** 2)
# Weight multiplier for text that is marked up as content or appears under the page title.
_MARKED_CONTENT_WEIGHT = 4
_LINK_DENSITY_THRESHOLD = 0.6
_MIN_ARTICLE_CHARS = 200
_SENTENCE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_PROSE_TAGS = _SENTENCE_TAGS | {"li", "dt", "dd", "td", "th", "caption", "figcaption"}
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d ]*(reader |leave a )?(comments?|reply|replies|kommentare?|commentaires?|comentarios?)"
    r"[\d ():]*",
    re.IGNORECASE,
)
# A comment's byline is short and has no sentence-ending punctuation at the end.
_COMMENT_SIGNATURE = re.compile(r".{0,80}[^.!?]")
_COMMENT_TAGS = {"article", "div", "li", "section"}
_HTML_BYTES_PER_BATCH = 4 << 20


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with the article extracted from the full page. Does not shuffle.

    Menus, headers, footers, sidebars, notices, ads, forms, hidden elements and reader comments are
    removed. Entities are decoded, whitespace within a block is collapsed, and blocks are separated
    by a blank line. Malformed HTML is parsed on a best-effort basis. A null or empty page, or one
    with no article, yields an empty string; ties between candidate articles go to the first. All
    rows are preserved, including duplicates, and an existing ``text`` column is replaced.
    """
    extract_udf = batch_udf(
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()),
        "string",
        _HTML_BYTES_PER_BATCH,
    )
    return pages.withColumn("text", extract_udf(text_or_empty(html_column)))


def main_text(html: str) -> str:
    """Extract the article text from a single page."""
    lines, role_elements = parse_html_lines(html)
    in_boilerplate, in_header, in_content = _build_role_masks(lines, role_elements)
    eligible = ~(
        in_boilerplate | in_header | np.array(list(map(_is_link_list, lines)), bool)
    )
    if not eligible.any():
        return ""
    weights = (
        np.array([max(1, len(line.text) - line.link_chars) for line in lines])
        * eligible
    )
    weights[in_content] *= _MARKED_CONTENT_WEIGHT
    ratios = weights / np.array([max(1, line.n_tags) for line in lines])
    # Take the square root so that one very long paragraph does not make all others look sparse.
    density = np.sqrt(gaussian_smooth(ratios)) * eligible
    dense_indices = np.flatnonzero(density >= cluster_threshold(density)).tolist()

    article = _find_article_element(lines, dense_indices, weights)
    for comment in _find_unmarked_comments(lines, dense_indices, article):
        eligible[comment.start : comment.end] = False
    body_indices = [
        i for i in _select_article_lines(lines, dense_indices, article) if eligible[i]
    ]
    title_indices = _find_title_lines(
        lines, article, in_header & ~in_boilerplate, eligible
    )
    return "\n\n".join(lines[i].text for i in sorted({*body_indices, *title_indices}))


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Smooth values with a Gaussian kernel, zero-padding both ends."""
    radius = len(_KERNEL) // 2
    return np.convolve(values, _KERNEL / _KERNEL.sum())[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum under exact 2-means, with a zero added to the lower one."""
    sorted_values = np.sort(values)
    lower_sums = np.cumsum(sorted_values) - sorted_values
    lower_sizes = np.arange(1, len(sorted_values) + 1)
    upper_sizes = lower_sizes[::-1]
    mean_diffs = (
        sorted_values.sum() - lower_sums
    ) / upper_sizes - lower_sums / lower_sizes
    return sorted_values[np.argmax(lower_sizes * upper_sizes * mean_diffs**2)]


def _build_role_masks(lines: list[Line], role_elements: list[Element]) -> np.ndarray:
    """Return three line masks: boilerplate, headers and explicitly marked content."""
    in_boilerplate, in_header, in_content = masks = np.zeros((3, len(lines)), bool)
    in_main = np.zeros(len(lines), bool)
    is_title = np.array([line.element.tag == "h1" for line in lines], bool)
    non_link_chars = np.array([len(line.text) - line.link_chars for line in lines], int)

    def wraps_content(element: Element, span: slice) -> bool:
        """Some pages stand wholly in a form, an unclosed menu or a class like "sidebar-left"."""
        if in_main[span].any() or (not element.has_end_tag and in_content[span].any()):
            return True
        if element.role is Role.HEADER or element.tag in ("nav", "aside", "footer"):
            return False
        return (
            is_title[span].any()
            and non_link_chars[span] @ ~in_boilerplate[span] >= _MIN_ARTICLE_CHARS
        )

    for element in role_elements:
        span = slice(element.start, element.end)
        if element.role in (Role.ARTICLE, Role.MAIN):
            in_content[span] = True
            in_main[span] |= element.tag == "main"
        elif not wraps_content(element, span):
            (in_header if element.role is Role.HEADER else in_boilerplate)[span] = True
    for section in filter(None, map(_find_comment_section, lines)):
        in_boilerplate[section.start : section.end] = True
    return masks


def _find_comment_section(line: Line) -> Element | None:
    """Return the section that this line opens if it is a comments subheading, otherwise None."""
    heading = line.element
    section = line.element.parent
    is_subheading = heading.tag in HEADINGS and heading.tag != "h1"
    if (
        is_subheading
        and section.start == heading.start
        and _COMMENTS_HEADING.fullmatch(line.text)
    ):
        return section
    return None


def _is_link_list(line: Line) -> bool:
    """Check whether a line is mostly links, exempting sentences and headings with at most two."""
    is_sentence = line.element.tag in _SENTENCE_TAGS and line.n_links <= 2
    return (
        line.link_chars > _LINK_DENSITY_THRESHOLD * len(line.text) and not is_sentence
    )


def _find_article_element(
    lines: list[Line], dense_indices: list[int], weights: np.ndarray
) -> Element:
    """Score containers by their dense lines and return the best, expanded to the full article.

    An article's paragraphs share one parent, whereas comments and teasers each have their own.
    """
    scores = Counter()
    for i in dense_indices:
        container = lines[i].element
        while (
            container.parent
            and container.end - container.start == 1
            and container.role is Role.PLAIN
        ):
            container = container.parent
        scores[container] += weights[i]
        if container.parent and container.parent.parent:
            scores[container.parent] += weights[i] / 3
    for container in {
        line.element.parent for line in lines if line.element.tag == "h1"
    } & {*scores}:
        scores[container] *= _MARKED_CONTENT_WEIGHT if container.parent else 1
    article = max(scores, key=scores.get)

    ancestors = list(article.outwards())
    tagged = [element for element in ancestors if element.tag == "article"]
    if explicit_articles := tagged or [
        element for element in ancestors if element.role is Role.ARTICLE
    ]:
        return explicit_articles[0]
    if not any(line.element.tag == "h1" for line in lines[article.start : article.end]):
        article = next(
            (element for element in ancestors if element.role is Role.MAIN), article
        )
    is_section = any(_are_sibling_sections(article, other) for other in scores)
    return (
        article.parent
        if is_section or _is_split_article(lines, weights, article)
        else article
    )


def _is_split_article(lines: list[Line], weights: np.ndarray, part: Element) -> bool:
    """Check whether the parent follows the title and all its other text is structured like ``part``."""
    body = part.parent
    if not (body and body.start and lines[body.start - 1].element.tag == "h1"):
        return False
    kinds = {line.element.kind for line in lines[part.start : part.end]}
    surrounding_indices = (*range(body.start, part.start), *range(part.end, body.end))
    others = [lines[i].element for i in surrounding_indices if weights[i]]
    return bool(others) and all(
        e.kind in kinds and e.parent.kind == part.kind for e in others
    )


def _find_unmarked_comments(
    lines: list[Line], dense_indices: list[int], article: Element
) -> list[Element]:
    """Find reader comments inside the article element that have no identifying name or heading.

    They follow some article text and start with a linked author name. They must either end with a
    link (such as "Reply") or be among several siblings with dated bylines.
    """
    first_dense = next((i for i in dense_indices if i > article.start), article.end)
    candidates = []
    for i in range(first_dense + 1, article.end):
        line = lines[i]
        if (
            line.n_links
            and line.element.tag not in HEADINGS
            and _COMMENT_SIGNATURE.fullmatch(line.text)
        ):
            entry = next(e for e in line.element.outwards() if e.end - e.start > 1)
            if entry.start == i and entry.tag in _COMMENT_TAGS:
                candidates.append(entry)
    dated_counts = Counter(
        entry.parent
        for entry in candidates
        if re.search(r"\d", lines[entry.start].text)
    )
    return [
        e
        for e in candidates
        if dated_counts[e.parent] > 1 or _is_link_list(lines[e.end - 1])
    ]


def _are_sibling_sections(left: Element, right: Element) -> bool:
    """Check whether two distinct elements are matching sections of the same parent."""
    same_tag_siblings = (left.parent, left.tag) == (
        right.parent,
        right.tag,
    ) and left is not right
    return same_tag_siblings and (
        left.tag == "section" or left.names == right.names != ""
    )


def _select_article_lines(
    lines: list[Line], dense_indices: list[int], article: Element
) -> list[int]:
    """Return line indices for the article's dense regions, the gaps between and surrounding prose."""
    span = range(article.start, article.end)
    if article.role is Role.ARTICLE:
        return list(span)
    dense_indices = [i for i in dense_indices if i in span]
    dense_kinds = {lines[i].element.kind for i in dense_indices}

    def is_prose(element: Element) -> bool:
        if not article.parent and article not in (element, element.parent):
            return False
        return element.tag in _PROSE_TAGS or element.kind in dense_kinds

    return [
        i
        for i in span
        if dense_indices[0] <= i <= dense_indices[-1] or is_prose(lines[i].element)
    ]


def _find_title_lines(
    lines: list[Line], article: Element, in_header: np.ndarray, eligible: np.ndarray
) -> list[int]:
    """Return indices of the article's header headings, plus an ``h1`` just before if it has none."""
    span = range(article.start, article.end) if article.parent else ()
    title_indices = [
        i for i in span if in_header[i] and lines[i].element.tag in HEADINGS
    ]
    if any(lines[i].element.tag == "h1" for i in span):
        return title_indices
    preceding = range(max(0, article.start - 2), article.start)
    return title_indices + [
        i for i in preceding if eligible[i] and lines[i].element.tag == "h1"
    ]
