"""Extract the main text of web pages using text-to-tag ratios (based on Weninger, Hsu and Han, WWW 2010).

An event-based parser splits a page into lines, one per text block. Articles have a high text-to-tag ratio and menus a
low one. The ratios are smoothed and split into two clusters, and elements containing high-ratio lines are the content.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from mastmeter.llm.words import iter_text_slices
from mastmeter.schemas import STRING

# Standard deviation, in lines, of the Gaussian kernel used to smooth the ratios.
SMOOTHING_SIGMA = 1.0

# Void elements have no content, containers group blocks, and every block element ends a line.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_BLOCK_TAGS = _CONTAINER_TAGS | frozenset(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li menu nav ol p pre summary table tbody tfoot th thead tr ul".split()
)

# Tags, ARIA roles, class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript object script select style svg template textarea "
    "title".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_NAME_RE = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|top|user|reader)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|header|menu|nav|navbar|navigation|"
    r"newsletter|notice|popup|promo|related|share|sidebar|social|sponsored)(?![a-z])"
)
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# These references aren't valid code points, and Python's int() rejects strings with thousands of digits.
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


def extract_text(
    pages: DataFrame, html_col: str = "html", sigma: float = SMOOTHING_SIGMA
) -> DataFrame:
    """Replace `html_col` with a `text` column containing the page's main text, one line per block.

    Character references are decoded, and whitespace within a block, including line breaks, collapses to one space.
    Pages that are null, empty or have no content yield an empty string. Long and malformed pages are parsed in full.
    Each input row produces one output row, regardless of its other columns. An existing `text` column is overwritten.
    """

    @arrow_udf(STRING)
    def extract(batch: pa.Array) -> pa.Array:
        pages = (
            page
            for batch_slice in iter_text_slices(batch)
            for page in batch[batch_slice].to_pylist()
        )
        return pa.array(
            (extract_main_text(page or "", sigma) for page in pages),
            pa.string(),
            size=len(batch),
        )

    extracted = pages.withColumn("text", extract(make_valid_utf8(html_col)))
    return extracted if html_col == "text" else extracted.drop(html_col)


def extract_main_text(page: str, sigma: float = SMOOTHING_SIGMA) -> str:
    parser = _LineParser()
    parser.feed(_OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", page))
    parser.close()
    return (
        "\n".join(line.text for line in _select_content_lines(parser.lines, sigma))
        if parser.lines
        else ""
    )


@dataclass(eq=False, slots=True)
class _Region:
    """The range of line indices spanned by a container. Containers nested in an article share its region."""

    first: int
    end: int | None = None
    is_article: bool = False


@dataclass(frozen=True, slots=True)
class _ElementContext:
    region: _Region
    is_aside: bool = False
    is_link: bool = False


@dataclass(frozen=True, slots=True)
class _Line:
    text: str
    ratio: float
    is_links: bool
    region: _Region


class _LineParser(HTMLParser):
    """Collects lines from parser events, tracking only the open elements instead of building a DOM.

    Elements marked as boilerplate add to the next line's tag count but not its text, as scripts do in the paper.
    """

    def __init__(self) -> None:
        super().__init__()
        self.lines: list[_Line] = []
        self._context = _ElementContext(_Region(0))
        self._outer: list[tuple[str, _ElementContext]] = []
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._linked = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS:
            if self._open["p"]:
                self._close("p")
            self._end_line()
        if tag in ("a", "li", "td") and self._outer and self._outer[-1][0] == tag:
            self._close(tag)
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._outer.append((tag, self._context))
            self._open[tag] += 1
            self._context = self._inner_context(tag, dict(attributes))

    def handle_endtag(self, tag: str) -> None:
        if self._open[tag]:
            self._close(tag)
        elif tag == "p":
            self._end_line()

    def handle_data(self, data: str) -> None:
        if not self._context.is_aside:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._context.is_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse "<![" as a comment, as browsers do. The inherited method raises an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def close(self) -> None:
        super().close()
        self._end_line()

    def _inner_context(
        self, tag: str, attributes: dict[str, str | None]
    ) -> _ElementContext:
        context = self._context
        if context.is_aside:
            return context
        if tag in _BOILERPLATE_TAGS or (
            attributes
            and tag not in ("html", "body")
            and _has_boilerplate_attributes(attributes)
        ):
            return replace(context, is_aside=True)
        if tag in _CONTAINER_TAGS and not context.region.is_article:
            return replace(
                context, region=_Region(len(self.lines), is_article=tag == "article")
            )
        return (
            replace(context, is_link=True)
            if tag == "a" and "href" in attributes
            else context
        )

    def _close(self, tag: str) -> None:
        """Close an open element and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, parent_context = self._outer.pop()
            self._open[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self._end_line()
            if parent_context.region is not self._context.region:
                self._context.region.end = len(self.lines)
            self._context = parent_context

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            non_link_chars = max(len(text) - self._linked, 0)
            ratio = non_link_chars / max(self._tags, 1)
            self.lines.append(
                _Line(text, ratio, 2 * non_link_chars < len(text), self._context.region)
            )
            self._tags = 0
        self._pieces, self._linked = [], 0


def _has_boilerplate_attributes(attributes: dict[str, str | None]) -> bool:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(
            _BOILERPLATE_NAME_RE.search(names)
            or _HIDDEN_STYLE_RE.search(attributes.get("style") or "")
        )
    )


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted mean around each line, truncating and renormalizing the kernel at the edges."""
    radius = int(3 * sigma)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    middle = slice(radius, radius + len(ratios))
    return (
        np.convolve(ratios, kernel)[middle]
        / np.convolve(np.ones(len(ratios)), kernel)[middle]
    )


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at 0.

    Fixing the centroid prevents a page that is all content from being split in two.
    """
    threshold = 0.0
    while (next_threshold := values[values >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _select_content_lines(lines: list[_Line], sigma: float) -> Iterator[_Line]:
    """Select lines from regions that contain a dense line, including those regions' short paragraphs and headings."""
    ratios = np.array([line.ratio for line in lines])
    smoothed = gaussian_smooth(ratios, sigma)
    # Smoothing also inflates sparse lines next to dense ones, which must not cause their regions to be selected.
    density = np.minimum(ratios, smoothed)
    is_dense = (density >= min(cluster_threshold(smoothed), density.max())) & (
        density > 0
    )
    regions = {lines[index].region for index in np.flatnonzero(is_dense)}
    is_selected = np.zeros(len(lines), bool)
    for region in {region for region in regions if region.is_article} or regions:
        is_selected[region.first : region.end] = True
    selected_lines = (lines[index] for index in np.flatnonzero(is_selected))
    return (
        line for line in selected_lines if line.region.is_article or not line.is_links
    )
