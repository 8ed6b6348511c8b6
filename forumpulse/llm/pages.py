"""Main text of web pages, by the ratio of text to tags.

A page is read once as a stream of parser events and cut into lines at block
elements.  Each line has a ratio of text characters to tags; the ratios are
smoothed along the page with a Gaussian kernel, pooled by the region of the
page that holds the lines, and clustered around a threshold.  The regions above
it are the content, whole, so that an article keeps its short lines.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from html.parser import HTMLParser
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.rows import map_rows

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NOT_TEXT = frozenset("script style noscript template iframe object svg canvas head title".split())
HEAD = frozenset("html head base link meta noscript script style template title".split())  # tags that don't end a head
ASIDE = frozenset("nav footer aside button select textarea dialog menu".split())
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr"
    " html li main ol p pre section summary table tbody td tfoot th thead tr ul form".split()) | ASIDE
REGIONS = frozenset("article main section div td body header".split())
ASIDE_NAMES = re.compile(
    r"(?i)(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe"
    r"|nav\w*|menu|breadcrumbs?|sidebar|related|share|sharing|social|comments?|respond|disqus|footer|site-header|masthead"
    r"|contentinfo|complementary|search|login|pagination)(?:$|[\s_-])")
# Names that say how a page looks, not what a part of it is.
STATES = re.compile(r"(?i)^(?:has|no|with|without)[_-]|[_-](?:open|closed|enabled|disabled|on|off)$")

KERNEL_RADIUS = 2
KERNEL = [math.exp(-(d / 1.0) ** 2 / 2) for d in range(-KERNEL_RADIUS, KERNEL_RADIUS + 1)]
THRESHOLD = 0.5


class Line(NamedTuple):
    region: int
    tags: int  # since the line before
    text: str
    within: int  # the innermost enclosing element that looks like an aside, 0 for none


class Element(NamedTuple):
    tag: str
    region: int
    left_out: bool
    in_article: bool
    within: int


OUTSIDE = Element("", 0, False, False, 0)


class LineReader(HTMLParser):
    """Turns parser events into lines; text of asides, scripts and styles is left out.

    A form, or an element with the name of an aside, may also enclose the
    whole page.  So its lines are kept with its number, and ``lines`` leaves
    them out unless it holds the page's heading or main part, or nothing is
    left without it.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._found: list[Line] = []
        self._open: list[Element] = []
        self._places: dict[str, list[int]] = defaultdict(list)  # where each tag is open
        self._borders: list[int] = []  # where regions are open
        self._regions, self._text, self._tags = 0, [], 0
        self._parents = [0]  # the aside around each aside
        self._wrappers: set[int] = set()
        self._no_comment_ends = False

    def read(self, html: str) -> list[Line]:
        """The lines of a whole page.  What follows its last ``>`` can't hold a tag and is text."""
        end = html.rfind(">") + 1
        self.feed(html[:end])
        self.close()
        self.handle_data(unescape(html[end:]))
        self._end_line()
        return self.lines()

    def lines(self) -> list[Line]:
        closed = [0]  # for each aside, how many around it and itself are left out
        for aside, parent in enumerate(self._parents[1:], 1):
            closed.append(closed[parent] + (aside not in self._wrappers))
        least = min((closed[line.within] for line in self._found), default=0)
        kept, tags = [], 0
        for line in self._found:
            tags += line.tags
            if closed[line.within] == least:
                kept.append(line._replace(tags=max(tags, 1)))
                tags = 0
        return kept

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            top = self._open[-1] if self._open else OUTSIDE
            self._found.append(Line(top.region, self._tags, text, top.within))
            self._tags = 0
        self._text = []

    def _close_from(self, depth: int) -> None:
        for element in self._open[depth:]:
            self._places[element.tag].pop()
        del self._open[depth:]
        while self._borders and self._borders[-1] >= depth:
            self._borders.pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or tag not in HEAD and self._in_head():
            self.handle_endtag("head")  # its end tag is optional
        if tag in VOID:
            if tag == "hr":
                self._end_line()
            elif tag == "br":
                self._text.append(" ")
            return
        if tag in BLOCKS:
            self._end_line()
            if self._open and self._open[-1].tag == "p":
                self._close_from(len(self._open) - 1)
        self._tags += 1
        _, region, left_out, in_article, within = self._open[-1] if self._open else OUTSIDE
        if not left_out:
            names = " ".join(word for name, value in attrs if name in ("class", "id", "role")
                             for word in (value or "").split() if not STATES.search(word))
            left_out = (tag in NOT_TEXT or tag in ASIDE or tag == "header" and not in_article
                        or any(name == "hidden" for name, _ in attrs))
            if tag in ("h1", "main"):
                aside = within
                while aside and aside not in self._wrappers:
                    self._wrappers.add(aside)
                    aside = self._parents[aside]
            elif tag == "form" or names and tag not in ("html", "body", "article") and ASIDE_NAMES.search(names):
                self._parents.append(within)
                within = len(self._parents) - 1
        if tag in REGIONS and not in_article:
            self._regions += 1
            region = self._regions
        self._places[tag].append(len(self._open))
        if tag in REGIONS:
            self._borders.append(len(self._open))
        self._open.append(Element(tag, region, left_out, in_article or tag in ("article", "main"), within))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._end_line()
        places = self._places.get(tag)
        if places and (tag in BLOCKS or not self._borders or places[-1] > self._borders[-1]):
            self._close_from(places[-1])

    def _in_head(self) -> bool:
        return bool(self._open) and self._open[-1].tag == "head"

    def handle_data(self, data: str) -> None:
        if self._in_head() and data.strip():
            self.handle_endtag("head")
        if not (self._open and self._open[-1].left_out):
            self._text.append(data)

    def parse_comment(self, i: int, report: bool = True) -> int:
        """As the parser does, but looks for the end of unfinished comments only once."""
        if self._no_comment_ends:
            return -1
        end = super().parse_comment(i, report)
        self._no_comment_ends = end < 0
        return end

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Sections such as ``<![if ...]>`` are comments up to the next ``>``, whatever they hold."""
        return self.rawdata.find(">", i) + 1 or -1


def content_lines(lines: list[Line]) -> list[str]:
    """The lines of the regions whose pooled, smoothed text-to-tag ratio lies in the upper cluster."""
    ratios = [len(line.text) / line.tags for line in lines]
    padded = [0.0] * KERNEL_RADIUS + ratios + [0.0] * KERNEL_RADIUS
    smooth = [sum(w * padded[at + d] for d, w in enumerate(KERNEL)) / sum(KERNEL) for at in range(len(ratios))]
    weight, total = defaultdict(int), defaultdict(float)
    for line, ratio in zip(lines, smooth):
        weight[line.region] += len(line.text)
        total[line.region] += ratio * len(line.text)
    pooled = {region: total[region] / weight[region] for region in weight}
    main = max(weight, key=weight.__getitem__, default=None)
    return [line.text for line in lines if line.region == main or pooled[line.region] >= THRESHOLD * pooled[main]]


def main_text(html: str | None) -> str:
    """The page's main text, one line per block; white space within a block is one space."""
    return "\n".join(content_lines(LineReader().read(html or "")))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """(page_id, url, text, n_chars) for each page.

    A null or empty page, and one without content, has an empty text.
    Repeated rows are read one by one; other columns are ignored; an empty
    table gives no rows.
    """

    def read(rows: Iterator[tuple]) -> Iterator[tuple]:
        for page_id, url, html in rows:
            text = main_text(html)
            yield page_id, url, text, len(text)

    rows = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
                        F.col(html_column).alias("html"))
    return map_rows(rows, read, "page_id long, url string, text string, n_chars long")
