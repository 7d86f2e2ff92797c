"""Main text of web pages by text-to-tag ratio.

Parser events are read as a stream and cut into lines, one per block element.
Each line's ratio of text to tags is smoothed with a Gaussian over its
neighbours and the lines are split in two clusters; the high one marks the
content.  The page's main text is what the article around that content holds,
or else the smallest element around all of it, without the parts whose markup
names them as menus, adverts, comments and the like.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadsift.workspace import ship_code

#: Elements that never hold main text.
SKIPPED = frozenset(
    "head title script style noscript template button select textarea iframe object svg canvas audio video menu dialog".split()
)
#: Elements beside the main text; if never closed, they may hold it by mistake.
BESIDE = frozenset("nav footer aside".split())
#: Words in a class, id or role that name boilerplate.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|complementary|"
    r"footer|masthead|cookies?|consent|notice|alert|popup|modal|comments?|respond|disqus|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|search|contentinfo|navigation)(?:$|[\s_-])",
    re.IGNORECASE,
)
#: Elements that stay within a line of text; every other one ends the line.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Parts of a running text, which never hold all of it.
PARTS = frozenset("blockquote ul ol dl table thead tbody tfoot figure figcaption details summary".split())
#: Elements that hold lines without grouping them.
LINE_LEVEL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre".split())


@dataclass(slots=True)
class Line:
    text: str
    tags: int
    path: tuple[int, ...]  # the elements around it, outermost first
    named: tuple[int, ...]  # those around it that are named as boilerplate


@dataclass(slots=True)
class _Element:
    tag: str
    number: int
    hidden: bool
    named: bool
    quiet: bool = False  # a named part of a line: alone it makes no line of text


@dataclass
class _Page(HTMLParser):
    lines: list[Line] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[_Element] = []
        self.parts: list[str] = []
        self.tags = self.elements = 0
        self.beside: set[int] = set()  # closed elements that hold no main text
        self.speaks = False  # whether the line has text outside quiet parts
        self.articles: dict[int, str] = {}  # article and main elements, by number
        self.wrappers: set[int] = set()  # elements around the first of them

    def updatepos(self, i: int, j: int) -> int:
        return j  # line and column of events are not needed

    def end_line(self) -> None:
        if not self.parts:
            self.tags = 0
            return
        text = " ".join("".join(self.parts).split())
        if text and self.speaks:
            path = tuple(e.number for e in self.open if e.tag not in INLINE | LINE_LEVEL | PARTS)
            self.lines.append(Line(text, max(1, self.tags), path, tuple(e.number for e in self.open if e.named)))
        self.parts, self.tags, self.speaks = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag in LINE_LEVEL:  # a new paragraph ends an open one
            for element in reversed(self.open):
                if element.tag == tag:
                    self._close(tag)
                if element.tag not in INLINE:
                    break
        hidden = tag in SKIPPED or bool(self.open and self.open[-1].hidden)
        if tag == "header" and not hidden:
            hidden = not any(e.tag in ("article", "main") for e in self.open)
        boilerplate = tag == "form" or tag in BESIDE
        quiet = tag in INLINE and bool(self.open and self.open[-1].quiet)
        if attrs and not hidden:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
            if tag in INLINE:
                quiet = quiet or bool(BOILERPLATE.search(named))
            elif tag not in ("html", "body", "article", "main"):
                boilerplate = boilerplate or bool(BOILERPLATE.search(named))
        self.elements += 1
        if tag in ("article", "main"):
            if not self.articles and not hidden:
                self.wrappers.update(e.number for e in self.open)
            self.articles[self.elements] = tag
        self.open.append(_Element(tag, self.elements, hidden, boilerplate, quiet))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.tags += 1
        self._close(tag)

    def _close(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at].tag == tag:
                if tag in BESIDE:
                    self.beside.add(self.open[at].number)
                del self.open[at:]
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return  # a stray inline end tag closes nothing around it

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].hidden):
            self.parts.append(data)
            self.speaks = self.speaks or not (self.open and self.open[-1].quiet or data.isspace())


def content_lines(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the high cluster of Gaussian-smoothed text-to-tag ratios."""
    reach = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel)[reach : reach + len(ratios)]
    smooth = np.convolve(ratios, kernel)[reach : reach + len(ratios)] / weight
    threshold = smooth.mean()
    for _ in range(50):  # halfway between the means of the two clusters it makes
        high = smooth >= threshold
        if high.all() or not high.any():
            break
        moved = (smooth[high].mean() + smooth[~high].mean()) / 2
        if abs(moved - threshold) < 1e-9:
            break
        threshold = moved
    return smooth >= threshold


def _without_boilerplate(page: _Page, sigma: float) -> list[Line]:
    """The lines outside elements that are named as boilerplate.

    A name may also describe the layout around the text ("has-sidebar"), and a form or
    an unclosed menu may be wrapped around it.  Such an element holds the page's first article or, on a page without articles, nearly
    all lines with a high ratio, and is no boilerplate.
    """
    lines, wrappers = page.lines, page.wrappers
    if not page.articles and any(line.named for line in lines):
        sizes = np.array([len(line.text) for line in lines], dtype=np.float64)
        sizes *= content_lines(sizes / [line.tags for line in lines], sigma)
        held: dict[int, float] = {}
        for line, size in zip(lines, sizes):
            for element in line.named:
                held[element] = held.get(element, 0.0) + size
        wrappers = {e for e, size in held.items() if size >= 0.9 * sizes.sum()} - page.beside
    return [line for line in lines if wrappers.issuperset(line.named)]


def _region(lines: list[Line], sizes: np.ndarray, chosen: np.ndarray, articles: dict[int, str]) -> set[int]:
    """The elements whose lines are the main text; none for the whole page."""
    held: dict[int, float] = {}  # chosen text by element around it
    outermost: dict[int, float] = {}  # and by outermost article
    for line, size, on in zip(lines, sizes, chosen):
        if on:
            for element in line.path:
                held[element] = held.get(element, 0.0) + size
            article = next((e for e in line.path if articles.get(e) == "article"), None)
            if article is not None:
                outermost[article] = outermost.get(article, 0.0) + size
    total = sizes[chosen].sum()
    core = max((e for e, size in held.items() if size >= 0.9 * total), default=None)
    around = next((line.path[: line.path.index(core) + 1] for line in lines if core in line.path), ())
    for element in around:
        if articles.get(element) == "article":
            return {element}
    if sum(outermost.values()) >= 0.9 * total:  # several articles of like weight
        return {e for e, size in outermost.items() if 2 * size >= max(outermost.values())}
    for element in around:
        if articles.get(element) == "main":
            return {element}
    whole = max((e for e, size in held.items() if size >= total), default=None)
    return set() if whole is None else {whole}


def main_text(html: str, sigma: float = 1.0) -> str:
    """The page's main text, one line per block; empty if it has none."""
    page = _Page()
    page.feed(html)
    page.close()
    page.end_line()
    lines = _without_boilerplate(page, sigma)
    if not lines:
        return ""
    sizes = np.array([len(line.text) for line in lines], dtype=np.float64)
    chosen = content_lines(sizes / [line.tags for line in lines], sigma)
    region = _region(lines, sizes, chosen, page.articles)
    return "\n".join(line.text for line in lines if not region or region.intersection(line.path))


def extract_text(pages: DataFrame, html_col: str = "html", sigma: float = 1.0) -> DataFrame:
    """One row per page: ``page`` (the input row) and ``text``.

    A null or empty page, and one without main text, gives the empty string.  Pages of
    any length are read whole, repeated rows are all kept, and the input's columns stay
    inside ``page``, so no name can clash.
    """
    ship_code(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, sigma) for h in html], dtype=object)

    html: Column = F.coalesce(pages[html_col].cast("string"), F.lit(""))
    return pages.select(F.struct(*[pages[c] for c in pages.columns]).alias("page"), extract(html).alias("text"))
