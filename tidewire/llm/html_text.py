"""Main text of web pages by text-to-tag ratio.

A streaming parser cuts a page into lines at block elements.  The ratio of text
to tags of each line is smoothed with a Gaussian over its neighbours, and
lines above a threshold drawn from the page itself are content.  The smallest
element around all content keeps all of its lines, short ones too.  Elements that
name themselves as page furniture don't count as content, unless they wrap the
page's text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from tidewire.llm.text import text_or_empty

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr img".split()
)
# Elements whose text is never shown as running text, or that hold page furniture.
SILENT = frozenset("script style template noscript title svg math iframe object canvas audio video head".split())
FURNITURE_TAGS = frozenset("nav aside footer menu dialog button select option textarea".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu".split())
# Words in a class or id that name page furniture; those of the second set are fine inside an article.
FURNITURE_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar sidenav nav "
    "navbar navigation menu breadcrumb breadcrumbs footer comment comments disqus replies cookie cookies consent gdpr "
    "notice notices notification alert popup modal overlay newsletter subscribe signup login share sharing social "
    "related recommended widget form search toolbar pagination pager".split()
)
HEADER_NAMES = frozenset("header masthead topbar".split())
REGIONS = frozenset("article main".split())
SPACE = re.compile(r"\s+")
NAME = re.compile(r"[a-z]+")
# How surely an element is furniture.  A form or a part of a name, as in "has-sidebar", may
# belong to a layout wrapper; a whole name does only if hardly any text is left without it.
NO, MAYBE, LIKELY, SURE = range(4)
HARDLY_ANY = 0.02
SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
THRESHOLD = 0.5  # of the standard deviation of the smoothed ratios
# Characters a tag that always make a line content: one long block raises the deviation above normal paragraphs.
RUNNING_TEXT = 10


@dataclass
class Line:
    """Text between two block boundaries, its tags and the region it lies in.

    Each piece of the text has the number of the innermost suspect around it.
    """

    pieces: list[tuple[int, str]]
    tags: int
    region: int
    in_article: bool
    text: str = ""


@dataclass
class Element:
    tag: str
    furniture: bool
    suspect: int
    region: int
    in_article: bool


@dataclass
class Lines(HTMLParser):
    """Collects the lines of a page while it is parsed."""

    found: list[Line] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False, 0, 0, False)]
        self.pieces, self.tags = [], 0
        self.suspects = [(0, NO)]  # elements that may be furniture: the suspect around each, and how surely
        self.parents = [0]  # the region around each region; a region's number is above its parent's

    def handle_starttag(self, tag: str, attrs: list) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if tag in ("p", "li", "tr", "td", "th", "dt", "dd", "option"):  # these end where the next one begins
            self.pop(tag, within=("ul", "ol", "table", "dl", "article", "section", "div", "body"))
        above = self.open[-1]
        region, in_article = above.region, above.in_article or tag in REGIONS
        if tag not in INLINE and not above.in_article and tag not in ("p", "ul", "ol", "li", "pre", "blockquote") and not re.fullmatch("h[1-6]", tag):
            self.parents.append(region)
            region = len(self.parents) - 1
        sure, suspect = suspicion(tag, attrs, above.in_article), 0 if tag == "main" else above.suspect
        if sure in (MAYBE, LIKELY):
            self.suspects.append((suspect, sure))
            suspect = len(self.suspects) - 1
        self.open.append(Element(tag, above.furniture or sure == SURE, suspect, region, in_article))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag not in INLINE:
            self.end_line()
        self.pop(tag)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].furniture:
            self.pieces.append((self.open[-1].suspect, data))

    def unknown_decl(self, data: str) -> None:
        """Declarations carry no text."""

    def pop(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Close the innermost open ``tag`` and what is open inside it."""
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                del self.open[k:]
                return
            if self.open[k].tag in within:
                return

    def end_line(self) -> None:
        if any(not data.isspace() for _, data in self.pieces):
            here = self.open[-1]
            self.found.append(Line(self.pieces, self.tags, here.region, here.in_article))
            self.tags = 0
        self.pieces = []

    def own_lines(self) -> list[Line]:
        """The lines with their text outside furniture; those without any are left out."""
        furniture, lines, tags = self.judge(), [], 0
        for line in self.found:
            tags += line.tags
            text = SPACE.sub(" ", "".join(data for k, data in line.pieces if not furniture[k])).strip()
            if text:
                lines.append(Line(line.pieces, tags, line.region, line.in_article, text))
                tags = 0
        return lines

    def judge(self) -> list[bool]:
        """Whether each suspect is furniture; one with most of the page's text around it may be a wrapper."""
        likely = [False]
        for outer, sure in self.suspects[1:]:
            likely.append(likely[outer] or sure == LIKELY)
        pieces = [(line.in_article, k, len(data.strip())) for line in self.found for k, data in line.pieces]
        articles = any(inside and size and not likely[k] for inside, k, size in pieces)
        direct = [0] * len(self.suspects)
        for inside, k, size in pieces:
            if inside or not articles:
                direct[k] += size
        held = direct.copy()
        for k in range(len(held) - 1, 0, -1):
            held[self.suspects[k][0]] += held[k]
        # The last try is for pages whose text is spread over many suspects.
        for wrappers, least in ((MAYBE,), 0.5), ((MAYBE, LIKELY), 0.5), ((MAYBE,), 0):
            furniture = [False]
            for (outer, sure), size in zip(self.suspects[1:], held[1:]):
                furniture.append(furniture[outer] or sure not in wrappers or size <= least * held[0])
            if sum(size for size, f in zip(direct, furniture) if not f) > HARDLY_ANY * held[0]:
                break
        return furniture


def suspicion(tag: str, attrs: list, in_article: bool) -> int:
    """How surely an element announces something other than the page's own text."""
    if tag in SILENT or tag in FURNITURE_TAGS or tag == "header" and not in_article:
        return SURE
    if tag in ("html", "body"):
        return NO
    by_tag = MAYBE if tag == "form" else NO
    given = dict(attrs)
    style = (given.get("style") or "").replace(" ", "").lower()
    if "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in style:
        return SURE
    if tag == "main":
        return NO
    if (given.get("role") or "").lower() in FURNITURE_ROLES:
        return LIKELY
    names = f"{given.get('class') or ''} {given.get('id') or ''}".lower()
    known = FURNITURE_NAMES if in_article else FURNITURE_NAMES | HEADER_NAMES
    if not known.isdisjoint(names.split()):
        return LIKELY
    return MAYBE if tag != "article" and not known.isdisjoint(NAME.findall(names)) else by_tag


def main_text(html: str) -> str:
    """The page's own text, its lines joined by one space; empty if there is none."""
    page = Lines()
    page.feed(html)
    page.close()
    page.end_line()
    lines = page.own_lines()
    if any(line.in_article for line in lines):
        lines = [line for line in lines if line.in_article]
    if not lines:
        return ""
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    smoothed = smooth(ratios)
    content = np.minimum(ratios, smoothed) >= min(THRESHOLD * smoothed.std(), RUNNING_TEXT)
    kept = around({line.region for line, c in zip(lines, content) if c}, page.parents)
    return " ".join(line.text for line in lines if line.region in kept)


def around(regions: set[int], parents: list[int]) -> set[int]:
    """The smallest region that holds all the given ones, with everything in it."""
    # Regions are numbered as they open, so the first and the last one span the others.
    first, last = min(regions), max(regions)
    while first != last:
        first, last = sorted((first, parents[last]))
    inside = {first}
    for region in range(first + 1, len(parents)):
        if parents[region] in inside:
            inside.add(region)
    return inside


def smooth(ratios: np.ndarray) -> np.ndarray:
    """The ratios averaged over their neighbours with Gaussian weights."""
    reach = int(np.ceil(3 * SMOOTHING))
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING) ** 2)
    total = np.convolve(np.ones(len(ratios)), weights)[reach : reach + len(ratios)]
    return np.convolve(ratios, weights)[reach : reach + len(ratios)] / total


def extract_text(pages: DataFrame, html_col: str = "html", to: str = "text") -> DataFrame:
    """Every page with its main text in column ``to``, which is replaced if there.

    A null or empty page, and one without text of its own, gives the empty
    text.  Broken markup is read as well as it can be.  An empty table gives an
    empty table.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(h) for h in pages], dtype=object)

    return pages.withColumn(to, extract(text_or_empty(html_col)))
