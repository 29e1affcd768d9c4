"""Main text of web pages by text-to-tag ratios of their lines."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelrefresh.session import ship_package

CHUNK = 1 << 16
BLOCKS = frozenset("""address article aside blockquote body br caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section
summary table tbody td tfoot th thead title tr ul""".split())
CONTAINERS = frozenset("article aside body details dialog div footer form header main nav section td".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold the article's text.
DROPPED = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object option script
select style svg template textarea title""".split())
# Classes, ids and roles that name menus, notices, adverts, comments and the like.
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
DROPPED_NAMES = COMMENT_NAMES | frozenset("""ad ads adbox advert advertisement advertising banner breadcrumb breadcrumbs
consent contentinfo cookie cookies copyright footer gdpr login masthead menu modal nav navbar navigation newsletter
notice pager pagination popup promo promoted recommended related search share sharing sidebar signup skip social
sponsor sponsored subscribe subscription tags toolbar widget widgets""".split())
# They may be compounds of each other and of these words: `cookie-banner`, `related-posts`, but not `related-work`.
NAME_PARTS = DROPPED_NAMES | frozenset("""area articles bar block bottom box button buttons container form icons inner
item items left link links list main outer post posts primary right secondary section site slot top unit wrap
wrapper""".split())
# Their ids are link targets, named after what the text is about.
TARGETS = frozenset("a b dd dt em h1 h2 h3 h4 h5 h6 i li p section span strong".split())
# A closing tag ends the elements that HTML lets authors leave open, up to one of these.
BOUNDS = frozenset("article aside body div footer form header main nav section table td".split())
SMOOTHING = 1.0


@dataclass
class Line:
    """A line of a page as shown: its text, the tags met in it, and the containers around it."""

    containers: tuple[int, ...]
    text: list[str] = field(default_factory=list)
    tags: int = 1
    linked: int = 0


class Element(NamedTuple):
    """An open element, with what it has from those around it."""

    tag: str = ""
    hidden: bool = False
    dropped: bool = False
    in_main: bool = False
    in_comments: bool = False
    containers: tuple[int, ...] = ()
    named: tuple[int, ...] = ()  # the elements around whose names are to be dropped


def dropped_names(value: str) -> set[str]:
    """The words of those names in an attribute that are wholly made of known words."""
    found: set[str] = set()
    for name in value.lower().split():
        parts = {part for part in re.split(r"[^a-z]+", name) if part}
        if parts <= NAME_PARTS:
            found |= parts & DROPPED_NAMES
    return found


class PageLines(HTMLParser):
    """Turns a stream of HTML into the lines outside of dropped elements.

    Elements with a dropped name are numbered; those in ``wrappers`` stay.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.n_named = 0
        self.sizes: Counter[tuple[int, ...]] = Counter()  # unlinked characters by the named elements around them
        self.articles: list[tuple[int, ...]] = []
        self.mains: list[tuple[int, ...]] = []
        self.open: list[Element] = []
        self.lines: list[Line] = []
        self.main: set[int] = set()
        self.made = 0
        self.links = 0
        self.break_line()

    def break_line(self) -> None:
        inside = self.open[-1].containers if self.open else ()
        if self.lines and not self.lines[-1].text:
            self.lines[-1].containers, self.lines[-1].tags = inside, 1
        else:
            self.lines.append(Line(inside))

    def updatepos(self, i: int, j: int) -> int:
        """Line numbers are not needed."""
        return j

    def entered(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        """The element that a tag opens."""
        around = self.open[-1] if self.open else Element()
        new = around._replace(tag=tag)
        if tag in DROPPED or (tag == "header" and not around.in_main):
            return new._replace(hidden=True)
        if not attrs or tag in ("html", "body", "article", "main"):
            return new
        given = dict(attrs)
        if ("hidden" in given or given.get("aria-hidden") == "true"
                or "display:none" in (given.get("style") or "").replace(" ", "").lower()):
            return new._replace(hidden=True)
        keys = ("class", "role") if tag in TARGETS else ("class", "id", "role")
        names = dropped_names(" ".join(given.get(k) or "" for k in keys))
        if not names:
            return new
        self.n_named += 1
        return new._replace(dropped=around.dropped or self.n_named not in self.wrappers,
                            in_comments=around.in_comments or not names.isdisjoint(COMMENT_NAMES),
                            named=(*around.named, self.n_named))

    def find_wrappers(self) -> frozenset[int]:
        """The named elements that hold the article or most of the page's text, comments aside."""
        total, held = sum(self.sizes.values()), Counter()
        for named, size in self.sizes.items():
            held.update(dict.fromkeys(named, size))
        only = self.articles if len(self.articles) == 1 else []
        return frozenset([n for n, size in held.items() if 2 * size > total]).union(*self.mains, *only)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.lines[-1].tags += 1
        if tag == "a":
            self.links += 1
        if tag not in VOID:
            # A paragraph or list item left open ends where the next one starts.
            if self.open and self.open[-1].tag == tag and tag in ("p", "li", "dt", "dd", "option", "tr", "td"):
                self.open.pop()
            new = self.entered(tag, attrs)
            if tag in CONTAINERS:
                self.made += 1
                new = new._replace(containers=(*new.containers, self.made))
                if tag in ("article", "main") and not new.hidden:
                    new = new._replace(in_main=True)
                    if not new.dropped:
                        self.main.add(self.made)
                    if tag == "main":
                        self.mains.append(new.named)
                    elif not new.in_comments:
                        self.articles.append(new.named)
            self.open.append(new)
        if tag in BLOCKS:
            self.break_line()

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                break
            if self.open[i].tag in BOUNDS and tag not in BOUNDS:
                break
        if tag in BLOCKS:
            self.break_line()

    def handle_data(self, data: str) -> None:
        inside = self.open[-1] if self.open else Element()
        if inside.hidden:
            return
        if not self.links and not inside.in_comments:
            self.sizes[inside.named] += len(data.strip())
        if not inside.dropped:
            self.lines[-1].text.append(data)
            if self.links:
                self.lines[-1].linked += len(data.strip())


def smooth(values: np.ndarray, spread: float = SMOOTHING) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines."""
    reach = int(np.ceil(3 * spread))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / spread) ** 2)
    return np.convolve(np.pad(values, reach, mode="edge"), kernel / kernel.sum(), mode="valid")


def parse(html: str, wrappers: frozenset[int] = frozenset()) -> PageLines:
    """Read a page in chunks."""
    parser = PageLines(wrappers)
    for i in range(0, len(html), CHUNK):
        parser.feed(html[i:i + CHUNK])
    parser.close()
    return parser


def shared_start(paths: list[tuple[int, ...]]) -> tuple[int, ...]:
    """The longest start that all paths have in common."""
    first, last = min(paths, default=()), max(paths, default=())
    n = next((i for i, (a, b) in enumerate(zip(first, last)) if a != b), min(len(first), len(last)))
    return first[:n]


def text_ratios(lines: list[tuple[Line, str]]) -> np.ndarray:
    """The unlinked characters of each line for every tag in it."""
    return np.array([max(0, len(text) - line.linked) / line.tags for line, text in lines])


def content_clusters(ratios: np.ndarray) -> np.ndarray:
    """The lines whose smoothed ratio reaches the smaller of the ratios' mean and standard deviation."""
    smoothed = smooth(ratios)
    return (smoothed >= min(smoothed.mean(), smoothed.std() or smoothed.mean())) & (ratios > 0)


def main_text(html: str) -> str:
    """The article of one page, a line per block.

    Every line outside menus, notices and the like gets the ratio of its
    unlinked characters to its tags, and smoothed ratios above a threshold are
    clusters of content. The article is what the page marks as one around a
    cluster, if it marks any, else the innermost container around all clusters,
    with every line in it.
    """
    parser = parse(html)
    if wrappers := parser.find_wrappers():
        parser = parse(html, wrappers)
    lines = [(line, text) for line in parser.lines if (text := " ".join("".join(line.text).split()))]
    if not lines:
        return ""
    found = [line.containers for (line, _), chosen in zip(lines, content_clusters(text_ratios(lines))) if chosen]
    marked = parser.main.intersection(*[{c for containers in found for c in containers}])
    if marked:
        return "\n".join(text for line, text in lines if not marked.isdisjoint(line.containers))
    region = shared_start(found)
    return "\n".join(text for line, text in lines if line.containers[:len(region)] == region)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """The main text of every page: ``page_id, url, text``.

    Character references are decoded and white space inside a block becomes
    one space. Null and empty pages, and pages without an article, have an
    empty text; a page without any tag is one block. Repeated rows are
    extracted alike.
    """
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        extracted(F.coalesce(F.col(html_col), F.lit(""))).alias("text"))
