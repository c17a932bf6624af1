"""The main text of web pages, found by how text is distributed over their lines.

Markup is stripped into lines, one for each block.  Text lengths are summed over a window that slides over the lines;
the main text begins where the sum surges and ends where it dives to nothing.  Text in links doesn't count towards a
line's length, and what markup itself names as menus, forms, adverts and the like is stripped with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements that never hold main text.
STRIPPED = {"script", "style", "noscript", "template", "title", "nav", "footer", "aside", "form", "button",
            "select", "textarea", "iframe", "object", "svg", "canvas", "dialog", "menu"}
STRIPPED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
#: Words of a class or id that name something other than main text.
STRIPPED_NAMES = re.compile(
    r"(?:^|[-_\s])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|disqus|"
    r"cookies?|consent|notice|newsletter|subscribe|signup|login|share|sharing|social|related|popup|modal|widget)(?=$|[-_\s])",
    re.IGNORECASE)
#: Class names such as ``has-sidebar`` describe the layout around an element.
LAYOUT_NAMES = re.compile(r"(?:^|\s)(?:has|with|no|without)[-_]\S*", re.IGNORECASE)
#: Elements within a line; all others begin and end one.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Lines that a window covers, and the length that its text must reach for the main text to begin.
WINDOW_LINES = 3
SURGE = 80


class Line(NamedTuple):
    text: str
    plain: int  # characters outside links
    in_article: bool


class _Element(NamedTuple):
    tag: str
    stripped: bool
    article: bool


class _Lines(HTMLParser):
    """Splits a page into lines."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.open: list[_Element] = []
        self.parts: list[str] = []
        self.plain = 0
        self.links = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.plain, bool(self.open) and self.open[-1].article))
        self.parts, self.plain = [], 0

    def _pop_to(self, i: int) -> None:
        for element in self.open[i:]:
            self.links -= element.tag == "a"
        del self.open[i:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_line()
            for i in range(len(self.open) - 1, -1, -1):  # a paragraph ends where the next block begins
                if self.open[i].tag not in INLINE:
                    if self.open[i].tag == "p":
                        self._pop_to(i)
                    break
        if tag in VOID:
            return
        above = self.open[-1] if self.open else _Element("", False, False)
        named = dict(attrs)
        article = above.article or tag in ("article", "main") or named.get("role") == "main"
        stripped = above.stripped or tag in STRIPPED or (tag == "header" and not above.article) \
            or named.get("role") in STRIPPED_ROLES
        if not stripped and tag not in ("html", "body", "main"):
            names = LAYOUT_NAMES.sub(" ", f"{named.get('class') or ''} {named.get('id') or ''}")
            stripped = bool(STRIPPED_NAMES.search(names))
        self.open.append(_Element(tag, stripped, article))
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data: str) -> None:
        if not (self.open and self.open[-1].stripped):
            self.parts.append(data)
            if not self.links:
                self.plain += len(data.strip())


def page_lines(html: str) -> list[Line]:
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def dense_lines(lengths: list[int], surge: int = SURGE, window: int = WINDOW_LINES) -> Iterable[range]:
    """Runs of lines between a surge and the dive after it.

    A run holds text in every window of it, and in some window at least ``surge`` characters, or as many as the page's
    fullest window has.  Lines without length at its ends are left out.
    """
    sums = [sum(lengths[i:i + window]) for i in range(len(lengths))]
    enough = min(surge, max(sums, default=0))
    for has_text, places in groupby(range(len(sums)), lambda i: sums[i] > 0):
        places = list(places)
        if has_text and max(sums[i] for i in places) >= enough:
            counted = [i for i in range(places[0], places[-1] + 1) if lengths[i]]
            yield range(counted[0], counted[-1] + 1)


def main_text(html: str | None) -> str:
    """The main text of one page: its blocks in order, white space evened out, joined by blanks.

    If the page marks an article that has text, lines outside it have no length and lines inside count in full, links
    included, so all of the article is kept.  A null page, or one without text, gives an empty text.
    """
    lines = page_lines(html or "")
    marked = any(line.in_article for line in lines)
    if marked:
        lines = [line for line in lines if line.in_article]
    lengths = [len(line.text) if marked else line.plain for line in lines]
    return " ".join(lines[i].text for run in dense_lines(lengths) for i in run)


def extracted_text(html: Column) -> Column:
    """``main_text`` of a column of pages; rows don't depend on each other."""
    @F.pandas_udf(StringType())
    def extract(pages: pd.Series) -> pd.Series:
        return pages.map(main_text, na_action=None)
    return extract(html)
