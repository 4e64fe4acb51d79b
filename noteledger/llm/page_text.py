"""Main text of web pages by the distribution of text over lines.

Markup is stripped, which leaves one line for each block of text.  The lengths
of the lines are summed over sliding windows: where the sum surges the article
starts, where it dives the article ends, and the text between is kept.

Markup still helps with what lengths can't tell.  Menus, page headers and
footers, sidebars, notices, adverts, forms and comments count as lines without
text, so they neither start an article nor end up in one they interrupt.  Link
texts don't count either.  Short lines in an ``article`` or ``main`` element
count as if they were long, so an article's headings and last words stay.

Defined results: a null or empty page, and one without text, gives an empty
text.  A page that breaks off is read as far as it goes.  Each row is read on
its own, so repeated pages give repeated texts.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Lines in a window, and the characters that a window of an article holds.
WINDOW = 3
LEAST = 80

_HIDDEN = frozenset("script style template noscript head title iframe object svg canvas audio video select option textarea".split())
_ASIDE = frozenset("nav header footer aside form button dialog menu fieldset".split())
_ARTICLE = frozenset(("article", "main"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that name what isn't part of the article.
_ROLES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|newsletter|subscribe|comments?|disqus|replies"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|masthead|related|share|social|complementary|contentinfo)(?:$|[\s_-])",
    re.IGNORECASE,
)


class _Lines(HTMLParser):
    """Splits a page into lines: text, characters outside links, whether the
    line is in an article, and whether it counts as text at all."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, bool]] = []
        self.open: list[tuple[str, str]] = []
        self.parts: list[str] = []
        self.linked = self.links = self.articles = self.aside = self.hidden = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, max(0, len(text) - self.linked), self.articles > 0))
        self.parts, self.linked = [], 0

    def _count(self, kind: str, step: int) -> None:
        if kind:
            setattr(self, kind, getattr(self, kind) + step)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in _INLINE:
            self.end_line()
        if tag in _VOID:
            return
        kind = ""
        if tag in _HIDDEN:
            kind = "hidden"
        elif tag in _ARTICLE:
            kind = "articles"
        elif tag == "a":
            kind = "links"
        elif tag in _ASIDE and not (tag == "header" and self.articles) or tag not in ("html", "body") and any(v and k in ("class", "id", "role") and _ROLES.search(v) for k, v in attrs):
            kind = "aside"
        if kind == "aside" and not self.aside:
            self.end_line()
            self.lines.append(("", 0, False))
        self.open.append((tag, kind))
        self._count(kind, 1)

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE:
            self.end_line()
        # An end without a start is ignored; a start without an end closes with what holds it.
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                if any(kind == "aside" for _, kind in self.open[at:]):
                    self.end_line()
                for _, kind in self.open[at:]:
                    self._count(kind, -1)
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        if not self.hidden and not self.aside:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """Each line of a page: its text, its characters outside links, and whether
    it is in an article.  What isn't part of the article is a line without text."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser.lines


def article_spans(weights: np.ndarray, window: int = WINDOW, least: float = LEAST) -> list[tuple[int, int]]:
    """Surge and dive points: first and one-past-last line of each run in which
    every window of lines weighs ``least`` or more.  If no window does, the
    heaviest ones count."""
    if not len(weights) or not weights.any():
        return []
    sums = np.convolve(weights, np.ones(min(window, len(weights))), "valid")
    least = min(least, sums.max())
    inside = np.zeros(len(sums) + 2, np.int8)
    inside[1:-1] = sums >= least
    edges = np.flatnonzero(np.diff(inside))
    spans = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        # The outer windows hang over the article's edges, by lines that add little to them.
        end += len(weights) - len(sums)
        text = np.flatnonzero(weights[start:end] >= least / window)
        spans.append((start + int(text[0]), start + int(text[-1]) + 1))
    return spans


def main_text(html: str | None) -> str:
    """The main text of a page, one block a line."""
    lines = page_lines(html or "")
    marked = any(text and inside for text, _, inside in lines)
    weights = np.array([(max(length, LEAST) if inside else 0) if marked and text else length for text, length, inside in lines], float)
    return "\n".join(text for start, end in article_spans(weights) for text, _, _ in lines[start:end] if text)


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(p.as_py()) for p in pages], pa.string())


def extract_main_text(html: Column) -> Column:
    """The main text of each page; never null."""
    return _main_texts(F.coalesce(html, F.lit("")))
