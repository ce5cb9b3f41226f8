"""Main text of web pages by the distribution of text over lines.

Markup is stripped into lines, one for each block element. Menus, adverts,
comments and other page furniture are taken out. Every line that is left weighs
as many characters as it holds outside links, and more inside an element that
marks an article. The weights are summed over a sliding window of lines. Text
starts where the sum surges from nothing and ends where it dives back, and the
heaviest stretch tells which part of the page is the article: the elements
marked as such that hold it, or the smallest element around nearly all text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ratelens.llm.rows import map_rows
from ratelens.sources.tables import read_table

WINDOW = 3
# How much more a character weighs inside an element that marks an article.
ARTICLE_WEIGHT = 4
# Where no element marks the article, it is the smallest one with this share of the page's text.
HOME_SHARE = 0.9

# Elements whose content is never shown as text. They can stand within a line.
SILENT = {
    "title", "script", "style", "noscript", "template", "svg", "iframe", "object", "video", "audio", "canvas",
    "annotation", "button", "select", "textarea",
}
# Elements that hold page furniture.
FURNITURE = {"nav", "footer", "aside", "menu", "dialog", "header"}
# Elements that start and end a line and can hold others.
CONTAINERS = FURNITURE | {
    "html", "head", "body", "article", "main", "section", "div", "form", "ul", "ol", "dl", "table", "thead", "tbody",
    "tfoot", "blockquote", "figure", "details", "fieldset",
}
# Further elements that start and end a line.
BLOCKS = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "tr", "pre", "hr", "address", "figcaption", "summary",
    "caption", "legend",
}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Words in a class, id or role that mark page furniture.
FURNITURE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "contentinfo", "cookie", "cookies", "consent", "disqus", "footer", "gdpr",
    "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "popup",
    "promo", "promoted", "recommended", "related", "replies", "respond", "search", "share", "sharing", "sidebar",
    "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "subscription", "teaser", "teasers", "toolbar",
    "widget",
}
# Comments stay furniture however long they are; names such as comments-open only tell a page's state.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|disqus|replies|respond)(?![\w-]*[-_](?:open|enabled|closed|on|off)(?:\s|$))", re.I)
# Names such as has-sidebar say what stands beside or inside an element, not what it is.
LAYOUT = re.compile(r"(?:^|(?<=\s))(?:[\w-]+[-_])?(?:has|with|without|no)[-_][\w-]+", re.I)
WORDS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Line(NamedTuple):
    text: str
    linked: int  # characters inside links
    heading: bool
    article: int  # number of the outermost article around it, 0 if none
    main: bool


class Element(NamedTuple):
    tag: str
    furniture: bool  # for certain
    marked: bool  # furniture by its name, unless it holds most of the page's text
    silent: bool
    article: int
    main: bool
    first: int  # number of the first line inside


class _Lines(HTMLParser):
    """Collects the lines of a page, and for every element that holds lines the stretch of them inside it."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.spans: list[tuple[int, int, Element]] = []
        self.open: list[Element] = [Element("", False, False, False, 0, False, 0)]
        self.tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.linked = self.articles = self.breaks = 0
        self.in_link = self.in_heading = False

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            here = self.open[-1]
            self.lines.append(Line(text, min(self.linked, len(text)), self.in_heading, here.article, here.main))
        self.parts.clear()
        self.linked = self.breaks = 0

    def _leave(self) -> None:
        element = self.open.pop()
        self.tags[element.tag] -= 1
        if element.first < len(self.lines):
            self.spans.append((element.first, len(self.lines), element))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.breaks += 1
            if self.breaks > 1:
                self._end_line()
            self.parts.append("\n")
            return
        if tag in ("td", "th"):
            self.parts.append(" ")
        if tag == "a":
            self.in_link = True
        block = tag in CONTAINERS or tag in BLOCKS
        if block:
            self._end_line()
            self.in_link = False
            # A paragraph or list item ends where the next one starts, and a title at the latest where the page does.
            while self.open[-1].tag in ("p", "title") or self.open[-1].tag == tag and tag in BLOCKS:
                self._leave()
            self.in_heading = tag in HEADINGS or self.in_heading and tag not in BLOCKS
        if not block and tag not in SILENT or tag == "hr":
            return
        marks = LAYOUT.sub(" ", " ".join(v for k, v in attrs if v and k in ("class", "id", "role", "itemprop")))
        names = set(marks.lower().split())
        marked = tag not in ("html", "body") and not FURNITURE_WORDS.isdisjoint(names | {w.lower() for w in WORDS.findall(marks)})
        if tag in BLOCKS and not marked:
            return
        if tag in ("article", "main", "body") and not marked:
            # An article is not part of a menu or header that was left open before it.
            while self.open[-1].tag in ("nav", "header", "head"):
                self._leave()
        around = self.open[-1]
        article = around.article
        if not article and not marked and (tag == "article" or "articlebody" in names):
            self.articles += 1
            article = self.articles
        self.tags[tag] += 1
        self.open.append(Element(
            tag,
            tag in FURNITURE or marked and bool(COMMENTS.search(marks)),
            marked or tag == "form",
            around.silent or tag in SILENT,
            article,
            around.main or not marked and (tag == "main" or "main" in names),
            len(self.lines),
        ))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in CONTAINERS and tag not in SILENT:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        if tag in ("td", "th"):
            self.parts.append(" ")
        if tag in CONTAINERS or tag in BLOCKS:
            self._end_line()
            self.in_heading = self.in_heading and tag not in HEADINGS
        if self.tags[tag] > 0:
            while self.open[-1].tag != tag:
                self._leave()
            self._leave()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].silent:
            if self.breaks and not data.isspace():
                self.breaks = 0
            self.parts.append(data)
            if self.in_link:
                self.linked += len(data.strip())

    def close(self) -> None:
        super().close()
        self._end_line()
        while len(self.open) > 1:
            self._leave()


def stretches(weights: list[int], places: list[int], window: int = WINDOW) -> list[tuple[int, int, int]]:
    """Start, end and weight of every stretch between a surge of the window's sum and the next dive to nothing.

    Places number the lines; where a number is missing, furniture parts the text before it from the text after it.
    """
    found: list[tuple[int, int, int]] = []
    for i, weight in enumerate(weights):
        if weight and found and i - found[-1][1] < window and places[i] - places[found[-1][1] - 1] == i - found[-1][1] + 1:
            found[-1] = (found[-1][0], i + 1, found[-1][2] + weight)
        elif weight:
            found.append((i, i + 1, weight))
    return found


def _inside(spans: list[tuple[int, int]], n: int) -> list[bool]:
    """For each of n lines, whether any of the spans covers it."""
    steps = [0] * (n + 1)
    for first, end in spans:
        steps[first] += 1
        steps[end] -= 1
    return [depth > 0 for depth in accumulate(steps[:n])]


def _article_lines(page: _Lines) -> tuple[list[int], list[int]]:
    """Numbers of the lines that are no furniture, and for each line how many of these come before it."""
    lines, n = page.lines, len(page.lines)
    # The heading of an article may stand in its header.
    headers = _inside([(a, b) for a, b, e in page.spans if e.tag == "header" and e.article and not e.marked], n)
    others = _inside([(a, b) for a, b, e in page.spans if e.furniture and not (e.tag == "header" and e.article and not e.marked)], n)
    out = [other or header and not line.heading for line, other, header in zip(lines, others, headers)]
    held = [0, *accumulate(0 if gone else len(line.text) - line.linked for line, gone in zip(lines, out))]
    named = _inside([(a, b) for a, b, e in page.spans if e.marked and 2 * (held[b] - held[a]) <= held[n]], n)
    kept = [i for i in range(n) if not out[i] and not named[i]]
    before = [0] * (n + 1)
    for i in kept:
        before[i + 1] = 1
    return kept, list(accumulate(before))


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, one on each line; empty if there is none."""
    if not html:
        return ""
    page = _Lines()
    page.feed(html)
    page.close()
    kept, before = _article_lines(page)
    lines = [page.lines[i] for i in kept]
    weights = []
    for line in lines:
        free = len(line.text) - line.linked
        weights.append(ARTICLE_WEIGHT * len(line.text) if line.article or line.main else free if free >= line.linked else 0)
    found = stretches(weights, kept)
    if not found:
        return ""
    start, end, _ = max(found, key=lambda f: f[2])
    parts: Counter[tuple[int, bool]] = Counter()
    for line, weight in zip(lines[start:end], weights[start:end]):
        parts[line.article, line.main] += weight
    article, main = max(parts, key=parts.__getitem__)
    # Further articles belong to the text too, unless they only lead to other pages.
    size, linked, leads = Counter(), Counter(), set()
    for line in lines:
        size[line.article] += len(line.text)
        linked[line.article] += line.linked
        if line.heading and 2 * line.linked > len(line.text):
            leads.add(line.article)
    teasers = {a for a in size if a and a != article and (a in leads or 2 * linked[a] > size[a])}
    if article:
        titled = any(line.heading for line in lines if line.article == article)
        first = next(i for i, line in enumerate(lines) if line.article and line.article not in teasers)
        # A heading right before an article without one is its title.
        chosen = [
            line.article and line.article not in teasers or i == first - 1 and line.heading and line.main and not titled
            for i, line in enumerate(lines)
        ]
    elif main:
        chosen = [line.main and line.article not in teasers for line in lines]
    else:
        held = [0, *accumulate(weights)]
        spans = [(before[a], before[b]) for a, b, _ in page.spans]
        around = [(a, b) for a, b in spans if held[b] - held[a] >= HOME_SHARE * held[-1]]
        low, high = min(around, key=lambda s: s[1] - s[0], default=(0, len(lines)))
        # Text that goes on beyond this element without a dive belongs to it; links at its edges don't.
        touching = [f for f in found if f[0] < high and f[1] > low]
        low, high = touching[0][0], touching[-1][1]
        chosen = [low <= i < high and line.article not in teasers for i, line in enumerate(lines)]
    return "\n".join(line.text for line, take in zip(lines, chosen) if take)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id, url, text, n_chars`` (code points of the text).

    One row per input row, repeated rows included. A null or empty page, or
    one without an article, has an empty text. Other columns are not read.
    """

    def start():
        def extract(page_id: int, url: str | None, html: str | None) -> Iterator[tuple]:
            text = main_text(html)
            yield page_id, url, text, len(text)

        return extract

    fields = {"page_id": "long", "url": "string", "text": "string", "n_chars": "long"}
    return map_rows(pages.select("page_id", "url", "html"), start, fields)


def extract_main_text_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, tables_dir, "pages"))
