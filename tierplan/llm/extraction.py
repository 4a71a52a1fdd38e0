"""Main text of web pages by tree scoring.

Each paragraph passes points for its length and commas to the elements around it, fewer the
further up, discounted by the share of its text that is links. The element with the most points
holds the article. It is kept with its headings and those siblings that score well or hold
sentences too, and without the parts that say of themselves that they are something else. Such a
part stays if it is a wrapper around the page's text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Comments, elements whose content is not markup, and tags. An element left open takes the rest.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|iframe|noscript|template)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']*(?:\"[^\"]*\"|'[^']*'))*[^>\"']*|[^>]*)>"
    r"|<[!?][^>]*(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
#: Elements that flow within a line of text, and those that never have an end tag.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q ruby rt rp s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and words in class, id or role that mark something other than the article.
_OTHER_TAGS = frozenset("nav footer aside form button select dialog menu svg object head option fieldset".split())
_OTHER_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|overlay"
    r"|nav|navbar|navigation|menu|breadcrumbs?|sidebar|aside|complementary|contentinfo|masthead|header|footer"
    r"|comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup"
    r"|login|search|toolbar|pagination|pager|widget|skip)(?:$|[\s_-]|\d)",
    re.IGNORECASE,
)
#: Names that say what a layout has beside the element, not what the element is.
_BESIDE = re.compile(r"(?:^|(?<=\s))(?:has|no|with|without)[-_]\S+", re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_MAIN_TAGS = ("article", "main")
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SENTENCE = re.compile(r"[.!?\u2026\u3002][\"'\u201d\u2019)]*$")
_TEXT_TAGS = frozenset("p pre li dd dt td th h1 h2 h3 h4 h5 h6 figcaption caption".split())


def _is_other(tag: str, attributes: str, inside_main: bool) -> str:
    """Whether an element says that it is not part of the article: "yes", "maybe" or nothing.

    Forms and names are a "maybe", since wrappers around a whole page have them too.
    """
    if tag == "form":
        return "maybe"
    if tag in _OTHER_TAGS or (tag == "header" and not inside_main):
        return "yes"
    if not attributes or tag in ("html", "body"):
        return ""
    if _HIDDEN.search(attributes):
        return "yes"
    names = _BESIDE.sub("", " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)))
    return "maybe" if tag != "main" and _OTHER_WORDS.search(names) else ""


class _Page:
    """Elements of a page as parallel lists, and its blocks of text in page order."""

    def __init__(self, html: str):
        self.tag, self.parent, self.other = ["#page"], [-1], [""]
        self.blocks: list[tuple[int, str, float]] = []  # element, text, share of links
        self._text: list[str] = []
        self._linked = 0
        path, links, at = [0], 0, 0
        for token in _TOKEN.finditer(html):
            if token.start() > at:
                self._add(html[at : token.start()], links)
            at = token.end()
            tag = token[3] and token[3].lower()
            if not tag:
                continue
            inline = tag in _INLINE
            if not inline:
                self._close(path[-1])
            if tag in _VOID:
                continue
            if token[2]:
                if tag in [self.tag[i] for i in path]:
                    while self.tag[path.pop()] != tag:
                        pass
            else:
                if not inline:  # a new block ends an open paragraph, and an item the one before it
                    for i in range(len(path) - 1, 0, -1):
                        before = self.tag[path[i]]
                        if before == "p" or (before == tag and tag in _TEXT_TAGS):
                            del path[i:]
                            break
                        if before not in _INLINE:
                            break
                main = any(self.tag[i] in _MAIN_TAGS for i in path)
                self.other.append("yes" if self.other[path[-1]] == "yes" else _is_other(tag, token[4], main))
                self.tag.append(tag)
                self.parent.append(path[-1])
                if not token[4].endswith("/") or inline:
                    path.append(len(self.tag) - 1)
            links = sum(self.tag[i] == "a" for i in path)
        self._add(html[at:], links)
        self._close(path[-1])
        self._leave_out()

    def _leave_out(self) -> None:
        """Drop the blocks of other parts, but not of wrappers around nearly all of the text.

        With a top heading or main element inside, more than half of the text is enough.
        """
        doubtful = [e for e, other in enumerate(self.other) if other == "maybe"]
        if not doubtful:
            return
        inside, titled = dict.fromkeys(doubtful, 0.0), set()
        for element, text, linked in self.blocks:
            size = len(text) * (1 - linked)
            for above in self.above(element):
                if above in inside:
                    inside[above] += size
                    if self.tag[element] == "h1":
                        titled.add(above)
        for e, tag in enumerate(self.tag):
            if tag == "main":
                titled.update(self.above(e))
        whole = sum(len(text) * (1 - linked) for _, text, linked in self.blocks)
        cut = {e for e in doubtful if inside[e] <= (0.5 if e in titled else 0.9) * whole}
        self.blocks = [b for b in self.blocks if cut.isdisjoint(self.above(b[0]))]

    def _add(self, text: str, links: int) -> None:
        self._text.append(text)
        if links:
            self._linked += len(text.strip())

    def _close(self, element: int) -> None:
        if self._text:
            text = "".join(self._text)
            text = " ".join((unescape(text) if "&" in text else text).split())
            while self.tag[element] in _INLINE and not self.other[element]:
                element = self.parent[element]
            if text and self.other[element] != "yes":
                self.blocks.append((element, text, min(1.0, self._linked / len(text))))
            self._text, self._linked = [], 0

    def above(self, element: int) -> Iterator[int]:
        while element >= 0:
            yield element
            element = self.parent[element]


def _beside(page: _Page, best: int, kept: set[int]) -> set[int]:
    """Text next to the container of the article: sentences, and headings of what is kept."""
    found, follows = set(), False
    for element, text, linked in reversed(page.blocks):
        path = list(page.above(element))
        if page.parent[best] not in path[1:]:
            follows = False
            continue
        sibling = path[path.index(page.parent[best]) - 1]
        heading = page.tag[element] in _HEADINGS
        if sibling in kept or sibling in found:
            follows = True
        elif linked < 0.25 and (
            (heading and follows)
            or (sibling == element and len(text) > 80)
            or (page.tag[element] == "p" and linked == 0 and _SENTENCE.search(text))
        ):
            found.add(sibling)
            follows = True
        else:
            follows = False
    return found


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none or no page."""
    page = _Page(html or "")
    if not page.blocks:
        return ""
    points: dict[int, float] = {}
    lists: dict[int, list[float]] = {}
    for element, text, linked in page.blocks:
        score = (1 + text.count(",") + len(text) / 100) * (1 - linked)
        holder = page.parent[element] if page.tag[element] in _TEXT_TAGS else element
        for level, above in enumerate(page.above(holder)):
            points[above] = points.get(above, 0.0) + score / (level + 1)
        if page.tag[element] == "li":
            lists.setdefault(page.parent[element], []).append(linked)
    best = max(points, key=lambda e: (points[e], e))
    article = [e for e in page.above(best) if page.tag[e] in _MAIN_TAGS]
    if article:
        kept = {article[0]}
    else:
        kept = {best} | {
            e
            for e, parent in enumerate(page.parent)
            if parent == page.parent[best] and parent >= 0 and points.get(e, 0.0) >= max(3.0, 0.2 * points[best])
        }
        if page.parent[best] >= 0:
            kept |= _beside(page, best, kept)
    menus = {e for e, linked in lists.items() if len(linked) > 2 and min(linked) > 0.9}
    return " ".join(
        text for element, text, _ in page.blocks if not menus.intersection(path := set(page.above(element))) and kept & path
    )


def extract_main_text(pages: DataFrame, html: str = "html", column: str = "text") -> DataFrame:
    """Add the main text of each page as ``column``, replacing one of that name.

    Works on the whole page. A null or empty page gives an empty text; broken markup is read as
    far as it goes.
    """

    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype="object")

    extract.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return pages.withColumn(column, F.pandas_udf(extract, "string")(html))
