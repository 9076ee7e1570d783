"""Main text of web pages by composite text density.

A page becomes a tree. Each element's density is its characters per tag,
lowered the more of its text is links. The element whose children's densities
sum highest holds the main text; the lowest density on its path up to the body
is the threshold that text beside that path must reach to belong to it. Where
blocks of prose lie beside the path, all in their common parent belongs to it.
Elements that are never part of an article (menus, scripts and the like) are
left out before, and so are those set apart by a name, a role or a form, unless
the page's own text lies in them.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
# Never part of an article's text.
LEFT_OUT = frozenset(
    "head nav footer aside script style noscript template svg math iframe object button select textarea "
    "dialog menu canvas audio video".split()
)
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog menu".split())
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent "
    "gdpr notice alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment "
    "comments disqus replies related recommended share sharing social newsletter subscribe subscription paywall "
    "login signup pagination pager toolbar masthead".split()
)
# Names of what may hold more text, and more articles, than the page's own.
OTHERS_NAMES = frozenset("comment comments disqus replies related recommended".split())
# With one of these a name tells how the page is laid out, as in "no-sidebar".
STATES = frozenset("no has with without open closed".split())
DECLARED = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# The least share of a page's prose that can be its own text.
LEAST_OWN = 0.05
# Characters of prose that make a block one of content even without a heading.
BLOCK_CHARS = 80
# A start tag on the left ends an open element on the right, up to a container.
_ITEMS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_CONTAINERS = frozenset("ul ol dl table select div section article main body html".split())
_SPLIT = re.compile(r"[^a-z0-9]+|(?<=[a-z])(?=[A-Z])")


class _Tree(HTMLParser):
    """Elements in page order; node 0 stands for the page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.dropped = ["html"], [0], [False]
        # Set apart by name, role or form, and for holding others' text.
        self.apart, self.others = [False], [False]
        self.texts: list[tuple[int, str]] = []
        self.open = [0]
        self.in_article = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._close({"p"}, _CONTAINERS | {"td", "th", "li", "dd", "dt"})
        if tag in _ITEMS:
            self._close(_ITEMS[tag], _CONTAINERS)
        node, parent = len(self.tags), self.open[-1]
        self.tags.append(tag)
        self.parents.append(parent)
        self.dropped.append(self.dropped[parent] or self._left_out(tag, attrs))
        apart, others = self._set_apart(tag, attrs)
        self.apart.append(apart)
        self.others.append(others)
        if tag not in VOID:
            self.open.append(node)
            self.in_article += tag in DECLARED
        elif tag in ("br", "hr"):
            self.texts.append((parent, " "))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, frozenset())

    def handle_data(self, data: str) -> None:
        if not self.dropped[self.open[-1]]:
            self.texts.append((self.open[-1], data))

    def _close(self, tags: set, within: frozenset) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self.in_article -= sum(self.tags[n] in DECLARED for n in self.open[depth:])
                del self.open[depth:]
                return
            if tag in within:
                return

    def _left_out(self, tag: str, attrs: list) -> bool:
        if tag in LEFT_OUT or tag == "header" and not self.in_article:
            return True
        return any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)

    def _set_apart(self, tag: str, attrs: list) -> tuple[bool, bool]:
        apart, others = tag == "form", False
        for name, value in attrs:
            if name == "role" and value in LEFT_OUT_ROLES:
                apart = True
            if name in ("class", "id") and value and tag not in DECLARED:
                for part in value.lower().split():
                    words = _SPLIT.split(part)
                    if STATES.isdisjoint(words):
                        apart |= not LEFT_OUT_NAMES.isdisjoint(words) or "header" in words and not self.in_article
                        others |= not OTHERS_NAMES.isdisjoint(words)
        return apart, others


def _prose(tree: _Tree) -> list[int]:
    """Each element's own characters outside links and headings."""
    outside, own = [True], [0] * len(tree.tags)
    for node in range(1, len(tree.tags)):
        outside.append(outside[tree.parents[node]] and tree.tags[node] != "a" and tree.tags[node] not in HEADINGS)
    for node, text in tree.texts:
        if outside[node]:
            own[node] += len(text.strip())
    return own


def _summed(tree: _Tree, own: list[int]) -> list[int]:
    """Each element's value with those of all elements in it."""
    sums = list(own)
    for node in range(len(own) - 1, 0, -1):
        sums[tree.parents[node]] += sums[node]
    return sums


def _leave_out(tree: _Tree, prose: list[int]) -> None:
    """Drop the elements set apart, but none that holds the page's own text.

    That is the text of article and main elements, else all outside comments and
    links to other articles, else all. An element set apart also stays if the
    page's only article or main elements lie in such elements, this one included.
    """
    if not any(tree.apart):
        return
    n = len(tree.tags)
    if not any(prose):
        prose = [0] * n
        for node, text in tree.texts:
            prose[node] += len(text.strip())
    declared, others, apart = [False] * n, [False] * n, [False] * n
    for node in range(1, n):
        up = tree.parents[node]
        declared[node] = declared[up] or tree.tags[node] in DECLARED
        others[node] = others[up] or tree.others[node]
        apart[node] = apart[up] or tree.apart[node]
    for kept in ([d and not o for d, o in zip(declared, others, strict=True)], [not o for o in others], [True] * n):
        own = [chars if keep else 0 for chars, keep in zip(prose, kept, strict=True)]
        if sum(own) > LEAST_OWN * sum(prose):
            break
    held = _summed(tree, own)
    articles = [tree.tags[i] in DECLARED and not tree.dropped[i] and not others[i] for i in range(n)]
    free = any(article and not a for article, a in zip(articles, apart, strict=True))
    articles = [0] * n if free else _summed(tree, articles)
    for node in range(1, n):
        apart_here = tree.apart[node] and not articles[node] and 2 * held[node] <= held[0]
        tree.dropped[node] |= tree.dropped[tree.parents[node]] or apart_here
    tree.texts = [(node, text) for node, text in tree.texts if not tree.dropped[node]]


def _densities(tree: _Tree) -> tuple[list[float], list[float]]:
    """Each element's link-adjusted density, and the sum of its children's."""
    n = len(tree.tags)
    chars, tags, link_chars, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in tree.texts:
        chars[node] += len(text.strip())
    for node in range(n - 1, 0, -1):
        if tree.dropped[node]:
            continue
        if tree.tags[node] == "a":
            link_chars[node], link_tags[node] = chars[node], tags[node] + 1
        up = tree.parents[node]
        chars[up] += chars[node]
        tags[up] += tags[node] + 1
        link_chars[up] += link_chars[node]
        link_tags[up] += link_tags[node]
    page_links = link_chars[0] / max(chars[0], 1)
    density, sums = [0.0] * n, [0.0] * n
    for node in range(n - 1, -1, -1):
        c, t, lc, lt = chars[node], max(tags[node], 1), link_chars[node], link_tags[node]
        if c and not tree.dropped[node]:
            base = math.log(c / max(c - lc, 1) * lc + page_links * c + math.e)
            adjusted = math.log(c / max(lc, 1) * t / max(lt, 1) + 1e-9) / math.log(base + 1e-9) if base > 1 + 1e-6 else 0
            # Without any links the plain density stands.
            density[node] = c / t * max(adjusted, 0.0) if link_chars[0] else c / t
            if node:
                sums[tree.parents[node]] += density[node]
    return density, sums


def _blocks(tree: _Tree, prose: list[int]) -> list[bool]:
    """Whether each element is a block of content: mostly prose, long or under a heading."""
    n = len(tree.tags)
    chars, headings = [0] * n, [tag in HEADINGS for tag in tree.tags]
    for node, text in tree.texts:
        chars[node] += len(text.strip())
    chars, headings = _summed(tree, chars), _summed(tree, headings)
    prose = _summed(tree, [0 if tree.dropped[i] else prose[i] for i in range(n)])
    return [
        not tree.dropped[i] and tree.tags[i] not in INLINE and 2 * prose[i] > chars[i]
        and (prose[i] >= BLOCK_CHARS or headings[i] > 0)
        for i in range(n)
    ]


def main_text(html: str | None) -> str:
    """The main text with single spaces, or an empty text."""
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    prose = _prose(tree)
    _leave_out(tree, prose)
    density, sums = _densities(tree)
    n = len(tree.tags)
    best = max(range(n), key=lambda node: (sums[node] or density[node] * 1e-6, -node))
    path = [best]
    while path[-1]:
        path.append(tree.parents[path[-1]])
    # An article or main element is content as a whole.
    declared = [node for node in path if tree.tags[node] in DECLARED]
    top = declared[-1] if declared else best
    threshold = min(density[node] for node in path)
    kept, above = [False] * n, set(path)
    blocks = [False] * n if declared else _blocks(tree, prose)
    if not declared:
        # The outermost element, below the page, with blocks both on and beside the path.
        shared = {tree.parents[node] for node in range(1, n) if blocks[node] and node not in above}
        top = next((node for node in reversed(path) if node and node in shared), best)
    for node in range(n):
        up = tree.parents[node]
        beside = not declared and node not in above and up in above
        kept[node] = not tree.dropped[node] and (
            node == top
            or node > 0 and kept[up] and (node not in above or node > top)
            or beside and (density[node] >= threshold or blocks[node] or tree.tags[node] in HEADINGS)
        )
    parts, last = [], -1
    for node, text in tree.texts:
        if kept[node]:
            block = node
            while tree.tags[block] in INLINE:
                block = tree.parents[block]
            if block != last:
                parts.append(" ")
                last = block
            parts.append(text)
    return " ".join("".join(parts).split())


def extract(pages: DataFrame) -> DataFrame:
    """Per page ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Null or empty html gives an empty text, and so does a page without any main
    text. Repeated rows each give a row. Other columns are ignored.
    """

    @F.pandas_udf("string")
    def read(html: pd.Series) -> pd.Series:
        return html.map(main_text, na_action=None)

    found = pages.select("page_id", "url", read("html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return extract(spark.read.parquet(f"{folder}/pages.parquet"))
