"""Main text of raw web pages by composite text density.

Every element gets a density: its characters per tag, adjusted for the share
that lies in links.  The element whose children's densities have the largest
sum holds the main text; the lowest density on its path up to the body is the
threshold that other parts of the page must reach to count as main text too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start and end a block.
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr".split())
#: An open element of the key is closed by the start of any of these.
CLOSED_BY = {
    "p": set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr "
             "main nav ol p pre section table ul".split()),
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"},
    "tr": {"tr"}, "option": {"option"}, "head": {"body"},
}
#: Elements that never hold main text.
NOT_TEXT = set("aside button dialog embed footer head iframe input menu nav noscript object script select style svg "
               "template textarea".split())
#: Words in a class, id or role that mark menus, notices, adverts and reader comments.
NOT_TEXT_NAMES = set("ad ads advert advertisement breadcrumb breadcrumbs comment comments consent contentinfo cookie "
                     "cookies disqus footer masthead menu nav navbar navigation newsletter sponsor sponsored subscribe".split())
#: Words that may also name the main text, which then holds most of a page without an article or heading.
DOUBTFUL_NAMES = set("alert banner complementary dialog modal notice popup promo related search share sharing sidebar "
                     "social toolbar".split())
MAIN = {"article", "main"}


def _named(attrs: list[tuple[str, str | None]], names: set[str]) -> bool:
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for word in (value or "").lower().split():
                parts = re.split(r"[-_]+", word)
                if {parts[0], parts[-1]} & names and parts[0] not in ("has", "no", "with"):
                    return True
    return False


class _Page(HTMLParser):
    """The page's elements in page order (parents come before their children) and its pieces of text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.named, self.doubtful = ["body"], [0], [False], [False]
        self.pieces: list[tuple[int, str]] = []
        self._open = [0]
        self.feed(html.replace("<![", "<!-["))  # marked sections are comments to a browser
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            for depth in range(len(self._open) - 1, 0, -1):
                within = self.tags[self._open[depth]]
                if tag in CLOSED_BY.get(within, ()):
                    del self._open[depth:]
                    break
                if within not in INLINE and within not in CLOSED_BY:
                    break
            self.pieces.append((self._open[-1], " "))
        if tag in ("html", "body"):
            return
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        self.named.append(hidden or _named(attrs, NOT_TEXT_NAMES))
        self.doubtful.append(_named(attrs, DOUBTFUL_NAMES))
        if tag not in VOID:
            self._open.append(len(self.tags) - 1)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash doesn't close an HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self._open[-1], " "))
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                del self._open[depth:]
                break

    def handle_data(self, data: str) -> None:
        self.pieces.append((self._open[-1], data))


def _drop_doubtful(page: _Page, gone: list[bool], in_link: list[bool], doubtful: list[bool]) -> None:
    """Mark doubtful elements as gone, except those that hold most of the text left outside links."""
    chars = [0] * len(gone)
    for node, text in page.pieces:
        if not gone[node] and not in_link[node]:
            chars[node] += len(text.strip())
    for node in range(len(gone) - 1, 0, -1):
        chars[page.parents[node]] += chars[node]
    for node in range(1, len(gone)):
        gone[node] |= gone[page.parents[node]] or doubtful[node] and 2 * chars[node] <= chars[0]


def main_text(html: str | None) -> str:
    """The main text of a page with single spaces between words; empty if there is none."""
    if not html:
        return ""
    page = _Page(html)
    tags, parents, count = page.tags, page.parents, len(page.tags)
    holds_main = [tag in MAIN or tag == "h1" for tag in tags]
    for node in range(count - 1, 0, -1):
        holds_main[parents[node]] |= holds_main[node]

    gone, in_main, in_link = [False] * count, [False] * count, [False] * count
    for node in range(1, count):
        up, tag = parents[node], tags[node]
        in_main[node] = in_main[up] or tag in MAIN
        in_link[node] = in_link[up] or tag == "a"
        named = page.named[node] or page.doubtful[node] and holds_main[0]
        gone[node] = (gone[up] or tag in NOT_TEXT or named and not holds_main[node]
                      or tag == "header" and not in_main[node])
    doubtful = [(named or tag == "form") and not main for named, tag, main in zip(page.doubtful, tags, holds_main)]
    if any(doubtful):
        _drop_doubtful(page, gone, in_link, doubtful)

    chars, link_chars = [0] * count, [0] * count
    inner, link_tags = [0] * count, [0] * count
    for node, text in page.pieces:
        if not gone[node]:
            size = len(text.strip())
            chars[node] += size
            link_chars[node] += size * in_link[node]
    for node in range(count - 1, 0, -1):
        if not gone[node]:
            up = parents[node]
            chars[up] += chars[node]
            link_chars[up] += link_chars[node]
            inner[up] += inner[node] + 1
            link_tags[up] += link_tags[node] + (tags[node] == "a")

    linked = link_chars[0] / max(1, chars[0])
    density, sums = [0.0] * count, [0.0] * count
    for node in range(count - 1, -1, -1):
        c, lc, t, lt = chars[node], link_chars[node], max(1, inner[node]), max(1, link_tags[node])
        if c and not gone[node]:
            base = math.log(c / max(1, c - lc) * lc + linked * c + math.e)
            density[node] = c / t * max(0.0, math.log(max(1.0, c / max(1, lc) * t / lt)) / max(1.0, base))
            if node:
                sums[parents[node]] += density[node]

    best = max(range(count), key=lambda node: (sums[node] or density[node] * (not inner[node]), -node))
    threshold, node = density[best], best
    while node:
        node = parents[node]
        threshold = min(threshold, density[node])
    top = best  # the whole article, where the page marks one
    while best:
        best = parents[best]
        top = best if tags[best] in MAIN else top

    kept = [False] * count
    for node in range(count):
        inside = node == top or node and kept[parents[node]]
        beside = node and not in_main[top] and tags[node] not in INLINE and density[node] >= threshold > 0 \
            and not _above(node, top, parents)
        kept[node] = not gone[node] and bool(inside or beside)
    return " ".join("".join(text if kept[node] else " " for node, text in page.pieces).split())


def _above(node: int, low: int, parents: list[int]) -> bool:
    """Whether ``node`` is an ancestor of ``low``."""
    while low > node:
        low = parents[low]
    return low == node


def extract_text(html: Column) -> Column:
    """Main text of a column of pages; null and unreadable markup give an empty text."""

    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return extracted(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return pages.select("page_id", "url", extract_text(F.col("html")).alias("text")) \
        .withColumn("n_chars", F.length("text").cast("long"))
