"""Main text of web pages from flat text blocks.

A page is cut into blocks at its block elements. A decision tree, trained on
the labelled blocks below, tells the article's text from menus, headers,
footers, sidebars, notices, adverts, forms and comments. It looks at how many
words a block has and which share of them are links, at the same figures of
the blocks before and after it, and at what the enclosing element is for. A
class name such as ``sidebar`` may belong to the sidebar or to a frame around
the whole page, and so may a form, so these count by how much of the page the
element holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumeline.llm.tables import read

#: Elements whose text is never shown as part of the page.
HIDDEN = frozenset("title script style noscript template svg select textarea button iframe object".split())
#: Elements without content, which have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open paragraph, and a hidden element whose own end tag is missing.
FLOW = frozenset(
    "address article aside blockquote body center details dialog dd div dl dt fieldset figure footer form h1 h2 h3 h4 h5 "
    "h6 header hr li main menu nav ol p pre section table ul".split())
#: Elements that end an open one of the first kind, unless one of the second kind lies between.
ENDS = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset("ul ol menu".split()))),
    **dict.fromkeys(["dt", "dd"], (frozenset(["dt", "dd"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["tr", "table"]))),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset("thead tbody tfoot".split()), frozenset(["table"]))),
}
INLINE = frozenset(
    "a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
    "time tt u var wbr".split())
SIDE_ELEMENTS = frozenset("nav aside footer dialog menu".split())
MAIN_ELEMENTS = frozenset("article main".split())
#: Elements that hold the article whatever they are called.
NEVER_SIDE = frozenset("html body main article".split())
#: Parts of class names, ids and roles that often name what is not the article.
SIDE_NAMES = frozenset(
    "ad ads adv advert advertisement sponsor sponsored promo banner cookie cookies consent notice alert popup modal "
    "nav navigation navbar menu breadcrumb breadcrumbs sidebar aside widget footer masthead comment comments reply "
    "replies respond discussion share sharing social related recommended newsletter subscribe signup login search "
    "pagination pager contentinfo complementary dialog".split())
_NAME = re.compile(r"[a-z]+")
#: A tag up to its end, which no quoted value holds.
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>""")
_STARTED = re.compile("</?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?+""")
#: Elements whose content holds no tags, up to their end tag.
_PLAIN = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE) for tag in ("script", "style", "title", "textarea")}
#: References to characters beyond the last one.
_NO_CHARACTER = re.compile(r"&#(?:0*+[1-9][0-9]{7,}+|[xX]0*+[1-9a-fA-F][0-9a-fA-F]{6,}+);?")
_PARAGRAPH = frozenset(["p"])

#: Labelled blocks: words, share of links, the same of the block before and after,
#: place (-1 side element, 0 unknown, 1 article), and whether the text is the article's.
LABELLED = (
    # menus, footers, adverts, notices, forms and comments in elements made for them
    (1, 1.0, 0, 0.0, 1, 1.0, -1, 0), (1, 1.0, 1, 1.0, 9, 0.0, -1, 0), (4, 1.0, 3, 1.0, 5, 1.0, -1, 0),
    (9, 0.0, 1, 1.0, 8, 0.0, -1, 0), (14, 0.0, 1, 1.0, 60, 0.0, -1, 0), (12, 0.1, 80, 0.0, 0, 0.0, -1, 0),
    (30, 0.0, 70, 0.0, 0, 0.0, -1, 0), (45, 0.0, 25, 0.0, 50, 0.0, -1, 0), (90, 0.0, 60, 0.0, 40, 0.0, -1, 0),
    (25, 0.4, 90, 0.0, 30, 0.3, -1, 0), (3, 0.0, 40, 0.0, 2, 0.0, -1, 0), (150, 0.0, 9, 0.0, 80, 0.0, -1, 0),
    # headings, long and very short paragraphs, lists and linked sentences of articles
    (7, 0.0, 9, 0.0, 60, 0.0, 1, 1), (60, 0.0, 7, 0.0, 45, 0.0, 1, 1), (1, 0.0, 50, 0.0, 70, 0.0, 1, 1),
    (2, 0.0, 8, 0.0, 10, 0.0, 1, 1), (140, 0.1, 30, 0.0, 5, 0.0, 1, 1), (5, 0.0, 4, 0.0, 6, 0.0, 1, 1),
    (20, 0.3, 50, 0.0, 40, 0.0, 1, 1), (8, 0.0, 90, 0.0, 12, 0.1, 1, 1), (3, 1.0, 60, 0.0, 40, 0.0, 1, 1),
    (12, 0.0, 0, 0.0, 0, 0.0, 1, 1), (1, 1.0, 20, 0.0, 15, 0.0, 1, 1), (300, 0.0, 2, 0.0, 3, 0.0, 1, 1),
    (2, 0.0, 2, 0.0, 2, 0.0, 1, 1), (1, 0.0, 1, 0.0, 1, 0.0, 1, 1), (4, 0.0, 2, 0.0, 0, 0.0, 1, 1),
    (3, 0.0, 5, 0.0, 1, 0.0, 1, 1), (1, 0.0, 0, 0.0, 0, 0.0, 1, 1), (9, 0.0, 40, 0.0, 1, 1.0, 1, 1),
    (4, 0.0, 60, 0.0, 3, 0.7, 1, 1), (6, 0.5, 4, 0.0, 2, 0.0, 1, 1), (4, 1.0, 30, 0.0, 0, 0.0, 1, 1),
    # lists of related links inside articles
    (3, 1.0, 3, 1.0, 4, 1.0, 1, 0), (2, 1.0, 3, 0.0, 2, 1.0, 1, 0), (5, 1.0, 4, 1.0, 0, 0.0, 1, 0), (1, 1.0, 1, 1.0, 1, 1.0, 1, 0),
    (5, 1.0, 6, 1.0, 50, 0.0, 1, 0), (8, 1.0, 60, 0.0, 9, 1.0, 1, 0), (12, 0.9, 10, 1.0, 9, 0.9, 1, 0), (9, 1.0, 9, 1.0, 7, 0.0, 1, 0),
    # pages whose elements say nothing
    (80, 0.0, 60, 0.0, 70, 0.0, 0, 1), (45, 0.1, 7, 0.0, 90, 0.0, 0, 1), (30, 0.0, 40, 0.0, 6, 0.5, 0, 1),
    (6, 0.0, 50, 0.0, 60, 0.0, 0, 1), (25, 0.2, 70, 0.0, 30, 0.0, 0, 1), (18, 0.0, 35, 0.0, 40, 0.0, 0, 1),
    (120, 0.0, 3, 1.0, 2, 1.0, 0, 1), (8, 0.0, 2, 1.0, 75, 0.0, 0, 1), (22, 0.0, 0, 0.0, 0, 0.0, 0, 1),
    (20, 0.0, 20, 0.0, 20, 0.0, 0, 1), (20, 0.0, 6, 0.0, 20, 0.0, 0, 1), (20, 0.0, 20, 0.0, 0, 0.0, 0, 1), (20, 0.0, 20, 0.0, 3, 1.0, 0, 1),
    (12, 0.0, 12, 0.0, 12, 0.0, 0, 1), (12, 0.0, 5, 0.0, 12, 0.0, 0, 1), (12, 0.0, 12, 0.0, 4, 1.0, 0, 1), (12, 0.0, 14, 0.0, 0, 0.0, 0, 1),
    (6, 0.0, 0, 0.0, 20, 0.0, 0, 1), (6, 0.0, 3, 1.0, 20, 0.0, 0, 1), (2, 0.0, 3, 1.0, 12, 0.0, 0, 1), (1, 0.0, 0, 0.0, 12, 0.0, 0, 1),
    (2, 0.0, 20, 0.0, 20, 0.0, 0, 1), (5, 0.0, 12, 0.0, 12, 0.0, 0, 1), (8, 0.0, 12, 0.0, 30, 0.1, 0, 1), (25, 0.0, 3, 1.0, 2, 1.0, 0, 1),
    (7, 0.0, 20, 0.0, 2, 1.0, 0, 0), (7, 0.0, 20, 0.0, 0, 0.0, 0, 0), (12, 0.0, 3, 1.0, 2, 1.0, 0, 0), (3, 0.0, 60, 0.0, 0, 0.0, 0, 0),
    (1, 1.0, 20, 0.0, 3, 0.0, 0, 0), (2, 1.0, 12, 0.0, 0, 0.0, 0, 0), (1, 1.0, 60, 0.0, 60, 0.0, 0, 0), (4, 1.0, 0, 0.0, 12, 0.0, 0, 0),
    (2, 1.0, 20, 0.0, 2, 1.0, 0, 0), (3, 1.0, 2, 1.0, 20, 0.0, 0, 0), (6, 0.9, 5, 1.0, 6, 0.0, 0, 0), (3, 0.0, 60, 0.0, 2, 1.0, 0, 0),
    (2, 1.0, 2, 1.0, 3, 1.0, 0, 0), (5, 1.0, 0, 0.0, 4, 1.0, 0, 0), (12, 0.9, 10, 0.8, 15, 0.9, 0, 0),
    (3, 0.0, 2, 1.0, 4, 1.0, 0, 0), (4, 0.0, 3, 0.0, 2, 0.0, 0, 0), (9, 0.6, 60, 0.0, 8, 0.7, 0, 0),
    (20, 0.7, 5, 1.0, 30, 0.8, 0, 0), (6, 0.0, 5, 0.9, 0, 0.0, 0, 0), (2, 0.5, 90, 0.0, 3, 1.0, 0, 0),
)
#: Labelled forms and elements with a side name: the share of the page's running text that one holds, whether it
#: holds the page's heading or main element (1 yes, 0 these lie elsewhere, 0.5 the page has none), and
#: whether it is a frame around the article, whose blocks are judged like any others.
LABELLED_NAMED = (
    # the page itself, and frames
    (1.0, 1.0, 1), (0.95, 1.0, 1), (0.8, 1.0, 1), (0.55, 1.0, 1), (0.7, 0.5, 1), (0.9, 0.5, 1), (0.99, 0.0, 1), (1.0, 0.0, 1),
    # adverts, notices, site names, sidebars, and comments that outgrow the article
    (0.0, 0.0, 0), (0.02, 0.0, 0), (0.3, 0.0, 0), (0.6, 0.0, 0), (0.8, 0.0, 0), (0.95, 0.0, 0), (0.02, 0.5, 0), (0.3, 0.5, 0),
    (0.5, 0.5, 0), (0.01, 1.0, 0), (0.3, 1.0, 0),
)
_DEPTH = 20


def fit_tree(rows: np.ndarray, labels: np.ndarray, depth: int = _DEPTH):
    """A label, or (feature, bound, tree up to the bound, tree above it), split by Gini impurity."""
    share = labels.mean()
    if depth == 0 or share in (0.0, 1.0):
        return int(share >= 0.5)
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for bound in (values[1:] + values[:-1]) / 2:
            low = rows[:, feature] <= bound
            impurity = sum(len(part) * part.mean() * (1 - part.mean()) for part in (labels[low], labels[~low]))
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, feature, float(bound), low
    if best is None:
        return int(share >= 0.5)
    _, feature, bound, low = best
    return feature, bound, fit_tree(rows[low], labels[low], depth - 1), fit_tree(rows[~low], labels[~low], depth - 1)


@lru_cache(maxsize=1)
def article_tree():
    table = np.array([(*row[:-1], *named[:-1], row[-1] * named[-1]) for row in LABELLED for named in LABELLED_NAMED])
    return fit_tree(table[:, :-1], table[:, -1])


def _decide(tree, features: tuple) -> int:
    while not isinstance(tree, int):
        feature, bound, low, high = tree
        tree = low if features[feature] <= bound else high
    return tree


@dataclass(slots=True)
class _Hidden:
    """A hidden element; without its own end tag it only reaches to the first flow element in it."""

    around: _Hidden | None
    closed: bool = False
    passed: bool = False


@dataclass(slots=True)
class _Named:
    """A form, an element with a side name or the page itself, and the running words and headings in it."""

    around: _Named | None
    words: int = 0
    heads: int = 0


@dataclass(slots=True)
class _Open:
    tag: str
    place: int
    hidden: _Hidden | None
    named: _Named


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    linked: int
    within: _Open


class _Blocks:
    """The shown blocks of a page, in its order.

    End tags may be missing: an element also ends with the one around it, and
    where HTML lets authors leave the tag out. What follows a tag that never
    ends is not text. Time and memory grow with the page's length, however broken it is.
    """

    def __init__(self, html: str):
        self.blocks: list[_Block] = []
        self._named = [_Named(None)]
        self._open = [_Open("", 0, None, self._named[0])]
        self._counts: Counter[str] = Counter()
        self._hidden: list[_Hidden] = []
        self._link = False
        self._texts: list[str] = []
        self._linked = 0
        self._read(html)
        self._settle()

    def _read(self, html: str) -> None:
        at, unended = 0, set()
        while at < len(html):
            start = html.find("<", at)
            if start != at:
                self._add_text(html[at:start] if start > 0 else html[at:])
            if start < 0:
                return
            if tag := _TAG.match(html, start):
                at, name = tag.end(), tag[2].lower()
                if tag[1]:
                    self._end_element(name)
                    continue
                self._start_element(name, tag[3])
                if name in _PLAIN and name not in unended:
                    if end := _PLAIN[name].search(html, at):
                        self._add_text(html[at:end.start()])
                        at = end.start()
                    elif name in ("script", "style"):
                        return
                    else:
                        unended.add(name)
            elif html.startswith("<!--", start):
                at = html.find("-->", start + 2) + 3
                if at < 3:
                    return
            elif _STARTED.match(html, start):
                return
            elif html[start + 1:start + 2] in ("!", "?", "/"):
                at = html.find(">", start) + 1
                if not at:
                    return
            else:
                self._add_text("<")
                at = start + 1

    def _end_block(self) -> None:
        top = self._open[-1]
        if not top.hidden or top.hidden.passed:
            words = "".join(self._texts).split()
            if words:
                self.blocks.append(_Block(" ".join(words), len(words), min(self._linked, len(words)), top))
        self._texts, self._linked = [], 0

    def _close(self, tags: frozenset[str], within: Callable[[str], bool]) -> _Open | None:
        """End the innermost open element of ``tags`` and all in it, looking no further than ``within`` holds."""
        for tag in tags:
            if self._counts[tag]:
                break
        else:
            return None
        for i in range(len(self._open) - 1, 0, -1):
            found = self._open[i]
            if found.tag in tags:
                for ended in self._open[i:]:
                    self._counts[ended.tag] -= 1
                del self._open[i:]
                return found
            if not within(found.tag):
                return None
        return None

    def _start_element(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._texts.append(" ")
            return
        if tag not in INLINE:
            self._end_block()
        if tag in FLOW:
            self._close(_PARAGRAPH, INLINE.__contains__)
            hidden = self._open[-1].hidden
            while hidden and not hidden.passed:
                hidden.passed, hidden = True, hidden.around
        if tag in ENDS:
            ended, bounds = ENDS[tag]
            self._close(ended, lambda other: other not in bounds)
        top = self._open[-1]
        if tag == "a":
            self._link = True
        if tag in VOID:
            return
        place, named = top.place, top.named
        if tag not in INLINE:
            if tag in SIDE_ELEMENTS or tag == "header" and place < 1:
                place = -1
            elif tag in MAIN_ELEMENTS and place >= 0:
                place = 1
            if tag == "form" or attributes and tag not in NEVER_SIDE and any(
                    key.lower() in ("class", "id", "role") and not SIDE_NAMES.isdisjoint(_NAME.findall(value.lower()))
                    for key, value in _ATTRIBUTE.findall(attributes)):
                named = _Named(named)
                self._named.append(named)
            # An article in an element with a side name may be a comment.
            if place >= 0 and (tag in ("h1", "main") or tag == "article" and not named.around):
                named.heads += 1
        hidden = top.hidden
        if tag in HIDDEN:
            hidden = _Hidden(hidden)
            self._hidden.append(hidden)
        self._open.append(_Open(tag, place, hidden, named))
        self._counts[tag] += 1

    def _end_element(self, tag: str) -> None:
        if tag in INLINE:
            if tag == "a":
                self._link = False
            self._close(frozenset([tag]), INLINE.__contains__)
            return
        self._end_block()
        self._link = False
        ended = self._close(frozenset([tag]), lambda _: True)
        if ended and tag in HIDDEN:
            ended.hidden.closed = True

    def _add_text(self, data: str) -> None:
        data = unescape(_NO_CHARACTER.sub("\uFFFD", data)) if "&" in data else data
        self._texts.append(data)
        if self._link:
            self._linked += len(data.split())

    def _settle(self) -> None:
        self._end_block()
        for hidden in self._hidden:
            hidden.closed = hidden.closed or bool(hidden.around and hidden.around.closed)
        self.blocks = [b for b in self.blocks if not (b.within.hidden and b.within.hidden.closed)]
        for block in self.blocks:
            if block.within.place >= 0:
                block.within.named.words += block.words - block.linked
        for named in reversed(self._named[1:]):
            named.around.words += named.words
            named.around.heads += named.heads

    def side(self, named: _Named) -> tuple[float, float]:
        """Which share of the running text ``named`` holds, and whether the page's heading is in it."""
        page = self._named[0]
        if named is page:
            return 1.0, 1.0
        return named.words / max(page.words, 1), 1.0 if named.heads else 0.0 if page.heads else 0.5


def main_text(html: str) -> str:
    """The article's blocks, white space made single, joined by one space."""
    page = _Blocks(html)
    figures = [(0, 0.0), *((b.words, b.linked / b.words) for b in page.blocks), (0, 0.0)]
    tree = article_tree()
    return " ".join(b.text for i, b in enumerate(page.blocks) if _decide(
        tree, (*figures[i + 1], *figures[i], *figures[i + 2], b.within.place, *page.side(b.within.named))))


@F.arrow_udf(returnType=StringType())
def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The main text of a column of pages; empty for a page without one and for null."""
    for pages in batches:
        yield pa.array([main_text(page or "") for page in pages.to_pylist()], pa.string())


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = read(spark, sf_dir, "pages").select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
