"""Extract the main text of web pages by a minimum cut.

A page is a row of text blocks.  A linear classifier gives every block a gain for
being content or boilerplate; these become capacities to the two terminals of a graph.
Edges between neighbouring blocks and between blocks of the same parent charge for
telling close blocks apart.  The minimum cut is the cheapest labelling, so a short
paragraph stays with its article and a long caption with its sidebar.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose text is never shown as text.
HIDDEN = frozenset("head title script style template noscript svg annotation annotation-xml iframe object canvas audio video select textarea button option datalist".split())
# What a page's head can hold; anything else ends it.
IN_HEAD = frozenset("base basefont bgsound link meta title noscript noframes style script template head html".split())
# Elements that start and end a block.
BLOCKS = frozenset("html body article main section div nav header footer aside form fieldset dialog menu h1 h2 h3 h4 h5 h6 p ul ol li dl dt dd table caption "
                   "thead tbody tfoot tr blockquote pre figure figcaption address details summary hr center".split())
VOID = frozenset("hr br img input meta link area base col embed source track wbr".split())
# An open element on the left ends where one on the right starts.
ENDS_BEFORE = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"}}

# Gains for content, in units of log-odds; an element counts for all blocks within it.
ELEMENT_GAIN = {"article": 4.0, "main": 3.0, "nav": -12.0, "menu": -12.0, "footer": -12.0, "aside": -12.0, "form": -12.0, "dialog": -12.0, "header": -12.0}
HINT_GAIN = -4.0  # class, id or role names a part that is not the article; an article element within it or long text outweighs that
_HINT = (r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav(?:bar|igation)?|menus?|breadcrumbs?|side-?bar|widgets?|related|recommend\w*|footer|masthead|comments?|"
         r"disqus|repl(?:y|ies)|cookies?|consent|notices?|popup|modal|newsletter|subscribe|social|share|sharing|login|search|pagination|pager|"
         r"complementary|contentinfo|alert|header)")
# Words that may stand beside a hint in a name: others, as in with-sidebar or post-header, name something else.
_BESIDE = (r"(?:top|bottom|left|right|main|primary|secondary|site|page|global|sub|sticky|mobile|list|items?|links?|buttons?|icons?|bar|box|form|area|section|block|"
           r"container|wrap(?:per)?|inner|outer|slot|unit|posts?(?=[-_]?$)|articles?(?=[-_]?$)|stories|thread|[0-9]+)")
HINTS = re.compile(rf"(?<!\S)(?:{_BESIDE}[-_]+)*{_HINT}(?:[-_]+(?:{_HINT}|{_BESIDE}))*(?!\S)")
HINTS_FOR_CONTENT = re.compile(r"(?<![a-z])(?:article-?body|post-?(?:body|content)|entry-?content|story-?body|main-?content)(?![a-z])")
BIAS, PER_WORD, MOST_WORDS, LINK_SHARE = -0.5, 0.08, 60, -4.0
# From this gain on a block speaks for itself: all that its neighbours can take is less than its gain.
OWN_TEXT = 0.5
NEXT_TO, SAME_PARENT = 1.5, 1.0


@dataclass
class Element:
    tag: str
    gain: float
    depth: int
    parent: Element | None
    in_article: bool


@dataclass
class Block:
    element: Element
    text: list[str] = field(default_factory=list)
    linked: int = 0


class BlockParser(HTMLParser):
    """Collects a page's visible text, block by block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.element = Element("", 0.0, 0, None, False)
        self.blocks = [Block(self.element)]
        self.hidden: list[str] = []
        self.links = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body" or (self.hidden == ["head"] and tag not in IN_HEAD):  # the head was not closed
            self.hidden.clear()
        if tag in HIDDEN or self.hidden:
            if tag in HIDDEN:
                self.hidden.append(tag)
            return
        if tag == "a":
            self.links = 1
        if tag not in BLOCKS:
            if tag in ("br", "td", "th", "img"):
                self.blocks[-1].text.append(" ")
            return
        while tag in ENDS_BEFORE.get(self.element.tag, ()):
            self.element = self.element.parent
        up = self.element
        names = " ".join(v.lower() for k, v in attrs if v and k in ("class", "id", "role"))
        gain = ELEMENT_GAIN.get(tag, 0.0)
        if tag == "header" and up.in_article:
            gain = 0.0  # an article's own heading
        if HINTS_FOR_CONTENT.search(names):
            gain += ELEMENT_GAIN["main"]
        elif tag not in ("html", "body", "article", "main") and HINTS.search(names) and not (tag == "header" and up.in_article):
            gain += HINT_GAIN - max(up.gain, 0.0)  # what an article around it gains does not count here
        new = Element(tag, up.gain + gain, up.depth + 1, up, up.in_article or tag in ("article", "main"))
        if tag not in VOID:
            self.element = new
        self.blocks.append(Block(self.element))

    def handle_endtag(self, tag: str) -> None:
        if self.hidden:
            if tag in self.hidden:
                del self.hidden[self.hidden.index(tag) :]
            return
        if tag == "a":
            self.links = 0
        if tag not in BLOCKS:
            return
        at = self.element
        while at and at.tag != tag:
            at = at.parent
        if at and at.parent:
            self.element = at.parent
        self.blocks.append(Block(self.element))

    def handle_data(self, data: str) -> None:
        if self.hidden == ["head"] and data.strip():
            self.hidden.clear()
        if not self.hidden:
            self.blocks[-1].text.append(data)
            self.blocks[-1].linked += self.links * len(data)


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source side of a minimum cut.

    A positive gain is the capacity from the source and a negative one that to the
    sink; edges have equal capacities both ways.
    """
    gains, near = list(gains), [{} for _ in gains]
    for i, j, capacity in edges:
        near[i][j] = near[j][i] = near[i].get(j, 0.0) + capacity
    # a node whose own gain outweighs all its edges is decided, and its edges become gains of its neighbours
    side: list[bool | None] = [None] * len(gains)
    waiting = deque(range(len(gains)))
    while waiting:
        i = waiting.popleft()
        if side[i] is None and abs(gains[i]) >= sum(near[i].values()):
            side[i] = gains[i] > 0
            for j, capacity in near[i].items():
                gains[j] += capacity if side[i] else -capacity
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    open_nodes = [i for i, s in enumerate(side) if s is None]
    reached = _maximum_flow(gains, near, open_nodes)
    return [i in reached if s is None else s for i, s in enumerate(side)]


def _maximum_flow(gains: list[float], near: list[dict[int, float]], nodes: list[int]) -> dict[int, int]:
    """Send all flow that fits from positive to negative gains; returns the nodes that the source still reaches.

    Every turn measures distances from the source once, and then fills all
    shortest paths (Dinic's algorithm).
    """
    least = 1e-9
    ways = {i: list(near[i]) for i in nodes}
    while True:
        level = {i: 0 for i in nodes if gains[i] > least}
        queue, ends = deque(level), False
        while queue:
            i = queue.popleft()
            for j in ways[i]:
                if j not in level and near[i][j] > least:
                    level[j] = level[i] + 1
                    ends = ends or gains[j] < -least
                    queue.append(j)
        if not ends:
            return level
        tried = dict.fromkeys(level, 0)
        for source in [i for i, distance in level.items() if distance == 0]:
            path = [source]
            while path and gains[source] > least:
                i = path[-1]
                if gains[i] < -least:
                    flow = min(gains[source], -gains[i], *(near[a][b] for a, b in zip(path, path[1:])))
                    gains[source] -= flow
                    gains[i] += flow
                    for a, b in zip(path, path[1:]):
                        near[a][b] -= flow
                        near[b][a] += flow
                    # go on from the first edge that is full now
                    full = next((k for k, (a, b) in enumerate(zip(path, path[1:])) if near[a][b] <= least), len(path) - 1)
                    del path[full + 1 :]
                elif tried[i] < len(ways[i]):
                    j = ways[i][tried[i]]
                    if near[i][j] > least and level.get(j) == level[i] + 1:
                        path.append(j)
                    else:
                        tried[i] += 1
                else:
                    path.pop()
                    if path:
                        tried[path[-1]] += 1


def _distance(a: Element, b: Element) -> int:
    """Steps between two elements in the page's tree."""
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def extract_text(html: str | None) -> str:
    """The main text: white space in a block is one blank, blocks are joined by line feeds; empty if there is none."""
    parser = BlockParser()
    parser.feed(html or "")
    parser.close()
    blocks = [(b, text) for b in parser.blocks if (text := " ".join("".join(b.text).split()))]
    gains, edges, latest = [], [], {}
    for i, (block, text) in enumerate(blocks):
        words = min(text.count(" ") + 1, MOST_WORDS)
        gains.append(BIAS + PER_WORD * words + LINK_SHARE * min(1.0, block.linked / len(text)) + block.element.gain)
        if i:
            edges.append((i - 1, i, NEXT_TO / (1 + _distance(blocks[i - 1][0].element, block.element))))
        parent = id(block.element.parent)
        if parent in latest:
            edges.append((latest[parent], i, SAME_PARENT))
        latest[parent] = i
    charged = [0.0] * len(gains)
    for i, j, capacity in edges:
        charged[i] += capacity
        charged[j] += capacity
    share = [min(1.0, 0.9 * g / c) if g >= OWN_TEXT and c else 1.0 for g, c in zip(gains, charged)]
    edges = [(i, j, capacity * min(share[i], share[j])) for i, j, capacity in edges]
    return "\n".join(text for (_, text), content in zip(blocks, minimum_cut(gains, edges)) if content)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(row, text) for every page; ``row`` holds its columns as they were.

    NULL and empty pages, and pages without main text, have an empty text.  Repeated
    rows each get their own result.
    """

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([extract_text(h) for h in html], dtype=object)

    return pages.select(F.struct("*").alias("row"), extract(F.col(html_col)).alias("text"))
