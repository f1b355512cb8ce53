"""The main text of web pages, separated from boilerplate by a minimum cut.

A page is parsed into blocks of text. A linear score of each block, from where it
stands, what its surroundings are called and how it reads, says how much it looks
like content. The scores become capacities to a source (content) and to a sink
(boilerplate); edges between neighbouring blocks, stronger inside one element,
make it costly to separate them. The minimum cut labels all blocks at once, so a
one-word paragraph follows the article around it. Pages are labelled where they
lie, without a shuffle.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements without a text of their own, or whose text isn't shown as prose.
SKIPPED = frozenset("head script style noscript template svg canvas iframe object select button textarea option datalist annotation annotation-xml".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A formula is part of the sentence around it; its annotations repeat it in other notations and aren't shown.
MATH = frozenset("""math mi mn mo ms mtext mspace mrow mfrac msqrt mroot mstyle merror mpadded mphantom menclose mfenced msub msup msubsup munder
    mover munderover mmultiscripts mprescripts none mtable mtr mlabeledtr mtd maction semantics annotation annotation-xml""".split())
INLINE = MATH | frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
# Elements and names of elements that hold something else than the article.
AROUND = frozenset("nav footer aside form dialog menu fieldset".split())
NAMES_AROUND = frozenset("""ad ads adv advert advertisement adverts advertising alert banner breadcrumb breadcrumbs comment comments consent cookie
    cookies copyright disqus footer form gdpr login masthead menu menubar modal nav navbar navigation newsletter notice notices notification popup
    popular promo promoted recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe subscription
    tags toc toolbar topbar widget widgets contentinfo complementary""".split())
NAMES_INSIDE = frozenset("article body content entry main post story text".split())
# Elements whose names describe the page or the article as a whole, as in <body class="no-sidebar">.
WHOLE = frozenset("html body main article".split())
# Marks that don't count on an element around the article: names, and forms that a page is wrapped in.
WRAPPERS = frozenset("form fieldset".split())


@dataclass(slots=True)
class Element:
    tag: str
    number: int
    up: int
    around: bool
    inside: bool
    may_wrap: bool = False
    in_article: bool = False
    length: int = 0
    heads: int = 0


@dataclass(slots=True)
class Block:
    text: str
    linked: int
    parent: int
    section: int


class _Blocks(HTMLParser):
    """Collects a page's blocks of text. End tags may be missing; a paragraph ends where the next block begins."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [Element("", 0, 0, False, False)], []
        self.open = self.elements[:]
        self.text, self.linked, self.skipped = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body":
            self._close_to("head")
        if tag not in INLINE:
            self.finish()
            if self._within("p"):
                self._close_to("p")
            if tag in ("li", "tr", "td", "th", "dt", "dd", "option") and self.open[-1].tag == tag:
                self._close_to(tag)
        elif tag in ("br", "img"):
            self.text.append(" ")
        if tag in VOID:
            return
        names = {x for k, v in attrs if k in ("class", "id", "role") and v for x in re.split(r"[^a-z]+", v.lower())} if attrs else set()
        up = self.open[-1]
        if tag in WHOLE and not up.in_article:  # an article in an article may be a reader's comment
            names = set()
        inside = up.inside or tag in ("article", "main") or bool(names & NAMES_INSIDE)
        # An article may have a header of its own; the page's is boilerplate.
        never = tag in AROUND - WRAPPERS or tag == "header" and not inside
        element = Element(tag, len(self.elements), up.number, never or tag in WRAPPERS or bool(names & NAMES_AROUND), inside, not never,
                          up.in_article or tag == "article", heads=tag in ("h1", "main") or tag == "article" and not up.in_article)
        self.elements.append(element)
        self.open.append(element)
        self.skipped += tag in SKIPPED

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.finish()
        self._close_to(tag)

    def handle_data(self, data: str) -> None:
        if not self.skipped:
            self.text.append(data)
            if any(e.tag == "a" for e in self.open[-3:]):
                self.linked += len(data)

    def _within(self, tag: str) -> bool:
        """Whether an element is open with nothing but inline elements in it."""
        for element in reversed(self.open):
            if element.tag == tag:
                return True
            if element.tag not in INLINE:
                return False
        return False

    def _close_to(self, tag: str) -> None:
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k].tag == tag:
                self.skipped -= sum(e.tag in SKIPPED for e in self.open[k:])
                del self.open[k:]
                return

    def finish(self) -> None:
        """End the current block."""
        text = " ".join("".join(self.text).split())
        if text:
            own = next(e for e in reversed(self.open) if e.tag not in INLINE)
            holder = next((e for e in reversed(self.open) if e.tag not in INLINE and e.tag not in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td")), own)
            self.blocks.append(Block(text, self.linked, own.number, holder.number))
            own.length += len(text)
        self.text, self.linked = [], 0

    def scores(self) -> list[float]:
        """How much each block looks like content, once it is known which elements are wrapped around the article.

        Such an element holds most of the page's text and a main heading, article or main element; on a page without
        any of these, it holds nine tenths of the text. So comments that are longer than their article don't count.
        """
        page = self.elements[0]
        for element in reversed(self.elements[1:]):
            self.elements[element.up].length += element.length
            self.elements[element.up].heads += element.heads
        for element in self.elements[1:]:
            wraps = element.may_wrap and (
                2 * element.length > page.length and element.heads > 0 if page.heads else 10 * element.length >= 9 * page.length)
            element.around = self.elements[element.up].around or element.around and not wraps
        return [_score(b.text, b.linked, self.elements[b.parent]) for b in self.blocks]


def _score(text: str, linked: int, place: Element) -> float:
    """How much a block looks like content, above 0, or like boilerplate, below it."""
    words = text.count(" ") + 1
    # In a marked place even long prose scores below 0, but by so little that content on both sides can keep it.
    score = -1.0 + 8.0 * place.inside - 14.0 * place.around
    score += min(words, 40) / 10 + (text[-1] in ".!?\"'”»:;") * 1.0 - 4.0 * linked / len(text)
    return score - 3.0 * (text.startswith(("©", "(c)", "Copyright")) and words < 30)


def minimum_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source when the cheapest set of edges is cut.

    A positive score is the cost of calling a node boilerplate, a negative one that of calling it content, and an edge's
    weight that of separating its ends. In each round, nodes are levelled by their distance from those that can still
    send flow, and as much as possible is sent from level to level. So a long page needs few rounds.
    """
    around: list[dict[int, float]] = [{} for _ in scores]
    for a, b, weight in edges:
        around[a][b] = around[a].get(b, 0.0) + weight
        around[b][a] = around[b].get(a, 0.0) + weight
    left, least = list(scores), 1e-9
    while True:
        sources = [k for k, x in enumerate(left) if x > least]
        level, queue = dict.fromkeys(sources, 0), deque(sources)
        while queue:
            node = queue.popleft()
            for other, room in around[node].items():
                if room > least and other not in level:
                    level[other] = level[node] + 1
                    queue.append(other)
        if not any(left[k] < -least for k in level):
            return [k in level for k in range(len(scores))]
        ways = {k: [o for o in around[k] if level.get(o) == level[k] + 1] for k in level}
        for source in sources:
            path = [source]
            while path:
                node = path[-1]
                if left[node] < -least:
                    steps = list(pairwise(path))
                    flow = min(left[source], -left[node], *(around[a][b] for a, b in steps))
                    left[source] -= flow
                    left[node] += flow
                    for a, b in steps:
                        around[a][b] -= flow
                        around[b][a] += flow
                    if left[source] <= least:
                        break
                    full = next((k for k, (a, b) in enumerate(steps) if around[a][b] <= least), len(steps))
                    del path[full + 1:]
                elif not ways[node]:
                    path.pop()
                    if path:
                        ways[path[-1]].pop()
                elif around[node][ways[node][-1]] > least:
                    path.append(ways[node][-1])
                else:
                    ways[node].pop()


def main_text(html: str | None) -> str:
    """The content blocks of a page, one per line; empty if there are none."""
    if not html:
        return ""
    cut = html.rfind("<")
    if cut > html.rfind(">") and re.match(r"<[a-zA-Z/!]", html[cut: cut + 2]):
        html = html[:cut]  # the page breaks off inside a tag
    page = _Blocks()
    page.feed(html)
    page.close()
    page.finish()
    blocks, edges, last = page.blocks, [], {}
    for k, block in enumerate(blocks):
        if k:
            edges.append((k - 1, k, 2.0 if blocks[k - 1].section == block.section else 0.2))
        if block.section in last and last[block.section] != k - 1:
            edges.append((last[block.section], k, 1.0))
        last[block.section] = k
    kept = minimum_cut(page.scores(), edges)
    return "\n".join(b.text for b, keep in zip(blocks, kept, strict=True) if keep)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Adds ``text``, the main text of each page's HTML.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and readers' comments are left out.
    Character references are decoded, white space inside a block becomes one space, and blocks follow each other in page
    order, one per line. Null and empty pages, and those without content, have an empty text.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())
    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return pages.withColumn("text", F.arrow_udf(run, "string")(F.col(html)))


def corpus_main_text(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    from auditlake.sources.tables import read_table
    found = extract_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
