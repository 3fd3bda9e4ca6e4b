"""Main text of web pages by a minimum cut between content and boilerplate.

A page is parsed into blocks of text. A classifier scores each block by where
it stands (elements and their class names), its links, length and punctuation.
The score is the block's capacity to one of two terminals, content or
boilerplate. Blocks that follow each other or share a container are joined by
edges, the stronger the closer they are in the page's tree. The cheapest cut
labels all blocks at once: a one-word paragraph goes with its article, a long
sentence in a footer goes with the footer.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joblens.llm.tables import table, text_of

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter q s
    samp small span strike strong sub sup time tt u var wbr""".split())
UNSEEN = frozenset("script style template title noscript svg math iframe object canvas audio video select textarea button".split())
# A start of the first closes an open element of the second without its end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ASIDE_TAGS = frozenset("nav footer aside form dialog menu".split())
MAIN_TAGS = frozenset("article main".split())
ASIDE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright discussion disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo promoted promotion recommended related replies reply respond search share sharing sidebar signup
    skip social sponsor sponsored subscribe tags toolbar topbar widget""".split())
MAIN_WORDS = frozenset("article content entry main post story text".split())
REPLY_WORDS = frozenset("comment comments discussion disqus replies reply respond".split())
# Names such as has-sidebar or no-banner tell how the page is laid out, not what the element holds.
LAYOUT = re.compile(r"(?:has|no|not|with|without|hide|show|is)[-_A-Z]")
# A short block like this is a notice, unless it stands in the main text.
NOTICE = re.compile(r"\W*(?:©|\(c\)|copyright\b)|.*\ball rights reserved\b", re.IGNORECASE)
NOTICE_WORDS = 25


@dataclass
class Element:
    tag: str
    parent: Element | None
    hint: int
    depth: int
    holds_main: bool = False


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


class Page(HTMLParser):
    """Collects the blocks of visible text and the elements around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open = Element("", None, 0, 0)
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.unseen = self.links = 0
        self.feed(html)
        self.close()
        for block in self.blocks:
            block.text = " ".join("".join(block.parts).split())
        self.blocks = [b for b in self.blocks if b.text]

    def _inside(self, tag: str) -> Element | None:
        element = self.open
        while element.parent and element.tag != tag:
            element = element.parent
        return element if element.parent else None

    def _leave(self, element: Element) -> None:
        while self.open is not element.parent:
            self.unseen -= self.open.tag in UNSEEN
            self.links -= self.open.tag == "a"
            self.open = self.open.parent

    def handle_starttag(self, tag, attributes):
        if tag in VOID:
            if tag == "br" and self.current:
                self.current.parts.append(" ")
            elif tag == "hr":
                self.current = None
            return
        if tag not in INLINE and tag not in UNSEEN:
            self.current = None
            if paragraph := self._inside("p"):
                self._leave(paragraph)
            while self.open.tag in CLOSES.get(tag, ()):
                self._leave(self.open)
        self.open = Element(tag, self.open, self._hint(tag, attributes), self.open.depth + 1)
        if self.open.hint == 1:
            around = self.open.parent
            while around and not around.holds_main:
                around.holds_main, around = True, around.parent
        self.unseen += tag in UNSEEN
        self.links += tag == "a"

    def _hint(self, tag: str, attributes) -> int:
        """-1 for an element beside the text, 1 for one around it, else 0."""
        if tag in ("html", "body"):
            return 0
        names = [n for k, v in attributes if k in ("class", "id", "role") for n in (v or "").split() if not LAYOUT.match(n)]
        words = set(re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", " ".join(names)).lower()))
        beside, main = bool(words & ASIDE_WORDS), bool(words & MAIN_WORDS)
        if tag in MAIN_TAGS:
            # An article may be about search or banners, but one that is named a comment is one.
            return -1 if words & REPLY_WORDS and tag == "article" else int(not beside or main)
        if tag in ASIDE_TAGS or beside and not main:
            return -1
        if tag == "header" and not self._around(MAIN_TAGS):
            return -1
        return int(main and not beside)

    def _around(self, tags: frozenset) -> bool:
        return any(self._inside(tag) for tag in tags)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        if tag not in INLINE and tag not in UNSEEN:
            self.current = None
        if element := self._inside(tag):
            self._leave(element)

    def handle_data(self, data):
        if self.unseen:
            return
        if self.current is None:
            if data.isspace():
                return
            holder = self.open
            while holder.tag in INLINE:
                holder = holder.parent
            self.current = Block(holder)
            self.blocks.append(self.current)
        self.current.parts.append(data)
        self.current.linked += len(data) * (self.links > 0)


def score(block: Block, wrappers: frozenset[int] = frozenset()) -> float:
    """Above 0 for content, below for boilerplate; about the log odds.

    An element around the main text, or one of ``wrappers``, says nothing against what it holds.
    """
    hints, element = set(), block.element
    while element.parent:
        if element.hint == 1 or not element.holds_main and id(element) not in wrappers:
            hints.add(element.hint)
        element = element.parent
    words = block.text.count(" ") + 1
    value = -0.8 - 3 * min(1.0, block.linked / len(block.text)) + min(words / 15, 2)
    value += 0.5 * (block.text[-1] in ".!?:…\"”»。") + 1.0 * (block.element.tag in ("h1", "p", "pre", "blockquote"))
    if 1 not in hints and words < NOTICE_WORDS and NOTICE.match(block.text):
        value -= 8
    return value - 8 if -1 in hints else value + 4 * (1 in hints)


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


def cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node, whether the minimum cut leaves it with content (ties: content).

    A positive score is the node's capacity from the content terminal, a
    negative one its capacity to the other; edges carry flow both ways.
    """
    left = list(scores)
    rest: list[dict[int, float]] = [{} for _ in scores]
    for i, j, weight in edges:
        rest[i][j] = rest[i].get(j, 0) + weight
        rest[j][i] = rest[j].get(i, 0) + weight
    # Nodes from which no flow can reach the other terminal any more, however it is led later.
    closed: set[int] = set()
    for start in range(len(left)):
        while left[start] > 1e-9 and start not in closed:
            came, queue, end = {start: start}, deque([start]), None
            while queue and end is None:
                i = queue.popleft()
                for j, room in rest[i].items():
                    if room > 1e-9 and j not in came and j not in closed:
                        came[j] = i
                        if left[j] < -1e-9:
                            end = j
                            break
                        queue.append(j)
            if end is None:
                closed |= came.keys()
                break
            path, j = [], end
            while j != start:
                path.append((came[j], j))
                j = came[j]
            flow = min(left[start], -left[end], *(rest[i][j] for i, j in path))
            for i, j in path:
                rest[i][j] -= flow
                rest[j][i] += flow
            left[start] -= flow
            left[end] += flow
    # Boilerplate is what can still pass flow on to the boilerplate terminal.
    lost = {i for i, x in enumerate(left) if x < -1e-9}
    queue = deque(lost)
    while queue:
        j = queue.popleft()
        for i in rest[j]:
            if i not in lost and rest[i][j] > 1e-9:
                lost.add(i)
                queue.append(i)
    return [i not in lost for i in range(len(left))]


def main_text(html: str) -> str:
    """The content blocks of a page in page order, one per line."""
    blocks = Page(html).blocks
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, 2 / (1 + _distance(blocks[i - 1].element, block.element))))
        container = id(block.element.parent)
        if last.get(container, i - 1) != i - 1:
            edges.append((last[container], i, 0.5))
        last[container] = i
    content = cut([score(b) for b in blocks], edges)
    if not any(content):
        # Something around most of the text, such as a form, spoke against all of it.
        content = cut([score(b, _wrappers(blocks)) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, content, strict=True) if kept)


def _wrappers(blocks: list[Block]) -> frozenset[int]:
    """The elements that hold more than half of the page's text outside links."""
    held: dict[int, int] = {}
    for block in blocks:
        element = block.element
        while element.parent:
            held[id(element)] = held.get(id(element), 0) + max(0, len(block.text) - block.linked)
            element = element.parent
    total = sum(max(0, len(b.text) - b.linked) for b in blocks)
    return frozenset(e for e, n in held.items() if 2 * n > total)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page.

    Null, empty and text-free html gives an empty text. Repeated rows each give
    a row; other columns are ignored.
    """
    rows = pages.select("page_id", "url", text_of("html").alias("html"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(text, pa.string()), pa.array(map(len, text), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    return rows.mapInArrow(texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars bigint")


def page_texts(spark, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(table(spark, tables_dir, "pages"))
