"""Main text of web pages by minimum cut.

A page is a row of text blocks. A classifier gives each block a cost for calling it content
and one for calling it boilerplate; blocks that follow each other or lie close in the document
tree are tied by an edge that costs something to cut. The cheapest labelling of all blocks
together is a minimum cut between two terminals, found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sector_accounts.sources.tables import read_table

#: Elements within a line of text; all others end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head iframe noscript script style template title".split())

#: Elements as hidden, of which only the tag is passed over if they have no end tag.
NESTED = frozenset(("object", "svg"))

#: Elements that hold no article text.
APART = frozenset("aside button dialog footer header menu nav select textarea".split())

#: Parts of class names and ids of menus, adverts, notices and comments. On what contains the
#: article they tell of its surroundings ("has-sidebar") and say nothing of its text.
APART_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header login menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)

#: Elements and roles that mark the article.
MAIN = frozenset(("article", "main"))

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S)

#: A comment or declaration that the page ends within; its groups are those of a tag.
OPEN_END = re.compile(r"<[!?].*()()()", re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


#: Open elements that the start of another one ends, as their end tags may be left out.
ENDS = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}

#: Elements that can be open within each other; deeper ones stand beside the last, as in browsers.
DEPTH = 512

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

#: Elements whose names never speak of all they hold.
WHOLE = frozenset(("article", "body", "html", "main"))


@dataclass
class Element:
    name: str
    parent: int
    apart: bool = False  # by its kind, or within such an element
    named: bool = False  # by class, id or role, or as a form: apart unless it contains the article
    main: bool = False  # marks the article, or is within it


@dataclass
class Block:
    path: tuple[int, ...]  # open elements by number, outermost first
    element: int  # the innermost one, inline or not
    main: bool
    apart: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0  # characters inside links

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.pieces)).split())


def around_article(elements: list[Element], blocks: list[Block]) -> set[int]:
    """The numbers of the element that holds the article and of all that contain it: where most
    text lies side by side, within an article or main element if the page has one. Each named
    element around a place makes it 16 times less likely, as comments can be longer than the text.
    """
    depth, beside, within = [0] * len(elements), [0] * len(elements), [0] * len(elements)
    for i, e in enumerate(elements[1:], 1):
        depth[i] = depth[e.parent] + e.named
    for b in blocks:
        if not elements[b.element].apart and not (b.path and elements[b.path[-1]].name in HEADINGS):
            place, size = b.path[-2] if len(b.path) > 1 else 0, sum(map(len, b.pieces)) - b.linked
            beside[place] += size
            within[place] += size * b.main
    likely = within if any(within) else beside
    at = max(range(len(elements)), key=lambda i: likely[i] / 16 ** depth[i])
    around = set()
    while at:
        around.add(at)
        at = elements[at].parent
    return around


def closed(page: str, name: str) -> dict[int, int]:
    """Where each element of a name that has an end tag, or needs none, starts and ends."""
    ends, starts = {}, []
    for tag in re.finditer(rf"<(/?){name}(?=[\s/>])[^>]*>", page, re.I):
        if not tag[1]:
            starts.append(tag.start())
        if starts and (tag[1] or tag[0].endswith("/>") and name == "svg"):
            ends[starts.pop()] = tag.end()
    return ends


def blocks_of(page: str) -> list[Block]:
    """Text blocks of a page in order. Missing end tags are made up for: an end tag closes all
    that was opened inside its element, and one that closes nothing is passed over."""
    elements = [Element("", 0)]  # all of the page, then each element by number
    open_: list[int] = []
    out: list[Block] = []
    ends: dict[str, dict[int, int]] = {}
    at = links = 0
    last = page.rfind(">") + 1  # there is no whole tag behind it
    current: Block | None = None

    def add(text: str) -> None:
        nonlocal current
        if not text or current is None and text.isspace():
            return
        if current is None:
            inner = open_[-1] if open_ else 0
            current = Block(tuple(n for n in open_ if elements[n].name not in INLINE), inner, elements[inner].main)
            out.append(current)
        current.pieces.append(text)
        current.linked += len(text) * bool(links)

    while at < len(page):
        tag = TAG.search(page, at) if at < last else OPEN_END.search(page, at)
        add(page[at : tag.start() if tag else len(page)])
        if not tag:
            break
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            current = None
        elif name == "br":
            add(" ")
        if tag[1]:
            if any(elements[n].name == name for n in open_):
                while elements[open_.pop()].name != name:
                    pass
                links = sum(elements[n].name == "a" for n in open_)
        elif name in NESTED:
            if name not in ends:
                ends[name] = closed(page, name)
            at = max(at, ends[name].get(tag.start(), at))
        elif name in HIDDEN:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            # A head without end tag ends where the body begins.
            end = end or (re.compile("(?=<body)", re.I).search(page, at) if name == "head" else None)
            at = end.end() if end else len(page)
        elif name not in VOID and not tag[3].endswith("/"):
            while name in ENDS:
                outer = next((i for i in reversed(range(len(open_))) if elements[open_[i]].name not in INLINE), None)
                if outer is None or elements[open_[outer]].name not in ENDS[name]:
                    break
                del open_[outer:]
                links = sum(elements[n].name == "a" for n in open_)
            if len(open_) == DEPTH:
                links -= elements[open_.pop()].name == "a"
            words = {w for found in NAMES.findall(tag[3]) for w in re.split(r"[^a-z]+", "".join(found).lower())} if tag[3] else set()
            parent = open_[-1] if open_ else 0
            around = elements[parent]
            # An article within another one is a comment or a teaser if its names say so.
            named = name == "form" or bool(words & APART_NAMES) and (name not in WHOLE or name == "article" and around.main)
            open_.append(len(elements))
            elements.append(Element(name, parent, around.apart or name in APART, named, around.main or name in MAIN or "main" in words))
            links += name == "a"
    out = [b for b in out if b.text]
    article = around_article(elements, out)
    for i, e in enumerate(elements[1:], 1):
        e.apart = e.apart or elements[e.parent].apart or e.named and i not in article
    for b in out:
        b.apart = elements[b.element].apart
    return out


def costs(block: Block) -> tuple[float, float]:
    """What it costs to call a block content, and to call it boilerplate."""
    text = block.text
    link_share = min(1.0, block.linked / max(1, len(text)))
    content = 12.0 * block.apart + 4.0 * link_share + 0.3
    boilerplate = 6.0 * block.main + min(2.0, len(text) / 100) + 0.5 * text.endswith((".", "!", "?"))
    return content, boilerplate


def tie(a: Block, b: Block) -> float:
    """What it costs to part two blocks: more, the more of their path they share."""
    shared = 0
    for x, y in zip(a.path, b.path, strict=False):
        if x != y:
            break
        shared += 1
    return 0.6 * shared / max(len(a.path), len(b.path), 1) if a.apart == b.apart else 0.05


def minimum_cut(to_content: list[float], to_boilerplate: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes lie on the content side of a cheapest cut.

    ``to_content`` and ``to_boilerplate`` are the costs of the two labels and ``edges`` ties
    between nodes. Flow is raised along shortest paths, a level graph at a time (Dinic).
    """
    n = len(to_content)
    source, sink = n, n + 1
    ends: list[int] = []
    room: list[float] = []
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def link(a: int, b: int, there: float, back: float) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            out[start].append(len(ends))
            ends.append(end)
            room.append(capacity)

    for i, (content, boilerplate) in enumerate(zip(to_content, to_boilerplate, strict=True)):
        # What both labels cost flows straight through and decides nothing.
        if boilerplate > content:
            link(source, i, boilerplate - content, 0.0)
        else:
            link(i, sink, content - boilerplate, 0.0)
    for a, b, capacity in edges:
        link(a, b, capacity, capacity)

    while True:
        level = [-1] * (n + 2)
        level[source] = 0
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                if room[e] > 1e-9 and level[ends[e]] < 0:
                    level[ends[e]] = level[node] + 1
                    queue.append(ends[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(n)]
        turn, path, node = [0] * (n + 2), [], source
        while True:
            if node == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                # Back to the start of the first edge that is full now.
                full = next(i for i, e in enumerate(path) if room[e] <= 1e-9)
                node = ends[path[full] ^ 1]
                del path[full:]
            while turn[node] < len(out[node]):
                e = out[node][turn[node]]
                if room[e] > 1e-9 and level[ends[e]] == level[node] + 1:
                    break
                turn[node] += 1
            if turn[node] < len(out[node]):
                path.append(e)
                node = ends[e]
            elif path:
                node = ends[path.pop() ^ 1]
                turn[node] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """Main text of an HTML page: its content blocks in order, joined by blanks."""
    blocks = blocks_of(page or "")
    edges = [(i, i + 1, tie(a, b)) for i, (a, b) in enumerate(zip(blocks, blocks[1:], strict=False))]
    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        parent = block.path[:-1]
        if last.get(parent, i - 1) != i - 1:
            edges.append((last[parent], i, tie(blocks[last[parent]], block)))
        last[parent] = i
    keep = minimum_cut(*zip(*map(costs, blocks), strict=True), edges) if blocks else []
    return " ".join(b.text for b, kept in zip(blocks, keep, strict=True) if kept)


def extract(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page. NULL, empty or textless pages give
    an empty text; repeated rows are passed on and other columns ignored."""
    chosen = pages.select("page_id", "url", F.col(html_col).cast("string").alias("html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column(2).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    ids, urls = (chosen.schema[c].dataType.simpleString() for c in ("page_id", "url"))
    return chosen.mapInArrow(run, f"page_id {ids}, url {urls}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
