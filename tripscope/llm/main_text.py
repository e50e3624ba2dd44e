"""The main text of web pages, by a minimum cut.

A page is read as a row of text blocks.  A small classifier on tags, class
names, link share and length says what it costs to call a block content or
boilerplate; these costs are the capacities to the two terminals.  Edges between
neighbouring blocks and between blocks of one parent element make it costly to
label them differently.  The cheapest labelling is a minimum cut.
"""

from __future__ import annotations

import html as references
import re
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripscope.llm import text as T

_OPEN = re.compile(r"<(?:(!--)|(/?)([a-z][^\s/>]*)|[!?/])", re.I)
_MARK = re.compile(r"""[>"']""")
#: Elements whose insides are not text of the page.
SKIPPED = {tag: re.compile(rf"</{tag}\s*>", re.I)
           for tag in "script style noscript template title textarea select iframe svg object".split()}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
BLOCKS = frozenset("""address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split())
BOILERPLATE_TAGS = frozenset("nav footer aside form button menu dialog fieldset".split())
#: An article in one of these is not the page's article.
ASIDE_TAGS = BOILERPLATE_TAGS - {"form", "fieldset"}
BOILERPLATE_NAMES = frozenset("""ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    consent contentinfo cookie cookies copyright disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar
    navigation newsletter notice notices notification pager pagination popup promo promotion recommended related replies reply
    respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget widgets""".split())
#: Their class names tell of the page's layout, not of what they hold.
OUTER_TAGS = frozenset("html body main article".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
NEIGHBOURS, SIBLINGS = 0.5, 0.5


class Block:
    """A run of text without a block element inside: its text, how much of it is links, its parent, and its evidence."""

    __slots__ = ("text", "linked", "parent", "evidence", "inside")

    def __init__(self, text: str, linked: int, parent: int, evidence: float, inside: bool):
        self.text, self.linked, self.parent, self.evidence, self.inside = text, linked, parent, evidence, inside


def tag_ends(html: str) -> tuple[list[int], list[int]]:
    """Places of all quotes and >, and for each where a tag ends whose attributes go on there (0: it never does)."""
    places = [m.start() for m in _MARK.finditer(html)]
    ends, later = [0] * (len(places) + 1), {}
    for k in range(len(places) - 1, -1, -1):
        sign = html[places[k]]
        if sign == ">":
            ends[k] = places[k] + 1
        else:
            ends[k] = ends[later[sign] + 1] if sign in later else 0
            later[sign] = k
    return places, ends


def tags(html: str) -> Iterator[tuple[int, int, str, bool, str]]:
    """Start, end, name, whether it closes, and attributes of each tag; comments and skipped elements have no name.

    A > in quotes doesn't end a tag, unless nothing else does.  A tag that never
    ends is text.  The time is in proportion to the page's length.
    """
    places, ends = tag_ends(html)
    last = html.rfind(">")
    found = _OPEN.search(html)
    while found:
        start, at, name = found.start(), found.end(), (found[3] or "").lower()
        if found[1]:
            end = html.find("-->", at) + 3
            end, name = end if end > 2 else len(html), ""
        else:
            end = ends[bisect_left(places, at)] if name else 0
            if not end and at <= last:
                end = html.find(">", at) + 1
            if name in SKIPPED and not found[2] and not (name == "svg" and html[end - 2:end] == "/>"):
                close = SKIPPED[name].search(html, at)
                end = close.end() if close else len(html)
            if name in SKIPPED:
                name = ""
        if end:
            yield start, end, name, bool(found[2]), html[at:end]
        found = _OPEN.search(html, end or at)


def blocks(html: str) -> list[Block]:
    """The page's text blocks, in order, with character references decoded and white space made one space."""
    out, parts, linked, in_link, at = [], [], 0, False, 0
    stack: list[tuple[str, int, bool, int]] = [("", 0, False, 0)]  # tag, number, in an article, whose text it is
    elements: list[tuple[int, bool, bool]] = [(0, False, False)]  # parent, whether its names or tag say boilerplate, or content
    sizes: dict[int, int] = defaultdict(int)  # text of each article, without boilerplate inside
    doubtful = set()  # articles with names of boilerplate

    def flush() -> None:
        nonlocal linked
        text = " ".join(references.unescape("".join(parts)).split()) if parts else ""
        if text:
            _, parent, inside, article = stack[-1]
            out.append(Block(text, linked, parent, 0.0, inside))
            sizes[article] += len(text)
        parts.clear()
        linked = 0

    for start, end, tag, closes, attributes in tags(html):
        if start > at:
            piece = html[at:start]
            parts.append(piece)
            linked += in_link * len(piece)
        at = end
        if tag == "a":
            in_link = not closes
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            flush()
            if closes:
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] == tag:
                        del stack[k:]
                        break
            else:
                if stack[-1][0] == "p" or stack[-1][0] == tag == "li":
                    stack.pop()
                _, parent, inside, article = stack[-1]
                words = {w.lower() for m in _NAMES.findall(attributes) for w in _WORD.findall(m)}
                nested = tag == "article" and any(x[0] == tag for x in stack)  # a comment, mostly
                named = bool(words & BOILERPLATE_NAMES) or (not inside and "header" in words)
                boilerplate = tag in BOILERPLATE_TAGS or (not inside and tag == "header") or (
                    named and (nested or tag not in OUTER_TAGS))
                elements.append((parent, boilerplate, tag in ("article", "main") or bool(words & CONTENT_NAMES)))
                if tag in ("article", "main") and not nested and not any(x[0] in ASIDE_TAGS for x in stack):
                    article = len(elements) - 1
                    if named:
                        doubtful.add(article)
                elif boilerplate:
                    article = 0
                inside = inside or tag in ("article", "main") or "main" in words
                if tag != "hr":
                    stack.append((tag, len(elements) - 1, inside, article))
    parts.append(html[at:])
    flush()

    # what holds the article is not boilerplate, whatever its names or tag
    sizes.pop(0, None)
    holder, holders = max(sizes, key=lambda k: (k not in doubtful, sizes[k]), default=0), set()
    while holder:
        holders.add(holder)
        holder = elements[holder][0]
    evidence = [0.0]
    for k, (parent, boilerplate, content) in enumerate(elements[1:], 1):
        evidence.append(evidence[parent] + (9 if boilerplate and k not in holders else -content))
    for block in out:
        block.evidence = evidence[block.parent]
    return out


def minimum_cut(costs: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes are content.  A cost above 0 is that of content, below 0 that of boilerplate; an edge costs its weight when cut.

    A node whose own cost outweighs all its edges is settled at once, and what
    its edges would cost moves to its neighbours; a flow settles what is left.
    """
    own, near = list(costs), [defaultdict(float) for _ in costs]
    for a, b, weight in edges:
        near[a][b] += weight
        near[b][a] += weight
    label: list[bool | None] = [None] * len(own)
    todo = deque(range(len(own)))
    while todo:
        k = todo.popleft()
        if label[k] is None and abs(own[k]) >= sum(near[k].values()):
            label[k] = own[k] <= 0
            for other, weight in near[k].items():
                own[other] += -weight if label[k] else weight
                del near[other][k]
                todo.append(other)
            near[k].clear()
    rest = [k for k, x in enumerate(label) if x is None]
    if rest:
        source, sink = -1, -2  # what the source still reaches is content
        room: dict[int, dict[int, float]] = {k: dict(near[k]) for k in rest} | {source: {}, sink: {}}
        for k in rest:
            room[source][k], room[k][source] = max(-own[k], 0.0), 0.0
            room[k][sink], room[sink][k] = max(own[k], 0.0), 0.0
        while True:
            came, queue = {source: source}, deque([source])
            while queue and sink not in came:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-12 and b not in came:
                        came[b] = a
                        queue.append(b)
            if sink not in came:
                break
            path, b = [], sink
            while b != source:
                path.append((came[b], b))
                b = came[b]
            least = min(room[a][b] for a, b in path)
            for a, b in path:
                room[a][b] -= least
                room[b][a] += least
        for k in rest:
            label[k] = k in came
    return [bool(x) for x in label]


def main_text(html: str | None) -> str:
    """The article's blocks, one to a line; empty if there is none."""
    found = blocks(html or "")
    article = any(b.inside for b in found)
    costs, edges, last = [], [], {}
    for k, b in enumerate(found):
        words = b.text.count(" ") + 1
        cost = b.evidence + 5 * b.linked / len(b.text) - min(words, 20) / 10 + (0 if b.inside else 4 if article else 0.5)
        costs.append(cost - 3 * b.inside)
        if k:
            edges.append((k - 1, k, NEIGHBOURS))
        if b.parent in last:
            edges.append((last[b.parent], k, SIBLINGS))
        last[b.parent] = k
    return "\n".join(b.text for b, content in zip(found, minimum_cut(costs, edges)) if content)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in T.slices(whole, "html"):
            texts = [main_text(h) for h in batch.column("html").to_pylist()]
            rest = batch.drop_columns(["html"])
            yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             [*rest.schema.names, "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replaces ``html`` by ``text`` (empty if there is none, or for null) and ``n_chars``; other columns stay."""
    T.ship(__name__)
    pages = pages.drop("text", "n_chars")
    return pages.select(*[c for c in pages.columns if c != "html"], "html").mapInArrow(
        _extract, T.extended(pages.drop("html").schema, "text string, n_chars long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html"))
