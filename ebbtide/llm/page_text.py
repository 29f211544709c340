"""Main text of web pages, with a wrapper inferred for each host from all its pages."""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.storage import prepare_workers

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>"""
    r"""|<(script|style|template|noscript|textarea|svg|iframe|object|math)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>""", re.S | re.I)
_ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are part of a line of text, not a block of their own.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Opening one of these ends an open one of the second set.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPES = frozenset("ul ol dl table article section div main body aside nav header footer form blockquote".split())
#: Elements, and words in classes, ids and roles, that mark what surrounds an article.
_AROUND = frozenset("head title nav header footer aside form button select menu dialog".split())
_AROUND_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies consent "
    "disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice popup promo promoted related replies respond "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Elements that hold a page or its article, whatever their classes say.
_HOLDERS = frozenset("html body main article".split())


def _element(tag: str, attributes: str) -> tuple[str, bool]:
    """(tag with the element's names, whether it lies around the article)."""
    words = []
    for _, a, b, c in _ATTRIBUTE.findall(attributes):
        words += re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", a or b or c).lower())
    words = sorted({w for w in words if w})
    return ".".join([tag, *words]), tag in _AROUND or tag not in _HOLDERS and not _AROUND_WORDS.isdisjoint(words)


def _parsed(page: str) -> Iterator[tuple[str, str, bool]]:
    """("open" | "close" | "text", element or text, around) of a page whose end tags may be missing."""
    stack: list[tuple[str, str, bool]] = []
    at = 0
    for token in _TOKEN.finditer(page):
        if token.start() > at:
            yield "text", page[at:token.start()], False
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE or tag in _VOID:
            if tag in ("br", "hr"):
                yield "text", " ", False
            continue
        if token[2]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
        else:
            depth, ends = None, _ENDS.get(tag, ())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] in ends or stack[i][0] == "p":
                    depth = i
                    if stack[i][0] in ends:
                        break
                elif stack[i][0] in _SCOPES:
                    break
        if depth is not None:
            while len(stack) > depth:
                _, name, around = stack.pop()
                yield "close", name, around
        if not token[2]:
            name, around = _element(tag, token[4])
            stack.append((tag, name, around))
            yield "open", name, around
    if at < len(page):
        yield "text", page[at:], False
    while stack:
        _, name, around = stack.pop()
        yield "close", name, around


def _holding(events: list[tuple[str, str, bool]]) -> set[int]:
    """Places in ``events`` where elements open that look like surroundings but hold the article.

    They hold an article or main element with more text than all that lies outside surroundings, or, where nothing lies
    outside and there is no such element, the most text of all forms and named blocks.
    """
    stack: list[list] = []  # place, tag, around, text outside deeper surroundings
    outside = 0
    articles, blocks = [(0, [])], [(0, [])]
    for place, (kind, value, around) in enumerate(events):
        if kind == "open":
            stack.append([place, value.split(".")[0], around, 0])
        elif kind == "text":
            size = len(value.strip())
            for element in reversed(stack):
                element[3] += size
                if element[2]:
                    break
            else:
                outside += size
        else:
            _, tag, _, size = stack[-1]
            hiding = [e[0] for e in stack if e[2]]
            if hiding and tag in ("article", "main"):
                articles.append((size, hiding))
            elif around and (tag == "form" or tag not in _AROUND):
                blocks.append((size, hiding))
            stack.pop()
    size, hiding = max(articles)
    if size > outside:
        return set(hiding)
    return set(max(blocks)[1]) if not outside else set()


def _events(page: str) -> Iterator[tuple[str, str, bool]]:
    """The parsed page, where no element that holds the article counts as lying around it."""
    events = list(_parsed(page))
    holding = _holding(events)
    opened = []
    for place, (kind, value, around) in enumerate(events):
        if kind == "open":
            opened.append(around and place not in holding)
        yield kind, value, opened[-1] if kind == "open" else kind == "close" and opened.pop()


# An expression is a list of items [name, mark, inner expression]. The mark is "" for once, "?" for optional, "+" for
# repeated and "*" for both; a text slot has the name "#".

_MARKS = {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}


def _marked(a: str, b: str, optional: bool = False, repeated: bool = False) -> str:
    return _MARKS[optional or a in "?*" and a != "" or b in "?*" and b != "", repeated or a in "+*" and a != "" or b in "+*" and b != ""]


def _folded(items: list) -> list:
    """Turn neighbours of the same name into one repeated group."""
    out: list = []
    for item in items:
        if out and out[-1][0] == item[0]:
            same = item[0] == "#"
            out[-1] = [item[0], _marked(out[-1][1], item[1], repeated=not same), align(out[-1][2], item[2])]
        else:
            out.append(item)
    return out


def align(a: list, b: list) -> list:
    """The least expression without alternatives that covers both: what only one side has becomes optional."""
    if a == b:
        return a
    longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            longest[i][j] = longest[i + 1][j + 1] + 1 if a[i][0] == b[j][0] else max(longest[i + 1][j], longest[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i][0] == b[j][0]:
            out.append([a[i][0], _marked(a[i][1], b[j][1]), align(a[i][2], b[j][2])])
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and longest[i + 1][j] >= longest[i][j + 1]:
            out.append([a[i][0], _marked(a[i][1], "", optional=True), a[i][2]])
            i += 1
        else:
            out.append([b[j][0], _marked(b[j][1], "", optional=True), b[j][2]])
            j += 1
    return _folded(out)


def page_expression(page: str) -> list:
    """The expression of one page: its blocks and text slots, repeats folded. What lies around the article is left out."""
    levels: list[list] = [[]]
    hidden = 0
    for kind, value, around in _events(page):
        if kind == "open":
            hidden += around
            levels.append([])
        elif kind == "close":
            inner = _folded(levels.pop())
            if not hidden and inner:
                levels[-1].append([value, "", inner])
            hidden -= around
        elif not hidden and value.strip():
            levels[-1].append(["#", "", []])
    return _folded(levels[0])


def article_root(wrapper: list) -> str:
    """Name of the element that holds the article in a host's wrapper; empty if the whole page does."""
    found: dict[str, str] = {}

    def visit(items: list) -> None:
        for name, _, inner in items:
            parts = name.split(".")
            for sign in ("article", "main"):
                if parts[0] == sign or sign == "main" and "main" in parts[1:]:
                    found.setdefault(sign, name)
            visit(inner)

    visit(wrapper)
    return found.get("article", found.get("main", ""))


def main_text(page: str, root: str) -> str:
    """Text blocks inside ``root`` (the whole page if it isn't there), without what lies around the article."""
    inside, outside = [], []
    block: list[str] = []
    hidden = depth = 0

    def end_block() -> None:
        text = " ".join(html.unescape("".join(block)).split())
        block.clear()
        if text:
            outside.append(text)
            if depth:
                inside.append(text)

    for kind, value, around in _events(page):
        if kind == "text":
            if not hidden:
                block.append(value)
            continue
        end_block()
        step = 1 if kind == "open" else -1
        hidden += step * around
        depth += step * (value == root)
    end_block()
    return "\n".join(inside or outside)


def _expressions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, len(batch), 256):
            part = batch.slice(row, 256)
            pages = [json.dumps(page_expression(p or "")) for p in part.column(1).to_pylist()]
            yield pa.record_batch({"host": part.column(0), "expression": pa.array(pages, pa.string())})


def _aligned(table: pa.Table) -> pa.Table:
    wrapper = None
    for text in sorted(table.column("expression").to_pylist()):
        own = json.loads(text)
        wrapper = own if wrapper is None else align(wrapper, own)
    return pa.table({"host": pa.array([table.column("host")[0].as_py()], pa.string()), "expression": pa.array([json.dumps(wrapper)], pa.string())})


def host_wrappers(pages: DataFrame) -> DataFrame:
    """(host, expression): a union-free expression that covers the blocks of all pages of a host.

    Equal page expressions are joined first, then aligned in slices, so a host with very many pages is no single task.
    """
    prepare_workers(pages.sparkSession)
    slices = F.pmod(F.xxhash64("expression"), F.lit(64))
    own = pages.select("host", "html").mapInArrow(_expressions, "host string, expression string").distinct()
    parts = own.withColumn("slice", slices).groupBy("host", "slice").applyInArrow(_aligned, "host string, expression string")
    return parts.groupBy("host").applyInArrow(_aligned, "host string, expression string")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    The text is the article without menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
    reader comments: one line per block, white space as single spaces, character references decoded. A null page or one
    without text gives an empty string. Pages with a null or odd url share the wrapper of the empty host. Other columns
    are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    wrappers = host_wrappers(hosted)

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [article_root(json.loads(e)) for e in batch.column(1).to_pylist()]
            yield pa.record_batch({"host": batch.column(0), "root": pa.array(found, pa.string())})

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                found = [main_text(p or "", r or "") for p, r in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield pa.record_batch({"page_id": part.column(0), "url": part.column(1), "text": pa.array(found, pa.string())})

    return (hosted.join(wrappers.mapInArrow(roots, "host string, root string"), "host", "left").select("page_id", "url", "html", "root")
            .mapInArrow(texts, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"))
