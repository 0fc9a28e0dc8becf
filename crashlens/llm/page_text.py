"""Main text of web pages, by wrappers inferred from each host's pages.

A wrapper is a regular expression over tags without alternatives: every element holds an
ordered list of parts that are plain, optional or repeated, and text slots.  It is inferred by
aligning pages one after another: repeated siblings fold into one part, and a part that only
some pages have becomes optional.  Elements of one tag whose names differ from page to page
share one part with a slot for the name.

Each page is then matched with its host's wrapper: the parts that it has, weighed by the text
they usually hold, lead to its own main text.  So each layout of a host has its own way there.
Tasks fold their own pages first, so a host's pages never
meet in one task; only the few distinct wrappers do.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.common import map_batches, stage

#: A tag never holds a further < outside quotes, so one that isn't closed is given up at the next.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|</?([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>", re.DOTALL)
#: Elements nested deeper than this are taken for siblings, as browsers do at a depth of their own.
_DEEPEST = 200
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements that run on within a line; all others part blocks of text.
_INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_PARAGRAPH = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
#: Elements and names of parts that surround an article.
_FURNITURE = set("nav header footer aside form menu dialog button select input svg canvas object audio video head".split()) | _RAW
_FURNITURE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent notice notices alert newsletter subscribe subscription "
    "comment comments reply replies respond disqus sidebar widget menu nav navbar navigation breadcrumb breadcrumbs footer header masthead social share sharing related recommended popup modal overlay pagination complementary contentinfo search".split()
)
_MAIN = {"article", "main"}
_SLOT = "*"

#: [part name, characters of text, in all pages, repeated, parts, pages that have it]
Part = list


def _parse(page: str) -> Iterator[tuple[str, str]]:
    """("open", name), ("close", tag) and ("text", text) in page order; a name is the tag and its first class, id or role."""
    at = 0
    while m := _TOKEN.search(page, at):
        if m.start() > at:
            yield "text", page[at : m.start()]
        at = m.end()
        if not m[1]:
            continue
        tag = m[1].lower()
        if m[0][1] == "/":
            yield "close", tag
            continue
        names = " ".join(next(x for x in n.groups()[1:] if x is not None) for n in _NAMES.finditer(m[2])).lower()
        if tag in {"html", "body"} or (tag in _MAIN and not _furniture(f"{tag} {names}")):
            names = ""  # the tag says enough, and the names are often those of one page
        yield "open", f"{tag} {names}".strip()
        if tag in _RAW:
            end = re.compile(f"</{tag}", re.IGNORECASE).search(page, at)
            at = end.start() if end else len(page)
        elif m[2].endswith("/") and tag not in _VOID and tag not in _INLINE:
            yield "close", tag
    if at < len(page):
        yield "text", page[at:]


def _walk(page: str) -> Iterator[tuple[list[str], str | None]]:
    """The names of the open elements at each text (or, with None, at each new element)."""
    path: list[str] = []
    for what, value in _parse(page):
        if what == "text":
            yield path, value
            continue
        tag = value.split(" ", 1)[0]
        if what == "open":
            closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _ENDS_PARAGRAPH else set())
            for k in range(len(path) - 1, -1, -1):
                own = path[k].split(" ", 1)[0]
                if own in closes:
                    del path[k:]
                    break
                if own not in _INLINE:
                    break
            del path[_DEEPEST - 1 :]
            path.append(value)
            yield path, None
            if tag in _VOID:
                path.pop()
        else:
            for k in range(len(path) - 1, -1, -1):
                if path[k].split(" ", 1)[0] == tag:
                    del path[k:]
                    break


def infer_page(page: str) -> Part:
    """The wrapper of one page."""
    root: Part = ["", 0, True, False, [], 1]
    nodes: list[Part] = [root]
    for path, text in _walk(page):
        if text is None:
            del nodes[len(path) :]
            nodes.append([path[-1], 0, True, False, [], 1])
            nodes[-2][4].append(nodes[-1])
        else:
            del nodes[len(path) + 1 :]
            nodes[-1][1] += len(text.strip())
    return _fold(root)


def _fold(part: Part) -> Part:
    """Repeated parts become one, wherever they stand among their siblings."""
    own: dict[str, Part] = {}
    for child in map(_fold, part[4]):
        own[child[0]] = align(own[child[0]], child, repeated=True, one_page=True) if child[0] in own else child
    return [*part[:4], list(own.values()), 1]


def _slot(name: str) -> str:
    """The name of the part for elements like this one whose own names differ."""
    tag, _, names = name.partition(" ")
    return " ".join([tag, _SLOT, *sorted(_FURNITURE_NAMES.intersection(re.split(r"[^a-z0-9]+", names)))[:1]])


def align(a: Part, b: Part, repeated: bool = False, one_page: bool = False) -> Part:
    """The wrapper that covers both: a part that only one of them has becomes optional.

    Between pages, named parts that have no equal on either side share a slot.
    """
    ours, theirs = ({c[0]: c for c in x[4]} for x in (a, b))
    parts = [align(c, theirs[c[0]], one_page=one_page) for c in a[4] if c[0] in theirs]
    alone = [[c for c in x[4] if c[0] not in other] for x, other in ((a, theirs), (b, ours))]
    slots = set() if one_page else set.intersection(*({_slot(c[0]) for c in x if " " in c[0]} for x in alone))
    shared = {c[0]: c for c in parts}
    for child in [*alone[0], *alone[1]]:
        name = _slot(child[0]) if " " in child[0] else child[0]
        if name in slots or (name in shared and not one_page):
            child = [name, *child[1:]]
            shared[name] = align(shared[name], child) if name in shared else child
        else:
            shared[child[0]] = [*child[:2], False, *child[3:]]
    return [a[0], a[1] + b[1], a[2] and b[2], repeated or a[3] or b[3], list(shared.values()), 1 if one_page else a[5] + b[5]]


def expression(part: Part) -> str:
    """The wrapper as a regular expression over tags, with # for text."""
    inner = "#" * bool(part[1]) + "".join(map(expression, part[4]))
    one = f"<{part[0]}>{inner}</>" if part[0] else inner
    return f"({one}){'*' if part[3] and not part[2] else '+' if part[3] else '?'}" if part[3] or not part[2] else one


def _furniture(name: str) -> bool:
    tag, _, names = name.partition(" ")
    return tag in _FURNITURE or any(n in _FURNITURE_NAMES for n in re.split(r"[^a-z0-9]+", names))


def main_part(wrapper: Part) -> list[str]:
    """The names that lead to the main text: an article element, or the smallest part with most of the text."""

    def volume(part: Part) -> int:
        return 0 if _furniture(part[0]) else part[1] + sum(map(volume, part[4]))

    def articles(part: Part, path: list[str]) -> Iterator[tuple[int, list[str]]]:
        for child in part[4]:
            if not _furniture(child[0]):
                if child[0].split(" ", 1)[0] in _MAIN or child[0].endswith(" main"):
                    yield volume(child), [*path, child[0]]
                yield from articles(child, [*path, child[0]])

    if found := [x for x in articles(wrapper, []) if x[0]]:
        most = max(v for v, _ in found)
        return max((x for x in found if x[0] >= 0.8 * most), key=lambda x: len(x[1]))[1]
    path, part = [], wrapper
    while part[4]:
        child = max(part[4], key=volume)
        if volume(child) < 0.8 * volume(part) or child[0].split(" ", 1)[0] in _INLINE | {"p", "li"}:
            break
        path.append(child[0])
        part = child
    return path


def usual(part: Part) -> list:
    """[name, characters of text in a page that has the part, parts], without furniture."""
    return [part[0], part[1] / part[5], [usual(c) for c in part[4] if not _furniture(c[0])]]


def weigh(own: Part, known: list) -> Part:
    """A page's parts with the text that they usually hold; those that are not told apart by name keep their own."""
    parts, by_name = [], {k[0]: k for k in known[2]}
    unnamed = Counter(_slot(c[0]) for c in own[4] if c[0] not in by_name)
    for child in own[4]:
        other = by_name.get(child[0]) or (by_name.get(_slot(child[0])) if unnamed[_slot(child[0])] == 1 else None)
        parts.append(weigh(child, other) if other else child)
    return [own[0], known[1] if own[1] else 0, *own[2:4], parts, own[5]]


def extract(page: str, main: list[str]) -> str:
    """The text under ``main`` without furniture; blocks are joined by one space."""
    blocks, block = [], []
    within = lambda path: path[: len(main)] == main and not any(map(_furniture, path[len(main) :]))
    block_of = None
    for path, text in _walk(page):
        outer = [n for n in path if n.split(" ", 1)[0] not in _INLINE]
        if (text is None and path[-1].split(" ", 1)[0] not in _INLINE) or outer != block_of:
            blocks.append("".join(block))
            block, block_of = [], outer
        if text is not None and within(path):
            block.append(html.unescape(text))
    blocks.append("".join(block))
    return " ".join(t for b in blocks if (t := " ".join(b.split())))


def _host(url: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The wrapper of each host, learned from all its pages: ``host``, ``usual`` (as JSON) and ``expression``."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[str, Part] = {}
        for batch in batches:
            for host, page in zip(batch["host"].to_pylist(), batch["page"].to_pylist(), strict=True):
                new = infer_page(page or "")
                own[host] = align(own[host], new) if host in own else new
        yield pa.RecordBatch.from_pydict({"host": list(own), "wrapper": [json.dumps(w) for w in own.values()]})

    def finish(group: pa.Table) -> pa.Table:
        whole = None
        for wrapper in map(json.loads, group["wrapper"].to_pylist()):
            whole = align(whole, wrapper) if whole else wrapper
        return pa.table({"host": group["host"][:1], "usual": [json.dumps(usual(whole))], "expression": [expression(whole)]})

    sources = pages.select(_host(url_col).alias("host"), F.col(html_col).alias("page")).where("host != ''")
    partial = map_batches(sources, fold, "host string, wrapper string")
    return partial.groupBy("host").applyInArrow(finish, "host string, usual string, expression string")


def page_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every row of ``pages``: the id, the URL and ``text``.

    NULL or empty pages give an empty text; a page without a readable host has a wrapper of its own.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        load = lru_cache(maxsize=256)(json.loads)

        def text(page: str, known: str | None) -> str:
            own = infer_page(page)
            return extract(page, main_part(weigh(own, load(known)) if known else own))

        for batch in batches:
            texts = [text(p or "", k) for p, k in zip(batch["page"].to_pylist(), batch["usual"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string())], ["id", "url", "text"])

    known = stage(wrappers(pages, url_col, html_col).select("host", "usual"), "page-wrappers")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("page"), _host(url_col).alias("host"))
    kind = rows.schema["id"].dataType.simpleString()
    found = map_batches(rows.join(known, "host", "left").select("id", "url", "page", "usual"), read, f"id {kind}, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
