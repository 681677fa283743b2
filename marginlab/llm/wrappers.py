"""Main text of web pages, found with wrappers inferred from pages of the same host.

A wrapper is a regular expression over tags without alternatives: text slots,
optional parts and repeated parts.  It grows by aligning one page after the
other; where pages differ, the difference becomes one of these three.  The
wrapper shows which part of a host's pages holds the article.
"""

from __future__ import annotations

import html
import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.llm.words import text_slices
from marginlab.sources.sinks import stage

#: Pages of a host that its wrapper is inferred from.
SAMPLE_PAGES = 8
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|textarea|iframe|object)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<([/!?]?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup "
              "time tt u var wbr".split())
#: Tags that a new tag of the same kind closes.
_SIBLINGS = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"},
             "dd": {"dt", "dd"}, "option": {"option"}}
_CONTAINERS = set("article main section div ul ol table tbody dl blockquote body nav aside footer header form".split())
#: Deeper tags are read as text of the tag at this depth.
_DEEPEST = 150
#: Tags and names of page parts that are not the article.
_ASIDE_TAGS = set("head nav header footer aside form menu dialog button select fieldset".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|header|masthead|comments?|"
    r"disqus|replies|cookies?\w*|consent|notice|notification|alert|popup|modal|overlay|share|sharing|social|related|recommended|"
    r"newsletter|subscribe|subscription|login|signup|search|widget|pagination|pager|toolbar|complementary|contentinfo)(?:$|[\s_-])", re.I)


class Node:
    """A tag with its parts: nodes and texts."""

    __slots__ = ("tag", "label", "parts")

    def __init__(self, tag: str, label: str):
        self.tag, self.label, self.parts = tag, label, []


def parse(page: str) -> Node:
    """Tree of a page's tags; scripts, styles, comments and declarations are left out, unclosed tags end with their parent."""
    root = Node("", "")
    stack, at = [root], 0
    for found in _TOKEN.finditer(page):
        if found.start() > at:
            stack[-1].parts.append(page[at: found.start()])
        at = found.end()
        mark, tag, rest = found[2], (found[3] or "").lower(), found[4] or ""
        if not tag or mark in ("!", "?"):
            continue
        if mark == "/":
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    if len(stack) > _DEEPEST and tag not in _INLINE:
                        stack[-1].parts.append(" ")
                    break
            continue
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in _SIBLINGS.get(tag, ()):
                del stack[depth:]
                break
            if stack[depth].tag in _CONTAINERS:
                break
        names = " ".join(sorted({word for x in _NAMES.findall(rest) for word in "".join(x).lower().split()}))
        node = Node(tag, f"{tag}.{re.sub(r'[0-9/]+', '', names)}" if names else tag)
        if len(stack) <= _DEEPEST:
            stack[-1].parts.append(node)
        else:
            # Parts that would be left out collect their text for themselves; a space stands for the end of a block.
            stack[-1].parts.append("" if tag in _INLINE else " ")
            if not _aside(node.label, True):
                node.parts = stack[-1].parts
        if tag not in _EMPTY and not rest.endswith("/"):
            stack.append(node)
    stack[-1].parts.append(page[at:])
    return root


class Part:
    """A part of a wrapper, seen on ``pages``; a text slot has label ``#`` and ``fixed``, a hash, while these agree on its text."""

    __slots__ = ("label", "optional", "repeated", "parts", "fixed", "size", "pages")

    def __init__(self, label: str):
        self.label, self.optional, self.repeated, self.parts, self.fixed, self.size, self.pages = label, False, False, [], None, 0, 1


def wrapper_of(node: Node) -> Part:
    """The wrapper of a single page: neighbouring parts of one kind become a repeated part."""
    out = Part(node.label)
    for part in node.parts:
        if isinstance(part, str):
            if not (text := " ".join(part.split())):
                continue
            new = Part("#")
            new.fixed, new.size = hash(text), len(text)
        else:
            new = wrapper_of(part)
        if out.parts and out.parts[-1].label == new.label:
            new = align(out.parts.pop(), new, True)
            new.repeated = True
        out.parts.append(new)
    return out


def align(a: Part, b: Part, neighbours: bool = False) -> Part:
    """One wrapper for all that either wrapper matches: parts only one of them has are optional.

    ``neighbours`` stand on the same pages, so their texts are fixed together instead of compared.
    """
    out = Part(a.label)
    out.optional, out.repeated, out.size = a.optional or b.optional, a.repeated or b.repeated, a.size + b.size
    if neighbours:
        out.fixed = None if a.fixed is None or b.fixed is None else hash((a.fixed, b.fixed))
        out.pages = max(a.pages, b.pages)
    else:
        out.fixed, out.pages = a.fixed if a.fixed == b.fixed else None, a.pages + b.pages
    x, y = a.parts, b.parts
    longest = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i in range(len(x) - 1, -1, -1):
        for j in range(len(y) - 1, -1, -1):
            longest[i][j] = longest[i + 1][j + 1] + 1 if x[i].label == y[j].label else max(longest[i + 1][j], longest[i][j + 1])
    i = j = 0
    while i < len(x) or j < len(y):
        if i < len(x) and j < len(y) and x[i].label == y[j].label:
            new, i, j = align(x[i], y[j], neighbours), i + 1, j + 1
        else:
            if j == len(y) or i < len(x) and longest[i + 1][j] >= longest[i][j + 1]:
                new, i = x[i], i + 1
            else:
                new, j = y[j], j + 1
            new.optional = True
        if out.parts and out.parts[-1].label == new.label:
            new = align(out.parts.pop(), new, True)
            new.repeated = True
        out.parts.append(new)
    return out


def _aside(label: str, inside: bool) -> bool:
    """Whether a part is left out for its tag or name; inside an article, names tell of containers only, not of headings or paragraphs."""
    tag, _, names = label.partition(".")
    named = bool(names and _ASIDE_NAMES.search(names)) and not (inside and tag not in _CONTAINERS)
    return tag in _ASIDE_TAGS and not (inside and tag == "header") or named


def _varying(part: Part) -> int:
    """Characters in text slots, without those that several pages have alike."""
    own = part.size if part.label == "#" and (part.fixed is None or part.pages < 2) else 0
    return own + sum(_varying(x) for x in part.parts if not _aside(x.label, False))


def article_paths(wrapper: Part) -> list[str]:
    """Paths of the parts that hold the article: article or main tags, else the innermost part with all varying text."""
    found, queue = {"article": [], "main": []}, [(wrapper, "")]
    while queue:
        part, path = queue.pop()
        tag = part.label.partition(".")[0]
        if tag in found:
            found[tag].append(path)
        if tag != "article":
            queue += [(x, f"{path}/{x.label}") for x in part.parts if x.label != "#" and not _aside(x.label, False)]
    if paths := found["article"] or found["main"]:
        return paths
    part, path = wrapper, ""
    while True:
        whole = _varying(part)
        inner = [x for x in part.parts if x.label.partition(".")[0] in _CONTAINERS | {"html"} and not _aside(x.label, False)
                 and _varying(x) == whole]
        if not inner or not whole:
            return [path]
        part, path = inner[0], f"{path}/{inner[0].label}"


class Place(NamedTuple):
    """Paths of the parts that hold the article, and of all parts known to lie outside; None if article or main tags tell."""

    article: list[str]
    outside: list[str] | None


def infer(pages: list[str]) -> Place:
    """Where the article lies on these pages of one host."""
    wrapper = None
    for page in pages:
        own = wrapper_of(parse(page))
        wrapper = own if wrapper is None else align(wrapper, own)
    if wrapper is None:
        return Place([], [])
    article = article_paths(wrapper)
    if article[0].rpartition("/")[2].partition(".")[0] in ("article", "main"):
        return Place(article, None)
    return Place(article, sorted(_paths(wrapper, set(article)) - set(article)))


def _paths(top: Part | Node, ends: set[str]) -> set[str]:
    """Paths of all parts that are no asides; nothing below ``ends``."""
    found, queue = set(), [(top, "")]
    while queue:
        part, path = queue.pop()
        found.add(path)
        if path not in ends:
            queue += [(x, f"{path}/{x.label}") for x in part.parts if not isinstance(x, str) and x.label != "#" and not _aside(x.label, False)]
    return found


def main_text(page: str, place: Place) -> str:
    """Text of the article's parts, block after block, and of parts that the wrapper does not know.

    A page without any of the article's parts is its own example.
    """
    blocks: list[list[str]] = [[]]
    tree, wanted = parse(page), set(place.article)
    if _paths(tree, wanted).isdisjoint(wanted):
        wanted, outside = set(article_paths(wrapper_of(tree))), None
    else:
        outside = None if place.outside is None else set(place.outside)

    def walk(node: Node, path: str, inside: bool) -> None:
        inside = inside or path in wanted
        if not inside and node.tag not in _INLINE:
            inside = node.tag == "article" if outside is None else path not in outside
        for part in node.parts:
            if isinstance(part, str):
                if inside:
                    blocks[-1].append(html.unescape(part))
            elif not _aside(part.label, inside):
                if part.tag not in _INLINE:
                    blocks.append([])
                walk(part, f"{path}/{part.label}", inside)
                if part.tag not in _INLINE:
                    blocks.append([])

    walk(tree, "", False)
    return " ".join(text for block in blocks if (text := " ".join("".join(block).split())))


def extract(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: (``id_col``, ``url_col``, text, n_chars), one row per input row.

    Null and empty pages have an empty text.  Pages without a host share one
    wrapper.  A wrapper comes from at most SAMPLE_PAGES pages of its host, picked
    by a hash of id and page; every page is read with the wrapper of its host,
    and parts that none of those pages has count as parts of the article.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col).cast("string"), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host.alias("host"),
                        F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("page"))
    sizes = stage(spark, rows.groupBy("host").agg(F.count(F.lit(1)).alias("n")), "hosts").withColumnRenamed("host", "known")
    luck = F.pmod(F.xxhash64("id", "page"), F.lit(1 << 30)) / (1 << 30)
    picked = rows.join(sizes, F.col("host") == F.col("known")).where(luck < 2 * SAMPLE_PAGES / F.col("n"))
    picked = picked.select("host", luck.alias("luck"), "page")

    def learn(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((row["luck"], row["page"]) for batch in batches for row in batch.to_pylist())
        place = infer([page for _, page in found[:SAMPLE_PAGES]])
        yield pa.record_batch([pa.array([key[0].as_py()]), pa.array([json.dumps(place)])], names=["known", "paths"])

    wrappers = stage(spark, picked.groupBy("host").applyInArrow(learn, "known string, paths string"), "wrappers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "page"):
            texts = [main_text(page, Place(*json.loads(paths or "[[], []]"))) for page, paths in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array([len(x) for x in texts], pa.int64())], names=["id", "url", "text", "n_chars"])

    joined = rows.join(wrappers, F.col("host") == F.col("known"), "left").select("id", "url", "page", "paths")
    schema = joined.select("id", "url", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return joined.mapInArrow(read, schema).toDF(id_col, url_col, "text", "n_chars")


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract(spark, spark.read.parquet(os.path.join(source, "pages.parquet")))
