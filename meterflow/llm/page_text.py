"""Main text of web pages by wrapper induction.

Pages of a host share a layout.  The tree of each page is aligned with that of the
host's first page by simple tree matching, so the same slot of the layout is
compared across all pages: a slot whose text never changes belongs to the
template, a varying one holds content.  If most of the varying text lies in one element
that is marked as an article, that element is the host's wrapper: all in it is kept, also
what its pages have in common, and nothing else.  Other hosts keep their varying slots.  Elements
that name their purpose (menus, footers, adverts, forms, comments) are left out wherever they stand.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm.components import join_small

#: Pages on which a slot must have the same text to be template.
TEMPLATE_PAGES = 3
#: Share of a host's varying text, in percent, that lies in an article element if that is the host's wrapper.
WRAPPER_PERCENT = 75
#: Open elements from which on deeper ones share a slot.
DEPTH = 100
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe|svg|template)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-z!?][^>]*(?:>|\Z)""", re.I | re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand on lines of their own.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements and names of classes, ids and roles that never hold the article.
LEFT_OUT = set("head nav footer aside form menu button select dialog object".split())
LEFT_OUT_NAMES = set("""ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo
    cookie cookies dialog disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice popup promo promotion
    related replies search share sharing sidebar signup skip social sponsor sponsored subscribe widget""".split())
#: Words that say nothing of an element's purpose, so that "site-footer" is a footer but "no-sidebar" isn't a sidebar.
PLAIN_NAMES = set("""area bar bottom box block body btn button container count form global header inner item items left links list main
    inline message page panel primary right secondary section site slot text thread title top unit widgets wrap wrapper""".split())
ARTICLE = {"article", "main"}


@lru_cache(65536)
def names_purpose(value: str) -> bool:
    """Whether one of the names in a class, id or role is that of an element to leave out."""
    for name in value.split():
        words = {word.lower() for word in _NAME.findall(name)}
        if words & LEFT_OUT_NAMES and words <= LEFT_OUT_NAMES | PLAIN_NAMES:
            return True
    return False


def page_blocks(html: str) -> tuple[list, list[tuple[str, int, int]]]:
    """The page's layout and its text blocks in page order: text, slot, and the slot of the outermost article around it (0: none).

    A layout is a tree of [label, children]; slots number its nodes as they first appear.
    Siblings with the same label are one node, so a list of any length is one slot.
    """
    layout: list = ["", [], 0]
    stack = [("", layout, 0, 0)]  # tag, node, left out (1 for a name, 2 for its kind, -1 for an article within a name), article's slot
    marks, within = set(), []  # kinds of article marks so far; for each block, whether it is of an article within a name
    nodes, blocks, words = 1, [], []
    at = 0

    def close_block() -> None:
        text = " ".join("".join(words).split())
        if text:
            blocks.append((text, stack[-1][1][2], stack[-1][3]))
            within.append(stack[-1][2] < 0)
        words.clear()

    def read(text: str) -> None:
        if text and stack[-1][2] <= 0:
            words.append(unescape(text) if "&" in text else text)

    for token in _TOKEN.finditer(html):
        read(html[at : token.start()])
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if tag in BLOCKS:
            close_block()
        elif tag == "br":
            read(" ")
        if token["end"]:
            if any(open_tag == tag for open_tag, *_ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if tag in VOID:
            continue
        if tag in BLOCKS or tag == "p":
            while len(stack) > 1 and (stack[-1][0] == "p" or stack[-1][0] not in BLOCKS | LEFT_OUT and tag in BLOCKS and any(t == "p" for t, *_ in stack)):
                stack.pop()
        if tag == "li" and stack[-1][0] == "li":
            stack.pop()
        _, parent, out, inside = stack[-1]
        names, label, named = set(), tag, False
        if token["rest"]:
            found = [(name.lower(), a or b or c) for name, a, b, c in _ATTRIBUTE.findall(token["rest"])]
            values = [value for name, value in found if name in ("class", "id", "role")]
            names = {n.lower() for value in values for n in _NAME.findall(value)}
            named = tag not in ("html", "body") and any(map(names_purpose, values))
            if any(name == "hidden" for name, _ in found):
                out = 2
            label = ".".join([tag, *sorted(names)])
        node = next((child for child in parent[1] if child[0] == label), None) if len(stack) < DEPTH else parent
        if node is None:
            node = [label, [], nodes]
            nodes += 1
            parent[1].append(node)
        inside = inside or (node[2] if tag in ARTICLE else 0)
        if tag in LEFT_OUT or tag == "header" and not inside:
            out = 2
        elif tag in ARTICLE and tag not in marks and out < 2:
            out = -1 if out or named else 0
            marks.add(tag)
        elif named:
            out = max(out, 1)
        stack.append((tag, node, out, inside))
    read(html[at:])
    close_block()
    # No name drops the article, which has most of the page's text; a teaser or comment has less.
    if 2 * sum(len(text) for (text, *_), named in zip(blocks, within) if named) <= sum(len(text) for text, *_ in blocks):
        blocks = [block for block, named in zip(blocks, within) if not named]
    return layout, blocks


def match_trees(a: list, b: list) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the size of the largest order-keeping match of two layouts, and its slot pairs."""
    if a[0] != b[0]:
        return 0, []
    rows, columns = a[1], b[1]
    best = [[(0, ())] * (len(columns) + 1) for _ in range(len(rows) + 1)]
    for i, x in enumerate(rows):
        for j, y in enumerate(columns):
            size, pairs = match_trees(x, y)
            before = best[i][j]
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], (before[0] + size, (before[1], pairs)), key=lambda m: m[0])
    found, (size, chain) = [(a[2], b[2])], best[-1][-1]
    while chain:
        chain, pairs = chain
        found += pairs
    return size + 1, found


@lru_cache(4096)
def _layout(text: str) -> list:
    return json.loads(text)


@lru_cache(65536)
def _slots(layout: str, first: str) -> dict[int, int]:
    """For each slot of a layout, the slot of the host's first page that it matches."""
    return dict(match_trees(_layout(layout), _layout(first))[1])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages``, which needs those ids and ``html``.

    Blocks are joined by line feeds.  The text is what isn't template, in and outside a
    marked article.  Where that can't be told, because the host has too few pages or the block
    stands in no slot of its layout, a page that marks its article keeps only what lies in it.  A null or empty page has an empty
    text; a page without host is read by itself.  Other columns are ignored, and
    rows may repeat.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"), F.coalesce(host, F.lit("")).alias("host"))

    def layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [json.dumps(page_blocks(html)[0]) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(shapes, pa.string())], names=["host", "layout"])

    def texts_by_slot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for host, html, first in zip(*(batch.column(k).to_pylist() for k in ("host", "html", "layout"))):
                layout, blocks = page_blocks(html)
                slots, texts = _slots(json.dumps(layout), first), {}
                for text, slot, article in blocks:
                    place = slots.get(slot), slots.get(article, 0)
                    texts[place] = texts.get(place, "") + "\n" + text
                found += [(host, slot, article, text) for (slot, article), text in texts.items() if slot is not None]
            if found:
                types = pa.string(), pa.int32(), pa.int32(), pa.string()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["host", "slot", "article", "text"])

    hosted = rows.where("host != ''")
    first = hosted.groupBy("host").agg(F.min("page_id").alias("page_id"))
    first = join_small(hosted, first, ["host", "page_id"], "left_semi").mapInArrow(layouts, "host string, layout string").dropDuplicates(["host"])
    slots = join_small(hosted, first, "host", values="length(layout) / 8").mapInArrow(texts_by_slot, "host string, slot int, article int, text string")
    hashed = slots.select("host", "slot", "article", F.xxhash64("text").alias("text"), F.length("text").cast("long").alias("size"))
    by_slot = hashed.groupBy("host", "slot", "article").agg(
        F.min("text").alias("low"), F.max("text").alias("high"), F.count("*").alias("n"), F.sum("size").alias("size")).withColumn("varies", F.expr("low != high"))
    by_article = by_slot.groupBy("host", "article").agg(
        F.max("varies").alias("varied"), F.max("n").alias("pages"), F.coalesce(F.sum(F.when(F.col("varies"), F.col("size"))), F.lit(0)).alias("size"),
        F.collect_set(F.when(~F.col("varies") & (F.col("n") >= TEMPLATE_PAGES), F.col("slot"))).alias("template"))
    largest = F.max(F.when(F.col("article") > 0, F.struct("size", "article")))
    wrapped = by_article.groupBy("host").agg(
        F.max("varied").alias("varied"), F.max("pages").alias("pages"), F.flatten(F.collect_list("template")).alias("template"),
        F.when(100 * largest.getField("size") >= WRAPPER_PERCENT * F.sum("size"), largest.getField("article")).alias("article"))
    wrappers = first.join(wrapped.where(f"varied and pages >= {TEMPLATE_PAGES}").select("host", "template", "article"), "host")

    def content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, first, template, wrapper in zip(*(batch.column(k).to_pylist() for k in ("html", "layout", "template", "article"))):
                layout, blocks = page_blocks(html)
                slots = _slots(json.dumps(layout), first) if template is not None else {}
                chosen = [block for block in blocks if wrapper is not None and slots.get(block[2]) == wrapper]
                if not chosen:  # the host has no wrapper, or this page isn't laid out like the others
                    marked = any(article for *_, article in blocks)
                    chosen = [(text, slot, article) for text, slot, article in blocks
                              if (slots[slot] not in template if slot in slots and wrapper is None else article or not marked)]
                blocks = chosen
                texts.append("\n".join(text for text, *_ in blocks))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    read = join_small(rows, wrappers, "host", "left", "length(layout) / 8 + size(template)")
    kinds = dict(pages.dtypes)
    return read.mapInArrow(content, f"page_id {kinds['page_id']}, url string, text string")


def article_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page of ``pages``."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
