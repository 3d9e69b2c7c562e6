"""Main text of web pages, with a wrapper learned for each host.

Pages of a host with the same layout are aligned with one of them by simple tree
matching.  Text that stands in the same place on nearly all of them, or under the same
tags on nearly all of the host, is template and goes; text in places that vary is
content.  A constant heading over varying text, such as "Abstract", is part of the
article and stays.  Menus, adverts and other parts that pages mark as such go by their
tags and class names, as they may vary too, but never the part that holds the article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabweather.llm.tables import corpus_table, stored

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small "
             "span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = set("script style noscript template head nav footer aside button label select textarea iframe "
               "svg object dialog menu".split())
# Class names and ids that say what an element is.  Others only mention a part that the page
# has, such as "content-with-sidebar", or belong to the text, such as "related-work".
MARKED = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|post|entry|article|side|inline|js|user|"
    r"single|div|the|google|widget|block|mobile|sticky|email|cookie|legal)[-_]+)*"
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|nav|navbar|navigation|menu|breadcrumbs?|"
    r"sidebar|footer|header|comments?|replies|disqus\w*|share|sharing|social|related|newsletter|subscribe|login|popup|modal)"
    r"(?:[-_]+(?:ads?|bar|banner|body|box|area|section|container|wrapper|wrap|block|list|widget|content|entry|text|inner|"
    r"outer|form|links?|buttons?|icons?|posts?|articles?|stories|news|items?|thread|slot|unit|top|bottom|left|right|menu|"
    r"notice|consent|message|signup|media|reply|nav|\d+))*", re.I)
COMMENT = re.compile(r"comment|replies|disqus", re.I)
HEADINGS = set("h1 h2 h3 h4 h5 h6 dt th caption summary".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
MAX_DEPTH = 200            # elements nested deeper are not aligned; their blocks have the place of the last that is
TEMPLATE_SHARE = 0.9       # of the different pages of a host or layout, for text to be template
LENGTH_PER_PAGE = 100
WHOLE_HOST = 0             # stands for all layouts


class Node:
    __slots__ = ("tag", "children", "above", "out", "marked", "region", "size", "article", "number", "path", "aligned")

    def __init__(self, tag: str, above: Node | None, out: bool = False, marked: str = "", region: bool = False):
        self.tag, self.children, self.above, self.out, self.region, self.number = tag, [], above, out, region, -1
        self.marked = marked             # why it may be left out: its tag or class names
        self.size = 0                    # characters of text inside
        self.article = False             # whether an article, main part or page title is inside
        # Checksum of the tags from the root to here.
        self.path = crc32(tag.encode("utf-8", "replace"), above.path) if above else 0
        self.aligned = self              # the nearest node that takes part in alignment


class Page(HTMLParser):
    """The element tree of a page and its text blocks, each with its element."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = Node("#page", None)
        self.stack, self.nodes, self.blocks, self.text = [self.root], [], [], []
        self.open: Counter[str] = Counter()   # elements on the stack by tag
        self.feed(html)
        self.close()
        self.end_block()
        self.leave_out()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        self.text = []
        node = self.stack[-1]
        if text and not node.out:
            node.size += len(text)
            self.blocks.append((node, text))

    def leave_out(self) -> None:
        """Leaves out the marked elements, now that it is known what they hold.

        A form or wrapper around the article, or around most of the text, stays.  Reader
        comments go however long they are.
        """
        for node in reversed(self.nodes):
            if not COMMENT.search(node.marked):
                node.above.size += node.size
                node.above.article |= node.article
        for node in self.nodes:
            keeps = node.article or 2 * node.size > self.root.size
            node.out |= node.above.out or bool(node.marked and (COMMENT.search(node.marked) or not keeps))
        self.blocks = [b for b in self.blocks if not b[0].out]

    def leave(self, k: int) -> None:
        """Closes the k-th open element and all inside it."""
        for node in self.stack[k:]:
            self.open[node.tag] -= 1
        del self.stack[k:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
            closed = {"p"} | CLOSES.get(tag, set())
            for k in range(len(self.stack) - 1, 0, -1):
                open_tag = self.stack[k].tag
                if open_tag in closed:
                    self.leave(k)
                elif open_tag not in INLINE:
                    break
        if tag in INLINE or tag in VOID:
            return
        above = self.stack[-1]
        marked = "form" if tag == "form" else ""
        if tag not in ("html", "body", "main"):
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).split()
            marked = next((n for n in names if MARKED.fullmatch(n)), marked)
            # An article is left out only as a comment, and its own header holds its title.
            if (tag == "article" or above.region and "header" in marked.lower()) and not COMMENT.search(marked):
                marked = ""
        node = Node(tag, above, above.out or tag in LEFT_OUT or (tag == "header" and not above.region), marked,
                    above.region or tag in ("article", "main"))
        node.article = tag in ("article", "main", "h1") and not node.out
        if len(self.stack) > MAX_DEPTH:
            node.aligned = above.aligned
        else:
            above.children.append(node)
        self.nodes.append(node)
        self.stack.append(node)
        self.open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            return
        self.end_block()
        if not self.open[tag]:
            return
        for k in range(len(self.stack) - 1, 0, -1):
            if self.stack[k].tag == tag:
                self.leave(k)
                break

    def handle_data(self, data: str) -> None:
        if not self.stack[-1].out:
            self.text.append(data)

    def content(self) -> list[tuple[Node, str]]:
        """Blocks inside articles or the main part, or all if there is no such part."""
        inside = [b for b in self.blocks if b[0].region]
        return inside or self.blocks


def numbered(root: Node) -> Node:
    todo, n = [root], 0
    while todo:
        node = todo.pop()
        node.number, n = n, n + 1
        todo.extend(reversed(node.children))
    return root


def align(page: Node, other: Node) -> int:
    """Simple tree matching: gives the page's nodes the numbers of their partners.

    Returns the number of matched nodes.  Children are matched in order, so that the
    total is largest.
    """
    sizes: dict[tuple[int, int], int] = {}

    def tables(a: Node, b: Node) -> list[list[int]]:
        rows = [[0] * (len(b.children) + 1)]
        for x in a.children:
            row, above = [0], rows[-1]
            for j, y in enumerate(b.children):
                row.append(max(above[j + 1], row[j], above[j] + size(x, y)))
            rows.append(row)
        return rows

    def size(a: Node, b: Node) -> int:
        if a.tag != b.tag or a.out or b.out:
            return 0
        if not a.children or not b.children:
            return 1
        key = (id(a), id(b))
        if key not in sizes:
            sizes[key] = 1 + tables(a, b)[-1][-1]
        return sizes[key]

    def match(a: Node, b: Node) -> None:
        a.number = b.number
        if not a.children or not b.children:
            return
        rows, i, j = tables(a, b), len(a.children), len(b.children)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                match(a.children[i], b.children[j])

    match(page, other)
    return size(page, other)


BLOCK = "struct<place:long,path:long,heading:boolean,text:string>"
BLOCKS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("host", pa.string()), ("layout", pa.int64()),
                    ("blocks", pa.list_(pa.struct([("place", pa.int64()), ("path", pa.int64()),
                                                   ("heading", pa.bool_()), ("text", pa.string())])))])


@lru_cache(maxsize=32)
def _model(html: str) -> Node:
    return numbered(Page(html).root)


def _block(node: Node, text: str) -> dict[str, int | str | bool]:
    """A node without a partner in the model has its path, below zero, for a place."""
    number = node.aligned.number
    return {"place": number if number >= 0 else -1 - node.path, "path": node.path,
            "heading": node.tag in HEADINGS, "text": text}


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for row in batch.slice(at, 500).to_pylist():
                model = row.pop("model")
                page = Page(row.pop("html") or "")
                if model is not None:
                    align(page.root, _model(model))
                rows.append(row | {"blocks": [_block(n, t) for n, t in page.content()]})
            yield pa.RecordBatch.from_pylist(rows, BLOCKS)


def _layout(html: Column) -> Column:
    """A number for the tags and class names that give a page its layout; class names
    count up to a digit."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(body|main|article|section|div|table|form)\b"), F.lit(1))
    classes = F.regexp_extract_all(html, F.lit(
        r"""(?i)<(?:body|main|article|section|div)\s(?:[^>]*?\s)?class\s*=\s*["']?([^"'>0-9]*)"""), F.lit(1))
    return F.xxhash64(F.array_sort(F.array_distinct(F.transform(F.concat(tags, classes), F.lower))))


def _models(pages: DataFrame) -> DataFrame:
    """``host``, ``layout`` and ``model``: the first page of every layout that several pages have."""
    first = pages.where("host is not null").groupBy("host", "layout").agg(
        F.min("page_id").alias("page_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    first = stored(first, "page-layouts")
    # Alignment looks at elements only, but text decides which of them hold the article.
    bare = F.regexp_replace("html", r"[^\s<>](?=[^<>]*<)", "x")
    return stored(pages.join(first, ["host", "layout", "page_id"]).groupBy("host", "layout").agg(
        F.min(bare).alias("model")), "page-models")


def _template(blocks: DataFrame) -> DataFrame:
    """``host`` and ``template``: marks of the text that nearly all of its different pages share.

    Few pages may share text because they are versions of one article.  The longer a
    text, the more pages it takes to be template: two, and one more for each
    ``LENGTH_PER_PAGE`` characters.
    """
    on_host, in_layout = _marks()
    needed = lambda b: (F.char_length(b["text"]) / LENGTH_PER_PAGE).cast("int") + 2
    marked = lambda mark: F.array_sort(F.array_distinct(F.transform("blocks", lambda b: F.struct(
        mark(b).alias("mark"), needed(b).alias("needed")))))
    # Copies of a page say nothing about the template, so only different pages count.
    different = blocks.where("host is not null and size(blocks) > 0").select(
        "host", "layout", marked(on_host).alias("on_host"), marked(in_layout).alias("in_layout")).distinct()
    scopes = different.select("host", F.explode(F.array(
        F.struct(F.lit(WHOLE_HOST).cast("long").alias("layout"), F.col("on_host").alias("marks")),
        F.struct("layout", F.col("in_layout").alias("marks")))).alias("s")).select("host", "s.*")
    sizes = scopes.groupBy("host", "layout").agg(F.count("*").alias("n_pages"))
    shared = (scopes.select("host", "layout", F.inline("marks")).groupBy("host", "layout", "mark")
              .agg(F.count("*").alias("n"), F.max("needed").alias("needed")).where("n >= needed"))
    return stored(shared.join(sizes, ["host", "layout"]).where(F.col("n") >= TEMPLATE_SHARE * F.col("n_pages"))
                  .groupBy("host").agg(F.collect_set("mark").alias("template")), "page-templates")


def _marks():
    """Hashes that stand for a block's text under its tags, and in its place of the layout."""
    return (lambda b: F.xxhash64(b["path"], b["text"]),
            lambda b: F.xxhash64(F.col("layout"), b["place"], b["text"]))


def extracted(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of pages (page_id, url, html).

    Blocks come in page order with an empty line between; white space inside a
    block is one space.  Null or empty pages give an empty text.  Pages without a
    host in their url have no template, nor have hosts with a single page.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"),
                         _layout(F.coalesce("html", F.lit(""))).alias("layout"))
    blocks = stored(pages.join(_models(pages), ["host", "layout"], "left")
                    .select("page_id", "url", "host", "layout", "html", "model")
                    .mapInArrow(_aligned, f"page_id long, url string, host string, layout long, blocks array<{BLOCK}>"),
                    "page-blocks")
    on_host, in_layout = _marks()
    in_template = lambda b: F.coalesce(
        F.array_contains("template", on_host(b)) | F.array_contains("template", in_layout(b)), F.lit(False))
    judged = F.transform("blocks", lambda b: F.struct(in_template(b).alias("constant"), b["heading"].alias("heading"),
                                                      b["text"].alias("text")))
    # A heading is as constant as what follows it.
    kept = F.filter("judged", lambda b, i: ~b["constant"] | (b["heading"] & F.coalesce(
        ~F.try_element_at("judged", i + 2)["constant"], F.lit(False))))
    return (blocks.join(_template(blocks), "host", "left").withColumn("judged", judged)
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text")))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extracted(corpus_table(spark, tables_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
