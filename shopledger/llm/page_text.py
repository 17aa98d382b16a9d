"""Extract the main text of web pages by removing each site's template.

Every block element is hashed with all that it contains.  Spark counts on how many
different pages of a host each hash occurs; elements that recur on a large enough share
of them are the site's template and are deleted, as are elements that by name or class never hold main
text (menus, adverts, forms, comments and the like).
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shopledger.llm.storage import read_table, stored

#: An element is part of the template once it is on this many pages of a host and on this share of them.
TEMPLATE_PAGES = 10
TEMPLATE_SHARE = 0.1
#: Stands for the page itself among the hashes of its elements, to count a host's pages with them.
PAGE = -1

#: What may stand in a tag after its name.  Quotes count only after "=", and an unfinished tag
#: ends where the next one begins, so that broken pages are read once.
ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*"|'[^']*')|=|<(?![a-zA-Z/!]))*+"""
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|noscript|template)\b{ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/<>]*)({ATTRIBUTES})>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^<>]*\Z",
    re.S | re.I,
)
BLOCKS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol option p pre section select summary table tbody td"
    " tfoot th thead tr ul".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = {"article", "main"}
NEVER_TEXT = set("aside button datalist footer form head iframe menu nav object select svg".split())
CLASS_VALUES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Class names of parts that never hold main text, alone or with words for their place or shape.
NEVER_TEXT_CLASS = re.compile(
    r"(?:(?:site|page|main|global|top|bottom|left|right|user|reader)[-_])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav\w*|newsletter|notice|popup|promo"
    r"|related|share|sharing|sidebar|social|sponsor\w*|subscribe)"
    r"(?:[-_](?:area|banner|bar|block|box|container|content|form|inner|item|left|links?|list|menu|nav|notice|right|section"
    r"|slot|thread|top|unit|widget|wrapper|[0-9]+))*"
    r"|(?:site|global)[-_]header|masthead",
    re.I,
)
#: Class names of an article that is a single comment of a reader.
COMMENT_CLASS = re.compile(r"(?:(?:user|reader)[-_])?comment(?:[-_](?:body|box|content|item|[0-9]+))*", re.I)


def _class_names(attributes: str) -> list[str]:
    """Class names, id and role of an element."""
    return [name for found in CLASS_VALUES.findall(attributes) for value in found for name in value.split()]


@dataclass
class Element:
    """An element with its place in the page, and whether its name or its class never holds main text."""

    name: str
    start: int
    end: int
    is_article: bool
    never_text: bool
    never_text_class: bool
    in_article: bool
    digest: int = 0


class OpenElements:
    """The elements open at a place in a page.  Each is hashed from its own markup and its children's hashes."""

    def __init__(self, html: str):
        self.html = html
        self.stack: list[tuple[Element, list[bytes]]] = []
        self.names: Counter[str] = Counter()
        self.closed: list[Element] = []
        self.hashed = 0

    def _hash_upto(self, end: int) -> None:
        if self.stack:
            self.stack[-1][1].append(self.html[self.hashed : end].encode("utf-8", "replace"))
        self.hashed = end

    def open(self, name: str, attributes: str, start: int) -> None:
        self._hash_upto(start)
        classes = _class_names(attributes) if name not in ("html", "body") else []
        is_comment = name == "article" and any(map(COMMENT_CLASS.fullmatch, classes))
        in_article = bool(self.stack) and self.stack[-1][0].in_article or name == "article"
        never = name in NEVER_TEXT or is_comment or name == "header" and not in_article
        by_class = any(map(NEVER_TEXT_CLASS.fullmatch, classes))
        element = Element(name, start, len(self.html), name in ARTICLE and not is_comment, never, by_class, in_article)
        self.stack.append((element, []))
        self.names[name] += 1

    def close(self, end: int) -> None:
        self._hash_upto(end)
        element, parts = self.stack.pop()
        self.names[element.name] -= 1
        element.end, element.digest = end, xxh3_64_intdigest(b"\0".join(parts), 7) >> 1
        self.closed.append(element)
        if self.stack:
            self.stack[-1][1].append(element.digest.to_bytes(8, "little"))

    def close_through(self, name: str, start: int, end: int) -> None:
        """Close the innermost element of a name at ``end``, and those inside it at ``start``."""
        while self.stack[-1][0].name != name:
            self.close(start)
        self.close(end)


def parse(html: str) -> tuple[list[tuple[int, str | None]], list[Element]]:
    """Pieces of text with their places, None between blocks, and all elements."""
    pieces: list[tuple[int, str | None]] = []
    elements = OpenElements(html)
    last = 0
    for token in TOKEN.finditer(html):
        pieces.append((last, html[last : token.start()]))
        last = token.end()
        name = (token[3] or "").lower()
        if name in BLOCKS:
            pieces.append((token.start(), None))
        if not name or name in EMPTY:
            pieces.append((token.start(), " " if name == "br" else ""))
        elif not token[2]:
            while name == "p" and elements.names["p"]:  # a paragraph ends where the next begins
                elements.close_through("p", token.start(), token.start())
            elements.open(name, token[4], token.start())
        elif elements.names[name]:
            elements.close_through(name, token.start(), token.end())
    pieces += [(last, html[last:]), (len(html), None)]
    while elements.stack:
        elements.close(len(html))
    return pieces, elements.closed


def element_hashes(html: str) -> set[int]:
    """Hashes of all block elements, each with all that it contains."""
    return {e.digest for e in parse(html)[1] if e.name in BLOCKS and e.name not in ("html", "body")}


def main_text(html: str, template: set[int]) -> str:
    """The text outside the template and outside elements that never hold main text."""
    pieces, elements = parse(html)
    articles = sorted((e for e in elements if e.is_article), key=lambda e: e.start)
    starts = [e.start for e in articles]
    # An article that recurs as a whole is the text of all those pages.
    repeated = [e for e in articles if e.digest in template]
    repeated_starts, repeated_ends = [e.start for e in repeated], list(accumulate((e.end for e in repeated), max))

    def holds_article(e: Element) -> bool:
        return bisect_left(starts, e.start) < bisect_left(starts, e.end)

    def is_template(e: Element) -> bool:
        if e.digest not in template or e.name not in BLOCKS or holds_article(e):
            return False
        before = bisect_left(repeated_starts, e.start)
        return not before or repeated_ends[before - 1] <= e.start

    def is_dropped(e: Element) -> bool:
        return e.never_text or e.never_text_class and not holds_article(e) or is_template(e)

    dropped = sorted((e.start, e.end) for e in elements if is_dropped(e))
    blocks, parts, upto, k = [], [], 0, 0
    for at, piece in pieces:
        while k < len(dropped) and dropped[k][0] <= at:
            upto = max(upto, dropped[k][1])
            k += 1
        if piece is None:
            blocks.append(" ".join(unescape("".join(parts)).split()))
            parts = []
        elif at >= upto:
            parts.append(piece)
    return "\n".join(filter(None, blocks))


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[PAGE, *sorted(element_hashes(html or ""))] for html in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int64()))], names=["page", "site", "hashes"]
        )


def _texts(batches: Iterable[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
        texts = [main_text(html or "", set(template or ())) for html, template in rows]
        columns = [batch.column(name) for name in names]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], names=[*names, "text"])


def extract_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES, template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """The main text of each page: ``page_id``, ``url`` and ``text``, one row per input row.

    Blocks are joined by a line feed.  NULL, empty and textless pages give an empty text.
    Pages without a URL count as one site.  Pages of a site with the same content count as one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit("")))
    site = F.xxhash64(host)
    hashed = pages.select(F.xxhash64(host, "html").alias("page"), site.alias("site"), "html").mapInArrow(
        _hashes, "page long, site long, hashes array<long>"
    )
    elements = hashed.dropDuplicates(["page"]).select("site", F.explode("hashes").alias("hash"))
    counts = elements.groupBy("site", "hash").agg(F.count("*").alias("pages")).where(F.col("pages") >= template_pages)
    counts = stored(pages.sparkSession, counts, "page-elements")
    all_pages = counts.where(F.col("hash") == PAGE).select("site", F.col("pages").alias("all_pages"))
    common = counts.where(F.col("hash") != PAGE).join(all_pages, "site").where(F.col("pages") >= F.col("all_pages") * template_share)
    # A site has few elements on so large a share of its pages: at most a page's elements divided by the share.
    # They are stored first: Spark then knows their size and leaves the pages in place where it is small.
    templates = stored(pages.sparkSession, common.groupBy("site").agg(F.collect_list("hash").alias("template")), "site-templates")
    kept = pages.select("page_id", "url")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema) + ", text string"
    joined = pages.select("page_id", "url", "html", site.alias("site")).join(templates, "site", "left")
    return joined.mapInArrow(partial(_texts, names=kept.columns), schema)


def run_page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main texts of all pages of a data folder."""
    return extract_text(read_table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
