"""Main text of web pages: page furniture goes by its element, and site templates by repetition.

Every container element of a page gets a hash of its whole subtree.  Spark counts, per host, on how
many different pages each subtree occurs; those on many pages are the site's template and are
deleted.  Menus, headers, footers, forms, adverts and comments also go by their tag, role or class
names, so that pages of small hosts come out clean as well.  Where a page marks its article, only
that part is read; a header inside the article belongs to it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import write_and_reload
from tessera.sources.tables import table_path

LEAST_PAGES = 5
LEAST_SHARE = 0.1
ENOUGH_PAGES = 20

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style noscript template textarea title svg iframe object select".split())
_FURNITURE = frozenset("nav aside footer form button dialog menu head".split()) | _RAW
_BLOCKS = frozenset("""address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
_CONTAINERS = frozenset("div section ul ol table header figure dl".split())
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

# Class names, ids and roles of page furniture.  A name counts when it consists of these words and of neutral words only:
# "cookie-notice" and "share_buttons" do, "share-price-falls" and "social-history" do not.
_FURNITURE_WORDS = frozenset("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments
    commentlist complementary contentinfo cookie cookies disqus footer menu nav navbar navigation newsletter notice popup promo
    promotion related share sharing sidebar social sponsor sponsored subscribe toolbar widget widgets""".split())
_NEUTRAL_WORDS = frozenset("""area articles bar block body bottom box button buttons container content footer form global group
    header icons inner item items left links list main outer page panel posts primary right row secondary section signup site slot
    stories sub top unit wrap wrapper""".split())
_ARTICLE_WORDS = frozenset("ad ads advert advertisement comment comments promo related sponsored".split())
_LABELLED = _CONTAINERS | frozenset("article form li p span table td".split())

# Inside a tag only a quote after "=" hides a ">".  Every alternative keeps what it took, and a tag may end with the page, so
# that no page makes the search start over.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
                  r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""", re.S)
_LABEL_VALUES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SPACE = re.compile(r"\s+")


@dataclass
class Node:
    """An element with its text pieces and child elements in page order."""

    tag: str
    labels: str = ""
    parts: list = field(default_factory=list)


def parse(page: str) -> Node:
    """Element tree of a page; unclosed and stray tags are repaired as browsers do in simple cases.

    The content of scripts, drawings and the like is left out up to their end tag.  Where that is
    missing or the tag closes itself, only the tag goes.
    """
    root = Node("root")
    stack, blocks = [root], []
    opened: Counter[str] = Counter()
    endless: set[str] = set()
    at = 0

    def close_from(k: int) -> None:
        opened.subtract(node.tag for node in stack[k:])
        del stack[k:]
        while blocks and blocks[-1] >= k:
            blocks.pop()

    while at < len(page):
        found = _TAG.search(page, at)
        if not found:
            break
        if found.start() > at:
            stack[-1].parts.append(html.unescape(page[at:found.start()]))
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if opened[tag]:
                close_from(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == tag))
            continue
        if tag in _BLOCKS and blocks and stack[blocks[-1]].tag in _CLOSES.get(tag, {"p"}):
            close_from(blocks[-1])
        attributes = found[3] or ""
        node = Node(tag, " ".join(a or b or c for a, b, c in _LABEL_VALUES.findall(attributes)))
        stack[-1].parts.append(node)
        if tag in _VOID or attributes.endswith("/"):
            continue
        if tag in _RAW:
            end = None if tag in endless else re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            if end:
                at = end.end()
            else:
                endless.add(tag)
            continue
        if tag in _BLOCKS:
            blocks.append(len(stack))
        stack.append(node)
        opened[tag] += 1
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    return root


def _has_label(labels: str, wanted: frozenset[str]) -> bool:
    """Whether one of the names consists of words of page furniture, at least one of them ``wanted``."""
    for name in labels.split():
        words = {w.lower() for w in _WORDS.findall(name)}
        if words & wanted and words <= _FURNITURE_WORDS | _NEUTRAL_WORDS:
            return True
    return False


def _is_furniture(node: Node, inside: bool) -> bool:
    if node.tag in _FURNITURE or (node.tag == "header" and not inside):
        return True
    return node.tag in _LABELLED and _has_label(node.labels, _ARTICLE_WORDS if node.tag == "article" else _FURNITURE_WORDS)


def _article(root: Node) -> list[Node]:
    """The outermost article or main elements outside page furniture."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        if _is_furniture(node, False):
            continue
        if node.tag in ("article", "main"):
            found.append(node)
        else:
            todo.extend(p for p in reversed(node.parts) if isinstance(p, Node))
    return found


def subtree_hashes(root: Node) -> dict[int, int]:
    """64-bit hash of tag, text and children for ``root`` and each container element, by the element's ``id``."""
    order, todo, digest, out = [], [root], {}, {}
    while todo:
        node = todo.pop()
        order.append(node)
        todo.extend(p for p in node.parts if isinstance(p, Node))
    for node in reversed(order):
        h = blake2b(node.tag.encode(), digest_size=8)
        for part in node.parts:
            h.update(digest[id(part)] if isinstance(part, Node) else _SPACE.sub(" ", part).encode("utf-8", "replace"))
        digest[id(node)] = h.digest()
        if node is root or node.tag in _CONTAINERS:
            out[id(node)] = int.from_bytes(digest[id(node)], "big", signed=True)
    return out


def page_text(page: str, template: frozenset[int] = frozenset()) -> str:
    """Text blocks of the main part, joined by line feeds, without subtrees in ``template``."""
    root = parse(page)
    hashes = subtree_hashes(root) if template else {}
    articles = _article(root)
    blocks: list[str] = []
    open_text: list[str] = []

    def close() -> None:
        text = _SPACE.sub(" ", "".join(open_text)).strip()
        if text:
            blocks.append(text)
        open_text.clear()

    for start in articles or [root]:
        todo: list = [start]
        while todo:
            part = todo.pop()
            if part is None:
                close()
            elif isinstance(part, str):
                open_text.append(part)
            elif part is not start and (_is_furniture(part, bool(articles)) or hashes.get(id(part)) in template):
                open_text.append(" ")
            elif part.tag in _BLOCKS or part is start:
                close()
                todo.append(None)
                todo.extend(reversed(part.parts))
            elif part.tag == "br":
                open_text.append(" ")
            else:
                todo.extend(reversed(part.parts))
    close()
    return "\n".join(blocks)


def _containers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of each page's containers, and one row whose ``part`` is the hash of the whole main part."""
    for batch in batches:
        rows = []
        for page_id, host, page in batch.itertuples(index=False):
            root = parse(page)
            main, found = blake2b(digest_size=8), set()
            for top in _article(root) or [root]:
                hashes = subtree_hashes(top)
                main.update(hashes.pop(id(top)).to_bytes(8, "big", signed=True))
                found.update(hashes.values())
            whole = int.from_bytes(main.digest(), "big", signed=True)
            rows += [(page_id, host, whole, h) for h in (whole, *found)]
        yield pd.DataFrame(rows, columns=["page_id", "host", "whole", "part"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of each page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null page is empty
    and has an empty text.  Pages without an address form one host.  A subtree belongs to the
    template when ``ENOUGH_PAGES`` different pages have it, or at least ``LEAST_PAGES`` that make up
    ``LEAST_SHARE`` of the host's different pages.  Pages with the same main part count as one.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1), F.lit("")))
    source = pages.select("page_id", "url", host.alias("host"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    kind = pages.schema["page_id"].dataType.simpleString()
    parts = write_and_reload(source.select("page_id", "host", "html").mapInPandas(
        _containers, f"page_id {kind}, host string, whole long, part long"), "page-parts")
    often = (parts.where("part <> whole").groupBy("host", "part", "whole").agg(F.lit(1).alias("one"))
             .groupBy("host", "part").agg(F.count("one").alias("n")).where(F.col("n") >= LEAST_PAGES))
    hosts = parts.where("part = whole").select("host", "whole").distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    enough = F.least(F.lit(ENOUGH_PAGES), LEAST_SHARE * F.col("pages"))
    template = often.join(hosts, "host").where(F.col("n") >= enough).select("host", "part")
    marked = parts.join(template, ["host", "part"]).groupBy("page_id").agg(F.collect_set("part").alias("template"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [page_text(p, frozenset(() if t is None else t)) for p, t in zip(batch["html"], batch["template"])]
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return (source.select("page_id", "url", "html").join(marked, "page_id", "left")
            .mapInPandas(read, f"page_id {kind}, url string, text string, n_chars long"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(spark.read.parquet(table_path(sf_dir, "pages")))
