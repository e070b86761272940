"""Main text of web pages by removing what a site repeats.

Each page becomes a tree of elements.  Every element's subtree is hashed with
its text, Spark counts on how many pages of a host each hash stands, and
subtrees that recur across many of them are deleted: menus, notices and other
parts of the site's template.  Elements that name their own role (``nav``,
``footer``, an advert's class and the like) go as well, even where their words
change from page to page.

Inside the page's article only containers can be template.  Its paragraphs,
headings and lists stay, since different articles may share a passage.  Copies of
one article may fill a host, so a container in them counts once for all of them.

Only hashes are shuffled, never page texts.  Recurring subtrees are few: a page
has a bounded number of containers, and each template needs ``SHARE`` of a
host's pages.

Defined results for odd rows: a null or empty page has an empty text; a page
whose address has no host is compared with others of that kind; repeated rows
get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.common import stored, unused
from telemetra.llm.near_duplicates import portions
from telemetra.operators.joins import lookup_join

#: A subtree is template if it stands on this many pages of its host and on this share of them.
LEAST_PAGES = 5
SHARE = 0.02

#: A comment, a declaration or a tag.  Quotes count only right after an equals sign, and what
#: never ends reaches to the end of the page, so each character is read once.
_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*(?>\"[^\"]*\"|'[^']*')|=)*+)(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|aria-label|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)
_WORDS = re.compile(r"[a-z]+|[0-9]+")

#: Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "iframe", "noembed", "noframes", "xmp"}
#: Elements that never hold the main text.
DROPPED = RAW - {"xmp"} | {"head", "nav", "footer", "aside", "form", "noscript", "template", "svg", "button", "select", "dialog", "menu", "object", "canvas", "audio", "video"}
#: Words in a class, id or role that name a part beside the main text.
ROLES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "complementary", "contentinfo", "disqus", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Those of them that mark a part of an article by any word of a class, or by an id of their own.
MARKED = {"ad", "ads", "advert", "advertisement", "comment", "comments", "disqus", "replies", "sponsored"}
#: Elements that begin and end a block of text.
BLOCKS = {
    "address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "html", "li", "main", "ol", "p", "pre", "section", "summary", "table",
    "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: Blocks that hold running text; within an article they are never template.
PROSE = {"address", "blockquote", "caption", "dd", "dl", "dt", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ol", "p", "pre", "table", "tbody", "td", "th", "thead", "tr", "ul"}
#: Elements that a new one of the same kind closes.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Element:
    tag: str
    attributes: str = ""
    parent: Element | None = None
    parts: list[Element | str] = field(default_factory=list)


def parse(html: str) -> Element:
    """The element tree of a page, with the usual leniency for missing and stray end tags."""
    root = at = Element("#page")
    place = 0
    while found := _MARKUP.search(html, place):
        if found.start() > place:
            at.parts.append(html[place : found.start()])
        place = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            open_at = at
            while open_at.parent and open_at.tag != tag:
                open_at = open_at.parent
            if open_at.parent:
                at = open_at.parent
            continue
        if tag in BLOCKS:
            # A paragraph ends where another block begins, also if inline elements in it are still open.
            above = at
            while above.parent and above.tag not in BLOCKS:
                above = above.parent
            if above.tag == "p" or above.tag in SIBLINGS.get(tag, ()):
                at = above.parent
        element = Element(tag, found[3], at)
        at.parts.append(element)
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?![a-z0-9])[^>]*(?:>|\Z)", re.IGNORECASE).search(html, place)
            place = end.end() if end else len(html)
        elif tag not in VOID and not (found[3].endswith("/") and tag not in BLOCKS):
            at = element
    if place < len(html):
        at.parts.append(html[place:])
    return root


def named_aside(element: Element, in_article: bool) -> bool:
    """Whether an element says itself that it stands beside the main text.

    Sections of an article have names too: ``related-work`` is a part of it, while
    ``related`` alone, ``ad-slot`` and ``comment-list`` aren't.
    """
    if element.tag in DROPPED or element.tag == "header" and not in_article:
        return True
    if not element.attributes or element.tag in ("html", "body", "article", "main"):
        return False
    for name, *values in _ATTRIBUTE.findall(element.attributes):
        name = name.lower()
        if name == "hidden" or name == "aria-hidden" and "true" in values:
            return True
        if name not in ("class", "id", "role"):
            continue
        value = "".join(values).lower()
        words = set(_WORDS.findall(value))
        if not in_article:
            aside = ROLES & words
        elif name == "id":
            aside = value in MARKED
        else:
            aside = MARKED & words or ROLES.intersection(value.split())
        if aside:
            return True
    return False


def _has_article(root: Element) -> bool:
    waiting = [root]
    while waiting:
        element = waiting.pop()
        if element.tag in ("article", "main"):
            return True
        waiting += [p for p in element.parts if isinstance(p, Element)]
    return False


def article_hash(root: Element) -> int:
    """A hash of the article's text without named asides, which copies of an article share."""
    content, whole = xxhash.xxh3_64(), not _has_article(root)
    waiting: list[tuple[Element | str, bool]] = [(root, False)]
    while waiting:
        part, inside = waiting.pop()
        if isinstance(part, str):
            if inside or whole:
                content.update("".join(part.split()))
        elif not named_aside(part, inside):
            inside = inside or part.tag in ("article", "main")
            waiting += [(p, inside) for p in reversed(part.parts)]
    return int.from_bytes(content.digest(), "big", signed=True)


def containers(root: Element) -> list[tuple[Element, int, bool]]:
    """Elements that may be template, the hashes of their subtrees, and whether they lie in the article.

    Without an ``article`` or ``main`` element the whole page counts as article.
    """
    found: list[tuple[Element, int, bool]] = []
    ending: dict[int, tuple[bytes, int]] = {}
    waiting: list[tuple[Element, bool, bool]] = [(root, not _has_article(root), False)]
    while waiting:
        element, inside, done = waiting.pop()
        if not done:
            if element.tag in DROPPED and element.tag in RAW:
                continue
            inside = inside or element.tag in ("article", "main")
            waiting.append((element, inside, True))
            waiting += [(p, inside, False) for p in reversed(element.parts) if isinstance(p, Element)]
            continue
        content, letters = xxhash.xxh3_64(element.tag), 0
        for part in element.parts:
            if isinstance(part, str):
                words = " ".join(part.split())
                content.update(words)
                letters += len(words)
            elif id(part) in ending:
                digest, size = ending[id(part)]
                content.update(digest)
                letters += size
        ending[id(element)] = content.digest(), letters
        main = element.tag in ("#page", "html", "body", "article", "main")
        if letters and element.tag in BLOCKS | DROPPED and not main and not (inside and element.tag in PROSE):
            found.append((element, int.from_bytes(content.digest(), "big", signed=True), inside))
    return found


def main_text(html: str, template: set[int]) -> str:
    """Text of a page without named asides and without subtrees whose hash is in ``template``."""
    root = parse(html)
    gone = {id(e) for e, key, _ in containers(root) if key in template} if template else set()
    blocks: list[str] = []
    line: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks.append(text)
        line.clear()

    waiting: list[tuple[Element | str, bool] | None] = [(root, False)]
    while waiting:
        item = waiting.pop()
        if item is None:
            close()
            continue
        part, inside = item
        if isinstance(part, str):
            line.append(part)
        elif part.tag == "br":
            line.append(" ")
        elif id(part) not in gone and not named_aside(part, inside):
            inside = inside or part.tag in ("article", "main")
            if part.tag in BLOCKS:
                close()
                waiting.append(None)
            waiting += [(p, inside) for p in reversed(part.parts)]
    close()
    return "\n".join(blocks)


def _host(url_col: str) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url_col), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))


def site_templates(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host, template``: hashes of the subtrees that recur across each host's pages."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in portions(whole):
                rows, keys, articles = [], [], []
                for row, html in enumerate(batch["text"].to_pylist()):
                    root = parse(html or "")
                    article, own = article_hash(root), {}
                    for _, key, inside in containers(root):
                        own[key] = inside and own.get(key, True)
                    rows += [row] * (len(own) + 1)
                    keys += [None, *own]
                    articles += [article, *(article if inside else None for inside in own.values())]
                yield pa.RecordBatch.from_arrays(
                    [batch["host"].take(pa.array(rows, pa.int64())), pa.array(keys, pa.int64()), pa.array(articles, pa.int64())],
                    ["host", "subtree", "article"],
                )

    pages = df.select(_host(url_col).alias("host"), F.col(html_col).alias("text"))
    # Subtrees beside the article count by page, those within it by different article.
    placed = pages.mapInArrow(hashed, "host string, subtree long, article long").groupBy("host", "subtree", "article").agg(F.count(F.lit(1)).alias("pages"))
    beside = F.when(F.col("article").isNull(), F.col("pages")).otherwise(0)
    counted = placed.groupBy("host", "subtree").agg(F.sum("pages").alias("pages"), F.sum(beside).alias("beside"), F.count("article").alias("articles"))
    counted = stored(counted.filter(f"subtree IS NULL OR beside + articles >= {LEAST_PAGES}"), "subtrees")
    # The row without a subtree counts all pages and articles of the host.
    totals = counted.filter("subtree IS NULL").select("host", F.col("pages").alias("all_pages"), F.col("articles").alias("all_articles"))
    share = F.col("beside") / F.col("all_pages") + F.col("articles") / F.col("all_articles")
    common = counted.filter("subtree IS NOT NULL").join(totals, "host").filter(share >= SHARE)
    return common.groupBy("host").agg(F.collect_list("subtree").alias("template"))


def extract_text(df: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``df`` without its markup, plus ``text``: the main text of each page, a line for each block."""
    template = stored(site_templates(df, url_col, html_col), "templates")

    @F.pandas_udf("string")
    def extracted(htmls: pd.Series, templates: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", set() if t is None else set(t)) for h, t in zip(htmls, templates, strict=True)], dtype=object)

    kept = [c for c in df.columns if c not in (html_col, "text")]
    keep = [F.col(f"`{c}`") for c in kept]
    page, host, hashes = (unused(name, df.columns) for name in ("_page", "_host", "_template"))
    rows = df.select(*keep, F.col(html_col).alias(page), _host(url_col).alias(host))
    entries = template.select(F.explode("template")).count()
    joined = lookup_join(rows, template.select(F.col("host").alias(host), F.col("template").alias(hashes)), [host], "left", fits=entries <= BROADCAST_ENTRIES)
    return joined.select(*keep, extracted(page, hashes).alias("text"))


#: Template hashes (8 bytes each) that may travel to every task; beyond, pages are joined by host.
BROADCAST_ENTRIES = 4_000_000
