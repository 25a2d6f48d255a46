"""Main text of web pages, with the templates of their hosts deduced from the pages.

Tokens of a host's pages (tags with their class, and blocks of text) that occur
equally often on every page form an equivalence class. Classes with properly
nested tags make up the template; text among their tokens is boilerplate, also
inside articles, and what lies between them are the slots that hold content.
Tag and class names then tell menus, adverts and the like from the main text.
Occurrence vectors are never gathered: hashes of page and count, combined by
exclusive or, are equal where the vectors are.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from .url_filter import url_host
from .workers import ready_workers

#: Different pages of a host that a class must be on to count as its template.
MIN_PAGES = 4
MIN_SHARE = 0.5

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|iframe|svg|title|object|select)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>|<[/!?a-zA-Z][^>]*(?:>|\Z)""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_ASIDE_TAGS = frozenset("nav aside footer form dialog menu button".split())
_ASIDE_NAMES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu nav "
                         "navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe "
                         "toolbar widget complementary contentinfo ad-banner ad-container ad-slot comment-list comments-area cookie-banner cookie-consent "
                         "cookie-notice main-menu main-nav main-navigation nav-menu newsletter-signup page-footer related-articles related-posts "
                         "search-form share-buttons side-bar sidebar-left sidebar-right site-footer site-nav site-navigation social-links "
                         "social-share widget-area".split())
_HEADER_NAMES = frozenset("header page-header site-header".split())
_LABEL_TAGS = frozenset("h1 h2 h3 h4 h5 h6 dt th caption summary legend".split())
_WHOLE_PAGE = frozenset("html body main".split())


class Block(NamedTuple):
    text: str
    article: int  # 2 in an article, 1 in one that opens inside an aside, else 0
    aside: bool  # in a menu, advert, form or the like
    label: bool = False  # a heading or the like, which names what follows


def read_page(page: str | None) -> tuple[list[Block], list[str]]:
    """Text blocks of a whole page in order, and its tags with their classes."""
    blocks: list[Block] = []
    tags: list[str] = []
    open_tags: list[tuple[str, str, int, bool]] = []  # name, name with classes, article, aside
    is_open: Counter[str] = Counter()
    parts: list[str] = []
    article, aside = 0, False

    def close_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            blocks.append(Block(text, article, aside, any(is_open[t] for t in _LABEL_TAGS)))
        parts.clear()

    at = 0
    for token in _TOKEN.finditer(page or ""):
        parts.append(page[at:token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name or name in _INLINE and not _NAMES.search(token[4]) and not token[2]:
            if name:
                open_tags.append((name, "", article, aside))
                is_open[name] += 1
            continue
        if token[2]:
            place = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == name), None) if is_open[name] else None
            if place is None:
                if name not in _INLINE:
                    close_block()
                continue
            before = open_tags[place - 1][2:] if place else (0, False)
            if name not in _INLINE or before != (article, aside):
                close_block()
            if open_tags[place][1]:
                tags.append(f"</{open_tags[place][1]}")
            is_open.subtract(t[0] for t in open_tags[place:])
            del open_tags[place:]
            article, aside = before
            continue
        names = " ".join(filter(None, (x for m in _NAMES.findall(token[4]) for x in m))).lower()
        whole = set(names.replace("_", "-").split())
        opens = name in ("article", "main") or "main" in whole and "role" in token[4].lower()
        holds_page = name in _WHOLE_PAGE or name == "form" and (not open_tags or open_tags[-1][0] in _WHOLE_PAGE - {"main"})
        inner_aside = not holds_page and (name in _ASIDE_TAGS or bool(whole & _ASIDE_NAMES) or (name == "header" or bool(whole & _HEADER_NAMES)) and not article)
        inner_article = article
        if opens:
            inner_article = 1 if aside else article or 2
        else:
            inner_aside = aside or inner_aside
        if name not in _INLINE or (inner_article, inner_aside) != (article, aside):
            close_block()
        tags.append(f"<{name} {names}")
        if name not in _VOID:
            article, aside = inner_article, inner_aside
            open_tags.append((name, f"{name} {names}", article, aside))
            is_open[name] += 1
    parts.append((page or "")[at:])
    close_block()
    return blocks, tags


def likely_text(blocks: list[Block]) -> list[Block]:
    """Blocks that can be main text by their tags: those of the articles; on a
    page without any, the longer of the text outside asides and that of articles inside them."""
    parts = [[b for b in blocks if b.article == k and not b.aside] for k in range(3)]
    return parts[2] or max(parts[:2], key=lambda part: sum(len(b.text) for b in part))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page with text: host, digest of the likely text, and the count of each token; an empty token stands for the page."""
    for batch in batches:
        hosts, digests, tokens = [], [], []
        for host, page in zip(batch.column(0).to_pylist(), batch.column(1)):
            blocks, tags = read_page(page.as_py())
            texts = [xxhash.xxh3_128_hexdigest(b.text) for b in likely_text(blocks)]
            if texts:
                hosts.append(host)
                digests.append(xxhash.xxh3_128_hexdigest("".join(texts)))
                tokens.append(sorted(Counter(["", *tags, *(f"={t}" for t in texts)]).items()))
        if hosts:
            ends = np.cumsum([0, *map(len, tokens)])
            pairs = pa.StructArray.from_arrays([pa.array([t for row in tokens for t, _ in row], pa.string()),
                                                pa.array([n for row in tokens for _, n in row], pa.int32())], ["token", "n"])
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(digests, pa.string()),
                                              pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)], ["host", "page", "tokens"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """(host, boilerplate): digests of the text in each host's template.

    ``pages`` has ``host`` and ``html``. Pages of a host with the same likely
    text count as one, whatever their address, menus and adverts. A class counts
    if it is on at least half of the host's pages, and on ``MIN_PAGES``, and
    holds an opening tag along with its closing tag, so that it nests.
    """
    ready_workers(pages.sparkSession)
    different = (pages.select("host", "html").mapInArrow(_tokens, "host string, page string, tokens array<struct<token:string,n:int>>")
                 .groupBy("host", "page").agg(F.min("tokens").alias("tokens")))
    tokens = cut_lineage(different.select("host", "page", F.inline("tokens")).groupBy("host", "token")
                         .agg(F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("page", "n")).alias("mark")).filter(F.col("pages") >= MIN_PAGES))
    sizes = tokens.filter("token = ''").select("host", F.col("pages").alias("n"))
    common = tokens.filter("token <> ''").join(sizes, "host").filter(F.col("pages") >= MIN_SHARE * F.col("n"))
    token = F.col("token")
    closes, text = token.startswith("</"), token.startswith("=")
    classes = (common.groupBy("host", "pages", "mark")
               .agg(F.collect_set(F.when(~closes & ~text, F.substring(token, 2, 1 << 30))).alias("opened"),
                    F.collect_set(F.when(closes, F.substring(token, 3, 1 << 30))).alias("closed"),
                    F.collect_set(F.when(text, F.substring(token, 2, 32))).alias("texts"))
               .filter(F.arrays_overlap("opened", "closed") & (F.size("texts") > 0)))
    return classes.groupBy("host").agg(F.flatten(F.collect_set("texts")).alias("boilerplate"))


def main_text(page: str | None, boilerplate: frozenset[str] | set[str] = frozenset()) -> str:
    """What fills the slots of the host's template, without menus, adverts and the like. A heading
    that all pages share stays where it introduces a slot."""
    kept, introduces = [], False
    for b in reversed(likely_text(read_page(page)[0])):
        fills = xxhash.xxh3_128_hexdigest(b.text) not in boilerplate
        introduces = fills or b.label and introduces
        if introduces:
            kept.append(b.text)
    return " ".join(reversed(kept))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page; a column of this name is replaced.

    Blocks are joined by one space, also white space inside them is one space.
    Null, empty and text-free pages give an empty text. Pages without an
    address share one template.
    """
    ready_workers(pages.sparkSession)
    hosts = pages.select(url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    templates = cut_lineage(deduce_templates(hosts)).toDF("_host", "_boilerplate")

    @F.pandas_udf("string")
    def extract(html, boilerplate):
        return html.combine(boilerplate, lambda page, known: main_text(page, set(known) if known is not None else set()))

    joined = pages.join(templates, url_host(F.col(url_col)) == F.col("_host"), "left")
    return joined.withColumn("text", extract(F.col(html_col), "_boilerplate")).drop("_host", "_boilerplate")


def page_texts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_text(spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
