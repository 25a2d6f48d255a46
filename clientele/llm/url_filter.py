"""URL filtering with hand-written rules and mined association rules.

FP-growth finds combinations of URL tokens that go with rejected documents.
Tokens that stand on the same URLs are one item, or each address of many words
that is repeated would give every combination of its words.
Each rule that passes the support and confidence limits is filed under its
rarest token, so a URL is only compared with rules that share that token.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage

#: Rejected URLs that a mined rule must rest on.
MIN_URLS = 10

_REJECTED = "=rejected="  # can't be a URL token
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class SiteRule(NamedTuple):
    verdict: str  # allow or block
    host: str  # fits this host and its subdomains
    path: str  # start of the URL's path


SITE_RULES = (SiteRule("allow", "org", "/"), SiteRule("block", "example.org", "/es/"), SiteRule("block", "example.org", "/en/1"),
              SiteRule("allow", "com", "/fr/"), SiteRule("block", "com", "/de/"))


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text from the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct lower-case letter runs of host, path and query; their place is marked."""
    def part(text: Column, mark: str) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"), 1), lambda t: F.concat(F.lit(mark), t))

    query = F.coalesce(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), F.lit(""))
    return F.array_distinct(F.concat(part(url_host(url), "host:"), part(url_path(url), "path:"), part(query, "query:")))


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = 0.6) -> DataFrame:
    """(token, tokens, items, confidence) of the rules that reject URLs.

    ``labelled`` has ``url`` and the boolean ``rejected``; rows with a null are
    skipped, repeated rows count as often as they occur. A rule rests on at least
    ``min_urls`` rejected URLs, however many are labelled. It fits URLs that have
    a token of each of its ``items``; ``tokens`` lists all of them. ``token`` is one
    of the rule's rarest item, and the rule has a row for each of these.

    Only tokens that combinations can tell more about are combined: one on fewer
    rejected URLs is in no rule, and one whose URLs are all rejected is a rule
    that no further token makes more certain. A rule that is as certain without
    one of its items is left out.
    """
    urls = cut_lineage(labelled.filter("url is not null and rejected is not null")
                       .select(F.monotonically_increasing_id().alias("id"), "rejected", url_tokens(F.col("url")).alias("tokens")))
    # tokens are on the same URLs where the counts and the hashes of the URLs' ids, combined by exclusive or, are equal
    known = cut_lineage(urls.select("id", "rejected", F.explode("tokens").alias("token")).groupBy("token")
                        .agg(F.count(F.lit(1)).alias("freq"), F.count_if("rejected").alias("bad"), F.bit_xor(F.xxhash64("id")).alias("mark"))
                        .filter(F.col("bad") >= min_urls))
    one = F.array("token")
    certain = known.filter("bad = freq").select("token", one.alias("tokens"), F.array(one).alias("items"), F.lit(1.0).alias("confidence"))
    items = cut_lineage(known.filter("bad < freq").groupBy("freq", "bad", "mark")
                        .agg(F.min("token").alias("item"), F.sort_array(F.collect_list("token")).alias("members")))
    baskets = cut_lineage(urls.select("id", "rejected", F.explode("tokens").alias("item"))
                          .join(items.select("item"), "item")
                          .groupBy("id", "rejected").agg(F.collect_set("item").alias("items"))
                          .select(F.when(F.col("rejected"), F.array_append("items", F.lit(_REJECTED))).otherwise(F.col("items")).alias("items")))
    # half a URL less, so that rounding can't ask for one more
    support = min(1.0, (min_urls - 0.5) / max(1, baskets.count()))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(baskets)
    rules = cut_lineage(model.associationRules.filter(F.col("consequent") == F.array(F.lit(_REJECTED)))
                        .select(F.array_sort("antecedent").alias("rule"), "confidence"))
    shorter = (rules.filter("size(rule) > 1").select("rule", "confidence", F.explode("rule").alias("less"))
               .select("rule", "confidence", F.array_remove("rule", F.col("less")).alias("part"))
               .join(rules.select(F.col("rule").alias("part"), F.col("confidence").alias("known")), "part").filter("known >= confidence"))
    told = (rules.join(shorter.select("rule").distinct(), "rule", "left_anti")
            .select("rule", "confidence", F.explode("rule").alias("item")).join(items, "item").groupBy("rule", "confidence")
            .agg(F.min_by("members", F.struct("freq", "item")).alias("rarest"), F.sort_array(F.collect_list("members")).alias("items")))
    return told.select(F.explode("rarest").alias("token"), F.flatten("items").alias("tokens"), "items", "confidence").unionByName(certain)


def site_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; both null if none does."""
    name = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        name = F.when(fits, rule.host + rule.path).otherwise(name)
        verdict = F.when(fits, rule.verdict).otherwise(verdict)
    return name, verdict


def filter_urls(pages: DataFrame, mined: DataFrame, rules: Sequence[SiteRule] = SITE_RULES, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``; columns of these names are replaced.

    A hand-written rule decides before the mined ones; a URL that no rule fits
    is allowed. ``confidence`` is that of the strongest mined rule, or null.
    Null URLs have an empty host and path and are allowed.
    """
    url = F.col(url_col)
    names = ("host", "path", "rule", "verdict", "confidence")
    pages = pages.drop(*(n for n in names if n != url_col))
    hits = (pages.select(url.alias("_url")).filter("_url is not null").distinct()
            .select("_url", url_tokens(F.col("_url")).alias("has"))
            .select("_url", "has", F.explode("has").alias("token")).join(mined, "token")
            .filter(F.forall("items", lambda item: F.arrays_overlap(item, "has")))
            .groupBy("_url").agg(F.max("confidence").alias("confidence")))
    rule, verdict = site_rule(F.col("host"), F.col("path"), rules)
    return (pages.join(hits, url == F.col("_url"), "left").drop("_url")
            .withColumns({"host": url_host(url), "path": url_path(url)}).withColumns({"rule": rule, "verdict": verdict})
            .withColumn("verdict", F.coalesce("verdict", F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))))


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, rejected) of pages whose document was judged: the number after the
    language in a page's path is the id of its document. Toxic documents and
    those of low quality count as rejected."""
    doc = F.regexp_extract(url_path(F.col("url")), r"/(\d{1,18})(?:\D|$)", 1)
    return (pages.withColumn("doc_id", doc.try_cast("long"))
            .join(labels.groupBy("doc_id").agg((F.min("quality").eqNullSafe(0) | F.max("toxic").eqNullSafe(1)).alias("rejected")), "doc_id")
            .select("url", "rejected"))


def url_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the URL of every page by site rules and by token combinations mined from document labels."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    mined = mine_rules(labelled_urls(pages, spark.read.parquet(f"{sf_dir}/labels.parquet")))
    return filter_urls(pages, mined).select("page_id", "host", "path", "rule", "verdict", "confidence")
