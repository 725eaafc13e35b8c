"""Allow and block rules for URLs, carried over to addresses that lead to the same page.

Addresses joined by redirects and canonical links are one page under several names. Their
connected components are found in Spark; a component with a blocked address blocks the
addresses in it that no rule names. A rule that allows an address always wins for it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstack.llm.components import connected_components
from tabstack.sources.sinks import materialize

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\??[^#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A tag that may lead elsewhere; comments and scripts are passed over as a whole.
TAG = re.compile(r"""(?is)<!--.*?(?:-->|\Z)|<script\b.*?(?:</script|\Z)|<(link|meta|base)\b((?:[^"'>]++|"[^"]*"|'[^']*')*+)>""")
ATTRIBUTE = re.compile(r"""(?s)([^\s=/"'>]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""")
REFRESH = re.compile(r"""(?is)^\s*[\d.]*\s*[;,]\s*(?:url\s*=)?\s*["']?(.*?)["']?\s*$""")


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; empty for null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path of a URL, without query and fragment; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """What two spellings of one address share: host, path and query; null if there is no host.

    An empty path is the same as ``/``.
    """
    host, path = host_of(url), path_of(url)
    return F.when(host != "", F.concat(F.lit("://"), host, F.when(path == "", "/").otherwise(path), F.regexp_extract(url, ADDRESS, 3)))


def deciding_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, or null.

    A rule (verdict, ``host/path``) fits its host and all subdomains where the path begins with
    the rule's. The rules become part of the query, so this is for lists of some hundreds.
    """
    fitting = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def leads_to(url: str | None, html: str) -> list[str]:
    """Addresses that the page names as its canonical one or redirects to.

    They start from the page's first base address, if it names one.
    """
    found, bases = [], []
    for tag, inside in TAG.findall(html):
        said = {name.lower(): unescape(value.strip("\"'")) for name, value in ATTRIBUTE.findall(inside)}
        if tag.lower() == "link" and "canonical" in said.get("rel", "").lower().split():
            found.append(said.get("href", ""))
        elif tag.lower() == "meta" and said.get("http-equiv", "").lower() == "refresh" and (to := REFRESH.match(said.get("content", ""))):
            found.append(to[1])
        elif tag.lower() == "base" and "href" in said:
            bases.append(said["href"])
    start = next(iter(joined(url or "", bases[:1])), url or "")
    return joined(start, found)


def joined(start: str, targets: list[str]) -> list[str]:
    """Whole addresses of links on a page at ``start``; those that are no addresses are left out."""
    whole = []
    for target in targets:
        try:
            whole.append(urljoin(start, target.strip()))
        except ValueError:
            continue
    return [x for x in whole if x]


def alias_links(pages: DataFrame) -> DataFrame:
    """(address, alias) for every redirect and canonical link in the pages' html."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [(url.as_py(), to) for url, html in zip(*batch.columns, strict=True) for to in leads_to(url.as_py(), html.as_py())]
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.string()) for k in (0, 1)], ["url", "to"])

    marked = pages.select("url", "html").where(F.col("url").isNotNull() & F.col("html").rlike("(?i)canonical|http-equiv"))
    links = marked.mapInArrow(each, "url string, to string")
    return links.select(address_of(F.col("url")).alias("address"), address_of(F.col("to")).alias("alias")).where("address <> alias")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each page.

    The verdict is that of the longest fitting rule. Without one it is ``block`` if the page's
    address is joined, through any number of redirects and canonical links, to an address
    that a rule blocks, else ``allow``. Null urls and those without ``://`` have an empty host and
    path and are allowed. Repeated rows are judged alike; other columns are ignored.
    """
    members = materialize(connected_components(alias_links(pages)), "url-aliases")
    ruled = deciding_rule(host_of(F.col("node")), path_of(F.col("node")), rules)
    blocked = members.where(ruled["verdict"] == "block").select("component").distinct()
    blocked = materialize(members.join(blocked, "component", "left_semi").select(F.col("node").alias("address"), F.lit(True).alias("joined")), "url-blocked")
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), address_of(F.col("url")).alias("address"))
    judged = urls.join(blocked, "address", "left").withColumn("by", deciding_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce("by.verdict", F.when(F.col("joined"), "block"), F.lit("allow"))
    return judged.select("page_id", "host", "path", F.col("by.rule").alias("rule"), verdict.alias("verdict"))
