"""Allow and block rules for web addresses, carried over redirects and canonical links."""

from __future__ import annotations

import os
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.components import connected_components
from claimspark.session import materialize


class Rule(NamedTuple):
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    allow: bool


SITE_RULES = (
    Rule("net", "/", False),
    Rule("example.net", "/en/", True),
    Rule("example.com", "/de/", False),
    Rule("org", "/fr/", True),
)

_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'>\s]+)"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'>\s]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*['"]?([^"'>\s]+)"""


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, _ADDRESS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The path up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def address(url: Column) -> Column:
    """One name for the spellings of a page's address that sites redirect to each other.

    Scheme, fragment, a leading ``www.`` or ``m.`` and the path's closing
    slash are left out, and the query's parts are sorted: different queries
    are different pages. NULL for a text without a host.
    """
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&")), "&")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as struct(rule, allow), or NULL. Meant for up to a few hundred rules."""
    longest_first = sorted(rules, key=lambda r: (-len(r.host + r.path), r))
    fits = [
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")))
        for r in longest_first]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.substring(path, 2, 1 << 30), "/")
    last = F.element_at(steps, -1)

    def step(taken: Column, name: Column) -> Column:
        up = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(0)))
        return F.when(name == "..", up).when(name == ".", taken).otherwise(F.concat(taken, F.array(name)))

    taken = F.aggregate(steps, F.array().cast("array<string>"), step)
    closing = F.when(last.isin(".", "..") & (F.size(taken) > 0), "/").otherwise("")
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.concat(F.lit("/"), F.array_join(taken, "/"), closing)).otherwise(path)


def resolved(target: Column, base: Column) -> Column:
    """The full address that ``target`` means on a page at ``base``; NULL for one without a host, such as ``mailto:``."""
    scheme = F.regexp_extract(base, r"^([^:/?#]*:)//", 1)
    site = F.regexp_extract(base, r"^[^:/?#]*://[^/?#]*", 0)
    folder = F.coalesce(F.nullif(F.regexp_extract(path_of(base), r"(?s)^.*/", 0), F.lit("")), F.lit("/"))
    full = (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:") | (site == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(scheme, target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike(r"^[?#]"), F.concat(site, path_of(base), target))
            .otherwise(F.concat(site, folder, target)))
    parts = r"(?s)^([^:]*://[^/?#]*)([^?#]*)(.*)$"
    return F.concat(F.regexp_extract(full, parts, 1), without_dots(F.regexp_extract(full, parts, 2)), F.regexp_extract(full, parts, 3))


def page_links(pages: DataFrame) -> DataFrame:
    """Redirects and canonical links (from_url, to_url) in the pages' own markup, as full addresses."""
    found = F.filter(F.array(F.regexp_extract("html", _CANONICAL, 1), F.regexp_extract("html", _REFRESH, 1)), lambda to: to != "")
    base = F.when(F.size("found") > 0, F.regexp_extract("html", _BASE, 1))
    return (pages.select("url", "html", found.alias("found"))
            .select("url", base.alias("base"), F.explode("found").alias("to"))
            .withColumn("base", F.when(F.col("base") != "", resolved(F.col("base"), F.col("url"))))
            .select(F.col("url").alias("from_url"), resolved(F.col("to"), F.coalesce("base", "url")).alias("to_url"))
            .where("to_url is not null"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...], redirects: DataFrame | None = None) -> DataFrame:
    """Allow or block every row of ``pages(page_id, url, html)``.

    A page's own longest rule decides. A page without one follows its aliases,
    the addresses joined to it by redirects or canonical links at any
    distance: allowed if an explicit allow rule fits one of them, else blocked
    if a block rule does, else allowed. ``redirects(from_url, to_url)`` adds
    edges that a crawler recorded.

    Returns page_id, host, path, rule (NULL without one), verdict, address.
    Rows are judged one by one, so repeated rows and NULL ids stay; a NULL or
    hostless url has no aliases and is allowed. An empty table gives no rows.
    Further columns are ignored.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    links = materialize(links.distinct(), "links")
    edges = links.select(address(F.col("from_url")).alias("a"), address(F.col("to_url")).alias("b"))
    groups = materialize(connected_components(edges).withColumnRenamed("node", "address"), "aliases")
    judged = (
        pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                     address(F.col("url")).alias("address"))
        .withColumn("own", fitting_rule(F.col("host"), F.col("path"), rules))
        .join(groups, "address", "left")
        .withColumn("component", F.coalesce("component", "address")))
    # An alias counts whether or not it is among the pages.
    named = pages.select("url").union(links.select("from_url")).union(links.select("to_url"))
    marks = (named.select(address(F.col("url")).alias("address"), fitting_rule(host_of(F.col("url")), path_of(F.col("url")), rules)["allow"].alias("allow"))
             .where("address is not null and allow is not null").groupBy("address").agg(F.max("allow").alias("allow"))
             .join(groups, "address", "left").groupBy(F.coalesce("component", "address").alias("component"))
             .agg(F.max("allow").alias("allowed")))
    verdict = F.coalesce(F.col("own.allow"), F.col("allowed"), F.lit(True))
    return judged.join(marks, "component", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"),
        F.when(verdict, "allow").otherwise("block").alias("verdict"), "address")


def page_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Every page of the ``pages`` table under the site rules."""
    return judge_pages(spark.read.parquet(os.path.join(path, "pages.parquet")), SITE_RULES)
