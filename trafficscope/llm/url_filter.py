"""URL allow and block lists that also reach aliases of a page.

A page is often reachable by several addresses. Redirects and canonical links connect them, and a
decision for one address holds for all that are connected with it, whether or not the address itself
is in the table: an explicit allow rule anywhere in the group wins over block rules. A page's own rule always comes first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficscope.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _linked(html: Column, tag: str, kind: str, attribute: str) -> Column:
    """``attribute`` of the first ``tag`` that is of this ``kind``, however long the tag is; empty if there is none."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(rf"(?i)<{tag}\b[^>]*>"), F.lit(0)), lambda t: F.rlike(t, F.lit(rf"(?i)\b{kind}\b")))
    return F.regexp_extract(F.coalesce(F.get(tags, F.lit(0)), F.lit("")), rf"(?i)\b{attribute}\s*=\s*[\"']?([^\"'\s>]+)", 1)


def host_of(url: Column) -> Column:
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this one; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit(f".{domain}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _query_of(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)


def _plain_path(path: Column) -> Column:
    """The path with ``.`` and ``..`` steps carried out."""
    steps = F.split(F.regexp_replace(path, r"/\.{1,2}$", "$0/"), "/")
    up = lambda done: F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == "..", up(done)).when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(F.contains(path, F.lit("/.")), F.array_join(walked, "/")).otherwise(path)


def _address(url: Column) -> Column:
    """Number of an address without scheme, fragment and closing slash; null without a host."""
    return F.when(host_of(url) != "", F.xxhash64(host_of(url), F.rtrim(_plain_path(path_of(url)), F.lit("/")), _query_of(url)))


def _resolved(target: Column, url: Column) -> Column:
    """The whole address that a link in the page ``url`` leads to; null if there is no link or the page has no host."""
    link = F.regexp_replace(target, "(?i)&(amp|#38|#x26);", "&")
    path, begins = path_of(url), lambda start: F.startswith(link, F.lit(start))
    folder = F.regexp_extract(path, r"(?s)^(.*/)", 1)
    rest = (F.when(begins("/"), link).when(begins("?"), F.concat(path, link)).when(begins("#"), F.concat(path, _query_of(url)))
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), link)))
    return (F.when(link == "", None).when(F.rlike(link, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), link).when(begins("//"), F.concat(F.lit("http:"), link))
            .when(host_of(url) != "", F.concat(F.lit("http://"), host_of(url), rest)))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url, html)``.

    ``rules`` maps ``host/path`` beginnings to ``allow`` or ``block``. Without a rule of its own a
    page takes the verdict of its aliases, and is allowed if they have none. A null url, or one
    without ``://``, has an empty host and path and no aliases. Repeated rows are all returned.
    """
    url, html = F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit(""))
    targets = F.array(_linked(html, "link", r"rel\s*=\s*[\"']?canonical", "href"), _linked(html, "meta", r"http-equiv\s*=\s*[\"']?refresh", "url"))
    place = lambda u: F.struct(_address(u).alias("address"), host_of(u).alias("host"), _plain_path(path_of(u)).alias("path"))
    links = F.filter(F.transform(F.transform(targets, lambda t: _resolved(t, url)), place), lambda t: t["address"].isNotNull())
    action = reduce(lambda rest, rule: F.when(F.col("rule") == rule, F.lit(rules[rule])).otherwise(rest), rules, F.lit(None).cast("string"))
    decided = lambda places: places.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("action", action)
    judged = decided(pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), _address(url).alias("address"), links.alias("links")))
    linked = judged.filter("address is not null").select(F.col("address").alias("a"), F.explode("links").alias("t"))
    groups = connected_components(linked.select("a", F.col("t.address").alias("b")))
    # the smaller word is "allow", which wins over "block"
    known = (judged.select("address", "action").union(decided(linked.select("t.*")).select("address", "action"))
             .filter("address is not null and action is not null").groupBy("address").agg(F.min("action").alias("action")))
    group = F.coalesce("component", "address").alias("grp")
    shared = known.join(groups, known.address == groups.node, "left").select(group, "action").groupBy("grp").agg(F.min("action").alias("alias_action"))
    judged = judged.join(groups, judged.address == groups.node, "left").withColumn("grp", group)
    return (judged.join(shared, "grp", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("action", "alias_action", F.lit("allow")).alias("verdict")))
