"""Allowing and blocking URLs by host and path rules, and blocking the aliases of blocked URLs.

URLs that redirect to each other or name each other as canonical are aliases: the connected components of those
links.  An alias that no rule covers takes the decision of the rules for its component.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.llm.components import connected_components
from basketlens.llm.urls import url_host, url_path

_HEAD_TAGS = r"(?is)<(?:link|meta)\b[^>]*>"
_CANONICAL = r"(?is)\brel\s*=\s*[\"']?canonical\b"
_REFRESH = r"(?is)\bhttp-equiv\s*=\s*[\"']?refresh\b"
_HREF = r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)"


def _without_dots(path: Column) -> Column:
    """Resolve the segments ``.`` and ``..`` of a path that starts with a slash."""
    # A dot segment at the end names a folder.
    segments = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    resolved = F.aggregate(
        segments,
        F.array().cast("array<string>"),
        lambda done, segment: F.when(segment == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(segment == ".", done)
        .otherwise(F.concat(done, F.array(segment))),
    )
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(resolved, "/")).otherwise(path)


def _absolute(target: Column, url: Column) -> Column:
    """``target`` as a browser resolves it on the page at ``url``; null for schemes without a host, such as mailto."""
    scheme = F.regexp_extract(url, r"^[^:/?#]+:", 0)
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    page = F.regexp_extract(url, r"(?s)^[^?#]*", 0)
    folder = F.regexp_extract(url, r"(?s)^[^:/?#]+://[^/?#]*(/[^?#]*/|/)", 1)
    path = F.regexp_extract(target, r"(?s)^[^?#]*", 0)
    query = F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    full_path = F.when(path.startswith("/"), path).otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(scheme, target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (target == ""), F.lit(None))
        .when(target.startswith("?"), F.concat(page, target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(url, r"(?s)^[^#]*", 0), target))
        .otherwise(F.concat(site, _without_dots(full_path), query))
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` of the canonical links and refresh redirects in the heads of ``pages``."""
    head = F.substring_index(F.regexp_replace("html", r"(?i)<body\b", "<body"), "<body", 1)
    tags = pages.where(F.col("url").contains("://")).select(
        "url", F.explode(F.regexp_extract_all(head, F.lit(_HEAD_TAGS), F.lit(0))).alias("tag")
    )
    target = F.when(F.col("tag").rlike(_CANONICAL), F.regexp_extract("tag", _HREF, 1)).when(
        F.col("tag").rlike(_REFRESH), F.regexp_extract("tag", _REFRESH_URL, 1)
    )
    target = _absolute(F.replace(target, F.lit("&amp;"), F.lit("&")), F.col("url"))
    return tags.select(F.col("url").alias("source"), target.alias("target")).where("target is not null")


def _matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule for each url that has one; of equally long ones, one that allows."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    keyed = urls.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    keyed = keyed.select("url", "path", F.explode(suffixes).alias("rule_host"))
    fitting = keyed.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule), F.col("verdict") == "allow", rule.alias("rule"), "verdict")).alias("best")
    return fitting.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``allow`` or ``block`` the ``url`` of every row of ``pages`` (``page_id``, ``url``, ``html``).

    ``rules`` has ``rule_host``, ``rule_path`` and ``verdict``.  A rule fits its host and all its subdomains if the
    path starts with the rule's; the longest one that fits decides.  A URL without a rule is blocked if an alias has
    a rule that blocks it and none has a rule that allows it; otherwise it is allowed.  Aliases come from links in
    the pages and from ``redirects`` (``source``, ``target``), for instance from a crawler's log.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict`` for every row.  A null URL
    or one without ``://`` has an empty host and path, fits no rule and is allowed.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("source", "target").where("source is not null and target is not null"))
    aliases = connected_components(links, "source", "target").withColumnRenamed("node", "url")
    urls = pages.select("url").union(aliases.select("url")).where("url is not null").distinct()
    ruled = _matching_rules(urls, rules)
    decided = aliases.join(ruled, "url").groupBy("component").agg(F.min("verdict").alias("alias_verdict"))
    inherited = aliases.join(decided, "component").select("url", "alias_verdict")
    return (
        pages.select("page_id", "url")
        .join(ruled, "url", "left")
        .join(inherited, "url", "left")
        .select(
            "page_id",
            url_host(F.col("url")).alias("host"),
            url_path(F.col("url")).alias("path"),
            "rule",
            F.coalesce("verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        )
    )
