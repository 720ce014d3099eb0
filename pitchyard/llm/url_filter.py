"""Block or allow pages by URL rules, and carry the decisions over to aliases.

A page may be reached by many addresses: with tracking parameters or a
fragment, over a redirect, or under the address it names as canonical.  All
addresses of such a group are equivalent.  Where no rule fits a page itself,
it is allowed if a rule allows one of its aliases, else blocked if a rule
blocks one, else allowed.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchyard.llm.components import connected_components
from pitchyard.llm.tables import read_table, written

RULE_SCHEMA = "rule_host string, rule_path string, verdict string"

#: Host with its subdomains, start of the path, verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_BASE = r"""(?is)<base\b[^>]*\bhref\s*=\s*["']?([^"'>\s]+)"""
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.\-]*:"


def _after_scheme(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased; empty if there is none."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What stands between the host and the query or fragment; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def address_of(url: Column) -> Column:
    """``url`` without scheme, fragment, tracking parameters and closing slash; null if it has no host."""
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    told = F.array_join(F.filter(F.split(query, "&"), lambda part: (part != "") & ~part.rlike("^(utm_[^=]*|ref)(=|$)")), "&")
    address = F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), F.when(told != "", F.concat(F.lit("?"), told)).otherwise(""))
    return F.when(host_of(url) != "", address)


def resolved(link: Column, url: Column) -> Column:
    """The URL that ``link`` means on the page ``url``; null if it names no other page."""
    site, folder = F.concat(F.lit("http://"), host_of(url)), F.regexp_replace(path_of(url), "[^/]*$", "")
    whole = (
        F.when(link.rlike(_SCHEME + "//"), link)
        .when(link.rlike(_SCHEME) | link.rlike("^(#|$)"), F.lit(None))
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.startswith("?"), F.concat(site, path_of(url), link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )

    def step(done: Column, part: Column) -> Column:
        up = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", done).otherwise(F.concat(done, F.array(part)))

    path = F.aggregate(F.split(path_of(whole), "/"), F.array().cast("array<string>"), step)
    return F.concat(F.regexp_extract(whole, "^[^/]*//[^/?#]*", 0), F.array_join(path, "/"), F.regexp_extract(whole, r"(?s)^[^?#]*(.*)$", 1))


def declared_targets(url: Column, html: Column) -> Column:
    """All different addresses that a page redirects to or names as canonical."""
    html = F.coalesce(html, F.lit(""))

    def links(tag: str, attribute: str) -> Column:
        value = rf"""(?is)\b{attribute}\s*=\s*["']?([^"'>\s]+)"""
        return F.transform(F.regexp_extract_all(html, F.lit(tag), F.lit(0)), lambda found: F.regexp_extract(found, value, 1))

    base = F.coalesce(resolved(F.regexp_extract(html, _BASE, 1), url), url)
    declared = F.concat(links(_REFRESH, "url"), links(_CANONICAL, "href"))
    targets = F.flatten(F.transform(F.array(base), lambda base: F.transform(declared, lambda link: address_of(resolved(link, base)))))
    return F.array_distinct(F.filter(F.coalesce(targets, F.array().cast("array<string>")), lambda target: target.isNotNull()))


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """For each different (host, path) of ``places``, the longest rule that fits, if any does.

    A rule fits its host and all subdomains if the path starts with the
    rule's.  The host is looked up once for each of its parent domains, so the
    cost does not depend on the number of rules.
    """
    labels = F.size(F.split("host", r"\."))
    parents = F.transform(F.sequence(F.lit(1), labels), lambda kept: F.call_function("substring_index", F.col("host"), F.lit("."), -kept))
    found = places.select("host", "path").distinct().withColumn("rule_host", F.explode(parents)).join(rules, "rule_host")
    rule = F.concat("rule_host", "rule_path")
    longest = F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), F.col("verdict").alias("ruled")))
    return found.where(F.col("path").startswith(F.col("rule_path"))).groupBy("host", "path").agg(longest.alias("best")).select("host", "path", "best.rule", "best.ruled")


def judge_pages(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Return ``id_col``, host, path, rule and verdict (allow or block) for every row of ``pages``.

    A page's own rule always decides; its aliases count only without one.
    Pages without a host have no aliases and are allowed.  Repeated rows get
    repeated results.
    """
    url = F.col(url_col)
    read = written(
        pages.select(
            id_col, host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("address"), declared_targets(url, F.col(html_col)).alias("targets")
        ),
        "pages",
    )
    links = read.select(F.col("address").alias("src"), F.explode("targets").alias("dst"))
    groups = connected_components(links)
    named = F.concat(F.lit("http://"), F.col("dst"))
    places = read.select("address", "host", "path").unionAll(links.select("dst", host_of(named), F.concat(path_of(named), F.lit("/"))))
    fitted = written(fitting_rules(places, rules), "fitted-rules")
    known = places.where("address is not null").distinct().join(fitted, ["host", "path"])
    rooted = known.join(groups, known["address"] == groups["node"], "left").select(F.coalesce("root", "address").alias("root"), "ruled")
    verdicts = rooted.groupBy("root").agg(F.min("ruled").alias("inherited"))  # allow comes before block
    members = read.select("address").where("address is not null").distinct().join(groups, F.col("address") == groups["node"], "left")
    inherited = members.select("address", F.coalesce("root", "address").alias("root")).join(verdicts, "root").select("address", "inherited")
    return (
        read.join(fitted, ["host", "path"], "left")
        .join(inherited, "address", "left")
        .select(id_col, "host", "path", "rule", F.coalesce("ruled", "inherited", F.lit("allow")).alias("verdict"))
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page of ``folder`` by ``RULES`` and the aliases its HTML declares."""
    return judge_pages(read_table(spark, folder, "pages"), spark.createDataFrame(RULES, RULE_SCHEMA))
