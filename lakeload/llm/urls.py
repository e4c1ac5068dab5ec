"""Allow or block web pages by address rules, following redirects and canonical links.

Addresses joined by such links name the same page. A group of them that holds a blocked address is
blocked as a whole, unless a rule explicitly allows one of its members; an address that a rule
fits always follows that rule.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm.graph import connected_components
from lakeload.llm.stored import table

#: Host, path and verdict.
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _ADDRESS, group)


def host(url: Column) -> Column:
    """What follows the first ``://``, A-Z lower-cased; empty for other texts."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    return _part(url, 2)


def _name(url: Column) -> Column:
    """What identifies a page: host, path and query, whatever the scheme or fragment; no path is ``/``."""
    return F.concat(host(url), F.when((host(url) != "") & (path(url) == ""), "/").otherwise(path(url)), _part(url, 3))


def _without_dots(place: Column) -> Column:
    """A path from the root without its ``.`` and ``..`` steps."""
    steps = F.aggregate(F.split(place, "/"), F.array().cast("array<string>"), lambda done, x: F.when(x == ".", done).when(
        x == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(x))))
    return F.concat(F.array_join(steps, "/"), F.when(place.rlike(r"/\.\.?$"), "/").otherwise(""))


def _resolved(target: Column, page: Column) -> Column:
    """The address that a link target without a host names on ``page``."""
    origin = F.regexp_extract(page, r"(?s)^(.*?:)//[^/?#]*", 0)
    place, rest = (F.regexp_extract(target, r"(?s)^([^?#]*)(.*)$", k) for k in (1, 2))
    folder = F.regexp_extract(path(page), r"(?s)^.*/", 0)
    beside = F.concat(F.when(folder == "", "/").otherwise(folder), place)
    same_page = F.concat(origin, path(page), F.when(F.startswith(rest, F.lit("?")), "").otherwise(_part(page, 3)), rest)
    return F.when(place == "", same_page).otherwise(F.concat(origin, _without_dots(F.when(F.startswith(place, F.lit("/")), place).otherwise(beside)), rest))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``source, target`` of the canonical links and immediate redirects that pages declare."""
    html = F.coalesce(html_col, F.lit(""))
    canonical = F.regexp_extract(F.regexp_extract(html, r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0), r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract(html, r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0), r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)
    found = pages.select(F.col(url_col).alias("source"), F.explode(F.array(canonical, refresh)).alias("to")).where("to <> ''")
    target = F.replace("to", F.lit("&amp;"), F.lit("&"))
    return found.select("source", F.when(F.startswith(target, F.lit("//")), F.concat(F.lit("https:"), target))
                        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target).otherwise(_resolved(target, F.col("source"))).alias("target"))


def matching_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``host, path, rule, verdict`` of the longest rule for each distinct address that has one.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    labels = F.split("host", r"\.")
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 1  # no rule has more labels
    suffixes = F.transform(F.sequence(F.greatest(F.size(labels) - (longest - 1), F.lit(1)), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = addresses.select("host", "path").distinct().select("host", "path", F.explode(F.array_distinct(suffixes)).alias("rule_host"))
    fitting = tried.join(rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict"), "rule_host").where(F.startswith("path", "rule_path"))
    rule = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("host", "path").agg(F.max(F.struct(F.length(rule).alias("length"), rule.alias("rule"), "verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, links: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id_col, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` has ``source, target`` urls and may name pages outside the table; ``rules`` has
    ``host, path, verdict``. Null urls and texts that are no address have an empty host and path
    and are allowed. Rows with equal ids or urls keep their own row. Links with a null end or
    between texts that are no addresses are ignored.
    """
    url = F.col(url_col)
    named = pages.select(id_col, host(url).alias("host"), path(url).alias("path"), _name(url).alias("name"))
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).select(
        host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), _name(F.col("url")).alias("name")).where("name <> ''").distinct()
    fits = matching_rules(named.select("host", "path").union(ends.select("host", "path")), rules)
    joined = links.select(_name(F.col("source")).alias("source"), _name(F.col("target")).alias("target")).where("source <> '' AND target <> ''")
    aliases = connected_components(joined, "source", "target")
    decided = aliases.join(ends.join(fits, ["host", "path"]).select(F.col("name").alias("node"), "verdict"), "node")
    blocked = decided.groupBy("component").agg(F.bool_and(F.col("verdict") == "block").alias("blocked")).where("blocked")
    inherited = aliases.join(blocked, "component").select(F.col("node").alias("name"), "blocked").distinct()
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    return (named.join(fits, ["host", "path"], "left").join(inherited, "name", "left")
            .select(id_col, "host", "path", "rule", verdict.alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page, with the rule that decided it if one fits its address."""
    pages = table(spark, tables_dir, "pages")
    return judge_urls(pages, page_links(pages), spark.createDataFrame(RULES, "host string, path string, verdict string"))
