"""Allowing and blocking web pages by rules on their address.

A blocked page is often reachable under other addresses: mirrors, mobile
hosts, tracking parameters.  Addresses that redirect to each other or name the
same canonical address form a group, and a block of one of them holds for the
whole group, unless a rule allows one of its members.  Only links that a page
declares put addresses into a group, never a likeness of the addresses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchrank.llm.components import connected_components
from merchrank.llm.expressions import scan
from merchrank.sources.tables import table_path

ALLOW, BLOCK = "allow", "block"
# (verdict, host, start of the path)
RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?i)<link\s[^>]*?rel\s*=\s*["']?canonical\b[^>]*>"""
HREF = r"""(?i)\shref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?i)<meta\s[^>]*?http-equiv\s*=\s*["']?refresh\b[^>]*>"""
REFRESH_URL = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""
AMPERSAND = r"(?i)&(amp|#0*38|#x0*26);"


def host_of(url: Column) -> Column:
    """From the first '://' to the next '/', '?', '#' or the end, with A-Z in
    lower case; empty without '://' and for NULL."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to '?', '#' or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, else NULL.
    A rule fits its host and all subdomains, for paths that start as its own."""
    ranked = sorted(rules, key=lambda r: -len(r[1] + r[2]))
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in ranked]
    return F.coalesce(*fits)


def scheme_of(url: Column) -> Column:
    """What stands before the first '://', with A-Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"^((?s:.*?))://", 1), UPPER, LOWER)


def address_key(url: Column) -> Column:
    """One form for spellings of the same address: they may differ in the case
    of the host, in the fragment, and in an empty path, which means '/'.  NULL
    without a host."""
    host, path = host_of(url), path_of(url)
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host != "", F.concat(scheme_of(url), F.lit("://"), host,
                                       F.when(path == "", "/").otherwise(path), query))


def without_dots(path: Column) -> Column:
    """A path that starts with '/', after following its '.' and '..' steps.

    Read from its end, a '..' removes the next step that isn't removed itself.
    """
    steps = F.split(F.regexp_replace(path, r"^/|(?<=/\.)$|(?<=/\.\.)$", "/"), "/")
    none = F.array().cast("array<string>")

    def step(pending: Column, name: Column) -> tuple[Column, Column]:
        up, stay = name == "..", name == "."
        return (F.when(up, pending + 1).when(stay | (pending == 0), pending).otherwise(pending - 1),
                F.when(up | stay | (pending > 0), none).otherwise(F.array(name)))

    kept = scan(F.reverse(F.slice(steps, 2, F.size(steps))), F.lit(0), step, "string")
    return F.when(F.contains(path, F.lit("/.")), F.concat(
        F.lit("/"), F.array_join(F.reverse(kept), "/"))).otherwise(path)


def linked_address(page: Column, link: Column) -> Column:
    """The full address of a link as written in the html of ``page``; NULL if
    it only points into the page or has no host, as mail addresses have none."""
    link = F.regexp_replace(F.trim(link), AMPERSAND, "&")
    origin = F.concat(scheme_of(page), F.lit("://"), host_of(page))
    place = path_of(page)
    written = F.regexp_extract(link, r"^([^?#]*)", 1)
    rest = F.substring(link, F.length(written) + 1, F.length(link))
    path = F.when(written.startswith("/"), written).otherwise(
        F.concat(F.when(place == "", "/").otherwise(F.regexp_extract(place, r"^((?s:.*)/)", 1)), written))
    return (F.when((link == "") | link.startswith("#"), None)
            .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.when(link.contains("://"), link))
            .when(host_of(page) == "", None)
            .when(link.startswith("//"), F.concat(scheme_of(page), F.lit(":"), link))
            .when(link.startswith("?"), F.concat(origin, place, link))
            .otherwise(F.concat(origin, without_dots(path), rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """(url, other) for the redirect and the canonical link that a page's html
    declares.  Links without a host are completed from the page's address."""
    html = F.col("html")
    declared = F.array(F.regexp_extract(F.regexp_extract(html, CANONICAL, 0), HREF, 1),
                       F.regexp_extract(F.regexp_extract(html, REFRESH, 0), REFRESH_URL, 1))
    # A plain search rules out most pages at once.
    some = html.contains("anonical") | html.contains("CANONICAL") | html.rlike("(?i)http-equiv")
    return (pages.where(some).select("url", F.explode(declared).alias("link")).where(F.col("link") != "")
            .select("url", linked_address(F.col("url"), F.col("link")).alias("other"))
            .where(F.col("other").isNotNull()))


def judge(pages: DataFrame, links: DataFrame,
          rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Add host, path, rule and verdict to pages.

    ``links`` holds (url, other) pairs of addresses that stand for each other.
    A page without a fitting rule is blocked if its group of addresses has a
    member that a rule blocks and none that a rule allows; else it is allowed.
    Pages without a usable address belong to no group.
    """
    placed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url")),
                                "__key": address_key(F.col("url"))})
    placed = placed.withColumn("__rule", rule_of(F.col("host"), F.col("path"), rules))

    pairs = links.select(address_key(F.col("url")).alias("a"), address_key(F.col("other")).alias("b"))
    groups = connected_components(pairs).select(
        F.col("node").alias("__key"), F.col("component").alias("__group"))
    targets = links.select(*[
        e for c in ("url", "other") for e in (
            address_key(F.col(c)).alias(f"k_{c}"),
            rule_of(host_of(F.col(c)), path_of(F.col(c)), rules)["verdict"].alias(f"v_{c}"))])
    ruled = reduce(DataFrame.union, [
        placed.select("__key", F.col("__rule.verdict").alias("v")),
        targets.select("k_url", "v_url"), targets.select("k_other", "v_other")]).where(
            F.col("__key").isNotNull() & F.col("v").isNotNull())
    # Decisions by address first: few rows for each, however many pages it has.
    by_key = ruled.groupBy("__key").agg(F.max(F.col("v") == ALLOW).alias("allowed"))
    in_group = by_key.join(groups, "__key", "left").select(
        F.coalesce("__group", "__key").alias("__group"), "allowed")
    blocked = (in_group.groupBy("__group").agg(F.max("allowed").alias("allowed"))
               .where(~F.col("allowed")).select("__group"))
    blocked_keys = (blocked.select(F.col("__group").alias("__key"))
                    .union(groups.join(blocked, "__group", "left_semi").select("__key"))
                    .distinct().withColumn("__blocked", F.lit(True)))
    # Only pages without a rule need the group's decision.  The others get keys
    # that match nothing and spread over all tasks.
    apart = F.concat(F.lit("//"), F.xxhash64("url").cast("string"))
    return (placed.withColumn("__ask", F.when(F.col("__rule").isNull(), F.col("__key")).otherwise(apart))
            .join(blocked_keys.withColumnRenamed("__key", "__ask"), "__ask", "left")
            .withColumn("rule", F.col("__rule.rule"))
            .withColumn("verdict", F.coalesce(
                "__rule.verdict", F.when(F.col("__blocked"), BLOCK), F.lit(ALLOW)))
            .drop("__ask", "__key", "__rule", "__blocked"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict on every page: page_id, host, path, rule and verdict.  Groups
    come from the links that the pages' own html declares."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    judged = judge(pages.select("page_id", "url"), page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
