"""Decide by their addresses which pages to keep.

Written rules come first. What they leave open is decided by path templates:
the paths of each host form a tree in which segments that vary, such as article
numbers, become wildcards. Branches of one form that differ no more than chance
explains are merged. Pages on which the rules' verdicts differ, or of which only
some have one, are in separate trees, so a rule never reaches further than it is
written. Some pages are judged by their content, and a template is rejected if too
few of its judged pages are good. Everything is a DataFrame expression; the pages'
paths are written to the work folder once for each level of the trees.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A segment stays literal with so many pages that are also this share of its parent's.
LEAST_PAGES, LEAST_SHARE = 5, 0.02
# Branches whose shares differ by fewer standard errors are merged.
ERRORS = 3.0
# Least share of good pages, each template counting one good and one bad page more than it has.
# So it takes four bad ones, and none that is good, to reject a template.
LEAST_PURITY = 0.2
# One page in so many is judged by its content, and no more than about MOST_JUDGED in all.
JUDGED_ONE_IN, MOST_JUDGED = 8, 5_000_000
# A good page has so many letters of text, and no more than this share of them in links.
LEAST_LETTERS, MOST_LINKED = 100, 0.5
# What a path tree is for: a host, and the rules' verdict on its pages.
TREE = ("host", "_ruled")

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Sites and sections that are always or never wanted: (host, path, verdict).
SITE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of an address; both are empty if it is null or has no ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, rest, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _rule(rules: tuple[tuple[str, str, str], ...]) -> Column:
    """The longest rule whose host is the page's or a parent of it, and whose path the page's begins with."""
    if not rules:
        return F.lit(None).cast("struct<rule:string,verdict:string>")
    found = [F.when(F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(path),
                    F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict")))
             for host, path, verdict in sorted(rules, key=lambda r: (-len(r[0] + r[1]), r))]
    return F.coalesce(*found)


def _templates(pages: DataFrame) -> DataFrame:
    """Adds each page's path template, found level by level from the root of its tree to where no segment can be literal."""
    from auditlake.llm.stored import stored
    left, ended, level = pages.withColumns({"template": F.lit(""), "_segments": F.filter(F.split("path", "/"), lambda s: s != "")}), [], 0
    while True:
        left = stored(left, "paths")
        ended.append(left.where(F.size("_segments") <= level))
        left = left.where(F.size("_segments") > level).withColumn("_next", F.get("_segments", F.lit(level)))
        nodes = left.groupBy(*TREE, "template", "_next").agg(F.count("*").alias("n"))
        parents = nodes.groupBy(*TREE, "template").agg(F.sum("n").alias("all")).where(F.col("all") >= LEAST_PAGES)
        if parents.isEmpty():
            rest = F.repeat(F.lit("/*"), F.size("_segments") - level)
            ended.append(left.withColumn("template", F.concat("template", rest)).drop("_next"))
            return reduce(DataFrame.unionByName, ended).drop("_segments")
        literal = nodes.where(F.col("n") >= LEAST_PAGES).join(parents, [*TREE, "template"]).where(
            F.col("n") >= LEAST_SHARE * F.col("all")).select(*TREE, "template", "_next", F.lit(True).alias("_literal"))
        left = left.join(literal, [*TREE, "template", "_next"], "left").withColumn("template", F.concat(
            "template", F.lit("/"), F.when(F.col("_literal"), F.col("_next")).otherwise("*"))).drop("_literal", "_next")
        level += 1


def _differ(part: str, n: Column, others: str, m: Column) -> Column:
    """Whether a share of n pages and one of m others differ by more than chance explains, with no division."""
    n, m, p, q = (c.cast("double") for c in (n, m, F.col(part), F.col(others)))
    return (p * m - q * n) ** 2 * (n + m) > ERRORS**2 * (p + q) * (n + m - p - q) * n * m


def _rejected(found: DataFrame) -> DataFrame:
    """(tree, template, group, purity, rejected): the group of branches that a template was merged into, and what it is worth."""
    counts = found.groupBy(*TREE, "template").agg(
        F.count("*").alias("n"), F.sum(F.col("good").cast("long")).alias("good"), F.sum((~F.col("good")).cast("long")).alias("bad"))
    counts = counts.na.fill(0, ["good", "bad"]).withColumn("form", F.regexp_replace("template", "[^/]+", "*"))
    sums = counts.groupBy(*TREE, "form").agg(F.sum("n").alias("n_all"), F.sum("good").alias("good_all"), F.sum("bad").alias("bad_all"))
    side = counts.join(sums, [*TREE, "form"]).withColumns({"good_rest": F.col("good_all") - F.col("good"), "bad_rest": F.col("bad_all") - F.col("bad")})
    n, rest = F.col("n"), F.col("n_all") - F.col("n")
    apart = _differ("good", n, "good_rest", rest) | _differ("bad", n, "bad_rest", rest)
    grouped = side.withColumn("group", F.when(apart, F.col("template")).otherwise(F.concat(F.lit("merged "), "form")))
    purity = (F.sum("good") + 1) / (F.sum("good") + F.sum("bad") + 2)
    worth = grouped.groupBy(*TREE, "group").agg(purity.alias("purity"), (purity < LEAST_PURITY).alias("rejected"))
    return grouped.select(*TREE, "template", "group").join(worth, [*TREE, "group"])


def filter_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...], judged: Column | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, template, purity): whether to keep each page, and why.

    ``pages`` has ``page_id`` and ``url``; other columns don't matter, and each row is judged by itself. ``rules`` are
    (host, path, verdict); of equally long ones that fit, the first in alphabetical order wins. ``judged`` tells for a
    page whether it is good, or null; the judged pages should be a random sample. Where no rule fits, a judged page is kept if it is good, and the others are kept
    unless their template is rejected; so without ``judged``, all of them are. purity is that of the pages with the same
    template and the same verdict by rule. Addresses without a host share one empty template.
    """
    host, path = split_url(F.col("url"))
    known = pages.select("page_id", host.alias("host"), path.alias("path"), (F.lit(None).cast("boolean") if judged is None else judged).alias("good"))
    known = known.withColumn("_rule", _rule(rules)).withColumns({
        "good": F.coalesce("good", F.col("_rule.verdict") == "allow"), "_ruled": F.coalesce("_rule.verdict", F.lit(""))})
    found = _templates(known)
    return found.join(_rejected(found), [*TREE, "template"], "left").select(
        "page_id", "host", "path", "_rule.rule", F.coalesce(
            "_rule.verdict", F.when(F.coalesce(~F.col("good"), "rejected"), "block").otherwise("allow")).alias("verdict"), "template", "purity")


def judge_pages(html: Column) -> Column:
    """Whether a page has text of its own, and not mainly links; null for a page without any letter of source."""
    def letters(text: Column) -> Column:
        return F.length(F.regexp_replace(text, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>|[^\p{L}]", ""))
    linked = letters(F.array_join(F.regexp_extract_all(html, F.lit(r"(?s)<a\b[^>]*>(.*?)</a>"), 1), ""))
    return F.when(html.rlike(r"\p{L}"), (letters(html) >= LEAST_LETTERS) & (linked <= MOST_LINKED * letters(html)))


def corpus_url_filter(spark, data_dir: str) -> DataFrame:
    """The verdict on every page's address, with templates learned from the content of a sample of pages."""
    from auditlake.sources.tables import read_table
    pages = read_table(spark, data_dir, "pages")
    share = min(1 / JUDGED_ONE_IN, MOST_JUDGED / max(1, pages.count()))
    chosen = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) < int(share * (1 << 30))
    return filter_urls(pages, SITE_RULES, F.when(chosen, judge_pages(F.col("html"))))
