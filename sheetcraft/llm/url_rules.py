"""Allow or block web pages by address, following pages to their other addresses.

Rules name a host and the start of a path; the longest fitting rule decides.
A page without a rule takes the decision of its aliases: addresses linked by
redirects and canonical links form connected components, and a block anywhere
in a component holds for all of it, unless some address in it is explicitly
allowed.  Pages that nothing speaks against are allowed.

Everything here is DataFrame operations; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sheetcraft.llm.components import connected_components
from sheetcraft.llm.scratch import Scratch
from sheetcraft.plans.tables import read_table

#: (verdict, host, start of the path)
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"),
         ("allow", "org", "/fr/")]

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = "://([^/?#]*)([^?#]*)"
CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""")


def host_of(url: Column) -> Column:
    """The host with A-Z lower-cased; empty for a null url or one without a scheme."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct(verdict, rule)``, or null; a tie goes to the allowing rule."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))
    return F.coalesce(*(
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
               F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule")))
        for verdict, name, start in ordered))


def without_dots(path: Column) -> Column:
    """The path after following its ``.`` and ``..`` parts."""
    def follow(kept: Column, part: Column) -> Column:
        up = F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))
        return F.when(part == "..", up).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))

    parts = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), follow)
    return F.when(path.contains("/."), F.array_join(parts, "/")).otherwise(path)


def node_of(url: Column) -> Column:
    """A number for the page behind a url; null for a null url or one without a scheme, which names no page.

    Scheme, fragment, a leading ``www.`` and a closing slash make no difference.
    """
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    page = F.xxhash64(F.regexp_replace(host_of(url), r"^www\.", ""),
                      F.regexp_replace(without_dots(path_of(url)), "/$", ""), query)
    return F.when(url.contains("://"), page)


def resolved(target: Column, url: Column) -> Column:
    """The whole url that a link target on the page ``url`` means; null if it is no web address (``mailto:``)."""
    target = F.regexp_replace(target, "(?i)&(amp|#38|#x26);", "&")
    site = F.regexp_extract(url, "^([^:/?#]+://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(url), "^(.*/)", 1)
    return (F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
            .when(target.startswith("//"), F.concat(F.regexp_extract(url, "^([^:/?#]+:)", 1), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.startswith("?"), F.concat(site, path_of(url), target))
            .when(target.startswith("#"), url)
            .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target)))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(url, target)`` of every canonical link and redirect that a page declares, with whole target urls."""
    url, html = F.col(url_col), F.col(html_col)
    targets = F.explode(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1)))
    links = pages.where(url.contains("://")).select(url.alias("url"), targets.alias("target")).where("target != ''")
    return links.select("url", resolved(F.col("target"), F.col("url")).alias("target")).dropna()


def judge(pages: DataFrame, links: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id",
          url_col: str = "url") -> DataFrame:
    """``(id, host, path, rule, verdict)`` of every row; ``links`` has columns ``url`` and ``target``.

    Repeated rows and ids stay.  A page whose url is null or has no scheme has
    no rule and no alias and is allowed.
    """
    scratch = Scratch(pages.sparkSession, "urls")
    links = scratch.keep(links.distinct(), "links")
    groups = scratch.keep(connected_components(
        links.select(node_of(F.col("url")).alias("u"), node_of(F.col("target")).alias("v")), scratch), "aliases")

    def ruled(frame: DataFrame) -> DataFrame:
        url = F.col("url")
        frame = frame.withColumns({"host": host_of(url), "path": path_of(url), "node": node_of(url)})
        return frame.withColumn("found", rule_of(F.col("host"), F.col("path"), rules))

    asked = ruled(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")))
    known = asked.select("node", "found.verdict").union(
        ruled(links.select(F.col("target").alias("url"))).select("node", "found.verdict")).where("verdict is not null")
    # "allow" sorts before "block", so the least verdict of a group honours an explicit allow.
    by_node = known.groupBy("node").agg(F.min("verdict").alias("verdict"))
    by_group = by_node.join(groups, "node").groupBy("component").agg(F.min("verdict").alias("verdict"))
    inherited = groups.join(by_group, "component").select("node", "verdict")
    alone = by_node.join(groups, "node", "left_anti")
    decided = inherited.union(alone).withColumnRenamed("verdict", "inherited")
    return asked.join(decided, "node", "left").select(
        "id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("url").isNotNull(), F.col("inherited")), F.lit("allow"))
        .alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every page under the standing rules."""
    pages = read_table(spark, data_dir, "pages")
    return judge(pages, page_links(pages), RULES).withColumnRenamed("id", "page_id")
