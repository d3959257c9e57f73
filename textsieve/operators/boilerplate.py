"""Site boilerplate: lines such as menus and footers that many pages of one site
share.

Lines are counted by a hash, once for each page, so only short rows are shuffled
and a footer on every page of a huge site shrinks before it meets the others.  A
site has few such lines: with ``min_share`` of the pages needed for each, no more
than the lines of an average page divided by ``min_share``.  They are therefore
kept as one list for each site, and a page's text is filtered in place.

Lines are compared without spaces, tabs and carriage returns at their ends; blank
lines never count.  A page is a URL, however often it was fetched.  Documents
without a site (no http address) stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.operators.clean import with_domain
from textsieve.storage import materialize

MIN_PAGES = 5
MIN_SHARE = 0.3


def _bare(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _lines(text: str | Column) -> Column:
    return F.split(text, "\n")


def boilerplate_keys(docs: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``domain``, ``line_key``, ``pages`` with that line and ``site_pages`` in
    all, for lines on at least ``min_pages`` pages and ``min_share`` of a site's."""
    pages = with_domain(docs).filter(F.col("domain") != "").select("domain", F.xxhash64("url").alias("page"), "text")
    sites = pages.groupBy("domain").agg(F.count_distinct("page").alias("site_pages")).filter(F.col("site_pages") >= min_pages)
    keys = F.transform(F.filter(_lines("text"), lambda line: _bare(line) != ""), lambda line: F.xxhash64(_bare(line)))
    counts = (pages.select("domain", "page", F.explode(F.array_distinct(keys)).alias("line_key"))
              .groupBy("domain", "line_key").agg(F.count_distinct("page").alias("pages")).filter(F.col("pages") >= min_pages))
    return counts.join(sites, "domain").filter(F.col("pages") >= F.lit(min_share) * F.col("site_pages"))


def site_boilerplate(docs: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """The boilerplate lines of each site, to look over before removing them:
    ``domain``, ``line``, ``pages``, ``site_pages``."""
    found = materialize(boilerplate_keys(docs, min_pages, min_share), "boilerplate")
    sites = with_domain(docs).join(found.select("domain").distinct(), "domain", "left_semi")
    lines = sites.select("domain", F.explode(F.transform(_lines("text"), _bare)).alias("line"))
    lines = lines.withColumn("line_key", F.xxhash64("line")).join(found, ["domain", "line_key"])
    return lines.select("domain", "line", "pages", "site_pages").distinct()


def remove_boilerplate(docs: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without their sites' boilerplate lines, with ``text_len`` brought
    up to date and ``removed_lines`` added.  No document is dropped: one that
    was nothing but boilerplate is left with an empty text."""
    found = materialize(boilerplate_keys(docs, min_pages, min_share), "boilerplate")
    sites = found.groupBy("domain").agg(F.collect_set("line_key").alias("_keys"))
    joined = with_domain(docs, name="_domain").join(sites.withColumnRenamed("domain", "_domain"), "_domain", "left")
    own = lambda line: (_bare(line) == "") | ~F.array_contains("_keys", F.xxhash64(_bare(line)))
    kept = joined.withColumn("_kept", F.when(F.col("_keys").isNotNull(), F.filter(_lines("text"), own)))
    removed = F.coalesce(F.size(_lines("text")) - F.size("_kept"), F.lit(0))
    changed = kept.withColumn("removed_lines", F.when(F.col("_kept").isNull(), 0).otherwise(removed)).withColumn(
        "text", F.when(F.col("removed_lines") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
    length = F.when(F.col("removed_lines") > 0, F.char_length("text").cast("long")).otherwise(F.col("text_len"))
    return changed.withColumn("text_len", length).select(*docs.columns, "removed_lines")
