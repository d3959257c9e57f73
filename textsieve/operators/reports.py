"""Reports over a run and dashboard queries over the published table.

Every report is an aggregation with map-side partial aggregation; top-k
reports sort then limit, which Spark plans as a partial top-k per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.operators.exact import text_key

# Lower edges of the reported similarity bands, highest first; everything
# below the last edge is reported in the lowest band.
SIMILARITY_BANDS = [(0.95, "0.95-1.00"), (0.90, "0.90-0.95"), (0.85, "0.85-0.90")]
LOWEST_BAND = "0.75-0.85"


def similarity_band(sim: Column) -> Column:
    expr = None
    for edge, label in SIMILARITY_BANDS:
        expr = (F.when(sim >= F.lit(edge), F.lit(label)) if expr is None
                else expr.when(sim >= F.lit(edge), F.lit(label)))
    return expr.otherwise(F.lit(LOWEST_BAND))


def similarity_bands(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy(similarity_band(F.col("jaccard_similarity")).alias("similarity_band"))
        .agg(F.count(F.lit(1)).alias("pair_count"))
        .orderBy(F.desc("similarity_band"))
    )


def removed_by_domain(removed: DataFrame) -> DataFrame:
    return (
        removed.groupBy(tx.domain_of("removed_url").alias("removed_domain"))
        .agg(F.count(F.lit(1)).alias("removed_docs"))
        .orderBy(F.desc("removed_docs"), F.asc("removed_domain"))
    )


def cross_domain_pairs(described: DataFrame) -> DataFrame:
    return described.agg(
        F.count(F.when(F.col("domain_a") != F.col("domain_b"), 1)).alias("cross_domain_pairs")
    )


def top_counts(df: DataFrame, key: str, limit: int, count_name: str = "doc_count") -> DataFrame:
    """The ``limit`` keys with most rows, count descending then key."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(F.desc(count_name), F.asc(key))
        .limit(limit)
    )


def top_domains(final: DataFrame, limit: int = 15) -> DataFrame:
    """Document count of the ``limit`` largest non-NULL domains, ties
    settled by domain."""
    return top_counts(final, "domain", limit)


def docs_by_date(final: DataFrame) -> DataFrame:
    return (
        final.where(F.col("crawl_date").isNotNull())
        .groupBy("crawl_date")
        .agg(F.count(F.lit(1)).alias("doc_count"))
        .orderBy("crawl_date")
    )


def summary_stats(final: DataFrame) -> DataFrame:
    return final.agg(
        F.count(F.lit(1)).alias("total_docs"),
        F.count_distinct("domain").alias("unique_domains"),
        F.count_distinct("crawl_date").alias("crawl_dates"),
        F.avg("text_len").cast("double").alias("avg_text_length"),
    )


def preview(df: DataFrame, order: list[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n (top-k, then a
    window over at most n rows)."""
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *df.columns
    )


def stage_table(counts: list[tuple[str, DataFrame]]) -> DataFrame:
    """One (stage, row_count) row per named DataFrame, from one union."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("stage"), "row_count") for name, df in counts]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_rows(section: str, counts: DataFrame, item: Column, value: str) -> DataFrame:
    """``counts`` as rows of (section, item, value); a NULL item is ''."""
    return counts.select(F.lit(section).alias("section"), F.coalesce(item, F.lit("")).alias("item"),
                         F.col(value).cast("long").alias("value"))


def duplication_breakdown(clean: DataFrame, survivors: DataFrame, removed_ids: DataFrame,
                          numbered: DataFrame, key: str, key_expr_clean: Column,
                          key_expr_numbered: Column) -> DataFrame:
    """Per key: cleaned rows, exact copies removed, near copies removed,
    kept, and the share removed.  The three inputs are tagged and counted in
    one aggregation, which also groups a NULL key as one group."""
    tagged = (
        clean.select(key_expr_clean.alias(key), F.lit(0).alias("_kind"))
        .unionByName(survivors.select(key_expr_clean.alias(key), F.lit(1).alias("_kind")))
        .unionByName(
            numbered.join(removed_ids, "doc_id", "left_semi").select(
                key_expr_numbered.alias(key), F.lit(2).alias("_kind"))
        )
    )
    counts = tagged.groupBy(key).agg(
        F.count(F.when(F.col("_kind") == 0, 1)).alias("docs"),
        F.count(F.when(F.col("_kind") == 1, 1)).alias("_surv"),
        F.count(F.when(F.col("_kind") == 2, 1)).alias("near_removed"),
    )
    exact_removed = F.col("docs") - F.col("_surv")
    kept = F.col("docs") - exact_removed - F.col("near_removed")
    return counts.where(F.col("docs") > 0).select(
        key,
        "docs",
        exact_removed.alias("exact_removed"),
        "near_removed",
        kept.alias("kept"),
        (F.lit(1.0) - kept / F.col("docs")).cast("double").alias("duplicate_share"),
    )


def crawl_overlap(published: DataFrame) -> DataFrame:
    """Rows of a crawl whose normalized text was already published by an
    earlier crawl (crawl ids order in time), with the first such crawl.

    The earliest crawl per text is a partial aggregation, so a text repeated
    across a third of the table collapses map-side before the shuffle."""
    keyed = published.select("crawl_id", "doc_id", "source_file", "domain", "url", text_key())
    first = keyed.groupBy("_key").agg(F.min("crawl_id").alias("first_crawl_id"))
    later = keyed.join(first, "_key").where(F.col("crawl_id") > F.col("first_crawl_id"))
    return later.select("crawl_id", "doc_id", "source_file", "domain", "url", "first_crawl_id")


def mirrored_domains(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every two domains with common content: how many texts each has, how
    many of them the other has too (equal or similar), and the larger share.

    ``members`` holds distinct (``domain``, ``doc_id``) with one id per text,
    ``pairs`` the similar ids (``doc_id_a``, ``doc_id_b``)."""
    same = members.select(F.col("doc_id").alias("x"), F.col("doc_id").alias("y")).distinct()
    links = same.union(pairs.select("doc_id_a", "doc_id_b")).union(pairs.select("doc_id_b", "doc_id_a"))
    own = members.select(F.col("domain").alias("own"), F.col("doc_id").alias("x"))
    other = members.select(F.col("domain").alias("other"), F.col("doc_id").alias("y"))
    shared = (own.join(links, "x").join(other, "y").filter(F.col("own") != F.col("other"))
              .select("own", "other", "x").distinct()
              .groupBy("own", "other").agg(F.count(F.lit(1)).alias("shared")))
    # Both directions of two domains meet in one row.
    first = F.col("own") < F.col("other")
    both = shared.groupBy(F.least("own", "other").alias("domain_a"), F.greatest("own", "other").alias("domain_b")).agg(
        F.max(F.when(first, F.col("shared"))).alias("shared_a"), F.max(F.when(~first, F.col("shared"))).alias("shared_b"))
    sizes = members.groupBy("domain").agg(F.count(F.lit(1)).alias("texts"))
    size = lambda side: sizes.select(F.col("domain").alias(f"domain_{side}"), F.col("texts").alias(f"texts_{side}"))
    return both.join(size("a"), "domain_a").join(size("b"), "domain_b").select(
        "domain_a", "domain_b", "texts_a", "texts_b", "shared_a", "shared_b",
        F.greatest(F.col("shared_a") / F.col("texts_a"), F.col("shared_b") / F.col("texts_b")).alias("mirror_share"))
