"""Exact deduplication on the normalized text.

Grouping is by the SHA-256 of ``text_norm``, so no long text is sorted or
compared as a key, with partial (map-side) aggregation: a text
copied into a third of all rows collapses to one row per input partition
before the shuffle; nothing collects a group's rows except the member list
of the duplicate-group report, whose definition is that list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SURVIVOR_KEYS = ["source_file", "url", "record_no", "text"]


def text_key() -> Column:
    """What stands for ``text_norm`` as a grouping key."""
    return F.sha2("text_norm", 256).alias("_key")


def exact_dedup(clean: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per ``text_norm``: the row least in (source_file, url,
    record_no, text), NULLs first.  ``min`` over a struct compares fields in
    order with NULLs first, and is computed partially before the shuffle.
    ``with_copies`` adds ``n_copies``, the rows that share the key."""
    payload = _SURVIVOR_KEYS + ["text_len", "domain", "text_norm"]
    best = clean.groupBy(text_key()).agg(
        F.min(F.struct(*[F.col(c) for c in payload])).alias("_s"),
        F.count(F.lit(1)).alias("n_copies"),
    )
    extra = ["n_copies"] if with_copies else []
    return best.select(
        F.col("_s.source_file").alias("source_file"),
        F.col("_s.url").alias("url"),
        F.col("_s.text").alias("text"),
        F.col("_s.text_len").alias("text_len"),
        F.col("_s.record_no").alias("record_no"),
        F.col("_s.domain").alias("domain"),
        F.col("_s.text_norm").alias("text_norm"),
        *extra,
    )


def exact_group_counts(clean: DataFrame) -> DataFrame:
    """``text_norm`` values seen more than once, with their row counts."""
    return (
        clean.groupBy(text_key())
        .agg(F.count(F.lit(1)).alias("doc_count"), F.min("text_norm").alias("text_norm"))
        .filter(F.col("doc_count") > 1).select("text_norm", "doc_count")
    )


def exact_duplicate_groups(clean: DataFrame) -> DataFrame:
    """Each repeated ``text_norm`` with its count and sorted (source_file,
    url) members, repeats kept.  Counting runs first (map-side), so only rows
    of repeated texts are shuffled to build member lists."""
    groups = exact_group_counts(clean)
    members = clean.select("text_norm", "source_file", "url").join(
        groups.select("text_norm"), "text_norm", "left_semi"
    )
    lists = members.groupBy("text_norm").agg(
        F.sort_array(F.collect_list(F.struct("source_file", "url"))).alias("docs")
    )
    return groups.join(lists, "text_norm").select("text_norm", "doc_count", "docs")


def exact_groups_across_files(clean: DataFrame) -> DataFrame:
    """Duplicate groups whose copies span more than one file or domain."""
    stats = clean.select(text_key(), "source_file", "domain").groupBy("_key").agg(
        F.count(F.lit(1)).alias("doc_count"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("domain").alias("domains"),
    )
    spread = stats.filter((F.col("doc_count") > 1) & ((F.col("files") > 1) | (F.col("domains") > 1)))
    texts = clean.groupBy(text_key()).agg(F.min("text_norm").alias("text_norm"))
    return spread.join(texts, "_key").select("text_norm", "doc_count", "files", "domains")


def repeated_urls(raw: DataFrame) -> DataFrame:
    """(source_file, url) written more than once, with distinct texts."""
    return (
        raw.groupBy("source_file", "url")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("text").alias("distinct_texts"),
        )
        .filter(F.col("rows") > 1)
    )


def docs_per_file(gated: DataFrame) -> DataFrame:
    """Documents per source file after the gates, in file order."""
    return gated.groupBy("source_file").count().orderBy("source_file")
