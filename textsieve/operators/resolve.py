"""From similar pairs to removals.

Removal is pairwise: every document with a similar document of lower id is
removed, whatever happened to that lower document (with A~B and B~C both B
and C go).  The best earlier match is picked with a partial ``min`` over a
struct per removed document, not a window, so a document similar to a third
of the corpus is still reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SIDE_COLS = ["source_file", "domain", "url"]


def describe_pairs(pairs: DataFrame, numbered: DataFrame, preview_chars: int = 140,
                   with_previews: bool = True) -> DataFrame:
    """Both sides' file, domain, URL (and preview of ``text_norm``)."""
    def side(s: str) -> DataFrame:
        cols = [F.col("doc_id").alias(f"doc_id_{s}")] + [
            F.col(c).alias(f"{c}_{s}") for c in _SIDE_COLS
        ]
        if with_previews:
            cols.append(F.substring("text_norm", 1, preview_chars).alias(f"preview_{s}"))
        return numbered.select(*cols)

    joined = pairs.join(side("a"), "doc_id_a").join(side("b"), "doc_id_b")
    out = ["doc_id_a", "doc_id_b", "source_file_a", "source_file_b", "domain_a", "domain_b",
           "url_a", "url_b", "jaccard_distance", "jaccard_similarity"]
    if with_previews:
        out += ["preview_a", "preview_b"]
    return joined.select(*out)


def best_match(described: DataFrame) -> DataFrame:
    """Per doc_id_b, the pair with least distance, then url_a, then doc_id_a."""
    best = described.groupBy("doc_id_b").agg(
        F.min(
            F.struct("jaccard_distance", "url_a", "doc_id_a", "source_file_a", "domain_a",
                     "source_file_b", "domain_b", "url_b", "jaccard_similarity")
        ).alias("_m")
    )
    return best.select(
        F.col("_m.doc_id_a").alias("doc_id_a"),
        "doc_id_b",
        F.col("_m.source_file_a").alias("source_file_a"),
        F.col("_m.source_file_b").alias("source_file_b"),
        F.col("_m.domain_a").alias("domain_a"),
        F.col("_m.domain_b").alias("domain_b"),
        F.col("_m.url_a").alias("url_a"),
        F.col("_m.url_b").alias("url_b"),
        F.col("_m.jaccard_distance").alias("jaccard_distance"),
        F.col("_m.jaccard_similarity").alias("jaccard_similarity"),
    )


def duplicate_ids(pairs: DataFrame) -> DataFrame:
    """Distinct ids that have a similar document of lower id."""
    return pairs.select(F.col("doc_id_b").alias("doc_id")).distinct()


def drop_near_duplicates(numbered: DataFrame, dup_ids: DataFrame) -> DataFrame:
    return numbered.join(dup_ids, "doc_id", "left_anti")


def removed_docs(best: DataFrame, numbered: DataFrame, preview_chars: int = 140) -> DataFrame:
    """Per removed document: similarity, kept match, removed file, URL, preview."""
    removed = numbered.select(
        F.col("doc_id").alias("doc_id_b"),
        F.substring("text_norm", 1, preview_chars).alias("removed_preview"),
    )
    return best.join(removed, "doc_id_b").select(
        "jaccard_similarity",
        F.col("source_file_a").alias("kept_source_file"),
        F.col("url_a").alias("kept_url"),
        F.col("source_file_b").alias("removed_source_file"),
        F.col("url_b").alias("removed_url"),
        "removed_preview",
    )
