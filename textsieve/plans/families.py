"""Which documents belong together: families joined by chains of near copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators import classes as cs
from textsieve.operators import similarity as sim
from textsieve.operators.components import connected_components
from textsieve.operators.exact import text_key
from textsieve.plans.dedup import DedupRun
from textsieve.storage import materialize


def family_links(run: DedupRun) -> DataFrame:
    """Links (``a``, ``b``) that join the same documents as all exactly similar
    pairs do: each document to the first with its shingle set, and the first
    ones of similar sets to each other."""
    classes = materialize(cs.feature_classes(run.shingle_sets), "shingle-classes")
    firsts = run.shingle_sets.join(classes.filter("doc_id = class_id"), "doc_id", "left_semi")
    near = sim.exact_similar_pairs(firsts, run.profile.max_distance, run.profile.tile_rows)
    return near.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).unionByName(
        classes.select(F.col("class_id").alias("a"), F.col("doc_id").alias("b")))


def duplicate_families(run: DedupRun) -> DataFrame:
    """Each numbered document with its family: ``family_id`` (the least
    ``doc_id``), ``family_texts`` (documents), ``family_rows`` (cleaned rows,
    copies included) and ``family_domains`` (distinct domains of those rows).
    A document without near copies is a family of its own."""
    found = connected_components(family_links(run)).select(F.col("node").alias("doc_id"), "component")
    docs = run.numbered.select("doc_id", "source_file", "url", "n_copies", text_key()).join(found, "doc_id", "left")
    docs = materialize(docs.withColumn("family_id", F.coalesce("component", "doc_id")).drop("component"), "families")
    sizes = docs.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_texts"), F.sum("n_copies").alias("family_rows"))
    spread = (run.clean.select(text_key(), "domain").distinct().join(docs.select("_key", "family_id"), "_key")
              .groupBy("family_id").agg(F.count_distinct("domain").alias("family_domains")))
    return docs.join(sizes.join(spread, "family_id"), "family_id").select(
        "doc_id", "source_file", "url", "family_id", "family_texts", "family_rows", "family_domains")
