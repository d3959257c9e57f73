"""Near-duplicate search over classes of documents with equal feature sets.

Pages that differ only in what features ignore have one set, so they are alike
to the same documents.  Each class is searched once, by its first document, and
a document's best earlier match follows from its class: an equal one if there
is any, else the best among the classes like its own.  A class of n documents
costs n rows that way, where its pairs would be n(n - 1)/2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.operators.pairs import pairs_in_groups

BLOCK_IDS = 4096


def set_key(features: str = "features") -> Column:
    """What stands for a feature set as a key: two hashes, the second seeded
    by the value in front."""
    return F.concat_ws(":", F.xxhash64(features), F.xxhash64(F.lit(1), features))


def feature_classes(features: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id with the same ``features``."""
    keyed = features.select("doc_id", set_key().alias("_set"))
    firsts = keyed.groupBy("_set").agg(F.min("doc_id").alias("class_id"))
    return keyed.join(firsts, "_set").select("doc_id", "class_id")


def all_pairs(classes: DataFrame, class_pairs: DataFrame, tile_rows: int = 2000) -> DataFrame:
    """Every similar pair of documents, from the similar pairs of classes."""
    side = lambda s: classes.select(F.col("class_id").alias(f"doc_id_{s}"), F.col("doc_id").alias(f"_{s}"))
    apart = class_pairs.join(side("a"), "doc_id_a").join(side("b"), "doc_id_b").select(
        F.least("_a", "_b").alias("doc_id_a"), F.greatest("_a", "_b").alias("doc_id_b"), "jaccard_distance", "jaccard_similarity")
    equal = pairs_in_groups(classes, ["class_id"], "doc_id", tile_rows).select(
        F.col("a").alias("doc_id_a"), F.col("b").alias("doc_id_b"),
        F.lit(0.0).alias("jaccard_distance"), F.lit(1.0).alias("jaccard_similarity"))
    return apart.unionByName(equal)


def with_least_before(members: DataFrame) -> DataFrame:
    """``members`` (class_id, doc_id, url) plus ``before``: the least (url,
    doc_id) among the earlier documents of the class.  Windows hold a block of
    ids, or one row for each block, never a whole class."""
    placed = members.select("*", F.struct("url", "doc_id").alias("own"), F.floor(F.col("doc_id") / BLOCK_IDS).alias("block"))
    earlier = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = placed.groupBy("class_id", "block").agg(F.min("own").alias("least"))
    blocks = blocks.select("class_id", "block", F.min("least").over(earlier("class_id").orderBy("block")).alias("blocks_before"))
    in_block = F.min("own").over(earlier("class_id", "block").orderBy("doc_id"))
    joined = placed.withColumn("in_block", in_block).join(blocks, ["class_id", "block"])
    return joined.select("class_id", "doc_id", "own", F.least("in_block", "blocks_before").alias("before"))


def best_pairs(classes: DataFrame, class_pairs: DataFrame, numbered: DataFrame) -> DataFrame:
    """For each document with a similar earlier one, the pair of least distance,
    then least URL and id of the earlier document."""
    members = with_least_before(classes.join(numbered.select("doc_id", "url"), "doc_id"))
    equal = members.filter("before is not null").select(
        F.col("before.doc_id").alias("doc_id_a"), F.col("doc_id").alias("doc_id_b"),
        F.lit(0.0).alias("jaccard_distance"), F.lit(1.0).alias("jaccard_similarity"))
    # The first document of a class looks into the classes that began earlier.
    # Of those only documents with a URL below all earlier ones can be the best.
    leading = members.filter("before is null or own < before").select(F.col("class_id").alias("doc_id_a"), "own")
    found = (class_pairs.join(leading, "doc_id_a").filter("own.doc_id < doc_id_b").groupBy("doc_id_b")
             .agg(F.min(F.struct("jaccard_distance", "own.url", "own.doc_id", "jaccard_similarity")).alias("best")))
    return equal.unionByName(found.select(F.col("best.doc_id").alias("doc_id_a"), "doc_id_b",
                                          "best.jaccard_distance", "best.jaccard_similarity"))
