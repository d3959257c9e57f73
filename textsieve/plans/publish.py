"""Publish crawl after crawl into one table without repeating content."""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.config import COMPAT, DedupProfile
from textsieve.operators import matching
from textsieve.operators.exact import text_key
from textsieve.plans.dedup import DedupRun
from textsieve.sources import versions
from textsieve.sources.versions import Segment
from textsieve.storage import materialize


def with_indexes(spark: SparkSession, segments: list[Segment], root: str, profile: DedupProfile) -> list[Segment]:
    """``segments``, each with an index; only those that lack one are read.
    All indexes of a table share the shingle order of its oldest one."""
    out: list[Segment] = []
    order = next((s.order for s in segments if s.index), "")
    for segment in segments:
        if not segment.index:
            path = f"{root}/index-{uuid.uuid4().hex}"
            order = order or f"{path}/order"
            matching.write_index(spark, spark.sql(segment.select()), path, order, profile)
            segment = replace(segment, index=path, order=order)
        out.append(segment)
    return out


def read_indexes(spark: SparkSession, segments: list[Segment], part: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{s.index}/{part}") for s in segments])


def publish_crawl(spark: SparkSession, table: str, run: DedupRun) -> DataFrame:
    """Add the documents that ``run`` keeps of its crawl to a published table,
    except those that another crawl in the table holds already, with equal or
    similar text.  Returns the rows added.

    What the table held of the crawl itself matches nothing and is replaced, so
    publishing a crawl again leaves the same rows.  The other crawls' texts are
    never read again: their indexes are, which are written when first needed."""
    profile = run.profile
    before = versions.current(spark, table)
    others = with_indexes(spark, versions.without_crawl(before.segments, profile.crawl_id), before.root, profile)
    kept = run.kept.select("doc_id", text_key(), "text_norm")
    if others:
        known = read_indexes(spark, others, "keys").filter(~F.col("crawl_id").eqNullSafe(F.lit(profile.crawl_id))).select("_key").distinct()
        kept = materialize(kept.join(known.withColumn("known", F.lit(True)), "_key", "left"), "crawl-texts")
        new = materialize(matching.shingle_sets(kept.filter("known is null"), "doc_id", profile), "crawl-sets")
        sets = read_indexes(spark, others, "sets").dropDuplicates(["_key"])
        similar = matching.similar_known(new, "doc_id", sets, read_indexes(spark, others, "postings").join(known, "_key", "left_semi"),
                                         spark.read.parquet(others[0].order), profile.max_distance)
        repeated = kept.filter("known").select("doc_id").union(similar.select("doc_id")).distinct()
        rows = run.final_docs.join(repeated, "doc_id", "left_anti")
    else:
        rows = run.final_docs
    segment = replace(versions.write_segment(spark, rows, table, before.root), crawl=profile.crawl_id)
    segments = with_indexes(spark, [*others, segment], before.root, profile)
    versions.commit(spark, table, "publish", segments, before.root)
    return spark.table(segment.table)


def host_of(url: str) -> F.Column:
    """The host of a URL, in lower-case ASCII, without user info and port."""
    authority = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    host = F.regexp_replace(F.regexp_replace(authority, "(?s)^.*@", ""), r":[0-9]*\z", "")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def withdraw_site(spark: SparkSession, table: str, site: str, profile: DedupProfile = COMPAT) -> DataFrame:
    """Remove a site's pages from a published table, and every equal or similar
    text that other sites hold.  Copies of those copies stay.  Returns the
    removed rows with the ``reason`` and a copy's least distance.

    Similar texts are searched from the site's side, so a large table is
    compared with the site's distinct texts only."""
    keys = ["crawl_id", "doc_id", "source_file", "url"]
    lowered = site.translate({c: c + 32 for c in range(ord("A"), ord("Z") + 1)})
    rows = spark.table(table).select(*keys, text_key(), "text_norm", F.coalesce(host_of("url") == lowered, F.lit(False)).alias("own"))
    texts = materialize(rows.groupBy("_key", "own").agg(F.min("text_norm").alias("text_norm")), "published-texts")
    sets = materialize(matching.shingle_sets(texts.filter("own").withColumnRenamed("_key", "site_key"), "site_key", profile), "site-sets")
    others = materialize(matching.shingle_sets(texts.filter("not own"), "_key", profile), "other-sets")
    order = materialize(matching.shingle_order(sets), "site-shingles")
    postings = matching.first_shingles(others, "_key", order, profile.max_distance)
    similar = matching.similar_known(sets, "site_key", others, postings, order, profile.max_distance)
    copies = (similar.select("_key", "jaccard_distance").union(texts.filter("own").select("_key", F.lit(0.0)))
              .groupBy("_key").agg(F.min("jaccard_distance").alias("jaccard_distance")))
    found = rows.drop("text_norm").join(copies, "_key", "left").filter("own or jaccard_distance is not null")
    found = materialize(found.select(*keys, F.when(F.col("own"), "site").otherwise("copy").alias("reason"),
                                     F.when(~F.col("own"), F.col("jaccard_distance")).alias("jaccard_distance"), "_key"), "withdrawn-rows")
    versions.withdraw(spark, found, table, {k: f"s.{k}" for k in keys} | {"_key": "sha2(s.text_norm, 256)"})
    return found.drop("_key")
