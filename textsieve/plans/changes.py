"""Compare a crawl with the one before it, page by page."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.config import COMPAT, DedupProfile
from textsieve.operators import matching
from textsieve.operators.exact import text_key
from textsieve.storage import materialize


def page_texts(clean: DataFrame) -> DataFrame:
    """The distinct texts of each URL."""
    return clean.groupBy("url", text_key()).agg(F.min("text_norm").alias("text_norm"))


def matching_texts(asked: DataFrame, known: DataFrame, profile: DedupProfile = COMPAT) -> DataFrame:
    """(``asked``, ``_key``, ``jaccard_distance``) for every text of ``asked``
    and every equal or similar one of ``known``, by their keys."""
    texts = lambda side: side.groupBy("_key").agg(F.min("text_norm").alias("text_norm"))
    sets = materialize(matching.shingle_sets(texts(asked).withColumnRenamed("_key", "asked"), "asked", profile), "asked-sets")
    known_sets = materialize(matching.shingle_sets(texts(known), "_key", profile), "known-sets")
    order = materialize(matching.shingle_order(known_sets), "shingle-order")
    postings = matching.first_shingles(known_sets, "_key", order, profile.max_distance)
    similar = matching.similar_known(sets, "asked", known_sets, postings, order, profile.max_distance)
    equal = asked.select("_key").distinct().join(known.select("_key"), "_key", "left_semi")
    return similar.unionByName(equal.select(F.col("_key").alias("asked"), "_key", F.lit(0.0).alias("jaccard_distance")))


def crawl_changes(earlier: DataFrame, later: DataFrame, profile: DedupProfile = COMPAT) -> DataFrame:
    """``url``, ``change`` and ``match_url`` for each page of two crawls of
    cleaned documents.  The first that applies:

    * gone: not in the later crawl;
    * unchanged: one of its texts is in both;
    * edited: a later text is similar to an earlier one of the page;
    * rewritten: the page is in both crawls;
    * copied: a later text equals or resembles one that ``match_url`` had
      before, the closest such page (then the least URL);
    * new.

    Only pages that are new or have no text in common are searched for
    similar texts, and an earlier text is known by its least URL alone."""
    old = materialize(page_texts(earlier), "earlier-pages")
    new = materialize(page_texts(later), "later-pages")
    unchanged = new.select("url", "_key").join(old.select("url", "_key"), ["url", "_key"]).select("url").distinct()
    unsettled = materialize(new.join(unchanged, "url", "left_anti"), "unsettled-pages")
    matches = materialize(matching_texts(unsettled, old, profile), "text-matches")

    pages = unsettled.select("url", F.col("_key").alias("asked"))
    revisited = pages.join(old.select("url").distinct(), "url", "left_semi")
    edited = revisited.join(matches, "asked").select("url", "_key").join(old, ["url", "_key"], "left_semi")
    owners = old.groupBy("_key").agg(F.min("url").alias("owner"))
    closest = matches.join(owners, "_key").groupBy("asked").agg(F.min(F.struct("jaccard_distance", "owner")).alias("match"))
    copied = pages.join(old.select("url"), "url", "left_anti").join(closest, "asked")

    facts = {"was": old, "is": new, "same": unchanged, "near": edited}
    no_match = F.lit(None).cast("struct<jaccard_distance: double, owner: string>").alias("match")
    rows = [df.select("url", F.lit(fact).alias("fact"), no_match) for fact, df in facts.items()]
    rows.append(copied.select("url", F.lit("copy").alias("fact"), "match"))
    has = lambda fact: F.max(F.col("fact") == fact).alias(fact)
    known = reduce(DataFrame.unionByName, rows).groupBy("url").agg(*map(has, facts), F.min("match").alias("match"))
    change = (F.when(~F.col("is"), "gone").when(F.col("same"), "unchanged").when(F.col("near"), "edited")
              .when(F.col("was"), "rewritten").when(F.col("match").isNotNull(), "copied").otherwise("new"))
    return known.select("url", change.alias("change"), F.col("match.owner").alias("match_url"))
