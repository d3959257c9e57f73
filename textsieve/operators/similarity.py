"""Near-duplicate pair search: banded MinHash LSH and an exact prefix join.

Both produce candidate pairs through ``pairs_in_groups`` (hot keys are tiled,
never sent whole to one task), drop those whose sizes or sketches rule the
similarity out, deduplicate the rest on ids only, and only then fetch the
feature sets of both sides for the exact Jaccard check, so text never travels
through the self-join.

Keys that two documents share by chance grow with the square of the corpus.  A
sketch of fixed size settles nearly all such pairs inside the join, without
losing a similar one, so that only pairs worth checking are written or shuffled.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.operators.features import band_keys
from textsieve.operators.once import compute_once
from textsieve.operators.pairs import pairs_in_groups
from textsieve.storage import materialize

SKETCH_LONGS = 8


def size_compatible(n_a: F.Column, n_b: F.Column, min_similarity: float) -> F.Column:
    """Sets of sizes n_a and n_b can reach Jaccard >= t only when
    min(n) >= t * max(n); the slack keeps the test exact under rounding."""
    return F.least(n_a, n_b) >= F.lit(min_similarity) * F.greatest(n_a, n_b) - F.lit(1e-9)


def set_sketches(sets: DataFrame, set_col: str = "features", id_col: str = "doc_id") -> DataFrame:
    """``sketch`` of each set: ``SKETCH_LONGS`` times 64 bits, each telling
    whether an odd number of its elements fall there.  An element that only one
    of two sets has flips one bit, so the sets differ in at least as many
    elements as their sketches do in bits."""
    members = (sets.select(id_col, F.explode_outer(set_col).alias("_element"))
               .where(F.col("_element").isNotNull())
               .select(id_col, F.pmod("_element", F.lit(64 * SKETCH_LONGS)).cast("int").alias("_at")))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_at") % 64)
    longs = [F.coalesce(F.bit_xor(F.when(F.floor(F.col("_at") / 64) == i, bit)), F.lit(0)).cast("long").alias(f"s{i}")
             for i in range(SKETCH_LONGS)]
    packed = F.struct(*[f"s{i}" for i in range(SKETCH_LONGS)]).alias("sketch")
    return members.groupBy(id_col).agg(*longs).select(id_col, packed)


def sketch_compatible(a: str, b: str, total: F.Column, min_similarity: float) -> F.Column:
    """Sets of ``total`` elements together and Jaccard >= t differ in at most
    (1 - t) / (1 + t) * total elements, and their sketches in no more bits."""
    bits = [F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(SKETCH_LONGS)]
    most = (1.0 - min_similarity) / (1.0 + min_similarity)
    return reduce(F.Column.__add__, bits) <= F.lit(most) * total + F.lit(1e-9)


def lsh_candidates(signatures: DataFrame, bands: int, rows: int, tile_rows: int = 2000,
                   min_similarity: float | None = None) -> DataFrame:
    """Distinct (doc_id_a < doc_id_b) that agree on at least one band.

    With ``min_similarity`` and an ``n_features`` column, pairs whose set
    sizes rule that similarity out are dropped before deduplication: they
    could never pass the exact check, and the check is the costly part.  With
    a ``sketch`` column, so are those whose sketches rule it out."""
    carry = [c for c in ("n_features", "sketch") if min_similarity is not None and c in signatures.columns]
    keys = band_keys(signatures, bands, rows, carry=carry)
    pairs = pairs_in_groups(keys, ["band", "band_key"], "doc_id", tile_rows, carry=carry)
    if min_similarity is not None:
        pairs = pairs.where(size_compatible(F.col("n_features_a"), F.col("n_features_b"), min_similarity))
    if "sketch" in carry:
        total = F.col("n_features_a") + F.col("n_features_b")
        pairs = pairs.where(sketch_compatible("sketch_a", "sketch_b", total, min_similarity))
    return pairs.select(F.col("a").alias("doc_id_a"), F.col("b").alias("doc_id_b")).distinct()


def lsh_bucket_report(signatures: DataFrame, bands: int, rows: int, top: int = 20) -> DataFrame:
    """The ``top`` largest LSH buckets: band, key, documents and the
    candidate pairs the bucket alone generates (n(n-1)/2).  Bucket sizes are
    a partial aggregation; only the top rows are sorted at the end."""
    keys = band_keys(signatures, bands, rows)
    sizes = keys.groupBy("band", "band_key").agg(F.count(F.lit(1)).alias("docs"))
    return (
        sizes.withColumn("candidate_pairs", (F.col("docs") * (F.col("docs") - 1) / 2).cast("long"))
        .orderBy(F.desc("docs"), "band", "band_key")
        .limit(top)
    )


def jaccard_check(candidates: DataFrame, sets: DataFrame, set_col: str,
                  max_distance: float) -> DataFrame:
    """Exact Jaccard distance of each candidate on ``set_col`` (an array of
    distinct values); keeps pairs strictly below ``max_distance``.  The
    intersection size is computed once per pair: left to Catalyst, the
    distance test would be folded into the join condition and intersect the
    two sets twice."""
    a = sets.select(F.col("doc_id").alias("doc_id_a"), F.col(set_col).alias("_set_a"))
    b = sets.select(F.col("doc_id").alias("doc_id_b"), F.col(set_col).alias("_set_b"))
    joined = candidates.join(a, "doc_id_a").join(b, "doc_id_b")
    sized = compute_once(joined, {
        "_inter": F.size(F.array_intersect("_set_a", "_set_b")),
        "_total": F.size("_set_a") + F.size("_set_b"),
    })
    dist = F.lit(1.0) - F.col("_inter").cast("double") / (F.col("_total") - F.col("_inter")).cast("double")
    scored = sized.select("doc_id_a", "doc_id_b", dist.alias("jaccard_distance"))
    return scored.filter(F.col("jaccard_distance") < F.lit(max_distance)).select(
        "doc_id_a",
        "doc_id_b",
        "jaccard_distance",
        (F.lit(1.0) - F.col("jaccard_distance")).alias("jaccard_similarity"),
    )


def prefix_length(n: F.Column, min_similarity: float) -> F.Column:
    """Prefix a set of size n must keep so that any set with Jaccard
    similarity >= t shares a prefix element: n - ceil(t * n) + 1.  The small
    slack errs towards a longer (always safe) prefix."""
    return n - F.ceil(F.lit(min_similarity) * n - F.lit(1e-9)) + 1


def prefix_candidates(sets: DataFrame, max_distance: float, tile_rows: int = 2000,
                      set_col: str = "features") -> DataFrame:
    """Distinct (doc_id_a < doc_id_b), among them every pair whose sets have
    Jaccard distance ``max_distance`` or less.

    Prefix filtering (Chaudhuri, Ganti and Kaushik 2006; Xiao et al. 2008):
    order all shingles globally by document frequency, rarest first; two sets
    of similarity >= t always share an element among their first
    n - ceil(t n) + 1.  Rare shingles make short posting lists, so templated
    text shared by many pages rarely enters a prefix.  Candidates then pass
    filters on size, on the room left for common elements, and on sketches.
    """
    t = 1.0 - max_distance
    members = (
        sets.select("doc_id", F.size(set_col).alias("n"), F.explode_outer(set_col).alias("token"))
        .where(F.col("token").isNotNull())
    )
    # Shingles of one document only come first in its order and match nothing:
    # counting them is enough, so only the others are shuffled and ranked.
    freq = members.groupBy("token").agg(F.count(F.lit(1)).alias("df")).filter("df > 1")
    shared = materialize(members.join(freq, "token"), "shared-shingles")
    own = Window.partitionBy("doc_id")
    pos = F.col("n") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("df", "token"))
    prefix = shared.withColumn("pos", pos).filter(F.col("pos") <= prefix_length(F.col("n"), t)).select(
        "doc_id", "n", "token", "pos").join(set_sketches(sets, set_col), "doc_id")
    prefix = materialize(prefix, "prefix-postings")
    cands = pairs_in_groups(prefix, ["token"], "doc_id", tile_rows, carry=["n", "pos", "sketch"])
    total = F.col("n_a") + F.col("n_b")
    fitting = cands.where(size_compatible(F.col("n_a"), F.col("n_b"), t) & room_left(t)
                          & sketch_compatible("sketch_a", "sketch_b", total, t))
    distinct = fitting.select(F.col("a").alias("doc_id_a"), F.col("b").alias("doc_id_b")).distinct()
    return materialize(distinct, "prefix-candidates")


def room_left(min_similarity: float) -> F.Column:
    """Whether two sets can still have enough elements in common if the one at
    ``pos_a`` and ``pos_b`` is the first that they share: all others lie ahead."""
    room = 1 + F.least(F.col("n_a") - F.col("pos_a"), F.col("n_b") - F.col("pos_b"))
    needed = F.lit(min_similarity / (1 + min_similarity)) * (F.col("n_a") + F.col("n_b"))
    return room >= needed - F.lit(1e-9)


def exact_similar_pairs(sets: DataFrame, max_distance: float, tile_rows: int = 2000,
                        set_col: str = "features") -> DataFrame:
    """Every pair whose shingle sets have Jaccard distance strictly below
    ``max_distance``, with no approximation beyond 64-bit shingle ids.

    ``sets`` holds (doc_id, ``set_col``): the distinct unfolded 64-bit hashes
    of each document's shingles (a collision between two distinct shingles
    of one pair has probability about n^2 / 2^64).
    """
    found = prefix_candidates(sets, max_distance, tile_rows, set_col)
    return jaccard_check(found, sets, set_col, max_distance)


def lsh_recall(exact_pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Exact pairs, candidates, exact pairs found among candidates, recall."""
    found = exact_pairs.join(candidates, ["doc_id_a", "doc_id_b"], "left_semi")
    tagged = (
        exact_pairs.select(F.lit(1).alias("_kind"))
        .unionByName(candidates.select(F.lit(2).alias("_kind")))
        .unionByName(found.select(F.lit(3).alias("_kind")))
    )
    out = tagged.agg(
        F.count(F.when(F.col("_kind") == 1, 1)).alias("exact_pairs"),
        F.count(F.when(F.col("_kind") == 2, 1)).alias("candidate_pairs"),
        F.count(F.when(F.col("_kind") == 3, 1)).alias("found_pairs"),
    )
    return out.select(
        "exact_pairs",
        "candidate_pairs",
        "found_pairs",
        F.when(F.col("exact_pairs") > 0, F.col("found_pairs") / F.col("exact_pairs"))
        .cast("double")
        .alias("recall"),
    )


def expected_candidate_probability(similarity: float, bands: int, rows: int) -> float:
    """Chance that a pair of this similarity shares at least one band."""
    return 1.0 - math.pow(1.0 - math.pow(similarity, rows), bands)
