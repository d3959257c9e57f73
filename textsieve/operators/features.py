"""Tokens, shingles, hashed feature sets and MinHash signatures.

Tokens and shingles are array expressions evaluated per row (no shuffle).
Shingles are hashed with Spark's ``xxhash64``: equal shingles get equal ids in
every document, run and cluster.  MinHash explodes each feature set once and
takes, per document, the minimum of every hash function in one aggregation;
all of it is code-generated JVM arithmetic, and the aggregation is partial,
so the shuffle carries one row per document.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.config import COMPAT, DedupProfile
from textsieve.functions import text as tx
from textsieve.operators.once import compute_once

# Universal hashing (a*x + b) mod p with the Mersenne prime 2^31 - 1: every
# value stays below 2^31 and a*x below 2^62, so nothing overflows a bigint.
MINHASH_PRIME = (1 << 31) - 1


def tokenize(df: DataFrame, min_len: int = 2, col: str = "text_norm") -> DataFrame:
    return df.withColumn("tokens", tx.tokens_of(col, min_len))


def shingle(df: DataFrame, n: int = 2, col: str = "tokens") -> DataFrame:
    return df.withColumn("shingles", tx.shingles_of(col, n))


def with_shingles(docs: DataFrame, profile: DedupProfile = COMPAT) -> DataFrame:
    """Add ``n_tokens`` and ``shingles``.  Tokens are a column of their own,
    split once per row, so the n-gram lambda reads the split array instead of
    re-splitting per element, and a later filter on ``n_tokens`` does not
    split the text again."""
    toks = compute_once(docs, {"_tokens": tx.tokens_of("text_norm", profile.min_token_len)})
    return (
        toks.withColumn("n_tokens", F.size("_tokens"))
        .withColumn("shingles", tx.shingles_of("_tokens", profile.shingle_size))
        .drop("_tokens")
    )


def drop_empty_shingles(docs: DataFrame, n: int = 2) -> DataFrame:
    """Documents that can take part in matching: at least one shingle.

    The test reads the token count (n tokens give n - n + 1 shingles), not the
    shingle array: a filter on the array would be pushed below the projection
    and re-evaluate the n-gram lambda inside the predicate."""
    if "n_tokens" in docs.columns:
        return docs.filter(F.col("n_tokens") >= F.lit(n))
    return docs.filter(F.size("shingles") > 0)


def feature_id(shingle_col: Column, num_features: int | None) -> Column:
    h = F.xxhash64(shingle_col)
    return h if num_features is None else F.pmod(h, F.lit(num_features))


def hash_features(docs: DataFrame, num_features: int | None = 1 << 16) -> DataFrame:
    """``features``: sorted distinct hashed slots of the shingles (repeats
    ignored); ``n_distinct``: distinct shingles before hashing."""
    return docs.withColumn(
        "features",
        F.array_sort(F.array_distinct(F.transform("shingles", lambda s: feature_id(s, num_features)))),
    ).withColumn("n_distinct", F.size(F.array_distinct("shingles")))


def fold_features(sets: DataFrame, num_features: int) -> DataFrame:
    """``features`` of unfolded shingle hashes as ``hash_features`` gives them
    for ``num_features`` slots."""
    slots = F.transform("features", lambda h: F.pmod(h, F.lit(num_features)))
    return sets.withColumn("features", F.array_sort(F.array_distinct(slots)))


def hash_coefficients(k: int, seed: int) -> list[tuple[int, int]]:
    """k (a, b) pairs of a universal family, drawn from an explicit seed."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MINHASH_PRIME), rng.randrange(0, MINHASH_PRIME)) for _ in range(k)]


def minhash_signatures(features: DataFrame, num_hashes: int, seed: int,
                       id_col: str = "doc_id") -> DataFrame:
    """signature[i] = min over the feature set of (a_i * x + b_i) mod p."""
    coeffs = hash_coefficients(num_hashes, seed)
    x = F.pmod(F.col("_mh_f"), F.lit(MINHASH_PRIME))
    # explode_outer plus a filter on the produced column: a plain explode
    # makes Spark infer size(features) > 0 and push that predicate below the
    # projections, re-evaluating the whole shingle expression inside it.
    exploded = (
        features.select(id_col, F.explode_outer("features").alias("_mh_f"))
        .where(F.col("_mh_f").isNotNull())
        .select(id_col, x.alias("_mh_x"))
    )
    mins = [
        F.min(F.pmod(F.col("_mh_x") * F.lit(a) + F.lit(b), F.lit(MINHASH_PRIME))).alias(f"_mh_{i}")
        for i, (a, b) in enumerate(coeffs)
    ]
    agg = exploded.groupBy(id_col).agg(*mins)
    return agg.select(
        id_col, F.array(*[F.col(f"_mh_{i}") for i in range(num_hashes)]).alias("signature")
    )


def signature_json(sig: Column) -> Column:
    """JSON list of one-element lists of doubles, e.g. [[5.79436322E8],[12.0]]."""
    return F.to_json(F.transform(sig, lambda v: F.array(v.cast("double"))))


def band_keys(signatures: DataFrame, bands: int, rows: int, id_col: str = "doc_id",
              carry: list[str] | None = None) -> DataFrame:
    """One row per (document, band) with the band's key.  A one-row band's
    key is the hash value itself; longer bands hash their values together."""
    if rows == 1:
        keys = F.transform("signature", lambda v: v)
    else:
        keys = F.transform(
            F.sequence(F.lit(0), F.lit(bands - 1)),
            lambda j: F.xxhash64(F.slice("signature", j * rows + 1, rows)),
        )
    return signatures.select(id_col, *(carry or []),
                             F.posexplode(F.slice(keys, 1, bands)).alias("band", "band_key"))
