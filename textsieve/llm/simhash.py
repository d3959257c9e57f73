"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; each bit is set if more than half of the
hashes of its word shingles have it set.  Documents are linked if their
fingerprints differ in at most ``max_bits`` bits, and linked documents form
groups.

Links are found by deletion variants.  The 64 bits are cut into
``max_bits // 2 + 1`` segments, so in a linked pair at least one segment
differs in one bit or none.  Every segment is indexed as it is and once for
each of its bits with that bit left out; two segments are then joined if they
are equal, or equal but for the left-out bit.  The join checks the whole
distance.  Only distinct fingerprints take part, so copies cost nothing.

Defined results: words are runs of anything but ASCII white space, with A-Z
lower-cased; a text with fewer words than a shingle has one shingle of them
all; a NULL, empty or blank text has fingerprint 0 and is linked like any
other.  Rows without an id are grouped too but never name a group that has an
id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.columns import numbered
from textsieve.operators.components import connected_components
from textsieve.storage import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CHUNK = 1 << 15


def fingerprint_of(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of one text, in chunks of shingles so that very long
    texts need bounded memory."""
    words = text.lower().split()  # on bytes: A-Z only, and ASCII white space only
    if not words:
        return 0
    line = b" ".join(words)
    size = min(shingle_words, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.r_[0, ends[:-1]][:len(words) - size + 1].tolist()
    ends = (ends[size - 1:] - 1).tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), CHUNK):
        hashes = np.array([digest(line[s:e], SEED) for s, e in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])],
                          np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a (signed) 64-bit number."""

    @F.arrow_udf("bigint")
    def of_texts(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint_of(t.as_py(), shingle_words) for t in texts], np.uint64)
        return pa.array(found.view(np.int64))

    text = F.col(text) if isinstance(text, str) else text
    return of_texts(F.coalesce(text, F.lit("")).cast("binary"))


def variant_table(max_bits: int) -> Column:
    """Every (segment, left-out bit): offset, mask, and the bit (0 for none)."""
    segments = max_bits // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    rows = []
    for low, high in zip(edges, edges[1:]):
        mask = (1 << (high - low)) - 1
        rows += [(low, mask, bit) for bit in [0, *(1 << p for p in range(high - low))]]
    signed = lambda n: n - 2**64 if n >= 2**63 else n
    return F.array(*[F.struct(F.lit(o).alias("offset"), F.lit(signed(m)).cast("long").alias("mask"),
                              F.lit(signed(b)).cast("long").alias("bit")) for o, m, b in rows])


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (``a``, ``b``) of the distinct ``fingerprint`` values that differ
    in 1 to ``max_bits`` bits."""
    variants = fingerprints.select("fingerprint", F.explode(variant_table(max_bits)).alias("v"))
    segment = F.expr("shiftrightunsigned(fingerprint, v.offset)").bitwiseAND(F.col("v.mask"))
    keyed = variants.select(
        "fingerprint", (F.col("v.bit") == 0).alias("whole"),
        (segment.bitwiseAND(F.col("v.bit")) != 0).alias("bit_set"),
        F.xxhash64("v.offset", "v.bit", segment.bitwiseAND(F.bitwise_not("v.bit"))).alias("key"))
    # A left-out bit joins the side that lacks it with the side that has it;
    # whole segments join with themselves.
    left = keyed.filter("not bit_set").select("key", F.col("fingerprint").alias("a"), "whole")
    right = keyed.filter("bit_set or whole").select("key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = ~F.col("whole") | (F.col("a") < F.col("b"))
    # Spark takes the variants for as small as the fingerprints; never broadcast them.
    pairs = left.join(right.hint("merge"), (left["key"] == right["key"]) & near & once)
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: its id, ``text_hash``, ``fingerprint`` and
    ``component_id``, the smallest id of its group."""
    prints = materialize(docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"),
                                     fingerprint(text_col, shingle_words).alias("fingerprint")), "fingerprints")
    classes = materialize(prints.groupBy("fingerprint").agg(F.min(id_col).alias("least_id")), "classes")
    links = linked_fingerprints(classes.select("fingerprint"), max_bits)
    groups = connected_components(links).withColumnRenamed("node", "fingerprint")
    # Most fingerprints have no link; they are their own group.
    linked = classes.join(groups, "fingerprint", "left")
    root = F.coalesce("component", "fingerprint")
    least = linked.filter("component is not null").groupBy("component").agg(F.min("least_id").alias("group_id"))
    named = linked.join(least, "component", "left").select(
        "fingerprint", root.alias("group"), F.when(F.col("component").isNull(), F.col("least_id"))
        .otherwise(F.col("group_id")).alias("component_id"))
    return prints.join(named, "fingerprint", "left").select(
        id_col, "text_hash", "fingerprint", "group", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one of
    smallest id (rows without an id last, then least text hash).  Of rows
    equal in id and text one stays."""
    names = docs.columns
    docs, name = numbered(docs)
    id_col, text_col = name(id_col), name(text_col)
    groups = group_near_duplicates(docs, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("text_hash").alias("text_hash"))
    kept = groups.groupBy("group").agg(F.min(order).alias("_kept")).select(
        F.col("_kept.id").alias("_id"), F.col("_kept.text_hash").alias("_text_hash"))
    chosen = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_id"))
                       & (F.xxhash64(text_col) == F.col("_text_hash")), "left_semi")
    first = Window.partitionBy(id_col, F.xxhash64(text_col)).orderBy(F.lit(0))
    return chosen.withColumn("_copy", F.row_number().over(first)).filter("_copy = 1").drop("_copy").toDF(*names)
