"""Ready-made jobs over a folder of tables, one function per job.

Each takes ``(spark, data_dir)`` with the tables as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import (
    alignment,
    language_id,
    line_dedup,
    mixing,
    pieces,
    sharding,
    simhash,
    vector_search,
)
from textsieve.sources.catalog import read_table
from textsieve.storage import materialize


def id_remainder(folds: int):
    """A document's fold: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  The model learns from two
    thirds of the documents; ``held_out`` marks the rest, on which its
    accuracy can be read."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = id_remainder(3) == 1
    model = language_id.fit_language_model(docs.filter(~held_out))
    found = language_id.identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates,
    named by the group's smallest id."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    groups = simhash.group_near_duplicates(docs)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         "component_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled SentencePiece ids of every document, seeded by its id, and
    whether decoding them gives the text back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = pieces.load_vocabulary()
    encoded = pieces.with_pieces(docs, vocabulary)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_pieces"), "piece_ids",
                          pieces.decode("piece_ids", vocabulary).eqNullSafe(F.col("text")).alias("lossless"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    rows = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    index = materialize(vector_search.build_index(rows, k=5), "vector-index")
    return vector_search.search_index(index, rows.filter(F.col("vec_id") % 50 == 0), k=5)


TARGET_MIX = [
    mixing.Level("domain", {"long": 0.7, "short": 0.3}),
    mixing.Level("lang", {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}, other=0.05),  # also texts whose language is not known
    mixing.Level("source"),
]


def with_domain(docs: DataFrame) -> DataFrame:
    """The documents name no domain; long and short forms take its place."""
    return docs.withColumn("domain", F.when(F.char_length("text") >= 2000, "long").otherwise("short"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a training mix: as many tokens as there are, but in
    the target proportions of domain, language and source."""
    docs = with_domain(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang", "source"))
    return mixing.draw(docs, TARGET_MIX).select("doc_id", "domain", "lang", "source", "epoch")


def document_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, its number of lines and which of them repeat
    earlier ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = line_dedup.repeated_lines(docs)
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.size(F.split(F.coalesce("text", F.lit("")), "\n")).alias("n_lines"))
    same = sizes["doc_id"].eqNullSafe(found["id"]) & (sizes["text_hash"] == found["text_hash"])
    none = F.array().cast("array<int>")
    return sizes.join(found, same, "left").select(
        "doc_id", "n_lines", F.coalesce("repeated", none).alias("repeated_lines"))


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common the pairs of
    tokens are that cover the same bytes.  Groups are kept as their hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.align(docs, alignment.load_tokenizers(), kept=digest)[0]


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of nearly equal size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sharding.shard_records(docs, shards).select(
        "doc_id", F.col("record_size").alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
