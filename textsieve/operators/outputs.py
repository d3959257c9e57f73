"""The two published tables: ``final_docs`` and ``duplicate_audit``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve import schemas
from textsieve.functions import text as tx
from textsieve.operators.features import signature_json
from textsieve.operators.once import compute_once


def with_crawl_time(docs: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Add ``crawl_file_timestamp`` (UTC) and ``crawl_date`` parsed from the
    14 digits after ``CC-MAIN-`` in the file name; NULL when missing or not a
    valid time."""
    return docs.withColumn("crawl_file_timestamp", tx.crawl_timestamp(file_col)).withColumn(
        "crawl_date", tx.crawl_date(file_col))


def attach_signatures(kept: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add ``minhash_signature_json``; NULL for documents without shingles."""
    sigs = signatures.select("doc_id", signature_json(F.col("signature")).alias("minhash_signature_json"))
    return kept.join(sigs, "doc_id", "left")


def attach_text_len(kept: DataFrame, raw: DataFrame) -> DataFrame:
    """Restore ``text_len`` from the raw documents.  The raw side is made
    unique on (source_file, url, record_no, text) first, so a URL written
    twice in one file never multiplies rows.  The deduplication itself
    carries ``text_len`` along and does not need this join."""
    keys = ["source_file", "url", "record_no", "text"]
    lens = raw.groupBy(*keys).agg(F.min("text_len").alias("_raw_text_len"))
    joined = kept.join(lens, [kept[k].eqNullSafe(lens[k]) for k in keys], "left")
    return joined.select(*[kept[c] for c in kept.columns if c != "text_len"],
                         F.col("_raw_text_len").alias("text_len"))


def crawl_time_from_file(raw: DataFrame) -> DataFrame:
    """One row per distinct file name with its raw digits, time and date."""
    files = raw.select("source_file").where(F.col("source_file").isNotNull()).distinct()
    return files.select(
        "source_file",
        tx.crawl_time_raw("source_file").alias("file_timestamp_raw"),
        tx.crawl_timestamp("source_file").alias("crawl_file_timestamp"),
        tx.crawl_date("source_file").alias("crawl_date"),
    )


def final_docs(kept: DataFrame, signatures: DataFrame | None, crawl_id: str, num_tables: int,
               dedup_method: str = "exact_plus_minhash") -> DataFrame:
    """The 14 output columns, one row per kept document; the signature is
    NULL for documents without shingles."""
    if signatures is not None:
        docs = attach_signatures(kept, signatures)
    else:
        docs = kept.withColumn("minhash_signature_json", F.lit(None).cast("string"))
    docs = with_crawl_time(docs)
    return docs.select(
        F.lit(crawl_id).alias("crawl_id"),
        "crawl_date",
        "crawl_file_timestamp",
        F.col("doc_id").cast("long").alias("doc_id"),
        "source_file",
        "domain",
        "url",
        "text",
        F.col("text_len").cast("long").alias("text_len"),
        "text_norm",
        "minhash_signature_json",
        F.lit(num_tables).cast("int").alias("minhash_num_tables"),
        F.lit(dedup_method).alias("dedup_method"),
        F.lit("kept").alias("record_status"),
    )


def duplicate_audit(best: DataFrame, crawl_id: str) -> DataFrame:
    """One row per removed near duplicate with its best earlier match."""
    return best.select(
        F.lit(crawl_id).alias("crawl_id"),
        "doc_id_a", "doc_id_b", "source_file_a", "source_file_b", "domain_a", "domain_b",
        "url_a", "url_b", "jaccard_distance", "jaccard_similarity",
        F.lit(1).cast("int").alias("match_rank"),
    )


def with_wrong_columns(docs: DataFrame, max_chars: int = 4000) -> DataFrame:
    """Published rows plus ``wrong_columns``: the names of derived columns
    that disagree with what they derive from (NULL agrees only with NULL)."""
    derived = {
        "text_len": F.char_length("text").cast("long"),
        "domain": tx.domain_of("url"),
        "crawl_file_timestamp": tx.crawl_timestamp("source_file"),
        "crawl_date": tx.crawl_date("source_file"),
        "text_norm": tx.normalize_literal("text", max_chars),
    }
    wrong = [F.when(~F.col(name).eqNullSafe(value), F.lit(name)) for name, value in derived.items()]
    return compute_once(docs, {"wrong_columns": F.array_compact(F.array(*wrong))})


def conform(df: DataFrame, schema) -> DataFrame:
    """Columns in declared order, cast to declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


FINAL_DOCS_COLUMNS = schemas.column_names(schemas.FINAL_DOCS)
