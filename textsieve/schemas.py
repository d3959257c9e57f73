"""Declared schemas of the tables the job reads and writes.

Nothing is inferred: readers pass these schemas so that empty inputs still
produce typed, empty outputs and all-NULL columns keep their types.
"""

from pyspark.sql import types as T

RAW_DOCS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_len", T.LongType()),
        T.StructField("record_no", T.LongType()),
    ]
)

FINAL_DOCS = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("crawl_date", T.DateType()),
        T.StructField("crawl_file_timestamp", T.TimestampType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("domain", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_len", T.LongType()),
        T.StructField("text_norm", T.StringType()),
        T.StructField("minhash_signature_json", T.StringType()),
        T.StructField("minhash_num_tables", T.IntegerType()),
        T.StructField("dedup_method", T.StringType()),
        T.StructField("record_status", T.StringType()),
    ]
)

DUPLICATE_AUDIT = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("doc_id_a", T.LongType()),
        T.StructField("doc_id_b", T.LongType()),
        T.StructField("source_file_a", T.StringType()),
        T.StructField("source_file_b", T.StringType()),
        T.StructField("domain_a", T.StringType()),
        T.StructField("domain_b", T.StringType()),
        T.StructField("url_a", T.StringType()),
        T.StructField("url_b", T.StringType()),
        T.StructField("jaccard_distance", T.DoubleType()),
        T.StructField("jaccard_similarity", T.DoubleType()),
        T.StructField("match_rank", T.IntegerType()),
    ]
)

WET_RECORDS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source_path", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

STORED_OBJECTS = T.StructType(
    [
        T.StructField("object_path", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
    ]
)

CRAWL_MANIFEST = T.StructType(
    [
        T.StructField("crawl_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)

EXTRACTED_DOCS = T.StructType(
    [
        T.StructField("source_path", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("record_no", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("text_len", T.LongType()),
    ]
)

TABLES = {
    "raw_docs": RAW_DOCS,
    "published_docs": FINAL_DOCS,
    "wet_records": WET_RECORDS,
    "stored_objects": STORED_OBJECTS,
    "crawl_manifest": CRAWL_MANIFEST,
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
