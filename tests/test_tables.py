"""Datasets and catalog tables: reruns, append, overwrite, clustering, layouts."""

import tempfile
import uuid

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from textsieve import schemas
from textsieve.sources import tables
from textsieve.sources.catalog import read_table


def fresh_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def test_append_doubles_and_overwrite_replaces(spark, sf001):
    pub = read_table(spark, sf001, "published_docs")
    base = tempfile.mkdtemp(prefix="outputs-")
    audit = spark.createDataFrame([], schemas.DUPLICATE_AUDIT)
    crawl = "CC-MAIN-2026-09"
    part = pub.where(F.col("crawl_id") == crawl)
    n = part.count()
    paths = tables.write_outputs(part, audit, base, crawl, "overwrite")
    tables.write_outputs(part, audit, base, crawl, "append")
    assert tables.read_outputs(spark, paths["final_docs"]).count() == 2 * n
    tables.write_outputs(part, audit, base, crawl, "overwrite")
    back = tables.read_outputs(spark, paths["final_docs"])
    assert_same_rows(spark_rows(back), spark_rows(part))
    empty = tables.write_outputs(part.limit(0), audit, tempfile.mkdtemp(prefix="empty-"), crawl)
    assert tables.read_outputs(spark, empty["final_docs"]).schema == schemas.FINAL_DOCS


def test_table_load_and_append_keep_other_rows(spark, sf001):
    pub = read_table(spark, sf001, "published_docs")
    table = fresh_name("final_docs")
    loc = tempfile.mkdtemp(prefix="table-") + "/t"
    early = pub.where(F.col("crawl_id") == "CC-MAIN-2026-05")
    late = pub.where(F.col("crawl_id") == "CC-MAIN-2026-09")
    assert tables.load_table(spark, early, table, "crawl_dedup", location=loc).first().row_count == early.count()
    count = tables.load_table(spark, late, table, "crawl_dedup", "append", location=loc).first().row_count
    assert count == early.count() + late.count()
    got = tables.read_table_rows(spark, f"crawl_dedup.{table}")
    assert_same_rows(spark_rows(got), spark_rows(early.unionByName(late)))


def test_clustered_files_are_sorted_by_domain(spark, sf001):
    pub = read_table(spark, sf001, "published_docs")
    table = fresh_name("clustered")
    location = tables.cluster_table(spark, pub, table, tempfile.mkdtemp(prefix="cluster-"), partitions=4)
    got = tables.read_table_rows(spark, table)
    assert_same_rows(spark_rows(got), spark_rows(pub))
    dataset = pq.ParquetDataset(location.replace("file:", ""))
    for frag in dataset.fragments:
        rows = frag.to_table(columns=["domain", "crawl_id"]).to_pylist()
        keys = [(r["domain"], r["crawl_id"]) for r in rows]
        assert keys == sorted(keys)
    again = tables.cluster_table(spark, pub, table, tempfile.mkdtemp(prefix="cluster-"))
    assert again != location
    assert_same_rows(spark_rows(tables.read_table_rows(spark, table)), spark_rows(pub))


def test_mixed_layouts_under_one_prefix(spark, sf001):
    pub = read_table(spark, sf001, "published_docs")
    base = tempfile.mkdtemp(prefix="mixed-")
    pub.where(F.col("crawl_id") == "CC-MAIN-2026-05").write.parquet(f"{base}/a/final_docs")
    tables.write_partitioned(pub.where(F.col("crawl_id") == "CC-MAIN-2026-09"), f"{base}/b/final_docs")
    with open(f"{base}/notes.txt", "w") as fh:
        fh.write("not a table\n")
    back = tables.read_outputs(spark, base)
    assert back.schema == schemas.FINAL_DOCS
    assert_same_rows(spark_rows(back), spark_rows(pub))
