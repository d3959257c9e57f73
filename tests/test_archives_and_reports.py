"""Archive reading, table replacement, default limits and printed reports, on
records made up for the tests."""

import gzip
import os
import re

from pyspark.sql import functions as F
from textsieve.functions import text as tx
from textsieve.plans import jobs
from textsieve.sources import tables, wet
from textsieve.sources.catalog import read_table


def record(n, body):
    return (f"WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://site{n}.example/{n}\n\n{body}\n")


def write_archive(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with gzip.open(f"{root}/{name}", "wb") as file:
        file.write(text.encode())


def test_line_ends_do_not_change_records(spark, tmp_path):
    text = record(1, "abc\n\n") + record(2, "x") + "WARC/1.0\nlast\n\n"
    for i, end in enumerate(("\n", "\r\n", "\r")):
        write_archive(tmp_path, f"{i}.warc.wet.gz", text.replace("\n", end))
    found = {}
    for r in wet.read_wet_files(spark, str(tmp_path)).collect():
        found.setdefault(r.source_path, {})[r.record_no] = r.record
    assert found["0.warc.wet.gz"] == found["1.warc.wet.gz"] == found["2.warc.wet.gz"]
    assert found["0.warc.wet.gz"][0] == record(1, "abc\n\n")[:-1]


def test_empty_rows_between_records_change_nothing(spark):
    texts = [record(1, "abc"), "", record(2, "def"), "", ""]
    rows = spark.createDataFrame([("a/f", i, t) for i, t in enumerate(texts)], "source_path string, record_no long, record string")
    got = {r.record_no: r.record for r in wet.split_record_rows(rows).collect()}
    assert got == {0: texts[0][:-1], 1: texts[2][:-1]}


def test_second_sixty_is_no_time(spark):
    row = spark.range(1).select(*[f(F.lit(f"CC-MAIN-202602072359{s}-1.warc.wet.gz"))
                                  for s in ("59", "60") for f in (tx.crawl_timestamp, tx.crawl_date)]).first()
    assert row[0] is not None and row[1] is not None and row[2] is None and row[3] is None


def test_replaced_tables_hold_only_new_rows(spark, sf0001, tmp_path):
    published = read_table(spark, sf0001, "published_docs")
    tables.cluster_table(spark, published, "reclustered", str(tmp_path))
    fewer = published.filter("crawl_date = (select max(crawl_date) from reclustered)").withColumn("domain", F.lit("new.example"))
    n = fewer.count()
    tables.cluster_table(spark, fewer, "reclustered", str(tmp_path))
    assert 0 < n < published.count()
    assert [tuple(r) for r in spark.table("reclustered").groupBy("domain").count().collect()] == [("new.example", n)]
    left_over = f"{spark.conf.get('spark.sql.warehouse.dir').removeprefix('file:')}/loaded"
    os.makedirs(left_over)
    open(f"{left_over}/part-0.parquet", "w").close()
    for _ in range(2):
        assert tables.load_table(spark, published, "loaded").first()[0] == published.count()


def test_uncommitted_files_are_not_read(spark, sf0001, tmp_path):
    published = read_table(spark, sf0001, "published_docs")
    published.write.parquet(f"{tmp_path}/out")
    published.write.parquet(f"{tmp_path}/out/_temporary/0/task")
    assert tables.read_outputs(spark, f"{tmp_path}/out").count() == published.count()


def test_signatures_have_their_two_columns(spark, sf0001):
    assert jobs.minhash_signatures(spark, sf0001).columns == ["doc_id", "signature"]
