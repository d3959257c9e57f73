"""What became of raw documents, and repair of the published table."""

import random
from collections import Counter

from pyspark.sql import functions as F

from textsieve import schemas
from textsieve.plans import jobs
from textsieve.plans.dedup import DedupRun
from textsieve.sources import tables
from textsieve.sources.catalog import read_table
from textsieve.storage import scratch_path


def test_every_raw_row_has_one_outcome(spark):
    """Documents made up for the test, one or more for each outcome."""
    words = ["".join(random.Random(i).choices("abcdefgh", k=6)) for i in range(80)]
    text = " ".join(words)
    rows = [
        ("f1", "http://a.example/1", text, 500, 1), ("f1", "http://a.example/1", text, 500, 1),
        ("f2", "http://b.example/2", text.upper(), 500, None),
        ("f3", "http://c.example/3", text + " one more", 500, 3),
        ("f3", "http://c.example/xxx", text, 500, 4), ("f3", "http://c.example/4", text, None, 5),
        ("f3", "http://c.example/5", "\u0436" * 300, 300, 6), (None, "http://c.example/6", " ".join(reversed(words)), 500, None),
    ]
    got = Counter(tuple(r) for r in DedupRun(spark.createDataFrame(rows, schemas.RAW_DOCS)).document_outcomes().collect())
    first = ("f1", "http://a.example/1")
    assert got == Counter([
        (*first, 1, 1, "kept", None, None), (*first, 1, 1, "exact_duplicate", *first),
        ("f2", "http://b.example/2", None, 1, "exact_duplicate", *first),
        ("f3", "http://c.example/3", 3, 2, "near_duplicate", *first),
        ("f3", "http://c.example/xxx", 4, None, "blocked", None, None),
        ("f3", "http://c.example/4", 5, None, "short", None, None),
        ("f3", "http://c.example/5", 6, None, "short_normalized", None, None),
        (None, "http://c.example/6", None, 0, "kept", None, None)])


def test_outcomes_agree_with_the_stages(spark, odd_dir):
    found = jobs.document_outcomes(spark, odd_dir).cache()
    assert found.count() == read_table(spark, odd_dir, "raw_docs").count()
    kept = sorted(r.doc_id for r in found.filter("outcome = 'kept'").collect())
    assert kept == sorted(r.doc_id for r in jobs.drop_near_duplicates(spark, odd_dir).collect())


def test_repair_keeps_sound_rows_once(spark, odd_dir):
    docs = read_table(spark, odd_dir, "published_docs")
    sound = docs.filter(F.col("text_len").eqNullSafe(F.char_length("text"))).limit(5)
    broken = sound.withColumn("text_len", F.lit(-1)).withColumn("domain", F.lit("no host"))
    root = scratch_path(spark, "repair-test")
    tables.cluster_table(spark, docs.union(broken).union(broken), "repair_test", root)
    before = tables.read_table_rows(spark, "repair_test").count()
    quarantined = spark.read.parquet(tables.repair_table(spark, "repair_test", root))
    repaired = tables.read_table_rows(spark, "repair_test")
    rows = Counter(map(str, repaired.collect()))
    assert rows and max(rows.values()) == 1
    assert quarantined.filter("text_len = -1 and wrong_columns = array('text_len', 'domain')").count() == 2 * sound.count()
    known = set(map(str, docs.collect()))
    assert set(rows) <= known and len(known) + quarantined.count() <= before + len(known)
    again = spark.read.parquet(tables.repair_table(spark, "repair_test", root))
    assert again.count() == 0
    assert Counter(map(str, tables.read_table_rows(spark, "repair_test").collect())) == rows
