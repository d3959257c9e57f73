"""Edge cases on small rows built by the tests.  All records, URLs and texts
below are made up for the tests."""

import gzip
import itertools
import os
import random
import tempfile
import time

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from textsieve import schemas
from textsieve.config import COMPAT
from textsieve.functions import text as tx
from textsieve.operators import clean as cl
from textsieve.operators import reports as rp
from textsieve.operators import similarity as sim
from textsieve.operators.indexing import prefix_sum_in_groups, with_row_index
from textsieve.operators.pairs import pairs_in_groups
from textsieve.plans.dedup import DedupRun
from textsieve.sources import tables
from textsieve.sources import wet as wetsrc

EXACT = COMPAT.with_(num_features=None, bands=16, rows_per_band=4, min_chars=1)


def wet_rows(spark, texts, path="raw/c/f.warc.wet.gz"):
    return spark.createDataFrame(
        [(i, path, i, t) for i, t in enumerate(texts)], schemas.WET_RECORDS)


def test_parse_headers_and_body(spark):
    records = [
        "WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: http://a.example/1\r\n\r\nline one\r\nline two",
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/x\nWARC-Target-URI:  http://a.example/y \n\nbody\n",
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/z\n",
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/\u2028tail\n\nb",
        "WARC/1.0\nwarc-type: conversion\nWARC-Target-URI: http://a.example/lower\n\nb",
        "WARC/1.0\nWARC-Type: warcinfo\n\nsoftware: x",
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI:\n\nno url",
    ]
    got = {r.record_id: r for r in wetsrc.parse_records(wet_rows(spark, records)).collect()}
    assert (got[0].warc_type, got[0].url, got[0].body) == ("conversion", "http://a.example/1",
                                                         "line one\nline two")
    assert got[1].url == "http://a.example/y" and got[1].body == "body"
    assert got[2].body == ""
    assert got[3].url == "http://a.example/\u2028tail"
    assert got[4].warc_type is None
    assert got[6].url == ""
    kept = wetsrc.keep_conversions(wetsrc.parse_records(wet_rows(spark, records)))
    assert sorted(r.record_id for r in kept.collect()) == [0, 1, 2, 3]


def test_marker_splits_only_at_line_start(spark):
    rows = [
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/1\n\nsays WARC/1.0 inline\nWARC/1.0\nWARC-Type: conversion\n\nx\n",
        "WARC/1.0\nWARC-Type: warcinfo\n\ny\n",
    ]
    recs = wetsrc.split_record_rows(wet_rows(spark, rows)).orderBy("record_no").collect()
    assert [r.record_no for r in recs] == [0, 1, 2]
    assert "says WARC/1.0 inline" in recs[0].record
    assert recs[1].record.startswith("WARC/1.0\nWARC-Type: conversion")
    assert recs[2].record == "WARC/1.0\nWARC-Type: warcinfo\n\ny"


def test_record_numbering_spans_blocks(spark):
    rows = [(i, "f", i, f"WARC/1.0\nA\n\n{'WARC/1.0' if i % 3 == 0 else 'x'}\n") for i in range(50)]
    df = spark.createDataFrame(rows, "id long, source_path string, record_no long, record string")
    pieces = df.select("source_path", "record_no",
                       F.size(F.split(F.col("record"), "\nWARC")).cast("long").alias("n"))
    got = prefix_sum_in_groups(pieces, ["source_path"], "record_no", "n", "before", block_rows=7)
    want, total = {}, 0
    for i in range(50):
        want[i] = total
        total += 2 if i % 3 == 0 else 1
    assert {r.record_no: r.before for r in got.collect()} == want


def test_bound_text(spark):
    pad = "\n\u00a0 \u3000"
    bodies = [pad + "a" * 199 + pad, pad + "b" * 200 + pad, "c" * 4001, "d" + " " * 30000 + "e" * 300]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id long, body string")
    t0 = time.time()
    got = {r.id: r for r in cl.bound_text(df).collect()}
    assert time.time() - t0 < 30
    assert 0 not in got
    assert got[1].text == "b" * 200 and got[1].text_len == 200
    assert got[2].text_len == 4000
    assert got[3].text_len == 4000


def test_domain_and_blocked_urls(spark):
    urls = ["https://me@WWW.A.org:8080/x", "http://a.org?q=1", "ftp://a.org/",
            "https://a.org/Adult-education", "http://maxxxon.example/", None]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = df.select(tx.domain_of("url").alias("d"), tx.blocked_url("url").alias("b")).collect()
    assert [r.d for r in rows[:3]] == ["me@WWW.A.org:8080", "a.org?q=1", ""]
    assert [r.b for r in rows] == [False, False, False, True, True, True]


@pytest.mark.parametrize("text,literal,intended", [
    ("See https://a.b/c 42 a1 Café", "see https a b c 42 a1 caf", "see a1 caf"),
    ("C:\\tmp", "c \\tmp", "c tmp"),
    ("x \\b\\dd\\b y", "x y", "x b dd b y"),
    ("\u0130stanbul \u212aelvin", "i stanbul kelvin", "i stanbul kelvin"),
    ("WWW.Example.COM/page and HTTP://X.Y", "www example com page and http x y", "and"),
])
def test_normalization_examples(spark, text, literal, intended):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(tx.normalize_literal("t", 4000).alias("l"),
                  tx.normalize_intended("t", 4000).alias("i")).first()
    assert (r.l, r.i) == (literal, intended)


def test_ascii_lowering_matches_full_lowering_for_keys(spark):
    sample = "".join(chr(c) for c in range(32, 0x2200) if not (0xD800 <= c < 0xE000))
    df = spark.createDataFrame([(sample,)], "t string")
    full = F.regexp_replace(F.lower("t"), r"[^a-z0-9\\]", " ")
    fast = F.regexp_replace(tx.lower_for_ascii_key("t"), r"[^a-z0-9\\]", " ")
    r = df.select(F.regexp_replace(full, " +", " ").alias("a"),
                  F.regexp_replace(fast, " +", " ").alias("b")).first()
    assert r.a == r.b


def raw_docs(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_DOCS)


def test_exact_dedup_keeps_least_file_and_url(spark):
    text = "Hello, World! " * 20
    rows = [("f2", "http://b.example/1", text, len(text), 1),
            ("f1", "http://c.example/1", text.upper(), len(text), 2),
            ("f1", "http://a.example/1", text.replace(",", ";"), len(text), 3),
            (None, "http://z.example/1", text, len(text), None)]
    run = DedupRun(raw_docs(spark, rows), COMPAT.with_(min_chars=10))
    survivors = run.exact.collect()
    assert len(survivors) == 1 and survivors[0].source_file is None
    nonnull = DedupRun(raw_docs(spark, rows[:3]), COMPAT.with_(min_chars=10)).exact.first()
    assert (nonnull.source_file, nonnull.url) == ("f1", "http://a.example/1")


def window_docs(spark, order):
    tokens = [f"tok{i:02d}" for i in range(13)]
    docs = []
    for rank, offset in enumerate(order):
        text = " ".join(tokens[offset:offset + 11])
        docs.append(("f", f"http://s.example/{rank}", text, len(text), rank))
    return raw_docs(spark, docs)


def test_removal_is_pairwise_not_by_cluster(spark):
    kept = DedupRun(window_docs(spark, [0, 1, 2]), EXACT).kept.collect()
    assert [r.doc_id for r in kept] == [0]
    kept = sorted(r.doc_id for r in DedupRun(window_docs(spark, [0, 2, 1]), EXACT).kept.collect())
    assert kept == [0, 1]


def test_threshold_is_strict_and_short_docs_survive(spark):
    rows = [("f", "http://a.example/1", "aa bb cc dd", 11, 1),
            ("f", "http://a.example/2", "aa bb cc dd ee", 14, 2),
            ("f", "http://a.example/3", "aa bb cc dd ee ff", 17, 3),
            ("f", "http://a.example/4", "a b c d", 7, 4)]
    run = DedupRun(raw_docs(spark, rows), EXACT)
    pairs = {(r.doc_id_a, r.doc_id_b): r.jaccard_similarity for r in run.pairs.collect()}
    assert pairs == {(1, 2): pytest.approx(0.8)}
    final = {r.doc_id: r.minhash_signature_json for r in run.final_docs.collect()}
    assert 3 in final and final[3] is None
    assert sorted(final) == [0, 1, 3]


def test_best_match_prefers_least_url(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [("f", "http://b.example/1", text + " aa", len(text) + 3, 1),
            ("f", "http://a.example/9", text + " bb", len(text) + 3, 2),
            ("g", "http://c.example/1", text + " cc", len(text) + 3, 3)]
    run = DedupRun(raw_docs(spark, rows), EXACT.with_(normalization="literal"))
    best = {r.doc_id_b: r for r in run.best.collect()}
    assert best[2].url_a == "http://a.example/9"


def test_similarity_band_edges(spark):
    df = spark.createDataFrame([(19 / 20,), (9 / 10,), (17 / 20,), (0.76,)], "s double")
    got = [r.b for r in df.select(rp.similarity_band(F.col("s")).alias("b")).collect()]
    assert got == ["0.95-1.00", "0.90-0.95", "0.85-0.90", "0.75-0.85"]


def test_crawl_time_from_file_names(spark):
    names = ["CC-MAIN-20260207002457-20260207032457-00195.warc.wet.gz",
             "local-00003.warc.wet.gz", "CC-MAIN-20261325081024-x.warc.wet.gz",
             "CC-MAIN-20260207240000-x.warc.wet.gz"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    rows = df.select(tx.crawl_timestamp("f").alias("ts"), tx.crawl_date("f").alias("d")).collect()
    assert str(rows[0].ts) == "2026-02-07 00:24:57" and str(rows[0].d) == "2026-02-07"
    assert all(r.ts is None and r.d is None for r in rows[1:])


def test_repeated_url_gives_one_row_per_document(spark):
    a, b = "alpha beta gamma delta " * 15, "one two three four five six " * 15
    rows = [("f", "http://a.example/same", a, len(a), 1), ("f", "http://a.example/same", b, len(b), 2)]
    final = DedupRun(raw_docs(spark, rows), COMPAT).final_docs.collect()
    assert sorted(r.text_len for r in final) == sorted([len(a), len(b)])


def test_empty_input_gives_typed_outputs(spark):
    run = DedupRun(spark.createDataFrame([], schemas.RAW_DOCS), COMPAT)
    assert run.final_docs.collect() == []
    assert [f.name for f in run.final_docs.schema.fields] == [f.name for f in schemas.FINAL_DOCS.fields]
    assert run.duplicate_audit.collect() == []


def test_row_index_is_dense_and_partition_independent(spark):
    rows = [(f"f{random.Random(i).randint(0, 5)}", f"u{i % 17}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "a string, b string, c long")
    order = [F.col("a"), F.col("b"), F.col("c")]
    one = {(r.a, r.b, r.c): r.ix for r in with_row_index(df.repartition(1), order, "ix").collect()}
    many = {(r.a, r.b, r.c): r.ix for r in with_row_index(df.repartition(7), order, "ix").collect()}
    assert one == many
    texts = df.withColumn("t", F.format_string("text-%05d", "c"))
    by_text = [F.col("a"), F.col("b"), F.col("t")]
    full = {(r.a, r.b, r.t): r.ix for r in with_row_index(texts, by_text, "ix").collect()}
    ranged = with_row_index(texts.repartition(3), by_text, "ix",
                            range_order=[F.col("a"), F.col("b"), F.substring("t", 1, 7)])
    assert {(r.a, r.b, r.t): r.ix for r in ranged.collect()} == full
    assert sorted(one.values()) == list(range(300))
    assert [k for k, _ in sorted(one.items(), key=lambda kv: kv[1])] == sorted(one)


def test_tiled_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    members = [(rng.randint(0, 3), i) for i in range(60)] + [(9, i) for i in range(40)]
    df = spark.createDataFrame(members, "g long, id long")
    got = sorted((r.a, r.b) for r in pairs_in_groups(df, ["g"], "id", tile_rows=6).collect())
    want = sorted(
        (min(x, y), max(x, y))
        for g in {m[0] for m in members}
        for x, y in itertools.combinations([m[1] for m in members if m[0] == g], 2)
    )
    assert got == want


def test_exact_pairs_equal_brute_force(spark):
    rng = random.Random(5)
    base = [rng.sample(range(40), rng.randint(3, 25)) for _ in range(12)]
    sets = []
    for b in base:
        sets.append(b)
        mutated = list(b)
        mutated[rng.randrange(len(mutated))] = 100 + rng.randrange(50)
        sets.append(mutated)
    df = spark.createDataFrame([(i, sorted(set(s))) for i, s in enumerate(sets)],
                               "doc_id long, features array<long>")
    got = {(r.doc_id_a, r.doc_id_b) for r in sim.exact_similar_pairs(df, 0.25, tile_rows=3).collect()}
    want = set()
    for i, j in itertools.combinations(range(len(sets)), 2):
        a, b = set(sets[i]), set(sets[j])
        if 1 - len(a & b) / len(a | b) < 0.25:
            want.add((i, j))
    assert got == want


def test_read_wet_files_from_gzip(spark):
    root = tempfile.mkdtemp(prefix="wet-")
    os.makedirs(os.path.join(root, "sub"))
    first = b"WARC/1.0\r\nWARC-Type: warcinfo\r\n\r\ninfo\r\n"
    second = (b"WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: http://a.example/1\r\n\r\n"
              b"ab\xffc says WARC/1.0 mid-line\rWARC/1.0\nWARC-Type: conversion\n\nlast")
    with gzip.open(os.path.join(root, "g h.warc.wet.gz"), "wb") as fh:
        fh.write(first)
    with open(os.path.join(root, "g h.warc.wet.gz"), "ab") as fh:
        fh.write(gzip.compress(second))
    with gzip.open(os.path.join(root, "sub", "a+b.warc.wet.gz"), "wb") as fh:
        fh.write(first)
    recs = wetsrc.read_wet_files(spark, root).orderBy("source_path", "record_no").collect()
    assert [(r.source_path, r.record_no) for r in recs] == [
        ("g h.warc.wet.gz", 0), ("g h.warc.wet.gz", 1), ("g h.warc.wet.gz", 2),
        ("sub/a+b.warc.wet.gz", 0)]
    assert recs[0].record == "WARC/1.0\nWARC-Type: warcinfo\n\ninfo"
    assert recs[1].record.endswith("abc says WARC/1.0 mid-line")
    assert recs[2].record == "WARC/1.0\nWARC-Type: conversion\n\nlast"
    assert recs[3].source_file == "a+b.warc.wet.gz"


def test_corrupt_gzip_fails_unless_skipped(spark):
    root = tempfile.mkdtemp(prefix="wet-bad-")
    data = gzip.compress(b"WARC/1.0\nWARC-Type: warcinfo\n\n" + b"x" * 200000)
    with open(os.path.join(root, "cut.warc.wet.gz"), "wb") as fh:
        fh.write(data[: len(data) // 2])
    with pytest.raises(Exception):
        wetsrc.read_wet_files(spark, root).collect()
    wetsrc.read_wet_files(spark, root, ignore_corrupt=True).collect()


def test_partitioned_output_with_null_dates_and_no_rows(spark):
    path = tempfile.mkdtemp(prefix="final-") + "/out"
    row = Row(*[None] * len(schemas.FINAL_DOCS.fields))
    df = spark.createDataFrame([tuple(row)], schemas.FINAL_DOCS)
    tables.write_partitioned(df, path)
    back = tables.read_outputs(spark, path)
    assert back.schema == schemas.FINAL_DOCS and back.count() == 1
    empty_path = tempfile.mkdtemp(prefix="final-empty-") + "/out"
    tables.write_partitioned(spark.createDataFrame([], schemas.FINAL_DOCS), empty_path)
    assert tables.read_outputs(spark, empty_path).schema == schemas.FINAL_DOCS


def test_cap_counts_extracted_documents_per_path(spark):
    long_body = "word " * 60
    recs = [
        "WARC/1.0\nWARC-Type: warcinfo\n\ninfo\n",
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/short\n\ntoo short\n",
        f"WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/xxx-page\n\n{long_body}\n",
        f"WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/third\n\n{long_body}\n",
        f"WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/fourth\n\n{long_body}\n",
    ]
    rows = [(i, p, i, r) for p in ("raw/C/f.warc.wet.gz", "raw/C/retry/f.warc.wet.gz")
            for i, r in enumerate(recs)]
    df = spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], schemas.WET_RECORDS)
    docs = wetsrc.extract_documents(wetsrc.split_record_rows(df))
    capped = wetsrc.cap_per_file(docs, 2).collect()
    by_path = {}
    for r in capped:
        by_path.setdefault(r.source_path, []).append(r.url)
    assert {p: sorted(u) for p, u in by_path.items()} == {
        "raw/C/f.warc.wet.gz": ["http://a.example/third", "http://a.example/xxx-page"],
        "raw/C/retry/f.warc.wet.gz": ["http://a.example/third", "http://a.example/xxx-page"],
    }
    assert wetsrc.cap_per_file(docs, 0).collect() == []
    gated = cl.filter_blocked_urls(wetsrc.cap_per_file(docs, 2))
    assert sorted({r.url for r in gated.collect()}) == ["http://a.example/third"]


def test_rows_join_into_one_file_text(spark):
    """Rows are consecutive slices of a file: a row that does not end with a
    line break runs on into the next, and a marker only starts a record at the
    start of a line."""
    rows = [
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/1\n\nfirst part ",
        "WARC/1.0 mid-line is text\n",
        "more body\n",
        "WARC/1.0\nWARC-Type: warcinfo\n\nx\n",
        "WARC/1.0\nWARC-Type: conversion\n\nends without break",
        "\nWARC/1.0\nWARC-Type: conversion\n\nlast\n",
    ]
    got = wetsrc.split_record_rows(wet_rows(spark, rows)).orderBy("record_no").collect()
    text = "".join(rows)[:-1]
    want = text.split("\nWARC/1.0")
    want = [want[0]] + ["WARC/1.0" + w for w in want[1:]]
    assert [r.record for r in got] == want
    assert [r.record_no for r in got] == list(range(len(want)))


def test_crlf_split_across_rows_is_one_break(spark):
    rows = [
        "WARC/1.0\r\nWARC-Type: conversion\r\nWARC-Target-URI: http://a.example/1\r\n\r\nbody\r",
        "\nWARC/1.0\r\nWARC-Type: warcinfo\r\n\r\ninfo\r\n",
    ]
    got = wetsrc.split_record_rows(wet_rows(spark, rows)).orderBy("record_no").collect()
    assert [r.record for r in got] == [
        "WARC/1.0\nWARC-Type: conversion\nWARC-Target-URI: http://a.example/1\n\nbody",
        "WARC/1.0\nWARC-Type: warcinfo\n\ninfo",
    ]


def test_attach_text_len_never_multiplies_rows(spark):
    from textsieve.operators.outputs import attach_text_len

    a, b = "alpha beta " * 30, "gamma delta " * 30
    raw = raw_docs(spark, [("f", "http://a.example/u", a, 111, 1), ("f", "http://a.example/u", a, 111, 1),
                           ("f", "http://a.example/u", b, 222, 2)])
    kept = raw.select("source_file", "url", "text", "record_no").distinct()
    got = sorted((r.record_no, r.text_len) for r in attach_text_len(kept, raw).collect())
    assert got == [(1, 111), (2, 222)]
