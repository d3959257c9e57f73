"""Mixing, languages, scores, fingerprints, pieces, vectors and archives."""

import gzip
import io
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from textsieve.llm import (
    archives,
    language_id,
    line_dedup,
    mixing,
    pieces,
    queries,
    simhash,
    vector_search,
    winnowing,
)


def text(rng, letters, n):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(n))


def test_budget_goes_to_siblings_first(spark):
    levels = [mixing.Level("domain", {"web": 3.0, "books": 1.0}), mixing.Level("source")]
    supply = spark.createDataFrame(
        [(["web", "a"], 10), (["web", "b"], 1000), (["books", "c"], 20), (["books", None], 500)], "path array<string>, tokens long")
    budgets = {tuple(r.path): r.budget for r in mixing.leaf_budgets(supply, levels, 400, 1).collect()}
    assert budgets == {("web", "a"): 10, ("web", "b"): 290, ("books", "c"): 20, ("books", None): 80}
    # All of books is too little: what is left goes to web.
    budgets = {tuple(r.path): r.budget for r in mixing.leaf_budgets(supply, [mixing.Level("domain", {"web": 0.1}, 9.9), levels[1]], 1000, 1).collect()}
    assert budgets[("books", "c")] + budgets[("books", None)] == 520 and budgets[("web", "b")] == 470


def test_draw_repeats_small_leaves_and_cuts_large_ones(spark):
    rows = [(i, "w " * 10, "en", 7) for i in range(300)] + [(1000 + i, "w " * 10, "de", 7) for i in range(20)]
    rows += [(None, None, None, 1), (5000, "", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, epoch int")
    levels = [mixing.Level("lang")]
    drawn = mixing.draw(docs, levels, budget_share=0.1, epochs=2)
    tokens = {r.lang: r.n for r in drawn.groupBy("lang").agg(F.sum(F.regexp_count("text", F.lit("w"))).alias("n")).collect()}
    assert tokens == {"en": 160, "de": 160}
    more = mixing.draw(docs, levels, budget_share=1.0, epochs=2)
    german = more.filter("lang = 'de'")
    assert (german.count(), german.select("doc_id").distinct().count()) == (40, 20)
    assert sorted(map(str, drawn.collect())) == sorted(map(str, mixing.draw(docs.repartition(5), levels, 0.1, 2).collect()))
    assert mixing.draw(docs.limit(0), levels).count() == 0


def test_target_mix_draws_unlisted_and_unknown_languages(spark):
    rows = [(i, "w " * 10, "en", "a") for i in range(200)] + [(1000 + i, "w " * 10, lang, "a") for i, lang in enumerate([None, "it"] * 5)]
    docs = queries.with_domain(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    drawn = mixing.draw(docs, queries.TARGET_MIX).filter("doc_id >= 1000")
    assert drawn.select("doc_id").distinct().count() == 10


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    alphabets = {"aa": "abcde", "bb": "abxyz", "cc": "жзик"}
    rows = [(i, text(rng, alphabets[lang], 30), lang) for i, lang in enumerate(list(alphabets) * 60)]
    model = language_id.fit_language_model(spark.createDataFrame(rows[:120] + [(None, None, "aa"), (999, "abc", None)], "doc_id long, text string, lang string"))
    odd = [(500, None, "x"), (501, "", "x"), (502, "12 !?", "x"), (503, "ж" * 300_000, "x")]
    asked = spark.createDataFrame(rows[120:] + odd, "doc_id long, text string, lang_pred string")
    found = {r.doc_id: r for r in language_id.identify_language(asked, model).collect()}
    right = sum(found[i].lang_pred == lang for i, _, lang in rows[120:])
    assert right >= 58 and found[503].lang_pred == "cc"
    assert all(found[i].lang_pred == "und" and found[i].score == 0 and found[i].rejected for i in (500, 501, 502))
    none = language_id.fit_language_model(asked.limit(0).withColumn("lang", F.lit("a")))
    assert {r.lang_pred for r in language_id.identify_language(asked, none).collect()} == {"und"}


def test_winnowing_keeps_rightmost_minimum_and_shared_passages(spark):
    values = np.random.default_rng(2).integers(0, 9, 200)
    for window in (1, 2, 5, 16, 200):
        want = sorted({i + window - 1 - int(values[i:i + window][::-1].argmin()) for i in range(201 - window)})
        assert winnowing.select_positions(values, window).tolist() == want
    rng = random.Random(6)
    shared, a, b = (text(rng, "abcdefgh", n) for n in (12, 60, 60))
    rows = [(a + shared, shared + b, 1), (a, a, 1), (None, "", 1), ("ab", "ac", 1), ("é" * 40_000, "é" * 40_000, 1)]
    table = spark.createDataFrame(rows, "a string, b string, fingerprint int")
    near = [r[0] for r in table.select(winnowing.likeness(winnowing.fingerprint("a"), winnowing.fingerprint("b"))).collect()]
    assert 0 < near[0] < 1 and near[1:] == [1.0, 1.0, 0.0, 1.0]
    assert winnowing.with_fingerprint(table, "a").columns == table.columns


def test_the_highest_chance_stays_with_its_node():
    nodes = np.arange(1_000_000, 1_000_003)
    cut = np.sort(np.r_[nodes + 0.5, nodes + 1.0])  # two edges each
    assert pieces.drawn_edges(cut, nodes, np.full(3, 1 - 2.0**-53)).tolist() == [1, 3, 5]


def test_pieces_are_reproducible_and_lossless(spark):
    vocabulary = pieces.load_vocabulary()
    rng = random.Random(8)
    texts = [None, "", " ", "  two  spaces ", "▁ mark", "日本語 ñandú\r\n\tend", "x" * 3000, text(rng, "abc \n", 5000)]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "no key", "old")]
    table = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    encoded = pieces.with_pieces(table, vocabulary)
    assert encoded.columns == table.columns
    assert encoded.filter(~pieces.decode("piece_ids", vocabulary).eqNullSafe(F.col("text"))).count() == 0
    again = pieces.with_pieces(table.repartition(4), vocabulary)
    assert sorted(map(str, encoded.collect())) == sorted(map(str, again.collect()))
    other = pieces.with_pieces(table, vocabulary, seed=1)
    assert sorted(map(str, encoded.collect())) != sorted(map(str, other.collect()))
    assert pieces.with_pieces(table.limit(0), vocabulary).count() == 0


def test_segmentations_have_their_probability():
    vocabulary = pieces.load_vocabulary()
    lattices = pieces.Lattices(vocabulary)
    ids, sizes = lattices.sample(["than"] * 20_000, list(range(20_000)))

    def weigh(rest):
        if not rest:
            yield (), 1.0
        for end in range(1, len(rest) + 1):
            if rest[:end] in vocabulary.weights:
                piece, weight = vocabulary.weights[rest[:end]]
                for others, product in weigh(rest[end:]):
                    yield (piece, *others), weight * product

    weights = dict(weigh(" than"))
    drawn = [tuple(part.tolist()) for part in np.split(ids, np.cumsum(sizes)[:-1])]
    for path in sorted(weights, key=weights.get)[-3:]:
        assert drawn.count(path) / len(drawn) == pytest.approx(weights[path] / sum(weights.values()), abs=0.015)


def test_last_text_may_fill_its_chunk():
    lattices = pieces.Lattices(pieces.load_vocabulary())
    for texts in (["a", "ab " * pieces.CHUNK_BYTES], [], [None]):
        found = pieces.sampled_pieces(lattices, pa.array(texts, pa.binary()), pa.array([1] * len(texts), pa.int64()))
        assert len(found) == len(texts)


def test_encoding_a_batch_takes_little_more_than_its_pieces():
    rng = random.Random(6)
    texts = pa.array([" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(1000)).encode() for _ in range(200)])
    lattices = pieces.Lattices(pieces.load_vocabulary())
    tracemalloc.start()
    found = pieces.sampled_pieces(lattices, texts, pa.array(range(200)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 200 and most < 60_000_000


def test_neighbours_reach_brute_force_recall(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(20, 16))[rng.integers(0, 20, 1500)] + 0.6 * rng.normal(size=(1500, 16))).tolist()
    vectors[40:60] = [vectors[40]] * 20  # copies
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9005, [1.0, 2.0])]
    rows = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<double>")
    index = vector_search.build_index(rows, k=5, shard_rows=600)
    found = vector_search.search_index(index, rows.filter("vec_id % 20 = 0 or vec_id > 9000"), k=5).collect()
    v = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 20):
        cosine = np.round(v @ v[q], 12)
        cosine[q] = -2
        want = np.lexsort((np.arange(1500), -cosine))[:5]
        hits += len(set(want.tolist()) & {r.vec_id for r in found if r.query_id == q})
    assert hits >= 0.9 * 5 * 75
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 40] == [41, 42, 43, 44, 45]
    assert all(r.query_id < 9000 for r in found)
    assert vector_search.search_index(vector_search.build_index(rows.limit(0)), rows).count() == 0


def test_archives_of_both_versions_convert(spark, tmp_path):
    """Two archives made up for the test, with payloads that look like headers."""
    head = b"HTTP/1.1 200 OK\r\nX-Page-Id: %d\r\n\r\n"
    tricky = b"WARC/1.0\r\n\r\nhttp://b.example 1.1.1.1 20000101000000 text/html 5\n\r\n\r\n"
    def archive(version, fields, extra, bodies):
        declared = b"%d 0 x\n%s\n" % (version, fields)
        out = b"filedesc://x.arc 0.0.0.0 2000 text/plain %d\n%s\n" % (len(declared), declared)
        for i, body in bodies:
            block = head % i + body
            out += b"http://a.example/a b 1.1.1.1 20000102030405 text/html %s%d\n%s\n" % (extra, len(block), block)
        return out
    first = b"URL IP-address Archive-date Content-type Archive-length"
    second = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"
    (tmp_path / "one.arc").write_bytes(archive(1, first, b"", [(3, tricky), (4, b"")]))
    (tmp_path / "two.arc.gz").write_bytes(gzip.compress(archive(2, second, b"200 - - 0 f ", [(1, tricky), (2, b""), (5, "é".encode())])))
    number = archives.http_header(F.col("head"), "X-Page-Id").cast("long")
    archives.write_warc(archives.convert(archives.read_arc(spark, str(tmp_path)), number), str(tmp_path / "out"))
    back = {archives_id(r): r for r in archives.read_warc(spark, str(tmp_path / "out")).collect()}
    kinds = {i: r.headers["WARC-Type"] for i, r in back.items()}
    assert kinds == {1: "response", 2: "response", 3: "revisit", 4: "revisit", 5: "response"}
    assert bytes(back[1].payload) == tricky and bytes(back[5].payload) == "é".encode()
    assert back[3].headers["WARC-Refers-To"] == back[1].headers["WARC-Record-ID"]
    assert back[3].headers["X-Payload-Length"] == str(len(tricky))
    assert back[1].headers["WARC-Date"] == "2000-01-02T03:04:05Z"
    assert archives.iso_time("not a time") == "1970-01-01T00:00:00Z" and archives.iso_time("2001") == "2001-01-01T00:00:00Z"


def archives_id(record):
    return int(bytes(record.head).split(b"X-Page-Id: ")[1].split(b"\r\n")[0])


def test_column_names_never_clash(spark):
    docs = spark.createDataFrame([(i, "some words of text\n" + "w " * i, "en") for i in range(6)], "_id long, whole string, _found string")
    docs = docs.selectExpr("*", "1 as _left", "2 as _text_hash", "3 as _group", "4 as column_0", "5 as last")
    names = docs.columns
    assert mixing.draw(docs, [mixing.Level("_found")], id_col="_id", text_col="whole").columns == [*names, "epoch"]
    assert line_dedup.remove_repeated_lines(docs, "_id", "whole").columns == names
    kept = simhash.keep_one_per_group(docs, "_id", "whole")
    assert kept.columns == names and kept.count() >= 1
    model = language_id.fit_language_model(docs, "whole", "_found", "_id")
    assert language_id.identify_language(docs, model, "whole").columns == [*names, "lang_pred", "score", "rejected"]


def test_no_learned_language_rejects_nothing(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    found = language_id.identify_language(docs, language_id.fit_language_model(docs)).collect()
    assert [(r.lang_pred, r.rejected) for r in found] == [("und", False)] * 2


def test_imperfect_archives_lose_no_other_capture():
    """An archive made up for the test."""
    body = b"HTTP/1.0 200 OK\r\n\r\nhello"
    line = b"http://a.example/%s 192.0.2.1 20010203040506 %s %s\n"
    arc = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain 6\n1 0 x\n\n"
    arc += line % (b"1", b"text/html", b"unknown") + body + b"\n"
    arc += line % (b"a b", b"text/html; charset=utf-8", b"%d" % len(body)) + body + b"\n" + line % (b"3", b"-", b"%d" % len(body)) + body
    found = list(archives.arc_records(io.BytesIO(arc)))
    assert [(r["url"][-3:], r["ip"], r["date"][:4], r["mime"], r["payload"]) for r in found] == [
        ("a b", "192.0.2.1", "2001", "text/html; charset=utf-8", b"hello"), ("e/3", "192.0.2.1", "2001", "-", b"hello")]
    warc = b"WARC/1.0\r\nWARC-Type: x\r\n\r\nWARC/1.0\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    assert [r["payload"] for r in archives.warc_records(io.BytesIO(warc))] == [b"hi"]
