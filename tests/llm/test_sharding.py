"""Shards are nearly equal, whole and without gaps."""

from collections import Counter, defaultdict

from textsieve.llm import sharding


def check(rows, docs, shards):
    placed = sharding.shard_records(docs, shards, "id").collect()
    assert Counter((r.id, r.text, r.part) for r in placed) == Counter(rows)
    sizes, slots = Counter({s: 0 for s in range(shards)}), defaultdict(list)
    for r in placed:
        assert r.record_size == len((r.text or "").encode()) + 8
        sizes[r.shard] += r.record_size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes


def test_sizes_are_near_equal_despite_copies_and_long_texts(spark):
    rows = [(i, "é" * (i % 97), i) for i in range(6000)] + [(10_000 + i, "same text " * 9, 1) for i in range(3000)]
    rows += [(20_000 + i, "long" * 12_000, 2) for i in range(3)] + [(None, None, 3)] * 2 + [(5, "", 4)]
    docs = spark.createDataFrame(rows, "id long, text string, part int")
    docs = docs.selectExpr("*", "'clash' as shard", "1 as range")
    sizes = check(rows, docs, 7)
    share = sum(sizes.values()) / 7
    assert max(sizes.values()) - min(sizes.values()) <= 2 * share / sharding.LARGE


def test_parts_of_large_ranges_keep_their_order(spark, monkeypatch):
    monkeypatch.setattr(sharding, "PART_BYTES", 500)
    rows = [(i, "w" * (i % 50), i) for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string, part int")
    sizes = check(rows, docs, 5)
    assert max(sizes.values()) - min(sizes.values()) <= 200
    again = sharding.shard_records(docs.repartition(9), 5, "id").collect()
    assert sorted(map(str, again)) == sorted(map(str, sharding.shard_records(docs, 5, "id").collect()))


def test_few_and_no_records(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    assert {(r.doc_id, r.slot) for r in sharding.shard_records(docs, 24).collect()} == {(1, 0), (2, 0)}
    assert sharding.shard_records(docs.limit(0), 24).count() == 0
