"""Duplication estimates from many samples of one small made-up crawl."""

import random

from pyspark.sql import functions as F

from textsieve.operators import estimates


def test_estimates_are_right_on_average_and_within_their_bounds(spark):
    rng = random.Random(3)
    chances = [rng.choice([0.5, 0.5, 0.7, 1.0]) for _ in range(40)]
    crawl = [[f"text {rng.randrange(60) if rng.random() < 0.4 else (file, i)}" for i in range(rng.randint(1, 12))]
             for file in range(40)]
    n, distinct = sum(map(len, crawl)), len({text for file in crawl for text in file})
    rows = [(trial, str(file), chance, text) for trial in range(300) for file, chance in enumerate(chances)
            if rng.random() < chance for text in crawl[file]]
    table = spark.createDataFrame(rows, "trial int, source_file string, chance double, text_norm string")
    found = estimates.duplicate_share(table, by=("trial",)).collect()
    assert len(found) == 300
    assert abs(sum(r.distinct_docs for r in found) / 300 / distinct - 1) < 0.04
    assert abs(sum(r.docs for r in found) / 300 / n - 1) < 0.04
    assert sum(r.low <= 1 - distinct / n <= r.high for r in found) >= 0.93 * 300


def test_a_whole_crawl_is_counted_exactly_and_an_empty_one_has_no_share(spark):
    rows = [("a", 1.0, "x"), ("a", 1.0, "x"), ("b", 1.0, "x"), (None, 1.0, "y")]
    table = spark.createDataFrame(rows, "source_file string, chance double, text_norm string")
    got = estimates.duplicate_share(table.filter("source_file is not null")).first()
    assert (got.docs, got.distinct_docs, got.low, got.high) == (3, 1, got.duplicate_share, got.duplicate_share)
    empty = estimates.duplicate_share(table.limit(0)).first()
    assert empty.duplicate_share is None and empty.low is None


def test_large_files_are_always_drawn(spark):
    files = spark.range(400).select(F.col("id").cast("string").alias("source_file"), F.when(F.col("id") < 10, 100).otherwise(1).alias("size"))
    drawn = {r.source_file: r.chance for r in estimates.draw_files(files).collect()}
    assert all(drawn[str(i)] == 1.0 for i in range(10)) and 140 < len(drawn) < 260
