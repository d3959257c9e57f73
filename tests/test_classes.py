"""Removals found by class agree with those found from all pairs."""

import random

from textsieve import schemas
from textsieve.config import COMPAT, SCALE
from textsieve.operators import classes
from textsieve.operators import resolve as rs
from textsieve.plans.dedup import DedupRun


def pages(n, seed=3):
    """Made-up pages: families of edits, and copies that differ in one-letter
    words only, which no feature holds."""
    rng = random.Random(seed)
    texts = []
    for i in range(n):
        words = rng.choice(texts).split() if texts and rng.random() < 0.8 else ["".join(rng.choices("abcdefgh", k=6)) for _ in range(50)]
        for _ in range(rng.choice([0, 0, 0, 1, 3])):
            words[rng.randrange(len(words))] = "".join(rng.choices("abcdefgh", k=6))
        words += list("uvwxyz"[: i % 6])
        texts.append(" ".join(words))
    return [(f"f{rng.randrange(4)}", f"http://s{rng.randrange(9)}.example/{rng.randrange(n)}", t, len(t), i) for i, t in enumerate(texts)]


def test_best_matches_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(classes, "BLOCK_IDS", 16)
    raw = spark.createDataFrame(pages(300), schemas.RAW_DOCS)
    for profile in (COMPAT, SCALE):
        run = DedupRun(raw, profile)
        want = rs.best_match(rs.describe_pairs(run.pairs, run.capped, with_previews=False))
        assert sorted(map(str, run.best.collect())) == sorted(map(str, want.collect()))
        assert run.class_pairs.count() < run.pairs.count() / 3
    exact = {(r.doc_id_a, r.doc_id_b) for r in DedupRun(raw).exact_pairs().collect()}
    assert {(r.doc_id_a, r.doc_id_b) for r in DedupRun(raw).pairs.collect()} == exact


def test_a_large_family_costs_its_rows_only(spark):
    """100,000 pages with one feature set have five thousand million pairs."""
    n = 100_000
    features = spark.range(n).selectExpr("id as doc_id", "array(1L, 2L, 3L) as features")
    numbered = spark.range(n).selectExpr("id as doc_id", "concat('http://a.example/', lpad((id * 7919) % 100000, 5, '0')) as url")
    found = classes.feature_classes(features)
    none = spark.createDataFrame([], "doc_id_a long, doc_id_b long, jaccard_distance double, jaccard_similarity double")
    best = classes.best_pairs(found, none, numbered)
    assert (best.count(), best.filter("doc_id_a = 0").count()) == (n - 1, n - 1)
