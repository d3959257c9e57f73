"""Filters that settle candidate pairs before their sets are fetched."""

import random
from itertools import combinations

from textsieve.operators import similarity as sim


def test_only_similar_sets_become_candidates(spark):
    rng = random.Random(5)
    # Made-up sets: all share one element, and each base has an edited copy.
    sets = {}
    for i in range(0, 120, 2):
        size = rng.randrange(60, 400)
        base = [7] + [rng.getrandbits(62) for _ in range(size)]
        changed = rng.randrange(0, size // 5)
        sets[i], sets[i + 1] = base, base[:len(base) - changed] + [rng.getrandbits(62) for _ in range(changed)]
    distance = lambda a, b: 1 - len(set(a) & set(b)) / len(set(a) | set(b))
    similar = {(a, b) for a, b in combinations(sets, 2) if distance(sets[a], sets[b]) < 0.25}
    df = spark.createDataFrame(list(sets.items()), "doc_id long, features array<long>")
    pairs = lambda found: {(r.doc_id_a, r.doc_id_b) for r in found.collect()}
    assert pairs(sim.exact_similar_pairs(df, 0.25, tile_rows=30)) == similar
    candidates = pairs(sim.prefix_candidates(df, 0.25, tile_rows=30))
    assert similar <= candidates and len(candidates) <= len(sets) // 2

    banded = df.selectExpr("doc_id", "size(features) as n_features", "array(7L) as signature")
    candidates = pairs(sim.lsh_candidates(banded.join(sim.set_sketches(df), "doc_id"), 1, 1, 30, 0.75))
    assert similar <= candidates and len(candidates) <= len(sets) // 2


def test_shingles_of_one_document_are_not_ranked(spark, monkeypatch):
    written = {}
    keep = lambda df, name: written.setdefault(name, df)
    monkeypatch.setattr(sim, "materialize", keep)
    sets = [(i, [1, 2, 3, *range(100 * i + 100, 100 * i + 101)]) for i in range(5)]
    df = spark.createDataFrame(sets, "doc_id long, features array<long>")
    assert sim.prefix_candidates(df, 0.5).count() == 10
    assert {r.token for r in written["shared-shingles"].collect()} == {1, 2, 3}
