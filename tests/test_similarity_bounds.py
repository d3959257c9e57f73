"""Approximate near-duplicate search held against its exact definition."""

import json

import pytest
from pyspark.sql import functions as F

from textsieve.config import COMPAT, SCALE
from textsieve.operators import similarity as sim
from textsieve.plans.dedup import DedupRun
from textsieve.sources.catalog import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def runs(request, spark, sf001, odd_dir):
    folder = sf001 if request.param == "sf0.01" else odd_dir
    raw = read_table(spark, folder, "raw_docs")
    return {"compat": DedupRun(raw, COMPAT), "scale": DedupRun(raw, SCALE)}


def pair_map(df):
    return {(r.doc_id_a, r.doc_id_b): r.jaccard_distance for r in df.collect()}


@pytest.mark.parametrize("profile", ["compat", "scale"])
def test_pairs_within_bound_of_exact(runs, profile):
    run = runs[profile]
    exact = pair_map(run.exact_pairs())
    found = pair_map(run.pairs)
    wrong = set(exact) ^ set(found)
    assert len(wrong) <= 0.01 * len(exact) + 2
    for key in set(exact) & set(found):
        assert abs(exact[key] - found[key]) <= 0.01
    if profile == "scale":
        for key in set(exact) & set(found):
            assert exact[key] == pytest.approx(found[key], abs=1e-12)


@pytest.mark.parametrize("profile", ["compat", "scale"])
def test_kept_set_within_bound(runs, profile):
    run = runs[profile]
    exact_removed = {b for _, b in pair_map(run.exact_pairs())}
    numbered = {r.doc_id for r in run.numbered.select("doc_id").collect()}
    kept = {r.doc_id for r in run.kept.select("doc_id").collect()}
    assert len((numbered - exact_removed) ^ kept) <= 0.01 * len(exact_removed) + 2


def test_run_invariants(runs):
    run = runs["compat"]
    numbered = run.numbered.count()
    removed = run.duplicate_ids.count()
    assert run.kept.count() + removed == numbered
    audit = run.duplicate_audit.collect()
    assert len({r.doc_id_b for r in audit}) == len(audit) == removed
    assert all(r.doc_id_a < r.doc_id_b and r.match_rank == 1 for r in audit)
    final_ids = {r.doc_id for r in run.final_docs.select("doc_id").collect()}
    assert not final_ids & {r.doc_id_b for r in audit}
    counts = {r.stage: r.row_count for r in run.stage_counts().collect()}
    assert counts["kept"] + counts["removed"] == counts["capped"]
    assert counts["final"] == counts["kept"]


def test_reported_pairs_pass_brute_force(runs):
    run = runs["compat"]
    feats = {r.doc_id: set(r.features) for r in run.features.collect()}
    for r in run.pairs.collect():
        a, b = feats[r.doc_id_a], feats[r.doc_id_b]
        dist = 1 - len(a & b) / len(a | b)
        assert dist == pytest.approx(r.jaccard_distance) and dist < 0.25


def test_signature_json_round_trip(runs):
    run = runs["compat"]
    sigs = run.signatures.select("doc_id", "signature")
    final = run.final_docs.select("doc_id", "minhash_signature_json").where(
        F.col("minhash_signature_json").isNotNull())
    expected = {r.doc_id: list(r.signature) for r in sigs.collect()}
    for r in final.collect():
        values = [int(v[0]) for v in json.loads(r.minhash_signature_json)]
        assert values == expected[r.doc_id]
        assert all(0 <= v < 2 ** 31 for v in values)


def test_signatures_do_not_depend_on_layout(spark, runs):
    feats = runs["compat"].features
    from textsieve.operators.features import minhash_signatures

    one = {r.doc_id: list(r.signature) for r in minhash_signatures(feats.repartition(1), 4, 42).collect()}
    many = {r.doc_id: list(r.signature) for r in minhash_signatures(feats.repartition(5), 4, 42).collect()}
    assert one == many


def test_recall_meets_expectation(runs):
    run = runs["compat"]
    exact = run.exact_pairs()
    rec = sim.lsh_recall(exact, run.candidates).first()
    expected = [sim.expected_candidate_probability(1 - r.jaccard_distance, 4, 1)
                for r in exact.collect()]
    if expected:
        assert rec.recall >= 0.99 * sum(expected) / len(expected)


def test_exact_profile_removes_exactly_the_exact_definition(spark, sf001):
    from textsieve.config import SCALE_EXACT

    run = DedupRun(read_table(spark, sf001, "raw_docs"), SCALE_EXACT)
    exact_removed = {b for _, b in pair_map(run.exact_pairs())}
    numbered = {r.doc_id for r in run.numbered.select("doc_id").collect()}
    kept = {r.doc_id for r in run.kept.select("doc_id").collect()}
    assert kept == numbered - exact_removed
