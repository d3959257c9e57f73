from textsieve.operators.reports import mirrored_domains
from textsieve.plans import jobs


def test_shares_count_equal_and_similar_texts_once(spark):
    members = [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 4), ("", 5), ("c", 6)]
    pairs = [(2, 4), (3, 4), (1, 4), (4, 5)]
    got = mirrored_domains(spark.createDataFrame(members, "domain string, doc_id long"),
                           spark.createDataFrame(pairs, "doc_id_a long, doc_id_b long"))
    assert {tuple(r) for r in got.collect()} == {("a", "b", 3, 2, 3, 2, 1.0), ("", "b", 1, 2, 1, 1, 1.0)}


def test_job_agrees_with_its_definition(spark, sf001):
    clean = {(r.domain, r.text_norm) for r in jobs.clean_documents(spark, sf001).collect()}
    grams = lambda t: {tuple(p) for w in [[x for x in t.split() if len(x) > 1]] for p in zip(w, w[1:])}
    sets = {t: grams(t) for _, t in clean}
    near = lambda s, t: s == t or (sets[s] and sets[t] and len(sets[s] & sets[t]) > 0.75 * len(sets[s] | sets[t]))
    want, domains = {}, {}
    for d, t in clean:
        domains.setdefault(d, []).append(t)
    for a in domains:
        for b in domains:
            if a < b:
                shared = [sum(any(near(s, t) for t in domains[y]) for s in domains[x]) for x, y in ((a, b), (b, a))]
                if shared[0]:
                    want[a, b] = (len(domains[a]), len(domains[b]), *shared)
    got = {(r.domain_a, r.domain_b): tuple(r)[2:6] for r in jobs.mirrored_domains(spark, sf001).collect()}
    assert want and got == want
