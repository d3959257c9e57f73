"""Families of near copies and changes between crawls, against plain searches
over all similar pairs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textsieve.operators import clean as cl
from textsieve.plans import jobs
from textsieve.plans.changes import crawl_changes
from textsieve.plans.dedup import DedupRun
from textsieve.sources.catalog import read_table


@pytest.fixture(params=["sf0001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_families_equal_a_plain_search(spark, data_dir):
    run = DedupRun(read_table(spark, data_dir, "raw_docs"))
    docs = {r.doc_id: r for r in run.numbered.collect()}
    family = {i: i for i in docs}
    for a, b, *_ in sorted(run.exact_pairs().collect()):
        low, high = sorted((family[a], family[b]))
        family = {i: low if f == high else f for i, f in family.items()}
    by_text = {r.text_norm: family[i] for i, r in docs.items()}
    domains, rows = defaultdict(set), defaultdict(int)
    for r in run.clean.collect():
        domains[by_text[r.text_norm]].add(r.domain)
        rows[by_text[r.text_norm]] += 1
    members = list(family.values())
    want = {(i, r.source_file, r.url, family[i], members.count(family[i]), rows[family[i]], len(domains[family[i]]))
            for i, r in docs.items()}
    got = [tuple(r) for r in jobs.duplicate_families(spark, data_dir).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len(set(members)) < len(members)


def test_changes_equal_a_plain_search(spark, data_dir):
    raw = read_table(spark, data_dir, "raw_docs")
    run = DedupRun(raw)
    clean = cl.clean_documents(raw)
    # Two overlapping crawls, and pages that moved to another address.
    part = F.pmod(F.xxhash64("url", "record_no"), F.lit(5))
    moved = clean.filter(part == 4).withColumn("url", F.concat("url", F.lit("/moved")))
    earlier, later = clean.filter(part < 3), clean.filter(part.isin(2, 3)).unionByName(moved)

    text = {r.doc_id: r.text_norm for r in run.numbered.collect()}
    near = defaultdict(dict)
    for a, b, distance, _ in run.exact_pairs().collect():
        near[text[a]][text[b]] = near[text[b]][text[a]] = distance
    pages = [defaultdict(set), defaultdict(set)]
    for side, crawl in zip(pages, (earlier, later)):
        for r in crawl.collect():
            side[r.url].add(r.text_norm)
    old, new = pages

    def change(url):
        if url not in new:
            return "gone", None
        if url in old:
            if new[url] & old[url]:
                return "unchanged", None
            return ("edited" if any(b in near[a] for a in new[url] for b in old[url]) else "rewritten"), None
        found = [(0.0 if a == b else near[a][b], other) for other, texts in old.items() for b in texts for a in new[url]
                 if a == b or b in near[a]]
        return ("copied", min(found)[1]) if found else ("new", None)

    want = {(url, *change(url)) for url in old.keys() | new.keys()}
    got = [tuple(r) for r in crawl_changes(earlier, later).collect()]
    assert len(got) == len(want) and set(got) == want
    assert len({c for _, c, _ in want}) >= 4
