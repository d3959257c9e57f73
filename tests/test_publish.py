"""Publishing crawls without repeats, and withdrawing a site, by brute force.

Sites and texts are made up for the test."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from textsieve import schemas
from textsieve.config import COMPAT
from textsieve.plans import publish
from textsieve.plans.dedup import DedupRun
from textsieve.sources import tables
from textsieve.storage import scratch_path


def shingles(text):
    words = [w for w in text.split() if len(w) > 1]
    return set(zip(words, words[1:]))


def distance(a, b):
    a, b = shingles(a), shingles(b)
    return 1 - len(a & b) / len(a | b) if a and b else 1.0


def texts(seed, n):
    """Texts of which many are edits of each other."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = (rng.choice(out).split() if out and rng.random() < 0.7
                 else ["".join(rng.choices("abcdefgh", k=5)) for _ in range(60)])
        for _ in range(rng.choice([0, 1, 2, 4, 8])):
            words[rng.randrange(len(words))] = f"w{chr(97 + i % 26)}{chr(97 + i // 26)}"
        out.append(" ".join(words))
    return out


def raw_docs(spark, rows, crawl_day):
    return spark.createDataFrame([(f"CC-MAIN-{crawl_day}000000-{i % 3}.warc.wet.gz", f"http://site{i % 7}.example/{i}", t, len(t), i)
                                  for i, t in enumerate(rows)], schemas.RAW_DOCS)


@pytest.fixture(scope="module")
def published(spark):
    table = f"published_{uuid.uuid4().hex[:10]}"
    first = DedupRun(raw_docs(spark, texts(1, 60), "20260101"), COMPAT.with_(crawl_id="A")).final_docs
    tables.load_table(spark, first.union(first), table, location=scratch_path(spark, "publish-test"))
    return table


def test_a_withdrawn_site_takes_its_copies_along(spark):
    table = f"published_{uuid.uuid4().hex[:10]}"
    urls = ["http://Site1.example:80/{}", "https://user@site1.EXAMPLE?x={}", "http://www.site1.example/{}", "http://b.example/site1.example/{}", "{}"]
    rows = [(i, urls[i % 5].format(i), t) for i, t in enumerate(texts(3, 80))] + [(900, urls[2], ""), (901, urls[0], "")]
    docs = spark.createDataFrame([*rows, rows[1], rows[2]], "doc_id long, url string, text_norm string")
    docs = docs.select(F.lit("A").alias("crawl_id"), "*", *[F.lit(None).alias(f.name) for f in schemas.FINAL_DOCS.fields
                                                             if f.name not in ("crawl_id", "doc_id", "url", "text_norm")])
    tables.load_table(spark, docs, table, location=scratch_path(spark, "withdraw-test"))
    own = [r for r in rows if r[0] % 5 < 2 and r[0] != 900 or r[0] == 901]
    want = {r[0]: ("site", None) for r in own}
    for doc_id, _, text in rows:
        least = min(0.0 if text == t else distance(text, t) for _, _, t in own)
        if doc_id not in want and least < 0.25:
            want[doc_id] = ("copy", round(least, 9))
    found = publish.withdraw_site(spark, table, "site1.example").collect()
    assert {r.doc_id: (r.reason, r.jaccard_distance and round(r.jaccard_distance, 9)) for r in found} == {
        k: (reason, d or d) for k, (reason, d) in want.items()}
    assert len(found) == len(want) + sum(r[0] in want for r in (rows[1], rows[2])) and {"site", "copy"} == {r.reason for r in found}
    assert sorted({r.doc_id for r in spark.table(table).collect()}) == sorted({r[0] for r in rows} - set(want))
    assert publish.withdraw_site(spark, table, "site1.example").count() == 0
