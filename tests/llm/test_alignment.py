"""Alignment of two tokenizers against plain Python over whole texts."""

from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textsieve.llm import alignment
from textsieve.sources.catalog import read_table

ODD = [None, "", " ", "\n", "\n\n", "a\n b", "a \n  b", "x\0y z", " lead", "trail ", "tab\tx \ty", "  two  spaces \t\r\n\n x",
       "a▁b", "▁", "<|endoftext|> a </s><s> <unk>", "don't I'LL 's", "x" * 3000, "\nfoo", "a\n\nb", "a \nb", " nb　 x",
       "\x1c a\x1cb \x1c", "é \U0001F600 ﬁ", "same words", "same words"]


def spans(parts):
    ends, end = [], 0
    for part in parts:
        ends.append((end, end + len(part)))
        end += len(part)
    return ends


def expected(texts, tokenizers):
    a_model = Tokenizer.from_str(tokenizers.byte_level)
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces)
    letters = alignment.byte_letters()
    found, links_of, counts = {}, {}, Counter()
    for key, text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(whole.decode(), add_special_tokens=False)
        b = b_model.encode(text or "")
        a_parts = [bytes(letters[x] for x in token) for token in a.tokens]
        b_parts = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, b_model.id_to_piece(i)) for i in b)]
        found[key], links_of[key] = (0, 0, 0, 0, 0, 0, ""), []
        if not text or b"".join(a_parts) != whole or b"".join(b_parts) != whole:
            continue
        a_spans, b_spans = spans(a_parts), spans(b_parts)
        links, j = [], 0
        for i, (start, end) in enumerate(a_spans):
            while b_spans[j][1] <= start:
                j += 1
            links += [(a.ids[i], b[k]) for k in range(j, min(len(b), j + end - start)) if b_spans[k][0] < end]
        groups, i, j = [], 0, 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            n, m = (sum(e <= end for _, e in s) for s in (a_spans, b_spans)) if len(a_spans) < 2000 else (len(a_spans), len(b_spans))
            groups.append(",".join(map(str, a.ids[i:n])) + "|" + ",".join(map(str, b[j:m])))
            i, j = n, m
        counts.update(links)
        found[key], links_of[key] = (len(a.ids), len(b), len(groups), len(links), 0, 0, ";".join(groups)), links
    best = {}
    for (_, b_id), n in counts.items():
        best[b_id] = max(best.get(b_id, 0), n)
    for key, links in links_of.items():
        scores = (sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links))
        found[key] = (*found[key][:4], *scores, found[key][6])
    return found, counts


def test_alignment_is_that_of_whole_texts(spark, sf0001):
    tokenizers = alignment.load_tokenizers()
    rows = [(r.doc_id, r.text, 1) for r in read_table(spark, sf0001, "documents").filter("doc_id % 4 = 0 and length(text) < 4000").collect()]
    rows += [(10**9 + i, text, 2) for i, text in enumerate(ODD)]
    # One name is also that of a result.
    docs = spark.createDataFrame(rows, "doc_id long, text string, block int").withColumn("pair", F.lit("p")).withColumn("n_a", F.lit("x"))
    aligned, pairs = alignment.align(docs.repartition(3), tokenizers)
    want, counts = expected([r[:2] for r in rows], tokenizers)
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in aligned.collect()}
    assert got == want
    assert {(r.a, r.b): r.n_links for r in pairs.collect()} == counts
    assert {(r.block, r.pair) for r in aligned.collect()} == {(1, "p"), (2, "p")}


def test_common_pairs_are_counted_in_bitmaps(spark):
    rows = [(i, "the " * (i % 5) + "end") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    aligned, pairs = alignment.align(docs, alignment.load_tokenizers())
    most = pairs.orderBy(F.desc("n_links")).first()
    assert (most.n_links, most.n_docs) == (sum(i % 5 for i, _ in rows), sum(i % 5 > 0 for i, _ in rows))
    assert {(r.doc_id % 5, r.count_sum - r.n_links * 3000) for r in aligned.collect()} == {(n, n * 3000) for n in range(5)}
    empty = alignment.align(docs.limit(0), alignment.load_tokenizers())
    assert [x.count() for x in empty] == [0, 0]
