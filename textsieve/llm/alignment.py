"""Align the tokens of two tokenizers, and score how often they go together.

Both tokenizers cut the same bytes.  Where two tokens end together a group
ends, and two tokens are linked if they share a byte.  How often each pair of
ids is linked in the whole corpus says which tokens stand for each other.

Counting works on an inverted index.  Documents are numbered within blocks.  In
each block a pair has a bitmap of the documents that link it, and further
bitmaps (planes) for the binary digits of how often more than once they do;
few documents are stored as a list of their numbers.  No document is in two
blocks, so a union's size is the sum of its parts': counting the bits gives each
pair's documents and, weighed by plane, its links.  Then the same bitmaps carry
the counts back to the documents.  A pair that every document links costs a bit
a document, and nothing is ever spread out to a row for each link.

Tokens of either kind never run on from a word to a space or line break after
it, so texts are cut there and each different word is aligned once.

The first tokenizer is a byte-level BPE and sees the text after one more space;
the second is a SentencePiece model with byte pieces, which adds that space.
Special tokens in a text are plain text.  Defined results: texts that are NULL
or empty, or that either tokenizer would change, have no tokens, groups or
links; all other columns of the documents stay, but for those named as results.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textsieve.storage import materialize

BLOCK_DOCS = 2048
BLOCK_BYTES = 4_000_000
CACHED_WORDS = 200_000
B_BITS = 24  # a pair is the first id, then the second in so many bits
COUNTS = ("n_a", "n_b", "n_groups", "n_links")

CUTS = re.compile(r"(?<=\S)(?=[ \n]\S)")
UNEVEN = re.compile(r"\s\s|\s\Z|\0")


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both tokenizers' files, so that tasks need no files."""

    byte_level: str = field(repr=False)
    pieces: bytes = field(repr=False)


def load_tokenizers(byte_level: str | None = None, pieces: str | None = None) -> TokenizerPair:
    """Read both files (default: those in ``TOKENIZER_DIR``)."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(byte_level or os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        return TokenizerPair(text, file.read())


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself
    if it can be seen, else the next one from U+0100 on."""
    seen = [b for b in range(256) if chr(b).isprintable() and chr(b) != " "]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


def words_of(text: str) -> list[str]:
    """A space and the text, cut before each single space or line break."""
    whole = " " + text
    if UNEVEN.search(whole):
        return CUTS.split(whole)
    return whole.replace("\n", "\0\n").replace(" ", "\0 ")[1:].split("\0")


class Words:
    """Alignments of distinct words."""

    def __init__(self, pair: TokenizerPair):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task on each core
        self.a = Tokenizer.from_str(pair.byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pair.pieces)
        letters = byte_letters()
        self.a_bytes = {i: bytes(letters[x] for x in token) for token, i in self.a.get_vocab(False).items()
                        if letters.keys() >= set(token)}
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in ((i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size()))]
        if any(re.search(rb"[^ ] |.\n|\n.", piece, re.DOTALL) for piece in self.b_bytes):
            raise ValueError("pieces run on from words to spaces or line breaks")
        self.a_size = np.array([len(self.a_bytes.get(i, b"")) for i in range(self.a.get_vocab_size())], np.int64)
        self.b_size = np.array([len(piece) for piece in self.b_bytes], np.int64)
        self.a_names, self.b_names = names(len(self.a_size), "|"), names(len(self.b_size), ";")
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.empty((0, 5), np.int64)  # COUNTS, and whether the tokens spell the word
        self.links, self.first_link = np.empty(0, np.int64), np.zeros(1, np.int64)

    def add(self, words: set[str]) -> None:
        if len(self.index) > CACHED_WORDS:
            self.clear()
        new = [w for w in words if w not in self.index]
        if not new:
            return
        self.index.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        plain = [w.encode() for w in new]
        a = [e.ids for e in self.a.encode_batch_fast(new, add_special_tokens=False)]
        # The model puts a space before every text; a line break needs none.
        b = [ids if w[0] == " " else ids[1:] for w, ids in zip(new, self.b.encode(
            [w[1:] if w[0] == " " else w for w in new], num_threads=1))]
        a_part, b_part = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        spelled = [b"".join(map(a_part, x)) == w == b"".join(map(b_part, y)) for w, x, y in zip(plain, a, b)]
        if not all(spelled):
            a, b = ([ids if ok else [] for ids, ok in zip(side, spelled)] for side in (a, b))
        sizes = np.array([len(w) if ok else 0 for w, ok in zip(plain, spelled)], np.int64)
        groups, counts, links = self.align(np.cumsum(sizes), a, b)
        self.groups += groups
        self.counts = np.concatenate([self.counts, np.column_stack([counts, spelled])])
        self.links = np.concatenate([self.links, links])
        self.first_link = np.concatenate([self.first_link, self.first_link[-1] + np.cumsum(counts[:, 3])])

    def align(self, word_ends: np.ndarray, a: list[list[int]], b: list[list[int]]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Groups as text, COUNTS and linked pairs of words that end at these
        bytes when laid side by side."""
        n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64, n) for side, n in ((a, n_a.sum()), (b, n_b.sum())))
        ends = np.zeros(word_ends[-1] + 1, np.uint8)
        ends[np.cumsum(self.a_size[a])] = 1
        ends[np.cumsum(self.b_size[b])] += 2
        # Each stretch between two ends belongs to one token of each kind.
        stretch = np.flatnonzero(ends)
        a_done, b_done = np.cumsum(ends[stretch] & 1, dtype=np.int64), np.cumsum(ends[stretch] >> 1, dtype=np.int64)
        links = a[a_done - (ends[stretch] & 1)] << B_BITS | b[b_done - (ends[stretch] >> 1)]
        shared = ends[stretch] == 3
        a_to, b_to = a_done[shared], b_done[shared]  # tokens up to the end of each group
        n_links, n_groups = (np.diff(np.searchsorted(x, word_ends, "right"), prepend=0) for x in (stretch, stretch[shared]))

        # Write each group's first ids, then its second ones.
        a_of, b_of = np.diff(a_to, prepend=0), np.diff(b_to, prepend=0)
        written = np.empty(len(a) + len(b), object)
        last = np.zeros(len(a), np.int64)
        last[a_to - 1] = 1
        written[np.arange(len(a)) + np.repeat(b_to - b_of, a_of)] = self.a_names[last, a]
        last = np.zeros(len(b), np.int64)
        last[b_to - 1] = 1
        written[np.arange(len(b)) + np.repeat(a_to, b_of)] = self.b_names[last, b]
        written, ends = written.tolist(), np.cumsum(n_a + n_b).tolist()
        groups = ["".join(written[start:end]) for start, end in zip([0, *ends], ends)]
        return groups, np.column_stack([n_a, n_b, n_groups, n_links]), links


def names(size: int, after: str) -> np.ndarray:
    """Each id followed by a comma, and by what comes after the last one."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in (",", after)], object)


IN_WORKER: dict[int, Words] = {}


def words_in_worker(pair: TokenizerPair) -> Words:
    """The words of this Python worker, which later tasks go on using."""
    name = hash(pair)
    if name not in IN_WORKER:
        IN_WORKER.clear()
        IN_WORKER[name] = Words(pair)
    return IN_WORKER[name]


def bitmaps(owner: np.ndarray, doc: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Each owner's set of documents; rows are sorted by owner.  Sets are lists
    of 16-bit numbers if those are shorter than a bit for each document."""
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[starts, len(owner)])
    dense = sizes >= BLOCK_DOCS // 16
    few = np.repeat(~dense, sizes)
    ends = np.r_[0, np.cumsum(2 * sizes[~dense])].astype(np.int32)
    yield owner[starts[~dense]], pa.Array.from_buffers(
        pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(doc[few].astype("<u2"))])
    bits = np.zeros((dense.sum(), BLOCK_DOCS), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), doc[~few]] = True
    ends = np.arange(len(bits) + 1, dtype=np.int32) * (BLOCK_DOCS // 8)
    yield owner[starts[dense]], pa.Array.from_buffers(
        pa.binary(), len(bits), [None, pa.py_buffer(ends), pa.py_buffer(np.packbits(bits, axis=1))])


def blocks(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that make one block each."""
    sizes = np.cumsum(np.nan_to_num(pc.binary_length(texts).to_numpy(zero_copy_only=False)))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = int(np.searchsorted(sizes, before + BLOCK_BYTES)) + 1
        end = min(end, start + BLOCK_DOCS, len(texts))
        yield start, end
        start = end


def index_block(words: Words, texts: list[str]) -> tuple[list[str], np.ndarray, list[tuple[int, np.ndarray, pa.Array]]]:
    """Groups and counts of each text, and the planes of each pair."""
    split = [words_of(t) if t else [] for t in texts]
    words.add(set(chain.from_iterable(split)))
    sizes = np.array([len(s) for s in split], np.int64)
    word = np.fromiter(map(words.index.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    ends = np.cumsum(sizes)
    sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(words.counts[word], axis=0)])
    counts = sums[ends] - sums[ends - sizes]
    whole = (counts[:, 4] == sizes) & (sizes > 0)
    counts = counts[:, :4] * whole[:, None]
    numbers = word.tolist()
    groups = ["".join(map(words.groups.__getitem__, numbers[e - n:e]))[:-1] if ok else ""
              for e, n, ok in zip(ends.tolist(), sizes.tolist(), whole.tolist())]

    doc = np.repeat(np.arange(len(texts)), sizes)
    word, doc = word[whole[doc]], doc[whole[doc]]
    first, n = words.first_link[word], words.first_link[word + 1] - words.first_link[word]
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n - first, n)
    keys = words.links[place] * BLOCK_DOCS + np.repeat(doc, n)
    keys, times = np.unique(keys, return_counts=True)
    pair, doc, more = keys // BLOCK_DOCS, keys % BLOCK_DOCS, times - 1
    planes = [(0, *part) for part in bitmaps(pair, doc)]
    for digit in range(int(more.max(initial=0)).bit_length()):
        here = (more >> digit & 1).astype(bool)
        planes += [(digit + 1, *part) for part in bitmaps(pair[here], doc[here])]
    return groups, counts, planes


def index_documents(pair: TokenizerPair):
    """Turns batches of (record, text) into rows for documents and for planes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = words_in_worker(pair), TaskContext.get().partitionId() << 32
        for batch in batches:
            record, texts = batch.columns
            none = lambda n, kind: pa.nulls(n, kind)
            for start, end in blocks(texts):
                # Texts come as bytes: what is no UTF-8 has no tokens.
                plain = [decoded(t.as_py()) for t in texts[start:end]]
                groups, counts, planes = index_block(words, plain)
                n = end - start
                yield pa.record_batch(
                    [pa.array(np.full(n, block)), pa.array(np.arange(n)), record[start:end], pa.array(groups, pa.string()),
                     *(pa.array(np.ascontiguousarray(c)) for c in counts.T), none(n, pa.int64()), none(n, pa.int32()), none(n, pa.binary())],
                    ["block", "doc", "record", "groups", *COUNTS, "pair", "plane", "bits"])
                for plane, owner, bits in planes:
                    n = len(owner)
                    yield pa.record_batch(
                        [pa.array(np.full(n, block)), none(n, pa.int64()), none(n, record.type), none(n, pa.string()),
                         *(none(n, pa.int64()) for _ in COUNTS), pa.array(owner), pa.array(np.full(n, plane, np.int32)), bits],
                        ["block", "doc", "record", "groups", *COUNTS, "pair", "plane", "bits"])
                block += 1
    return run


def decoded(text: bytes | None) -> str | None:
    try:
        return text.decode() if text else None
    except UnicodeDecodeError:
        return None


def worth(plane: Column) -> Column:
    """Links that a bit of the plane stands for."""
    return F.when(plane == 0, F.lit(1)).otherwise(F.expr("shiftleft(1L, plane - 1)")).cast("long")


def pair_counts(planes: DataFrame) -> DataFrame:
    """``n_docs`` and ``n_links`` of each pair, and whether no pair with the
    same second id has more links (``best``)."""
    size = F.octet_length("bits")
    members = F.when(size == BLOCK_DOCS // 8, F.bitmap_count("bits")).otherwise(size / 2).cast("long")
    counts = planes.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, members)).alias("n_docs"),
                                        F.sum(members * worth(F.col("plane"))).alias("n_links"))
    b = F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1))
    return counts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy(b)))


def score_block(planes: pa.Table) -> pa.Table:
    """Sum up, for each document of a block, the counts of its links and how
    many of them are the best for their second id."""
    planes = planes.combine_chunks()
    sums = np.zeros((2, BLOCK_DOCS), np.int64)
    worths, links, best = (planes[c].to_numpy() for c in ("worth", "n_links", "best"))
    size = pc.binary_length(planes["bits"]).to_numpy()
    for dense in (False, True):
        rows = np.flatnonzero((size == BLOCK_DOCS // 8) == dense)
        data = np.frombuffer(b"".join(planes["bits"].take(pa.array(rows)).to_pylist()), np.uint8)
        if dense:
            row, doc = np.nonzero(np.unpackbits(data.reshape(len(rows), BLOCK_DOCS // 8), axis=1))
        else:
            row, doc = np.repeat(np.arange(len(rows)), size[rows] // 2), data.view("<u2")
        rows = rows[row]
        np.add.at(sums[0], doc, worths[rows] * links[rows])
        np.add.at(sums[1], doc, worths[rows] * best[rows])
    return pa.table({"block": pa.array(np.full(BLOCK_DOCS, planes["block"][0].as_py())), "doc": pa.array(np.arange(BLOCK_DOCS)),
                     "count_sum": pa.array(sums[0]), "n_best": pa.array(sums[1])})


def align(docs: DataFrame, tokenizers: TokenizerPair, text_col: str = "text",
          kept: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``docs`` without their text, but with its alignment, and the pairs of ids.

    Added are the numbers of tokens (``n_a``, ``n_b``), groups and links, how
    many links are their second id's most frequent one (``n_best``), the sum of
    their counts (``count_sum``), and ``groups``: the ids as ``a1,a2|b1;a3|b2``.
    Those are longer than the text; ``kept`` may be what to keep instead, a
    named column made from ``groups``.  The pairs have ``a``, ``b``, ``n_docs``,
    ``n_links`` and ``best``."""
    kept = F.col("groups") if kept is None else kept
    carried = [c for c in docs.columns if c != text_col]
    rows = docs.select(F.struct(*carried).alias("record"), F.col(text_col).cast("binary").alias("text"))
    counts = ", ".join(f"{c} bigint" for c in COUNTS)
    found = rows.mapInArrow(index_documents(tokenizers), f"block bigint, doc bigint, record {rows.schema['record'].dataType.simpleString()}, "
                            f"groups string, {counts}, pair bigint, plane int, bits binary")
    index = materialize(found.select("block", "doc", "record", kept, *COUNTS, "pair", "plane", "bits"), "token-pairs")
    planes = index.filter("pair is not null").select("block", "pair", "plane", "bits")
    pairs = materialize(pair_counts(planes), "pair-counts")
    counted = planes.join(pairs.select("pair", "n_links", "best").hint("merge"), "pair").select(
        "block", "bits", worth(F.col("plane")).alias("worth"), "n_links", "best")
    scores = counted.groupBy("block").applyInArrow(score_block, "block bigint, doc bigint, count_sum bigint, n_best bigint")
    aligned = index.filter("doc is not null").drop("pair", "plane", "bits").join(scores, ["block", "doc"], "left")
    scored = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    results = [c for c in aligned.columns if c not in ("block", "doc", "record", "n_best", "count_sum")]
    named = {*results, "n_best", "count_sum"}
    aligned = aligned.select(*[F.col("record")[c].alias(c) for c in carried if c not in named], *results, *scored)
    ids = [F.shiftright("pair", B_BITS).alias("a"), F.col("pair").bitwiseAND(F.lit((1 << B_BITS) - 1)).alias("b")]
    return aligned, pairs.select(*ids, "n_docs", "n_links", "best")
