"""Sampled SentencePiece segmentation, and lossless decoding.

A text has many segmentations into pieces of one vocabulary.  ``encode``
samples one of them with probability proportional to the product of its
pieces' weights: a forward pass sums the weights of all segmentations up to
each position (forward filtering), then pieces are drawn from the end of the
text to its start (backward sampling).  The random numbers come from the row's
key and the position of the word, so a row always gets the same segmentation,
however Spark deals out or repeats its work.

No piece holds a space after another character, so a text falls into words
(with the spaces before them) that are sampled independently.  The forward
pass runs once per distinct word, and all words of a chunk are sampled
together in numpy.

Characters without a piece are spelled in byte pieces, so decoding gives back
every text exactly, whatever its spaces, line breaks, marks or broken bytes.
Defined results: a NULL text has NULL pieces and decodes to NULL; an empty
text has no pieces; a NULL key is a key like any other.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 100_000
CACHED_EDGES = 500_000
RESCALE_EVERY = 32
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceVocabulary:
    """``pieces``: the byte string of each id (spaces as spaces); ``weights``:
    text piece -> (id, weight); ``bytes_at``: the id of byte piece 0x00."""

    name: str
    pieces: tuple[bytes, ...]
    weights: dict[str, tuple[int, float]]
    bytes_at: int


def load_vocabulary(path: str | None = None, alpha: float = 1.0) -> PieceVocabulary:
    """Read a SentencePiece model with byte fallback (default: the one in
    ``TOKENIZER_DIR``).  A unigram model's scores are log probabilities; a BPE
    model only ranks its pieces, and then rank ``r`` weighs ``1 / (r + 1)``.
    ``alpha`` below 1 flattens the weights and so varies the samples more."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    scores = [model.get_score(i) for i in ids]
    ranked = all(s == int(s) for s in scores)
    pieces, weights, bytes_at = [], {}, -1
    for i in ids:
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[3:5], 16)
            bytes_at = i if value == 0 else bytes_at
            pieces.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            pieces.append(b"")
        else:
            text = piece.replace("▁", " ")
            pieces.append(text.encode())
            weights[text] = (i, float(np.exp(alpha * (-np.log1p(-scores[i]) if ranked else scores[i]))))
    if bytes_at < 0:
        raise ValueError(f"{path} has no byte pieces, so it cannot spell every text")
    return PieceVocabulary(f"{path} {alpha}", tuple(pieces), weights, bytes_at)


class Prefixes:
    """Every prefix of every piece, in an open hash table that numpy can search
    for many substrings at once."""

    SLOT_BITS = 20

    def __init__(self, weights: dict[str, tuple[int, float]]):
        prefixes = sorted({w[:n] for w in weights for n in range(1, len(w) + 1)})
        self.longest = max(map(len, prefixes))
        keys = {"": 0}
        for p in prefixes:  # sorted, so what a prefix extends is there already
            keys[p] = (keys[p[:-1]] * int(GOLDEN) + ord(p[-1]) + 1) % 2**64
        self.keys = np.array([keys[p] for p in prefixes], np.uint64)
        found = [weights.get(p, (-1, 0.0)) for p in prefixes]
        self.piece = np.array([i for i, _ in found], np.int32)
        self.weight = np.array([w for _, w in found])
        while len(prefixes) * 4 > 1 << self.SLOT_BITS:
            self.SLOT_BITS += 1
        self.table = np.full(1 << self.SLOT_BITS, -1, np.int32)
        for row, slot in enumerate(self.slots(self.keys).tolist()):
            while self.table[slot] >= 0:
                slot = (slot + 1) % len(self.table)
            self.table[slot] = row

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (((keys ^ (keys >> np.uint64(32))) * GOLDEN) >> np.uint64(64 - self.SLOT_BITS)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Row of each key, -1 for those that start no piece."""
        slot = self.slots(keys)
        row = self.table[slot]
        wrong = np.flatnonzero((row >= 0) & (self.keys[row] != keys))
        while len(wrong):
            slot[wrong] = (slot[wrong] + 1) % len(self.table)
            row[wrong] = self.table[slot[wrong]]
            wrong = wrong[(row[wrong] >= 0) & (self.keys[row[wrong]] != keys[wrong])]
        return row


def drawn_edges(cut: np.ndarray, node: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The edge of each node that a ``chance`` below 1 falls on.  At a high node
    the sum could round up to the next node, so it is kept below that."""
    return np.searchsorted(cut, np.minimum(node + chance, np.nextafter(node + 1.0, 0.0)), side="right")


class Lattices:
    """Forward-filtered lattices of distinct words, as flat arrays.

    Each position of a word is a node; its edges are the pieces that end
    there.  ``cut`` holds node + cumulative probability of each edge, so one
    sorted search draws an edge for any number of nodes at once."""

    def __init__(self, vocabulary: PieceVocabulary):
        weights = vocabulary.weights
        self.prefixes, self.bytes_at = Prefixes(weights), vocabulary.bytes_at
        self.rare = min(w for _, w in weights.values())
        between = any(re.search("[^ ] ", w) for w in weights)
        self.plain = not between and not any("\n" in w for w in weights)
        self.words = re.compile("(?s).+" if between else " *\n| *[^ \n]+| +" if self.plain else " *[^ ]+| +")
        self.clear()

    def split(self, text: str) -> list[str]:
        """The words of a text (with the spaces before them) and line breaks."""
        if not text:
            return []
        if self.plain and "  " not in text and "\0" not in text:
            marked = text.replace("\n", "\0\n\0").replace(" ", "\0 ")  # much faster than the pattern
            return list(filter(None, (" " + marked).split("\0"))) if text[0] != " " else self.words.findall(" " + text)
        return self.words.findall(" " + text)

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.nodes = 0
        self.last_node, self.size = np.empty(0, np.int64), np.empty(0, np.int64)
        self.cut, self.piece, self.width = np.empty(0), np.empty(0, np.int32), np.empty(0, np.int32)

    def matches(self, codes: np.ndarray, room: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, piece and weight of every piece in ``codes``, where
        ``room`` is the number of characters up to each word's end."""
        at, keys, length = np.arange(len(codes)), np.zeros(len(codes), np.uint64), 0
        found, single = [], np.zeros(len(codes), bool)
        while len(at):
            keys = keys * GOLDEN + codes[at + length] + np.uint64(1)
            length += 1
            row = self.prefixes.find(keys)
            piece = self.prefixes.piece[row]
            hit = np.flatnonzero((row >= 0) & (piece >= 0))
            found.append((at[hit], np.full(len(hit), length), piece[hit], self.prefixes.weight[row[hit]]))
            if length == 1:
                single[at[hit]] = True
            alive = np.flatnonzero((row >= 0) & (room[at] > length))
            at, keys = at[alive], keys[alive]
        at = np.flatnonzero(~single)  # characters without a piece are spelled in bytes
        code = codes[at].astype(np.int64)
        found.append((at, np.ones(len(at), np.int64), np.where(code < 128, self.bytes_at + code, -code).astype(np.int32),
                      np.full(len(at), self.rare)))
        return tuple(np.concatenate(parts) for parts in zip(*found))

    def add(self, words: set[str]) -> None:
        """Run the forward pass over the words not seen before, all at once:
        step ``k`` passes on what has reached position ``k`` of every word."""
        if len(self.cut) > CACHED_EDGES:
            self.clear()
        new = [w for w in words if w not in self.index]
        if not new:
            return
        codes = np.frombuffer("".join(new).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        sizes = np.array([len(w) for w in new])
        ends = np.cumsum(sizes)
        offset = np.arange(len(codes)) - np.repeat(ends - sizes, sizes)
        start, width, piece, weight = self.matches(codes, np.repeat(sizes, sizes) - offset)
        # A word of n characters has n + 1 nodes: its start, then one per character.
        word_start = ends - sizes + np.arange(len(new))
        node = start + np.repeat(np.arange(len(new)), sizes)[start]
        reached, scale = np.zeros(len(codes) + len(new)), np.zeros(len(codes) + len(new))
        reached[word_start] = 1.0
        order = np.argsort(offset[start], kind="stable")
        steps = np.searchsorted(offset[start][order], np.arange(sizes.max() + 1))
        for k, (a, b) in enumerate(zip(steps, steps[1:])):
            if k % RESCALE_EVERY == RESCALE_EVERY - 1:
                # Products of many weights leave a float's range; only ratios matter.
                long = np.flatnonzero(sizes > k)
                near = word_start[long][:, None] + k + np.arange(self.prefixes.longest)
                near = np.minimum(near, (word_start + sizes)[long][:, None])
                factor = reached[near].max(axis=1)
                scale[word_start[long] + k] = -np.log(factor)
                reached[near] = reached[near] / factor[:, None]
            step = order[a:b]
            # Pieces that start together end apart, so no sum is lost here.
            reached[node[step] + width[step]] += reached[node[step]] * weight[step]
        scale = np.cumsum(scale)
        target = node + width
        share = reached[node] * weight / reached[target] * np.exp(scale[target] - scale[node])
        order = np.argsort(target, kind="stable")
        target, share = target[order], share[order]
        below = np.cumsum(share)
        firsts = np.flatnonzero(np.r_[True, target[1:] != target[:-1]])
        counts = np.diff(np.r_[firsts, len(target)])
        below -= np.repeat(below[firsts] - share[firsts], counts)
        below = np.minimum(below, 1.0)
        below[firsts + counts - 1] = 1.0
        self.cut = np.concatenate([self.cut, self.nodes + target + below])
        self.piece = np.concatenate([self.piece, piece[order]])
        self.width = np.concatenate([self.width, width[order].astype(np.int32)])
        self.index.update(zip(new, range(len(self.size), len(self.size) + len(new))))
        self.last_node = np.concatenate([self.last_node, self.nodes + word_start + sizes])
        self.size = np.concatenate([self.size, sizes])
        self.nodes += len(codes) + len(new) + 1

    def sample(self, texts: list[str], keys: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, and the number of each text's."""
        split = [self.split(t) for t in texts]
        self.add(set().union(*split))
        lengths = np.array([len(words) for words in split], np.int64)
        word = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        state = np.repeat(np.array(keys, np.int64).view(np.uint64), lengths)
        state = mix(state ^ mix((np.arange(len(word)) - first).astype(np.uint64)))
        active = np.argsort(word)  # equal words together: their edges are then in the CPU's cache
        node, left, state = self.last_node[word[active]], self.size[word[active]], state[active]
        drawn, steps = np.zeros(len(word), np.int64), []
        while len(active):
            state = mix(state + GOLDEN)
            chance = (state >> np.uint64(11)).astype(np.float64) * 2.0**-53
            edge = drawn_edges(self.cut, node, chance)
            steps.append((active, self.piece[edge]))
            drawn[active] += 1
            width = self.width[edge]
            node, left = node - width, left - width
            more = left > 0
            active, node, left, state = active[more], node[more], left[more], state[more]
        ends = np.cumsum(drawn)
        out = np.empty(ends[-1] if len(ends) else 0, np.int32)
        for step, (words, piece) in enumerate(steps):
            out[ends[words] - 1 - step] = piece
        bounds = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lengths)])]
        return self.spell(out, bounds)

    def spell(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the pieces of their bytes."""
        at = np.flatnonzero(ids < 0)
        if len(at):
            spelled = [np.frombuffer(chr(-c).encode("utf-8", "surrogateescape"), np.uint8) for c in ids[at].tolist()]
            sizes = np.ones(len(ids), np.int64)
            sizes[at] = [len(s) for s in spelled]
            filled = np.repeat(ids, sizes)
            filled[filled < 0] = np.concatenate(spelled).astype(np.int32) + self.bytes_at
            bounds = np.concatenate([[0], np.cumsum(sizes)])[bounds]
            ids = filled
        return ids, np.diff(bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit number for each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: pa.Array, size: int):
    """Ranges of texts of about ``size`` bytes together."""
    start, total = 0, 0
    for i, text in enumerate(texts):
        total += len(text.as_buffer() or b"") if text.is_valid else 0
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


IN_WORKER: dict[str, Lattices] = {}


def lattices_of(vocabulary: PieceVocabulary) -> Lattices:
    """The lattices of this Python worker, which later tasks go on using."""
    if vocabulary.name not in IN_WORKER:
        IN_WORKER.clear()
        IN_WORKER[vocabulary.name] = Lattices(vocabulary)
    return IN_WORKER[vocabulary.name]


def sampled_pieces(lattices: Lattices, texts: pa.Array, keys: pa.Array) -> pa.Array:
    """The piece ids of a batch of texts.  They are written in one place, with
    room for a piece per byte: memory that stays unused is never claimed."""
    size = pc.sum(pc.binary_length(texts)).as_py() or 0
    ids, offsets = np.empty(size + len(texts), np.int32), np.zeros(len(texts) + 1, np.int32)
    for a, b in chunks(texts, CHUNK_BYTES):
        plain = [(t.as_py() or b"").decode("utf-8", "surrogateescape") for t in texts[a:b]]
        found, sizes = lattices.sample(plain, keys[a:b].to_pylist())
        offsets[a + 1:b + 1] = offsets[a] + np.cumsum(sizes)
        ids[offsets[a]:offsets[b]] = found
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids[:offsets[-1]]))


def encode(text: Column | str, key: Column | str, vocabulary: PieceVocabulary, seed: int = 0) -> Column:
    """One sampled segmentation per row, as an array of piece ids."""
    @F.arrow_udf("array<int>")
    def of_texts(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return sampled_pieces(lattices_of(vocabulary), texts, keys)

    text = F.col(text) if isinstance(text, str) else text
    key = F.col(key) if isinstance(key, str) else key
    return F.when(text.isNotNull(), of_texts(text.cast("binary"), F.xxhash64(key, F.lit(seed))))


def decode(ids: Column | str, vocabulary: PieceVocabulary) -> Column:
    """The text that an array of piece ids spells."""

    @F.arrow_udf("binary")
    def of_ids(rows: pa.Array) -> pa.Array:
        piece = vocabulary.pieces.__getitem__
        values, offsets = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        return pa.array((b"".join(map(piece, values[a:b].tolist()))[1:] for a, b in zip(offsets, offsets[1:])),
                        pa.binary())

    ids = F.col(ids) if isinstance(ids, str) else ids
    return F.when(ids.isNotNull(), of_ids(F.coalesce(ids, F.array().cast("array<int>"))).cast("string"))


def with_pieces(docs: DataFrame, vocabulary: PieceVocabulary, text_col: str = "text", key_col: str = "doc_id",
                name: str = "piece_ids", seed: int = 0) -> DataFrame:
    """``docs`` plus the sampled piece ids of their texts, replacing any
    column called ``name``."""
    return docs.withColumn(name, encode(text_col, key_col, vocabulary, seed))
