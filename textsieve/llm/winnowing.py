"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed; of each ``window`` consecutive
hashes the smallest is kept (the rightmost one among equals), with its
position.  Two texts that share a passage of at least ``gram + window - 1``
characters therefore share at least one kept hash, and the share of common
hashes estimates how alike two texts are.

Defined results: a NULL text counts as empty; an empty text has no hashes; a
text shorter than ``gram`` has the one hash of the whole text; two texts
without hashes are alike (1.0).  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_CHARS = 16
WINDOW = 16
BASE = 0x9E3779B97F4A7C15  # odd multiplier of the rolling hash, mod 2**64
FINGERPRINT_TYPE = "struct<hashes array<int>, positions array<int>, code string>"


def gram_hashes(codes: np.ndarray, gram: int) -> np.ndarray:
    """32-bit hash of every run of ``gram`` code points.

    The hash of a joined run is ``left * BASE**len(right) + right``, so runs
    of any length come from doubling: log2(gram) passes over the text."""
    gram = min(gram, len(codes))
    if gram == 0:
        return np.empty(0, np.uint32)
    power, length = codes.astype(np.uint64) + np.uint64(1), 1
    done, done_length = None, 0
    factor = lambda n: np.uint64(pow(BASE, n, 2**64))
    while True:
        if gram & length:
            if done is None:
                done = power
            else:
                n = min(len(done), len(power) - done_length)
                done = done[:n] * factor(length) + power[done_length:done_length + n]
            done_length += length
        if 2 * length > gram:
            break
        power = power[:-length] * factor(length) + power[length:]
        length *= 2
    mixed = done ^ (done >> np.uint64(32))
    mixed = mixed * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(32)).astype(np.uint32)


def sliding_minimum(values: np.ndarray, window: int) -> np.ndarray:
    """Position of the smallest value of each ``window`` consecutive ones, the
    rightmost among equals, in log2(window) passes."""
    best, at, width = values, np.arange(len(values)), 1
    while width < window:
        shift = min(width, window - width)  # two shorter windows cover a longer one
        right = best[shift:] <= best[:-shift]
        best = np.where(right, best[shift:], best[:-shift])
        at = np.where(right, at[shift:], at[:-shift])
        width += shift
    return at


def select_positions(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of each window's smallest hash, the rightmost among equals."""
    if not len(hashes):
        return np.empty(0, np.int64)
    at = sliding_minimum(hashes, min(window, len(hashes)))
    return at[np.r_[True, at[1:] != at[:-1]]]  # the chosen positions never move left


def fingerprint(text: Column | str, gram: int = GRAM_CHARS, window: int = WINDOW) -> Column:
    """Fingerprint of a text column: the kept ``hashes`` in text order, their
    character ``positions``, and ``code``, the hashes as one hex string."""

    @F.arrow_udf(FINGERPRINT_TYPE)
    def of_texts(texts: pa.Array) -> pa.Array:
        hashes, positions, codes, ends = [], [], [], [0]
        for text in texts:
            points = np.frombuffer(text.as_py().encode("utf-32-le", "surrogatepass"), np.uint32)
            all_hashes = gram_hashes(points, gram)
            at = select_positions(all_hashes, window)
            kept = all_hashes[at]
            hashes.append(kept.view(np.int32))
            positions.append(at.astype(np.int32))
            codes.append(kept.astype(">u4").tobytes().hex())
            ends.append(ends[-1] + len(at))
        offsets = pa.array(ends, pa.int32())
        join = lambda parts, kind: pa.array(np.concatenate(parts) if parts else [], kind)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(offsets, join(hashes, pa.int32())),
             pa.ListArray.from_arrays(offsets, join(positions, pa.int32())),
             pa.array(codes, pa.string())],
            names=["hashes", "positions", "code"])

    return of_texts(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """Common share (0 to 1) of two fingerprints' distinct hashes."""
    both = F.size(F.array_union(a["hashes"], b["hashes"]))
    common = F.size(F.array_intersect(a["hashes"], b["hashes"]))
    return F.when(both == 0, F.lit(1.0)).otherwise(common / both).cast("double")


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint",
                     gram: int = GRAM_CHARS, window: int = WINDOW) -> DataFrame:
    """``docs`` with the fingerprint of ``text_col`` as column ``name``; an
    existing column of that name is replaced."""
    return docs.withColumn(name, fingerprint(text_col, gram, window))
