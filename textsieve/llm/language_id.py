"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams
(runs of ``NGRAMS`` bytes of the lower-cased text, so every script works);
a softmax layer on that average gives the language.  Both layers are trained
by stochastic gradient descent in numpy on a bounded sample of labelled rows
(``max_rows`` rows, the ones of least id hash), inside one Spark task.  The
temperature of the softmax and the score under which a prediction is rejected
are calibrated on a tenth of the sample that training does not see.

Predictions read whole texts and nothing but the text.  As both layers are
linear, they fold into one table of n-gram votes, so a text of any length
costs one pass in bounded memory.

Defined results: a NULL text or one without a letter is ``und`` with score 0
and is rejected; labels that are NULL are not learned; without any labelled
row every text is ``und``; an existing column of an added name is replaced.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.columns import numbered

UNKNOWN = "und"
NGRAMS = (2, 3, 4)
BUCKETS = 1 << 15
DIMENSIONS = 16
MAX_ROWS = 6000
PIECE_BYTES = 1 << 20
MAX_REJECTED = 0.001  # share of right predictions that the calibrated rejection may lose


@dataclass(frozen=True)
class LanguageModel:
    """``votes[bucket, label]``: what one n-gram adds to a label's logit."""

    labels: tuple[str, ...]
    votes: np.ndarray
    min_score: float


def ngram_ids(text: bytes) -> np.ndarray:
    """Hash buckets of the n-grams of a text (already bytes)."""
    codes = np.frombuffer(b" " + text.lower() + b" ", np.uint8).astype(np.uint32)
    out = []
    for n in NGRAMS:
        if len(codes) >= n:
            mixed = np.full(len(codes) - n + 1, n, np.uint32)
            for k in range(n):
                mixed = (mixed ^ codes[k:len(codes) - n + 1 + k]) * np.uint32(0x01000193)
            out.append((mixed ^ (mixed >> np.uint32(15))) % np.uint32(BUCKETS))
    return np.concatenate(out)


def ngram_counts(text: bytes) -> np.ndarray:
    """How often each bucket occurs, taken a piece at a time so very long
    texts need bounded memory."""
    counts = np.zeros(BUCKETS)
    for start in range(0, max(len(text), 1), PIECE_BYTES):
        counts += np.bincount(ngram_ids(text[max(0, start - NGRAMS[-1] + 1):start + PIECE_BYTES]),
                              minlength=BUCKETS)
    return counts


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[bytes], langs: list[str], epochs: int = 8, rate: float = 0.5,
          seed: int = 7) -> LanguageModel:
    """Fit the two layers by SGD, then calibrate on every tenth text."""
    labels = tuple(sorted(set(langs)))
    y = np.searchsorted(labels, langs)
    rng = np.random.default_rng(seed)
    seen = []
    for text in texts:
        counts = ngram_counts(text)
        ids = np.flatnonzero(counts)
        seen.append((ids, (counts[ids] / counts.sum())[:, None]))
    held = np.arange(len(texts)) % 10 == 9 if len(texts) >= 50 else np.zeros(len(texts), bool)
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = np.zeros((DIMENSIONS, len(labels)))
    fit = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            ids, share = seen[i]
            mean = (embed[ids] * share).sum(axis=0)
            error = softmax(mean @ layer)
            error[y[i]] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            # An n-gram's share of one text is tiny; this keeps its embedding learning.
            embed[ids] -= step * 20 * share * back
    votes = embed @ layer
    check = np.flatnonzero(held) if held.any() else fit
    logits = np.array([(votes[seen[i][0]] * seen[i][1]).sum(axis=0) for i in check])
    right_class = (np.arange(len(check)), y[check])
    scale = min((0.25, 0.5, 1, 2, 4, 8),
                key=lambda s: -np.log(softmax(logits * s)[right_class] + 1e-12).sum())
    scores = softmax(logits * scale)
    right = scores.argmax(axis=1) == y[check]
    low = float(np.quantile(scores.max(axis=1)[right], MAX_REJECTED)) if right.any() else 0.0
    # Never much above an even vote of all labels: only texts that fit no language go.
    return LanguageModel(labels, (votes * scale).astype(np.float32), min(low, 1.25 / len(labels)))


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       id_col: str = "doc_id", max_rows: int = MAX_ROWS) -> LanguageModel:
    """Train on at most ``max_rows`` labelled rows, in one task."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_key", "lang"], kind="stable")
        model = train(list(rows["text"]), list(rows["lang"]))
        file = io.BytesIO()
        np.savez_compressed(file, votes=model.votes)
        return pd.DataFrame({"labels": [list(model.labels)], "votes": [file.getvalue()],
                             "min_score": [model.min_score]})

    labelled = labelled.filter(F.col(lang_col).isNotNull())
    # Hashes are spread evenly, so a cut keeps little more than the sample:
    # no task offers more texts than its share.
    share = min(1.0, 2 * max_rows / max(1, labelled.count()))
    key = F.xxhash64(F.col(id_col), F.lit(11))
    sample = (labelled.filter(F.col(text_col).isNotNull() & (key <= min(2**63 - 1, int(share * 2**64) - 2**63)))
              .select(F.col(text_col).cast("binary").alias("text"), F.col(lang_col).cast("string").alias("lang"),
                      key.alias("_key"))
              .orderBy("_key").limit(max_rows).withColumn("_all", F.lit(1)))
    found = (sample.groupBy("_all").applyInPandas(fit, "labels array<string>, votes binary, min_score double")
             .collect())
    if not found:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), 0.0)
    return LanguageModel(tuple(found[0]["labels"]), np.load(io.BytesIO(found[0]["votes"]))["votes"],
                         found[0]["min_score"])


def predict(text: Column | str, model: LanguageModel) -> Column:
    """Struct of ``lang``, ``score`` (0 to 1) and ``rejected`` for a text.  A
    model that learned no language tells nothing, so it rejects nothing."""

    @F.arrow_udf("struct<lang string, score double>")
    def of_texts(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            text = text.as_py()
            if text is None or not model.labels:
                langs.append(UNKNOWN)
                scores.append(0.0)
                continue
            total, n = np.zeros(len(model.labels)), 0
            for start in range(0, max(len(text), 1), PIECE_BYTES):
                ids = ngram_ids(text[max(0, start - NGRAMS[-1] + 1):start + PIECE_BYTES])
                total += model.votes[ids].sum(axis=0)
                n += len(ids)
            chance = softmax(total / n)
            langs.append(model.labels[int(chance.argmax())])
            scores.append(float(chance.max()))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                          names=["lang", "score"])

    text = F.col(text) if isinstance(text, str) else text
    readable = F.when(text.rlike(r"\p{L}"), text.cast("binary"))
    found = of_texts(readable)
    return F.struct(found["lang"].alias("lang"), found["score"].alias("score"),
                    (F.lit(bool(model.labels)) & ((found["lang"] == UNKNOWN) | (found["score"] < model.min_score))).alias("rejected"))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred``, ``score`` and ``rejected``."""
    rows, name = numbered(docs)
    kept = [F.col(name(c)).alias(c) for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return rows.withColumn("found", predict(name(text_col), model)).select(
        *kept, F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")
