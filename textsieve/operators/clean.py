"""Gates and normalization: the first stage of deduplication.

All are narrow transformations (no shuffle); Catalyst fuses them into one
code-generated stage and pushes the length gate down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.config import COMPAT, DedupProfile
from textsieve.functions import text as tx
from textsieve.operators.once import compute_once


def bound_text(df: DataFrame, body_col: str = "body", min_chars: int = 200,
               max_chars: int = 4000) -> DataFrame:
    """Strip the body of Unicode white space, drop it when shorter than
    ``min_chars`` code points, keep its first ``max_chars``, and record the
    length after truncation in ``text_len``."""
    stripped = compute_once(df, {"_bt_text": tx.strip_unicode(body_col)})
    kept = stripped.filter(F.length("_bt_text") >= F.lit(min_chars))
    return (
        kept.withColumn("text", F.substring("_bt_text", 1, max_chars))
        .withColumn("text_len", F.length("text").cast("long"))
        .drop("_bt_text")
    )


def with_domain(df: DataFrame, url_col: str = "url", name: str = "domain") -> DataFrame:
    """Add the URL's host as the job derives it ('' without an http(s) link)."""
    return df.withColumn(name, tx.domain_of(url_col))


def filter_min_length(df: DataFrame, col: str = "text_len", min_chars: int = 200) -> DataFrame:
    """Keep rows whose recorded length reaches ``min_chars``; NULL fails."""
    return df.filter(F.col(col) >= F.lit(min_chars))


def filter_blocked_urls(df: DataFrame, url_col: str = "url",
                        terms=tx.BLOCKED_URL_TERMS) -> DataFrame:
    """Drop rows whose URL contains a blocked term, or is NULL."""
    return df.filter(~tx.blocked_url(url_col, terms))


def gate_documents(raw: DataFrame, profile: DedupProfile = COMPAT) -> DataFrame:
    """Raw documents that pass the length and blocked-URL gates, with domain."""
    gated = filter_blocked_urls(filter_min_length(raw, "text_len", profile.min_chars))
    return with_domain(gated)


def with_text_norm(df: DataFrame, profile: DedupProfile = COMPAT,
                   text_col: str = "text") -> DataFrame:
    """Add ``text_norm``, computed once per row even under later filters."""
    return normalize_text(df, profile.max_chars, profile.normalization, text_col)


def normalize_text(docs: DataFrame, max_chars: int = 4000, mode: str = "literal",
                   text_col: str = "text") -> DataFrame:
    """Add the dedup key ``text_norm`` in ``mode`` ("literal" or "intended")."""
    return compute_once(docs, {"text_norm": tx.normalize(text_col, mode, max_chars)})


def clean_documents(raw: DataFrame, profile: DedupProfile = COMPAT) -> DataFrame:
    """Gated documents with ``text_norm``, kept while the normalized text
    still has ``min_chars`` characters (non-Latin pages often fail here, as
    their letters become spaces)."""
    gated = gate_documents(raw, profile)
    normed = with_text_norm(gated, profile)
    return normed.filter(F.length("text_norm") >= F.lit(profile.min_chars)).select(
        "source_file", "url", "text", "text_len", "record_no", "domain", "text_norm"
    )


def normalized_texts(raw: DataFrame, mode: str, profile: DedupProfile = COMPAT) -> DataFrame:
    """One row per distinct gated text with its dedup key in ``mode``."""
    texts = gate_documents(raw, profile).select("text").distinct()
    return texts.select("text", tx.normalize("text", mode, profile.max_chars).alias("text_norm"))


def url_gate(pages: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Domain and blocked decision for every page; NULL URL: NULL domain, blocked."""
    return pages.select(
        id_col,
        tx.domain_of(url_col).alias("domain"),
        tx.blocked_url(url_col).alias("blocked"),
    )
