"""Column expressions for text cleaning, URLs and crawl file names.

All of them are Spark built-ins composed into one expression, so they run in
the JVM inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: Unicode White_Space plus the
# four information separators U+001C..U+001F.  Stripping covers all of them,
# so no-break and ideographic spaces around a body go too.
UNICODE_STRIP_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# URL words that mark a page as unwanted, matched anywhere, ASCII case ignored.
BLOCKED_URL_TERMS = ("porn", "xxx", "adult")

# The domain is what follows the first lower-case http:// or https:// up to
# the next slash; case, port, user info and query text are kept.
DOMAIN_PATTERN = r"https?://([^/]+)"

# Crawl file names carry the file's start time: CC-MAIN-<yyyyMMddHHmmss>-...
CRAWL_TIME_PATTERN = r"CC-MAIN-([0-9]{14})-"

# ASCII white space as Java's \s sees it: space, tab, LF, VT, FF, CR.
_ASCII_WS = r" \t\n\x0B\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space (linear time)."""
    return F.btrim(_col(c), F.lit(UNICODE_STRIP_CHARS))


def domain_of(url) -> Column:
    """Host part as the job derives it; '' when there is no http(s) link."""
    return F.regexp_extract(_col(url), DOMAIN_PATTERN, 1)


def blocked_url(url, terms=BLOCKED_URL_TERMS) -> Column:
    """True when the URL holds a blocked term or is NULL."""
    import re

    pattern = "(?i)(" + "|".join(re.escape(t) for t in terms) + ")"
    u = _col(url)
    return u.isNull() | u.rlike(pattern)


# Lower-casing feeds steps that keep only ASCII letters and digits, so only
# characters whose lower case is ASCII matter: A-Z, the Kelvin sign U+212A
# (to 'k') and U+0130 (to 'i' plus U+0307).  Every other character becomes a
# space whether lowered or not.  Mapping just these is exact for both
# normalizations and several times faster than a full Unicode lower().
_UPPER_TO_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ\u212a"
_LOWER_ASCII = "abcdefghijklmnopqrstuvwxyzk"


def lower_for_ascii_key(text) -> Column:
    """Lower case as far as it can produce ASCII; see the note above."""
    t = F.replace(_col(text), F.lit("\u0130"), F.lit("i\u0307"))
    return F.translate(t, _UPPER_TO_ASCII, _LOWER_ASCII)


def normalize_literal(text, max_chars: int) -> Column:
    """The dedup key of published tables (the ``literal`` mode).

    The job's link, www and number patterns were written with doubled
    backslashes inside raw strings, so the link and www patterns can never
    match lower-cased text, the symbol class keeps backslashes, and the
    number pattern only matches the literal text \\b\\d...\\b.  Keeping
    that behaviour keeps keys comparable with crawls published before.
    """
    t = lower_for_ascii_key(text)
    t = F.regexp_replace(t, r"[^a-z0-9\\]+", " ")
    t = F.regexp_replace(t, r"\\b\\d+\\b", " ")
    t = F.regexp_replace(t, r" +", " ")
    t = F.trim(t)
    return F.substring(t, 1, max_chars)


def normalize_intended(text, max_chars: int) -> Column:
    """The dedup key as the patterns were meant: links, www hosts and
    standalone numbers removed; only ASCII letters, digits and white space
    survive before white space is collapsed."""
    t = lower_for_ascii_key(text)
    t = F.regexp_replace(t, rf"https?://[^{_ASCII_WS}]*", " ")
    t = F.regexp_replace(t, rf"www\.[^{_ASCII_WS}]*", " ")
    t = F.regexp_replace(t, rf"[^a-z0-9{_ASCII_WS}]+", " ")
    t = F.regexp_replace(t, r"(?<![a-z0-9])[0-9]+(?![a-z0-9])", " ")
    t = F.regexp_replace(t, rf"[{_ASCII_WS}]+", " ")
    t = F.trim(t)
    return F.substring(t, 1, max_chars)


def normalize(text, mode: str, max_chars: int) -> Column:
    if mode == "literal":
        return normalize_literal(text, max_chars)
    if mode == "intended":
        return normalize_intended(text, max_chars)
    raise ValueError(f"unknown normalization mode {mode!r}")


def tokens_of(text_norm, min_len: int = 2) -> Column:
    """Split at runs of non-word characters; drop short and empty pieces."""
    parts = F.split(_col(text_norm), r"[^A-Za-z0-9_]+")
    return F.filter(parts, lambda t: F.length(t) >= F.lit(min_len))


def shingles_of(tokens, n: int = 2) -> Column:
    """Word n-grams joined by one space, in order; empty below n tokens.

    Pass a column reference: the lambda reads ``tokens`` once per n-gram."""
    toks = _col(tokens)
    if n == 1:
        return toks
    count = F.size(toks) - F.lit(n - 1)
    windows = F.transform(
        F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
        lambda i: F.array_join(F.slice(toks, i, F.lit(n)), " "),
    )
    return F.when(count >= 1, windows).otherwise(F.array().cast("array<string>"))


def crawl_time_raw(source_file) -> Column:
    """The 14 timestamp digits of a crawl file name, or ''."""
    return F.regexp_extract(_col(source_file), CRAWL_TIME_PATTERN, 1)


def crawl_timestamp(source_file) -> Column:
    """File start time in UTC; NULL when missing or not a valid time."""
    raw = crawl_time_raw(source_file)

    def part(start, length):
        return F.substring(raw, start, length).try_cast("int")

    ts = F.try_make_timestamp(
        part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2),
        part(13, 2).cast("decimal(16,6)"), F.lit("UTC"),
    )
    return F.when((raw != "") & (part(13, 2) < 60), ts)  # second 60 would roll over


def crawl_date(source_file) -> Column:
    """UTC date of the file start time; NULL together with it."""
    raw = crawl_time_raw(source_file)
    day = F.to_date(F.substring(raw, 1, 8), "yyyyMMdd")
    return F.when(crawl_timestamp(source_file).isNotNull(), day)
