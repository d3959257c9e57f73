"""DuckDB SQL that states what several jobs return, used to test them.

Each constant is a complete query over the input tables registered as views
under their own names (``raw_docs``, ``published_docs``, ``wet_records``,
``stored_objects``, ``crawl_manifest``, ``pages``, ``documents``).  The SQL
is written from the jobs' definitions, independently of the Spark code, so a
match between the two is evidence that both are right.
"""

from __future__ import annotations

from textsieve.functions.text import UNICODE_STRIP_CHARS

# DuckDB lower-cases U+0130 to one code point; the full Unicode mapping the
# jobs use gives 'i' followed by U+0307, so the SQL maps it first.
_DOTTED_I = "chr(304)"
_I_DOT = "('i' || chr(775))"
_WS = " || ".join(f"chr({ord(c)})" for c in UNICODE_STRIP_CHARS)


def _strip(expr: str) -> str:
    return f"trim({expr}, {_WS})"


def _norm_literal(expr: str) -> str:
    t = f"lower(replace({expr}, {_DOTTED_I}, {_I_DOT}))"
    t = f"regexp_replace({t}, '[^a-z0-9\\\\]', ' ', 'g')"
    t = f"regexp_replace({t}, '\\\\b\\\\d+\\\\b', ' ', 'g')"
    t = f"regexp_replace({t}, ' +', ' ', 'g')"
    return f"substring(trim({t}), 1, 4000)"


def _norm_intended(expr: str) -> str:
    ws = "[ \\t\\n\\x0B\\f\\r]"
    nws = "[^ \\t\\n\\x0B\\f\\r]"
    t = f"lower(replace({expr}, {_DOTTED_I}, {_I_DOT}))"
    t = f"regexp_replace({t}, 'https?://{nws}*', ' ', 'g')"
    t = f"regexp_replace({t}, 'www\\.{nws}*', ' ', 'g')"
    t = f"regexp_replace({t}, '[^a-z0-9 \\t\\n\\x0B\\f\\r]', ' ', 'g')"
    t = f"regexp_replace({t}, '\\b[0-9]+\\b', ' ', 'g')"
    t = f"regexp_replace({t}, '{ws}+', ' ', 'g')"
    return f"substring(trim({t}), 1, 4000)"


_DOMAIN = "regexp_extract(url, 'https?://([^/]+)', 1)"
_BLOCKED = "(url IS NULL OR regexp_matches(url, '(?i)(porn|xxx|adult)'))"

_GATED = f"""
gated AS (
  SELECT source_file, url, text, text_len, record_no, {_DOMAIN} AS domain
  FROM raw_docs
  WHERE text_len >= 200 AND NOT {_BLOCKED}
)"""

_CLEAN = f"""{_GATED},
clean AS (
  SELECT * FROM (
    SELECT source_file, url, text, text_len, record_no, domain, {_norm_literal('text')} AS text_norm
    FROM gated) WHERE length(text_norm) >= 200
)"""

_EXACT = f"""{_CLEAN},
exact AS (
  SELECT DISTINCT ON (text_norm) source_file, url, text, text_len, record_no, domain, text_norm
  FROM clean
  ORDER BY text_norm, source_file NULLS FIRST, url NULLS FIRST, record_no NULLS FIRST, text NULLS FIRST
)"""

_NUMBERED = f"""{_EXACT},
numbered AS (
  SELECT row_number() OVER (ORDER BY source_file NULLS FIRST, url NULLS FIRST,
                                     record_no NULLS FIRST, text NULLS FIRST) - 1 AS doc_id, *
  FROM exact
)"""

_SHINGLED = f"""{_NUMBERED},
tokenized AS (
  SELECT doc_id, list_filter(string_split_regex(text_norm, '[^A-Za-z0-9_]+'), lambda x: length(x) >= 2) AS tokens
  FROM numbered
),
shingled AS (
  SELECT doc_id, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS shingles
  FROM tokenized
)"""

EXTRACT_DOMAIN = f"SELECT source_file, url, {_DOMAIN} AS domain FROM raw_docs"

FILTER_BLOCKED_URLS = f"SELECT * FROM raw_docs WHERE NOT {_BLOCKED}"

FILTER_MIN_LENGTH = "SELECT * FROM raw_docs WHERE text_len >= 200"

GATE_DOCUMENTS = f"WITH {_GATED} SELECT * FROM gated"

PAGES_URL_GATE = f"SELECT page_id, {_DOMAIN} AS domain, {_BLOCKED} AS blocked FROM pages"

DOCS_PER_FILE = f"""WITH {_GATED}
SELECT source_file, count(*) AS count FROM gated GROUP BY source_file ORDER BY source_file"""

REPEATED_URLS = """
SELECT source_file, url, count(*) AS rows, count(DISTINCT text) AS distinct_texts
FROM raw_docs GROUP BY source_file, url HAVING count(*) > 1"""

CRAWL_TIME_FROM_FILE = """
SELECT source_file, raw AS file_timestamp_raw,
       try_strptime(nullif(raw, ''), '%Y%m%d%H%M%S') AS crawl_file_timestamp,
       CAST(try_strptime(nullif(raw, ''), '%Y%m%d%H%M%S') AS DATE) AS crawl_date
FROM (SELECT DISTINCT source_file, regexp_extract(source_file, 'CC-MAIN-([0-9]{14})-', 1) AS raw
      FROM raw_docs WHERE source_file IS NOT NULL)"""

NORMALIZE_TEXT_LITERAL = f"""WITH {_GATED}
SELECT text, {_norm_literal('text')} AS text_norm FROM (SELECT DISTINCT text FROM gated)"""

NORMALIZE_TEXT_INTENDED = f"""WITH {_GATED}
SELECT text, {_norm_intended('text')} AS text_norm FROM (SELECT DISTINCT text FROM gated)"""

CLEAN_DOCUMENTS = f"WITH {_CLEAN} SELECT * FROM clean"

EXACT_DEDUP = f"WITH {_EXACT} SELECT * FROM exact"

EXACT_GROUPS_ACROSS_FILES = f"""WITH {_CLEAN}
SELECT text_norm, count(*) AS doc_count, count(DISTINCT source_file) AS files,
       count(DISTINCT domain) AS domains
FROM clean GROUP BY text_norm
HAVING count(*) > 1 AND (count(DISTINCT source_file) > 1 OR count(DISTINCT domain) > 1)
ORDER BY doc_count DESC, text_norm"""

TOP_UNIQUE_DOMAINS = f"""WITH {_EXACT}
SELECT domain, count(*) AS doc_count FROM exact WHERE domain IS NOT NULL
GROUP BY domain ORDER BY doc_count DESC, domain LIMIT 15"""

ASSIGN_DOC_IDS = f"""WITH {_NUMBERED}
SELECT doc_id, source_file, url, record_no, domain, text_norm FROM numbered"""

CAP_DOCUMENTS = f"""WITH {_NUMBERED}
SELECT doc_id, source_file, url, record_no, domain, text_norm FROM numbered WHERE doc_id < 2000"""

DROP_EMPTY_SHINGLES = f"""WITH {_SHINGLED}
SELECT doc_id, CAST(len(shingles) AS INTEGER) AS n_shingles FROM shingled WHERE len(shingles) > 0"""

EXACT_SIMILAR_PAIRS = f"""WITH {_SHINGLED},
sets AS (SELECT doc_id, list_distinct(shingles) AS s FROM shingled WHERE len(shingles) > 0),
members AS (SELECT doc_id, len(s) AS n, unnest(s) AS shingle FROM sets),
overlap AS (
  SELECT a.doc_id AS doc_id_a, b.doc_id AS doc_id_b, a.n AS n_a, b.n AS n_b, count(*) AS inter
  FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id < b.doc_id
  GROUP BY ALL
),
scored AS (
  SELECT doc_id_a, doc_id_b,
         1.0 - CAST(inter AS DOUBLE) / CAST(n_a + n_b - inter AS DOUBLE) AS jaccard_distance
  FROM overlap
)
SELECT doc_id_a, doc_id_b, jaccard_distance, 1.0 - jaccard_distance AS jaccard_similarity
FROM scored WHERE jaccard_distance < 0.25"""

DASHBOARD_TOP_DOMAINS = """
SELECT domain, count(*) AS doc_count FROM published_docs WHERE domain IS NOT NULL
GROUP BY domain ORDER BY doc_count DESC, domain LIMIT 15"""

DASHBOARD_DOCS_BY_DATE = """
SELECT crawl_date, count(*) AS doc_count FROM published_docs WHERE crawl_date IS NOT NULL
GROUP BY crawl_date ORDER BY crawl_date"""

DASHBOARD_SUMMARY = """
SELECT count(*) AS total_docs, count(DISTINCT domain) AS unique_domains,
       count(DISTINCT crawl_date) AS crawl_dates, avg(text_len) AS avg_text_length
FROM published_docs"""

# Timestamps are returned as UTC wall-clock values, as the jobs return them.
_FINAL_COLUMNS = ("crawl_id, crawl_date, timezone('UTC', crawl_file_timestamp) AS crawl_file_timestamp, "
                  "doc_id, source_file, domain, url, text, text_len, text_norm, "
                  "minhash_signature_json, minhash_num_tables, dedup_method, record_status")

PREVIEW_PUBLISHED_DOCS = f"""
SELECT CAST(row_number() OVER (ORDER BY crawl_date NULLS FIRST, source_file NULLS FIRST,
         url NULLS FIRST, crawl_id NULLS FIRST, doc_id NULLS FIRST, text_len NULLS FIRST) AS INTEGER)
       AS rank, {_FINAL_COLUMNS}
FROM published_docs
ORDER BY crawl_date NULLS FIRST, source_file NULLS FIRST, url NULLS FIRST, crawl_id NULLS FIRST,
         doc_id NULLS FIRST, text_len NULLS FIRST
LIMIT 20"""

PUBLISHED_ROWS = f"SELECT {_FINAL_COLUMNS} FROM published_docs"

PUBLISHED_ROWS_OF_2026_09 = f"SELECT {_FINAL_COLUMNS} FROM published_docs WHERE crawl_id = 'CC-MAIN-2026-09'"

PUBLISHED_ROWS_OF_2026_05_AND_09 = f"""
SELECT {_FINAL_COLUMNS} FROM published_docs
WHERE crawl_id IN ('CC-MAIN-2026-05', 'CC-MAIN-2026-09')"""

PUBLISHED_ROW_COUNT = "SELECT count(*) AS row_count FROM published_docs"

LOOKUP_DOCS = f"""
SELECT {_FINAL_COLUMNS} FROM published_docs
WHERE domain = 'forum.quillmarsh.example' AND crawl_id = 'CC-MAIN-2026-09'"""

RAW_DOCS_ROWS = "SELECT source_file, url, text, text_len, record_no FROM raw_docs"

INGEST_TARGETS = """
SELECT crawl_id, line_no, clean_path,
       regexp_extract(clean_path, '([^/]*)$', 1) AS file_name,
       'https://data.commoncrawl.org/' || clean_path AS source_url,
       'raw/' || crawl_id || '/' || regexp_extract(clean_path, '([^/]*)$', 1) AS target_path
FROM (SELECT crawl_id, line_no, regexp_replace(path, '^/+', '') AS clean_path FROM crawl_manifest)"""

PENDING_FILES = f"""
SELECT line_no, clean_path, target_path FROM ({INGEST_TARGETS}) t
WHERE crawl_id = 'CC-MAIN-2026-13'
  AND target_path NOT IN (SELECT object_path FROM stored_objects)"""

LIST_WET_FILES = """
SELECT CAST(row_number() OVER (ORDER BY object_path) AS INTEGER) AS rank, object_path, size_bytes
FROM stored_objects
WHERE starts_with(object_path, 'raw/CC-MAIN-2026-13/') AND suffix(object_path, '.warc.wet.gz')
ORDER BY object_path LIMIT 10"""

READ_MANIFEST = """
SELECT row_number() OVER (ORDER BY line_no) - 1 AS line_no,
       regexp_replace(path, '\\r$', '') AS path
FROM crawl_manifest WHERE crawl_id = 'CC-MAIN-2026-13'"""


def _lf(expr: str) -> str:
    return f"regexp_replace({expr}, '\\r\\n?', chr(10), 'g')"


def _drop_final_lf(expr: str) -> str:
    return f"(CASE WHEN suffix({expr}, chr(10)) THEN left({expr}, length({expr}) - 1) ELSE {expr} END)"


def _parse(rec: str) -> str:
    """SELECT-list fragment parsing record text ``rec`` (LF-only, final LF
    dropped) into header text ``hdr`` and ``body``."""
    p = f"strpos({rec}, chr(10) || chr(10))"
    hdr = (f"CASE WHEN starts_with({rec}, chr(10)) THEN '' WHEN {p} > 0 THEN left({rec}, {p} - 1) "
           f"WHEN suffix({rec}, chr(10)) THEN left({rec}, length({rec}) - 1) ELSE {rec} END")
    body = (f"CASE WHEN starts_with({rec}, chr(10)) THEN substring({rec}, 2) "
            f"WHEN {p} > 0 THEN substring({rec}, {p} + 2) ELSE '' END")
    return f"{hdr} AS hdr, {body} AS body"


def _header(name: str) -> str:
    return _strip(f"regexp_extract_all(hdr, '(?m)^{name}:(.*)$', 1)[-1]")


PARSE_WET_RECORDS = f"""
WITH recs AS (SELECT record_id, {_drop_final_lf(_lf('record'))} AS rec FROM wet_records),
parts AS (SELECT record_id, {_parse('rec')} FROM recs)
SELECT record_id, {_header('WARC-Type')} AS warc_type, {_header('WARC-Target-URI')} AS url, body
FROM parts"""

KEEP_CONVERSIONS = f"""
WITH recs AS (SELECT record_id, source_path, record_no, {_drop_final_lf(_lf('record'))} AS rec
              FROM wet_records),
parts AS (SELECT record_id, source_path, record_no, {_parse('rec')} FROM recs),
parsed AS (SELECT record_id, source_path, record_no, {_header('WARC-Type')} AS warc_type,
                  {_header('WARC-Target-URI')} AS url, body FROM parts)
SELECT record_id, source_path, record_no, url, body FROM parsed
WHERE warc_type = 'conversion' AND url IS NOT NULL AND url <> ''"""

BOUND_TEXT = f"""
WITH kept AS ({KEEP_CONVERSIONS}),
stripped AS (SELECT record_id, url, {_strip('body')} AS s FROM kept)
SELECT record_id, url, substring(s, 1, 4000) AS text, CAST(length(substring(s, 1, 4000)) AS BIGINT) AS text_len
FROM stripped WHERE length(s) >= 200"""

SPLIT_RECORDS = f"""
WITH rows_ AS (
  SELECT source_path, record_no AS row_no,
         string_split_regex({_drop_final_lf(_lf('record'))}, '\\nWARC/1\\.0') AS pieces
  FROM wet_records
),
pieces AS (
  SELECT source_path, row_no, unnest(range(1, len(pieces) + 1)) AS pos, unnest(pieces) AS piece
  FROM rows_
)
SELECT source_path, regexp_extract(source_path, '([^/]*)$', 1) AS source_file,
       row_number() OVER (PARTITION BY source_path ORDER BY row_no, pos) - 1 AS record_no,
       CASE WHEN pos = 1 THEN piece ELSE 'WARC/1.0' || piece END AS record
FROM pieces"""

EXTRACT_WET_DOCUMENTS = f"""
WITH recs AS (SELECT source_path, source_file, record_no, record AS rec FROM ({SPLIT_RECORDS})),
parts AS (SELECT source_path, source_file, record_no, {_parse('rec')} FROM recs),
parsed AS (SELECT source_path, source_file, record_no, {_header('WARC-Type')} AS warc_type,
                  {_header('WARC-Target-URI')} AS url, body FROM parts),
stripped AS (SELECT source_path, source_file, record_no, url, {_strip('body')} AS s FROM parsed
             WHERE warc_type = 'conversion' AND url IS NOT NULL AND url <> '')
SELECT source_path, source_file, record_no, url, substring(s, 1, 4000) AS text,
       CAST(length(substring(s, 1, 4000)) AS BIGINT) AS text_len
FROM stripped WHERE length(s) >= 200"""

SAMPLE_WET_DOCUMENTS = f"""
SELECT source_path, source_file, record_no, url, text, text_len FROM (
  SELECT *, row_number() OVER (PARTITION BY source_path ORDER BY record_no) AS rn
  FROM ({EXTRACT_WET_DOCUMENTS})) WHERE rn <= 300"""

INGEST_COUNTS = f"""
WITH files AS (
  SELECT object_path AS source_path FROM stored_objects
  WHERE starts_with(object_path, 'raw/CC-MAIN-2026-13/') AND suffix(object_path, '.warc.wet.gz')
),
recs AS (SELECT source_path, count(*) AS n FROM ({SPLIT_RECORDS}) GROUP BY source_path),
docs AS (SELECT source_path, count(*) AS n FROM ({EXTRACT_WET_DOCUMENTS}) GROUP BY source_path)
SELECT f.source_path, CAST(coalesce(r.n, 0) AS BIGINT) AS records_scanned,
       CAST(coalesce(d.n, 0) AS BIGINT) AS docs_written
FROM files f LEFT JOIN recs r USING (source_path) LEFT JOIN docs d USING (source_path)"""

_SHARED_RAW = f"""
shared_raw AS (
  SELECT source_file, url, substring(s, 1, 4000) AS text,
         CAST(length(substring(s, 1, 4000)) AS BIGINT) AS text_len, record_no
  FROM (
    SELECT CASE WHEN doc_id % 7 = 6 THEN 'local-00006.warc.wet.gz'
                ELSE 'CC-MAIN-202602' || lpad(CAST(7 + (doc_id % 7) % 3 AS VARCHAR), 2, '0')
                     || '002457-202602' || lpad(CAST(7 + (doc_id % 7) % 3 AS VARCHAR), 2, '0')
                     || '032457-' || lpad(CAST(doc_id % 7 AS VARCHAR), 5, '0') || '.warc.wet.gz'
           END AS source_file,
           'https://site' || CAST(floor(sqrt(doc_id % 400)) AS BIGINT) || '.example.org/'
             || CASE WHEN doc_id % 97 = 0 THEN 'Adult' ELSE lang END || '/' || doc_id AS url,
           doc_id AS record_no, {_strip('text')} AS s
    FROM documents) WHERE length(s) >= 200
)"""

SHARED_UNIQUE_DOMAINS = f"""WITH {_SHARED_RAW},
{_EXACT.replace('FROM raw_docs', 'FROM shared_raw')}
SELECT domain, count(*) AS doc_count FROM exact WHERE domain IS NOT NULL
GROUP BY domain ORDER BY doc_count DESC, domain LIMIT 15"""

CRAWL_OVERLAP = """
SELECT p.crawl_id, p.doc_id, p.source_file, p.domain, p.url, f.first_crawl_id
FROM published_docs p
JOIN (SELECT text_norm, min(crawl_id) AS first_crawl_id FROM published_docs GROUP BY text_norm) f
  USING (text_norm)
WHERE p.crawl_id > f.first_crawl_id"""

REFRESHED_DASHBOARD = """
WITH published AS (
  SELECT upto, p.* FROM (SELECT DISTINCT crawl_id AS upto FROM published_docs) JOIN published_docs p ON p.crawl_id <= upto
), headline AS (
  SELECT upto, count(*)::DOUBLE AS total_docs, count(DISTINCT domain)::DOUBLE AS unique_domains,
         count(DISTINCT crawl_date)::DOUBLE AS crawl_dates, avg(text_len) AS avg_text_length
  FROM published GROUP BY upto
), domains AS (
  SELECT upto, domain, count(*)::DOUBLE AS n FROM published WHERE domain IS NOT NULL GROUP BY upto, domain
)
SELECT upto AS crawl_id, 'summary' AS section, 'total_docs' AS item, total_docs AS value FROM headline
UNION ALL SELECT upto, 'summary', 'unique_domains', unique_domains FROM headline
UNION ALL SELECT upto, 'summary', 'crawl_dates', crawl_dates FROM headline
UNION ALL SELECT upto, 'summary', 'avg_text_length', avg_text_length FROM headline
UNION ALL SELECT upto, 'top_domain', domain, n FROM domains
  QUALIFY row_number() OVER (PARTITION BY upto ORDER BY n DESC, domain) <= 15
UNION ALL SELECT upto, 'date', strftime(crawl_date, '%Y-%m-%d'), count(*)::DOUBLE FROM published
  WHERE crawl_date IS NOT NULL GROUP BY upto, crawl_date
"""

_BARE = "trim(line, ' ' || chr(9) || chr(13))"
_BOILERPLATE = f"""
pages AS (SELECT {_DOMAIN} AS domain, url, text FROM raw_docs WHERE {_DOMAIN} <> ''),
sites AS (SELECT domain, count(DISTINCT url) AS site_pages FROM pages GROUP BY domain),
lines AS (SELECT domain, url, {_BARE} AS line
          FROM (SELECT domain, url, unnest(string_split(text, chr(10))) AS line FROM pages)),
boilerplate AS (
  SELECT domain, line, count(DISTINCT url) AS pages, any_value(site_pages) AS site_pages
  FROM lines JOIN sites USING (domain) WHERE line <> ''
  GROUP BY domain, line
  HAVING count(DISTINCT url) >= 5 AND count(DISTINCT url) >= 0.3 * any_value(site_pages))
"""

SITE_BOILERPLATE = f"WITH {_BOILERPLATE} SELECT domain, line, pages, site_pages FROM boilerplate"

REMOVED_BOILERPLATE = f"""
WITH {_BOILERPLATE},
numbered AS (SELECT *, row_number() OVER () AS id FROM raw_docs),
split AS (SELECT id, {_DOMAIN} AS domain, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS place FROM numbered),
kept AS (
  SELECT id, coalesce(string_agg(s.line, chr(10) ORDER BY place) FILTER (WHERE b.line IS NULL), '') AS kept,
         count(b.line) AS removed
  FROM split s LEFT JOIN boilerplate b ON s.domain = b.domain AND {_BARE.replace('line', 's.line')} = b.line
  GROUP BY id)
SELECT source_file, url, CASE WHEN removed > 0 THEN kept ELSE text END AS text,
       CASE WHEN removed > 0 THEN length(kept) ELSE text_len END AS text_len, record_no,
       CAST(removed AS INTEGER) AS removed_lines
FROM numbered JOIN kept USING (id)
"""
