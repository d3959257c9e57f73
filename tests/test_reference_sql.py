"""Jobs whose result SQL states exactly, checked against DuckDB."""

import pytest

from compare import assert_same_rows, duck, duck_rows, spark_rows
from textsieve.plans import jobs
from textsieve.plans import reference_sql as ref
from textsieve.sources.catalog import read_table
from textsieve.sources.wet import split_record_rows


def extract_stored_records(spark, data_dir):
    return jobs.extract_documents(spark, split_record_rows(read_table(spark, data_dir, "wet_records")))


CASES = [
    ("extract_domain", jobs.extract_domain, ref.EXTRACT_DOMAIN),
    ("filter_blocked_urls", jobs.filter_blocked_urls, ref.FILTER_BLOCKED_URLS),
    ("filter_min_length", jobs.filter_min_length, ref.FILTER_MIN_LENGTH),
    ("gate_documents", jobs.gate_documents, ref.GATE_DOCUMENTS),
    ("pages_url_gate", jobs.pages_url_gate, ref.PAGES_URL_GATE),
    ("docs_per_file", jobs.docs_per_file, ref.DOCS_PER_FILE),
    ("repeated_urls", jobs.repeated_urls, ref.REPEATED_URLS),
    ("crawl_time_from_file", jobs.crawl_time_from_file, ref.CRAWL_TIME_FROM_FILE),
    ("normalize_text_literal", jobs.normalize_text_literal, ref.NORMALIZE_TEXT_LITERAL),
    ("normalize_text_intended", jobs.normalize_text_intended, ref.NORMALIZE_TEXT_INTENDED),
    ("clean_documents", jobs.clean_documents, ref.CLEAN_DOCUMENTS),
    ("exact_dedup", jobs.exact_dedup, ref.EXACT_DEDUP),
    ("exact_groups_across_files", jobs.exact_groups_across_files, ref.EXACT_GROUPS_ACROSS_FILES),
    ("top_unique_domains", jobs.top_unique_domains, ref.TOP_UNIQUE_DOMAINS),
    ("assign_doc_ids", jobs.assign_doc_ids, ref.ASSIGN_DOC_IDS),
    ("cap_documents", jobs.cap_documents, ref.CAP_DOCUMENTS),
    ("drop_empty_shingles", jobs.drop_empty_shingles, ref.DROP_EMPTY_SHINGLES),
    ("exact_similar_pairs", jobs.exact_similar_pairs, ref.EXACT_SIMILAR_PAIRS),
    ("dashboard_top_domains", jobs.dashboard_top_domains, ref.DASHBOARD_TOP_DOMAINS),
    ("dashboard_docs_by_date", jobs.dashboard_docs_by_date, ref.DASHBOARD_DOCS_BY_DATE),
    ("dashboard_summary", jobs.dashboard_summary, ref.DASHBOARD_SUMMARY),
    ("refresh_dashboard", jobs.refresh_dashboard, ref.REFRESHED_DASHBOARD),
    ("crawl_overlap", jobs.crawl_overlap, ref.CRAWL_OVERLAP),
    ("site_boilerplate", jobs.site_boilerplate, ref.SITE_BOILERPLATE),
    ("remove_site_boilerplate", jobs.remove_site_boilerplate, ref.REMOVED_BOILERPLATE),
    ("preview_published_docs", jobs.preview_published_docs, ref.PREVIEW_PUBLISHED_DOCS),
    ("write_crawl_outputs", jobs.write_crawl_outputs, ref.PUBLISHED_ROWS_OF_2026_09),
    ("write_partitioned_docs", jobs.write_partitioned_docs, ref.PUBLISHED_ROWS),
    ("cluster_published_docs", jobs.cluster_published_docs, ref.PUBLISHED_ROWS),
    ("write_raw_jsonl", jobs.write_raw_jsonl, ref.RAW_DOCS_ROWS),
    ("ingest_targets", jobs.ingest_targets, ref.INGEST_TARGETS),
    ("pending_files", jobs.pending_files, ref.PENDING_FILES),
    ("list_wet_files", jobs.list_wet_files, ref.LIST_WET_FILES),
    ("parse_wet_records", jobs.parse_wet_records, ref.PARSE_WET_RECORDS),
    ("keep_conversions", jobs.keep_conversions, ref.KEEP_CONVERSIONS),
    ("bound_text", jobs.bound_text, ref.BOUND_TEXT),
    ("extract_documents", extract_stored_records, ref.EXTRACT_WET_DOCUMENTS),
    ("sample_wet_documents", jobs.sample_wet_documents, ref.SAMPLE_WET_DOCUMENTS),
    ("ingest_counts", jobs.ingest_counts, ref.INGEST_COUNTS),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf001, con, name, job, sql):
    got = spark_rows(job(spark, sf001))
    want = duck_rows(con, sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, odd_con, name, job, sql):
    """The small tables with NULLs, repeated rows and repeated keys."""
    got = spark_rows(job(spark, odd_dir))
    want = duck_rows(odd_con, sql)
    assert_same_rows(got, want)
