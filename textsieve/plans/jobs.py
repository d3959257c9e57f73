"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder that holds the input tables
(``raw_docs.parquet``, ``wet_records.parquet``, ...) and returns the result
as a DataFrame, without collecting it.  They are thin: each one reads its
tables and composes the library's operators.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.config import COMPAT, SCALE, SCALE_EXACT, DedupProfile
from textsieve.operators import boilerplate
from textsieve.operators import clean as cl
from textsieve.operators import estimates
from textsieve.operators import exact as ex
from textsieve.operators import features as fe
from textsieve.operators import outputs as out
from textsieve.operators import reports as rp
from textsieve.operators import similarity as sim
from textsieve import schemas
from textsieve.plans import crawl as crawl_plan
from textsieve.plans import dashboard
from textsieve.plans.dedup import DedupRun
from textsieve.plans.families import duplicate_families as families_of
from textsieve.sources import jsonl, tables
from textsieve.sources import manifest as mf
from textsieve.sources import wet as wetsrc
from textsieve.sources.catalog import read_table
from textsieve.storage import materialize, scratch_path


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_docs")


def _run(spark: SparkSession, data_dir: str, profile: DedupProfile = COMPAT) -> DedupRun:
    return DedupRun(_raw(spark, data_dir), profile)


# -- gates and normalization ---------------------------------------------

def extract_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw document's URL host, as the job derives it."""
    return cl.with_domain(_raw(spark, data_dir)).select("source_file", "url", "domain")


def filter_blocked_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw documents whose URL holds no blocked term."""
    return cl.filter_blocked_urls(_raw(spark, data_dir))


def filter_min_length(spark: SparkSession, data_dir: str, min_chars: int = 200) -> DataFrame:
    """Raw documents whose recorded length reaches the minimum."""
    return cl.filter_min_length(_raw(spark, data_dir), "text_len", min_chars)


def gate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw documents past the length and URL gates, with their domain."""
    return _run(spark, data_dir).gated


def pages_url_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domain and blocked decision for every shared web page."""
    return cl.url_gate(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"))


def docs_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated documents per source file."""
    return ex.docs_per_file(_run(spark, data_dir).gated)


def repeated_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """URLs written more than once within one source file."""
    return ex.repeated_urls(_raw(spark, data_dir))


def crawl_time_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl time and date parsed from each source file name."""
    return out.crawl_time_from_file(_raw(spark, data_dir))


def normalize_text_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gated texts with the dedup key as the job computes it."""
    return cl.normalized_texts(_raw(spark, data_dir), "literal")


def normalize_text_intended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gated texts with the dedup key as its patterns intend."""
    return cl.normalized_texts(_raw(spark, data_dir), "intended")


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated documents with their normalized text, long enough to keep."""
    return _run(spark, data_dir).clean


# -- exact deduplication ---------------------------------------------------

def _largest_groups_first(groups: DataFrame) -> DataFrame:
    return groups.orderBy(F.desc("doc_count"), "text_norm")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated normalized texts with their counts and members, largest
    groups first."""
    return _largest_groups_first(_run(spark, data_dir).exact_groups)


def exact_groups_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate groups that span files or domains (mirrored content)."""
    groups = ex.exact_groups_across_files(_run(spark, data_dir).clean)
    return _largest_groups_first(groups)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per normalized text, the least in file and URL order."""
    return _run(spark, data_dir).exact


def top_unique_domains(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Domains with the most unique documents after exact deduplication."""
    return rp.top_counts(_run(spark, data_dir).exact, "domain", limit)


def assign_doc_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-deduplicated documents numbered in file and URL order."""
    return _run(spark, data_dir).numbered.select(
        "doc_id", "source_file", "url", "record_no", "domain", "text_norm")


def cap_documents(spark: SparkSession, data_dir: str, max_docs: int = 2000) -> DataFrame:
    """The first ``max_docs`` numbered documents, the job's optional cap."""
    run = _run(spark, data_dir, COMPAT.with_(max_docs=max_docs))
    return run.capped.select("doc_id", "source_file", "url", "record_no", "domain", "text_norm")


# -- features ------------------------------------------------------------

def tokenize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each unique normalized text."""
    return fe.tokenize(_run(spark, data_dir).exact.select("text_norm"))


def word_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word 2-grams of each unique normalized text."""
    docs = fe.shingle(fe.tokenize(_run(spark, data_dir).exact.select("text_norm")))
    return docs.select("text_norm", "shingles", F.size("shingles").alias("n_shingles"))


def drop_empty_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered documents that have at least one shingle."""
    docs = fe.drop_empty_shingles(_run(spark, data_dir).shingled)
    return docs.select("doc_id", (F.col("n_tokens") - F.lit(1)).cast("int").alias("n_shingles"))


def hash_shingle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary feature sets over 65,536 hashed slots."""
    return _run(spark, data_dir).features.select("doc_id", "n_distinct", "features")


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded MinHash signature of every feature set."""
    return _run(spark, data_dir).signatures.select("doc_id", "signature")


def signature_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signatures serialized as stored in final_docs."""
    sigs = _run(spark, data_dir).signatures
    return sigs.select("doc_id", fe.signature_json(F.col("signature")).alias("minhash_signature_json"))


# -- similarity ------------------------------------------------------------

def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs sharing at least one MinHash band."""
    return _run(spark, data_dir).candidates


def lsh_bucket_report(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The largest LSH buckets of the compat banding and the candidate
    pairs each one generates."""
    run = _run(spark, data_dir)
    return sim.lsh_bucket_report(run.signatures, run.profile.bands, run.profile.rows_per_band, top)


def exact_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs with shingle-set Jaccard distance below 0.25, exactly."""
    return _run(spark, data_dir).exact_pairs()


def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate pairs by Jaccard distance on feature sets."""
    return _run(spark, data_dir).pairs


def describe_near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs report with both sides' file, domain, URL and preview."""
    return _run(spark, data_dir).described.orderBy("jaccard_distance", "url_a", "doc_id_a", "doc_id_b")


def best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best earlier match of every document that has one."""
    return _run(spark, data_dir).best


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids removed as near duplicates."""
    return _run(spark, data_dir).duplicate_ids


def drop_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered documents without a similar earlier one."""
    return _run(spark, data_dir).kept.select("doc_id", "source_file", "domain", "url")


def removed_docs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed near duplicates with their kept match."""
    return _run(spark, data_dir).removed.orderBy(F.desc("jaccard_similarity"), "removed_url")


def similarity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate pairs per similarity band."""
    return _run(spark, data_dir).similarity_bands()


def removed_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Removed near duplicates per domain."""
    return _run(spark, data_dir).removed_by_domain()


def cross_domain_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near-duplicate pairs across domains."""
    return _run(spark, data_dir).cross_domain_pairs()


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts at each stage of one run."""
    return _run(spark, data_dir).stage_counts()


def duplication_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies, near copies and kept documents per domain."""
    return _run(spark, data_dir).duplication_by_domain()


def duplication_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies, near copies and kept documents per crawl date."""
    return _run(spark, data_dir).duplication_by_date()


def document_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw document's fate: kept, or dropped at which stage and for
    which other document."""
    return _run(spark, data_dir).document_outcomes()


def mirrored_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains that share texts, equal or similar, and how much they share."""
    run = _run(spark, data_dir)
    numbers = run.numbered.select(ex.text_key(), "doc_id")
    members = run.clean.select(ex.text_key(), "domain").distinct().join(numbers, "_key").select("domain", "doc_id")
    return rp.mirrored_domains(materialize(members, "domain-texts"), run.exact_pairs())


def lsh_recall(spark: SparkSession, data_dir: str, bands: int = 4, rows: int = 1) -> DataFrame:
    """Share of exact near-duplicate pairs that LSH finds for a banding."""
    run = _run(spark, data_dir, COMPAT.with_(bands=bands, rows_per_band=rows))
    return sim.lsh_recall(materialize(run.exact_pairs(), "exact-pairs"), run.candidates)


def lsh_recall_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """LSH recall of the scale profile's banding (16 bands of 4 rows)."""
    return lsh_recall(spark, data_dir, SCALE.bands, SCALE.rows_per_band)


# -- outputs ---------------------------------------------------------------

def _write_run(spark: SparkSession, run: DedupRun, output_base: str | None) -> dict[str, str]:
    base = output_base or scratch_path(spark, "dedup-outputs")
    return tables.write_outputs(run.final_docs, run.duplicate_audit, base, run.profile.crawl_id)


def deduplicate_crawl(spark: SparkSession, data_dir: str, output_base: str | None = None) -> DataFrame:
    """Deduplicate the raw documents in the compat profile, write
    final_docs and duplicate_audit under ``<output_base>/<crawl>/``, print
    the stage counts and reports, and return final_docs as written."""
    run = _run(spark, data_dir)
    paths = _write_run(spark, run, output_base)
    run.print_reports()
    return tables.read_outputs(spark, paths["final_docs"])


def deduplicate_crawl_scale(spark: SparkSession, data_dir: str, output_base: str | None = None) -> DataFrame:
    """As ``deduplicate_crawl`` in the scale profile (intended keys, no caps,
    unfolded shingle hashes, 16 x 4 banding).  No LSH bucket is capped, so
    no pair is lost to a cap."""
    paths = _write_run(spark, _run(spark, data_dir, SCALE), output_base)
    return tables.read_outputs(spark, paths["final_docs"])


def deduplicate_crawl_exact(spark: SparkSession, data_dir: str, output_base: str | None = None) -> DataFrame:
    """As ``deduplicate_crawl_scale`` with the exact prefix-filter pair
    search: no pair is missed, and distances are exact."""
    paths = _write_run(spark, _run(spark, data_dir, SCALE_EXACT), output_base)
    return tables.read_outputs(spark, paths["final_docs"])


def crawl_duplicate_audit(spark: SparkSession, data_dir: str, output_base: str | None = None) -> DataFrame:
    """Deduplicate, write both outputs, and return duplicate_audit as written."""
    paths = _write_run(spark, _run(spark, data_dir), output_base)
    return tables.read_outputs(spark, paths["duplicate_audit"], schemas.DUPLICATE_AUDIT)


# -- WET records -------------------------------------------------------------

def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wet_records")


def parse_wet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, target URL and body of every stored record, taken whole."""
    parsed = wetsrc.parse_records(_records(spark, data_dir))
    return parsed.select("record_id", "warc_type", "url", "body")


def keep_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records of type conversion with a non-empty target URL."""
    kept = wetsrc.keep_conversions(wetsrc.parse_records(_records(spark, data_dir)))
    return kept.select("record_id", "source_path", "record_no", "url", "body")


def bound_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion bodies stripped, gated at 200 and truncated at 4,000."""
    kept = wetsrc.keep_conversions(wetsrc.parse_records(_records(spark, data_dir)))
    return cl.bound_text(kept, "body", 200, 4000).select("record_id", "url", "text", "text_len")


def _write_documents(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Write extracted documents as JSON lines, print how many each file
    gave, and return them as read."""
    jsonl.write_documents_jsonl(docs, path)
    written = jsonl.read_documents_jsonl(spark, path)
    written.groupBy("source_path").agg(F.count(F.lit(1)).alias("docs_written")).orderBy("source_path").show(truncate=False)
    return written


def _print_counts(counts: DataFrame) -> None:
    """Per-file counts, and their totals."""
    counts.orderBy("source_path").show(truncate=False)
    counts.agg(F.sum("records_scanned").alias("records_scanned"), F.sum("docs_written").alias("docs_written")).show()


def extract_documents(spark: SparkSession, records: DataFrame, output: str | None = None) -> DataFrame:
    """Raw documents of split WET records: conversions with a URL, stripped,
    gated and truncated; no per-file cap.  Written as UTF-8 JSON lines
    (replacing ``output``) and returned as read; prints the records scanned
    and documents written per file."""
    records = materialize(records, "split-records")
    path = output or scratch_path(spark, "extracted-docs")
    jsonl.write_documents_jsonl(wetsrc.extract_documents(records), path)
    written = jsonl.read_documents_jsonl(spark, path)
    files = records.select(F.col("source_path").alias("object_path")).distinct()
    _print_counts(wetsrc.ingest_counts(files, records, written))
    return written


def sample_wet_documents(spark: SparkSession, data_dir: str, max_docs_per_file: int = 300,
                         output: str | None = None) -> DataFrame:
    """Extracted documents, at most ``max_docs_per_file`` per file in file
    order, written as JSON lines and returned as read."""
    docs = wetsrc.extract_documents(wetsrc.split_record_rows(_records(spark, data_dir)))
    return _write_documents(spark, wetsrc.cap_per_file(docs, max_docs_per_file),
                            output or scratch_path(spark, "sampled-docs"))


def ingest_counts(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-13") -> DataFrame:
    """Records scanned and documents written per listed WET file; prints them
    with their totals."""
    files = mf.list_wet_files(read_table(spark, data_dir, "stored_objects"), crawl_id)
    # Both counts read the split records: write them once.
    records = materialize(wetsrc.split_record_rows(_records(spark, data_dir)), "split-records")
    counts = materialize(wetsrc.ingest_counts(files, records, wetsrc.extract_documents(records)), "ingest-counts")
    _print_counts(counts)
    return counts


# -- manifest and bucket listing ------------------------------------------------

def list_wet_files(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-13",
                   max_files: int | None = 10) -> DataFrame:
    """The crawl's stored WET files in name order, the first ``max_files``."""
    return mf.list_wet_files(read_table(spark, data_dir, "stored_objects"), crawl_id, max_files)


def ingest_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download path, file name, source URL and bucket target per manifest line."""
    return mf.ingest_targets(read_table(spark, data_dir, "crawl_manifest"))


def pending_files(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-13") -> DataFrame:
    """Manifest files of the crawl not yet in the bucket."""
    return mf.pending_files(read_table(spark, data_dir, "crawl_manifest"),
                            read_table(spark, data_dir, "stored_objects"), crawl_id)


def sample_manifest(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-13",
                    n: int = 10) -> DataFrame:
    """A repeatable seeded sample of the crawl's manifest lines."""
    return mf.sample_manifest(read_table(spark, data_dir, "crawl_manifest"), crawl_id, n)


def plan_crawl_ingest(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-13",
                      n: int = 10, keep_existing: bool = False) -> DataFrame:
    """The sampled WET files to copy for the crawl, with URLs and targets."""
    return mf.plan_crawl_ingest(read_table(spark, data_dir, "crawl_manifest"),
                                read_table(spark, data_dir, "stored_objects"), crawl_id, n,
                                keep_existing=keep_existing)


# -- published table -------------------------------------------------------------

def _published(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_docs")


def dashboard_top_domains(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """The dashboard's bar chart: largest domains of the published table."""
    return rp.top_counts(_published(spark, data_dir), "domain", limit)


def dashboard_docs_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's line chart: published documents per crawl date."""
    return rp.docs_by_date(_published(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's headline figures."""
    return rp.summary_stats(_published(spark, data_dir))


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's figures after each crawl, the crawls being published one
    after the other; each reads that crawl's rows only."""
    published, path = _published(spark, data_dir), scratch_path(spark, "dashboard")
    steps = []
    for (crawl_id,) in sorted(published.select("crawl_id").distinct().collect()):
        dashboard.add_crawl(published.filter(F.col("crawl_id") == crawl_id), crawl_id, path)
        found = dashboard.figures(spark, path).select(F.lit(crawl_id).alias("crawl_id"), "*")
        steps.append(materialize(found, "figures"))
    return reduce(DataFrame.unionByName, steps)


def duplicate_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the family of near copies it belongs to."""
    return families_of(_run(spark, data_dir))


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that many pages of one site share, such as menus and footers."""
    return boilerplate.site_boilerplate(_raw(spark, data_dir))


def remove_site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw documents without the lines that their sites put on many pages."""
    return boilerplate.remove_boilerplate(_raw(spark, data_dir))


def estimate_duplication(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """How much of the crawl is exact duplicates, with error bounds, from the
    texts of a sample of its files.  A file's rows stand for its listed size."""
    docs = _raw(spark, data_dir).withColumn("source_file", F.coalesce("source_file", F.lit("")))
    files = docs.groupBy("source_file").agg(F.count(F.lit(1)).alias("size"))
    drawn = materialize(estimates.draw_files(files, seed), "drawn-files")
    clean = DedupRun(docs.join(drawn.select("source_file"), "source_file", "left_semi"), COMPAT).clean
    return estimates.duplicate_share(clean.join(drawn, "source_file"))


PREVIEW_ORDER = ["crawl_date", "source_file", "url", "crawl_id", "doc_id", "text_len"]


def crawl_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows whose normalized text an earlier crawl already published."""
    return rp.crawl_overlap(_published(spark, data_dir))


def preview_published_docs(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first published documents in date, file and URL order."""
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    return rp.preview(_published(spark, data_dir), order, n)


def write_crawl_outputs(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-09",
                        mode: str = "overwrite") -> DataFrame:
    """Write one crawl's final_docs (and an audit) under a fresh output base
    and return final_docs as read back."""
    final = _published(spark, data_dir).where(F.col("crawl_id") == crawl_id)
    audit = spark.createDataFrame([], schemas.DUPLICATE_AUDIT)
    base = scratch_path(spark, "crawl-outputs")
    paths = tables.write_outputs(final, audit, base, crawl_id, mode)
    return tables.read_outputs(spark, paths["final_docs"])


def write_partitioned_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the published rows with one folder per crawl_date; read back."""
    path = scratch_path(spark, "final-docs-by-date")
    tables.write_partitioned(_published(spark, data_dir), path)
    return tables.read_outputs(spark, path)


def write_raw_jsonl(spark: SparkSession, data_dir: str, url_text_only: bool = False) -> DataFrame:
    """Write raw documents as JSON lines and read them back."""
    path = scratch_path(spark, "raw-jsonl")
    jsonl.write_raw_jsonl(_raw(spark, data_dir), path, url_text_only)
    return jsonl.read_raw_jsonl(spark, path)


def cluster_published_docs(spark: SparkSession, data_dir: str, table: str = "final_docs_clustered") -> DataFrame:
    """Rewrite the published rows as a date-partitioned table clustered by
    domain and crawl; returns the table's rows."""
    location_root = scratch_path(spark, "clustered")
    name = f"{table}_{location_root.rsplit('-', 1)[-1][:12]}"
    tables.cluster_table(spark, _published(spark, data_dir), name, location_root)
    return tables.read_table_rows(spark, name)


def run_crawl(spark: SparkSession, data_dir: str, crawl_id: str = "CC-MAIN-2026-13") -> DataFrame:
    """One crawl end to end from the stored WET records and the bucket
    listing; returns the loaded catalog table's rows."""
    base = scratch_path(spark, "crawl-run")
    name = "final_docs_" + base.rsplit("-", 1)[-1][:12]
    records = wetsrc.split_record_rows(_records(spark, data_dir))
    outs = crawl_plan.run_crawl(
        spark, records, read_table(spark, data_dir, "stored_objects"), base, name,
        COMPAT.with_(crawl_id=crawl_id), table_location=f"{base}/table", print_reports=True,
    )
    return tables.read_table_rows(spark, outs.table)
