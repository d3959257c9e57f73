"""One deduplication run: raw documents to ``final_docs`` and its audit.

``DedupRun`` exposes every stage as a DataFrame.  Stages are built lazily on
first use, so a report that needs only the exact stage never runs MinHash.
The stages that several outputs share (numbered documents, signatures,
pairs, best matches) are materialized once to the shared checkpoint folder:
their values must not change between consumers, and a lost executor then
recomputes from the checkpoint instead of from the raw input.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.config import COMPAT, DedupProfile
from textsieve.functions import text as tx
from textsieve.operators import classes as cs
from textsieve.operators import clean as cl
from textsieve.operators import exact as ex
from textsieve.operators import features as fe
from textsieve.operators import outputs as out
from textsieve.operators import reports as rp
from textsieve.operators import resolve as rs
from textsieve.operators import similarity as sim
from textsieve.operators.indexing import with_row_index
from textsieve.storage import materialize

FOLDING_SLACK = 0.02
NUMBER_ORDER = ["source_file", "url", "record_no", "text"]


def assign_doc_ids(survivors: DataFrame) -> DataFrame:
    """doc_id = 0, 1, ... in (source_file, url, record_no, text) order,
    NULLs first; dense and independent of partitioning.  Rows are ranged on
    the three short keys, so no text travels as a range sample."""
    order = [F.col(c).asc_nulls_first() for c in NUMBER_ORDER]
    return with_row_index(survivors, order, "doc_id", range_order=order[:-1])


def cap_documents(numbered: DataFrame, max_docs: int) -> DataFrame:
    """The first ``max_docs`` numbered documents; the rest take no further
    part (they are not passed through)."""
    return numbered.where(F.col("doc_id") < F.lit(max_docs))


class DedupRun:
    """All stages of deduplicating ``raw`` under ``profile``."""

    def __init__(self, raw: DataFrame, profile: DedupProfile = COMPAT):
        self.raw = raw
        self.profile = profile

    # -- exact stage -----------------------------------------------------
    @cached_property
    def gated(self) -> DataFrame:
        return cl.gate_documents(self.raw, self.profile)

    @cached_property
    def clean(self) -> DataFrame:
        return cl.clean_documents(self.raw, self.profile)

    @cached_property
    def exact_groups(self) -> DataFrame:
        return ex.exact_duplicate_groups(self.clean)

    @cached_property
    def exact(self) -> DataFrame:
        return ex.exact_dedup(self.clean)

    @cached_property
    def numbered(self) -> DataFrame:
        """Survivors numbered in file and URL order, with ``n_copies`` (the
        cleaned rows sharing each key) kept for the stage counts."""
        return assign_doc_ids(ex.exact_dedup(self.clean, with_copies=True))

    @cached_property
    def capped(self) -> DataFrame:
        if self.profile.max_docs is None:
            return self.numbered
        return cap_documents(self.numbered, self.profile.max_docs)

    # -- features and matching ------------------------------------------
    @cached_property
    def shingled(self) -> DataFrame:
        return fe.with_shingles(self.capped.select("doc_id", "text_norm"), self.profile)

    @cached_property
    def shingle_sets(self) -> DataFrame:
        """``features`` with unfolded 64-bit shingle hashes, for the searches
        by shared shingles; equal to ``features`` when unfolded."""
        docs = fe.drop_empty_shingles(self.shingled, self.profile.shingle_size)
        return materialize(fe.hash_features(docs, None).select("doc_id", "n_distinct", "features"), "shingle-sets")

    @cached_property
    def features(self) -> DataFrame:
        if self.profile.num_features is None:
            return self.shingle_sets
        return materialize(fe.fold_features(self.shingle_sets, self.profile.num_features), "features")

    def exact_pairs(self) -> DataFrame:
        p = self.profile
        return sim.exact_similar_pairs(self.shingle_sets, p.max_distance, p.tile_rows)

    @cached_property
    def signatures(self) -> DataFrame:
        p = self.profile
        sigs = fe.minhash_signatures(self.features, p.num_hashes, p.seed)
        sizes = self.features.select("doc_id", F.size("features").alias("n_features"))
        return materialize(sigs.join(sizes, "doc_id"), "signatures")

    @cached_property
    def candidates(self) -> DataFrame:
        """Distinct LSH candidate ids, written once: the pair check and the
        recall report both read them, and the check then runs as its own
        stage instead of inside the skewed tile join."""
        return self._lsh_candidates(self.signatures)

    def _lsh_candidates(self, signatures: DataFrame) -> DataFrame:
        p = self.profile
        found = sim.lsh_candidates(signatures, p.bands, p.rows_per_band, p.tile_rows, 1.0 - p.max_distance)
        return materialize(found, "candidates")

    @cached_property
    def classes(self) -> DataFrame:
        """The class of each document: those with the same feature set."""
        return materialize(cs.feature_classes(self.features), "feature-classes")

    @cached_property
    def class_pairs(self) -> DataFrame:
        """Near-duplicate pairs of classes, named by their first documents: LSH
        candidates checked on feature sets, or, with ``pair_search="exact"``,
        those of the prefix-filter search.

        That search looks for shared shingles, not for shared slots: each slot
        holds ever more shingles as a crawl grows.  Folding moves a distance a
        little, hence ``FOLDING_SLACK``."""
        p = self.profile
        firsts = self.classes.filter("doc_id = class_id").select("doc_id")
        sets = self.features.join(firsts, "doc_id", "left_semi")
        if p.pair_search == "exact":
            shingles = self.shingle_sets.join(firsts, "doc_id", "left_semi")
            slack = 0.0 if p.num_features is None else FOLDING_SLACK
            found = sim.prefix_candidates(shingles, p.max_distance + slack, p.tile_rows)
        else:
            found = self._lsh_candidates(self.signatures.join(sim.set_sketches(sets), "doc_id"))
        return materialize(sim.jaccard_check(found, sets, "features", p.max_distance), "class-pairs")

    @cached_property
    def pairs(self) -> DataFrame:
        """All near-duplicate pairs, for the reports that list or count them."""
        return materialize(cs.all_pairs(self.classes, self.class_pairs, self.profile.tile_rows), "pairs")

    @cached_property
    def described(self) -> DataFrame:
        return rs.describe_pairs(self.pairs, self.capped, self.profile.preview_chars)

    @cached_property
    def best(self) -> DataFrame:
        """Each removed document's best earlier match, found without its other pairs."""
        best = materialize(cs.best_pairs(self.classes, self.class_pairs, self.capped), "best-pairs")
        return materialize(rs.describe_pairs(best, self.capped, with_previews=False), "best-matches")

    @cached_property
    def duplicate_ids(self) -> DataFrame:
        return rs.duplicate_ids(self.best)

    @cached_property
    def kept(self) -> DataFrame:
        return rs.drop_near_duplicates(self.capped, self.duplicate_ids)

    @cached_property
    def removed(self) -> DataFrame:
        return rs.removed_docs(self.best, self.capped, self.profile.preview_chars)

    # -- outputs ---------------------------------------------------------
    @cached_property
    def final_docs(self) -> DataFrame:
        p = self.profile
        return out.final_docs(self.kept, self.signatures, p.crawl_id, p.bands, p.dedup_method)

    @cached_property
    def duplicate_audit(self) -> DataFrame:
        return out.duplicate_audit(self.best, self.profile.crawl_id)

    # -- reports ---------------------------------------------------------
    def stage_counts(self) -> DataFrame:
        """Rows after each stage.  The exact-stage figures come from the
        numbered survivors and their copy counts, so the normalization is
        not run again; only the gate needs its own light pass."""
        exact_stats = self.numbered.agg(
            F.sum("n_copies").alias("normalized"),
            F.count(F.when(F.col("n_copies") > 1, 1)).alias("exact_groups"),
            F.count(F.lit(1)).alias("after_exact"),
        )
        exact_rows = exact_stats.select(
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("stage"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("row_count"))
                for c in ("normalized", "exact_groups", "after_exact")
            ])).alias("s")
        ).select("s.stage", "s.row_count")
        head = rp.stage_table([("gated", self.gated)])
        tail = rp.stage_table(
            [
                ("numbered", self.numbered),
                ("capped", self.capped),
                ("minhash_input", self.features),
                ("pairs", self.pairs),
                ("removed", self.duplicate_ids),
                ("kept", self.kept),
                ("final", self.kept),
            ]
        )
        return head.unionByName(exact_rows).unionByName(tail)

    def similarity_bands(self) -> DataFrame:
        return rp.similarity_bands(self.pairs)

    def removed_by_domain(self) -> DataFrame:
        return rp.removed_by_domain(self.removed)

    def cross_domain_pairs(self) -> DataFrame:
        return rp.cross_domain_pairs(
            rs.describe_pairs(self.pairs, self.capped, with_previews=False)
        )

    def duplication_by_domain(self) -> DataFrame:
        return rp.duplication_breakdown(
            self.clean, self.numbered, self.duplicate_ids, self.capped, "domain",
            F.col("domain"), F.col("domain"),
        ).orderBy("domain")

    def duplication_by_date(self) -> DataFrame:
        return rp.duplication_breakdown(
            self.clean, self.numbered, self.duplicate_ids, self.capped, "crawl_date",
            tx.crawl_date("source_file"), tx.crawl_date("source_file"),
        ).orderBy(F.col("crawl_date").asc_nulls_first())

    def document_outcomes(self) -> DataFrame:
        """What became of every raw row: kept, or the first stage that drops
        it, and the document that stands in for a duplicate.

        Of rows equal to a survivor one is the survivor.  Which one is settled
        by a grouped minimum, so a row repeated many times is reduced map-side."""
        p = self.profile
        gate = (F.when(F.coalesce(F.col("text_len") < p.min_chars, F.lit(True)), "short")
                .when(tx.blocked_url("url"), "blocked"))
        rows = self.raw.select("source_file", "url", "record_no", gate.alias("dropped"),
                               F.when(gate.isNull(), F.col("text")).alias("text"))
        rows = cl.with_text_norm(rows, p)
        short = F.when(F.coalesce(F.length("text_norm") < p.min_chars, F.lit(True)), "short_normalized")
        rows = materialize(rows.select(
            "source_file", "url", "record_no", F.xxhash64("text").alias("text_hash"), ex.text_key(),
            F.coalesce("dropped", short).alias("dropped"), F.monotonically_increasing_id().alias("row")), "raw-rows")
        near = self.best.select(F.col("doc_id_b").alias("doc_id"), F.struct("source_file_a", "url_a").alias("near"))
        identity = ["source_file", "url", "record_no", "text_hash"]
        survivors = self.numbered.withColumn("text_hash", F.xxhash64("text")).select(
            ex.text_key(), "doc_id", F.struct(*identity).alias("survivor")).join(near, "doc_id", "left")
        placed = rows.join(survivors, (rows["_key"] == survivors["_key"]) & rows["dropped"].isNull(), "left")
        placed = materialize(placed.drop("_key"), "placed-rows")
        same = F.struct(*identity).eqNullSafe(F.col("survivor"))
        first = placed.filter(same).groupBy("doc_id").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("first"))
        outcome = F.coalesce("dropped", F.when(F.col("first").isNull(), "exact_duplicate"),
                             F.when(F.col("near").isNotNull(), "near_duplicate"), F.lit("kept"))
        match = lambda name: (F.when(F.col("outcome") == "exact_duplicate", F.col(f"survivor.{name}"))
                              .when(F.col("outcome") == "near_duplicate", F.col(f"near.{name}_a")))
        return placed.join(first, "row", "left").withColumn("outcome", outcome).select(
            "source_file", "url", "record_no", "doc_id", "outcome",
            match("source_file").alias("match_source_file"), match("url").alias("match_url"))

    def report(self) -> DataFrame:
        """The counts of all reports as one table of (section, item, value)."""
        parts = [
            ("gated", ex.docs_per_file(self.gated), F.col("source_file"), "count"),
            ("stage", self.stage_counts(), F.col("stage"), "row_count"),
            ("band", self.similarity_bands(), F.col("similarity_band"), "pair_count"),
            ("removed_domain", self.removed_by_domain(), F.col("removed_domain"), "removed_docs"),
            ("cross_domain", self.cross_domain_pairs(), F.lit("pairs"), "cross_domain_pairs"),
        ]
        return reduce(DataFrame.unionByName, [rp.report_rows(*part) for part in parts])

    def print_reports(self, rows: int = 20) -> None:
        """Print stage counts and the leading rows of each report, as the
        job does after a run.  Only ``show`` output reaches the driver."""
        self.stage_counts().show(truncate=False)
        ex.exact_group_counts(self.clean).orderBy(F.desc("doc_count"), "text_norm").show(10, truncate=100)
        self.described.orderBy("jaccard_distance", "url_a").show(50, truncate=80)
        self.removed.orderBy(F.desc("jaccard_similarity"), "removed_url").show(rows, truncate=80)
        self.kept.select("source_file", "domain", "url").show(rows, truncate=80)
        self.similarity_bands().show(truncate=False)
        self.removed_by_domain().show(rows, truncate=False)
        self.cross_domain_pairs().show()


def deduplicate(raw: DataFrame, profile: DedupProfile = COMPAT) -> DedupRun:
    """All stages of deduplicating raw documents: ``final_docs``,
    ``duplicate_audit`` and every report are attributes of the result."""
    return DedupRun(raw, profile)
