"""WET archives: read, split into records, parse, and extract documents.

Two entry points yield the same record rows ``(source_path, source_file,
record_no, record)``:

* ``read_wet_files`` reads gzip WET files with Spark's text source, using
  the marker as the line separator, so a file streams through one task
  record by record and is never held whole;
* ``split_record_rows`` takes records already stored as rows (one row per
  written record) and re-splits any row whose text holds a marker line.

Both number records densely per file.  Extraction then parses each record,
keeps conversion records with a URL and bounds the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import wet as wf
from textsieve.operators.clean import bound_text
from textsieve.operators.indexing import neighbors_in_groups, prefix_sum_in_groups
from textsieve.operators.once import compute_once
from textsieve.storage import materialize, relative_to

WET_SUFFIX = ".warc.wet.gz"


def base_name(path_col) -> F.Column:
    c = F.col(path_col) if isinstance(path_col, str) else path_col
    return F.substring_index(c, "/", -1)


def split_record_rows(rows: DataFrame) -> DataFrame:
    """Records of files stored as rows of text in ``record_no`` order.

    A file's text is its rows joined in order.  Each row is split at lines
    that begin with the marker (a body line quoting it starts a new record).
    A row's first piece continues the previous row's last record unless the
    row starts with the marker right after a line break, and a CR ending one
    row with an LF opening the next is one line break.

    All of the ordering logic runs on a slim table of per-row flags and
    piece counts (a blocked lag for the previous and the next row, a blocked
    prefix sum for record numbers); the text itself is joined to the result
    once.  Only the rare records that span rows are regrouped.
    """
    rows = rows.where(F.col("record") != "")  # an empty row adds nothing, not even a line end
    raw = F.col("record")
    marker = wf.RECORD_MARKER
    slim = rows.select(
        "source_path",
        F.col("record_no").alias("_row_no"),
        F.struct(raw.endswith("\r").alias("cr"),
                 (raw.endswith("\n") | raw.endswith("\r")).alias("brk")).alias("_ending"),
        F.struct(raw.startswith(marker).alias("sm"), raw.startswith("\n" + marker).alias("slm"),
                 raw.startswith("\n").alias("slf")).alias("_opening"),
        F.size(wf.split_at_markers(raw)).cast("long").alias("_n_raw"),
    )
    slim = neighbors_in_groups(slim, ["source_path"], "_row_no", "_ending", "_opening")

    def starts_record(prev_ending, opening):
        """Whether a row opening after ``prev_ending`` starts a new record.
        A CR ending the previous row and an LF opening this one are one
        CRLF: the LF is dropped, and with it the empty piece before a
        marker."""
        joined = F.coalesce(prev_ending["cr"], F.lit(False)) & opening["slf"]
        marker_first = F.when(joined, opening["slm"]).otherwise(opening["sm"])
        return joined, prev_ending.isNull() | (marker_first & prev_ending["brk"])

    joined, new_record = starts_record(F.col("_prev"), F.col("_opening"))
    _, next_new = starts_record(F.col("_ending"), F.col("_next"))
    slim = slim.select(
        "source_path", "_row_no", F.col("_prev.brk").alias("_prev_break"), joined.alias("_joined"),
        (~new_record).alias("_cont"),
        (F.col("_next").isNotNull() & ~next_new).alias("_next_cont"),
        (F.col("_n_raw") - (joined & F.col("_opening.slm")).cast("long")).alias("_n"),
    ).withColumn("_starts", F.col("_n") - F.col("_cont").cast("long"))
    slim = prefix_sum_in_groups(slim, ["source_path"], "_row_no", "_starts", "_before")
    info = slim.select("source_path", "_row_no", "_before", "_cont", "_prev_break", "_joined", "_n",
                       "_next_cont")

    full = rows.select("source_path", F.col("record_no").alias("_row_no"), "record").join(
        info, ["source_path", "_row_no"])
    text = F.when(F.col("_joined"), raw.substr(F.lit(2), F.length(raw))).otherwise(raw)
    pieces = full.select(
        "source_path", "_row_no", "_before", "_cont", "_prev_break", "_n", "_next_cont",
        F.posexplode(wf.split_at_markers(text)).alias("_pos", "_text"),
    ).select(
        "source_path",
        "_row_no",
        "_pos",
        (F.col("_before") + F.col("_pos") - F.col("_cont").cast("long")).alias("record_no"),
        ((F.col("_cont") & (F.col("_pos") == 0))
         | (F.col("_next_cont") & (F.col("_pos") == F.col("_n") - 1))).alias("_spans"),
        # A continued piece follows the previous row's text: after a line
        # break (the previous row's dropped final LF) or directly.
        F.when(F.col("_cont") & (F.col("_pos") == 0) & F.col("_prev_break"), F.lit("\n"))
        .otherwise(F.lit("")).alias("_sep"),
        "_text",
    )
    single = pieces.where(~F.col("_spans")).select(
        "source_path", "record_no", F.col("_text").alias("record"))
    merged = pieces.where("_spans").groupBy("source_path", "record_no").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("_row_no", "_pos", "_sep", "_text"))),
                lambda p: F.concat(p["_sep"], p["_text"]),
            ),
            "",
        ).alias("record")
    )
    return single.unionByName(merged).select(
        "source_path",
        base_name("source_path").alias("source_file"),
        F.col("record_no").cast("long").alias("record_no"),
        "record",
    )


def wet_text_reader(reader, suffix: str = WET_SUFFIX, ignore_corrupt: bool = False):
    """Configure a batch or streaming text reader for WET files: the marker
    is the line separator, folders are searched recursively."""
    reader = (
        reader.format("text")
        .option("lineSep", "\n" + wf.RECORD_MARKER)
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*" + suffix)
    )
    if ignore_corrupt:
        reader = reader.option("ignoreCorruptFiles", "true")
    return reader


def read_wet_files(spark: SparkSession, root: str, suffix: str = WET_SUFFIX,
                   ignore_corrupt: bool = False) -> DataFrame:
    """Records of every gzip WET file under ``root`` (recursively).

    ``source_path`` is the file path relative to ``root``.  Bytes that are
    not valid UTF-8 are dropped (only rows holding such bytes go through a
    vectorized Python decoder).  A corrupt gzip file fails the read unless
    ``ignore_corrupt``, which keeps the records before the damage.  A gzip
    file cannot be split, so each file is read, and numbered, by one task.
    """
    chunks = wet_text_reader(spark.read, suffix, ignore_corrupt).load(root)
    return records_from_chunks(spark, chunks, root)


def records_from_chunks(spark: SparkSession, chunks: DataFrame, root: str, with_arrival: bool = False) -> DataFrame:
    """Record rows from text chunks read with ``wet_text_reader``.

    A gzip file is read whole by one task, so its chunks carry consecutive
    row ids; a chunk's position is its id minus the file's first id (a
    map-side minimum per file).  Chunks that hold a marker after a lone CR
    split further, and records are numbered with a blocked prefix sum, so no
    step gathers a whole file into one task after the read.  The chunks are
    written once with their ids; decompressing an archive is the costly part,
    and everything after works from that table.  ``with_arrival`` adds
    ``arrived``, the file's modification time."""
    arrival = [F.col("_metadata.file_modification_time").alias("arrived")] if with_arrival else []
    carried = ["arrived"] if with_arrival else []
    raw = materialize(chunks.select(
        _valid_utf8(F.col("value")).alias("value"),
        F.col("_metadata.file_path").alias("_path"),
        F.monotonically_increasing_id().alias("_mid"),
        *arrival,
    ), "wet-chunks")
    ends = raw.groupBy("_path").agg(F.min("_mid").alias("_first"), F.max("_mid").alias("_last"))
    located = raw.join(ends, "_path").withColumn("_chunk", F.col("_mid") - F.col("_first"))
    # The separator consumed the line break before every marker, and the
    # marker; both are put back, so a blank line before a marker is kept.
    text = F.concat(F.when(F.col("_chunk") == 0, "").otherwise(wf.RECORD_MARKER), F.col("value"),
                    F.when(F.col("_mid") == F.col("_last"), "").otherwise("\n"))
    pieces = located.select("_path", "_chunk", *carried, wf.split_at_markers(text).alias("_pieces")).withColumn(
        "_n", F.size("_pieces").cast("long"))
    counted = prefix_sum_in_groups(pieces, ["_path"], "_chunk", "_n", "_before")
    rel = relative_to(spark, root, F.col("_path"))
    exploded = counted.select(rel.alias("source_path"), "_before", *carried,
                              F.posexplode("_pieces").alias("_pos", "record"))
    return exploded.select(
        "source_path",
        base_name("source_path").alias("source_file"),
        (F.col("_before") + F.col("_pos")).cast("long").alias("record_no"),
        "record",
        *carried,
    )


def _valid_utf8(text: F.Column) -> F.Column:
    """``text`` without bytes that are not UTF-8; only texts that have any are
    sent to Python."""

    @F.pandas_udf("string")
    def decode_valid(b):
        return b.map(lambda v: None if v is None else bytes(v).decode("utf-8", errors="ignore"))

    valid = F.is_valid_utf8(text)
    return F.when(valid, text).otherwise(decode_valid(F.when(~valid, text.cast("binary"))))


def parse_records(records: DataFrame, record_col: str = "record",
                  normalized: bool = False) -> DataFrame:
    """Add ``warc_type``, ``url`` and ``body`` parsed from each record.
    ``normalized`` records already have LF line breaks and no final LF (the
    splitters' output); others are normalized first.

    The parse runs inside a one-row generator: filters on its outputs stay
    above it, so Catalyst cannot push them down and re-run the record-wide
    newline and split expressions inside each predicate."""
    rec = F.col(record_col) if normalized else wf.record_text(F.col(record_col))
    parts = wf.header_and_body(rec)
    headers = F.try_element_at(parts, F.lit(1))
    parsed = F.struct(
        wf.header_value(headers, "WARC-Type").alias("warc_type"),
        wf.header_value(headers, "WARC-Target-URI").alias("url"),
        wf.body_of(parts).alias("body"),
    )
    return compute_once(records, {"warc_type": parsed["warc_type"], "url": parsed["url"],
                                  "body": parsed["body"]})


def keep_conversions(parsed: DataFrame) -> DataFrame:
    """Records of type exactly ``conversion`` with a non-empty URL."""
    return parsed.where(
        (F.col("warc_type") == "conversion") & F.col("url").isNotNull() & (F.col("url") != "")
    )


def extract_documents(records: DataFrame, min_chars: int = 200, max_chars: int = 4000,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw documents of split records (``split_record_rows`` or
    ``read_wet_files`` output): conversions with a URL, bounded text.
    ``carry`` names further columns to keep."""
    parsed = parse_records(records, normalized=True)
    docs = bound_text(keep_conversions(parsed), "body", min_chars, max_chars)
    return docs.select("source_path", "source_file", "record_no", "url", "text", "text_len", *carry)


def cap_per_file(docs: DataFrame, max_docs: int) -> DataFrame:
    """At most ``max_docs`` documents per file, the first in file order.

    A document's rank in its file is the number of documents before it,
    a blocked prefix count over ``record_no`` (unique within a file), so a
    file holding a third of all documents is never ranked by one task."""
    if max_docs <= 0:
        return docs.limit(0)
    ones = docs.withColumn("_one", F.lit(1).cast("long"))
    ranked = prefix_sum_in_groups(ones, ["source_path"], "record_no", "_one", "_rank")
    return ranked.where(F.col("_rank") < F.lit(max_docs)).drop("_one", "_rank")


def ingest_counts(files: DataFrame, records: DataFrame, docs: DataFrame) -> DataFrame:
    """Per listed file: records scanned and documents written; files that
    yield nothing show 0.  Both counts come from one tagged aggregation."""
    tagged = records.select("source_path", F.lit(0).alias("_k")).unionByName(
        docs.select("source_path", F.lit(1).alias("_k"))
    )
    counts = tagged.groupBy("source_path").agg(
        F.count(F.when(F.col("_k") == 0, 1)).alias("records_scanned"),
        F.count(F.when(F.col("_k") == 1, 1)).alias("docs_written"),
    )
    listed = files.select(F.col("object_path").alias("source_path"))
    return listed.join(counts, "source_path", "left").select(
        "source_path",
        F.coalesce("records_scanned", F.lit(0)).cast("long").alias("records_scanned"),
        F.coalesce("docs_written", F.lit(0)).cast("long").alias("docs_written"),
    )
