"""Parquet datasets and catalog tables of the job's outputs.

Outputs are written straight to their destination with Spark's committer:
``overwrite`` replaces a dataset, ``append`` adds files beside the old ones.
Reads always pass the declared schema, so all-NULL partition columns keep
their types and an existing empty dataset yields typed empty rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve import schemas
from textsieve.operators.outputs import conform, with_wrong_columns
from textsieve.sources import versions
from textsieve.storage import materialize


class NoParquetFilesError(FileNotFoundError):
    """Raised when a prefix holds no Parquet file to read."""


def output_paths(base: str, crawl_id: str) -> dict[str, str]:
    root = f"{base.rstrip('/')}/{crawl_id}"
    return {"final_docs": f"{root}/final_docs", "duplicate_audit": f"{root}/duplicate_audit"}


def write_outputs(final: DataFrame, audit: DataFrame, base: str, crawl_id: str,
                  mode: str = "overwrite") -> dict[str, str]:
    """Write ``final_docs`` and ``duplicate_audit`` under ``<base>/<crawl>/``.
    Empty inputs still write a readable dataset with the schema."""
    paths = output_paths(base, crawl_id)
    conform(final, schemas.FINAL_DOCS).write.mode(mode).parquet(paths["final_docs"])
    conform(audit, schemas.DUPLICATE_AUDIT).write.mode(mode).parquet(paths["duplicate_audit"])
    return paths


def write_partitioned(final: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``final_docs`` with one folder per ``crawl_date``."""
    conform(final, schemas.FINAL_DOCS).write.mode(mode).partitionBy("crawl_date").parquet(path)


def parquet_files(spark: SparkSession, path: str) -> tuple[list[str], bool]:
    """Qualified paths of the ``.parquet`` files under ``path`` (a listing of
    file names only, as Spark's own file index does), and whether a
    committed-job marker is there (an existing dataset, perhaps empty)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return [], False
    found, committed = [], False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath()
        inside = name.toString()[len(fs.makeQualified(p).toString()):].split("/")[1:-1]
        if any(folder.startswith(("_", ".")) for folder in inside):
            continue  # files of a write that never committed
        if name.getName().endswith(".parquet"):
            found.append(name.toString())
        elif name.getName() == "_SUCCESS":
            committed = True
    return found, committed


def _dataset_root(file_path: str, partition_col: str) -> str:
    parent = file_path.rsplit("/", 1)[0]
    marker = f"/{partition_col}="
    return parent.split(marker, 1)[0] if marker in parent else parent


def read_outputs(spark: SparkSession, path: str, schema: T.StructType = schemas.FINAL_DOCS,
                 partition_col: str = "crawl_date") -> DataFrame:
    """Every ``.parquet`` file under ``path`` with the declared schema and
    column order.  Datasets may be flat or have one folder per
    ``partition_col``, even side by side under one prefix: each dataset root
    is read with its own base path, so the value comes from the file or from
    the folder name.  No Parquet file under the prefix is an error, except
    for a committed dataset with no rows (a partitioned write of no rows
    leaves only its commit marker), which reads as typed empty rows."""
    files, committed = parquet_files(spark, path)
    if not files and committed:
        return spark.createDataFrame([], schema)
    if not files:
        raise NoParquetFilesError(f"no .parquet file under {path}")
    by_root: dict[str, list[str]] = {}
    for f in files:
        by_root.setdefault(_dataset_root(f, partition_col), []).append(f)
    parts = [
        spark.read.schema(schema).option("basePath", root).parquet(*fs)
        for root, fs in sorted(by_root.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_table(spark: SparkSession, df: DataFrame, table: str, database: str | None = None,
               write_mode: str = "overwrite", partition_field: str | None = "crawl_date",
               location: str | None = None) -> DataFrame:
    """Load ``df`` into a versioned catalog table, creating its database if
    missing.  ``overwrite`` replaces all rows, ``append`` adds rows; partitioned
    by ``partition_field`` unless it is empty; rows lie in fresh folders under
    ``location``, by default in the warehouse, so files that a stopped load left
    behind are never in the way.  Returns the table's row count."""
    name = versions.qualified(table, database)
    if database is not None:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if write_mode == "append" and spark.catalog.tableExists(name):
        versions.append(spark, df, name)
    else:
        versions.load(spark, df, name, location, partition_field)
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))


def read_table_rows(spark: SparkSession, table: str) -> DataFrame:
    return conform(spark.table(table), schemas.FINAL_DOCS)


def cluster_table(spark: SparkSession, df: DataFrame, table: str, location_root: str,
                  partitions: int | None = None) -> str:
    """Make ``df`` the rows of ``table``, partitioned by ``crawl_date`` and
    sorted by (domain, crawl_id) within each date, so Parquet min/max
    statistics let a lookup skip most files.  Returns the new files' folder."""
    segment = versions.write_segment(spark, df, table, location_root, True, partitions)
    return versions.commit(spark, table, "cluster", [segment], location_root).segments[0].location


def repair_table(spark: SparkSession, table: str, location_root: str) -> str:
    """Repair a table after faulty loads: rows with wrong derived columns go to
    quarantine with those columns' names, repeated rows become one, and the
    table switches to the result at once.  Returns the quarantine's path, a new
    folder under ``location_root``."""
    checked = materialize(with_wrong_columns(read_table_rows(spark, table)), "checked-rows")
    quarantine = f"{location_root.rstrip('/')}/quarantine-{uuid.uuid4().hex}"
    sound = F.size("wrong_columns") == 0
    checked.filter(~sound).write.parquet(quarantine)
    rows = checked.filter(sound).drop("wrong_columns").distinct()
    segment = versions.write_segment(spark, rows, table, location_root, clustered=True)
    versions.commit(spark, table, "repair", [segment], location_root)
    return quarantine


def lookup_docs(docs: DataFrame, domain: str, crawl_id: str, crawl_date=None) -> DataFrame:
    """Rows of one domain and crawl (and date, when given).  Over a table
    written by ``cluster_table`` the date filter prunes partitions and the
    domain filter skips files by their statistics."""
    cond = (F.col("domain") == F.lit(domain)) & (F.col("crawl_id") == F.lit(crawl_id))
    if crawl_date is not None:
        cond = cond & (F.col("crawl_date") == F.lit(crawl_date).cast("date"))
    return docs.where(cond)
