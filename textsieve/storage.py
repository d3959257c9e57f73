"""Where a job keeps intermediate results.

Stages that several outputs share are materialized once as a Parquet table
in the shared folder the cluster names in ``spark.checkpoint.dir``.  That
cuts lineage, so a lost executor recomputes from the written table instead
of re-running the whole job, and numbering that depends on partitioning is
fixed once instead of re-derived per consumer.  Writing Parquet (rather than
an RDD checkpoint) computes the stage once, compresses it, and lets each
consumer read only the columns it needs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())
DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; fails when none is set."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "stage", lasting: bool = False) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    return the table read back.  A ``lasting`` one outlives the innermost
    ``passing_stages`` block."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    blocks = _passing.get()[:-1] if lasting else _passing.get()
    if blocks:
        blocks[-1].append(path)
    before = spark.conf.get(DROP_SHUFFLE_FILES, None)
    spark.conf.set(DROP_SHUFFLE_FILES, "true")  # the table replaces them
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLE_FILES)
        else:
            spark.conf.set(DROP_SHUFFLE_FILES, before)
    return spark.read.parquet(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Remove the stages that ``materialize`` writes inside the block at its
    end.  For work whose result is stored elsewhere by then, such as a
    stream's batch."""
    made: list[str] = []
    token = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(token)
        for path in made:
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def relative_to(spark: SparkSession, root: str, uri: Column) -> Column:
    """Path of ``uri`` (a file URI from Spark's file metadata, URL-encoded)
    relative to ``root``, compared on the decoded path part so any scheme
    spelling of the root matches."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    root_part = str(fs.makeQualified(path).toUri().getPath()).rstrip("/") + "/"
    decoded = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    at = F.locate(root_part, decoded)
    return F.when(at > 0, decoded.substr(at + F.lit(len(root_part)), F.length(decoded))).otherwise(decoded)
