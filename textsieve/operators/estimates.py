"""Estimate a crawl's duplication from a sample of its files.

Each file is drawn by itself, large ones with a higher chance, and every text
of a drawn file is read.  A text in files drawn with chances ``p`` counts as
``1 - product(-(1 - p) / p)`` distinct texts: over all possible samples that
averages to one, however many files hold it.  No chance is under a half, which
keeps every term between 0 and 2.

The error bounds add up what each file's presence changes in the estimate.
That is never less than the true variance on average.  They assume many files:
from a handful, they miss more often than one time in twenty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.operators.exact import text_key

LEAST_CHANCE = 0.5
BOUND = 1.96  # standard errors on either side: 95%


def draw_files(files: DataFrame, seed: int = 0) -> DataFrame:
    """``source_file`` and ``chance`` of the drawn ones among ``files``
    (``source_file``, ``size``).  A file of average size or less has the least
    chance, one of twice the average is always drawn."""
    average = files.agg(F.avg("size").alias("average"))
    chance = F.least(F.lit(1.0), F.greatest(F.lit(LEAST_CHANCE), F.try_divide(LEAST_CHANCE * F.col("size"), "average")))
    at = F.shiftrightunsigned(F.xxhash64("source_file", F.lit(seed)), 11) / F.lit(2.0**53)
    return files.join(F.broadcast(average)).withColumn("chance", chance).filter(at < F.col("chance")).select("source_file", "chance")


def duplicate_share(docs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """One row (or one for each value of ``by``): the estimated number of
    ``docs`` and ``distinct_docs`` of the whole crawl, the ``duplicate_share``
    and its bounds ``low`` and ``high``.  ``docs`` are all documents of the
    drawn files: ``source_file``, its ``chance``, and ``text_norm``.  Without
    documents, shares and bounds are NULL."""
    odds = (1 - F.col("chance")) / F.col("chance")
    held = (docs.groupBy(*by, "source_file", "chance", text_key()).agg(F.count(F.lit(1)).alias("n"))
            .withColumn("log_odds", F.when(F.col("chance") < 1, F.log(odds)).otherwise(0.0)))
    texts = held.groupBy(*by, "_key").agg(F.count(F.lit(1)).alias("files"), F.count_if(F.col("chance") == 1).alias("sure"),
                                          F.sum("log_odds").alias("all_odds"))
    sign = F.when(F.col("files") % 2 == 0, -1.0).otherwise(1.0)  # of the other files' product
    others = F.when(F.col("sure") > F.when(F.col("chance") == 1, 1).otherwise(0), 0.0).otherwise(
        sign * F.exp(F.col("all_odds") - F.col("log_odds")))
    product = F.when(F.col("sure") > 0, 0.0).otherwise(-sign * F.exp("all_odds"))
    files = (held.join(texts, [*by, "_key"]).groupBy(*by, "source_file", "chance")
             .agg((F.sum("n") / F.col("chance")).alias("docs"), (F.sum(others) / F.col("chance")).alias("change"),
                  F.sum((1 - product) / F.col("files")).alias("distinct_docs")))
    # The squared error of a share s is the sum of (change - s * docs)^2, taken apart.
    weight = 1 - F.col("chance")
    sums = files.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sampled_files"), F.sum("docs").alias("docs"), F.sum("distinct_docs").alias("distinct_docs"),
        F.sum(weight * F.col("change") ** 2).alias("cc"), F.sum(weight * F.col("change") * F.col("docs")).alias("cd"),
        F.sum(weight * F.col("docs") ** 2).alias("dd"))
    unique = F.try_divide("distinct_docs", "docs")
    error = F.try_divide(F.sqrt(F.greatest(F.lit(0.0), F.col("cc") - 2 * unique * F.col("cd") + unique**2 * F.col("dd"))), "docs")
    inside = lambda share: F.when(share.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), share)))
    return sums.select(*by, "sampled_files", "docs", "distinct_docs", inside(1 - unique).alias("duplicate_share"),
                       inside(1 - unique - BOUND * error).alias("low"), inside(1 - unique + BOUND * error).alias("high"))
