"""The dashboard's figures, kept up to date as crawls are published.

Each crawl leaves a small summary: its rows by domain and by date, and the sum
of its text lengths.  Summaries add up, distinct domains and dates included, so
the figures over any number of crawls are exact and old rows are not read again.
Publishing a crawl again replaces its summary.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SUMMARY = "section string, item string, n bigint, total bigint, crawl_id string"


def summarize(rows: DataFrame) -> DataFrame:
    """Counts of published ``rows`` by section and item; ``total`` is the sum
    of the text lengths that ``n`` rows have."""
    def counted(section: str, item: Column, total: Column) -> DataFrame:
        return rows.filter(item.isNotNull()).groupBy(F.lit(section).alias("section"), item.alias("item")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(total).cast("bigint").alias("total"))

    length = F.when(F.col("text_len").isNotNull(), "length")
    parts = [counted("rows", F.lit("all"), F.lit(0)), counted("domain", F.col("domain"), F.lit(0)),
             counted("date", F.col("crawl_date").cast("string"), F.lit(0)), counted("text", length, F.col("text_len"))]
    return reduce(DataFrame.unionByName, parts)


def add_crawl(rows: DataFrame, crawl_id: str, path: str) -> None:
    """Summarize a crawl's rows under ``path``, in place of any earlier
    summary of that crawl."""
    (summarize(rows).withColumn("crawl_id", F.lit(crawl_id)).write.partitionBy("crawl_id")
     .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))


def figures(spark: SparkSession, path: str, top: int = 15) -> DataFrame:
    """(section, item, value) of the headline figures, the ``top`` domains and
    the documents of each date, over all crawls summarized."""
    sums = (spark.read.schema(SUMMARY).parquet(path).groupBy("section", "item")
            .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    of = lambda section, value: F.sum(F.when(F.col("section") == section, value))
    headline = sums.agg(F.coalesce(of("rows", F.col("n")), F.lit(0)).cast("double").alias("total_docs"),
                        F.coalesce(of("domain", F.lit(1)), F.lit(0)).cast("double").alias("unique_domains"),
                        F.coalesce(of("date", F.lit(1)), F.lit(0)).cast("double").alias("crawl_dates"),
                        (of("text", F.col("total")) / of("text", F.col("n"))).alias("avg_text_length"))
    summary = headline.unpivot([], headline.columns, "item", "value").select(F.lit("summary").alias("section"), "item", "value")
    part = lambda section, name: sums.filter(F.col("section") == section).select(
        F.lit(name).alias("section"), "item", F.col("n").cast("double").alias("value"))
    domains = part("domain", "top_domain").orderBy(F.desc("value"), "item").limit(top)
    return summary.unionByName(domains).unionByName(part("date", "date"))
