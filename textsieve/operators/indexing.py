"""Dense row numbers and in-order prefix sums without a global window.

``Window.orderBy(...)`` with no partition key pulls every row into one task.
Instead the rows are range-partitioned by a global sort (Spark samples the
keys, so one heavy key value does not fill one partition), each partition
counts its rows, and a running total over those per-partition counts gives
every partition its offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.storage import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in 33 bits


def sort_globally(df: DataFrame, order: list[Column], range_order: list[Column]) -> DataFrame:
    """``df.orderBy(*order)`` whose range partitioning samples ``range_order``
    instead, the leading keys of the order, so long texts in the last ones
    never travel to the driver as range samples."""
    return df.repartitionByRange(*range_order).sortWithinPartitions(*order)


def with_row_index(df: DataFrame, order: list[Column], name: str, start: int = 0,
                   range_order: list[Column] | None = None) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order``; dense and independent
    of the input partitioning.  Rows equal in every sort key are
    interchangeable.

    ``range_order`` may name the leading sort keys for the range partitioning,
    whose key samples travel to the driver: rows are ranged by those and
    sorted by all keys within each partition.  The global order stays exact,
    since rows with equal leading keys share a partition.

    The sorted rows are materialized once, because the numbering depends on
    how the sort partitioned them.  As ``RDD.zipWithIndex`` does, one small
    job then brings the row count of each partition (one number per
    partition, never row data) to the driver; the offsets become a literal
    array, so every consumer reads the table and adds two numbers."""
    ranged = df.orderBy(*order) if range_order is None else sort_globally(df, order, range_order)
    sorted_rows = ranged.withColumn("_ix_mid", F.monotonically_increasing_id())
    sorted_rows = materialize(sorted_rows, "row-index")
    part = F.shiftright(F.col("_ix_mid"), _POS_BITS)
    pos = F.col("_ix_mid") - F.shiftleft(part, _POS_BITS)
    sizes = {
        r["_ix_part"]: r["_ix_n"]
        for r in sorted_rows.groupBy(part.alias("_ix_part"))
        .agg(F.count(F.lit(1)).alias("_ix_n"))
        .collect()
    }
    offsets, total = [], start
    for p in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(p, 0)
    if not offsets:
        return sorted_rows.select(F.lit(start).cast("long").alias(name), *df.columns)
    table = F.array(*[F.lit(o).cast("long") for o in offsets])
    index = F.element_at(table, (part + 1).cast("int")) + pos
    return sorted_rows.select(index.alias(name), *df.columns)


def prefix_sum_in_groups(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    value_col: str,
    name: str,
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``name`` = sum of ``value_col`` over earlier rows of the same group
    in ``order_col`` order (exclusive prefix sum).

    ``order_col`` must be a non-negative integer unique within a group, such as
    a record position in a file.  Rows are cut into blocks of ``block_rows``
    consecutive positions: a window inside each block handles a bounded number
    of rows, and a second window runs over one total per block, so even a
    group holding a third of all rows never lands whole in one task.
    """
    block = F.floor(F.col(order_col) / F.lit(block_rows))
    with_block = df.withColumn("_ps_block", block)
    keys = group_cols + ["_ps_block"]
    in_block = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    with_local = with_block.withColumn(
        "_ps_local", F.coalesce(F.sum(value_col).over(in_block), F.lit(0)).cast("long")
    )
    totals = with_block.groupBy(*keys).agg(F.sum(value_col).alias("_ps_total"))
    before = Window.partitionBy(*group_cols).orderBy("_ps_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    block_offsets = totals.select(
        *keys,
        F.coalesce(F.sum("_ps_total").over(before), F.lit(0)).cast("long").alias("_ps_offset"),
    )
    joined = with_local.join(block_offsets, keys)
    return joined.withColumn(name, F.col("_ps_offset") + F.col("_ps_local")).drop(
        "_ps_block", "_ps_local", "_ps_offset"
    )


def neighbors_in_groups(
    df: DataFrame,
    group_cols: list[str],
    order_col: str,
    prev_col: str,
    next_col: str,
    block_rows: int = 4096,
) -> DataFrame:
    """Add ``_prev`` = ``prev_col`` of the previous row and ``_next`` =
    ``next_col`` of the next row of the same group in ``order_col`` order
    (NULL at the ends), without a window over a whole group: lag and lead
    inside blocks of ``block_rows`` positions, and at block edges the last
    and first values of the nearest earlier and later blocks."""
    block = F.floor(F.col(order_col) / F.lit(block_rows))
    with_block = df.withColumn("_nb_block", block)
    keys = group_cols + ["_nb_block"]
    in_block = Window.partitionBy(*keys).orderBy(order_col)
    local = (
        with_block.withColumn("_nb_lag", F.lag(prev_col).over(in_block))
        .withColumn("_nb_lead", F.lead(next_col).over(in_block))
        .withColumn("_nb_rn", F.row_number().over(in_block))
        .withColumn("_nb_cnt", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    )
    edges = with_block.groupBy(*keys).agg(
        F.max_by(prev_col, order_col).alias("_nb_last"),
        F.min_by(next_col, order_col).alias("_nb_first"),
    )
    across = Window.partitionBy(*group_cols).orderBy("_nb_block")
    carried = edges.select(
        *keys,
        F.lag("_nb_last").over(across).alias("_nb_carry_prev"),
        F.lead("_nb_first").over(across).alias("_nb_carry_next"),
    )
    joined = local.join(carried, keys)
    prev = F.when(F.col("_nb_rn") == 1, F.col("_nb_carry_prev")).otherwise(F.col("_nb_lag"))
    nxt = F.when(F.col("_nb_rn") == F.col("_nb_cnt"), F.col("_nb_carry_next")).otherwise(F.col("_nb_lead"))
    return joined.withColumn("_prev", prev).withColumn("_next", nxt).drop(
        "_nb_block", "_nb_lag", "_nb_lead", "_nb_rn", "_nb_cnt", "_nb_carry_prev", "_nb_carry_next")
