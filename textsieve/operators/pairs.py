"""Pairs of members that share a group, with hot groups split into tiles.

Both similarity searches reduce to "every pair of documents that share a key"
(an LSH band value, or a shingle in a prefix).  A plain self-join on the key
sends a hot key to one task.  Here a group of n members with n above
``tile_rows`` is cut into t = ceil(n / tile_rows) salted slices; every
unordered pair of slices (u <= v) becomes its own join key, so the n^2/2
comparisons of one hot group spread over t(t+1)/2 tasks.  Each member is
copied t + 1 times, and each unordered pair of members is produced once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pairs_in_groups(
    members: DataFrame,
    group_cols: list[str],
    id_col: str,
    tile_rows: int,
    carry: list[str] | None = None,
) -> DataFrame:
    """Unordered pairs (``a`` < ``b``) of ``id_col`` values that share all of
    ``group_cols``.  ``carry`` columns come along as ``<col>_a``/``<col>_b``.
    The same pair may come from several groups; callers deduplicate."""
    carry = carry or []
    sizes = (
        members.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_pg_n"))
        .filter(F.col("_pg_n") > 1)
        .select(*group_cols, F.ceil(F.col("_pg_n") / F.lit(tile_rows)).cast("int").alias("_pg_t"))
    )
    m = members.join(sizes, group_cols).withColumn(
        "_pg_salt", F.pmod(F.xxhash64(F.col(id_col), F.lit(7)), F.col("_pg_t")).cast("int")
    )
    # As the lower slice u = salt the member meets slices v >= u; as the
    # upper slice v = salt it meets slices u <= v.
    left = m.select(
        *group_cols,
        F.col("_pg_salt").alias("_pg_u"),
        F.explode(F.sequence(F.col("_pg_salt"), F.col("_pg_t") - 1)).alias("_pg_v"),
        F.col(id_col).alias("_pg_id_l"),
        *[F.col(c).alias(f"{c}_l") for c in carry],
    )
    right = m.select(
        *group_cols,
        F.explode(F.sequence(F.lit(0), F.col("_pg_salt"))).alias("_pg_u"),
        F.col("_pg_salt").alias("_pg_v"),
        F.col(id_col).alias("_pg_id_r"),
        *[F.col(c).alias(f"{c}_r") for c in carry],
    )
    keys = group_cols + ["_pg_u", "_pg_v"]
    joined = left.join(right, keys).filter(
        (F.col("_pg_u") < F.col("_pg_v")) | (F.col("_pg_id_l") < F.col("_pg_id_r"))
    ).filter(F.col("_pg_id_l") != F.col("_pg_id_r"))
    l_first = F.col("_pg_id_l") < F.col("_pg_id_r")
    out = [
        F.when(l_first, F.col("_pg_id_l")).otherwise(F.col("_pg_id_r")).alias("a"),
        F.when(l_first, F.col("_pg_id_r")).otherwise(F.col("_pg_id_l")).alias("b"),
    ]
    for c in carry:
        out.append(F.when(l_first, F.col(f"{c}_l")).otherwise(F.col(f"{c}_r")).alias(f"{c}_a"))
        out.append(F.when(l_first, F.col(f"{c}_r")).otherwise(F.col(f"{c}_l")).alias(f"{c}_b"))
    return joined.select(*out)
