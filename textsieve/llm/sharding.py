"""Deal records into shards of nearly equal size.

Records are ranged by a key under which copies lie together.  A sample of the
keys, in which larger records are more likely, gives cuts between ranges of
about equal size.  A range that is too large for one task all the same is
subdivided by a hash.  Within each part records have exact running sizes, so a
record's place in the whole says which shard it belongs to.

A record over 1/64 of a shard's share could unbalance it.  There are at most 64
such records a shard, so they are dealt first, each to the shard with the least
so far, and the ranges fill up what is left.  The largest shard exceeds the
smallest by about that 1/64, unless single records are larger than a share.

Every record moves once.  Defined results: a NULL text counts as an empty one;
records that are equal in id and text are interchangeable; columns called
``shard``, ``slot`` or ``record_size`` are replaced; no records give no rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.storage import materialize

LARGE = 64  # records over 1/64 of a share are dealt one by one
RANGES = 8  # ranges a shard
SAMPLED = 64  # sampled keys a range
PART_BYTES = 64 << 20
FRAME_BYTES = 8  # what a record takes besides its text
ID_BITS = (1 << 24) - 1


def record_size(text: str) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + FRAME_BYTES


def record_key(record_id: str, text: str) -> Column:
    """Hash of the text, then of the id: copies lie together, but can be cut apart."""
    return (F.xxhash64(text).bitwiseAND(F.lit(~ID_BITS))
            .bitwiseOR(F.xxhash64(record_id, F.lit("id")).bitwiseAND(F.lit(ID_BITS))))


def cuts_below(cuts: list[int], value: Column, passed: int = 0) -> Column:
    """How many of the sorted ``cuts`` are at most ``value``, by halving."""
    if not cuts:
        return F.lit(passed)
    middle = len(cuts) // 2
    return F.when(value < F.lit(cuts[middle]), cuts_below(cuts[:middle], value, passed)).otherwise(
        cuts_below(cuts[middle + 1:], value, passed + middle + 1))


def deal_large(records: list[tuple[int, int]], shards: int) -> tuple[dict[int, int], list[int]]:
    """The shard of each key of ``records`` (size, key), and the shards' loads."""
    chosen, loads = {}, [0] * shards
    for size, key in sorted(records, reverse=True):
        shard = chosen.setdefault(key, min(range(shards), key=loads.__getitem__))  # equal records stay together
        loads[shard] += size
    return chosen, loads


def fill_up(loads: list[int], rest: int) -> list[int]:
    """How much of ``rest`` each shard takes so that all end at one level;
    those above it take nothing."""
    level, below = 0.0, sorted(loads)
    for n in range(1, len(below) + 1):
        level = (rest + sum(below[:n])) / n
        if n == len(below) or level <= below[n]:
            break
    return [max(0, round(level - load)) for load in loads]


def literals(values: list[int], kind: str = "bigint") -> Column:
    return F.array(*[F.lit(v) for v in values]).cast(f"array<{kind}>")


def shard_records(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` plus ``record_size``, ``shard`` (from 0) and ``slot``, the
    record's place in its shard (from 0, without gaps)."""
    size, key = record_size(text_col), record_key(id_col, text_col)
    measured = materialize(docs.select(size.alias("size"), key.alias("key")), "record-sizes")
    total = measured.agg(F.sum("size")).first()[0] or 0
    is_large = F.col("size") > total // (shards * LARGE)
    large, loads = deal_large([tuple(r) for r in measured.filter(is_large).collect()], shards)

    # Ranges of about equal size, from sampled keys.
    small, ranges = measured.filter(~is_large), shards * RANGES
    chance = F.col("size") * F.lit(ranges * SAMPLED / max(total, 1))
    sample = small.filter(F.pmod(F.xxhash64("key", F.lit("sample")), F.lit(1 << 40)) < chance * F.lit(1 << 40))
    keys = sorted(r.key for r in sample.select("key").collect())
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)}) if keys else []
    counted = {r[0]: r for r in small.groupBy(cuts_below(cuts, F.col("key")).alias("range"))
               .agg(F.sum("size"), F.count(F.lit(1))).collect()}
    sizes = [counted[i][1] if i in counted else 0 for i in range(len(cuts) + 1)]
    counts = [counted[i][2] if i in counted else 0 for i in range(len(cuts) + 1)]

    # Move every record to its part, and add up sizes there.
    parts = F.element_at(literals([s // PART_BYTES + 1 for s in sizes]), F.col("range") + 1)
    own = F.try_element_at(F.create_map(*[F.lit(v) for pair in large.items() for v in pair]), F.col("key")) if large else F.lit(None)
    rows = docs.select(F.struct(*docs.columns).alias("record"), size.alias("size"), key.alias("key"))
    rows = rows.withColumn("own", F.when(is_large, own).cast("int"))
    rows = rows.withColumn("range", F.when(F.col("own").isNull(), cuts_below(cuts, F.col("key"))))
    rows = rows.withColumn("part", F.when(F.col("own").isNull(), F.pmod(F.xxhash64("key", F.lit("part")), parts))
                           .otherwise(-1 - F.col("own")))
    before = Window.partitionBy("range", "part").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select("record", "size", "own", "range", "part",
                       F.coalesce(F.sum("size").over(before), F.lit(0)).alias("byte"),
                       F.count(F.lit(1)).over(before).alias("row"))
    rows = materialize(rows, "ranged-records")

    earlier = Window.partitionBy("range").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.filter("own is null").groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("n"))
              .select("range", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("first_byte"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first_row")))
    at = lambda values, place: F.element_at(literals(values), place + 1)
    byte = F.col("byte") + F.col("first_byte") + at([0, *accumulate(sizes)], F.col("range"))
    row = F.col("row") + F.col("first_row") + at([0, *accumulate(counts)], F.col("range"))
    ends = list(accumulate(fill_up(loads, sum(sizes))))[:-1]
    shard = F.coalesce("own", cuts_below(ends, byte + F.col("size") / 2))
    placed = rows.join(starts, ["range", "part"], "left").select(
        "record", "size", "own", shard.alias("shard"), F.coalesce(row, F.col("row")).alias("row"))

    # The first place of each shard's ranged records, less its large ones before them.
    found = {r[0]: r for r in placed.groupBy("shard").agg(
        F.min(F.when(F.col("own").isNull(), F.col("row"))), F.count("own")).collect()}
    shift = [found[s][2] - (found[s][1] or 0) if s in found else 0 for s in range(shards)]
    slot = F.col("row") + F.when(F.col("own").isNull(), at(shift, F.col("shard"))).otherwise(0)
    added = {"record_size": F.col("size"), "shard": F.col("shard"), "slot": slot}
    kept = [F.col("record")[c].alias(c) for c in docs.columns if c not in added]
    return placed.select(*kept, *[value.alias(name) for name, value in added.items()])
