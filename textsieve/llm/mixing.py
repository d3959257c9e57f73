"""Draw a training mix: sources in target proportions, up to a token budget.

Documents hang in a tree, for example domain, language, source.  Every node
has a weight among its siblings.  The budget is handed down from the root: a
node gets its share, but no more than its documents can give in ``epochs``
passes; what it cannot use goes to its siblings, and only what all of them
cannot use goes to the siblings of their parent.

Each leaf then reads its documents in a seeded order, a new one for each
epoch, and stops before the document that would exceed its budget.  Whole
epochs need no order, and in the last one a cut in the order of hashes is
found from token sums, so rows are selected by a filter: no leaf is sorted or
gathered, however large.

Defined results: tokens are runs of anything but ASCII white space; a document
without any is taken where the order passes it; NULL is a branch like any
other; rows equal in id are taken or left together; leaves without tokens,
or with a weight of 0 above them, give nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm.columns import numbered
from textsieve.storage import materialize

CUT_BITS = 16


@dataclass(frozen=True)
class Level:
    """One level of the tree: the column that names its nodes and their
    weights; nodes not listed weigh ``other``."""

    column: str
    weights: dict[str, float] = field(default_factory=dict)
    other: float = 1.0

    def weight(self, name: Column) -> Column:
        if not self.weights:
            return F.lit(float(self.other))
        table = F.create_map(*[F.lit(x) for pair in self.weights.items() for x in pair])
        return F.coalesce(F.try_element_at(table, F.coalesce(name, F.lit(""))), F.lit(self.other)).cast("double")


def leaf_budgets(supply: DataFrame, levels: list[Level], budget: float, epochs: int) -> DataFrame:
    """``path``, ``tokens`` and ``budget`` of every leaf of ``supply``
    (``path``: one name per level; ``tokens``)."""
    parents = supply.select(F.array().cast("array<string>").alias("parent")).distinct().withColumn("given", F.lit(float(budget)))
    for depth, level in enumerate(levels, 1):
        children = (supply.groupBy(F.slice("path", 1, depth).alias("node"))
                    .agg((F.sum("tokens") * epochs).cast("double").alias("room"))
                    .withColumn("weight", level.weight(F.element_at("node", depth)))
                    .filter("weight > 0 and room > 0")
                    .withColumn("parent", F.slice("node", 1, depth - 1)).join(parents, "parent"))
        # In order of room per weight the nodes fill up one after the other.
        # The share that is left for a unit of weight is largest where the
        # first node does not fill up; that is the level for all others.
        filling = Window.partitionBy("parent").orderBy(F.col("room") / F.col("weight"), "node")
        before = filling.rowsBetween(Window.unboundedPreceding, -1)
        rest = filling.rowsBetween(0, Window.unboundedFollowing)
        unit = (F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
        parents = (children.withColumn("unit", unit)
                   .withColumn("unit", F.max("unit").over(Window.partitionBy("parent")))
                   .select(F.col("node").alias("parent"),
                           F.least("room", F.greatest(F.lit(0.0), F.col("unit")) * F.col("weight")).alias("given")))
    return supply.join(parents.withColumnRenamed("parent", "path"), "path").select(
        "path", "tokens", F.floor(F.col("given") + 1e-6).alias("budget"))


def draw(docs: DataFrame, levels: list[Level], budget_share: float = 1.0, epochs: int = 2, seed: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` in the target mix, plus ``epoch`` (from 0): a row comes once
    for each epoch that takes it.  The budget is ``budget_share`` of all
    tokens of ``docs``."""
    names = docs.columns
    docs, name = numbered(docs)
    id_col, text_col = name(id_col), name(text_col)
    path = F.array(*[F.col(name(level.column)).cast("string") for level in levels])
    tokens = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    slim = materialize(docs.select(path.alias("path"), F.col(id_col).alias("id"), tokens.alias("tokens")), "tokens")
    supply = materialize(slim.groupBy("path").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0"), "supply")
    total = supply.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    plan = leaf_budgets(supply, levels, total * budget_share, epochs).select(
        "path", F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("whole"),
        (F.col("budget") % F.col("tokens")).alias("left"))
    plan = materialize(plan, "leaves")
    turn = lambda id_: F.xxhash64(F.lit(seed), F.col("whole"), id_)  # place in the leaf's last epoch
    group = F.shiftright(F.col("turn"), 64 - CUT_BITS)
    # The group of hashes in which the leaf's last epoch ends, then the hash.
    turned = slim.join(plan, "path").select("path", "left", "tokens", turn(F.col("id")).alias("turn")).withColumn("group", group)
    so_far = Window.partitionBy("path").orderBy("group")
    ends = (turned.groupBy("path", "left", "group").agg(F.sum("tokens").alias("tokens"))
            .withColumn("sum", F.sum("tokens").over(so_far)).filter(F.col("sum") > F.col("left"))
            .groupBy("path").agg(F.min(F.struct("group", (F.col("left") - F.col("sum") + F.col("tokens")).alias("left"))).alias("end"))
            .select("path", F.col("end.group").alias("group"), F.col("end.left").alias("left")))
    in_group = Window.partitionBy("path").orderBy("turn")
    cuts = (turned.drop("left").join(ends, ["path", "group"]).groupBy("path", "left", "turn")
            .agg(F.sum("tokens").alias("tokens")).withColumn("sum", F.sum("tokens").over(in_group))
            .filter(F.col("sum") <= F.col("left")).groupBy("path").agg(F.max("turn").alias("last")))
    cuts = materialize(plan.withColumnRenamed("left", "plan_left").join(ends.select("path", "group"), "path").join(cuts, "path", "left").select(
        F.col("path").alias("_path"), "whole", F.col("plan_left").alias("_left"), F.col("group").alias("_group"), F.col("last").alias("_last")), "cuts")
    placed = docs.withColumn("_path", path).join(cuts, "_path").withColumn("_turn", turn(F.col(id_col)))
    group = F.shiftright(F.col("_turn"), 64 - CUT_BITS)
    partly = (group < F.col("_group")) | (group == F.col("_group")) & F.coalesce(F.col("_turn") <= F.col("_last"), F.lit(False))
    times = F.col("whole") + F.when((F.col("_left") > 0) & partly, 1).otherwise(0)
    kept = [F.col(name(c)).alias(c) for c in names if c != "epoch"]
    return placed.withColumn("_times", times).filter("_times > 0").select(
        *kept, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch"))
