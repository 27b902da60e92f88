"""Shard assignment by a weighted hash tree: region, then rack, then shard.

At each level every branch draws ``-ln(u) / weight`` from a hash of the document and the branch, and
the smallest draw wins, so branches get documents in proportion to their weight. A changed weight
moves documents only into or out of that branch: the draws of its siblings stay as they were. A
shard added as a region of its own therefore takes documents and moves none between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.llm.common import table

# Shards per rack and racks per region of the default tree.
RACK, REGION = 4, 2
# Each shard is numbered in this many slices, so that no task orders a whole shard.
SLICES = 1024

Tree = dict[str, dict[str, dict[int, float]]]


def uniform_tree(shards: int) -> Tree:
    """Region -> rack -> shard -> weight 1, filled in order."""
    tree: Tree = {}
    for s in range(shards):
        rack = s // RACK
        tree.setdefault(f"region{rack // REGION}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    return tree


def _weight(branch) -> float:
    return sum(map(_weight, branch.values())) if isinstance(branch, dict) else float(branch)


def assigned_shard(key: Column, tree: Tree) -> Column:
    """Shard of ``key``: the branch with the smallest weighted draw at each level of ``tree``."""
    def descend(branch, path: str) -> Column:
        if not isinstance(branch, dict):
            return F.lit(int(path.rsplit("/", 1)[1]))
        draws = {}
        for name, below in branch.items():
            if _weight(below) > 0:
                unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11) + 0.5) / 2.0 ** 53
                draws[name] = -F.log(unit) / _weight(below)
        if len(draws) == 1:
            (name,) = draws
            return descend(branch[name], f"{path}/{name}")
        best = F.least(*draws.values())
        chosen = F.lit(None)
        for name, draw in draws.items():
            chosen = F.when(draw == best, descend(branch[name], f"{path}/{name}")).otherwise(chosen)
        return chosen

    return descend(tree, "").cast("int")


def shard_documents(docs: DataFrame, tree: Tree) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    ``doc_id`` alone decides the shard, so texts may be null, empty or repeated. Slots follow hash
    slices of the shard and ``doc_id`` within them; rows with equal ``doc_id`` share a shard and get
    slots in any order. An empty table gives no rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    place = {"shard": assigned_shard(F.col("doc_id"), tree),
             "_slice": F.pmod(F.xxhash64(F.lit("slice"), "doc_id"), F.lit(SLICES))}
    counts = docs.select("doc_id").withColumns(place).groupBy("shard", "_slice").count()
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_slice").orderBy("doc_id")
    return (docs.withColumns(place).withColumn("_row", F.row_number().over(within))
            .join(starts, ["shard", "_slice"])
            .withColumn("slot", F.col("_start") + F.col("_row") - 1)
            .drop("_slice", "_start", "_row"))


def sharded_documents(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard once a shard of its own region is added."""
    tree = uniform_tree(shards)
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    grown = tree | {"added": {"added": {shards: 1.0}}}
    return shard_documents(rows, tree).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        assigned_shard(F.col("doc_id"), grown).alias("grown_shard"))
