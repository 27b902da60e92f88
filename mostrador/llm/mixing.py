"""Mix sources to target weights by weighted sampling without replacement.

A source whose target is ``n`` times its size and a rest gives ``n`` complete passes over its
documents, then a weighted sample (Efraimidis and Spirakis): every document draws the key
``-ln(u) / weight`` and documents are taken in ascending order of their keys until the rest is
filled. Keys come from a hash of ``doc_id``, so reruns agree.

No source is sorted as a whole. Keys fall into ``STEPS`` ranges; sums per source and range show in
which range the budget ends, and only the documents of that range are ordered and summed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.llm.common import WORD, staged, table

STEPS = 4096
MOST_PASSES = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, source_size)``, one row per source.

    Sources take ``weights`` in turn, by code point with null last, and share the total of all
    sizes. A target stops at ``MOST_PASSES`` times its source's size; the excess goes to the others
    by weight. The capped sources are those with the smallest ratio of cap to weight, so one pass
    over the sources in that order finds the common level.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    w = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("w", w.cast("double")).withColumn("cap", F.col("source_size") * float(MOST_PASSES))
    upto = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").isNull(), "source")
    before, whole = upto.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("w").over(upto.rowsBetween(0, Window.unboundedFollowing)))
    rows = rows.withColumn("level", level).withColumn("rank", F.row_number().over(upto))
    # The first source in this order whose share stays under its cap sets the level.
    settled = F.when(F.col("level") * F.col("w") <= F.col("cap"), F.struct("rank", "level"))
    rows = rows.withColumn("level", F.min(settled).over(whole)["level"])
    return rows.select("source", "source_size",
                       F.least("cap", F.coalesce(F.col("level") * F.col("w"), F.col("cap"))).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``doc_id, size, source_size, target, taken, times`` for ``docs(doc_id, source, size, weight)``.

    ``times`` says how often the mix takes a document, and ``taken`` how many words that gives. The document on
    which the budget ends is taken if that brings the source closer to its target. Null sources are
    one source; null or non-positive weights count as 1; documents without words take nothing. An
    empty table gives no rows.
    """
    unit = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id"), 11) + 0.5) / 2.0 ** 53
    weight = F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)
    key = -F.log(unit) / weight
    rows = staged(docs.select("doc_id", "source", "size", key.alias("key"), F.floor(
        STEPS * (1 - F.exp(-key))).cast("int").alias("step")), "mix-keys")
    steps = rows.groupBy("source", "step").agg(F.sum("size").alias("words"))
    goals = source_targets(steps.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goals = (goals.withColumn("passes", passes)
             .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size"))
             .withColumnRenamed("source", "of"))
    # The range in which each budget ends, and what is left of the budget there.
    upto = Window.partitionBy("source").orderBy("step")
    ends = (steps.withColumn("before", F.sum("words").over(upto) - F.col("words"))
            .join(goals, F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest").groupBy("of", "source_size", "target", "passes", "rest")
            .agg(F.max_by("before", "step").alias("before"), F.max("step").alias("edge")))
    rows = rows.join(ends, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    ordered = Window.partitionBy("source").orderBy("key", "doc_id")
    edge = rows.where("step = edge").withColumn("sum", F.sum("size").over(ordered)).withColumn(
        "extra", F.col("before") + F.col("sum") - F.col("size") / 2 <= F.col("rest")).drop("sum")
    return (rows.where("step != edge").withColumn("extra", F.expr("step < edge")).unionByName(edge)
            .withColumn("times", (F.col("passes") + F.col("extra").cast("int")).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "times"))


def quality_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``weight``: 2 where labelled good, 0.5 where labelled bad, else 1."""
    good = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.max("quality").alias("_good"))
    weight = F.when(F.col("_good") > 0, 2.0).when(F.col("_good") <= 0, 0.5).otherwise(1.0)
    return docs.join(good, F.col("doc_id") == F.col("_id"), "left").withColumn("weight", weight).drop("_id", "_good")


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the number of words in the text, 0 for null."""
    return docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    return mix_sources(quality_weights(sized(table(spark, root, "documents")), table(spark, root, "labels")))
