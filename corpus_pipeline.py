"""From raw documents to sharded training text.

Each stage takes the documents that the one before it kept, as a table written in between, so a lost
executor or a failed stage costs no more than that stage. Rows that share a ``doc_id`` are one document:
they stay or go together. Documents without text pass the filters and fill none of the mix. Further columns
are carried along. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.common import staged, table
from mostrador.llm.decontamination import contained_items
from mostrador.llm.mixing import mix_sources, quality_weights, sized
from mostrador.llm.sharding import shard_documents, uniform_tree
from mostrador.llm.simhash import simhash_groups
from mostrador.llm.toxicity import THRESHOLD, toxicity, train_on

SHARDS = 16


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that score under the toxicity threshold."""
    model = train_on(docs, table(spark, root, "labels"))
    return docs.where(toxicity(F.col("text"), model) < THRESHOLD)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    others = simhash_groups(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return docs.join(contained_items(docs, table(spark, root, "benchmark")).select("doc_id"), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    mixed = mix_sources(quality_weights(sized(docs), table(spark, root, "labels")))
    times = mixed.groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.max("times").alias("_times")).where("_times > 0")
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_times"))).alias("_copy")
    return docs.join(times, docs["doc_id"].eqNullSafe(times["_mixed_id"])).select(*(docs[c] for c in docs.columns), copies).drop("_copy")


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their shard and their place in it."""
    return shard_documents(docs, uniform_tree(SHARDS))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
