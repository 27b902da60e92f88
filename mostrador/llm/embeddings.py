"""Near-duplicate embeddings by passes over random buckets.

Each pass gives every vector a random hash, the signs of its projections, and compares all vectors that share
it. The angle between two vectors alone decides how likely they share a hash, however crowded their surroundings
are. So the number of bits gives the number of passes that leave at most a share ``MISSED`` of the linked pairs
apart, whatever the data. Links found in any pass join vectors into components.

More bits make smaller buckets but more passes. The cheapest number of bits is taken from the buckets that all
vectors fall into. Buckets over ``BLOCK`` vectors are compared in pairs of blocks, so none is held whole.

The members of each component are compared in blocks, too, which counts every link without a row for each pair.
Equal vectors are compared once, with their number of copies.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.common import components, staged, table

COSINE = 0.95
# Share of linked pairs that all passes together may leave apart.
MISSED = 1e-4
# Most signs in a hash, and how many comparisons of a vector cost as much as one more pass.
BITS = 32
PASS = 1024
# How many vectors of a bucket or component share a block.
BLOCK = 1024


def _unit(vectors: pd.Series) -> np.ndarray:
    v = np.stack(vectors.to_numpy()).astype(np.float64)
    # The largest component goes first, so that no square runs over or vanishes.
    v /= np.abs(v).max(axis=1, keepdims=True)
    return v / np.sqrt((v * v).sum(axis=1, keepdims=True))


def passes_needed(bits: int) -> int:
    """Passes after which at most ``MISSED`` of the pairs at ``COSINE`` never had all ``bits`` in common."""
    meet = (1 - math.acos(COSINE) / math.pi) ** bits
    return 1 if meet == 1 else math.ceil(math.log(MISSED) / math.log(1 - meet))


def _hashes(vectors: pd.Series, passes: int, bits: int) -> pd.Series:
    """For each vector one number per pass: the signs of its random projections."""
    out = np.empty(len(vectors), object)
    for size, at in vectors.groupby(vectors.map(len)).indices.items():
        v = _unit(vectors.iloc[at])
        signs = (v @ np.random.default_rng(p).standard_normal((size, bits)) > 0 for p in range(passes))
        numbers = np.stack([s @ (1 << np.arange(bits - 1, -1, -1, dtype=np.int64)) for s in signs], axis=1)
        for i, row in zip(at, numbers):
            out[i] = row
    return pd.Series(out)


def _hashed(vectors: DataFrame, passes: int, bits: int) -> DataFrame:
    """``vectors(v, ...)`` once for each pass, with the columns ``size, pass, h``."""
    hashes = F.pandas_udf(lambda v: _hashes(v, passes, bits), "array<long>")
    return vectors.select("*", F.size("v").alias("size"), F.posexplode(hashes("v")).alias("pass", "h"))


def cheapest_bits(vectors: DataFrame) -> int:
    """Bits for which all passes cost least, by the vectors that each of ``vectors(v)`` shares a bucket with.

    Buckets under a block save nothing, as each is a group of its own.
    """
    buckets = (_hashed(vectors.select("v"), 1, BITS).select("size", "h", F.explode(F.sequence(F.lit(0), F.lit(BITS))).alias("bits"))
               .groupBy("bits", "size", F.expr(f"shiftright(h, {BITS} - bits)").alias("h")).agg(F.count("*").cast("double").alias("n")))
    crowds = buckets.groupBy("bits").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")).collect()
    return min(((passes_needed(r["bits"]) * (max(r["crowd"], BLOCK) + PASS), r["bits"]) for r in crowds), default=(0, 0))[1]


def _in_blocks(members: DataFrame, groups: list[str]) -> DataFrame:
    """``members(id, ...)`` once for each pair of blocks ``i, j`` of its group that it takes part in."""
    large = members.groupBy(*groups).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    return (members.join(large, groups, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("i", F.least("block", "other")).withColumn("j", F.greatest("block", "other")))


def _joined(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of edges that connect what the links ``near`` do, at most one for each row and column."""
    label, rows, columns = np.arange(near.shape[1]), [], []
    for i in np.flatnonzero(near.any(axis=1)):
        tips = np.unique(label[near[i]])
        rows.append(np.full(len(tips), i))
        columns.append(tips)
        if len(tips) > 1:
            label[np.isin(label, tips)] = tips[0]
    return np.concatenate([np.zeros(0, int), *rows]), np.concatenate([np.zeros(0, int), *columns])


def _bucket_edges(pair: pd.DataFrame) -> pd.DataFrame:
    """Edges that join what links between two blocks of a bucket, or within one."""
    i, j = pair["i"].iat[0], pair["j"].iat[0]
    a, b = pair[pair["block"] == i], pair[pair["block"] == j]
    if a.empty or b.empty or len(pair) == 1:
        return pd.DataFrame({"a": [], "b": []})
    near = _unit(a["v"]) @ _unit(b["v"]).T >= COSINE
    rows, columns = _joined(np.triu(near, 1) if i == j else near)
    return pd.DataFrame({"a": a["id"].to_numpy()[rows], "b": b["id"].to_numpy()[columns]})


def _block_links(pair: pd.DataFrame) -> pd.DataFrame:
    """Linked copies of every vector of one block of a component in the other (or the same) block."""
    i, j = pair["i"].iat[0], pair["j"].iat[0]
    a, b = pair[pair["block"] == i], pair[pair["block"] == j]
    if a.empty or b.empty:
        return pd.DataFrame({"id": [], "links": []})
    near = _unit(a["v"]) @ _unit(b["v"]).T >= COSINE
    if i == j:
        np.fill_diagonal(near, False)
        return pd.DataFrame({"id": a["id"], "links": near @ a["copies"].to_numpy()})
    return pd.DataFrame({"id": [*a["id"], *b["id"]], "links": [
        *(near @ b["copies"].to_numpy()), *(near.T @ a["copies"].to_numpy())]})


def linked_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Vectors that are null, empty or zero, or hold null or non-finite components, link with nothing, as
    do vectors of different lengths. Equal vectors link with each other. An empty table gives no rows.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = F.coalesce(fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keys = [F.when(valid, F.xxhash64("embedding")).alias("k"), F.when(valid, F.hash("embedding")).alias("l")]
    rows = vectors.select("vec_id", "embedding", *keys)
    once = staged(rows.where("k IS NOT NULL").groupBy("k", "l").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("embedding").alias("v")), "vectors")
    bits = cheapest_bits(once)
    hashed = _hashed(once.select("id", "v"), passes_needed(bits), bits)
    bucket = ["pass", "size", "h"]
    edges = _in_blocks(hashed, bucket).groupBy(*bucket, "i", "j").applyInPandas(_bucket_edges, "a long, b long")
    found = staged(components(edges), "vector-components")
    members = _in_blocks(once.join(found.withColumnRenamed("node", "id"), "id"), ["component"])
    links = (members.groupBy("component", "i", "j").applyInPandas(_block_links, "id long, links long")
             .groupBy("id").agg(F.sum("links").alias("links")))
    known = once.drop("v").join(found.withColumnRenamed("node", "id"), "id", "left").join(links, "id", "left").select(
        "k", "l", F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return rows.drop("embedding").join(known, ["k", "l"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    return linked_vectors(table(spark, root, "embeddings"))
