"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in at most ``MAX_BITS`` = 4 bits agree in at least four of their eight
bytes. The index holds every combination of four (position, byte) entries of each distinct
fingerprint, so two fingerprints meet exactly when they share the guaranteed minimum of positional
bytes; pairs that meet are verified by their bit distance.

Copies collapse into one fingerprint before anything is compared. The index is sorted, so that each
posting list lies in one place: a list of up to ``DENSE`` fingerprints is compared there and returns a
spanning forest of its links instead of all pairs. Longer lists, and those that the border between two
tasks cuts, go through midpoints: fingerprints at most 4 bits apart share a value at most 2 bits from
both, and such a value has at most 2,081 fingerprints around it, so the cost per fingerprint stays fixed
however large the group is.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mostrador.llm.common import components, staged, table

MAX_BITS = 4
SHARED_BYTES = 8 - MAX_BITS
WORDS = 4
SEED = 42
DENSE = 4096


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """Signed 64-bit SimHash of the text's word shingles, lower-cased in A-Z; 0 without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line, n = b" ".join(tokens), max(1, len(tokens) - words + 1)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = [0, *(ends[:n - 1] + 1).tolist()]
    stops = ends[-n:].tolist()
    hashes = np.fromiter((xxh64_intdigest(line[i:j], SEED) for i, j in zip(starts, stops)),
                         np.uint64, n)
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 65536):
        block = hashes[at:at + 65536, None].view(np.uint8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, words: int = WORDS) -> Column:
    @F.pandas_udf("long")
    def of(batch: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in batch], dtype="int64")

    return of(text)


def _bits(x: np.ndarray) -> np.ndarray:
    """Number of bits set; signed numbers would be counted by their absolute value."""
    return np.bitwise_count(x.view(np.uint64))


def _smallest_linked(f: np.ndarray) -> np.ndarray:
    """For each of some sorted fingerprints, the smallest one that links among them reach."""
    near = [np.flatnonzero(_bits(x ^ f) <= MAX_BITS) for x in f]
    label = np.arange(len(f))
    while True:
        new = np.array([label[i].min() for i in near])
        new = new[new]
        if (new == label).all():
            return f[label]
        label = new


def _compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links ``(a, b)`` within the posting lists of sorted rows ``(key, f)``.

    Members of the first and the last list, which may go on in another task, and of lists over
    ``DENSE`` come out as ``(f, f, key)``.
    """
    seen, first, dense = set(), None, set()
    keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        keys, prints = np.append(keys, batch["key"]), np.append(prints, batch["f"])
        first = keys[0] if first is None else first
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        last = starts[-1]
        # The long list that ended the last batch may go on here, and another may end this one.
        dense &= {keys[0]}
        if len(keys) - last > DENSE:
            dense.add(keys[last])
        apart = [first, *dense]
        sizes = np.diff(starts)
        # All lists of two at once, then the longer ones.
        two = starts[:-1][(sizes == 2) & ~np.isin(keys[starts[:-1]], apart)]
        a, b = prints[two], prints[two + 1]
        near = _bits(a ^ b) <= MAX_BITS
        yield pd.DataFrame({"a": a[near], "b": b[near], "key": None})
        for i, n in zip(starts[:-1], sizes):
            if n > 2 and keys[i] not in apart and n <= DENSE and (f := prints[i:i + n]).tobytes() not in seen:
                if len(seen) < 10_000:
                    seen.add(f.tobytes())
                linked = _smallest_linked(f)
                yield pd.DataFrame({"a": f, "b": linked, "key": None})[f != linked]
        aside = np.isin(keys, apart)
        aside |= np.repeat(np.append(sizes, 0) > DENSE, np.append(sizes, len(keys) - last))
        yield pd.DataFrame({"a": prints[aside], "b": prints[aside], "key": keys[aside]})
        rest = slice(last, None) if not aside[last] else slice(len(keys), None)
        keys, prints = keys[rest], prints[rest]
    yield pd.DataFrame({"a": prints, "b": prints, "key": keys})


def _postings(prints: DataFrame) -> DataFrame:
    masks = [sum(0xFF << 8 * p for p in chosen) for chosen in combinations(range(8), SHARED_BYTES)]
    keys = [F.xxhash64(F.lit(i), F.col("f").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
            for i, m in enumerate(masks)]
    return prints.select(F.explode(F.array(*keys)).alias("key"), "f")


def links(prints: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` that connect the distinct fingerprints ``prints(f)`` as their links do."""
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    posted = _postings(prints.repartition(parts, "f"))
    found = staged(posted.repartitionByRange(parts, "key", "f").sortWithinPartitions("key", "f")
                   .mapInPandas(_compared, "a long, b long, key long"), "simhash-links")
    aside = found.where("key IS NOT NULL").select("key", F.col("a").alias("f"))
    several = aside.groupBy("key").count().where("count > 1").select("key")
    return found.where("key IS NULL").select("a", "b").union(_by_midpoint(aside.join(several, "key").select("f").distinct()))


def _by_midpoint(prints: DataFrame) -> DataFrame:
    bits = [1 << i for i in range(63)] + [-(1 << 63)]
    flips = [0, *bits, *(a ^ b for a, b in combinations(bits, 2))]
    around = prints.select("f", F.explode(F.transform(
        F.from_json(F.lit(str(flips)), "array<long>"), lambda m: m.bitwiseXOR(F.col("f")))).alias("m"))
    return (around.groupBy("m").agg(F.collect_list("f").alias("fs")).where("size(fs) > 1")
            .select(F.explode("fs").alias("a"), F.array_min("fs").alias("b")).where("a != b"))


def simhash_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest document that links reach, the document itself included. Null
    and empty texts have fingerprint 0 and link like any other; an empty table gives no rows;
    columns other than ``doc_id`` and ``text`` are ignored.
    """
    prints = staged(docs.select("doc_id", fingerprints(F.col("text"), words).alias("f")), "simhash-prints")
    first = prints.groupBy("f").agg(F.min("doc_id").alias("first"))
    graph = components(links(first.select("f"))).withColumnRenamed("node", "f")
    known = first.join(graph, "f", "left").withColumn("component", F.coalesce("component", "f"))
    roots = known.groupBy("component").agg(F.min("first").alias("component_id"))
    roots = known.join(roots, "component").select("f", "component_id")
    return prints.join(roots, "f").select(
        "doc_id", F.lpad(F.lower(F.hex("f")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    return simhash_groups(table(spark, root, "documents"))
