"""Remove passages that repeat across a corpus, by comparing positions as a suffix array does.

Prefix doubling ranks positions by their first bytes, then by pairs of ranks at growing offsets, until a
position is unique or the compared length passes the threshold. Two things keep this from moving a row
per byte. Positions are ranked through their anchor, the 50 bytes within their 100 that have the
smallest hash: equal passages choose equal anchors, and an anchor whose 50 bytes are unique settles all
its positions at once. So does one that repeats with the same surroundings. Only positions whose anchors
repeat in different surroundings, at the edges of copied passages, go on to the next length, where they
are ranked by the pair of their first and second 50 bytes.

Copies found within a batch are settled there, so a passage that very many documents share sends few
rows to the task that compares it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from mostrador.llm.anchors import BLOCK, Hashes, anchors
from mostrador.llm.common import staged, table

LENGTH = 100
HALF = LENGTH // 2


def _packed(texts: pd.Series) -> pd.Series:
    """Texts as compressed bytes, half as large in a shuffle as Spark's own compression leaves them."""
    pack = ZstdCompressor().compress
    return texts.fillna("").map(lambda t: pack(t.encode("utf-8")))


def _unpacked(data: bytes) -> bytes:
    return ZstdDecompressor().decompress(data)


def _blocks(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """Stretches of the text's bytes that together hold each run of ``LENGTH`` bytes once."""
    data = np.frombuffer(text, np.uint8)
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        yield at, data[at:at + BLOCK + LENGTH - 1]


def _settled(rows: list[tuple]) -> pd.DataFrame:
    """Rows ``(doc_id, at, a, b)`` from ``(doc_id, start, n, a, b)`` of one batch, by position.

    ``at`` holds the start, the number of positions from there, and in its last bit whether the batch
    has the same pair ``(a, b)`` earlier. One column instead of three makes the rows a fifth smaller.
    """
    doc, start, n, a, b = map(np.concatenate, zip(*rows))
    out = pd.DataFrame({"doc_id": doc, "at": start << 8 | n << 1, "a": a, "b": b})
    out = out.sort_values(["doc_id", "at"], kind="stable")
    out["at"] += out.duplicated(["a", "b"]).astype("int64")
    return out


def _anchored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, text in zip(batch["doc_id"], batch["text"].fillna("")):
            for at, data in _blocks(text.encode("utf-8")):
                hashes = Hashes(data)
                first, last, gram = anchors(hashes, LENGTH, HALF)
                around = hashes.of(first, last + LENGTH)
                rows.append((np.full(len(first), doc), first + at, last - first + 1,
                             gram.view(np.int64), around.view(np.int64)))
        if rows:
            yield _settled(rows)


def _paired(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """First and second half of every stretch that starts at the given positions."""
    for batch in batches:
        rows = []
        for doc, data, starts, counts in zip(batch["doc_id"], batch["data"], batch["starts"], batch["counts"]):
            places = np.sort(np.repeat(starts, counts) + np.concatenate([np.arange(n) for n in counts]))
            for at, data in _blocks(_unpacked(data)):
                own = places[(places >= at) & (places < at + BLOCK)]
                half = Hashes(data).all(HALF).view(np.int64)
                rows.append((np.full(len(own), doc), own, np.ones(len(own), np.int64), half[own - at], half[own - at + HALF]))
        if rows:
            yield _settled(rows)


ROWS = "doc_id long, at long, a long, b long"


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` with ``later`` where an earlier position has the same pair ``(a, b)``."""
    # What a batch has settled is dealt out by position instead of meeting its copies again.
    settled = F.expr("(at & 1) = 1")
    rows = rows.withColumn("a", F.when(settled, F.xxhash64("doc_id", "at")).otherwise(F.col("a")))
    same = Window.partitionBy("a", "b").orderBy("doc_id", "at")
    return rows.repartition("a").withColumn("later", settled | (F.row_number().over(same) > 1))


def packed(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
                       F.pandas_udf(_packed, "binary")("text").alias("data"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: bytes covered by ``LENGTH`` bytes that also start earlier.

    Earlier is a smaller ``doc_id``, or a smaller start in the same document; ``doc_id`` must be unique.
    Spans may overlap. Null texts and those under ``LENGTH`` bytes have none.
    """
    whole = Window.partitionBy("a")
    span = "doc_id", "at >> 8 AS start", "(at >> 1) & 127 AS n"
    first = staged(_ranked(docs.select("doc_id", "text").mapInPandas(_anchored, ROWS))
                   .withColumn("mixed", F.min("b").over(whole) != F.max("b").over(whole))
                   .where("later OR mixed").selectExpr(*span, "later"), "repeats-anchors")
    open_ = first.where("NOT later").groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "n")).alias("at")).select(
        "doc_id", F.col("at.start").alias("starts"), F.col("at.n").alias("counts"))
    second = _ranked(packed(docs).join(open_, "doc_id").mapInPandas(_paired, ROWS)).where("later")
    return first.where("later").select("doc_id", "start", "n").union(second.selectExpr(*span)).select(
        "doc_id", "start", (F.col("start") + F.col("n") - 1 + LENGTH).alias("stop"))


def _cut(texts: pd.Series, spans: pd.Series, stops: pd.Series) -> pd.DataFrame:
    """The bytes of each packed text outside its spans, and the number of runs cut out."""
    kept, runs = [], []
    for text, start, stop in zip(texts, spans, stops):
        data = np.frombuffer(_unpacked(text), np.uint8)
        if start is None or not len(start):
            kept.append(data.tobytes())
            runs.append(0)
            continue
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, np.asarray(start), 1)
        np.add.at(depth, np.asarray(stop), -1)
        gone = np.cumsum(depth[:-1]) > 0
        kept.append(data[~gone].tobytes())
        runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
    return pd.DataFrame({"kept": kept, "n_spans": runs})


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, kept, n_spans`` for every row of ``docs``; ``kept`` is the bytes that remain."""
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("at"))
    cut = F.pandas_udf(_cut, "kept binary, n_spans long")("data", "at.start", "at.stop")
    return packed(docs).join(spans, "doc_id", "left").select("doc_id", "n_bytes", cut.alias("cut")).select(
        "doc_id", "n_bytes", "cut.kept", "cut.n_spans")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document, by its size and checksum."""
    return without_repeats(table(spark, root, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
