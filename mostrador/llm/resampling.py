"""Draw the documents that look most like a target corpus, by hashed word features.

Every run of one or two words is a feature and falls into a bucket by the CRC-32 of its bytes. A bucket's gain
is the logarithm of how much more often the target holds it than the documents do. Gains and a random part that
depends on the document's id alone give a score, and the greatest scores are drawn: sampling without
replacement in which likeness to the target is the weight.

Checksums are computed for many features at once. The distinct features of a batch are grouped by length into
matrices of bytes, and each column updates the checksums of its whole matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mostrador.llm.common import staged, table

BUCKETS = 10_000
# Words are runs of letters, digits and characters beyond ASCII, so of these bytes in UTF-8.
_IN_WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
# Documents are taken together up to this many bytes, and features up to this many at a time.
TOGETHER = 1 << 21
FEATURES = 1 << 18


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32_matrix(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a two-dimensional array of bytes, all rows one column at a time."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in np.ascontiguousarray(rows.T):
        crc = _CRC[(crc & 0xFF) ^ column] ^ (crc >> 8)
    return ~crc


def crc32_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice of ``data``; slices of equal length share a matrix."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, firsts = np.unique(lengths[order], return_index=True)
    for size, group in zip(sizes.tolist(), np.split(order, firsts[1:])):
        # A matrix of very long features is cut into blocks of rows, so that it stays small.
        for rows in np.array_split(group, -(-len(group) * size // (TOGETHER * 4))):
            out[rows] = crc32_matrix(np.lib.stride_tricks.sliding_window_view(data, size)[starts[rows]])
    return out


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all texts in order: CRC-32 of each, and how many each text has.

    A text with n words gives n single words and n - 1 pairs, joined by one space.
    """
    data = _LOWER[np.frombuffer(b" ".join([*texts, b""]), np.uint8)]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    in_word = _IN_WORD[data]
    # Keep the words and the first byte after each, which becomes the one space.
    kept = in_word.copy()
    kept[1:] |= in_word[:-1]
    flat = np.where(in_word, data, 32).astype(np.uint8)[kept]
    ends = np.flatnonzero(flat == 32)
    starts = np.r_[0, ends[:-1] + 1].astype(np.int64)[:len(ends)]
    word_end = np.flatnonzero(kept & ~in_word)
    words = np.diff(np.searchsorted(word_end, text_ends), prepend=0)
    if not len(ends):
        return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
    # Number the distinct words; a pair is then one number as well.
    offsets = np.r_[0, np.cumsum(ends - starts + 1)].astype(np.int64)
    column = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
    number = column.dictionary_encode().indices.to_numpy().astype(np.int64)
    followed = np.ones(len(ends), bool)
    followed[np.cumsum(words)[words > 0] - 1] = False
    first = np.flatnonzero(followed)
    place = np.cumsum(followed + 1) - followed - 1
    crc = np.empty(len(ends) + len(first), np.uint32)
    crc[place] = _distinct_crc(flat, number, starts, ends - starts)
    crc[place[first] + 1] = _distinct_crc(flat, number[first] << 32 | number[first + 1], starts[first], ends[first + 1] - starts[first])
    return crc, np.maximum(2 * words - 1, 0)


def _distinct_crc(flat: np.ndarray, number: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of slices, computed once for those with the same number."""
    out = np.empty(len(number), np.uint32)
    for i in range(0, len(number), FEATURES):
        part = slice(i, i + FEATURES)
        _, one, every = np.unique(number[part], return_index=True, return_inverse=True)
        out[part] = crc32_slices(flat, starts[part][one], lengths[part][one])[every]
    return out


def feature_buckets(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``doc_id, n_features, buckets`` of ``texts(doc_id, text)``: the bucket of every feature as packed integers."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            sizes = np.array([len(t) if (t := v.as_buffer()) else 0 for v in column])
            group = np.cumsum(sizes) // TOGETHER
            for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(group)) + 1):
                crc, counts = word_features([column[i].as_py() or b"" for i in rows])
                data, at = (crc % buckets).astype(kind), np.r_[0, np.cumsum(counts)]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(rows[0], len(rows)), pa.array(counts),
                    pa.array([data[i:j].tobytes() for i, j in zip(at, at[1:])], pa.binary())], ["doc_id", "n_features", "buckets"])

    return texts.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        encode, "doc_id long, n_features long, buckets binary")


def bucket_counts(encoded: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features lie in each bucket. Tasks count for themselves, so one row a bucket and task is summed."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for data in batch["buckets"]:
                total += np.bincount(np.frombuffer(data, kind), minlength=buckets)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": held, "n": total[held]})

    out = np.zeros(buckets, np.int64)
    for bucket, n in encoded.select("buckets").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of each bucket's share in the target against its share in the documents, rounded down.

    Each bucket counts once more than it occurs, so none is empty.
    """
    n, s, t = len(documents), float(documents.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(documents.tolist(), target.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, those most like ``target`` first.

    ``docs(doc_id, text)`` and ``target(text)`` may have further columns. Returns ``doc_id, n_features, weight,
    score, rank`` for every document: ``weight`` is the mean gain of its features, ``rank`` counts the drawn ones
    from 1 by falling score, with ties to the smaller ``doc_id``, and is null for the others. Null and empty texts
    have no features and weight 0. An empty table gives no rows; with an empty target all gains come from the
    documents alone. Rows that share a ``doc_id`` are judged one by one.
    """
    kind = "<u2" if buckets <= 1 << 16 else "<u4"
    encoded = staged(feature_buckets(docs, buckets), "feature-buckets")
    wanted = feature_buckets(target.select(F.lit(0).alias("doc_id"), "text"), buckets)
    # One number a bucket, however many documents there are.
    gains = bucket_gains(bucket_counts(encoded, buckets), bucket_counts(wanted, buckets))

    def mean_gain(data: bytes) -> int:
        found = gains[np.frombuffer(data, kind)]
        return int(found.sum()) // len(found) if data else 0

    @F.pandas_udf("long")
    def weight(packed: pd.Series) -> pd.Series:
        return packed.map(mean_gain).astype("int64")

    unit = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), "doc_id"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    chance = F.floor(-1000 * F.log(-F.log(unit)))
    scored = staged(encoded.select("doc_id", "n_features", weight("buckets").alias("weight"))
                    .withColumn("score", F.col("weight") + chance), "document-scores")
    long_enough = F.col("n_features") >= 2 * least_words - 1
    return ranked(scored, F.floor(scored.where(long_enough).count() * F.lit(percent) / 100), long_enough)


def ranked(scored: DataFrame, budget: F.Column, eligible: F.Column) -> DataFrame:
    """Add ``rank``: the first ``budget`` eligible rows by falling score, then ``doc_id``.

    Scores are whole numbers within bounds that the gains set, so one row for each score is few. Their running
    total says where each score's ranks begin, and only rows of equal score are sorted.
    """
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    begin = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"))
    within = Window.partitionBy("score", "eligible").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(within)
    return (scored.withColumn("eligible", eligible).join(begin, "score", "left").withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("rank") <= budget), F.col("rank")).alias("rank")))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of the documents, by likeness to the benchmark's texts."""
    return resample(table(spark, root, "documents"), table(spark, root, "benchmark"))
