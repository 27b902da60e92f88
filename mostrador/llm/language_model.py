"""Text scores from an interpolated modified Kneser-Ney model of word triples.

Spark counts words, then pairs, then triples of words, and writes them as sorted hash arrays that the workers
memory-map to score texts. A word seen once in training counts as a rare word, as does an unseen one;
the rare words' probability is shared among all of them. A text's first word follows a start mark and
its last is followed by an end mark.

Triples seen once are left to the pairs, as usual for the highest order, and need not be shuffled: a triple can only
come again if both of its pairs do. How many different words precede a pair, which is what pairs count for below
triples, is the pair's count less the repeats of its triples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mostrador.llm.common import staged, table
from mostrador.llm.hash_table import HashTable, added_up, in_own_tasks, packed, part_of

# Texts are taken in runs of about this many characters.
RUN = 2_000_000
# A part of the pairs holds those of about this many words at most, however few partitions Spark shuffles into.
PART = 1 << 22
LEAST = 2
# Two numbers of words share 64 bits, of which one is the sign; two numbers stand for rare words and the start.
MOST_WORDS = (1 << 31) - 2


def _words(texts: pd.Series) -> tuple[pa.Array, np.ndarray]:
    """All lower-cased words, with an empty one as end mark after each text, and where each text starts."""
    empty, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    text = pc.ascii_lower(pc.ascii_trim_whitespace(pc.fill_null(pa.array(texts, pa.large_string(), from_pandas=True), empty)))
    # A space behind the last word leaves an empty word after it.
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(text, empty), text, pc.binary_join_element_wise(text, empty, space)))
    ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False), dtype=np.int64)
    return words.flatten(), np.concatenate([[0], ends[:-1]]).astype(np.int64)


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows with the sorted hashes of their different words, the place of each word in them, and text starts."""
    for batch in batches:
        run = batch["text"].str.len().fillna(0).cumsum() // RUN
        for _, at in batch["text"].groupby(run, sort=False).indices.items():
            words, starts = _words(batch["text"].iloc[at])
            coded = words.dictionary_encode()
            different = coded.dictionary.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(map(xxh64_intdigest, different), np.uint64, len(different)).view(np.int64)
            once, where = np.unique(hashes, return_inverse=True)
            yield batch.iloc[at], once, where[coded.indices.to_numpy()], starts


def discounts(times: dict[int, int]) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many items have each count from 1 to 4."""
    n = [0, *(times.get(k, 0) for k in range(1, 5))]
    if not all(n[1:]):
        return np.array([0.0, 0.5, 0.75, 0.9])
    y = n[1] / (n[1] + 2 * n[2])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k + 1] / n[k], 0.05, k) for k in (1, 2, 3))])


@dataclass
class LanguageModel:
    words: HashTable
    pairs: HashTable
    triples: HashTable
    around: HashTable
    contexts: HashTable
    tokens: int
    rare: int
    triple_discounts: np.ndarray
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    kinds: int
    floor: float

    def score(self, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: training count, base log10 probability and the model's log10 probability."""
        return self.score_words(*np.unique(hashes, return_inverse=True), starts)

    def score_words(self, once: np.ndarray, where: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for tokens given as places ``where`` in the different hashes ``once``."""
        own_ids, own_counts = word_ids(self.words, once)
        ids, counts = own_ids[where], own_counts[where]
        base = np.log10((own_counts + 1) / (self.tokens + len(self.words) + 1))[where]
        # Of every different word, and of the start mark behind them: what follows it, and how many words precede it.
        total, left, follows = self.contexts.find(np.append(own_ids, len(self.words) + 1))[1].astype(np.float64).T
        spread = np.maximum(follows - self.word_discounts[np.minimum(follows, 3).astype(int)], 0) / self.kinds + self.floor
        before = np.roll(where, 1)
        before[starts] = len(once)

        pairs = pair_keys(ids, starts, len(self.words))
        pair, at_pair = np.unique(pairs, return_inverse=True)
        times = self.pairs.find(pair)[1][:, 0].astype(np.float64)
        # Only triples seen again are around a pair, so it was seen again too.
        again, repeats, kept = np.flatnonzero(times >= LEAST), np.zeros(len(pair)), np.zeros(len(pair))
        repeats[again], kept[again] = self.around.find(pair[again])[1].T
        seen = times - repeats
        own = np.maximum(seen - self.pair_discounts[np.minimum(seen, 3).astype(int)], 0)[at_pair]
        p, total = spread[where], total[before]
        p = np.where(total > 0, (own + left[before] * p) / np.where(total > 0, total, 1), p)

        # A pair that no triple was kept for leaves all to the lower order.
        last = np.roll(at_pair, 1)
        after = kept[last] > 0
        after[starts] = False
        at = np.flatnonzero(after)
        last = last[at]
        seen = self.triples.find(triple_keys(pairs[at - 1], ids[at]))[1][:, 0]
        own = np.maximum(seen - self.triple_discounts[np.minimum(seen, 3)], 0)
        p[at] = (own + (times[last] - kept[last]) * p[at]) / times[last]
        return counts, base, np.log10(p) - np.where(ids == len(self.words), np.log10(self.rare + 1), 0)


def word_ids(words: HashTable, once: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and training count of every hash; all rare words have the number ``len(words)``."""
    places, counts = words.find(once)
    return np.where(counts[:, 0] >= LEAST, places, len(words)), counts[:, 0]


def pair_keys(ids: np.ndarray, starts: np.ndarray, words: int) -> np.ndarray:
    """Every word's number behind that of the word before it."""
    before = np.roll(ids, 1)
    before[starts] = words + 1
    return before << 32 | ids


def triple_keys(pairs: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Hashes of pairs with the word that follows each."""
    h = pairs.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        h = (h ^ h >> np.uint64(shift)) * np.uint64(factor)
    return ((h ^ h >> np.uint64(31)) + ids.astype(np.uint64)).view(np.int64)


def train(docs: DataFrame) -> LanguageModel:
    """Count the words, pairs and triples of all ``docs(text)``; null and empty texts are just an end mark."""
    spark, texts = docs.sparkSession, docs.select("text")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = "part int, counts binary, keys binary"
    words = HashTable(in_own_tasks(texts.mapInPandas(
        lambda batches: (packed(once, np.bincount(where), parts) for _, once, where, _ in _runs(batches)), rows), parts), ["n"], "<i8", parts)

    def pairs_of(batches):
        for _, once, where, starts in _runs(batches):
            ids = word_ids(words, once)[0][where]
            yield packed(*np.unique(pair_keys(ids, starts, len(words)), return_counts=True), pair_parts)

    def triples_of(batches):
        for _, once, where, starts in _runs(batches):
            ids = word_ids(words, once)[0][where]
            keys = pair_keys(ids, starts, len(words))
            pair, where = np.unique(keys, return_inverse=True)
            again = (pairs.find(pair)[1][:, 0] >= LEAST)[where]
            both = again & np.roll(again, 1)
            both[starts] = False
            at = np.flatnonzero(both)
            triple, n = np.unique(where[at - 1] << 32 | ids[at], return_counts=True)
            first, word = pair[triple >> 32], triple & 0xFFFFFFFF
            yield packed(first, n, pair_parts, part_of(triple_keys(first, word), pair_parts), words=word)

    def repeated(batches):
        for p, (key, n, word, first) in added_up(batches, ("words",), triple_keys):
            at = np.flatnonzero(n >= LEAST)
            yield pd.DataFrame({"part": p, "key": key[at], "pair": first[at], "word": word[at], "n": n[at]})

    def totals(rows: DataFrame) -> dict[int, int]:
        return {r["n"]: r["m"] for r in rows.groupBy("n").agg(F.sum("m").alias("m")).collect()}

    def counts_of(batches):
        for batch in batches:
            for p in batch["part"]:
                n = words._mapped[p][1][:, 0]
                yield pd.DataFrame({"n": [0, 1], "m": [int(n.sum()), int((n < LEAST).sum())]})

    sums_of_words = totals(words.manifest.select("part").mapInPandas(counts_of, "n long, m long"))
    tokens, rare = sums_of_words.get(0, 0), sums_of_words.get(1, 0)
    if len(words) >= MOST_WORDS:
        raise ValueError(f"{len(words):,} different words are more than the {MOST_WORDS:,} that pairs can be numbered with")
    # No pair is more frequent than all tokens together.
    count = "<u4" if tokens < 1 << 32 else "<i8"
    pair_parts = max(parts, tokens // PART)
    pairs = HashTable(in_own_tasks(texts.mapInPandas(pairs_of, rows), pair_parts), ["n"], count, pair_parts)

    part = F.pandas_udf(lambda keys: pd.Series(part_of(keys.to_numpy(), parts)), "int")
    kept = staged(in_own_tasks(texts.mapInPandas(triples_of, "part int, counts binary, words binary, keys binary"), pair_parts).sortWithinPartitions(
        "part").mapInPandas(repeated, "part int, key long, pair long, word long, n long"), "triples")
    often = {r["n"]: r for r in kept.groupBy(F.least("n", F.lit(5)).alias("n")).agg(F.count("*").alias("m"), F.sum("n").alias("all")).collect()}
    # All places of triples but those of kept ones hold a triple seen once.
    once = tokens - texts.count() - sum(r["all"] for r in often.values())
    triple_discounts = discounts({1: once} | {n: r["m"] for n, r in often.items()})
    triples = HashTable(in_own_tasks(kept.select("part", "key", "n"), pair_parts), ["n"], "<i8", pair_parts)
    # Of every pair: the repeats of triples that end with it, and what the triples that start with it keep.
    own = F.col("n") - F.get(F.array(*(F.lit(float(d)) for d in triple_discounts)), F.least("n", F.lit(3)).cast("int"))
    ending = F.shiftleft(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)), 32).bitwiseOR(F.col("word"))
    sides = kept.select(F.inline(F.array(
        F.struct(ending.alias("key"), (F.col("n") - 1).cast("double").alias("repeats"), F.lit(0.0).alias("kept")),
        F.struct(F.col("pair").alias("key"), F.lit(0.0).alias("repeats"), own.alias("kept")))))
    around = HashTable(in_own_tasks(sides.groupBy("key").agg(F.sum("repeats").alias("repeats"), F.sum("kept").alias("kept")).select(
        part("key").alias("part"), "key", "repeats", "kept"), parts), ["repeats", "kept"], "<f8", parts)

    def preceding(p: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of a part, and how many different words precede each; after a start mark, its count."""
        keys, n = pairs._mapped[p]
        return keys, n[:, 0].astype(np.int64) - around.find(keys)[1][:, 0].astype(np.int64)

    def sums(batches):
        """Of every part of the pairs: by first word the count and its kinds, by second word its kinds."""
        for batch in batches:
            for p in batch["part"]:
                keys, n = preceding(p)
                first = keys >> 32
                start = np.flatnonzero(np.concatenate([[True], first[1:] != first[:-1]]))
                out = {"key": first[start], "n": np.add.reduceat(n, start)}
                out |= {f"n{k}": np.add.reduceat((np.minimum(n, 3) == k).astype(np.int64), start) for k in (1, 2, 3)}
                yield pd.DataFrame(out | {"kinds": 0})
                second, kinds = np.unique(keys & 0xFFFFFFFF, return_counts=True)
                yield pd.DataFrame({"key": second, "n": 0, "n1": 0, "n2": 0, "n3": 0, "kinds": kinds})

    def times(batches):
        for batch in batches:
            for p in batch["part"]:
                n, m = np.unique(np.minimum(preceding(p)[1], 5), return_counts=True)
                yield pd.DataFrame({"n": n, "m": m})

    files = pairs.manifest.select("part").repartition(pair_parts, "part")
    pair_discounts = discounts(totals(files.mapInPandas(times, "n long, m long")))
    by_word = files.mapInPandas(sums, "key long, n long, n1 long, n2 long, n3 long, kinds long").groupBy("key").agg(
        *(F.sum(c).alias(c) for c in ("n", "n1", "n2", "n3", "kinds")))
    left = sum(F.col(f"n{k}") * float(pair_discounts[k]) for k in (1, 2, 3))
    contexts = HashTable(in_own_tasks(by_word.select(part("key").alias("part"), "key", F.col("n").alias("total"), left.alias("left"), "kinds"),
                                      parts), ["total", "left", "kinds"], "<f8", parts)

    def kinds_of(batches):
        for batch in batches:
            for p in batch["part"]:
                kinds = contexts._mapped[p][1][:, 2].astype(np.int64)
                n, m = np.unique(np.minimum(kinds, 5), return_counts=True)
                yield pd.DataFrame({"n": n, "m": m})

    word_discounts = discounts(spread := totals(contexts.manifest.select("part").mapInPandas(kinds_of, "n long, m long")))
    held = sum(word_discounts[min(k, 3)] * m for k, m in spread.items() if k)
    return LanguageModel(words, pairs, triples, around, contexts, tokens, rare, triple_discounts, pair_discounts, word_discounts,
                         max(1, len(pairs)), (held / max(1, len(pairs)) or 1.0) / (len(contexts) + 1))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs(doc_id, text)``."""
    def scores(batches):
        for rows, once, where, starts in _runs(batches):
            counts, base, own = model.score_words(once, where, starts)
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "n_tokens": np.diff(np.append(starts, len(where))),
                "n_known": np.add.reduceat((counts > 0).astype(np.int64), starts),
                "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(own, starts)})

    return docs.select("doc_id", "text").mapInPandas(
        scores, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def perplexity(score: str = "score", tokens: str = "n_tokens"):
    return F.pow(F.lit(10.0), -F.col(score) / F.col(tokens))


def scored_texts(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of those outside the held-out seventh."""
    docs, rest = table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7
    model = train(docs.where(rest != 2))
    return score_texts(docs, model).select(
        "doc_id", (rest == 2).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", perplexity().alias("perplexity"))
