"""Find benchmark items inside documents by MinHash containment search.

Items and documents are sets of five-word shingles. An item of fewer words is a single shingle, and documents are
then searched for runs of that many words as well. An item keeps its ``SKETCH`` smallest shingle
hashes. A document that contains at least 80% of an item holds one of those with near certainty (all
eight missing: under 3 in a million), whatever the document's own length. A document offers only its
shingles up to one common bound, the largest hash of any sketch. Bounds by item size would leave out no
further pair: a shingle meets an item only by being equal to a hash of its sketch, which lies within the
bound of that item's size anyway. Pairs that meet are verified by the exact share of the item's shingles
that the document contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.common import staged, table

WORDS = 5
SHARE = 0.8
SKETCH = 8


def shingles(text: Column, words: int = WORDS) -> Column:
    """Distinct hashes of the text's word shingles; one of all its words when there are fewer.

    Words are runs of letters and digits in lower case, so that layout and punctuation don't hide a
    copied passage. Null and wordless texts have none.
    """
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"([\p{L}\p{N}]+)"))
    # The outer array binds the words to a name; without it each shingle would extract them anew.
    return F.array_distinct(F.flatten(F.transform(F.array(found), lambda w: F.transform(
        F.when(F.size(w) > 0, F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(words)))))))


def runs(text: Column, lengths: list[int]) -> Column:
    """Distinct shingles of every given number of words."""
    return shingles(text, *lengths) if len(lengths) == 1 else F.array_distinct(F.concat(*(shingles(text, n) for n in lengths)))


def contained_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, share`` for every document that contains at least ``SHARE`` of an item.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns
    are ignored. An item of under five words is found wherever these words stand one after another.
    Null and wordless texts match nothing; empty tables give no rows.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[\p{L}\p{N}]+"))
    items = staged(items.select("item_id", shingles(F.col("text")).alias("whole"), F.least(words, F.lit(WORDS)).alias("length"))
                   .where("size(whole) > 0").distinct(), "benchmark-items")
    lengths = sorted({WORDS, *(r["length"] for r in items.select("length").distinct().collect())})
    sketches = items.select("item_id", F.floor(F.log2(F.size("whole"))).alias("part"),
                            F.explode(F.slice(F.array_sort("whole"), 1, SKETCH)).alias("h"))
    # A few dozen rows at most, one for each power of two; only the largest bound is used.
    bounds = {r["part"]: r["h"] for r in sketches.groupBy("part").agg(F.max("h").alias("h")).collect()}
    if not bounds:
        return docs.join(items.limit(0), F.lit(False)).select("doc_id", "item_id", F.lit(0.0).alias("share"))
    offered = docs.select("doc_id", F.explode(F.filter(
        runs(F.col("text"), lengths), lambda h: h <= max(bounds.values()))).alias("h"))
    met = staged(offered.join(sketches, "h").select("doc_id", "item_id").distinct(), "benchmark-pairs")
    share = F.size(F.array_intersect("whole", "own")) / F.size("whole")
    return (docs.select("doc_id", "text").join(met, "doc_id")
            .select("doc_id", "item_id", runs(F.col("text"), lengths).alias("own"))
            .join(items, "item_id").select("doc_id", "item_id", share.alias("share"))
            .where(F.col("share") >= SHARE))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    return contained_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
