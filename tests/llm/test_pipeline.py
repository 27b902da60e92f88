"""The corpus pipeline on documents, labels and an insult made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("ban", "dor", "fel", "gim", "hus", "jat", "kel", "mon")]
SCHEMA = "doc_id long, text string, source string, lang string, times string, share string, h string, component_id string"


def prose(seed, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) + (" grumblox " + prose(i + 5000, 5) if i % 4 == 0 else "") for i in range(200)}
    texts |= {300: prose(1), 301: prose(1), 302: prose(900) + " " + prose(700, 20) + " " + prose(901), 303: None, 304: "", 305: prose(305)}
    rows = [(i, t, None if i % 3 else "web", None, "x", "x", "x", "x") for i, t in texts.items()]
    spark.createDataFrame(rows + rows[-1:], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), i % 2) for i in range(200)], "doc_id long, toxic int, quality int").write.parquet(
        f"{folder}/labels.parquet")
    spark.createDataFrame([(1, prose(700, 20)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_removes_its_own_documents(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    every = ids(docs)
    gone = {corpus_pipeline.drop_toxic: {i for i in range(200) if i % 4 == 0}, corpus_pipeline.drop_near_duplicates: {300, 301, 304},
            corpus_pipeline.drop_contaminated: {302}}
    for stage, expected in gone.items():
        kept = stage(spark, docs, root)
        assert every - ids(kept) == expected and kept.columns == docs.columns


def test_mix_gives_documents_of_a_shared_id_equally_often(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumn("doc_id", F.when(F.col("doc_id") != 7, F.col("doc_id")))
    mixed = corpus_pipeline.mix(spark, docs, root)
    assert mixed.columns == docs.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert max(n for i, n in counts.items() if i != 305) <= 3 and counts.get(305, 0) in (0, 2, 4, 6)


def test_all_stages_in_turn(spark, root):
    out = corpus_pipeline.run(spark, root)
    rows = out.select("doc_id", "text", "shard", "slot").collect()
    assert rows and not {r["doc_id"] for r in rows} & {0, 4, 300, 301, 302}
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_no_documents(spark, root, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
