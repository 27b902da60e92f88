"""Embedding links against brute force, with vectors that link with nothing."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mostrador.llm import embeddings
from mostrador.llm.embeddings import linked_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    vectors = [(c + rng.standard_normal(16) * 0.08).tolist() for c in centres for _ in range(6)] + [centres[0].tolist()] * 3
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 5]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = {r["vec_id"]: r for r in linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    v = np.array(vectors)
    v /= np.linalg.norm(v, axis=1)[:, None]
    near = v @ v.T >= 0.95
    true, found = near.sum(1) - 1, np.array([got[i]["n_links"] for i in range(len(v))])
    assert (found == true).all()
    for i in range(len(v), len(rows)):
        assert (got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True)
    assert linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


@pytest.mark.parametrize("n", [3000, 12000])
def test_pairs_in_a_dense_region_are_found(spark, monkeypatch, n):
    """A third of the vectors lie close together without a link; the true pairs are among them and outside."""
    monkeypatch.setattr(embeddings, "BLOCK", 512)
    rng = np.random.default_rng(n)
    v = rng.standard_normal((n, 64))
    v[:n // 3] = v[:n // 3] / 8 * 0.5 + np.eye(64)[0]
    v /= np.linalg.norm(v, axis=1)[:, None]
    # Every tenth vector is followed by one at cosine 0.955.
    for i in range(0, n - 1, 10):
        aside = rng.standard_normal(64)
        aside -= aside @ v[i] * v[i]
        v[i + 1] = 0.955 * v[i] + np.sqrt(1 - 0.955 ** 2) * aside / np.linalg.norm(aside)
    near = v @ v.T >= 0.95
    true = near.sum(1) - 1
    rows = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    got = linked_vectors(rows).toPandas().sort_values("vec_id")
    assert true.sum() >= n // 5 - 2
    assert got["n_links"].sum() == true.sum() and (got["n_links"] == true).all()
    assert (got["component_id"] == near.argmax(1)).all()


def test_pairs_in_a_small_crowd_are_found(spark, monkeypatch):
    """One vector in 25 lies in a crowd without links but for its pairs; small buckets take many passes."""
    monkeypatch.setattr(embeddings, "PASS", 64)
    monkeypatch.setattr(embeddings, "BLOCK", 128)
    rng = np.random.default_rng(5)
    n, crowd = 4000, 160
    v = rng.standard_normal((n, 64))
    v[:crowd] = v[:crowd] / 8 * 0.4 + np.eye(64)[0]
    v /= np.linalg.norm(v, axis=1)[:, None]
    for i in range(0, crowd, 2):
        aside = rng.standard_normal(64)
        aside -= aside @ v[i] * v[i]
        v[i + 1] = 0.955 * v[i] + np.sqrt(1 - 0.955 ** 2) * aside / np.linalg.norm(aside)
    near = v @ v.T >= 0.95
    rows = spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>")
    assert embeddings.cheapest_bits(rows.select(F.col("embedding").alias("v"))) > 0
    got = linked_vectors(rows).toPandas().sort_values("vec_id")
    assert near.sum() - n >= crowd and (got["n_links"] == near.sum(1) - 1).all()
