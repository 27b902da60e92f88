"""Importance resampling against a plain version that takes one feature at a time; texts made up for the test."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from mostrador.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])], len(words)


def plain_resampling(docs, target, percent=25, least=20, size=10_000):
    bucket = lambda feature: crc32(feature.encode()) % size
    features = {i: plain_features(t) for i, t in docs.items()}
    s, t = (Counter(bucket(f) for fs, _ in part for f in fs) for part in (features.values(), map(plain_features, target)))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + size) / ((s[b] + 1) * (t.total() + size))))
    out = {}
    for i, (fs, _) in features.items():
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        draw = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = (len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((draw + .5) / 2 ** 32))))
    order = sorted((i for i in docs if features[i][1] >= least), key=lambda i: (-out[i][2], i))
    rank = {i: r + 1 for r, i in enumerate(order[:len(order) * percent // 100])}
    return {i: (*v, rank.get(i)) for i, v in out.items()}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("ka", "LO", "é", "日本", "7") for b in ("n", "dor", "Ü", "", "x" * 300)]
    prose = lambda n: "".join(w + s for w, s in zip(rng.choice(words, n), rng.choice([" ", "-", "\n\n", "\x7f", ", "], n)))
    odd = [None, "", " ", "one", "...", "-a", "a-", "A b", "a" * 5000, "\x00a\x00", "😀 😀", " ".join("ab" * 12), prose(60_000)]
    return dict(enumerate(odd + [prose(int(n)) for n in rng.integers(0, 60, 400)], start=-5))


def resampled(spark, texts, target, **how):
    docs = spark.createDataFrame([(i, t, 1, 2, "s") for i, t in texts.items()],
                                 "doc_id long, text string, weight int, rank int, score string").repartition(5)
    wanted = spark.createDataFrame([(t, 3) for t in target], "text string, doc_id int")
    return [tuple(r) for r in resampling.resample(docs, wanted, **how).collect()]


def test_documents_are_drawn_as_by_the_plain_version(spark, texts, monkeypatch):
    target = [texts[30], texts[31], None, "", "one"]
    want = plain_resampling(texts, target)
    for together, features in ((1 << 21, 1 << 18), (500, 7)):
        monkeypatch.setattr(resampling, "TOGETHER", together)
        monkeypatch.setattr(resampling, "FEATURES", features)
        few = texts if together > 500 else {i: t for i, t in texts.items() if len(t or "") < 10_000}
        got = {i: tuple(v) for i, *v in resampled(spark, few, target)}
        assert got == (want if few is texts else plain_resampling(few, target))


def test_ties_go_to_the_smaller_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(i, 39, 0, 5) for i in (9, 3, 7)] + [(1, 3, 0, 9), (2, 39, 0, 4)],
                                 "doc_id long, n_features long, weight long, score long")
    got = resampling.ranked(rows, resampling.F.lit(2), resampling.F.col("n_features") > 3)
    assert {r["doc_id"]: r["rank"] for r in got.collect()} == {3: 1, 7: 2, 9: None, 1: None, 2: None}
    assert resampled(spark, {}, ["a"]) == []
    assert {i: tuple(v) for i, *v in resampled(spark, {1: "a b " * 20, 2: None}, [])} == plain_resampling({1: "a b " * 20, 2: None}, [])


def test_checksums_of_a_matrix_match_the_standard_ones():
    rows = np.random.default_rng(2).integers(0, 256, (50, 33)).astype(np.uint8)
    assert resampling.crc32_matrix(rows).tolist() == [crc32(r.tobytes()) for r in rows]


def test_features_do_not_depend_on_how_many_are_taken_at_a_time(texts, monkeypatch):
    data = [(t or "").encode() for t in texts.values()][-200:]
    whole = resampling.word_features(data)
    monkeypatch.setattr(resampling, "FEATURES", 7)
    assert all((a == b).all() for a, b in zip(whole, resampling.word_features(data)))
    assert whole[0].tolist() == [crc32(f.encode()) for d in data for f in interleaved(d.decode())]


def interleaved(text):
    """Single words, each followed by the pair that it begins."""
    features, n = plain_features(text)
    return [f for i in range(n) for f in features[i:i + 1] + features[n + i:n + i + 1]]
