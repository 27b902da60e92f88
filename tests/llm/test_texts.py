"""Text operators on small rows with nulls, empty and odd texts, against plain definitions."""

import hashlib
import os
import tracemalloc
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from mostrador.llm import (decontamination, hash_table, language_model, mixing, repeats, sharding, simhash, token_files,
                           toxicity, url_filter)
from mostrador.llm.common import components

SCHEMA = "doc_id long, text string, source string, key string, component string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "ru", "te") for b in ("ban", "dor", "fel", "gim", "hus", "jat")]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, near copies, a shared passage, and texts that are null or odd."""
    long = prose(1, 300)
    passage = prose(2, 60)
    texts = [long, long, long.replace(" ", "  ", 3), long + " end", None, "", "   ", "One", "one", "éñ " * 40, "a" * 500,
             prose(3, 80) + " " + passage, passage + " " + prose(4, 80), prose(5, 2000), "x\ny\tz <|endoftext|>   q"]
    return [(i * 3, t, None if i % 5 == 4 else f"s{i % 3}", "k", "c") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_components(docs, rows, empty):
    got = {r["doc_id"]: r for r in simhash.simhash_groups(docs).collect()}
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    reach = {i: {i} for i in prints}
    for _ in prints:
        reach = {i: s | {k for j in s for k in prints if (prints[j] ^ prints[k]).bit_count() <= 4} for i, s in reach.items()}
    assert {i: r["component_id"] for i, r in got.items()} == {i: min(s) for i, s in reach.items()}
    assert simhash.simhash_groups(empty).count() == 0


def test_dense_posting_lists_go_through_midpoints(spark, monkeypatch):
    base = 0x0123456789ABCDEF
    prints = spark.createDataFrame([(base ^ (1 << i),) for i in range(40)] + [(~base,)], "f long")
    monkeypatch.setattr(simhash, "DENSE", 3)
    found = components(simhash._by_midpoint(prints)).groupBy("component").count().collect()
    assert [r["count"] for r in found] == [40]


def test_neighbouring_dense_posting_lists_go_aside_whole(monkeypatch):
    monkeypatch.setattr(simhash, "DENSE", 3)
    rows = pd.DataFrame({"key": [1] * 2 + [2] * 9 + [3] * 9 + [4] * 2, "f": range(22)})
    for size in range(4, 14):
        out = pd.concat(list(simhash._compared(rows[i:i + size] for i in range(0, len(rows), size))))
        for key in (2, 3):
            assert set(out["a"][out["key"] == key]) == set(rows["f"][rows["key"] == key])


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 20)] + [(500, 500)]
    got = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 0 for i in range(31)} | {100 + i: 100 for i in range(20)}


def test_benchmark_items_inside_documents(docs, rows, spark, empty):
    items = spark.createDataFrame([(1, prose(2, 60)), (2, prose(99, 40)), (3, "one"), (4, None), (5, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.contained_items(docs, items).collect()}
    assert got == {(33, 1), (36, 1), (21, 3), (24, 3)}
    assert decontamination.contained_items(empty, items).count() == 0
    assert decontamination.contained_items(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    """Every item with at least 80% of its runs in a document, by comparing words; made-up items and texts."""
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(list("abcde"), int(n))) for n in rng.integers(0, 60, 60)]
    items = [" ".join(rng.choice(list("ABCDE"), int(n))) for n in rng.integers(1, 12, 60)] + ["a, b! c", None, "?"]

    def plain_runs(text, n):
        words = [w for w in (text or "").lower().replace(",", "").replace("!", "").replace("?", "").split()]
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    want = set()
    for k, item in enumerate(items):
        n = min(5, len((item or "").replace("?", "").split()))
        for i, text in enumerate(texts):
            whole = plain_runs(item, n)
            if whole and len(whole & plain_runs(text, n)) >= 0.8 * len(whole):
                want.add((i, k))
    got = decontamination.contained_items(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                          spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == want


def test_passages_that_start_earlier_are_cut(docs, rows, empty):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        expected[i] = hashlib.sha256(bytes(c for c, g in zip(data, gone) if not g)).hexdigest()
    got = repeats.without_repeats(docs).withColumn("kept", F.sha2("kept", 256)).collect()
    assert {r["doc_id"]: r["kept"] for r in got} == expected
    assert repeats.without_repeats(empty).count() == 0


def test_token_files_give_the_tokenizers_ids(docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, at, expected = Tokenizer.from_file(path), 0, []
    for i, text, *_ in rows:
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        at += len(ids)
    files = token_files.write_token_files(docs, path, str(tmp_path))
    assert sorted(map(tuple, token_files.read_token_files(files).collect())) == expected
    assert token_files.read_token_files(token_files.write_token_files(empty, path, str(tmp_path))).count() == 0


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'t' AS text")
    tree = sharding.uniform_tree(16)
    rows = sharding.shard_documents(docs, tree).withColumn(
        "grown", sharding.assigned_shard(F.col("doc_id"), tree | {"new": {"new": {16: 1.0}}})).toPandas()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard))) and 200 < len(shard) < 430
    assert set(rows["grown"][rows["grown"] != rows["shard"]]) == {16}


def test_mix_meets_its_targets(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' END AS source",
                                        "id % 50 AS size", "IF(id % 3 = 0, 2.0, NULL) AS weight")
    got = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").groupBy("source").agg(
        F.first("target").alias("t"), F.sum("taken").alias("taken"), F.first("source_size").alias("size")).toPandas()
    assert (abs(got["t"] - got["taken"]) <= 50).all() and (got["t"] <= 3 * got["size"] + 1e-6).all()
    assert abs(got["t"].sum() - got["size"].sum()) < 1e-3
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_rules(spark):
    pages = [(1, "http://A.Example.NET/en/x?q"), (2, "https://example.net/de/"), (3, "http://b.org/fr/"), (4, "http://b.org/en/"),
             (5, None), (6, "no url"), (7, "http://net"), (8, "http://internet/x")]
    pages += [(i, f"http://spam.example.com/en/{i}") for i in range(20, 40)] + [(i, f"http://good.example.com/en/{i}") for i in range(40, 70)]
    labels = [(i, 0, 0) for i in range(20, 35)] + [(i, 1, 0) for i in range(40, 60)] + [(61, None, None)]
    got = {r["page_id"]: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(1, 9)] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("org/fr/", "allow"), *[(None, "allow")] * 5]
    assert (got[1]["host"], got[1]["path"], got[7]["path"]) == ("a.example.net", "/en/x", "")
    assert {got[i]["verdict"] for i in range(20, 40)} == {"block"} and {got[i]["verdict"] for i in range(40, 70)} == {"allow"}


def plain_rules(pages, support, confidence):
    """Every set of tokens that is frequent among bad pages and telling enough, from ``(tokens, bad)`` of all pages."""
    words = sorted(set().union(*(t for t, _ in pages)))
    sets = (frozenset(c) for n in range(1, len(words) + 1) for c in combinations(words, n))
    held = {s: [bad for tokens, bad in pages if s <= tokens] for s in sets}
    return [s for s, bad in held.items() if sum(bad) >= support * len(pages) and sum(bad) >= confidence * len(bad)]


def test_mined_rules_block_what_all_combinations_would(spark):
    rng, words = np.random.default_rng(8), list("abcdefgh")
    # a and b always come together among the labelled pages, but not elsewhere.
    draw = lambda: {w for w in words[1:] if rng.random() < 0.4}
    known = [(t | ({"a"} if "b" in t else set()), bool(rng.random() < (0.9 if {"b", "c"} <= t else 0.3))) for t in (draw() for _ in range(120))]
    other = [{w for w in words if rng.random() < 0.3} for _ in range(200)]
    every = [t for t, _ in known] + other
    pages = spark.createDataFrame([(i, sorted(t)) for i, t in enumerate(every)], "page_id long, tokens array<string>")
    labels = spark.createDataFrame([(i, int(not bad), 0) for i, (_, bad) in enumerate(known)], "doc_id long, quality int, toxic int")
    rules = {}
    for r in url_filter.mined_rules(pages, labels, 0.05, 0.7).collect():
        rules.setdefault(r["rule_id"], {}).setdefault(r["item"], set()).add(r["token"])
    want = plain_rules(known, 0.05, 0.7)
    assert want and [any(s <= t for s in want) for t in every] == [any(all(x & t for x in r.values()) for r in rules.values()) for t in every]


def test_many_words_shared_by_all_pages_are_mined_as_one(spark):
    path = "/".join(f"w{chr(97 + i)}" for i in range(25))
    pages = spark.createDataFrame([(i, f"http://h.example.com/{path}/{'bad' if i % 2 else 'good'}/{i}") for i in range(400)], "page_id long, url string")
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(0, 300)], "doc_id long, quality int, toxic int")
    got = url_filter.judge_urls(pages, labels).where("verdict = 'block'").select("page_id").collect()
    assert {r[0] for r in got} == set(range(1, 400, 2))


def test_insults_are_found_when_letters_are_put_in_between():
    """The insult is made up for the test."""
    texts = [prose(i, 40) + (" grumblox " if i % 4 == 0 else " ") + prose(i + 500, 40) for i in range(200)]
    model = toxicity.train(texts, [int(i % 4 == 0) for i in range(200)])
    assert model.score("ka grum.blox lo") >= 0.7 and model.score("GRUMBLOX!!") >= 0.7
    for sign in (".", "_", "*", "\u00b7", " ", " - ", ".."):
        assert model.score(f"ka {sign.join('grumblox')} lo") >= 0.7, sign
    assert model.score("ka gr.u.mb.l.ox lo") >= 0.7
    assert max(model.score(t) for t in (prose(900, 3000), "", None, "12 %%")) < 0.7
    assert toxicity.train([None, "clean"], [0, 0]).score("grumblox") < 0.7


def test_known_tokens_and_base_score_follow_from_the_counts(rows, docs):
    """Training sees every other document; every token's count is taken by hand."""
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t, *_ in rows}
    learnt = Counter(w for i, ws in tokens.items() if i % 2 for w in ws)
    model = language_model.train(docs.where("doc_id % 2 = 1"))
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, model).collect()}
    assert model.tokens == learnt.total() and model.rare == sum(n == 1 for n in learnt.values())
    for i, ws in tokens.items():
        base = sum(np.log10((learnt[w] + 1) / (learnt.total() + len(learnt) + 1)) for w in ws)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(ws), sum(learnt[w] > 0 for w in ws))
        assert got[i]["base_score"] == pytest.approx(base)


def plain_model(texts):
    """Log10 probability of a text by word triples, pairs and words, each count taken from its definition."""
    split = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for ws in split for w in ws)
    rare = {w for w, n in counts.items() if n == 1}

    def marked(ws):
        return ["start", *("rare" if w in rare or w not in counts else w for w in ws)]

    runs = [marked(ws) for ws in split]
    triples = Counter(t for ws in runs for t in zip(ws, ws[1:], ws[2:]))
    pairs = Counter((v, w) for _, v, w in set(triples)) + Counter((ws[0], ws[1]) for ws in runs)
    kinds = Counter(w for _, w in pairs)
    d3, d2, d1 = (language_model.discounts(Counter(c.values())) for c in (triples, pairs, kinds))

    def kept(n, d):
        return max(n - d[min(n, 3)], 0)

    floor = (1 - sum(kept(n, d1) for n in kinds.values()) / len(pairs)) / (len(kinds) + 2)

    def score(text):
        ws, total = marked([*(text or "").encode().lower().split(), b""]), 0
        for i, w in enumerate(ws[1:], 1):
            p = kept(kinds[w], d1) / len(pairs) + floor
            after = {x: n for (v, x), n in pairs.items() if v == ws[i - 1]}
            if after:
                own = {x: kept(n, d2) for x, n in after.items()}
                p = (own.get(w, 0) + (sum(after.values()) - sum(own.values())) * p) / sum(after.values())
            after = {x: n for (u, v, x), n in triples.items() if i > 1 and (u, v) == (ws[i - 2], ws[i - 1])}
            if after:
                own = {x: kept(n, d3) for x, n in after.items() if n > 1}
                p = (own.get(w, 0) + (sum(after.values()) - sum(own.values())) * p) / sum(after.values())
            total += np.log10(p) - (np.log10(len(rare) + 1) if w == "rare" else 0)
        return total

    return score


def test_scores_follow_the_plain_model(rows, docs):
    """The repeated sentences give triples of every count."""
    texts = [t for i, t, *_ in rows if i % 2]
    got = language_model.score_texts(docs, language_model.train(docs.where("doc_id % 2 = 1"))).collect()
    score, own = plain_model(texts), {i: t for i, t, *_ in rows}
    for r in got:
        assert r["score"] == pytest.approx(score(own[r["doc_id"]])), r["doc_id"]


def test_parts_have_tasks_of_their_own(spark):
    rows = spark.range(1000).selectExpr("CAST(id % 200 AS int) AS part")
    dealt = hash_table.in_own_tasks(rows, 200).select("part", F.spark_partition_id().alias("at")).distinct().collect()
    assert len(dealt) == len({r["at"] for r in dealt}) == 200


def test_packed_counts_of_several_runs_add_up(spark):
    runs = [[-(1 << 63), -5, 3, 3, (1 << 63) - 1], [3, 9, (1 << 63) - 1], list(range(100))]

    def pack(batches):
        for batch in batches:
            for i in batch["id"]:
                yield hash_table.packed(*np.unique(np.array(runs[i], np.int64), return_counts=True), 3)

    rows = spark.range(len(runs)).repartition(2).mapInPandas(pack, "part int, counts binary, keys binary")
    held = hash_table.HashTable(hash_table.in_own_tasks(rows, 3), ["n"], "<u4", 3)
    want = Counter(k for run in runs for k in run)
    places, counts = held.find(np.array([*want, 777], np.int64))
    assert counts[:, 0].tolist() == [*want.values(), 0] and len(held) == len(want)
    assert sorted(places) == [-1, *range(len(want))]


def test_adding_up_takes_memory_for_different_keys_only(monkeypatch):
    monkeypatch.setattr(hash_table, "MOST_HELD", 50_000)
    keys, runs = np.arange(20_000, dtype=np.int64) * 3, 400
    row = hash_table.packed(keys, np.ones(len(keys), np.int64), 1, words=keys % 7)
    tracemalloc.start()
    (part, (got, n, words)), = hash_table.added_up((row for _ in range(runs)), ("words",))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert part == 0 and (got == keys).all() and (n == runs).all() and (words == keys % 7).all()
    assert most < runs * keys.nbytes / 4


def test_language_model_is_a_distribution(spark, docs, empty):
    model = language_model.train(docs)
    words = {w for r in docs.collect() for w in (r["text"] or "").encode().lower().split()} | {b"", b"unseen"}
    after = np.array([xxh64_intdigest(x) for w in sorted(words) for x in (b"kaban", w)], np.uint64).view(np.int64)
    p = model.score(after, np.arange(0, len(after), 2))[2][1::2]
    assert 0.9 < (10 ** p).sum() < 1.0 + 1e-6
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, model).collect()}
    assert got[12]["n_tokens"] == got[15]["n_tokens"] == 1 and got[0]["score"] > got[0]["base_score"]
    assert language_model.score_texts(empty, model).count() == 0
