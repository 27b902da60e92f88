"""Toxicity scores from a subsequence string-kernel SVM with Nyström landmarks.

The kernel compares words by their subsequences of four letters within six places, with ``DECAY`` for
each place skipped, so an insult with letters, dots or digits put in between keeps most of its
similarity. Letters with a sign or space after each are joined first, so an insult that is spelt out
('i.d.i.o.t', 'i d i o t') counts as the plain word. The SVM is trained on words of labelled texts: insults are the words that explain the
toxic texts (most toxic texts, none of the clean ones, repeated until few are left over), and the
clean texts' words are the other class. Landmarks approximate the kernel; because the decision is
linear in subsequences, the landmarks' weights fold into one table of subsequences, and a text is
scored in a single pass over its bytes. A text is as toxic as its most toxic word.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mostrador.llm.common import table

# At most this many labelled texts of either class are learnt from.
SAMPLE = 2500
LANDMARKS = 160
ROUNDS = 4
CAUTION = 4
DECAY = 0.7
THRESHOLD = 0.7
PLACES = [(a, b, d) for a, b, d in combinations(range(1, 6), 3) if d <= 5]
BLOCK = 1 << 20

# Letters a to z are 1 to 26, digits and signs that stand for letters count as those, the last bytes
# of other letters are 27 to 30, white space is 31, and anything else is 0 and only ever skipped.
EDGE = 31
_CODES = np.zeros(256, np.int32)
_CODES[0x80:0xC0] = 27 + np.arange(64) % 4
for _letters in (zip(range(97, 123), range(1, 27)), zip(range(65, 91), range(1, 27)),
                 ((ord(sign), ord(letter) - 96) for sign, letter in zip("013457@$", "oieastas"))):
    for _byte, _code in _letters:
        _CODES[_byte] = _code
_CODES[list(b"\t\n\v\f\r ")] = EDGE
_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))

# Pieces of one or two letters with a sign between them, or four or more single letters in a row.
_SPELT = re.compile(r"\b\w{1,2}(?:[^\w\s]\w{1,2}\b){2,}|\b\w(?:\W{1,3}\w\b){3,}")


def _plain(text: str) -> str:
    """The text with words that signs or spaces spell out letter by letter put together."""
    return _SPELT.sub(lambda m: re.sub(r"[^\w@$]", "", m[0]), text.replace("_", "-"))


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of the feature vector of a word of so many letters, repeated subsequences aside."""
    total = sum(DECAY ** (2 * (d - 3)) * (np.maximum(lengths, 4) + 2 - d) for _, _, d in PLACES)
    return np.sqrt(total)


def _subsequences(data: bytes) -> Iterable[tuple[np.ndarray, float]]:
    """For every place pattern, the subsequence that starts at each byte (as a number) and its weight."""
    raw = np.frombuffer(data + b" " * 5, np.uint8)
    c = _CODES[raw]
    # A lone sign between letters is skipped; signs beside each other or beside white space end a word.
    sign = (c == 0) & (raw < 0x80)
    outside = sign | (c == EDGE)
    c[1:-1][sign[1:-1] & (outside[2:] | outside[:-2])] = EDGE
    n = len(data)
    head = {a: c[:n] << 15 | c[a:n + a] << 10 for a in (1, 2, 3)}
    tail = {g: c[:-g] << 5 | c[g:] for g in (1, 2, 3)}
    for a, b, d in PLACES:
        yield head[a] | tail[d - b][b:n + b], DECAY ** (d - 3)


def _values(data: bytes, table: np.ndarray) -> np.ndarray:
    """Decision value of every word of ``data``, before the bias. A word takes in the space before it."""
    data = b" " + data
    space = np.concatenate([_SPACE[np.frombuffer(data, np.uint8)], [True]])
    turns = np.flatnonzero(space[1:] != space[:-1])
    starts = turns[::2]
    if not len(starts):
        return np.zeros(0)
    hits = np.zeros(len(data), np.float32)
    for found, weight in _subsequences(data):
        hits += np.float32(weight) * table[found]
    letters = _CODES[np.frombuffer(data, np.uint8)] % EDGE > 0
    return np.add.reduceat(hits, starts) / _norms(np.add.reduceat(letters, starts, dtype=np.int64))


def _blocks(data: bytes) -> Iterable[bytes]:
    """``data`` in blocks of about ``BLOCK`` bytes, cut after white space where there is any."""
    at = 0
    while at < len(data):
        cut = data.find(b" ", at + BLOCK, at + 2 * BLOCK) + 1 or at + 2 * BLOCK
        yield data[at:cut]
        at = cut


@dataclass
class ToxicityModel:
    table: np.ndarray
    bias: float = 0.0
    slope: float = 1.0
    middle: float = 0.0

    def strongest(self, text: str | None) -> float:
        """Decision value of the text's most toxic word; that of no subsequence at all without words."""
        best = 0.0
        for data in _blocks(_plain(text or "").encode("utf-8", "replace")):
            best = max(best, _values(data, self.table).max(initial=0.0))
        return float(best) + self.bias

    def score(self, text: str | None) -> float:
        """0 to 1; the middle between the classes is at ``THRESHOLD``."""
        z = self.slope * (self.strongest(text) - self.middle) + np.log(THRESHOLD / (1 - THRESHOLD))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _telling_words(toxic: list[set[str]], clean: Counter) -> list[str]:
    """Words absent from clean texts that explain the toxic ones, by texts not yet explained.

    Each is in a hundredth of the toxic texts at least; so are the words in a thirtieth of them, which
    are added although others explain their texts.
    """
    texts = [{w for w in words if w not in clean and len(w) > 3} for words in toxic]
    counts, holders, chosen = Counter(), {}, []
    for i, words in enumerate(texts):
        counts.update(words)
        for w in words:
            holders.setdefault(w, []).append(i)
    counts = Counter({w: n for w, n in counts.items() if n >= max(2, len(texts) / 100)})
    often = [w for w, n in counts.items() if n >= max(4, len(texts) / 30)]
    left = set(range(len(texts)))
    while counts and (best := max(counts.items(), key=lambda x: (x[1], x[0])))[1] > 1:
        chosen.append(best[0])
        for i in left.intersection(holders[best[0]]):
            left.discard(i)
            for w in texts[i]:
                if w in counts:
                    counts[w] -= 1
    return list(dict.fromkeys(chosen + often))


def _features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and normalised weight of all subsequences of ``words``."""
    raw = [w.encode("utf-8", "replace") for w in words]
    data = b"".join(b" " + w + b" " * 6 for w in raw)
    owner = np.repeat(np.arange(len(raw)), [len(w) + 7 for w in raw])
    norm = _norms(np.array([(_CODES[list(w)] > 0).sum() for w in raw]))
    parts = []
    for found, weight in _subsequences(data):
        four = [found >> 15, found >> 10 & 31, found >> 5 & 31, found & 31]
        whole = np.logical_and.reduce([x > 0 for x in four]) & (four[1] < EDGE) & (four[2] < EDGE)
        parts.append((owner[whole], found[whole], weight / norm[owner[whole]]))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _svm(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Weights of a linear SVM with squared hinge loss, by Newton steps; the last one is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        xi = x[inside] * cost[inside, None]
        new = np.linalg.solve(np.eye(len(w)) + xi.T @ x[inside], xi.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def _landmarks(marks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inverse root of the landmarks' kernel matrix, their subsequences, and these by landmark."""
    owner, found, weight = _features(marks)
    known, column = np.unique(found, return_inverse=True)
    z = np.zeros((len(known), len(marks)))
    np.add.at(z, (column, owner), weight)
    values, vectors = np.linalg.eigh(z.T @ z)
    return vectors[:, values > 1e-6] / np.sqrt(values[values > 1e-6]), known, z


def _kernel(words: list[str], known: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Kernel of every word with every landmark."""
    owner, found, weight = _features(words)
    at = np.minimum(np.searchsorted(known, found), len(known) - 1)
    hits = np.flatnonzero(known[at] == found)
    kernel = np.zeros((len(words), z.shape[1]))
    for k in np.array_split(hits, len(hits) // 20_000 + 1):
        np.add.at(kernel, owner[k], weight[k, None] * z[at[k]])
    return kernel


def train(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts. Without a toxic text or a telling word every text scores near 0."""
    def words(text: str | None) -> set[str]:
        return {sys.intern(w) for w in re.findall(r"[^\s\W_]{2,}", (text or "").lower())}

    # The words of single texts take much memory: those of clean texts are counted one text at a time.
    clean = Counter(w for t, y in zip(texts, toxic) if not y for w in words(t))
    bad = _telling_words([words(t) for t, y in zip(texts, toxic) if y], clean)
    if not bad:
        return ToxicityModel(np.zeros(1 << 20, np.float32), middle=1.0, slope=10.0)
    common = [w for w, _ in clean.most_common(2000)]
    good = list(dict.fromkeys(common + sorted(clean, key=hash_order)[:4000]))
    marks = bad[:LANDMARKS] + good[:LANDMARKS // 4]
    every = list(clean)
    line = " ".join(every).encode("utf-8", "replace")
    for _ in range(ROUNDS):
        root, known, z = _landmarks(marks)
        y = np.repeat([1.0, -1.0], [len(bad), len(good)])
        w = _svm(_kernel(bad + good, known, z) @ root, y, np.where(y > 0, 100.0, 50.0))
        folded = np.zeros(1 << 20, np.float32)
        folded[known] = z @ (root @ w[:-1])
        # The clean words that look most toxic so far join the next round, the first as landmarks too.
        close = [every[i] for i in np.argsort(-_values(line, folded))[:1500]]
        marks = list(dict.fromkeys(marks + close[:LANDMARKS // 4]))
        good = list(dict.fromkeys(good + close))
    model = ToxicityModel(folded, float(w[-1]))
    return _calibrated(model, np.array([model.strongest(t) for t in texts]), np.array(toxic) > 0)


def hash_order(word: str) -> int:
    """A fixed shuffled order of words."""
    return int(pd.util.hash_array(np.array([word], object))[0])


def _calibrated(model: ToxicityModel, values: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
    """Put the middle where the classes are told apart best; errors on clean texts count more."""
    order = np.argsort(values)
    v, t = values[order], toxic[order]
    right = CAUTION * np.cumsum(~t) / max(1, (~t).sum()) + 1 - np.cumsum(t) / max(1, t.sum())
    best = np.flatnonzero(right[:-1] >= right[:-1].max() - 1e-9) if len(v) > 1 else np.array([0])
    gaps = v[np.minimum(best + 1, len(v) - 1)] - v[best]
    k = best[np.argmax(gaps)]
    model.middle = float((v[k] + v[min(k + 1, len(v) - 1)]) / 2)
    model.slope = float(4 / max(np.std(v), 1e-3))
    return model


def train_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Train on up to ``sample`` texts of each class, chosen by a hash of ``doc_id``.

    ``labels(doc_id, toxic)`` says which texts are toxic; rows without a label are left out.
    """
    labels = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in labels.groupBy((F.col("toxic") > 0).alias("toxic")).count().collect()}
    part = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1_000_000))
    share = F.when(F.col("toxic") > 0, sample / counts.get(True, 1)).otherwise(sample / counts.get(False, 1))
    chosen = labels.where(part < share * 1_000_000)
    # Bounded by the sample's size.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values("doc_id")
    return train(rows["text"].tolist(), (rows["toxic"] > 0).astype(int).tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def of(batch: pd.Series) -> pd.Series:
        return batch.map(model.score, na_action=None).astype("float64")

    return of(text)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw a third of the labels."""
    docs, third = table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3
    model = train_on(docs, table(spark, root, "labels").where(third != 1))
    return docs.select("doc_id", (third == 1).alias("held_out"), toxicity(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))
