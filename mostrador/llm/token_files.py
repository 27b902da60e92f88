"""Documents as token ids in flat binary files.

Documents are sorted by ``doc_id`` into ranges. Each range gives two files: the token ids of its
documents one after another (unsigned 16-bit little-endian integers, or 32-bit ones for vocabularies
over 65,536), and 64-bit integers: its document ids, then where each document ends. A manifest names
the files in order; the position of a range's first token is the sum of the tokens before it.
"""

from __future__ import annotations

import os
import re
import string
import uuid
from array import array
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mostrador.llm.common import staged, table
from mostrador.llm.files import new_file, read_array
from mostrador.session import shared_dir

END = 2
# Words remembered by each worker, and the characters of the longest.
REMEMBERED = 1_000_000
LONGEST = 64
# Texts are taken in runs of about this many characters, and new words in lots of this many words.
RUN = 4_000_000
LOT = 100
# Byte-level BPE never merges across the start of white space, nor from a letter to the sign that ends a sentence
# or clause, so words and such signs can be encoded alone.
_SPACE = np.isin(np.arange(256), list(b" \n\r\t"))
_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_SIGN = np.isin(np.arange(256), list(b".,;:!?"))
_WORD = re.compile(r" ?\S+")
_OTHER_SPACE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


def _pieces(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Words with the white space before each, signs behind words, and how many of them end with or before each text.

    A text with other white space is one piece.
    """
    data = [t.encode("utf-8") for t in texts]
    sizes = np.fromiter(map(len, data), np.int64, len(data))
    ends = np.cumsum(sizes)
    raw = np.frombuffer(b"".join(data), np.uint8)
    space = _SPACE[raw]
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[1:] |= _SIGN[raw[1:]] & _LETTER[raw[:-1]]
    for i, text in enumerate(texts):
        if _OTHER_SPACE.search(text):
            starts[ends[i] - sizes[i]:ends[i]] = False
    starts[(ends - sizes)[sizes > 0]] = True
    at = np.flatnonzero(starts)
    offsets = np.append(at, len(raw)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(raw)])
    return pieces, np.searchsorted(at, ends)


class Encoder:
    """Encodes texts as the tokenizer file does, remembering words already seen."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.kind = "H" if self.dtype == "<u2" else "I"
        self.line = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes] = {}

    def _encoded(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encoded_words(self, words: list[str]) -> list[bytes]:
        """The same for single words: one text with a word per line is much faster than many texts."""
        ids = np.frombuffer(self._encoded(["\n".join(words)])[0], self.dtype)
        ends = np.flatnonzero(ids == self.line)
        if len(ends) != len(words) - 1:
            return self._encoded(words)
        starts = [0, *(ends + 1).tolist()]
        return [ids[i:j].tobytes() for i, j in zip(starts, [*ends.tolist(), len(ids)])]

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        # A word may have one space before it; a line end in front of other white space would join it.
        words, other = [], []
        for p in new:
            (words if _WORD.fullmatch(p) else other).append(p)
        fresh = dict(zip(other, self._encoded(other)))
        for i in range(0, len(words), LOT):
            fresh.update(zip(words[i:i + LOT], self._encoded_words(words[i:i + LOT])))
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.known.update((p, ids) for p, ids in fresh.items() if len(p) <= LONGEST)
        return fresh

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text ends in them."""
        pieces, upto = _pieces(texts)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False)
        found = list(map(self.known.get, different))
        fresh = self._learn([p for p, ids in zip(different, found) if ids is None])
        found = [fresh[p] if ids is None else ids for p, ids in zip(different, found)]
        ids = np.frombuffer(b"".join(found), self.dtype)
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize
        # Every piece takes its run of ids from those of the different ones.
        at = coded.indices.to_numpy()
        n, starts = sizes[at], (np.cumsum(sizes) - sizes)[at]
        ends = np.concatenate([[0], np.cumsum(n)])
        return ids[np.repeat(starts - ends[:-1], n) + np.arange(ends[-1])], ends[upto]


@cache
def encoder(path: str) -> Encoder:
    """One encoder per worker and tokenizer."""
    return Encoder(path)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = END) -> DataFrame:
    """Write ``docs(doc_id, text)`` and return the manifest, one row per range of documents.

    Null texts count as empty, and an empty text is just the ``end`` id. Rows with equal ``doc_id`` are
    kept side by side. An empty table gives an empty manifest.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, ids, ends, at = encoder(tokenizer), [], [], 0
        tokens, stream = new_file(folder, "tokens")
        with stream:
            for batch in batches:
                texts = batch["text"].fillna("")
                for _, rows in texts.groupby(texts.str.len().cumsum() // RUN, sort=False).indices.items():
                    found, stops = encode.encode(texts.iloc[rows].tolist())
                    stream.write(np.insert(found, stops, end).tobytes())
                    ids.append(batch["doc_id"].iloc[rows])
                    ends.append(at + stops + np.arange(1, len(rows) + 1))
                    at = int(ends[-1][-1])
        if ids:
            index, stream = new_file(folder, "index")
            with stream:
                stream.write(np.array([np.concatenate(ids), np.concatenate(ends)], "<i8").tobytes())
            yield pd.DataFrame({"first": ids[0].iloc[:1].to_numpy(), "tokens": tokens, "index": index, "dtype": encode.dtype, "n": at})

    files = staged(docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                   .mapInPandas(write, "first long, tokens string, index string, dtype string, n long"), "token-manifest")
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files.

    ``start`` counts the ids of all documents before it; the checksum is that of the ids as unsigned
    32-bit little-endian integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples():
                tokens, (ids, ends) = read_array(file.tokens, file.dtype), read_array(file.index, "<i8").reshape(2, -1)
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({"doc_id": ids, "start": starts + file.base, "n_tokens": ends - starts, "ids_crc32": [
                    crc32(tokens[i:j].astype("<u4").tobytes()) for i, j in zip(starts, ends)]})

    return manifest.repartition("tokens").mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, write the files and describe each document from them."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = shared_dir(spark, f"token-files-{uuid.uuid4().hex}")
    return read_token_files(write_token_files(table(spark, root, "documents"), tokenizer, folder))
