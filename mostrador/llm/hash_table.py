"""Sorted hash arrays in the shared folder: written by Spark, memory-mapped by the workers."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mostrador.llm.common import staged
from mostrador.llm.files import new_file, read_array
from mostrador.session import shared_dir

# Packed keys of a part are added up as soon as there are more than this and twice the different ones.
MOST_HELD = 1 << 21


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Part of the table that holds each key."""
    h = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((h >> np.uint64(33)) % np.uint64(parts)).astype(np.int32)


def in_own_tasks(rows: DataFrame, parts: int) -> DataFrame:
    """``rows`` with each value of ``part`` (0 to ``parts`` - 1) in a task of its own, adding the column ``task``.

    Spark deals rows by a hash, which would put several parts into some tasks and none into others. So each part
    gets a number whose hash leads to its own task.
    """
    number = F.col("id").cast("int")
    free = rows.sparkSession.range(32 * parts).groupBy(F.pmod(F.hash(number), F.lit(parts)).alias("to")).agg(F.min(number).alias("n"))
    found = {r["to"]: r["n"] for r in free.collect()}
    # Hardly ever does a task have no number among so many; its part then shares another one's.
    numbers = F.array(*(F.lit(found.get(p, p)) for p in range(parts)))
    return rows.withColumn("task", F.get(numbers, F.col("part"))).repartition(parts, "task")


def packed(keys: np.ndarray, counts: np.ndarray, parts: int, part: np.ndarray | None = None, **more: np.ndarray) -> pd.DataFrame:
    """Sorted keys and their counts as one row ``(part, keys, counts)`` for each part, with ``more`` columns of 32 bits.

    A key goes to the part that would hold it in a table, or to the one given in ``part``.
    """
    part = part_of(keys, parts) if part is None else part
    order = np.argsort(part.astype(np.uint16) if parts <= 1 << 16 else part, kind="stable")
    keys, ends = keys[order], np.searchsorted(part[order], np.arange(parts + 1))
    held = np.flatnonzero(np.diff(ends))
    runs = [slice(ends[p], ends[p + 1]) for p in held]
    small = {name: values[order].astype("<u4") for name, values in ({"counts": counts} | more).items()}
    # Steps between sorted keys are small; their upper bytes, laid side by side, shrink in the shuffle.
    return pd.DataFrame({"part": held} | {name: [values[r].tobytes() for r in runs] for name, values in small.items()} | {"keys": [
        np.diff(keys[r], prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes() for r in runs]})


def _unpacked(keys: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(keys, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel())


def _summed(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Every key once, in order, with the sum of its counts and its other values."""
    keys, counts, *more = map(np.concatenate, zip(*held))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first, dtype=np.int64), *(values[order[first]] for values in more)


def added_up(batches: Iterator[pd.DataFrame], more: tuple[str, ...] = (), key: Callable[..., np.ndarray] | None = None
             ) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """Of packed rows sorted by part: each part with its keys, the sums of their counts, and ``more`` columns.

    With ``key``, rows are added up by what it makes of the packed keys and ``more``; the packed keys then come last.
    Memory follows the number of different keys in a part, not the number of rows.
    """
    part, held, n, most = None, [], 0, MOST_HELD
    for batch in batches:
        for p, k, counts, *values in zip(*(batch[c] for c in ("part", "keys", "counts", *more))):
            if held and p != part:
                yield part, _summed(held)
                held, n, most = [], 0, MOST_HELD
            part, keys, values = p, _unpacked(k), [np.frombuffer(v, "<u4") for v in values]
            counts = np.frombuffer(counts, "<u4")
            held.append((key(keys, *values), counts, *values, keys) if key else (keys, counts, *values))
            n += len(keys)
            if n > most:
                held = [_summed(held)]
                n = len(held[0][0])
                most = max(MOST_HELD, 2 * n)
    if held:
        yield part, _summed(held)


class HashTable:
    """Rows ``(part, key, value columns)``, unique by key, as one key and one value file per part.

    Rows made by ``packed`` are added up by key first, which takes one part at a time into memory.
    Only the file names are kept here; a worker maps the files when it first looks something up.
    """

    def __init__(self, rows: DataFrame, columns: list[str], dtype: str, parts: int):
        add_up = "keys" in rows.columns
        self.parts, self.width, self.dtype = parts, len(columns), dtype
        folder = shared_dir(rows.sparkSession, f"hash-table-{uuid.uuid4().hex}")

        def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            open_part, n, out = None, 0, []
            if add_up:
                batches = (pd.DataFrame({"part": part, "key": keys, "n": counts}) for part, (keys, counts) in added_up(batches))
            for batch in batches:
                for part, run in batch.groupby("part", sort=False):
                    if part != open_part:
                        if open_part is not None:
                            yield close(open_part, n, out)
                        open_part, n, out = part, 0, [new_file(folder, "keys"), new_file(folder, "values")]
                    n += len(run)
                    out[0][1].write(run["key"].to_numpy("<i8").tobytes())
                    out[1][1].write(run[columns].to_numpy(dtype).tobytes())
            if open_part is not None:
                yield close(open_part, n, out)

        def close(part: int, n: int, out: list) -> pd.DataFrame:
            for _, stream in out:
                stream.close()
            return pd.DataFrame({"part": [part], "n": [n], "keys": [out[0][0]], "values": [out[1][0]]})

        rows = rows.sortWithinPartitions("part") if add_up else rows.select("part", "key", *columns).sortWithinPartitions("part", "key")
        self.manifest = staged(rows.mapInPandas(
            write, "part int, n long, keys string, values string"), "hash-table-manifest")
        # One row per part.
        files = {r["part"]: r for r in self.manifest.collect()}
        self.files = [(files[p]["keys"], files[p]["values"]) if p in files else None for p in range(parts)]
        self.starts = np.cumsum([0] + [files[p]["n"] if p in files else 0 for p in range(parts)])

    def __len__(self) -> int:
        return int(self.starts[-1])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k not in ("manifest", "_mapped")}

    @cached_property
    def _mapped(self) -> list:
        return [f and (read_array(f[0], "<i8").view(np.ndarray), read_array(f[1], self.dtype).view(np.ndarray).reshape(-1, self.width))
                for f in self.files]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the table (-1: missing) and values (0: missing) of every key."""
        places, values = np.full(len(keys), -1, np.int64), np.zeros((len(keys), self.width), self.dtype)
        part = part_of(keys, self.parts)
        # Numbers of 16 bits are sorted in linear time; within a part, sorted keys stay sorted.
        order = np.argsort(part.astype(np.uint16) if self.parts <= 1 << 16 else part, kind="stable")
        ends = np.concatenate([[0], np.cumsum(np.bincount(part, minlength=self.parts))])
        sought = keys[order]
        for p, held in enumerate(self._mapped):
            own = sought[ends[p]:ends[p + 1]]
            if held is not None and len(own):
                at = np.searchsorted(held[0], own)
                np.minimum(at, len(held[0]) - 1, out=at)
                hit = np.flatnonzero(held[0].take(at) == own)
                at, to = at.take(hit), order[ends[p]:ends[p + 1]].take(hit)
                places[to] = at + self.starts[p]
                values[to] = held[1].take(at, axis=0)
        return places, values
