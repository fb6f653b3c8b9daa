"""Long vectors of counts, summed over all partitions of a table, and minimal perfect hashes to index them by."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tablescope.llm.words import mix

BLOCKS = 16


def summed(rows: DataFrame, length: int, add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """The sum of one vector of `length` integers per partition; `add` adds a batch of rows to its partition's vector.

    Vectors are summed block by block on the executors, so only the result leaves Spark.
    """
    padded = -(-max(1, length) // BLOCKS) * BLOCKS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(padded, dtype="<i8")
        for batch in batches:
            add(total[:length], batch)
        if total.any():
            narrow = total.astype("<i4") if np.abs(total).max() < 2**31 else total
            yield pa.RecordBatch.from_arrays([pa.array(range(BLOCKS), pa.int32()), pa.array([b.tobytes() for b in narrow.reshape(BLOCKS, -1)], pa.binary())], ["block", "counts"])

    def join(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(padded // BLOCKS, dtype="<i8")
        for part in group["counts"]:
            total += np.frombuffer(part, dtype=f"<i{len(part) // len(total)}")
        return pd.DataFrame({"block": group["block"][:1], "counts": [total.tobytes()]})

    kind = "block int, counts binary"
    total = np.zeros((BLOCKS, padded // BLOCKS), dtype=np.int64)
    for row in rows.mapInArrow(count, kind).groupBy("block").applyInPandas(join, kind).collect():
        total[row["block"]] = np.frombuffer(row["counts"], dtype="<i8")
    return total.reshape(-1)[:length]


class MinimalHash:
    """Gives each of n distinct 64-bit keys a number of its own below n, at a few bits a key.

    Keys are hashed into a bit array of twice their number. Those alone in
    their place own its bit; the others go on to the next array. A key's number
    is the count of set bits before its own. Other keys get any number or -1.
    """

    def __init__(self, keys: np.ndarray):
        self._levels: list[np.ndarray] = []
        left = keys.view(np.uint64)
        while len(left):
            places = self._places(left, len(self._levels), 64 * -(-len(left) // 32))
            taken = np.bincount(places, minlength=64 * -(-len(left) // 32))
            self._levels.append(np.packbits(taken == 1, bitorder="little").view("<u8"))
            left = left[taken[places] != 1]
        ones = np.bitwise_count(np.concatenate([np.empty(0, np.uint64), *self._levels])).astype(np.int64)
        self._before = np.cumsum(ones) - ones

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        found, left, first = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, words in enumerate(self._levels):
            places = self._places(keys[left], level, 64 * len(words))
            word, bit = words[places >> 6], (places & 63).astype(np.uint64)
            own = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[own]] = (self._before[first + (places >> 6)] + below)[own]
            left, first = left[~own], first + len(words)
        return found
