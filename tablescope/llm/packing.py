"""Packing pieces of documents into as few fixed-length sequences as possible.

Pieces are dealt by hash into partitions of bounded size and each partition is
packed by itself, best fit decreasing. Lower bounds from dual feasible
functions then certify partitions that cannot do with fewer sequences. Those
without a certificate exchange the pieces of their unfilled sequences and pack
them again, as long as that saves sequences.
"""

from __future__ import annotations

import functools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.session import Scratch

PIECES_PER_PARTITION = 50_000


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; each piece, longest first, goes where the least room is left over."""
    bins, offsets = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room for r more
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            b = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, used
            used += 1
        bins[i], offsets[i] = b, capacity - room
        if room > length:
            with_room[room - length].append(b)
            rooms |= 1 << (room - length)
    return bins, offsets


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins needed: the best of two families of dual feasible functions."""
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)[: capacity + 1]
    sizes = np.arange(capacity + 1)
    n, total = np.cumsum(counts), np.cumsum(counts * sizes)
    small = np.arange(1, capacity // 2 + 1)  # leave out pieces below this size, count those that only fit with such as full
    full = n[-1] - n[capacity - small]
    best = int((-(-(full * capacity + total[capacity - small] - total[small - 1]) // capacity)).max(initial=0))
    for k in range(1, 21):  # round sizes to multiples of 1/k
        scaled = (k + 1) * sizes
        value = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((counts * value).sum()) // (k * capacity)))
    return max(best, -(-int(total[-1]) // capacity))


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = 4096, rounds: int = 4,
         per_partition: int = PIECES_PER_PARTITION) -> DataFrame:
    """Place every piece: the columns `keys` and `length`, then `sequence_id` and `offset`.

    Offsets run from 0 without gaps. `length` must be between 1 and `capacity`.
    Rows with equal keys are separate pieces. An empty table gives an empty one.
    """
    spark = pieces.sparkSession
    scratch = Scratch(spark, "packing")
    open_pieces = scratch.keep(
        pieces.select(*keys, F.col(length).cast("long").alias("_length")).withColumn("_deal", F.xxhash64(*keys, "_length")), "pieces"
    )
    schema = open_pieces.schema.add("_part", "long").add("_bin", "long").add("_offset", "long").add("_full", "boolean").add("_certified", "boolean")
    names = schema.names

    def place(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["_length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths)
        return group.assign(
            _bin=bins, _offset=offsets, _full=filled[bins] == capacity, _certified=len(filled) <= fewest_bins(lengths, capacity)
        )[names]

    def place_all(unplaced: DataFrame, r: int) -> DataFrame:
        parts = max(1, -(-unplaced.count() // per_partition))
        dealt = unplaced.select(*keys, "_length", "_deal", F.pmod(F.xxhash64("_deal", F.lit(r)), F.lit(parts)).alias("_part"))
        placed = dealt.groupBy("_part").applyInPandas(place, schema)
        sequence = (F.lit(r * 2**24) + F.col("_part")) * 2**24 + F.col("_bin")
        return scratch.keep(placed.withColumn("_sequence", sequence), f"round-{r}")

    settled, placed = [], place_all(open_pieces, 0)
    loose = ~F.col("_certified") & ~F.col("_full")
    for r in range(1, rounds):
        to_exchange = placed.where(loose)
        sequences = to_exchange.where("_offset = 0").count()
        if not sequences:
            break
        again = place_all(to_exchange, r)
        if again.where("_offset = 0").count() >= sequences:
            break
        settled.append(placed.where(~loose))
        placed = again
    out = functools.reduce(DataFrame.unionByName, settled, placed)
    return out.select(*keys, F.col("_length").alias(length), F.col("_sequence").alias("sequence_id"), F.col("_offset").alias("offset"))
