"""Counts of many distinct keys in dense vectors, indexed by a minimal perfect hash.

The hash is built in levels: each key has one place in a level's bits, a bit is
set where just one key falls, and the others go on to the next level. The number of set bits before a key's own is its
index, so n keys have the indexes 0 to n - 1. A key that the hash was not built for can get any index, so the
keys are stored beside their counts and compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowscope.llm.flat import mix

#: Keys that are hashed together in one task.
GROUP = 100_000
#: Entries of the vectors that are summed together.
SLICE = 1 << 16


def _places(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> np.ndarray:
    return (mix(keys.view(np.uint64) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.asarray(sizes).astype(np.uint64)).astype(np.int64)


def hash_levels(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Bits of all levels for distinct keys, in whole 64-bit words."""
    level = 0
    while len(keys):
        size = -(-2 * len(keys) // 64) * 64
        places = _places(keys, level, size)
        alone = np.bincount(places, minlength=size) == 1
        yield np.packbits(alone, bitorder="little").view(np.uint64)
        keys = keys[~alone[places]]
        level += 1


@dataclass
class PerfectHash:
    """Levels of all groups of keys, one after the other; a key's group is its remainder."""

    words: np.ndarray
    before: np.ndarray  # set bits before each word
    starts: np.ndarray  # first bit by group and level
    sizes: np.ndarray  # bits by group and level, 0 where a group has no more levels

    @classmethod
    def join(cls, groups: int, levels: list[tuple[int, int, bytes]]) -> PerfectHash:
        depth = 1 + max((level for _, level, _ in levels), default=0)
        starts, sizes, words, at = np.zeros((groups, depth), np.int64), np.zeros((groups, depth), np.int64), [np.zeros(0, np.uint64)], 0
        for group, level, bits in levels:
            words.append(np.frombuffer(bits, np.uint64))
            starts[group, level], sizes[group, level] = at, 64 * len(words[-1])
            at += 64 * len(words[-1])
        words = np.concatenate(words)
        set_bits = np.cumsum(np.bitwise_count(words), dtype=np.int64)
        return cls(words, set_bits - np.bitwise_count(words), starts, sizes)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The index of each key; -1 or anything for a key that the hash was not built for."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        groups = keys % len(self.sizes)
        for level in range(self.sizes.shape[1]):
            left = left[self.sizes[groups[left], level] > 0]
            own = groups[left]
            bit = self.starts[own, level] + _places(keys[left], level, self.sizes[own, level])
            word, shift = self.words[bit >> 6], (bit & 63).astype(np.uint64)
            hit = (word >> shift & np.uint64(1)).astype(bool)
            lower = np.bitwise_count(word & ((np.uint64(1) << shift) - np.uint64(1)))
            found[left[hit]] = (self.before[bit >> 6] + lower)[hit]
            left = left[~hit]
        return found


def perfect_hash(keys: DataFrame, number: int) -> PerfectHash:
    """Build the hash of a column ``key`` of about ``number`` distinct non-negative longs; each group of keys in its own task."""
    groups = number // GROUP | 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [np.zeros(0, np.int64)] + [b.column("key").to_numpy() for b in batches]
        found = np.concatenate(parts)
        for group in np.unique(found % groups).tolist():
            bits = [level.tobytes() for level in hash_levels(found[found % groups == group])]
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(bits), pa.int64()), pa.array(range(len(bits)), pa.int32()),
                                              pa.array(bits, pa.binary())], names=["number", "level", "bits"])

    levels = (keys.select("key", (F.col("key") % groups).alias("number")).repartition(groups, "number").select("key")
              .mapInArrow(build, "number long, level int, bits binary").collect())
    return PerfectHash.join(groups, [tuple(r) for r in levels])


@dataclass
class KeyCounts:
    """Keys and their counts at the indexes of a perfect hash."""

    index: PerfectHash
    keys: np.ndarray
    counts: np.ndarray

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The count of each key; 0 for unknown keys."""
        at = self.index.find(keys)
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        return np.where((at >= 0) & (self.keys[at] == keys), self.counts[at], 0)


def _blocks(vectors: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(vectors), pa.int32()), pa.array([v.tobytes() for v in vectors.values()], pa.binary())], names=["slice", "sums"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for number, sums in zip(batch.column("slice").to_pylist(), batch.column("sums")):
            own = np.frombuffer(sums.as_buffer(), np.int64).reshape(2, -1)
            # Keys are the same in every vector that has them, and 0 elsewhere.
            totals[number] = np.stack([np.maximum(totals[number][0], own[0]), totals[number][1] + own[1]]) if number in totals else own
    for number, vector in totals.items():
        yield _blocks({number: vector})


def count_keys(partial: DataFrame) -> KeyCounts:
    """Sum the counts of a written table (key, n), where a key may occur many times, into a table for lookups.

    Every task sums its rows into a dense vector, and slices of these are summed in
    turn. There are only so many vectors that they hold fewer entries than the rows they sum up.
    """
    spark = partial.sparkSession
    distinct = partial.select("key").distinct()
    rows, number = partial.count(), distinct.count()
    index = perfect_hash(distinct, number)
    shared = spark.sparkContext.broadcast(index)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = -(-number // SLICE) * SLICE
        vector = np.zeros((2, size), np.int64)
        for batch in batches:
            keys = batch.column("key").to_numpy()
            at = shared.value.find(keys)
            vector[0, at] = keys
            np.add.at(vector[1], at, batch.column("n").to_numpy())
        for first in range(0, size, SLICE):
            if vector[1, first:first + SLICE].any():
                yield _blocks({first // SLICE: vector[:, first:first + SLICE]})

    schema = "slice int, sums binary"
    slices = (partial.coalesce(max(1, rows // (4 * number + 1))).mapInArrow(add, schema).repartition("slice").mapInArrow(_summed, schema).collect())
    whole = [np.frombuffer(r["sums"], np.int64).reshape(2, -1) for r in sorted(slices, key=lambda r: r["slice"])]
    keys, counts = np.concatenate(whole, axis=1)[:, :number] if whole else np.zeros((2, 0), np.int64)
    return KeyCounts(index, keys, counts)
