"""Bloom filters of hashed keys, and cascades of them that answer exactly for all keys of a corpus.

The first level of a cascade encodes the listed keys, the second those keys of the corpus that the first
takes for listed, the third the listed keys that the second takes for false positives, and so on until a level
lets none of the other side through. A key is then judged by the first level that doesn't know it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.tokens import mix
from cairn.session import durable

#: Bits for a key and bits set by it; about one unknown key in 300 passes.
KEY_BITS, PROBES = 12, 8


def key_hashes(key: Column) -> list[Column]:
    """Two independent 64-bit hashes of a key."""
    return [F.xxhash64(key, F.lit(seed)).alias(name) for seed, name in ((0, "h1"), (1, "h2"))]


@dataclass
class Bloom:
    """A Bloom filter over pairs of 64-bit hashes; ``seed`` sets filters of the same keys apart."""

    words: np.ndarray
    seed: int = 0

    def places(self, h1: np.ndarray, h2: np.ndarray) -> Iterator[np.ndarray]:
        h1, h2 = h1.astype(np.uint64), mix(h2.astype(np.uint64) + np.uint64(self.seed << 32))
        for probe in range(PROBES):
            yield mix(h1 + np.uint64(probe) * h2) % np.uint64(64 * len(self.words))

    def has(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        found = np.ones(len(h1), bool)
        for place in self.places(h1, h2):
            found &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63))) & np.uint64(1) == 1
        return found


def bloom_filter(keys: DataFrame, count: int, seed: int = 0) -> Bloom:
    """A filter of the keys, columns h1 and h2. Tasks set bits for their rows and Spark merges them word by
    word; the driver gets the finished filter only, 1.5 bytes a key."""
    bloom = Bloom(np.zeros(max(16, -(-count * KEY_BITS // 64)), np.uint64), seed)
    size = len(bloom.words)

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            empty = Bloom(np.broadcast_to(np.uint64(0), size), seed)
            places = np.unique(np.concatenate(list(empty.places(*(np.asarray(c) for c in batch.columns)))))
            word, first = np.unique(places >> np.uint64(6), return_index=True)
            bits = np.uint64(1) << (places & np.uint64(63))
            bits = np.bitwise_or.reduceat(bits, first) if len(bits) else bits
            yield pa.record_batch([word.astype(np.int64), bits.view(np.int64)], names=["word", "bits"])

    parts = keys.select("h1", "h2").mapInArrow(set_bits, "word bigint, bits bigint")
    found = parts.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    bloom.words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bloom


def passing(keys: DataFrame, bloom: Bloom) -> DataFrame:
    """The keys (h1, h2) that a filter takes for its own."""
    shared = keys.sparkSession.sparkContext.broadcast(bloom)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(shared.value.has(*(np.asarray(c) for c in batch.columns))))

    return keys.select("h1", "h2").mapInArrow(keep, "h1 bigint, h2 bigint")


@dataclass
class Cascade:
    levels: list[Bloom]

    def has(self, h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
        """Tells for each key whether it is listed."""
        listed, open_ = np.zeros(len(h1), bool), np.arange(len(h1))
        for level in self.levels:
            open_ = open_[level.has(h1[open_], h2[open_])]
            listed[open_] ^= True
        return listed


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """A cascade that is exact for all keys of ``universe`` and all listed ones; both have h1 and h2, and may
    repeat keys. Only keys that the first level lets through are shuffled."""
    listed = durable(listed.select("h1", "h2").distinct())
    count = listed.count()
    if not count:
        return Cascade([])
    levels = [bloom_filter(listed, count)]
    others = durable(passing(universe, levels[0]).distinct().join(listed, ["h1", "h2"], "left_anti"))
    own = listed
    while count := others.count():
        levels.append(bloom_filter(others, count, len(levels)))
        own, others = others, durable(passing(own, levels[-1]))
    return Cascade(levels)
