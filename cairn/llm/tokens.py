"""Vectorised word splitting and hashing of Arrow text columns.

All functions work on the UTF-8 bytes of a whole record batch at once, so no Python
object is made per word. ASCII letters are lower-cased; other characters stay as they are.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Base of the rolling hash, odd and so invertible modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_CODES[65:91] = BYTE_CODES[97:123]
#: Bytes hashed in one piece; keeps the working arrays of a task near 25 MB.
PIECE_BYTES = 1 << 19


def word_bytes(separators: list[int]) -> np.ndarray:
    """A table telling for each byte whether it belongs to a word."""
    table = np.ones(256, bool)
    table[separators] = False
    return table


#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALNUM = word_bytes([*range(0x30), *range(0x3A, 0x61 - 0x20), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words are runs of anything but ASCII white space.
NON_SPACE = word_bytes([0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(4)
def power_table(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> np.ndarray:
    return power_table(int(base), 1 << max(16, int(n).bit_length()))[:n]


@dataclass
class Words:
    """The words of consecutive documents, in order."""

    data: np.ndarray  # the bytes of the documents
    offsets: np.ndarray  # where each document begins in data, and the end
    starts: np.ndarray  # byte positions of the words
    ends: np.ndarray
    bounds: np.ndarray  # the first word of each document, and the number of words
    sums: np.ndarray  # running sums of the rolling hash
    shift: np.ndarray  # powers of the inverse base

    @property
    def hashes(self) -> np.ndarray:
        return self.hashes_to(self.ends)

    def hashes_to(self, ends: np.ndarray) -> np.ndarray:
        """The hash of each word up to the given byte positions, such as of its first letters."""
        return mix((self.sums[ends] - self.sums[self.starts]) * self.shift[self.starts])

    @property
    def docs(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its rows; nulls are empty."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Splits documents into words; a word never runs from one document into the next."""
    inside = table[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    last = np.zeros(len(data) + 1, bool)
    last[1:] = inside
    last[1:-1] &= ~inside[1:]
    last[edges] = inside[edges - 1]
    last[0] = False
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, len(data)), out=sums[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), sums, powers(BASE_INVERSE, len(data) + 1))


def pieces(column: pa.Array, limit: int = PIECE_BYTES):
    """Cuts a text column into runs of whole documents of about ``limit`` bytes each
    (a longer document is a run of its own); gives the first row, the end row, the
    bytes and the offsets of each."""
    data, offsets = text_bytes(column)
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the runs of ``n`` words of each document, and where each
    document's runs begin. A document of fewer words, but not none, has one run: all its words."""
    h, counts = words.hashes, np.diff(words.bounds)
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    docs = np.repeat(np.arange(len(counts)), sizes)
    at = words.bounds[docs] + np.arange(bounds[-1]) - bounds[docs]
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate((h, np.zeros(n, np.uint64)))
    for k in range(n):
        out = mix(out * np.uint64(3) + np.where(k < counts[docs], padded[at + k], np.uint64(k + 1)))
    return out, bounds


def sorted_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorts the hashes of each document and removes repeats; gives them and their new bounds."""
    docs = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(docs[order].astype(np.uint16) if len(bounds) < 65536 else docs[order], kind="stable")]
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    return hashes[new], np.searchsorted(docs[new], np.arange(len(bounds)))
