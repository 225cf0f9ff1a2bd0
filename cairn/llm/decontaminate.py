"""Finds benchmark passages in training documents with an FM-index per shard.

Each task indexes its documents shard by shard: a suffix order of the words, the
Burrows-Wheeler column in a wavelet matrix, and sampled suffix positions. All benchmark
windows are then searched backwards at once, their occurrences located through the
samples, and overlapping occurrences merged into removal spans.

Words that no benchmark item uses can't be part of an occurrence; they only separate
runs in the index, and runs shorter than the shortest window are left out of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.tokens import ALNUM, Words, pieces, split_words, text_bytes

WINDOW = 13
#: Bytes of benchmark text searched in one pass over the documents.
BLOCK_BYTES = 16 << 20
#: Every so many positions of a run have their place stored.
SAMPLE = 8
#: Bytes of documents indexed together.
SHARD_BYTES = 4 << 20
#: A removal span: its words (end exclusive) and its code points.
SPAN = "struct<word:bigint,word_end:bigint,start:bigint,end:bigint>"
ARROW_SPAN = pa.struct([(name, pa.int64()) for name in ("word", "word_end", "start", "end")])


class Bits:
    """A bit column with ranks in constant time."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        raw = np.packbits(bits, bitorder="little")
        packed[: len(raw)] = raw
        self.words = packed.view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, i: np.ndarray) -> np.ndarray:
        """How many bits are set before each position."""
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))


class WaveletMatrix:
    """Ranks of any symbol in a column of small integers."""

    def __init__(self, column: np.ndarray, symbols: int):
        self.levels = []
        for shift in range(max(1, int(symbols - 1).bit_length()) - 1, -1, -1):
            ones = (column >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(ones), int(len(column) - ones.sum())))
            column = np.concatenate((column[~ones], column[ones]))
        self.first = self.place(np.arange(symbols), np.zeros(symbols, np.int64))

    def place(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.rank(i)
            i = np.where(symbol >> shift & 1, zeros + ones, i - ones)
        return i

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        return self.place(symbol, i) - self.first[symbol]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Sorts the suffixes of ``text`` by doubling. Symbol 0 separates runs; no two
    separators are equal, so comparisons end there."""
    gaps = np.flatnonzero(text == 0)
    rank = text.astype(np.int64) + len(gaps)
    rank[gaps] = np.arange(len(gaps))
    step, n = 1, len(text)
    order = np.argsort(rank, kind="stable")
    while True:
        ordered = rank[order]
        new = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        begin = np.flatnonzero(new)
        rank[order] = np.repeat(begin, np.diff(np.append(begin, n)))
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = np.flatnonzero(tied)
        if not len(slots):
            return order
        rows = order[slots]
        # Tied suffixes are equal for `step` symbols, none of them a separator, so another symbol follows.
        follow = rank[rows + step]
        again = np.lexsort((follow, rank[rows]))
        rows, follow = rows[again], follow[again]
        order[slots] = rows
        group = rank[rows]
        change = np.concatenate(([True], (group[1:] != group[:-1]) | (follow[1:] != follow[:-1])))
        rank[rows] = slots[np.maximum.accumulate(np.where(change, np.arange(len(rows)), 0))]
        step *= 2


class FMIndex:
    """Backward search over runs of symbols; runs are separated, and the text ended, by 0."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        self.column = text[order - 1]
        self.tree = WaveletMatrix(self.column, symbols)
        self.before = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=symbols))))
        # A walk back to a sample never crosses a separator: the first position of each run is a sample.
        starts = np.flatnonzero(np.concatenate(([True], text[:-1] == 0)))
        in_run = np.arange(len(text)) - np.repeat(starts, np.diff(np.append(starts, len(text))))
        sampled = (in_run % SAMPLE == 0)[order]
        self.sampled, self.samples = Bits(sampled), order[sampled]
        self.is_sampled = sampled

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each pattern. Patterns are right-aligned rows."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), len(self.column))
        for k in range(patterns.shape[1]):
            rows = np.flatnonzero((lengths > k) & (low < high))
            if not len(rows):
                break
            symbol = patterns[rows, -1 - k]
            low[rows] = self.before[symbol] + self.tree.rank(symbol, low[rows])
            high[rows] = self.before[symbol] + self.tree.rank(symbol, high[rows])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The text positions of suffixes, each walked back to a sampled one."""
        out, rows, at, steps = np.zeros(len(rows), np.int64), rows.copy(), np.arange(len(rows)), 0
        while len(rows):
            done = self.is_sampled[rows]
            out[at[done]] = self.samples[self.sampled.rank(rows[done])] + steps
            rows, at = rows[~done], at[~done]
            symbol = self.column[rows]
            rows = self.before[symbol] + self.tree.rank(symbol, rows)
            steps += 1
        return out


class Windows:
    """The windows of a block of benchmark items, as rows of word numbers from 1."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()))
        words = split_words(data, offsets, ALNUM)
        self.vocabulary, symbols = np.unique(words.hashes, return_inverse=True)
        rows, owners = [], []
        for item, (begin, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
            if begin < end:
                size = min(window, end - begin)
                own = np.zeros((end - begin - size + 1, window), np.int32)
                own[:, window - size :] = np.lib.stride_tricks.sliding_window_view(symbols[begin:end] + 1, size)
                rows.append(own)
                owners.append(np.full(len(own), item))
        every = np.concatenate(rows) if rows else np.zeros((0, window), np.int32)
        self.patterns, window_of = np.unique(every, axis=0, return_inverse=True)
        self.lengths = (self.patterns > 0).sum(axis=1)
        pairs = np.unique(np.stack((window_of.ravel(), np.concatenate(owners) if owners else np.zeros(0, int))), axis=1)
        self.owners, self.owner_bounds = pairs[1], np.searchsorted(pairs[0], np.arange(len(self.patterns) + 1))
        self.names = [name for name, _ in items]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.vocabulary >> np.uint64(44)] = True

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no item has."""
        out = np.zeros(len(hashes), np.int32)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.vocabulary, hashes[likely]), len(self.vocabulary) - 1)
        out[likely] = np.where(self.vocabulary[at] == hashes[likely], at + 1, 0)
        return out


def find_occurrences(symbols: np.ndarray, bounds: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``symbols``) and window numbers of all occurrences in a shard of documents."""
    shortest = int(windows.lengths.min())
    known = symbols > 0
    edge = np.zeros(len(symbols) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(known & (edge[:-1] | ~np.concatenate(([False], known[:-1]))))
    ends = np.flatnonzero(known & (edge[1:] | ~np.concatenate((known[1:], [False])))) + 1
    long = ends - starts >= shortest
    starts, sizes = starts[long], (ends - starts)[long]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # The runs follow each other in the index, each ended by a separator.
    heads = np.concatenate(([0], np.cumsum(sizes + 1)))
    origin = np.arange(heads[-1]) + np.repeat(starts - heads[:-1], sizes + 1)
    text = symbols[np.minimum(origin, len(symbols) - 1)]
    text[heads[1:] - 1] = 0
    index = FMIndex(text, len(windows.vocabulary) + 1)
    low, high = index.search(windows.patterns, windows.lengths)
    found = np.repeat(np.arange(len(low)), high - low)
    rows = np.arange(len(found)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[found]
    return origin[index.locate(rows)], found


def shard_words(texts: pa.Array, windows: Windows) -> tuple[Words, np.ndarray]:
    """The words of a shard, without their hashes, and the number of each. Texts are split in small pieces, so
    that only the pieces' working arrays are large for their text."""
    data, offsets = text_bytes(texts)
    starts, ends, symbols, counts, at = [], [], [], [], 0
    for _, _, part, cuts in pieces(texts):
        words = split_words(part, cuts, ALNUM)
        starts.append(words.starts + at)
        ends.append(words.ends + at)
        symbols.append(windows.symbols(words.hashes))
        counts.append(np.diff(words.bounds))
        at += len(part)
    bounds = np.concatenate(([0], np.cumsum(np.concatenate(counts))))
    nothing = np.zeros(0, np.uint64)
    return Words(data, offsets, np.concatenate(starts), np.concatenate(ends), bounds, nothing, nothing), np.concatenate(symbols)


def scan_shard(texts: pa.Array, windows: Windows):
    """Per document of a shard: its number of words, the items found and the merged
    spans in code points."""
    words, symbols = shard_words(texts, windows)
    counts, n_docs = np.diff(words.bounds), len(texts)
    items, spans = [[] for _ in range(n_docs)], [[] for _ in range(n_docs)]
    if len(words.starts) and len(windows.patterns):
        at, found = find_occurrences(symbols, words.bounds, windows)
        depth = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(depth, at, 1)
        np.add.at(depth, at + windows.lengths[found], -1)
        hit = np.concatenate(([False], np.cumsum(depth[:-1]) > 0, [False]))
        begins, ends = np.flatnonzero(hit[1:] & ~hit[:-1]), np.flatnonzero(hit[:-1] & ~hit[1:])
        docs = words.docs
        for doc, window in np.unique(np.stack((docs[at], found)), axis=1).T if len(at) else ():
            items[doc] += windows.owners[windows.owner_bounds[window] : windows.owner_bounds[window + 1]].tolist()
        for begin, end in zip(begins.tolist(), ends.tolist(), strict=True):
            while begin < end:  # covered words of neighbouring documents touch
                doc = docs[begin]
                stop = min(end, int(words.bounds[doc + 1]))
                spans[doc].append((begin, stop))
                begin = stop
    return words, counts, items, spans


def character_spans(words, doc: int, spans: list[tuple[int, int]]) -> list[dict]:
    """Word ranges of a document as code point ranges."""
    begin, end = words.offsets[doc], words.offsets[doc + 1]
    characters = np.concatenate(([0], np.cumsum((words.data[begin:end] & 0xC0) != 0x80)))
    return [
        {
            "word": a - int(words.bounds[doc]),
            "word_end": b - int(words.bounds[doc]),
            "start": int(characters[words.starts[a] - begin]),
            "end": int(characters[words.ends[b - 1] - begin]),
        }
        for a, b in spans
    ]


def item_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str | None, str]]]:
    """Reads the benchmark in blocks of bounded size."""
    block, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        block.append((item, text))
        size += len(text)
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document with the benchmark items whose windows it contains.

    documents: doc_id, text; benchmark: item_id, text; other columns are ignored. A window
    is ``window`` consecutive words of an item; a shorter item is one window. Words are
    runs of ASCII letters (compared without case), digits and non-ASCII characters.

    Returns per input row: doc_id, n_words, n_hit (words inside occurrences), items
    (distinct ids as sorted strings), spans (merged occurrences, by words and by code points;
    ends are exclusive). Null and empty texts have no words and no items. An item with
    a null id marks words but is not listed. Repeated rows give repeated results. An empty
    benchmark finds nothing. The benchmark is searched in blocks of ``block_bytes``, each
    in one pass.
    """
    spark = documents.sparkSession
    found = None
    blocks = 0
    for block in item_blocks(benchmark, block_bytes):
        part = search_block(spark, documents, block, window)
        found = part if found is None else found.unionByName(part)
        blocks += 1
    if found is None:
        found = search_block(spark, documents, [], window)
    return (found if blocks < 2 else merge_blocks(found, blocks)).select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["word_end"] - s["word"]).alias("n_hit"),
        "items",
        "spans",
    )


def merge_blocks(found: DataFrame, blocks: int) -> DataFrame:
    """Joins what the blocks of the benchmark found in each document. Repeated rows are merged
    too, and then given as often as they came."""
    merge = """aggregate(array_sort(flatten(collect_list(spans))), cast(array() as array<{span}>), (done, s) ->
        if(size(done) > 0 and done[size(done) - 1].word_end >= s.word,
           concat(slice(done, 1, size(done) - 1), array(named_struct(
               'word', done[size(done) - 1].word, 'word_end', greatest(done[size(done) - 1].word_end, s.word_end),
               'start', done[size(done) - 1].start, 'end', greatest(done[size(done) - 1].end, s.end)))),
           concat(done, array(s))))"""
    merged = found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        (F.count("*") / blocks).cast("int").alias("copies"),
        F.expr(merge.format(span=SPAN)).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    return merged.select("*", F.explode(F.sequence(F.lit(1), "copies")))


def search_block(spark: SparkSession, documents: DataFrame, block: list, window: int) -> DataFrame:
    shared = spark.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(shared.value, window)
        for batch in batches:
            for begin, end, _, _ in pieces(batch.column(1), SHARD_BYTES):
                words, counts, items, spans = scan_shard(batch.column(1).slice(begin, end - begin), windows)
                names = [sorted({windows.names[i] for i in own} - {None}) for own in items]
                places = [character_spans(words, doc, own) if own else [] for doc, own in enumerate(spans)]
                yield pa.record_batch(
                    [
                        batch.column(0).slice(begin, end - begin),
                        pa.array(counts, pa.int64()),
                        pa.array(names, pa.list_(pa.string())),
                        pa.array(places, pa.list_(ARROW_SPAN)),
                        batch.column(2).slice(begin, end - begin),
                    ],
                    names=["doc_id", "n_words", "items", "spans", "text_hash"],
                )

    schema = f"doc_id bigint, n_words bigint, items array<string>, spans array<{SPAN}>, text_hash bigint"
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.xxhash64("text")).mapInArrow(scan, schema)


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages: contaminated documents have
    at least a twentieth of their words there. items_sha256 digests the ids of the items found."""
    documents, benchmark = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_passages(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
        "spans",
    )


def is_contaminated(n_hit, n_words):
    return (n_hit > 0) & (20 * n_hit >= n_words)
