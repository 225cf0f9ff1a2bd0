"""Links texts whose sets of word shingles have a high Jaccard similarity, exactly.

Sets are grouped by size. Within a size band two similar sets differ in at most H shingles,
so when the universe of shingles is cut into more than H segments, the sets agree in one of
them (or in half as many segments, when those may differ by one shingle). Each segment's
subset is hashed, and where the allocation says so its subsets without one shingle too;
sets with a common hash are candidates. The allocation is chosen per band by expected cost.
With more segments than needed, each set leaves out those whose shingles are all common in the
corpus, so that passages which many texts share don't make candidates.

Equal sets are one node throughout. Candidates are compared in two steps: every node with
the node it shares most segments with, which joins up groups of copies, and then only pairs
of different groups, by sketches that never exclude a similar pair. What remains is
verified on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cairn.llm.components import connected_components
from cairn.llm.tokens import NON_SPACE, mix, pieces, shingle_hashes, split_words
from cairn.session import durable

#: A size band ends where sizes are this many times those at its start.
BAND_GROWTH = 1.25
#: The chance that a shingle of a text is also in an unrelated one, the share of a text that passages common to
#: many texts may make up, and the cost of a candidate pair against that of a hash; together they decide the allocation.
SHARED, PASSAGES, PAIR_COST = 0.05, 0.3, 0.1
#: Segments beyond those needed that an allocation may have, as shares of the shingles that similar sets can differ in.
SPARE_SHARES = (0, 0.1, 0.2, 0.3, 0.5, 0.8)
#: Cells of the table that counts the corpus's shingles by their hashes, and how many of them make a row.
CELLS, CELLS_A_ROW = 1 << 23, 1 << 14
#: Members of a common hash that are compared in one task at most.
BLOCK = 2048
#: Bins of a sketch, which counts a set's shingles by their hashes, and bits of a shingle's hash within a text.
BINS, HASH_BITS = 256, 48
#: Bits of the filter that keeps texts no pair needs from being shuffled.
FILTER_BITS = 1 << 24


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` on runs of ``words`` words."""

    words: int
    percent: int

    def most_apart(self, smaller):
        """How many shingles two similar sets can differ in, given the smaller size."""
        return smaller * (100 - self.percent) // self.percent

    def allows(self, apart, sizes):
        """Whether sets of these summed sizes can be similar if they differ in so many shingles."""
        return apart * (100 + self.percent) <= sizes * (100 - self.percent)

    def holds(self, both, a, b):
        return 100 * both >= self.percent * (a + b - both)


def shingle_sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The distinct shingles of each text, sorted, as runs of one array with their bounds."""
    for begin in range(0, len(column), 1 << 15):
        part = column.slice(begin, 1 << 15)
        for first, end, data, offsets in pieces(part):
            hashes, bounds = shingle_hashes(split_words(data, offsets, NON_SPACE), words)
            docs = np.repeat(np.arange(end - first, dtype=np.uint64), np.diff(bounds))
            keys = np.sort(docs << np.uint64(HASH_BITS) | hashes >> np.uint64(64 - HASH_BITS))
            keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
            starts = np.searchsorted(keys, np.arange(end - first + 1, dtype=np.uint64) << np.uint64(HASH_BITS))
            yield begin + first, begin + end, keys & np.uint64((1 << HASH_BITS) - 1), starts


def sum_runs(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the runs of an array of 64-bit numbers, modulo 2**64."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def take_sets(shingles: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles and bounds of some of the sets."""
    sizes = np.diff(bounds)[rows]
    new = np.concatenate(([0], np.cumsum(sizes)))
    return shingles[np.arange(new[-1]) + np.repeat(bounds[rows] - new[:-1], sizes)], new


def node_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit identity of each set."""
    return mix(sum_runs(mix(shingles), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles & np.uint64(CELLS - 1)).astype(np.int64)


def pack(counts: np.ndarray) -> bytes:
    """Compresses counts, all lowest bytes first, as most of the others are zero."""
    return pa.compress(counts.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, CELLS_A_ROW * 4, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.uint32).ravel()


def count_rows(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Parts of the count table as rows: no doc_id, the part's number as size, its compressed counts as sketch."""
    packed = [pack(part) for part in counts.values()]
    columns = [pa.nulls(len(counts), pa.int64()), pa.array(list(counts), pa.int64()), pa.nulls(len(counts), pa.int64()), pa.array(packed, pa.binary())]
    return pa.record_batch(columns, names=["doc_id", "size", "node", "sketch"])


def add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the rows of the same part of the count table."""
    total = {}
    for batch in batches:
        for part, packed in zip(batch["size"].to_pylist(), batch["sketch"], strict=True):
            counts = unpack(packed.as_buffer())
            total[part] = total[part] + counts if part in total else counts
    if total:
        yield count_rows(total)


def commonness(counted: DataFrame) -> np.ndarray:
    """How common the shingles of each cell are, as a logarithm in a byte; its size is fixed."""
    table = np.zeros((CELLS // CELLS_A_ROW, CELLS_A_ROW), np.uint8)
    for row in counted.repartition("size").mapInArrow(add_counts, counted.schema).toLocalIterator():
        table[row["size"]] = np.log2(unpack(row["sketch"]) + 1.0) * 7
    return table.ravel()


def describe(words: int):
    """doc_id, text -> doc_id, size, node and sketch of the text's set; then, without a doc_id, the counts of all shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for begin, end, shingles, bounds in shingle_sets(batch.column(1), words):
                np.add.at(seen, cells(shingles), np.uint32(1))
                docs = np.repeat(np.arange(end - begin), np.diff(bounds))
                bins = docs * BINS + (mix(shingles) % np.uint64(BINS)).astype(np.int64)
                counts = np.minimum(np.bincount(bins, minlength=(end - begin) * BINS), 255).astype(np.uint8)
                places = np.arange(end - begin + 1, dtype=np.int32) * BINS
                sketch = pa.Array.from_buffers(pa.binary(), end - begin, [None, pa.py_buffer(places), pa.py_buffer(counts)])
                yield pa.record_batch(
                    [batch.column(0).slice(begin, end - begin), pa.array(np.diff(bounds)), pa.array(node_ids(shingles, bounds)), sketch],
                    names=["doc_id", "size", "node", "sketch"],
                )
        if seen.any():
            yield count_rows(dict(enumerate(seen.reshape(-1, CELLS_A_ROW))))

    return run


def sketches(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, BINS).astype(np.int16)


@dataclass
class Allocation:
    """For each size band: where it starts, its segments, and the shingles a segment may differ in."""

    starts: np.ndarray
    segments: np.ndarray
    deletions: np.ndarray
    spare: np.ndarray


def band_starts(largest: int) -> np.ndarray:
    starts = [1]
    while starts[-1] <= largest:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return np.array(starts)


def allocate(similar: Similarity, sets_by_size: dict[int, int], deletions: int | None = None) -> Allocation:
    """Chooses per band between whole segments and half as many with one-deletion neighbourhoods, and how
    many segments more than needed there are.

    With ``spare`` more, similar sets agree in ``spare`` + 1 segments, so that each set can leave out its
    ``spare`` most common ones. With neighbourhoods, agreement on empty segments counts only for sets
    with more than ``spare`` of them. The costs are those of hashes, of pairs that share a
    segment by chance, and of pairs that share an empty or common one. ``deletions`` forces a choice.
    """
    starts = band_starts(max(sets_by_size, default=1))
    apart = similar.most_apart(np.append(starts[1:], starts[-1] + 1) - 1)
    sizes = np.array(list(sets_by_size), np.int64)
    counts = np.bincount(np.searchsorted(starts, sizes, "right") - 1, [*sets_by_size.values()], len(starts)) if len(sizes) else np.zeros(len(starts))
    options, costs = [], []
    for d in (0, 1) if deletions is None else (deletions,):
        for share in SPARE_SHARES:
            needed = apart // (d + 1) + 1
            spare = 1 + (share * apart).astype(np.int64)
            segments = needed + spare
            members = starts / segments
            if d:
                empty = np.exp(-members) * (1 + members)
                by_chance = (segments + starts) * SHARED ** np.maximum(members - 1, 0)
                common = segments * empty**2 * (segments * empty > spare)
            else:
                by_chance = needed * SHARED ** np.maximum(members, 1)
                common = PASSAGES * np.maximum(segments * np.exp(-(1 - PASSAGES) * members) - spare, 0)
            hashes = segments + starts if d else needed
            options.append((segments, np.full(len(starts), d), spare))
            costs.append(counts * hashes + PAIR_COST * counts**2 * (by_chance + common))
    best = np.argmin(costs, axis=0)
    return Allocation(starts, *np.array(options)[best, :, np.arange(len(starts))].T)


def segment_hashes(shingles: np.ndarray, bounds: np.ndarray, similar: Similarity, plan: Allocation, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All hashes under which each set is filed, and the number of its set. ``common`` tells how common
    the shingles of each cell are; any table gives the same links, a good one fewer candidates."""
    sizes = np.diff(bounds)
    highest = np.searchsorted(plan.starts, sizes, "right") - 1
    # A set meets smaller ones in their band: as many bands down as a similar set can be smaller.
    lowest = np.searchsorted(plan.starts, -(-sizes * similar.percent // 100), "right") - 1
    hashes, owners = [], []
    for down in range(int((highest - lowest).max(initial=0)) + 1):
        own = np.flatnonzero((highest - down >= lowest) & (sizes > 0))
        band = highest[own] - down
        docs = np.repeat(np.arange(len(own)), sizes[own])
        values, _ = take_sets(shingles, bounds, own)
        segments = plan.segments[band]
        first = np.cumsum(segments) - segments
        # Shingles are sorted, so that those of a segment follow each other.
        place = first[docs] + ((values >> np.uint64(HASH_BITS - 32)) * segments[docs].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(place, np.arange(segments.sum() + 1))
        members, codes = np.diff(cuts), mix(values + np.uint64(1))
        subsets, owner = sum_runs(codes, cuts), np.repeat(np.arange(len(own)), segments)
        name = mix((band[owner] << 32 | np.arange(len(owner)) - first[owner]).astype(np.uint64) + np.uint64(7))
        loose = plan.deletions[band]
        small = members <= loose[owner]
        # Agreement on empty subsets only counts for sets with several segments that can be empty.
        several = np.bincount(owner, small, len(own)) > plan.spare[band]
        # Segments in the order of their rarest shingle. Of those that two sets agree in, the first is
        # ahead of at least ``spare`` others in both sets, and so is filed by both.
        rarest = np.full(len(members), 255, np.uint64)
        rarest[members > 0] = np.minimum.reduceat(common[cells(values)], cuts[:-1][members > 0]) if len(values) else 0
        fewest = np.uint64(255) - np.minimum(members, 255).astype(np.uint64)
        order = np.lexsort((rarest << np.uint64(56) | fewest << np.uint64(48) | mix(subsets ^ name) >> np.uint64(16), owner))
        ahead = np.zeros(len(members), bool)
        ahead[order] = np.arange(len(members)) - first[owner] < (segments - plan.spare[band])[owner]
        whole = np.where(loose[owner] > 0, (members > 0) | several[owner], ahead)
        hashes.append(mix(subsets[whole] ^ name[whole]))
        owners.append(own[owner[whole]])
        cut = (loose[docs] > 0) & ((members[place] > 1) | several[docs])
        hashes.append(mix((subsets[place] - codes)[cut] ^ name[place[cut]]))
        owners.append(own[docs[cut]])
    return np.concatenate(hashes), np.concatenate(owners)


def file_sets(similar: Similarity, plan: Allocation, common: Broadcast[np.ndarray]):
    """text -> hash, node: where each set is filed. Copies within a task are filed once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filed = set()
        for batch in batches:
            for _, _, shingles, bounds in shingle_sets(batch.column(0), similar.words):
                ids, rows = np.unique(node_ids(shingles, bounds), return_index=True)
                rows = rows[[node not in filed for node in ids.tolist()]]
                filed.update(ids.tolist())
                shingles, bounds = take_sets(shingles, bounds, rows)
                hashes, owners = segment_hashes(shingles, bounds, similar, plan, common.value)
                nodes = node_ids(shingles, bounds)[owners]
                for at in range(0, len(hashes), 1 << 18):
                    part = slice(at, at + (1 << 18))
                    yield pa.record_batch([pa.array(hashes[part].view(np.int64)), pa.array(nodes[part])], names=["hash", "node"])

    return run


def drop_unlike(similar: Similarity):
    """Pairs with their sizes and sketches -> those that may be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1 << 15):
                part = batch.slice(begin, 1 << 15)
                apart = np.abs(sketches(part["sketch_a"]) - sketches(part["sketch_b"])).sum(axis=1)
                good = similar.allows(apart, np.asarray(part["size_a"]) + np.asarray(part["size_b"]))
                yield part.select(["a", "b"]).filter(pa.array(good))

    return run


def likely_partners(run: pa.Table, similar: Similarity, closest: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a run with the later rows of other groups that may be similar by their sketches; if
    ``closest``, with the closest of all rows. Two rows of one block meet only where the run is that block."""
    group, size, block = (np.asarray(run[name]) for name in ("group", "size", "block"))
    counts = sketches(run["sketch"])
    parity = np.packbits((counts & 1).astype(bool), axis=1).view(np.uint64)
    one_block = run["low"][0].as_py() == run["high"][0].as_py()
    for i in range(len(group)):
        rest = slice(0 if closest else i + 1, None)
        # Whether bins hold odd or even numbers is quick to compare, and rules most pairs out.
        near = similar.allows(np.bitwise_count(parity[i] ^ parity[rest]).sum(axis=1), size[i] + size[rest])
        near &= (group[i] != group[rest]) & ((block[i] != block[rest]) | one_block)
        near = np.flatnonzero(near) + rest.start
        apart = np.abs(counts[i] - counts[near]).sum(axis=1)
        good = similar.allows(apart, size[i] + size[near])
        near, apart = near[good], apart[good]
        yield i, near[[apart.argmin()]] if closest and len(near) else near


def each_run(compare, names: list[str], distinct: bool):
    """Applies ``compare`` to each run of rows with equal hash, low and high, by which they come sorted.
    Its two arrays are the columns ``names`` of the result."""
    keys_of = ["hash", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            held = yield from emit(table, False)
        if held is not None:
            yield from emit(held, True)

    def emit(table: pa.Table, last: bool):
        keys = np.stack([np.asarray(table[name]).astype(np.int64) for name in keys_of], axis=1)
        cuts = np.concatenate(([0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)] if last else []))
        found = [compare(table.slice(a, b - a)) for a, b in zip(cuts[:-1].astype(int), cuts[1:].astype(int), strict=True) if b - a > 1]
        if found:
            rows = np.stack([np.concatenate(x) for x in zip(*found, strict=True)])
            rows = np.unique(rows, axis=1) if distinct else rows
            yield pa.record_batch([pa.array(rows[0]), pa.array(rows[1])], names=names)
        return table.slice(int(cuts[-1]))

    return run


def cross_pairs(similar: Similarity, closest: bool):
    """Members of common hashes -> pairs of different groups that may be similar; if ``closest``, only
    each member with the closest of another group."""

    def compare(run: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node = np.asarray(run["node"])
        both = np.concatenate([np.stack((np.full(len(near), node[i]), node[near])) for i, near in likely_partners(run, similar, closest)], axis=1)
        return both.min(axis=0), both.max(axis=0)

    return each_run(compare, ["a", "b"], True)


def in_common(own: np.ndarray, values: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many values some of the sets share with the sorted set ``own``."""
    if not len(own):
        return np.zeros(len(rows), np.int64)
    found = [np.zeros(0, np.int64)]
    for at in range(0, len(rows), 256):
        others, cuts = take_sets(values, bounds, rows[at : at + 256])
        same = own[np.minimum(np.searchsorted(own, others), len(own) - 1)] == others
        found.append(sum_runs(same.astype(np.uint64), cuts).astype(np.int64))
    return np.concatenate(found)


def count_similar(similar: Similarity):
    """Members of common hashes with their texts and all their hashes -> node, links: how many members are
    similar to each. A pair counts under the lowest hash that both have, so that sums count it once."""

    def compare(run: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        node, size, links = np.asarray(run["node"]), np.asarray(run["size"]), np.zeros(len(run), np.int64)
        sets = [(shingles, np.diff(bounds)) for chunk in run["text"].chunks for _, _, shingles, bounds in shingle_sets(chunk, similar.words)]
        shingles, bounds = np.concatenate([x for x, _ in sets]), np.concatenate(([0], np.cumsum(np.concatenate([x for _, x in sets]))))
        lists = run["hashes"].combine_chunks()
        hashes, places = np.asarray(lists.flatten()), np.concatenate(([0], np.cumsum(np.asarray(lists.value_lengths()))))
        this = run["hash"][0].as_py()
        for i, near in likely_partners(run, similar):
            own = hashes[places[i] : places[i + 1]]
            near = near[in_common(own[own < this], hashes, places, near) == 0]
            both = in_common(shingles[bounds[i] : bounds[i + 1]], shingles, bounds, near)
            near = near[similar.holds(both, size[i], size[near])]
            links[near] += 1
            links[i] += len(near)
        return node[links > 0], links[links > 0]

    return each_run(compare, ["node", "links"], False)


def verify(similar: Similarity):
    """a, b and their texts -> the pairs that are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                sides, sizes = [], []
                for column in part.columns[2:]:
                    for first, end, shingles, bounds in shingle_sets(column, similar.words):
                        rows = np.repeat(np.arange(first, end, dtype=np.uint64), np.diff(bounds))
                        sides.append(rows << np.uint64(HASH_BITS) | shingles)
                        sizes.append(np.diff(bounds))
                keys = np.sort(np.concatenate(sides))
                same = keys[1:][keys[1:] == keys[:-1]] >> np.uint64(HASH_BITS)
                a, b = np.concatenate(sizes).reshape(2, -1)
                good = similar.holds(np.bincount(same.astype(np.int64), minlength=part.num_rows), a, b)
                yield part.select(["a", "b"]).filter(pa.array(good))

    return run


def fill_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id -> the bits of the filter that are set, in parts."""
    bits = np.zeros(FILTER_BITS, bool)
    for batch in batches:
        bits[filter_places(batch.column(0))] = True
    packed = np.packbits(bits)
    for at in range(0, len(packed), 1 << 20):
        if packed[at : at + (1 << 20)].any():
            yield pa.record_batch([pa.array([at]), pa.array([packed[at : at + (1 << 20)].tobytes()])], names=["at", "bits"])


def filter_places(ids: pa.Array) -> np.ndarray:
    return (mix(np.asarray(ids).astype(np.int64).view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def needed_texts(documents: DataFrame, owners: DataFrame) -> DataFrame:
    """node, text of the documents that stand for the nodes in ``owners`` (node, doc_id).

    A filter of fixed size, sent to every task, drops nearly all other texts before the join.
    """
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in owners.select("doc_id").mapInArrow(fill_filter, "at bigint, bits binary").toLocalIterator():
        bits[row["at"] : row["at"] + len(row["bits"])] |= np.frombuffer(row["bits"], np.uint8)
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = filter_places(batch.column(0))
            yield batch.filter(pa.array((shared.value[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)))

    texts = documents.mapInArrow(keep, "doc_id bigint, text string")
    return texts.join(owners, "doc_id").groupBy("node").agg(F.first("text").alias("text"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, similar: Similarity) -> DataFrame:
    """Those of the pairs (a, b) of nodes whose texts are similar."""
    a, b = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify(similar), "a bigint, b bigint")


def members_apart(common: DataFrame, nodes: DataFrame, components: DataFrame | None = None) -> DataFrame:
    """The members of all common hashes whose members are in different groups, sorted for ``each_run``.
    Without ``components`` each node is a group. Further columns of ``nodes`` stay.

    Of more than ``BLOCK`` members every two blocks are a run of their own, so that no task
    compares more at once.
    """
    by_hash = Window.partitionBy("hash")
    members = common.select("hash", "node").withColumn("group", F.col("node"))
    if components is not None:
        members = members.drop("group").join(components, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
    members = members.withColumns({"least": F.min("group").over(by_hash), "most": F.max("group").over(by_hash), "n": F.count("*").over(by_hash)})
    blocks = F.ceil(F.col("n") / BLOCK).cast("bigint")
    members = members.where("least <> most").join(nodes.drop("doc_id"), "node").withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("node"), blocks)})
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    members = members.select("hash", "low", "high", "group", "block", *(x for x in nodes.columns if x != "doc_id"))
    return members.repartition("hash", "low", "high").sortWithinPartitions("hash", "low", "high")


def link_similar(documents: DataFrame, words: int = 5, percent: int = 80, deletions: int | None = None, count_links: bool = True) -> DataFrame:
    """Every document with the component of similar documents it belongs to.

    documents: doc_id, text; other columns are ignored. Words are runs of other than ASCII white
    space, ASCII letters compared without case. A text's set is that of its distinct runs of
    ``words`` words; a shorter text has one run, all its words. Documents link if their sets'
    Jaccard similarity is at least ``percent`` per cent. ``deletions`` (0 or 1) overrides the
    allocation of neighbourhoods. Without ``count_links``, which compares all pairs inside groups of
    similar texts, n_links is null.

    Returns per doc_id: n_shingles, component_id (the smallest doc_id it reaches by links, its own
    included), similar_id (another document that was compared and is similar, or null), n_links (how many
    different sets link to its own, 0 for none). Null, empty and blank texts
    have no shingles and no links. Rows of one doc_id are one document with the links of
    them all; rows with a null doc_id are left out. An empty table gives an empty result.
    """
    similar = Similarity(words, percent)
    documents = documents.select(F.col("doc_id").cast("bigint"), "text").where("doc_id is not null")
    described = durable(documents.mapInArrow(describe(words), "doc_id bigint, size bigint, node bigint, sketch binary"))
    table = documents.sparkSession.sparkContext.broadcast(commonness(described.where("doc_id is null")))
    sets = described.where("doc_id is not null")
    filled = sets.where("size > 0")
    nodes = durable(filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")))
    sizes = {row["size"]: row["count"] for row in nodes.groupBy("size").count().toLocalIterator()}
    plan = allocate(similar, sizes, deletions)

    by_hash = Window.partitionBy("hash")
    filed = documents.select("text").mapInArrow(file_sets(similar, plan, table), "hash bigint, node bigint").repartition("hash").distinct()
    filed = filed.withColumns({"first": F.min("node").over(by_hash), "last": F.max("node").over(by_hash), "members": F.bit_xor(F.xxhash64("node")).over(by_hash)})
    # Hashes with the same members are one from here on.
    common = filed.where("first <> last").groupBy(F.col("members").alias("hash"), "node", "first").agg(F.count("*").alias("shared"))
    common = durable(common)

    # Step 1: each node with the one it shares most segments with.
    owners = common.select("node").distinct().join(nodes, "node").select("node", "doc_id")
    texts = durable(needed_texts(documents, owners))
    a, b = (nodes.select("node", "size", "sketch").toDF(x, f"size_{x}", f"sketch_{x}") for x in "ab")
    nearest = common.where("node <> first").groupBy(F.col("node").alias("a"), "first").agg(F.sum("shared").alias("shared"))
    nearest = nearest.groupBy("a").agg(F.max_by("first", "shared").alias("b"))
    nearest = nearest.join(a, "a").join(b, "b").mapInArrow(drop_unlike(similar), "a bigint, b bigint")
    links = durable(similar_pairs(nearest, texts, similar))

    # Step 2: pairs of different groups under a common hash; first the closest ones, which leaves few groups to tell apart.
    for closest in (True, False):
        members = members_apart(common, nodes, connected_components(links))
        pairs = members.mapInArrow(cross_pairs(similar, closest), "a bigint, b bigint").distinct()
        links = durable(links.union(similar_pairs(pairs, texts, similar)).distinct())

    components = connected_components(links)
    joined = nodes.select("node", "doc_id").join(components, "node", "left")
    if count_links:
        hashes = common.groupBy("node").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))
        members = members_apart(common, nodes.join(texts, "node").join(hashes, "node"))
        degrees = members.mapInArrow(count_similar(similar), "node bigint, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
        joined = joined.join(degrees, "node", "left")
    else:
        joined = joined.withColumn("links", F.lit(None).cast("bigint"))
    joined = joined.withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    # What each set was found similar to: the first copy of a linked set, or else another copy of its own.
    other = nodes.select(F.col("node").alias("b"), F.col("doc_id").alias("near"))
    near = links.union(links.select("b", "a")).toDF("a", "b").join(other, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
    copies = filled.groupBy("node").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    named = joined.join(smallest, "component").select("node", "component_id", "links").join(near, "node", "left").join(copies, "node")
    partner = F.when(F.col("doc_id") != F.col("first"), F.col("first")).otherwise(F.coalesce("near", F.nullif("last", "doc_id")))
    found = sets.select("doc_id", "size", "node").join(named, "node", "left").withColumn("partner", partner)
    return found.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"),
        F.least("doc_id", F.min(F.when(F.col("size") > 0, F.col("component_id")))).alias("component_id"),
        F.min("partner").alias("similar_id"),
        F.coalesce(F.max(F.when(F.col("size") > 0, F.col("links"))), F.lit(0 if count_links else None)).cast("bigint").alias("n_links"),
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The components of documents that share nine tenths of their three-word shingles, and for each
    document one that it was found similar to."""
    found = link_similar(spark.read.parquet(f"{sf_dir}/documents.parquet"), words=3, percent=90, count_links=False)
    return found.drop("n_links")
