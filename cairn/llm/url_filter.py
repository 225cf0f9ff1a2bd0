"""Judges page addresses by lists of hosts and paths, held in Bloom filter cascades.

An entry of a list is a host and the beginning of a path. It covers all addresses of that host and its subdomains
whose path begins so. An address therefore has a few candidate entries, and the cascades tell exactly which of them
are listed, as they were built over the candidates of the whole corpus. Pages are judged where they are read: no page is joined
or shuffled, however long the lists are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.bloom_cascade import build_cascade, key_hashes
from cairn.session import durable

#: Words in the name of a host that put it on the list of unwanted hosts.
UNWANTED_WORDS = ["ads", "adult", "betting", "casino", "farm", "gambling", "pills", "porn", "spam", "viagra", "xxx"]
#: Keys of a list in one cascade, 48 MB; longer lists are split and judged in several passes.
CASCADE_KEYS = 32_000_000


def url_host(url: Column) -> Column:
    """What lies between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def candidates(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The entries that could cover an address, the longest first: its last labels and the beginning of its path, for all
    numbers of labels and characters that entries of the list have."""
    labels = F.split(host, r"\.")
    shape = F.array(*[F.struct(F.lit(n).alias("labels"), F.lit(m).alias("chars")) for n, m in shapes])
    fitting = F.filter(shape, lambda s: (s["labels"] <= F.size(labels)) & (s["chars"] <= F.length(path)))
    keys = F.transform(
        fitting,
        lambda s: F.concat(F.array_join(F.slice(labels, -s["labels"], s["labels"]), "."), F.substring(path, F.lit(1), s["chars"])),
    )
    longest = F.sort_array(F.transform(keys, lambda k: F.struct(F.length(k).alias("size"), k.alias("key"))), asc=False)
    return F.transform(longest, lambda k: k["key"])


def first_listed(cascade: Broadcast, part: int, parts: int) -> Callable:
    """A function giving the place of the first listed key in lists of key hashes, null where none is; only keys of one part count."""

    @F.arrow_udf("int")
    def find(h1: pa.Array, h2: pa.Array) -> pa.Array:
        sizes = np.diff(np.asarray(h1.offsets))
        h1, h2 = np.asarray(h1.flatten()), np.asarray(h2.flatten())
        found = np.flatnonzero(cascade.value.has(h1, h2) & (h2 % parts == part))
        row, first = np.unique(np.repeat(np.arange(len(sizes)), sizes)[found], return_index=True)
        place = np.full(len(sizes), -1, np.int32)
        place[row] = found[first] - (np.cumsum(sizes) - sizes)[row]
        return pa.array(place, mask=place < 0)

    return find


def longest_listed(urls: DataFrame, entries: DataFrame, name: str) -> DataFrame:
    """Adds column ``name``: the longest entry that covers each address, such as ``example.com/en/``, or null.

    urls: host and path, as url_host and url_path give them; other columns are kept. entries: host and path;
    rows with a null are left out and repeated ones count once.
    """
    entries = durable(entries.select("host", "path").dropna().distinct())
    # One row per combination of lengths, which the lengths of host names and paths bound.
    shapes = entries.select(F.size(F.split("host", r"\.")), F.length("path")).distinct().collect()
    urls = urls.withColumn(name, F.lit(None).cast("string"))
    if not shapes:
        return urls
    parts = -(-entries.count() // CASCADE_KEYS)
    keys = candidates(F.col("host"), F.col("path"), [tuple(s) for s in shapes])
    listed = entries.select(*key_hashes(F.concat("host", "path")))
    universe = urls.select(F.explode(keys).alias("key")).select(*key_hashes(F.col("key")))
    urls = urls.withColumn("_keys", keys)
    for part in range(parts):
        own = F.pmod("h2", F.lit(parts)) == part
        cascade = urls.sparkSession.sparkContext.broadcast(build_cascade(listed.where(own), universe.where(own)))
        h1, h2 = F.transform("_keys", lambda k: key_hashes(k)[0]), F.transform("_keys", lambda k: key_hashes(k)[1])
        urls = urls.withColumn("_found", F.get("_keys", first_listed(cascade, part, parts)(h1, h2)))
        longer = F.length("_found") > F.coalesce(F.length(name), F.lit(-1))
        urls = urls.withColumn(name, F.when(longer, F.col("_found")).otherwise(F.col(name))).drop("_found")
        urls = urls if parts == 1 else durable(urls)
    return urls.drop("_keys")


def unwanted_hosts(hosts: DataFrame, words: list[str] = UNWANTED_WORDS) -> DataFrame:
    """The list of hosts (host, path) in whose names an unwanted word stands between dots or hyphens, from
    that label on: ``m.casino-win.example.com`` lists ``casino-win.example.com``."""
    listed = F.regexp_extract("host", rf"(?:^|\.)((?:[^.]*-)?(?:{'|'.join(words)})(?:-[^.]*)?(?:\..*)?)$", 1)
    return hosts.select(listed.alias("host"), F.lit("").alias("path")).where("host <> ''").distinct()


def judge_pages(pages: DataFrame, rules: DataFrame, unwanted: DataFrame | None = None) -> DataFrame:
    """Adds host, path, rule and verdict to pages with a url; columns of these names are replaced.

    rules: verdict (``allow`` or ``block``), host and path. The longest rule that covers a page decides; of an allowing and
    a blocking rule of the same length the blocking one does. Where none does, pages on a host of the list ``unwanted`` (host, path) are
    blocked and all others allowed; without a list, it is made from the hosts' own names. A null url, or one without ``://``,
    has an empty host and path. Every row is kept, repeated ones too.
    """
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    unwanted = unwanted_hosts(judged) if unwanted is None else unwanted
    for name, entries in {
        "_allow": rules.where("verdict = 'allow'"),
        "_block": rules.where("verdict = 'block'"),
        "_unwanted": unwanted,
    }.items():
        judged = longest_listed(judged, entries, name)
    blocked = F.coalesce(F.length("_block"), F.lit(-1)) >= F.coalesce(F.length("_allow"), F.lit(0))
    return judged.withColumns(
        {
            "rule": F.when(blocked, F.col("_block")).otherwise(F.col("_allow")),
            "verdict": F.when(blocked | F.col("_allow").isNull() & F.col("_unwanted").isNotNull(), "block").otherwise("allow"),
        }
    ).drop("_allow", "_block", "_unwanted")
