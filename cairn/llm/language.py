"""Language identification with a bit-sliced Bloom filter of byte n-grams.

The filter has one row per hash position and one bit per language in each row. The rows of
an n-gram's hash positions, combined with AND, are the mask of all languages that have the
n-gram. A text's masks are counted per language, the counts corrected for the false
positives each language's filter is expected to give, and the largest one decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.sampling import crc_remainder, labelled_sample
from cairn.llm.tokens import mix, pieces

#: Training texts of a language, about.
TEXTS_PER_LANGUAGE = 4_000
#: Rows of the filter (a power of two) and positions of an n-gram.
FILTER_ROWS, POSITIONS = 1 << 21, 2
#: Bytes of an n-gram.
GRAM = 4
#: An n-gram belongs to a language if it is at least this share as frequent there as in the
#: language where it is most frequent, and occurs in this many training texts.
FREQUENT, SUPPORT = 0.2, 2
UNKNOWN = "und"


def lower_bytes() -> np.ndarray:
    """Maps bytes to what n-grams are made of: lower-case letters, and one blank for the rest."""
    table = np.arange(256, dtype=np.uint64)
    table[65:91] += 32
    letters = np.zeros(256, bool)
    letters[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
    return np.where(letters, table, np.uint64(32))


LETTERS = lower_bytes()


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of each text as numbers, and their texts. Texts are seen as if blanks stood around them;
    n-grams of two blanks in a row tell nothing and are left out."""
    codes = LETTERS[data]
    n = len(offsets) - 1
    spaced = np.full(len(data) + 2 * n, 32, np.uint64)
    docs = np.repeat(np.arange(n), np.diff(offsets))
    spaced[np.arange(len(data)) + 2 * docs + 1] = codes
    owners = np.repeat(np.arange(n), np.diff(offsets) + 2)
    size = max(0, len(spaced) - GRAM + 1)
    out, plain = np.zeros(size, np.uint64), np.ones(size, bool)
    for k in range(GRAM):
        out = out << np.uint64(8) | spaced[k : k + size]
        if k:
            plain &= (spaced[k : k + size] != 32) | (spaced[k - 1 : k - 1 + size] != 32)
    plain &= owners[:size] == owners[GRAM - 1 :]
    return out[plain], owners[:size][plain]


def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """lang, text -> lang, gram, and the number of texts that have it."""
    for batch in batches:
        langs = np.asarray(batch.column(0).to_pylist(), dtype=object)
        for begin, end, data, offsets in pieces(batch.column(1)):
            found, docs = grams(data, offsets)
            pairs = np.unique(found << np.uint64(32) | docs.astype(np.uint64))
            names, codes = np.unique(langs[begin:end].astype(str), return_inverse=True)
            keys = (pairs >> np.uint64(32)) << np.uint64(16) | codes[(pairs & np.uint64(0xFFFFFFFF)).astype(int)].astype(np.uint64)
            keys, texts = np.unique(keys, return_counts=True)
            yield pa.record_batch(
                [
                    pa.array(names.astype(object)[(keys & np.uint64(0xFFFF)).astype(int)], pa.string()),
                    pa.array((keys >> np.uint64(16)).astype(np.int64)),
                    pa.array(texts),
                ],
                names=["lang", "gram", "texts"],
            )


class LanguageFilter:
    """The bit-sliced filter: ``words`` of 64 languages each in every row."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.rows = np.zeros((FILTER_ROWS, (len(languages) + 63) // 64 or 1), np.uint64)

    @staticmethod
    def positions(found: np.ndarray) -> list[np.ndarray]:
        h = mix(found + np.uint64(1))
        return [(h >> np.uint64(k * 64 // POSITIONS) & np.uint64(FILTER_ROWS - 1)).astype(np.int64) for k in range(POSITIONS)]

    def add(self, found: np.ndarray, language: np.ndarray) -> None:
        for at in self.positions(found):
            np.bitwise_or.at(self.rows, (at, language // 64), np.uint64(1) << (language % 64).astype(np.uint64))

    def masks(self, found: np.ndarray) -> np.ndarray:
        """All languages of each n-gram, as bits."""
        first, *others = self.positions(found)
        out = self.rows[first]
        for at in others:
            out &= self.rows[at]
        return out

    def false_positives(self) -> np.ndarray:
        """How often an n-gram that a language doesn't have is expected to be found there."""
        fill = [np.mean(self.rows[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(fill) ** POSITIONS

    def shares(self, data: np.ndarray, offsets: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """For each text and language, the share of its n-grams that the language has."""
        found, docs = grams(data, offsets)
        masks, n = self.masks(found), len(offsets) - 1
        totals = np.maximum(np.bincount(docs, minlength=n), 1)
        bounds = np.searchsorted(docs, np.arange(n + 1))
        out = np.zeros((n, len(self.languages)))
        for i in range(len(self.languages)):
            bits = masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)
            sums = np.concatenate(([0], np.cumsum(bits)))
            out[:, i] = (sums[bounds[1:]] - sums[bounds[:-1]]) / totals
        return np.clip((out - chance) / (1 - chance), 0, 1)


def learn_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilter:
    """Fits the filter to a bounded sample of texts of each language.

    labelled: doc_id, text, lang. Rows with a null are left out. The driver receives the
    filter in parts of fixed size, never the texts or their n-grams.
    """
    spark = labelled.sparkSession
    rows = labelled.select("doc_id", "text", F.make_valid_utf8(F.col("lang").cast("string")).alias("lang")).where("text is not null")
    sample = labelled_sample(rows, "lang", "doc_id", texts_per_language)
    texts = {row.lang: row.n for row in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    model = LanguageFilter(sorted(texts))
    if not texts:
        return model
    counts = sample.select("lang", "text").mapInArrow(count_grams, "lang string, gram bigint, texts bigint").groupBy("gram", "lang")
    shares = counts.agg(F.sum("texts").alias("texts")).where(F.col("texts") >= SUPPORT)
    sizes = spark.createDataFrame(list(texts.items()), "lang string, all_texts bigint")
    shares = shares.join(F.broadcast(sizes), "lang").withColumn("share", F.col("texts") / F.col("all_texts"))
    masks = shares.groupBy("gram").agg(F.collect_list(F.struct("share", "lang")).alias("langs"))
    members = masks.select("gram", F.expr(f"filter(langs, x -> x.share >= {FREQUENT} * array_max(langs.share)).lang").alias("langs"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, codes = LanguageFilter(model.languages), {name: i for i, name in enumerate(model.languages)}
        for batch in batches:
            langs = batch.column(1)
            found = np.repeat(np.asarray(batch.column(0)).astype(np.uint64), np.diff(np.asarray(langs.offsets)))
            part.add(found, np.array([codes[x] for x in langs.flatten().to_pylist()], np.int64))
        at = np.flatnonzero(part.rows.any(axis=1))
        yield pa.record_batch([pa.array([at.astype(np.int32).tobytes()]), pa.array([part.rows[at].tobytes()])], names=["at", "rows"])

    for row in members.coalesce(4).mapInArrow(build, "at binary, rows binary").toLocalIterator():
        at = np.frombuffer(row["at"], np.int32)
        model.rows[at] |= np.frombuffer(row["rows"], np.uint64).reshape(len(at), -1)
    return model


def identify_languages(documents: DataFrame, model: LanguageFilter) -> DataFrame:
    """Adds lang_pred and score (0 to 1) to every row; other columns stay, but for earlier ones of these names.

    Null texts, texts without a letter and all texts under an empty model are ``und`` with
    score 0. A tie goes to the language first in the alphabet. Repeated rows get equal results. Bytes that
    are not UTF-8 are no letters.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    kept = documents.drop("lang_pred", "score")
    place = kept.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        chance, names = model.false_positives(), np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            column = batch.column(place)
            best, score = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            for begin, end, data, offsets in pieces(column) if model.languages else ():
                shares = model.shares(data, offsets, chance)
                own, top = slice(begin, end), shares.argmax(axis=1)
                best[own] = top
                score[own] = shares.max(axis=1) / np.maximum(shares.sum(axis=1), 1e-12)
                ascii_letters = np.concatenate(([0], np.cumsum((data | 32) - 97 < 26)))
                for i in np.flatnonzero(np.diff(ascii_letters[offsets]) == 0).tolist():
                    if not any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="ignore"))):
                        best[begin + i], score[begin + i] = len(names) - 1, 0
            yield pa.record_batch([*batch.columns, pa.array(names[best], pa.string()), pa.array(score)], names=[*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = crc_remainder(F.col("doc_id"), 3) == 1
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
