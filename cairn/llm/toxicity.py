"""Scores texts for toxicity with a weighted grammar over clauses.

A lexicon turns words into symbols: insults, with learned weights, and threats, targets,
negations and reporting verbs. Three transducers rewrite the symbols of a clause: reported speech,
negation and target. Composed into one, they tell in which reading an insult or threat stands: plain,
aimed at someone, negated or reported. What each reading adds to the score is fitted to labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.llm.sampling import crc_remainder, labelled_sample
from cairn.llm.tokens import Words, mix, pieces, shingle_hashes, split_words, text_bytes, word_bytes
from cairn.llm.transducers import compose, from_rules
from cairn.session import durable

#: Labelled texts of either class that the grammar is fitted to, about.
TEXTS_PER_CLASS = 6_000
#: Leading bytes of a word whose weight also holds for longer words.
STEMS = (4, 5, 6, 7)
#: Toxic training texts an insult occurs in, at least, and how much likelier it makes a text toxic (log odds).
SUPPORT, LEAST_WEIGHT = 3, 3.0

#: Words of the fixed transducers, in English, German, French and Spanish.
THREATS = "kill hurt destroy punch burn töten umbringen schlagen vernichten tuer frapper brûler matar golpear quemar"
TARGETS = "you your yours he she they them him her du dich dir ihr euch sie er tu toi vous il elle ils lui tú te usted ustedes él ella ellos"
NEGATIONS = "not no never neither without don't isn't nicht kein keine nie ohne ne pas jamais sans nunca sin ni"
REPORTS = "said says say wrote writes called calls claimed reported quoted sagte sagt schrieb nannte dit dirait écrit appelé dijo dice escribió llamó"

#: What one clear insult adds to the log odds where labelled texts don't tell.
COMMON_EFFECT = 4.0

#: The readings of insults and threats in a clause.
READINGS = ("insult", "aimed insult", "negated insult", "reported insult", "threat", "aimed threat")
#: What the transducers read and write, as numbers: the readings and, after them, other symbols.
SYMBOLS = (*READINGS, "target", "negation", "report", "harmless")

#: (state, read, written, next state, weight); other symbols pass. What follows a reporting verb is reported.
REPORTED_SPEECH = (
    (0, "report", "report", 1),
    (1, "insult", "reported insult", 1),
    (1, "threat", "harmless", 1),
)
#: What follows a negation is negated.
NEGATION = (
    (0, "negation", "negation", 1),
    (1, "insult", "negated insult", 1),
    (1, "threat", "harmless", 1),
)
#: A clause may start as plain (0) or as aimed (1). The second is accepted once a target was named (2), before or after the insult, and then weighs more.
AIM = (
    (0, "target", "target", 0),
    (1, "target", "target", 2, 1),
    (1, "insult", "aimed insult", 1),
    (1, "threat", "aimed threat", 1),
    (2, "insult", "aimed insult", 2),
    (2, "threat", "aimed threat", 2),
)
CLAUSE = compose(compose(from_rules(REPORTED_SPEECH, SYMBOLS), from_rules(NEGATION, SYMBOLS)), from_rules(AIM, SYMBOLS, starts=(0, 1), final=(0, 2)))


@lru_cache(1 << 14)
def read_short_clause(symbols: bytes) -> bytes:
    return read_clause(symbols)


def read_clause(symbols: bytes) -> bytes:
    """The symbols of a clause, by their numbers, as the composed transducers rewrite them."""
    return bytes(map(SYMBOLS.index, CLAUSE.rewrite(SYMBOLS[i] for i in symbols)))


#: Words are runs of letters and apostrophes; digits and all else separate them.
LETTER_BYTES = word_bytes([*range(0x27), *range(0x28, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
CLAUSE_ENDS = word_bytes([*b".!?;:\n"])


def fixed_symbols() -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the fixed words, sorted, and one more than the number of each one's symbol."""
    marks: dict[int, int] = {}
    for text, symbol in ((THREATS, "threat"), (REPORTS, "report"), (NEGATIONS, "negation"), (TARGETS, "target")):
        data, offsets = text_bytes(pa.array([text]))
        for word in split_words(data, offsets, LETTER_BYTES).hashes.tolist():
            marks.setdefault(word, SYMBOLS.index(symbol) + 1)
    words = np.array(sorted(marks), np.uint64)
    return words, np.array([marks[int(w)] for w in words])


def look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The value of each wanted key, 0 where there is none. ``keys`` are sorted."""
    if not len(keys):
        return np.zeros(len(wanted), values.dtype)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return values[at] * (keys[at] == wanted)


def word_features(words: Words) -> list[np.ndarray]:
    """Hashes of each whole word and of its stems; 0 where it is too short for a stem."""
    sizes = words.ends - words.starts
    out = [words.hashes]
    for n in STEMS:
        stems = words.hashes_to(np.minimum(words.starts + n, words.ends)) ^ np.uint64(n)
        out.append(np.where(sizes > n, mix(stems), np.uint64(0)))
    return out


def feature_counts(known: np.ndarray, wanted: np.ndarray | None = None):
    """A job from toxic, text to features and how many texts of either class have them.

    Without ``known`` words the features are whole words; with them, the stems of all other
    words. If ``wanted`` is given, only those are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in pieces(batch.column(0)):
                words = split_words(data, offsets, LETTER_BYTES)
                whole, *stems = word_features(words)
                if len(known):
                    fresh = ~np.isin(whole, known)
                    found, docs = np.concatenate([x * fresh for x in stems]), np.tile(words.docs, len(stems))
                else:
                    found, docs = whole, words.docs
                own = found > 0 if wanted is None else np.isin(found, wanted)
                found, docs = found[own], docs[own]
                order = np.lexsort((docs, found))
                found, docs = found[order], docs[order]
                new = np.ones(len(found), bool)
                new[1:] = (found[1:] != found[:-1]) | (docs[1:] != docs[:-1])
                found, texts = np.unique(found[new], return_counts=True)
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(texts)], names=["feature", "texts"])

    return count


def telling_features(sample: DataFrame, toxic: int, clean: int, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words, or stems of words not yet known, that are far more common in toxic texts than chance allows."""

    def count(label: int, wanted: np.ndarray | None, least: int) -> tuple[np.ndarray, np.ndarray]:
        texts = sample.where(F.col("toxic") == label).select("text")
        counts = texts.mapInArrow(feature_counts(known, wanted), "feature bigint, texts bigint").groupBy("feature")
        found = counts.agg(F.sum("texts").alias("texts")).where(F.col("texts") >= least).toArrow()
        features, texts = np.asarray(found["feature"]).view(np.uint64), np.asarray(found["texts"])
        order = np.argsort(features)
        return features[order], texts[order]

    features, hits = count(1, None, SUPPORT)
    misses = look_up(*count(0, features, 1), features)
    odds = np.log((hits + 0.5) / (toxic - hits + 0.5)) - np.log((misses + 0.5) / (clean - misses + 0.5))
    # How unlikely so many toxic texts are by chance, in natural logarithms, against how many features were tried.
    surprise = hits * np.log(hits / ((hits + misses) * toxic / (toxic + clean)))
    chosen = (surprise >= np.log(len(features) + 1)) & (odds >= LEAST_WEIGHT)
    return features[chosen], odds[chosen]


def add_likeness(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of a text's three-word runs, which most of its near copies share."""
    for batch in batches:
        smallest = [np.zeros(0, np.uint64)]
        for _, _, data, offsets in pieces(batch.column(1)):
            found, bounds = shingle_hashes(split_words(data, offsets, LETTER_BYTES), 3)
            own = np.zeros(len(offsets) - 1, np.uint64)
            if len(found):
                own[np.diff(bounds) > 0] = np.minimum.reduceat(found, bounds[:-1][np.diff(bounds) > 0])
            smallest.append(own)
        yield pa.record_batch([*batch.columns, pa.array(np.concatenate(smallest).view(np.int64))], names=["toxic", "text", "likeness"])


class Grammar:
    """The learned insults, and what the readings add to a score."""

    def __init__(self, insults: np.ndarray, weights: np.ndarray):
        self.insults, self.weights = insults, weights
        self.marks = fixed_symbols()
        self.effects, self.base = np.zeros(len(READINGS)), -3.0

    def readings(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The weight of each reading in each text, summed over its clauses."""
        words = split_words(data, offsets, LETTER_BYTES)
        out = np.zeros((len(offsets) - 1, len(READINGS)))
        insult = np.zeros(len(words.starts))
        for feature in word_features(words):
            insult = np.maximum(insult, look_up(self.insults, self.weights, feature))
        marks = look_up(*self.marks, words.hashes)
        clause = np.cumsum(~CLAUSE_ENDS[data]) if len(data) else np.zeros(0, int)
        clause, docs = clause[words.starts], words.docs
        symbols = np.where(insult > 0, SYMBOLS.index("insult") + 1, marks)
        telling = np.flatnonzero((symbols == SYMBOLS.index("insult") + 1) | (symbols == SYMBOLS.index("threat") + 1))
        if not len(telling):
            return out
        # Only clauses with an insult or a threat are read, and of them only the words with a symbol.
        keys = docs * (int(clause.max()) + 1) + clause
        at = np.flatnonzero(np.isin(keys, keys[telling]) & (symbols > 0))
        written, heads = (symbols[at] - 1).astype(np.uint8).tobytes(), np.flatnonzero(np.diff(keys[at], prepend=-1)).tolist()
        clauses = (written[a:b] for a, b in zip(heads, [*heads[1:], len(at)], strict=True))
        found = np.frombuffer(b"".join(read_short_clause(x) if len(x) <= 32 else read_clause(x) for x in clauses), np.uint8)
        own = found < len(READINGS)
        np.add.at(out, (docs[at][own], found[own]), np.where(insult[at] > 0, insult[at], 1)[own])
        return out

    @staticmethod
    def strengths(readings: np.ndarray) -> np.ndarray:
        """One clear insult weighs about 1; more than three change nothing."""
        return np.minimum(readings / 5, 3)

    def scores(self, readings: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.strengths(readings) @ self.effects, -30, 30)))

    def fit(self, readings: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression. No reading lowers the score, and rare ones keep a common effect."""
        x, effects, base = self.strengths(readings), np.full(len(READINGS), COMMON_EFFECT), -COMMON_EFFECT
        for _ in range(3000):
            gap = 1 / (1 + np.exp(-np.clip(base + x @ effects, -30, 30))) - toxic
            effects = np.maximum(0, effects - 0.3 * (x.T @ gap / len(x) + 0.002 * (effects - COMMON_EFFECT)))
            base -= 0.3 * gap.mean()
        self.effects, self.base = effects, base


def learn_grammar(labelled: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> Grammar:
    """Learns insults and the weights of readings from a bounded sample of labelled texts.

    labelled: doc_id, text, toxic (0 or 1). Rows with a null are left out. Without toxic
    rows the grammar finds nothing and every score is low.
    """
    rows = labelled.select("doc_id", "text", F.col("toxic").cast("int")).where("text is not null and toxic in (0, 1)")
    sample = labelled_sample(rows, "toxic", "doc_id", texts_per_class).select("toxic", "text")
    # Copies of one text would make all its words look telling; of texts alike, one is enough.
    sample = durable(sample.mapInArrow(add_likeness, "toxic int, text string, likeness bigint").dropDuplicates(["toxic", "likeness"]))
    sizes = {row.toxic: row.n for row in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return Grammar(np.zeros(0, np.uint64), np.zeros(0))
    schema = "feature bigint, texts bigint"
    words, weights = telling_features(sample, toxic, clean, np.zeros(0, np.uint64))
    stems, stem_weights = telling_features(sample, toxic, clean, np.append(words, np.uint64(0)))
    order = np.argsort(every := np.concatenate((words, stems)))
    grammar = Grammar(every[order], np.concatenate((weights, stem_weights))[order])
    known = sample.select("text", "toxic").mapInArrow(read_with(labelled.sparkSession, grammar), READ_SCHEMA).toArrow()
    grammar.fit(np.stack([np.asarray(known[f"r{i}"]) for i in range(len(READINGS))], axis=1), np.asarray(known["toxic"]))
    return grammar


READ_SCHEMA = "toxic int, " + ", ".join(f"r{i} double" for i in range(len(READINGS)))


def read_with(spark: SparkSession, grammar: Grammar):
    shared = spark.sparkContext.broadcast(grammar)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, data, offsets in pieces(batch.column(0)):
                readings = shared.value.readings(data, offsets)
                yield pa.record_batch(
                    [batch.column(1).slice(begin, end - begin), *(pa.array(x) for x in readings.T)],
                    names=["toxic", *(f"r{i}" for i in range(len(READINGS)))],
                )

    return read


def score_toxicity(documents: DataFrame, grammar: Grammar, name: str = "toxicity") -> DataFrame:
    """Adds toxicity (0 to 1), or a column of another ``name``, to every row; other columns stay, but for an earlier one of that name.

    Null and empty texts are scored as texts without any insult. Repeated rows get equal scores.
    """
    shared = documents.sparkSession.sparkContext.broadcast(grammar)
    kept = documents.drop(name)
    place = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.scores(shared.value.readings(data, offsets)) for _, _, data, offsets in pieces(batch.column(place))]
            yield pa.record_batch([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], names=[*batch.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{fields}, `{name}` double")


def labelled_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """A bounded sample of labelled documents that grammars may be fitted to; a fifth of the labels is held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    labels = labels.where((crc_remainder(F.col("doc_id"), 5) != 0) & F.col("toxic").isNotNull())
    # The sample is bounded, so it goes to the documents; their texts need no shuffle.
    return documents.select("doc_id", "text").join(F.broadcast(labelled_sample(labels, "toxic", "doc_id", TEXTS_PER_CLASS)), "doc_id")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    grammar = learn_grammar(labelled_documents(spark, documents, sf_dir))
    return score_toxicity(documents.select("doc_id", "text"), grammar).select(
        "doc_id",
        (crc_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
