"""Toxicity by a subsequence string kernel, Nystrom landmarks and a linear support vector machine.

Two words are alike when they share letters in the same order, with gaps
allowed at a price, so an insult with characters put in between stays close to
the plain one.  Landmarks are words that mark toxic training texts.  A text is
described by how strongly and how often its words resemble each landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.language_id import held_out
from tradelens.llm.storage import stored
from tradelens.llm.tokens import NOT_BLANK, mix, span_hashes, text_slices, word_spans

#: Distances between the three characters of a subsequence, and the price of a skipped one.
_STEPS = ((1, 1), (1, 2), (2, 1), (2, 2))
GAP = 0.6
#: Words less alike than this have nothing to do with each other; from ALIKE on they count as the same.
LEAST_LIKENESS, ALIKE = 0.45, 0.8
_SLOT_BITS = 20
#: Bytes of text at once; the lists of subsequences take a few hundred times as much.
SLICE_BYTES = 1 << 19
#: Stands for symbols inside words, which are gaps and never letters.
_GAP_BYTE = 0x01
_SYMBOLS = NOT_BLANK & ~np.array([k > 127 or chr(k).isalnum() for k in range(256)])


def _characters(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: one byte per lower-case character, and the texts' bounds.

    ASCII stays; other characters share the upper 128 values.  Single
    characters with blanks between them ("a b c") are joined to one word.
    """
    for _, _, data, bounds in text_slices(pc.utf8_lower(texts), SLICE_BYTES):
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        out = np.where(points < 128, points, 128 + (mix(points) >> np.uint64(57))).astype(np.uint8)
        out[_SYMBOLS[out]] = _GAP_BYTE
        first, end, words = word_spans(out, starts, NOT_BLANK[out])
        single = end - first == 1
        joined = np.flatnonzero(single[:-1] & single[1:] & (first[1:] == end[:-1] + 1))
        joined = joined[~np.isin(joined + 1, words)]
        out[end[joined]] = _GAP_BYTE
        yield out, starts


def _subsequences(data: np.ndarray, word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(slot, word, weight) of all subsequences of three characters that lie in one word."""
    wide, solid = data.astype(np.uint32), data != _GAP_BYTE
    for a, b in _STEPS:
        n = len(data) - a - b
        if n > 0:
            at = np.flatnonzero((word[:n] == word[a + b:]) & solid[:n] & solid[a:a + n] & solid[a + b:])
            letters = (wide[at] << np.uint32(16)) | (wide[at + a] << np.uint32(8)) | wide[at + a + b]
            yield (letters * np.uint32(2654435761)) >> np.uint32(32 - _SLOT_BITS), word[at], GAP ** (a + b - 2)


def _framed(words: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Characters of all words, each with a blank before it that marks its start, and their word numbers."""
    lengths = np.array([len(x) + 1 for x in words], dtype=np.int64)
    data = np.concatenate([np.concatenate([[32], x]) for x in words]).astype(np.uint8) if words else np.zeros(0, dtype=np.uint8)
    return data, np.repeat(np.arange(len(words)), lengths)


@dataclass
class Landmarks:
    """Kernel values with a fixed list of words, from the words' own subsequences."""

    words: list[str]

    def __post_init__(self) -> None:
        data, word = _framed([c for text in self.words for c, _ in _characters(pa.array([text]))])
        parts = list(_subsequences(data, word))
        slots = np.unique(np.concatenate([s for s, _, _ in parts]))
        self.row = np.full(1 << _SLOT_BITS, -1, dtype=np.int32)
        self.row[slots] = np.arange(len(slots))
        table = np.zeros((len(slots), len(self.words)), dtype=np.float32)
        for slot, owner, weight in parts:
            np.add.at(table, (self.row[slot], owner), weight)
        table /= np.linalg.norm(table, axis=0, keepdims=True)
        #: Landmarks and values of each row's entries that aren't zero.
        row, self.landmark = np.nonzero(table)
        self.value = table[row, self.landmark]
        self.start = np.searchsorted(row, np.arange(len(slots) + 1))
        own = self.likeness(data, word, len(self.words)) ** 2
        values, vectors = np.linalg.eigh((own + own.T) / 2)
        #: Maps kernel values to coordinates whose products approximate the kernel.
        self.whitening = (vectors / np.sqrt(np.maximum(values, 0.05))) @ vectors.T

    def likeness(self, data: np.ndarray, word: np.ndarray, n: int, least: float = 0.0) -> np.ndarray:
        """Kernel values (0 to 1) of ``n`` words with all landmarks.

        Words that can't reach ``least`` with any, because too little of them
        occurs in the landmarks at all, get zeros without a closer look.
        """
        parts, norm, known = [], np.zeros(n), np.zeros(n)
        for slot, owner, weight in _subsequences(data, word):
            norm += np.bincount(owner, minlength=n) * weight**2
            row = self.row[slot]
            row, owner = row[row >= 0], owner[row >= 0]
            known += np.bincount(owner, minlength=n) * weight**2
            parts.append((row, owner, weight))
        possible = known >= least**2 * norm
        place = np.cumsum(possible) - 1
        size = len(self.words)
        sums = np.zeros(int(possible.sum()) * size)
        for row, owner, weight in parts:
            row, owner = row[possible[owner]], place[owner[possible[owner]]]
            counts = self.start[row + 1] - self.start[row]
            entry = np.arange(counts.sum()) + np.repeat(self.start[row] - np.cumsum(counts) + counts, counts)
            sums += np.bincount(np.repeat(owner, counts) * size + self.landmark[entry], self.value[entry] * weight, minlength=len(sums))
        out = np.zeros((n, size), dtype=np.float32)
        out[possible] = sums.reshape(-1, size) / np.sqrt(np.maximum(norm[possible], 1e-9))[:, None]
        return np.clip(out, 0, 1)

    def features(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For runs of texts: per landmark the closest word, and the share of words that are close."""
        for data, bounds in _characters(texts):
            first, end, words = word_spans(data, bounds, NOT_BLANK[data])
            keys = span_hashes(data, first, end)
            _, one, which = np.unique(keys, return_index=True, return_inverse=True)
            lengths = end[one] - first[one] + 1
            begin = np.cumsum(lengths) - lengths
            at = np.arange(lengths.sum()) + np.repeat(first[one] - 1 - begin, lengths)
            chars = data[at]
            chars[begin] = 32
            close = self.likeness(chars, np.repeat(np.arange(len(one)), lengths), len(one), LEAST_LIKENESS) ** 2
            near = close.max(axis=1, initial=0) >= LEAST_LIKENESS**2
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(words))
            hits = np.flatnonzero(near[which])
            values = np.where(close >= LEAST_LIKENESS**2, np.minimum(close / ALIKE**2, 1), 0)[which[hits]]
            most, total = (np.zeros((len(bounds) - 1, len(self.words)), dtype=np.float32) for _ in range(2))
            np.maximum.at(most, owner[hits], values)
            np.add.at(total, owner[hits], values)
            share = np.minimum(total * 40 / np.maximum(np.diff(words), 20)[:, None], 2)
            yield np.hstack([most @ self.whitening, share @ self.whitening]).astype(np.float32)



@dataclass
class ToxicityModel:
    """Landmarks, and the weights of the margin and of its logistic curve."""

    landmarks: Landmarks | None
    weights: np.ndarray
    offset: float
    slope: float
    level: float


def fit_toxicity(texts: DataFrame, landmarks: int = 96) -> ToxicityModel:
    """Learn from a bounded table of rows (text, label), where label 1 is toxic.

    Landmarks are the words whose share of toxic texts is highest above their
    share of others, weighted by how many toxic texts have them.  The margin's
    curve turns into a probability by logistic regression.  Without texts of
    both labels every score will be 0.
    """
    texts = stored(texts.where("text is not null and label is not null").select("text", F.col("label").cast("double").alias("label")))
    sizes = {r.label: r["count"] for r in texts.groupBy("label").count().collect()}
    empty = ToxicityModel(None, np.zeros(0), 0.0, 0.0, 0.0)
    if not sizes.get(0.0) or not sizes.get(1.0):
        return empty
    words = texts.select("label", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{3,}"), F.lit(0)))).alias("word"))
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all")).where("toxic >= 2")
    lift = F.log((F.col("toxic") / sizes[1.0]) / ((F.col("all") - F.col("toxic") + 0.5) / sizes[0.0]))
    best = counts.select("word", (F.col("toxic") * lift).alias("worth")).orderBy(F.desc("worth"), "word").limit(landmarks).collect()
    if not best:
        return empty
    marks = Landmarks([r.word for r in best])

    @F.arrow_udf("array<float>")
    def features(column: pa.Array) -> pa.Array:
        rows = np.vstack(list(marks.features(column)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.reshape(-1)))

    table = stored(texts.select("label", features("text").alias("values"))).select("label", array_to_vector("values").alias("features"))
    machine = LinearSVC(regParam=5e-4, maxIter=60, standardization=False).fit(table)
    # A copy has no training summary, which can't be shipped to tasks.
    margins = machine.copy().transform(table).select("label", F.slice(vector_to_array("rawPrediction"), 2, 1).alias("margin"))
    curve = LogisticRegression(regParam=1e-3, standardization=False).fit(margins.select("label", array_to_vector("margin").alias("features")))
    return ToxicityModel(marks, machine.coefficients.toArray(), float(machine.intercept), float(curve.coefficients[0]), float(curve.intercept))


def toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic; null and empty texts score like texts without any known word."""
    if model.landmarks is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        margins = [x @ m.weights + m.offset for x in m.landmarks.features(texts)]
        return pa.array(1 / (1 + np.exp(-np.clip(m.slope * np.concatenate([*margins, np.zeros(0)]) + m.level, -30, 30))))

    return score(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = 10_000) -> DataFrame:
    """About ``rows`` labelled texts, drawn by a hash of doc_id before the join, so reruns agree."""
    share = min(1.0, rows / max(1, labels.count()))
    drawn = F.pmod(F.xxhash64(F.lit("toxicity"), F.col("doc_id")), F.lit(1 << 30)) < int(share * (1 << 30))
    return docs.where(drawn).select("doc_id", "text").join(labels.where(drawn), "doc_id").select("text", "label")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every row of the whole ``documents`` table; a fifth of the rows is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~apart & F.col("toxic").isNotNull()).select("doc_id", F.col("toxic").alias("label"))
    model = fit_toxicity(labelled_sample(docs, labels))
    scored = docs.select("doc_id", apart.alias("held_out"), toxicity(spark, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
