"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram's vector is
the product of its letters' vectors, each rotated by its place, and a text's
vector is the sum over its trigrams.  Texts of one language point the same
way, so a text is compared with the sum over each language's training texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.tokens import text_slices

DIMENSIONS = 1024
UNKNOWN = "und"
#: Profiles are sums of whole numbers, so their value doesn't depend on the order of rows.
_UNIT = 1 << 16
_BLOCK = 2048
#: Values below this are numbered by a table, others by sorting.
_COUNTED = 1 << 22
SLICE_BYTES = 1 << 18
#: Texts put in lower case at once.
_TEXTS = 512


class _Letters:
    """Which code points are letters, and each letter's vector; made when first needed."""

    table: np.ndarray | None = None
    vectors: dict[int, np.ndarray] = {}

    @classmethod
    def known(cls) -> np.ndarray:
        if cls.table is None:
            cls.table = np.array([chr(i).isalpha() for i in range(0x110000)])
        return cls.table

    @classmethod
    def vector(cls, letter: int) -> np.ndarray:
        if letter not in cls.vectors:
            signs = np.random.Generator(np.random.PCG64([7, letter])).integers(0, 2, DIMENSIONS, dtype=np.int8)
            cls.vectors[letter] = signs * 2 - 1
        return cls.vectors[letter]


def _numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values in order, and the place of each value among them; for small whole numbers."""
    if values.max(initial=0) >= _COUNTED:
        return np.unique(values, return_inverse=True)
    there = np.bincount(values) > 0
    return np.flatnonzero(there), (np.cumsum(there) - 1)[values]


@dataclass(frozen=True)
class _Trigrams:
    """How often each letter trigram is in each text of a run: one entry for each pair that occurs.

    A text's vector is the sum of its counts times the trigrams' vectors, which
    are nearly orthogonal, so its length follows from the counts.  It is 0 for
    texts without a letter.
    """

    text: np.ndarray
    trigram: np.ndarray
    count: np.ndarray
    lengths: np.ndarray
    letters: np.ndarray
    codes: np.ndarray

    def vectors(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Blocks of trigrams, and their vectors."""
        table = np.stack([_Letters.vector(int(x)) for x in self.letters])
        second, third, size = np.roll(table, 1, axis=1), np.roll(table, 2, axis=1), len(self.letters)
        for first in range(0, len(self.codes), _BLOCK):
            own = slice(first, first + _BLOCK)
            block = self.codes[own]
            yield own, (third[block // (size * size)] * second[block // size % size] * table[block % size]).astype(np.float32)

    def cosines(self, profiles: np.ndarray) -> np.ndarray:
        """Each text's cosine with each profile."""
        shares = np.zeros((len(self.codes), len(profiles)), dtype=np.float32)
        for own, vectors in self.vectors():
            shares[own] = vectors @ profiles.T
        sums = [np.bincount(self.text, self.count * own[self.trigram], len(self.lengths)) for own in shares.T]
        return np.stack(sums, axis=1) / np.maximum(self.lengths, 1)[:, None]

    def summed(self, chosen: np.ndarray) -> np.ndarray:
        """The sum over the chosen texts' unit vectors, in whole numbers."""
        own = chosen[self.text]
        units = np.rint(self.count[own] * (_UNIT / self.lengths[self.text[own]]))
        weights = np.bincount(self.trigram[own], units, len(self.codes))
        return sum((weights[block] @ vectors.astype(np.float64) for block, vectors in self.vectors()), np.zeros(DIMENSIONS)).astype(np.int64)


def text_trigrams(texts: pa.Array) -> Iterator[_Trigrams]:
    """The trigrams of runs of texts.

    Case is ignored.  Anything between words counts as one blank, and so do
    the ends of a text, so the first and last letters of words show.
    """
    parts = (pc.utf8_lower(texts.slice(first, _TEXTS)) for first in range(0, len(texts), _TEXTS))
    for _, _, data, bounds in chain.from_iterable(text_slices(part, SLICE_BYTES) for part in parts):
        starts = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[bounds]
        points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        owner = np.repeat(np.arange(len(bounds) - 1), np.diff(starts))
        points = np.where(_Letters.known()[points], points, 0)
        # A blank goes before every text and after the last; then only the first of several blanks stays.
        points = np.insert(points, starts[:-1], 0)
        owner = np.insert(owner, starts[:-1], np.arange(len(bounds) - 1))
        keep = np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0) | (owner[1:] != owner[:-1])])
        points, owner = np.append(points[keep], 0), np.append(owner[keep], len(bounds) - 1)
        letters, codes = _numbered(points)
        whole = (owner[:-2] == owner[1:-1]) & ((owner[2:] == owner[:-2]) | (points[2:] == 0)) & (points[1:-1] != 0)
        size = len(letters)
        grams, gram = _numbered(((codes[:-2] * size + codes[1:-1]) * size + codes[2:])[whole])
        pairs, counts = np.unique(owner[:-2][whole] * max(len(grams), 1) + gram, return_counts=True)
        text, trigram = np.divmod(pairs, max(len(grams), 1))
        lengths = np.sqrt(np.bincount(text, counts.astype(np.float64) ** 2, len(bounds) - 1) * DIMENSIONS)
        yield _Trigrams(text, trigram, counts, lengths, letters, grams)


def fit_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
                 texts_per_language: int = 2_000) -> dict[str, np.ndarray]:
    """One unit vector per language, from about ``texts_per_language`` texts of each.

    The sample is drawn by a hash of the id, so reruns agree.  Rows without a
    label or without letters teach nothing.
    """
    docs = docs.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"), F.col(text_col).alias("text"))
    counts = {r.label: r["count"] for r in docs.groupBy("label").count().collect()}
    if not counts:
        return {}
    shares = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, texts_per_language / n))))
    docs = docs.where(F.pmod(F.xxhash64(F.lit("profile"), "id"), F.lit(1 << 30)) / float(1 << 30) < shares[F.col("label")])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = np.array(batch.column("label").to_pylist(), dtype=object)
            first = 0
            for found in text_trigrams(batch.column("text")):
                own = labels[first:first + len(found.lengths)]
                first += len(own)
                for label in sorted(set(own)):
                    total[label] = total.get(label, 0) + found.summed(own == label)
        for label, vector in total.items():
            yield pa.RecordBatch.from_pydict({"label": [label] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    parts = docs.select("label", "text").mapInArrow(sums, "label string, place int, value long")
    profiles = {label: np.zeros(DIMENSIONS) for label in sorted(counts)}
    for r in parts.groupBy("label", "place").agg(F.sum("value").alias("value")).collect():
        profiles[r.label][r.place] = r.value
    return {k: v / np.linalg.norm(v) for k, v in profiles.items() if v.any()}


def language(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """The closest profile of each text, as a struct of lang and score (the cosine, 0 at least).

    Null texts, texts without a letter, and all texts when there are no
    profiles, are "und" with score 0.  Of equally close languages the first by
    name wins.
    """
    names = sorted(profiles)
    matrix = np.stack([profiles[k] for k in names] or [np.zeros(DIMENSIONS)]).astype(np.float32)

    @F.arrow_udf("lang string, score double")
    def closest(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for found in text_trigrams(texts):
            cosines, lengths = found.cosines(matrix), found.lengths
            best = cosines.argmax(axis=1)
            known = (lengths > 0) & bool(names)
            langs += [names[k] if ok else UNKNOWN for k, ok in zip(best, known, strict=True)]
            scores.append(np.where(known, np.clip(cosines.max(axis=1), 0, 1), 0).astype(float))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(np.concatenate([*scores, np.zeros(0)]))], names=["lang", "score"])

    return closest(text)


def held_out(id_col: Column, parts: int, part: int) -> Column:
    """Whether an id's checksum puts its row in the part that no model learns from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every row of the whole ``documents`` table; a quarter of the rows is held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    apart = held_out(F.col("doc_id"), 4, 2)
    profiles = fit_profiles(docs.where(~apart))
    found = docs.select("doc_id", apart.alias("held_out"), language(F.col("text"), profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
