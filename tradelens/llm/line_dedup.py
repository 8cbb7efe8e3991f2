"""Line deduplication by pairwise alignment.

A line is rare enough to tie two documents together when it has a few words
and occurs once in the document.  Each such line points to the first document
that has it, so a document is only compared with the documents its lines come
from, and not with all others that share them.  The two are aligned by
patience diff, and the common blocks are deleted from the later one.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored
from tradelens.llm.tokens import NOT_BLANK, text_slices, word_hashes, word_spans

MIN_WORDS = 5
#: Groups over which the documents with a line are dealt, as one line may be in all of them.
_SHARES = 16

IN_LINE = np.ones(256, dtype=bool)
IN_LINE[0x0A] = False


def _line_hashes(text: Column, min_words: int) -> Column:
    """Hashes of a text's lines that aren't empty, and of the rare ones among them."""

    @F.arrow_udf("lines array<long>, rare array<long>")
    def hashes(texts: pa.Array) -> pa.Array:
        lines, rare = [], []
        for _, _, data, bounds in text_slices(texts):
            found, at = word_hashes(data, bounds, IN_LINE, lower=False)
            starts, ends, _ = word_spans(data, bounds, IN_LINE[data])
            words, _, _ = word_spans(data, bounds, NOT_BLANK[data])
            long_enough = np.searchsorted(words, ends) - np.searchsorted(words, starts) >= min_words
            for a, b in zip(at[:-1], at[1:], strict=True):
                own = found[a:b].view(np.int64)
                values, first, counts = np.unique(own, return_index=True, return_counts=True)
                lines.append(own)
                rare.append(values[(counts == 1) & long_enough[a:b][first]])
        kind = pa.list_(pa.int64())
        return pa.StructArray.from_arrays([pa.array(lines, kind), pa.array(rare, kind)], names=["lines", "rare"])

    return hashes(text)


def aligned_lines(earlier: list[int], later: list[int], anchors: set[int]) -> list[int]:
    """Positions in ``later`` of the blocks it has in common with ``earlier``.

    Lines of ``anchors`` that occur once in both are matched along the longest
    run in which they keep their order; each match then grows over equal
    neighbours in both directions.  Blocks that were moved are found by
    aligning what is left again.
    """
    once: dict[int, int] = {}
    for k, line in enumerate(earlier):
        if line in anchors:
            once[line] = -1 if line in once else k
    pairs = [(k, once[line]) for k, line in enumerate(later) if once.get(line, -1) >= 0]
    common: set[int] = set()
    while pairs:
        for k, at in _longest_rising(pairs):
            for step in (1, -1):
                x, y = k, at
                while 0 <= x < len(later) and 0 <= y < len(earlier) and later[x] == earlier[y]:
                    common.add(x)
                    x, y = x + step, y + step
        pairs = [pair for pair in pairs if pair[0] not in common]
    return sorted(common)


def _longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second places rise, by patience sorting."""
    tops: list[int] = []
    piles: list[int] = []
    before = []
    for n, (_, at) in enumerate(pairs):
        pile = bisect_left(tops, at)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1] = [at]
        piles[pile:pile + 1] = [n]
    run, n = [], piles[-1]
    while n >= 0:
        run.append(pairs[n])
        n = before[n]
    return run


def _aligned(earlier: Column, later: Column, anchors: Column) -> Column:
    @F.arrow_udf("array<int>")
    def align(a: pa.Array, b: pa.Array, c: pa.Array) -> pa.Array:
        rows = zip(a.to_pylist(), b.to_pylist(), c.to_pylist(), strict=True)
        return pa.array([aligned_lines(x, y, set(z)) for x, y, z in rows], pa.list_(pa.int32()))

    return align(earlier, later, anchors)


def cut_lines(text: str | None, removed: list[int] | None) -> str | None:
    """The text without the lines at the given places; empty lines stay and aren't counted."""
    if text is None or removed is None:
        return text
    places, at, kept = set(removed), 0, []
    for line in text.split("\n"):
        if line == "" or at not in places:
            kept.append(line)
        at += line != ""
    return "\n".join(kept)


def without_lines(text: Column, removed: Column) -> Column:
    """``cut_lines`` as a column."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array([cut_lines(x.as_py(), y.as_py()) for x, y in zip(texts, gone, strict=True)], pa.string())

    # A filter on the text that a deterministic function leaves would be evaluated apart, and cut each text again.
    return cut.asNondeterministic()(text, removed)


def _for_all_shares(rows: DataFrame) -> DataFrame:
    return rows.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(_SHARES - 1))))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Delete from each document the blocks of lines that it shares with an earlier one.

    "Earlier" is by id, and by a hash of the text for rows that share an id.
    Returns two columns: ``document``, a struct with all columns of the input
    row whatever their names, and ``lines``, a struct of text (what is left),
    total (lines that aren't empty) and removed.  A text that shares nothing
    comes back as it is; null stays null.  The first document with a line always
    keeps it.  Rows with the same id and text count as one document, and rows
    without an id are left alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"), F.col(text_col).alias("text"))
    rows = rows.withColumn("place", F.when(F.col("id").isNotNull() & F.col("text").isNotNull(), F.struct("id", F.xxhash64("text").alias("print"))))
    hashed = rows.where("place is not null").select("place", _line_hashes(F.col("text"), min_words).alias("h"))
    hashed = stored(hashed.select("place", "h.*"))
    own = hashed.select("place", F.explode("rare").alias("line")).withColumn("share", F.pmod(F.hash("place"), F.lit(_SHARES)))
    owners = own.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    ties = own.join(_for_all_shares(owners), ["line", "share"]).where("place > first").groupBy("place", "first", "share").agg(F.collect_set("line").alias("anchors"))
    lines = hashed.select("place", "lines").dropDuplicates(["place"])
    ties = ties.join(lines.withColumnRenamed("lines", "later"), "place")
    firsts = lines.join(owners.select(F.col("first").alias("place")).distinct(), "place", "left_semi")
    ties = ties.join(_for_all_shares(firsts.select(F.col("place").alias("first"), F.col("lines").alias("earlier"))), ["first", "share"])
    blocks = ties.select("place", F.explode(_aligned(F.col("earlier"), F.col("later"), F.col("anchors"))).alias("line"))
    # A list that grows with the documents is never broadcast, so each text moves once at any size.
    removed = stored(blocks.groupBy("place").agg(F.collect_set("line").alias("removed"))).hint("merge")
    release(hashed)
    # The document holds its text, which would be shuffled twice as a column of its own.
    joined = rows.drop("text").join(removed, "place", "left").withColumn("text", F.col("document")[text_col])
    total = F.coalesce(F.regexp_count("text", F.lit(r"[^\n]+")), F.lit(0))
    return joined.select("document", F.struct(
        without_lines(F.col("text"), F.col("removed")).alias("text"), total.cast("long").alias("total"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("removed")).alias("lines"))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the whole ``documents`` table with the text that line deduplication leaves."""
    cleaned = remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("document.doc_id", F.col("lines.total").alias("n_lines"), F.col("lines.removed").alias("n_removed"), "lines.text")
