"""Repeated passages across documents, by MinHash bands of paragraphs.

A paragraph is a line with enough words.  Paragraphs whose word shingles share
a band of minima are compared exactly; similar ones form groups, and of each
group only the first occurrence stays.  Passages on short lines, within longer
lines or without spaces are then found as exact runs of words in what is left.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.banding import full_sets, shared_bands, similar_groups
from tradelens.llm.line_dedup import IN_LINE, cut_lines, without_lines
from tradelens.llm.run_dedup import cut_runs, repeated_runs
from tradelens.llm.storage import release, stored
from tradelens.llm.tokens import NOT_BLANK, mix, shingle_hashes, text_slices, word_hashes, word_spans

MIN_WORDS = 20


def tuned_bands(similarity: float, recall: float = 0.9999, loose: float = 0.4) -> tuple[int, int]:
    """Numbers of bands and of rows per band.

    The fewest rows for which enough bands to find a pair of the wanted
    similarity with probability ``recall`` join a pair of half that similarity
    with a probability of at most ``loose``.
    """
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= loose:
            return bands, rows
    raise ValueError("no number of rows is selective enough")


def _paragraphs(text: Column, min_words: int, shingle_words: int, bands: int, rows: int) -> Column:
    """Place, fingerprint and band keys of each text's paragraphs."""
    factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)

    @F.arrow_udf("array<struct<line int, print long, bands array<long>>>")
    def find(texts: pa.Array) -> pa.Array:
        parts = []
        for _, _, data, bounds in text_slices(texts):
            starts, ends, lines = word_spans(data, bounds, IN_LINE[data])
            cuts = np.append(starts, len(data))
            hashes, words = word_hashes(data, cuts, NOT_BLANK)
            chosen = np.flatnonzero(np.diff(words) >= min_words)
            shingles, at = shingle_hashes(hashes, words, shingle_words)
            counts = np.diff(at)[chosen]
            first = np.cumsum(counts) - counts
            own = shingles[np.arange(counts.sum()) + np.repeat(at[chosen] - first, counts)]
            keys = np.full((len(chosen), bands), np.arange(bands, dtype=np.uint64))
            prints = np.zeros(len(chosen), dtype=np.uint64)
            if len(chosen):
                prints = np.add.reduceat(mix(own + np.uint64(1)), first)
                for k, factor in enumerate(factors):
                    keys[:, k // rows] = mix(keys[:, k // rows] + np.minimum.reduceat(own * factor, first))
            owner = np.repeat(np.arange(len(bounds) - 1), np.diff(lines))[chosen]
            offsets = np.searchsorted(owner, np.arange(len(bounds)))
            places = (chosen - lines[owner]).astype(np.int32)
            banded = pa.ListArray.from_arrays(np.arange(len(chosen) + 1, dtype=np.int32) * bands, pa.array(keys.reshape(-1).view(np.int64)))
            found = pa.StructArray.from_arrays([pa.array(places), pa.array(prints.view(np.int64)), banded], names=["line", "print", "bands"])
            parts.append(pa.ListArray.from_arrays(offsets.astype(np.int32), found))
        return pa.concat_arrays(parts)

    return find(text)


def _without_passages(text: Column, removed: Column, runs: Column) -> Column:
    """The text without its removed lines and then without its runs, and how many words the runs have."""

    @F.arrow_udf("text string, words long")
    def cut(texts: pa.Array, removed: pa.Array, runs: pa.Array) -> pa.Array:
        left = [cut_runs(cut_lines(x.as_py(), y.as_py()), z.as_py()) for x, y, z in zip(texts, removed, runs, strict=True)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in left], pa.string()), pa.array([n for _, n in left], pa.int64())], names=["text", "words"])

    return cut.asNondeterministic()(text, removed, runs)


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Delete paragraphs that repeat an earlier one, exactly or nearly, and then all long runs of words that do so exactly.

    "Earlier" is by id, then by place.  Returns two columns: ``document``, a
    struct with all columns of the input row whatever their names, and
    ``passages``, a struct of text (what is left), total (paragraphs with at
    least ``min_words`` words), removed (places of the deleted lines among
    those that aren't empty), sources (the ids that the deleted ones repeat) and
    run_words (words deleted in runs, other than whole paragraphs).
    Texts without repeats come back as they are; null stays null.  Rows without an
    id are left alone.  Rows that share an id are told apart by a hash of their
    text, which also says which of them is earlier.

    Equal paragraphs are reduced to one before any comparison.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.struct("*").alias("document"), F.col(text_col).alias("text"))
    bands, band_rows = tuned_bands(percent / 100)
    rows = rows.withColumn("key", F.when(F.col("id").isNotNull() & F.col("text").isNotNull(), F.struct("id", F.xxhash64("text").alias("print"))))
    texts = rows.where("key is not null").select(F.col("key").alias("doc"), "text")
    found = texts.select("doc", F.explode(_paragraphs(F.col("text"), min_words, shingle_words, bands, band_rows)).alias("p"))
    found = stored(found.select("doc", "p.*"))

    distinct = found.select(F.col("print").alias("id"), "bands").dropDuplicates(["id"])
    members = shared_bands(distinct.select("id", F.explode("bands").alias("band")))

    # The text of one occurrence of each paragraph that met another one.
    met = found.select("doc", "line", F.col("print").alias("id")).join(members.select("id").distinct(), "id", "left_semi")
    places = met.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("at"))
    places = places.groupBy("at.doc").agg(F.collect_list(F.struct("at.line", "id")).alias("places"))
    lines = texts.join(places, "doc").select(F.filter(F.split("text", "\n"), lambda x: x != "").alias("lines"), "places")
    wanted = lines.select("lines", F.explode("places").alias("p")).select("p.id", F.get("lines", "p.line").alias("paragraph"))
    wanted = stored(wanted.dropDuplicates(["id"]).select("id", full_sets(F.col("paragraph"), shingle_words).alias("set")))

    groups = similar_groups(members, wanted, percent)
    places = found.select("doc", "line", "print").join(groups.withColumnRenamed("node", "print"), "print", "left")
    places = places.select("doc", "line", F.coalesce("component", "print").alias("component"))
    first = places.groupBy("component").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = places.join(first, "component").where("struct(doc, line) <> first")
    removed = gone.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("removed"), F.array_sort(F.collect_set("first.doc.id")).alias("sources"))
    totals = found.groupBy("doc").agg(F.count_distinct("line").alias("total"))
    marks = stored(totals.join(removed, "doc", "left"))
    release(found, members, wanted)

    # Runs are found in the texts without these lines.  Lines and runs then meet the documents in one join, so these move once.
    lines_gone = texts.join(marks.hint("merge"), "doc", "left").select("doc", without_lines(F.col("text"), F.col("removed")).alias("text"))
    lines_gone = stored(lines_gone.withColumn("print", F.xxhash64("text")))
    runs = repeated_runs(lines_gone.select("doc.id", "text")).withColumnRenamed("sources", "run_sources")
    runs = lines_gone.select("doc", "doc.id", "print").join(runs, ["id", "print"]).dropDuplicates(["doc"]).drop("id", "print")
    gone = stored(marks.join(runs, "doc", "full"))
    release(marks, lines_gone)
    joined = rows.drop("text").join(gone.hint("merge"), F.col("key") == F.col("doc"), "left")
    joined = joined.withColumn("left", _without_passages(F.col("document")[text_col], F.col("removed"), F.col("runs")))
    no_ids = F.array().cast(f"array<{docs.schema[id_col].dataType.simpleString()}>")
    return joined.select("document", F.struct(
        F.col("left.text").alias("text"), F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed"),
        F.array_sort(F.array_union(F.coalesce("sources", no_ids), F.coalesce("run_sources", no_ids))).alias("sources"),
        F.col("left.words").alias("run_words")).alias("passages"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the whole ``documents`` table with the text that passage deduplication leaves."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select(
        "document.doc_id", F.col("passages.total").alias("n_passages"), F.size("passages.removed").cast("long").alias("n_removed"),
        F.col("passages.removed").alias("removed_lines"), F.col("passages.sources").alias("repeats_doc_ids"),
        F.col("passages.run_words").alias("n_run_words"), "passages.text")
