"""Runs of words that repeat an earlier text exactly, wherever lines break.

Of every ``SPREAD`` neighbouring windows of ``WINDOW`` words, the one with the
least hash is an anchor.  The choice depends on these words alone, so two texts
that share a run of WINDOW + SPREAD - 1 words share an anchor in it.  The words
around a shared anchor tell how far the run goes on past it.

In scripts without spaces every character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored
from tradelens.llm.tokens import LOWER, NOT_BLANK, span_hashes, text_slices, window_hashes, word_spans

WINDOW = 30
SPREAD = 21
#: Words on either side of an anchor that are compared, by two bytes of hash each.
_AROUND = SPREAD - 1


def unit_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``word_spans``, with each character of a script without spaces as a word.

    These are Thai, Lao, Tibetan, Burmese, Khmer, kana and Chinese characters,
    told by their first two bytes.
    """
    after = np.append(data[1:], np.uint8(0))
    alone = (data >= 0xE3) & (data <= 0xE9) | (data == 0xE0) & (after >= 0xB8) | (data == 0xF0) & (after >= 0xA0)
    alone |= (data == 0xE1) & ((after <= 0x82) | (after == 0x9E) | (after == 0x9F))
    first = np.flatnonzero(alone)
    cuts = np.concatenate([bounds, first, first + 3 + (data[first] == 0xF0)])
    starts, ends, _ = word_spans(data, cuts, NOT_BLANK[data])
    return starts, ends, np.searchsorted(starts, bounds)


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's words."""
    for _, _, data, bounds in text_slices(texts):
        starts, ends, words = unit_spans(data, bounds)
        hashes = span_hashes(LOWER[data], starts, ends)
        yield from (hashes[a:b] for a, b in zip(words[:-1], words[1:], strict=True))


def _anchors(text: Column) -> Column:
    """Hash and first word of each text's anchors."""

    @F.arrow_udf("array<struct<anchor long, at int>>")
    def find(texts: pa.Array) -> pa.Array:
        values, places = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
        for hashes in _word_hashes(texts):
            windows = window_hashes(hashes, WINDOW)
            at = places[0]
            if len(windows):
                views = np.lib.stride_tricks.sliding_window_view(windows, min(SPREAD, len(windows)))
                at = np.unique(views.argmin(axis=1) + np.arange(len(views)))
            values.append(windows[at])
            places.append(at)
        found = pa.StructArray.from_arrays([pa.array(np.concatenate(values).view(np.int64)), pa.array(np.concatenate(places).astype(np.int32))], names=["anchor", "at"])
        return pa.ListArray.from_arrays(np.cumsum([len(x) for x in places]).astype(np.int32), found)

    return find(text)


def _surroundings(text: Column, places: Column) -> Column:
    """The words around the anchors at the given places, those before them backwards."""

    @F.arrow_udf("array<struct<at int, around binary>>")
    def find(texts: pa.Array, places: pa.Array) -> pa.Array:
        steps = np.concatenate([np.arange(_AROUND)[::-1], np.arange(_AROUND) + _AROUND + WINDOW])
        rows = []
        for hashes, at in zip(_word_hashes(texts), places.to_pylist(), strict=True):
            padded = np.pad(hashes.astype(np.uint16), _AROUND)
            rows.append([{"at": k, "around": padded[k + steps].tobytes()} for k in at])
        return pa.array(rows, pa.list_(pa.struct([("at", pa.int32()), ("around", pa.binary())])))

    return find(text, places)


def _reach(one: Column, other: Column) -> Column:
    """How many words the run goes on before and after an anchor."""

    @F.arrow_udf("before int, after int")
    def reach(one: pa.Array, other: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(-1, 2, _AROUND) for x in (one, other))
        same = np.cumprod(a == b, axis=2).sum(axis=2).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(same[:, 0]), pa.array(same[:, 1])], names=["before", "after"])

    return reach(one, other)


def repeated_runs(texts: DataFrame) -> DataFrame:
    """The runs of each text (id, text) that an earlier one has: id, print, runs (first word, end) and sources.

    "Earlier" is by id, then by place.  ``print`` is the text's xxhash64, which
    tells apart texts that share an id.
    """
    texts = texts.withColumn("print", F.xxhash64("text"))
    found = texts.select("id", "print", F.explode(_anchors(F.col("text"))).alias("a"))
    found = stored(found.select("a.anchor", F.struct("id", "print", "a.at").alias("place")))
    first = found.groupBy("anchor").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    pairs = stored(found.join(first.drop("last"), "anchor").where("place <> first").select("place", "first"))

    places = pairs.select("place.*").union(pairs.select("first.*")).groupBy("id", "print").agg(F.collect_set("at").alias("places"))
    around = texts.join(places, ["id", "print"]).dropDuplicates(["id", "print"])
    around = around.select("id", "print", F.explode(_surroundings(F.col("text"), F.col("places"))).alias("a"))
    release(found)
    around = stored(around.select(F.struct("id", "print", "a.at").alias("place"), "a.around"))
    met = pairs.join(around, "place").join(around.select(F.col("place").alias("first"), F.col("around").alias("there")), "first")
    own = F.expr("place.id = first.id and place.print = first.print")
    # A run that repeats within its own text must not reach into its first occurrence.
    room = F.when(own, F.col("place.at") - F.col("first.at") - WINDOW).otherwise(_AROUND)
    met = met.where(room >= 0).withColumn("reach", _reach(F.col("around"), F.col("there")))
    run = F.struct((F.col("place.at") - F.least("reach.before", room)).alias("start"),
                   (F.col("place.at") + WINDOW + F.col("reach.after")).alias("end"))
    runs = stored(met.groupBy("place.id", "place.print").agg(F.collect_set(run).alias("runs"), F.collect_set("first.id").alias("sources")))
    release(pairs, around)
    return runs


def cut_runs(text: str | None, runs: list[dict] | None) -> tuple[str | None, int]:
    """The text without its runs, and how many words they have."""
    if text is None or runs is None:
        return text, 0
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    starts, ends, _ = unit_spans(data, np.array([0, len(data)]))
    edges = np.zeros(len(starts) + 1, dtype=np.int64)
    for run in runs:
        edges[max(run["start"], 0)] += 1
        edges[min(run["end"], len(starts))] -= 1
    hit = np.cumsum(edges[:-1]) > 0
    kept, at = [], 0
    for a, b in np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]))).reshape(-1, 2):
        kept.append(data[at:starts[a]].tobytes())
        at = ends[b - 1]
    return b"".join([*kept, data[at:].tobytes()]).decode(), int(hit.sum())
