"""Hard negatives for contrastive training, by exact search in curve-ordered blocks.

Vectors are sorted by label and by their place on a Hilbert curve, and packed
in blocks that know the least and greatest value of every dimension.  Interval
arithmetic on these bounds tells which scores a block can give, so an anchor
only reads the blocks that can hold an answer.  A sample of the vectors, searched
first, gives each search a score that its answers must reach.

Anchors are searched in batches of bounded size, each against all blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import stored

BLOCK_ROWS = 1024
#: Files of blocks at most; the driver keeps a number for each that a batch reads.
MOST_PARTS = 1024
#: Bytes of anchors in a batch.
BATCH_BYTES = 16 << 20
#: Scores looked at together in a task.
_SCORES = 1 << 22
#: Dimensions of the curve, and steps along each as a power of two.
_CURVE_DIMENSIONS, _CURVE_BITS = 8, 6
_SAMPLE = 4096
_LEAST = np.iinfo(np.int64).min
_GREATEST = np.iinfo(np.int64).max

_BLOCK_SCHEMA = "part int, first_label long, last_label long, lows binary, highs binary, ids binary, labels binary, vectors binary"


def fixed_point(vector: Column, scale: int) -> Column:
    """Vectors as packed whole numbers floor(scale * x); null if one is null, or has a component that is null or not finite."""

    @F.arrow_udf("binary")
    def packed(rows: pa.Array) -> pa.Array:
        values = np.floor(rows.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False) * scale)
        ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        out = []
        for valid, a, b in zip(rows.is_valid().to_pylist(), np.append(0, ends[:-1]), ends, strict=True):
            own = values[a:b]
            if not valid or not np.isfinite(own).all():
                out.append(None)
            elif (np.abs(own) > 1 << 20).any():
                raise ValueError("a component is too large for exact scores; use a smaller scale")
            else:
                out.append(own.astype("<i4").tobytes())
        return pa.array(out, pa.binary())

    return packed(vector)


def _greatest(vector: Column) -> Column:
    """The greatest absolute component of each packed vector."""

    @F.arrow_udf("long")
    def greatest(rows: pa.Array) -> pa.Array:
        return pa.array([int(np.abs(np.frombuffer(x.as_buffer(), dtype="<i4")).max(initial=0)) for x in rows], pa.int64())

    return greatest(vector)


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with whole coordinates below 2**bits, one row each."""
    axes = points.T.astype(np.int64)
    first, last = axes[0], axes[-1]
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        for axis in axes:
            high = (axis & q) != 0
            swap = np.where(high, 0, (first ^ axis) & (q - 1))
            first ^= np.where(high, q - 1, swap)
            axis ^= swap
    for k in range(1, len(axes)):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(last)
    for q in (1 << k for k in range(bits - 1, 0, -1)):
        turn ^= np.where((last & q) != 0, q - 1, 0)
    axes ^= turn
    out = np.zeros_like(last)
    for k in range(bits - 1, -1, -1):
        for axis in axes:
            out = out << 1 | axis >> k & 1
    return out


def _matrix(rows: pa.Array, size: int) -> np.ndarray:
    """Packed vectors as rows of ``size`` numbers; shorter ones end in zeros."""
    if not len(rows):
        return np.zeros((0, size), dtype=np.int32)
    return np.stack([np.frombuffer(x.as_py().ljust(4 * size, b"\0"), dtype="<i4") for x in rows])


def _curve(vector: Column, sample: np.ndarray) -> Column:
    """Each vector's place on a curve through the dimensions in which the sample varies most."""
    chosen = np.argsort(-sample.std(axis=0), kind="stable")[:_CURVE_DIMENSIONS]
    low, high = sample[:, chosen].min(axis=0), sample[:, chosen].max(axis=0)
    size = sample.shape[1]

    @F.arrow_udf("long")
    def place(rows: pa.Array) -> pa.Array:
        steps = (_matrix(rows, size)[:, chosen] - low) * ((1 << _CURVE_BITS) - 1) // np.maximum(high - low, 1)
        return pa.array(hilbert_index(np.clip(steps, 0, (1 << _CURVE_BITS) - 1), _CURVE_BITS))

    return place(vector)


def _in_blocks(rows: DataFrame, size: int, parts: int, sample: np.ndarray) -> DataFrame:
    """Rows (id, label, v) in curve order, packed in blocks with the bounds of every dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting = TaskContext.get().partitionId(), []
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
            count = sum(len(x) for x in waiting)
            while count >= BLOCK_ROWS or batch is None and count:
                table = pa.Table.from_batches(waiting).combine_chunks()
                waiting = table.slice(BLOCK_ROWS).to_batches()
                count = len(table) - min(BLOCK_ROWS, len(table))
                yield block(part, table.slice(0, BLOCK_ROWS))

    def block(part: int, table: pa.Table) -> pa.RecordBatch:
        ids, labels = (table.column(k).to_numpy().astype("<i8") for k in ("id", "label"))
        order = np.argsort(ids, kind="stable")
        vectors = _matrix(table.column("v").combine_chunks(), size)[order].astype("<i4")
        return pa.RecordBatch.from_pydict({
            "part": pa.array([part], pa.int32()), "first_label": [labels.min()], "last_label": [labels.max()],
            "lows": [vectors.min(axis=0).tobytes()], "highs": [vectors.max(axis=0).tobytes()],
            "ids": [ids[order].tobytes()], "labels": [labels[order].tobytes()], "vectors": [vectors.tobytes()]})

    placed = rows.withColumn("curve", _curve(F.col("v"), sample))
    placed = placed.repartitionByRange(parts, "label", "curve", "id").sortWithinPartitions("label", "curve", "id")
    return stored(placed.select("id", "label", "v").mapInArrow(pack, _BLOCK_SCHEMA))


@dataclass(frozen=True)
class _Searches:
    """Searches for the ``k`` best rows whose score lies in a window, each on behalf of an anchor.

    Better is a higher score, then a smaller id.  Answers are at least as good as (floor, floor_id).
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    floor: np.ndarray
    floor_id: np.ndarray
    k: int
    same_label: bool

    def reads(self, first_label: int, last_label: int, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """Which searches can have an answer in a block with these bounds."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        greatest, least = up @ highs + down @ lows, up @ lows + down @ highs
        if self.same_label:
            fits = (self.labels >= first_label) & (self.labels <= last_label)
        else:
            fits = (self.labels != first_label) | (self.labels != last_label)
        return fits[self.anchor] & (greatest[self.anchor] >= np.maximum(self.low, self.floor)) & (least[self.anchor] <= self.high)

    def best(self, chosen: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For the chosen searches: (search, row, score) of at most ``k`` answers each among rows sorted by id."""
        found = []
        for at in range(0, len(chosen), max(1, _SCORES // len(ids))):
            own = chosen[at:at + max(1, _SCORES // len(ids))]
            anchors, which = np.unique(self.anchor[own], return_inverse=True)
            scores = (self.vectors[anchors] @ vectors.T).astype(np.int64)
            fits = (self.labels[anchors][:, None] == labels) == self.same_label
            scores = np.where(fits & (self.ids[anchors][:, None] != ids), scores, _LEAST)[which]
            floor = self.floor[own, None]
            fits = (scores > _LEAST) & (scores >= self.low[own, None]) & (scores <= self.high[own, None])
            fits &= (scores > floor) | (scores == floor) & (ids <= self.floor_id[own, None])
            ranked = np.where(fits, scores * len(ids) - np.arange(len(ids)), _LEAST)
            top = np.argpartition(ranked, -min(self.k, len(ids)), axis=1)[:, -min(self.k, len(ids)):]
            search, place = np.nonzero(np.take_along_axis(ranked, top, axis=1) > _LEAST)
            rows = top[search, place]
            found.append((own[search], rows, scores[search, rows]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _answers(blocks: DataFrame, searches: _Searches) -> DataFrame:
    """The answers (search, rank, id, score) that all blocks together give."""
    shared = blocks.sparkSession.sparkContext.broadcast(searches)
    number = searches.vectors.dtype

    def numbers(column: pa.Array, k: int) -> np.ndarray:
        return np.frombuffer(column[k].as_buffer(), dtype="<i4").astype(number)

    def reads(batch: pa.RecordBatch, k: int) -> np.ndarray:
        bounds = (numbers(batch.column(name), k) for name in ("lows", "highs"))
        return shared.value.reads(batch.column("first_label")[k].as_py(), batch.column("last_label")[k].as_py(), *bounds)

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [k for k in range(len(batch)) if reads(batch, k).any()]
            yield pa.RecordBatch.from_pydict({"part": batch.column("part").take(pa.array(keep, pa.int64()))})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                chosen = np.flatnonzero(reads(batch, k))
                if len(chosen):
                    ids, labels = (np.frombuffer(batch.column(name)[k].as_buffer(), dtype="<i8") for name in ("ids", "labels"))
                    search, rows, scores = shared.value.best(chosen, ids, labels, numbers(batch.column("vectors"), k).reshape(len(ids), -1))
                    yield pa.RecordBatch.from_pydict({"search": search, "id": ids[rows], "score": scores})

    # Without a condition on files that no search needs, their vectors would be read for nothing.
    zones = blocks.select("part", "first_label", "last_label", "lows", "highs")
    parts = [r.part for r in zones.mapInArrow(wanted, "part int").distinct().collect()]
    found = blocks.where(F.col("part").isin(parts)).mapInArrow(score, "search long, id long, score long")
    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= searches.k)


def _with_floor(sample: DataFrame, searches: _Searches) -> _Searches:
    """The searches with the last of their ``k`` answers in the sample, where it has so many."""
    last = _answers(sample, searches).where(F.col("rank") == searches.k).select("search", "score", "id").toArrow()
    floor, floor_id = searches.floor.copy(), searches.floor_id.copy()
    at = last.column("search").to_numpy()
    floor[at], floor_id[at] = last.column("score").to_numpy(), last.column("id").to_numpy()
    return replace(searches, floor=floor, floor_id=floor_id)


def mine_hard_negatives(vectors: DataFrame, asks: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                        positives: int = 5, negatives: int = 10, percents: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The best negatives of every pair of an anchor and one of its positives.

    A score is the inner product of two vectors in fixed point, floor(scale * x).
    Anchors are the rows for which ``asks`` is true.  An anchor's positives are
    the ``positives`` other rows of its label with the highest scores; a pair's
    negatives are the ``negatives`` rows of other labels with the highest scores
    from percents[0] to percents[1] percent of the positive's score.  Of equal
    scores the smaller id goes first.

    Ids and labels are whole numbers.  Rows with a null id or label, a null
    vector, or a component that is null or not finite take no part.  Of rows
    that share an id the least, by label and vector, counts.  Vectors of different lengths are
    compared as if the shorter one ended in zeros.  Returns anchor_id,
    positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.coalesce(asks, F.lit(False)).alias("asks"), fixed_point(F.col(vector_col), scale).alias("v"))
    rows = rows.where("id is not null and label is not null and v is not null")
    rows = stored(rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("id", "row.*"))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    measured = rows.select("asks", F.length("v").alias("size"), _greatest(F.col("v")).alias("x"))
    count, asking, size, greatest = measured.agg(F.count("*"), F.count_if("asks"), F.max("size"), F.max("x")).first()
    if not asking or not size:
        return vectors.sparkSession.createDataFrame([], schema)
    size //= 4
    some = _matrix(rows.select("v").orderBy(F.xxhash64("id")).limit(_SAMPLE).toArrow().column("v").combine_chunks(), size)
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    parts = min(MOST_PARTS, max(2 * cores, count // (64 * BLOCK_ROWS)))
    blocks = _in_blocks(rows, size, parts, some)
    # So many rows that both the answers in the sample and those beyond its floor are few.
    share = max(1, round(math.sqrt(count / BLOCK_ROWS)))
    sample = _in_blocks(rows.where(F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(share)) == 0), size, min(parts, 2 * cores), some)
    # Single precision where it holds every score exactly.
    number = np.float32 if greatest**2 * size < 1 << 24 else np.float64

    batches = math.ceil(asking * (4 * size + 64 * positives) / BATCH_BYTES)
    out = None
    for batch in range(batches):
        anchors = rows.where(F.col("asks") & (F.pmod(F.xxhash64("id", F.lit("batch")), F.lit(batches)) == batch)).toArrow()
        if len(anchors):
            found = _mine(blocks, sample, anchors, size, number, positives, negatives, percents)
            out = found if out is None else out.union(found)
    return out


def _mine(blocks: DataFrame, sample: DataFrame, anchors: pa.Table, size: int, number: type, positives: int, negatives: int, percents: tuple[int, int]) -> DataFrame:
    """``mine_hard_negatives`` for one batch of anchors."""
    ids, labels = (anchors.column(k).to_numpy() for k in ("id", "label"))
    n = len(anchors)
    searches = _Searches(ids, labels, _matrix(anchors.column("v").combine_chunks(), size).astype(number), np.arange(n), np.full(n, _LEAST), np.full(n, _GREATEST),
                         np.full(n, _LEAST), np.full(n, _GREATEST), positives, True)
    found = _answers(blocks, _with_floor(sample, searches)).select("search", "id", "score").toArrow()
    anchor, positive, score = (found.column(k).to_numpy() for k in ("search", "id", "score"))
    low, high = -(-percents[0] * score // 100), percents[1] * score // 100
    some = low <= high
    anchor, positive, score, low, high = (x[some] for x in (anchor, positive, score, low, high))
    n = len(anchor)
    searches = replace(searches, anchor=anchor, low=low, high=high, floor=np.full(n, _LEAST), floor_id=np.full(n, _GREATEST), k=negatives, same_label=False)
    pairs = blocks.sparkSession.createDataFrame(pa.table({"search": np.arange(n), "anchor_id": ids[anchor], "positive_id": positive, "positive_score": score}))
    found = _answers(blocks, _with_floor(sample, searches))
    # As many pairs as a batch has anchors and positives.
    return stored(found.join(F.broadcast(pairs), "search").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
