"""Near-duplicate documents by SetSketch registers.

A document's set holds its distinct word shingles.  Each register keeps the
truncated logarithm of the smallest of one exponential variate per element, so
registers of two sets merge by maximum, and agree more often the more the sets
overlap.  Bands of registers bring candidates together; the joint likelihood
of two documents' registers drops the unlikely ones; the rest is confirmed on
the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.banding import full_sets, shared_bands, similar_groups
from tradelens.llm.storage import release, stored
from tradelens.llm.tokens import distinct_shingles, mix

#: At a similarity of 0.8, 48 bands of 7 registers miss one pair in 80,000.
BANDS, ROWS = 48, 7
REGISTERS = BANDS * ROWS
#: Base of the logarithm and rate of the exponential variates.
BASE, RATE = 1.01, 20.0
#: Registers that the likelihood looks at, and how far below the wanted
#: similarity (in standard errors) a pair must be to be dropped unconfirmed.
JUDGED, MARGIN = 128, 4.5

_STEP = np.uint64(0x9E3779B97F4A7C15)
_DRAWS = 1 << 18


def sketch(elements: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SetSketch registers of many sets; set i has elements[bounds[i]:bounds[i + 1]].

    An element's variates come as one Poisson process over all registers, in
    rising order, so it can stop as soon as it is past its set's largest
    register: that is a few draws per element instead of one per register.
    An empty set has zeros.
    """
    sets = len(bounds) - 1
    least = np.full((sets, REGISTERS), np.inf)
    flat = least.reshape(-1)
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    state, at = elements.copy(), np.zeros(len(elements))
    while len(state):
        draws = int(np.clip(_DRAWS // len(state), 1, REGISTERS))
        bits = mix(state[:, None] + _STEP * np.arange(1, draws + 1, dtype=np.uint64))
        gaps = -np.log(((bits >> np.uint64(16)).astype(np.float64) + 0.5) / 2.0**48) / REGISTERS
        points = at[:, None] + np.cumsum(gaps, axis=1)
        register = ((bits & np.uint64(0xFFFF)) * np.uint64(REGISTERS)) >> np.uint64(16)
        np.minimum.at(flat, (owner[:, None] * REGISTERS + register.astype(np.int64)).reshape(-1), points.reshape(-1))
        going = points[:, -1] < least.max(axis=1)[owner]
        state, at, owner = state[going] + _STEP * np.full(1, draws, dtype=np.uint64), points[going, -1], owner[going]
    filled = np.isfinite(least)
    values = 1 - np.log(np.where(filled, least, 1.0) / RATE) / np.log(BASE)
    return np.where(filled, np.clip(values, 0, 65535), 0).astype(np.uint16)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sets of known sizes.

    The likelihood counts the registers in which one set is above, below and
    equal to the other.  Its logarithm is concave, so bisection finds the peak.
    """
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    u = n_left / (n_left + n_right)
    v = 1 - u
    ratio = (BASE - 1) / BASE

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * ratio) / np.log(BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        floor = 1e-12
        return (above * np.log(np.maximum(more, floor)) + below * np.log(np.maximum(less, floor))
                + equal * np.log(np.maximum(1 - more - less, floor)))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(24):
        a, b = low + (high - low) / 3, high - (high - low) / 3
        rising = likelihood(a) < likelihood(b)
        low, high = np.where(rising, a, low), np.where(rising, high, b)
    return (low + high) / 2


def _binary(rows: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def set_sketches(text: Column, shingle_words: int) -> Column:
    """Size, two fingerprints and the registers of each text's shingle set."""

    @F.arrow_udf("n int, high long, low long, registers binary")
    def sketches(texts: pa.Array) -> pa.Array:
        parts = []
        for elements, bounds in distinct_shingles(texts, shingle_words):
            n = np.diff(bounds)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(elements + np.uint64(k)), dtype=np.uint64)]) for k in (1, 2)]
            prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
            registers = sketch(elements, bounds)
            ends = np.arange(1, len(n) + 1) * registers.shape[1] * 2
            parts.append(pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int32)), *map(pa.array, prints), _binary(registers, ends)],
                names=["n", "high", "low", "registers"]))
        return pa.concat_arrays(parts)

    return sketches(text)


def _band_keys(registers: Column) -> Column:
    """One hash per band of registers; bands never share a hash."""

    @F.arrow_udf("array<long>")
    def keys(rows: pa.Array) -> pa.Array:
        values = np.frombuffer(b"".join(rows.to_pylist()), dtype=np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
        out = np.full(values.shape[:2], np.arange(BANDS, dtype=np.uint64))
        for k in range(ROWS):
            out = mix(out * _STEP + values[:, :, k] + np.uint64(1))
        ends = np.arange(len(values) + 1, dtype=np.int32) * BANDS
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.reshape(-1).view(np.int64)))

    return keys(registers)


def _likely(left: Column, right: Column, n_left: Column, n_right: Column, percent: int) -> Column:
    """Whether two sets' registers leave room for the wanted similarity."""
    wanted = percent / 100
    cutoff = wanted - MARGIN * float(np.sqrt(wanted * (1 - wanted) / JUDGED))

    @F.arrow_udf("boolean")
    def likely(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        rows = [np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint16).reshape(-1, JUDGED) for x in (a, b)]
        return pa.array(estimate_similarity(*rows, n_a.to_numpy().astype(float), n_b.to_numpy().astype(float)) >= cutoff)

    return likely(left, right, n_left, n_right)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents are linked when 100 * intersection >= percent * union of
    their sets of distinct ``shingle_words``-word shingles (words are split at
    ASCII white space, A-Z lower-cased; a shorter text is one shingle).
    Returns one row per input row: the id, n_shingles, component_id (the
    smallest id reachable over links) and kept (id = component_id).

    Null, empty and blank texts have no shingles and no links.  Rows that share
    an id count as one document.  A null id names no document: such a row gets
    its group's component_id, and is kept if no other row of the group is named.
    Other columns are never read, whatever their names.

    Equal sets are first reduced to one representative, so exact copies cost
    nothing later.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketched = stored(docs.select("id", set_sketches(F.col("text"), shingle_words).alias("s")).select("id", "s.*"))
    sets = sketched.where("n > 0").groupBy("high", "low").agg(F.min("id").alias("rep"))
    # A document can stand for one set only; rows that share an id are linked through it.
    reps = sketched.where("n > 0").join(sets.where("rep is not null"), ["high", "low"]).where("id = rep").dropDuplicates(["id"])
    reps = stored(reps.select("id", "n", "registers"))
    banded = reps.select("id", F.explode(_band_keys(F.col("registers"))).alias("band"))
    members = shared_bands(banded)

    texts = docs.join(members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    full = stored(texts.select("id", full_sets(F.col("text"), shingle_words).alias("set")))
    judged = reps.select("id", "n", F.substring("registers", 1, 2 * JUDGED).alias("registers"))

    def likely(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(judged.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"r_{side}")), side)
        pairs = pairs.where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        return pairs.where(_likely(F.col("r_a"), F.col("r_b"), F.col("n_a"), F.col("n_b"), percent)).select("a", "b")

    groups = similar_groups(members, full, percent, likely)
    release(reps, members, full)
    named = sketched.select("id", "n", "high", "low").join(sets, ["high", "low"], "left")
    named = named.join(groups.withColumnRenamed("node", "rep"), "rep", "left")
    component = F.when(F.col("n") > 0, F.coalesce("component", "rep")).otherwise(F.col("id"))
    return named.select(F.col("id").alias(id_col), F.col("n").cast("long").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table, on 4-word shingles at 80 percent."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4, percent=80)
