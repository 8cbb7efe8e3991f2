"""Groups of similar items from locality-sensitive bands, without comparing all pairs."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.storage import stored
from tradelens.llm.tokens import distinct_shingles

#: Leading bytes kept of each shingle's hash in full sets.
HASH_BYTES = 5
#: Bytes of full sets on either side of a block of comparisons.
BLOCK_BYTES = 8 << 20


def shared_bands(banded: DataFrame) -> DataFrame:
    """Rows (band, id) of bands that hold several ids, each with the band's first id."""
    met = banded.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return stored(banded.join(met.select("band", "first"), "band"))


def full_sets(text: Column, shingle_words: int) -> Column:
    """Each text's distinct shingles as sorted hashes, ``HASH_BYTES`` of each."""

    @F.arrow_udf("binary")
    def full(texts: pa.Array) -> pa.Array:
        out = []
        for elements, bounds in distinct_shingles(texts, shingle_words):
            leading = elements.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            out += [leading[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        return pa.array(out, pa.binary())

    return full(text)


def _hashes(full_set: pa.Scalar) -> np.ndarray:
    rows = np.frombuffer(full_set.as_buffer(), dtype=np.uint8).reshape(-1, HASH_BYTES)
    whole = np.zeros((len(rows), 8), dtype=np.uint8)
    whole[:, -HASH_BYTES:] = rows
    return whole.reshape(-1).view(">u8").astype(np.uint64)


def similar_sets(left: Column, right: Column, percent: int) -> Column:
    """Whether two full sets have a Jaccard similarity of at least ``percent``, in whole numbers."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b, strict=True):
            both = np.sort(np.concatenate([_hashes(x), _hashes(y)]))
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return similar(left, right)


def similar_groups(members: DataFrame, sets: DataFrame, percent: int, likely: Callable[[DataFrame], DataFrame] = lambda x: x) -> DataFrame:
    """Connected groups (node, component) of the ids that meet in some band and have similar sets.

    ``members`` comes from ``shared_bands`` and ``sets`` has the full set of
    each of its ids (id, set).  Every member is compared with its band's first
    id, unless ``likely`` drops the pair (a, b).  Members that this leaves
    outside the band's largest group are then compared with that whole group.
    So a large group of near copies doesn't form all its pairs, and no link
    between two groups is lost.
    """
    pairs = likely(members.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct())
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("set").alias(f"set_{side}")), side)
    links = stored(pairs.where(similar_sets(F.col("set_a"), F.col("set_b"), percent)).select("a", "b"))
    return connected_components(links.union(stored(_remaining_links(members, connected_components(links), sets, percent))))


def _remaining_links(members: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the groups that meet in some band.

    The outsiders of all bands with the same largest group are compared with
    that group and with each other, in blocks of bounded size.
    """
    placed = members.join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("band", "component").count()
    split = sizes.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                      F.count("*").alias("groups"), F.sum("count").alias("members"))
    # The two members of a smaller band have been compared already.
    split = split.where("groups > 1 and members > 2").select("band", "main")
    outside = stored(placed.join(split, "band").where("component <> main").select("main", "id", "component").distinct())
    mains = outside.select("main").distinct()
    inside = groups.join(mains, F.col("component") == F.col("main")).select("main", F.col("node").alias("id"), F.col("main").alias("component"))
    inside = inside.union(mains.select("main", F.col("main").alias("id"), F.col("main").alias("component"))).distinct()

    def cut(rows: DataFrame, own: str) -> tuple[DataFrame, DataFrame]:
        rows = rows.join(sets, "id")
        parts = rows.groupBy("main").agg(F.ceil(F.sum(F.length("set")) / BLOCK_BYTES).cast("int").alias(f"{own}_parts"))
        return rows.join(parts, "main").withColumn(own, F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int")), parts

    asking, asking_parts = cut(outside, "q")
    asked, asked_parts = cut(inside.union(outside), "t")
    columns = ["main", "q", "t", "asks", "id", "component", "set"]
    asking = asking.join(asked_parts, "main").withColumn("t", F.explode(F.sequence(F.lit(0), F.col("t_parts") - 1))).withColumn("asks", F.lit(True))
    asked = asked.join(asking_parts, "main").withColumn("q", F.explode(F.sequence(F.lit(0), F.col("q_parts") - 1))).withColumn("asks", F.lit(False))

    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        ids, components = block.column("id").to_numpy(), block.column("component").to_numpy()
        found = [_hashes(x) for x in block.column("set")]
        targets = np.flatnonzero(~asks)
        lengths = np.array([len(found[k]) for k in targets], dtype=np.int64)
        known, codes = np.unique(np.concatenate([found[k] for k in targets] or [np.zeros(0, np.uint64)]), return_inverse=True)
        links = []
        for k in np.flatnonzero(asks) if len(targets) else ():
            at = np.minimum(np.searchsorted(known, found[k]), len(known) - 1)
            flags = np.zeros(len(known), dtype=np.int64)
            flags[at[known[at] == found[k]]] = 1
            shared = np.add.reduceat(flags[codes], np.cumsum(lengths) - lengths)
            close = targets[(100 * shared >= percent * (lengths + len(found[k]) - shared)) & (components[targets] != components[k])]
            _, one = np.unique(components[close], return_index=True)
            links += [(ids[k], ids[x]) for x in close[one]]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})

    # Dealt by block: a partitioning by "main" alone would put all blocks of a large group in one task.
    blocks = asking.select(*columns).union(asked.select(*columns)).repartition("main", "q", "t")
    return blocks.groupBy("main", "q", "t").applyInArrow(compare, "a long, b long")
