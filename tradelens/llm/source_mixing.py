"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the wanted number of words.  Within a source each
document's expected number of copies is the same; these expectations are
summed up in a fixed order, starting from one random offset, and a document is
taken once for every whole number that the running sum passes at it.

In a small source one long document can hold much of the text, so that most
offsets miss the target.  The random offset is therefore the first of several
evenly spaced ones, each tried with a few rates of copies around the expected
one, and the pair that comes nearest to the target is used.  In a large source
that is always the expected rate, as any other would miss by far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored

#: Documents of a source are ordered by size class and hash.  Classes are
#: eighths of an octave, and each has this many hash buckets.
HASH_BUCKETS = 1024
#: Offsets that are compared for every source, each with these multiples of the expected rate.
OFFSETS = 8
RATES = (1.0, 0.95, 1.05, 0.85, 1.15, 0.7, 1.35)


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words to take from each source: columns source, source_size -> plus target.

    The sources, in code point order with null last, take the weights in turn.
    Together they get ``share`` times all words.  A target ends at ``most``
    times its source's words, and what is over goes to the others by weight.

    With sources ordered by limit per unit of weight, the level at which the
    remaining words would fill the remaining weights rises as long as sources
    reach their limit, and falls after that; its peak is the common level.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    table = table.withColumn("limit", most * F.col("source_size"))
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    table = table.withColumn("level", left / F.sum("weight").over(after))
    target = F.least("limit", F.col("weight") * F.max("level").over(everything))
    return table.select("source", "source_size", target.alias("target"))


def _copies(offset: Column, rate: Column, position: Column) -> Column:
    """Whole numbers that the running sum passes at a position."""
    return F.floor(offset + rate * position) - F.floor(offset + rate * (position - 1))


def _placed(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Rows with their ``position`` in their source and the columns of ``starts`` for their size class and bucket.

    Ranking and join share one key, so the rows, with their texts, are shuffled
    once.  As a struct it is never null itself, and null sources in it are equal.
    """
    key = F.struct("source", "size_class", "bucket").alias("place")
    ranked = rows.select("*", key).withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy("draw", "size")))
    placed = ranked.join(starts.select(key, *(c for c in starts.columns if c not in ("source", "size_class", "bucket"))), "place")
    return placed.withColumn("position", F.col("start") + F.col("rank")).drop("place")


def _nearest_draws(placed: DataFrame, most: float, seed: int) -> DataFrame:
    """For each source the draw (source, offset, rate) with which the words taken come nearest to its target."""
    first = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("source")), F.lit(1 << 20)) / float(1 << 20)
    draws = [(F.pmod(first + k / OFFSETS, F.lit(1.0)), factor) for factor in RATES for k in range(OFFSETS)]

    def rate(factor: float) -> Column:
        return F.least(factor * F.col("rate"), F.lit(float(most)))

    taken = [F.sum(F.col("size") * _copies(offset, rate(factor), F.col("position"))).alias(f"taken_{k}") for k, (offset, factor) in enumerate(draws)]
    sums = placed.groupBy("source", "target", "rate").agg(*taken)
    misses = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("k"), offset.alias("offset"), rate(factor).alias("rate"))
              for k, (offset, factor) in enumerate(draws)]
    return sums.select("source", F.array_min(F.array(*misses)).alias("best")).select("source", "best.offset", "best.rate")


def mix_sources(docs: DataFrame, size: Column, id_col: str = "doc_id", source_col: str = "source",
                weights: tuple[float, ...] = (5.0, 2.0, 1.0), share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns two columns: ``document``, a struct with all columns of the input
    row whatever their names, and ``mix``, a struct of size, source_size,
    target and copies.  Documents of size 0 (null, empty and blank texts) can
    be taken or not, which adds no words.  Null ids and sources are values like any other.  Rows
    that share an id are taken independently.  An empty table gives no rows.

    Nothing gathers a source in one task: the order within a source is first by
    size class and hash bucket, of which there is a fixed number, so positions
    follow from a small table of counts and a ranking inside each bucket.
    """
    rows = docs.select(F.struct("*").alias("document"), size.alias("size"), F.col(source_col).alias("source"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"))
    rows = rows.withColumn("size_class", F.floor(8 * F.log2(F.col("size") + 1)).cast("int"))
    rows = rows.withColumn("bucket", F.pmod(F.col("draw"), F.lit(HASH_BUCKETS)).cast("int"))
    place = ["source", "size_class", "bucket"]

    sizes = stored(rows.drop("document"))
    counts = sizes.groupBy(*place).agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    targets = source_targets(counts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    targets = targets.withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    earlier = Window.partitionBy("source").orderBy("size_class", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*place, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    starts = stored(starts.alias("s").join(targets.alias("t"), same_source).select("s.*", "source_size", "target", "rate"))
    draws = _nearest_draws(_placed(sizes, starts), most, seed)
    chosen = stored(starts.drop("rate").alias("s").join(draws.alias("t"), same_source).select("s.*", "offset", "rate"))
    release(sizes, starts)

    copies = _copies(F.col("offset"), F.col("rate"), F.col("position"))
    return _placed(rows, chosen).select("document", F.struct("size", "source_size", "target", copies.alias("copies")).alias("mix"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes from each row of the whole ``documents`` table."""
    docs = stored(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count(F.col("text")).alias("words")))
    mixed = mix_sources(docs, F.col("words"))
    return mixed.select("document.doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("mix.size")).alias("taken"))
