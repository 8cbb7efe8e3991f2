"""Order statistics that stay distributed.

Spark's exact ``median`` keeps every value of a group in one aggregation
buffer, which does not survive a very large table.  ``exact_median`` first
counts the values; small columns use ``median`` directly, large ones narrow a
value bracket with equal-width histograms (a small ``groupBy`` per round)
until the bracket holding the middle ranks is small enough to finish exactly.
Only the histogram rows and the final bracket ever reach the driver.
For several large columns, ``exact_medians`` takes the brackets of all of them
from quantile sketches, so two passes do for any number of columns.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

DIRECT_LIMIT = 200_000
BUCKETS = 4096
# A quantile sketch errs by at most one rank in so many.
SKETCH = 10_000


def _values(df: DataFrame, col: str) -> DataFrame:
    v = F.col(col).cast("double")
    return df.select(v.alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))


def exact_median(df: DataFrame, col: str, direct_limit: int = DIRECT_LIMIT,
                 buckets: int = BUCKETS) -> float | None:
    """Exact median of the non-null values (mean of the middle two for an even count)."""
    values = _values(df, col)
    row = values.agg(F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if n == 0:
        return None
    if lo == hi:
        return float(lo)
    if n <= direct_limit:
        return float(values.agg(F.median("v")).first()[0])
    k1, k2 = (n + 1) // 2, n // 2 + 1
    # Each rank has a bracket of its own: two heavily repeated middle values would keep a common one wide.
    a = _value_at(values, n, lo, hi, k1, direct_limit, buckets)
    b = a if k1 == k2 else _value_at(values, n, lo, hi, k2, direct_limit, buckets)
    return (a + b) / 2.0


def exact_medians(df: DataFrame, cols, direct_limit: int = DIRECT_LIMIT) -> dict[str, float | None]:
    """Exact medians of several columns: one counting pass, one pass for all
    columns small enough for ``median``, two passes for all others."""
    cols = list(cols)
    if not cols:
        return {}
    values = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in cols}
    counts = df.agg(*[F.count(values[c]).alias(c) for c in cols]).first()
    small = [c for c in cols if counts[c] <= direct_limit]
    out: dict[str, float | None] = {}
    if small:
        row = df.agg(*[F.median(values[c]).alias(c) for c in small]).first()
        out.update({c: (None if row[c] is None else float(row[c])) for c in small})
    # The middle of a larger column would be too much for the driver.
    sketched = {c: values[c] for c in cols if c not in out and counts[c] * 6 <= direct_limit * SKETCH}
    out.update(_sketched_medians(df, sketched, counts))
    for c in cols:
        if c not in out:
            out[c] = exact_median(df, c, direct_limit)
    return out


def _sketched_medians(df: DataFrame, values: dict[str, Column], counts: Row) -> dict[str, float]:
    """Exact medians of columns whose middle ranks lie where their sketches say."""
    if not values:
        return {}
    ends = [0.5 - 2 / SKETCH, 0.5 + 2 / SKETCH]
    brackets = df.agg(*[F.percentile_approx(v, ends, SKETCH).alias(c) for c, v in values.items()]).first()
    # What lies below a bracket is only counted, and what lies above is left out.
    cells = [F.struct(F.lit(c).alias("name"), F.when(v < brackets[c][0], F.lit(-math.inf)).when(v <= brackets[c][1], v).alias("v"))
             for c, v in values.items()]
    found = df.select(F.inline(F.array(*cells))).where("v is not null").groupBy("name", "v").count().collect()
    out = {}
    for c in values:
        rows = sorted((r["v"], r["count"]) for r in found if r["name"] == c)
        upto = list(accumulate(n for _, n in rows))
        places = [bisect_left(upto, rank) for rank in ((counts[c] + 1) // 2, counts[c] // 2 + 1)]
        if places[1] < len(rows) and rows[places[0]][0] >= brackets[c][0]:
            out[c] = (rows[places[0]][0] + rows[places[1]][0]) / 2.0
    return out


def _value_at(values: DataFrame, n: int, lo: float, hi: float, rank: int, direct_limit: int, buckets: int) -> float:
    """The value at a 1-based ascending rank, by histogram refinement.

    Every round keeps one of ``buckets`` equal parts of the bracket, so it ends
    with few values or with a single distinct one.
    """
    below, inside = 0, n
    while lo < hi and inside > direct_limit:
        width = (hi - lo) / buckets
        part = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)), F.lit(buckets - 1))
        bracket = values.where((F.col("v") >= lo) & (F.col("v") <= hi))
        for row in bracket.groupBy(part.alias("part")).agg(
                F.count("v").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).orderBy("part").collect():
            if below + row["n"] >= rank:
                lo, hi, inside = row["lo"], row["hi"], row["n"]
                break
            below += row["n"]
    if lo == hi:
        return float(lo)
    ordered = values.where((F.col("v") >= lo) & (F.col("v") <= hi)).orderBy("v").collect()
    return float(ordered[rank - below - 1][0])


def approx_median(df: DataFrame, col: str, relative_error: float = 1e-4) -> DataFrame:
    """One row ``median_income, n``: a mergeable-sketch median with rank error
    at most ``relative_error * n`` (partial aggregation, no single-task buffer)."""
    accuracy = int(math.ceil(1.0 / relative_error))
    values = _values(df, col)
    return values.agg(
        F.percentile_approx("v", 0.5, accuracy).alias("median_income"),
        F.count("v").alias("n"),
    )
