"""General cleaning operators shared by the dataset recipes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.stats import exact_medians


def impute_median(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Fill nulls of each column with that column's exact median (mean of the
    middle two for an even count); the medians are computed without holding a
    large column in one task (see ``tradelens.functions.stats``)."""
    cols = list(cols)
    medians = exact_medians(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(medians[c]).cast("double"))
                           for c in cols if medians[c] is not None})


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Fill nulls of the named columns that exist with constant values
    (``Unknown`` for categories, ``''`` for text, and so on)."""
    present = {c: v for c, v in values.items() if c in df.columns}
    return df.fillna(present) if present else df


def lookup_by_key(df: DataFrame, key: str, ids: Iterable, order: Iterable[str] = ()) -> DataFrame:
    """The rows whose ``key`` is one of ``ids``, one row per id (the first by
    ``order``, then by all other columns); unknown ids give no row.  The id
    filter reaches the Parquet scan."""
    ids = list(ids)
    hits = df.where(F.col(key).isin(ids))
    rest = [c for c in df.columns if c != key]
    sort = [F.col(c).asc_nulls_first() for c in (list(order) or rest)]
    first = F.row_number().over(Window.partitionBy(key).orderBy(*sort))
    return hits.withColumn("_n", first).where(F.col("_n") == 1).drop("_n")
