"""Partitioning helpers for model fits and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread(df: DataFrame) -> DataFrame:
    """Deal out the rows of a model's fit or scores (k-means, forests) so that
    every core has its share in every pass.

    A small table stored as one file has fewer partitions than there are cores.
    A larger one may have many partitions and yet all its rows in a few of them,
    as a row group of a file is never split.  Inputs that are even keep their own
    partitioning.
    """
    cores, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if parts >= cores:
        rows = df.groupBy(F.spark_partition_id().alias("part")).count().agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
        # No core has more than twice its share.
        if rows["all"] is None or rows["most"] * cores <= 2 * rows["all"]:
            return df
    return df.repartition(max(cores, parts))
