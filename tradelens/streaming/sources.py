"""Streaming reads of the raw tables.

A table stored as a folder of Parquet files is streamed from that folder; a
table stored as one Parquet file is streamed from its parent folder with a
file-name filter.  New files are picked up as they arrive, and the stream's
checkpoint records which files were processed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tradelens.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def state_folder(base: str, job: str, root: str) -> str:
    """A stable folder for one job's stream state over one source folder, so a
    restarted job resumes where it stopped."""
    return f"{base}/streams/{job}/{hashlib.sha1(root.encode()).hexdigest()[:16]}"
