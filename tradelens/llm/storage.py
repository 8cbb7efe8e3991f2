"""Intermediate tables in the cluster's shared folder.

A written table cuts the lineage, so a lost executor costs a read and not the
work that made the table.  A table is removed when ``release`` says that its last
reader is done, or else when the Python process that made it ends.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from tradelens.session import ensure_checkpoint_dir


#: Folders of this process's tables, by the name that is theirs alone.
_folders: dict[str, str] = {}


def _remove(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the session may have ended before
        target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    spark = df.sparkSession
    name = f"corpus-{uuid.uuid4().hex}"
    path = _folders[name] = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}"
    df.write.parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def release(*tables: DataFrame) -> None:
    """Remove tables that ``stored`` returned; no later action may read them, or anything made from them that isn't stored."""
    for table in tables:
        for name in {file.rsplit("/", 2)[-2] for file in table.inputFiles()} & _folders.keys():
            _remove(table.sparkSession, _folders.pop(name))
