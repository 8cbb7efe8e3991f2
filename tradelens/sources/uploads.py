"""Delimited files submitted as text bodies: parsing, header normalisation,
cells and per-file profiles.

Each body is parsed where its row lies, so no upload's cells have to meet in a
shuffle.  Fields are separated by commas and may be quoted (``""`` stands for a
quote; separators and line breaks may be inside); records end at ``\\n``,
``\\r\\n`` or ``\\r``, and blank lines are skipped.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number
from tradelens.functions.text import normalize_name_expr

# Cells with exactly these texts hold no value.
MISSING_TOKENS = ("", "NA", "nan", "NaN", "null", "N/A")


def parse_body(body: str | None) -> list[list[str]]:
    """Records of one file text, the header first; nothing for null and empty texts."""
    csv.field_size_limit(sys.maxsize)
    return [record for record in csv.reader(io.StringIO(body or "", newline="")) if record]


def parsed_uploads(uploads: DataFrame) -> DataFrame:
    """``uploads`` with ``header`` and ``records`` (arrays of field texts),
    ``names`` (normalised header names) and ``regular``: there is a header and
    no record is longer than it."""

    @F.arrow_udf("array<array<string>>")
    def parse(bodies: pa.Array) -> pa.Array:
        return pa.array([parse_body(x.as_py()) for x in bodies], pa.list_(pa.list_(pa.string())))

    parsed = uploads.withColumn("_all", parse("body"))
    parsed = parsed.withColumns({
        "header": F.coalesce(F.get("_all", F.lit(0)), F.array().cast("array<string>")),
        "records": F.slice("_all", 2, F.greatest(F.size("_all") - 1, F.lit(0)))})
    return parsed.withColumns({
        "names": F.transform("header", normalize_name_expr),
        "regular": (F.size("header") > 0) & F.forall("records", lambda r: F.size(r) <= F.size("header")),
    }).drop("_all")


def normalized_headers(uploads: DataFrame) -> DataFrame:
    """One row per header field: position, raw name, normalised name and
    whether another field of the same upload normalises to the same name."""
    fields = parsed_uploads(uploads).select("upload_id", "names", F.posexplode(F.arrays_zip("header", "names")).alias("pos", "f"))
    return fields.select(
        "upload_id", (F.col("pos") + 1).cast("long").alias("position"), F.col("f.header").alias("raw_name"),
        F.col("f.names").alias("column_name"),
        (F.size(F.array_remove("names", F.col("f.names"))) < F.size("names") - 1).alias("collides"))


def cells_of(parsed: DataFrame, names: str = "names") -> DataFrame:
    """``upload_id, record_no, column_no, column_name, value`` for every record
    and header field of regular uploads; empty and missing fields are null."""
    records = parsed.where("regular").select("upload_id", names, F.posexplode("records").alias("_r", "record"))
    cells = records.select("upload_id", "_r", "record", F.posexplode(names).alias("_c", "column_name"))
    value = F.get("record", F.col("_c"))
    return cells.select("upload_id", (F.col("_r") + 1).cast("long").alias("record_no"), (F.col("_c") + 1).cast("long").alias("column_no"),
                        "column_name", F.when(value != "", value).alias("value"))


def upload_cells(uploads: DataFrame) -> DataFrame:
    """Every cell of every regular upload, whatever its name or kind."""
    return cells_of(parsed_uploads(uploads))


def is_missing(value: Column) -> Column:
    return value.isNull() | value.isin(*MISSING_TOKENS)


def upload_profile(uploads: DataFrame, max_numeric: int = 4) -> DataFrame:
    """Per regular ``.csv`` upload: record and column counts, and mean, min and
    max of its first ``max_numeric`` numeric columns (a column is numeric when
    every cell with a value parses as a number and at least one does).  An
    upload without numeric columns has one row with nulls."""
    parsed = parsed_uploads(uploads).where(F.col("file_name").endswith(".csv") & F.col("regular"))
    value = F.when(~is_missing(F.col("value")), F.col("value"))
    number = parse_number(value)
    columns = cells_of(parsed, "header").groupBy("upload_id", F.col("column_no").alias("position"), "column_name").agg(
        F.count(value).alias("present"), F.count(number).alias("numeric"),
        F.avg(number).alias("mean"), F.min(number).alias("min"), F.max(number).alias("max"))
    numeric = columns.where("present > 0 and present = numeric")
    first = numeric.withColumn("_nth", F.row_number().over(Window.partitionBy("upload_id").orderBy("position")))
    sizes = parsed.select("upload_id", F.size("records").cast("long").alias("rows"), F.size("header").cast("long").alias("n_columns"))
    return sizes.join(first.where(F.col("_nth") <= max_numeric), "upload_id", "left").select(
        "upload_id", "rows", "n_columns", "position", "column_name", "mean", "min", "max")
