"""Large delimited files, read by many tasks although quoted fields may hold line breaks.

A line break ends a record if the number of quotes before it is even.  So a
first pass counts the quotes in every part of the file, and their running sum
tells each part whether it starts inside quotes.  Each part then parses its own
complete records.  What is left at its two ends belongs to a record that goes on
in a neighbouring part; these few pieces are joined and parsed afterwards.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import parse_number

# Lines of the file's start among which the header record ends.
HEADER_LINES = 1_000

_PIECE = "path string, start long, header boolean, opens boolean, text string"
_FIELDS = "fields array<string>"


def parse_records(text: str, sep: str = ",") -> list[list[str]]:
    """The records of a text that starts outside quotes; blank lines are none."""
    csv.field_size_limit(sys.maxsize)
    return [record for record in csv.reader(io.StringIO(text, newline=""), delimiter=sep) if record]


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its number of quotes, and the part of the file that it starts in."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"), "value")
    return lines.withColumn("quotes", F.length("value") - F.length(F.translate("value", '"', "")))


def _in_parts(lines: DataFrame) -> DataFrame:
    """The lines with ``inside``: whether their part starts inside quotes."""
    counted = lines.groupBy("path", "start").agg(F.sum("quotes").alias("own"))
    before = F.sum("own").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    parts = counted.select("path", "start", (F.coalesce(before, F.lit(0)) % 2 == 1).alias("inside"))
    # One small row for each part of the file; a join by shuffle would lose the order of lines.
    return lines.join(F.broadcast(parts), ["path", "start"])


class _Part:
    """The lines of one part of a file that wait for the end of their record."""

    def __init__(self, path: str, start: int, inside: bool) -> None:
        self.path, self.start = path, start
        self.quotes, self.continues, self.first = int(inside), inside, start == 0
        self.waiting: list[str] = []

    def add(self, lines: list[str], quotes: np.ndarray) -> tuple[tuple | None, str | None]:
        """Take the next lines; returns the piece that ends a record of an earlier part, and the text of complete records."""
        even = (self.quotes + np.cumsum(quotes)) % 2 == 0
        self.quotes = int(not even[-1])
        ends = np.flatnonzero(even)
        if not len(ends):
            self.waiting += lines
            return None, None
        piece, first = None, 0
        if self.continues:
            first = ends[0] + 1
            piece = self.rest(lines[:first])
        text = "\n".join(self.waiting + lines[first:ends[-1] + 1])
        self.waiting = lines[ends[-1] + 1:]
        return piece, text

    def rest(self, more: list[str] = ()) -> tuple:
        """What waits, as a piece of a record that other parts have the rest of."""
        piece = (self.path, self.start, self.first, not self.continues, "\n".join([*self.waiting, *more]))
        self.waiting, self.continues = [], False
        return piece


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple | None, str | None, bool]]:
    """(piece, text of complete records, whether the text starts with the file's header) from lines in order."""
    part = None
    for batch in batches:
        starts, quotes = (batch.column(k).to_numpy() for k in ("start", "quotes"))
        paths = batch.column("path").dictionary_encode()
        codes = paths.indices.to_numpy()
        edges = np.flatnonzero((np.diff(starts) != 0) | (np.diff(codes) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(batch)]):
            if a == b:
                continue
            path, start = paths[a].as_py(), int(starts[a])
            if part is None or (part.path, part.start) != (path, start):
                if part and part.waiting:
                    yield part.rest(), None, False
                part = _Part(path, start, batch.column("inside")[a].as_py())
            piece, text = part.add(batch.column("value").slice(a, b - a).to_pylist(), quotes[a:b])
            yield piece, text, part.first
            part.first &= text is None
    if part and part.waiting:
        yield part.rest(), None, False


def read_records(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A UTF-8 file with a header record as a table of texts, empty fields as null.

    Fields may be quoted; then they can hold separators, line breaks and
    doubled quotes.  ``path`` may be a folder of such files with one header.
    Short records end in nulls; a record with more fields than the header is an
    error, and so are two equal header names.
    """
    start = "\n".join(r.value for r in spark.read.option("lineSep", "\n").text(path).limit(HEADER_LINES).collect())
    names = next(iter(parse_records(start.removeprefix("﻿"), sep)), [])
    if len(set(names)) < len(names):
        raise ValueError("two columns of the file have the same name")
    if not names:
        raise ValueError("the file has no header")

    def rows(records: list[list[str]]) -> pa.RecordBatch:
        if any(len(record) > len(names) for record in records):
            raise ValueError("a record has more fields than the header")
        return pa.RecordBatch.from_pydict({"fields": pa.array([[x or None for x in record] for record in records], pa.list_(pa.string()))})

    def complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, text, header in _walk(batches):
            if text is not None:
                yield rows(parse_records(text, sep)[int(header):])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, _, _ in _walk(batches):
            if piece:
                yield pa.RecordBatch.from_pylist([dict(zip(("path", "start", "header", "opens", "text"), piece))])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, header in zip(batch.column("text").to_pylist(), batch.column("header").to_pylist()):
                yield rows(parse_records(text, sep)[int(header):])

    lines = _in_parts(_lines(spark, path))
    # A record that is cut has one piece that opens it, and then those that go on with it.
    cut = lines.mapInArrow(pieces, _PIECE)
    number = F.sum(F.col("opens").cast("int")).over(Window.partitionBy("path").orderBy("start", F.col("opens").cast("int")))
    cut = cut.withColumn("record", number).groupBy("path", "record").agg(
        F.array_sort(F.collect_list(F.struct("start", "opens", "text", "header"))).alias("pieces"))
    cut = cut.select(F.array_join(F.col("pieces.text"), "\n").alias("text"), F.get("pieces.header", F.lit(0)).alias("header"))
    fields = lines.mapInArrow(complete, _FIELDS).union(cut.mapInArrow(joined, _FIELDS))
    return fields.select(*(F.get("fields", F.lit(k)).alias(name) for k, name in enumerate(names)))


def with_numbers(df: DataFrame) -> DataFrame:
    """Columns of texts in which every value is a number become long or double."""
    def cell(name: str):
        return F.col(f"`{name}`")

    counts = [F.struct(F.count(cell(n)).alias("present"), F.count(parse_number(cell(n))).alias("numeric"),
                       F.count_if(cell(n).rlike(r"^\s*[+-]?[0-9]+\s*$")).alias("integral")).alias(f"c{i}") for i, n in enumerate(df.columns)]
    found = df.agg(*counts).first()
    kinds = [None if not c.present or c.numeric < c.present else "long" if c.integral == c.present else "double" for c in found]
    return df.select(*((parse_number(cell(n)).cast(kind) if kind == "double" else F.trim(cell(n)).cast(kind) if kind else cell(n)).alias(n)
                       for n, kind in zip(df.columns, kinds)))
