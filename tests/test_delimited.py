"""Files with line breaks inside quotes must read the same wherever they are cut."""

import csv
import random

import pytest

from tradelens.sources.delimited import read_records, with_numbers

NAMES = ["id", "plain name", "quoted"]


@pytest.fixture(scope="module")
def records():
    """Made-up cells with separators, quotes, line breaks, backslashes and blanks; some records are longer than several parts."""
    draw = random.Random(8)
    cells = ["", "a", " blank ", "x,y", 'say "hi"', '"', '""', "two\nlines", "\n\n", "cr\rlf\r\n", "back\\slash", "é𐍈", "NA", "\t", "1" * 900, "b\n" * 400]
    return [[str(n), draw.choice(cells), draw.choice(cells)] for n in range(400)]


@pytest.fixture(scope="module")
def path(records, tmp_path_factory):
    path = tmp_path_factory.mktemp("delimited") / "made_up.csv"
    with path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerows([NAMES, *records])
    return str(path)


@pytest.mark.parametrize("part_bytes", [97, 1_000, 20_000, 1 << 27])
def test_cuts_change_nothing(spark, path, records, part_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    try:
        table = read_records(spark, path)
        assert table.columns == NAMES
        found = sorted((list(r) for r in table.collect()), key=lambda r: int(r[0]))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert found == [[x or None for x in r] for r in records]


def _file(folder, text):
    path = folder / "small.csv"
    path.write_text(text, encoding="utf-8", newline="")
    return str(path)


def test_header_with_line_break_and_short_records(spark, tmp_path):
    table = read_records(spark, _file(tmp_path, '﻿"first\nname";b\r\n1;2\r\n\r\n3\r\n"open; to the end'), ";")
    assert table.columns == ["first\nname", "b"]
    assert sorted(tuple(r) for r in table.collect()) == [("1", "2"), ("3", None), ("open; to the end", None)]


def test_bad_files(spark, tmp_path):
    with pytest.raises(ValueError, match="no header"):
        read_records(spark, _file(tmp_path, ""))
    with pytest.raises(ValueError, match="same name"):
        read_records(spark, _file(tmp_path, "a,a\n1,2\n"))
    with pytest.raises(Exception, match="more fields"):
        read_records(spark, _file(tmp_path, "a,b\n1,2,3\n")).collect()
    assert read_records(spark, _file(tmp_path, "a,b\n")).count() == 0


def test_numbers(spark):
    df = with_numbers(spark.createDataFrame([("1", "1.5", "x", None, " 9007199254740993 "), (None, "2", "3", None, "4")], "a string, b string, c string, d string, e string"))
    assert df.dtypes == [("a", "bigint"), ("b", "double"), ("c", "string"), ("d", "string"), ("e", "bigint")]
    assert df.first().e == 9007199254740993
