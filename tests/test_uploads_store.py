"""Upload parsing, header normalisation, profiles, the versioned table store
and dataset seeding."""

from __future__ import annotations

import os
import tempfile

import pytest
from tradelens.sources import uploads as up

# Made-up upload bodies: CR-only and CRLF line ends, quoted commas, doubled
# quotes and line breaks, a tab file, blank lines and an extra field.
BODIES = [
    (1, "a.csv", "sales", 'Row ID, Sub-Category ,Sales\r\n1,"Binders, Ring",10\r\n2,"Say ""hi""\nthere",NA\r\n'),
    (2, "b.csv", "marketing", "ID\tIncome\tDt_Customer\n7\t100\t01-02-2021\n\n8\t300\t2021-02-01"),
    (3, "c.csv", "churn", "customerID,TotalCharges,TotalCharges \r1, ,x\r2,45.5,y,extra\r"),
    (4, "d.csv", "sales", ""),
    (5, "e.csv", "sales", "Only,Header\n"),
    (6, "f.csv", "sales", "A,B\n1,2"),
    (7, "g.csv", "sales", "A,B\n1,"),
]
SCHEMA = "upload_id long, file_name string, kind string, received_at timestamp, body string"


@pytest.fixture(scope="module")
def uploads(spark):
    import datetime as dt

    rows = [(i, n, k, dt.datetime(2022, 1, i), b) for i, n, k, b in BODIES]
    return spark.createDataFrame(rows, SCHEMA)


def test_cells(spark, uploads):
    cells = {(r.upload_id, r.record_no, r.column_no): (r.column_name, r.value) for r in up.upload_cells(uploads).collect()}
    assert cells[(1, 1, 2)] == ("sub_category", "Binders, Ring")
    assert cells[(1, 2, 2)] == ("sub_category", 'Say "hi"\nthere')
    assert cells[(1, 2, 3)] == ("sales", "NA")
    # Tabs don't separate fields, and blank lines don't count.
    assert cells[(2, 2, 1)] == ("id\tincome\tdt_customer", "8\t300\t2021-02-01")
    assert max(k[1] for k in cells if k[0] == 1) == 2
    # An upload with a record longer than its header has no cells.
    assert not any(k[0] in (3, 4, 5) for k in cells)
    assert sorted(k[2] for k in cells if k[0] == 6) == [1, 2]
    assert cells[(7, 1, 2)] == ("b", None)


def test_short_records_are_filled_with_nulls(spark):
    df = spark.createDataFrame([(1, "x.csv", "sales", None, "A,B,C\n1\n")], SCHEMA)
    assert [(r.column_no, r.value) for r in up.upload_cells(df).orderBy("column_no").collect()] == [(1, "1"), (2, None), (3, None)]


def test_headers(spark, uploads):
    heads = {(r.upload_id, r.position): r for r in up.normalized_headers(uploads).collect()}
    assert heads[(1, 2)].raw_name == " Sub-Category " and heads[(1, 2)].column_name == "sub_category"
    assert heads[(2, 1)].raw_name == "ID\tIncome\tDt_Customer" and (2, 2) not in heads
    assert heads[(3, 2)].column_name == "totalcharges" and heads[(3, 2)].collides
    assert heads[(3, 3)].collides and not heads[(3, 1)].collides
    assert heads[(5, 2)].column_name == "header"
    for r in heads.values():
        assert r.column_name == r.column_name.strip().lower().replace(" ", "_").replace("-", "_")


def test_profile(spark, uploads):
    prof = {(r.upload_id, r.position): r for r in up.upload_profile(uploads).collect()}
    assert prof[(1, 1)].column_name == "Row ID" and prof[(1, 1)].mean == 1.5
    assert prof[(1, 3)].column_name == "Sales" and prof[(1, 3)].max == 10.0
    assert prof[(2, None)].rows == 2 and prof[(5, None)].n_columns == 2
    assert not any(k[0] in (3, 4) for k in prof)


def test_missing_tokens_are_exact(spark):
    # "none" is a text, "null" is a missing value.
    df = spark.createDataFrame([(1, "x.csv", "sales", None, "A,B\n1,2\nnull,none\n")], SCHEMA)
    assert [(r.position, r.mean) for r in up.upload_profile(df).collect()] == [(1, 1.0)]


def test_cleaning_helpers(spark):
    from tradelens.operators.cleaning import fill_constants, impute_median, lookup_by_key

    df = spark.createDataFrame([(1, None, "a"), (2, 2.0, None), (2, 4.0, "b"), (3, 10.0, None)],
                               "id long, x double, s string")
    assert sorted(r.x for r in impute_median(df, ["x"]).collect()) == [2.0, 4.0, 4.0, 10.0]
    assert {r.s for r in fill_constants(df, {"s": "Unknown", "missing": "z"}).collect()} == {"a", "b", "Unknown"}
    got = lookup_by_key(df, "id", [2, 9]).collect()
    assert len(got) == 1 and got[0].x == 2.0
