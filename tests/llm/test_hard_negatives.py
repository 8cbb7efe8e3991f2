"""Hard negatives against a search of all pairs, on made-up vectors."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import hard_negatives
from tradelens.llm.hard_negatives import hilbert_index, mine_hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, score string, part string"


def brute_force(rows, positives=5, negatives=10):
    known = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            known.setdefault(i, (label, [math.floor(256 * np.float32(x)) for x in vector]))

    def score(a, b):
        return sum(x * y for x, y in zip(known[a][1], known[b][1]))

    out = set()
    for anchor in (i for i in known if i % 10 == 0):
        ranked = sorted(((-score(anchor, i), i) for i in known if i != anchor))
        for good, positive in [x for x in ranked if known[x[1]][0] == known[anchor][0]][:positives]:
            close = [x for x in ranked if known[x[1]][0] != known[anchor][0] and -30 * good <= -100 * x[0] <= -90 * good]
            out |= {(anchor, positive, k + 1, i, -good, -bad) for k, (bad, i) in enumerate(close[:negatives])}
    return out


def made_up_vectors():
    """Three clusters, one vector many times, nulls, components that aren't numbers, and odd lengths."""
    draw = random.Random(4)
    centres = [[draw.gauss(0, 0.2) for _ in range(12)] for _ in range(3)]
    rows = []
    for i in range(600):
        centre = centres[min(i % 5, 2)]
        rows.append((i, i % 4, centre if i % 3 == 0 else [x + draw.gauss(0, 0.1) for x in centre]))
    rows += [(1000, None, centres[0]), (1010, 1, None), (1020, 1, [None] * 12), (1030, 1, [math.nan] * 12), (1040, 2, [math.inf] * 12),
             (1050, 1, []), (1060, 1, centres[0][:5]), (1070, 3, [-x for x in centres[0]]), (None, 1, centres[0])]
    return rows


@pytest.mark.parametrize("batch_bytes", [1 << 24, 4_000])
def test_equals_search_of_all_pairs(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(hard_negatives, "BATCH_BYTES", batch_bytes)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 32)
    rows = made_up_vectors()
    df = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:50]], SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows)


def test_tables_without_anchors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, F.lit(True)).count() == 0
    alone = spark.createDataFrame([(1, 1, [0.5], "x", "y")], SCHEMA)
    assert mine_hard_negatives(alone, F.lit(False)).count() == 0
    assert mine_hard_negatives(alone, F.lit(True)).count() == 0


def test_too_large_components_are_an_error(spark):
    with pytest.raises(Exception, match="smaller scale"):
        mine_hard_negatives(spark.createDataFrame([(1, 1, [1e9], "x", "y")], SCHEMA), F.lit(True))


def test_curve_visits_every_point_by_single_steps():
    points = np.array([[a, b, c] for a in range(8) for b in range(8) for c in range(8)])
    places = hilbert_index(points, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(places)], axis=0)).sum(axis=1) == 1).all()
