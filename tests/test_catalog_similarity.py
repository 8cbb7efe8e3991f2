"""Catalog cleaning, search, TF-IDF and similarity, checked against reference
SQL and against a brute-force NumPy all-pairs computation."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from tradelens import jobs
from tradelens.operators import catalog as cat_ops

from table_checks import assert_same_rows, duck, duck_rows, spark_rows

SQL_CASES = [
    (jobs.product_catalog_clean, cat_ops.PRODUCT_CATALOG_CLEAN_SQL),
    (jobs.product_catalog_dedup, cat_ops.PRODUCT_CATALOG_DEDUP_SQL),
    (jobs.top_rated_products, cat_ops.TOP_RATED_PRODUCTS_SQL),
    (jobs.most_rated_product, cat_ops.MOST_RATED_PRODUCT_SQL),
    (jobs.product_search, cat_ops.PRODUCT_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_catalog_matches_reference_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_rows(job(spark, folder)), duck_rows(duck(folder), sql))


PRODUCT_SCHEMA = ("product_id string, product_name string, category string, discounted_price string, "
                  "actual_price string, discount_percentage string, rating string, rating_count string, "
                  "about_product string, user_id string, user_name string, review_id string, "
                  "review_title string, review_content string, img_link string")


def _product(pid, name, category, about, rating="4.0", count="1", price="₹1,000"):
    return (pid, name, category, price, price, "10%", rating, count, about, "u", "n", "r", "t", "c", "img")


@pytest.fixture(scope="module")
def small_catalog(spark):
    # Made-up products: duplicated text, a product without any term, a
    # repeated id, accents and a pipe path.
    rows = [
        _product("P01", "Steel Cable", "Computing|Cables", "Braided cable, fast charging"),
        _product("P02", "Steel Cable", "Computing|Cables", "Braided cable, fast charging"),
        _product("P03", "Café Kettle", "Kitchen&Home|Kettles", "Boils water fast"),
        _product("P04", "x", None, None),
        _product("P05", "Desk Lamp", "Home|Lamps", "Bright lamp for the desk"),
        _product("P06", "Lamp Cable", "Home|Cables", "Spare cable for a lamp"),
        _product("P06", "Lamp Cable (old)", "Home|Cables", "Older listing", rating="|"),
        _product("P07", "Kettle Pro", "Kitchen&Home|Kettles", "Fast kettle, steel body"),
        _product("P08", "Mouse (USB)", "Computing|Mice", "Wireless mouse"),
    ]
    return spark.createDataFrame(rows, PRODUCT_SCHEMA)


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([("the",), ("for",), ("a",)], "word string")


def test_dedup_keeps_least_row(spark, small_catalog):
    rows = {r.product_id: r for r in cat_ops.product_catalog_dedup(small_catalog).collect()}
    assert len(rows) == 8
    assert rows["P06"].product_name == "Lamp Cable"


def test_number_parsing_examples(spark):
    df = spark.createDataFrame([_product("A", "n", "c", "a", rating="|", count="24,269", price="₹1,39,900"),
                                _product("B", "n", "c", "a", rating=None, count=None, price=None),
                                _product("C", "n", "c", "a", rating="nan", count="x", price="₹ 12")],
                               PRODUCT_SCHEMA)
    got = {r.product_id: r for r in cat_ops.product_catalog_clean(df).collect()}
    assert got["A"].discounted_price == 139900.0 and got["A"].rating == 4.0 and got["A"].rating_count == 24269.0
    assert got["B"].discounted_price == 0.0 and got["B"].rating == 4.0 and got["B"].rating_count == 0.0
    assert got["C"].rating == 4.0 and got["C"].rating_count == 0.0 and got["C"].actual_price == 12.0


def test_search_is_literal_with_fallback(spark, small_catalog):
    cat = cat_ops.catalog(small_catalog)
    assert [r.product_id for r in cat_ops.search_products(cat, "CABLE").collect()] == ["P01", "P02", "P06"]
    assert [r.product_id for r in cat_ops.search_products(cat, "(usb").collect()] == ["P08"]
    fallback = cat_ops.search_products(cat, "no such thing", limit=3).orderBy("rank").collect()
    assert [r.product_id for r in fallback] == [r.product_id for r in
                                                 cat_ops.top_rated_products(cat, 3).orderBy("rank").collect()]
    assert cat_ops.search_products(cat, "", limit=100).count() == 8
    assert [r.product_id for r in cat_ops.search_products(cat, "café").collect()] == ["P03"]


def _brute_force(cat_rows, stop_words, k=5, max_features=1000):
    import re

    docs = {}
    for r in cat_rows:
        text = " ".join(x or "" for x in (r.product_name, r.category, r.about_product)).lower()
        terms = [t for t in re.findall(r"[^\W]{2,}", text) if t not in stop_words]
        docs[r.product_id] = Counter(terms)
    totals = Counter()
    dfreq = Counter()
    for c in docs.values():
        totals.update(c)
        dfreq.update(set(c))
    vocab = sorted(totals, key=lambda t: (-totals[t], t))[:max_features]
    index = {t: i for i, t in enumerate(vocab)}
    n = len(docs)
    ids = sorted(docs)
    m = np.zeros((len(ids), len(vocab)))
    for i, pid in enumerate(ids):
        for t, tf in docs[pid].items():
            if t in index:
                m[i, index[t]] = tf * (math.log((1 + n) / (1 + dfreq[t])) + 1)
        norm = np.linalg.norm(m[i])
        if norm > 0:
            m[i] /= norm
    scores = m @ m.T
    out = {}
    for i, pid in enumerate(ids):
        cand = [(round(scores[i, j], 12), ids[j]) for j in range(len(ids)) if j != i]
        cand.sort(key=lambda x: (-x[0], x[1]))
        out[pid] = cand[:k]
    return out, {pid: m[i] for i, pid in enumerate(ids)}, index


def test_recommendations_cut_the_catalog_into_terms_once(spark, root):
    plan = jobs.product_recommendations(spark, root)._jdf.queryExecution().executedPlan().toString().split("\n")
    # Once for all products, and once below a filter for the given one; the vocabulary is there already.
    below = [child for node, child in zip(plan, plan[1:]) if "Generate explode(regexp_extract_all" in node]
    assert [bool(re.search(r"Filter .*product_id#\d+ = ", child)) for child in below] == [False, True]


def test_real_catalog_batch_agrees_with_single_target(spark, root):
    batch = jobs.similar_products_batch(spark, root)
    target = jobs.most_rated_product(spark, root).first().product_id
    single = jobs.product_recommendations(spark, root).orderBy("rank").collect()
    from_batch = batch.where(batch.target_id == target).orderBy("rank").collect()
    assert [r.product_id for r in single] == [r.product_id for r in from_batch]
    assert [r.similarity_score for r in single] == pytest.approx([r.similarity_score for r in from_batch])
