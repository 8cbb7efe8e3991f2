"""Review polarity rules, labels and summaries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tradelens import jobs
from tradelens.operators import sentiment as s
from tradelens.sources.tables import read_table


@pytest.fixture(scope="module")
def lexicon(spark, root):
    return read_table(spark, root, "polarity_lexicon")


# Made-up review texts covering the intensifier and negator rules.
TEXTS = [
    ("not very good", -0.455, 1),
    ("Good, bad", 0.0, 2),
    ("", 0.0, 0),
    (None, 0.0, 0),
    ("hardly quite great", -0.44, 1),
    ("very very good", 0.91, 1),
    ("extremely perfect", 1.0, 1),
    ("not not bad", 0.35, 1),
    ("good.,Not terrible", (0.7 + 0.5) / 2, 2),
    ("goodness gracious", 0.0, 0),
]


def test_polarity_rules(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(TEXTS)], "k long, review_content string")
    got = {r.k: (r.polarity, r.hits) for r in s.score_polarity(df, lexicon).collect()}
    for i, (_, polarity, hits) in enumerate(TEXTS):
        assert got[i][0] == pytest.approx(polarity) and got[i][1] == hits, TEXTS[i]


def test_selection_without_a_limit_ranks_all_rows(spark, root):
    reviews = read_table(spark, root, "product_reviews")
    everything = s.review_selection(reviews, None)
    ranks = sorted(r[0] for r in everything.select("selection_rank").collect())
    assert ranks == list(range(1, reviews.count() + 1))
    first = [tuple(r) for r in everything.where("selection_rank <= 20").orderBy("selection_rank").collect()]
    assert first == [tuple(r) for r in s.review_selection(reviews, 20).orderBy("selection_rank").collect()]


def test_label_boundaries_are_strict(spark):
    df = spark.createDataFrame([(0.15,), (-0.15,), (0.1 + 0.05,), (0.1500001,), (-0.2,), (0.0,)], "p double")
    labels = [r[0] for r in df.select(s.sentiment_label(F.col("p"))).collect()]
    assert labels == ["Neutral", "Neutral", "Neutral", "Positive", "Negative", "Neutral"]


def test_keywords_example(spark):
    df = spark.createDataFrame([("Positive", "Battery battery ok usb3 café cable")], "sentiment string, review_content string")
    stop = spark.createDataFrame([("cable",)], "word string")
    rows = s.sentiment_keywords(df, stop).collect()
    assert [(r.word, r["count"], r.rank) for r in rows] == [("battery", 2, 1)]


def test_distribution_has_three_rows_and_sums(spark, root):
    rows = jobs.sentiment_distribution(spark, root).collect()
    assert [r.sentiment for r in rows] == ["Positive", "Neutral", "Negative"]
    assert sum(r["count"] for r in rows) == jobs.review_selection(spark, root).count()
    assert sum(r.percentage for r in rows) == pytest.approx(100.0)
    empty = spark.createDataFrame([], "sentiment string")
    assert [(r["count"], r.percentage) for r in s.sentiment_distribution(empty).collect()] == [(0, 0.0)] * 3


def test_selection_is_most_rated_first(spark, root):
    sel = jobs.review_selection(spark, root).orderBy("selection_rank").collect()
    assert [r.selection_rank for r in sel] == list(range(1, len(sel) + 1))
    assert len(sel) == min(500, read_table(spark, root, "product_reviews").count())


def test_complaints_and_categories(spark):
    df = spark.createDataFrame(
        [(1, "Hub", "Negative", 3.0, "t1", "short", "A|B"), (2, "x" * 70, "Positive", 4.0, "t2", "y", None),
         (3, "Cord", "Negative", 2.0, "t3", "z" * 130, "A")],
        "selection_rank long, product_name string, sentiment string, rating double, review_title string, "
        "review_content string, category string")
    feed = s.complaints_feed(df).orderBy("rank").collect()
    assert [(r.product_name, r.snippet) for r in feed] == [("Hub...", "short..."), ("Cord...", "z" * 120 + "...")]
    cats = {r.category: r for r in s.category_sentiment(df).collect()}
    assert cats["A"].total_reviews == 2 and cats["A"].negative_percentage == 100.0
    assert cats["Other"].positive_percentage == 100.0


def test_full_scoring_covers_every_row(spark, root):
    assert jobs.review_sentiment_full(spark, root).count() == read_table(spark, root, "product_reviews").count()
