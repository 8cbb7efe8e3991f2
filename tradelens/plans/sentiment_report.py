"""The review sentiment page as one long table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import sentiment as ops
from tradelens.operators.reshape import melt


def sentiment_analysis(products: DataFrame, lexicon: DataFrame, keyword_stop_words: DataFrame,
                       limit: int = 500) -> DataFrame:
    """Sections ``distribution``, ``keywords``, ``category`` and ``complaint``
    over the ``limit`` most-rated reviews, as ``section, item, measure, value,
    text_value``.  The scored selection is small (``limit`` rows) and is
    cached once for the four summaries."""
    labeled = ops.label_reviews(ops.review_selection(products, limit), lexicon).cache()
    dist = melt(ops.sentiment_distribution(labeled), "distribution", F.col("sentiment"),
                {"count": F.col("count"), "percentage": F.col("percentage")})
    kw = ops.sentiment_keywords(labeled, keyword_stop_words)
    keywords = melt(kw, "keywords", F.concat_ws(":", F.col("sentiment"), F.col("rank").cast("string")),
                    {"word": F.col("count")}, texts={"word": F.col("word")})
    cat = ops.category_sentiment(labeled)
    category = melt(cat, "category", F.col("category"),
                    {c: F.col(c) for c in ("total_reviews", "positive_percentage", "negative_percentage",
                                           "avg_rating")})
    comp = ops.complaints_feed(labeled)
    complaint = melt(comp, "complaint", F.col("rank"), {"rating": F.col("rating")},
                     texts={"product_name": F.col("product_name"), "title": F.col("title"),
                            "snippet": F.col("snippet")})
    return dist.unionByName(keywords).unionByName(category).unionByName(complaint)


def _sentiment_sql() -> str:
    from tradelens.operators import sentiment as s

    return f"""
WITH d AS ({s.SENTIMENT_DISTRIBUTION_SQL}),
k AS ({s.SENTIMENT_KEYWORDS_SQL}),
c AS ({s.CATEGORY_SENTIMENT_SQL}),
f AS ({s.COMPLAINTS_FEED_SQL})
SELECT 'distribution' AS section, sentiment AS item, 'count' AS measure, CAST(count AS DOUBLE) AS value,
       NULL AS text_value FROM d
UNION ALL SELECT 'distribution', sentiment, 'percentage', percentage, NULL FROM d
UNION ALL SELECT 'keywords', sentiment || ':' || CAST(rank AS VARCHAR), 'word', CAST(count AS DOUBLE), word FROM k
UNION ALL SELECT 'category', category, 'total_reviews', CAST(total_reviews AS DOUBLE), NULL FROM c
UNION ALL SELECT 'category', category, 'positive_percentage', positive_percentage, NULL FROM c
UNION ALL SELECT 'category', category, 'negative_percentage', negative_percentage, NULL FROM c
UNION ALL SELECT 'category', category, 'avg_rating', avg_rating, NULL FROM c
UNION ALL SELECT 'complaint', CAST(rank AS VARCHAR), 'rating', rating, NULL FROM f
UNION ALL SELECT 'complaint', CAST(rank AS VARCHAR), 'product_name', NULL, product_name FROM f
UNION ALL SELECT 'complaint', CAST(rank AS VARCHAR), 'title', NULL, title FROM f
UNION ALL SELECT 'complaint', CAST(rank AS VARCHAR), 'snippet', NULL, snippet FROM f
"""


# Reference SQL (DuckDB dialect) over the raw review, lexicon and stop-word tables.
SENTIMENT_ANALYSIS_SQL = _sentiment_sql()
