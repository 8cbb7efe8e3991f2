"""Review sentiment: selection, lexicon polarity, labels and summaries.

Polarity is computed from a word lexicon: each polar word scores its
polarity, times the intensity of an intensifier directly before it, times
-0.5 when a negator directly precedes that phrase, clamped to [-1, 1]; a
review's polarity is the mean of its hits (0 without hits).

The lexicon, a list of words kept by hand, goes to every task as lookup tables,
so reviews are scored where they lie, without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.text import ASCII_KEYWORD, LETTER_RUN, WORD_RUN, with_ellipsis
from tradelens.operators.catalog import parsed_rating, parsed_rating_count

POSITIVE_THRESHOLD = 0.15
NEGATOR_FACTOR = -0.5
LABELS = ("Positive", "Neutral", "Negative")


def review_selection(products: DataFrame, limit: int | None = 500) -> DataFrame:
    """The ``limit`` stored rows with the highest parsed rating count (ties by
    product id, then review id), ranked 1..limit; null texts become ''.  Without
    a limit all rows are ranked, over as many tasks as the sort has."""
    rows = products.select(
        "product_id", "review_id", "product_name", "category", parsed_rating("rating").alias("rating"),
        F.coalesce(F.col("review_title"), F.lit("")).alias("review_title"),
        F.coalesce(F.col("review_content"), F.lit("")).alias("review_content"),
        parsed_rating_count("rating_count").alias("rating_count"),
    )
    order = [F.col("rating_count").desc(), F.col("product_id").asc_nulls_first(),
             F.col("review_id").asc_nulls_first(), F.col("review_content").asc(), F.col("review_title").asc()]
    if limit is None:
        ordered = rows.orderBy(*order)
        schema = "selection_rank long, " + ", ".join(f"{c} {kind}" for c, kind in ordered.dtypes)
        ranked = ordered.rdd.zipWithIndex().map(lambda x: (x[1] + 1, *x[0])).toDF(schema)
        return ranked.drop("rating_count").select("selection_rank", "product_id", "review_id", "product_name", "category", "rating",
                                                  "review_title", "review_content")
    top = rows.orderBy(*order).limit(limit)
    # At most ``limit`` rows are ranked here.
    ranked = top.withColumn("selection_rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("selection_rank", "product_id", "review_id", "product_name", "category", "rating",
                         "review_title", "review_content")


def score_polarity(df: DataFrame, lexicon: DataFrame, content: str = "review_content") -> DataFrame:
    """Add ``polarity`` (mean of the scored words, 0 without any) and ``hits``
    for the text in ``content``.  The lexicon goes to every task as lookup
    tables, so a word costs the same however long the lexicon is."""
    rows = lexicon.select("word", "polarity", "intensity", "kind").collect()
    polar = {r["word"]: r["polarity"] for r in rows if r["kind"] == "polar"}
    boosts = {r["word"]: r["intensity"] for r in rows if r["kind"] == "intensifier"}
    negators = {r["word"] for r in rows if r["kind"] == "negator"}
    shared = df.sparkSession.sparkContext.broadcast((polar, boosts, negators))

    @F.arrow_udf("polarity double, hits long")
    def score(texts: pa.Array) -> pa.Array:
        polar, boosts, negators = shared.value
        means, hits = [], []
        for words in texts.to_pylist():
            values = []
            for k, word in enumerate(words):
                value = polar.get(word)
                if value is None:
                    continue
                boost = boosts.get(words[k - 1]) if k else None
                before = k - 1 if boost is None else k - 2
                value *= 1.0 if boost is None else boost
                if before >= 0 and words[before] in negators:
                    value *= NEGATOR_FACTOR
                values.append(max(-1.0, min(1.0, value)))
            means.append(sum(values) / len(values) if values else 0.0)
            hits.append(len(values))
        return pa.StructArray.from_arrays([pa.array(means, pa.float64()), pa.array(hits, pa.int64())], names=["polarity", "hits"])

    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(content), F.lit(""))), F.lit(LETTER_RUN), 0)
    scored = df.withColumn("_score", score(words))
    return scored.withColumns({"polarity": F.col("_score.polarity"), "hits": F.col("_score.hits")}).drop("_score")


def sentiment_label(polarity: Column, threshold: float = POSITIVE_THRESHOLD) -> Column:
    """Positive above ``threshold``, Negative below ``-threshold``, else Neutral
    (compared after rounding to 12 decimals, so 0.1 + 0.05 is not above 0.15)."""
    p = F.round(polarity, 12)
    return (F.when(p > threshold, F.lit("Positive"))
            .when(p < -threshold, F.lit("Negative"))
            .otherwise(F.lit("Neutral")))


def review_polarity(selected: DataFrame, lexicon: DataFrame) -> DataFrame:
    return score_polarity(selected, lexicon).select("selection_rank", "product_id", "polarity", "hits")


def label_reviews(selected: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Selected reviews with ``polarity``, ``hits`` and ``sentiment``."""
    scored = score_polarity(selected, lexicon)
    return scored.withColumn("sentiment", sentiment_label(F.col("polarity")))


def sentiment_labels(labeled: DataFrame) -> DataFrame:
    return labeled.select("selection_rank", "polarity", "sentiment")


def sentiment_distribution(labeled: DataFrame) -> DataFrame:
    """Exactly three rows: count and share of each label, zeros included."""
    counts = labeled.agg(F.count(F.lit(1)).alias("n"),
                         *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS])
    rows = F.array(*[F.struct(F.lit(lab).alias("sentiment"), F.col(lab).cast("long").alias("count"))
                     for lab in LABELS])
    out = counts.select("n", F.inline(rows))
    pct = F.when(F.col("n") > 0, F.col("count") * 100.0 / F.col("n")).otherwise(F.lit(0.0))
    return out.select("sentiment", "count", pct.alias("percentage"))


def sentiment_keywords(labeled: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent keywords of Positive and of Negative reviews:
    whole lower-cased words of 3-15 ASCII letters, stop words removed."""
    polar = labeled.where(F.col("sentiment").isin("Positive", "Negative"))
    words = polar.select("sentiment", F.explode(F.regexp_extract_all(
        F.lower(F.col("review_content")), F.lit(WORD_RUN), 0)).alias("word"))
    words = words.where(F.col("word").rlike(ASCII_KEYWORD))
    words = words.join(stop_words.select("word"), "word", "left_anti")
    counts = words.groupBy("sentiment", "word").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("sentiment").orderBy(F.col("count").desc(), F.col("word").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
            .select("sentiment", "rank", "word", "count"))


def root_category(col: str = "category") -> Column:
    """Text before the first ``|`` (all of it without one); null is ``Other``."""
    return F.coalesce(F.substring_index(F.col(col), "|", 1), F.lit("Other"))


def category_sentiment(labeled: DataFrame, k: int = 5) -> DataFrame:
    """Per root category: review count, positive and negative shares and mean
    rating; the k roots with most reviews (ties by name)."""
    per_root = labeled.groupBy(root_category().alias("category")).agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.count_if(F.col("sentiment") == "Positive").alias("pos"),
        F.count_if(F.col("sentiment") == "Negative").alias("neg"),
        F.avg("rating").alias("avg_rating"),
    )
    order = [F.col("total_reviews").desc(), F.col("category").asc()]
    top = per_root.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), "category",
        F.col("total_reviews").cast("long").alias("total_reviews"),
        (F.col("pos") * 100.0 / F.col("total_reviews")).alias("positive_percentage"),
        (F.col("neg") * 100.0 / F.col("total_reviews")).alias("negative_percentage"),
        "avg_rating",
    )


def complaints_feed(labeled: DataFrame, k: int = 5) -> DataFrame:
    """The first k Negative reviews in selection order, with shortened texts."""
    neg = labeled.where(F.col("sentiment") == "Negative").orderBy("selection_rank").limit(k)
    return neg.select(
        F.row_number().over(Window.orderBy("selection_rank")).cast("long").alias("rank"),
        with_ellipsis("product_name", 60).alias("product_name"), "rating",
        F.col("review_title").alias("title"), with_ellipsis("review_content", 120).alias("snippet"),
    )


def review_sentiment_full(products: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Polarity and label of every stored review row."""
    rows = products.select("product_id", "review_id",
                           F.coalesce(F.col("review_content"), F.lit("")).alias("review_content"))
    scored = score_polarity(rows, lexicon)
    return scored.select("product_id", "review_id", "polarity",
                         sentiment_label(F.col("polarity")).alias("sentiment"))


# Reference SQL (DuckDB dialect) over the raw ``product_reviews`` table.

_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parse_sql(expr: str, default: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"coalesce(CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END, {default})"


REVIEW_SELECTION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, product_id NULLS FIRST, review_id NULLS FIRST,
                                      review_content, review_title) AS BIGINT) AS selection_rank,
       product_id, review_id, product_name, category, rating, review_title, review_content
FROM (SELECT product_id, review_id, product_name, category, {_parse_sql("rating", "4.0")} AS rating,
             coalesce(review_title, '') AS review_title, coalesce(review_content, '') AS review_content,
             {_parse_sql("translate(rating_count, ',', '')", "0.0")} AS rating_count
      FROM product_reviews) r
ORDER BY selection_rank LIMIT 500
"""

_LABEL_SQL = ("CASE WHEN round(polarity, 12) > 0.15 THEN 'Positive' WHEN round(polarity, 12) < -0.15 "
              "THEN 'Negative' ELSE 'Neutral' END")


def _polarity_sql(rows_sql: str, key: str) -> str:
    """Polarity per row of ``rows_sql`` (which has ``key`` and ``review_content``)."""
    return f"""
WITH src AS ({rows_sql}),
tok AS (SELECT {key}, unnest(t) AS token, generate_subscripts(t, 1) AS pos
        FROM (SELECT {key}, regexp_extract_all(lower(coalesce(review_content, '')), '\\pL+') AS t FROM src) x),
tagged AS (SELECT tok.*, l.kind, l.polarity, l.intensity FROM tok LEFT JOIN polarity_lexicon l ON l.word = tok.token),
w AS (SELECT *, lag(kind, 1) OVER (PARTITION BY {key} ORDER BY pos) AS k1,
             lag(intensity, 1) OVER (PARTITION BY {key} ORDER BY pos) AS i1,
             lag(kind, 2) OVER (PARTITION BY {key} ORDER BY pos) AS k2 FROM tagged),
v AS (SELECT {key}, CASE WHEN kind = 'polar' THEN greatest(-1.0, least(1.0,
             polarity * CASE WHEN k1 = 'intensifier' THEN i1 ELSE 1.0 END
             * CASE WHEN CASE WHEN k1 = 'intensifier' THEN k2 ELSE k1 END = 'negator' THEN -0.5 ELSE 1.0 END)) END AS val
      FROM w),
agg AS (SELECT {key}, coalesce(avg(val), 0.0) AS polarity, CAST(count(val) AS BIGINT) AS hits FROM v GROUP BY {key})
SELECT src.*, coalesce(agg.polarity, 0.0) AS polarity, coalesce(agg.hits, 0) AS hits
FROM src LEFT JOIN agg ON src.{key} = agg.{key}
"""


_LABELED_SQL = f"SELECT *, {_LABEL_SQL} AS sentiment FROM ({_polarity_sql(REVIEW_SELECTION_SQL, 'selection_rank')}) p"

REVIEW_POLARITY_SQL = f"SELECT selection_rank, product_id, polarity, hits FROM ({_LABELED_SQL}) l"

SENTIMENT_LABELS_SQL = f"SELECT selection_rank, polarity, sentiment FROM ({_LABELED_SQL}) l"

SENTIMENT_DISTRIBUTION_SQL = f"""
WITH l AS ({_LABELED_SQL}), n AS (SELECT count(*) AS n FROM l),
s(sentiment, o) AS (VALUES ('Positive', 1), ('Neutral', 2), ('Negative', 3))
SELECT s.sentiment, CAST(count(l.sentiment) AS BIGINT) AS count,
       CASE WHEN max(n.n) > 0 THEN count(l.sentiment) * 100.0 / max(n.n) ELSE 0.0 END AS percentage
FROM s CROSS JOIN n LEFT JOIN l ON l.sentiment = s.sentiment GROUP BY s.sentiment, s.o
"""

SENTIMENT_KEYWORDS_SQL = f"""
WITH l AS ({_LABELED_SQL}),
w AS (SELECT sentiment, unnest(regexp_extract_all(lower(review_content), '[\\pL\\pN_]+')) AS word
      FROM l WHERE sentiment IN ('Positive', 'Negative')),
c AS (SELECT sentiment, word, count(*) AS count FROM w
      WHERE regexp_matches(word, '^[a-z]{{3,15}}$')
        AND word NOT IN (SELECT word FROM stop_words WHERE list = 'keywords')
      GROUP BY sentiment, word),
r AS (SELECT sentiment, CAST(row_number() OVER (PARTITION BY sentiment ORDER BY count DESC, word) AS BIGINT) AS rank,
             word, CAST(count AS BIGINT) AS count FROM c)
SELECT * FROM r WHERE rank <= 10
"""

CATEGORY_SENTIMENT_SQL = f"""
WITH l AS ({_LABELED_SQL}),
g AS (SELECT coalesce(split_part(category, '|', 1), 'Other') AS category, count(*) AS total_reviews,
             count(*) FILTER (WHERE sentiment = 'Positive') AS pos,
             count(*) FILTER (WHERE sentiment = 'Negative') AS neg, avg(rating) AS avg_rating
      FROM l GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, category) AS BIGINT) AS rank, category,
       CAST(total_reviews AS BIGINT) AS total_reviews, pos * 100.0 / total_reviews AS positive_percentage,
       neg * 100.0 / total_reviews AS negative_percentage, avg_rating
FROM g ORDER BY rank LIMIT 5
"""

COMPLAINTS_FEED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY selection_rank) AS BIGINT) AS rank,
       substr(coalesce(product_name, ''), 1, 60) || '...' AS product_name, rating, review_title AS title,
       substr(review_content, 1, 120) || '...' AS snippet
FROM ({_LABELED_SQL}) l WHERE sentiment = 'Negative' ORDER BY selection_rank LIMIT 5
"""

REVIEW_SENTIMENT_FULL_SQL = f"""
SELECT product_id, review_id, polarity, {_LABEL_SQL} AS sentiment
FROM ({_polarity_sql("SELECT row_number() OVER () AS _row, product_id, review_id, review_content FROM product_reviews", "_row")}) p
"""
