"""Product catalog: number parsing, one row per product, search and rankings.

The stored review export repeats a product once per review batch; search,
rankings and recommendations work on the deduplicated catalog so that no
product is listed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.numbers import coerce_numeric, parse_amount

RUPEE = "₹"
DEFAULT_RATING = 4.0
RAW_COLUMNS = ("product_id", "product_name", "category", "discounted_price", "actual_price",
               "discount_percentage", "rating", "rating_count", "about_product", "user_id", "user_name",
               "review_id", "review_title", "review_content", "img_link")
LISTING_COLUMNS = ("product_id", "product_name", "category", "discounted_price", "actual_price", "rating",
                   "img_link")


def parsed_price(col: str):
    """A price with every rupee sign and comma removed; failures are 0.0."""
    return parse_amount(col, RUPEE, 0.0)


def parsed_rating(col: str = "rating"):
    """Rating text as a number; unparseable ratings count as 4.0."""
    return coerce_numeric(col, DEFAULT_RATING)


def parsed_rating_count(col: str = "rating_count"):
    return parse_amount(col, "", 0.0)


def parse_catalog_numbers(products: DataFrame) -> DataFrame:
    """Replace the four text number columns by their parsed values."""
    return products.withColumns({
        "discounted_price": parsed_price("discounted_price"),
        "actual_price": parsed_price("actual_price"),
        "rating": parsed_rating("rating"),
        "rating_count": parsed_rating_count("rating_count"),
    })


def product_catalog_clean(products: DataFrame) -> DataFrame:
    """Every stored row with prices, rating and rating count parsed."""
    return parse_catalog_numbers(products).select(
        "product_id", "review_id", "discounted_price", "actual_price", "rating", "rating_count")


def product_catalog_dedup(products: DataFrame, last: str = RAW_COLUMNS[-1]) -> DataFrame:
    """One raw row per product id: the least by the other columns in table
    order (code-point text order, nulls first).

    The least row's leading columns are also the least over those columns
    alone, so only the columns up to ``last`` are read and shuffled.

    ``min`` over a struct is a partial aggregate: a product repeated many
    times leaves each task as one row before the shuffle (Spark runs it
    sort-based, as the buffer holds strings).
    """
    rest = [c for c in RAW_COLUMNS[:RAW_COLUMNS.index(last) + 1] if c != "product_id"]
    first = products.groupBy("product_id").agg(F.min(F.struct(*rest)).alias("r"))
    return first.select("product_id", *[F.col("r")[c].alias(c) for c in rest])


def catalog(products: DataFrame, last: str = RAW_COLUMNS[-1]) -> DataFrame:
    """The deduplicated catalog with its numbers parsed, without the columns
    after ``last`` (``rating_count`` or a later one)."""
    return parse_catalog_numbers(product_catalog_dedup(products, last))


def _rank_rows(df: DataFrame, order, k: int | None) -> DataFrame:
    rows = df.orderBy(*order)
    if k is not None:
        rows = rows.limit(k)
    # At most k rows are ranked here.
    return rows.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_rated_products(cat: DataFrame, k: int = 10) -> DataFrame:
    """The k products with the highest rating, ties by product id."""
    order = [F.col("rating").desc(), F.col("product_id").asc()]
    return _rank_rows(cat, order, k).select("rank", *LISTING_COLUMNS)


def most_rated_product(cat: DataFrame) -> DataFrame:
    """The product with the highest rating count (not rating)."""
    return (cat.orderBy(F.col("rating_count").desc(), F.col("product_id").asc()).limit(1)
            .select("product_id", "product_name", "rating", "discounted_price"))


def product_matches(cat: DataFrame, query: str, regex: bool = False):
    """Whether the lower-cased name or category contains the lower-cased query
    as a literal substring (or matches it as a pattern when ``regex``)."""
    q = query.lower()
    name, category = F.lower(F.col("product_name")), F.lower(F.col("category"))
    if regex:
        return name.rlike(q) | category.rlike(q)
    needle = F.lit(q)
    return F.coalesce(name.contains(needle), F.lit(False)) | F.coalesce(category.contains(needle), F.lit(False))


def search_products(cat: DataFrame, query: str = "cable", limit: int = 10, regex: bool = False) -> DataFrame:
    """Products whose name or category contains ``query``, by product id; when
    nothing matches, the top-rated products instead.

    Both candidate lists are bounded by ``limit``; the fallback is kept only
    when the match list is empty, decided by a window over those few rows.
    """
    order = [F.col("product_id").asc()]
    matches = _rank_rows(cat.where(product_matches(cat, query, regex)), order, limit)
    matches = matches.select("rank", *LISTING_COLUMNS).withColumn("tier", F.lit(0))
    fallback = top_rated_products(cat, limit).withColumn("tier", F.lit(1))
    both = matches.unionByName(fallback)
    first_tier = F.min("tier").over(Window.partitionBy(F.lit(1)))
    return both.withColumn("keep", first_tier).where(F.col("tier") == F.col("keep")).select(
        "rank", *LISTING_COLUMNS)


# Reference SQL (DuckDB dialect) over the raw ``product_reviews`` table.

_NUM = "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _parse_sql(expr: str, default: str) -> str:
    t = f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"
    return f"coalesce(CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END, {default})"


PRODUCT_CATALOG_CLEAN_SQL = f"""
SELECT product_id, review_id,
       {_parse_sql("translate(discounted_price, '₹,', '')", "0.0")} AS discounted_price,
       {_parse_sql("translate(actual_price, '₹,', '')", "0.0")} AS actual_price,
       {_parse_sql("rating", "4.0")} AS rating,
       {_parse_sql("translate(rating_count, ',', '')", "0.0")} AS rating_count
FROM product_reviews
"""

PRODUCT_CATALOG_DEDUP_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY
    product_name NULLS FIRST, category NULLS FIRST, discounted_price NULLS FIRST, actual_price NULLS FIRST,
    discount_percentage NULLS FIRST, rating NULLS FIRST, rating_count NULLS FIRST, about_product NULLS FIRST,
    user_id NULLS FIRST, user_name NULLS FIRST, review_id NULLS FIRST, review_title NULLS FIRST,
    review_content NULLS FIRST, img_link NULLS FIRST) AS rn
  FROM product_reviews) WHERE rn = 1
"""

CATALOG_SQL = f"""
SELECT product_id, product_name, category,
       {_parse_sql("translate(discounted_price, '₹,', '')", "0.0")} AS discounted_price,
       {_parse_sql("translate(actual_price, '₹,', '')", "0.0")} AS actual_price,
       {_parse_sql("rating", "4.0")} AS rating,
       {_parse_sql("translate(rating_count, ',', '')", "0.0")} AS rating_count,
       about_product, img_link
FROM ({PRODUCT_CATALOG_DEDUP_SQL}) d
"""

TOP_RATED_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating DESC, product_id) AS BIGINT) AS rank,
       product_id, product_name, category, discounted_price, actual_price, rating, img_link
FROM ({CATALOG_SQL}) c ORDER BY rank LIMIT 10
"""

MOST_RATED_PRODUCT_SQL = f"""
SELECT product_id, product_name, rating, discounted_price
FROM ({CATALOG_SQL}) c ORDER BY rating_count DESC, product_id LIMIT 1
"""

PRODUCT_SEARCH_SQL = f"""
WITH c AS ({CATALOG_SQL}),
m AS (SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS rank,
             product_id, product_name, category, discounted_price, actual_price, rating, img_link
      FROM c WHERE coalesce(contains(lower(product_name), 'cable'), false)
                OR coalesce(contains(lower(category), 'cable'), false)
      ORDER BY rank LIMIT 10)
SELECT * FROM m
UNION ALL
SELECT * FROM ({TOP_RATED_PRODUCTS_SQL}) t WHERE NOT EXISTS (SELECT 1 FROM m)
"""
