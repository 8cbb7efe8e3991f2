"""Retail order-line analytics: headline figures, breakdowns and rankings.

Every stored row counts, exact repeats included; group values are compared
exactly as stored (case and spaces matter) and a null group value forms its
own group.  All aggregates are partial-then-final, so a hot product or region
only costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seasonal weights for January..December.  They add up to 1.10 on purpose:
# the allocation spreads 110% of the total, as the dashboard always has.
SEASONAL_WEIGHTS = (0.07, 0.06, 0.08, 0.07, 0.09, 0.10, 0.08, 0.09, 0.11, 0.08, 0.12, 0.15)
MONTH_NAMES = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
PROFIT_MARGIN = 0.124


def sales_kpis(sales: DataFrame) -> DataFrame:
    """One row: total sales, profit and units, mean discount in percent and margin.

    The margin divides by total sales read as 1 when zero or null; any null
    result becomes 0, so empty input gives a row of zeros.
    """
    agg = sales.agg(
        F.sum("sales").alias("s"),
        F.sum("profit").alias("p"),
        F.sum("quantity").alias("q"),
        F.avg("discount").alias("d"),
    )
    s, p = F.col("s"), F.col("p")
    den = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
    return agg.select(
        F.coalesce(s, F.lit(0.0)).alias("total_sales"),
        F.coalesce(p, F.lit(0.0)).alias("total_profit"),
        F.coalesce(F.col("q").cast("long"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.col("d") * 100.0, F.lit(0.0)).alias("avg_discount_percentage"),
        F.coalesce(p / den * 100.0, F.lit(0.0)).alias("profit_margin"),
    )


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Summed sales and profit per region."""
    return sales.groupBy("region").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Summed sales and profit per category."""
    return sales.groupBy("category").agg(F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def fine_totals(sales: DataFrame) -> DataFrame:
    """Sums per (region, category, sub_category): a hash aggregate over the
    order lines whose result is small (a few thousand groups).

    Coarser breakdowns roll this up, so the one string minimum they need
    (least category of a sub-category) is taken over these few rows: a string
    aggregation buffer would otherwise force a sort-based aggregate over
    every order line.
    """
    return sales.groupBy("region", "category", "sub_category").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.sum("quantity").alias("q"),
        F.sum("discount").alias("ds"), F.count("discount").alias("dn"))


def _subcategory_totals(sales: DataFrame) -> DataFrame:
    fine = sales.groupBy("sub_category", "category").agg(
        F.sum("sales").alias("s"), F.sum("profit").alias("p"), F.sum("quantity").alias("q"))
    return fine.groupBy("sub_category").agg(
        F.min("category").alias("category"),
        F.sum("s").alias("sales"),
        F.sum("p").alias("profit"),
        F.sum("q").cast("long").alias("units"),
    )


def _rank_by_sales(df: DataFrame, sales_col: str = "sales") -> DataFrame:
    # One row per sub-category: a small, already aggregated input.
    w = Window.orderBy(F.col(sales_col).desc_nulls_last(), F.col("sub_category").asc_nulls_first())
    return df.withColumn("rank", F.row_number().over(w).cast("long"))


def sales_by_subcategory(sales: DataFrame, limit: int | None = None) -> DataFrame:
    """Per sub-category: its least category, summed sales, profit and units, and
    rank by sales (descending, nulls last, ties by sub-category)."""
    ranked = _rank_by_sales(_subcategory_totals(sales))
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= limit)
    return ranked.select("sub_category", "category", "sales", "profit", "units", "rank")


def best_subcategory(sales: DataFrame) -> DataFrame:
    """The sub-category ranked first by sales."""
    totals = _subcategory_totals(sales)
    top = totals.orderBy(F.col("sales").desc_nulls_last(), F.col("sub_category").asc_nulls_first()).limit(1)
    return top.select("category", "sub_category", F.col("sales").alias("total_sales"),
                      F.col("profit").alias("total_profit"))


def loss_making_subcategories(sales: DataFrame) -> DataFrame:
    """Sub-categories whose summed profit is below zero, worst first."""
    totals = sales.groupBy("sub_category").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
    losing = totals.where(F.col("total_profit") < 0)
    w = Window.orderBy(F.col("total_profit").asc(), F.col("sub_category").asc_nulls_first())
    return losing.withColumn("rank", F.row_number().over(w).cast("long"))


def least_profitable_region(sales: DataFrame) -> DataFrame:
    """The region with the least summed profit (groups with a profit sum only)."""
    totals = sales.groupBy("region").agg(
        F.sum("sales").alias("total_sales"), F.sum("profit").alias("total_profit"))
    return (totals.where(F.col("total_profit").isNotNull())
            .orderBy(F.col("total_profit").asc(), F.col("region").asc_nulls_first())
            .limit(1))


def seasonal_allocation(sales: DataFrame, weights=SEASONAL_WEIGHTS,
                        margin: float = PROFIT_MARGIN) -> DataFrame:
    """Spread total sales over twelve months by fixed weights (no dates read).

    profit = sales x margin, and cumulative_profit runs over months 1..m.
    """
    total = sales.agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("t"))
    months = F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("month_no"), F.lit(MONTH_NAMES[i]).alias("month"),
                 F.lit(float(w)).alias("weight"))
        for i, w in enumerate(weights)
    ])
    rows = total.select("t", F.inline(months))
    rows = rows.select("month_no", "month", (F.col("t") * F.col("weight")).alias("sales"))
    rows = rows.withColumn("profit", F.col("sales") * F.lit(margin))
    # Twelve rows derived from one aggregate: the window sees twelve rows only.
    w = Window.orderBy("month_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("cumulative_profit", F.sum("profit").over(w))


def dashboard_breakdowns(sales: DataFrame) -> DataFrame:
    """The dashboard's totals, region, category and sub-category aggregates
    from one scan: ``fine_totals`` rolled up with grouping sets."""
    return fine_totals(sales).groupingSets(
        [[], ["region"], ["category"], ["sub_category"]], "region", "category", "sub_category"
    ).agg(
        F.sum("s").alias("sales"),
        F.sum("p").alias("profit"),
        F.sum("q").alias("units"),
        (F.sum("ds") / F.sum("dn")).alias("avg_discount"),
        F.min("category").alias("min_category"),
        F.grouping_id().alias("gid"),
    )


# Reference SQL (DuckDB dialect) over the raw ``order_lines`` table, used by the
# tests to check the operators above.

SALES_KPIS_SQL = """
SELECT coalesce(sum(sales), 0.0) AS total_sales,
       coalesce(sum(profit), 0.0) AS total_profit,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_units,
       coalesce(avg(discount) * 100.0, 0.0) AS avg_discount_percentage,
       coalesce(sum(profit) / CASE WHEN sum(sales) IS NULL OR sum(sales) = 0 THEN 1.0 ELSE sum(sales) END
                * 100.0, 0.0) AS profit_margin
FROM order_lines
"""

SALES_BY_REGION_SQL = """
SELECT region, sum(sales) AS sales, sum(profit) AS profit FROM order_lines GROUP BY region
"""

SALES_BY_CATEGORY_SQL = """
SELECT category, sum(sales) AS sales, sum(profit) AS profit FROM order_lines GROUP BY category
"""

SALES_BY_SUBCATEGORY_SQL = """
SELECT sub_category, min(category) AS category, sum(sales) AS sales, sum(profit) AS profit,
       CAST(sum(quantity) AS BIGINT) AS units,
       CAST(row_number() OVER (ORDER BY sum(sales) DESC NULLS LAST, sub_category ASC NULLS FIRST) AS BIGINT) AS rank
FROM order_lines GROUP BY sub_category
"""

LOSS_MAKING_SUBCATEGORIES_SQL = """
SELECT sub_category, total_sales, total_profit,
       CAST(row_number() OVER (ORDER BY total_profit ASC, sub_category ASC NULLS FIRST) AS BIGINT) AS rank
FROM (SELECT sub_category, sum(sales) AS total_sales, sum(profit) AS total_profit
      FROM order_lines GROUP BY sub_category) g
WHERE total_profit < 0
"""

SEASONAL_ALLOCATION_SQL = """
WITH t AS (SELECT coalesce(sum(sales), 0.0) AS total FROM order_lines),
w(month_no, month, weight) AS (VALUES (1, 'Jan', 0.07), (2, 'Feb', 0.06), (3, 'Mar', 0.08), (4, 'Apr', 0.07),
     (5, 'May', 0.09), (6, 'Jun', 0.10), (7, 'Jul', 0.08), (8, 'Aug', 0.09), (9, 'Sep', 0.11),
     (10, 'Oct', 0.08), (11, 'Nov', 0.12), (12, 'Dec', 0.15))
SELECT CAST(month_no AS BIGINT) AS month_no, month, total * CAST(weight AS DOUBLE) AS sales,
       total * CAST(weight AS DOUBLE) * 0.124 AS profit,
       sum(total * CAST(weight AS DOUBLE) * 0.124) OVER (ORDER BY month_no) AS cumulative_profit
FROM t, w
"""

BEST_SUBCATEGORY_SQL = """
SELECT min(category) AS category, sub_category, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM order_lines GROUP BY sub_category
ORDER BY total_sales DESC NULLS LAST, sub_category ASC NULLS FIRST LIMIT 1
"""

LEAST_PROFITABLE_REGION_SQL = """
SELECT region, sum(sales) AS total_sales, sum(profit) AS total_profit
FROM order_lines GROUP BY region HAVING sum(profit) IS NOT NULL
ORDER BY total_profit ASC, region ASC NULLS FIRST LIMIT 1
"""
