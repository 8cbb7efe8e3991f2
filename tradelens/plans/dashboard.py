"""The sales dashboard as one long table.

Totals, region, category and sub-category figures come from a single
grouping-sets aggregate over the order lines (one scan, one shuffle).  The
aggregate holds one row per group, so it is cached and every section reads
the cached rows; without that, each union branch would prune columns
differently and rescan the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.operators import sales as ops
from tradelens.operators.reshape import melt

# grouping_id() values for the sets (), (region), (category), (sub_category)
# over the columns (region, category, sub_category).
_TOTAL, _REGION, _CATEGORY, _SUBCATEGORY = 7, 3, 5, 6


def sales_dashboard(sales: DataFrame) -> DataFrame:
    """Sections ``kpi``, ``region``, ``category``, ``subcategory`` and ``month``
    melted to ``section, label, measure, value, text_value``."""
    b = ops.dashboard_breakdowns(sales).cache()
    gid = F.col("gid")

    totals = b.where(gid == _TOTAL).agg(
        F.first("sales").alias("s"), F.first("profit").alias("p"),
        F.first("units").alias("q"), F.first("avg_discount").alias("d"))
    s, p = F.col("s"), F.col("p")
    den = F.when(s.isNull() | (s == 0), F.lit(1.0)).otherwise(s)
    kpi = totals.select(
        F.coalesce(s, F.lit(0.0)).alias("total_sales"),
        F.coalesce(p, F.lit(0.0)).alias("total_profit"),
        F.coalesce(F.col("q"), F.lit(0)).cast("long").alias("total_units"),
        F.coalesce(F.col("d") * 100.0, F.lit(0.0)).alias("avg_discount_percentage"),
        F.coalesce(p / den * 100.0, F.lit(0.0)).alias("profit_margin"),
    )
    kpi_rows = melt(kpi, "kpi", None, {c: F.col(c) for c in kpi.columns}, item_name="label")

    region = melt(b.where(gid == _REGION), "region", F.col("region"),
                  {"sales": F.col("sales"), "profit": F.col("profit")}, item_name="label")
    category = melt(b.where(gid == _CATEGORY), "category", F.col("category"),
                    {"sales": F.col("sales"), "profit": F.col("profit")}, item_name="label")

    subs = b.where(gid == _SUBCATEGORY)
    w = Window.orderBy(F.col("sales").desc_nulls_last(), F.col("sub_category").asc_nulls_first())
    subs = subs.withColumn("rank", F.row_number().over(w))
    subcategory = melt(subs, "subcategory", F.col("sub_category"),
                       {"sales": F.col("sales"), "profit": F.col("profit"),
                        "units": F.col("units"), "rank": F.col("rank")},
                       texts={"sales": F.col("min_category")}, item_name="label")

    months = ops.seasonal_allocation(kpi.select(F.col("total_sales").alias("sales")))
    month = melt(months, "month", F.col("month"),
                 {"sales": F.col("sales"), "profit": F.col("profit"),
                  "cumulative_profit": F.col("cumulative_profit")}, item_name="label")

    return kpi_rows.unionByName(region).unionByName(category).unionByName(subcategory).unionByName(month)


def _dashboard_sql() -> str:
    from tradelens.operators import sales as s

    return f"""
WITH k AS ({s.SALES_KPIS_SQL}),
r AS ({s.SALES_BY_REGION_SQL}),
c AS ({s.SALES_BY_CATEGORY_SQL}),
sc AS ({s.SALES_BY_SUBCATEGORY_SQL}),
m AS ({s.SEASONAL_ALLOCATION_SQL})
SELECT 'kpi' AS section, NULL AS label, measure, value, NULL AS text_value
FROM (UNPIVOT (SELECT CAST(total_sales AS DOUBLE) AS total_sales, CAST(total_profit AS DOUBLE) AS total_profit,
                      CAST(total_units AS DOUBLE) AS total_units,
                      CAST(avg_discount_percentage AS DOUBLE) AS avg_discount_percentage,
                      CAST(profit_margin AS DOUBLE) AS profit_margin FROM k)
      ON total_sales, total_profit, total_units, avg_discount_percentage, profit_margin
      INTO NAME measure VALUE value)
UNION ALL SELECT 'region', region, 'sales', sales, NULL FROM r
UNION ALL SELECT 'region', region, 'profit', profit, NULL FROM r
UNION ALL SELECT 'category', category, 'sales', sales, NULL FROM c
UNION ALL SELECT 'category', category, 'profit', profit, NULL FROM c
UNION ALL SELECT 'subcategory', sub_category, 'sales', sales, category FROM sc
UNION ALL SELECT 'subcategory', sub_category, 'profit', profit, NULL FROM sc
UNION ALL SELECT 'subcategory', sub_category, 'units', CAST(units AS DOUBLE), NULL FROM sc
UNION ALL SELECT 'subcategory', sub_category, 'rank', CAST(rank AS DOUBLE), NULL FROM sc
UNION ALL SELECT 'month', month, 'sales', sales, NULL FROM m
UNION ALL SELECT 'month', month, 'profit', profit, NULL FROM m
UNION ALL SELECT 'month', month, 'cumulative_profit', cumulative_profit, NULL FROM m
"""


# Reference SQL (DuckDB dialect) over the raw ``order_lines`` table.
SALES_DASHBOARD_SQL = _dashboard_sql()
