"""Order lines over time: monthly trend, drivers of yearly change, and products
that are bought together.

Every stored line counts, exact repeats included, and groups are compared
exactly as stored.  Windows only run over aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import parse_month_first_date


def monthly_sales_trend(sales: DataFrame) -> DataFrame:
    """Sales and profit per calendar month, running profit, and growth in
    percent over the same month a year earlier.

    Lines without a valid date form a row with a null month, without running
    profit or growth.  Growth is null where the earlier month has no lines or
    no sales.
    """
    months = sales.groupBy(F.trunc(parse_month_first_date("order_date"), "month").alias("month")).agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"), F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"))
    months = months.withColumn("month_no", F.year("month") * 12 + F.month("month"))
    dated = F.col("month").isNotNull()
    by_month = Window.partitionBy(dated).orderBy("month_no")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.sum("sales").over(by_month.rangeBetween(-12, -12))
    return months.select(
        "month", "sales", "profit",
        F.when(dated, F.sum("profit").over(so_far)).alias("cumulative_profit"),
        F.when(dated & (before != 0), (F.col("sales") - before) / before * 100.0).alias("sales_growth_percentage"))


def sales_change_drivers(sales: DataFrame) -> DataFrame:
    """Each region and sub-category's change in sales from year to year, and
    its share in the total growth, for years that follow a year with lines.

    The largest fall of a year has rank 1.  Lines without a valid date are left
    out.
    """
    group = ["region", "sub_category"]
    dated = sales.withColumn("year", F.year(parse_month_first_date("order_date")).cast("long")).where("year is not null")
    totals = dated.groupBy("year", *group).agg(F.coalesce(F.sum("sales"), F.lit(0.0)).alias("total"))
    # A year's total counts for the year itself and as the next year's earlier one.
    sides = totals.select(*group, F.inline(F.array(
        F.struct("year", F.col("total").alias("sales"), F.lit(None).cast("double").alias("previous")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("sales"), F.col("total").alias("previous")))))
    changes = sides.groupBy("year", *group).agg(F.sum("sales").alias("now"), F.sum("previous").alias("before"))
    in_year = Window.partitionBy("year")
    changes = changes.withColumns({"now_rows": F.count("now").over(in_year), "before_rows": F.count("before").over(in_year),
                                   "before_total": F.sum("before").over(in_year)}).where("now_rows > 0 and before_rows > 0")
    changes = changes.withColumns({"sales": F.coalesce("now", F.lit(0.0)), "previous_sales": F.coalesce("before", F.lit(0.0))})
    changes = changes.withColumn("sales_change", F.col("sales") - F.col("previous_sales"))
    order = in_year.orderBy(F.col("sales_change").asc(), *(F.col(c).asc_nulls_first() for c in group))
    return changes.select(
        "year", *group, "sales", "previous_sales", "sales_change",
        F.when(F.col("before_total") != 0, F.col("sales_change") / F.col("before_total") * 100.0).alias("growth_points"),
        F.row_number().over(order).cast("long").alias("rank"))


def bought_together(sales: DataFrame, k: int = 5) -> DataFrame:
    """The k products most often found in the same orders as each product.

    ``confidence`` is the share of the product's orders that hold the partner,
    ``lift`` how much more often both meet than chance would have it.  Lines are
    shuffled once, as one row per order with its products.  Pairs are
    formed once per order and counted before they are mirrored, so a product
    in very many orders costs one partial row per partner and task.
    """
    # Lines without an order id share no order: by product, they count for it and form no pairs.
    loose = F.when(F.col("order_id").isNull(), F.col("product_id"))
    baskets = sales.groupBy("order_id", loose.alias("loose")).agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    pairs = baskets.select("products", F.posexplode("products").alias("at", "a")).select(
        "a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("b"))
    counts = pairs.groupBy("a", "b").agg(F.count("*").alias("orders_together"))
    mirrored = counts.select("orders_together", F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id")),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id")))))
    order = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "partner_id")
    best = mirrored.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= k)
    orders = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("orders"))
    best = best.join(orders, "product_id").join(
        orders.select(F.col("product_id").alias("partner_id"), F.col("orders").alias("partner_orders")), "partner_id")
    everything = sales.agg(F.count_distinct("order_id")).scalar()
    return best.select(
        "product_id", "rank", "partner_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("confidence"),
        (F.col("orders_together") * everything / (F.col("orders") * F.col("partner_orders"))).alias("lift"))


# Reference SQL (DuckDB dialect) over the raw ``order_lines`` table.

_DATED_SQL = """
SELECT *, coalesce(CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(order_date AS DATE) END,
                   CASE WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE) END) AS day
FROM order_lines
"""

MONTHLY_SALES_TREND_SQL = f"""
WITH m AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month, coalesce(sum(sales), 0.0) AS sales,
                  coalesce(sum(profit), 0.0) AS profit FROM ({_DATED_SQL}) d GROUP BY 1)
SELECT m.month, m.sales, m.profit,
       CASE WHEN m.month IS NOT NULL THEN (SELECT sum(e.profit) FROM m e WHERE e.month <= m.month) END AS cumulative_profit,
       (m.sales - p.sales) / nullif(p.sales, 0) * 100 AS sales_growth_percentage
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 YEAR
"""

SALES_CHANGE_DRIVERS_SQL = f"""
WITH t AS (SELECT CAST(year(day) AS BIGINT) AS year, region, sub_category, coalesce(sum(sales), 0.0) AS s
           FROM ({_DATED_SQL}) d WHERE day IS NOT NULL GROUP BY ALL),
y AS (SELECT a.year, b.total FROM (SELECT DISTINCT year FROM t) a
      JOIN (SELECT year, sum(s) AS total FROM t GROUP BY year) b ON b.year = a.year - 1),
g AS (SELECT DISTINCT y.year, y.total, t.region, t.sub_category FROM y JOIN t ON t.year IN (y.year, y.year - 1)),
c AS (SELECT g.*, coalesce(n.s, 0.0) AS sales, coalesce(p.s, 0.0) AS previous_sales
      FROM g LEFT JOIN t n ON n.year = g.year AND n.region IS NOT DISTINCT FROM g.region
                          AND n.sub_category IS NOT DISTINCT FROM g.sub_category
             LEFT JOIN t p ON p.year = g.year - 1 AND p.region IS NOT DISTINCT FROM g.region
                          AND p.sub_category IS NOT DISTINCT FROM g.sub_category)
SELECT year, region, sub_category, sales, previous_sales, sales - previous_sales AS sales_change,
       (sales - previous_sales) / nullif(total, 0) * 100 AS growth_points,
       CAST(row_number() OVER (PARTITION BY year ORDER BY sales - previous_sales, region NULLS FIRST,
                               sub_category NULLS FIRST) AS BIGINT) AS rank
FROM c
"""

BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
o AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, partner_id) AS rank FROM p)
SELECT r.product_id, CAST(rank AS BIGINT) AS rank, partner_id, CAST(together AS BIGINT) AS orders_together,
       together / o.n AS confidence,
       together / o.n / (q.n / (SELECT count(DISTINCT order_id) FROM b)) AS lift
FROM r JOIN o ON o.product_id = r.product_id JOIN o q ON q.product_id = r.partner_id WHERE rank <= 5
"""
