"""Cross-domain insight tables: answers to analytics questions, executive
indicators and the action plan.

Each figure is computed once by the domain operators (aggregates over the
whole tables) and the few resulting rows are combined with ``unionByName``;
questions are matched to their intent's answer with a broadcast join on the
six-row answer table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.operators import campaigns as camp
from tradelens.operators import catalog as cat_ops
from tradelens.operators import churn as churn_ops
from tradelens.operators import forecasting as fc
from tradelens.operators import questions as q
from tradelens.operators import sales as sales_ops
from tradelens.operators import sentiment as sent

CROSS_SELL_RATING = 4.2
DISCOUNT_CAP_PERCENT = 10


@dataclass
class Sources:
    """The raw tables the insight tables read."""

    order_lines: DataFrame
    ad_campaigns: DataFrame
    subscribers: DataFrame
    store_weeks: DataFrame
    product_reviews: DataFrame
    polarity_lexicon: DataFrame | None = None


def _money(c: Column) -> Column:
    return F.concat(F.lit("$"), F.format_number(c, 2))


def _joined(parts: DataFrame, intent: str) -> DataFrame:
    """Concatenate the ``a`` texts of ``parts`` in ``o`` order into one answer row."""
    return parts.agg(F.concat_ws(" ", F.array_sort(F.collect_list(F.struct("o", "a")))["a"]).alias("answer")
                     ).select(F.lit(intent).alias("intent"), "answer")


def intent_answers(src: Sources) -> DataFrame:
    """One answer row per intent, ``intent, answer``."""
    best_sub = sales_ops.best_subcategory(src.order_lines)
    top_product = cat_ops.most_rated_product(cat_ops.catalog(src.product_reviews, last="rating_count"))
    best_text = best_sub.select(F.concat(
        F.lit("Best sub-category: "), F.coalesce(F.col("sub_category"), F.lit("(none)")),
        F.lit(" in "), F.coalesce(F.col("category"), F.lit("(none)")),
        F.lit(" with sales of "), _money(F.col("total_sales")),
        F.lit(" and profit of "), _money(F.col("total_profit")), F.lit(".")).alias("a"), F.lit(1).alias("o"))
    product_text = top_product.select(F.concat(
        F.lit("Most rated product: "), F.col("product_name"), F.lit(" (rating "),
        F.format_number(F.col("rating"), 1), F.lit(", "), _money(F.col("discounted_price")), F.lit(")."))
        .alias("a"), F.lit(2).alias("o"))
    best_product = _joined(best_text.unionByName(product_text), "best_product")

    bw = camp.best_worst_channel(src.ad_campaigns)
    roi_text = bw.select(F.concat(
        F.when(F.col("position") == "best", F.lit("Best channel: ")).otherwise(F.lit("Weakest channel: ")),
        F.col("channel"), F.lit(" (mean ROI "), F.format_number(F.col("avg_roi"), 2),
        F.lit(", conversion "), F.format_number(F.col("avg_conversion_rate"), 2), F.lit("%, "),
        F.format_number(F.col("total_clicks"), 0), F.lit(" clicks)."),
        F.when(F.col("position") == "best",
               F.lit(f" Shift {int(camp.BUDGET_SHIFT_PERCENT)}% of budget here."))
        .otherwise(F.lit(" Review its spend."))).alias("a"), F.col("position").alias("o"))
    campaign_roi = _joined(roi_text, "campaign_roi")

    losing = sales_ops.loss_making_subcategories(src.order_lines)
    loss_list = losing.agg(F.concat_ws("; ", F.transform(
        F.array_sort(F.collect_list(F.struct("rank", "sub_category", "total_profit"))),
        lambda s: F.concat(F.coalesce(s["sub_category"], F.lit("(none)")), F.lit(" "),
                           _money(s["total_profit"])))).alias("l"), F.count(F.lit(1)).alias("n"))
    region = sales_ops.least_profitable_region(src.order_lines)
    loss_text = loss_list.select(F.concat(
        F.lit("Loss-making sub-categories: "),
        F.when(F.col("n") > 0, F.col("l")).otherwise(F.lit("none")), F.lit(".")).alias("a"), F.lit(1).alias("o"))
    region_text = region.select(F.concat(
        F.lit("Least profitable region: "), F.coalesce(F.col("region"), F.lit("(none)")),
        F.lit(" with profit of "), _money(F.col("total_profit")), F.lit(".")).alias("a"), F.lit(2).alias("o"))
    losses_answer = _joined(loss_text.unionByName(region_text), "losses")

    base = churn_ops.churn_base_rate(src.subscribers).select(
        F.concat(F.lit("Churn rate is "), F.format_number(F.col("base_churn_rate"), 2),
                 F.lit("% of "), F.format_number(F.col("total_customers"), 0), F.lit(" subscribers.")).alias("a"),
        F.lit(1).alias("o"))
    drivers = churn_ops.churn_drivers(src.subscribers).select(
        F.concat(F.lit("Month-to-month churn is "), F.coalesce(F.format_number(F.col("m2m_churn_rate"), 2),
                                                               F.lit("n/a")),
                 F.lit("% against "), F.coalesce(F.format_number(F.col("one_year_churn_rate"), 2), F.lit("n/a")),
                 F.lit("% on one-year contracts; "),
                 F.coalesce(F.format_number(F.col("unprotected_share"), 2), F.lit("n/a")),
                 F.lit("% of churners had neither online security nor tech support.")).alias("a"),
        F.lit(2).alias("o"))
    churn = _joined(base.unionByName(drivers), "churn")

    series = fc.sales_series(src.store_weeks)
    insight = fc.forecast_insights(series, fc.trend_forecast(series))
    forecast_rows = insight.select(F.concat(
        F.lit("Forecast average weekly sales "), _money(F.col("forecasted_average")),
        F.lit(" against a historical "), _money(F.col("historical_average")), F.lit(" ("),
        F.coalesce(F.format_number(F.col("predicted_growth_percentage"), 2), F.lit("n/a")),
        F.lit("%, "), F.col("trend"), F.lit(").")).alias("a"))
    forecast = forecast_rows.agg(F.coalesce(F.max("a"), F.lit("Not enough weekly history to forecast."))
                                 .alias("answer")).select(F.lit("forecast").alias("intent"), "answer")

    help_row = best_sub.sparkSession.range(1).select(
        F.lit(q.FALLBACK_INTENT).alias("intent"),
        F.lit("Ask about best products, campaign ROI, losses, churn or the sales forecast.").alias("answer"))
    return (best_product.unionByName(campaign_roi).unionByName(losses_answer).unionByName(churn)
            .unionByName(forecast).unionByName(help_row))


def chat_answers(questions: DataFrame, src: Sources) -> DataFrame:
    """Every question with its intent and that intent's answer (computed once)."""
    classified = q.classify_questions(questions)
    # Six rows, one per intent.
    return classified.join(F.broadcast(intent_answers(src)), "intent", "left").select(
        "question_id", "intent", "answer")


def executive_kpis(src: Sources) -> DataFrame:
    """``category, indicator, value`` for revenue, profit, churn rate, mean ROI,
    forecast growth and the positive review share."""
    kpis = sales_ops.sales_kpis(src.order_lines)
    revenue = kpis.select(F.lit("sales").alias("category"), F.lit("total_revenue").alias("indicator"),
                          F.col("total_sales").alias("value"))
    profit = kpis.select(F.lit("sales").alias("category"), F.lit("total_profit").alias("indicator"),
                         F.col("total_profit").alias("value"))
    churn = churn_ops.churn_base_rate(src.subscribers).select(
        F.lit("customers").alias("category"), F.lit("churn_rate").alias("indicator"),
        F.col("base_churn_rate").alias("value"))
    roi = camp.campaign_totals(src.ad_campaigns).select(
        F.lit("marketing").alias("category"), F.lit("average_roi").alias("indicator"),
        F.col("overall_avg_roi").alias("value"))
    series = fc.sales_series(src.store_weeks)
    growth = fc.forecast_insights(series, fc.trend_forecast(series)).agg(
        F.max("predicted_growth_percentage").alias("value")).select(
        F.lit("forecast").alias("category"), F.lit("forecast_growth").alias("indicator"), "value")
    labeled = sent.label_reviews(sent.review_selection(src.product_reviews), src.polarity_lexicon)
    positive = sent.sentiment_distribution(labeled).where(F.col("sentiment") == "Positive").select(
        F.lit("reviews").alias("category"), F.lit("positive_share").alias("indicator"),
        F.col("percentage").alias("value"))
    return (revenue.unionByName(profit).unionByName(churn).unionByName(roi).unionByName(growth)
            .unionByName(positive))


def action_plan(src: Sources) -> DataFrame:
    """``action, subject, metric``: discount caps on loss-making sub-categories,
    budget shift and review, contract conversion, cross-selling."""
    caps = sales_ops.loss_making_subcategories(src.order_lines).select(
        F.lit("cap_discount").alias("action"), F.col("sub_category").alias("subject"),
        F.col("total_profit").alias("metric"))
    bw = camp.best_worst_channel(src.ad_campaigns).select(
        F.when(F.col("position") == "best", F.lit("shift_budget")).otherwise(F.lit("review_channel"))
        .alias("action"), F.col("channel").alias("subject"), F.col("avg_roi").alias("metric"))
    contract = F.lower(F.regexp_replace(F.col("contract"), r"^\s+|\s+$", ""))
    convert = src.subscribers.agg(F.count_if(contract == "month-to-month").cast("double").alias("metric")).select(
        F.lit("convert_contracts").alias("action"), F.lit("month-to-month").alias("subject"), "metric")
    catalog = cat_ops.catalog(src.product_reviews, last="rating_count")
    cross = catalog.agg(F.count_if(F.col("rating") >= CROSS_SELL_RATING).cast("double").alias("metric")).select(
        F.lit("cross_sell").alias("action"), F.lit(f"rating >= {CROSS_SELL_RATING}").alias("subject"), "metric")
    return caps.unionByName(bw).unionByName(convert).unionByName(cross)


def _action_plan_sql() -> str:
    from tradelens.operators.campaigns import BEST_WORST_CHANNEL_SQL
    from tradelens.operators.catalog import CATALOG_SQL
    from tradelens.operators.sales import LOSS_MAKING_SUBCATEGORIES_SQL

    return f"""
SELECT 'cap_discount' AS action, sub_category AS subject, total_profit AS metric
FROM ({LOSS_MAKING_SUBCATEGORIES_SQL}) l
UNION ALL
SELECT CASE WHEN position = 'best' THEN 'shift_budget' ELSE 'review_channel' END, channel, avg_roi
FROM ({BEST_WORST_CHANNEL_SQL}) b
UNION ALL
SELECT 'convert_contracts', 'month-to-month',
       CAST(count(*) FILTER (WHERE lower(regexp_replace(contract, '^\\s+|\\s+$', '', 'g')) = 'month-to-month')
            AS DOUBLE)
FROM subscribers
UNION ALL
SELECT 'cross_sell', 'rating >= 4.2', CAST(count(*) FILTER (WHERE rating >= 4.2) AS DOUBLE)
FROM ({CATALOG_SQL}) c
"""


# Reference SQL (DuckDB dialect) over the raw tables.
ACTION_PLAN_SQL = _action_plan_sql()


def _kpis_sql() -> str:
    from tradelens.operators.campaigns import CAMPAIGN_TOTALS_SQL
    from tradelens.operators.churn import CHURN_BASE_RATE_SQL
    from tradelens.operators.forecasting import FORECAST_INSIGHTS_SQL
    from tradelens.operators.sales import SALES_KPIS_SQL
    from tradelens.operators.sentiment import SENTIMENT_DISTRIBUTION_SQL

    return f"""
SELECT 'sales' AS category, 'total_revenue' AS indicator, total_sales AS value FROM ({SALES_KPIS_SQL}) k
UNION ALL SELECT 'sales', 'total_profit', total_profit FROM ({SALES_KPIS_SQL}) k
UNION ALL SELECT 'customers', 'churn_rate', base_churn_rate FROM ({CHURN_BASE_RATE_SQL}) c
UNION ALL SELECT 'marketing', 'average_roi', overall_avg_roi FROM ({CAMPAIGN_TOTALS_SQL}) t
UNION ALL SELECT 'forecast', 'forecast_growth', (SELECT max(predicted_growth_percentage) FROM ({FORECAST_INSIGHTS_SQL}) f)
UNION ALL SELECT 'reviews', 'positive_share', percentage FROM ({SENTIMENT_DISTRIBUTION_SQL}) d
          WHERE sentiment = 'Positive'
"""


EXECUTIVE_KPIS_SQL = _kpis_sql()
