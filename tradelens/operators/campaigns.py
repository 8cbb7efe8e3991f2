"""Advertising campaign analytics.

Campaign rows are the stored rows, repeated campaign ids included, with the
text acquisition cost parsed.  Channels are compared exactly as stored and
rows without a channel are left out of per-channel figures only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.hashing import uniform_between
from tradelens.functions.numbers import parse_amount, ratio_or_one

BUDGET_SHIFT_PERCENT = 15.0
PLACEHOLDER_ROI_RANGE = (1.2, 5.8)


def ctr(clicks="clicks", impressions="impressions"):
    """Click-through rate in percent, 0 impressions read as 1 (may exceed 100)."""
    return ratio_or_one(clicks, impressions) * 100.0


def parsed_cost(col="acquisition_cost"):
    """Acquisition cost with every ``$`` and ``,`` removed; failures are 0.0."""
    return parse_amount(col, "$", 0.0)


def campaign_cost_clean(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id",
        F.col("acquisition_cost").alias("acquisition_cost_raw"),
        parsed_cost().alias("acquisition_cost"),
    )


def campaign_ctr(campaigns: DataFrame) -> DataFrame:
    return campaigns.select("campaign_id", "clicks", "impressions", ctr().alias("ctr"))


def channel_performance(campaigns: DataFrame) -> DataFrame:
    """Per channel: mean ROI, conversion (x100), mean row CTR, mean cost, total
    clicks and impressions; ranked by mean ROI (nulls last, ties by channel)."""
    per_channel = (
        campaigns.where(F.col("channel_used").isNotNull())
        .groupBy(F.col("channel_used").alias("channel"))
        .agg(
            F.avg("roi").alias("avg_roi"),
            (F.avg("conversion_rate") * 100.0).alias("avg_conversion_rate"),
            F.avg(ctr()).alias("avg_ctr"),
            F.avg(parsed_cost()).alias("avg_acquisition_cost"),
            F.sum("clicks").cast("long").alias("total_clicks"),
            F.sum("impressions").cast("long").alias("total_impressions"),
        )
    )
    # One row per channel: the ranking window runs over the aggregate only.
    w = Window.orderBy(F.col("avg_roi").desc_nulls_last(), F.col("channel").asc())
    return per_channel.withColumn("rank", F.row_number().over(w).cast("long"))


def campaign_totals(campaigns: DataFrame) -> DataFrame:
    return campaigns.agg(
        F.count(F.lit(1)).cast("long").alias("total_campaigns"),
        F.avg("roi").alias("overall_avg_roi"),
        (F.avg("conversion_rate") * 100.0).alias("overall_avg_conversion"),
    )


def _campaign_rows(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        "campaign_id", "company", F.col("channel_used").alias("channel"),
        F.col("campaign_goal").alias("goal"), "roi",
        (F.col("conversion_rate") * 100.0).alias("conversion_rate"),
        ctr().alias("ctr"), parsed_cost().alias("acquisition_cost"),
    )


def _ranked(rows: DataFrame, order, k: int) -> DataFrame:
    top = rows.orderBy(*order).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast("long")).select(
        "rank", "campaign_id", "company", "channel", "goal", "roi", "conversion_rate", "ctr",
        "acquisition_cost")


def top_campaigns(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the highest ROI (nulls last, ties by id then conversion)."""
    order = [F.col("roi").desc_nulls_last(), F.col("campaign_id").asc(),
             F.col("conversion_rate").asc_nulls_last(), F.col("ctr").asc_nulls_last(),
             F.col("acquisition_cost").asc_nulls_last()]
    return _ranked(_campaign_rows(campaigns), order, k)


def bottom_campaigns(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """The k rows with the lowest ROI (nulls last, ties by id)."""
    order = [F.col("roi").asc_nulls_last(), F.col("campaign_id").asc(),
             F.col("conversion_rate").asc_nulls_last(), F.col("ctr").asc_nulls_last(),
             F.col("acquisition_cost").asc_nulls_last()]
    return _ranked(_campaign_rows(campaigns), order, k)


def best_worst_channel(campaigns: DataFrame, performance: DataFrame | None = None) -> DataFrame:
    """The first- and last-ranked channels of ``channel_performance`` (one
    channel gives both rows)."""
    perf = performance if performance is not None else channel_performance(campaigns)
    # One row per channel: the last rank is a window over the aggregate.
    ranked = perf.withColumn("_last", F.max("rank").over(Window.partitionBy(F.lit(1))))
    positions = F.filter(F.array(F.when(F.col("rank") == 1, F.lit("best")),
                                 F.when(F.col("rank") == F.col("_last"), F.lit("worst"))), lambda p: p.isNotNull())
    return ranked.select(F.explode(positions).alias("position"), "channel", "avg_roi", "avg_conversion_rate",
                         "total_clicks")


def budget_recommendations(campaigns: DataFrame, shift: float = BUDGET_SHIFT_PERCENT,
                           best_worst: DataFrame | None = None) -> DataFrame:
    """Move ``shift`` percent of budget to the best channel; review the worst."""
    bw = best_worst if best_worst is not None else best_worst_channel(campaigns)
    best = F.col("position") == "best"
    return bw.select(
        F.when(best, F.lit("shift_budget")).otherwise(F.lit("review_channel")).alias("action"),
        "channel", "avg_roi",
        F.when(best, F.lit(float(shift))).otherwise(F.lit(None).cast("double")).alias("shift_percentage"),
    )


def fill_placeholder_roi(campaigns: DataFrame, key: str | Column = "campaign_id", seed: int = 42) -> DataFrame:
    """Give rows without an ROI a repeatable stand-in from [1.2, 5.8), keyed by
    ``key`` and ``seed``, and flag it in ``roi_is_synthetic``."""
    low, high = PLACEHOLDER_ROI_RANGE
    missing = F.col("roi").isNull()
    return campaigns.withColumn("roi_is_synthetic", missing).withColumn(
        "roi", F.when(missing, uniform_between(low, high, key, seed=seed)).otherwise(F.col("roi")))


def placeholder_roi(campaigns: DataFrame, seed: int = 42) -> DataFrame:
    return fill_placeholder_roi(campaigns, seed=seed).select("campaign_id", "roi", "roi_is_synthetic")


# Reference SQL (DuckDB dialect) over the raw ``ad_campaigns`` table, used by
# the tests to check the operators above.

_COST_SQL = """coalesce(CASE WHEN regexp_matches(regexp_replace(translate(acquisition_cost, '$,', ''),
    '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
    THEN TRY_CAST(regexp_replace(translate(acquisition_cost, '$,', ''), '^\\s+|\\s+$', '', 'g') AS DOUBLE)
    END, 0.0)"""
_CTR_SQL = "CAST(clicks AS DOUBLE) / CASE WHEN impressions = 0 THEN 1 ELSE impressions END * 100.0"

CAMPAIGN_COST_CLEAN_SQL = f"""
SELECT campaign_id, acquisition_cost AS acquisition_cost_raw, {_COST_SQL} AS acquisition_cost
FROM ad_campaigns
"""

CAMPAIGN_CTR_SQL = f"""
SELECT campaign_id, clicks, impressions, {_CTR_SQL} AS ctr FROM ad_campaigns
"""

CHANNEL_PERFORMANCE_SQL = f"""
SELECT channel_used AS channel, avg(roi) AS avg_roi, avg(conversion_rate) * 100.0 AS avg_conversion_rate,
       avg({_CTR_SQL}) AS avg_ctr, avg({_COST_SQL}) AS avg_acquisition_cost,
       CAST(sum(clicks) AS BIGINT) AS total_clicks, CAST(sum(impressions) AS BIGINT) AS total_impressions,
       CAST(row_number() OVER (ORDER BY avg(roi) DESC NULLS LAST, channel_used ASC) AS BIGINT) AS rank
FROM ad_campaigns WHERE channel_used IS NOT NULL GROUP BY channel_used
"""

CAMPAIGN_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_campaigns, avg(roi) AS overall_avg_roi,
       avg(conversion_rate) * 100.0 AS overall_avg_conversion
FROM ad_campaigns
"""

_CAMPAIGN_ROWS_SQL = f"""SELECT campaign_id, company, channel_used AS channel, campaign_goal AS goal, roi,
       conversion_rate * 100.0 AS conversion_rate, {_CTR_SQL} AS ctr, {_COST_SQL} AS acquisition_cost
FROM ad_campaigns"""

TOP_CAMPAIGNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY roi DESC NULLS LAST, campaign_id, conversion_rate NULLS LAST,
       ctr NULLS LAST, acquisition_cost NULLS LAST) AS BIGINT) AS rank, *
FROM ({_CAMPAIGN_ROWS_SQL}) c
ORDER BY rank LIMIT 5
"""

BOTTOM_CAMPAIGNS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY roi ASC NULLS LAST, campaign_id, conversion_rate NULLS LAST,
       ctr NULLS LAST, acquisition_cost NULLS LAST) AS BIGINT) AS rank, *
FROM ({_CAMPAIGN_ROWS_SQL}) c
ORDER BY rank LIMIT 5
"""

BEST_WORST_CHANNEL_SQL = f"""
WITH p AS ({CHANNEL_PERFORMANCE_SQL})
SELECT 'best' AS position, channel, avg_roi, avg_conversion_rate, total_clicks FROM p WHERE rank = 1
UNION ALL
SELECT 'worst', channel, avg_roi, avg_conversion_rate, total_clicks FROM p WHERE rank = (SELECT max(rank) FROM p)
"""

BUDGET_RECOMMENDATIONS_SQL = f"""
WITH b AS ({BEST_WORST_CHANNEL_SQL})
SELECT CASE WHEN position = 'best' THEN 'shift_budget' ELSE 'review_channel' END AS action, channel, avg_roi,
       CASE WHEN position = 'best' THEN 15.0 END AS shift_percentage
FROM b
"""
