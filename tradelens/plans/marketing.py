"""The whole campaign analysis as one long table.

The channel aggregate (one row per channel) is cached and feeds the channel
section, the best/worst channels and the budget advice; the top and bottom
lists are bounded top-k scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import campaigns as ops
from tradelens.operators.reshape import melt


def marketing_analysis(campaigns: DataFrame) -> DataFrame:
    """Sections ``channel``, ``top``, ``bottom``, ``totals`` and ``advice`` as
    ``section, item, measure, value, text_value``."""
    perf = ops.channel_performance(campaigns).cache()
    channel = melt(perf, "channel", F.col("channel"),
                   {c: F.col(c) for c in ("avg_roi", "avg_conversion_rate", "avg_ctr",
                                          "avg_acquisition_cost", "total_clicks",
                                          "total_impressions", "rank")})
    measures = ("campaign_id", "roi", "conversion_rate", "ctr", "acquisition_cost")
    top = melt(ops.top_campaigns(campaigns), "top", F.col("rank"),
               {c: F.col(c) for c in measures}, row_text=F.col("channel"))
    bottom = melt(ops.bottom_campaigns(campaigns), "bottom", F.col("rank"),
                  {c: F.col(c) for c in measures}, row_text=F.col("channel"))
    totals_df = ops.campaign_totals(campaigns)
    totals = melt(totals_df, "totals", None, {c: F.col(c) for c in totals_df.columns})
    advice_df = ops.budget_recommendations(campaigns, best_worst=ops.best_worst_channel(campaigns, perf))
    advice = melt(advice_df, "advice", F.col("action"),
                  {"avg_roi": F.col("avg_roi"), "shift_percentage": F.col("shift_percentage")},
                  row_text=F.col("channel"))
    return channel.unionByName(top).unionByName(bottom).unionByName(totals).unionByName(advice)


def _marketing_sql() -> str:
    from tradelens.operators import campaigns as c

    def rows(section: str, table: str) -> str:
        return " UNION ALL ".join(
            f"SELECT '{section}' AS section, CAST(rank AS VARCHAR) AS item, '{m}' AS measure, "
            f"CAST({m} AS DOUBLE) AS value, channel AS text_value FROM {table}"
            for m in ("campaign_id", "roi", "conversion_rate", "ctr", "acquisition_cost"))

    channel = " UNION ALL ".join(
        f"SELECT 'channel', channel, '{m}', CAST({m} AS DOUBLE), NULL FROM p"
        for m in ("avg_roi", "avg_conversion_rate", "avg_ctr", "avg_acquisition_cost", "total_clicks",
                  "total_impressions", "rank"))
    totals = " UNION ALL ".join(
        f"SELECT 'totals', NULL, '{m}', CAST({m} AS DOUBLE), NULL FROM tot"
        for m in ("total_campaigns", "overall_avg_roi", "overall_avg_conversion"))
    return f"""
WITH p AS ({c.CHANNEL_PERFORMANCE_SQL}),
t AS ({c.TOP_CAMPAIGNS_SQL}),
b AS ({c.BOTTOM_CAMPAIGNS_SQL}),
tot AS ({c.CAMPAIGN_TOTALS_SQL}),
a AS ({c.BUDGET_RECOMMENDATIONS_SQL})
{channel}
UNION ALL {rows('top', 't')}
UNION ALL {rows('bottom', 'b')}
UNION ALL {totals}
UNION ALL SELECT 'advice', action, 'avg_roi', avg_roi, channel FROM a
UNION ALL SELECT 'advice', action, 'shift_percentage', CAST(shift_percentage AS DOUBLE), channel FROM a
"""


# Reference SQL (DuckDB dialect) over the raw ``ad_campaigns`` table.
MARKETING_ANALYSIS_SQL = _marketing_sql()
