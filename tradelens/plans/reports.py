"""Report exports: each section is written as its own table in a report
folder, and the export returns one row per section with the rows written.

The executive summary holds indicators, segments, the first six forecast
weeks, the five riskiest subscribers, channels and actions; the workbook
holds indicators, segments, all twelve forecast weeks, the five riskiest
subscribers and channel performance.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import campaigns as camp
from tradelens.operators import churn as churn_ops
from tradelens.plans import insights
from tradelens.plans.forecast_report import sales_forecast
from tradelens.plans.segmentation_report import customer_segmentation

FORMATS = ("parquet", "json", "csv")


def write_sections(spark: SparkSession, sections: Mapping[str, DataFrame], out_dir: str,
                   fmt: str = "parquet") -> DataFrame:
    """Write each section to ``out_dir/<section>``; returns ``section, rows``.

    Sections are small, and each becomes one file; the shuffle before that
    leaves the scans below it on all cores."""
    if fmt not in FORMATS:
        raise ValueError(f"unknown report format {fmt!r}")
    counts = []
    for name, df in sections.items():
        obs = Observation(f"{name}_{uuid.uuid4().hex[:8]}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).repartition(1).write.mode("errorifexists")
        if fmt == "csv":
            writer = writer.option("header", True)
        getattr(writer, fmt)(f"{out_dir}/{name}")
        counts.append((name, int(obs.get["rows"])))
    return spark.createDataFrame(counts, "section string, rows long")


def _riskiest(src: insights.Sources, model: churn_ops.ChurnModel, k: int) -> DataFrame:
    scored = churn_ops.score_churn(model, src.subscribers)
    return churn_ops.high_risk_customers(src.subscribers, scored, k)


def executive_report_export(spark: SparkSession, src: insights.Sources, shoppers: DataFrame,
                            churn_model: churn_ops.ChurnModel, out_dir: str, fmt: str = "parquet") -> DataFrame:
    forecast = sales_forecast(src.store_weeks).where(F.col("is_forecast") & (F.col("step") <= 6))
    sections = {
        "kpis": insights.executive_kpis(src),
        "segments": customer_segmentation(shoppers, f"{out_dir}/_segmentation"),
        "forecast": forecast,
        "high_risk": _riskiest(src, churn_model, 5),
        "channels": camp.channel_performance(src.ad_campaigns),
        "actions": insights.action_plan(src),
    }
    return write_sections(spark, sections, out_dir, fmt)


def workbook_report_export(spark: SparkSession, src: insights.Sources, shoppers: DataFrame,
                           churn_model: churn_ops.ChurnModel, out_dir: str, fmt: str = "parquet") -> DataFrame:
    sections = {
        "kpis": insights.executive_kpis(src),
        "segments": customer_segmentation(shoppers, f"{out_dir}/_segmentation"),
        "forecast": sales_forecast(src.store_weeks).where(F.col("is_forecast")),
        "high_risk": _riskiest(src, churn_model, 5),
        "channels": camp.channel_performance(src.ad_campaigns),
    }
    return write_sections(spark, sections, out_dir, fmt)


def _executive_sql() -> str:
    from tradelens.operators.forecasting import TREND_FORECAST_SQL
    from tradelens.plans.insights import ACTION_PLAN_SQL, EXECUTIVE_KPIS_SQL

    return f"""
SELECT 'kpis' AS section, CAST(count(*) AS BIGINT) AS rows FROM ({EXECUTIVE_KPIS_SQL}) k
UNION ALL SELECT 'segments', CAST(least(3, count(DISTINCT id)) AS BIGINT) FROM shoppers
UNION ALL SELECT 'forecast', CAST(least(6, count(*)) AS BIGINT) FROM ({TREND_FORECAST_SQL}) f
UNION ALL SELECT 'high_risk', CAST(least(5, count(*)) AS BIGINT) FROM subscribers
UNION ALL SELECT 'channels', CAST(count(DISTINCT channel_used) AS BIGINT) FROM ad_campaigns
UNION ALL SELECT 'actions', CAST(count(*) AS BIGINT) FROM ({ACTION_PLAN_SQL}) a
"""


# Reference SQL (DuckDB dialect): the number of rows each section holds.
EXECUTIVE_REPORT_EXPORT_SQL = _executive_sql()


def _workbook_sql() -> str:
    from tradelens.operators.forecasting import TREND_FORECAST_SQL
    from tradelens.plans.insights import EXECUTIVE_KPIS_SQL

    return f"""
SELECT 'kpis' AS section, CAST(count(*) AS BIGINT) AS rows FROM ({EXECUTIVE_KPIS_SQL}) k
UNION ALL SELECT 'segments', CAST(least(3, count(DISTINCT id)) AS BIGINT) FROM shoppers
UNION ALL SELECT 'forecast', CAST(least(12, count(*)) AS BIGINT) FROM ({TREND_FORECAST_SQL}) f
UNION ALL SELECT 'high_risk', CAST(least(5, count(*)) AS BIGINT) FROM subscribers
UNION ALL SELECT 'channels', CAST(count(DISTINCT channel_used) AS BIGINT) FROM ad_campaigns
"""


# Reference SQL (DuckDB dialect): the number of rows each workbook section holds.
WORKBOOK_REPORT_EXPORT_SQL = _workbook_sql()
