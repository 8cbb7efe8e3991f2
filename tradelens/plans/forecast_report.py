"""The company-wide sales forecast page: recent history plus twelve weeks of
ARIMA forecast (trend projection when the fit fails), and its insights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.operators import forecasting as fc


def sales_forecast(store_weeks: DataFrame, insights_path: str | None = None) -> DataFrame:
    """``step, date, sales, lower, upper, is_forecast, method``: the last 26
    series points (method null) and 12 forecast rows.  When ``insights_path``
    is given, the insights of these forecast rows are written there."""
    series = fc.sales_series(store_weeks).cache()
    forecast = fc.arima_forecast(series).cache()
    timeline = fc.forecast_timeline(series, forecast).withColumn(
        "method", F.when(F.col("is_forecast"), F.lit(None).cast("string")))
    methods = forecast.select("step", F.col("method").alias("_m"))
    out = timeline.join(methods, "step", "left").withColumn(
        "method", F.when(F.col("is_forecast"), F.col("_m"))).drop("_m")
    if insights_path:
        fc.forecast_insights(series, forecast).write.mode("errorifexists").parquet(insights_path)
    return out.select("step", "date", "sales", "lower", "upper", "is_forecast", "method")
