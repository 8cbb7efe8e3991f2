"""Weekly sales series and forecasts, for one company-wide series or for many
series at once (``keys`` such as ``("store",)``).

Spark reduces the store-week fact table to one point per key and date; all
per-series work (as-of alignment, trend fits, ARIMA) is then partitioned by
the keys, so thousands of series fit in parallel.  The company-wide series
(``keys=()``) is one small aggregated series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions.dates import parse_two_format_date
from tradelens.operators import arima

MIN_POINTS = 10
HORIZON = 12
HISTORY = 26
TREND_WEIGHT, RECENT_WEIGHT, RECENT_POINTS = 0.7, 0.3, 4
BAND_Z, BAND_GROWTH = 1.96, 0.15


def _w(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(1))


def store_dates_parsed(store_weeks: DataFrame) -> DataFrame:
    return store_weeks.select("store", F.col("date").alias("date_text"),
                              parse_two_format_date("date").alias("date"))


def sales_series(store_weeks: DataFrame, keys: Sequence[str] = (), min_points: int = MIN_POINTS) -> DataFrame:
    """Sales summed per key and exact parsed date (null sales add 0; unparseable
    dates are dropped), with the series' point count and eligibility."""
    keys = list(keys)
    dated = store_weeks.select(*keys, parse_two_format_date("date").alias("date"),
                               F.coalesce(F.col("weekly_sales"), F.lit(0.0)).alias("weekly_sales"))
    points = dated.where(F.col("date").isNotNull()).groupBy(*keys, "date").agg(
        F.sum("weekly_sales").alias("sales"))
    n = F.count(F.lit(1)).over(_w(keys))
    return points.withColumn("points", n.cast("long")).withColumn("eligible", F.col("points") >= min_points)


def _first_friday_on_or_after(d: Column) -> Column:
    return F.next_day(F.date_sub(d, 1), "Fri")


def friday_alignment(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Every Friday from the first Friday on or after the first date through
    the last date, valued by the latest point on or before it (as-of join).

    Each point covers the Fridays up to the day before the next point; those
    Fridays are generated with ``sequence``, so no join is needed.
    """
    keys = list(keys)
    order = _w(keys).orderBy("date")
    nxt = F.lead("date").over(order)
    covered = series.select(*keys, "date", "sales", nxt.alias("next_date"))
    start = _first_friday_on_or_after(F.col("date"))
    end = F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("date"))
    fridays = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 7 DAYS"))).otherwise(
        F.array().cast("array<date>"))
    return covered.select(*keys, F.explode(fridays).alias("date"), "sales")


def _keyed(df: DataFrame, keys: Sequence[str]):
    """Series keys, with a constant key standing in for the company-wide series."""
    keys = list(keys)
    return (df, keys) if keys else (df.withColumn("_all", F.lit(1)), ["_all"])


def _trend_inputs(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    eligible = series.where(F.col("eligible"))
    up = _w(keys).orderBy("date")
    down = _w(keys).orderBy(F.col("date").desc())
    indexed = eligible.select(*keys, "date", "sales",
                              (F.row_number().over(up) - 1).cast("double").alias("x"),
                              F.row_number().over(down).alias("back"))
    return indexed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_intercept("sales", "x").alias("a"),
        F.regr_slope("sales", "x").alias("b"),
        F.avg(F.when(F.col("back") <= RECENT_POINTS, F.col("sales"))).alias("m"),
        F.stddev_samp("sales").alias("s"),
        F.max("date").alias("last_date"),
    )


def trend_forecast(series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """``0.7 x`` the least-squares line at x = n+h plus ``0.3 x`` the mean of the
    last four points (floored at 0), with a band of ``1.96 s (1 + 0.15 h)``.
    Series without enough points give no rows."""
    series_k, ks = _keyed(series, keys)
    fit = _trend_inputs(series_k, ks)
    rows = fit.select(*ks, "n", "a", "b", "m", "s", "last_date",
                      F.explode(F.sequence(F.lit(0), F.lit(horizon - 1))).alias("h"))
    sales = F.greatest(F.lit(0.0), F.lit(TREND_WEIGHT) * (F.col("a") + F.col("b") * (F.col("n") + F.col("h")))
                       + F.lit(RECENT_WEIGHT) * F.col("m"))
    half = F.lit(BAND_Z) * F.col("s") * (F.lit(1.0) + F.lit(BAND_GROWTH) * F.col("h"))
    out = rows.select(*ks, (F.col("h") + 1).cast("long").alias("step"),
                      F.date_add(F.col("last_date"), (F.col("h") + 1) * 7).alias("date"),
                      sales.alias("sales"), half.alias("half"))
    return out.select(*list(keys), "step", "date", "sales",
                      F.greatest(F.lit(0.0), F.col("sales") - F.col("half")).alias("lower"),
                      (F.col("sales") + F.col("half")).alias("upper"))


def forecast_timeline(series: DataFrame, forecast: DataFrame, keys: Sequence[str] = (),
                      history: int = HISTORY) -> DataFrame:
    """The last ``history`` points (steps -history+1..0, lower = upper = sales)
    followed by the forecast rows (steps 1..)."""
    keys = list(keys)
    back = F.row_number().over(_w(keys).orderBy(F.col("date").desc()))
    past = series.select(*keys, "date", "sales", back.alias("back")).where(F.col("back") <= history)
    past = past.select(*keys, (F.lit(1) - F.col("back")).cast("long").alias("step"), "date", "sales",
                       F.col("sales").alias("lower"), F.col("sales").alias("upper"),
                       F.lit(False).alias("is_forecast"))
    future = forecast.select(*keys, "step", "date", "sales", "lower", "upper", F.lit(True).alias("is_forecast"))
    return past.unionByName(future)


def forecast_insights(series: DataFrame, forecast: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Historical mean of all points versus the forecast mean, growth in
    percent (null when the history averages 0) and its direction."""
    series_k, ks = _keyed(series, keys)
    forecast_k, _ = _keyed(forecast, keys)
    hist = series_k.groupBy(*ks).agg(F.avg("sales").alias("historical_average"))
    fut = forecast_k.groupBy(*ks).agg(F.avg("sales").alias("forecasted_average"))
    growth = F.try_divide((F.col("forecasted_average") - F.col("historical_average")) * 100.0,
                          F.col("historical_average"))
    growth = F.when(F.col("historical_average") != 0, growth)
    return hist.join(fut, ks).select(
        *list(keys), "historical_average", "forecasted_average", growth.alias("predicted_growth_percentage"),
        F.when(growth > 0, F.lit("Upward")).otherwise(F.lit("Downward")).alias("trend"))


def _arima_group(keys: Sequence[str], horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        key_values = {k: pdf[k].iloc[0] for k in keys}
        try:
            means, lows, highs, _ = arima.forecast(pdf["sales"].to_numpy(dtype=float), horizon)
        except (arima.FitError, np.linalg.LinAlgError, FloatingPointError, OverflowError):
            empty = {k: pd.Series([], dtype=pdf[k].dtype) for k in keys}
            return pd.DataFrame({**empty, "step": pd.Series([], dtype="int64"),
                                 "date": pd.Series([], dtype="object"),
                                 **{c: pd.Series([], dtype="float64") for c in ("sales", "lower", "upper")}})
        last = pd.Timestamp(pdf["date"].iloc[-1])
        dates = [(last + pd.Timedelta(days=7 * h)).date() for h in range(1, horizon + 1)]
        return pd.DataFrame({**{k: [v] * horizon for k, v in key_values.items()},
                             "step": list(range(1, horizon + 1)), "date": dates,
                             "sales": means, "lower": lows, "upper": highs})

    return run


def arima_forecast(series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON) -> DataFrame:
    """ARIMA(1,1,1) forecasts of the Friday-aligned series of every eligible
    key, with the trend forecast for keys whose fit fails (``method``)."""
    series_k, ks = _keyed(series, keys)
    eligible = series_k.where(F.col("eligible"))
    aligned = friday_alignment(eligible, ks)
    types = dict(series_k.dtypes)
    schema = ", ".join(f"{k} {types[k]}" for k in ks) + \
        ", step long, date date, sales double, lower double, upper double"
    fitted = aligned.groupBy(*ks).applyInPandas(_arima_group(ks, horizon), schema)
    # Every eligible key has a trend forecast, so one fit per key tells both its forecast and whether it failed.
    values = ("date", "sales", "lower", "upper")
    fitted = fitted.select(*ks, "step", F.struct(*values).alias("arima"))
    both = trend_forecast(eligible, ks, horizon).join(fitted, [*ks, "step"], "left")
    found = F.col("arima").isNotNull()
    out = both.select(*ks, "step", *(F.when(found, F.col("arima")[c]).otherwise(F.col(c)).alias(c) for c in values),
                      F.when(found, F.lit("arima")).otherwise(F.lit("trend")).alias("method"))
    return out if keys else out.drop("_all")


def forecast_backtest(store_weeks: DataFrame, keys: Sequence[str] = ("store",), held_out: int = HORIZON) -> DataFrame:
    """Both forecast methods on each series' last ``held_out`` Fridays, after
    seeing only the Fridays before.

    Per key: the mean actual sales, each method's mean absolute error and the
    percentage of actual values inside its band, and the method with the smaller
    error (``trend`` on a tie or when the ARIMA fit fails).  Series with fewer
    than ``held_out`` + ``MIN_POINTS`` Fridays give no row.
    """
    keys = list(keys)
    fridays = friday_alignment(sales_series(store_weeks, keys), keys)
    fridays = fridays.withColumns({"back": F.row_number().over(_w(keys).orderBy(F.col("date").desc())),
                                   "fridays": F.count(F.lit(1)).over(_w(keys))})
    fridays = fridays.where(F.col("fridays") >= held_out + MIN_POINTS)
    known = fridays.where(F.col("back") > held_out).select(*keys, "date", "sales", F.lit(True).alias("eligible"))
    scored = fridays.where(F.col("back") <= held_out).select(
        *keys, (F.lit(held_out + 1) - F.col("back")).cast("long").alias("step"), F.col("sales").alias("actual"))
    fitted = arima_forecast(known, keys, held_out).where(F.col("method") == "arima")
    for method, forecast in (("trend", trend_forecast(known, keys, held_out)), ("arima", fitted)):
        forecast = forecast.select(*keys, "step", *(F.col(c).alias(f"{method}_{c}") for c in ("sales", "lower", "upper")))
        scored = scored.join(forecast, [*keys, "step"], "left")

    def error(method: str) -> Column:
        return F.avg(F.abs(F.col("actual") - F.col(f"{method}_sales"))).alias(f"{method}_error")

    def coverage(method: str) -> Column:
        inside = F.col("actual").between(F.col(f"{method}_lower"), F.col(f"{method}_upper"))
        return (F.avg(inside.cast("double")) * 100.0).alias(f"{method}_coverage")

    errors = scored.groupBy(*keys).agg(F.avg("actual").alias("actual_average"), error("trend"), coverage("trend"), error("arima"), coverage("arima"))
    better = F.when(F.col("arima_error") < F.col("trend_error"), "arima").otherwise("trend")
    return errors.withColumn("better_method", better)


# Reference SQL (DuckDB dialect) over the raw ``store_weeks`` table.

_DATE_SQL = """coalesce(
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN CAST(try_strptime(date, '%d-%m-%Y') AS DATE) END)"""

STORE_DATES_PARSED_SQL = f"SELECT store, date AS date_text, {_DATE_SQL} AS date FROM store_weeks"


def _series_sql(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    return f"""
SELECT {k}d AS date, sales, CAST(count(*) OVER ({part}) AS BIGINT) AS points, count(*) OVER ({part}) >= 10 AS eligible
FROM (SELECT {k}d, sum(coalesce(weekly_sales, 0.0)) AS sales
      FROM (SELECT {k}{_DATE_SQL} AS d, weekly_sales FROM store_weeks) x
      WHERE d IS NOT NULL GROUP BY {k}d) g
"""


SALES_SERIES_SQL = _series_sql()

FRIDAY_ALIGNMENT_SQL = f"""
WITH s AS ({SALES_SERIES_SQL}),
c AS (SELECT date, sales, lead(date) OVER (ORDER BY date) AS next_date FROM s),
r AS (SELECT sales, date + CAST((5 - isodow(date) + 7) % 7 AS INTEGER) AS first_friday,
             coalesce(next_date - 1, date) AS last_day FROM c)
SELECT CAST(f AS DATE) AS date, sales
FROM r, LATERAL (SELECT unnest(generate_series(CAST(first_friday AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                                INTERVAL 7 DAY)) AS f)
WHERE first_friday <= last_day
"""


def _trend_sql(keys: str = "") -> str:
    k = f"{keys}, " if keys else ""
    part = f"PARTITION BY {keys}" if keys else ""
    grp = f"GROUP BY {keys}" if keys else ""
    return f"""
WITH s AS ({_series_sql(keys)}),
i AS (SELECT {k}date, sales, CAST(row_number() OVER ({part} ORDER BY date) - 1 AS DOUBLE) AS x,
             row_number() OVER ({part} ORDER BY date DESC) AS back FROM s WHERE eligible),
f AS (SELECT {k}count(*) AS n, regr_intercept(sales, x) AS a, regr_slope(sales, x) AS b,
             avg(sales) FILTER (WHERE back <= 4) AS m, stddev_samp(sales) AS sd, max(date) AS last_date
      FROM i {grp}),
h AS (SELECT {k}n, a, b, m, sd, last_date, unnest(range(0, 12)) AS h FROM f),
o AS (SELECT {k}CAST(h + 1 AS BIGINT) AS step, CAST(last_date + CAST(7 * (h + 1) AS INTEGER) AS DATE) AS date,
             greatest(0.0, 0.7 * (a + b * (n + h)) + 0.3 * m) AS sales, 1.96 * sd * (1 + 0.15 * h) AS half FROM h)
SELECT {k}step, date, sales, greatest(0.0, sales - half) AS lower, sales + half AS upper
"""


TREND_FORECAST_SQL = _trend_sql() + "FROM o"
STORE_TREND_FORECASTS_SQL = _trend_sql("store") + "FROM o"
TREND_FORECAST_ROWS_SQL = TREND_FORECAST_SQL.replace(
    "SELECT step, date, sales, greatest(0.0, sales - half) AS lower, sales + half AS upper\nFROM o",
    "SELECT step, date, sales, greatest(0.0, sales - half) AS lower, sales + half AS upper, true AS is_forecast\n"
    "FROM o")

FORECAST_TIMELINE_SQL = f"""
WITH s AS ({SALES_SERIES_SQL}),
p AS (SELECT date, sales, row_number() OVER (ORDER BY date DESC) AS back FROM s)
SELECT CAST(1 - back AS BIGINT) AS step, date, sales, sales AS lower, sales AS upper, false AS is_forecast
FROM p WHERE back <= 26
UNION ALL
SELECT * FROM ({TREND_FORECAST_ROWS_SQL}) t
"""

FORECAST_INSIGHTS_SQL = f"""
WITH h AS (SELECT avg(sales) AS historical_average FROM ({SALES_SERIES_SQL}) s),
f AS (SELECT avg(sales) AS forecasted_average, count(*) AS n FROM ({TREND_FORECAST_SQL}) t),
g AS (SELECT historical_average, forecasted_average,
             CASE WHEN historical_average <> 0
                  THEN (forecasted_average - historical_average) * 100.0 / historical_average END AS growth
      FROM h, f WHERE n > 0)
SELECT historical_average, forecasted_average, growth AS predicted_growth_percentage,
       CASE WHEN growth > 0 THEN 'Upward' ELSE 'Downward' END AS trend FROM g
"""

STORE_FORECAST_INSIGHTS_SQL = f"""
WITH h AS (SELECT store, avg(sales) AS historical_average FROM ({_series_sql("store")}) s WHERE eligible
           GROUP BY store),
f AS (SELECT store, avg(sales) AS forecasted_average FROM ({STORE_TREND_FORECASTS_SQL}) t GROUP BY store),
g AS (SELECT h.store, historical_average, forecasted_average,
             CASE WHEN historical_average <> 0
                  THEN (forecasted_average - historical_average) * 100.0 / historical_average END AS growth
      FROM h JOIN f ON h.store = f.store)
SELECT store, historical_average, forecasted_average, growth AS predicted_growth_percentage,
       CASE WHEN growth > 0 THEN 'Upward' ELSE 'Downward' END AS trend FROM g
"""
