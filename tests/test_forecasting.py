"""Series building, Friday alignment, trend and ARIMA forecasts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tradelens import jobs
from tradelens.operators import arima
from tradelens.operators import forecasting as fc

D = dt.date


def _weeks(spark, rows):
    return spark.createDataFrame(rows, "store long, date string, weekly_sales double")


def test_date_formats(spark):
    df = spark.createDataFrame([("05-02-2010",), ("2010-02-05",), ("2010-02-30",), ("2/5/2010",), (None,)],
                               "date string").withColumn("store", __import__("pyspark.sql.functions").sql.functions.lit(1))
    got = [r.date for r in fc.store_dates_parsed(df).collect()]
    assert got == [D(2010, 2, 5), D(2010, 2, 5), None, None, None]


def test_series_sums_per_exact_date(spark):
    rows = [(1, "2010-02-05", 10.0), (2, "05-02-2010", None), (1, "2010-02-05", 10.0), (1, "2010-02-06", 1.0),
            (1, "garbage", 5.0)]
    got = {r.date: r for r in fc.sales_series(_weeks(spark, rows)).collect()}
    assert got[D(2010, 2, 5)].sales == 20.0 and got[D(2010, 2, 6)].sales == 1.0
    assert all(r.points == 2 and not r.eligible for r in got.values())


def test_friday_alignment_example(spark):
    series = spark.createDataFrame([(D(2010, 2, 4), 1.0), (D(2010, 2, 6), 2.0), (D(2010, 2, 20), 3.0)],
                                   "date date, sales double")
    got = [(r.date, r.sales) for r in fc.friday_alignment(series).orderBy("date").collect()]
    assert got == [(D(2010, 2, 5), 1.0), (D(2010, 2, 12), 2.0), (D(2010, 2, 19), 2.0)]


def test_trend_example(spark):
    start = D(2020, 1, 3)
    rows = [(1, (start + dt.timedelta(days=7 * i)).isoformat(), float(10 * (i + 1))) for i in range(10)]
    series = fc.sales_series(_weeks(spark, rows))
    out = fc.trend_forecast(series).orderBy("step").collect()
    assert len(out) == 12 and out[0].sales == pytest.approx(102.5)
    assert out[0].upper - out[0].sales == pytest.approx(59.342, abs=1e-3)
    assert out[0].date == start + dt.timedelta(days=7 * 10)
    widths = [r.upper - r.sales for r in out]
    assert widths == sorted(widths)


def test_nine_dates_give_no_forecast(spark):
    rows = [(1, (D(2020, 1, 3) + dt.timedelta(days=7 * i)).isoformat(), 5.0) for i in range(9)]
    series = fc.sales_series(_weeks(spark, rows))
    assert fc.trend_forecast(series).count() == 0
    assert fc.arima_forecast(series).count() == 0
    assert fc.forecast_insights(series, fc.trend_forecast(series)).count() == 0
    assert fc.forecast_timeline(series, fc.trend_forecast(series)).count() == 9


def test_zero_growth_is_downward(spark):
    series = spark.createDataFrame([(D(2020, 1, 3), 5.0)], "date date, sales double")
    forecast = spark.createDataFrame([(1, 5.0)], "step long, sales double")
    row = fc.forecast_insights(series, forecast).first()
    assert row.predicted_growth_percentage == 0.0 and row.trend == "Downward"


def _simulate(n, phi, theta, seed):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 1)
    d = np.zeros(n)
    for t in range(n):
        d[t] = (phi * d[t - 1] if t else 0.0) + e[t + 1] + theta * e[t]
    return 1000 + np.cumsum(d)


def test_arima_recovers_parameters_and_widens():
    y = _simulate(3000, 0.5, 0.3, 7)
    phi, theta, sigma2, _ = arima.fit(y)
    assert phi == pytest.approx(0.5, abs=0.08) and theta == pytest.approx(0.3, abs=0.08)
    assert sigma2 == pytest.approx(1.0, abs=0.1)
    means, lows, highs, _ = arima.forecast(y)
    widths = np.array(highs) - np.array(means)
    assert np.all(np.diff(widths) > 0) and np.all(np.array(lows) <= np.array(means))


def test_failed_fit_falls_back_to_trend(spark):
    rows = [(s, (D(2020, 1, 3) + dt.timedelta(days=7 * i)).isoformat(), 100.0 if s == 1 else 100.0 + (i % 3))
            for s in (1, 2) for i in range(30)]
    series = fc.sales_series(_weeks(spark, rows), keys=["store"])
    got = {(r.store, r.method) for r in fc.arima_forecast(series, keys=["store"]).collect()}
    assert (1, "trend") in got and (2, "arima") in got


def test_store_jobs_cover_eligible_stores(spark, root):
    series = fc.sales_series(jobs._store_weeks(spark, root), keys=["store"])
    eligible = {r.store for r in series.where("eligible").select("store").distinct().collect()}
    arima_rows = jobs.store_arima_forecasts(spark, root).collect()
    assert {r.store for r in arima_rows} == eligible
    assert all(r.lower <= r.sales <= r.upper for r in arima_rows)
    assert len(arima_rows) == 12 * len(eligible)
    timeline = jobs.sales_forecast(spark, root).orderBy("step").collect()
    assert [r.step for r in timeline] == list(range(-25, 13))
    future = [r for r in timeline if r.is_forecast]
    assert all((b.date - a.date).days == 7 for a, b in zip(future, future[1:]))
    assert all(r.date.weekday() == 4 for r in future)


def test_backtest_holds_out_the_last_twelve_weeks(spark):
    first = D(2020, 1, 3)
    rows = [(store, str(first + dt.timedelta(weeks=k)), 100.0 + 10 * k) for store, weeks in ((1, 30), (2, 21)) for k in range(weeks)]
    got = fc.forecast_backtest(_weeks(spark, rows)).collect()
    # The line is met exactly; the recent mean (255) pulls the forecast down by 30% of its distance.
    assert [r.store for r in got] == [1]
    assert got[0].actual_average == pytest.approx(335) and got[0].trend_error == pytest.approx(0.3 * (335 - 255))
    assert got[0].better_method == ("arima" if (got[0].arima_error or 1e9) < got[0].trend_error else "trend")
