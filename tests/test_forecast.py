"""Forecast semantics: drift values, short series, prepared series, the least-squares
line, the seasonal model against a planted season, and per-series fallback."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tallyspark.operators import forecast, views
from tallyspark.plans.jobs import refresh_forecasts

SERIES_DDL = "k bigint, ds date, y double"


def _series(spark, points, key=1):
    return spark.createDataFrame([(key, dt.date.fromisoformat(d), float(y)) for d, y in points], SERIES_DDL)


def test_drift_values(spark):
    s = _series(spark, [("2024-01-01", 100), ("2024-02-01", 125), ("2024-03-01", 115), ("2024-04-01", 150)])
    rows = forecast.drift_forecast(s.drop("k")).collect()
    assert len(rows) == 30
    assert rows[0].ds == dt.date(2024, 4, 2) and rows[-1].ds == dt.date(2024, 5, 1)
    assert rows[0].yhat == pytest.approx(150.547570, abs=1e-6)
    assert rows[0].yhat_lower == pytest.approx(135.492813, abs=1e-6)
    assert rows[0].yhat_upper == pytest.approx(165.602327, abs=1e-6)
    assert rows[-1].yhat == pytest.approx(166.427105, abs=1e-6)


def test_drift_floor(spark):
    s = _series(spark, [("2024-01-01", 300), ("2024-02-01", 10)])
    rows = forecast.drift_forecast(s.drop("k")).collect()
    assert rows[0].yhat == pytest.approx(0.472279, abs=1e-6)
    assert all((r.yhat, r.yhat_lower, r.yhat_upper) == (0.0, 0.0, 0.0) for r in rows[1:])


def test_too_short_or_no_periods(spark):
    one = _series(spark, [("2024-01-01", 100)])
    assert forecast.drift_forecast(one.drop("k")).count() == 0
    two = _series(spark, [("2024-01-01", 100), ("2024-02-01", 110)])
    assert forecast.drift_forecast(two.drop("k"), periods=0).count() == 0
    assert forecast.drift_forecast(two.drop("k"), periods=0).columns == ["ds", "yhat", "yhat_lower", "yhat_upper"]
    with pytest.raises(ValueError):
        forecast.drift_forecast(two.drop("k"), periods=-1)


def test_keyed_drift_equals_each_series_alone(spark):
    a = _series(spark, [("2024-01-01", 100), ("2024-03-01", 130)], key=1)
    b = _series(spark, [("2024-01-01", 50), ("2024-02-01", 40), ("2024-05-01", 45)], key=2)
    keyed = forecast.drift_forecast(a.unionByName(b), ("k",)).collect()
    for key, s in ((1, a), (2, b)):
        alone = [(r.ds, r.yhat) for r in forecast.drift_forecast(s.drop("k")).collect()]
        assert [(r.ds, r.yhat) for r in keyed if r.k == key] == alone


def test_prepare_series(spark):
    pts = spark.createDataFrame(
        [
            (1, dt.datetime(2024, 1, 1), 10.0),
            (1, dt.datetime(2024, 1, 1), 5.0),
            (1, dt.datetime(2024, 2, 15, 13, 0), 7.0),
            (1, dt.datetime(2024, 3, 1), float("nan")),
            (1, dt.datetime(2024, 4, 1), float("inf")),
            (1, None, 3.0),
            (1, dt.datetime(2024, 5, 1), None),
            (2, dt.datetime(2024, 1, 1), -4.0),
        ],
        "series_id bigint, month timestamp, total_spent double",
    )
    got = sorted((r.series_id, str(r.ds), r.y) for r in forecast.prepare_series(pts).collect())
    assert got == [(1, "2024-01-01", 15.0), (1, "2024-02-15", 7.0), (2, "2024-01-01", -4.0)]


def test_monthly_change_and_summary(spark):
    s = _series(spark, [("2024-01-01", 100), ("2024-03-01", 130), ("2024-04-01", 90)])
    ch = [r.change for r in forecast.monthly_change(s, ("k",)).orderBy("ds").collect()]
    assert ch == [None, 30.0, -40.0]
    sm = forecast.series_summary(s, ("k",)).first()
    assert (sm.n_points, sm.first_y, sm.last_y, sm.mean_change) == (3, 100.0, 90.0, -5.0)
    cal = forecast.future_calendar(forecast.series_summary(s, ("k",)), ("k",), 3).orderBy("h").collect()
    assert [(r.h, r.ds) for r in cal] == [(1, dt.date(2024, 4, 2)), (2, dt.date(2024, 4, 3)), (3, dt.date(2024, 4, 4))]


def test_linear_trend_matches_numpy(spark):
    pts = [("2023-01-01", 10), ("2023-02-01", 14), ("2023-03-01", 13), ("2023-05-01", 21), ("2023-06-01", 22)]
    s = _series(spark, pts)
    rows = forecast.linear_trend_forecast(s, ("k",)).collect()
    t = np.array([(dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days for d, _ in pts], dtype=float)
    b, a = np.polyfit(t, np.array([y for _, y in pts], dtype=float), 1)
    assert len(rows) == 30
    for r in rows:
        tf = (r.ds - dt.date(1970, 1, 1)).days
        assert r.yhat == pytest.approx(a + b * tf, rel=1e-9)
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    assert forecast.linear_trend_forecast(_series(spark, pts[:2]), ("k",)).count() == 0


def _planted(spark):
    """48 months of a rising line plus one yearly sine wave."""
    pts = []
    for i in range(48):
        d = dt.date(2020 + i // 12, i % 12 + 1, 1)
        y = 1000 + 5 * i + 200 * math.sin(2 * math.pi * (d - dt.date(2020, 1, 1)).days / 365.25)
        pts.append((d.isoformat(), y))
    return _series(spark, pts)


def test_seasonal_beats_drift_on_planted_season(spark):
    s = _planted(spark)
    seasonal = forecast.seasonal_forecast(s, ("k",)).collect()
    drift = forecast.drift_forecast(s, ("k",)).collect()
    assert len(seasonal) == 30 and seasonal[0].ds == dt.date(2023, 12, 2)

    def truth(d):
        i = (d.year - 2020) * 12 + d.month - 1 + (d.day - 1) / 30.4375
        return 1000 + 5 * i + 200 * math.sin(2 * math.pi * (d - dt.date(2020, 1, 1)).days / 365.25)

    err_s = np.mean([abs(r.yhat - truth(r.ds)) for r in seasonal])
    err_d = np.mean([abs(r.yhat - truth(r.ds)) for r in drift])
    assert err_s < err_d
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in seasonal)


def test_fallback_per_series(spark):
    long = _planted(spark)
    short = _series(spark, [("2024-01-01", 100), ("2024-02-01", 110), ("2024-03-01", 90)], key=2)
    single = _series(spark, [("2024-01-01", 100)], key=3)
    both = long.unionByName(short).unionByName(single)
    seasonal = forecast.seasonal_forecast(both, ("k",), min_points=10)
    out = forecast.forecast_with_fallback(both, ("k",), seasonal=seasonal).collect()
    methods = {(r.k, r.method) for r in out}
    assert methods == {(1, "seasonal"), (2, "drift")}
    drift_short = [r.yhat for r in forecast.drift_forecast(short, ("k",)).collect()]
    assert [r.yhat for r in out if r.k == 2] == drift_short


@pytest.mark.parametrize("way", ["busy", "asleep", "crashed", "failed"])
def test_a_fit_that_is_stopped_or_fails_falls_back_alone(spark, way):
    def hard_for_small_values(ds, y, periods, harmonics):
        import os
        import time

        while y[0] < 500:
            if way == "asleep":
                time.sleep(1000)
            elif way == "crashed":
                os._exit(1)
            elif way == "failed":
                raise ValueError("made up")
        return forecast.fit_seasonal(ds, y, periods, harmonics)

    hard = _series(spark, [("2024-01-01", 100), ("2024-02-01", 110), ("2024-03-01", 90)], key=2)
    both = _planted(spark).unionByName(hard).unionByName(_series(spark, [("2024-01-01", 9)], key=3)).withColumnRenamed("k", "account_id")
    made = refresh_forecasts(both, f"forecasts_{way}", timeout_seconds=2, fit=hard_for_small_values)
    found = {r.account_id: (r.forecast_days, r.method) for r in made.collect()}
    assert found == {1: (30, "seasonal"), 2: (30, "drift"), 3: (0, "none")}
    stored = spark.table(f"forecasts_{way}")
    assert stored.columns == ["account_id", "ds", "yhat", "yhat_lower", "yhat_upper"]
    assert stored.where("yhat_lower <= yhat and yhat <= yhat_upper").count() == 60


def test_bounds_widen_and_hold_most_hidden_months(spark):
    # Made up: 60 series of a line, a yearly wave and noise.
    rng = np.random.default_rng(7)
    rows = []
    for k in range(60):
        level, slope = rng.uniform(500, 2000), rng.normal() * 10
        for i in range(36):
            noise = rng.normal() * 80
            rows.append((k, dt.date(2021 + i // 12, i % 12 + 1, 1), float(level + slope * i + 100 * np.sin(i / 12 * 2 * np.pi) + noise)))
    rows += [(99, dt.date(2024, i, 1), 5.0) for i in range(1, 13)]  # too short to be judged
    found = forecast.interval_check(spark.createDataFrame(rows, "k long, ds date, y double"), ("k",)).orderBy("horizon").collect()
    assert [(r.horizon, r.hidden_months) for r in found] == [(1, 60), (2, 60), (3, 60)]
    assert 0.7 <= np.mean([r.inside_share for r in found]) <= 0.92
    assert found[0].mean_width < found[1].mean_width < found[2].mean_width


def test_two_points_get_the_bounds_of_the_drift_forecast(spark):
    out = forecast.forecast_with_fallback(_series(spark, [("2024-01-01", 100), ("2024-02-01", 110)]), ("k",)).collect()
    assert len(out) == 30
    assert all(r.method == "drift" and r.yhat_lower < r.yhat < r.yhat_upper for r in out)


def test_timeline(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2024, 1, 1), 100.0), (dt.date(2024, 2, 1), 125.0)], "month date, total_spent double"
    )
    fc = spark.createDataFrame(
        [(dt.date(2024, 3, 1), 130.0), (dt.date(2024, 3, 2), 132.0)], "ds date, yhat double"
    )
    rows = views.forecast_timeline(monthly, fc).collect()
    assert len(rows) == 4
    assert all((r.historical_spending is None) != (r.predicted_spending is None) for r in rows)
    assert [r.date for r in rows] == sorted(r.date for r in rows)


def test_backtest_against_hand_computed_errors(spark):
    # a straight line: the linear model is exact on the hidden months
    pts = [(f"2023-{m:02d}-01", 100.0 + 10 * m) for m in range(1, 13)]
    s = _series(spark, pts).withColumnRenamed("k", "account_id")
    rows = {r.method: r for r in forecast.backtest(s, ("account_id",), holdout=3).collect()}
    assert set(rows) == {"drift", "linear", "seasonal"}
    assert all(r.n_train == 9 and r.n_holdout == 3 for r in rows.values())
    t = np.array([(dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days for d, _ in pts[:9]], dtype=float)
    b, a = np.polyfit(t, np.array([y for _, y in pts[:9]]), 1)
    exp_lin = np.mean([abs(a + b * (dt.date.fromisoformat(d) - dt.date(1970, 1, 1)).days - y) for d, y in pts[9:]])
    assert rows["linear"].mean_abs_error == pytest.approx(exp_lin, rel=1e-9, abs=1e-9)
    last, first = pts[8][1], pts[0][1]
    exp_drift = np.mean([
        abs(max(last + (dt.date.fromisoformat(d) - dt.date(2023, 9, 1)).days * ((last - first) / 8) / 30.4375, 0) - y)
        for d, y in pts[9:]
    ])
    assert rows["drift"].mean_abs_error == pytest.approx(exp_drift, rel=1e-9)


def test_backtest_skips_short_series(spark):
    s = _series(spark, [("2024-01-01", 1), ("2024-02-01", 2), ("2024-03-01", 3), ("2024-04-01", 4)])
    assert forecast.backtest(s.withColumnRenamed("k", "account_id"), ("account_id",)).count() == 0
