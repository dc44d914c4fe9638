"""Spike detection: the hand-computed cases, flat baselines, gaps, exact ties, and a
brute-force comparison with rational arithmetic."""

from __future__ import annotations

import datetime as dt
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import anomalies, reports, views
from tests.builders import monthly_category_rows, transactions


def _spikes(spark, rows, keys=()):
    tx = transactions(spark, rows)
    return anomalies.spending_anomalies(reports.category_month_spend(tx, keys), keys).collect()


def test_travel_spike_and_steady_groceries(spark):
    rows = monthly_category_rows("Travel", [100, 110, 90, 140]) + monthly_category_rows("Groceries", [50, 52, 48, 53])
    got = _spikes(spark, rows)
    assert len(got) == 1
    r = got[0]
    assert (r.category, r.month, r.total_spent) == ("Travel", dt.date(2024, 4, 1), 140.0)
    assert (r.rolling_mean, r.rolling_std, r.threshold, r.amount_above_normal) == (100.0, 10.0, 120.0, 40.0)


def test_flat_baseline(spark):
    assert _spikes(spark, monthly_category_rows("Coffee", [5.35] * 4)) == []
    got = _spikes(spark, monthly_category_rows("Coffee", [5.35, 5.35, 5.35, 5.36]))
    assert len(got) == 1 and got[0].rolling_mean == 5.35 and got[0].rolling_std == 0.0


def test_on_the_threshold_is_not_a_spike(spark):
    assert _spikes(spark, monthly_category_rows("Travel", [100, 110, 90, 120])) == []


def test_non_flat_exact_tie(spark):
    # mean 100.1, sample std 10.1, threshold 120.3 exactly
    assert _spikes(spark, monthly_category_rows("Fuel", [100.10, 110.20, 90.00, 120.30])) == []
    got = _spikes(spark, monthly_category_rows("Fuel", [100.10, 110.20, 90.00, 120.31]))
    assert len(got) == 1


def test_warm_up_rows_are_never_spikes(spark):
    assert _spikes(spark, monthly_category_rows("Gifts", [10, 11, 900])) == []


def test_frame_spans_gaps(spark):
    rows = monthly_category_rows("Travel", [100, 110, 90, 140], months=[1, 3, 7, 12])
    got = _spikes(spark, rows)
    assert [(r.month, r.rolling_mean) for r in got] == [(dt.date(2024, 12, 1), 100.0)]


def test_baseline_keeps_warm_up_rows(spark):
    tx = transactions(spark, monthly_category_rows("Travel", [100, 110, 90, 140]))
    base = anomalies.trailing_baseline(reports.category_month_spend(tx)).orderBy("month").collect()
    assert len(base) == 4
    assert [r.rolling_mean for r in base[:3]] == [None, None, None]
    assert base[3].threshold == 120.0


def test_order_and_report(spark):
    rows = (
        monthly_category_rows("A", [10, 10, 10, 20])
        + monthly_category_rows("B", [10, 10, 10, 50])
        + monthly_category_rows("C", [10, 10, 10, 10, 99])
    )
    tx = transactions(spark, rows)
    spikes = anomalies.spending_anomalies(reports.category_month_spend(tx))
    assert [r.category for r in spikes.collect()] == ["C", "B", "A"]
    report = views.anomaly_report(spikes).collect()
    assert [r.month for r in report] == ["2024-05", "2024-04", "2024-04"]
    assert views.anomaly_report(spikes).columns == [
        "month", "category", "spending", "rolling_mean_3m", "rolling_std_3m", "above_normal"
    ]


def test_empty_report_keeps_columns(spark):
    tx = transactions(spark, monthly_category_rows("A", [1, 2]))
    report = views.anomaly_report(anomalies.spending_anomalies(reports.category_month_spend(tx)))
    assert report.count() == 0 and report.columns[0] == "month"


def _exact_spike(window, total):
    xs = [Fraction(str(x)) for x in window]
    t = Fraction(str(total))
    mean = sum(xs) / 3
    var = sum((x - mean) ** 2 for x in xs) / 2
    d = t - mean
    return d > 0 and d * d > 4 * var


def test_brute_force_against_rationals(spark):
    rng = random.Random(7)
    rows, expected = [], set()
    for c in range(120):
        base = rng.choice([5.35, 19.99, 100.0, 1234.56])
        kind = c % 4
        values = [base, base, base] if kind == 0 else [round(base + rng.randint(-300, 300) / 100, 2) for _ in range(3)]
        mean = sum(Fraction(str(v)) for v in values) / 3
        candidates = [float(mean), values[0], round(float(mean) + rng.randint(-500, 500) / 100, 2)]
        nxt = round(float(candidates[kind % 3]) + (0.01 if kind == 1 else 0.0), 2)
        series = values + [nxt]
        rows += monthly_category_rows(f"c{c}", series)
        if _exact_spike(values, nxt):
            expected.add(f"c{c}")
    got = {r.category for r in _spikes(spark, rows)}
    assert got == expected


def test_keyed_equals_each_account_alone(spark):
    a = transactions(spark, monthly_category_rows("T", [100, 110, 90, 140]), account_id=1)
    b = transactions(spark, monthly_category_rows("T", [100, 100, 100, 100]), account_id=2)
    keyed = anomalies.spending_anomalies(
        reports.category_month_spend(a.unionByName(b), ("account_id",)), ("account_id",)
    ).collect()
    assert [(r.account_id, r.category) for r in keyed] == [(1, "T")]


def test_window_must_be_at_least_two(spark):
    tx = transactions(spark, monthly_category_rows("T", [1, 2, 3]))
    with pytest.raises(ValueError):
        anomalies.trailing_baseline(reports.category_month_spend(tx), window=1)


def test_spikes_at_any_size(spark):
    # Baselines of 1, 1.1 and 0.9 times a base, then five times it.
    bases = [10.0, 3e12, 5e12, 2e13, 1e17]
    rows = [(f"c{b:g}", m, b * x) for b in bases for m, x in enumerate((1, 1.1, 0.9, 5), 1)]
    # On the threshold exactly: the mean of 0, 1, 2 times d is d, the deviation d, so 3 * d is no spike.
    rows += [(f"on{d}", m, 4e12 + d * x) for d in (100.0, 1e6, 7e11) for m, x in enumerate((0, 1, 2, 3), 1)]
    df = spark.createDataFrame(rows, "category string, m int, total_spent double")
    months = df.select(F.make_date(F.lit(2024), "m", F.lit(1)).alias("month"), "category", "total_spent")
    last = anomalies.trailing_baseline(months, with_flag=True).where("month = '2024-04-01'").collect()
    assert {r["category"] for r in last if r["is_spike"]} == {f"c{b:g}" for b in bases}
    assert all(r["rolling_std"] > 0 and r["threshold"] > 0 for r in last)


def test_months_that_mix_ordinary_and_huge_amounts(spark):
    rows = monthly_category_rows("Travel", [100, 110, 90, 5]) + monthly_category_rows("Travel", [1e21], months=[4])
    assert [(r.month, r.total_spent) for r in _spikes(spark, rows)] == [(dt.date(2024, 4, 1), 1e21)]
    # In the baseline, the huge amount keeps an ordinary month from being a spike.
    rows = monthly_category_rows("Travel", [10, 5, 12, 100]) + monthly_category_rows("Travel", [1e21], months=[2])
    assert _spikes(spark, rows) == []
