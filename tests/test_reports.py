"""Report semantics: ties, order, empty input, keyed runs and partition independence."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import anomalies, cleaning, reports
from tests.builders import TX_DDL, transactions

ROWS = [
    ("2024-01-03", 50.0, "Food", "B"),
    ("2024-01-04", 50.0, "Food", "A"),
    ("2024-02-01", 70.0, "Rent", "C"),
    ("2024-02-09", -20.0, "Food", "A"),
    ("2024-02-09", 0.1, "food", "A"),
    ("2024-02-10", 0.2, "food", "A"),
]


def test_top_merchants_tie_is_cut_by_name(spark):
    tx = transactions(spark, [r for r in ROWS[:3]])
    got = [(r.merchant, r.total_spent) for r in reports.top_merchants(tx, 2).collect()]
    assert got == [("C", 70.0), ("A", 50.0)]


def test_top_merchants_limits(spark):
    tx = transactions(spark, ROWS)
    assert reports.top_merchants(tx, 0).count() == 0
    assert reports.top_merchants(tx, 10).count() == 3
    with pytest.raises(ValueError):
        reports.top_merchants(tx, -1)


def test_category_order_and_exact_labels(spark):
    tx = transactions(spark, ROWS)
    got = [(r.category, r.total_spent, r.transaction_count) for r in reports.spending_by_category(tx).collect()]
    assert got == [("Food", 80.0, 3), ("Rent", 70.0, 1), ("food", pytest.approx(0.3, abs=0), 2)]
    assert got[2][1] == 0.3  # exact decimal sum, not 0.30000000000000004


def test_totals_add_up(spark):
    tx = transactions(spark, ROWS)
    total = reports.total_spending(tx).first()[0]
    by_cat = sum(r.total_spent for r in reports.spending_by_category(tx).collect())
    by_month = sum(r.total_spent for r in reports.monthly_trend(tx).collect())
    by_merchant = sum(r.total_spent for r in reports.spending_by_merchant(tx).collect())
    assert total == pytest.approx(150.3) and by_cat == pytest.approx(total)
    assert by_month == pytest.approx(total) and by_merchant == pytest.approx(total)


def test_monthly_trend_has_no_gap_filling(spark):
    tx = transactions(spark, [("2024-01-05", 1.0, "x", "m"), ("2024-04-05", 2.0, "x", "m")])
    got = [(str(r.month), r.transaction_count) for r in reports.monthly_trend(tx).collect()]
    assert got == [("2024-01-01", 1), ("2024-04-01", 1)]


def test_empty_ledger(spark):
    tx = spark.createDataFrame([], TX_DDL)
    assert reports.total_spending(tx).collect()[0][0] == 0.0
    assert reports.spending_by_category(tx).count() == 0
    assert reports.monthly_trend(tx).columns == ["month", "total_spent", "transaction_count"]
    prof = reports.coverage_profile(tx).first()
    assert (prof.row_count, prof.category_count, prof.merchant_count, prof.first_date, prof.span_days) == (
        0, 0, 0, None, None
    )
    assert reports.total_spending(tx, ("account_id",)).count() == 0


def test_keyed_equals_each_key_alone(spark):
    a = transactions(spark, ROWS, account_id=1)
    b = transactions(spark, [("2024-03-01", 5.0, "Rent", "Z"), ("2024-03-02", 9.0, "Rent", "Y")], account_id=2)
    both = a.unionByName(b)
    keyed = {
        (r.account_id, r.rank): (r.merchant, r.total_spent)
        for r in reports.top_merchants(both, 2, ("account_id",)).collect()
    }
    for acct, tx in ((1, a), (2, b)):
        alone = [(r.merchant, r.total_spent) for r in reports.top_merchants(tx, 2).collect()]
        assert [keyed[(acct, i + 1)] for i in range(len(alone))] == alone


def test_repartitioning_changes_nothing(spark):
    tx = transactions(spark, ROWS * 7)
    once = reports.spending_by_category(tx).collect()
    again = reports.spending_by_category(tx.repartition(5, F.col("merchant"))).collect()
    assert once == again


def test_per_category_top_merchants(spark):
    tx = transactions(spark, ROWS)
    got = [(r.category, r.rank, r.merchant) for r in reports.top_merchants_per_category(tx, 1).collect()]
    assert got == [("Food", 1, "B"), ("Rent", 1, "C"), ("food", 1, "A")]


def test_coverage_profile(spark):
    tx = transactions(spark, ROWS)
    p = reports.coverage_profile(tx).first()
    assert (p.row_count, p.category_count, p.merchant_count, p.span_days) == (6, 3, 3, 38)


def test_approx_coverage_close_to_exact(spark):
    rows = [("2024-01-01", 1.0, f"c{i % 40}", f"m{i}") for i in range(300)]
    tx = transactions(spark, rows)
    approx = reports.approx_coverage_profile(tx).first()
    exact = reports.coverage_profile(tx, ("account_id",)).first()
    assert approx.row_count == exact.row_count and approx.first_date == exact.first_date
    assert abs(approx.category_count - exact.category_count) <= 0.05 * exact.category_count
    assert abs(approx.merchant_count - exact.merchant_count) <= 0.05 * exact.merchant_count


def test_approx_coverage_counts_empty_labels(spark):
    tx = transactions(spark, [("2024-01-01", 1.0, "", "a"), ("2024-01-02", 1.0, "x", "")])
    found = reports.approx_coverage_profile(tx).first()
    assert (found.category_count, found.merchant_count) == (2, 2)


def test_drivers_add_up_to_the_spike(spark):
    rows = [(f"2024-0{m}-01", 0.1, "Food", "cafe") for m in (1, 2, 3, 5)]
    rows += [("2024-02-03", 30.0, "Food", "deli"), ("2024-05-09", 500.0, "Food", "caterer"), ("2024-05-09", 7.0, "Fun", "deli")]
    tx = transactions(spark, rows)
    months = reports.category_month_spend(tx, ("account_id",))
    found = {r.merchant: (r.month_spent, r.usual_spent, r.increase) for r in anomalies.spike_drivers(tx, months).collect()}
    assert found == {"cafe": (0.1, pytest.approx(0.1), 0.0), "deli": (0.0, 10.0, -10.0), "caterer": (500.0, 0.0, 500.0)}
    spike = anomalies.spending_anomalies(months, ("account_id",)).first()
    assert sum(x[2] for x in found.values()) == pytest.approx(spike.amount_above_normal)


def test_recurring_payments_are_unbroken_runs(spark):
    def paid(merchant, amount, *months):
        return [(f"{m}-{1 + i}", amount, "Bills", merchant) for i, m in enumerate(months)]

    rows = paid("rent", 900.0, "2023-11", "2023-12", "2023-12", "2024-01")  # over a new year, twice in one month
    rows += paid("gym", 30.0, "2024-01", "2024-02", "2024-04", "2024-05")  # never three in a row
    rows += paid("phone", 10.0, "2024-01", "2024-02", "2024-03") + paid("phone", 12.0, "2024-04", "2024-05")
    rows += paid("refund", -5.0, "2024-01", "2024-02", "2024-03")
    tx = transactions(spark, [(f"{d[:8]}{int(d[8:]):02d}", *rest) for d, *rest in rows])
    found = {tuple(map(str, r)) for r in reports.recurring_payments(tx).collect()}
    assert found == {
        ("1", "rent", "900.0", "2023-11-01", "2024-01-01", "3"),
        ("1", "phone", "10.0", "2024-01-01", "2024-03-01", "3"),
    }


def test_totals_of_very_large_and_very_small_amounts(spark):
    tx = spark.createDataFrame([(1, 4e-7)] * 10 + [(2, 1e40), (2, 1.0)] + [(3, 0.1)] * 3, "account_id long, amount double")
    found = {r[0]: r[1] for r in reports.total_spending(tx, ("account_id",)).collect()}
    assert abs(found[1] - 4e-6) < 1e-18 and found[2] == 1e40 and found[3] == 0.3


def test_amounts_beyond_exact_sums_are_not_lost(spark, scratch):
    import uuid

    from tallyspark.operators.views import spending_labels
    from tallyspark.plans.jobs import incremental_category_month_rollup
    from tallyspark.plans.named_reports import run_named_report
    from tallyspark.streaming.ledger_stream import LedgerBatchWriter, LedgerStreamTables
    from tests.builders import entries, files

    # Made-up amounts of any size that an upload may hold.
    amounts = [("a", "1e21"), ("a", "5"), ("b", "1e40"), ("c", "4e-7"), ("c", "4e-7"), ("d", "12.34")]
    totals = {"a": 1e21 + 5, "b": 1e40, "c": 8e-7, "d": 12.34}
    uploads = files(spark, [(1, 1, "jan", "2024-02-01 00:00:00", None)])
    lines = entries(spark, [(1, 1, i, "2024-1-5", a, c, c) for i, (c, a) in enumerate(amounts, 1)])
    root = f"{scratch}/large-{uuid.uuid4().hex[:8]}"
    uploads.write.parquet(f"{root}/ledger_files.parquet")
    lines.write.parquet(f"{root}/ledger_entries.parquet")
    tx = cleaning.clean_ledger(lines, uploads)

    def found(rows, key="category"):
        return {r[key]: r["total_spent"] for r in rows.collect()}

    assert found(run_named_report(spark, tx, "spending_by_category")) == pytest.approx(totals)
    assert found(run_named_report(spark, tx, "top_merchants", [9]), "merchant") == pytest.approx(totals)
    assert run_named_report(spark, tx, "total_spending").first()[0] == pytest.approx(1e40)
    assert found(incremental_category_month_rollup(spark, root)) == pytest.approx(totals)
    tables = LedgerStreamTables(f"{root}/stream", buckets=2)
    LedgerBatchWriter(uploads, tables)(lines, 0)
    assert found(tables.category_month(spark)) == pytest.approx(totals)
    assert tables.monthly(spark).first()["total_spent"] == pytest.approx(1e40)
    labels = [(r.category, r.spent_label) for r in spending_labels(tx).collect()]
    assert labels == [
        ("b", "$10,000,000,000,000,000" + ",000" * 8 + ".00"), ("a", "$1,000,000,000,000,000,000,000.00"), ("d", "$12.34"), ("c", "$0.00"),
    ]


def test_any_range_of_months_is_covered_from_the_summaries(spark):
    rng = random.Random(3)
    days = [dt.date(2023, 1, 1) + dt.timedelta(d) for d in range(365)]
    rows = [(rng.choice(days), rng.randrange(5), f"c{rng.randrange(9)}", f"m{rng.randrange(3000)}") for _ in range(30_000)]
    rows += [(dt.date(2023, 3, 31), 9, "", "m"), (dt.date(2023, 4, 1), 9, " ", "m")]
    tx = spark.createDataFrame(rows, "date date, account_id long, category string, merchant string")
    monthly = reports.monthly_coverage(tx).persist()
    for first, last in (("2023-03-01", "2023-03-01"), ("2023-02-01", "2023-05-17"), ("2020-01-01", "2030-01-01"), ("2024-01-01", "2024-02-01")):
        inside = [r for r in rows if first[:7] <= r[0].isoformat()[:7] <= last[:7]]
        found = {r["account_id"]: r for r in reports.period_coverage(monthly, first, last).collect()}
        assert set(found) == {r[1] for r in inside}
        for account, got in found.items():
            own = [r for r in inside if r[1] == account]
            dates = [r[0] for r in own]
            assert (got.row_count, got.first_date, got.last_date) == (len(own), min(dates), max(dates))
            assert got.span_days == (max(dates) - min(dates)).days
            assert got.category_count == len({r[2] for r in own})
            assert got.merchant_count == pytest.approx(len({r[3] for r in own}), rel=0.05)
