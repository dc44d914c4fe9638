"""Table jobs: full refresh, load-if-missing, named reports, upserts and the report refresh."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import cleaning, reports
from tallyspark.plans import catalog, jobs, ledger
from tallyspark.plans.named_reports import report_names, run_named_report
from tests.builders import transactions

ROWS_A = [("2024-01-03", 50.0, "Food", "B"), ("2024-01-04", 50.0, "Food", "A"), ("2024-02-01", 70.0, "Rent", "C")]
ROWS_B = [("2024-05-01", 1.0, "Fees", "Bank")]


def _name(prefix):
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def test_refresh_replaces_rows(spark):
    name = _name("ledger")
    assert catalog.refresh_table(transactions(spark, ROWS_A), name).first()[0] == 3
    assert catalog.refresh_table(transactions(spark, ROWS_B), name).first()[0] == 1
    assert [r.merchant for r in spark.table(name).collect()] == ["Bank"]


def test_refresh_empty(spark):
    name = _name("ledger")
    assert catalog.refresh_table(transactions(spark, []).limit(0), name).first()[0] == 0


def test_ensure_leaves_existing_table(spark):
    name = _name("ledger")
    first = catalog.ensure_table(spark, name, lambda: transactions(spark, ROWS_A)).count()
    second = catalog.ensure_table(spark, name, lambda: transactions(spark, ROWS_B))
    assert first == 3 and second.count() == 3


def test_named_reports(spark):
    assert report_names() == ["monthly_spending_trend", "spending_by_category", "top_merchants", "total_spending"]
    tx = transactions(spark, ROWS_A)
    got = run_named_report(spark, tx, "top_merchants", [2]).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in reports.top_merchants(tx, 2).collect()]
    assert run_named_report(spark, tx, "total_spending").first()[0] == 170.0
    with pytest.raises(KeyError):
        run_named_report(spark, tx, "no_such_report")


def test_merge_and_rollup_equal_batch(spark, small_root):
    merged = ledger.merge_late_uploads(spark, small_root, name=_name("merged"))
    batch = ledger.clean_ledger(spark, small_root)
    assert merged.exceptAll(batch).count() == 0 and batch.exceptAll(merged).count() == 0
    rollup = jobs.incremental_category_month_rollup(spark, small_root, name=_name("rollup"))
    expected = reports.category_month_spend(ledger.transactions(spark, small_root), ("account_id",)).select(
        "account_id", "month", "category", "total_spent"
    )
    assert rollup.exceptAll(expected).count() == 0 and expected.exceptAll(rollup).count() == 0


def test_report_refresh_counts(spark, small_root):
    out = {r.table_name: r.row_count for r in jobs.monthly_report_refresh(spark, small_root).collect()}
    assert set(out) == {name for name, _ in jobs.PER_ACCOUNT_REPORTS}
    tx = ledger.transactions(spark, small_root)
    assert out["monthly_trend_per_account"] == reports.monthly_trend(tx, ("account_id",)).count()


def test_dashboard_summary_single_row(spark):
    tx = transactions(spark, ROWS_A)
    rows = jobs.dashboard_summary(tx).collect()
    assert len(rows) == 1 and rows[0].total_spending == 170.0 and rows[0].top_merchant == "C"


def test_dashboard_sections_equal_the_separate_reports(spark):
    food = [(f"2024-0{m}-05", a, "Food", f"Shop {m}") for m, a in enumerate((10.0, 11.0, 9.0, 10.0, 50.0), 1)]
    tx = transactions(spark, [*food, *ROWS_A]).persist()
    rows = jobs.dashboard_sections(tx, merchants=3).collect()

    def shown(section, *columns):
        found = sorted((r for r in rows if r.section == section), key=lambda r: r.position)
        assert [r.position for r in found] == list(range(1, len(found) + 1))
        return [tuple(r[c] for c in columns) for r in found]

    spend = ("amount", "transaction_count")
    assert shown("total", "amount") == [(260.0,)]
    assert shown("category", "label", *spend) == [tuple(r) for r in reports.spending_by_category(tx).collect()]
    assert shown("month", "date", *spend) == [tuple(r) for r in reports.monthly_trend(tx).collect()]
    assert shown("merchant", "label", *spend) == [tuple(r) for r in reports.top_merchants(tx, 3).collect()]
    assert shown("spike", "date", "label", "amount", "rolling_mean") == [(dt.date(2024, 5, 1), "Food", 50.0, 10.0)]
    forecasts = shown("forecast", "date", "yhat_lower", "yhat", "yhat_upper")
    assert [f[0] for f in forecasts] == [dt.date(2024, 5, 1) + dt.timedelta(d) for d in range(1, 31)]
    assert all(low <= mid <= high for _, low, mid, high in forecasts)
    empty = jobs.dashboard_sections(tx.limit(0)).collect()
    assert [(r.section, r.amount) for r in empty] == [("total", 0.0)]


def test_category_shares(spark):
    refund = [("2024-03-01", 0.3, "Food", "A"), ("2024-03-02", -0.1, "Rent", "B"), ("2024-03-03", -0.2, "Fees", "C")]
    shares = reports.category_shares(transactions(spark, [*ROWS_A, ("2024-01-09", -20.0, "Fees", "D"), *refund]), ("account_id",))
    found = {(r.month.month, r.category): (r.month_total, r.share) for r in shares.collect()}
    assert found == {
        (1, "Food"): (80.0, 1.25), (1, "Fees"): (80.0, -0.25), (2, "Rent"): (70.0, 1.0),
        (3, "Food"): (0.0, None), (3, "Rent"): (0.0, None), (3, "Fees"): (0.0, None),
    }


def test_clean_columns_are_the_table_columns(spark, small_root):
    assert ledger.clean_ledger(spark, small_root).columns == list(cleaning.TRANSACTION_COLUMNS)


def test_failed_refresh_keeps_the_rows(spark):
    catalog.refresh_table(spark.range(3), "refreshed").collect()
    with pytest.raises(Exception, match="broken"):
        catalog.refresh_table(spark.range(3).where(F.raise_error(F.lit("broken")).isNull()), "refreshed")
    assert spark.table("refreshed").count() == 3


def test_upsert_clears_a_partition_that_loses_all_rows(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "x long, part int")
    catalog.refresh_table(rows, "upserted", partition_by=("part",)).collect()
    touched = spark.createDataFrame([(0,), (1,)], "part int")
    catalog.overwrite_partitions(spark, "upserted", spark.createDataFrame([(9, 1)], "x long, part int"), touched)
    assert sorted(tuple(r) for r in spark.table("upserted").collect()) == [(3, 2), (9, 1)]


def test_forecast_refresh_computes_its_series_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(y):
        seen.add(1)
        return y

    points = spark.sql("SELECT 1L AS account_id, add_months(DATE'2024-01-01', id) AS ds, id * 10D AS y FROM range(0, 3, 1, 1)")
    series = points.withColumn("y", F.udf(count, "double")("y"))
    assert jobs.refresh_forecasts(series, _name("counted")).first()["n_points"] == 3
    assert seen.value == 3
