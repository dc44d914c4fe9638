"""Plan shape: pruned scans, no Python in the hot path, bounded per-key top-k, one window."""

from __future__ import annotations

import re

from tallyspark.operators import reports as report_operators
from tallyspark.plans import jobs, ledger, reports
from tests.builders import transactions


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_clean_ledger_is_pruned_and_python_free(spark, small_root, capsys):
    plan = _plan(ledger.clean_ledger(spark, small_root), capsys)
    assert "EvalPython" not in plan and "InPandas" not in plan
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    entry_schema = next(s for s in schemas if "line_no" in s)
    assert "received_at" not in entry_schema


def test_per_account_top_k_trims_before_the_shuffle(spark, small_root, capsys):
    plan = _plan(reports.top_merchants_per_account(spark, small_root), capsys)
    assert "WindowGroupLimit" in plan


def test_spikes_use_one_window(spark, small_root, capsys):
    plan = _plan(reports.spending_anomalies_per_account(spark, small_root), capsys)
    assert len(re.findall(r"\bWindow \(", plan)) == 1
    assert "EvalPython" not in plan


def test_forecasts_do_not_sort_their_months(spark, small_root, capsys):
    assert "rangepartitioning" not in _plan(reports.drift_forecast_per_account(spark, small_root), capsys)


def test_reports_aggregate_partially(spark, small_root, capsys):
    plan = _plan(reports.spending_by_category(spark, small_root), capsys)
    assert "partial_sum" in plan


def test_cleaning_moves_each_line_once_when_uploads_are_too_many_to_broadcast(spark, small_root, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(ledger.clean_ledger(spark, small_root), capsys)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # one for the lines, two for the uploads: by statement name and by upload
    assert len(re.findall(r"\bExchange \(", plan)) == 3


def test_only_fields_of_the_result_are_shuffled(spark, small_root, capsys):
    plan = _plan(reports.total_spending(spark, small_root), capsys)
    assert "line_no" in plan and "merchant" not in plan and "category" not in plan


def test_recurring_payments_move_each_charge_once(spark, capsys):
    tx = spark.range(10).selectExpr("id account_id", "string(id) merchant", "double(id) amount", "date_from_unix_date(int(id)) date")
    assert len(re.findall(r"\bExchange \(", _plan(report_operators.recurring_payments(tx), capsys))) == 1


def test_money_labels_clean_the_ledger_once(spark, small_root, capsys):
    assert "Subquery" not in _plan(reports.spending_labels(spark, small_root), capsys)


def test_stored_spikes_are_not_sorted(spark, capsys):
    tx = spark.range(10).selectExpr("id account_id", "string(id) category", "double(id) amount", "date_from_unix_date(int(id)) date")
    spikes = dict(jobs.PER_ACCOUNT_REPORTS)["spending_anomalies_per_account"](tx)
    assert "rangepartitioning" not in _plan(spikes, capsys)


def test_dashboard_summary_shuffles_merchants_once(spark, capsys):
    tx = transactions(spark, [("2024-01-03", 50.0, "Food", "Shop")])
    plan = _plan(jobs.dashboard_summary(tx, ("account_id",)), capsys)
    assert len(re.findall(r"hashpartitioning\([^)]*merchant", plan)) == 1


def test_spike_drivers_clean_the_ledger_once(spark, small_root, capsys):
    plan = _plan(reports.spike_drivers(spark, small_root), capsys)
    assert "merchant" in plan and "ledger_entries" not in plan
