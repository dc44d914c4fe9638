"""Every job with an independent SQL statement returns the same rows as DuckDB running it.

Runs on the smallest scale and on the odd-rows copy of the tables (nulls, repeated rows,
repeated keys). Order is compared separately in the operator tests.
"""

from __future__ import annotations

import os

import pytest

from tallyspark.plans import analytics_sql as A
from tallyspark.plans import csv_ledger, csv_sql, jobs, ledger, publishing, reports
from tallyspark.plans import ledger_sql as S
from tests.conftest import data_dir, duck_for
from tests.frames import assert_same_rows

CASES = [
    ("clean_ledger", ledger.clean_ledger, S.CLEAN_LEDGER_SQL),
    ("rejected_rows", ledger.rejected_rows, S.REJECTED_ROWS_SQL),
    ("ledger_row_count", ledger.ledger_row_count, S.LEDGER_ROW_COUNT_SQL),
    ("superseded_uploads", ledger.superseded_uploads, S.SUPERSEDED_UPLOADS_SQL),
    ("duplicate_deliveries", ledger.duplicate_deliveries, S.DUPLICATE_DELIVERIES_SQL),
    ("unknown_account_lines", ledger.unknown_account_lines, S.UNKNOWN_ACCOUNT_LINES_SQL),
    ("single_currency_report", ledger.single_currency_report, S.SINGLE_CURRENCY_REPORT_SQL),
    ("unify_labels", ledger.unify_labels, S.UNIFY_LABELS_SQL),
    ("fill_categories", ledger.fill_categories, S.FILL_CATEGORIES_SQL),
    ("merge_late_uploads", ledger.merge_late_uploads, S.CLEAN_LEDGER_SQL),
    ("csv_ingest", csv_ledger.csv_ingest, csv_sql.CSV_INGEST_SQL),
    ("csv_header_check", csv_ledger.csv_header_check, csv_sql.CSV_HEADER_CHECK_SQL),
    ("csv_rejected_rows", csv_ledger.csv_rejected_rows, csv_sql.CSV_REJECTED_ROWS_SQL),
    ("load_csv_ledger", csv_ledger.load_csv_ledger, csv_sql.LOAD_CSV_LEDGER_SQL),
    ("csv_monthly_trend", csv_ledger.csv_monthly_trend, csv_sql.CSV_MONTHLY_TREND_SQL),
    ("total_spending", reports.total_spending, S.TOTAL_SPENDING_SQL),
    ("spending_by_category", reports.spending_by_category, S.SPENDING_BY_CATEGORY_SQL),
    ("monthly_trend", reports.monthly_trend, S.MONTHLY_TREND_SQL),
    ("spending_by_merchant", reports.spending_by_merchant, S.SPENDING_BY_MERCHANT_SQL),
    ("top_merchants", reports.top_merchants, S.TOP_MERCHANTS_SQL),
    ("top_merchants_per_category", reports.top_merchants_per_category, S.TOP_MERCHANTS_PER_CATEGORY_SQL),
    ("category_month_spend", reports.category_month_spend, S.CATEGORY_MONTH_SPEND_SQL),
    ("coverage_profile", reports.coverage_profile, S.COVERAGE_PROFILE_SQL),
    ("spending_labels", reports.spending_labels, A.SPENDING_LABELS_SQL),
    ("named_report", jobs.named_report, S.TOP_MERCHANTS_LIMIT_5_SQL),
    ("total_spending_per_account", reports.total_spending_per_account, S.TOTAL_SPENDING_PER_ACCOUNT_SQL),
    ("spending_by_category_per_account", reports.spending_by_category_per_account, S.SPENDING_BY_CATEGORY_PER_ACCOUNT_SQL),
    ("monthly_trend_per_account", reports.monthly_trend_per_account, S.MONTHLY_TREND_PER_ACCOUNT_SQL),
    ("top_merchants_per_account", reports.top_merchants_per_account, S.TOP_MERCHANTS_PER_ACCOUNT_SQL),
    ("category_month_spend_per_account", reports.category_month_spend_per_account, S.CATEGORY_MONTH_SPEND_PER_ACCOUNT_SQL),
    ("coverage_profile_per_account", reports.coverage_profile_per_account, S.COVERAGE_PROFILE_PER_ACCOUNT_SQL),
    ("recurring_payments", reports.recurring_payments, S.RECURRING_PAYMENTS_SQL),
    ("trailing_baseline", reports.trailing_baseline, A.TRAILING_BASELINE_SQL),
    ("spending_anomalies", reports.spending_anomalies, A.SPENDING_ANOMALIES_SQL),
    ("anomaly_report", reports.anomaly_report, A.ANOMALY_REPORT_SQL),
    ("trailing_baseline_per_account", reports.trailing_baseline_per_account, A.TRAILING_BASELINE_PER_ACCOUNT_SQL),
    ("spending_anomalies_per_account", reports.spending_anomalies_per_account, A.SPENDING_ANOMALIES_PER_ACCOUNT_SQL),
    ("anomaly_report_per_account", reports.anomaly_report_per_account, A.ANOMALY_REPORT_PER_ACCOUNT_SQL),
    ("spike_count_per_account", reports.spike_count_per_account, A.SPIKE_COUNT_PER_ACCOUNT_SQL),
    ("spike_drivers", reports.spike_drivers, A.SPIKE_DRIVERS_SQL),
    ("statement_corrections", ledger.statement_corrections, S.STATEMENT_CORRECTIONS_SQL),
    ("prepare_series", reports.prepare_series, A.PREPARE_SERIES_SQL),
    ("monthly_change", reports.monthly_change, A.MONTHLY_CHANGE_SQL),
    ("series_summary", reports.series_summary, A.SERIES_SUMMARY_SQL),
    ("future_calendar", reports.future_calendar, A.FUTURE_CALENDAR_SQL),
    ("drift_forecast", reports.drift_forecast, A.DRIFT_FORECAST_SQL),
    ("drift_forecast_per_account", reports.drift_forecast_per_account, A.DRIFT_FORECAST_PER_ACCOUNT_SQL),
    ("drift_forecast_per_category", reports.drift_forecast_per_category, A.DRIFT_FORECAST_PER_CATEGORY_SQL),
    ("supplied_series_forecast", reports.supplied_series_forecast, A.SUPPLIED_SERIES_FORECAST_SQL),
    ("linear_trend_forecast", reports.linear_trend_forecast, A.LINEAR_TREND_FORECAST_SQL),
    ("forecast_timeline", reports.forecast_timeline, A.FORECAST_TIMELINE_SQL),
    ("forecast_timeline_per_account", reports.forecast_timeline_per_account, A.FORECAST_TIMELINE_PER_ACCOUNT_SQL),
    ("publish_ledger", publishing.publish_ledger, S.PUBLISH_LEDGER_SQL),
    ("incremental_category_month_rollup", jobs.incremental_category_month_rollup, S.CATEGORY_MONTH_SPEND_PER_ACCOUNT_SQL),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_independent_sql(spark, folder, name, job, sql):
    root = os.path.join(data_dir(), folder)
    actual = job(spark, root).toPandas()
    expected = duck_for(root).execute(sql).fetchdf()
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_coverage_is_exact_but_for_label_counts(spark, folder):
    root = os.path.join(data_dir(), folder)
    actual = jobs.period_coverage(spark, root).toPandas()
    expected = duck_for(root).execute(S.PERIOD_COVERAGE_SQL).fetchdf()
    estimates = ["category_count", "merchant_count"]
    assert_same_rows(actual.drop(columns=estimates), expected.drop(columns=estimates), key=["account_id"])
    assert_same_rows(actual[["account_id", *estimates]], expected[["account_id", *estimates]], key=["account_id"], rtol=0.05)
