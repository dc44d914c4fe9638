"""Report, spike and forecast jobs over the cleaned ledger under a folder.

The single-ledger jobs treat the whole input as one ledger; the ``*_per_account`` jobs run
the same analytic independently for every account in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import anomalies, forecast, reports, views
from tallyspark.plans.ledger import transactions
from tallyspark.session import fresh_folder
from tallyspark.sources import tables

ACCOUNT = ("account_id",)


# -- reports ------------------------------------------------------------------------------


def total_spending(spark: SparkSession, root: str) -> DataFrame:
    """Total spending over the whole cleaned ledger (0 when empty)."""
    return reports.total_spending(transactions(spark, root))


def spending_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Spend and count per category label, largest first."""
    return reports.spending_by_category(transactions(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Spend and count per calendar month."""
    return reports.monthly_trend(transactions(spark, root))


def spending_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Spend and count per merchant across categories, largest first."""
    return reports.spending_by_merchant(transactions(spark, root))


def top_merchants(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The ``limit`` merchants with the highest spend."""
    return reports.top_merchants(transactions(spark, root), limit)


def merchant_heavy_hitters(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Top merchants over a very large ledger in one scan.

    Partial aggregation already reduces each scan task to one row per merchant it saw, and
    the final top-k keeps ``limit`` rows per partition, so the exact answer costs one
    scan and one merchant-keyed shuffle of partial sums; the estimates are exact.
    """
    return reports.top_merchants(transactions(spark, root), limit)


def top_merchants_per_category(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """Each category's top merchants with rank."""
    return reports.top_merchants_per_category(transactions(spark, root), limit)


def category_month_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend per category and month, ordered by category then month."""
    cm = reports.category_month_spend(transactions(spark, root))
    return cm.select("month", "category", "total_spent").orderBy("category", "month")


def coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct labels and date span of the ledger."""
    return reports.coverage_profile(transactions(spark, root))


def spending_labels(spark: SparkSession, root: str) -> DataFrame:
    """Category report with money as currency labels and the grand total label."""
    return views.spending_labels(transactions(spark, root))


def total_spending_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.total_spending(transactions(spark, root), ACCOUNT)


def spending_by_category_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.spending_by_category(transactions(spark, root), ACCOUNT)


def monthly_trend_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_trend(transactions(spark, root), ACCOUNT)


def top_merchants_per_account(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return reports.top_merchants(transactions(spark, root), limit, ACCOUNT)


def category_month_spend_per_account(spark: SparkSession, root: str) -> DataFrame:
    cm = reports.category_month_spend(transactions(spark, root), ACCOUNT)
    return cm.select("account_id", "month", "category", "total_spent")


def category_share_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Each category's share of an account's spending per month, for budgeting views."""
    return reports.category_shares(transactions(spark, root), ACCOUNT)


def recurring_payments(spark: SparkSession, root: str) -> DataFrame:
    """Rent, bills and other payments that an account makes month after month."""
    return reports.recurring_payments(transactions(spark, root), ACCOUNT)


def coverage_profile_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.coverage_profile(transactions(spark, root), ACCOUNT)


def approx_coverage_profile_per_account(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_coverage_profile(transactions(spark, root), ACCOUNT)


# -- spikes -------------------------------------------------------------------------------


def _category_months(spark: SparkSession, root: str, keys=()) -> DataFrame:
    return reports.category_month_spend(transactions(spark, root), keys)


def trailing_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Every category-month scored against its three previous observed months."""
    return anomalies.trailing_baseline(_category_months(spark, root))


def spending_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Category-months that spike above their trailing baseline."""
    return anomalies.spending_anomalies(_category_months(spark, root))


def anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """The spike table as displayed."""
    return views.anomaly_report(spending_anomalies(spark, root))


def trailing_baseline_per_account(spark: SparkSession, root: str) -> DataFrame:
    cm = _category_months(spark, root, ACCOUNT)
    return anomalies.trailing_baseline(cm, ACCOUNT)


def spending_anomalies_per_account(spark: SparkSession, root: str) -> DataFrame:
    return anomalies.spending_anomalies(_category_months(spark, root, ACCOUNT), ACCOUNT)


def anomaly_report_per_account(spark: SparkSession, root: str) -> DataFrame:
    return views.anomaly_report(spending_anomalies_per_account(spark, root), ACCOUNT)


def spike_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How much each merchant adds to each of an account's spending spikes."""
    # Stored first: the spikes and what was paid for them would each clean the ledger.
    stored = fresh_folder(spark, "transactions")
    transactions(spark, root).select("account_id", "date", "amount", "category", "merchant").write.parquet(stored)
    tx = spark.read.parquet(stored)
    return anomalies.spike_drivers(tx, reports.category_month_spend(tx, ACCOUNT), ACCOUNT)


def spike_count_per_account(spark: SparkSession, root: str) -> DataFrame:
    """Spike count, newest spike month and largest excess of each account with spikes."""
    return anomalies.spike_counts(spending_anomalies_per_account(spark, root), ACCOUNT)


# -- forecasts ----------------------------------------------------------------------------


def _monthly(spark: SparkSession, root: str, keys=()) -> DataFrame:
    return reports.monthly_totals(transactions(spark, root), keys)


def _account_series(spark: SparkSession, root: str) -> DataFrame:
    return forecast.monthly_series(_monthly(spark, root, ACCOUNT), ACCOUNT)


def prepare_series(spark: SparkSession, root: str) -> DataFrame:
    """Caller-supplied monthly points cleaned into forecast input."""
    return forecast.prepare_series(tables.series_points(spark, root))


def monthly_change(spark: SparkSession, root: str) -> DataFrame:
    """Each account's month-over-month change in spending."""
    return forecast.monthly_change(_account_series(spark, root), ACCOUNT)


def series_summary(spark: SparkSession, root: str) -> DataFrame:
    """Length, endpoints and mean change of each account's monthly series."""
    return forecast.series_summary(_account_series(spark, root), ACCOUNT)


def future_calendar(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Forecast dates per account with at least two months."""
    summary = forecast.series_summary(_account_series(spark, root), ACCOUNT)
    return forecast.future_calendar(summary, ACCOUNT, periods).select("account_id", "h", "ds")


def drift_forecast(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Drift forecast of the whole ledger's monthly spending."""
    return forecast.drift_forecast(forecast.monthly_series(_monthly(spark, root)), (), periods)


def drift_forecast_per_account(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    return forecast.drift_forecast(_account_series(spark, root), ACCOUNT, periods)


def drift_forecast_per_category(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Drift forecast of each category label's monthly spending."""
    cm = reports.category_month_spend(transactions(spark, root))
    series = cm.select("category", F.col("month").alias("ds"), F.col("total_spent").alias("y"))
    return forecast.drift_forecast(series, ("category",), periods)


def supplied_series_forecast(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Drift forecast of every caller-supplied series."""
    series = forecast.prepare_series(tables.series_points(spark, root))
    return forecast.drift_forecast(series, ("series_id",), periods)


def linear_trend_forecast(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Least-squares line through each account's monthly spending."""
    return forecast.linear_trend_forecast(_account_series(spark, root), ACCOUNT, periods)


def seasonal_forecast(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Trend plus yearly seasonality forecast of the whole ledger's monthly spending."""
    return forecast.seasonal_forecast(forecast.monthly_series(_monthly(spark, root)), (), periods)


def seasonal_forecast_per_account(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    return forecast.seasonal_forecast(_account_series(spark, root), ACCOUNT, periods)


def forecast_with_fallback(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Seasonal forecast of the ledger, or drift when the fit fails."""
    return forecast.forecast_with_fallback(forecast.monthly_series(_monthly(spark, root)), (), periods)


def forecast_with_fallback_per_account(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    return forecast.forecast_with_fallback(_account_series(spark, root), ACCOUNT, periods)


def supplied_series_seasonal_forecast(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Seasonal forecast with per-series drift fallback for caller-supplied series."""
    series = forecast.prepare_series(tables.series_points(spark, root))
    return forecast.forecast_with_fallback(series, ("series_id",), periods)


def forecast_timeline(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    """Monthly history and drift forecast in one date-ordered table."""
    monthly = _monthly(spark, root)
    fc = forecast.drift_forecast(forecast.monthly_series(monthly), (), periods)
    return views.forecast_timeline(monthly, fc)


def forecast_timeline_per_account(spark: SparkSession, root: str, periods: int = 30) -> DataFrame:
    monthly = _monthly(spark, root, ACCOUNT)
    fc = forecast.drift_forecast(forecast.monthly_series(monthly, ACCOUNT), ACCOUNT, periods)
    return views.forecast_timeline(monthly, fc, ACCOUNT)


def forecast_backtest_per_account(spark: SparkSession, root: str, holdout: int = 3) -> DataFrame:
    """Held-out accuracy of each forecast method on every account's last months."""
    return forecast.backtest(_account_series(spark, root), ACCOUNT, holdout)
