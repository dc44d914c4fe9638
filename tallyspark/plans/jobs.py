"""Multi-step batch jobs: named reports, the report refresh, dashboard runs and the
incrementally maintained category-month rollup."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import MONEY, money_rest, money_sum, money_total, whole_total
from tallyspark.operators import anomalies, cleaning, forecast, reports
from tallyspark.operators.uploads import lines_among
from tallyspark.plans.catalog import ensure_table, overwrite_partitions, refresh_table
from tallyspark.plans.ledger import (
    DEFAULT_CUTOFF,
    account_bucket,
    load_ledger,
    table_name,
    transactions,
    uploaded_since,
)
from tallyspark.plans.named_reports import run_named_report
from tallyspark.session import fresh_folder
from tallyspark.sources import tables

ACCOUNT = ("account_id",)


def named_report(spark: SparkSession, root: str, name: str = "top_merchants", parameters: list | None = None) -> DataFrame:
    """Run a stored report by name; by default ``top_merchants`` with the limit bound to 5."""
    params = [5] if parameters is None and name == "top_merchants" else parameters
    return run_named_report(spark, transactions(spark, root), name, params)


# Per-account report tables written by the refresh job, by name.
PER_ACCOUNT_REPORTS = (
    ("total_spending_per_account", lambda tx: reports.total_spending(tx, ACCOUNT)),
    ("spending_by_category_per_account", lambda tx: reports.spending_by_category(tx, ACCOUNT)),
    ("monthly_trend_per_account", lambda tx: reports.monthly_trend(tx, ACCOUNT)),
    ("top_merchants_per_account", lambda tx: reports.top_merchants(tx, 10, ACCOUNT)),
    (
        "spending_anomalies_per_account",
        lambda tx: anomalies.spikes(reports.category_month_spend(tx, ACCOUNT), ACCOUNT),
    ),
)


def monthly_report_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the ledger, then rewrite every per-account report table from the loaded table.

    Reports read the freshly written ledger table, not the raw input, so cleaning runs once
    and each report starts from a short lineage. Returns ``table_name, row_count``.
    """
    ledger_name = table_name("ledger", root)
    load_ledger(spark, root, ledger_name).collect()
    tx = spark.table(ledger_name)
    counts = []
    for name, build in PER_ACCOUNT_REPORTS:
        target = table_name(name, root)
        refresh_table(build(tx), target).collect()
        counts.append(spark.table(target).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


SUMMARY_COLUMNS = (
    "total_spending", "row_count", "category_count", "merchant_count", "month_count", "top_merchant", "top_merchant_spent",
    "spike_count", "forecast_at_horizon", "forecast_method",
)


def dashboard_summary(tx: DataFrame, keys=(), periods: int = 30) -> DataFrame:
    """The dashboard's figures in one row per key: total, coverage, month count, top
    merchant, spike count and the forecast at the end of the horizon (seasonal model with
    drift fallback). Without keys the whole ledger is one key, so the parts join on it
    rather than by a cross join."""
    k = list(keys) or ["_ledger"]
    if not keys:
        tx = tx.withColumn("_ledger", F.lit(0))
    # Labels are summed up once, for the counts of labels as well as for the totals.
    categories = tx.groupBy(*k, "category").agg(
        money_sum("amount").alias("exact"), money_rest("amount").alias("rest"), F.count(F.lit(1)).alias("n")
    )
    total = categories.groupBy(*k).agg(
        whole_total(F.sum("exact"), F.sum("rest")).alias("total_spending"),
        F.sum("n").alias("row_count"),
        F.count("category").alias("category_count"),
    )
    merchants = tx.groupBy(*k, "merchant").agg(money_total("amount").alias("total_spent"))
    top = F.min(F.struct(-F.col("total_spent"), "merchant", "total_spent"))
    merchants = merchants.groupBy(*k).agg(F.count("merchant").alias("merchant_count"), top.alias("top")).select(
        *k, "merchant_count", F.col("top.merchant").alias("top_merchant"), F.col("top.total_spent").alias("top_merchant_spent")
    )
    monthly = reports.monthly_totals(tx, k)
    months = monthly.groupBy(*k).agg(F.count(F.lit(1)).alias("month_count"))
    spikes = anomalies.spikes(reports.category_month_spend(tx, k), k)
    spike_n = spikes.groupBy(*k).agg(F.count(F.lit(1)).alias("spike_count"))
    fc = forecast.forecast_with_fallback(forecast.monthly_series(monthly, k), k, periods)
    horizon = fc.groupBy(*k).agg(
        F.max_by("yhat", "ds").alias("forecast_at_horizon"), F.max_by("method", "ds").alias("forecast_method")
    )
    out = total
    for part in (merchants, months, spike_n, horizon):
        out = out.join(part, k, "left")
    out = out.fillna(0, subset=["spike_count"]).select(*k, *SUMMARY_COLUMNS).orderBy(*k)
    return out if keys else out.drop("_ledger")


def dashboard_run(spark: SparkSession, root: str) -> DataFrame:
    """Ensure the ledger table, then compute the dashboard's figures from it in one run."""
    name = table_name("ledger", root)
    tx = ensure_table(spark, name, lambda: transactions(spark, root))
    return dashboard_summary(tx)


def dashboard_run_per_account(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's figures for every account at once, one row per account."""
    name = table_name("ledger", root)
    tx = ensure_table(spark, name, lambda: transactions(spark, root))
    return dashboard_summary(tx, ACCOUNT)


DASHBOARD_DDL = {
    "label": "string", "date": "date", "amount": "double", "transaction_count": "bigint", "rolling_mean": "double",
    "rolling_std": "double", "amount_above_normal": "double", "yhat": "double", "yhat_lower": "double", "yhat_upper": "double",
}


def dashboard_sections(tx: DataFrame, merchants: int = 10, periods: int = 30) -> DataFrame:
    """Every table that the dashboard shows, one below the other.

    ``section`` names the table (``total``, ``category``, ``month``, ``merchant``, ``spike``, ``forecast``) and
    ``position`` counts its rows from 1 in the order shown. Columns that a table lacks are null. Each
    table is a finished report, small enough to number its rows in one task.
    """

    def section(name: str, rows: DataFrame, order: list[Column], **renamed: str) -> DataFrame:
        sources = {c: renamed.get(c, c) for c in DASHBOARD_DDL}
        columns = [
            (F.col(source) if source in rows.columns else F.lit(None)).cast(DASHBOARD_DDL[c]).alias(c)
            for c, source in sources.items()
        ]
        position = F.row_number().over(Window.orderBy(*order)).alias("position")
        return rows.select(F.lit(name).alias("section"), position, *columns)

    monthly = reports.monthly_totals(tx)
    spikes = anomalies.spending_anomalies(reports.category_month_spend(tx))
    forecasts = forecast.forecast_with_fallback(forecast.monthly_series(monthly), periods=periods)
    largest = F.desc("total_spent")
    parts = [
        section("total", reports.total_spending(tx), [F.lit(1)], amount="total_spending"),
        section("category", reports.spending_by_category(tx), [largest, F.asc("category")], label="category", amount="total_spent"),
        section("month", monthly, [F.asc("month")], date="month", amount="total_spent"),
        section("merchant", reports.top_merchants(tx, merchants), [largest, F.asc("merchant")], label="merchant", amount="total_spent"),
        section(
            "spike", spikes, [F.desc("month"), F.desc("amount_above_normal"), F.asc("category")],
            label="category", date="month", amount="total_spent",
        ),
        section("forecast", forecasts, [F.asc("ds")], date="ds"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ensure the ledger table, then return every table of the dashboard, complete, from one run."""
    name = table_name("ledger", root)
    return dashboard_sections(ensure_table(spark, name, lambda: transactions(spark, root)))


def _rollup_delta(tx: DataFrame, sign: int) -> DataFrame:
    return tx.groupBy("account_id", month_start("date").alias("month"), "category").agg(
        (money_sum("amount") * F.lit(sign)).cast(MONEY).alias("spent_exact"),
        (money_rest("amount") * F.lit(sign)).alias("spent_rest"),
        (F.count(F.lit(1)) * F.lit(sign)).alias("transaction_count"),
    )


def incremental_category_month_rollup(
    spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, name: str | None = None
) -> DataFrame:
    """Build the per-account category-month rollup from uploads before ``cutoff``, then
    merge the later uploads by changing only the keys they touch.

    For each statement name with a late upload, the delta is the new current upload's rows
    minus the rows of the upload that was current before; keys left with no transactions
    are removed. Only the account buckets of touched accounts are rewritten.
    """
    entries, files = tables.ledger_entries(spark, root), tables.ledger_files(spark, root)
    name = name or table_name("category_month_rollup", root)
    late = uploaded_since(files, cutoff)
    early_files = files.join(late.select("file_id"), "file_id", "left_anti")
    initial = _rollup_delta(cleaning.clean_ledger(entries, early_files), 1).withColumn(
        "account_bucket", account_bucket()
    )
    refresh_table(initial, name, partition_by=("account_bucket",)).collect()

    names = late.select("account_id", "file_name").distinct()
    touched_files = files.join(names, ["account_id", "file_name"], "left_semi")
    lines = lines_among(entries, touched_files)
    before = cleaning.clean_ledger(lines, early_files.join(names, ["account_id", "file_name"], "left_semi"))
    after = cleaning.clean_ledger(lines, touched_files)
    delta = _rollup_delta(after, 1).unionByName(_rollup_delta(before, -1))
    key = ["account_id", "month", "category"]
    current = spark.table(name)
    buckets = names.select(account_bucket().alias("account_bucket")).distinct()
    touched_part = current.join(buckets, "account_bucket", "left_semi").drop("account_bucket")
    merged = (
        touched_part.unionByName(delta)
        .groupBy(*key)
        .agg(
            F.sum("spent_exact").cast(MONEY).alias("spent_exact"), F.sum("spent_rest").alias("spent_rest"),
            F.sum("transaction_count").alias("transaction_count"),
        )
        .where(F.col("transaction_count") > 0)
        .withColumn("account_bucket", account_bucket())
    )
    overwrite_partitions(spark, name, merged, buckets)
    return spark.table(name).select(*key, whole_total("spent_exact", "spent_rest").alias("total_spent"))


def refresh_forecasts(
    series: DataFrame, name: str, timeout_seconds: float = 45.0, periods: int = 30, fit: Callable = forecast.fit_seasonal
) -> DataFrame:
    """Forecast each account of ``series``, replace table ``name`` with the forecasts, and tell how each was made.

    The table has ``account_id, ds, yhat, yhat_lower, yhat_upper``. An account whose ``fit`` fails, or runs longer than
    ``timeout_seconds`` and is stopped, gets the drift forecast; the others keep theirs. Returns ``account_id,
    n_points, forecast_days, method``; the method is ``none`` for accounts with a single month. Forecasts are
    made once, since a second run could stop other fits than the first.
    """
    spark = series.sparkSession
    # Stored first: the two models and the counts would each clean the ledger for it again.
    stored = fresh_folder(spark, "series")
    series.write.parquet(stored)
    series = spark.read.parquet(stored)
    seasonal = forecast.seasonal_forecast(series, ACCOUNT, periods, timeout_seconds=timeout_seconds, fit=fit)
    folder = fresh_folder(spark, "forecasts")
    forecast.forecast_with_fallback(series, ACCOUNT, periods, seasonal=seasonal).write.parquet(folder)
    made = spark.read.parquet(folder)
    refresh_table(made.drop("method"), name).collect()
    days = made.groupBy("account_id").agg(F.count(F.lit(1)).alias("forecast_days"), F.min("method").alias("method"))
    points = series.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_points"))
    return points.join(days, "account_id", "left").fillna({"forecast_days": 0, "method": "none"})


def forecast_refresh(spark: SparkSession, root: str, timeout_seconds: float = 45.0, name: str | None = None) -> DataFrame:
    """Forecast and store every account's monthly spending, thirty days ahead; see ``refresh_forecasts``."""
    monthly = reports.monthly_totals(transactions(spark, root), ACCOUNT)
    return refresh_forecasts(forecast.monthly_series(monthly, ACCOUNT), name or table_name("forecasts", root), timeout_seconds)


def forecast_interval_check(spark: SparkSession, root: str) -> DataFrame:
    """How often the seasonal forecast's bounds hold each account's last three months, hidden from the fit."""
    monthly = reports.monthly_totals(transactions(spark, root), ACCOUNT)
    return forecast.interval_check(forecast.monthly_series(monthly, ACCOUNT))


def period_coverage(
    spark: SparkSession, root: str, first_month: str = "2022-04-01", last_month: str = "2023-03-01", name: str | None = None
) -> DataFrame:
    """Store one coverage summary per account and month, then profile a range of months from these alone.

    Other ranges can be answered from the stored table ``name`` with ``reports.period_coverage``. Its rows lie in order
    of month within each file, so that a range skips the rest.
    """
    name = name or table_name("monthly_coverage", root)
    summaries = reports.monthly_coverage(transactions(spark, root), ACCOUNT)
    refresh_table(summaries.sortWithinPartitions("month"), name).collect()
    return reports.period_coverage(spark.table(name), first_month, last_month, ACCOUNT)
