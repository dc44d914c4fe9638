"""Display tables: the spike report, the history-plus-forecast timeline and money labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.money import MONEY, currency_label, money_rest, money_sum, whole_total

Keys = Sequence[str]

# Column headings used when the report is shown, by output column.
ANOMALY_REPORT_LABELS = {
    "month": "Month",
    "category": "Category",
    "spending": "Spending",
    "rolling_mean_3m": "3-month average",
    "rolling_std_3m": "3-month std dev",
    "above_normal": "Above normal",
}
TIMELINE_LABELS = {
    "historical_spending": "Historical spending",
    "predicted_spending": "Predicted spending",
}


def anomaly_report(anomalies: DataFrame, keys: Keys = ()) -> DataFrame:
    """Spikes as displayed: ``yyyy-MM`` month label, renamed columns, threshold dropped.

    Keeps the spike order (newest month, largest excess, category); an empty input gives
    an empty report with the same columns.
    """
    ordered = anomalies.orderBy(*keys, F.desc("month"), F.desc("amount_above_normal"), F.asc("category"))
    return ordered.select(
        *keys,
        F.date_format("month", "yyyy-MM").alias("month"),
        "category",
        F.col("total_spent").alias("spending"),
        F.col("rolling_mean").alias("rolling_mean_3m"),
        F.col("rolling_std").alias("rolling_std_3m"),
        F.col("amount_above_normal").alias("above_normal"),
    )


def forecast_timeline(monthly: DataFrame, forecast: DataFrame, keys: Keys = ()) -> DataFrame:
    """History and forecast stacked by date, each row with exactly one value filled.

    A date on both sides gives two rows; order is by key, then date.
    """
    history = monthly.select(
        *keys,
        F.col("month").alias("date"),
        F.col("total_spent").alias("historical_spending"),
        F.lit(None).cast("double").alias("predicted_spending"),
    )
    predicted = forecast.select(
        *keys,
        F.col("ds").alias("date"),
        F.lit(None).cast("double").alias("historical_spending"),
        F.col("yhat").alias("predicted_spending"),
    )
    return history.unionByName(predicted).orderBy(*keys, "date", F.asc_nulls_first("predicted_spending"))


def spending_labels(tx: DataFrame) -> DataFrame:
    """The category report with money as currency labels, plus the grand total label.

    Labels show exact cents; totals that hold more than an exact sum can are shown to the precision of a
    double. The grand total is a window over the finished report, which has one row per label, so
    that the transactions are read once.
    """

    def label(exact: Column, rest: Column) -> Column:
        exact = F.coalesce(exact, F.lit(0).cast(MONEY))
        return F.when(rest == 0, currency_label(exact)).otherwise(currency_label(whole_total(exact, rest)))

    per = tx.groupBy("category").agg(
        money_sum("amount").alias("exact"), money_rest("amount").alias("rest"), F.count(F.lit(1)).alias("transaction_count")
    )
    whole = Window.partitionBy()
    total = label(F.sum("exact").over(whole), F.coalesce(F.sum("rest").over(whole), F.lit(0.0)))
    ordered = per.withColumn("total_label", total).orderBy(F.desc(whole_total("exact", "rest")), F.asc("category"))
    return ordered.select("category", label(F.col("exact"), F.col("rest")).alias("spent_label"), "transaction_count", "total_label")
