"""Spending of accounts in several currencies, converted at the exchange rate of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import money_total


def usable_rates(rates: DataFrame) -> DataFrame:
    """``currency, rate_date, usd_rate``: per currency and day the last published rate that is a positive number."""
    valid = rates.where((F.col("usd_rate") > 0) & (F.col("usd_rate") < float("inf")))
    return valid.groupBy("currency", "rate_date").agg(F.max_by("usd_rate", "rate_id").alias("usd_rate"))


def rates_as_of(days: DataFrame, rates: DataFrame) -> DataFrame:
    """The latest rate on or before each of ``days`` (``currency, date``): an as-of join.

    Days and rates are put in one order per currency, and each day takes the last rate seen. A window
    partition has at most two rows per calendar day. Days before a currency's first rate get null.
    """
    known = rates.select("currency", F.col("rate_date").alias("date"), "usd_rate", F.lit(False).alias("asked"))
    asked = days.select("currency", "date").distinct().withColumns({"usd_rate": F.lit(None).cast("double"), "asked": F.lit(True)})
    # A rate of the day itself comes before the question.
    so_far = Window.partitionBy("currency").orderBy("date", "asked").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last("usd_rate", ignorenulls=True).over(so_far)
    return known.unionByName(asked).withColumn("usd_rate", latest).where("asked").drop("asked")


def spending_in_dollars(tx: DataFrame, accounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Spending per month and category over all accounts, in US dollars.

    ``tx`` has amounts in the currency of their account, ``rates`` has ``rate_id, currency, rate_date, usd_rate``. Returns
    ``month, category, total_usd, transaction_count, unconverted_count``. A transaction of an unknown account,
    or before the first rate of its currency, is not converted and only counted. US dollars need no
    rate. Amounts are added up per currency and day first, so what is joined with the rates does not
    grow with the number of transactions of a day.
    """
    in_currency = tx.select("account_id", "date", "category", "amount").join(
        accounts.select("account_id", "currency"), "account_id", "left"
    )
    daily = in_currency.groupBy("currency", "date", "category").agg(
        money_total("amount").alias("spent"), F.count(F.lit(1)).alias("n")
    )
    dated = rates_as_of(daily.where("currency <> 'USD'"), usable_rates(rates))
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("usd_rate"))
    priced = daily.join(dated, ["currency", "date"], "left").withColumn("rate", rate)
    converted = F.col("rate").isNotNull()
    return priced.groupBy(month_start("date").alias("month"), "category").agg(
        F.sum(F.col("spent") * F.col("rate")).alias("total_usd"),
        F.sum(F.when(converted, F.col("n")).otherwise(0)).alias("transaction_count"),
        F.sum(F.when(converted, 0).otherwise(F.col("n"))).alias("unconverted_count"),
    )
