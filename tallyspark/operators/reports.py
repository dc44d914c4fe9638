"""Spending reports over the transactions table.

Every report takes optional grouping ``keys`` (for example ``("account_id",)``): with no keys
it is the single-ledger report, with keys it is the same report computed independently for
each key value. All sums are exact decimal sums (see ``tallyspark.functions.money``), and all
aggregates are plain ``groupBy`` aggregations, so Spark combines partial results on the map
side before any shuffle; a hot account or merchant only adds rows to its own partial sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import money_sum, money_total

Keys = Sequence[str]


def _check_limit(limit: int) -> None:
    if limit is None or int(limit) < 0:
        raise ValueError(f"limit must be a non-negative integer, got {limit!r}")


def _spend_and_count() -> list:
    return [
        money_total("amount").alias("total_spent"),
        F.count(F.lit(1)).alias("transaction_count"),
    ]


def total_spending(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Total of all amounts, signs and categories included; 0 for an empty ledger.

    With keys there is one row per key value that has transactions.
    """
    total = money_total("amount")
    if not keys:
        return tx.agg(F.coalesce(total, F.lit(0.0)).alias("total_spending"))
    return tx.groupBy(*keys).agg(total.alias("total_spending"))


def spending_by_category(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Spend and count per exact category label, largest spend first."""
    return (
        tx.groupBy(*keys, "category")
        .agg(*_spend_and_count())
        .orderBy(*keys, F.desc("total_spent"), F.asc("category"))
    )


def monthly_totals(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Spend and count per calendar month (first day of month), in no order; empty months are absent."""
    return tx.groupBy(*keys, month_start("date").alias("month")).agg(*_spend_and_count())


def monthly_trend(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """``monthly_totals`` in order of the months, for display."""
    return monthly_totals(tx, keys).orderBy(*keys, "month")


def spending_by_merchant(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Spend and count per exact merchant string, across categories, largest spend first."""
    return (
        tx.groupBy(*keys, "merchant")
        .agg(*_spend_and_count())
        .orderBy(*keys, F.desc("total_spent"), F.asc("merchant"))
    )


def top_merchants(tx: DataFrame, limit: int = 10, keys: Keys = ()) -> DataFrame:
    """The ``limit`` merchants with the highest spend; ties cut by merchant name.

    Without keys this plans as a single ``TakeOrderedAndProject``. With keys each key keeps
    its own top ``limit`` with a ``rank`` column; Spark plans the rank filter as a
    ``WindowGroupLimit`` that trims every partition to ``limit`` rows per key before the
    shuffle, so an account with very many merchants never lands whole in one task.
    """
    _check_limit(limit)
    per = tx.groupBy(*keys, "merchant").agg(*_spend_and_count())
    if not keys:
        return per.orderBy(F.desc("total_spent"), F.asc("merchant")).limit(int(limit))
    return top_per_key(per, keys, "merchant", limit)


def top_per_key(per: DataFrame, keys: Keys, item: str, limit: int) -> DataFrame:
    """Rank ``item`` rows within each key by spend (ties by name) and keep ranks 1..limit."""
    _check_limit(limit)
    w = Window.partitionBy(*keys).orderBy(F.desc("total_spent"), F.asc(item))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= int(limit))
        .select(*keys, "rank", item, "total_spent", "transaction_count")
    )


def top_merchants_per_category(tx: DataFrame, limit: int = 10, keys: Keys = ()) -> DataFrame:
    """Each category's top merchants by spend, with rank."""
    per = tx.groupBy(*keys, "category", "merchant").agg(*_spend_and_count())
    return top_per_key(per, (*keys, "category"), "merchant", limit)


def category_month_spend(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Spend per category and calendar month: the base series of spike detection.

    ``total_spent_exact`` keeps the exact decimal sum for threshold decisions downstream.
    """
    return tx.groupBy(*keys, month_start("date").alias("month"), "category").agg(
        money_total("amount").alias("total_spent"), money_sum("amount").alias("total_spent_exact")
    )


def category_shares(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Each category's share of a month's spending, refunds netted off; null where the month's total is 0.

    Shares are fractions. Refunds can make them negative or greater than 1.
    """
    month = Window.partitionBy(*keys, "month")
    exact = F.col("total_spent_exact").cast("double")
    # The part of a total that its exact sum leaves out is 0 for ordinary amounts.
    rest = F.col("total_spent") - F.coalesce(exact, F.lit(0.0))
    total = F.coalesce(F.sum("total_spent_exact").over(month).cast("double"), F.lit(0.0)) + F.sum(rest).over(month)
    return category_month_spend(tx, keys).withColumn("month_total", total).select(
        *keys, "month", "category", "total_spent", "month_total",
        F.when(F.col("month_total") != 0, F.col("total_spent") / F.col("month_total")).alias("share"),
    )


def recurring_payments(tx: DataFrame, keys: Keys = ("account_id",), least_months: int = 3) -> DataFrame:
    """Merchants that charge the same positive amount in ``least_months`` or more months in a row.

    One row per unbroken run: ``*keys, merchant, amount, first_month, last_month, months``. Each month
    counts once, before the window sees it, so a merchant's charges of one amount are never more
    rows than there are months. Charges are dealt out by merchant and amount once, for all three steps.
    """
    charge = [*keys, "merchant", "amount"]
    # As text: Spark changes doubles before it groups them, and would deal the charges out anew for every step.
    months = tx.where("amount > 0").withColumn("amount", F.col("amount").cast("string"))
    months = months.select(*charge, month_start("date").alias("month"))
    months = months.repartition(*charge).distinct()
    # Months in a row differ from their position by the same number.
    number = F.year("month") * 12 + F.month("month")
    position = F.row_number().over(Window.partitionBy(*charge).orderBy("month"))
    return (
        months.withColumn("run", number - position)
        .groupBy(*charge, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).cast("int").alias("months"),
        )
        .where(F.col("months") >= least_months)
        .drop("run")
        .withColumn("amount", F.col("amount").cast(tx.schema["amount"].dataType))
    )


def row_count(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Number of transactions (per key value when keys are given)."""
    if not keys:
        return tx.agg(F.count(F.lit(1)).alias("row_count"))
    return tx.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))


def coverage_profile(tx: DataFrame, keys: Keys = ()) -> DataFrame:
    """Rows, distinct categories and merchants, and the date span of a ledger.

    Exact distinct counts: Spark rewrites the two ``count(DISTINCT)`` into one expand and
    two aggregation rounds, all keyed, so the per-key sets are never collected whole.
    """
    first, last = F.min("date"), F.max("date")
    profile = (
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("category").alias("category_count"),
        F.count_distinct("merchant").alias("merchant_count"),
        first.alias("first_date"),
        last.alias("last_date"),
    )
    grouped = tx.groupBy(*keys).agg(*profile) if keys else tx.agg(*profile)
    return grouped.withColumn("span_days", F.datediff("last_date", "first_date"))


def _label_sketch(label: str, sketch_bits: int) -> Column:
    """Sketch of the distinct labels. Sketches leave out empty strings, which are labels here, so they take hashes."""
    return F.hll_sketch_agg(F.when(F.col(label).isNotNull(), F.xxhash64(label)), sketch_bits)


def approx_coverage_profile(tx: DataFrame, keys: Keys = ("account_id",), sketch_bits: int = 12) -> DataFrame:
    """Coverage profile with HyperLogLog distinct counts, in one aggregation round.

    Row count and dates are exact. The distinct counts have a relative standard error of about
    ``1 / sqrt(2 ** sketch_bits)`` and are clipped to ``[0, row_count]``. A sketch lists its values
    while they are few and never grows beyond about ``2 ** sketch_bits`` bytes.
    """

    def distinct(label: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(_label_sketch(label, sketch_bits)), F.lit(0))

    agg = tx.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("row_count"),
        distinct("category").alias("category_est"),
        distinct("merchant").alias("merchant_est"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return agg.select(
        *keys,
        "row_count",
        F.least(F.col("category_est"), F.col("row_count")).alias("category_count"),
        F.least(F.col("merchant_est"), F.col("row_count")).alias("merchant_count"),
        "first_date",
        "last_date",
        F.datediff("last_date", "first_date").alias("span_days"),
    )


def monthly_coverage(tx: DataFrame, keys: Keys = ("account_id",), sketch_bits: int = 12) -> DataFrame:
    """Summaries of each month that can be merged into the coverage of any range of months.

    ``*keys, month, row_count, categories, merchants, first_date, last_date``. The labels are
    HyperLogLog sketches, since a label seen in several months must count once.
    """
    return tx.groupBy(*keys, month_start("date").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count"),
        _label_sketch("category", sketch_bits).alias("categories"),
        _label_sketch("merchant", sketch_bits).alias("merchants"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def period_coverage(monthly: DataFrame, first_month: str, last_month: str, keys: Keys = ("account_id",)) -> DataFrame:
    """Coverage profile of the months ``first_month`` to ``last_month``, both included, from ``monthly_coverage``.

    Months are given by any of their days, such as ``2022-04-01``. Row counts and dates are exact; the label counts are
    estimates, practically exact up to a few hundred labels and within about 2% (standard error) beyond. Keys
    without rows in the range are left out.
    """
    first, last = (F.trunc(F.lit(day).cast("date"), "month") for day in (first_month, last_month))

    def distinct(sketches: str) -> Column:
        return F.least(F.hll_sketch_estimate(F.hll_union_agg(sketches)), F.sum("row_count"))

    merged = monthly.where(F.col("month").between(first, last)).groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        distinct("categories").alias("category_count"),
        distinct("merchants").alias("merchant_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return merged.withColumn("span_days", F.datediff("last_date", "first_date"))
