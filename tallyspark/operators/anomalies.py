"""Category-month spending spikes against a trailing baseline.

Each series (a category, or a key plus a category) is ordered by month. The baseline of a
month is the ``window`` immediately preceding *observed* months: skipped calendar months are
not zeros, so a frame may span gaps, and the current month is excluded. A month is a spike
when its total is strictly above ``mean + sigmas * sample_std`` of the baseline.

The decision is exact: doubles decide the clear cases, whole numbers those near the threshold. With the totals x1..xn of a frame and the current total
t as whole numbers of the smallest unit::

    d = n*t - (x1 + .. + xn)                 (n times the excess over the mean)
    t > mean + k*std   <=>   d > 0  and  (n - 1) * d^2 > k^2 * n * sum((xi - xj)^2, i < j)

so a flat baseline flags any rise, even one cent, and never an unchanged month. Squares of large
totals need more digits than a decimal has, so they are added up in parts. The reported mean and
deviation are doubles; a flat frame reports its value and exactly 0.

The window is one ``Window`` node over the aggregated series (one row per month), so a
partition holds at most one row per observed month of one series and cannot skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import MONEY_SCALE, money_sum, money_total
from tallyspark.operators.uploads import may_be_among

Keys = Sequence[str]

BASELINE_COLUMNS = (
    "month",
    "category",
    "total_spent",
    "rolling_mean",
    "rolling_std",
    "threshold",
    "amount_above_normal",
)

_UNITS = DecimalType(38, 0)
# Parts of a long number: value = high * _PART + low, with 0 <= low < _PART.
_PART = Decimal(10**10)
# Up to this many units (10^19 of money) differences have squares that fit in three parts.
_LARGEST = Decimal(10**25)


def _units(c: Column) -> Column:
    """A money decimal as an integral count of its smallest unit."""
    return (c * F.lit(10**MONEY_SCALE)).cast(_UNITS)


def _weighted_squares_positive(terms: list[tuple[int, Column]]) -> Column:
    """Whether the sum of ``weight * value^2`` is above zero, exactly; null if a value is too large.

    One fold over an array: written out term by term, the code that Spark generates would be too long to compile.
    """
    part, zero = F.lit(_PART), F.lit(Decimal(0)).cast(_UNITS)

    def cut(c: Column) -> tuple[Column, Column]:
        low = F.pmod(c, part).cast(_UNITS)
        return ((c - low) / part).cast(_UNITS), low

    def in_parts(term: Column) -> Column:
        high, low = cut(term["value"])
        return F.struct(term["weight"].alias("weight"), high.alias("high"), low.alias("low"))

    def add(sums: Column, term: Column) -> Column:
        high, low, weight = term["high"], term["low"], term["weight"]
        products = {"high": high * high, "middle": F.lit(Decimal(2)) * high * low, "low": low * low}
        return F.struct(*((sums[name] + (weight * x).cast(_UNITS)).cast(_UNITS).alias(name) for name, x in products.items()))

    def positive(sums: Column) -> Column:
        carry, low = cut(sums["low"])
        carry, middle = cut((sums["middle"] + carry).cast(_UNITS))
        high = (sums["high"] + carry).cast(_UNITS)
        return (high > 0) | ((high == 0) & ((middle > 0) | (low > 0)))

    values = F.array(*(
        F.struct(F.lit(Decimal(w)).cast(_UNITS).alias("weight"), F.when(F.abs(v) < F.lit(_LARGEST), v).cast(_UNITS).alias("value"))
        for w, v in terms
    ))
    nothing = F.struct(zero.alias("high"), zero.alias("middle"), zero.alias("low"))
    return F.aggregate(F.transform(values, in_parts), nothing, add, positive)


def trailing_baseline(
    category_months: DataFrame,
    keys: Keys = (),
    window: int = 3,
    sigmas: float = 2.0,
    with_flag: bool = False,
) -> DataFrame:
    """Score every category-month against the previous ``window`` observed months.

    Input columns: ``*keys, month, category, total_spent`` and optionally
    ``total_spent_exact`` (the decimal sum); output adds ``rolling_mean``, ``rolling_std``,
    ``threshold`` and ``amount_above_normal`` (null during warm-up) and, with
    ``with_flag``, the exact spike decision ``is_spike``.
    """
    if int(window) < 2:
        raise ValueError("window must be at least 2")
    n = int(window)
    cm = category_months
    if "total_spent_exact" not in cm.columns:
        cm = cm.withColumn("total_spent_exact", F.col("total_spent").cast("decimal(38,6)"))
    w = Window.partitionBy(*keys, "category").orderBy("month").rowsBetween(-n, -1)
    in_order = Window.partitionBy(*keys, "category").orderBy("month")
    # An exact sum leaves out amounts too large for it, each of many units. Doubles decide about such months.
    whole = F.abs(F.col("total_spent") - F.col("total_spent_exact").cast("double")) < 1
    t = F.when(whole, _units(F.col("total_spent_exact")))
    scored = cm.select(
        *keys,
        "month",
        "category",
        "total_spent",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.min("total_spent").over(w).alias("_lo"),
        F.max("total_spent").over(w).alias("_hi"),
        t.alias("_t"),
        *(F.lag(t, i).over(in_order).alias(f"_t{i}") for i in range(1, n + 1)),
        *(F.lag("total_spent", i).over(in_order).alias(f"_x{i}") for i in range(1, n + 1)),
    )
    full = F.col("_n") == n
    flat = F.col("_lo") == F.col("_hi")
    # Differences from the least total keep their digits however large the totals are.
    lo = F.col("_lo")
    above = [F.col(f"_x{i}") - lo for i in range(1, n + 1)]
    mean_above = sum(above[1:], above[0]) / n
    squares = [(x - mean_above) * (x - mean_above) for x in above]
    mean = F.when(flat, lo).otherwise(lo + mean_above)
    std = F.when(flat, F.lit(0.0)).otherwise(F.sqrt(sum(squares[1:], squares[0]) / (n - 1)))

    units = [F.col(f"_t{i}") for i in range(1, n + 1)]
    excess = (F.lit(Decimal(n)) * F.col("_t")).cast(_UNITS) - sum(units[1:], units[0])
    factor = Decimal(repr(float(sigmas))) ** 2 * n
    places = 10 ** max(0, -factor.as_tuple().exponent)
    pairs = [(-int(factor * places), a - b) for i, a in enumerate(units) for b in units[:i]]
    exact_spike = (excess > 0) & _weighted_squares_positive([((n - 1) * places, excess), *pairs])
    threshold = mean + F.lit(float(sigmas)) * std
    # Doubles are wrong by far less than this. Only totals within it of the threshold need exact arithmetic.
    unsure = F.greatest(F.abs("total_spent"), F.abs("_lo"), F.abs("_hi")) * (1e-9 * (1 + float(sigmas)))
    above_threshold = F.col("total_spent") > threshold
    is_spike = (
        F.when(flat, F.col("total_spent") > lo)
        .when(F.abs(F.col("total_spent") - threshold) > unsure, above_threshold)
        .otherwise(F.coalesce(exact_spike, above_threshold))
    )
    out = scored.select(
        *keys,
        "month",
        "category",
        "total_spent",
        F.when(full, mean).alias("rolling_mean"),
        F.when(full, std).alias("rolling_std"),
        F.when(full, is_spike).alias("is_spike"),
    ).select(
        *keys,
        "month",
        "category",
        "total_spent",
        "rolling_mean",
        "rolling_std",
        (F.col("rolling_mean") + F.lit(float(sigmas)) * F.col("rolling_std")).alias("threshold"),
        (F.col("total_spent") - F.col("rolling_mean")).alias("amount_above_normal"),
        "is_spike",
    )
    return out if with_flag else out.drop("is_spike")


def spikes(category_months: DataFrame, keys: Keys = (), window: int = 3, sigmas: float = 2.0) -> DataFrame:
    """Category-months strictly above their baseline threshold, in no order.

    For tables that are stored: to put rows in order, Spark computes them twice, first to see how they spread.
    """
    return trailing_baseline(category_months, keys, window, sigmas, with_flag=True).where("is_spike").drop("is_spike")


def spending_anomalies(
    category_months: DataFrame, keys: Keys = (), window: int = 3, sigmas: float = 2.0
) -> DataFrame:
    """``spikes``, newest month first, for display."""
    found = spikes(category_months, keys, window, sigmas)
    return found.orderBy(*keys, F.desc("month"), F.desc("amount_above_normal"), F.asc("category"))


def spike_drivers(tx: DataFrame, category_months: DataFrame, keys: Keys = ("account_id",), window: int = 3) -> DataFrame:
    """How much each merchant adds to each spike of ``category_months``, the monthly totals of ``tx``.

    One row per spike and merchant with transactions in the spike's month or the months of its
    baseline. ``increase`` is ``month_spent`` less ``usual_spent``, the mean over the baseline's months;
    the increases of a spike add up to its ``amount_above_normal``. Only transactions that may be of a spike's
    months are shuffled.
    """
    in_order = Window.partitionBy(*keys, "category").orderBy("month")
    months = F.array("month", *(F.lag("month", i).over(in_order) for i in range(1, window + 1)))
    spikes = (
        trailing_baseline(category_months, keys, window, with_flag=True)
        .withColumn("months", months)
        # The join drops null keys anyway. Said here, it lets Spark use the same spikes for the join and for the choice of transactions.
        .where(" AND ".join(["is_spike", *(f"`{c}` IS NOT NULL" for c in (*keys, "category"))]))
        .select(*keys, "month", "category", F.explode("months").alias("paid_in"))
    )
    of = (*keys, "category", "paid_in")
    paid = may_be_among(tx.withColumn("paid_in", month_start("date")), spikes, "_spiked", slots=1 << 20, key=of).where("_spiked")
    paid = paid.groupBy(*of, "merchant").agg(
        money_sum("amount").alias("exact"), money_total("amount").alias("total")
    )
    # What a total holds beyond its exact sum is 0 for ordinary amounts.
    paid = paid.withColumn("rest", F.col("total") - F.coalesce(F.col("exact").cast("double"), F.lit(0.0)))
    now = F.col("paid_in") == F.col("month")

    def summed(amount: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(amount))), F.lit(0))

    sums = (
        paid.join(spikes, [*of])
        .groupBy(*keys, "month", "category", "merchant")
        .agg(
            summed("exact", now).alias("now"), summed("exact", ~now).alias("before"),
            summed("rest", now).alias("now_rest"), summed("rest", ~now).alias("before_rest"),
        )
    )
    rise = (F.col("now") * window - F.col("before")).cast("double") / window
    return sums.select(
        *keys, "month", "category", "merchant",
        (F.col("now").cast("double") + F.col("now_rest")).alias("month_spent"),
        ((F.col("before").cast("double") + F.col("before_rest")) / window).alias("usual_spent"),
        (rise + F.col("now_rest") - F.col("before_rest") / window).alias("increase"),
    )


def spike_counts(anomalies: DataFrame, keys: Keys = ("account_id",)) -> DataFrame:
    """Per key: number of spikes, newest spike month and largest excess."""
    return anomalies.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("spikes"),
        F.max("month").alias("latest_month"),
        F.max("amount_above_normal").alias("max_above_normal"),
    )
