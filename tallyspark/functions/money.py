"""Money arithmetic that does not depend on partitioning.

Summing doubles gives totals that change with the order of addition, so a repartition could
flip a tie-break or a threshold decision. Amounts are summed as fixed-point decimals instead
(each double is taken at its shortest decimal form) and returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Scale of the fixed-point money type; amounts are quoted to at most this many places.
MONEY_SCALE = 6
MONEY = DecimalType(38, MONEY_SCALE)
# Amounts from here on are summed as doubles, so that no sum leaves the fixed-point range.
LARGEST_EXACT = 1e20


def money(amount: Column | str) -> Column:
    """The exact fixed-point value of an amount; null where it is too large for one."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.when(F.abs(c) < LARGEST_EXACT, c).cast(MONEY)


def money_sum(amount: Column | str = "amount") -> Column:
    """Exact decimal sum of an amount column (null over no rows)."""
    return F.sum(money(amount))


def money_rest(amount: str = "amount") -> Column:
    """Sum, in doubles, of what ``money_sum`` leaves out: amounts too large for it, and places beyond its last."""
    return F.sum(F.col(amount) - F.coalesce(money(amount).cast("double"), F.lit(0.0)))


def whole_total(exact: Column | str, rest: Column | str) -> Column:
    """The total as a double, from a ``money_sum`` and its ``money_rest``, which can be stored and added up apart."""
    exact, rest = (F.col(c) if isinstance(c, str) else c for c in (exact, rest))
    return F.coalesce(exact.cast("double"), F.lit(0.0)) + rest


def money_total(amount: str = "amount") -> Column:
    """Sum of all amounts as a double, of any size and with any number of places."""
    return whole_total(money_sum(amount), money_rest(amount))


def as_double(c: Column) -> Column:
    return c.cast("double")


def currency_label(value: Column | str) -> Column:
    """Render money as a label such as ``$1,234.50`` or ``$-5.00``.

    Rounds half away from zero to cents; the minus sign follows the dollar sign.
    """
    c = F.col(value) if isinstance(value, str) else value
    exact = F.format_number(F.round(money(c), 2), 2)
    return F.concat(F.lit("$"), F.coalesce(exact, F.format_number(c.cast("double"), 2)))
