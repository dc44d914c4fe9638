"""The stored, named reports: SQL text run over the transactions with bound parameters.

The report text refers to the transactions as ``{transactions}``; Spark substitutes the
DataFrame and binds ``?`` parameters, so callers never splice values into SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions.money import LARGEST_EXACT, MONEY_SCALE

# Exact sums as in the other reports; what is too large or too fine for a decimal is added as doubles.
_EXACT = f"CASE WHEN ABS(amount) < {LARGEST_EXACT!r} THEN CAST(amount AS DECIMAL(38,{MONEY_SCALE})) END"
_SPEND = f"COALESCE(CAST(SUM({_EXACT}) AS DOUBLE), 0D) + SUM(amount - COALESCE(CAST({_EXACT} AS DOUBLE), 0D))"

# The four stored reports by name; top_merchants takes one parameter, the limit.
NAMED_REPORTS = {
    "total_spending": f"""
        SELECT COALESCE({_SPEND}, 0.0) AS total_spending
        FROM {{transactions}}""",
    "spending_by_category": f"""
        SELECT category, {_SPEND} AS total_spent, COUNT(*) AS transaction_count
        FROM {{transactions}}
        GROUP BY category
        ORDER BY total_spent DESC, category ASC""",
    "monthly_spending_trend": f"""
        SELECT TRUNC(date, 'MM') AS month, {_SPEND} AS total_spent, COUNT(*) AS transaction_count
        FROM {{transactions}}
        GROUP BY TRUNC(date, 'MM')
        ORDER BY month""",
    "top_merchants": f"""
        SELECT merchant, {_SPEND} AS total_spent, COUNT(*) AS transaction_count
        FROM {{transactions}}
        GROUP BY merchant
        ORDER BY total_spent DESC, merchant ASC
        LIMIT ?""",
}


def report_names() -> list[str]:
    return sorted(NAMED_REPORTS)


def run_named_report(spark: SparkSession, transactions: DataFrame, name: str, parameters: list | None = None) -> DataFrame:
    """Run stored report ``name`` over ``transactions``; an unknown name raises KeyError."""
    if name not in NAMED_REPORTS:
        raise KeyError(f"unknown report {name!r}; known reports: {', '.join(report_names())}")
    params = list(parameters or [])
    if name == "top_merchants" and (len(params) != 1 or int(params[0]) < 0):
        raise ValueError("top_merchants takes one non-negative limit")
    return spark.sql(NAMED_REPORTS[name], args=params or None, transactions=transactions)
