"""Small hand-built ledgers for the tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

FILE_DDL = "file_id bigint, account_id bigint, file_name string, uploaded_at timestamp, date_format string"
ENTRY_DDL = (
    "account_id bigint, file_id bigint, line_no int, date string, amount string, category string, "
    "merchant string, received_at timestamp"
)
TX_DDL = (
    "account_id bigint, file_id bigint, line_no int, date date, amount double, category string, merchant string"
)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def files(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame([(f, a, n, ts(u), fmt) for f, a, n, u, fmt in rows], FILE_DDL)


def entries(spark: SparkSession, rows) -> DataFrame:
    """Rows of (account, file, line, date, amount, category, merchant[, received])."""
    out = []
    for r in rows:
        received = ts(r[7]) if len(r) > 7 else ts("2024-06-01 00:00:00")
        out.append((*r[:7], received))
    return spark.createDataFrame(out, ENTRY_DDL)


def transactions(spark: SparkSession, rows, account_id: int = 1) -> DataFrame:
    """Rows of (date text, amount, category, merchant) as typed transactions."""
    return spark.createDataFrame(
        [
            (account_id, 1, i + 1, dt.date.fromisoformat(d), float(a), c, m)
            for i, (d, a, c, m) in enumerate(rows)
        ],
        TX_DDL,
    )


def monthly_category_rows(category: str, values, months=None, year: int = 2024):
    """One transaction per month on the 1st, for ``values`` in order."""
    months = months or list(range(1, len(values) + 1))
    return [(f"{year}-{m:02d}-01", v, category, f"{category} shop") for m, v in zip(months, values)]
