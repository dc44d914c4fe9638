"""Column-pruned readers for the ledger's Parquet tables.

Each reader selects only the columns the analytics use, so Parquet scans read no more than
that and later filters push down into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_ENTRY_COLUMNS = (
    "account_id",
    "file_id",
    "line_no",
    "date",
    "amount",
    "category",
    "merchant",
    "received_at",
)
LEDGER_FILE_COLUMNS = ("file_id", "account_id", "file_name", "uploaded_at", "date_format")
ACCOUNT_COLUMNS = ("account_id", "account_name", "kind", "currency", "opened_on", "closed_on", "status")
CSV_LINE_COLUMNS = ("file_id", "account_id", "file_name", "line_no", "line")
SERIES_POINT_COLUMNS = ("series_id", "month", "total_spent")
EXCHANGE_RATE_COLUMNS = ("rate_id", "currency", "rate_date", "usd_rate")


def read_table(spark: SparkSession, root: str, name: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet``, keeping only ``columns`` when given."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def ledger_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_entries", LEDGER_ENTRY_COLUMNS)


def ledger_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ledger_files", LEDGER_FILE_COLUMNS)


def accounts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts", ACCOUNT_COLUMNS)


def csv_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_lines", CSV_LINE_COLUMNS)


def series_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_points", SERIES_POINT_COLUMNS)


def exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "exchange_rates", EXCHANGE_RATE_COLUMNS)
