"""Jobs over raw CSV uploads: ingest by header, file validation, quarantine and load.

Every CSV upload counts (there is no superseding among them); the rows are cleaned by the
same field rules as statement lines, with the ``yyyy-M-d`` date pattern.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import cleaning, reports
from tallyspark.plans.catalog import refresh_table
from tallyspark.plans.ledger import table_name
from tallyspark.sources import csv_files, csv_uploads, tables


def csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """String fields of every data line of acceptable CSV uploads, by header name."""
    return csv_uploads.csv_ingest(tables.csv_lines(spark, root))


def csv_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine CSV uploads that cannot be loaded, with the reason, and return them."""
    rejected = csv_uploads.csv_header_check(tables.csv_lines(spark, root))
    name = table_name("csv_rejected_files", root)
    refresh_table(rejected, name).collect()
    return spark.table(name)


def csv_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions from the CSV uploads (lazy)."""
    return cleaning.clean_csv_rows(csv_ingest(spark, root))


def csv_rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine CSV data lines that cleaning drops, with the reason, and return them."""
    rejected = cleaning.rejected_csv_rows(csv_ingest(spark, root))
    name = table_name("csv_rejected_rows", root)
    refresh_table(rejected, name).collect()
    return spark.table(name)


def load_csv_ledger(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Parse, clean and load the CSV uploads as the ledger table; return ``rows_loaded``."""
    return refresh_table(csv_transactions(spark, root), name or table_name("csv_ledger", root))


def csv_monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend and count per account straight from the CSV uploads."""
    return reports.monthly_trend(csv_transactions(spark, root), ("account_id",))


def load_csv_files(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """Load all CSV files under ``folder`` as the ledger table, and tell what became of each.

    One row per file: ``file_id, account_id, status, rows_read, rows_loaded``. ``status`` is ``loaded``, or the reason why
    the whole file was left out. ``rows_read`` counts its data lines, ``rows_loaded`` those with a valid date
    and amount. Both ids come from the path (``account_id=12/file_id=34``); a file without one gets a hash
    of its path, or a null account. Files of zero bytes are passed over. The files are read, and their lines cut
    into fields, once.
    """
    name = name or table_name("csv_files_ledger", folder)
    lines = csv_files.stored_lines(spark, folder, empty=F.col("line") == "", fields=csv_uploads.split_fields("line"))
    split = lines.withColumns({"file_id": csv_files.file_key(), "account_id": csv_files.path_number("account_id")})
    verdicts = csv_uploads.file_verdicts(split)
    rows = csv_uploads.data_rows(split, verdicts)
    refresh_table(cleaning.clean_csv_rows(rows), name).collect()

    def counted(rows: DataFrame, column: str) -> DataFrame:
        return rows.groupBy("file_id").agg(F.count(F.lit(1)).alias(column))

    report = verdicts.select("file_id", "account_id", F.coalesce("reason", F.lit("loaded")).alias("status"))
    for counts in (counted(rows, "rows_read"), counted(spark.table(name), "rows_loaded")):
        report = report.join(counts, "file_id", "left")
    return report.fillna(0, ["rows_read", "rows_loaded"])
