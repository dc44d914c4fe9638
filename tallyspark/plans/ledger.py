"""Ledger jobs over a folder of tables: cleaning, quarantine, loading and bookkeeping.

Each job takes the Spark session and the folder that holds ``ledger_entries``,
``ledger_files`` (and ``accounts``) as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import cleaning, currency, labels, uploads
from tallyspark.operators.reports import row_count
from tallyspark.plans.catalog import ensure_table, overwrite_partitions, refresh_table
from tallyspark.sources import tables

DEFAULT_CUTOFF = "2024-01-01 00:00:00"
# Number of account buckets that partition tables maintained by upserts.
ACCOUNT_BUCKETS = 64


def table_name(kind: str, root: str) -> str:
    """Catalog name of a table built from the ledger under ``root`` (one per source)."""
    return f"{kind}_{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned, typed transactions of current uploads (lazy)."""
    return cleaning.clean_ledger(tables.ledger_entries(spark, root), tables.ledger_files(spark, root))


def clean_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions of current statement uploads, invalid lines dropped."""
    return transactions(spark, root)


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the quarantine table of dropped lines (with reason) and return its rows."""
    rejected = cleaning.rejected_rows(tables.ledger_entries(spark, root), tables.ledger_files(spark, root))
    name = table_name("rejected_rows", root)
    refresh_table(rejected, name).collect()
    return spark.table(name)


def superseded_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Uploads replaced by a later upload of the same statement file name."""
    return uploads.superseded_uploads(tables.ledger_files(spark, root))


def statement_corrections(spark: SparkSession, root: str) -> DataFrame:
    """What each corrected statement changed: transactions removed and added, and their effect on the total."""
    return cleaning.statement_corrections(tables.ledger_entries(spark, root), tables.ledger_files(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines delivered more than once, any upload, with their copy count."""
    return uploads.duplicate_deliveries(tables.ledger_entries(spark, root))


def unknown_account_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine transactions of accounts missing from ``accounts`` and return them."""
    unknown = cleaning.unknown_account_lines(transactions(spark, root), tables.accounts(spark, root))
    name = table_name("unknown_account_lines", root)
    refresh_table(unknown, name).collect()
    return spark.table(name)


def load_ledger(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Clean the ledger, replace the ledger table with it, analyze it, return ``rows_loaded``."""
    return refresh_table(transactions(spark, root), name or table_name("ledger", root))


def ensure_ledger(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Load the ledger table only if it does not exist; return the table's rows."""
    return ensure_table(spark, name or table_name("ledger", root), lambda: transactions(spark, root))


def ledger_row_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of transactions in the cleaned ledger."""
    return row_count(transactions(spark, root))


def account_bucket(col: str = "account_id") -> F.Column:
    """Hash bucket of an account: the partition of upsert-maintained tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(ACCOUNT_BUCKETS)).cast("int")


def merge_late_uploads(
    spark: SparkSession, root: str, cutoff: str = DEFAULT_CUTOFF, name: str | None = None
) -> DataFrame:
    """Load uploads before ``cutoff``, then upsert the later ones into the same table.

    The table is partitioned by account bucket. A statement name with an upload at or after
    the cutoff is re-resolved over all its uploads: the rows of its older uploads are
    removed and the rows of its current upload added, rewriting only the buckets of the
    accounts involved. The result equals cleaning all input at once.
    """
    entries, files = tables.ledger_entries(spark, root), tables.ledger_files(spark, root)
    name = name or table_name("ledger_merged", root)
    late = uploaded_since(files, cutoff)
    early_files = files.join(late.select("file_id"), "file_id", "left_anti")
    initial = cleaning.clean_ledger(entries, early_files).withColumn("account_bucket", account_bucket())
    refresh_table(initial, name, partition_by=("account_bucket",)).collect()
    return merge_uploads(spark, name, entries, files, late)


def uploaded_since(files: DataFrame, cutoff: str) -> DataFrame:
    """Uploads with ``uploaded_at`` at or after ``cutoff`` (a UTC wall-clock time)."""
    return files.where(utc_timestamp(cutoff) <= F.col("uploaded_at"))


def utc_timestamp(text: str) -> F.Column:
    """The instant of a UTC wall-clock time written as text."""
    return F.lit(f"{text}Z").cast("timestamp")


def merge_uploads(spark: SparkSession, name: str, entries: DataFrame, files: DataFrame, late: DataFrame) -> DataFrame:
    """Upsert the statements touched by the ``late`` uploads into ledger table ``name``."""
    names = late.select("account_id", "file_name").distinct()
    touched_files = files.join(names, ["account_id", "file_name"], "left_semi")
    lines = uploads.lines_among(entries, touched_files)
    additions = cleaning.clean_ledger(lines, touched_files).withColumn("account_bucket", account_bucket())
    buckets = names.select(account_bucket().alias("account_bucket")).distinct()
    current = spark.table(name).join(F.broadcast(buckets), "account_bucket", "left_semi")
    # Only rows that may be of touched uploads are shuffled to be compared with these.
    current = uploads.may_be_among(current, touched_files, "_touched")
    survivors = current.where("NOT _touched").unionByName(
        current.where("_touched").join(touched_files.select("file_id"), "file_id", "left_anti")
    ).drop("_touched")
    merged = overwrite_partitions(spark, name, survivors.unionByName(additions), buckets)
    return merged.select(*cleaning.TRANSACTION_COLUMNS)


def single_currency_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spending per category over all accounts, in US dollars at each day's exchange rate."""
    return currency.spending_in_dollars(transactions(spark, root), tables.accounts(spark, root), tables.exchange_rates(spark, root))


def unify_labels(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Store the ledger with one spelling per category and merchant; return what each spelling became.

    Both steps read the cleaned ledger from its own table, so that raw lines are cleaned once.
    """
    cleaned = table_name("ledger_labels", root)
    load_ledger(spark, root, cleaned).collect()
    found = table_name("unified_labels", root)
    refresh_table(labels.unified_labels(spark.table(cleaned)), found).collect()
    unified = labels.with_unified_labels(spark.table(cleaned), spark.table(found))
    refresh_table(unified, name or table_name("ledger_unified", root)).collect()
    return spark.table(found)


def fill_categories(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Store the unified ledger with missing categories filled in; return what each such transaction got."""
    unified = table_name("ledger_unified", root)
    unify_labels(spark, root, unified)
    found = table_name("found_categories", root)
    refresh_table(labels.found_categories(spark.table(unified)), found).collect()
    completed = labels.with_found_categories(spark.table(unified), spark.table(found))
    refresh_table(completed, name or table_name("ledger_completed", root)).collect()
    return spark.table(found).select("file_id", "line_no", "account_id", "merchant", "found_category", "source")
