"""Statement-upload bookkeeping: which upload of a statement file is current.

A statement may be uploaded again, corrected, under the same file name. Within each
``(account_id, file_name)`` the upload with the latest ``uploaded_at`` is current, ties going
to the larger ``file_id``. The choice is an aggregate, not a window: partial aggregation
collapses each name's uploads before the shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATEMENT_KEY = ("account_id", "file_name")


def current_uploads(files: DataFrame) -> DataFrame:
    """One row per statement name: its current upload.

    Columns: file_id, account_id, file_name, uploaded_at, date_format.
    """
    latest = F.max(F.struct("uploaded_at", "file_id", "date_format")).alias("latest")
    return files.groupBy(*STATEMENT_KEY).agg(latest).select(
        F.col("latest.file_id").alias("file_id"),
        "account_id",
        "file_name",
        F.col("latest.uploaded_at").alias("uploaded_at"),
        F.col("latest.date_format").alias("date_format"),
    )


def superseded_uploads(files: DataFrame) -> DataFrame:
    """Uploads replaced by a later upload of the same statement name.

    Columns: file_id, account_id, file_name, uploaded_at, current_file_id.
    """
    current = current_uploads(files).select(*STATEMENT_KEY, F.col("file_id").alias("current_file_id"))
    return (
        files.select("file_id", *STATEMENT_KEY, "uploaded_at")
        .join(current, list(STATEMENT_KEY), "inner")
        .where(F.col("file_id") != F.col("current_file_id"))
        .select("file_id", "account_id", "file_name", "uploaded_at", "current_file_id")
    )


def duplicate_deliveries(entries: DataFrame) -> DataFrame:
    """Ledger lines delivered more than once, with their number of copies.

    Columns: file_id, line_no, account_id, copies.
    """
    return (
        entries.groupBy("file_id", "line_no")
        .agg(F.first("account_id").alias("account_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def may_be_among(
    rows: DataFrame, wanted: DataFrame, name: str, slots: int = 1 << 18, key: Sequence[str] = ("file_id",)
) -> DataFrame:
    """``rows`` with a boolean column ``name``: false only where the columns ``key`` are surely not in ``wanted``.

    The wanted keys are summed up in 64 bits for each of ``slots`` hash values, a few megabytes however many
    they are. So the rows of a few uploads can be picked out of a large table before it is shuffled;
    an exact join then drops the strays.
    """
    number = F.xxhash64(*key)
    slot = F.pmod(number, F.lit(slots)).cast("int")
    bit = F.expr(f"shiftleft(1L, cast(pmod(shiftrightunsigned(xxhash64({', '.join(key)}), 40), 64) as int))")
    bits = wanted.groupBy(slot.alias("_slot")).agg(F.bit_or(bit).alias("_bits"))
    found = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return rows.withColumn("_slot", slot).join(F.broadcast(bits), "_slot", "left").withColumn(name, found).drop("_slot", "_bits")


def lines_among(entries: DataFrame, uploads: DataFrame) -> DataFrame:
    """The lines of ``uploads``, and a few strays; see ``may_be_among``."""
    return may_be_among(entries, uploads, "_among").where("_among").drop("_among")
