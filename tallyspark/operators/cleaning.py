"""Turning raw statement lines into typed transactions.

The considered lines are those of current uploads, each ``(file_id, line_no)`` once (the
same line delivered twice is one line; different lines with equal content are repeated
purchases and all stay). A line is kept when its date parses with the upload's declared
pattern and its amount is a finite number; otherwise it is quarantined with a reason.

Plan shape: the lines are dealt out and sorted by ``file_id`` and ``line_no`` once. That order puts
copies next to each other and serves the join with the current uploads, so each line moves once, and only with
the fields that the result needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.money import money
from tallyspark.functions.parsing import clean_label, date_digits, date_pattern_info, null_tokens, parse_amount, parse_date
from tallyspark.operators.uploads import current_uploads, superseded_uploads

TRANSACTION_COLUMNS = ("account_id", "file_id", "line_no", "date", "amount", "category", "merchant")
TRANSACTION_DDL = (
    "account_id bigint, file_id bigint, line_no int, date date, amount double, "
    "category string, merchant string"
)
REJECTED_COLUMNS = ("file_id", "line_no", "account_id", "reason", "raw_date", "raw_amount")


LINE_FIELDS = ("file_id", "line_no", "date", "amount", "category", "merchant")
LINE_KEY = ("file_id", "line_no")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each delivered ``(file_id, line_no)`` once; redelivered copies are identical rows.

    The lines are dealt out by ``file_id``, which puts copies together and serves a join on
    ``file_id`` as well. Copies are told by their key alone: comparing whole lines would keep every field in the
    shuffle and in memory, also those that nobody reads later.
    """
    return lines.select(*LINE_FIELDS).repartition("file_id").dropDuplicates(list(LINE_KEY))


def new_lines(lines: DataFrame, stored: DataFrame) -> DataFrame:
    """``distinct_lines`` without those whose ``(file_id, line_no)`` is among ``stored``.

    Lines and stored keys are dealt out by ``file_id`` together. The number of partitions is fixed, so that
    later joins and sums by ``file_id`` can use them as they are.
    """
    partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    arrived = lines.select(*LINE_FIELDS, F.lit(False).alias("stored"))
    known = stored.select(*LINE_KEY, F.lit(True).alias("stored"))
    both = arrived.unionByName(known, allowMissingColumns=True).repartition(partitions, "file_id")
    fields = [F.first(c).alias(c) for c in LINE_FIELDS if c not in LINE_KEY]
    return both.groupBy(*LINE_KEY).agg(*fields, F.max("stored").alias("stored")).where("NOT stored").drop("stored")


def typed_fields(date_info: str | None = None, digits: str | None = None) -> list:
    """Raw and parsed versions of the four statement fields, as select expressions.

    Produces category, merchant, raw_date, raw_amount, date and amount. Missing-value
    tokens are nulled before anything else; labels are defaulted, then stripped. ``date_info`` and
    ``digits`` name columns that ``parse_date`` would otherwise derive for each line.
    """
    return [
        clean_label(null_tokens("category"), "Uncategorized").alias("category"),
        clean_label(null_tokens("merchant"), "Unknown").alias("merchant"),
        parsed_once([
            F.col("date").alias("raw_date"),
            F.col("amount").alias("raw_amount"),
            parse_date(null_tokens("date"), info=date_info, digits=digits).alias("date"),
            parse_amount(null_tokens("amount")).alias("amount"),
        ]),
    ]


def parsed_once(fields: list) -> F.Column:
    """The given fields as columns produced by a generator of one row per line.

    A filter on a plain projection is pushed below it with the parse expressions copied in
    (here into the join condition), so every line would be parsed twice; a filter cannot
    move below a generator's output, so each line is parsed exactly once. The generator needs all its
    inputs, so fields that no filter looks at stay outside, where Spark can leave them out.
    """
    return F.inline(F.array(F.struct(*fields)))


def parsed_lines(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of current uploads with raw and parsed fields side by side; see ``upload_lines``."""
    return upload_lines(entries, current_uploads(files))


def upload_lines(entries: DataFrame, uploads: DataFrame, *keep: str) -> DataFrame:
    """Lines of the given uploads with raw and parsed fields side by side.

    Columns: account_id, file_id, line_no, raw_date, raw_amount, date, amount, category,
    merchant, and those of ``uploads`` named in ``keep``. The date pattern is resolved once per upload, on the small side of the join,
    not once per line.
    """
    return typed_lines(distinct_lines(entries), uploads, *keep)


def typed_lines(lines: DataFrame, uploads: DataFrame, *keep: str) -> DataFrame:
    """``upload_lines`` for lines that are distinct already."""
    patterns = uploads.select("file_id", "account_id", *keep, date_pattern_info("date_format").alias("date_info"))
    lines = lines.join(patterns, "file_id", "inner")
    digits = date_digits(null_tokens("date")).alias("date_digits")
    lines = lines.select("*", digits)
    return lines.select("account_id", "file_id", "line_no", *keep, *typed_fields("date_info", "date_digits"))


def typed_csv_rows(rows: DataFrame) -> DataFrame:
    """CSV rows (string fields) typed by the ledger rules with the ``yyyy-M-d`` pattern.

    Adds ``blank``: every field of the row is null.
    """
    blank = F.col("date").isNull() & F.col("amount").isNull() & F.col("category").isNull() & F.col(
        "merchant"
    ).isNull()
    return rows.select("account_id", "file_id", "line_no", blank.alias("blank"), *typed_fields())


def clean_csv_rows(rows: DataFrame) -> DataFrame:
    """Transactions from CSV rows: blank rows and rows without a valid date or amount dropped."""
    typed = typed_csv_rows(rows)
    ok = ~F.col("blank") & F.col("date").isNotNull() & F.col("amount").isNotNull()
    return typed.where(ok).select(*TRANSACTION_COLUMNS)


def rejected_csv_rows(rows: DataFrame) -> DataFrame:
    """CSV rows that cleaning drops, reason ``blank``, ``bad_date`` or ``bad_amount``."""
    typed = typed_csv_rows(rows)
    reason = F.when(F.col("blank"), F.lit("blank")).otherwise(rejected_reason())
    return typed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*REJECTED_COLUMNS)


def clean_ledger(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Typed transactions of current uploads; lines without a valid date or amount dropped."""
    return valid_transactions(parsed_lines(entries, files))


def clean_ledger_versions(entries: DataFrame, versions: list[DataFrame]) -> DataFrame:
    """The transactions of several states of the uploads table, cleaned in one pass.

    Adds ``versions``: the positions in ``versions`` of the states that a transaction belongs to.
    """
    current = [current_uploads(files).withColumn("version", F.lit(i)) for i, files in enumerate(versions)]
    uploads = reduce(DataFrame.unionByName, current)
    uploads = uploads.groupBy("file_id", "account_id", "file_name", "date_format").agg(F.collect_set("version").alias("versions"))
    return valid_transactions(upload_lines(entries, uploads, "versions"), "versions")


def valid_transactions(parsed: DataFrame, *keep: str) -> DataFrame:
    """The parsed lines that have a valid date and amount, with the columns named in ``keep``."""
    return parsed.where(F.col("date").isNotNull() & F.col("amount").isNotNull()).select(*TRANSACTION_COLUMNS, *keep)


def statement_corrections(entries: DataFrame, files: DataFrame) -> DataFrame:
    """What the current upload of a statement changed against each upload that it replaced.

    One row per replaced upload: ``file_id, current_file_id, account_id, removed_count, added_count,
    total_change``. Transactions that agree in date, amount, category and merchant pair off one to one;
    the counts are of those left over on either side. Only lines of corrected statements are read on.
    """
    pairs = superseded_uploads(files).select("file_id", "current_file_id", "account_id")
    sides = pairs.select("file_id", F.explode(F.array(
        F.struct(F.col("file_id").alias("upload"), F.lit(-1).alias("sign")),
        F.struct(F.col("current_file_id").alias("upload"), F.lit(1).alias("sign")),
    )).alias("side")).select("file_id", "side.*")
    involved = sides.select(F.col("upload").alias("file_id")).distinct()
    lines = valid_transactions(
        upload_lines(entries.join(involved, "file_id", "left_semi"), files.join(involved, "file_id", "left_semi"))
    )
    content = ["date", "amount", "category", "merchant"]
    counted = lines.groupBy(F.col("file_id").alias("upload"), *content).agg(F.count(F.lit(1)).alias("n"))
    changes = (
        sides.join(counted, "upload")
        .groupBy("file_id", *content)
        .agg(F.sum(F.col("sign") * F.col("n")).alias("more"))
        .where("more != 0")
    )
    exact = money("amount")
    rest = F.col("amount") - F.coalesce(exact.cast("double"), F.lit(0.0))
    change = F.coalesce(F.sum(exact * F.col("more")).cast("double"), F.lit(0.0)) + F.sum(rest * F.col("more"))
    summed = changes.groupBy("file_id").agg(
        F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed_count"),
        F.sum(F.greatest(F.col("more"), F.lit(0))).alias("added_count"),
        change.alias("total_change"),
    )
    return pairs.join(summed, "file_id", "left").fillna(0, ["removed_count", "added_count", "total_change"])


def rejected_reason(date: str = "date", amount: str = "amount") -> F.Column:
    return F.when(F.col(date).isNull(), F.lit("bad_date")).when(F.col(amount).isNull(), F.lit("bad_amount"))


def rejected_rows(entries: DataFrame, files: DataFrame) -> DataFrame:
    """The considered lines that cleaning drops, with reason ``bad_date`` or ``bad_amount``."""
    parsed = parsed_lines(entries, files)
    return (
        parsed.withColumn("reason", rejected_reason())
        .where(F.col("reason").isNotNull())
        .select(*REJECTED_COLUMNS)
    )


def unknown_account_lines(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions whose account has no row in ``accounts`` (an anti join)."""
    return ledger.join(accounts.select("account_id"), "account_id", "left_anti").select(
        "file_id", "line_no", "account_id"
    )
