"""Raw CSV uploads, stored one physical line per row, read by header name.

Each ``file_id`` is one CSV file whose line 1 is the header. Fields are split on commas
that are outside double quotes; a quoted field may hold commas, and a doubled quote inside
it stands for one quote. The columns ``date``, ``amount``, ``category`` and ``merchant``
are taken by header name in any order; other columns are ignored.

A file is rejected whole when its header lacks one of the four names, or when any line has
more fields than the header. The verdict is an aggregate per file joined back to the lines
(never a window over a file), so one enormous file is still split across tasks.

Everything is built-in Spark expressions (``split`` with a quote-aware regex, then a
``transform`` that unquotes), so the parse runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.parsing import null_tokens

REQUIRED_COLUMNS = ("date", "amount", "category", "merchant")
INGEST_COLUMNS = ("file_id", "account_id", "line_no", *REQUIRED_COLUMNS)
HEADER_CHECK_COLUMNS = ("file_id", "account_id", "file_name", "reason", "missing_column", "bad_line")

# A comma and the field after it. Quotes matter only where a field starts with one; elsewhere, as in
# 6" pipe, they are text.
FIELD = r',("(?:[^"]++|"")*+"[^,]*|[^,]*)'


def split_fields(line: Column | str) -> Column:
    """The fields of one CSV line as an array of strings, quotes resolved."""
    c = F.col(line) if isinstance(line, str) else line
    raw = F.regexp_extract_all(F.concat(F.lit(","), c), F.lit(FIELD), F.lit(1))

    def unquote(x: Column) -> Column:
        quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
        inner = F.substring(x, F.lit(2), F.length(x) - 2)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(x)

    return F.transform(raw, unquote)


def with_fields(lines: DataFrame) -> DataFrame:
    """Lines cut into ``fields``; ``empty`` tells lines without any text."""
    return lines.select(
        "file_id", "account_id", "file_name", "line_no", (F.col("line") == "").alias("empty"), split_fields("line").alias("fields")
    )


def file_verdicts(split: DataFrame) -> DataFrame:
    """One row per file: where its header has the required columns, and why it cannot be loaded, if so.

    One aggregation over numbers alone, so that it combines within tasks and no file is gathered.
    """
    size, header = F.size("fields"), F.col("line_no") == 1
    places = [F.max(F.when(header, F.array_position("fields", n))).cast("int").alias(f"pos_{n}") for n in REQUIRED_COLUMNS]
    files = split.groupBy("file_id").agg(
        F.max("account_id").alias("account_id"), *places, F.max(F.when(header, size)).alias("n_header"), F.max(F.when(F.col("line_no") > 1, size)).alias("widest")
    )
    missing = F.coalesce(*[F.when(F.coalesce(F.col(f"pos_{n}"), F.lit(0)) == 0, F.lit(n)) for n in REQUIRED_COLUMNS])
    reason = F.when(F.col("missing_column").isNotNull(), F.lit("missing_column")).when(
        F.col("widest") > F.col("n_header"), F.lit("too_many_fields")
    )
    return files.withColumn("missing_column", missing).withColumn("reason", reason)


def csv_header_check(lines: DataFrame) -> DataFrame:
    """One row per rejected file with the reason (``missing_column`` or ``too_many_fields``)."""
    split = with_fields(lines)
    rejected = file_verdicts(split).where(F.col("reason").isNotNull()).drop("account_id")
    too_long = (F.col("reason") == "too_many_fields") & (F.col("line_no") > 1) & (F.size("fields") > F.col("n_header"))
    return split.join(rejected, "file_id").groupBy("file_id", "reason", "missing_column").agg(
        F.min_by("account_id", "line_no").alias("account_id"),
        F.min_by("file_name", "line_no").alias("file_name"),
        F.min(F.when(too_long, F.col("line_no"))).cast("int").alias("bad_line"),
    ).select(*HEADER_CHECK_COLUMNS)


def csv_ingest(lines: DataFrame) -> DataFrame:
    """String fields of every data line of accepted files, by header name.

    Completely empty lines are skipped; a short line gives nulls for its missing fields;
    missing-value tokens become null and all other text is kept exactly.
    """
    split = with_fields(lines)
    return data_rows(split, file_verdicts(split))


def data_rows(split: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The rows of ``csv_ingest`` from lines that are cut into fields already, and the verdicts on their files."""
    accepted = verdicts.where(F.col("reason").isNull()).select("file_id", *[f"pos_{n}" for n in REQUIRED_COLUMNS])
    data = split.where((F.col("line_no") > 1) & ~F.col("empty")).join(accepted, "file_id", "inner")
    return data.select(
        "file_id",
        "account_id",
        "line_no",
        *[null_tokens(F.get("fields", F.col(f"pos_{n}") - 1)).alias(n) for n in REQUIRED_COLUMNS],
    )
