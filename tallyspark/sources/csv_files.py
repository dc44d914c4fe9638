"""Statement CSV files on storage, turned into the line rows the CSV reader takes.

Files are read in splits, like any text, so that a large one is spread over many tasks and is never
held whole. A split does not know how many lines stand before it. The lines are therefore
written once, with their order within the split; then the splits' line counts, added up over each
file, give exact line numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.session import fresh_folder


def path_number(name: str) -> Column:
    """The number that a path of ``file_name`` gives for ``name``, as in ``account_id=12/2024-01.csv``; else null."""
    return F.regexp_extract("file_name", rf"(?:^|/){name}=(-?[0-9]+)(?=[/.]|$)", 1).try_cast("bigint")


def file_key() -> Column:
    """``file_id`` as given in the path, else a stable hash of the path."""
    return F.coalesce(path_number("file_id"), F.xxhash64("file_name"))


def stored_lines(spark: SparkSession, path: str, **columns: Column) -> DataFrame:
    """``file_name, line_no`` and ``columns`` (made from ``line``) for each line of all files under ``path``.

    The files are read once, and the result comes from a table in the shared checkpoint folder.
    Lines end with ``\\n`` or ``\\r\\n``; a last line break does not make an extra line.
    Spark's readers pass over files of zero bytes, so these have no lines here.
    """
    text = spark.read.option("recursiveFileLookup", True).text(path, lineSep="\n")
    lines = text.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("begin"),
        # Rises along the lines of a split.
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    folder = fresh_folder(spark, "csv-lines")
    lines.select("file_name", "begin", "id", *(c.alias(name) for name, c in columns.items())).write.parquet(folder)
    stored = spark.read.parquet(folder)
    earlier = Window.partitionBy("file_name").orderBy("begin").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file_name", "begin").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    splits = splits.select("file_name", "begin", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    line_no = (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no")
    return stored.join(splits, ["file_name", "begin"]).select("file_name", line_no, *columns)


def csv_file_lines(spark: SparkSession, path: str, account_id: Column | None = None) -> DataFrame:
    """Lines of every CSV file under ``path`` as ``file_id, account_id, file_name, line_no, line``.

    ``account_id`` is taken from the path unless a rule for it is given.
    """
    lines = stored_lines(spark, path, line=F.col("line"))
    account = path_number("account_id") if account_id is None else account_id
    return lines.select(file_key().alias("file_id"), account.alias("account_id"), "file_name", "line_no", "line")
