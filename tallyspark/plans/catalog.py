"""Catalog tables: full refresh, load-if-missing and partition-scoped upserts.

Plain Parquet tables have no row-level MERGE, so an upsert rewrites only the partitions it
touches: the new contents of those partitions are first written to a staging folder (a
table may not be overwritten while it is being read), then swapped in with a dynamic
partition overwrite. An overwrite is not atomic; a failed job is repaired by re-running it,
which recomputes the same partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import fresh_folder


def refresh_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``, collect statistics, return the count.

    The rows are first written to a new folder, and only then is the catalog entry pointed
    there. When the write fails, the table keeps its earlier rows. Folders of replaced
    contents stay, since others may still be reading them. The returned one-row DataFrame
    (``rows_loaded``) counts the written table.
    """
    spark = df.sparkSession
    location = fresh_folder(spark, f"tables/{name.replace('.', '_')}")
    df.write.partitionBy(*partition_by).parquet(location)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    return spark.table(name).select(F.count(F.lit(1)).alias("rows_loaded"))


def ensure_table(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Create table ``name`` from ``build()`` only if the catalog lacks it; return its rows.

    An existing table is left untouched, even when it is empty or stale.
    """
    if not spark.catalog.tableExists(name):
        refresh_table(build(), name).collect()
    return spark.table(name)


def overwrite_partitions(spark: SparkSession, name: str, contents: DataFrame, touched: DataFrame) -> DataFrame:
    """Replace the ``touched`` partitions of ``name`` with the rows of ``contents``.

    ``touched`` lists values of the partition column, and ``contents`` is the complete new contents of
    those partitions (survivors plus additions). One that has no rows left is dropped; others
    are neither read nor written. The rows are staged in a fresh folder first, because a
    table may not be overwritten while it is being read.
    """
    columns = spark.table(name).columns
    staged_path = fresh_folder(spark, f"staging/{name.replace('.', '_')}")
    contents.select(*columns).write.parquet(staged_path)
    staged = spark.read.schema(spark.table(name).schema).parquet(staged_path)
    (partition,) = touched.columns
    emptied = touched.distinct().join(staged, partition, "left_anti").collect()
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        staged.select(*columns).write.mode("overwrite").insertInto(name)
        # An overwrite without rows leaves the partition in place but empties it.
        kept = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in staged.schema if f.name != partition)
        for row in emptied:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({partition} = {row[0]}) SELECT {kept} WHERE false")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.sql(f"REFRESH TABLE {name}")
    return spark.table(name)
