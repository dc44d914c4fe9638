"""Intermediate tables, written to the cluster's shared checkpoint folder.

A written table cuts the lineage: when an executor is lost, later steps read the files again
instead of repeating everything before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.session import fresh_folder


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder and return it as read from there."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
