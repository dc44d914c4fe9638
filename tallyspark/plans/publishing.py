"""Tables that are replaced while others read them.

Readers use a view. Each refresh writes a complete new table first and then points the view to it, which is
a single change in the catalog: a reader finds the version before or the one after, never none or a mixture.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.money import money_total
from tallyspark.operators import cleaning
from tallyspark.plans.ledger import DEFAULT_CUTOFF, table_name, utc_timestamp
from tallyspark.session import fresh_folder
from tallyspark.sources import tables


class PublishedTable:
    """A view called ``name`` over the newest complete version of a table, for one writer and any number of readers.

    A replaced version stays for ``retention``, since queries may still be reading it; the next refresh after that
    drops it with its files. Only versions that this object published are dropped. Those of earlier runs
    stay until the owner of the catalog drops them; ``other_versions`` lists them.
    """

    def __init__(self, spark: SparkSession, name: str, retention: timedelta = timedelta(days=1)):
        self.spark, self.name, self.retention = spark, name, retention
        self.current: str | None = None
        self.replaced: dict[str, datetime] = {}

    def publish(self, rows: DataFrame) -> str:
        """Make ``rows`` the version that readers get, and return the name of its own table.

        When writing them fails, readers keep the version before.
        """
        version = f"{self.name}_version_{uuid.uuid4().hex}"
        rows.write.format("parquet").saveAsTable(version)
        # CREATE OR REPLACE would drop the view first, and a reader could find it missing.
        change = "ALTER" if self.spark.catalog.tableExists(self.name) else "CREATE"
        self.spark.sql(f"{change} VIEW {self.name} AS SELECT * FROM {version}")
        now = datetime.now(timezone.utc)
        for old in [v for v, since in self.replaced.items() if since + self.retention <= now]:
            self.spark.sql(f"DROP TABLE IF EXISTS {old}")
            del self.replaced[old]
        if self.current:
            self.replaced[self.current] = now
        self.current = version
        return version

    def other_versions(self) -> list[str]:
        """Versions in the catalog that this object did not publish, whether in use or not."""
        own = {self.current, *self.replaced}
        database, _, table = self.name.rpartition(".")
        found = self.spark.catalog.listTables(database or None, f"{table}_version_*")
        names = (f"{database}.{t.name}" if database else t.name for t in found)
        return sorted(n for n in names if n not in own)


def publish_ledger(
    spark: SparkSession,
    root: str,
    cutoff: str = DEFAULT_CUTOFF,
    retention: timedelta = timedelta(days=1),
    name: str | None = None,
) -> DataFrame:
    """Publish the ledger as of ``cutoff``, then refresh it with all uploads while readers go on.

    Both versions are cleaned in one pass, since they have most lines in common.
    Returns ``version, row_count, total_spending, is_current`` for both versions.
    """
    entries, files = tables.ledger_entries(spark, root), tables.ledger_files(spark, root)
    published = PublishedTable(spark, name or table_name("published_ledger", root), retention)
    early = files.where(F.col("uploaded_at") < utc_timestamp(cutoff))
    folder = fresh_folder(spark, "ledger-versions")
    cleaning.clean_ledger_versions(entries, [early, files]).write.parquet(folder)
    cleaned = spark.read.parquet(folder)
    versions = [
        published.publish(cleaned.where(F.array_contains("versions", i)).select(*cleaning.TRANSACTION_COLUMNS)) for i in range(2)
    ]
    first, second = (
        spark.table(version).agg(
            F.lit(number).alias("version"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(money_total("amount"), F.lit(0.0)).alias("total_spending"),
            F.lit(version == published.current).alias("is_current"),
        )
        for number, version in enumerate(versions, 1)
    )
    return first.unionByName(second)
