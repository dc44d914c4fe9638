"""Continuous ingest of ledger lines into the ledger table and its rollups.

Lines arrive as Parquet files in a landing folder, in any order, and are read with Structured
Streaming's file source. Each micro-batch goes through ``foreachBatch``:

1. The uploads known at that moment (``ledger_files``) decide which upload of each statement name is
   current. Lines of current uploads are cleaned and added, unless an earlier batch has them; rows of uploads
   that a newer upload replaced are retracted, also when the newer one has no lines. Lines whose upload is not
   known yet wait, and are tried again with the next batch.
2. The added and retracted rows give exact decimal changes for the per-account
   category-month and month rollups; keys left without transactions are removed.
3. Spike alerts are computed from the new category-month rollup, so alerts that no longer hold are
   withdrawn.

A batch writes only what it changes, so the data moved grows with the lines that arrive and not with
those already there. The ledger and the rollups are partitioned by batch (``epoch``): a batch writes its own
partition, and readers leave out the rows of replaced uploads and add up the changes of a rollup's key. The rollups are
bucketed by account, so adding up needs no shuffle. Once a rollup has changes of ``merge_after`` batches, the next
batch writes its whole contents, and readers start from there.

Readers see a batch's partitions only after its entry in ``progress``. A batch replayed after a failure
reuses or overwrites its own partitions, and the stream's own checkpoint makes a restart resume without losing or
repeating lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyspark.functions.dates import month_start
from tallyspark.functions.money import MONEY, money_rest, money_sum, whole_total
from tallyspark.operators import anomalies, cleaning
from tallyspark.operators.uploads import current_uploads, may_be_among

LINE_DDL = (
    "account_id bigint, file_id bigint, line_no int, date string, amount string, "
    "category string, merchant string, received_at timestamp"
)
WAITING_DDL = "file_id bigint, line_no int, date string, amount string, category string, merchant string"
LEDGER_DDL = cleaning.TRANSACTION_DDL + ", epoch bigint"
ALERT_DDL = (
    "account_id bigint, month date, category string, total_spent double, rolling_mean double, "
    "rolling_std double, threshold double, amount_above_normal double"
)
ROLLUP_KEYS = {"category_month": ("account_id", "month", "category"), "month": ("account_id", "month")}
KEY_TYPES = {"account_id": "bigint", "month": "date", "category": "string"}
SUMS_DDL = "spent_exact decimal(38,6), spent_rest double, transaction_count bigint"


@dataclass
class LedgerStreamTables:
    """Where a ledger stream keeps its tables and what each batch notes for the next."""

    root: str
    buckets: int = 64
    merge_after: int = 32

    def path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def epoch_path(self, epoch_id: int) -> str:
        return f"{self.root}/epochs/{epoch_id}"

    def progress(self, spark: SparkSession) -> tuple[int, int] | None:
        """The last finished batch, and the one that the rollups are added up from; none before the first."""
        if not _exists(spark, f"{self.root}/progress"):
            return None
        return tuple(spark.read.parquet(f"{self.root}/progress").agg(F.max(F.struct("epoch", "since"))).first()[0])

    def stored_lines(self, spark: SparkSession) -> DataFrame:
        """Every transaction that finished batches added, those of replaced uploads included."""
        done = self.progress(spark)
        if not done:
            return spark.createDataFrame([], LEDGER_DDL)
        return spark.read.schema(LEDGER_DDL).parquet(self.path("ledger")).where(F.col("epoch") <= done[0])

    def replaced(self, spark: SparkSession) -> DataFrame:
        """The uploads whose rows are retracted."""
        done = self.progress(spark)
        if not done:
            return spark.createDataFrame([], "file_id bigint")
        return spark.read.schema("file_id bigint").parquet(f"{self.epoch_path(done[0])}/replaced")

    def rollup_table(self, spark: SparkSession, table: str) -> str:
        """The catalog's name for a rollup's changes; a new catalog learns of the partitions already there."""
        name = f"ledger_stream_{table}_{hashlib.sha256(self.root.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(name):
            key = ", ".join(f"{c} {KEY_TYPES[c]}" for c in ROLLUP_KEYS[table])
            spark.sql(
                f"CREATE TABLE {name} ({key}, {SUMS_DDL}, epoch bigint) USING parquet PARTITIONED BY (epoch) "
                f"CLUSTERED BY (account_id) INTO {self.buckets} BUCKETS LOCATION '{self.path(table)}'"
            )
            if self.progress(spark):
                spark.sql(f"MSCK REPAIR TABLE {name}")
        return name

    def rollup(self, spark: SparkSession, table: str, done: tuple[int, int] | None = None) -> DataFrame:
        """A rollup's rows after the last finished batch, or as of ``done``."""
        done = done or self.progress(spark)
        changes = spark.table(self.rollup_table(spark, table))
        changes = changes.where(F.col("epoch").between(done[1], done[0]) if done else F.lit(False))
        return _added_up(changes, ROLLUP_KEYS[table]).where("transaction_count > 0")

    def ledger(self, spark: SparkSession) -> DataFrame:
        # Only rows that may be of replaced uploads are shuffled to be compared with these.
        replaced = self.replaced(spark)
        rows = may_be_among(self.stored_lines(spark), replaced, "_replaced")
        kept = rows.where("NOT _replaced").unionByName(rows.where("_replaced").join(replaced, "file_id", "left_anti"))
        return kept.select(*cleaning.TRANSACTION_COLUMNS)

    def category_month(self, spark: SparkSession) -> DataFrame:
        return self.rollup(spark, "category_month").select(
            "account_id", "month", "category", whole_total("spent_exact", "spent_rest").alias("total_spent")
        )

    def monthly(self, spark: SparkSession) -> DataFrame:
        return self.rollup(spark, "month").select(
            "account_id", "month", whole_total("spent_exact", "spent_rest").alias("total_spent"), "transaction_count"
        )

    def alerts(self, spark: SparkSession) -> DataFrame:
        done = self.progress(spark)
        if not done:
            return spark.createDataFrame([], ALERT_DDL)
        return spark.read.schema(ALERT_DDL).parquet(f"{self.epoch_path(done[0])}/alerts")


def line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Ledger lines arriving as Parquet files in ``landing``, oldest file first."""
    return (
        spark.readStream.schema(LINE_DDL)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a written table; a folder left by a failed write does not count."""
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return False


def _change(rows: DataFrame, sign: int) -> DataFrame:
    """What ``rows`` add to the category-month rollup, summed up within each upload."""
    key = ROLLUP_KEYS["category_month"]
    sums = rows.withColumn("month", month_start("date")).groupBy("file_id", *key).agg(
        (money_sum("amount") * F.lit(sign)).cast(MONEY).alias("spent_exact"),
        (money_rest("amount") * F.lit(sign)).alias("spent_rest"),
        (F.count(F.lit(1)) * F.lit(sign)).alias("transaction_count"),
    )
    return sums.drop("file_id")


def _added_up(changes: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return changes.groupBy(*key).agg(
        F.sum("spent_exact").cast(MONEY).alias("spent_exact"), F.sum("spent_rest").alias("spent_rest"),
        F.sum("transaction_count").alias("transaction_count"),
    )


class LedgerBatchWriter:
    """The ``foreachBatch`` function that applies one micro-batch of lines.

    ``files`` is the uploads table, or a function that reads it anew for every batch.
    """

    def __init__(self, files: DataFrame | Callable[[], DataFrame], tables: LedgerStreamTables, window: int = 3, sigmas: float = 2.0):
        self.files = files
        self.tables = tables
        self.window = window
        self.sigmas = sigmas

    def stage(self, batch: DataFrame, epoch_id: int) -> None:
        """Compute and write the batch's partition of every table."""
        spark = batch.sparkSession
        t = self.tables
        epoch = t.epoch_path(epoch_id)
        files = self.files() if callable(self.files) else self.files
        done = t.progress(spark)
        stored, replaced_before = t.stored_lines(spark), t.replaced(spark)
        lines = batch.select(*cleaning.LINE_FIELDS)
        if done:
            lines = lines.unionByName(spark.read.schema(WAITING_DDL).parquet(f"{t.epoch_path(done[0])}/waiting"))

        # The one shuffle of whole lines. What follows finds them dealt out by upload.
        again = may_be_among(stored.select(*cleaning.LINE_KEY), lines, "_again").where("_again")
        lines = cleaning.new_lines(lines, again).persist()
        lines.join(files.select("file_id"), "file_id", "left_anti").write.mode("overwrite").parquet(f"{epoch}/waiting")
        current = current_uploads(files).persist()
        added = cleaning.valid_transactions(cleaning.typed_lines(lines, current)).persist()
        added.write.mode("overwrite").parquet(f"{t.path('ledger')}/epoch={epoch_id}")

        replaced = files.select("file_id").join(current.select("file_id"), "file_id", "left_anti")
        replaced.write.mode("overwrite").parquet(f"{epoch}/replaced")
        newly = spark.read.schema("file_id bigint").parquet(f"{epoch}/replaced").join(replaced_before, "file_id", "left_anti")
        removed = may_be_among(stored, newly, "_removed").where("_removed").join(newly, "file_id", "left_semi")

        changes = [_change(added, 1), _change(removed, -1)]
        since = done[1] if done else epoch_id
        if epoch_id - since >= t.merge_after:
            # A table can't be overwritten while it is being read, not even another partition.
            t.rollup(spark, "category_month").write.mode("overwrite").parquet(f"{epoch}/merged")
            changes.append(spark.read.parquet(f"{epoch}/merged"))
            since = epoch_id
        changes = reduce(DataFrame.unionByName, changes).repartition(t.buckets, "account_id")
        self._write(_added_up(changes, ROLLUP_KEYS["category_month"]), "category_month", epoch_id)
        changes = spark.table(t.rollup_table(spark, "category_month")).where(F.col("epoch") == epoch_id)
        self._write(_added_up(changes, ROLLUP_KEYS["month"]), "month", epoch_id)

        series = t.rollup(spark, "category_month", (epoch_id, since)).select(
            "account_id", "month", "category",
            whole_total("spent_exact", "spent_rest").alias("total_spent"), F.col("spent_exact").alias("total_spent_exact"),
        )
        alerts = anomalies.spikes(series, ("account_id",), self.window, self.sigmas)
        alerts.write.mode("overwrite").parquet(f"{epoch}/alerts")
        spark.createDataFrame([(epoch_id, since)], "epoch long, since long").write.mode("overwrite").parquet(f"{epoch}/_staged")
        for df in (lines, current, added):
            df.unpersist()

    def _write(self, changes: DataFrame, table: str, epoch_id: int) -> None:
        spark = changes.sparkSession
        name = self.tables.rollup_table(spark, table)
        spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (epoch = {epoch_id}) SELECT * FROM {{changes}}", changes=changes)

    def swap(self, spark: SparkSession, epoch_id: int) -> None:
        """Let readers see the batch's partitions (repeatable)."""
        staged = spark.read.parquet(f"{self.tables.epoch_path(epoch_id)}/_staged")
        staged.write.mode("append").parquet(f"{self.tables.root}/progress")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        done = self.tables.progress(spark)
        if done and epoch_id <= done[0]:
            return
        if not _exists(spark, f"{self.tables.epoch_path(epoch_id)}/_staged"):
            self.stage(batch, epoch_id)
        self.swap(spark, epoch_id)


def start_ledger_stream(
    lines: DataFrame,
    files: DataFrame | Callable[[], DataFrame],
    tables: LedgerStreamTables,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream that maintains the ledger, rollups and alerts from ``lines``.

    ``files`` is the ``ledger_files`` lookup, or a function that reads it for every batch. With ``available_now`` the query processes
    everything that has arrived and stops; otherwise it polls every ``processing_time``.
    """
    writer = LedgerBatchWriter(files, tables)
    stream = lines.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
    if available_now:
        stream = stream.trigger(availableNow=True)
    elif processing_time:
        stream = stream.trigger(processingTime=processing_time)
    return stream.start()
