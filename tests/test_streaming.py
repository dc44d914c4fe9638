"""The streaming ingest: re-uploads, redelivered and late lines, and a restart."""

from __future__ import annotations

import os
import uuid

import pytest

from tallyspark.operators import anomalies, cleaning, reports
from tallyspark.streaming.ledger_stream import LedgerBatchWriter, LedgerStreamTables, line_stream, start_ledger_stream
from tests.builders import entries, files

FILES = [
    (10, 1, "statements/2024-01.csv", "2024-02-02 00:00:00", None),
    (20, 1, "statements/2024-02.csv", "2024-03-02 00:00:00", None),
    (11, 1, "statements/2024-01.csv", "2024-05-01 00:00:00", None),  # late correction
    (30, 2, "statements/2024-01.csv", "2024-02-03 00:00:00", None),
]

BATCHES = [
    [
        (1, 10, 1, "2024-01-05", "10.00", "Food", "Shop", "2024-02-02 00:00:01"),
        (1, 10, 2, "2024-01-06", "20.00", "Food", "Shop", "2024-02-02 00:00:01"),
        (2, 30, 1, "2024-01-07", "5.00", "Rent", "Home", "2024-02-03 00:00:01"),
    ],
    [
        (1, 20, 1, "2024-02-05", "30.00", "Food", "Shop", "2024-03-02 00:00:01"),
        (1, 10, 2, "2024-01-06", "20.00", "Food", "Shop", "2024-03-02 00:00:02"),  # redelivered
        (1, 20, 2, "bad", "1", "Food", "Shop", "2024-03-02 00:00:02"),
    ],
    [
        (1, 11, 1, "2024-01-05", "11.00", "Food", "Shop", "2024-05-01 00:00:01"),  # replaces file 10
        (2, 30, 2, "2024-01-08", "6.00", "Rent", "Home", "2024-05-01 00:00:02"),  # late line
    ],
]


def test_stream_equals_batch_after_restart(spark, scratch):
    work = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    landing, checkpoint = f"{work}/landing", f"{work}/checkpoint"
    tables = LedgerStreamTables(f"{work}/state", buckets=4)
    lookup = files(spark, FILES)
    for i, batch in enumerate(BATCHES):
        entries(spark, batch).coalesce(1).write.mode("append").parquet(landing)
        if i == 1:
            continue  # let two files pile up before the restart
        start_ledger_stream(line_stream(spark, landing), lookup, tables, checkpoint).awaitTermination()
    all_lines = entries(spark, [r for b in BATCHES for r in b])
    expected = cleaning.clean_ledger(all_lines, lookup)
    got = tables.ledger(spark)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    assert sorted((r.file_id, r.line_no) for r in got.collect()) == [(11, 1), (20, 1), (30, 1), (30, 2)]
    cm = reports.category_month_spend(expected, ("account_id",)).select("account_id", "month", "category", "total_spent")
    assert tables.category_month(spark).exceptAll(cm).count() == 0
    assert cm.exceptAll(tables.category_month(spark)).count() == 0
    monthly = reports.monthly_trend(expected, ("account_id",))
    assert tables.monthly(spark).exceptAll(monthly).count() == 0
    spikes = anomalies.spending_anomalies(reports.category_month_spend(expected, ("account_id",)), ("account_id",))
    assert tables.alerts(spark).count() == spikes.count()


def streamed(spark, scratch, batches, lookup, **settings):
    """Apply each of ``batches`` as one micro-batch; ``lookup(n)`` gives the uploads known by the n-th."""
    tables = LedgerStreamTables(os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}"), **{"buckets": 4, **settings})
    for n, batch in enumerate(batches):
        LedgerBatchWriter(lambda n=n: lookup(n), tables)(entries(spark, batch), n)
    return tables


def lines_of(tables, spark):
    return sorted((r.file_id, r.line_no) for r in tables.ledger(spark).collect())


def test_upload_without_lines_replaces_the_old_one(spark, scratch):
    known = [FILES[:1], [FILES[0], FILES[3], FILES[2]]]
    batches = [BATCHES[0][:2], BATCHES[0][2:]]
    tables = streamed(spark, scratch, batches, lambda n: files(spark, known[n]))
    assert lines_of(tables, spark) == [(30, 1)]
    assert [tuple(r)[0] for r in tables.monthly(spark).collect()] == [2]


def test_lines_wait_for_their_upload_and_may_come_in_any_order(spark, scratch):
    # The correction's line comes first, stamped before its upload; the replaced upload's lines come last.
    early = [(1, 11, 1, "2024-01-05", "11.00", "Food", "Shop", "2024-04-30 23:59:59")]
    known = [FILES[1:2], FILES, FILES]
    tables = streamed(spark, scratch, [early, BATCHES[1][:1], BATCHES[0]], lambda n: files(spark, known[n]))
    assert lines_of(tables, spark) == [(11, 1), (20, 1), (30, 1)]


def test_batch_stopped_before_its_swap_is_finished_once(spark, scratch):
    class Stopped(LedgerBatchWriter):
        def swap(self, spark, epoch_id):
            raise InterruptedError

    tables = LedgerStreamTables(os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}"), buckets=4)
    with pytest.raises(InterruptedError):
        Stopped(files(spark, FILES), tables)(entries(spark, BATCHES[1]), 0)
    assert lines_of(tables, spark) == []
    for _ in range(2):
        LedgerBatchWriter(files(spark, FILES), tables)(entries(spark, BATCHES[1]), 0)
    assert lines_of(tables, spark) == [(20, 1)]
    assert [(r.total_spent, r.transaction_count) for r in tables.monthly(spark).collect()] == [(30.0, 1)]


def stored_files(tables, table):
    return {os.path.join(d, f) for d, _, names in os.walk(tables.path(table)) for f in names if f.endswith(".parquet")}


def test_batch_writes_only_the_rows_that_it_changes(spark, scratch):
    lookup = files(spark, FILES[:2])
    first = [(1, 10, i, "2024-01-05", "1.00", f"c{i}", "Shop", "2024-02-02 00:00:01") for i in range(1, 41)]
    tables = streamed(spark, scratch, [first], lambda n: lookup, buckets=1)
    before = {t: stored_files(tables, t) for t in ("ledger", "category_month", "month")}
    LedgerBatchWriter(lookup, tables)(entries(spark, BATCHES[1][:1]), 1)
    for table, old in before.items():
        assert old <= stored_files(tables, table)
        assert spark.read.parquet(*(stored_files(tables, table) - old)).count() == 1
    assert sorted((str(r.month), r.total_spent, r.transaction_count) for r in tables.monthly(spark).collect()) == [
        ("2024-01-01", 40.0, 40), ("2024-02-01", 30.0, 1),
    ]


def test_category_totals_are_merged_and_read_without_a_shuffle(spark, scratch):
    tables = streamed(spark, scratch, BATCHES, lambda n: files(spark, FILES), merge_after=1)
    expected = [(1, "2024-01-01", "Food", 11.0), (1, "2024-02-01", "Food", 30.0), (2, "2024-01-01", "Rent", 11.0)]
    for _ in range(2):
        totals = tables.category_month(spark)
        assert sorted((r.account_id, str(r.month), r.category, r.total_spent) for r in totals.collect()) == expected
        assert "Exchange" not in totals._jdf.queryExecution().executedPlan().toString()
        # A new session's catalog doesn't know the table, only its folder is there.
        spark.sql(f"DROP TABLE {tables.rollup_table(spark, 'category_month')}")
