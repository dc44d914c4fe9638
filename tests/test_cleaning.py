"""Current uploads, redelivered lines, cleaning and quarantine on a hand-built ledger."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyspark.operators import cleaning, uploads
from tests.builders import entries, files

FILES = [
    # statement 2024-01 of account 1: uploaded twice, the later upload is current
    (10, 1, "statements/2024-01.csv", "2024-02-03 10:00:00", None),
    (11, 1, "statements/2024-01.csv", "2024-03-01 09:00:00", None),
    # two uploads with the same time: the larger file_id wins
    (20, 1, "statements/2024-02.csv", "2024-03-05 08:00:00", "dd.MM.yyyy"),
    (21, 1, "statements/2024-02.csv", "2024-03-05 08:00:00", "dd.MM.yyyy"),
    # a name that differs only by case is another statement
    (30, 2, "Statements/2024-01.csv", "2024-02-02 00:00:00", None),
    (31, 2, "statements/2024-01.csv", "2024-02-02 00:00:00", None),
]

ENTRIES = [
    (1, 10, 1, "2024-01-05", "10.00", "Food", "Shop"),  # superseded upload
    (1, 11, 1, "2024-01-05", "12.00", "Food", "Shop"),
    (1, 11, 2, "2024-01-06", "7.50", "Food", "Shop"),
    (1, 11, 2, "2024-01-06", "7.50", "Food", "Shop"),  # redelivered copy
    (1, 11, 3, "2024-01-06", "7.50", "Food", "Shop"),  # a real repeated purchase
    (1, 11, 4, "2024-02-30", "1.00", "Food", "Shop"),  # bad date
    (1, 11, 5, "NA", "$4", "Food", "Shop"),  # bad date and bad amount
    (1, 11, 6, "2024-01-07", "1,200", None, "NA"),  # bad amount
    (1, 21, 1, "03.02.2024", "-3", "  ", None),
    (1, 20, 1, "03.02.2024", "99", "Food", "Shop"),  # tie lost on file_id
    (2, 30, 1, "2024-01-09", "5", "Rent", "Landlord"),
    (2, 31, 1, "2024-01-09", "6", "Rent", "Landlord"),
    (3, 99, 1, "2024-01-09", "6", "Rent", "Landlord"),  # no ledger_files row
]


def test_current_uploads(spark):
    cur = uploads.current_uploads(files(spark, FILES)).select("file_id").collect()
    assert sorted(r[0] for r in cur) == [11, 21, 30, 31]


def test_superseded(spark):
    rows = uploads.superseded_uploads(files(spark, FILES)).select("file_id", "current_file_id").collect()
    assert sorted(tuple(r) for r in rows) == [(10, 11), (20, 21)]


def test_duplicate_deliveries(spark):
    rows = uploads.duplicate_deliveries(entries(spark, ENTRIES)).collect()
    assert [(r.file_id, r.line_no, r.account_id, r.copies) for r in rows] == [(11, 2, 1, 2)]


def test_clean_and_rejected_partition_the_considered_lines(spark):
    e, f = entries(spark, ENTRIES), files(spark, FILES)
    clean = cleaning.clean_ledger(e, f)
    rows = {(r.file_id, r.line_no): r for r in clean.collect()}
    assert set(rows) == {(11, 1), (11, 2), (11, 3), (21, 1), (30, 1), (31, 1)}
    assert rows[(11, 1)].amount == 12.0
    assert rows[(21, 1)].date == dt.date(2024, 2, 3)
    assert rows[(21, 1)].category == "" and rows[(21, 1)].merchant == "Unknown"
    assert rows[(11, 2)].account_id == 1
    rejected = {(r.file_id, r.line_no): r.reason for r in cleaning.rejected_rows(e, f).collect()}
    assert rejected == {(11, 4): "bad_date", (11, 5): "bad_date", (11, 6): "bad_amount"}
    considered = cleaning.parsed_lines(e, f).count()
    assert considered == len(rows) + len(rejected)


def test_rejected_keeps_raw_strings(spark):
    rej = cleaning.rejected_rows(entries(spark, ENTRIES), files(spark, FILES))
    row = rej.where((F.col("file_id") == 11) & (F.col("line_no") == 6)).first()
    assert (row.raw_date, row.raw_amount) == ("2024-01-07", "1,200")


def test_unknown_accounts(spark):
    clean = cleaning.clean_ledger(entries(spark, ENTRIES), files(spark, FILES))
    known = spark.createDataFrame([(1,)], "account_id bigint")
    rows = cleaning.unknown_account_lines(clean, known).collect()
    assert sorted((r.file_id, r.line_no, r.account_id) for r in rows) == [(30, 1, 2), (31, 1, 2)]


def test_empty_input(spark):
    e = entries(spark, []).limit(0)
    f = files(spark, FILES)
    assert cleaning.clean_ledger(e, f).count() == 0
    assert cleaning.clean_ledger(e, f).columns == list(cleaning.TRANSACTION_COLUMNS)


def test_redelivered_lines_count_once(spark):
    # made-up lines: every tenth line delivered three times, the rest once
    rows = []
    for i in range(400):
        line = (1, 11, i, "2024-01-05", f"{i}.00", "Food", "Shop")
        rows += [line] * (3 if i % 10 == 0 else 1)
    e = entries(spark, rows).select(*cleaning.LINE_FIELDS)
    expected = sorted(tuple(r) for r in e.distinct().collect())
    assert sorted(tuple(r) for r in cleaning.distinct_lines(e).collect()) == expected
    assert len(expected) == 400


def test_corrections_pair_equal_transactions_one_to_one(spark):
    uploads = files(spark, [
        (1, 7, "a.csv", "2024-02-01 00:00:00", None), (2, 7, "a.csv", "2024-02-02 00:00:00", None),
        (3, 7, "b.csv", "2024-02-01 00:00:00", None), (4, 7, "b.csv", "2024-02-02 00:00:00", None),
        (5, 7, "c.csv", "2024-02-01 00:00:00", None),
    ])
    coffee, rent = ("2024-1-1", "3.10", "Food", "cafe"), ("2024-1-2", "900", "Rent", "landlord")
    lines = entries(spark, [
        (7, 1, 1, *coffee), (7, 1, 2, *coffee), (7, 1, 3, *rent), (7, 1, 3, *rent),  # line 3 came twice
        (7, 2, 1, *rent), (7, 2, 2, *coffee), (7, 2, 3, "2024-1-3", "5", "Food", "deli"), (7, 2, 4, "bad", "5", "x", "y"),
        (7, 3, 1, *rent), (7, 4, 9, *rent), (7, 5, 1, *rent),
    ])
    found = {tuple(r) for r in cleaning.statement_corrections(lines, uploads).collect()}
    assert found == {(1, 2, 7, 1, 1, 1.9), (3, 4, 7, 0, 0, 0.0)}


def test_rows_of_a_few_uploads_are_picked_out_without_a_loss(spark):
    rows = spark.range(20000).withColumnRenamed("id", "file_id")
    marked = uploads.may_be_among(rows, rows.where("file_id % 100 = 0"), "wanted")
    assert marked.count() == 20000 and marked.where("file_id % 100 = 0 AND NOT wanted").count() == 0
    assert marked.where("file_id % 100 != 0 AND wanted").count() < 100


def test_versions_cleaned_in_one_pass_equal_those_cleaned_apart(spark):
    e, f = entries(spark, ENTRIES), files(spark, FILES)
    states = [f.where("uploaded_at < '2024-02-15'"), f]
    together = cleaning.clean_ledger_versions(e, states)
    for i, state in enumerate(states):
        one = together.where(F.array_contains("versions", i)).select(*cleaning.TRANSACTION_COLUMNS)
        assert sorted(map(tuple, one.collect())) == sorted(map(tuple, cleaning.clean_ledger(e, state).collect()))
