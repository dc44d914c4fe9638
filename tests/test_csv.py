"""CSV uploads read by header name, file validation and quarantine (made-up files)."""

from __future__ import annotations

import datetime as dt

from tallyspark.operators import cleaning
from tallyspark.sources import csv_uploads

LINES_DDL = "file_id bigint, account_id bigint, file_name string, line_no int, line string"


def _lines(spark, files):
    rows = []
    for file_id, account, text_lines in files:
        for i, line in enumerate(text_lines, start=1):
            rows.append((file_id, account, f"uploads/{file_id}.csv", i, line))
    return spark.createDataFrame(rows, LINES_DDL)


FILES = [
    (1, 7, [
        "merchant,memo,amount,category,date",
        '"Smith, Jones & Co","ref ""A-17""",63.40,Groceries,2023-06-27',
        "",
        "Bakery,,7.5,Food",
        "NA,x, 4.10 ,  ,2023-6-1",
        ",,,,",
        "Shop,y,$4,Food,2023-06-02",
        "Shop,y,5,Food,2023-02-30",
    ]),
    (2, 7, ["date,amount,category", "2023-01-01,5,Food"]),
    (3, 8, ["date,amount,category,merchant", "2023-01-01,5,Food,A", "2023-01-02,5,Food,A,extra", "2023-01-03,1,F,B,x,y"]),
    (4, 8, ["amount,date,merchant,category,balance", "1e2,2023-01-05,Z,Q,10"]),
]


def test_ingest_by_header_name(spark):
    rows = {r.line_no: r for r in csv_uploads.csv_ingest(_lines(spark, FILES)).where("file_id = 1").collect()}
    assert sorted(rows) == [2, 4, 5, 6, 7, 8]
    assert rows[2].merchant == "Smith, Jones & Co" and rows[2].amount == "63.40"
    assert rows[4].date is None and rows[4].amount == "7.5"
    assert rows[5].merchant is None and rows[5].amount == " 4.10 " and rows[5].category == "  "
    assert (rows[6].date, rows[6].amount, rows[6].category, rows[6].merchant) == (None, None, None, None)


def test_header_check(spark):
    got = {
        r.file_id: (r.reason, r.missing_column, r.bad_line)
        for r in csv_uploads.csv_header_check(_lines(spark, FILES)).collect()
    }
    assert got == {2: ("missing_column", "merchant", None), 3: ("too_many_fields", None, 3)}


def test_clean_and_reject_csv_rows(spark):
    rows = csv_uploads.csv_ingest(_lines(spark, FILES))
    clean = {(r.file_id, r.line_no): r for r in cleaning.clean_csv_rows(rows).collect()}
    assert sorted(clean) == [(1, 2), (1, 5), (4, 2)]
    assert clean[(1, 5)].merchant == "Unknown" and clean[(1, 5)].category == ""
    assert clean[(1, 5)].date == dt.date(2023, 6, 1) and clean[(1, 5)].amount == 4.1
    assert clean[(4, 2)].amount == 100.0 and clean[(4, 2)].account_id == 8
    rejected = {(r.file_id, r.line_no): r.reason for r in cleaning.rejected_csv_rows(rows).collect()}
    assert rejected == {(1, 4): "bad_date", (1, 6): "blank", (1, 7): "bad_amount", (1, 8): "bad_date"}
    assert len(clean) + len(rejected) == rows.count()


def test_csv_files_on_storage(spark, scratch):
    import os
    import uuid

    from tallyspark.sources.csv_files import csv_file_lines

    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    os.makedirs(folder)
    # made-up statement files
    with open(os.path.join(folder, "a.csv"), "w", newline="") as fh:
        fh.write('date,amount,category,merchant\r\n2024-01-02,5.00,Food,"Cafe, North"\r\n\r\n2024-01-03,bad,Food,X\r\n')
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("amount,date,category\n1,2024-01-01,Food\n")
    lines = csv_file_lines(spark, folder)
    assert lines.count() == 6
    rows = csv_uploads.csv_ingest(lines).collect()
    assert sorted((r.line_no, r.merchant) for r in rows) == [(2, "Cafe, North"), (4, "X")]
    checked = csv_uploads.csv_header_check(lines).collect()
    assert [(r.reason, r.missing_column) for r in checked] == [("missing_column", "merchant")]


def test_a_quote_inside_a_field_is_text(spark):
    lines = ['2024-1-1,5,Food,6" pipe', ',"a, ""b""",,', '"open,x', '', 'a"b,c"d']
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    found = [r[0] for r in df.orderBy("i").select(csv_uploads.split_fields("line")).collect()]
    assert found == [
        ["2024-1-1", "5", "Food", '6" pipe'], ["", 'a, "b"', "", ""], ['"open', "x"], [""], ['a"b', 'c"d'],
    ]


def test_folder_is_loaded_with_a_report_per_file(spark, scratch, monkeypatch):
    import os
    import uuid

    from tallyspark.plans.csv_ledger import load_csv_files
    from tallyspark.sources.csv_files import csv_file_lines

    folder = os.path.join(scratch, f"csv-{uuid.uuid4().hex[:8]}")
    for file_id, account, lines in FILES:
        os.makedirs(f"{folder}/account_id={account}", exist_ok=True)
        with open(f"{folder}/account_id={account}/file_id={file_id}.csv", "w", newline="") as fh:
            fh.write("\r\n".join(lines))
    # Made up: a file of many splits whose lines say their own numbers, a blank one, and one with a header alone.
    many = ["date,amount,category,merchant"] + [f"2024-1-1,{i},Food,{'x' * (i % 50)}" for i in range(2, 3001)]
    for file_id, text in ((5, "\n".join(many) + "\n"), (6, "\n"), (7, "amount,date,merchant,category")):
        with open(f"{folder}/file_id={file_id}.csv", "w") as fh:
            fh.write(text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        report = {r.file_id: tuple(r)[1:] for r in load_csv_files(spark, folder, "folder_ledger").collect()}
        numbered = csv_file_lines(spark, folder).where("file_id = 5 and line_no > 1").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert report == {
        1: (7, "loaded", 6, 2), 2: (7, "missing_column", 0, 0), 3: (8, "too_many_fields", 0, 0), 4: (8, "loaded", 1, 1),
        5: (None, "loaded", 2999, 2999), 6: (None, "missing_column", 0, 0), 7: (None, "loaded", 0, 0),
    }
    assert len(numbered) == 2999 and all(r.line.split(",")[1] == str(r.line_no) for r in numbered)
    assert spark.table("folder_ledger").where("file_id = 5 and amount = line_no").count() == 2999
