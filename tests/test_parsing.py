"""Field parsing rules, on hand-built values including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.functions.money import currency_label
from tallyspark.functions.parsing import clean_label, null_tokens, parse_amount, parse_date

DATES = [
    ("2024-3-5", None, dt.date(2024, 3, 5)),
    ("2024-03-05", None, dt.date(2024, 3, 5)),
    ("2024-02-29", None, dt.date(2024, 2, 29)),
    ("2023-02-29", None, None),
    ("2024-02-30", None, None),
    ("01/06/2024", None, None),
    ("2024", None, None),
    ("2024-03", None, None),
    (" 2024-03-05", None, None),
    ("2024-03-05 ", None, None),
    ("2021-003-5", None, None),
    ("2024-03-05", "yyyy-MM-dd", dt.date(2024, 3, 5)),
    ("2024-3-05", "yyyy-MM-dd", None),
    ("05/24/2022", "MM/dd/yyyy", dt.date(2022, 5, 24)),
    ("5/24/2022", "MM/dd/yyyy", None),
    ("28.12.2023", "dd.MM.yyyy", dt.date(2023, 12, 28)),
    ("28-12-2023", "dd.MM.yyyy", None),
    ("31.04.2023", "dd.MM.yyyy", None),
    ("2022-05-04 10:11:12", "yyyy-MM-dd HH:mm:ss", dt.date(2022, 5, 4)),
    ("2022-05-04", "yyyy-MM-dd HH:mm:ss", None),
    ("2022-05-04 25:00:00", "yyyy-MM-dd HH:mm:ss", None),
    ("NA", None, None),
    ("", None, None),
    (None, None, None),
]


def test_dates(spark):
    df = spark.createDataFrame([(d, f) for d, f, _ in DATES], "d string, f string")
    got = [r[0] for r in df.select(parse_date(null_tokens("d"), "f")).collect()]
    assert got == [e for _, _, e in DATES]


AMOUNTS = [
    ("12.50", 12.5), ("-7", -7.0), ("+2", 2.0), ("1e2", 100.0), (" 4.10 ", 4.1), ("0", 0.0),
    (".5", 0.5), ("5.", 5.0), ("\t3.25\t", 3.25),
    ("$12.40", None), ("1,200.00", None), ("12d", None), ("5f", None), ("NaN", None), ("inf", None),
    ("-Infinity", None), ("(3.00)", None), ("N/A", None), ("", None), ("0x1p3", None), ("USD 40", None),
    ("--4", None), ("12.5.1", None), ("1e400", None), (None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _ in AMOUNTS], "a string")
    got = [r[0] for r in df.select(parse_amount(null_tokens("a"))).collect()]
    assert got == [e for _, e in AMOUNTS]


LABELS = [
    (None, "Uncategorized"),
    ("NA", "Uncategorized"),
    ("<NA>", "Uncategorized"),
    (" NA", "NA"),
    ("  ", ""),
    ("\tGroceries  ", "Groceries"),
    ("GROCERIES", "GROCERIES"),
    ("Café", "Café"),
    ("Dining  Out", "Dining  Out"),
]


def test_labels(spark):
    df = spark.createDataFrame([(x,) for x, _ in LABELS], "x string")
    got = [r[0] for r in df.select(clean_label(null_tokens("x"), "Uncategorized")).collect()]
    assert got == [e for _, e in LABELS]


@pytest.mark.parametrize(
    "value,label",
    [
        (1234.5, "$1,234.50"),
        (-5.0, "$-5.00"),
        (0.005, "$0.01"),
        (-0.005, "$-0.01"),
        (2.675, "$2.68"),
        (1234567.891, "$1,234,567.89"),
        (0.0, "$0.00"),
    ],
)
def test_currency_label(spark, value, label):
    df = spark.createDataFrame([(value,)], "v double")
    assert df.select(currency_label("v")).first()[0] == label


def test_currency_label_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert df.select(currency_label(F.col("v"))).first()[0] is None
