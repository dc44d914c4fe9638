"""Conversion at daily rates, and one spelling per label (made-up rows)."""

from __future__ import annotations

import datetime as dt

from tallyspark.operators.currency import spending_in_dollars
from tallyspark.operators.labels import found_categories, label_key, unified_labels, with_found_categories, with_unified_labels
from tallyspark.operators.uploads import may_be_among
from tests.builders import transactions


def test_latest_earlier_rate_counts(spark):
    day = dt.date.fromisoformat
    rates = [
        (1, "EUR", day("2024-01-05"), 1.0), (3, "EUR", day("2024-01-05"), 2.0), (2, "EUR", day("2024-01-05"), 9.0),
        (4, "EUR", day("2024-01-08"), 3.0), (5, "EUR", day("2024-01-09"), float("nan")), (6, "EUR", day("2024-01-09"), None),
        (7, "EUR", day("2024-01-10"), 0.0), (8, "EUR", day("2024-01-10"), float("inf")), (9, "USD", day("2024-01-01"), 50.0),
    ]
    rates = spark.createDataFrame(rates, "rate_id long, currency string, rate_date date, usd_rate double")
    accounts = spark.createDataFrame([(1, "EUR"), (2, "USD"), (3, "XXX"), (5, "eur")], "account_id long, currency string")
    euros = transactions(spark, [
        ("2024-01-04", 1, "early", "m"), ("2024-01-05", 10, "a", "m"), ("2024-01-07", 100, "a", "m"), ("2024-01-08", 1000, "a", "m"),
        ("2024-12-31", 10000, "a", "m"), ("2024-01-31", -5, "a", "m"),
    ])
    tx = euros
    for account in (2, 3, 4, 5):  # dollars, a currency without rates, no such account, another spelling
        tx = tx.unionByName(transactions(spark, [("2024-01-06", account, "b", "m")], account))
    found = {(r.month.month, r.category): tuple(r)[2:] for r in spending_in_dollars(tx, accounts, rates).collect()}
    assert found == {
        (1, "early"): (None, 0, 1), (1, "a"): (10 * 2.0 + 100 * 2.0 + 1000 * 3.0 - 15.0, 4, 0), (12, "a"): (30000.0, 1, 0),
        (1, "b"): (2.0, 1, 3),
    }
    assert spending_in_dollars(tx.limit(0), accounts, rates).count() == 0


def test_most_frequent_spelling_stands_for_a_label(spark):
    cafe, decomposed = "Caf\u00e9 Nord", "cafe\u0301  nord"
    assert label_key(cafe) == label_key(decomposed) == label_key("CAF\u00c9\u00a0\tNORD") != label_key("Cafe Nord")
    assert label_key("Stra\u00dfe") != label_key("Strasse")
    rows = [("2024-01-01", i, c, m) for i, (c, m) in enumerate([
        ("Food", cafe), ("food", decomposed), ("FOOD", decomposed), ("Food", "Cafe Nord"), ("", "b"), ("", "B"), ("Other", "food"),
    ])]
    tx = transactions(spark, rows)
    labels = unified_labels(tx)
    found = {(r.kind, r.label): (r.unified, r.transaction_count) for r in labels.collect()}
    assert found == {
        ("category", "Food"): ("Food", 2), ("category", "food"): ("Food", 1), ("category", "FOOD"): ("Food", 1), ("category", ""): ("", 2),
        ("category", "Other"): ("Other", 1), ("merchant", cafe): (decomposed, 1), ("merchant", decomposed): (decomposed, 2),
        ("merchant", "Cafe Nord"): ("Cafe Nord", 1), ("merchant", "b"): ("B", 1), ("merchant", "B"): ("B", 1), ("merchant", "food"): ("food", 1),
    }
    changed = with_unified_labels(tx, labels)
    assert changed.columns == tx.columns
    wanted = [(i, found["category", c][0], found["merchant", m][0]) for _, i, c, m in rows]
    assert sorted((int(r.amount), r.category, r.merchant) for r in changed.collect()) == wanted


def test_missing_categories_come_from_the_merchant(spark):
    def ledger(account, *rows):
        return transactions(spark, [("2024-01-01", i, c, m) for i, (c, m) in enumerate(rows)], account)

    tx = ledger(
        1, ("Food", "Shop"), ("Fun", "Shop"), ("", "Shop"), ("UNCATEGORIZED", "Kiosk"), ("", "New"), ("", "unknown"), ("Fees", "unknown"), ("", "")
    ).unionByName(ledger(2, ("Fun", "Shop"), ("Fun", "Shop"), ("Uncategorized", "Shop"), ("Press", "Kiosk")))
    tx = tx.unionByName(ledger(3, ("", "Shop")))
    found = found_categories(tx)
    assert {(r.account_id, r.line_no): (r.found_category, r.source) for r in found.collect()} == {
        (1, 3): ("Food", "account"), (1, 4): ("Press", "all"), (1, 5): (None, "none"), (1, 6): (None, "none"), (1, 8): (None, "none"),
        (2, 3): ("Fun", "account"), (3, 1): ("Fun", "all"),
    }
    completed = with_found_categories(tx, found)
    assert completed.columns == tx.columns and completed.count() == tx.count()
    changed = {(r.account_id, r.line_no): r.category for r in completed.exceptAll(tx).collect()}
    assert changed == {(1, 3): "Food", (1, 4): "Press", (2, 3): "Fun", (3, 1): "Fun"}
    assert found_categories(tx.limit(0)).count() == 0


def test_only_merchants_that_are_asked_for_are_picked_out(spark):
    rows = spark.range(2000).selectExpr("id % 20 account_id", "string(id) merchant")
    wanted = rows.where("merchant % 100 = 7")
    picked = may_be_among(rows, wanted, "asked", key=("account_id", "merchant")).where("asked").drop("asked")
    assert wanted.exceptAll(picked).count() == 0 and picked.count() < 30
