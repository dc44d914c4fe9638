"""Published tables: readers during a refresh, failed refreshes, and the removal of replaced versions."""

from __future__ import annotations

import threading
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.publishing import PublishedTable


def numbered(spark, version, rows=500):
    return spark.range(rows).select(F.lit(version).alias("version"), "id")


def test_readers_always_find_one_complete_version(spark):
    table = PublishedTable(spark, "published_while_read")
    table.publish(numbered(spark, 0))
    seen, failures, done = [], [], threading.Event()

    def read():
        while not done.is_set():
            try:
                found = spark.table("published_while_read").groupBy("version").count().collect()
                seen.append([tuple(r) for r in found])
            except Exception as error:
                failures.append(error)

    readers = [threading.Thread(target=read) for _ in range(3)]
    for r in readers:
        r.start()
    for version in range(1, 9):
        table.publish(numbered(spark, version))
    done.set()
    for r in readers:
        r.join()
    assert not failures
    assert seen and all(len(rows) == 1 and rows[0][1] == 500 for rows in seen)
    assert spark.table("published_while_read").first()["version"] == 8


def test_failed_refresh_keeps_the_version_before(spark):
    table = PublishedTable(spark, "published_despite_failure")
    kept = table.publish(numbered(spark, 1))
    with pytest.raises(Exception, match="broken"):
        table.publish(spark.range(3).select(F.raise_error(F.lit("broken")).cast("int").alias("version"), "id"))
    assert table.current == kept and spark.table("published_despite_failure").where("version = 1").count() == 500


def test_replaced_versions_go_after_the_retention_time(spark):
    table = PublishedTable(spark, "published_for_a_while", retention=timedelta(0))
    first = table.publish(numbered(spark, 1))
    running = spark.table("published_for_a_while")
    second = table.publish(numbered(spark, 2))
    assert running.where("version = 1").count() == 500  # a reader that began before the refresh
    third = table.publish(numbered(spark, 3).withColumn("more", F.lit("x")))
    assert [spark.catalog.tableExists(v) for v in (first, second, third)] == [False, True, True]
    assert spark.table("published_for_a_while").columns == ["version", "id", "more"]

    later = PublishedTable(spark, "published_for_a_while", retention=timedelta(days=1))
    fourth = later.publish(numbered(spark, 4))
    fifth = later.publish(numbered(spark, 5))
    assert all(spark.catalog.tableExists(v) for v in (second, third, fourth, fifth))
    assert later.other_versions() == sorted([second, third])
