"""Running totals within large groups, without gathering a group in one task.

A group is cut into about sqrt(rows) slices by a uniform position. The slices are summed
first, and the exact running total is then taken within each slice alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def uniform(*columns: str | Column) -> Column:
    """A reproducible pseudo-random position in [0, 1), drawn from the given columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 52)) / F.lit(float(1 << 52))


def running_total(rows: DataFrame, group: str, position: str, order: list[str], amount: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``amount`` over the group's rows up to and including this one.

    ``position`` is uniform in [0, 1) and never null; rows are ordered by it, then by
    ``order``. Rows that are equal in all of these may get each other's totals. ``group`` must
    not be null. The input is read twice, so it should be a written table.
    """
    counts = rows.groupBy(group).agg(F.ceil(F.sqrt(F.count("*"))).alias("_slices"))
    # Dealing the slices out anew keeps a large group from staying in the task that the join gave it.
    sliced = (
        rows.join(counts, group)
        .withColumn("_slice", F.floor(F.col(position) * F.col("_slices")))
        .drop("_slices")
        .repartition(group, "_slice")
    )
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.groupBy(group, "_slice")
        .agg(F.sum(amount).alias("_sum"))
        .select(group, "_slice", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    within = (
        Window.partitionBy(group, "_slice").orderBy(position, *order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced.join(before, [group, "_slice"])
        .withColumn(out, F.col("_before") + F.sum(amount).over(within))
        .drop("_slice", "_before")
    )
