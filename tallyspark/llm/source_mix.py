"""Mix the sources of a corpus to target weights by weighted fair queueing.

Each source serves its documents in a reproducible random order. A document's virtual finish
time is the source's words served so far, divided by the source's target. Serving all
documents by finish time and stopping at the total budget gives every source its target,
within about one document. A source may be served more than once, up to ``max_repeats``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.running import running_total, uniform
from tallyspark.llm.storage import written

#: Weights of the sources in order of their names, repeated from the start when they run out.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: int) -> DataFrame:
    """Words to take from each source: ``source, source_size, target``.

    Sources share ``share`` times all words by weight. One that would be served more than
    ``max_repeats`` times stops there, and the others share the excess by weight. There is one
    row per source, so ordering them in one task is safe. Null is a source of its own, the last.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.select(
        "source",
        "source_size",
        F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("most"),
    )
    # Sources reach their limit in the order of limit / weight. With the first k at theirs, the
    # rest get `level` words for each unit of weight. The right k is the first that leaves
    # the next source below its limit; later ones give lower levels.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    levels = weighted.withColumn(
        "level",
        (share * F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
        / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))),
    ).withColumn("level", F.max(F.when(F.col("level") <= F.col("most") / F.col("weight"), F.col("level"))).over(whole))
    return levels.select(
        "source",
        "source_size",
        F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"),
    )


def _until(servings: DataFrame, budget: float) -> Callable[[Column], Column]:
    """Serve by ``finish`` until ``budget`` words are spent; returns the test of a finish time.

    The finish times are cut into slices. Only in the slice where the budget runs out are the
    servings put in their exact order.
    """
    slices = max(1, round(servings.count() ** 0.5))
    sliced = servings.withColumn("slice", F.floor(F.col("finish") * slices))
    upto = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        sliced.groupBy("slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.sum("words").over(upto))
        .where(F.col("total") > budget + 1e-3)
        .orderBy("slice")
        .first()
    )
    if last is None:
        return lambda finish: finish.isNotNull()
    left = budget - last["total"] + last["words"]
    stop = (
        sliced.where(F.col("slice") == last["slice"])
        .withColumn("total", F.sum("size").over(Window.orderBy("finish")))
        .where(F.col("total") <= left + 1e-3)
        .agg(F.max("finish"))
        .first()[0]
    )
    at_most = F.lit(stop).cast("double")
    return lambda finish: (F.floor(finish * slices) < last["slice"]) | (finish <= at_most)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Decide how often the mix takes each document of ``docs`` (``doc_id, text, source``).

    Returns one row per input row: ``doc_id, text_key, source, size, source_size, target,
    copies, taken``. ``size`` counts words, ``text_key`` is a hash of the text, ``copies`` says
    how often the document is taken and ``taken`` how many words that makes. Null and empty
    texts have size 0 and are not taken; a null source is a source of its own; repeated rows
    count as documents of their own; no rows give no rows. Other columns are ignored.
    """
    sizes = written(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("text_key"),
            "source",
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    targets = source_targets(sizes, weights, share, max_repeats)
    placed = sizes.select(
        "*",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("flow"),
        uniform(F.lit(seed), "doc_id", "text_key").alias("draw"),
    )
    served = running_total(placed, "flow", "draw", ["doc_id", "text_key"], "size", "served")
    queue = written(
        served.join(targets, served["source"].eqNullSafe(targets["source"])).drop(targets["source"]).drop("flow", "draw"),
        "mix-queue",
    )

    def finish(lap: int) -> Column:
        return F.when(F.col("size") > 0, (F.col("served") + lap * F.col("source_size")) / F.col("target"))

    servings = queue.where("size > 0").select(
        "size", F.explode(F.array(*(finish(lap) for lap in range(max_repeats)))).alias("finish")
    )
    served_in_time = _until(servings, sum(row["target"] for row in targets.select("target").toLocalIterator()))
    copies = sum(
        (F.when(served_in_time(finish(lap)), 1).otherwise(0) for lap in range(max_repeats)), F.lit(0)
    )
    return queue.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0)).select(
        "doc_id", "text_key", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"),
    )
