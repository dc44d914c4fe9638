"""Remove runs of lines that stand earlier in the corpus, found with a suffix array over lines.

Every line gets a number, and a document becomes a sequence of numbers. The suffixes of all
sequences are ranked by prefix doubling: ranks by the first n lines, taken in pairs n lines apart,
give ranks by the first 2n. Only lines that stand somewhere else too can begin a repeated run, so
all others drop out before the first round.

Suffixes that share their first lines lie side by side in the suffix array, as an interval of
common prefixes. A run must hold ``least_words`` words to count, so for each suffix one interval
matters: that of the shortest prefix with so many words. Its earliest suffix keeps the lines, all
others lose them. Longer repeats are covered by the intervals of the suffixes that begin within
them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import written


#: Lines end before a line with text, so that blank lines stay with the one before them. Looking no
#: further than the next line keeps the time in proportion to the text.
LINE_END = r"\n(?=[^\S\n]*\S)"

DOC = ["doc_id", "text_key"]


def _lines(text: Column) -> Column:
    return F.split(text, LINE_END, -1)


def _ranked(found: DataFrame, by: list[str], name: str) -> DataFrame:
    """Number the distinct values of ``by`` in their order, from 1, as ``name``.

    They are cut into ranges, the ranges are counted, and each is numbered alone.
    """
    ranges = found.select(*by).distinct().repartitionByRange(*by).withColumn("range", F.spark_partition_id())
    ranges = written(ranges, "line-ranks")
    before = ranges.groupBy("range").agg(F.count("*").alias("n")).select(
        "range", (F.sum("n").over(Window.orderBy("range")) - F.col("n")).alias("before")
    )
    place = F.row_number().over(Window.partitionBy("range").orderBy(*by))
    return ranges.join(F.broadcast(before), "range").select(*by, (F.col("before") + place).alias(name))


def _repeated_lines(docs: DataFrame) -> DataFrame:
    """The lines that stand more than once: ``doc_id, text_key, at, words, rank0``."""
    lines = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        F.posexplode(F.transform(_lines(F.col("text")), lambda x: F.rtrim(x, F.lit(" \t\r\n")))).alias("at", "line"),
    ).select(
        *DOC, "at", F.xxhash64("line").alias("line_key"), F.hash("line").alias("check"),
        F.regexp_count("line", F.lit(r"\S+")).alias("words"),
    )
    lines = written(lines.where("words > 0"), "lines")
    key = ["line_key", "check"]
    repeated = lines.groupBy(*key).count().where("count > 1")
    return lines.join(_ranked(repeated, key, "rank0"), key).select(*DOC, "at", "words", "rank0")


def repeated_runs(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """Find the runs of lines in ``docs`` (``doc_id, text``) that stand earlier in the corpus.

    Returns ``doc_id, text_key, removed`` for documents with such runs. ``removed`` lists the lines
    to drop as ``struct<first, end>``, counted from 0, without overlaps. Earlier means a smaller
    document id, or a line further up in the same document; a run that overlaps its first copy stays.
    Only runs of at least ``least_words`` words count. Lines are compared without white space at their end.
    """
    # Several rows with one id and one text are one document here.
    lines = _repeated_lines(docs).repartition(*DOC).dropDuplicates([*DOC, "at"])
    in_doc = Window.partitionBy(*DOC).orderBy("at")
    stretch = [*DOC, "stretch"]
    in_stretch = Window.partitionBy(*stretch).orderBy("at")
    lines = lines.withColumn("stretch", F.col("at") - F.row_number().over(in_doc))
    lines = lines.withColumn("before", F.sum("words").over(in_stretch) - F.col("words"))
    # The lines that begin within the next `least_words` words are the shortest run that counts.
    shortest = Window.partitionBy(*stretch).orderBy("before").rangeBetween(0, least_words - 1)
    suffixes = written(
        lines.withColumn("size", F.when(F.sum("words").over(shortest) >= least_words, F.count("*").over(shortest)))
        .drop("before", "words"),
        "line-suffixes",
    )
    longest = suffixes.agg(F.max("size")).first()[0] or 0
    rounds = max(0, longest.bit_length() - 1)
    for k in range(rounds):
        pairs = suffixes.withColumn("next", F.lead(f"rank{k}", 1 << k).over(in_stretch))
        ranks = _ranked(pairs.where("next is not null"), [f"rank{k}", "next"], f"rank{k + 1}")
        suffixes = written(pairs.join(ranks, [f"rank{k}", "next"], "left").drop("next"), "line-suffixes")

    # The first `size` lines are two overlapping halves whose lengths are the same power of two.
    power = F.floor(F.log2("size") + 1e-9).cast("int")
    rank = F.get(F.array(*(f"rank{k}" for k in range(rounds + 1))), F.col("power"))
    heads = suffixes.where("size is not null").withColumn("power", power)
    heads = heads.select(
        *DOC, "at", "size", "power", rank.alias("head"),
        (F.col("at") + F.col("size") - F.pow(F.lit(2), F.col("power"))).cast("int").alias("tail_at"),
    )
    tails = suffixes.select(*DOC, F.col("at").alias("tail_at"), *(f"rank{k}" for k in range(rounds + 1)))
    runs = heads.join(tails, [*DOC, "tail_at"]).select(
        *DOC, "at", (F.col("at") + F.col("size")).alias("end"), "size", "head", rank.alias("tail")
    )
    interval = ["size", "head", "tail"]
    first = runs.groupBy(*interval).agg(F.min(F.struct(*DOC, "at")).alias("first"), F.count("*").alias("n"))
    # Written apart from the join, so that Spark can split the rows of a very frequent run.
    first = written(first.where("n > 1").drop("n"), "first-runs")
    # A run that begins within the first copy would take lines of the very copy that is kept.
    same_text = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    begins_within = same_text & (F.col("at") < F.col("first.at") + F.col("size"))
    later = runs.join(first, interval).where((F.struct(*DOC, "at") > F.col("first")) & ~begins_within)
    return _merged(later.select(*DOC, "at", "end"))


def _merged(runs: DataFrame) -> DataFrame:
    """Join the runs of a document that touch or overlap, and list them in order as ``removed``."""
    in_doc = Window.partitionBy(*DOC).orderBy("at", "end")
    reached = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    begins = runs.withColumn("begins", F.coalesce(F.col("at") > reached, F.lit(True)).cast("int"))
    joined = begins.withColumn("piece", F.sum("begins").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = joined.groupBy(*DOC, "piece").agg(F.min("at").cast("int").alias("first"), F.max("end").cast("int").alias("end"))
    return pieces.groupBy(*DOC).agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("removed"))


def _left(lines: Column, removed: Column) -> Column:
    """The lines outside the runs in ``removed``: the slices between one run's end and the next one's start."""
    ends = F.concat(F.array(F.lit(0)), removed["end"])
    starts = F.concat(removed["first"], F.array(F.size(lines)))
    between = F.zip_with(ends, starts, lambda begin, stop: F.struct(begin.alias("begin"), stop.alias("stop")))
    # The array around the lines gives them a name inside the function, so that the text is split once.
    return F.flatten(
        F.flatten(
            F.transform(
                F.array(lines),
                lambda all_lines: F.transform(
                    between, lambda x: F.slice(all_lines, x["begin"] + 1, x["stop"] - x["begin"])
                ),
            )
        )
    )


def drop_repeated_runs(docs: DataFrame, least_words: int = 50, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop from ``docs`` (``doc_id, text``) the runs of lines that stand earlier in the corpus.

    Returns one row per input row: ``doc_id, text, n_lines, removed``, where ``text`` is what
    remains. Texts without such runs, null and empty ones included, stay as they are, and a
    document that only repeats others ends up empty. Rows with the same id and text are treated
    alike. Documents without an id keep their lines. Of the other columns, those named in ``keep``
    stay.
    """
    runs = repeated_runs(docs, least_words)
    lines = _lines(F.col("text"))
    kept = _left(lines, F.col("removed"))
    return (
        docs.select("doc_id", "text", *keep, F.xxhash64("text").alias("text_key"))
        .join(runs, DOC, "left")
        .select(
            "doc_id",
            F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
            F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
            F.coalesce("removed", F.array().cast("array<struct<first:int,end:int>>")).alias("removed"),
            *keep,
        )
    )
