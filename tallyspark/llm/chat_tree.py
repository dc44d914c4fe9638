"""Format conversations for training as trees that hold every shared beginning once.

Conversations that begin with the same turns share those turns' nodes. The nodes of a tree are laid
out depth-first in one stream of tokens. Each node knows where it stands in the stream, which
position its first token has in its conversation, and which earlier intervals of the stream belong
to its conversation, so that a model attends to those alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import written
from tallyspark.llm.tokenizing import TextEncoder

#: A turn reads TURN role SAYS text END. All control strings begin with MARK, which is escaped
#: wherever a role or a text holds it.
MARK, TURN, SAYS, END = "<|", "<|turn|>", "<|says|>", "<|end|>"


def escaped(text: Column) -> Column:
    """``text`` without any control string: backslashes are doubled, and one parts each mark."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit(MARK), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    marked = F.replace(text, F.lit("<\\|"), F.lit(MARK))
    return F.replace(marked, F.lit("\\\\"), F.lit("\\"))


def read_turn(formatted: Column) -> tuple[Column, Column]:
    """Role and text of a formatted turn."""
    role = F.substring_index(formatted, SAYS, 1)
    text = F.substring_index(F.substring_index(formatted, SAYS, -1), END, 1)
    return unescaped(F.replace(role, F.lit(TURN), F.lit(""))), unescaped(text)


#: Rows that all look up one key, such as a common first turn, are spread over so many tasks.
SLICES = 16

#: Tokens are handed back to Spark in batches of about this many bytes.
BATCH_BYTES = 16 << 20


def _look_up(rows: DataFrame, table: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` (with a ``conv_id``) to ``table``, which is copied to every slice of a hot key's rows."""
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64("conv_id"), F.lit(SLICES)))
    copies = table.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLICES - 1).cast("long"))))
    return sliced.join(copies, [*on, "slice"], how).drop("slice")


def _with_tokens(chains: DataFrame, ranks_file: str) -> DataFrame:
    """A row per turn of ``chains`` (``chain_id, first, turns``) with its tokens.

    ``offset`` counts the chain's tokens before the turn; ``text_begin`` and ``text_end`` tell where, in
    the turn, those of its text stand.
    """
    with open(ranks_file, "rb") as f:
        ranks = chains.sparkSession.sparkContext.broadcast(f.read())
    kind = chains.schema["chain_id"].dataType.simpleString()
    columns = {
        "at": pa.int32(), "node_id": pa.string(), "parent_id": pa.string(), "formatted": pa.string(), "ids": pa.binary(),
        "offset": pa.int64(), "text_begin": pa.int64(), "text_end": pa.int64(),
    }

    def batch_of(source: pa.RecordBatch, numbers: list[int], rows: list[tuple]) -> pa.RecordBatch:
        values = [pa.array(list(v), t) for v, t in zip(zip(*rows), columns.values())]
        chain_ids = source.column("chain_id").take(pa.array(numbers, pa.int64()))
        return pa.RecordBatch.from_arrays([chain_ids, *values], names=["chain_id", *columns])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value)
        for batch in batches:
            numbers, rows, held = [], [], 0
            for number in range(batch.num_rows):
                at, offset = batch.column("first")[number].as_py(), 0
                for turn in batch.column("turns")[number]:
                    node_id, parent_id, formatted = turn.as_py().values()
                    head, text = formatted[: -len(END)].split(SAYS)
                    before, inside = encoder.encode(head + SAYS), encoder.encode(text)
                    ids = before + inside + encoder.encode(END)
                    begin = len(before) // 4
                    numbers.append(number)
                    rows.append((at, node_id, parent_id, formatted, ids, offset, begin, begin + len(inside) // 4))
                    at, offset, held = at + 1, offset + len(ids) // 4, held + len(ids) + len(formatted)
                    if held > BATCH_BYTES:
                        yield batch_of(batch, numbers, rows)
                        numbers, rows, held = [], [], 0
            if rows:
                yield batch_of(batch, numbers, rows)

    return chains.mapInArrow(
        encode,
        f"chain_id {kind}, at int, node_id string, parent_id string, formatted string, ids binary, offset long, "
        "text_begin long, text_end long",
    )


def _paths(chats: DataFrame) -> DataFrame:
    """Cut the trees into chains, and list for each conversation the chains that it runs along.

    A turn that several conversations share belongs to the one with the smallest id. What belongs to a
    conversation is thus the end of it, or nothing: its chain, named for its id. ``path`` lists
    ``struct<until, chain_id>``: the conversation's turns up to ``until`` stand on that chain.
    """
    steps = chats.select("conv_id", F.posexplode("node_ids").alias("at", "node_id"))
    shared = steps.groupBy("node_id").agg(F.min("conv_id").alias("chain_id"), F.count("*").alias("n")).where("n > 1")
    owner = F.coalesce("chain_id", "conv_id").alias("chain_id")
    found = _look_up(steps, shared.drop("n"), ["node_id"], "left").select("conv_id", "at", owner)
    runs = found.groupBy("conv_id", "chain_id").agg(F.max("at").alias("until"))
    return runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("until", "chain_id"))).alias("path"))


def _chain_places(chains: DataFrame) -> DataFrame:
    """Where each of ``chains`` (``chain_id, path, size``) begins in its tree's stream.

    Depth-first, a chain is followed by those that leave it, the last to leave first. The order is cut into
    ranges, so that a tree that holds a large part of all turns is laid out by many tasks.
    """
    left = F.transform(
        "path", lambda p, i: F.struct(F.coalesce(-F.get("path", i - 1)["until"], F.lit(0)).alias("left"), p["chain_id"].alias("chain_id"))
    )
    ordered = chains.select("chain_id", "size", F.col("path")[0]["chain_id"].alias("tree_id"), left.alias("place"))
    ordered = ordered.repartitionByRange("tree_id", "place").withColumn("range", F.spark_partition_id())
    ordered = written(ordered, "chat-order")
    tree = Window.partitionBy("tree_id").orderBy("range")
    before = ordered.groupBy("tree_id", "range").agg(F.sum("size").alias("sum")).select(
        "tree_id", "range", (F.sum("sum").over(tree) - F.col("sum")).alias("before")
    )
    here = Window.partitionBy("tree_id", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    begin = F.col("before") + F.sum("size").over(here) - F.col("size")
    return ordered.join(before, ["tree_id", "range"]).select("chain_id", "tree_id", begin.alias("chain_begin"))


def chat_trees(conversations: DataFrame, ranks_file: str) -> tuple[DataFrame, DataFrame]:
    """Build the trees of ``conversations`` (``conv_id, turn, role, text``).

    Returns two tables. The first has a row per node: ``tree_id`` (the smallest ``conv_id`` in the tree),
    ``chain_id`` (the smallest that holds the node), ``node_id, parent_id, at`` (its depth, from 0),
    ``formatted`` (the turn as text), ``ids`` (its tokens, packed little-endian unsigned 32-bit
    numbers), ``begin, end`` (its place in the tree's stream), ``position`` (that of its first
    token), ``attends`` (intervals of the stream that hold its ancestors), ``loss_begin, loss_end``
    (the tokens to learn, inside the node; null unless an assistant speaks). The second has
    ``conv_id`` and ``path``, the chains that the conversation runs along, each up to a depth.

    Turns are taken in order of ``turn``, null first, then of role and text. Null roles and texts
    count as empty, repeated rows as turns of their own. Rows without a ``conv_id`` are left out.
    Other columns are ignored. ``ranks_file`` is the vocabulary's rank file.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    turns = conversations.where("conv_id is not null").groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text")))).alias("turns")
    )
    formatted = F.transform(
        "turns", lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(SAYS), escaped(t["text"]), F.lit(END))
    )
    # A node's id is a digest of all turns up to its own.
    node_ids = F.aggregate(
        "formatted", F.array().cast("array<string>"),
        lambda ids, turn: F.concat(ids, F.array(F.md5(F.concat(F.coalesce(F.get(ids, F.size(ids) - 1), F.lit("")), turn)))),
    )
    chats = written(turns.select("conv_id", formatted.alias("formatted")).withColumn("node_ids", node_ids), "chats")
    paths = written(_paths(chats), "chat-paths")

    # The texts meet the paths once, and the finished layout once; all else is done on numbers alone.
    owners = paths.where(F.element_at("path", -1)["chain_id"] == F.col("conv_id")).withColumnRenamed("conv_id", "chain_id")
    first = F.coalesce(F.get("path", F.size("path") - 2)["until"] + 1, F.lit(0))
    own = F.transform(
        F.slice("formatted", F.col("first") + 1, F.size("formatted")),
        lambda turn, i: F.struct(
            F.get("node_ids", F.col("first") + i).alias("node_id"),
            F.get("node_ids", F.col("first") + i - 1).alias("parent_id"),
            turn.alias("formatted"),
        ),
    )
    chains = chats.withColumnRenamed("conv_id", "chain_id").join(owners.select("chain_id", first.alias("first")), "chain_id")
    nodes = written(_with_tokens(chains.select("chain_id", "first", own.alias("turns")), ranks_file), "chat-nodes")
    stop = F.col("offset") + F.length("ids") / 4
    ends = nodes.select("chain_id", F.col("at").alias("until"), stop.cast("long").alias("stop"))
    places = written(
        _chain_places(owners.join(ends.groupBy("chain_id").agg(F.max("stop").alias("size")), "chain_id")), "chat-places"
    )

    above = owners.select(F.col("chain_id").alias("conv_id"), F.inline(F.slice("path", 1, F.size("path") - 1)))
    forks = above.select("chain_id", "until").distinct().join(ends, ["chain_id", "until"]).join(places, "chain_id")
    interval = F.struct(F.col("chain_begin").alias("begin"), (F.col("chain_begin") + F.col("stop")).alias("end"))
    attends = _look_up(above, forks, ["chain_id", "until"]).groupBy(F.col("conv_id").alias("chain_id")).agg(
        F.array_sort(F.collect_list(F.struct("until", interval.alias("x")))).alias("above"), F.sum("stop").alias("length")
    )
    none = F.array().cast("array<struct<begin:bigint,end:bigint>>")
    begin = F.col("chain_begin") + F.col("offset")
    before = F.when(F.col("offset") > 0, F.array(F.struct(F.col("chain_begin").alias("begin"), begin.alias("end"))))
    learned = read_turn(F.col("formatted"))[0] == "assistant"
    laid_out = nodes.join(places.join(attends, "chain_id", "left"), "chain_id").select(
        "tree_id", "chain_id", "node_id", "parent_id", "at", "formatted", "ids",
        begin.alias("begin"), (F.col("chain_begin") + stop).cast("long").alias("end"),
        (F.coalesce("length", F.lit(0)) + F.col("offset")).alias("position"),
        F.concat(F.coalesce(F.col("above.x"), none), F.coalesce(before, none)).alias("attends"),
        F.when(learned, F.col("text_begin")).alias("loss_begin"),
        F.when(learned, F.col("text_end")).alias("loss_end"),
    )
    return laid_out, paths


def _with_learned_text(nodes: DataFrame, ranks_file: str) -> DataFrame:
    """``chain_id, at, formatted, loss_text``: what the tokens to learn say, null where there are none."""
    with open(ranks_file, "rb") as f:
        ranks = nodes.sparkSession.sparkContext.broadcast(f.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value)
        for batch in batches:
            masks = zip(batch.column("ids"), batch.column("loss_begin").to_pylist(), batch.column("loss_end").to_pylist())
            texts = [None if begin is None else encoder.decode(ids.as_py()[4 * begin : 4 * end]) for ids, begin, end in masks]
            kept = [batch.column(name) for name in ("chain_id", "at", "formatted")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.binary())], names=["chain_id", "at", "formatted", "loss_text"])

    kind = nodes.schema["chain_id"].dataType.simpleString()
    read = nodes.select("chain_id", "at", "formatted", "ids", "loss_begin", "loss_end")
    return read.mapInArrow(decode, f"chain_id {kind}, at int, formatted string, loss_text binary")


def read_chats(nodes: DataFrame, paths: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Read conversations back from their trees: ``conv_id, turns``.

    ``turns`` lists ``struct<at, role, text, learned, chars>`` in order; ``chars`` is the length of the turn as
    formatted. With ``ranks_file``, the vocabulary's rank file, the text of a learned turn is decoded from the
    tokens under its loss mask.
    """
    role, text = read_turn(F.col("formatted"))
    learned = F.col("loss_begin").isNotNull()
    if ranks_file:
        nodes, learned = _with_learned_text(nodes, ranks_file), F.col("loss_text").isNotNull()
        text = F.when(learned, unescaped(F.col("loss_text").cast("string"))).otherwise(text)
    spoken = nodes.select(
        "chain_id", "at", role.alias("role"), text.alias("text"),
        learned.alias("learned"), F.length("formatted").alias("chars"),
    )
    # A conversation is its own chain, and what it shares of others.
    above = paths.select("conv_id", F.inline("path")).where("chain_id != conv_id")
    shared = spoken.join(above.groupBy("chain_id").agg(F.max("until").alias("most")), "chain_id").where("at <= most").drop("most")
    # Each shared turn is looked up by the conversations that reach it.
    start = F.coalesce(F.get("path", F.col("n") - 1)["until"] + 1, F.lit(0))
    steps = paths.select("conv_id", "path", F.posexplode("path").alias("n", "x")).where("x.chain_id != conv_id").select(
        "conv_id", "x.chain_id", F.explode(F.sequence(start, F.col("x.until"))).alias("at")
    )
    turns = spoken.withColumnRenamed("chain_id", "conv_id").unionByName(_look_up(steps, shared, ["chain_id", "at"]).drop("chain_id"))
    return turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "role", "text", "learned", "chars"))).alias("turns")
    )
