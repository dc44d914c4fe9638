"""From raw documents to packed training sequences, in stages that can be run and resumed alone.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. ``run`` writes every stage's result as
Parquet and hands it to the next. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.language_id import keep_known_languages, learn_languages
from tallyspark.llm.line_runs import drop_repeated_runs
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.packing import pack_pieces
from tallyspark.llm.queries import ranks_file
from tallyspark.llm.source_mix import mix_sources
from tallyspark.llm.storage import written
from tallyspark.llm.tokenizing import token_pieces


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the languages in ``lang``."""
    return keep_known_languages(docs, learn_languages(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop long runs of lines that an earlier document holds, and documents with nothing else.

    Null and empty texts stay, and so do the lines of documents without an id. ``n_chars`` follows the text.
    """
    # The other columns travel as one, so that no name can clash with a result of the dedup.
    rest = F.struct(*(c for c in docs.columns if c != "text")).alias("rest")
    left = drop_repeated_runs(docs.select("doc_id", "text", rest), keep=("rest",))
    left = left.where((F.size("removed") == 0) | F.col("text").rlike(r"\S"))
    columns = {c: F.col("rest")[c] for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.size("removed") == 0, columns["n_chars"]).otherwise(F.length("text"))
    return left.select(*(column.alias(name) for name, column in columns.items()))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; those without an id come last."""
    text_key = F.xxhash64("text")
    # Documents without an id are told apart by their texts, so that the key is never null.
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", text_key).alias("id"))
    keyed = docs.select(key.alias("doc_id"), "text")
    first = near_duplicate_groups(keyed).where("doc_id = class_id").select(F.col("doc_id").alias("_key")).distinct()
    # Rows that repeat both the id and the text are copies too.
    kept = docs.withColumns({"_key": key, "_text_key": text_key}).join(first, "_key")
    return kept.dropDuplicates(["_key", "_text_key"]).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents, some of them twice, so that each source has its target share of words."""
    taken = mix_sources(docs).where("copies > 0").groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text_key"))
    keyed = docs.join(taken.agg(F.max("copies").alias("_copies")), same)
    return keyed.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place all documents in sequences of 1024 tokens: one row per document or piece of one."""
    pieces = token_pieces(docs, ranks_file())
    placed = written(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces")
    return pack_pieces(placed)


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", one_of_near_duplicates),
    ("source mix", mixed_sources),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, folder)
