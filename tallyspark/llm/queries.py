"""Jobs over a folder of corpus tables, each returning its full result.

``(spark, folder) -> DataFrame``; the folder holds ``documents.parquet``, ``embeddings.parquet``
and the other tables.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.byte_tokens import decode_tokens, encode_texts
from tallyspark.llm.chat_tree import chat_trees, read_chats
from tallyspark.llm.language_id import learn_languages, tell_languages
from tallyspark.llm.license_scan import scan_licences
from tallyspark.llm.line_runs import drop_repeated_runs
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.packing import pack_pieces
from tallyspark.llm.secret_scan import scan_secrets
from tallyspark.llm.source_divergence import audit_sources
from tallyspark.llm.source_mix import mix_sources
from tallyspark.llm.storage import written
from tallyspark.llm.tokenizing import token_pieces
from tallyspark.llm.vector_cells import highest_products
from tallyspark.llm.vector_graph import nearest_vectors
from tallyspark.llm.whitening import whiten_vectors
from tallyspark.sources.tables import read_table


def _joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.concat_ws(
        ",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string")))
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, counted by known form, with all spans."""
    found = scan_secrets(read_table(spark, folder, "documents", ("doc_id", "text")))

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_joined(F.col("known")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("known", "random"))).alias("spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at their target weights takes from each document."""
    mixed = mix_sources(read_table(spark, folder, "documents", ("doc_id", "text", "source")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabulary of each source lies from other sources of its language, and which terms it favours."""
    return audit_sources(read_table(spark, folder, "documents", ("lang", "source", "text")))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Which licences each document names or holds, and where."""
    found = scan_licences(read_table(spark, folder, "documents", ("doc_id", "text")))
    starts = F.transform("phrases", lambda x: x["start"])
    named = F.transform("phrases", lambda x: x["label"])
    held = F.transform("spans", lambda x: x["label"])

    def labels(values: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(values)))

    return found.select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.concat(named, held)).alias("labels"),
        F.greatest(
            F.when(F.size("phrases") > 0, 1.0).otherwise(0.0),
            F.coalesce(F.array_max(F.transform("spans", lambda x: x["cover"])), F.lit(0.0)),
        ).alias("score"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 1024 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents", ("doc_id", "text")), ranks_file())
    digests = written(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"
    )
    return pack_pieces(digests)


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines that stand earlier in the corpus."""
    return drop_repeated_runs(read_table(spark, folder, "documents", ("doc_id", "text")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The last quarter, by a checksum of the id, is held out so that its labels can judge the result.
    """
    docs = read_table(spark, folder, "documents", ("doc_id", "text", "lang"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    told = tell_languages(docs, learn_languages(docs.where(~held_out)))
    return told.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits", "letters", "rejected")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and its number of links."""
    return near_duplicate_groups(read_table(spark, folder, "documents", ("doc_id", "text")))


def _embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "embeddings", ("vec_id", "embedding"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings found for every twentieth one."""
    vectors = _embeddings(spark, folder).withColumnRenamed("embedding", "vector")
    return nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def highest_embedding_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest inner products of every fiftieth embedding, in steps of 1/256 per component."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = _embeddings(spark, folder).select("vec_id", F.when(finite, steps).alias("vector"))
    found = highest_products(vectors, F.col("vec_id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its 16 leading principal components, in steps of 1/64 per entry."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    white = whiten_vectors(_embeddings(spark, folder).where(finite).select("vec_id", steps.alias("x")), k=16)
    parts = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part")
    return white.select("vec_id", "n", "deviation", "identity_error", parts).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "part.whitened", "part.explained", "identity_error",
    )


def ranks_file() -> str:
    """The rank file of the vocabulary that documents and conversations are encoded with."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens, and of the bytes that they decode to."""
    encoded = encode_texts(read_table(spark, folder, "documents", ("doc_id", "text")), ranks_file())
    return decode_tokens(encoded.select("doc_id", "n_tokens", "ids"), ranks_file()).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def chat_report(conversations: DataFrame) -> DataFrame:
    """Format conversations as trees, read them back, and give digests of what each one says."""
    nodes, chats = chat_trees(conversations, ranks_file())
    nodes = written(nodes, "chat-trees")
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return read_chats(nodes, chats, ranks_file()).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.aggregate("turns", F.lit(0).cast("long"), lambda n, t: n + t["chars"]).alias("formatted_chars"),
    )
