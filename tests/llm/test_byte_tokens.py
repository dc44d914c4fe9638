"""Byte-level encoding against a second implementation, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tallyspark.llm import byte_tokens
from tallyspark.llm.byte_tokens import SPLIT, decode_tokens, encode_texts, read_ranks, whole_characters
from tallyspark.llm.queries import document_tokens
from tests.conftest import table_folder

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: Made-up parts of texts: words, marks, white space of several kinds, and characters of 1 to 4 bytes.
PARTS = ["a", "the", " the", "'s", "'ll", "'", "t", " ", "  ", "\n", "\r\n", "\x1c", "\x85", "　", "1", "23", "é", "é", "中", "。", "🙂", "-", "<|endoftext|>", "\0"]


@pytest.fixture(scope="module")
def plain():
    with open(RANKS, "rb") as f:
        return tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=read_ranks(f.read()), special_tokens={})


def unpacked(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("long_word", [10_000, 3])
def test_tokens_offsets_and_round_trip(spark, plain, monkeypatch, long_word):
    monkeypatch.setattr(byte_tokens, "LONG_WORD", long_word)
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 15))) for _ in range(3000)]
    texts += [None, "", "x" * 50_000, "long words, " * 40_000, texts[0], "中文。" * 20_000]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    encoded = encode_texts(rows, RANKS)
    found = {r["doc_id"]: r for r in decode_tokens(encoded, RANKS).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, r = text or "", found[i]
        ids = unpacked(r["ids"])
        assert ids == plain.encode_ordinary(text) and r["n_tokens"] == len(ids)
        assert bytes(r["decoded"]) == text.encode() and r["decoded_text"] == text
        if len(text) < 200:
            at = 0  # bytes before the token
            for token, begin, end in zip(ids, unpacked(r["begins"]), unpacked(r["ends"])):
                size = len(plain.decode_single_token_bytes(token))
                assert len(text[:begin].encode()) <= at and at + size <= len(text[:end].encode())
                assert len(text[: begin + 1].encode()) > at and len(text[: end - 1].encode()) < at + size
                at += size


def test_pieces_cut_through_characters_join_up(spark):
    text = "a🙂é中🙂🙂"
    ids = bytes(encode_texts(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).first()["ids"])
    cuts = [(i, ids[4 * i : 4 * i + 4]) for i in range(len(ids) // 4)] + [(-1, None), (-2, b"")]
    pieces = {r["piece"]: r for r in decode_tokens(spark.createDataFrame(cuts, "piece long, ids binary"), RANKS).collect()}
    assert b"".join(bytes(pieces[i]["decoded"]) for i in range(len(ids) // 4)).decode() == text
    assert "�" not in "".join(pieces[i]["decoded_text"] for i in range(len(ids) // 4))
    assert pieces[-1]["decoded"] is None and pieces[-1]["decoded_text"] is None and pieces[-2]["decoded_text"] == ""
    whole = text.encode()
    for begin in range(len(whole)):
        for end in range(begin, len(whole) + 1):
            part = whole[begin:end]
            assert part[slice(*whole_characters(part))].decode() == part.decode("utf-8", "ignore")


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    assert decode_tokens(encode_texts(none, RANKS), RANKS).count() == 0


def test_digests_of_whole_documents(spark, plain):
    import hashlib

    folder = table_folder("odd")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    for r in document_tokens(spark, folder).collect():
        ids = np.array(plain.encode_ordinary(texts[r["doc_id"]] or ""), "<u4")
        raw = (texts[r["doc_id"]] or "").encode()
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(raw).hexdigest())
