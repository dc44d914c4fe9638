"""Byte-level BPE over text columns: encode with character offsets, and decode back to the exact bytes.

The vocabulary is a rank file. Its tokens are byte strings, which the tokenizers library takes in
a spelling of one printable character for each byte. Encoding maps the bytes to these characters,
decoding maps them back. A token may hold only part of a character; its offsets then
cover the whole character, and decoding puts the bytes together before it reads any characters.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token reaches over these places, whatever stands around them: a single space between two words, a mark or
#: line break after a letter, and, within words too long to handle at once, a letter after a mark.
WORD_STARTS = re.compile(r"(?<=\S)(?= \S)|(?<=[^\W_])(?=[,.;:!?\n])")
AFTER_MARKS = re.compile(r"(?<=[,.;:!?、。，！？])(?=[^\W\d_])")
LONG_WORD = 10_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    spelled = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}
    return [spelled[b] for b in range(256)]


def read_ranks(contents: bytes) -> dict[bytes, int]:
    """Tokens and their ids from a rank file: one base64 token and its id a line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, contents.splitlines()))}


def merge_of(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that merge into ``token``; none if merging its bytes never gives it.

    Merging always takes the pair with the lowest rank, so it reaches a token in one way only.
    """
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        joined = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        lowest = min(joined)
        if lowest == len(ranks):
            return None
        at = joined.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1]) if len(parts) == 2 else None


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """The vocabulary as the tokenizers library reads it, with no special tokens."""
    spelling = byte_characters()

    def spelled(token: bytes) -> str:
        return "".join(spelling[b] for b in token)

    merges = (merge_of(token, ranks) for token in sorted(ranks, key=ranks.get))
    return json.dumps({
        "added_tokens": [],
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        ]},
        "model": {
            "type": "BPE",
            "ignore_merges": True,  # a piece that is a token as a whole stays whole
            "vocab": {spelled(token): rank for token, rank in ranks.items()},
            "merges": [[spelled(a), spelled(b)] for a, b in filter(None, merges)],
        },
    })


def _words(text: str) -> list[str]:
    words = WORD_STARTS.split(text)
    if max(map(len, words)) > LONG_WORD:
        return [part for word in words for part in (AFTER_MARKS.split(word) if len(word) > LONG_WORD else [word])]
    return words


class WordEncoder:
    """Encodes texts word by word, and keeps the tokens of up to ``most`` words seen before."""

    def __init__(self, tokenizer: Tokenizer, most: int = 300_000):
        self.tokenizer, self.most = tokenizer, most
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        #: Per word: its first token, number of tokens, and characters. Per token: id, begin and end within the word.
        self.words = np.zeros((0, 3), np.int64)
        self.tokens = np.zeros((0, 3), np.int64)

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.numbers))
        if len(self.numbers) + len(new) > self.most:
            self._forget()
            new = list(words)
        # Line breaks between words are tokens of their own, unless white space stands next to them.
        alone = [w for w in new if not w.strip() or w[-1].isspace() or w[:2].isspace() or (w[0] != " " and w[0].isspace())]
        for own in ([w] for w in alone):
            self._add(own)
        if len(new) > len(alone):
            self._add(list(set(new).difference(alone)))

    def _add(self, words: list[str]) -> None:
        found = self.tokenizer.encode("\n".join(words), add_special_tokens=False)
        tokens = np.column_stack([found.ids, np.array(found.offsets, np.int64).reshape(-1, 2)]).astype(np.int64)
        chars = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(chars + 1) - chars - 1
        word = np.searchsorted(starts, tokens[:, 1], side="right") - 1
        tokens[:, 1:] -= starts[word, None]
        inside = tokens[:, 1] < chars[word]
        count = np.bincount(word[inside], minlength=len(words))
        first = len(self.tokens) + np.cumsum(count) - count
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.words = np.concatenate([self.words, np.column_stack([first, count, chars])])
        self.tokens = np.concatenate([self.tokens, tokens[inside]])

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """For each text an array of its tokens: id, first character, and end (exclusive)."""
        split = [_words(text) if text else [] for text in texts]
        words = list(chain.from_iterable(split))
        self._learn(set(words))
        first, count, chars = self.words[np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))].T
        text_words = np.cumsum([0, *map(len, split)])
        word_begins = np.cumsum(chars) - chars - np.repeat(np.cumsum([0, *map(len, texts)])[:-1], np.diff(text_words))
        before = np.cumsum(np.r_[0, count])
        found = self.tokens[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        found[:, 1:] += np.repeat(word_begins, count)[:, None]
        return np.split(found, before[text_words[1:-1]])


def _batches_of_texts(batch: pa.RecordBatch, characters: int = 500_000) -> Iterator[tuple[int, list[str]]]:
    """The texts of a batch, null ones as empty, in runs of a bounded length (or one long text)."""
    texts, size, first = [], 0, 0
    for row, value in enumerate(batch.column("text")):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= characters:
            yield first, texts
            texts, size, first = [], 0, row + 1
    if texts:
        yield first, texts


def encode_texts(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) by the ranks in ``ranks_file``, without special tokens.

    Returns one row per row of ``docs``: ``doc_id, n_tokens, ids, begins, ends``. The last three are packed
    little-endian unsigned 32-bit numbers, one per token; ``begins`` and ``ends`` tell which characters of
    the text a token touches. Null and empty texts have no tokens. Repeated rows and ids are encoded each,
    a null id stays null, and other columns are ignored. Texts of any length are encoded whole; memory
    grows with the longest one. ``ranks_file`` is read here and sent along with the tasks.
    """
    with open(ranks_file, "rb") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json(read_ranks(f.read())))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(Tokenizer.from_str(vocabulary.value))
        for batch in batches:
            for first, texts in _batches_of_texts(batch):
                found = [np.ascontiguousarray(tokens.T, dtype="<u4") for tokens in encoder.encode(texts)]
                columns = [pa.array([tokens[i].tobytes() for tokens in found], pa.binary()) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(texts)), pa.array([t.shape[1] for t in found], pa.int64()), *columns],
                    names=["doc_id", "n_tokens", "ids", "begins", "ends"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens long, ids binary, begins binary, ends binary"
    )


def whole_characters(text: bytes) -> tuple[int, int]:
    """The range of ``text`` without the parts of characters that its two ends cut off."""
    begin, end = 0, len(text)
    while begin < min(3, end) and text[begin] & 0xC0 == 0x80:
        begin += 1
    for back in range(1, min(3, end - begin) + 1):
        lead = text[end - back]
        if lead & 0xC0 != 0x80:
            needed = 2 + (lead >= 0xE0) + (lead >= 0xF0) if lead >= 0xC0 else 1
            return begin, end - back if needed > back else end
    return begin, end


def decode_tokens(encoded: DataFrame, ranks_file: str) -> DataFrame:
    """Decode ``encoded`` (``ids`` as packed by ``encode_texts``), which may hold any cut of a text's tokens.

    All columns stay, and two are added, replacing columns of these names. ``decoded`` holds the exact bytes.
    ``decoded_text`` holds the whole characters among them; what a cut through a character leaves at either
    end is only in ``decoded``, so that the pieces of a text, joined there, give all of it. Null
    ids give nulls. An id outside the vocabulary fails the job.
    """
    with open(ranks_file, "rb") as f:
        ranks = read_ranks(f.read())
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokenizer_json(ranks))
    kept = encoded.drop("decoded", "decoded_text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        spelled = Tokenizer.from_str(vocabulary.value).get_vocab(with_added_tokens=False)
        tokens = {i: bytes(map(byte_of.__getitem__, token)) for token, i in spelled.items()}
        for batch in batches:
            decoded, texts = [], []
            for value in batch.column("ids"):
                ids = value.as_py()
                raw = None if ids is None else b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                decoded.append(raw)
                texts.append(None if raw is None else raw[slice(*whole_characters(raw))].decode("utf-8", "replace"))
            columns = [*batch.columns, pa.array(decoded, pa.binary()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, "decoded", "decoded_text"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return kept.mapInArrow(decode, ", ".join([*fields, "decoded binary", "decoded_text string"]))
