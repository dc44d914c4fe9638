"""Turn texts into token ids with a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

#: Ends every document.
END_ID = 2

#: How the vocabulary splits text before merging bytes, and its one special token.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


class TextEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    No token reaches over a space between two words, so texts are encoded word by word, and the
    ids of words seen before are kept, up to ``kept_words`` of them.
    """

    def __init__(self, ranks: bytes, kept_words: int = 300_000):
        """``ranks``: contents of a rank file, one base64 token and its id a line."""
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.encoding = tiktoken.Encoding(
            "text", pat_str=SPLIT, special_tokens=SPECIAL,
            mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
        )
        self.words: dict[str, bytes] = {}
        self.kept_words = kept_words

    def _ids(self, text: str) -> bytes:
        return np.array(self.encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        first, *words = text.split(" ")
        # Runs of white space are tokens of their own; a special token may stand within a word.
        if any(not w or w[0].isspace() for w in words) or "<|endoftext|>" in text:
            return self._ids(text)
        known = self.words
        if len(known) > self.kept_words:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self._ids(" " + word)
        return self._ids(first) + b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of packed ids."""
        return self.encoding.decode_bytes(np.frombuffer(ids, dtype="<u4").tolist())


def token_pieces(docs: DataFrame, ranks_file: str, most: int = 1024, end_id: int = END_ID) -> DataFrame:
    """Encode ``docs`` (``doc_id, text``) and cut them into pieces of at most ``most`` tokens.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` holds the piece's tokens as packed
    little-endian unsigned 32-bit numbers, ``start`` counts the document's tokens before it. Each
    document ends with ``end_id``, so null and empty texts give one piece of one token. All
    pieces but the first of a long document are full. Repeated rows are encoded each; other
    columns are ignored. ``ranks_file`` is read here and sent along with the tasks.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(ranks.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(batch.column("text")[part : part + 500], part):
                    tokens = encoder.encode(text.as_py() or "") + end
                    n = len(tokens) // 4
                    cuts = [0, *range(n % most or most, n + 1, most)] if n > most else [0, n]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        pieces.append(piece)
                        starts.append(start)
                        ids.append(tokens[4 * start : 4 * stop])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start long, length long, ids binary"
    )
