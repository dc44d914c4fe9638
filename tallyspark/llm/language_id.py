"""Tell the language of texts with one character model per language.

The models are interpolated Kneser-Ney models of four characters, kept as sorted arrays of packed
n-grams. A text gets the language whose model needs the fewest bits a character for it. Texts that
no model fits are rejected; the limit comes from labelled texts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.running import uniform

ORDER = 4
UNKNOWN = "und"
DISCOUNT = 0.75

#: Texts are scored in blocks of about this many characters, to bound a task's memory.
BLOCK_CHARS = 2_000_000


@cache
def _letters() -> np.ndarray:
    """For each code point the number of its letter in lower case, and 0 for what is no letter."""
    letters = np.zeros(0x110000, dtype=np.uint64)
    for point in range(0x110000):
        char = chr(point)
        if char.isalpha():
            lower = char.lower()
            letters[point] = (ord(lower) if len(lower) == 1 else point) & 0xFFFF or 1
    return letters


def character_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed n-grams that end at each character of the texts, with the number of their text.

    Letters count in lower case, anything between two words as one space. Also returns the number
    of letters in each text.
    """
    joined = "\n".join(texts) + "\n"
    codes = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), dtype="<u4")]
    owner = np.repeat(np.arange(len(texts)), [len(t) + 1 for t in texts])
    begins = np.r_[True, owner[1:] != owner[:-1]]
    kept = (codes > 0) | (np.r_[np.uint64(1), codes[:-1]] > 0) & ~begins
    codes, owner = codes[kept], owner[kept]
    sizes = np.bincount(owner, minlength=len(texts))
    place = np.arange(len(codes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    grams = codes.copy()
    for back in range(1, ORDER):
        earlier = np.r_[np.zeros(min(back, len(codes)), np.uint64), codes[:-back]]
        grams |= np.where(place >= back, earlier, np.uint64(0)) << np.uint64(16 * back)
    return grams, owner, np.bincount(owner[codes > 0], minlength=len(texts))


def _counted(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of their counts, and how often each stands in ``keys``."""
    found, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    return found, np.bincount(place, weights=counts, minlength=len(found)), times


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The values of ``wanted`` in a sorted array of keys; 0 where there is none."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class KneserNey:
    """Interpolated Kneser-Ney model of one language over packed n-grams.

    The latest character stands in the lowest 16 bits, so shifting gives the context, and masking
    the highest ones off gives the next shorter n-gram.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, alphabet: int):
        """``grams``: distinct n-grams of the highest order; ``counts``: how often each occurs."""
        self.alphabet = alphabet
        self.levels = []
        for order in range(ORDER, 0, -1):
            self.levels.append((*_counted(grams, counts)[:2], *_counted(grams >> np.uint64(16), counts)))
            # A shorter n-gram counts once for each different character before it.
            grams = grams & np.uint64((1 << 16 * (order - 1)) - 1)
            grams, _, counts = _counted(grams, counts)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        """Bits that each n-gram's last character takes after the ones before it."""
        p = np.full(len(grams), 1 / self.alphabet)
        for order, (keys, counts, contexts, totals, followers) in zip(range(1, ORDER + 1), reversed(self.levels)):
            wanted = grams & np.uint64((1 << 16 * order) - 1)
            total = _looked_up(contexts, totals, wanted >> np.uint64(16))
            own = np.maximum(_looked_up(keys, counts, wanted) - DISCOUNT, 0)
            rest = DISCOUNT * _looked_up(contexts, followers, wanted >> np.uint64(16))
            p = np.where(total > 0, (own + rest * p) / np.maximum(total, 1), p)
        return -np.log2(p)


class LanguageModel:
    """One model per language, and the bits a character above which a language is ruled out."""

    def __init__(self, grams: pd.DataFrame):
        """``grams``: columns ``lang, gram, n``, with distinct n-grams of each language."""
        alphabet = 2 + grams["gram"].map(lambda g: g & 0xFFFF).nunique()
        self.models = {
            lang: KneserNey(own["gram"].to_numpy().astype(np.uint64), own["n"].to_numpy(float), alphabet)
            for lang, own in grams.groupby("lang", sort=True)
        }
        self.limits = dict.fromkeys(self.models, np.inf)

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """``lang_pred, score, bits, letters, rejected`` for each text."""
        grams, owner, letters = character_grams(texts)
        distinct, place = np.unique(grams, return_inverse=True)
        if not self.models:
            return pd.DataFrame(
                {"lang_pred": UNKNOWN, "score": 0.0, "bits": 0.0, "letters": letters, "rejected": True}
            )
        names = list(self.models)
        size = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        bits = np.column_stack(
            [np.bincount(owner, model.bits(distinct)[place], len(texts)) / size for model in self.models.values()]
        )
        best = bits.argmin(axis=1)
        least = bits[np.arange(len(texts)), best]
        # The odds of the languages, as if the text had no more than fifty characters.
        score = 1 / np.exp2((least[:, None] - bits) * np.minimum(size, 50)[:, None]).sum(axis=1)
        has_letters = letters > 0
        return pd.DataFrame(
            {
                "lang_pred": np.where(has_letters, np.array(names, dtype=object)[best], UNKNOWN),
                "score": np.where(has_letters, score, 0.0),
                "bits": np.where(has_letters, least, 0.0),
                "letters": letters,
                "rejected": ~has_letters | (least > np.array([self.limits[x] for x in names])[best] + 8 / np.sqrt(size)),
            }
        )


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    block, chars = [], 0
    for text in texts:
        block.append(text or "")
        chars += len(block[-1])
        if chars > BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _sample(labelled: DataFrame, documents: int) -> DataFrame:
    """About ``documents`` documents of each language, drawn by a hash of their ids.

    Every fifth is put aside.
    """
    shares = labelled.groupBy("lang").agg((documents / F.count("*")).alias("share"))
    return (
        labelled.join(F.broadcast(shares), "lang")
        .where(uniform("doc_id") < F.col("share"))
        .select("lang", "text", (uniform("doc_id", F.lit(1)) < 0.2).alias("aside"))
    )


def learn_languages(labelled: DataFrame, documents: int = 500) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id, text, lang``), from about ``documents`` for each language.

    The bound keeps the model small whatever the size of the corpus. Rows without a text or a
    language are left out. Four fifths of the drawn documents give the n-grams; the rest set
    each language's limit, half above the most bits that any of its own texts takes.
    """
    sample = _sample(labelled.where("lang is not null and text is not null"), documents)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame.groupby("lang"):
                for block in _blocks(own["text"].tolist()):
                    grams, n = np.unique(character_grams(block)[0], return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    grams = sample.where("not aside").mapInPandas(count, "lang string, gram long, n long")
    model = LanguageModel(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())

    def fit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, own in frame[frame["lang"].isin(list(model.models))].groupby("lang"):
                for block in _blocks(own["text"].tolist()):
                    found = model.predict(block)
                    yield found[(found["lang_pred"] == lang) & (found["letters"] >= 100)][["lang_pred", "bits"]]

    most = sample.where("aside").mapInPandas(fit, "lang_pred string, bits double").groupBy("lang_pred").agg(F.max("bits"))
    model.limits |= {lang: 1.5 * bits for lang, bits in most.collect()}
    return model


def tell_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Tell the language of ``docs`` (``doc_id, text``) from their whole texts.

    Returns one row per input row: ``doc_id, lang_pred, score, bits, letters, rejected``. ``score`` is
    the language's share of the odds, ``bits`` its bits a character. Null texts and those without a
    letter get ``und``, score 0, and are rejected, as is everything if no language was learned.
    Repeated rows are told each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in _blocks(batch.column("text").to_pylist()):
                found = pa.RecordBatch.from_pandas(shared.value.predict(block), preserve_index=False)
                ids = batch.column("doc_id").slice(done, len(block))
                yield pa.RecordBatch.from_arrays([ids, *found.columns], names=["doc_id", *found.schema.names])
                done += len(block)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tell, f"doc_id {kind}, lang_pred string, score double, bits double, letters long, rejected boolean"
    )


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rejected = [x for block in _blocks(batch.column("text").to_pylist()) for x in shared.value.predict(block)["rejected"]]
            yield batch.filter(pa.array(~np.array(rejected, dtype=bool)))

    return docs.mapInArrow(keep, docs.schema)
