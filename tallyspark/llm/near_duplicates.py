"""Group documents that share most of their word n-grams.

Each document becomes its set of five-word shingles. MinHash signatures are cut into bands, and
documents that agree in a band may be similar. In every band's bucket the least document is the
centre; documents with a common centre are compared on their full shingle sets. A bucket that
repeats in many bands thus costs one comparison, not one a band, and no list of pairs arises: a
group is compared in blocks, and each block returns one row per document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import components
from tallyspark.llm.storage import written

SHINGLE_WORDS = 5
SIMILARITY = 0.8

#: Texts are hashed in blocks of about this many words, to bound a task's memory.
BLOCK_WORDS = 300_000

#: Documents and shingles in a block of a large group, and shingles in a bin of small groups.
BLOCK_DOCS, BLOCK_SHINGLES, BIN_SHINGLES = 1500, 1_000_000, 250_000


def banding(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows of a signature that finds pairs of this similarity with this probability.

    More rows in a band let fewer dissimilar pairs through; the most that ``most_hashes`` allow win.
    """
    fits = []
    for rows in range(1, most_hashes + 1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows))
        if bands * rows <= most_hashes:
            fits.append((rows, bands))
    rows, bands = max(fits)
    return bands, rows


class WordNumbers(dict):
    """64-bit numbers of words; those seen before are kept, up to a limit."""

    def __missing__(self, word: str) -> int:
        if len(self) > 500_000:
            self.clear()
        number = self[word] = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return number


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def shingle_sets(texts: list[str | None], numbers: WordNumbers, words_each: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit numbers.

    Words are what white space separates, in lower case. A text of fewer words than a shingle has
    all of them as its only one; a text without words has none.
    """
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        codes = np.fromiter(map(numbers.__getitem__, words), dtype=np.uint64, count=len(words))
        n = min(words_each, len(words))
        grams = np.full(max(len(words) - n + 1, 0) if n else 0, n, dtype=np.uint64)
        for i in range(n):
            grams = _mixed(grams * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(grams)])
        sets.append(np.unique(grams))
    return sets


def set_number(shingles: np.ndarray) -> int | None:
    """One signed 64-bit number for a whole set; none for an empty one."""
    return int(np.uint64(xxhash.xxh64_intdigest(shingles.tobytes())).astype(np.int64)) if len(shingles) else None


def signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """One 64-bit number for each band of each set's MinHash signature; the sets are not empty."""
    rng = np.random.default_rng(1)
    factors = rng.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    shingles = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.r_[0, np.cumsum([len(s) for s in sets])[:-1]]
    found = np.empty((len(sets), bands), dtype=np.uint64)
    for band in range(bands):
        key = np.full(len(sets), band, dtype=np.uint64)
        for i in range(band * rows, (band + 1) * rows):
            least = np.minimum.reduceat(shingles * factors[i] + shifts[i], begins)
            key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + least)
        found[:, band] = key
    return found


def _signed(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """``doc_id, set_id, size, bands`` of each document; ``set_id`` is null where there are no words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordNumbers()
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            while at < len(texts):
                end, chars = at, 0
                while end < len(texts) and chars < 6 * BLOCK_WORDS:
                    chars += len(texts[end] or "")
                    end += 1
                sets = shingle_sets(texts[at:end], numbers)
                filled = np.array([len(s) > 0 for s in sets])
                keys = np.zeros((len(sets), bands), dtype=np.uint64)
                if filled.any():
                    keys[filled] = signatures([s for s in sets if len(s)], bands, rows)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, end - at),
                        pa.array([set_number(s) for s in sets], pa.int64()),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)),
                            pa.array(keys.ravel().astype(np.int64)),
                        ),
                    ],
                    names=["doc_id", "set_id", "size", "bands"],
                )
                at = end

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, set_id long, size long, bands array<long>")


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of sets have at least this Jaccard similarity; a set isn't its own partner."""
    sizes = np.array([len(s) for s in sets])
    _, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # shingles of one set alone add nothing to an overlap
    owner, shared = np.repeat(np.arange(len(sets)), sizes), times[place] > 1
    owner, place = owner[shared], column[place[shared]]
    by = np.argsort(place, kind="stable")
    owner, place = owner[by], place[by]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for first in range(0, int(place[-1]) + 1 if len(place) else 0, 4096):
        low, high = np.searchsorted(place, [first, first + 4096])
        has = np.zeros((len(sets), min(4096, int(place[-1]) + 1 - first)), dtype=np.float32)
        has[owner[low:high], place[low:high] - first] = 1
        common += has @ has.T
    either = sizes[:, None] + sizes[None, :] - common
    found = common >= similarity * either - 1e-6
    np.fill_diagonal(found, False)
    return found


def _least_linked(linked: np.ndarray) -> np.ndarray:
    """The first member of each one's connected component."""
    first = np.arange(len(linked))
    while True:
        around = np.where(linked, first[None, :], len(linked)).min(axis=1, initial=len(linked))
        now = np.minimum(first, around)
        now = now[now]
        if (now == first).all():
            return first
        first = now


def _compare(group: pd.DataFrame, sets: dict[int, np.ndarray], similarity: float) -> pd.DataFrame | None:
    """Compare the documents around one centre, or those of two blocks of them."""
    centre = group["centre"].iloc[0]
    linked = similar([sets[i] for i in group["set_id"]], similarity)
    block = group["block"].to_numpy()
    if group["low"].iloc[0] != group["high"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    # Pairs with several common centres belong to the least of them.
    smaller = [(i, c) for i, cs in enumerate(group["centres"]) for c in cs if c < centre]
    if smaller:
        owner, others = map(np.array, zip(*smaller))
        _, place = np.unique(others, return_inverse=True)
        has = np.zeros((len(group), place.max() + 1), dtype=np.float32)
        has[owner, place] = 1
        linked &= has @ has.T == 0
    some = linked.any(axis=1)
    if not some.any():
        return None
    ids = group["set_id"].to_numpy()
    links = linked @ group["copies"].to_numpy(float)
    return pd.DataFrame({"set_id": ids, "root": ids[_least_linked(linked)], "links": links.astype(np.int64)})[some]


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, recall: float = 0.9999) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id, text``) that are linked by similar word shingles.

    Returns one row per input row: ``doc_id, class_id, n_links``. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``similarity``; candidates are found with
    probability ``recall`` or more. ``class_id`` is the smallest document id that links lead to, and
    ``n_links`` counts the linked documents, exact copies included. Null and empty texts have no
    links. Repeated rows link to each other. Other columns are ignored.
    """
    bands, rows = banding(similarity, recall)
    signed = written(_signed(docs, bands, rows), "signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), F.first("size").alias("size"),
        F.first("bands").alias("bands"),
    )
    sets = written(sets, "shingle-sets")

    buckets = sets.select("set_id", "size", F.explode("bands").alias("band"))
    centres = buckets.groupBy("band").agg(F.min("set_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    around = written(buckets.join(centres, "band").select("set_id", "size", "centre").distinct(), "centres")
    groups = around.groupBy("centre").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCS, F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    groups = written(groups, "centre-groups")  # apart from the join, so that a large one can be split
    bins = 1 + (around.agg(F.sum("size")).first()[0] or 0) // BIN_SHINGLES
    members = (
        around.join(groups, "centre")
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("centre", "blocks")).alias("groups"))
        .join(sets.select("set_id", "first_doc", "copies"), "set_id")
    )
    # The text of one document stands for all copies of its set.
    texts = docs.select(F.col("doc_id").alias("first_doc"), "text").join(members, "first_doc")
    rows_by_block = (
        texts.select("set_id", "copies", "text", F.col("groups.centre").alias("centres"), F.explode("groups").alias("g"))
        .select("set_id", "copies", "text", "centres", "g.*")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .withColumn("bin", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("centre"), F.lit(bins))).otherwise(F.col("centre")))
        .drop("blocks", "other")
    )

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        texts = frame["text"].drop_duplicates().tolist()
        known = {set_number(shingles): shingles for shingles in shingle_sets(texts, WordNumbers())}
        # Where rows of other texts have the same document id, only the set's own text counts.
        frame = frame[frame["set_id"].isin(list(known))].drop_duplicates(["centre", "set_id"])
        found = [_compare(group, known, similarity) for _, group in frame.groupby("centre") if len(group) > 1]
        found = [x for x in found if x is not None]
        return pd.concat(found) if found else pd.DataFrame({"set_id": [], "root": [], "links": []}, dtype="int64")

    compared = written(
        rows_by_block.groupBy("bin", "low", "high").applyInPandas(compare, "set_id long, root long, links long"),
        "similar-sets",
    )
    edges = compared.where("set_id != root").select(
        F.greatest("set_id", "root").alias("a"), F.least("set_id", "root").alias("b")
    ).distinct()
    roots = components(edges).select(F.col("a").alias("set_id"), F.col("b").alias("root"))
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    rooted = sets.select("set_id", "first_doc", "copies").join(roots, "set_id", "left").join(links, "set_id", "left")
    rooted = written(rooted.withColumn("root", F.coalesce("root", "set_id")), "set-classes")
    classes = rooted.groupBy("root").agg(F.min("first_doc").alias("class_id"))
    by_set = rooted.join(classes, "root").select(
        "set_id", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    no_links = {"class_id": F.coalesce("class_id", "doc_id"), "n_links": F.coalesce("n_links", F.lit(0)).cast("long")}
    return signed.select("doc_id", "set_id").join(by_set, "set_id", "left").withColumns(no_links).drop("set_id")
