"""How the vocabulary of each source departs from other sources of its language.

For each language, the sources' term counts form a matrix of sources by terms, mostly zeros. It is dealt
out in tiles, and each tile is stored as a K² tree: a quadrant without counts is one empty link, any other is
cut into four. Two sources are compared by walking down both at once. Where both quadrants
are empty, every term costs the same, so the area is priced with one multiplication; only
terms that one of the two uses are looked at one by one.

All arithmetic is in whole numbers, so results do not depend on the order of rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import written

#: Terms and sources in a tile, about and at most.
TILE_TERMS, TILE_SOURCES = 4096, 512

#: Shares of a vocabulary are whole numbers of this part; each term counts ``SPARE`` more than seen.
PARTS, SPARE = 10**9, 2

#: ASCII capitals become small letters, other ASCII characters that are no letters become spaces.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()


def count_terms(docs: DataFrame, most: int = 400_000) -> DataFrame:
    """Count terms, runs of letters and non-ASCII characters, in ``docs`` (``lang, source, text``, none null).

    Returns ``lang, source, term, count, docs`` with partial counts: a term may have several rows, which
    are to be added up. ``most``: how many terms a task holds before it passes them on.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), (counts, docs) in seen.items():
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()),
                        pa.array(counts.keys(), pa.binary()).cast(pa.string()),
                        pa.array(counts.values(), pa.int64()), pa.array([docs[t] for t in counts], pa.int64()),
                    ],
                    names=["lang", "source", "term", "count", "docs"],
                )
            seen.clear()

        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for lang, source, text in zip(batch.column("lang"), batch.column("source"), texts):
                counts, docs = seen.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                own: set[bytes] = set()
                for part in _parts(text.as_py().translate(_TERM_BYTES)):
                    terms = part.split()
                    counts.update(terms)
                    own.update(terms)
                docs.update(own)
                if len(own) and sum(len(c) for c, _ in seen.values()) > most:
                    yield from passed_on()
        yield from passed_on()

    return docs.select("lang", "source", "text").mapInArrow(
        count, "lang string, source string, term string, count long, docs long"
    )


def _parts(text: bytes, size: int = 1_000_000) -> Iterator[bytes]:
    """``text`` cut at spaces, so that the terms of a long one are not all listed at once."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + size)
        end = len(text) if end < 0 else end
        yield text[begin:end]
        begin = end


def shares(count: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """``1 + floor(PARTS * (count + SPARE) / total)``, digit by digit so that nothing leaves 64 bits."""
    left, share = np.broadcast_arrays(np.asarray(count, np.int64) + SPARE, np.asarray(total, np.int64))[0].copy(), 0
    for _ in range(3):
        share = share * 1000 + left * 1000 // total
        left = left * 1000 % total
    return 1 + share


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class CountTree:
    """K² tree over the counted cells of a matrix with ``rows`` and ``columns``."""

    def __init__(self, row: np.ndarray, column: np.ndarray, shape: tuple[int, int]):
        self.shape = shape
        self.height = max(int(max(shape) - 1).bit_length(), 1)
        #: Per level from the top, the four links of each quadrant to the next level; -1: no counts there.
        self.links: list[np.ndarray] = []
        row, column = np.asarray(row, np.int64), np.asarray(column, np.int64)
        self.empty = not len(row)
        for _ in range(self.height):
            nodes, node = np.unique((row >> 1 << 32) | (column >> 1), return_inverse=True)
            links = np.full((len(nodes), 4), -1, np.int64)
            links[node, (row & 1) * 2 + (column & 1)] = np.arange(len(row))
            self.links.insert(0, links)
            row, column = nodes >> 32, nodes & 0xFFFFFFFF

    def walk_pairs(self, split: int, at_once: int = 1 << 20) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Walk down all pairs of rows together; with ``split``, only pairs of a row below it with one from it on.

        Yields ``"zeros", level, a, b, terms``: all rows of quadrants ``a`` and ``b`` of that level share that many terms
        without counts; and ``"cells", a, b, cell_a, cell_b``: two rows and their cells (-1: none) at a term.
        """
        rows, columns = self.shape
        top = -1 if self.empty else 0
        stack = [(self.height, np.array([[0, 0, 0, top, top]], np.int64))]
        while stack:
            level, pairs = stack.pop()
            if len(pairs) > at_once:
                half = len(pairs) // 2
                stack += [(level, pairs[:half]), (level, pairs[half:])]
                continue
            a, b, column, node_a, node_b = pairs.T
            neither = (node_a < 0) & (node_b < 0)
            if neither.any():
                begin = column[neither] << level
                yield "zeros", level, a[neither], b[neither], np.minimum(columns - begin, 1 << level)
            pairs = pairs[~neither]
            if not len(pairs):
                continue
            if level == 0:
                a, b, _, node_a, node_b = pairs.T
                yield "cells", a, b, node_a, node_b
                continue
            links = np.vstack([self.links[self.height - level], np.full((1, 4), -1)])  # the last is for empty quadrants
            side = np.arange(8)
            a, b, column = (2 * pairs[:, i : i + 1] + (side >> 2 - i & 1) for i in range(3))
            node_a = links[pairs[:, 3:4], (a & 1) * 2 + (column & 1)]
            node_b = links[pairs[:, 4:5], (b & 1) * 2 + (column & 1)]
            level -= 1
            inside = (column << level < columns) & (b << level < rows)
            if split:
                inside &= (a << level < split) & (b + 1 << level > split)
            else:
                inside &= (a < b) | ((a == b) & (level > 0))
            stack.append((level, np.stack([a, b, column, node_a, node_b], axis=-1)[inside]))


def pair_divergences(row: np.ndarray, column: np.ndarray, count: np.ndarray, n_terms: int, totals: np.ndarray, split: int = 0) -> np.ndarray:
    """Divergence of each two rows, summed over ``n_terms`` columns: a matrix with values where row < column.

    ``row, column, count``: the counted cells. ``totals``: what each row's shares are parts of. ``split``: see ``CountTree``.
    """
    n = len(totals)
    none, share = shares(np.zeros(n, np.int64), totals), shares(count, totals[row])
    share = np.append(share, 0)
    tree = CountTree(row, column, (n, n_terms))
    out, zeros = np.zeros((n, n), np.int64), {}
    for kind, *found in tree.walk_pairs(split):
        if kind == "zeros":
            level, a, b, terms = found
            area = zeros.setdefault(level, np.zeros(((n - 1 >> level) + 1,) * 2, np.int64))
            np.add.at(area, (a, b), terms)
        else:
            a, b, cell_a, cell_b = found
            p = np.where(cell_a < 0, none[a], share[cell_a])
            q = np.where(cell_b < 0, none[b], share[cell_b])
            np.add.at(out, (a, b), divergence(p, q))
    rows = np.arange(n)
    alike = sum(area[rows[:, None] >> level, rows >> level] for level, area in zeros.items())
    out += alike * divergence(none[:, None], none)
    if split:  # quadrants may reach over the split
        out[split:] = out[:, :split] = 0
    return np.triu(out, 1)


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """``lang, term, total, sources, counts``: terms in ``least_docs`` or more documents of their language, with where they occur."""
    # One shuffle serves both aggregations; the counts that it deals out are already added up per task.
    counts = count_terms(docs).repartition("lang", "term").groupBy("lang", "term", "source")
    cells = counts.agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    terms = cells.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("total"), F.collect_list(F.struct("source", "count")).alias("cells")
    )
    return terms.where(F.col("docs") >= least_docs).select(
        "lang", "term", "total", F.col("cells.source").alias("sources"), F.col("cells.count").alias("counts")
    )


def _share(count: str, total: str) -> Column:
    """``shares`` as a column; ``total`` includes what is added for each term."""
    return F.expr(f"1 + (CAST({count} + {SPARE} AS DECIMAL(20, 0)) * {PARTS}) DIV {total}")


def distinctive_terms(terms: DataFrame, groups: DataFrame, k: int) -> DataFrame:
    """The ``k`` terms of each source whose shares are furthest above those in its whole language."""
    cells = terms.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    cells = cells.select("lang", F.col("cell.sources").alias("source"), F.col("term").alias("item"), "total", F.col("cell.counts").alias("count"))
    priced = cells.join(groups, ["lang", "source"]).select(
        "lang", "source", "item", _share("count", "whole").alias("p"), _share("total", "lang_whole").alias("q")
    )
    priced = priced.where("p > q").select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV (p + q)").alias("value"))
    return _ranked(priced).where(F.col("rank") <= k)


def source_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of each source from every other one of its language, over all terms."""
    langs = groups.groupBy("lang").agg(
        F.first("n_terms").alias("n_terms"), F.sort_array(F.collect_list(F.struct("source", "whole"))).alias("groups")
    )
    langs = langs.withColumns({
        "blocks": F.ceil(F.greatest("n_terms", F.lit(1)) / TILE_TERMS), "tiles": F.ceil(F.size("groups") / TILE_SOURCES)
    })

    def tile(source: Column) -> Column:
        return F.pmod(F.xxhash64(source), F.col("tiles"))

    # A tile of the matrix compares the sources of tile a with those of tile b.
    def in_tiles(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
        return rows.withColumn("b", F.explode(F.sequence("a", F.col("tiles") - 1)))

    sources = in_tiles(langs.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))))

    def groups_of(number: str) -> Column:
        return F.filter("groups", lambda g: tile(g["source"]) == F.col(number)).alias(f"in_{number}")

    sources = sources.select("lang", "block", "a", "b", groups_of("a"), groups_of("b"))
    sources = sources.select("lang", "block", "a", "b", "in_a.source", "in_a.whole", F.col("in_b.source").alias("source_b"), F.col("in_b.whole").alias("whole_b"))
    cells = in_tiles(terms.join(langs.select("lang", "blocks", "tiles"), "lang"))
    here = F.filter(F.arrays_zip("sources", "counts"), lambda c: tile(c["sources"]).isin(F.col("a"), F.col("b")))
    cells = cells.select("lang", F.pmod(F.xxhash64("term"), F.col("blocks")).alias("block"), "a", "b", here.alias("here"))
    cells = cells.select("lang", "block", "a", "b", F.col("here.sources").alias("sources"), F.col("here.counts").alias("counts"))

    def compare(own: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
        (group,) = groups.itertuples()
        names, totals, split = list(group.source), list(group.whole), 0
        if group.a != group.b:
            split, names, totals = len(names), names + list(group.source_b), totals + list(group.whole_b)
        if len(names) < 2 or (group.a != group.b and split in (0, len(names))):
            return pd.DataFrame(columns=["lang", "source", "item", "value"])
        # Terms of many sources come first, so that the rest of the matrix is mostly empty quadrants.
        sizes = own["sources"].map(len).to_numpy(np.int64)
        own, sizes = own.iloc[np.argsort(-sizes, kind="stable")], np.sort(sizes)[::-1]
        place = {name: i for i, name in enumerate(names)}
        row = np.array([place[name] for found in own["sources"] for name in found], np.int64)
        count = np.concatenate([*own["counts"], np.zeros(0, np.int64)]).astype(np.int64)
        value = pair_divergences(row, np.repeat(np.arange(len(own)), sizes), count, len(own), np.maximum(totals, 1), split)
        first, second = np.triu_indices(len(names), 1)
        if split:
            wanted = (first < split) & (second >= split)
            first, second = first[wanted], second[wanted]
        names = np.array(names, object)
        return pd.DataFrame({"lang": group.lang, "source": names[first], "item": names[second], "value": value[first, second]})

    key = ["lang", "block", "a", "b"]
    found = cells.groupBy(*key).cogroup(sources.groupBy(*key)).applyInPandas(compare, "lang string, source string, item string, value long")
    pairs = found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return _ranked(pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.source", "pair.item", "value"))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(docs: DataFrame, least_docs: int = 10, k: int = 10) -> DataFrame:
    """Compare the vocabulary of each source in ``docs`` (``lang, source, text``) with others of its language.

    Returns ``lang, source, part, item, value, rank``. Rows of part ``pair`` give the source's divergence from every
    other source of the language, those of part ``term`` the ``k`` terms that it favours most. A term
    counts if ``least_docs`` documents of the language hold it. Shares are ``1 + floor(10^9 * (count + 2) / (all counts + 2 *
    terms))``, and two shares p and q diverge by ``floor((p - q)^2 / (p + q))``. Ranks start from 1 at the
    largest value, ties go by item in order of its UTF-8 bytes.

    Null values count as empty strings. Sources without terms take part, and a language without any term
    gives distances of 0. Repeated rows count each; other columns are ignored; no rows give none.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = written(kept_terms(docs, least_docs), "source-terms")
    cells = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("cell"))
    counted = cells.groupBy("lang", F.col("cell.sources").alias("source")).agg(F.sum("cell.counts").alias("count"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("total").alias("total"))
    groups = docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.fillna(0, ["count", "n_terms", "total"]).select(
        "lang", "source", "n_terms",
        (F.col("count") + SPARE * F.col("n_terms")).alias("whole"), (F.col("total") + SPARE * F.col("n_terms")).alias("lang_whole"),
    )
    groups = written(groups, "source-groups")
    parts = {"pair": source_distances(terms, groups), "term": distinctive_terms(terms, groups, k)}
    pairs, favoured = (
        rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items()
    )
    return pairs.unionByName(favoured)
