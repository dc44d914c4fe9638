"""Distances between sources against counting every term for every pair."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyspark.llm import source_divergence
from tallyspark.llm.queries import source_audit
from tallyspark.llm.source_divergence import audit_sources, pair_divergences, shares
from tests.conftest import table_folder

SCHEMA = "lang string, source string, text string, term string, rank string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plainly(docs, least_docs, k):
    """The same audit in whole numbers of any size, term by term."""
    counts, holding = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in docs:
        lang, source = lang or "", source or ""
        small = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = TERM.findall(small)
        counts[lang, source].update(terms)
        holding[lang].update(set(terms))
    rows = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in holding[lang].items() if n >= least_docs]
        sources = sorted(s for own, s in counts if own == lang)

        def share(own):
            whole = sum(own[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (own[t] + 2) // whole for t in kept}

        p = {s: share(counts[lang, s]) for s in sources}
        q = share(sum((counts[lang, s] for s in sources), Counter()))

        def apart(a, b):
            return (a - b) ** 2 // (a + b)

        for s in sources:
            pairs = {o: sum(apart(p[s][t], p[o][t]) for t in kept) for o in sources if o != s}
            terms = {t: apart(p[s][t], q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, k)):
                order = sorted(values, key=lambda i: (-values[i], i.encode()))[:most]
                rows |= {(lang, s, part, item, values[item], rank) for rank, item in enumerate(order, 1)}
    return rows


@pytest.mark.parametrize("tile_terms,tile_sources", [(4096, 512), (7, 3)])
def test_equals_plain_counting(spark, monkeypatch, tile_terms, tile_sources):
    monkeypatch.setattr(source_divergence, "TILE_TERMS", tile_terms)
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile_sources)
    rng = np.random.default_rng(5)
    words = ["the", "THE", "Äpfel", "äpfel", "a1b", "don't", "x_y", "🙂", "中文", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8))]
    docs = [
        (str(rng.choice(["en", "de"])), f"s{min(rng.geometric(0.2), 12)}", " ".join(rng.choice(words, rng.integers(0, 12))))
        for _ in range(400)
    ]
    docs += [(None, None, "x"), (None, "s", None), ("en", None, "the the"), ("en", "silent", "12 ."), ("one", "alone", "a")] + docs[:20]
    rows = [(*d, "t", "r") for d in docs]
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5), least_docs=4, k=3).collect()
    assert {tuple(r) for r in found} == plainly(docs, 4, 3) and len(found) == len(set(found))


def test_tree_prices_every_pair(monkeypatch):
    rng = np.random.default_rng(6)
    for n, terms, filled in [(1, 1, 1), (2, 9, 0.2), (13, 40, 0.05), (13, 3, 0.5), (5, 0, 0), (4, 30, 0)]:
        count = rng.integers(1, 50, (n, terms)) * (rng.random((n, terms)) < filled)
        row, column = np.nonzero(count)
        totals = np.maximum(count.sum(axis=1) + 2 * terms, 1)
        p = shares(count, totals[:, None])
        whole = np.triu(source_divergence.divergence(p[:, None], p).sum(axis=-1), 1)
        assert (pair_divergences(row, column, count[row, column], terms, totals) == whole).all()
        for split in range(1, n):
            across = pair_divergences(row, column, count[row, column], terms, totals, split)
            assert (across[:split, split:] == whole[:split, split:]).all() and across.sum() == whole[:split, split:].sum()


def test_shares_of_large_counts_are_exact():
    for count, total in [(0, 4), (2, 4), (10**15, 3 * 10**15 + 7), (9 * 10**15 - 2, 9 * 10**15)]:
        assert shares(np.array([count]), total)[0] == 1 + 10**9 * (count + 2) // total


def test_long_texts_and_no_rows(spark):
    docs = [("en", s, "Ab cd\n" * 300_000) for s in "xy"] + [("en", "x", "é" * 100_000)] * 2
    found = audit_sources(spark.createDataFrame([(*d, "", "") for d in docs], SCHEMA), least_docs=2).collect()
    assert {tuple(r) for r in found} == plainly(docs, 2, 10)
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_whole_documents(spark):
    folder = table_folder("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()
    assert {tuple(r) for r in source_audit(spark, folder).collect()} == plainly(docs, 10, 10)
