"""Line dedup, near-duplicates, source mix and packing, against plain Python."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import mixed_sources, one_of_near_duplicates, without_repeated_lines
from tallyspark.llm.components import components
from tallyspark.llm.line_runs import drop_repeated_runs
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.packing import pack_pieces, plan_sequences
from tallyspark.llm.source_mix import mix_sources


def words(rng, n, vocabulary=5000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def removed_lines(texts, least_words):
    """Lines in a run of enough words that stands earlier, found by looking at every run."""
    seen, removed = set(), {}
    for i in sorted(texts):
        lines = re.split(r"\n(?!\s*(?:\n|\Z))", texts[i]) if texts[i] is not None else []
        lines = [x.rstrip() for x in lines]
        removed[i] = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = lines[a:b]
                if not run[-1].split():
                    break
                if sum(len(x.split()) for x in run) >= least_words:
                    if tuple(run) in seen:
                        removed[i] |= set(range(a, b))
                    seen.add(tuple(run))
                    break
    return removed


def test_repeated_runs_of_lines(spark):
    rng = random.Random(3)
    lines = [words(rng, rng.choice([1, 2, 5, 9]), 9) for _ in range(12)]
    texts = {i: "\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 15))) for i in range(60)}
    texts |= {60: None, 61: "", 62: texts[5], 63: "a\n\n" + texts[7] + "\n", 64: "\n \n"}
    docs = spark.createDataFrame([(k, v, 1) for k, v in texts.items()], "doc_id long, text string, removed int")
    expected = removed_lines(texts, 12)
    found = {r["doc_id"]: r for r in drop_repeated_runs(docs, least_words=12).collect()}
    assert len(found) == len(texts)
    for i, row in found.items():
        assert {x for run in row["removed"] for x in range(run["first"], run["end"])} == expected[i]
        assert expected[i] or row["text"] == texts[i]
    assert found[62]["text"] == ""


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(i, 100) for i in range(101, 160)]
    random.Random(1).shuffle(edges)
    found = dict(components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_a_refrain_keeps_its_first_run(spark):
    line = "ten words make this line that stands many times over"
    docs = spark.createDataFrame([(1, "\n".join([line] * 12)), (2, "\n".join(["own", *[line] * 6, "end"]))], "doc_id long, text string")
    found = {r["doc_id"]: r["text"].split("\n") for r in drop_repeated_runs(docs).collect()}
    assert found == {1: [line] * 5, 2: ["own", "end"]}


def test_removed_runs_leave_the_lines_between_them(spark):
    rng = random.Random(9)
    runs = [[words(rng, 6) for _ in range(3)] for _ in range(40)]
    own = [[f"own {i} {words(rng, 3)}", "", " "] for i in range(41)]
    mixed = [line for i, run in enumerate(runs) for line in own[i] + run] + own[40]
    docs = spark.createDataFrame([(i, "\n".join(run)) for i, run in enumerate(runs)] + [(99, "\n".join(mixed))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in drop_repeated_runs(docs, least_words=12).collect()}
    assert found[99]["text"] == "\n".join(line for lines in own for line in lines)
    assert len(found[99]["removed"]) == 40 and not any(found[i]["removed"] for i in range(40))


def test_line_dedup_stage_keeps_other_columns_and_clean_documents(spark):
    rng = random.Random(10)
    run, own = (words(rng, 60).replace(" ", "\n") for _ in range(2))
    rows = [(1, run, 8, "x"), (2, run, 9, "y"), (3, f"{own}\n{run}", 7, "z"), (4, "", 0, None), (5, None, None, "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, removed string").withColumn("n_lines", F.lit(3))
    stage = without_repeated_lines(spark, docs, "")
    assert stage.columns == docs.columns
    assert {tuple(r) for r in stage.collect()} == {
        (1, run, 8, "x", 3), (3, own, len(own), "z", 3), (4, "", 0, None, 3), (5, None, None, "n", 3)
    }


def test_a_million_blank_lines_take_seconds(spark):
    text = "first" + "\n" * 1_000_000 + "last"
    started = time.monotonic()
    row = drop_repeated_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["text"] == text and row["n_lines"] == 2 and time.monotonic() - started < 60


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    texts = {i: words(rng, 60) for i in range(30)}
    for i in range(30, 90):  # copies with up to four words changed
        text = texts[i % 3].split()
        for _ in range(rng.randrange(5)):
            text[rng.randrange(60)] = "new"
        texts[i] = " ".join(text)
    texts |= {90: None, 91: "", 92: "two words", 93: "Two  WORDS", 94: texts[0]}
    sets = {i: t.lower().split() if t else [] for i, t in texts.items()}
    sets = {i: {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set() for i, w in sets.items()}
    linked = defaultdict(set)
    for a in sets:
        for b in sets:
            if a != b and sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b]):
                linked[a].add(b)
    classes = {i: i for i in texts}
    while (now := {i: min([classes[i], *(classes[j] for j in linked[i])]) for i in texts}) != classes:
        classes = now
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = {i: (classes[i], len(linked[i])) for i in texts}
    for block in (1500, 7):  # the second makes many blocks of one group
        monkeypatch.setattr("tallyspark.llm.near_duplicates.BLOCK_DOCS", block)
        assert {r[0]: (r[1], r[2]) for r in near_duplicate_groups(docs).collect()} == expected


def test_documents_without_an_id_are_kept_once(spark):
    rng = random.Random(6)
    texts = [words(rng, 60) for _ in range(4)]
    rows = [(1, texts[0], "a"), (None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1] + " new", "a")]
    rows += [(None, texts[2], "a"), (2, texts[3], "a"), (2, texts[3], "a")]
    schema = "doc_id long, text string, source string"
    kept = [tuple(r) for r in one_of_near_duplicates(spark, spark.createDataFrame(rows, schema), "").collect()]
    assert len(kept) == 4 and {(1, texts[0], "a"), (None, texts[2], "a"), (2, texts[3], "a")} < set(kept)
    # The mix takes half as many words again as there are, so each document at least once.
    mixed = [tuple(r) for r in mixed_sources(spark, spark.createDataFrame(kept, schema), "").collect()]
    assert set(mixed) == set(kept) and len(mixed) > len(kept)


def test_each_source_gets_its_target(spark):
    rng = random.Random(7)
    rows = [(i, words(rng, rng.randrange(1, 40)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(3000, None, "b"), (3001, " ", None), (3002, "x", "tiny")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    found = mixed.toPandas()
    again = mixed.toPandas()
    assert len(found) == len(rows) and (found["taken"] <= 2 * found["size"]).all()
    assert found.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    by = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert ((by["taken"] - by["target"]).abs() <= 80).all()
    assert by["target"].sum() == pytest.approx(1.5 * by["size"].sum())
    # Fill by hand: sources by name, null last, weigh 5, 2, 1, 5, 2 and stop at twice their size.
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", "tiny", None)}
    weights, target = dict(zip(sizes, (5, 2, 1, 5, 2))), {}
    while True:
        left = 1.5 * sum(sizes.values()) - sum(target.values())
        level = left / sum(w for s, w in weights.items() if s not in target)
        full = {s: 2 * sizes[s] for s in sizes if s not in target and level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        target |= full
    target |= {s: level * weights[s] for s in sizes if s not in target}
    for source, size in sizes.items():
        own = by[by["size"] == size]
        assert own["target"].iloc[0] == pytest.approx(target[source])


def test_packing_is_tight_and_gapless(spark):
    rng = random.Random(9)
    rows = [(i, 0, min(64, int(rng.expovariate(1 / 20)) + 1)) for i in range(4000)] + [(1, 0, 5)] * 3
    found = pack_pieces(spark.createDataFrame(rows, "doc_id long, piece int, length long"), capacity=64).toPandas()
    assert sorted(found["length"]) == sorted(n for *_, n in rows)
    for _, own in found.sort_values("offset").groupby("sequence_id"):
        assert own["length"].sum() <= 64
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]]
    assert found["sequence_id"].nunique() <= math.ceil(found["length"].sum() / 64) * 1.01 + 1


def least_sequences(lengths, capacity):
    """The fewest sequences that hold all pieces, by trying every way."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for r in sorted(set(rooms)):
            if r >= lengths[i]:
                left = list(rooms)
                left.remove(r)
                place(i + 1, [*left, r - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_plans_hold_every_piece_and_are_near_the_best():
    rng = random.Random(11)
    for _ in range(60):
        lengths = sorted((rng.randint(1, 12) for _ in range(9)), reverse=True)
        plan = plan_sequences(Counter(lengths), 12)
        assert sorted(x for held, times in plan for x in held * times) == sorted(lengths)
        assert all(sum(held) <= 12 for held, _ in plan)
        assert sum(times for _, times in plan) <= least_sequences(lengths, 12) + 1


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert drop_repeated_runs(empty).count() == near_duplicate_groups(empty).count() == mix_sources(empty).count() == 0
    assert pack_pieces(spark.createDataFrame([], "doc_id long, piece int, length long")).count() == 0
