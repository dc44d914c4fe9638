"""Pack pieces of documents into as few fixed-size sequences as possible.

Pieces of equal length are interchangeable, so the packing is worked out on the number of pieces
of each length, a table no longer than a sequence, whatever the size of the corpus. First come
dominance reductions after Martello and Toth: groups of pieces that no other way of filling a
sequence can beat are fixed for good. The rest is packed best-fit, longest first. Each piece then
finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.running import running_total, uniform

#: Lengths that share a sequence, longest first, and how many sequences are filled that way.
Pattern = tuple[tuple[int, ...], int]


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Fix the sequences that are part of some best packing; takes their pieces from ``counts``.

    For a piece of length j, with room r = capacity - j left beside it:
    a piece of length r exactly fills the room, so {j, r} dominates every other choice;
    if no piece fits, {j} does; if no two pieces fit together, {j, the longest that fits} does.
    """
    fixed: list[Pattern] = []

    def take(lengths: tuple[int, ...], times: int) -> None:
        fixed.append((lengths, times))
        for length in lengths:
            counts[length] -= times
            if not counts[length]:
                del counts[length]

    if capacity in counts:
        take((capacity,), counts[capacity])
    for j in sorted(counts, reverse=True):
        if 2 * j >= capacity and j in counts and capacity - j in counts:
            times = counts[j] // 2 if 2 * j == capacity else min(counts[j], counts[capacity - j])
            if times:
                take((j, capacity - j), times)
    while counts:
        j, room = max(counts), capacity - max(counts)
        others = sorted(k for k in counts if k != j or counts[j] > 1)
        if not others or others[0] > room:
            take((j,), counts[j] if j > room else 1)
            continue
        least = others[0]
        second = least if counts[least] - (least == j) > 1 else next((k for k in others if k > least), capacity)
        if least + second <= room:
            break
        k = max(k for k in others if k <= room)
        # Taking pieces away only makes less fit, so all pairs of these lengths may be fixed.
        take((j, k), counts[j] // 2 if j == k else min(counts[j], counts[k]))
    return fixed


def best_fit(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Best-fit decreasing over counts: each piece goes where it leaves the least room."""
    open_by_room: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r, found in open_by_room.items() if r >= length and found), default=None)
            if room is None:
                held, free = (), left
                room = capacity
            else:
                held, free = open_by_room[room].popitem()
            each = min(room // length, left)  # the same sequence stays the best fit while it has room
            times = min(free, left // each)
            open_by_room[room - each * length][held + (length,) * each] += times
            if held and free > times:
                open_by_room[room][held] += free - times
            left -= each * times
    return [(held, times) for found in open_by_room.values() for held, times in found.items()]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack ``counts[length]`` pieces of each length into sequences of ``capacity``."""
    left = dict(counts)
    return reduce_by_dominance(left, capacity) + best_fit(left, capacity)


def _places(plan: list[Pattern]) -> dict[int, np.ndarray]:
    """For each length, rows of (first rank, sequence of that rank, offset), by first rank."""
    places: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    ranks: dict[int, int] = defaultdict(int)
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places[length].append((ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return {length: np.array(rows, dtype=np.int64).T for length, rows in places.items()}


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` (``doc_id, piece, length``, and others).

    Pieces in a sequence follow each other without gaps from offset 0 and fill at most
    ``capacity``. Lengths run from 1 to ``capacity``. Equal rows are packed each; no rows give no
    rows. The input is read several times, so it should be a written table, without its tokens.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, capacity))
    ranked = running_total(
        pieces.select("*", uniform("doc_id", "piece").alias("_draw"), F.lit(1).alias("_one")),
        "length", "_draw", ["doc_id", "piece"], "_one", "_rank",
    ).drop("_draw", "_one")

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["sequence_id"] = frame["offset"] = np.int64(0)
            rank = frame.pop("_rank").to_numpy() - 1
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for length, rows in frame.groupby("length").indices.items():
                first, base, at = places[length]
                found = np.searchsorted(first, rank[rows], side="right") - 1
                sequence[rows] = base[found] + rank[rows] - first[found]
                offset[rows] = at[found]
            yield frame.assign(sequence_id=sequence, offset=offset)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.drop("_rank").schema)
    return ranked.mapInPandas(place, f"{kinds}, sequence_id long, offset long")
