"""Find licence texts in documents with a suffix automaton.

One generalised suffix automaton holds the words of all licence texts and of the phrases that
name licences. A document's words are streamed through it; at every word it gives the longest
part of any licence text that ends there. Long parts are chained, in the order of the licence,
into the span that the licence covers in the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyspark.llm.license_texts import PHRASES, TEMPLATES

#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(WORD_BYTES).split()


class LicenceAutomaton:
    """Suffix automaton over the words of several texts, with the places of every part in them."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[list[tuple[int, int]]] = [[]]
        for number, text in enumerate(texts):
            last = 0
            for at, word in enumerate(text):
                last = self._add(last, word)
                self.places[last].append((number, at + 1))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.places[self.link[state]] += self.places[state]

    def _new(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        self.places.append([])
        return len(self.next) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the part that ``state`` reaches by ``word`` a state of its own."""
        if self.length[state] + 1 == self.length[target]:
            return target
        part = self._new(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = part
            state = self.link[state]
        return part

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new = self._new(self.length[last] + 1, {}, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def statistics(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For every word: the state and length of the longest part that ends with it."""
        state = length = 0
        for word in words:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            yield state, length


class LicenceScanner:
    """Finds phrases and licence spans in the words of a document."""

    def __init__(self, phrases: dict[str, str], templates: tuple[tuple[str, str], ...], least_cover: float, least_part: int, max_gap: int):
        self.labels = [*phrases.values(), *(label for label, _ in templates)]
        texts = [words_of(text.encode()) for text in (*phrases, *(text for _, text in templates))]
        self.codes = {word: code for code, word in enumerate(sorted({w for text in texts for w in text}), 1)}
        coded = [[self.codes[w] for w in text] for text in texts]
        self.sizes, self.n_phrases = [len(text) for text in coded], len(phrases)
        self.automaton = LicenceAutomaton(coded)
        self.least_cover, self.least_part, self.max_gap = least_cover, least_part, max_gap
        # Phrases that end wherever a state is reached: its own, and those of its suffixes.
        own = defaultdict(list)
        for number, text in enumerate(coded[: self.n_phrases]):
            own[[state for state, _ in self.automaton.statistics(text)][-1]].append(number)
        self.phrases_at: dict[int, list[int]] = {0: []}
        for state in sorted(range(1, len(self.automaton.next)), key=self.automaton.length.__getitem__):
            self.phrases_at[state] = own[state] + self.phrases_at[self.automaton.link[state]]
        # A part of two words or more is made of word pairs of the licence texts, so only runs
        # of such pairs need to go through the automaton.
        self.pairs = np.zeros((len(self.codes) + 1, len(self.codes) + 1), dtype=bool)
        for text in coded:
            self.pairs[text[:-1], text[1:]] = True

    def runs(self, codes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Maximal runs of words in which every neighbouring pair stands in some licence text."""
        known = np.flatnonzero(self.pairs[codes[:-1], codes[1:]])
        if len(known):
            cuts = np.flatnonzero(np.diff(known) > 1)
            for first, last in zip(known[np.r_[0, cuts + 1]], known[np.r_[cuts, len(known) - 1]]):
                yield int(first), int(last) + 2

    def scan(self, text: bytes) -> dict:
        words = words_of(text)
        codes = np.fromiter(map(self.codes.get, words, repeat(0)), dtype=np.int32, count=len(words))
        phrases: list[tuple[int, int]] = []
        parts: dict[int, list[tuple[int, int, list[int]]]] = defaultdict(list)
        for first, end in self.runs(codes):
            reached = [*self.automaton.statistics(codes[first:end].tolist()), (0, 0)]
            for i, (state, length) in enumerate(reached[:-1], first + 1):
                phrases += [(i - self.sizes[n], n) for n in self.phrases_at[state] if length >= self.sizes[n]]
                if length >= 2 and reached[i - first][1] <= length:  # the next word doesn't extend it
                    ends = defaultdict(list)
                    for n, at in self.automaton.places[state]:
                        if length >= min(self.least_part, self.sizes[n]):
                            ends[n].append(at)
                    for n, at in ends.items():
                        parts[n].append((i - length, length, sorted(at)))
        spans = [span for n in sorted(parts) if n >= self.n_phrases for span in self._chains(n, parts[n])]
        return {
            "n_words": len(words),
            "phrases": [{"label": self.labels[n], "start": start} for start, n in sorted(phrases)],
            "spans": sorted(spans, key=lambda x: (x["start"], x["label"])),
        }

    def _chains(self, number: int, parts: list[tuple[int, int, list[int]]]) -> Iterator[dict]:
        """Chain parts that follow each other in the document and in the licence text.

        ``parts``: start in the document, length, and the places in the licence where it ends.
        """
        size, chain = self.sizes[number], None
        for start, length, ends in sorted(parts):
            later = [at for at in ends if chain and at > chain["at"]]
            if later and start - chain["end"] <= self.max_gap:
                chain["covered"] += min(length, later[0] - chain["at"])
                chain["at"], chain["end"] = later[0], start + length
                continue
            if chain and chain["covered"] >= self.least_cover * size:
                yield self._span(number, chain)
            chain = {"start": start, "end": start + length, "at": ends[0], "covered": length}
        if chain and chain["covered"] >= self.least_cover * size:
            yield self._span(number, chain)

    def _span(self, number: int, chain: dict) -> dict:
        cover = min(1.0, chain["covered"] / self.sizes[number])
        return {"label": self.labels[number], "start": chain["start"], "end": chain["end"], "cover": cover}


SCHEMA = (
    "n_words long, phrases array<struct<label:string,start:long>>, "
    "spans array<struct<label:string,start:long,end:long,cover:double>>"
)


def scan_licences(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    least_cover: float = 0.6,
    least_part: int = 4,
    max_gap: int = 12,
) -> DataFrame:
    """Find licences in ``docs`` (``doc_id, text``); returns ``doc_id, n_words, phrases, spans``.

    ``phrases`` has every place where a phrase stands, ``spans`` the parts of the document that
    hold at least ``least_cover`` of a licence text. A span is a chain of parts of at least
    ``least_part`` words (or the whole text, if shorter), with up to ``max_gap`` other words
    between two of them. Places count words from 0. Null and empty texts have no words;
    repeated rows are scanned each; other columns are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(phrases, templates, least_cover, least_part, max_gap)
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            found = [scanner.scan(text.as_py() or b"") for text in texts]
            columns = {name: [x[name] for x in found] for name in ("n_words", "phrases", "spans")}
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(columns[f.name], f.type) for f in ARROW)],
                names=["doc_id", *columns],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {SCHEMA}")


ARROW = pa.schema(
    [
        ("n_words", pa.int64()),
        ("phrases", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())]))),
        (
            "spans",
            pa.list_(
                pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])
            ),
        ),
    ]
)
