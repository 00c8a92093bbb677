"""Find licence names and notices in whole texts with a suffix automaton.

One automaton holds every run of words of all licence texts. A document's words
stream through it once, which tells, for each place, the longest run ending
there that some licence text has (its matching statistics). Long runs that
follow each other in one notice, with small gaps on both sides, chain into a
span; a notice that a document covers well enough gives its label. Licence
names are runs too, and count wherever they stand whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from swarmlens.llm.license_texts import NOTICES, PHRASES

#: Shortest run of notice words that counts, and the most words that may lie between two of a span.
LEAST_RUN = 5
MOST_GAP = 12
#: Share of a notice's words that a text must cover for its label.
LEAST_COVER = 0.4

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def license_words(text: str | None) -> list[bytes]:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_LOWER).split()


class SuffixAutomaton:
    """All runs of words of several texts; its size is in proportion to theirs."""

    def __init__(self, texts: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[list[tuple[int, int]]] = [[]]
        for number, words in enumerate(texts):
            last = 0
            for place, word in enumerate(words):
                last = self._extend(last, word)
                self.ends[last].append((number, place))
        # What ends at a state also ends at those that hold its suffixes.
        for state in sorted(range(1, len(self.link)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] += self.ends[state]
        self.ends[0] = []

    def _state(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.ends.append([])
        return len(self.link) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state for exactly `state`'s longest run and `word`, made if it shares one with longer runs."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, target)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._state(self.length[last] + 1), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        self.link[new] = 0 if state < 0 else self._split(state, word)
        return new

    def runs(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """For each place where a known run ends: place, state, and the longest such run's length."""
        state, length, known = 0, 0, self.next[0]
        for place, word in enumerate(words):
            if word not in known:
                state = length = 0
                continue
            while word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state, length = self.next[state][word], length + 1
            yield place, state, length


class LicenseScanner:
    """Licence names, notices and their spans in one text at a time."""

    def __init__(self, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES):
        self._labels = [*phrases.values(), *notices]
        texts = [license_words(t) for t in [*phrases, *notices.values()]]
        self._sizes, self._phrases = [len(t) for t in texts], len(phrases)
        self._automaton = SuffixAutomaton(texts)
        # A name belongs to the state that its words lead to, and can also end a longer run.
        self._names: list[set[int]] = [set() for _ in self._automaton.link]
        for number in range(self._phrases):
            *_, (_, state, _) = self._automaton.runs(texts[number])
            self._names[state].add(number)
        for state in sorted(range(1, len(self._names)), key=lambda s: self._automaton.length[s]):
            self._names[state] |= self._names[self._automaton.link[state]]

    def scan(self, text: str | None) -> dict:
        """n_words, the licence names' labels and starts, and covered spans as (label, first, last word, share)."""
        words = license_words(text)
        names, runs = [], []
        for place, state, length in self._automaton.runs(words):
            names += [(place - self._sizes[n] + 1, self._labels[n]) for n in self._names[state] if self._sizes[n] <= length]
            if length >= LEAST_RUN:
                if runs and runs[-1][0] == place - 1 and runs[-1][2] == length - 1:
                    runs.pop()
                runs.append((place, state, length))
        return {"n_words": len(words), "names": names, "spans": self._spans(runs)}

    def _spans(self, runs: list[tuple[int, int, int]]) -> list[tuple[str, int, int, float]]:
        done, open_spans = [], {}  # by notice: first word, last word, place in the notice, words covered
        for place, state, length in runs:
            for number, at in self._automaton.ends[state]:
                if number < self._phrases:
                    continue
                first, last, there, covered = open_spans.get(number, (0, -1, -1, 0))
                own = min(length, place - last, at - there)
                if covered and own > 0 and place - last - own <= MOST_GAP and at - there - own <= MOST_GAP:
                    open_spans[number] = first, place, at, covered + own
                elif not covered or place - length >= last:
                    if covered:
                        done.append((number, first, last, covered))
                    open_spans[number] = place - length + 1, place, at, length
        done += [(n, first, last, covered) for n, (first, last, _, covered) in open_spans.items()]
        return [(self._labels[n], first, last, covered / self._sizes[n]) for n, first, last, covered in done]


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Every document's licence names and notices.

    Columns: doc_id, n_words, names (array of label and start word, from 0), notices
    (array of label, first and last word, and share of the notice covered). Null and
    empty texts have none. Repeated rows each get a row.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch["text"]]
            names = [[{"label": label, "start": start} for start, label in f["names"]] for f in found]
            notices = [[{"label": s[0], "first": s[1], "last": s[2], "share": s[3]} for s in f["spans"] if s[3] >= LEAST_COVER] for f in found]
            kinds = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64())])), pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))
            columns = [batch["doc_id"], pa.array([f["n_words"] for f in found], pa.int64()), pa.array(names, kinds[0]), pa.array(notices, kinds[1])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "names", "notices"])

    made = "doc_id long, n_words long, names array<struct<label:string,start:long>>, notices array<struct<label:string,first:long,last:long,share:double>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(scan, made)
