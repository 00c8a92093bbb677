"""Count the tokens of texts without making them, by a finite-state machine.

A byte-pair vocabulary is compiled into a deterministic transducer over bytes. Its
state holds the places in the last few characters where a token could still begin,
each with the token before it; a transition also says how many tokens became certain.
States and transitions are worked out when a text first needs them.

Texts are cut into chunks of a fixed length, whatever stands there. A chunk's map, from
the state it is entered in to the state it is left in and the tokens between, has two
parts: a head that depends on the entry, up to the first place that no token spans, and a
tail that doesn't. Composing two maps joins what lies between their tails. So all
tails run side by side, a prefix scan over the chunks finds what lies between them, and
these runs follow side by side as well.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Bytes of a chunk; bytes of text that are counted at once (a longer text is taken alone).
CHUNK = 512
SLICE = 1 << 23
#: States that a task keeps from one slice to the next; each takes 1 KB.
KEPT_STATES = 1 << 17

_SPACE = "▁"
#: Fewer stretches than this are followed one by one. Contexts are compared if so many tokens may follow at most.
_FEW = 24
_MANY = 8
_PROBE = " One two'll  THREE,four\n\n 5 67\t<s>#ab <x> éété ▁▁x中文 \U0001f600\x00   aaaaaaaaaaaaa" + " " * 33 + "end. "


class TokenCounter:
    """Counts tokens with a vocabulary of pieces and scores.

    Neighbours with the highest-scored joint piece merge first, the leftmost of equals. A
    character that is no piece counts as its bytes. Spaces are the piece character
    U+2581, and one stands before each text.
    """

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._tokens = {piece for piece in scores if len(self._merges(piece)[0]) == 1}
        self._under: dict[str, list[str]] = {}
        for token in self._tokens:
            for k in range(1, len(token)):
                self._under.setdefault(token[:k], []).append(token)
        self._pairs = {piece[k : k + 2] for piece in scores for k in range(len(piece) - 1)}
        joined = np.zeros((256, 256), bool)
        for pair in self._pairs:
            for way in {pair, pair.replace(_SPACE, " ")}:
                for a, b in zip(way[0].encode()[-1:], way[1].encode()[:1], strict=True):
                    joined[a, b] = True
        for mark in (0x20, _SPACE.encode()[0]):
            joined[:, mark] |= joined[:, 0x20] | joined[:, _SPACE.encode()[0]]
        for mark in (0x20, _SPACE.encode()[-1]):
            joined[mark] |= joined[0x20] | joined[_SPACE.encode()[-1]]
        joined[:, 0x80:0xC0] = True
        self._joined = joined.ravel()
        self._steps = lru_cache(1 << 16)(lambda token: self._merges(token)[1])
        self._fits = lru_cache(1 << 18)(self._follows)
        self._contexts = lru_cache(1 << 18)(self._context)
        self._forget()

    def _forget(self) -> None:
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._alike: dict[tuple, str] = {}
        self._contexts.cache_clear()
        self._next = np.full(1 << 20, -1, np.int32)  # state and byte to next state and tokens
        self._rest = np.zeros(1 << 12, np.int32)  # tokens still open if the text ends here
        self._fresh = self._number((b"", (("", "", 0),)))
        self._begin = self._next_of(self._fresh, 0x20)[0]

    def _merges(self, text: str) -> tuple[list[str], list[tuple]]:
        """The tokens of `text`, and each merge on the way: score, and what then stands first and last."""
        parts, steps = list(text), [(math.inf, text[0], text[-1])]
        while True:
            scored = [(-self._scores[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self._scores]
            if not scored:
                return parts, steps
            score, at = min(scored)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            steps.append((-score, parts[0], parts[-1]))

    def _follows(self, before: str, token: str) -> bool:
        """Whether `token` is one after the token `before`: then the two stand so in any text.

        They merge by themselves, best first, unless what meets at the border merges sooner.
        """
        left, right = self._steps(before), self._steps(token)
        i = j = 0
        while True:
            next_left = left[i + 1][0] if i + 1 < len(left) else -math.inf
            next_right = right[j + 1][0] if j + 1 < len(right) else -math.inf
            across = self._scores.get(left[i][2] + right[j][1])
            if across is not None and across > next_left and across >= next_right:
                return False
            if next_left == next_right == -math.inf:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def _context(self, since: str, before: str) -> str | None:
        """One of the tokens that allow the same tokens from `since` on as `before` does.

        Empty if all are allowed, None if none is.
        """
        tokens = self._under[since]
        if not before or len(tokens) > _MANY:
            return before
        allowed = tuple(t for t in tokens if self._fits(before, t))
        if len(allowed) in (0, len(tokens)):
            return "" if allowed else None
        return self._alike.setdefault((since, allowed), before)

    def _number(self, state: tuple) -> int:
        number = self._numbers.get(state)
        if number is None:
            number = self._numbers[state] = len(self._states)
            self._states.append(state)
            if number >= len(self._rest):
                self._rest = np.concatenate([self._rest, np.zeros_like(self._rest)])
                self._next = np.concatenate([self._next, np.full_like(self._next, -1)])
            self._rest[number] = state[1][-1][2]
        return number

    def _next_of(self, number: int, byte: int) -> tuple[int, int]:
        """The state after one more byte, and the tokens that became certain."""
        found = int(self._next[number << 8 | byte])
        if found < 0:
            begun, places = self._states[number]
            begun += bytes([byte])
            whole = byte < 0x80 or len(begun) == (2 if begun[0] < 0xE0 else 3 if begun[0] < 0xF0 else 4)
            state, sure = self._after(places, begun.decode()) if whole else ((begun, places), 0)
            found = self._number(state) << 8 | sure
            self._next[number << 8 | byte] = found
        return found >> 8, found & 255

    def _after(self, places: tuple, char: str) -> tuple[tuple, int]:
        if char == " ":
            char = _SPACE
        # Each place: text since it, the token before it, and tokens up to it.
        longer = []
        for since, before, count in places:
            if not since and before and before[-1] + char not in self._pairs:
                before = ""
            longer.append((since + char, before, count))
        known = [p for p in longer if p[0] in self._tokens and (not p[1] or self._fits(p[1], p[0]))]
        last, _, count = known[0] if known else longer[-1]
        count += 1 if known else len(char.encode())
        open_places = [(s, self._contexts(s, b), n) for s, b, n in longer if s in self._under]
        after = [p for p in open_places if p[1] is not None] + [("", last, count)]
        sure = min(p[2] for p in after)
        return (b"", tuple((s, b, n - sure) for s, b, n in after)), sure

    def _walk(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run all stretches side by side, each from its state: their last states and tokens."""
        order = np.argsort(starts - ends, kind="stable")
        at, state, count = starts[order], states[order].astype(np.int64), np.zeros(len(order), np.int64)
        lengths = (ends - starts)[order]
        running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
        for step, n in enumerate(running):
            if n < _FEW:
                for k in range(n):
                    now, total = int(state[k]), 0
                    for byte in text[at[k] + step : at[k] + lengths[k]].tobytes():
                        now, sure = self._next_of(now, byte)
                        total += sure
                    state[k], count[k] = now, count[k] + total
                break
            key = (state[:n] << 8) + text[at[:n] + step]
            found = self._next[key]
            if found.min() < 0:
                for new in np.unique(key[found < 0]):
                    self._next_of(int(new) >> 8, int(new) & 255)
                found = self._next[key]
            state[:n] = found >> 8
            count[:n] += found & 255
        last, total = np.empty_like(state), np.empty_like(count)
        last[order], total[order] = state, count
        return last, total

    def count(self, text: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each text; `text` holds the bytes of all, `ends` where each one ends."""
        if len(self._states) > KEPT_STATES:
            self._forget()
        begins = np.concatenate([[0], ends[:-1]])
        chunks = -(-(ends - begins) // CHUNK)
        doc = np.repeat(np.arange(len(ends)), chunks)
        place = np.arange(len(doc)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        start = begins[doc] + place * CHUNK
        end = np.minimum(start + CHUNK, ends[doc])
        # A tail begins where no token can span; a text's first chunk is all tail.
        breaks = 1 + np.flatnonzero(~self._joined[(text[:-1].astype(np.int32) << 8) + text[1:]])
        tail = np.append(breaks, len(text))[np.searchsorted(breaks, start)]
        tail = np.where(place == 0, start, tail)
        own = np.flatnonzero(tail < end)
        doc, tail, end = doc[own], tail[own], end[own]
        entered = np.where(place[own] == 0, self._begin, self._fresh)
        left, counts = self._walk(text, tail, end, entered)
        # Chunks without a tail fall between those that have one.
        following = np.where(np.append(doc[1:], -1) == doc, np.append(tail[1:], 0), ends[doc])
        left, between = self._walk(text, end, following, left)
        total = np.zeros(len(ends), np.int64)
        np.add.at(total, doc, counts + between + self._rest[left])
        return total

    def count_array(self, texts: pa.Array) -> pa.Array:
        """Tokens of each text of an Arrow string array; null and empty texts have none."""
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data or b"", np.uint8)
        found, at = [], 0
        while at < len(texts):
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE, side="right")) - 1)
            found.append(self.count(raw[offsets[at] : offsets[upto]], offsets[at + 1 : upto + 1] - offsets[at]))
            at = upto
        return pa.array(np.concatenate(found) if found else [], pa.int64())


def read_scores(path: str) -> dict[str, float]:
    """Pieces and scores of a sentencepiece byte-pair model.

    Raises ValueError if the model prepares or splits text in a way that the counter doesn't know.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda k: model.IsControl(k) or model.IsUnknown(k) or model.IsByte(k)
    scores = {model.IdToPiece(k): model.GetScore(k) for k in range(model.GetPieceSize()) if not special(k)}
    if TokenCounter(scores).count_array(pa.array([_PROBE])).to_pylist() != [len(model.encode(_PROBE))]:
        raise ValueError("not a byte-pair model with plain text preparation and byte fallback")
    return scores


_counters: dict[int, TokenCounter] = {}


def token_counts(spark: SparkSession, text: Column, model: str) -> Column:
    """Tokens of each whole text, as the sentencepiece model file at `model` would make them.

    No begin, end or other special tokens are added, and their names in a text are plain
    text. Null and empty texts have 0.
    """
    shared = spark.sparkContext.broadcast(read_scores(model))

    @F.arrow_udf("long")
    def of_texts(texts: pa.Array) -> pa.Array:
        key = len(shared.value), hash(frozenset(shared.value.items()))
        if key not in _counters:
            _counters.clear()
            _counters[key] = TokenCounter(shared.value)
        return _counters[key].count_array(texts)

    return of_texts(text)
