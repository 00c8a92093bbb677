"""Group spelling variants: frequent words, and the words within one edit of them.

Every word of the vocabulary generates its edits in numpy and looks them up in Bloom
filters, one for each word length, that all tasks share. A filter consists of 64-bit
blocks, so a lookup reads one number. Only edits that the filters know, a few per word,
are spelled out and shuffled to the vocabulary itself, which removes the filters' errors.

Of two words that differ in a character, the one with the smaller character looks for
the other; of two that differ in length, the longer one does. So each pair is found once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.text import ascii_lower
from swarmlens.plans.storage import checkpointed

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a variant of its most frequent neighbour if that one occurs this many times as often.
FORM_RATIO = 5
NOT_LETTERS = "[^A-Za-z\\u00C0-\\u00FF]+"

#: Bits per word of the filters, and the most bits of all filters (64 MB). With more words
#: than that allows, more edits are shuffled in vain, and the result stays the same.
BITS_PER_WORD = 16
MAX_BITS = 1 << 29
#: Words of this length or longer share the last filter.
LAST_SHARD = 64

_PLACE = np.uint64(1 << 21)
_BLOCK_BITS = 4


def letter_runs(text: Column) -> Column:
    """Maximal runs of letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z in lower case; none for null text."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_LETTERS), "")


def vocabulary(found: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n, how often it occurs, of the words in the column `word` that are long and frequent enough."""
    return found.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A hash for each character at its place; a word's hash is the exclusive or of them."""
    return _mixed(codes.astype(np.uint64) * _PLACE + at.astype(np.uint64) + np.uint64(1))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The bits that a word sets in its block."""
    return np.bitwise_or.reduce([np.uint64(1) << ((hashes >> np.uint64(6 * k)) & np.uint64(63)) for k in range(_BLOCK_BITS)])


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points of the words of each length, in parts of bounded size."""
    lengths = np.array([len(w) for w in words], np.int64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        for part in np.array_split(own, len(own) * length // 20_000 + 1):
            if len(part):
                yield part, np.frombuffer("".join(words[k] for k in part).encode("utf-32-le"), "<u4").reshape(len(part), length)


class Filters:
    """Blocked Bloom filters for words by length."""

    def __init__(self, counts: dict[int, int], most: int = MAX_BITS):
        per_word = min(BITS_PER_WORD, most / max(sum(counts.values()), 1))
        sizes = [1 + int(counts.get(length, 0) * per_word / 64) for length in range(LAST_SHARD + 1)]
        self._sizes = np.array(sizes, np.uint64)
        self._starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.blocks = np.zeros(self._starts[-1], np.uint64)

    def place(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """The block of each hash of a word of that length."""
        shard = min(length, LAST_SHARD)
        return self._starts[shard] + ((hashes >> np.uint64(24)) % self._sizes[shard]).astype(np.int64)

    def knows(self, length: int, hashes: np.ndarray) -> np.ndarray:
        bits = _bits(hashes)
        return self.blocks[self.place(length, hashes)] & bits == bits


def _filled(words: DataFrame) -> Filters:
    """Filters that know every word. Only their blocks, at most MAX_BITS, come to the driver."""
    shard = F.least(F.length("word"), F.lit(LAST_SHARD))
    filters = Filters({r[0]: r[1] for r in words.groupBy(shard.alias("shard")).count().collect()})

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch["word"].to_pylist()):
                hashes = np.bitwise_xor.reduce(_hashes(codes, np.arange(codes.shape[1])), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(filters.place(codes.shape[1], hashes)), pa.array(_bits(hashes).view(np.int64))], ["block", "bits"])

    found = words.select("word").mapInArrow(blocks, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters.blocks[found["block"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filters


def _edits(words: list[str], letters: np.ndarray, filters: Filters) -> Iterator[tuple[int, str]]:
    """Number of a word and an edit of it, for all edits that the filters know."""
    for own, codes in _by_length(words):
        length = codes.shape[1]
        at = np.arange(length)
        placed = _hashes(codes, at)
        whole = np.bitwise_xor.reduce(placed, axis=1)
        if length > 1:
            # Characters after the one left out move up by one place.
            moved = _hashes(codes[:, 1:], at[:-1])
            ahead = np.bitwise_xor.accumulate(placed, axis=1) ^ placed
            behind = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1]
            cut = ahead ^ np.concatenate([behind, np.zeros((len(own), 1), np.uint64)], axis=1)
            # Of equal neighbours, leaving out either gives the same word.
            new = np.concatenate([np.ones((len(own), 1), bool), codes[:, 1:] != codes[:, :-1]], axis=1)
            for word, k in zip(*np.nonzero(new & filters.knows(length - 1, cut)), strict=True):
                text = words[own[word]]
                yield int(own[word]), text[:k] + text[k + 1 :]
        for letter in letters:
            swapped = whole[:, None] ^ placed ^ _hashes(letter, at)
            for word, k in zip(*np.nonzero((codes < letter) & filters.knows(length, swapped)), strict=True):
                text = words[own[word]]
                yield int(own[word]), text[:k] + chr(letter) + text[k + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one character inserted, deleted or replaced.

    `words` has word (each once) and n. Columns: word, n, near, near_n; both orders are listed.
    """
    filters = words.sparkSession.sparkContext.broadcast(_filled(words))
    # The alphabet is bounded: it holds single characters only.
    letters = np.array(sorted(ord(r[0]) for r in words.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect() if r[0]), np.uint32)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = _edits(batch["word"].to_pylist(), letters, filters.value)
            own, near = list(zip(*edits, strict=True)) or ((), ())
            own = pa.array(own, pa.int64())
            yield pa.RecordBatch.from_arrays([batch["word"].take(own), batch["n"].take(own), pa.array(near, pa.string())], ["word", "n", "near"])

    likely = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    known = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = checkpointed(likely.join(known, "near").select("word", "n", "near", "near_n"))
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For every word of `words` (word, n): form, root, n_near and form_n.

    The form is the most frequent near word (ties: the smallest) if it occurs `ratio`
    times as often, else null; the root is where following the forms ends.
    """
    words = checkpointed(words)
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= ratio * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(has_form, F.col("best.near")).alias("form"), F.when(has_form, -F.col("best.n")).alias("form_n")
    )
    rows = checkpointed(rows)
    # Each turn doubles the steps that have been followed; forms are ever more frequent, so there are few.
    ways = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = checkpointed(ways.join(on, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        if not ways.where("moved").take(1):
            break
        ways = ways.select("word", "root")
    return rows.join(ways.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
