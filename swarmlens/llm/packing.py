"""Pack tokenized documents into training sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of open
sequences, in a bit set keyed by free space. A piece goes where it leaves the
least room; if it fits nowhere, a new sequence opens, and when too many are open
the fullest one closes. Memory per task is bounded, and no row is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from swarmlens.llm.token_ids import REMEMBERED_WORDS, encoder_of, shared_model

SEQUENCE_TOKENS = 2048
#: Sequences that a task keeps open; more waste less room and hold more memory.
OPEN_SEQUENCES = 1024
END_ID = 0

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenSequences:
    """Places pieces into sequences of `room` tokens, at most `most` of them open."""

    def __init__(self, room: int, most: int = OPEN_SEQUENCES):
        self._room, self._most = room, most
        self._by_free: dict[int, list[int]] = {}
        self._spaces = 0  # bit f is set while an open sequence has f free tokens
        self._open = 0
        self.count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of 1 to `room` tokens."""
        fitting = self._spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self._open == self._most:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            free, sequence = self._room, self.count
            self.count += 1
        if free > length:
            self._by_free.setdefault(free - length, []).append(sequence)
            self._spaces |= 1 << (free - length)
            self._open += 1
        return sequence, self._room - free

    def _take(self, free: int) -> int:
        same = self._by_free[free]
        sequence = same.pop()
        if not same:
            self._spaces ^= 1 << free
        self._open -= 1
        return sequence


def _pack(batches: Iterator[pa.RecordBatch], model, room: int, most: int, with_ids: bool, remembered: int) -> Iterator[pa.RecordBatch]:
    encoder, bins = encoder_of(model, remembered), OpenSequences(room, most)
    first = TaskContext.get().partitionId() << 40
    end, size = END_ID.to_bytes(4, "little"), 4 * room
    names = [c.split()[0] for c in PIECES.split(", ")] + ["ids"] * with_ids
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = encoder.encode(text.as_py()) + end
            for piece, at in enumerate(range(0, len(ids), size)):
                own = ids[at : at + size]
                sequence, offset = bins.place(len(own) // 4)
                rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own), first + sequence, offset) + (own,) * with_ids)
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5, pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)


def pack_documents(docs: DataFrame, tokenizer: str, room: int = SEQUENCE_TOKENS, most: int = OPEN_SEQUENCES, with_ids: bool = True, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """One row for each piece of each document: where it stands, and its token ids.

    A document is its text's ids and an end id; only one longer than a sequence is
    cut, into full pieces and a rest. Null and empty texts are their end id alone.
    Repeated rows are packed each. `tokenizer` is the path of a tokenizers JSON file.
    `ids` (little-endian unsigned 32-bit) is left out unless `with_ids`. Python workers keep
    the ids of `remembered` words for later tasks; fewer take less memory and more time.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    work = partial(_pack, model=shared_model(docs.sparkSession, tokenizer), room=room, most=most, with_ids=with_ids, remembered=remembered)
    return rows.mapInArrow(work, PIECES + ", ids binary" * with_ids)
