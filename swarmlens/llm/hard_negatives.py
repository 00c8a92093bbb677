"""Mine hard negatives: vectors of another label that score nearly as high as a positive.

Scores are exact inner products of whole numbers, by lookups instead of products (the
method of the Four Russians). A vector is stored as bit planes: for each bit of its
components and each eight dimensions, one byte. For an anchor, a table holds the sum of
every subset of its components in those eight dimensions. The byte picks its subset's sum,
and the planes' sums are added up with shifts.

Anchors are a chosen part of all rows. They are taken in blocks of bounded size, each
shared with all tasks; a task keeps only the best of its rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.plans.storage import checkpointed

POSITIVES = 5
NEGATIVES = 3
#: Least and largest percentage of its positive's score that a negative has.
SCORE_RANGE = (50, 95)
#: A component counts as the whole number below it times this.
UNITS = 256

#: Anchors of one pass on average, pairs that a task scores in a pass, and anchors and rows scored at once.
BLOCK_ANCHORS = 4096
TASK_PAIRS = 4_000_000
_STEP_ANCHORS, _STEP_ROWS = 128, 2048
_NONE = np.iinfo(np.int64).min


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of whole numbers as bytes (row, plane, eight dimensions); the last plane holds the signs."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def subset_sums(values: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """For each eight dimensions, a table of the sum of every subset of them: (eight, subset, row)."""
    eights = -(-values.shape[1] // 8)
    padded = np.zeros((eights * 8, len(values)), dtype)
    padded[: values.shape[1]] = values.T
    sums = np.zeros((eights, 256, len(values)), dtype)
    for k in range(8):
        sums[:, 1 << k : 2 << k] = sums[:, : 1 << k] + padded[k::8][:, None]
    return sums


def inner_products(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner product of each row of bit planes with each row of subset sums."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    for plane in range(planes.shape[1] - 1, -1, -1):
        for eight in range(planes.shape[2]):
            total += sums[eight].take(planes[:, plane, eight], axis=0)
        if plane == planes.shape[1] - 1:
            np.negative(total, out=total)
        if plane:
            total <<= 1
    return total


@dataclass
class Anchors:
    """One block of anchors; `limits` has the scores of each one's positives, if they are known."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    limits: np.ndarray | None = None


class _Best:
    """The best rows seen so far for each anchor and slot: higher scores first, then smaller ids."""

    def __init__(self, anchors: int, slots: int, most: int):
        self.scores = np.full((anchors, slots, most), _NONE)
        self.ids = np.full((anchors, slots, most), np.iinfo(np.int64).max)

    def add(self, anchors: np.ndarray, slot: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores (anchor, row), _NONE for rows that don't count; `ids` ascend."""
        most = self.scores.shape[2]
        least = self.scores[anchors, slot, -1]
        some = np.flatnonzero((scores >= least[:, None]).any(axis=1) & (scores.max(axis=1, initial=_NONE) > _NONE))
        for k in some:
            own = np.flatnonzero((scores[k] >= least[k]) & (scores[k] > _NONE))
            if len(own) > most:
                bar = np.partition(scores[k, own], len(own) - most)[len(own) - most]
                above = own[scores[k, own] > bar]
                own = np.concatenate([above, own[scores[k, own] == bar][: most - len(above)]])
            anchor = anchors[k]
            s = np.concatenate([self.scores[anchor, slot], scores[k, own]])
            i = np.concatenate([self.ids[anchor, slot], ids[own]])
            first = np.lexsort((i, ~s))[:most]
            self.scores[anchor, slot], self.ids[anchor, slot] = s[first], i[first]


def _search(rows: DataFrame, anchors: Anchors, planes: int, small: bool, slots: int, most: int, wanted: Callable) -> DataFrame:
    """The best rows for each anchor and slot: anchor_id, slot, vec_id and score.

    `wanted` gives, for some anchors and rows with their scores, each slot's scores with _NONE for rows that don't count.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    dtype = np.int32 if small else np.int64

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        best = _Best(len(block.ids), slots, most)
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            packed = np.frombuffer(b"".join(batch["planes"].to_pylist()), np.uint8).reshape(len(ids), planes, -1)
            order = np.argsort(ids, kind="stable")
            for at in range(0, len(block.ids), _STEP_ANCHORS):
                some = np.arange(at, min(at + _STEP_ANCHORS, len(block.ids)))
                sums = subset_sums(block.values[some], dtype)
                for start in range(0, len(order), _STEP_ROWS):
                    own = order[start : start + _STEP_ROWS]
                    scores = inner_products(packed[own], sums).T.astype(np.int64)
                    for slot, counted in enumerate(wanted(block, some, scores, ids[own], labels[own])):
                        best.add(some, slot, counted, ids[own])
        anchor, slot, place = np.nonzero(best.scores > _NONE)
        found = [block.ids[anchor], slot, best.ids[anchor, slot, place], best.scores[anchor, slot, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in found], ["anchor_id", "slot", "vec_id", "score"])

    found = rows.select("vec_id", "label", "planes").mapInArrow(work, "anchor_id long, slot long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= most)


def _positives(block: Anchors, some: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    yield np.where((block.labels[some][:, None] == labels) & (block.ids[some][:, None] != ids), scores, _NONE)


def _negatives(block: Anchors, some: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    other = block.labels[some][:, None] != labels
    for slot in range(block.limits.shape[1]):
        limit = block.limits[some, slot][:, None]
        low, high = -(-SCORE_RANGE[0] * limit // 100), SCORE_RANGE[1] * limit // 100
        yield np.where(other & (scores >= low) & (scores <= high) & (limit > _NONE), scores, _NONE)


def hard_negatives(rows: DataFrame, anchor: Column) -> DataFrame:
    """For each anchor and each of its POSITIVES best rows of the same label, up to NEGATIVES rows of other labels.

    `rows` has vec_id, label and embedding; `anchor` tells from vec_id which rows are
    anchors. Rows count only with an id, a label and a vector of finite numbers. Of rows
    with the same vec_id, the one with the smallest label, then vector, counts. Dimensions that a
    vector lacks are 0. Higher scores come first, then smaller ids. Negatives score
    SCORE_RANGE percent of their positive. Columns: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score. Scores are 64-bit numbers.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * UNITS))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    usable = usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), whole.alias("values"))
    largest = lambda f: F.max(f(F.transform("values", lambda v: F.greatest(v, -v - 1))))
    n, n_anchors, width, top = usable.agg(F.count("*"), F.count_if(anchor), F.max(F.size("values")), largest(F.array_max)).first()
    planes, width = int(top or 0).bit_length() + 1, max(width or 0, 1)
    small = width << (2 * planes) < 1 << 31

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.zeros((batch.num_rows, width), np.int64)
            for k, own in enumerate(batch["values"]):
                values[k, : len(own)] = own.values.to_numpy()
            packed = [p.tobytes() for p in bit_planes(values, planes)]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(packed, pa.binary())], ["vec_id", "label", "planes"])

    tasks = math.ceil(n * min(n_anchors, BLOCK_ANCHORS) / TASK_PAIRS) + 1
    one_each = usable.repartition(tasks, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "values")).alias("row")).select("vec_id", "row.*")
    stored = checkpointed(one_each.mapInArrow(pack, "vec_id long, label long, planes binary"))
    blocks = math.ceil(n_anchors / BLOCK_ANCHORS)
    of_block = lambda k: one_each.where(anchor & (F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))) == k))
    return reduce(DataFrame.union, [_of_anchors(stored, of_block(k), planes, width, small) for k in range(max(blocks, 1))])


def _of_anchors(rows: DataFrame, chosen: DataFrame, planes: int, width: int, small: bool) -> DataFrame:
    """Hard negatives for one block of anchors."""
    block = chosen.toArrow()
    values = np.zeros((len(block), width), np.int64)
    for k, own in enumerate(block["values"]):
        values[k, : len(own)] = own.values.to_numpy()
    anchors = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), values)
    positives = checkpointed(_search(rows, anchors, planes, small, 1, POSITIVES, _positives))
    known = positives.select("anchor_id", "place", "score").toArrow()
    anchors.limits = np.full((len(block), POSITIVES), _NONE)
    row_of = {anchor: k for k, anchor in enumerate(anchors.ids.tolist())}
    anchors.limits[[row_of[a] for a in known["anchor_id"].to_pylist()], known["place"].to_numpy() - 1] = known["score"].to_numpy()
    negatives = _search(rows, anchors, planes, small, POSITIVES, NEGATIVES, _negatives)
    of = positives.select("anchor_id", (F.col("place") - 1).alias("slot"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return checkpointed(negatives.join(of, ["anchor_id", "slot"])).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
