"""SimHash near-duplicates: 64-bit fingerprints that differ in a few bits.

Fingerprints within `most` bits are found by the generalised pigeonhole
principle. The 64 bits fall into groups, each with a threshold of its own, such
that two fingerprints within `most` bits must agree up to the threshold in some
group. Bits that tend to agree share a group, and dynamic programming picks the
thresholds with the fewest expected candidates. One side of a join lists each
fingerprint's groups, the other the values within the thresholds, and every
candidate's distance is checked. Equal fingerprints meet once, as one row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.components import component_roots
from swarmlens.llm.text import as_one
from swarmlens.plans.storage import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
_SEED = 42
_BITS = 64


def fingerprint_of(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint: a bit is 1 if over half of the text's shingle hashes have it.

    Shingles are runs of `size` words with A-Z in lower case, repeats included; a
    shorter text is one shingle, and one without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[i:] for i in range(min(size, len(words)))], strict=False)
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), _SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(_BITS, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of each text, as a signed long."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, size) for t in texts], dtype="int64")

    return of_texts(text)


def _agreement(prints: DataFrame) -> np.ndarray:
    """64 x 64 counts of fingerprints in which both bits are 1; the diagonal counts single bits."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_BITS, _BITS))
        for batch in batches:
            own = np.unpackbits(batch["print"].to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += (own.T.astype(np.float32) @ own.astype(np.float32)).astype(float)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(_BITS**2)), pa.array(total.ravel())], ["cell", "n"])

    cells = prints.mapInArrow(count, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(_BITS**2)
    for row in cells:
        out[row["cell"]] = row["n"]
    return out.reshape(_BITS, _BITS)


def _grouped(related: np.ndarray, groups: int) -> list[list[int]]:
    """Splits the bits into even groups; each starts with a free bit and takes those most related to it."""
    free, out = set(range(_BITS)), []
    for k in range(groups):
        size = len(free) // (groups - k)
        own = [max(free, key=lambda b: (related[b, list(free)].sum(), -b))]
        free.remove(own[0])
        while len(own) < size:
            own.append(max(free, key=lambda b: (related[b, own].sum(), -b)))
            free.remove(own[-1])
        out.append(sorted(own))
    return out


def _agree_within(differ: np.ndarray, most: int) -> list[float]:
    """Chance that two fingerprints differ in at most 0, 1, ... `most` bits, which differ with these chances."""
    exactly = np.array([1.0] + [0.0] * most)
    for p in differ:
        exactly = exactly * (1 - p) + np.concatenate([[0.0], exactly[:-1]]) * p
    return list(np.cumsum(exactly))


def plan_groups(together: np.ndarray, count: int, most: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """Bit groups and thresholds that miss no pair within `most` bits, at the least expected work.

    Thresholds t of the groups satisfy sum(t + 1) = most + 1: if each group
    differed in more than its t bits, more than `most` would differ in all. -1 skips a group.
    """
    count = max(count, 1)
    ones = np.diag(together) / count
    spread = np.sqrt(np.clip(ones * (1 - ones), 1e-9, None))
    related = np.abs(together / count - np.outer(ones, ones)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for groups in range(1, most + 2):
        # by_used[u]: least work of the groups so far that use up u of the most + 1 differing bits.
        by_used: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for bits in _grouped(related, groups):
            within = _agree_within(2 * ones[bits] * (1 - ones[bits]), most)
            work = {-1: 0.0} | {t: count * sum(math.comb(len(bits), k) for k in range(t + 1)) + count**2 / 2 * within[t] for t in range(most + 1)}
            grown: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, plan) in by_used.items():
                for t, more in work.items():
                    u = used + t + 1
                    if u <= most + 1 and cost + more < grown.get(u, (math.inf,))[0]:
                        grown[u] = cost + more, plan + [(bits, t)]
            by_used = grown
        best = min(best, by_used.get(most + 1, best), key=lambda x: x[0])
    return [(bits, t) for bits, t in best[1] if t >= 0]


def _long(bits: tuple[int, ...] | list[int]) -> int:
    """The signed long with these bits set."""
    value = sum(1 << b for b in bits)
    return value - (1 << _BITS) if value >> (_BITS - 1) else value


def close_pairs(prints: DataFrame, most: int = MAX_BITS) -> DataFrame:
    """All pairs a < b of the distinct fingerprints in column `print` that differ in at most `most` bits."""
    groups = plan_groups(_agreement(prints), prints.count(), most)

    def values(name: str, keys: list[tuple[int, int, int]]) -> DataFrame:
        each = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), F.lit(m).cast("long").alias("mask"), F.lit(f).cast("long").alias("flip")) for i, m, f in keys]))
        value = F.col("k.mask").bitwiseAND(F.col(name)).bitwiseXOR(F.col("k.flip"))
        return prints.select(F.col("print").alias(name), each.alias("k")).select(name, "k.part", value.alias("value"))

    index = values("b", [(i, _long(bits), 0) for i, (bits, _) in enumerate(groups)])
    probe = values("a", [(i, _long(bits), _long(c)) for i, (bits, t) in enumerate(groups) for k in range(t + 1) for c in combinations(bits, k)])
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most)
    return probe.join(index, ["part", "value"]).where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """Every row's doc_id, print (signed long), text_hash, root (a fingerprint) and component: the smallest doc_id linked to it.

    Rows are linked if their fingerprints differ in at most `most` bits, and so are
    those that others connect. Null and blank texts have fingerprint 0 and are linked
    like any other. Null doc_ids are passed over unless a component has no other.
    """
    rows = checkpointed(docs.select("doc_id", fingerprints(F.col("text"), size).alias("print"), F.xxhash64("text").alias("text_hash")))
    prints = checkpointed(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = component_roots(close_pairs(prints.select("print"), most))
    rooted = prints.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows.join(rooted.join(firsts, "root").select("print", "root", "component"), "print")


def without_near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MAX_BITS) -> DataFrame:
    """One document of each component, with the columns of `docs`: that with the smallest doc_id.

    Of several rows with that doc_id one stays.
    """
    # A doc_id may stand for several texts, so components go by their root.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    chosen = near_duplicates(docs, size, most).groupBy("root").agg(first).select("first.doc_id", "first.text_hash")
    rows = docs.select(as_one(docs), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    kept = rows.join(chosen, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("hash") == F.col("text_hash")))
    return kept.groupBy("id", "hash").agg(F.first("doc").alias("doc")).select("doc.*")
