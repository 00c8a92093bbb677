"""Random forest classifier for tables with very many labels, most of them rare.

A level of all trees is grown at a time. Tasks count how many rows of each label
fall into each bin of the features tried at a node, and Spark adds the counts up
and finds the split of least Gini impurity. Only counts that occur are kept, in
training and in the leaves, so memory follows the rows of rare labels and not
the number of labels times nodes times bins.

Labels are whole numbers from 0. Any numbering gives the same forest, but it
is grown fastest if the most frequent labels have the smallest numbers.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Labels below this number are counted in arrays, the others one by one.
FREQUENT = 4
# Rows that are counted at once.
CHUNK_ROWS = 1 << 16
# The bin that no value lies above: rows at a leaf go on to its left.
LAST_BIN = 255


def _poisson_table() -> np.ndarray:
    """Draws of a Poisson distribution with mean 1 for each number of 16 bits."""
    upto = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)])
    return np.searchsorted(upto, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.uint8)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Feature arrays of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _binned(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, values[:, i]) for i, e in enumerate(edges)], axis=1).astype(np.uint8)


def _places(bins: np.ndarray, start: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], tree: int) -> np.ndarray:
    """Each row's node, counted from the left, below the `levels` of a tree. `start`: where in `bins` a row begins."""
    at = np.zeros(len(start), np.int64)
    for feature, cut in levels:
        above = bins[start + feature[tree][at]] > cut[tree][at]
        at += at
        at += above
    return at


def _bin_edges(rows: DataFrame, n_features: int, max_bins: int) -> list[np.ndarray]:
    """Upper ends of all bins but the last, per feature: every value if they are few, else quantiles."""
    value = [F.col("_x")[i] for i in range(n_features)]
    shares = [k / max_bins for k in range(1, max_bins)]
    found = rows.agg(
        *[F.approx_count_distinct(v).alias(f"n{i}") for i, v in enumerate(value)],
        *[F.percentile_approx(v, shares).alias(f"q{i}") for i, v in enumerate(value)],
    ).first()
    few = [i for i in range(n_features) if found[f"n{i}"] <= 2 * max_bins]
    values = rows.agg(F.lit(0), *[F.collect_set(value[i]).alias(f"v{i}") for i in few]).first()
    every = {i: sorted(values[f"v{i}"]) for i in few}
    return [
        np.array(every[i][:-1] if i in every and len(every[i]) <= max_bins else sorted(set(found[f"q{i}"] or [])), float)
        for i in range(n_features)
    ]


def _chunks(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Bins and labels of the rows, packed into one row per chunk. `chunk` numbers the chunks."""

    def pack(batches):
        task, number, held, size = TaskContext.get().partitionId(), 0, [], 0

        def packed():
            bins, labels = (b"".join(part) for part in zip(*held))
            return pa.RecordBatch.from_pydict({"chunk": pa.array([task << 24 | number], pa.int64()), "bins": [bins], "labels": [labels]})

        for batch in batches:
            labels = batch.column("label").to_numpy(zero_copy_only=False).astype(np.int32)
            if len(labels):
                held.append((_binned(_matrix(batch.column("_x")), edges).tobytes(), labels.tobytes()))
                size += len(labels)
            if size >= CHUNK_ROWS:
                yield packed()
                number, held, size = number + 1, [], 0
        if held:
            yield packed()

    return rows.mapInArrow(pack, "chunk long, bins binary, labels binary")


def _counts(chunks: DataFrame, seed: int, levels: list, n_features: int, max_bins: int, opened: np.ndarray, tried: np.ndarray | None) -> DataFrame:
    """node, slot, bin, label, n: drawn rows per label in each bin of the features `tried` at the open nodes.

    Each tree draws its rows with replacement, the same ones at every level. `tried` holds the
    features by tree, node and slot; without it rows are counted per node, as slot 0 and bin 0.
    Nodes of all trees are numbered through.
    """
    trees, width = opened.shape
    slots, size = (1, 1) if tried is None else (tried.shape[2], max_bins)
    draws = _poisson_table().astype(float)
    undrawn = np.count_nonzero(draws == 0)

    def entries(tree, slot, cell, label, n):
        node, at_bin = np.divmod(cell, size)
        columns = (tree * width + node, np.broadcast_to(slot, len(cell)), at_bin, label)
        arrays = [pa.array(c.astype(np.int32)) for c in columns]
        return pa.RecordBatch.from_arrays([*arrays, pa.array(n.astype(np.int64))], ["node", "slot", "bin", "label", "n"])

    def count(batches):
        frequent = np.zeros((trees, slots, width * size * FREQUENT), np.int32)
        for batch in batches:
            for chunk, bins, labels in zip(*(batch.column(c).to_pylist() for c in ("chunk", "bins", "labels"))):
                bins, labels = np.frombuffer(bins, np.uint8), np.frombuffer(labels, np.int32)
                # Bin and frequent label in one number.
                low = np.minimum(labels, FREQUENT - 1)
                coded = (bins.reshape(-1, n_features).astype(np.uint16) * FREQUENT + low[:, None].astype(np.uint16)).ravel()
                rare_entries = []
                for tree in range(trees):
                    # Two numbers of 16 bits are taken from each of 32; the lowest ones draw a row no time.
                    number = np.random.default_rng([seed, chunk, tree]).integers(0, 1 << 32, (len(labels) + 1) // 2, np.uint32)
                    number = number.astype("<u4", copy=False).view("<u2")[: len(labels)]
                    drawn = np.flatnonzero(number >= undrawn)
                    start = drawn * n_features
                    at = _places(bins, start, levels, tree)
                    if not opened[tree].all():
                        live = np.flatnonzero(opened[tree][at])
                        drawn, start, at = drawn[live], start[live], at[live]
                    label, n = labels[drawn], draws[number[drawn]]
                    rare = np.flatnonzero(label >= FREQUENT)
                    rare_n, n[rare] = n[rare], 0
                    first = at * (size * FREQUENT)
                    for slot in range(slots):
                        code = low[drawn] if tried is None else coded[start + tried[tree, :, slot][at]]
                        cell = first + code
                        frequent[tree, slot] += np.bincount(cell, n, frequent.shape[2]).astype(np.int32)
                        same = np.full(len(rare), tree), np.full(len(rare), slot)
                        rare_entries.append((*same, cell[rare] // FREQUENT, label[rare], rare_n))
                yield entries(*map(np.concatenate, zip(*rare_entries)))
        for tree in range(trees):
            for slot in range(slots):
                keys = np.flatnonzero(frequent[tree, slot])
                yield entries(tree, slot, keys // FREQUENT, keys % FREQUENT, frequent[tree, slot, keys])

    found = chunks.mapInArrow(count, "node int, slot int, bin int, label int, n long")
    # Dealt out by node once, which serves every later step.
    return found.repartition("node").groupBy("node", "slot", "bin", "label").agg(F.sum("n").alias("n"))


def _best_splits(counts: DataFrame) -> DataFrame:
    """node, slot, bin: the split of least Gini impurity, for nodes where one lowers it.

    With n rows of a label on a side, that side's impurity times its rows is its rows less the sum
    of n * n over its rows. So the sums of squares left and right of each bin are enough; each
    count changes them by what its own label gains on the left and loses on the right.
    """
    side = Window.partitionBy("node", "slot", "label")
    upto = F.sum("n").over(side.orderBy("bin"))
    total = F.sum("n").over(side)
    square = lambda c: c.cast("double") * c
    steps = counts.select("node", "slot", "bin", "n", upto.alias("upto"), total.alias("total")).select(
        "node",
        "slot",
        "bin",
        "n",
        (square(F.col("upto")) - square(F.col("upto") - F.col("n"))).alias("left"),
        (square(F.col("total") - F.col("upto") + F.col("n")) - square(F.col("total") - F.col("upto"))).alias("right"),
    )
    bins = steps.groupBy("node", "slot", "bin").agg(*[F.sum(c).alias(c) for c in ("n", "left", "right")])
    slot = Window.partitionBy("node", "slot")
    so_far = slot.orderBy("bin")
    sums = bins.select(
        "node",
        "slot",
        "bin",
        F.sum("n").over(so_far).alias("n_left"),
        F.sum("n").over(slot).alias("n"),
        F.sum("left").over(so_far).alias("left"),
        F.sum("left").over(slot).alias("all"),
        F.sum("right").over(so_far).alias("gone"),
    ).where("n_left < n")
    purer = F.expr("left / n_left + (all - gone) / (n - n_left) - all / n")
    best = F.max(F.struct(purer.alias("gain"), (-F.col("slot")).alias("slot"), (-F.col("bin")).alias("bin"), "n"))
    # A gain of less than rounding leaves is none.
    found = sums.groupBy("node").agg(best.alias("best")).where("best.gain > 1e-13 * best.n")
    return found.select("node", (-F.col("best.slot")).alias("slot"), (-F.col("best.bin")).alias("bin"))


class RandomForest:
    """A fitted forest: bin edges, the splits of each level, and the label shares of each leaf."""

    def __init__(self, edges: list[np.ndarray], levels: list, leaves: np.ndarray, labels: np.ndarray, n: np.ndarray, trees: int):
        self.edges, self.levels, self.trees = edges, levels, trees
        count = trees << len(levels)
        order = np.lexsort((labels, leaves))
        leaves, self.labels = leaves[order], labels[order]
        self.shares = n[order] / np.bincount(leaves, n[order], count)[leaves]
        self.first = np.searchsorted(leaves, np.arange(count + 1))
        # The frequent labels' shares, and the largest share of any other label.
        self.frequent, self.most_rare = np.zeros((count, FREQUENT)), np.zeros(count)
        low = self.labels < FREQUENT
        self.frequent[leaves[low], self.labels[low]] = self.shares[low]
        np.maximum.at(self.most_rare, leaves[~low], self.shares[~low])

    def predict(self, values: np.ndarray) -> np.ndarray:
        """The label with the largest sum of shares over all trees, the smallest of equal ones."""
        bins = _binned(values, self.edges)
        start = np.arange(len(bins)) * bins.shape[1]
        leaf = [(tree << len(self.levels)) + _places(bins.ravel(), start, self.levels, tree) for tree in range(self.trees)]
        votes = sum(self.frequent[at] for at in leaf)
        out = votes.argmax(axis=1)
        # Only where the other labels could win together are they added up one by one.
        unsure = np.flatnonzero(sum(self.most_rare[at] for at in leaf) > votes.max(axis=1) - 1e-9)
        for row in unsure:
            spans = [slice(self.first[at[row]], self.first[at[row] + 1]) for at in leaf]
            labels, which = np.unique(np.concatenate([self.labels[s] for s in spans]), return_inverse=True)
            if len(labels):
                out[row] = labels[np.bincount(which, np.concatenate([self.shares[s] for s in spans])).argmax()]
        return out.astype(np.float64)

    def transform(self, rows: DataFrame) -> DataFrame:
        """`rows` with the label predicted from their array `features`, as `prediction`."""
        predict = F.arrow_udf(lambda x: pa.array(self.predict(_matrix(x)) if len(x) else [], pa.float64()), "double")
        return rows.withColumn("prediction", predict("features"))


def fit_forest(train: DataFrame, n_features: int, num_trees: int, max_depth: int, max_bins: int, seed: int) -> RandomForest:
    """Random forest predicting `label` from `features`, an array of doubles.

    Every tree draws as many rows as there are, with replacement, and tries the square root
    of the number of features, rounded up, at each node.
    """
    rows = train.select(F.col("label").cast("int").alias("label"), F.col("features").alias("_x"))
    edges = _bin_edges(rows, n_features, max_bins)
    # Dealt out evenly, as every level reads them. Counts of one task's chunks are added up before they are shuffled.
    chunks = _chunks(rows, edges).repartition(2 * train.sparkSession.sparkContext.defaultParallelism).persist()
    random, levels, opened = np.random.default_rng(seed), [], np.ones((num_trees, 1), bool)
    for _ in range(max_depth):
        width = opened.shape[1]
        tried = random.random((num_trees, width, n_features)).argsort(axis=2)[:, :, : math.ceil(math.sqrt(n_features))]
        found = _best_splits(_counts(chunks, seed, levels, n_features, max_bins, opened, tried)).toPandas()
        if found.empty:
            break
        tree, node = np.divmod(found["node"].to_numpy(), width)
        feature, cut = np.zeros((num_trees, width), np.int64), np.full((num_trees, width), LAST_BIN, np.uint8)
        feature[tree, node], cut[tree, node] = tried[tree, node, found["slot"]], found["bin"]
        levels.append((feature, cut))
        opened = np.repeat(cut < LAST_BIN, 2, axis=1)
    every = np.ones((num_trees, 1 << len(levels)), bool)
    leaves = _counts(chunks, seed, levels, n_features, max_bins, every, None).toPandas()
    chunks.unpersist()
    return RandomForest(edges, levels, *(leaves[c].to_numpy() for c in ("node", "label", "n")), num_trees)
