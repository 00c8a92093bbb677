"""Hard negatives against scores of all pairs in plain numpy."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from swarmlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, planes string"


def expected_rows(rows, every):
    usable = {}
    for vec_id, label, vector, _ in rows:
        if None in (vec_id, label, vector) or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        row = label, [math.floor(256 * float(np.float32(x))) for x in vector]
        usable[vec_id] = min(row, usable.get(vec_id, row))
    product = lambda a, b: sum(x * y for x, y in zip(usable[a][1], usable[b][1], strict=False))
    found = set()
    for anchor in (v for v in usable if v % every == 0):
        scored = sorted((-product(anchor, v), v) for v in usable if v != anchor)
        same = [x for x in scored if usable[x[1]][0] == usable[anchor][0]]
        other = [x for x in scored if usable[x[1]][0] != usable[anchor][0]]
        for score, positive in same[:5]:
            near = [x for x in other if 50 * -score <= 100 * -x[0] <= 95 * -score][:3]
            found |= {(anchor, positive, k + 1, v, -score, -s) for k, (s, v) in enumerate(near)}
    return found


def found_rows(spark, rows, every=3):
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


def random_rows(n, dimensions, size, seed):
    chosen = random.Random(seed)
    return [(k, chosen.randrange(3), [chosen.choice([-0.3, 0.1, 0.2, 0.5, size]) for _ in range(dimensions)], "x") for k in range(n)]


@pytest.mark.parametrize(("dimensions", "size"), [(64, 0.4), (11, 3.0), (1, 1.0), (8, 90_000.0)])
def test_equals_all_pairs(spark, dimensions, size):
    rows = random_rows(150, dimensions, size, dimensions)
    expected = expected_rows(rows, 3)
    assert expected
    assert found_rows(spark, rows) == expected


def test_blocks_of_anchors_change_nothing(spark, monkeypatch):
    rows = random_rows(120, 16, 0.4, 2)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "TASK_PAIRS", 400)
    assert found_rows(spark, rows) == expected_rows(rows, 3)


def test_odd_rows(spark):
    good = random_rows(60, 8, 0.4, 4)
    odd = [(None, 1, [0.1] * 8, None), (60, None, [0.1] * 8, ""), (63, 1, None, ""), (66, 1, [0.1, None], ""), (69, 1, [math.nan] * 8, ""), (72, 2, [math.inf] * 8, ""), (75, 1, [0.5] * 3, ""), (78, 1, [], "")]
    copies = [good[0], good[3], (6, 9, [0.2] * 8, "")]
    assert found_rows(spark, good + odd + copies) == expected_rows(good + odd + copies, 3)


def test_no_rows_or_no_anchors(spark):
    assert found_rows(spark, []) == set()
    assert found_rows(spark, [(1, 1, [0.5], ""), (2, 1, [0.5], "")]) == set()


def test_bit_planes_give_exact_products():
    chosen = np.random.default_rng(1)
    a, b = chosen.integers(-500, 500, (40, 21)), chosen.integers(-500, 500, (30, 21))
    found = hard_negatives.inner_products(hard_negatives.bit_planes(a, 10), hard_negatives.subset_sums(b))
    assert (found == a @ b.T).all()
