"""The event classifier takes tables with very many event types, most of them seen once."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from swarmlens.operators import classifier, forest

# Made-up events: one in three has a type of its own, the others' type follows from their state.
EVENTS = """
    SELECT CAST(id AS DOUBLE) AS timestamp,
           CASE WHEN id % 3 = 0 THEN concat('made up ', id) WHEN id % 2 = 0 THEN 'even' ELSE 'odd' END AS event_type,
           CAST(id % 7 AS INT) AS drone_id, id % 1000 AS zone_id, CAST(id % 101 AS DOUBLE) AS x, CAST(id % 103 AS DOUBLE) AS y,
           CAST(id % 100 AS DOUBLE) AS battery, IF(id % 2 = 0, 'EVEN', 'ODD') AS state, 1 AS mode, CAST(id AS DOUBLE) AS mission_time
    FROM range(72000)
"""


@pytest.fixture(scope="module")
def many_types(spark):
    model = classifier.EventClassifier(spark.sql(EVENTS), num_trees=5)
    yield model
    model.unpersist()


def test_predictions_with_many_types(many_types):
    known = many_types.predict(many_types.test).where("event_type in ('even', 'odd')")
    assert known.agg(F.avg((F.col("event_type") == F.col("predicted_event_type")).cast("double"))).first()[0] >= 0.98


def test_splits_are_those_of_least_gini_impurity(spark):
    random = np.random.default_rng(3)
    counts = random.integers(0, 4, (6, 2, 5, 7))  # by node, slot, bin and label
    counts[5] = 0
    counts[5, :, :, 2] = 4  # one label only, so nothing to split
    rows = [(*map(int, at), int(counts[tuple(at)])) for at in np.argwhere(counts)]
    found = {r.node: (r.slot, r.bin) for r in forest._best_splits(spark.createDataFrame(rows, "node int, slot int, bin int, label int, n long")).collect()}

    def impurity(n):
        return n.sum() - (n.astype(float) ** 2).sum() / n.sum() if n.sum() else 0.0

    def after(node, slot, cut):
        return impurity(counts[node, slot, : cut + 1].sum(axis=0)) + impurity(counts[node, slot, cut + 1 :].sum(axis=0))

    gain = {(n, s, b): impurity(counts[n, s].sum(axis=0)) - after(n, s, b) for n in range(5) for s in range(2) for b in range(4)}
    assert set(found) == set(range(5))
    for node, (slot, cut) in found.items():
        assert gain[node, slot, cut] == pytest.approx(max(v for k, v in gain.items() if k[0] == node))


def test_forest_is_fitted_on_arrays_of_features(spark):
    # Made-up rows, all in one partition: the label is told by the second feature alone.
    rows = spark.range(2000, numPartitions=1).selectExpr("CAST(id % 2 AS DOUBLE) AS label", "array(CAST(id % 7 AS DOUBLE), CAST(id % 2 AS DOUBLE)) AS features")
    model = forest.fit_forest(rows, 2, num_trees=3, max_depth=2, max_bins=32, seed=1)
    assert model.transform(rows).where("prediction != label").isEmpty()


def test_votes_of_rare_labels_count():
    # Two trees without splits: label 9 has the largest sum, though never the largest share.
    leaves, labels, n = np.array([0, 0, 0, 1, 1, 1]), np.array([0, 9, 7, 1, 9, 8]), np.array([5, 4, 1, 5, 4, 1])
    model = forest.RandomForest([np.array([0.0])], [], leaves, labels, n, trees=2)
    assert model.predict(np.array([[0.0], [1.0]])).tolist() == [9.0, 9.0]


def test_accuracy_counts_every_row_with_many_types(many_types):
    row = many_types.accuracy().first()
    assert row.train_rows + row.test_rows == 72000
    # The types seen once cannot be foretold.
    assert 0.6 <= row.accuracy <= 0.7


def test_report_lists_every_one_of_many_types(many_types):
    row = many_types.report().agg(F.count("*").alias("types"), F.sum("test_rows").alias("test"), F.sum("predicted_rows").alias("predicted")).first()
    assert row.types == 24002
    assert row.test == row.predicted == many_types.test.count()


def test_scoring_new_events_with_many_types(spark, many_types):
    scored = many_types.score(spark.sql(EVENTS).where("event_type in ('even', 'odd')"))
    row = scored.agg(F.count("*").alias("n"), F.avg((F.col("event_type") == F.col("predicted_event_type")).cast("double")).alias("right")).first()
    assert row.n == 48000 and row.right >= 0.98
