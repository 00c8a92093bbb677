"""Classifier laws: complete disjoint split, frequency-ordered labels, accuracy."""

from pyspark.sql import functions as F

from swarmlens import jobs
from swarmlens.operators import classifier
from swarmlens.operators.enrich import complete_rows
from swarmlens.sources import tables


def test_split_is_complete_and_repeatable(spark, sf001):
    clean = complete_rows(tables.events(spark, sf001))
    a = classifier.split(clean)
    counts = {r.split: r["count"] for r in a.groupBy("split").count().collect()}
    assert sum(counts.values()) == clean.count()
    assert abs(counts["test"] / sum(counts.values()) - 0.2) <= 0.01
    b = classifier.split(clean)
    assert a.where("split = 'test'").exceptAll(b.where("split = 'test'")).count() == 0


def test_labels_follow_frequency(spark, sf001):
    idx = jobs.category_index(spark, sf001).where("column = 'event_type'").orderBy("index").collect()
    assert [r["index"] for r in idx] == list(range(len(idx)))
    assert all(a.n >= b.n for a, b in zip(idx, idx[1:]))


def test_accuracy_and_predictions(spark, sf001):
    model = classifier.EventClassifier(tables.events(spark, sf001))
    row = model.accuracy().first()
    assert row.accuracy >= 0.98
    preds = model.predict(model.test)
    assert preds.count() == row.test_rows
    labels = {r.value for r in model.index.where("column = 'event_type'").collect()}
    assert {r[0] for r in preds.select("predicted_event_type").distinct().collect()} <= labels
    agree = preds.agg(F.avg((F.col("event_type") == F.col("predicted_event_type")).cast("double"))).first()[0]
    assert agree >= 0.98
    model.unpersist()


def test_index_ranks_ties_by_value_across_partitions(spark):
    # 300 states seen once or twice each: ties run over the borders of range partitions.
    states = [f"s{i:03d}" for i in range(300)] + [f"s{i:03d}" for i in range(0, 300, 2)]
    rows = spark.createDataFrame([("e", s, 1) for s in states], "event_type string, state string, mode int")
    found = {(r.column, r.value): (r.n, r["index"]) for r in classifier.category_index(rows).collect()}
    ranked = sorted(set(states), key=lambda s: (-states.count(s), s))
    expected = {("state", s): (states.count(s), i) for i, s in enumerate(ranked)}
    assert found == expected | {("event_type", "e"): (450, 0), ("mode", "1"): (450, 0)}


def test_equal_rows_are_counted_before_they_are_taken_apart(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(classifier, "checkpointed", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    rows = spark.range(100).selectExpr("'e' AS event_type", "concat('s', id % 3) AS state", "1 AS mode")
    classifier.category_index(rows)
    above, below = plans[0].split("Generate explode")
    assert "Aggregate" in above and "Aggregate" in below


def test_index_of_no_rows_is_empty(spark):
    assert classifier.category_index(spark.createDataFrame([], "event_type string, state string, mode int")).isEmpty()
