"""Daily report, clean event table, file guards and classifier report on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import Row

from swarmlens.operators import classifier
from swarmlens.operators.enrich import complete_rows
from swarmlens.plans import batch, classifier_run, clean_events, ingest
from swarmlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from swarmlens.sources import landed, tables

HEADER = ",".join(EVENT_COLUMNS)


def landed_file(path, day, *lines):
    content = "\n".join(lines).encode("cp1251")
    return Row(path=path, modification_time=dt.datetime(2026, 3, day, 12), length=len(content), content=bytearray(content))


def test_daily_report_counts_resent_files_once(spark):
    first = [HEADER, "1,zone_processed,3,10,1,1,80,WORKED,0,1", "2,drone_disabled,3,-1,1,1,60,DISABLED,0,2"]
    files = [
        landed_file("/a", 1, *first),
        landed_file("/b", 2, *first),
        landed_file("/c", 2, HEADER, "3,zone_processed,4,10,1,1,,WORKED,0,3", "4,zone_processed,4,11,1,1,50,WORKED,0,4"),
        landed_file("/d", 3),
    ]
    rows = landed.daily_fleet_report(spark.createDataFrame(files)).orderBy("landing_date").collect()
    assert [tuple(r)[1:] for r in rows] == [(1, 0, 2, 1, 1, 70.0, 1, 1), (2, 1, 2, 1, 0, 50.0, 2, 2), (1, 0, 0, 0, 0, None, 0, 2)]


def test_clean_events(spark, tmp_path):
    good = (1.0, "zone_claimed", 1, 5, 1.0, 1.0, 50.0, "CLAIMING", 0, 1.0)
    change = lambda at, value: good[:at] + (value,) + good[at + 1 :]
    rows = [good, good, change(1, " Zone_Claimed\r\n"), change(6, float("nan")), change(6, 101.0), change(7, "lost"), change(9, 2.0), change(0, None)]
    clean = clean_events.store_clean_events(spark, spark.createDataFrame(rows, EVENT_SCHEMA), str(tmp_path))
    assert set(map(tuple, clean.collect())) == {good, change(6, None), change(0, None)} and clean.count() == 3
    again = clean_events.store_clean_events(spark, clean, str(tmp_path))
    assert set(map(tuple, again.collect())) == set(map(tuple, clean.collect()))


def test_inferred_load_keeps_all_columns_after_a_short_first_line(spark, tmp_path):
    files = spark.createDataFrame([landed_file("/a", 1, HEADER, "1,zone_claimed,3,7", "2.5,zone_claimed,3,10,1,2,80,WORKED,0,2")])
    got = ingest.load_inferred(spark, files, str(tmp_path))
    assert {f.name: f.dataType.simpleString() for f in got.schema}["timestamp"] == "double"
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0])[1] == (2.5, "zone_claimed", 3, 10, 1, 2, 80, "WORKED", 0, 2)


def test_missing_report_file_is_an_error(spark, tmp_path):
    (tmp_path / "drone_report" / "v=000001" / "report").mkdir(parents=True)
    (tmp_path / "drone_report" / "v=000001" / "_COMMITTED").write_text("1")
    with pytest.raises(FileNotFoundError):
        batch.report_file(spark, str(tmp_path), "drone_report")


def test_classifier_report_adds_up(spark, sf001):
    model = classifier.EventClassifier(tables.events(spark, sf001), num_trees=3)
    rows, whole = model.report().orderBy("label_index").collect(), model.accuracy().first()
    assert [r.label_index for r in rows] == list(range(len(rows)))
    assert sum(r.test_rows for r in rows) == sum(r.predicted_rows for r in rows) == whole.test_rows
    assert sum(r.correct_rows for r in rows) / whole.test_rows == pytest.approx(whole.accuracy)
    model.unpersist()


def test_training_run_stores_its_label_mapping(spark, sf001, tmp_path):
    assert classifier_run.stored_labels(spark, str(tmp_path)) is None
    events = tables.events(spark, sf001)
    row = classifier_run.run_training(spark, events, str(tmp_path), num_trees=2, max_depth=3).first()
    clean = complete_rows(events)
    assert row.train_rows + row.test_rows == clean.count()
    labels = {r.predicted_event_type: r.prediction for r in classifier_run.stored_labels(spark, str(tmp_path)).collect()}
    counts = {r.event_type: r["count"] for r in clean.groupBy("event_type").count().collect()}
    ranked = sorted(counts, key=lambda kind: (-counts[kind], kind))
    assert labels == {kind: float(i) for i, kind in enumerate(ranked)}
