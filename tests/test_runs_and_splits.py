"""Panel checks, run reports and the keyed split on small landed files made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from table_rows import rows_of
from swarmlens.operators import drones
from swarmlens.plans import batch, run_history, training_set
from swarmlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from swarmlens.sources import landed, tables

HEADER = ",".join(EVENT_COLUMNS)


def landed_file(path, day, text):
    content = text.encode("cp1251")
    return Row(path=path, modification_time=dt.datetime(2026, 3, day, 12), length=len(content), content=bytearray(content))


def test_history_equals_a_run_of_each_day(spark, sf001):
    files = tables.landed_files(spark, sf001)
    history = run_history.batch_run_history(files).collect()
    days = sorted({r.run_date for r in history})
    assert days == [r[0] for r in files.select(F.to_date("modification_time").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        events = landed.parse_landed(files.where(F.to_date("modification_time") <= F.lit(day))).select(*EVENT_COLUMNS)
        own = sorted((r for r in history if r.run_date == day), key=lambda r: r.place or 0)
        assert {(r.event_rows, r.enriched_rows) for r in own} == {(events.count(),) * 2}
        assert rows_of([r[4:] for r in own if r.place], ordered=True) == rows_of(drones.leaderboard(events).collect(), ordered=True)


def test_history_of_days_without_work(spark, tmp_path):
    files = [landed_file("/a", 1, HEADER + "\n"), landed_file("/b", 2, HEADER + "\n1,zone_claimed,3,7,800,350,50,CLAIMING,0,1"), landed_file("/c", 4, "")]
    found = run_history.store_run_history(spark, spark.createDataFrame(files), str(tmp_path)).orderBy("run_date").collect()
    assert [(r.run_date.day, r.place, r.event_rows, r.drone_id) for r in found] == [(1, None, 0, None), (2, 1, 1, 3), (4, 1, 1, 3)]


def test_fleet_run_stores_its_reports(spark, sf001, tmp_path):
    assert batch.run_reports(spark, str(tmp_path)) is None
    files = tables.landed_files(spark, sf001)
    batch.run_fleet_batch(spark, files, str(tmp_path), "reports_test.events")
    counts, leaders = batch.run_reports(spark, str(tmp_path))
    n = landed.parse_landed(files).count()
    assert {tuple(r) for r in counts.collect()} == {("events", n), ("enriched events", n)}
    expected = drones.leaderboard(landed.parse_landed(files).select(*EVENT_COLUMNS)).collect()
    assert rows_of([r[1:] for r in leaders.orderBy("place").collect()], ordered=True) == rows_of(expected, ordered=True)
    assert spark.table("reports_test.events").count() == n


def test_no_row_changes_sides(spark, sf001, tmp_path):
    events = tables.events(spark, sf001).select(*EVENT_COLUMNS)
    whole = training_set.store_training_set(spark, events, str(tmp_path))
    part = training_set.store_training_set(spark, events.where("drone_id % 3 = 0").repartition(7), str(tmp_path))
    assert part.exceptAll(whole).count() == 0
    distinct = whole.distinct()
    share = distinct.where("split = 'test'").count() / distinct.count()
    assert share == pytest.approx(0.2, abs=0.02)
    assert whole.columns == [*EVENT_COLUMNS, "split"] and whole.count() > part.count() > 0


def test_split_reads_values_and_seed_only(spark):
    row = (0.0, "zone_claimed", 1, 5, 0.0, 1.0, 50.0, "CLAIMING", 0, 1.0)
    rows = spark.createDataFrame([row, (-0.0, *row[1:4], -0.0, *row[5:])], EVENT_SCHEMA)
    assert len({r[0] for r in rows.select(training_set.keyed_split()).collect()}) == 1
    many = spark.range(200).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA])
    assert many.select(training_set.keyed_split()).collect() != many.select(training_set.keyed_split(7)).collect()
