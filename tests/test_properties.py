"""Properties over generated event tables: equivalent formulations agree, layouts do not matter."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from table_rows import rows_of
from swarmlens.functions.columns import efficiency_class, nan_to_null
from swarmlens.operators import drones, enrich, panels
from swarmlens.schema import EVENT_SCHEMA

TYPES = st.sampled_from(["zone_discovered", "zone_claimed", "zone_processed", "drone_disabled", "Zone_Claimed", None])
row = st.tuples(
    st.one_of(st.none(), st.floats(-5, 400, allow_nan=False)),
    TYPES,
    st.one_of(st.none(), st.integers(-3, 6)),
    st.one_of(st.none(), st.integers(-1, 12)),
    st.one_of(st.none(), st.sampled_from([600.0, 800.0, 950.0, 1000.0, 1201.0]), st.floats(150, 1250, allow_nan=False)),
    st.one_of(st.none(), st.sampled_from([150.0, 200.0, 350.0, 550.0]), st.floats(150, 700, allow_nan=False)),
    st.one_of(st.none(), st.just(float("nan")), st.floats(-10, 110, allow_nan=False)),
    st.sampled_from(["SCOUT", "CLAIMING", "WORKED", "PAINTED", "DISABLED", None]),
    st.one_of(st.none(), st.integers(0, 1)),
    st.one_of(st.none(), st.floats(-5, 400, allow_nan=False)),
)
tables_ = st.lists(row, min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows, parts=3):
    return spark.createDataFrame(rows, EVENT_SCHEMA).repartition(parts)


@SETTINGS
@given(tables_)
def test_enrichment_keeps_rows_and_matches_window_form(spark, rows):
    events = _df(spark, rows)
    enriched = enrich.enrich(events)
    assert enriched.count() == len(rows)
    window = events.withColumn("battery", nan_to_null("battery")).withColumn(
        "processed_zones",
        F.count_if(F.col("event_type") == "zone_processed").over(Window.partitionBy("drone_id")),
    )
    got = rows_of(enriched.select(*events.columns, "processed_zones").collect())
    assert got == rows_of(window.collect())


@SETTINGS
@given(tables_)
def test_single_pass_summary_matches_filter_then_group(spark, rows):
    events = _df(spark, rows)
    e = enrich.enrich(events).where(
        (F.col("zone_priority_class") == "High") & F.col("event_type").isin("zone_claimed", "zone_processed")
    )
    reference = e.groupBy("drone_id").agg(
        F.max("processed_zones").alias("processed_zones"),
        F.avg("battery").alias("avg_battery_during_mission"),
        F.count_distinct("zone_id").alias("unique_zones_handled"),
    ).select(
        "drone_id",
        efficiency_class("processed_zones").alias("drone_efficiency"),
        "processed_zones",
        "avg_battery_during_mission",
        "unique_zones_handled",
    )
    assert rows_of(drones.drone_summary(events).collect()) == rows_of(reference.collect())


@SETTINGS
@given(tables_)
def test_grid_counts_sum_to_located_rows_and_ignore_layout(spark, rows):
    one = panels.spatial_density(_df(spark, rows, 1))
    many = panels.spatial_density(_df(spark, rows, 5))
    located = sum(1 for r in rows if r[4] is not None and r[5] is not None)
    got = one.collect()
    assert sum(r["count"] for r in got) == located
    assert all(0 <= r.x_bin <= 59 and 0 <= r.y_bin <= 59 for r in got)
    assert rows_of(got) == rows_of(many.collect())


@SETTINGS
@given(tables_)
def test_leaderboard_is_the_head_of_the_ordered_summary(spark, rows):
    events = _df(spark, rows)
    head = drones.drone_summary(events).orderBy(*drones.leaderboard_order()).limit(10)
    assert rows_of(drones.leaderboard(events).collect(), ordered=True) == rows_of(head.collect(), ordered=True)


@SETTINGS
@given(tables_)
def test_summaries_ignore_partitioning(spark, rows):
    one, many = _df(spark, rows, 1), _df(spark, rows, 7)
    assert rows_of(drones.drone_summary(one).collect()) == rows_of(drones.drone_summary(many).collect())
    assert rows_of(enrich.processed_counts(one).collect()) == rows_of(enrich.processed_counts(many).collect())
