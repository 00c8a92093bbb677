"""A small hand-made event table whose rows sit on every threshold."""

import pytest
from pyspark.sql import Row

from swarmlens.operators import drones, enrich, geofence, panels, zones
from swarmlens.schema import EVENT_SCHEMA, FIELD_POLYGON

# Made-up events: distances 199/200/400/401, batteries 29.5/30/70/70.5, throughputs 1, 2 and 5,
# mean batteries of exactly 50 and 80, a zero duration, a doubly claimed zone, a point on the
# field's edge, and NULL positions, battery and drone.
ROWS = [
    (0, "zone_discovered", -1, 1, 800, 350, 100, "SCOUT", 0, 0),
    (10, "zone_claimed", 1, 1, 800, 350, 90, "CLAIMING", 0, 10),
    (15, "zone_processed", 1, 1, 800, 350, 70, "WORKED", 0, 15),
    (20, "zone_claimed", 1, 2, 1000, 350, 70.5, "CLAIMING", 1, 20),
    (23, "zone_processed", 1, 2, 1000, 350, 30, "PAINTED", 1, 23),
    (30, "zone_claimed", 2, 3, 400, 350, 50, "CLAIMING", 0, 30),
    (30, "zone_processed", 2, 3, 400, 350, 29.5, "WORKED", 0, 30),
    (5, "zone_discovered", -1, 4, 399, 350, 100, "SCOUT", 0, 5),
    (40, "zone_claimed", 2, 5, 999, 350, 85, "CLAIMING", 0, 40),
    (42, "zone_claimed", 3, 5, 999, 350, 80, "CLAIMING", 0, 42),
    (48, "zone_processed", 3, 5, 999, 350, 100, "WORKED", 0, 48),
    (50, "zone_claimed", 3, 6, 800, 200, None, "CLAIMING", 0, 50),
    (54, "zone_processed", 3, 6, 800, 200, 60, "WORKED", 0, 54),
    (60, "zone_processed", 1, 7, None, None, 74.5, "WORKED", 0, 60),
    (61, "zone_processed", 1, 7, None, None, 10, "WORKED", 0, 61),
    (62, "zone_processed", 1, 7, None, None, 5, "WORKED", 0, 62),
    (70, "drone_disabled", 2, -1, 800, 650, 10, "DISABLED", 0, 70),
    (80, "zone_claimed", None, 8, 800, 400, 55, "CLAIMING", 0, 80),
]


@pytest.fixture(scope="module")
def events(spark):
    typed = []
    for r in ROWS:
        typed.append(
            tuple(
                None if v is None else (float(v) if f.dataType.typeName() == "double" else v)
                for v, f in zip(r, EVENT_SCHEMA)
            )
        )
    return spark.createDataFrame(typed, EVENT_SCHEMA)


def test_counts_and_distribution(events):
    k = panels.event_kpis(events).first()
    assert (k.total_events, k.unique_drones, k.total_label) == (18, 4, "18")
    dist = {r.event_type: r["count"] for r in panels.event_type_distribution(events).collect()}
    assert dist == {"zone_processed": 8, "zone_claimed": 7, "zone_discovered": 2, "drone_disabled": 1}


def test_enrichment_classes_and_counts(events):
    enriched = enrich.enrich(events)
    assert enriched.count() == 18
    pri = {r[0]: r[1] for r in enriched.groupBy("zone_priority_class").count().collect()}
    assert pri == {"High": 9, "Medium": 5, "Low": 4}
    bat = {r[0]: r[1] for r in enriched.groupBy("battery_status").count().collect()}
    assert bat == {"High": 8, "Medium": 5, "Critical": 5}
    per_drone = {r.drone_id: r.processed_zones for r in enrich.processed_counts(events).collect()}
    assert per_drone == {1: 5, 2: 1, 3: 2, -1: 0, None: 0}


def test_tiers_and_priority_means(events):
    tiers = {r.drone_id: (r.avg_battery, r.battery_tier) for r in drones.drone_battery_tiers(events).collect()}
    assert tiers == {-1: (100.0, "High"), 3: (80.0, "High"), 1: (50.0, "Medium"), 2: (43.625, "Low")}
    means = {r.zone_priority: r.avg_battery for r in panels.battery_by_priority(events).collect()}
    assert means == {"High": 80.0, "Medium": 38.0, "Low": 47.375}


def test_pairs_and_mean_duration(events):
    assert enrich.complete_rows(events).count() == 13
    durations = sorted(r.processing_duration_sec for r in zones.zone_processing_times(events).collect())
    assert durations == [3.0, 5.0, 6.0, 8.0]
    assert zones.mean_zone_processing_time(events).first()[0] == 5.5


def test_event_report_and_kpis(events):
    report = drones.event_report(events)
    assert report.count() == 8
    assert panels.report_kpis(report).first().avg_processed_zones == 2.375


def test_geofence_and_funnel(events, spark):
    fences = spark.createDataFrame(
        [Row(fence_id=1, name="field", kind="field", vertices=[Row(x=x, y=y) for x, y in FIELD_POLYGON])]
    )
    assert geofence.within_fence(events, fences, 1).count() == 12
    f = zones.zone_funnel(events).first()
    assert (f.discovered_zones, f.claimed_zones, f.processed_zones) == (2, 6, 6)
    assert f.claim_rate == 0.5
    assert f.completion_rate == pytest.approx(5 / 6)


def test_leaderboard_order_and_values(events):
    rows = [tuple(r) for r in drones.leaderboard(events).collect()]
    assert rows == [
        (1, "Highly Effective", 5, 80.0, 1),
        (3, "Effective", 2, 80.0, 2),
        (2, "Needs Optimization", 1, 85.0, 1),
        (None, "Needs Optimization", 0, 55.0, 1),
    ]
