"""Fence cells against a test of every point, and figures over pairs against the pairs themselves."""

import math
import random

import pytest
from pyspark.sql import functions as F

from swarmlens.operators import geofence, zones
from swarmlens.schema import EVENT_SCHEMA

FENCES = "fence_id long, vertices array<struct<x: double, y: double>>"


def strictly_inside(x, y, ring):
    """On no edge, and an odd number of edges to the right."""
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
        if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
            return False
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            odd = not odd
    return odd


def test_small_fences_beside_a_huge_one(spark):
    chosen = random.Random(8)
    rings = [[(-1e6, -1e6), (1e6, -1e6), (1e6, 1e6), (-1e6, 1e6)]]
    for _ in range(40):
        x, y, size = chosen.uniform(0, 100), chosen.uniform(0, 100), chosen.choice([0.5, 4, 30])
        # Corners in random order, so that many rings cross themselves.
        rings.append([(x + chosen.choice([0, 1, 2, 3]) * size, y + chosen.choice([0, 1, 2, 3]) * size) for _ in range(chosen.randint(3, 7))])
    rings.append([(0.0, 0.0), (64.0, 0.0), (64.0, 64.0), (0.0, 64.0), (0.0, 0.0)])
    corners = [c for ring in rings for c in ring]
    points = corners + [(chosen.uniform(0, 130), chosen.uniform(0, 130)) for _ in range(400)] + [(4.0 * i, 4.0 * j) for i in range(20) for j in range(20)]
    fences = spark.createDataFrame(list(enumerate(rings)), FENCES)
    found = geofence.inside_fences(spark.createDataFrame([(k, *map(float, p)) for k, p in enumerate(points)], "id long, x double, y double"), fences)
    expected = {(k, f) for k, p in enumerate(points) for f, ring in enumerate(rings) if strictly_inside(*p, ring)}
    rows = [(r.id, r.fence_id) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    cells = geofence.fence_cells(fences)
    assert cells.groupBy("fence_id").count().agg(F.max("count")).first()[0] <= (geofence.GRID_STEPS + 1) ** 2
    # Most of the huge fence's cells need no polygon test.
    assert cells.where("fence_id = 0 and _whole").count() > cells.where("fence_id = 0 and not _whole").count()


def test_fences_that_contain_nothing(spark):
    odd = [(1, None), (2, []), (3, [(0, 0), (9, 9)]), (4, [(0, 0), (9, 9), (0, 0)]), (5, [(0, 0), None, (9, 0)]), (6, [(0, 0), (None, 5), (9, 0)]), (7, [(0, 0), (math.nan, 5), (9, 0)]), (8, [(0, 0), (5, math.inf), (9, 0)]), (9, [(0, 0), (5, 5), (9, 9)])]
    points = spark.createDataFrame([(5.0, 2.0), (None, 1.0), (math.nan, 1.0), (5.0, 5.0)], "x double, y double")
    odd = [(k, None if ring is None else [p and tuple(c if c is None else float(c) for c in p) for p in ring]) for k, ring in odd]
    assert geofence.inside_fences(points, spark.createDataFrame(odd, FENCES)).collect() == []
    assert geofence.inside_fences(points, spark.createDataFrame([], FENCES)).collect() == []


def work_events(spark):
    """Three zones, one of them busy, with ties, repeats and completions before their claims."""
    chosen = random.Random(2)
    rows = []
    for _ in range(500):
        t = round(chosen.uniform(-3, 90), 0 if chosen.random() < 0.5 else 3)
        kind = chosen.choice(["zone_claimed", "zone_processed", "zone_discovered"])
        rows.append((t, kind, chosen.randint(1, 4), chosen.choice([1, 1, 1, 1, 2, 3]), 1.0, 1.0, chosen.choice([None, 20.5, 70.0, 99.9]), "WORKED", chosen.randint(0, 1), t))
    return spark.createDataFrame(rows + rows[:40], EVENT_SCHEMA)


@pytest.mark.parametrize("seconds", [16.0, 0.5, 1000.0])
def test_figures_without_pairs_equal_the_pairs(spark, monkeypatch, seconds):
    monkeypatch.setattr(zones, "SLICE_SECONDS", seconds)
    events = work_events(spark)
    pairs = zones.claim_completion_pairs(events).toPandas()
    assert len(pairs) > 1000
    pairs["drain"] = pairs.claim_battery - pairs.processed_battery
    assert zones.mean_zone_processing_time(events).first()[0] == pytest.approx(pairs.processing_duration_sec.mean())
    by_drone = pairs.groupby("drone_id").agg(n=("drain", "size"), mean=("processing_duration_sec", "mean"), low=("processing_duration_sec", "min"), high=("processing_duration_sec", "max"), sum=("processing_duration_sec", "sum"), used=("drain", "sum"))
    for r in zones.drone_zone_durations(events).collect():
        assert list(r)[1:] == pytest.approx(by_drone.loc[r.drone_id, ["n", "mean", "low", "high"]].tolist())
    for r in zones.drone_battery_drain_rate(events).collect():
        assert list(r)[1:4] == pytest.approx(by_drone.loc[r.drone_id, ["n", "sum", "used"]].tolist())
    by_mode = pairs.groupby("mode").agg(n=("drain", "size"), mean=("processing_duration_sec", "mean"), used=("drain", "mean"))
    found = zones.zone_time_and_drain_by_mode(events).collect()
    assert len(found) == len(by_mode)
    for r in found:
        assert list(r)[1:] == pytest.approx(by_mode.loc[r.mode].tolist())


def test_no_pairs(spark):
    none = work_events(spark).where("event_type <> 'zone_processed'")
    assert zones.mean_zone_processing_time(none).first()[0] is None
    assert zones.drone_zone_durations(none).collect() == []
