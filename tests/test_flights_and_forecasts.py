"""Overflights against points along each leg, battery forecasts against averages taken zone by zone, and the fleet board."""

import datetime as dt
import random

import pytest

from swarmlens.operators import battery_forecast, missions, overflights
from swarmlens.schema import EVENT_COLUMNS, EVENT_SCHEMA
from swarmlens.streaming import landed_stream
from table_rows import data_root

FENCES = "fence_id long, kind string, vertices array<struct<x: double, y: double>>"


def event(kind, zone, drone, at, x=1.0, y=1.0, battery=50.0, mode=0):
    return (float(at), kind, drone, zone, x, y, battery, "WORKED", mode, float(at))


def inside(x, y, ring):
    odd = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1], strict=True):
        odd ^= (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay)
    return odd


def test_overflights_along_edges_and_through_corners(spark):
    square = [(10.0, 10.0), (20.0, 10.0), (20.0, 20.0), (10.0, 20.0)]
    diamond = [(40.0, 0.0), (50.0, 10.0), (40.0, 20.0), (30.0, 10.0)]
    fences = [(1, "no_fly", square), (2, "no_fly", diamond), (3, "field", square), (4, "no_fly", None), (5, "no_fly", [(0.0, 0.0), (9.0, 9.0)]), (6, "no_fly", [*square[:3], None])]
    legs = {
        0: ((0.0, 10.0), (30.0, 10.0)),  # along the square's edge, up to the diamond's corner
        1: ((10.0, 10.0), (20.0, 20.0)),  # from corner to corner
        2: ((35.0, 5.0), (25.0, 15.0)),  # across the diamond's corner region
        3: ((40.0, 0.0), (50.0, 10.0)),  # along a slanted edge
        4: ((15.0, 0.0), (15.0, 12.0)),  # upright, and ends inside
        5: ((15.0, 15.0), (float("inf"), 15.0)),
        6: ((0.0, 10.0), (60.0, 10.0)),
    }
    rows = [event("zone_claimed", 1, d, t, *leg[t]) for d, leg in legs.items() for t in (0, 1)]
    for turned in (fences, [(i, k, v and v[::-1]) for i, k, v in fences]):
        found = overflights.no_fly_overflights(spark.createDataFrame(rows + rows[:3], EVENT_SCHEMA), spark.createDataFrame(turned, FENCES)).collect()
        assert {(r.drone_id, r.fence_id): (r.crossings, round(r.distance_inside, 6)) for r in found} == {(1, 1): (1, 14.142136), (4, 1): (1, 2.0), (6, 2): (1, 20.0)}
    none = overflights.no_fly_overflights(spark.createDataFrame(rows, EVENT_SCHEMA), spark.createDataFrame([], FENCES))
    assert none.count() == 0


def test_overflights_of_random_rings(spark):
    chosen = random.Random(5)
    point = lambda: (chosen.uniform(0, 100), chosen.uniform(0, 100))
    rings = [[point() for _ in range(chosen.randint(3, 7))] for _ in range(9)]
    rows = [event("zone_processed", 200 * run, drone, t, *point()) for run in range(3) for drone in range(4) for t in range(4)]
    events = spark.createDataFrame(rows, EVENT_SCHEMA)
    found = overflights.no_fly_overflights(events, spark.createDataFrame([(i, "no_fly", r) for i, r in enumerate(rings)], FENCES)).collect()
    lengths = {(r.run_id, r.drone_id, r.fence_id): r.distance_inside for r in found}
    steps = 2000
    for run in range(3):
        for drone in range(4):
            stops = [(r[4], r[5]) for r in rows if r[3] == 200 * run and r[2] == drone]
            for i, ring in enumerate(rings):
                length = 0.0
                for (ax, ay), (bx, by) in zip(stops, stops[1:]):
                    share = sum(inside(ax + (k + 0.5) / steps * (bx - ax), ay + (k + 0.5) / steps * (by - ay), ring) for k in range(steps)) / steps
                    length += share * ((bx - ax) ** 2 + (by - ay) ** 2) ** 0.5
                assert lengths.get((run, drone, i), 0.0) == pytest.approx(length, abs=1.0)
    routes = {(r.run_id, r.drone_id): r.distance for r in missions.drone_flight_routes(events).collect()}
    assert all(length <= routes[key[:2]] + 1e-6 for key, length in lengths.items())


def test_forecast_leaves_out_the_zone_itself(spark):
    rows = [
        event("zone_claimed", 1, 1, 5, battery=80.0), event("zone_claimed", 1, 2, 6, battery=10.0), event("zone_processed", 1, 1, 4, battery=1.0),
        event("zone_processed", 1, 1, 9, battery=70.0), event("zone_processed", 1, 1, 9, battery=69.0), event("zone_processed", 1, 1, 10, battery=5.0),
        event("zone_claimed", 2, 1, 5, battery=60.0), event("zone_processed", 2, 1, 7, battery=40.0),
        event("zone_claimed", 3, 1, 5, battery=50.0),
        event("zone_claimed", 4, 1, 5, battery=50.0, mode=1), event("zone_processed", 4, 1, 8, battery=47.0),
        event("zone_claimed", 5, 1, 5, battery=170.0), event("zone_claimed", -1, 1, 5), event("zone_claimed", 6, 1, 5, battery=None),
    ]
    found = battery_forecast.claim_battery_forecast(spark.createDataFrame(rows + rows, EVENT_SCHEMA)).collect()
    assert {r.zone_id: (r.claim_battery, r.forecast_battery, r.actual_battery) for r in found} == {
        1: (80.0, 60.0, 69.0), 2: (60.0, 49.0, 40.0), 3: (50.0, 34.5, None), 4: (50.0, 54.5, 47.0), 5: (170.0, 52.0, None),
    }
    alone = battery_forecast.claim_battery_forecast(spark.createDataFrame(rows[6:8], EVENT_SCHEMA)).collect()
    assert [r.forecast_battery for r in alone] == [None]


def test_forecast_is_close_on_fleet_data(spark):
    events = spark.read.parquet(f"{data_root()}/sf0.01/drone_events.parquet")
    rows = battery_forecast.claim_battery_forecast(events).where("actual_battery is not null").collect()
    assert len(rows) > 1000 and sum(abs(r.forecast_battery - r.actual_battery) for r in rows) / len(rows) < 5


def test_fleet_status_keeps_the_last_known_values(spark, tmp_path):
    import os

    def land(name, day, *lines):
        path = tmp_path / "landing" / name
        path.parent.mkdir(exist_ok=True)
        path.write_text("\n".join([",".join(EVENT_COLUMNS), *lines]))
        at = dt.datetime(2026, 3, day).timestamp()
        os.utime(path, (at, at))

    def board():
        stream = landed_stream.landed_file_stream(spark, str(tmp_path / "landing"))
        rows = landed_stream.stream_fleet_status(spark, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).collect()
        return {r.drone_id: (r.path.rsplit("/", 1)[1], *r[2:]) for r in rows}

    (tmp_path / "landing").mkdir()
    assert board() == {}
    old = ["9,zone_claimed,3,10,1,2,80,CLAIMING,0,9", "1,zone_claimed,4,11,5,6,20,CLAIMING,0,1"]
    land("a.csv", 1, *old)
    land("b.csv", 2, "2,,3,10,7,,,WORKED,0,2")
    first = {3: ("b.csv", 2, None, 1.0, 2.0, 80.0, "High", "WORKED"), 4: ("a.csv", 3, "zone_claimed", 5.0, 6.0, 20.0, "Critical", "CLAIMING")}
    assert board() == first
    # The first file again, after a restart: old reports don't come back.
    land("c.csv", 3, *old)
    land("d.csv", 4, "3,drone_disabled,4,-1,,,,DISABLED,0,3")
    assert board() == first | {4: ("d.csv", 2, "drone_disabled", 5.0, 6.0, 20.0, "Critical", "DISABLED")}
